"""Extract the main text of web pages by diffing each page against its nearest neighbour by URL.

Pages with similar paths on the same host share a template. The longest common subsequence of their
lines is treated as boilerplate, and the remaining lines as page-specific content.

Pages are parsed once, and their compressed lines are range-partitioned by host and path in a single
shuffle. A large host spans many partitions. Boundary pages are replicated to adjacent partitions,
so pairing is independent of the partition bounds. Each task uses a sliding window of three pages.
"""

import json
from bisect import bisect_right
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from functools import partial
from itertools import batched, chain, pairwise
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.llm.frames import get_shuffle_partitions, sanitize_text
from ledgerloom.llm.html_lines import Line, LineFlag, extract_visible_lines
from ledgerloom.llm.tasks import ship_library
from ledgerloom.llm.url_filter import extract_host, extract_path

# A neighbour is a near-duplicate, and unusable for template detection, if it shares more than this
# fraction of a page's content, including the longest line, and that line is of paragraph length.
DUPLICATE_THRESHOLD = 0.8
MIN_PARAGRAPH_CHARS = 100

_PAGES_PER_BATCH = 500
_ROUTED_SCHEMA = pa.schema(
    {
        "range": pa.int32(),
        "is_guest": pa.bool_(),
        "key": pa.binary(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "lines": pa.binary(),
    }
)
_EXTRACTED_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "neighbour_id": pa.int64(),
        "n_shared_lines": pa.int64(),
    }
)
# Sorts before every character of a host or a path.
_SEPARATOR = "\0"


class _Page(NamedTuple):
    key: bytes
    page_id: int | None
    url: str | None
    lines: list[Line]
    is_guest: bool

    @property
    def host(self) -> bytes:
        return self.key.partition(_SEPARATOR.encode())[0]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main ``text`` of each ``(page_id, url, html)`` as newline-separated blocks.

    Within a host, pages are sorted by path and id. Each is paired with the previous or next page,
    whichever has the longer common path prefix. Lines in their longest common subsequence are
    removed, except for article paragraphs, since two articles may quote the same sentence. Ads and
    comments vary between pages and survive the diff, so the remaining lines are also filtered by
    their markup flags. If the markup doesn't identify an article, it is taken from the segments
    between template lines that contain the page's main body.

    Returns ``page_id``, ``url``, ``text``, ``n_chars``, ``neighbour_id`` and ``n_shared_lines``,
    one row per input row; other columns are ignored. Null or empty html yields empty text. A page
    that has no host, is the only page on its host, or is adjacent only to near-duplicates has no
    neighbour and is extracted using its markup alone. Long pages are never truncated.
    """
    ship_library(pages.sparkSession)
    url = sanitize_text("url")
    key = F.concat_ws(
        _SEPARATOR,
        extract_host(url),
        extract_path(url),
        F.lpad(F.hex("page_id"), 16, "0"),
    )
    keyed_pages = pages.select(
        key.cast("binary").alias("key"),
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8("url").alias("url"),
        sanitize_text("html").alias("html"),
    )
    ranges = _compute_range_bounds(keyed_pages)
    extracted = (
        keyed_pages.mapInArrow(
            partial(_route, ranges), from_arrow_schema(_ROUTED_SCHEMA)
        )
        .repartitionById(max(1, len(ranges)), "range")
        .sortWithinPartitions("key", "lines")
        .mapInArrow(_diff_pages, from_arrow_schema(_EXTRACTED_SCHEMA))
    )
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "neighbour_id", "n_shared_lines"
    )


def longest_common_subsequence(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence (LCS), using linear memory."""
    codes = {item: code for code, item in enumerate(set(left) & set(right))}
    left_indices = [index for index, item in enumerate(left) if item in codes]
    left_codes = np.array([codes[left[index]] for index in left_indices])
    right_codes = np.array([codes[item] for item in right if item in codes])
    return [left_indices[index] for index in _align(left_codes, right_codes, 0)]


def _align(left: np.ndarray, right: np.ndarray, offset: int) -> Iterator[int]:
    """Yield the LCS indices in ``left``, shifted by ``offset``, using Hirschberg's algorithm."""
    if np.array_equal(left, right):
        yield from range(offset, offset + len(left))
    elif len(left) == 1:
        if left[0] in right:
            yield offset
    elif len(right):
        mid = len(left) // 2
        prefix_lengths = _lcs_lengths(left[:mid], right)
        suffix_lengths = _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        split = int(np.argmax(prefix_lengths + suffix_lengths))
        yield from _align(left[:mid], right[:split], offset)
        yield from _align(left[mid:], right[split:], offset + mid)


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for item in left:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (right == item)))
    return row


def _compute_range_bounds(keyed_pages: DataFrame) -> list[tuple[bytes, bytes]]:
    """Return the min and max keys of roughly equal-sized ranges, one per shuffle partition."""
    partitioned = keyed_pages.select("key").repartitionByRange(
        get_shuffle_partitions(keyed_pages), "key"
    )
    with_range_id = partitioned.withColumn("range", F.spark_partition_id())
    bounds = with_range_id.groupBy("range").agg(F.min("key"), F.max("key")).collect()
    return sorted((bytes(min_key), bytes(max_key)) for _, min_key, max_key in bounds)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _PAGES_PER_BATCH):
            yield from batch.slice(start, _PAGES_PER_BATCH).to_pylist()


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, _PAGES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _route(
    ranges: list[tuple[bytes, bytes]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse each page and assign it to a range, replicating boundary pages to adjacent ranges."""
    lower_bounds = [min_key for min_key, _ in ranges]
    compressor = zstandard.ZstdCompressor()

    def route_page(page: dict) -> Iterator[dict]:
        lines_json = json.dumps(extract_visible_lines(page["html"]), ensure_ascii=False)
        page["lines"] = compressor.compress(lines_json.encode())
        range_id = bisect_right(lower_bounds, page["key"]) - 1
        yield page | {"range": range_id, "is_guest": False}
        for bound, adjacent_id in zip(ranges[range_id], (range_id - 1, range_id + 1)):
            if page["key"] == bound and 0 <= adjacent_id < len(ranges):
                yield page | {"range": adjacent_id, "is_guest": True}

    return _to_record_batches(
        chain.from_iterable(map(route_page, _rows(batches))), _ROUTED_SCHEMA
    )


def _diff_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor()

    def deserialize_page(row: dict) -> _Page:
        lines = [
            Line(*line) for line in json.loads(decompressor.decompress(row["lines"]))
        ]
        return _Page(row["key"], row["page_id"], row["url"], lines, row["is_guest"])

    pages = chain([None], map(deserialize_page, _rows(batches)), [None])
    extracted = (
        _extract_page_text(page, [other for other in (prev_page, next_page) if other])
        for (prev_page, page), (_, next_page) in pairwise(pairwise(pages))
        if not page.is_guest
    )
    return _to_record_batches(extracted, _EXTRACTED_SCHEMA)


def _extract_page_text(page: _Page, adjacent_pages: list[_Page]) -> dict:
    content = _find_content_lines(page.lines)
    neighbour, shared = _find_nearest_page(page, adjacent_pages, content)
    template = shared - _find_article_paragraphs(page.lines, content, shared)
    body_indices = _filter_to_main_body(page.lines, sorted(content - template))
    return {
        "page_id": page.page_id,
        "url": page.url,
        "text": "\n".join(page.lines[index].text for index in body_indices),
        "neighbour_id": neighbour.page_id if neighbour else None,
        "n_shared_lines": len(template),
    }


def _find_nearest_page(
    page: _Page, adjacent_pages: list[_Page], content: set[int]
) -> tuple[_Page | None, set[int]]:
    """Return the nearest same-host page that isn't a near-duplicate, and the shared line indices."""
    candidates = [
        other for other in adjacent_pages if page.host and other.host == page.host
    ]
    texts = [line.text for line in page.lines]
    for other in sorted(
        candidates, key=lambda other: -len(commonprefix([page.key, other.key]))
    ):
        shared = set(
            longest_common_subsequence(texts, [line.text for line in other.lines])
        )
        if not _is_near_duplicate(
            {index: len(texts[index]) for index in sorted(content)}, shared
        ):
            return other, shared
    return None, set()


def _is_near_duplicate(lengths: dict[int, int], shared: set[int]) -> bool:
    if lengths.keys() <= shared:
        return True
    longest = max(lengths, key=lengths.get)
    overlap = sum(lengths.get(index, 0) for index in shared) / sum(lengths.values())
    return (
        overlap > DUPLICATE_THRESHOLD
        and longest in shared
        and lengths[longest] >= MIN_PARAGRAPH_CHARS
    )


def _find_content_lines(lines: list[Line]) -> set[int]:
    """Return the indices of content lines based on markup, limited to the article if one is marked."""
    content = {
        index for index, line in enumerate(lines) if not line.marks & LineFlag.FURNITURE
    }
    non_links = {index for index in content if not lines[index].marks & LineFlag.LINK}
    for region in (LineFlag.ARTICLE | LineFlag.MAIN, LineFlag.MAIN, LineFlag.ARTICLE):
        candidates = content if region & LineFlag.ARTICLE else non_links
        if in_region := {
            index for index in candidates if lines[index].marks & region == region
        }:
            return in_region
    return non_links


def _find_article_paragraphs(
    lines: list[Line], content: set[int], shared: set[int]
) -> set[int]:
    """Return the indices of paragraphs in an ``article`` element or between unshared paragraphs."""
    paragraphs = {index for index in content if lines[index].marks & LineFlag.PROSE}
    first = min(paragraphs - shared, default=0)
    last = max(paragraphs - shared, default=0)
    return {
        index
        for index in paragraphs
        if lines[index].marks & LineFlag.ARTICLE or first < index < last
    }


def _filter_to_main_body(lines: list[Line], indices: list[int]) -> list[int]:
    """Drop the indices of lines that are separated from the main body by template lines.

    The main body is the container with the most page-specific text, plus all containers of the same
    kind. The article runs from its title, if any, to the end of the last segment with body text.
    """
    if not indices or lines[indices[0]].marks & LineFlag.ARTICLE:
        return indices
    char_counts = Counter()
    for index in indices:
        char_counts[lines[index].container, lines[index].kind] += len(lines[index].text)
    _, body_kind = max(char_counts, key=char_counts.get)
    # Gaps and islands: lines preceded by the same number of removed lines form one segment.
    segment_ids = {index: index - rank for rank, index in enumerate(indices)}
    body_segments = [
        segment_ids[index] for index in indices if lines[index].kind == body_kind
    ]
    title_segments = [
        segment_ids[index] for index in indices if lines[index].marks & LineFlag.TITLE
    ]
    first_segment = min(body_segments[:1] + title_segments[:1])
    return [
        index
        for index in indices
        if first_segment <= segment_ids[index] <= body_segments[-1]
    ]
