"""Compute each document's word shingles and find those shared with other documents.

Counting one row per shingle would shuffle many times the corpus size. Instead, documents are
hash-partitioned into blocks of a few megabytes. Each block pre-aggregates its shingles and sends one
packed request to each counter (reducer), which responds with one byte per shingle. Even a very
frequent shingle thus costs one entry per block, and the texts are shuffled only once, compressed.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.frames import get_shuffle_partitions, sanitize_text
from ledgerloom.llm.tasks import (
    GOLDEN_RATIO_64,
    distinct,
    lengths_to_offsets,
    releasing_memory,
    ship_library,
    split_text_spans,
)

BLOCK_BYTES = 8 * 2**20

_COMPRESSED_SPAN_BYTES = 2**18
# Per-document overhead in a block, excluding the text.
_ROW_BYTES = 100
_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
_HALF_HASH_BITS = np.uint64(32)
# Frequencies are quantized on a log scale with this many steps per doubling.
_STEPS_PER_DOUBLING = 8


def compute_shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return the distinct 64-bit hashes of each text's ``width``-word shingles, ASCII-lowercased.

    A shorter text yields a single shingle of all its words, and a text without words yields none.
    """
    data = b" ".join([b"", *texts, b" " * 8]).lower()
    octets = np.frombuffer(data, np.uint8)
    in_word = (octets != 0x20) & ((octets < 0x09) | (octets > 0x0D))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    word_hashes = _hash_words(data, starts, ends - starts)
    shingle_hashes = _hash_shingles(word_hashes, width)
    word_offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return [
        (
            distinct(shingle_hashes[start : end - width + 1])
            if end - start >= width
            else _hash_shingles(word_hashes[start:end], max(1, end - start))
        )
        for start, end in pairwise(word_offsets.tolist())
    ]


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ (values >> _HALF_HASH_BITS)) * GOLDEN_RATIO_64
    return values ^ (values >> _HALF_HASH_BITS)


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each word in 8-byte chunks, mixing in each chunk's distance from the end of the word."""
    n_chunks = (lengths + 7) // 8
    offsets = lengths_to_offsets(n_chunks)
    chunk_starts = np.repeat(starts - 8 * offsets[:-1], n_chunks) + 8 * np.arange(
        offsets[-1]
    )
    remaining = np.repeat(starts + lengths, n_chunks) - chunk_starts
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    chunks = uint64_view[chunk_starts] & _BYTE_MASKS[np.minimum(remaining, 8)]
    return np.add.reduceat(
        _mix_hash_bits(chunks + remaining.astype(np.uint64) * GOLDEN_RATIO_64),
        offsets[:-1],
    )


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    n_shingles = max(0, len(word_hashes) - width + 1)
    hashes = word_hashes[:n_shingles]
    for offset in range(1, width):
        hashes = hashes * GOLDEN_RATIO_64 + word_hashes[offset : offset + n_shingles]
    return _mix_hash_bits(hashes)


def find_shared_shingles(docs: DataFrame, width: int, min_share: Fraction) -> DataFrame:
    """Return ``doc_id``, shingle set ``size`` and ``shared`` shingles for ``n_rows`` identical rows.

    ``shared`` lists the shingles that also occur in another document, in a global rarest-first
    order. It is null if they make up less than ``min_share`` of the set, or if the id is null.
    Shingles are counted by truncated hash, so collisions may add a few false positives.

    ``anchor`` is a min-hash that near-duplicates are likely to share. It is computed over shingles
    close to the set's median frequency, which excludes both rare edits and common boilerplate.
    """
    ship_library(docs.sparkSession)
    row_bytes = F.zeroifnull(F.octet_length("text")) + _ROW_BYTES
    corpus_bytes = docs.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]
    n_blocks = max(get_shuffle_partitions(docs), math.ceil(corpus_bytes / BLOCK_BYTES))
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        sanitize_text("text").cast("binary").alias("text"),
    )
    # Duplicate rows hash to the same block, so pre-aggregate them with a count to avoid skew.
    blocks = (
        texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)))
        .mapInArrow(
            _compress_texts, "block bigint, doc_id bigint, text binary, n_rows bigint"
        )
        .groupBy("block")
    )
    answers = (
        blocks.applyInArrow(
            lambda block: _build_count_requests(block, width, n_blocks),
            "asker bigint, counter bigint, keys binary, counts binary",
        )
        .groupBy("counter")
        .applyInArrow(
            lambda messages: _build_count_responses(messages),
            "asker bigint, counter bigint, frequencies binary",
        )
    )
    return blocks.cogroup(answers.groupBy("asker")).applyInArrow(
        lambda block, answers: _filter_shared_shingles(
            block, answers, width, min_share
        ),
        "doc_id bigint, n_rows bigint, size bigint, shared array<bigint>, anchor bigint",
    )


def _compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        for start, end in split_text_spans(batch["text"], BLOCK_BYTES):
            rows = batch[start:end]
            compressed = pa.array(map(compress, rows["text"].to_pylist()), pa.binary())
            table = pa.table(
                {"block": rows["block"], "doc_id": rows["doc_id"], "text": compressed}
            )
            groups = table.group_by(table.column_names, use_threads=False)
            row_counts = groups.aggregate([([], "count_all")]).rename_columns(
                {"count_all": "n_rows"}
            )
            yield from row_counts.to_batches()


def _shingle_block(block: pa.Table, width: int) -> list[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    shingle_sets = []
    for start, end in split_text_spans(block["text"], _COMPRESSED_SPAN_BYTES):
        shingle_sets += compute_shingle_sets(
            list(map(decompress, block["text"][start:end].to_pylist())), width
        )
    return shingle_sets


def _split_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [values[start:end].tobytes() for start, end in pairwise(offsets)], pa.binary()
    )


def _concat_from_binary(chunks: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(chunks.to_pylist()), dtype)


@releasing_memory()
def _build_count_requests(block: pa.Table, width: int, n_counters: int) -> pa.Table:
    """Partition the block's sorted, distinct shingles into one request per counter.

    The upper 32 bits of a hash select the counter, which receives the lower 32 bits and the document
    count. Counts are capped at 255, since their magnitude only affects the rarest-first ordering.
    """
    # Re-aggregate duplicate rows so that a retried task sends the same counts regardless of batching.
    rows = block.group_by(["doc_id", "text"], use_threads=False).aggregate(
        [("n_rows", "sum")]
    )
    shingle_sets = _shingle_block(rows, width)
    duplicate_sets = [
        shingles
        for shingles, n in zip(shingle_sets, rows["n_rows_sum"].to_pylist())
        if n > 1
    ]
    hashes, counts = np.unique(
        np.concatenate([*shingle_sets, *duplicate_sets]), return_counts=True
    )
    counters, starts = np.unique(
        (hashes >> _HALF_HASH_BITS) * np.uint64(n_counters) >> _HALF_HASH_BITS, True
    )
    split_by_counter = partial(_split_to_binary, offsets=np.append(starts, len(hashes)))
    return pa.table(
        {
            "asker": pa.repeat(block["block"][0], len(counters)),
            "counter": counters.astype(np.int64),
            "keys": split_by_counter(hashes.astype(np.uint32)),
            "counts": split_by_counter(np.minimum(counts, 255).astype(np.uint8)),
        }
    )


@releasing_memory()
def _build_count_responses(messages: pa.Table) -> pa.Table:
    """Return the log-scaled frequency of each requested key, where 0 means a single occurrence."""
    key_codes, _ = pd.factorize(_concat_from_binary(messages["keys"], np.uint32))
    totals = np.bincount(key_codes, _concat_from_binary(messages["counts"], np.uint8))
    log_totals = np.ceil(_STEPS_PER_DOUBLING * np.log2(totals))
    frequencies = np.minimum(log_totals, 255).astype(np.uint8)[key_codes]
    offsets = lengths_to_offsets(
        [len(counts.as_buffer()) for counts in messages["counts"]]
    )
    routing_keys = messages.select(["asker", "counter"])
    return routing_keys.append_column(
        "frequencies", _split_to_binary(frequencies, offsets)
    )


@releasing_memory()
def _filter_shared_shingles(
    block: pa.Table, answers: pa.Table, width: int, min_share: Fraction
) -> pa.Table:
    shingle_sets = _shingle_block(block, width)
    sizes = [len(shingles) for shingles in shingle_sets]
    hashes = np.concatenate(shingle_sets)
    key_frequencies = np.zeros(0, np.uint8)
    if len(answers):
        key_frequencies = _concat_from_binary(
            answers.sort_by("counter")["frequencies"], np.uint8
        )
    indices = pd.Index(distinct(hashes)[key_frequencies > 0]).get_indexer(hashes)
    frequencies = np.append(key_frequencies[key_frequencies > 0], np.uint8(0))[indices]

    def select_shared(
        doc_id: int | None, start: int, end: int
    ) -> tuple[np.ndarray | None, int | None]:
        n_shared = np.count_nonzero(frequencies[start:end])
        meets_threshold = (
            n_shared * min_share.denominator >= (end - start) * min_share.numerator
        )
        if doc_id is None or n_shared == 0 or not meets_threshold:
            return None, None
        rarest_first = (
            start + np.argsort(frequencies[start:end], kind="stable")[-n_shared:]
        )
        shared = hashes[rarest_first].view(np.int64)
        log_freqs = frequencies[rarest_first].astype(int)
        return (
            shared,
            shared[
                abs(log_freqs - log_freqs[n_shared // 2]) <= _STEPS_PER_DOUBLING
            ].min(),
        )

    offsets = lengths_to_offsets(sizes).tolist()
    shared_lists, anchors = zip(
        *map(select_shared, block["doc_id"].to_pylist(), offsets, offsets[1:])
    )
    return (
        block.select(["doc_id", "n_rows"])
        .append_column("size", pa.array(sizes, pa.int64()))
        .append_column("shared", pa.array(shared_lists, pa.list_(pa.int64())))
        .append_column("anchor", pa.array(anchors, pa.int64()))
    )
