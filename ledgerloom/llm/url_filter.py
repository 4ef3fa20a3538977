"""Match URLs against allowlists and blocklists using a blocked Bloom filter and an exact hash join.

Each URL is expanded into a few candidate join keys. Most URLs have no key that passes the Bloom
filter and are resolved without a shuffle. Only the rest are shuffled and joined to the lists,
which eliminates the filter's false positives.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.frames import nest_columns, sanitize_text, unnest_columns
from ledgerloom.llm.tasks import lengths_to_offsets, ship_library
from ledgerloom.operators.joins import lookup
from ledgerloom.runtime.scratch import pin

ALLOW, BLOCK = "allow", "block"
BITS_PER_KEY = 16
MAX_FILTER_BYTES = 256 * 2**20

# Tracking query parameters, which don't affect which page is served.
TRACKING_PARAMETER = r"^(utm_\w+|fbclid|gclid|msclkid)(=|$)"

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK
# Hosts and paths never contain this character, so exact-URL keys can't collide with rule keys.
_EXACT_URL_MARKER = "#"


def _lower_ascii(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _lower_ascii(F.regexp_extract(url, r"://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or an empty string if it has no ``://``.

    Strips the scheme, user info, ``www.``, default port, trailing slashes, tracking parameters and
    fragment, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    parameters = F.filter(
        F.split(F.regexp_extract(url, r"://[^?#]*\??([^#]*)", 1), "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(TRACKING_PARAMETER),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.concat_ws(
        "?", F.concat(host, F.rtrim(extract_path(url), F.lit("/"))), query
    )


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter in which each key sets one bit per word of a cache-line-sized block.

    Keys are hashed with ``xxhash64``. The hash modulo the block count selects the block, and each
    6-bit group of the upper hash bits selects the bit within one word.
    """

    blocks: np.ndarray

    @classmethod
    def of(
        cls, keys: DataFrame, max_bytes: int = MAX_FILTER_BYTES
    ) -> "BlockedBloomFilter":
        """Build a filter from the ``key`` column on the executors, collecting only the blocks.

        The size scales with the key count up to ``max_bytes``; then the false positive rate rises.
        """
        n_bytes = min(keys.count() * BITS_PER_KEY // 8, max_bytes)
        blocks = np.zeros((max(1, n_bytes // _BLOCK_BYTES), _WORDS_PER_BLOCK), np.int64)
        word_masks = [
            F.bit_or(
                F.expr(f"shiftleft(1L, int(shiftright(code, {cls._shift(word)}) & 63))")
            )
            for word in range(_WORDS_PER_BLOCK)
        ]
        populated_blocks = (
            keys.select(F.xxhash64("key").alias("code"))
            .groupBy(F.pmod("code", F.lit(len(blocks))))
            .agg(*word_masks)
            .toArrow()
        )
        block_idx, *bits = (column.to_numpy() for column in populated_blocks.columns)
        blocks[block_idx] = np.column_stack(bits)
        return cls(blocks)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test key hashes for membership. False means the key is definitely absent."""
        bit_positions = (
            hashes[:, None] >> self._shift(np.arange(_WORDS_PER_BLOCK))
        ) & 63
        return ((self.blocks[hashes % len(self.blocks)] >> bit_positions) & 1).all(
            axis=1
        )

    @staticmethod
    def _shift(word):
        return 16 + 6 * word


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame | None = None,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``canonical_url``, ``rule`` and ``verdict`` columns based on ``url``.

    A rule ``(host, path, verdict)`` matches its host and all subdomains by path prefix. The longest
    match wins, and ties resolve to ``block``. If no rule matches, a URL is blocked when its
    canonical form equals that of a ``url`` in ``blocked_urls``, and allowed otherwise.
    Both lists can be arbitrarily large, and ``max_filter_bytes`` does not affect the result.

    All rows are returned, including duplicates, and existing columns with the same names are
    overwritten. A URL that is null or has no ``://`` gets an empty host and path and is allowed. A
    rule with a null path covers the whole host. Entries with no host or an unknown verdict are
    ignored.
    """
    spark = pages.sparkSession
    ship_library(spark)
    entries = pin(_build_filter_entries(rules, blocked_urls))
    bloom = spark.sparkContext.broadcast(
        BlockedBloomFilter.of(entries, max_filter_bytes)
    )

    @F.arrow_udf("array<boolean>")
    def passes_filter(hashes: pa.Array) -> pa.Array:
        hit_mask = bloom.value.may_hold(hashes.flatten().to_numpy())
        return pa.ListArray.from_arrays(
            lengths_to_offsets(hashes.value_lengths()), hit_mask
        )

    url = sanitize_text("url")
    parts = {
        "host": extract_host(url),
        "path": extract_path(url),
        "canonical_url": canonical_url(url),
    }
    hit_mask = passes_filter(F.transform("keys", lambda key: F.xxhash64(key)))
    probed = (
        nest_columns(pages, *[value.alias(name) for name, value in parts.items()])
        .withColumn("keys", _keys(entries))
        .withColumn("hits", F.array_compact(F.zip_with("keys", hit_mask, _null_unless)))
        .drop("keys")
    )
    candidates = probed.filter(F.size("hits") > 0)
    resolved = lookup(
        candidates, _resolve_matches(candidates, entries), ["hits"], "left"
    ).unionByName(probed.filter(F.size("hits") == 0), allowMissingColumns=True)
    return unnest_columns(
        resolved,
        **{name: F.col(name) for name in [*parts, "rule"]},
        verdict=F.coalesce("verdict", F.lit(ALLOW)),
    )


def _null_unless(value: Column, condition: Column) -> Column:
    return F.when(condition, value)


def _build_filter_entries(
    rules: DataFrame, blocked_urls: DataFrame | None
) -> DataFrame:
    """Union the rules and blocked URLs into one lookup table with the join key ``key``."""
    host = _lower_ascii("host")
    path = F.coalesce("path", F.lit(""))
    is_valid = (host != "") & path.rlike("^(/|$)") & F.col("verdict").isin(ALLOW, BLOCK)
    rule_entries = rules.filter(is_valid).select(
        F.concat(host, path).alias("key"),
        F.concat(host, path).alias("rule"),
        "verdict",
        F.size(F.split(host, r"\.")).alias("host_labels"),
        F.length(path).alias("path_length"),
    )
    if blocked_urls is None:
        return rule_entries
    url = sanitize_text("url")
    url_entries = blocked_urls.filter(extract_host(url) != "").select(
        F.concat(F.lit(_EXACT_URL_MARKER), canonical_url(url)).alias("key"),
        F.lit(BLOCK).alias("verdict"),
    )
    return rule_entries.unionByName(url_entries, allowMissingColumns=True)


def _keys(entries: DataFrame) -> Column:
    """Build a URL's join keys: a host suffix + path prefix per rule shape, and its canonical form.

    A shape is a ``(host_labels, path_length)`` pair, so there are few regardless of the rule count.
    """
    shapes = entries.select("host_labels", "path_length").dropna().distinct().collect()
    rule_keys = F.transform(
        F.lit([list(shape) for shape in sorted(shapes)]).cast("array<array<int>>"),
        lambda shape: F.concat(
            F.call_function("substring_index", "host", F.lit("."), -shape[0]),
            F.left("path", shape[1]),
        ),
    )
    return F.array_append(
        rule_keys, F.concat(F.lit(_EXACT_URL_MARKER), "canonical_url")
    )


def _resolve_matches(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the highest-precedence match, if any, for each distinct list of Bloom filter hits."""
    candidate_keys = (
        candidates.select("hits").distinct().withColumn("key", F.explode("hits"))
    )
    precedence = F.struct(F.length("rule"), "verdict", "rule")
    return (
        entries.join(candidate_keys.hint("shuffle_hash"), "key")
        .groupBy("hits")
        .agg(F.max(precedence).alias("winner"))
        .select("hits", "winner.rule", "winner.verdict")
    )
