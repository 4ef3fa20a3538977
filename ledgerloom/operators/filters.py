"""Map-side filters that reduce a large table to the relevant rows before a shuffle."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.joins import BROADCAST_ROWS, lookup, require_same_types

MAX_LITERAL_KEYS = 1_000
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
MAX_FILTER_WORDS = 2**23

_WORDS_PER_BLOCK = 8
# At 32 bits per key, the false positive rate is below 0.01%.
_KEYS_PER_BLOCK = 16


class BloomFilterSplit(NamedTuple):
    """Rows split by a Bloom filter into possible matches and definite non-matches."""

    candidates: DataFrame
    others: DataFrame


def filter_by_keys(
    rows: DataFrame, table: DataFrame, key: str, max_literals: int = MAX_LITERAL_KEYS
) -> DataFrame:
    """Return the rows whose ``key`` occurs in ``table``.

    Up to ``max_literals`` keys become an IN predicate, which is pushed down to the scan and can
    skip most of a sorted file. Larger key sets fall back to a semi join.
    """
    keys = table.select(key)
    values = [row[key] for row in keys.limit(max_literals + 1).collect()]
    if len(values) > max_literals:
        return lookup(rows, keys, [key], "left_semi")
    return rows.filter(F.col(key).isin(values))


def estimate_filter_words(spark: SparkSession, n_keys: int) -> int:
    """Estimate the ``words`` that :func:`sift` needs for ``n_keys``, up to ``MAX_FILTER_WORDS``.

    The block count is a multiple of the shuffle partition count, since the same hash assigns both.
    For rows already partitioned by key, each block is then built in one task and shuffled once.
    """
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = min(
        n_keys // _KEYS_PER_BLOCK + n_partitions, MAX_FILTER_WORDS // _WORDS_PER_BLOCK
    )
    return (n_blocks - n_blocks % n_partitions) * _WORDS_PER_BLOCK


def sift(
    rows: DataFrame,
    wanted: DataFrame,
    keys: Sequence[str],
    words: int = MAX_FILTER_WORDS,
) -> BloomFilterSplit:
    """Split ``rows`` without shuffling them, using a Bloom filter built from the ``wanted`` keys.

    The candidates include every match, but need an exact join to remove false positives. This makes
    a small batch cheap to join to a large table. Each key sets one bit in each word of one block,
    and only non-empty blocks are broadcast. The false positive rate is below 0.1% at 30 million
    keys and about 14% at 100 million, with diminishing benefit beyond that.
    """
    require_same_types(rows, wanted, keys)
    block_id = F.pmod(F.hash(*keys), F.lit(max(1, words // _WORDS_PER_BLOCK)))

    def build_bit_mask(word_index: int) -> Column:
        bit_index = (
            F.shiftright(F.xxhash64(*keys), 6 * word_index).bitwiseAND(63).cast("int")
        )
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)

    masks = {f"_word_{i}": build_bit_mask(i) for i in range(_WORDS_PER_BLOCK)}
    word_aggs = [F.bit_or(mask).alias(word) for word, mask in masks.items()]
    blocks = F.broadcast(wanted.groupBy(block_id.alias("_block")).agg(*word_aggs))
    bit_checks = [F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()]
    conditions = [block_id == F.col("_block"), *bit_checks]
    return BloomFilterSplit(
        rows.join(blocks, conditions, "left_semi"),
        rows.join(blocks, conditions, "left_anti"),
    )


def sparse_join(
    rows: DataFrame, table: DataFrame, key: str, how: str, table_rows: int
) -> DataFrame:
    """Run a ``left`` or ``left_anti`` join with few matches, without shuffling most of the rows."""
    if table_rows <= BROADCAST_ROWS:
        return lookup(rows, table, [key], how, table_rows=table_rows)
    candidates, unmatched = sift(rows, table, [key])
    return lookup(candidates, table, [key], how).unionByName(
        unmatched, allowMissingColumns=True
    )
