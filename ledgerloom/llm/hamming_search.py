"""Exact nearest neighbour search over binary codes using incremental multi-index hashing.

See Norouzi, Punjani and Fleet, "Fast Exact Search in Hamming Space with Multi-Index Hashing"
(2014). Codes are split into m segments, and each segment keys one hash table. Two codes that differ
in fewer than m * (r + 1) bits differ in at most r bits of some segment. So once all keys within r
bits have been probed, a query whose kth distance is below that bound has provably found its
neighbours.

Each radius takes one equi-join of the pending queries' probes with the hash tables, which are
partitioned by key. A query is compared only with the rows in the buckets it probes.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.frames import get_shuffle_partitions
from ledgerloom.operators.joins import lookup
from ledgerloom.runtime.scratch import pin

MIN_SEGMENT_BITS = 4
PROBE_ROWS = 1_000


def binary_quantize(vector: Column | str) -> Column:
    """Quantize an array to one bit per element, set if positive. Null or empty input gives null."""
    bits = F.transform(
        vector, lambda x: F.when((x > 0) & ~F.isnan(x), "1").otherwise("0")
    )
    octets = F.regexp_extract_all(F.array_join(bits, ""), F.lit(".{1,8}"), 0)
    digits = F.transform(
        octets, lambda octet: F.lpad(F.conv(F.rpad(octet, 8, "0"), 2, 16), 2, "0")
    )
    return F.unhex(F.nullif(F.array_join(digits, ""), F.lit("")))


@dataclass(frozen=True)
class _Layout:
    """Segment layout of the codes, sized so that each hash bucket holds about one row."""

    bits: int
    tables: int

    @classmethod
    def fitting(cls, bits: int, n_rows: int) -> "_Layout":
        segment_bits = max(MIN_SEGMENT_BITS, math.log2(n_rows + 1))
        return cls(bits, math.ceil(bits / segment_bits))

    @property
    def spans(self) -> list[tuple[int, int]]:
        return list(
            pairwise(
                self.bits * table // self.tables for table in range(self.tables + 1)
            )
        )

    @property
    def widths(self) -> list[int]:
        return [end - start for start, end in self.spans]

    def segments(self, code_col: str) -> Column:
        digits = F.rpad(F.hex(code_col), self.bits // 4, "0")

        def extract_segment(start: int, end: int) -> Column:
            hex_slice = F.substring(
                digits, start // 4 + 1, math.ceil(end / 4) - start // 4
            )
            value = F.conv(hex_slice, 16, 10).cast("bigint")
            return F.shiftright(value, -end % 4).bitwiseAND(2 ** (end - start) - 1)

        return F.array(*[extract_segment(*span) for span in self.spans])


def find_nearest_neighbours(
    rows: DataFrame, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Find the ``k`` nearest rows to each query by Hamming distance.

    Returns ``query_id``, ``rank`` (1-based), ``neighbour_id`` and ``distance``. Ties are broken by
    lowest id, and a row with the query's own id is excluded. With fewer than ``k`` rows, all are
    returned.

    Both inputs need ``id`` and ``code`` columns; other columns are ignored. Records with a null id
    or code are dropped, and ids are deduplicated by keeping the greatest code. Shorter codes are
    right-padded with zero bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    # Search for k + 1 neighbours because the query itself may be among the rows.
    rows = pin(_top_k_per_group(_deduplicate_codes(rows), ["code"], ["id"], k + 1))
    queries = pin(_deduplicate_codes(queries))
    n_rows, row_bytes = rows.agg(F.count("*"), F.max(F.length("code"))).first()
    query_bytes = queries.agg(F.max(F.length("code"))).first()[0]
    layout = _Layout.fitting(8 * max(row_bytes or 1, query_bytes or 1), n_rows)
    queries = queries.select(
        F.col("id").alias("query_id"), layout.segments("code").alias("query")
    )
    nearest = _knn_search(
        rows.select("id", layout.segments("code").alias("segments")),
        queries.select("query"),
        layout,
        min(k + 1, n_rows),
    )
    neighbours = lookup(queries, nearest, ["query"]).filter(
        F.col("id") != F.col("query_id")
    )
    return _top_k_per_group(neighbours, ["query_id"], ["distance", "id"], k).select(
        "query_id", "rank", F.col("id").alias("neighbour_id"), "distance"
    )


def _deduplicate_codes(rows: DataFrame) -> DataFrame:
    return (
        rows.select("id", "code")
        .dropna()
        .groupBy("id")
        .agg(F.max("code").alias("code"))
    )


def _top_k_per_group(
    rows: DataFrame, keys: list[str], order: list[Column | str], k: int
) -> DataFrame:
    """Return the top k rows per group. Spark applies the limit in each task before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)


def _knn_search(
    rows: DataFrame, queries: DataFrame, layout: _Layout, k: int
) -> DataFrame:
    """Return the ``id`` and ``distance`` of the k nearest rows to each distinct ``query``.

    A sample of each query's own buckets is searched first, only to get an upper bound on distance.
    This keeps the join from emitting every row of a skewed bucket for every query that probes it.
    """

    def select_nearest(candidates: DataFrame) -> DataFrame:
        return _top_k_per_group(candidates, ["query"], ["distance", "id"], k)

    def get_min_bounds(bounds: DataFrame) -> DataFrame:
        # Probing fans out the rows, so spread even a small query set across all partitions.
        repartitioned = bounds.repartition(get_shuffle_partitions(bounds), "query")
        return repartitioned.groupBy("query").agg(F.min("bound").alias("bound"))

    def get_kth_distances(ranked: DataFrame) -> DataFrame:
        return ranked.filter(F.col("rank") == k).select(
            "query", F.col("distance").alias("bound")
        )

    index = pin(
        rows.select("id", "segments", F.posexplode("segments").alias("table", "key"))
    )
    pending = pin(
        get_min_bounds(queries.distinct().withColumn("bound", F.lit(layout.bits)))
    )
    sampled_index = _top_k_per_group(
        index, ["table", "key"], [F.xxhash64("id"), "id"], PROBE_ROWS
    )
    sample_knn = select_nearest(
        _verified(_probes(pending, layout, 0), sampled_index, layout)
    )
    pending = pin(get_min_bounds(pending.union(get_kth_distances(sample_knn))))
    nearest = sample_knn.limit(0)
    for radius in range(max(layout.widths) + 1):
        candidates = _verified(_probes(pending, layout, radius), index, layout)
        nearest = pin(select_nearest(candidates.unionByName(nearest.drop("rank"))))
        bounds = get_min_bounds(pending.union(get_kth_distances(nearest)))
        pending = pin(bounds.filter(F.col("bound") >= layout.tables * (radius + 1)))
        if k == 0 or pending.isEmpty():
            break
    return nearest.drop("rank")


def _probes(queries: DataFrame, layout: _Layout, radius: int) -> DataFrame:
    """Generate probe keys exactly ``radius`` bits from each query segment.

    Tables that cannot improve the result are pruned: a row first found in table t at this radius
    differs in at least m * radius + t bits.
    """
    probes = (
        queries.select("query", "bound", F.posexplode("query").alias("table", "key"))
        .filter(layout.tables * radius + F.col("table") <= F.col("bound"))
        .withColumn("bit", F.lit(-1))
    )
    for remaining_flips in range(radius, 0, -1):
        max_bit = F.lit(layout.widths)[F.col("table")] - remaining_flips
        next_bits = F.when(
            F.col("bit") < max_bit, F.sequence(F.col("bit") + 1, max_bit)
        )
        probes = probes.withColumn("bit", F.explode(next_bits))
        probes = probes.withColumn("key", F.expr("key ^ shiftleft(1L, bit)"))
    return probes.drop("bit")


def _verified(probes: DataFrame, index: DataFrame, layout: _Layout) -> DataFrame:
    """Join probes to the index and keep the rows within each query's distance bound.

    To avoid duplicates, a row is emitted only for its first minimum-distance segment.
    """
    segment_distances = [
        F.bit_count(F.col("query")[table].bitwiseXOR(F.col("segments")[table]))
        for table in range(layout.tables)
    ]
    closest = (
        F.array_position(
            F.array(*segment_distances), F.array_min(F.array(*segment_distances))
        )
        - 1
    )
    # Force a sort-merge join: Spark's size estimate ignores probe fan-out and may broadcast them.
    return (
        probes.join(index.hint("merge"), ["table", "key"])
        .filter(
            (sum(segment_distances) <= F.col("bound")) & (closest == F.col("table"))
        )
        .select("query", "id", sum(segment_distances).alias("distance"))
    )
