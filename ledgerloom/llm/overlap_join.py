"""Find the pairs of sets that share at least two tokens, using a size-aware heavy-light join.

See Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018). Light
(small) sets have few two-token subsets, and two of them match if and only if they share one,
regardless of token frequency. Heavy (large) sets have too many subsets, so they probe an inverted
index and count the hits per set. The boundary is the size threshold that minimises the total cost.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import lookup, self_join_pairs, tiled_join
from ledgerloom.runtime.scratch import pin

MIN_OVERLAP = 2


def overlapping_pairs(
    sets: DataFrame, condition: Column, boundary: int | None = None
) -> DataFrame:
    """Return labels ``a`` and ``b`` once per pair of sets sharing at least ``MIN_OVERLAP`` tokens.

    Each row has an array of distinct ``tokens`` and a struct ``label`` with a unique ``id``. The
    symmetric ``condition`` on the two labels is applied during the join. Sets of up to ``boundary``
    tokens are light. The boundary defaults to a cost-based choice and never affects the result.
    """
    postings = sets.select("label", F.explode("tokens").alias("token"))
    shared_token_counts = postings.groupBy("token").count().filter(F.col("count") > 1)
    sets = pin(
        lookup(postings, shared_token_counts, ["token"])
        .groupBy("label")
        .agg(
            F.sort_array(F.collect_list("token")).alias("tokens"),
            F.count("*").alias("size"),
            F.sum("count").alias("scanned"),
        )
        .filter(F.col("size") >= MIN_OVERLAP)
    )
    if boundary is None:
        # Safe to collect: there is one row per distinct size, bounded by the largest set's size.
        boundary = cheapest_boundary(_estimate_join_costs(sets).collect())
    sets = sets.withColumn("is_light", F.col("size") <= boundary)
    light_pairs = _join_by_subsets(sets.filter("is_light"), condition)
    return light_pairs.unionByName(_join_by_inverted_index(sets, condition))


def cheapest_boundary(costs: Iterable[tuple[int, float, float]]) -> int:
    """Return the cheapest light-set size limit, given ``(size, light_cost, heavy_cost)`` rows."""
    boundary = savings = max_savings = 0
    for size, light_cost, heavy_cost in sorted(costs):
        savings += heavy_cost - light_cost
        if savings > max_savings:
            boundary, max_savings = size, savings
    return boundary


def _estimate_join_costs(sets: DataFrame) -> DataFrame:
    """Estimate, per set size, the rows produced by the subset join and the inverted-index join.

    Very similar sets match on nearly every subset. Tokens are hashes, so a set's first subset is a
    random sample, and the number of sets starting with it is the estimate for its other subsets.
    """
    sampled = sets.withColumn("subset", F.slice("tokens", 1, MIN_OVERLAP))
    n_subsets = F.col("size") * (F.col("size") - 1) / 2
    return (
        lookup(sampled, sampled.groupBy("subset").count(), ["subset"])
        .groupBy("size")
        .agg(F.sum(n_subsets * F.col("count")), F.sum("scanned"))
    )


def _join_by_subsets(light_sets: DataFrame, condition: Column) -> DataFrame:
    exploded = light_sets.select(
        "label", "tokens", F.posexplode("tokens").alias("place", "first")
    )
    later_tokens = F.slice("tokens", F.col("place") + 2, F.size("tokens"))
    subsets = exploded.select(
        "first", F.explode(later_tokens).alias("second"), "label.*"
    )
    pairs = self_join_pairs(subsets, ["first", "second"], "id")
    return pairs.filter(condition).select("a", "b").distinct()


def _join_by_inverted_index(sets: DataFrame, condition: Column) -> DataFrame:
    token = F.explode("tokens").alias("token")
    probes = sets.filter(~F.col("is_light")).select(F.col("label").alias("a"), token)
    postings = sets.select(F.col("label").alias("b"), "is_light", token)
    return (
        tiled_join(probes, postings, ["token"])
        .filter((F.col("is_light") | (F.col("a.id") < F.col("b.id"))) & condition)
        .groupBy("a", "b")
        .count()
        .filter(F.col("count") >= MIN_OVERLAP)
        .drop("count")
    )
