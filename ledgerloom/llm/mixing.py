"""Mix sources to target weights by entropy balancing.

See Hainmueller, "Entropy Balancing for Causal Effects" (2012). Among all document sampling rates
that meet each source's target, those closest in relative entropy to sampling each document once
have the form min(max_copies, exp(tilt * size)), with one tilting parameter per source. The tilts
minimise the convex dual. Each Newton step gets its gradient and Hessian from one Spark aggregation.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.frames import nest_columns, unnest_columns
from ledgerloom.llm.tasks import ship_library
from ledgerloom.operators.joins import lookup
from ledgerloom.runtime.scratch import pin

type Weights = Mapping[str | None, float] | Sequence[float]

MAX_SOURCES = 1_000_000
SHARD_DOCUMENTS = 2_000
TOLERANCE = 1e-6

_MAX_ITERATIONS = 100
_KEY = ["source", "doc_id", "size"]


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    keep_lengths: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each ``(doc_id, source)`` row to include in the mix.

    ``budget`` times the corpus's total ``size`` is allocated across sources by their ``weights``.
    These are either a mapping by name, where missing sources default to 0, or a sequence cycled
    over the sources in code point order. Each target is capped at ``max_copies`` times its source's
    size, and the excess is redistributed to the other sources.

    Tilting changes the rates of long documents most, since they reach the target with the fewest
    changes. With ``keep_lengths``, entropy is measured over tokens, giving one rate per source.

    Adds ``size``, ``source_size``, ``target``, ``rate``, ``copies`` and ``taken`` to every row,
    replacing any columns of those names. A source's sampled size misses its target by about one of
    its shortest documents per shard, and the result depends only on the rows and the ``seed``. Null
    is treated as a regular source and sorts last. Rows with a null or negative size get size 0 and
    aren't sampled. Rows with equal source, id and size (null-safe) get the same number of copies.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "the budget can't be negative, and max_copies must be at least 1"
        )
    ship_library(docs.sparkSession)
    rows = nest_columns(
        docs,
        F.col("source").cast("string"),
        F.col("doc_id").cast("bigint"),
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
    )
    sampling_units = pin(rows.groupBy(*_KEY).agg(F.sum("size").alias("tokens")))
    exposure = F.lit(1) if keep_lengths else F.col("size")
    sources = _compute_source_targets(sampling_units, weights, budget, max_copies)
    sources = sources.append_column(
        "tilt", [_solve_tilts(sampling_units, sources, exposure, max_copies)]
    )

    row_hash = F.xxhash64(F.lit(seed), *_KEY).alias("ticket")
    rate = (
        F.when((F.col("size") == 0) | (F.col("target") == 0), 0.0)
        .when(F.col("target") >= max_copies * F.col("source_size"), float(max_copies))
        .otherwise(_sampling_rate(F.col("tilt") * exposure, max_copies))
    )
    with_rates = _with_source_targets(sampling_units, sources).select(
        *_KEY, "tokens", "source_size", "target", rate.alias("rate"), row_hash, "shards"
    )
    with_copies = with_rates.groupBy("source", F.pmod("ticket", "shards")).applyInArrow(
        _round_shard, f"{with_rates.schema.toNullable().toDDL()}, copies bigint"
    )
    return unnest_columns(
        lookup(rows, with_copies, _KEY, null_safe=True),
        **{
            name: F.col(name)
            for name in ("size", "source_size", "target", "rate", "copies")
        },
        taken=F.col("size") * F.col("copies"),
    )


def materialize_mix(mix: DataFrame) -> DataFrame:
    """Replicate each row of a mix ``copies`` times."""
    copies = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return unnest_columns(nest_columns(mix, copies))


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess until no share exceeds its cap."""
    is_active = weights > 0
    shares = np.where(is_active, caps, 0.0)
    while is_active.any():
        proposed = (
            (total - shares[~is_active].sum()) * weights / weights[is_active].sum()
        )
        is_capped = is_active & (proposed >= caps)
        if not is_capped.any():
            return np.where(is_active, proposed, shares)
        is_active &= ~is_capped
    return shares


def _compute_source_targets(
    sampling_units: DataFrame, weights: Weights, budget: float, max_copies: int
) -> pa.Table:
    """Return each ``source`` with its ``source_size``, ``target`` and rounding ``shards`` count."""
    sources = (
        sampling_units.groupBy("source")
        .agg(
            F.sum("tokens").alias("source_size"),
            F.ceil(F.count("*") / SHARD_DOCUMENTS).alias("shards"),
        )
        .limit(MAX_SOURCES + 1)
        .toArrow()
        .sort_by("source")
    )
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources")
    if isinstance(weights, Mapping):
        weights = [weights.get(name, 0) for name in sources["source"].to_pylist()]
    if any(weight < 0 for weight in weights):
        raise ValueError("a weight can't be negative")
    sizes = sources["source_size"].to_numpy()
    weights = np.resize(np.array(weights, float), len(sizes))
    targets = allocate_capped_shares(budget * sizes.sum(), weights, max_copies * sizes)
    return sources.append_column("target", [targets])


def _with_source_targets(rows: DataFrame, sources: pa.Table) -> DataFrame:
    sources_df = rows.sparkSession.createDataFrame(sources)
    return lookup(rows, sources_df, ["source"], null_safe=True, table_rows=len(sources))


def _sampling_rate(exponent: Column, max_copies: int) -> Column:
    return F.least(F.exp(exponent), F.lit(float(max_copies)))


def _solve_tilts(
    sampling_units: DataFrame, sources: pa.Table, exposure: Column, max_copies: int
) -> np.ndarray:
    """Solve the dual with Newton's method. Sources are disjoint, so the Hessian is diagonal.

    Capped rates don't contribute to the Hessian, so a step can overshoot. The solver therefore
    brackets the solution and falls back to bisection whenever a step would leave the bracket.
    """
    histogram = pin(
        sampling_units.groupBy("source", exposure.alias("exposure")).agg(
            F.sum("tokens").alias("tokens")
        )
    )
    exponent = F.col("tilt") * F.col("exposure")
    expected = F.col("tokens") * _sampling_rate(exponent, max_copies)
    curvature = F.when(
        exponent <= math.log(max_copies), expected * F.col("exposure")
    ).otherwise(0)

    sizes = sources["source_size"].to_numpy()
    targets = sources["target"].to_numpy()
    is_active = (targets > 0) & (targets < max_copies * sizes)
    tilts = np.zeros(len(sources))
    low = np.log(np.where(is_active, targets / np.maximum(sizes, 1), 1)).clip(max=0)
    high = np.full(len(sources), math.log(max_copies))
    for _ in range(_MAX_ITERATIONS):
        if not is_active.any():
            return tilts
        moments = (
            _with_source_targets(
                histogram, sources.select(["source"]).append_column("tilt", [tilts])
            )
            .groupBy("source")
            .agg(F.sum(expected).alias("expected"), F.sum(curvature).alias("hessian"))
            .toArrow()
            .sort_by("source")
        )
        # Round the sums to float32 so that the steps are independent of summation order.
        gradient = moments["expected"].to_numpy().astype(np.float32) - targets
        hessian = moments["hessian"].to_numpy().astype(np.float32).clip(min=1e-30)
        is_active &= np.abs(gradient) > TOLERANCE * targets
        low = np.where(gradient < 0, tilts, low)
        high = np.where(gradient > 0, tilts, high)
        proposed = tilts - gradient / hessian
        proposed = np.where(
            (low <= proposed) & (proposed <= high), proposed, (low + high) / 2
        )
        tilts = np.where(is_active, proposed, tilts)
    raise RuntimeError(f"entropy balancing did not converge in {_MAX_ITERATIONS} steps")


def _round_shard(shard: pa.Table) -> pa.Table:
    """Stochastically round each rate, keeping the token total close to its expected value.

    Documents are processed longest first. The accumulated rounding error adjusts the round-up
    probabilities of the remaining documents, so that the short ones absorb it.
    """
    shard = shard.sort_by([("tokens", "descending"), ("ticket", "ascending")])
    tokens = shard["tokens"].to_numpy()
    fractions, copies = np.modf(shard["rate"].to_numpy())
    draws = shard["ticket"].to_numpy() / 2.0**64 + 0.5
    fractional_indices = np.flatnonzero(fractions)
    remaining = float(tokens[fractional_indices].sum())
    deficit = expected = float(tokens @ fractions)
    for index in fractional_indices.tolist():
        weight = float(tokens[index])
        fraction = float(fractions[index])
        if deficit <= expected:
            prob = fraction * deficit / max(expected, 1e-9)
        else:
            prob = 1 - (1 - fraction) * (remaining - deficit) / max(
                remaining - expected, 1e-9
            )
        remaining = remaining - weight
        expected = expected - weight * fraction
        overshoot = max(0, weight - deficit)
        undershoot = max(0, deficit - remaining)
        round_up = (
            draws[index] < prob if overshoot == undershoot else overshoot < undershoot
        )
        copies[index] += round_up
        deficit -= weight * round_up
    return shard.append_column("copies", [copies.astype(np.int64)])
