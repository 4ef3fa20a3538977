"""Approximate aggregates whose partial results have a bounded size, regardless of group size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.measures import clip
from ledgerloom.operators.joins import lookup
from ledgerloom.schema import AMOUNT_TYPE, TOTAL

# 2^14 registers give a standard error of 0.8%; small sets use far less memory and are near exact.
_HLL_PRECISION_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
_TIE_BREAK_STEPS = 200


def distinct_sketch(column: str) -> Column:
    """Aggregate a column of any type into a mergeable HyperLogLog sketch. Null counts as a value."""
    return F.hll_sketch_agg(F.xxhash64(column), _HLL_PRECISION_BITS)


def compute_amount_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    amount_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return ``n_rows`` and the named approximate quantiles per group, each an exact input amount.

    Spark's sketch stores doubles, which keep 16 of an amount's 28 digits. A second pass therefore
    sketches the residuals of the amounts that round to the estimate, and restores full precision.
    """
    amount_double = F.col(amount_col).cast("double")
    estimates = df.groupBy(*group_cols).agg(
        F.percentile_approx(
            amount_double, list(quantiles.values()), _QUANTILE_ACCURACY
        ).alias("_estimates")
    )
    steps = F.expr(
        f"array({', '.join(f'{n / _TIE_BREAK_STEPS}D' for n in range(_TIE_BREAK_STEPS + 1))})"
    )

    def restore_precision(index: int, quantile: float) -> Column:
        estimate = F.col("_estimates")[index]
        is_tied = F.col("_rough") == estimate
        residual = F.when(is_tied, F.col(amount_col) - estimate.cast(TOTAL))
        rank_in_ties = quantile * F.count("*") - F.count_if(F.col("_rough") < estimate)
        step = F.round(
            clip(rank_in_ties / F.count_if(is_tied), 0, 1) * _TIE_BREAK_STEPS
        ).cast("int")
        correction = F.percentile_approx(residual, steps, _QUANTILE_ACCURACY)[step]
        return (F.max(estimate).cast(TOTAL) + correction).cast(AMOUNT_TYPE)

    quantile_exprs = [
        restore_precision(i, q).alias(name)
        for i, (name, q) in enumerate(quantiles.items())
    ]
    return (
        lookup(
            df.withColumn("_rough", amount_double),
            estimates,
            group_cols,
            null_safe=True,
        )
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n_rows"), *quantile_exprs)
    )
