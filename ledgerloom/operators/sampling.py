"""Stratified sampling with an exact number of rows from each stratum."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.joins import lookup

_BUCKET_BITS = 14


def stratified_sample(
    rows: DataFrame,
    strata: Sequence[str],
    id_col: str,
    downsample_factor: int,
    seed: int = 0,
) -> DataFrame:
    """Sample ``1 / downsample_factor`` of each stratum, rounded up, and add ``stratum_size``.

    Selects the rows with the lowest hashes of the unique ``id_col``, which makes the sample uniform
    and deterministic. A histogram of the hashes identifies the buckets needed to reach the sample
    size, so only those rows are sorted, and only within their bucket. Nulls form their own stratum.
    """
    bucket_keys = [*strata, "_bucket"]
    hashed_rows = rows.withColumn(
        "_ticket", F.xxhash64(F.lit(seed), id_col)
    ).withColumn("_bucket", F.shiftright("_ticket", 64 - _BUCKET_BITS))
    stratum_window = Window.partitionBy(*strata)
    preceding_count = F.sum("count").over(stratum_window.orderBy("_bucket")) - F.col(
        "count"
    )
    selected_buckets = (
        hashed_rows.groupBy(*bucket_keys)
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn(
            "_wanted",
            F.ceil(F.col("stratum_size") / downsample_factor) - preceding_count,
        )
        .filter(F.col("_wanted") > 0)
        .drop("count")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("_ticket", id_col)
    )
    return (
        lookup(hashed_rows, selected_buckets, bucket_keys, null_safe=True)
        .withColumn("_place", row_number)
        .filter(F.col("_place") <= F.col("_wanted"))
        .select(*rows.columns, "stratum_size")
    )
