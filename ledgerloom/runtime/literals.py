"""Small literal DataFrames, built in the JVM to avoid starting a Python worker."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.schema import CORE_METRICS, DEFAULT_CORE_METRICS, STATEMENT_TYPES


def create_literal_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small or empty DataFrame from literals. ``columns`` maps names to Spark types."""

    def to_typed_literals(row: Sequence) -> list[Column]:
        fields = zip(row, columns.items(), strict=True)
        return [
            F.lit(value).cast(data_type).alias(name)
            for value, (name, data_type) in fields
        ]

    row_structs = [F.struct(*to_typed_literals(row)) for row in rows]
    single_row_df = spark.range(1, numPartitions=1)
    if not row_structs:
        return single_row_df.select(*to_typed_literals([None] * len(columns))).limit(0)
    return single_row_df.select(F.inline(F.array(*row_structs)))


def create_statement_types_df(
    spark: SparkSession, names: Iterable[str] = STATEMENT_TYPES
) -> DataFrame:
    """Create a DataFrame with one row per statement type."""
    return create_literal_df(
        spark, {"statement_type": "string"}, [(name,) for name in names]
    )


def create_core_metrics_df(
    spark: SparkSession, categories: Mapping[str, str] = DEFAULT_CORE_METRICS
) -> DataFrame:
    """Create the core-metric lookup table from a mapping of line item to category."""
    return create_literal_df(spark, CORE_METRICS.columns, categories.items())
