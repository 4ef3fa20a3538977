"""The reporting view: facts enriched with company attributes and a core-metric tag."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.filters import filter_by_keys
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.slices import SLICE_COLUMN, Slices
from ledgerloom.schema import STAR_SCHEMA, VIEW_NAME
from ledgerloom.sources.data_folder import DataFolder

VIEW_COLUMNS = (
    "ticker",
    "company_name",
    "sector",
    "statement_type",
    "line_item",
    "period",
    "value",
    "is_core_metric",
    "metric_category",
)


def tag_core_metrics(df: DataFrame, core_metrics: DataFrame) -> DataFrame:
    """Add ``metric_category`` and ``is_core_metric`` by exact name match, in any statement type."""
    tagged_df = lookup(df, core_metrics, ["line_item"], "left")
    return tagged_df.withColumn("is_core_metric", F.col("metric_category").isNotNull())


def filter_core_facts(facts: DataFrame, core_metrics: DataFrame) -> DataFrame:
    """Filter facts to the core metrics at scan time."""
    return filter_by_keys(facts, core_metrics, "line_item")


def financials(
    facts: DataFrame,
    companies: DataFrame,
    core_metrics: DataFrame,
    slices: Slices | None = None,
) -> DataFrame:
    """Build the reporting view: one row per fact of a known company, including non-core items.

    If ticker ``slices`` are given, the output is partitioned by slice, with each series in one slice.
    """
    # Tag first so that a core-metric filter can be pushed below the join to the company table.
    tagged_df = tag_core_metrics(facts, core_metrics)
    if slices is None:
        return lookup(tagged_df, companies, ["ticker"]).select(*VIEW_COLUMNS)
    partitioned_df = slices.deal(tagged_df, "line_item")
    return slices.attach(partitioned_df, companies, how="inner").select(
        *VIEW_COLUMNS, SLICE_COLUMN
    )


def read_reporting_view(data: DataFolder, slices: Slices | None = None) -> DataFrame:
    """Build the reporting view from a data folder's tables."""
    return financials(data.facts, data.companies, data.core_metrics, slices)


def read_tagged_facts(data: DataFolder) -> DataFrame:
    """Read tagged facts without the company join, for reports that join after aggregating."""
    return tag_core_metrics(data.facts, data.core_metrics)


def filter_known_companies(df: DataFrame, companies: DataFrame | None) -> DataFrame:
    """Keep rows whose ticker is in ``companies``, or all rows if ``companies`` is None."""
    return df if companies is None else df.join(companies, "ticker", "left_semi")


def read_core_view(data: DataFolder) -> DataFrame:
    """Read the core-metric rows of :func:`read_reporting_view`, skipping other facts at the scan."""
    core_metrics = data.core_metrics
    return financials(
        filter_core_facts(data.facts, core_metrics), data.companies, core_metrics
    )


def register_views(data: DataFolder) -> DataFrame:
    """Register the three tables and ``financials`` as temp views, and return ``financials``."""
    for table, df in zip(STAR_SCHEMA, (data.companies, data.core_metrics, data.facts)):
        df.createOrReplaceTempView(table.name)
    read_reporting_view(data).createOrReplaceTempView(VIEW_NAME)
    return data.spark.table(VIEW_NAME)


def filter_core_rows(
    view: DataFrame,
    line_items: Sequence[str] | None = None,
    tickers: Sequence[str] | None = None,
    periods: tuple[date, date] | None = None,
) -> DataFrame:
    """Return the core-metric rows matching all given filters. Both date bounds are inclusive."""
    df = view.filter("is_core_metric")
    if line_items is not None:
        df = df.filter(F.col("line_item").isin(list(line_items)))
    if tickers is not None:
        df = df.filter(F.col("ticker").isin(list(tickers)))
    if periods is not None:
        df = df.filter(F.col("period").between(*periods))
    return df


def sum_by(df: DataFrame, *dimensions: Column | str) -> DataFrame:
    """Compute the exact sum of ``value``, grouped by the given dimensions."""
    return df.groupBy(*dimensions).agg(F.sum("value").alias("value"))


def with_display_name(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``display_name``: the ticker's alias, or the ticker itself if it has none."""
    joined_df = lookup(df, aliases, ["ticker"], "left")
    return joined_df.withColumn("display_name", F.coalesce("alias", "ticker")).drop(
        "alias"
    )
