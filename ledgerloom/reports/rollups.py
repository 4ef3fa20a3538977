"""Rollups of the reporting view at grains that the dashboard doesn't cover."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.measures import calendar_year, ratio
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.sketches import compute_amount_quantiles
from ledgerloom.operators.slices import SLICE_COLUMN
from ledgerloom.reports.headlines import compute_yearly_results
from ledgerloom.reports.view import filter_core_rows
from ledgerloom.runtime.scratch import pin
from ledgerloom.schema import ITEM_KEY, SERIES_KEY

MATRIX_CATEGORIES = (
    "revenue",
    "net_income",
    "operating_expense",
    "total_assets",
    "total_liabilities",
    "total_equity",
)
METRIC_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def compute_net_margin_by_grain(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute net margin by sector and year, by sector, by year and overall.

    ``grain`` distinguishes totals across all sectors from groups whose sector is null.
    """
    grain = F.lit(["sector_year", "sector", "year", "all"])[F.grouping_id().cast("int")]
    return (
        lookup(compute_yearly_results(facts), companies, ["ticker"])
        .cube("sector", "year")
        .agg(
            grain.alias("grain"),
            F.count_distinct("ticker").alias("n_companies"),
            F.sum("revenue").alias("revenue"),
            F.sum("net_income").alias("net_income"),
        )
        .select("grain", "sector", "year", "n_companies", "revenue", "net_income")
        .withColumn("net_margin", ratio("net_income", "revenue"))
    )


def compute_sector_line_item_totals(view: DataFrame) -> DataFrame:
    """Compute yearly totals of non-core line items by sector.

    Counting distinct companies needs a group for nearly every fact. If the view is partitioned by
    slice, that aggregation runs in fixed-size tasks without another shuffle.
    """
    series_columns = [
        name for name in view.columns if name in (*SERIES_KEY, SLICE_COLUMN)
    ]
    return (
        view.filter(~F.col("is_core_metric"))
        .groupBy("sector", *series_columns, calendar_year())
        .agg(F.count("*").alias("n_facts"), F.sum("value").alias("value"))
        .groupBy("sector", *ITEM_KEY, "year")
        .agg(
            F.sum("n_facts").alias("n_facts"),
            F.count("ticker").alias("n_companies"),
            F.sum("value").alias("value_sum"),
        )
    )


def pivot_core_metrics(view: DataFrame) -> DataFrame:
    """Pivot core metrics to one row per company and year, with one column per category."""
    category_sums = [
        F.sum(F.when(F.col("metric_category") == category, F.col("value"))).alias(
            category
        )
        for category in MATRIX_CATEGORIES
    ]
    n_metrics = sum(
        F.col(category).isNotNull().cast("int") for category in MATRIX_CATEGORIES
    )
    return (
        filter_core_rows(view)
        .filter(F.col("value").isNotNull())
        .groupBy("ticker", calendar_year(), "company_name", "sector")
        .agg(*category_sums)
        .withColumn("n_metrics", n_metrics)
    )


def compute_core_metric_quantiles(view: DataFrame) -> DataFrame:
    """Compute approximate p10, p50 and p90 of each core metric by sector and year."""
    non_null_df = filter_core_rows(view).filter(F.col("value").isNotNull())
    values_df = pin(non_null_df.select("sector", *ITEM_KEY, calendar_year(), "value"))
    quantiles_df = compute_amount_quantiles(
        values_df, ["sector", *ITEM_KEY, "year"], "value", METRIC_QUANTILES
    )
    return quantiles_df.withColumnRenamed("n_rows", "n_facts")
