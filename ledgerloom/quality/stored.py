"""Data quality checks on stored facts: constraint violations, gaps and implausible values."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.measures import calendar_year, ratio
from ledgerloom.operators.constraints import check_constraints
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.sampling import stratified_sample
from ledgerloom.reports.headlines import pivot_line_items_by_period
from ledgerloom.reports.view import filter_core_facts
from ledgerloom.runtime.scratch import pin
from ledgerloom.schema import (
    ASSETS,
    EQUITY,
    FACT_KEY,
    LIABILITIES,
    SERIES_KEY,
    STAR_SCHEMA,
    STATEMENT_TYPES,
    TOTAL,
)
from ledgerloom.sources.data_folder import DataFolder

_DAYS_PER_YEAR = 365.25


def _filter_non_null_facts(facts: DataFrame) -> DataFrame:
    return facts.filter(F.col("value").isNotNull())


def _filter_non_null_core_facts(facts: DataFrame, core_metrics: DataFrame) -> DataFrame:
    return _filter_non_null_facts(filter_core_facts(facts, core_metrics))


def build_constraint_report(warehouse: DataFolder) -> DataFrame:
    """Count the stored rows that violate each constraint of the star schema."""
    reports = []
    for table in STAR_SCHEMA:
        df = warehouse.read(table)
        parent_df = warehouse.read(table.parent) if table.parent else None
        violations_df = check_constraints(df, table, df.limit(0), parent_df)
        reports.append(violations_df.select(F.lit(table.name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)


def find_history_gaps(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the reported year range and its missing years per company and statement type."""
    reported_df = (
        _filter_non_null_facts(facts)
        .select("ticker", "statement_type", calendar_year())
        .distinct()
        .groupBy("ticker", "statement_type")
        .agg(F.collect_list("year").alias("years"))
    )
    expected_df = companies.select(
        "ticker", F.explode(F.lit(list(STATEMENT_TYPES))).alias("statement_type")
    )
    first_year = F.array_min("years")
    last_year = F.array_max("years")
    missing_years = F.array_except(F.sequence(first_year, last_year), "years")
    return expected_df.join(reported_df, ["ticker", "statement_type"], "left").select(
        "ticker",
        "statement_type",
        first_year.alias("first_year"),
        last_year.alias("last_year"),
        F.zeroifnull(F.array_size("years")).alias("n_years"),
        F.coalesce(missing_years, F.array()).alias("missing_years"),
    )


def find_year_end_changes(facts: DataFrame, tolerance_days: int = 14) -> DataFrame:
    """Find periods that don't end a whole number of years after the company's previous period.

    The tolerance allows for 52- or 53-week fiscal years.
    """
    previous_period = F.lag("period").over(
        Window.partitionBy("ticker").orderBy("period")
    )
    days = F.col("days_between")
    shift_days = F.round(days - F.round(days / _DAYS_PER_YEAR) * _DAYS_PER_YEAR).cast(
        "int"
    )
    return (
        facts.select("ticker", "period")
        .distinct()
        .withColumn("previous_period", previous_period)
        .withColumn("days_between", F.datediff("period", "previous_period"))
        .withColumn("shift_days", shift_days)
        .filter(F.abs("shift_days") > tolerance_days)
    )


def find_double_counts(facts: DataFrame, core_metrics: DataFrame) -> DataFrame:
    """Find yearly core metrics that reports sum from multiple facts, and the resulting excess."""
    return (
        _filter_non_null_core_facts(facts, core_metrics)
        .groupBy("ticker", "line_item", calendar_year())
        .agg(
            F.count("*").alias("n_facts"),
            F.size(F.collect_set("statement_type")).cast("bigint").alias("n_types"),
            F.size(F.collect_set("period")).cast("bigint").alias("n_periods"),
            F.sum("value").alias("reported_value"),
            F.max_by("value", F.struct("period", "statement_type")).alias(
                "latest_value"
            ),
        )
        .filter(F.col("n_facts") > 1)
        .withColumn(
            "excess", (F.col("reported_value") - F.col("latest_value")).cast(TOTAL)
        )
    )


def check_balance_identity(facts: DataFrame) -> DataFrame:
    """Check whether assets equal liabilities plus equity on each balance sheet."""
    balances_df = pivot_line_items_by_period(
        facts, assets=ASSETS, liabilities=LIABILITIES, equity=EQUITY
    )
    difference = (F.col("assets") - F.col("liabilities") - F.col("equity")).cast(TOTAL)
    status = (
        F.when(difference.isNull(), "incomplete")
        .when(difference == 0, "balanced")
        .otherwise("unbalanced")
    )
    return balances_df.withColumns(
        {
            "difference": difference,
            "relative_gap": ratio(F.abs(difference), F.abs("assets")),
            "status": status,
        }
    )


def find_unit_scale_outliers(facts: DataFrame, factor: int = 100) -> DataFrame:
    """Find values at least ``factor`` times larger or smaller than both their previous and next."""

    def exceeds_by_factor(larger_col: str, smaller_col: str) -> Column:
        return F.abs(larger_col) >= F.abs(smaller_col) * factor

    # A series has one fact per date, so window partitions stay small even for the largest company.
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("period")
    is_high = exceeds_by_factor("value", "previous_value") & exceeds_by_factor(
        "value", "next_value"
    )
    is_low = exceeds_by_factor("previous_value", "value") & exceeds_by_factor(
        "next_value", "value"
    )
    return (
        facts.filter(F.col("value") != 0)
        .select(
            *FACT_KEY,
            "value",
            F.lag("value").over(series_window).alias("previous_value"),
            F.lead("value").over(series_window).alias("next_value"),
        )
        .filter(is_high | is_low)
        .withColumn("direction", F.when(is_high, "high").otherwise("low"))
    )


def draw_verification_sample(
    facts: DataFrame,
    companies: DataFrame,
    core_metrics: DataFrame,
    sample_one_in: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible random sample of core facts, stratified by sector and line item."""
    population_df = lookup(
        _filter_non_null_core_facts(facts, core_metrics), companies, ["ticker"]
    ).select("id", "ticker", "sector", "statement_type", "line_item", "period", "value")
    return stratified_sample(
        pin(population_df), ["sector", "line_item"], "id", sample_one_in, seed
    )
