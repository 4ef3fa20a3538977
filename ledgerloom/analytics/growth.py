"""Year-over-year growth and profitability trends.

Each window partition covers the years of a single company, so partitions stay small.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.measures import calendar_year, ratio
from ledgerloom.operators.slices import deal
from ledgerloom.reports.headlines import compute_yearly_results
from ledgerloom.schema import SERIES_KEY, TOTAL


def yearly_growth(facts: DataFrame) -> DataFrame:
    """Compute each line item's year-over-year change, or null if the prior year is missing.

    Growth is relative to the absolute prior value, so a shrinking loss counts as growth.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("year")
    is_consecutive_year = F.lag("year").over(series_window) == F.col("year") - 1
    return (
        # A series has one fact per date. Repartition by series so that the aggregation and the
        # window share a single shuffle.
        deal(facts.filter(F.col("value").isNotNull()), SERIES_KEY, facts.count())
        .groupBy(*SERIES_KEY, calendar_year())
        .agg(F.sum("value").alias("value"))
        .withColumn(
            "prior_value",
            F.when(is_consecutive_year, F.lag("value").over(series_window)),
        )
        .withColumn("change", (F.col("value") - F.col("prior_value")).cast(TOTAL))
        .withColumn("growth", ratio("change", F.abs("prior_value")))
    )


def find_profitable_growth_companies(
    facts: DataFrame, first_year: int = 2022, last_year: int = 2025
) -> DataFrame:
    """Find companies with a profit in every year of the range and strictly increasing revenue."""
    if last_year <= first_year:
        raise ValueError("growth needs a span of at least two years")
    n_intervals = last_year - first_year
    prior_revenue = F.lag("revenue").over(Window.partitionBy("ticker").orderBy("year"))
    return (
        compute_yearly_results(facts)
        .filter(F.col("year").between(first_year, last_year))
        .filter((F.col("revenue") > 0) & (F.col("net_income") > 0))
        .withColumn("rose", F.col("revenue") > prior_revenue)
        .groupBy("ticker")
        .agg(
            F.count_if("rose").alias("n_rises"),
            F.min("revenue").alias("first_revenue"),
            F.max("revenue").alias("last_revenue"),
            (ratio(F.max("revenue"), F.min("revenue")) ** (1 / n_intervals) - 1).alias(
                "annual_growth"
            ),
            F.min("net_margin").alias("min_margin"),
        )
        .filter(F.col("n_rises") == n_intervals)
        .drop("n_rises")
    )


def find_loss_streaks(facts: DataFrame) -> DataFrame:
    """Find streaks of consecutive loss years, with their length, severity and recovery status."""
    company_window = Window.partitionBy("ticker").orderBy("year")
    recovers_next_year = (F.lead("year").over(company_window) == F.col("year") + 1) & (
        F.lead("net_income").over(company_window) >= 0
    )
    margin = F.when(F.col("revenue") > 0, F.col("net_margin"))
    return (
        compute_yearly_results(facts)
        .withColumn("recovers", F.coalesce(recovers_next_year, F.lit(False)))
        .filter(F.col("net_income") < 0)
        .withColumn("streak", F.col("year") - F.row_number().over(company_window))
        .groupBy("ticker", "streak")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("*").cast("int").alias("n_years"),
            F.sum("net_income").alias("total_loss"),
            F.min(margin).alias("worst_margin"),
            F.max_by(margin, "year").alias("last_margin"),
            F.bool_or("recovers").alias("recovered"),
        )
        .drop("streak")
    )
