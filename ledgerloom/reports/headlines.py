"""Pivot headline line items into columns, the starting point for most analyses.

These functions push a line-item filter down to the scan and aggregate immediately. This leaves only
a few rows per company, regardless of how many line items it reports.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.measures import (
    calendar_year,
    in_expected_statement,
    sum_line_item,
    ratio,
)
from ledgerloom.schema import NET_INCOME, REVENUE


def pivot_line_items_by_period(facts: DataFrame, **line_items: str) -> DataFrame:
    """Pivot line items per ticker and period, taking each from its expected statement type."""
    return (
        facts.filter(
            in_expected_statement(*line_items.values()) & F.col("value").isNotNull()
        )
        .groupBy("ticker", "period")
        .agg(
            *[
                F.max(F.when(F.col("line_item") == item, F.col("value"))).alias(name)
                for name, item in line_items.items()
            ]
        )
    )


def pivot_line_items_by_year(facts: DataFrame, **line_items: str) -> DataFrame:
    """Pivot line items per ticker and calendar year, summing them as the dashboard does."""
    return (
        facts.filter(
            F.col("line_item").isin(*line_items.values()) & F.col("value").isNotNull()
        )
        .groupBy("ticker", calendar_year())
        .agg(*[sum_line_item(item).alias(name) for name, item in line_items.items()])
    )


def compute_yearly_results(facts: DataFrame) -> DataFrame:
    """Compute ``revenue``, ``net_income`` and ``net_margin`` per ticker and calendar year."""
    yearly_df = pivot_line_items_by_year(facts, revenue=REVENUE, net_income=NET_INCOME)
    return yearly_df.withColumn("net_margin", ratio("net_income", "revenue"))
