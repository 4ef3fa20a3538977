"""Normalize financial statements across company sizes and fiscal year-ends."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.measures import ratio
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.slices import SLICE_COLUMN, Slices
from ledgerloom.reports.headlines import pivot_line_items_by_period
from ledgerloom.schema import (
    ASSETS,
    BALANCE,
    EQUITY,
    FACT_KEY,
    LIABILITIES,
    NET_INCOME,
    OPERATING_EXPENSE,
    REVENUE,
    STATEMENT_TYPES,
)

RATIOS = {
    "net_margin": ("net_income", "revenue"),
    "expense_ratio": ("operating_expense", "revenue"),
    "asset_turnover": ("revenue", "assets"),
    "return_on_assets": ("net_income", "assets"),
    "return_on_equity": ("net_income", "equity"),
    "debt_to_assets": ("liabilities", "assets"),
    "debt_to_equity": ("liabilities", "equity"),
}
YEAR_ENDS = tuple(date(year, 12, 31) for year in range(2022, 2026))


def compute_financial_ratios(facts: DataFrame) -> DataFrame:
    """Compute ``RATIOS`` per company and period, using only values from the same period."""
    pivoted = pivot_line_items_by_period(
        facts,
        revenue=REVENUE,
        net_income=NET_INCOME,
        operating_expense=OPERATING_EXPENSE,
        assets=ASSETS,
        liabilities=LIABILITIES,
        equity=EQUITY,
    )
    return pivoted.select(
        "ticker",
        "period",
        *[ratio(*operands).alias(name) for name, operands in RATIOS.items()],
    )


def compute_common_size(facts: DataFrame, slices: Slices | None = None) -> DataFrame:
    """Express balance sheet values as a ``share`` of total assets, and all others of revenue.

    If ticker ``slices`` are given, the output is partitioned by them, with each series in a single
    slice.
    """
    base_values = pivot_line_items_by_period(facts, revenue=REVENUE, assets=ASSETS)
    base = F.when(F.col("statement_type") == BALANCE, F.col("assets")).otherwise(
        F.col("revenue")
    )
    statement_facts = facts.filter(F.col("statement_type").isin(*STATEMENT_TYPES))
    columns = [
        *FACT_KEY,
        "value",
        base.alias("base_value"),
        ratio("value", base).alias("share"),
    ]
    if slices is None:
        return lookup(
            statement_facts, base_values, ["ticker", "period"], "left"
        ).select(*columns)
    partitioned_facts = slices.deal(statement_facts, "line_item")
    return slices.attach(partitioned_facts, base_values, ["period"]).select(
        *columns, SLICE_COLUMN
    )


def get_balance_as_of(
    facts: DataFrame, companies: DataFrame, dates: Sequence[date] = YEAR_ENDS
) -> DataFrame:
    """Return each company's latest balance sheet with total assets on or before each date."""
    items = {
        "total_assets": ASSETS,
        "total_liabilities": LIABILITIES,
        "total_equity": EQUITY,
    }

    def get_latest_sheet(as_of: date) -> Column:
        return F.max(F.when(F.col("period") <= as_of, F.struct("period", *items)))

    latest_sheets = (
        pivot_line_items_by_period(facts, **items)
        .filter(F.col("total_assets").isNotNull())
        .groupBy("ticker")
        .agg(F.array(*[get_latest_sheet(as_of) for as_of in dates]).alias("sheets"))
    )
    sheet = F.col("sheets")[F.col("index")]
    return (
        companies.join(latest_sheets, "ticker", "left")
        .select(
            "ticker", "sheets", F.posexplode(F.lit(list(dates))).alias("index", "as_of")
        )
        .select(
            "ticker",
            "as_of",
            sheet["period"].alias("period"),
            F.datediff("as_of", sheet["period"]).alias("age_days"),
            *[sheet[name].alias(name) for name in items],
        )
    )
