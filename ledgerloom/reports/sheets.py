"""The four dashboard sheets, computed from the reporting view.

Each chart mark sums all of its matching facts. A line item that appears in two statements, or at two
year-ends in one year, is therefore double-counted; see ``quality.stored.find_double_counts``.

A sheet can take tagged facts and ``companies`` instead of the view. It then aggregates first, so
the facts are shuffled once and only the aggregates are joined to the company table.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.labels import format_percent, format_trillions
from ledgerloom.functions.measures import sum_line_item, margin_measures, year_start
from ledgerloom.operators.ordering import with_position
from ledgerloom.reports.headlines import compute_yearly_results
from ledgerloom.reports.view import (
    filter_core_rows,
    filter_known_companies,
    sum_by,
    with_display_name,
)
from ledgerloom.runtime.concurrency import run_concurrently
from ledgerloom.schema import ASSETS, EQUITY, LIABILITIES, NET_INCOME, REVENUE, TOTAL

# Default date range for the two balance-sheet reports.
DEFAULT_START = date(2025, 1, 1)
DEFAULT_END = date(2025, 12, 31)

RESULT_ITEMS = (REVENUE, NET_INCOME)
CAPITAL_ITEMS = (LIABILITIES, EQUITY)

MARK_COLUMNS = {
    "sheet": "string",
    "ticker": "string",
    "display_name": "string",
    "line_item": "string",
    "period_year": "date",
    "value": TOTAL,
    "net_margin": "double",
}


def compute_revenue_income_trend(
    view: DataFrame,
    line_items: Sequence[str] = RESULT_ITEMS,
    companies: DataFrame | None = None,
) -> DataFrame:
    """Sum core line items (revenue and net income by default) per company and year."""
    totals_df = sum_by(
        filter_core_rows(view, line_items), "ticker", "line_item", year_start()
    )
    return filter_known_companies(totals_df, companies)


def total_assets(
    view: DataFrame,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
    companies: DataFrame | None = None,
) -> DataFrame:
    """Rank companies by total assets summed over the date range, largest first."""
    totals_df = sum_by(filter_core_rows(view, [ASSETS], periods=(start, end)), "ticker")
    ranked_df = with_position(
        filter_known_companies(totals_df, companies),
        [F.desc_nulls_last("value"), "ticker"],
    )
    return ranked_df.withColumnRenamed("value", "total_assets")


def capital_structure(
    view: DataFrame,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
    companies: DataFrame | None = None,
) -> DataFrame:
    """Sum liabilities and equity over the date range and rank companies by the combined total."""
    item_structs = [
        F.when(
            F.bool_or(F.col("line_item") == item),
            F.struct(
                F.lit(item).alias("line_item"), sum_line_item(item).alias("value")
            ),
        )
        for item in CAPITAL_ITEMS
    ]
    totals_df = (
        filter_core_rows(view, CAPITAL_ITEMS, periods=(start, end))
        .groupBy("ticker")
        .agg(
            F.array_compact(F.array(*item_structs)).alias("parts"),
            F.sum("value").alias("company_total"),
        )
    )
    sort_keys = [F.desc_nulls_last("company_total"), "ticker"]
    ranked_df = with_position(filter_known_companies(totals_df, companies), sort_keys)
    return ranked_df.select("position", "ticker", F.inline("parts"), "company_total")


def compute_profitability(
    view: DataFrame,
    tickers: Sequence[str] | None = None,
    companies: DataFrame | None = None,
) -> DataFrame:
    """Compute yearly revenue, net income and net margin for ``tickers`` (all by default).

    ``value_sum`` is revenue plus net income and sets the chart's bar height.
    """
    yearly_df = (
        filter_core_rows(view, RESULT_ITEMS, tickers)
        .groupBy("ticker", year_start())
        .agg(F.sum("value").alias("value_sum"), *margin_measures())
    )
    return filter_known_companies(yearly_df, companies)


def build_dashboard_marks(
    view: DataFrame,
    aliases: DataFrame,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
    tickers: Sequence[str] | None = None,
) -> dict[str, DataFrame]:
    """Build each sheet's chart marks with the ``MARK_COLUMNS`` schema.

    ``tickers`` filters only the margin sheet. The assets and capital sheets also include the
    company's ``position`` and the formatted amount as ``label``.
    """
    ranked_sheets = run_concurrently(
        {
            "assets": partial(total_assets, view, start, end),
            "capital": partial(capital_structure, view, start, end),
        }
    )
    sheets = {
        "trend": compute_revenue_income_trend(view),
        "margin": compute_profitability(view, tickers).withColumnRenamed(
            "value_sum", "value"
        ),
        "assets": ranked_sheets["assets"].withColumns(
            {"line_item": F.lit(ASSETS), "value": F.col("total_assets")}
        ),
        "capital": ranked_sheets["capital"],
    }

    def build_marks(name: str, sheet_df: DataFrame) -> DataFrame:
        marks_df = with_display_name(sheet_df, aliases).withColumn("sheet", F.lit(name))
        missing_columns = MARK_COLUMNS.keys() - marks_df.columns
        null_columns = {
            column: F.lit(None).cast(MARK_COLUMNS[column]) for column in missing_columns
        }
        label = format_trillions(F.col("value")).alias("label")
        extra_columns = ["position", label] if name in ranked_sheets else []
        return marks_df.withColumns(null_columns).select(*MARK_COLUMNS, *extra_columns)

    return {name: build_marks(name, sheet_df) for name, sheet_df in sheets.items()}


def find_missing_dashboard_items(
    view: DataFrame,
    registry: DataFrame,
    companies: DataFrame,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
) -> DataFrame:
    """Find the line items missing from the dashboard per registered company, with a ``reason``.

    Charts omit these companies silently. The reason is ``not_loaded``, ``never_reported``, or
    ``outside_range`` if all of the company's balance sheets fall outside the date range.
    """
    line_items = [*RESULT_ITEMS, ASSETS, *CAPITAL_ITEMS]
    is_drawn = F.col("line_item").isin(*RESULT_ITEMS) | F.col("period").between(
        start, end
    )
    reported_df = (
        filter_core_rows(view, line_items)
        .filter(F.col("value").isNotNull())
        .groupBy("ticker", "line_item")
        .agg(
            F.bool_or(is_drawn).alias("is_drawn"), F.max("period").alias("last_period")
        )
    )
    reason = (
        F.when(F.col("company_name").isNull(), "not_loaded")
        .when(F.col("last_period").isNull(), "never_reported")
        .when(~F.col("is_drawn"), "outside_range")
    )
    return (
        registry.select("ticker")
        .join(companies, "ticker", "left")
        .withColumn("line_item", F.explode(F.lit(line_items)))
        .join(reported_df, ["ticker", "line_item"], "left")
        .select("ticker", "line_item", reason.alias("reason"), "last_period")
        .dropna(subset="reason")
    )


def labels(facts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Format the dashboard labels for each company and year."""
    revenue = F.col("revenue")
    net_income = F.col("net_income")
    return with_display_name(compute_yearly_results(facts), aliases).select(
        "ticker",
        "year",
        "display_name",
        format_trillions(revenue).alias("revenue_label"),
        format_trillions(net_income).alias("net_income_label"),
        format_percent(net_income, revenue).alias("margin_label"),
    )
