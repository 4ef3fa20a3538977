"""Queries that build the reporting view and dashboard reports from a data folder."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.coverage.naming import normalize_core_metric_names
from ledgerloom.operators.slices import Slices
from ledgerloom.reports import rollups, selections, sheets
from ledgerloom.reports.sheets import DEFAULT_END, DEFAULT_START
from ledgerloom.reports.view import (
    read_core_view,
    financials,
    register_views,
    read_tagged_facts,
    read_reporting_view,
)
from ledgerloom.runtime.scratch import new_scratch_path
from ledgerloom.schema import SELECTIONS
from ledgerloom.sources.data_folder import DataFolder
from ledgerloom.sources.headed_csv import write_csv_outputs


def financials_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting view and register it as the temp view ``financials``.

    It contains every fact of a known company, enriched with the company's name and sector and the
    core-metric tag.
    """
    return register_views(DataFolder(spark, data_dir))


def revenue_income_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trend sheet: revenue and net income by company and year.

    ``period_year`` is 1 January of the year. Years without facts are omitted.
    """
    data = DataFolder(spark, data_dir)
    return sheets.compute_revenue_income_trend(
        read_tagged_facts(data), companies=data.companies
    )


def total_assets_comparison(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
) -> DataFrame:
    """Build the assets sheet: companies ranked by total assets.

    All periods from ``start`` to ``end`` are summed. The range defaults to the year 2025.
    """
    data = DataFolder(spark, data_dir)
    return sheets.total_assets(read_tagged_facts(data), start, end, data.companies)


def capital_structure(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
) -> DataFrame:
    """Build the capital sheet: each company's funding split into liabilities and equity.

    Companies are ranked by the sum of both from ``start`` to ``end`` (the year 2025 by default).
    """
    data = DataFolder(spark, data_dir)
    return sheets.capital_structure(read_tagged_facts(data), start, end, data.companies)


def profitability_margin(
    spark: SparkSession, data_dir: str, tickers: Sequence[str] | None = None
) -> DataFrame:
    """Build the profitability sheet: net margin by company and year.

    ``net_margin`` is a fraction. ``value_sum`` is revenue plus net income and sets the chart's bar
    height.
    """
    data = DataFolder(spark, data_dir)
    return sheets.compute_profitability(
        read_tagged_facts(data), tickers, data.companies
    )


def standardized_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the profitability sheet after normalizing spelling variants of core metric names."""
    data = DataFolder(spark, data_dir)
    facts = normalize_core_metric_names(data.facts, data.core_metrics)
    return sheets.compute_profitability(
        financials(facts, data.companies, data.core_metrics)
    )


def dashboard_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format display names, amounts and margins for the dashboard.

    Amounts are formatted like ``1,587 T`` and margins like ``45.0%``. Companies without an alias
    fall back to their ticker.
    """
    data = DataFolder(spark, data_dir)
    return sheets.labels(data.facts, data.aliases)


def dashboard_absences(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
) -> DataFrame:
    """List the line items missing from the dashboard per registered company, with the reason."""
    data = DataFolder(spark, data_dir)
    return sheets.find_missing_dashboard_items(
        read_reporting_view(data), data.registry, data.companies, start, end
    )


def profitability_by_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the profitability sheet for each recorded company filter."""
    data = DataFolder(spark, data_dir)
    return selections.compute_profitability_by_selection(
        data.read(SELECTIONS), read_reporting_view(data)
    )


def selection_max_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the axis maximum for each recorded selection of chart points.

    This is the highest net margin among the selected points, or a default if none has a margin.
    """
    data = DataFolder(spark, data_dir)
    return selections.axis_end(data.read(SELECTIONS), read_reporting_view(data))


def net_margin_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net margin by sector and year, by sector, by year and for the whole market.

    Each is a ratio of sums, so large companies carry more weight than in an average of margins.
    """
    data = DataFolder(spark, data_dir)
    return rollups.compute_net_margin_by_grain(data.facts, data.companies)


def sector_line_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly totals of non-core line items by sector."""
    data = DataFolder(spark, data_dir)
    return rollups.compute_sector_line_item_totals(
        read_reporting_view(data, Slices.of(data.facts, "ticker"))
    )


def core_metric_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the core metrics into columns, with one row per company and year."""
    return rollups.pivot_core_metrics(read_core_view(DataFolder(spark, data_dir)))


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sketch-based p10, p50 and p90 of each core metric by sector and year."""
    return rollups.compute_core_metric_quantiles(
        read_core_view(DataFolder(spark, data_dir))
    )
