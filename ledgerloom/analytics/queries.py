"""Financial analysis queries over a data folder."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.analytics import growth, history, ratios, sectors
from ledgerloom.runtime.scratch import new_scratch_path
from ledgerloom.schema import SELECTIONS, UPDATES
from ledgerloom.sources.data_folder import DataFolder
from ledgerloom.sources.stored_table import StoredTable


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute margins, returns, turnover and leverage for each company and period."""
    return ratios.compute_financial_ratios(DataFolder(spark, data_dir).facts)


def common_size_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Express each value as a share of its company's revenue or total assets.

    Balance sheet values are divided by assets and all others by revenue, which normalizes for
    company size.
    """
    return ratios.compute_common_size(DataFolder(spark, data_dir).facts)


def latest_balance_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's latest balance sheet as of each year-end from 2022 to 2025.

    This aligns companies with different fiscal year-ends; ``age_days`` measures staleness.
    """
    data = DataFolder(spark, data_dir)
    return ratios.get_balance_as_of(data.facts, data.companies)


def yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth for each company and line item."""
    return growth.yearly_growth(DataFolder(spark, data_dir).facts)


def steady_growers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies with consistent profits and revenue growth from 2022 to 2025."""
    return growth.find_profitable_growth_companies(DataFolder(spark, data_dir).facts)


def loss_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's streaks of consecutive loss years and whether it recovered.

    A year with no reported result ends a streak but does not count as a recovery.
    """
    return growth.find_loss_streaks(DataFolder(spark, data_dir).facts)


def sector_asset_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's share of total market assets and its concentration.

    ``size_multiple`` is the sector's mean assets per company divided by the mean of all other
    companies.
    """
    data = DataFolder(spark, data_dir)
    return sectors.compute_asset_dominance(data.facts, data.companies)


def sector_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five companies by revenue per sector and year, with their prior-year rank.

    Ties share a rank, so a group can have more than five rows.
    """
    data = DataFolder(spark, data_dir)
    return sectors.rank_sector_leaders(data.facts, data.companies)


def peer_margin_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each yearly net margin against its sector's median and distribution.

    ``percentile`` is the fraction of the other peers with a lower margin.
    """
    data = DataFolder(spark, data_dir)
    return sectors.benchmark_margins(data.facts, data.companies)


def fact_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 table of each fact's values and their validity intervals.

    Versions are ordered by fetch time, not arrival time. Reverting to an earlier value creates a
    new version.
    """
    versions = history.fact_versions(DataFolder(spark, data_dir).read(UPDATES))
    folder = output_dir or new_scratch_path(spark, "history")
    return StoredTable(spark, f"{folder}/fact_versions").replace(versions)


def point_in_time_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net margin that was available at the time of each selection.

    Uses only updates received by then, for the latest period with both revenue and net income.
    """
    data = DataFolder(spark, data_dir)
    return history.get_margin_at_selection(data.read(SELECTIONS), data.read(UPDATES))
