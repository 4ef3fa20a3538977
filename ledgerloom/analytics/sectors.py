"""Compare companies with their sector, and sectors with the market.

Sectors are skewed: one can hold a third of all companies. This module therefore avoids windows
over company rows partitioned by sector.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.measures import ratio, ratio_sort_key
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.ordering import with_rank
from ledgerloom.reports.headlines import (
    pivot_line_items_by_year,
    compute_yearly_results,
)
from ledgerloom.runtime.scratch import pin
from ledgerloom.schema import ASSETS, REVENUE

PEER_GROUP_KEY = ("sector", "year")


def with_known_sector(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``sector``, keeping only the companies that have one."""
    company_sectors = companies.filter(F.col("sector").isNotNull()).select(
        "ticker", "sector"
    )
    return lookup(df, company_sectors, ["ticker"])


def compute_asset_dominance(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute each sector's share of total assets, relative company size and concentration.

    ``concentration`` is the Herfindahl index: the sum of the companies' squared shares.
    """
    assets = pivot_line_items_by_year(facts, assets=ASSETS).filter(F.col("assets") > 0)
    sector_totals = (
        lookup(assets, companies, ["ticker"])
        .groupBy(*PEER_GROUP_KEY)
        .agg(
            F.count("*").alias("n_companies"),
            F.sum("assets").alias("total_assets"),
            F.sum(F.col("assets").cast("double") ** 2).alias("squares"),
        )
    )
    market_window = Window.partitionBy("year")
    sector_assets = F.col("total_assets")
    n_sector_companies = F.col("n_companies")
    market_assets = F.sum(sector_assets).over(market_window)
    n_other_companies = (
        F.sum(n_sector_companies).over(market_window) - n_sector_companies
    )
    other_mean_assets = ratio(market_assets - sector_assets, n_other_companies)
    concentration = F.least(
        F.col("squares") / sector_assets.cast("double") ** 2, F.lit(1.0)
    )
    return sector_totals.select(
        *PEER_GROUP_KEY,
        "n_companies",
        "total_assets",
        ratio(sector_assets, market_assets).alias("market_share"),
        ratio(ratio(sector_assets, n_sector_companies), other_mean_assets).alias(
            "size_multiple"
        ),
        concentration.alias("concentration"),
    )


def rank_sector_leaders(
    facts: DataFrame, companies: DataFrame, top: int = 5
) -> DataFrame:
    """Return the top companies by revenue per sector and year, with their prior-year rank."""
    revenues = pivot_line_items_by_year(facts, revenue=REVENUE).filter(
        F.col("revenue") > 0
    )
    revenues = with_known_sector(revenues, companies)
    ranked = pin(
        with_rank(revenues, PEER_GROUP_KEY, "revenue", "ticker", descending=True)
    )
    totals = ranked.groupBy(*PEER_GROUP_KEY).agg(
        F.sum("revenue").alias("sector_revenue")
    )
    prior_ranks = ranked.select(
        "ticker", (F.col("year") + 1).alias("year"), F.col("rank").alias("prior_rank")
    )
    leaders = ranked.filter(F.col("rank") <= top).join(
        prior_ranks, ["ticker", "year"], "left"
    )
    return lookup(leaders, totals, PEER_GROUP_KEY).select(
        *PEER_GROUP_KEY,
        "ticker",
        "revenue",
        F.col("rank").alias("revenue_rank"),
        ratio("revenue", "sector_revenue").alias("revenue_share"),
        "prior_rank",
    )


def benchmark_margins(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each yearly net margin with the exact sector median and its peer percentile rank."""
    margins = compute_yearly_results(facts).filter(
        (F.col("revenue") > 0) & F.col("net_income").isNotNull()
    )
    sort_key = ratio_sort_key(F.col("net_income"), F.col("revenue")).alias("order")
    margins = with_known_sector(
        margins.select("ticker", "year", "net_margin", sort_key), companies
    )
    ranked = pin(with_rank(margins, PEER_GROUP_KEY, "order", "ticker"))
    is_median_row = F.abs(2 * F.col("row_number") - F.col("group_size") - 1) <= 1
    medians = (
        ranked.filter(is_median_row)
        .groupBy(*PEER_GROUP_KEY)
        .agg(F.avg("net_margin").alias("peer_median"))
    )
    return lookup(ranked, medians, PEER_GROUP_KEY).select(
        "ticker",
        "year",
        "sector",
        "net_margin",
        F.col("group_size").alias("n_peers"),
        "peer_median",
        F.zeroifnull(ratio(F.col("rank") - 1, F.col("group_size") - 1)).alias(
            "percentile"
        ),
    )
