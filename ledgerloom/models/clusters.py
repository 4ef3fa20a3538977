"""Cluster companies into peer groups with k-means on profitability, leverage and asset turnover."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.measures import clip, ratio
from ledgerloom.operators.ordering import get_latest_per_key
from ledgerloom.reports.headlines import pivot_line_items_by_period
from ledgerloom.runtime.scratch import pin
from ledgerloom.schema import ASSETS, LIABILITIES, NET_INCOME, REVENUE

PROFILE_FEATURES = ("net_margin", "debt_to_assets", "asset_turnover")


def build_business_profiles(facts: DataFrame) -> DataFrame:
    """Compute ``PROFILE_FEATURES`` for each company's latest valid period, clipping outliers."""
    financials = pivot_line_items_by_period(
        facts,
        revenue=REVENUE,
        net_income=NET_INCOME,
        assets=ASSETS,
        liabilities=LIABILITIES,
    )
    valid_periods = financials.dropna().filter(
        (F.col("revenue") > 0) & (F.col("assets") > 0)
    )
    return get_latest_per_key(valid_periods, ["ticker"], ["period"]).select(
        "ticker",
        "period",
        clip(ratio("net_income", "revenue"), -1, 1).alias("net_margin"),
        clip(ratio("liabilities", "assets"), 0, 2).alias("debt_to_assets"),
        clip(ratio("revenue", "assets"), 0, 2).alias("asset_turnover"),
    )


def cluster_peers(facts: DataFrame, n_clusters: int = 6, seed: int = 0) -> DataFrame:
    """Add a ``cluster`` to :func:`build_business_profiles`, scaling features to unit variance."""
    profiles = pin(build_business_profiles(facts))
    stddevs = profiles.agg(*[F.stddev_pop(name) for name in PROFILE_FEATURES]).first()
    scaled = [
        F.col(name) / stddev
        for name, stddev in zip(PROFILE_FEATURES, stddevs)
        if stddev
    ]
    if not scaled:
        return profiles.withColumn("cluster", F.lit(0))
    features = profiles.withColumn("features", array_to_vector(F.array(*scaled)))
    kmeans = KMeans(
        k=n_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster"
    )
    return kmeans.fit(features).transform(features).drop("features")
