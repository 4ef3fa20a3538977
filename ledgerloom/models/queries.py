"""Entry points for running the statistical models against a data folder."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.models import (
    anomalies,
    clusters,
    core_mappings,
    forecasts,
    sector_labels,
)
from ledgerloom.models.revenue_index import revenue_index
from ledgerloom.sources.data_folder import DataFolder


def like_for_like_revenue_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's revenue trend, controlling for which companies report each year."""
    data = DataFolder(spark, data_dir)
    return revenue_index(data.facts, data.companies)


def peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into six peer groups by margin, leverage and asset turnover."""
    return clusters.cluster_peers(DataFolder(spark, data_dir).facts)


def predict_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each company's sector from its statements and return it with the stored label.

    Predictions can be used to impute missing labels and flag potentially incorrect ones.
    """
    data = DataFolder(spark, data_dir)
    return sector_labels.predict_sectors(data.facts, data.companies)


def forecast_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 2025 revenue from prior years and return it with the actual revenue."""
    return forecasts.forecast_revenue(DataFolder(spark, data_dir).facts)


def predict_next_year_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the 2025 loss probability from prior years and return it with the actual outcome."""
    return forecasts.predict_loss(DataFolder(spark, data_dir).facts)


def suggest_core_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely line item for each core metric a company doesn't report by name."""
    data = DataFolder(spark, data_dir)
    return core_mappings.suggest_mappings(data.facts, data.core_metrics)


def score_unusual_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all statements by descending anomaly score, each with its most anomalous figure."""
    data = DataFolder(spark, data_dir)
    return anomalies.score_statements(data.facts, data.companies)
