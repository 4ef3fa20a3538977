"""Properties of the physical plans that the library relies on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerloom.coverage.queries import rarest_line_items
from ledgerloom.operators.filters import MAX_FILTER_WORDS, sift
from ledgerloom.operators.joins import BROADCAST_ROWS, lookup, tiled_join
from ledgerloom.plans.queries import extract_run_report
from ledgerloom.quality.delivery import find_fact_key_violations
from ledgerloom.reports.queries import (
    core_metric_matrix,
    profitability_margin,
)
from ledgerloom.sources.data_folder import DataFolder
from tests.support import physical_plan, sample_data_dir, settings

LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture(autouse=True)
def unabridged_plans():
    with settings({"spark.sql.maxMetadataStringLength": "2000"}):
        yield


@pytest.fixture
def largest_exchange(capsys):
    """Provide a function that runs a query and returns its max shuffle or broadcast row count."""

    def measure(df) -> float:
        df.collect()
        df.explain("formatted")
        return max(
            map(float, re.findall(r"rowCount=([\d.E+]+)", capsys.readouterr().out))
        )

    return measure


def test_report_filters_are_pushed_down(spark, market):
    plan = physical_plan(profitability_margin(spark, market.path, ["AAA.XQ", "BBB.XQ"]))
    scan = next(
        line for line in plan.splitlines() if "financial_statements.parquet" in line
    )
    assert "In(line_item, [Net Income,Total Revenue])" in scan
    assert "In(ticker, [AAA.XQ,BBB.XQ])" in scan
    assert (
        "struct<ticker:string,line_item:string,period:date,value:decimal(28,6)>" in scan
    )
    assert "LeftOuter" not in plan


def test_core_metric_filter_is_pushed_down(spark, market):
    assert "In(line_item, [Net Income," in physical_plan(
        core_metric_matrix(spark, market.path)
    )


def test_extract_report_prunes_cells_column(spark, market):
    assert "cells" not in physical_plan(extract_run_report(spark, market.path))


def test_validating_small_delivery_does_not_shuffle_warehouse(spark, largest_exchange):
    data = DataFolder(spark, sample_data_dir("sf0.01"))
    delivery = data.raw.filter(F.col("ticker").startswith("B"))
    with settings(LARGE_SCALE_SETTINGS):
        max_exchange_rows = largest_exchange(
            find_fact_key_violations(delivery, data.facts)
        )
    assert 0 < max_exchange_rows < data.facts.count() / 10


def test_bloom_filter_stays_selective_at_load_factor_of_30_million_keys(spark):
    scale = 512
    keys_df = spark.range(30_000_000 // scale)
    unmatched_df = spark.range(-100_000, 0)
    assert (
        sift(
            unmatched_df, keys_df, ["id"], MAX_FILTER_WORDS // scale
        ).candidates.count()
        < 100
    )


def test_report_shuffles_only_aggregates_regardless_of_company_count(
    spark, largest_exchange
):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        margins = profitability_margin(spark, sample_data_dir("sf0.01"))
        assert largest_exchange(margins) < 1.1 * margins.count()


def test_fan_out_join_on_small_input_uses_all_partitions(spark):
    df = spark.range(500).selectExpr("id % 2 AS key", "xxhash64(id) AS a")
    joined = tiled_join(df.distinct(), df.withColumnRenamed("a", "b"), ["key"])
    assert joined.select(F.spark_partition_id()).distinct().count() == 8


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, how):
    skewed_key = (
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1_000).alias("key")
    )
    df = spark.range(60_000, numPartitions=8).select(
        skewed_key, F.xxhash64("id").alias("payload")
    )
    with settings(LARGE_SCALE_SETTINGS):
        joined = lookup(df, df.groupBy("key").count(), ["key"], how)
        result = joined.groupBy("key").agg(*[F.max(name) for name in joined.columns])
        assert len(result.collect()) == 1_001
        assert "skew=true" in physical_plan(result)


def test_lookup_broadcasts_only_tables_known_to_be_small(spark):
    def is_broadcast(table_rows):
        joined = lookup(spark.range(9), spark.range(9), ["id"], table_rows=table_rows)
        return "Broadcast" in physical_plan(joined)

    with settings(LARGE_SCALE_SETTINGS):
        assert is_broadcast(BROADCAST_ROWS)
        assert not is_broadcast(BROADCAST_ROWS + 1)
        assert not is_broadcast(None)
