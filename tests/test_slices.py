"""Test shuffle row counts and task counts for the large jobs."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerloom.analytics.queries import yearly_growth
from ledgerloom.coverage.queries import synonym_line_items
from ledgerloom.models import anomalies
from ledgerloom.operators import joins, slices
from ledgerloom.quality.queries import reconcile_with_filings
from ledgerloom.reports.queries import sector_line_item_totals
from ledgerloom.sources.data_folder import DataFolder
from ledgerloom.sources.wide_files import read_wide_files, write_wide_files
from tests.support import to_multiset, physical_plan, sample_data_dir, settings


@pytest.fixture
def data(spark) -> DataFolder:
    return DataFolder(spark, sample_data_dir("sf0.01"))


@pytest.fixture
def shuffles(spark, capsys, monkeypatch):
    """Provide a job runner that returns row and task counts per shuffle, including checkpoints."""
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    checkpointed_dfs = []
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )

    def measure(job) -> list[tuple[float, int]]:
        checkpointed_dfs.clear()
        with settings({"spark.sql.autoBroadcastJoinThreshold": "1k"}):
            result = job()
            result.collect()
        shuffle_stats = []
        for df in (*checkpointed_dfs, result):
            df.explain("formatted")
            plan = capsys.readouterr().out
            task_counts = dict(
                re.findall(
                    r"\((\d+)\) Exchange\n.*\nArguments: .*, (\d+)\), [A-Z]", plan
                )
            )
            stages = re.findall(
                r"ShuffleQueryStage.*rowCount=([\d.E+]+).*\n.* \((\d+)\)", plan
            )
            shuffle_stats += [
                (float(n_rows), int(task_counts.get(node_id, 1)))
                for n_rows, node_id in stages
            ]
        return shuffle_stats

    return measure


def test_salted_join_splits_hot_key_and_matches_plain_join(spark, monkeypatch):
    monkeypatch.setattr(slices, "ROWS_PER_SLICE", 50)
    skewed_df = spark.range(900).selectExpr(
        "nullif(if(id < 600, 1, id % 9), 0) k", "id % 4 part", "id"
    )
    lookup_df = spark.range(30).selectExpr(
        "nullif(id % 7, 0) k", "nullif(id % 3, 0) part", "id label"
    )
    salting = slices.Slices.of(skewed_df, "k")
    joined = salting.attach(salting.deal(skewed_df, "id"), lookup_df, ["part"]).drop(
        slices.SLICE_COLUMN
    )
    assert to_multiset(joined) == to_multiset(
        skewed_df.join(lookup_df, ["k", "part"], "left")
    )
    assert not re.search(r"hashpartitioning\([^)]*part#", physical_plan(joined))
    assert joined.filter("k = 1").select(F.spark_partition_id()).distinct().count() > 1


def test_reconciliation_shuffles_facts_once(spark, data, shuffles):
    shuffle_stats = shuffles(lambda: reconcile_with_filings(spark, data.path))
    n_facts = data.facts.count()
    assert sum(n_rows > n_facts / 4 for n_rows, _ in shuffle_stats) == 1


def test_scoring_shuffles_facts_once_regardless_of_baseline_count(
    data, shuffles, monkeypatch
):
    def compute_scores():
        scored = anomalies.score_statements(data.facts, data.companies)
        return scored.select(
            "ticker", "statement_type", "period", "n_figures", F.round("score", 5)
        )

    expected = to_multiset(compute_scores())
    n_facts = data.facts.count()
    for module in (anomalies, joins):
        monkeypatch.setattr(module, "BROADCAST_ROWS", 3_000, raising=False)
    assert sum(n_rows > n_facts / 2 for n_rows, _ in shuffles(compute_scores)) == 1
    assert to_multiset(compute_scores()) == expected


def test_synonym_search_parallelism_scales_with_fact_count(
    spark, data, shuffles, monkeypatch
):
    monkeypatch.setattr(slices, "ROWS_PER_TASK", 2_000)
    n_rows, n_tasks = max(shuffles(lambda: synonym_line_items(spark, data.path)))
    assert n_rows / n_tasks <= 2_000


def test_yearly_growth_parallelism_scales_with_fact_count(
    spark, data, shuffles, monkeypatch
):
    monkeypatch.setattr(slices, "ROWS_PER_TASK", 2_000)
    n_rows, n_tasks = max(shuffles(lambda: yearly_growth(spark, data.path)))
    assert n_rows / n_tasks <= 2_000


def test_reading_back_wide_files_does_not_shuffle_data_rows(
    spark, data, shuffles, tmp_path
):
    write_wide_files(data.facts, f"{tmp_path}/wide")
    shuffle_stats = shuffles(lambda: read_wide_files(spark, f"{tmp_path}/wide"))
    assert max(shuffle_stats)[0] <= len(list(tmp_path.glob("wide/*/part-*")))


def test_sector_totals_parallelism_scales_with_fact_count(
    spark, data, shuffles, monkeypatch
):
    monkeypatch.setattr(slices, "ROWS_PER_TASK", 2_000)
    n_rows, n_tasks = max(shuffles(lambda: sector_line_item_totals(spark, data.path)))
    assert n_rows / n_tasks <= 2_000
