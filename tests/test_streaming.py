"""Test that streaming results are independent of arrival order, batching, restarts and replays."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerloom.query_index import all_queries, load_query_sql
from ledgerloom.schema import RESPONSES, REVENUE, UPDATES
from ledgerloom.sources.data_folder import DataFolder
from ledgerloom.sources.merge_rule import MergeRule
from ledgerloom.sources.stored_table import StoredTable
from ledgerloom.streaming import job, queries
from ledgerloom.streaming.job import MergedTable, StreamJob, build_merge_rule
from ledgerloom.streaming.monitors import build_sessionization_job
from tests.support import (
    amount,
    assert_matches_sql,
    at,
    to_multiset,
    make_df,
    write_table,
    year_end,
)

STREAMING_QUERIES = {
    name: query for name, query in all_queries().items() if name.startswith("stream_")
}
SOURCE_FILES = (f"{RESPONSES.name}.parquet", f"{UPDATES.name}.parquet")
RESULT_TABLES = {
    "stream_upsert_facts": "table",
    "stream_net_margin": "report",
    "stream_line_item_coverage": "report",
}


def write_input_batch(source: Path, target: Path, batch_index: int) -> None:
    """Write one of two random, overlapping batches of each source table."""
    for name in SOURCE_FILES:
        table = pq.read_table(source / name)
        shuffled_indices = random.Random(5).sample(range(len(table)), len(table))
        row_indices = (
            shuffled_indices[len(table) // 3 :]
            if batch_index
            else shuffled_indices[: len(table) // 2]
        )
        (target / name).mkdir(exist_ok=True)
        pq.write_table(
            table.take(row_indices), target / name / f"{batch_index}.parquet"
        )


def inject_failure_before_commit(monkeypatch) -> None:
    """Make a micro-batch fail after writing its output but before Spark commits it."""
    original_init = StreamJob.__init__

    def patched_init(self, source, folder, handle_batch, *args, **kwargs):
        def handle_batch_then_fail(batch, batch_id):
            handle_batch(batch, batch_id)
            raise InterruptedError

        original_init(self, source, folder, handle_batch_then_fail, *args, **kwargs)

    monkeypatch.setattr(StreamJob, "__init__", patched_init)


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_result_is_correct_after_reordering_duplicates_and_restart(
    spark, awkward, tmp_path, monkeypatch, name
):
    source = Path(awkward.path)
    output = str(tmp_path / "output")
    for table_path in source.iterdir():
        if table_path.name not in SOURCE_FILES:
            (tmp_path / table_path.name).symlink_to(table_path)
    write_input_batch(source, tmp_path, 0)
    inject_failure_before_commit(monkeypatch)
    with pytest.raises(Exception, match="InterruptedError"):
        STREAMING_QUERIES[name](spark, str(tmp_path), output)
    monkeypatch.undo()
    write_input_batch(source, tmp_path, 1)
    result = STREAMING_QUERIES[name](spark, str(tmp_path), output)
    assert_matches_sql(
        result.toArrow(), load_query_sql(STREAMING_QUERIES[name]), awkward.path
    )
    if name in RESULT_TABLES:
        reloaded_df = StoredTable(spark, f"{output}/{RESULT_TABLES[name]}").read()
        assert_matches_sql(
            reloaded_df.toArrow(), load_query_sql(STREAMING_QUERIES[name]), awkward.path
        )


def test_single_company_batch_reads_one_bucket_and_writes_only_its_rows(
    spark, market, tmp_path, monkeypatch
):
    for table_path in Path(market.path).iterdir():
        (tmp_path / table_path.name).symlink_to(table_path)
    update = (1, "AAA.XQ", "income", REVENUE, year_end(2025), amount(108), at(0), at(0))
    write_table(tmp_path / SOURCE_FILES[1] / "0.parquet", [update], UPDATES.ddl)
    scanned_buckets = set()
    original_read_around = StoredTable.read_around

    def spy_read_around(self, keys):
        df = original_read_around(self, keys)
        scanned_buckets.update(Path(file).parent.name for file in df.inputFiles())
        return df

    monkeypatch.setattr(StoredTable, "read_around", spy_read_around)
    margins = queries.stream_net_margin(spark, str(tmp_path), f"{tmp_path}/output")
    assert ("AAA.XQ", 2025, 108, 54, 0.5) in to_multiset(
        margins
    ) and margins.count() == 6
    assert (
        len(scanned_buckets)
        == 1
        < len({path.name for path in tmp_path.glob("output/state/*/bucket=*")})
    )
    report = StoredTable(spark, f"{tmp_path}/output/report")
    assert to_multiset(report.read(report.data_paths()[1:]).select("ticker")) == {
        ("AAA.XQ",): 2
    }


def test_late_update_merges_two_sessions_in_running_query(spark, tmp_path):
    def write_updates(*minutes):
        rows = [(m, "A", "income", None, None, None, at(m), at(100)) for m in minutes]
        write_table(tmp_path / "draft", rows, UPDATES.ddl)
        (tmp_path / "draft").rename(
            tmp_path / SOURCE_FILES[1] / f"{minutes[0]}.parquet"
        )

    (tmp_path / SOURCE_FILES[1]).mkdir()
    session_job = build_sessionization_job(
        DataFolder(spark, str(tmp_path)).stream(UPDATES), f"{tmp_path}/output"
    )
    assert session_job.result().isEmpty()
    query = session_job.start(processingTime="0 seconds")
    try:
        write_updates(0, 60)
        query.processAllAvailable()
        assert session_job.result().count() == 2
        write_updates(30, 60)
        query.processAllAvailable()
        assert to_multiset(
            session_job.result().select("n_updates", "max_delay_seconds")
        ) == to_multiset([(3, 6_000)])
    finally:
        query.stop()
    assert not any(spark.conf.get(name, None) for name in job.STATE_SETTINGS)


def test_invalid_responses_are_quarantined_with_reason(spark, awkward, tmp_path):
    queries.stream_extract_statements(spark, awkward.path, str(tmp_path))
    quarantined_df = (
        StoredTable(spark, f"{tmp_path}/set_aside").read().filter("response_id < 0")
    )
    assert to_multiset(quarantined_df.select("response_id", "reason")) == to_multiset(
        [*[(n, "error") for n in (-2, -4, -6, -7)], (-3, "empty"), (-10, "empty")]
        + [(-9, "unregistered")]
    )


def test_compaction_preserves_totals_and_merge_idempotency(spark, tmp_path):
    batch = make_df([("a", 1), ("a", 2), ("b", 5)], "key string, total bigint")
    table = MergedTable(batch, str(tmp_path), build_merge_rule(["key"], total=F.sum), 2)
    for label in ("1", "2", "3", "3", "1", "4"):
        table.merge(batch, label)
    assert to_multiset(table.read()) == to_multiset([("a", 12), ("b", 20)])
    assert len(StoredTable(spark, str(tmp_path)).current_writes()) == 2


def test_compaction_does_not_rewrite_large_old_segment(spark, tmp_path):
    large_df = spark.range(20_000).select(
        F.col("id").alias("key"), F.lit(1).alias("total")
    )
    table = MergedTable(
        large_df, str(tmp_path), build_merge_rule(["key"], total=F.sum), 3
    )
    table.merge(large_df, "large")
    for label in "12345":
        table.merge(large_df.filter("key = 7"), label)
    assert dict(table.read().groupBy("total").count().collect()) == {1: 19_999, 6: 1}
    segment_paths = StoredTable(spark, str(tmp_path)).data_paths()
    assert len(segment_paths) == 2 and segment_paths[0].endswith("-append-large")


def test_upsert_keeps_latest_value_per_key_across_compactions(spark, tmp_path):
    def make_batch(*rows):
        return make_df(rows, "key string, value int")

    rule = MergeRule(["key"], bucket_by=["key"], buckets=4)
    table = MergedTable(make_batch(), str(tmp_path), rule, 2)
    for label, rows in enumerate(
        [[], [("a", 9), ("b", 9)], [("a", 5), ("c", 5)], [("c", 1)]]
    ):
        table.merge(make_batch(*rows), str(label))
        assert StoredTable(spark, str(tmp_path)).read().columns == ["key", "value"]
    assert dict(StoredTable(spark, str(tmp_path)).read().collect()) == {
        "a": 5,
        "b": 9,
        "c": 1,
    }
    incompatible_rule = MergeRule(["key"], bucket_by=["key"], buckets=8)
    with pytest.raises(ValueError, match="4 buckets"):
        MergedTable(make_batch(), str(tmp_path), incompatible_rule).merge(
            make_batch(("a", 0)), "late"
        )


def test_compaction_without_merge_key_preserves_all_rows(spark, tmp_path):
    table = MergedTable(spark.range(2), str(tmp_path), MergeRule(), 2)
    for label in "123":
        table.merge(spark.range(2), label)
    assert to_multiset(table.read()) == {(0,): 3, (1,): 3}
    assert len(StoredTable(spark, str(tmp_path)).data_paths()) == 1
