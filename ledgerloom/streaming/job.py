"""Streaming job builders and sink tables with exactly-once micro-batch writes."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.joins import lookup
from ledgerloom.runtime.concurrency import run_concurrently
from ledgerloom.runtime.scratch import pin
from ledgerloom.runtime.settings import default_settings
from ledgerloom.sources.files import Location
from ledgerloom.sources.merge_rule import MergeRule
from ledgerloom.sources.stored_table import StoredTable

type Transform = Callable[[DataFrame], DataFrame]

# State is unbounded without a watermark, so keep it in RocksDB unless the session overrides this.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
BATCHES_PER_COMPACTION = 24
STATE_BUCKETS = 32


@dataclass(frozen=True)
class StreamJob:
    """A streaming source with its micro-batch handler and result reader.

    Checkpoints and tables are stored under ``folder``, so a job rebuilt with the same folder
    resumes where the last one stopped. ``result`` can be called at any time, from any session.
    """

    source: DataFrame
    folder: str
    handle_batch: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    prepare: Callable[[], None] = lambda: None

    def start(self, **trigger_options) -> StreamingQuery:
        """Start the job, passing ``trigger_options`` to ``DataStreamWriter.trigger``."""
        self.prepare()
        with default_settings(self.source.sparkSession, STATE_SETTINGS):
            return (
                self.source.writeStream.outputMode("update")
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .foreachBatch(self.handle_batch)
                .trigger(**trigger_options)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


def batch_label(batch_id: int) -> str:
    """Return the idempotency key that tables use to detect a replayed micro-batch."""
    return f"batch.{batch_id}"


class MergedTable:
    """A merge-on-read table that resolves to one row per key using a merge rule.

    Each batch is reduced by the rule and appended, so write cost depends only on the batch size.
    Readers merge the appended segments, and small segments are periodically compacted into one.
    """

    def __init__(
        self,
        template_df: DataFrame,
        path: str,
        rule: MergeRule,
        batches_per_compaction: int = BATCHES_PER_COMPACTION,
    ):
        self._table = StoredTable(
            template_df.sparkSession, path, dict(rule(template_df).dtypes), rule
        )
        self._rule = rule
        self._batches_per_compaction = batches_per_compaction

    def has_taken(self, label: str) -> bool:
        """Return whether the batch with this label has already been merged."""
        return self._table.has_taken(label)

    def merge(self, batch: DataFrame, label: str) -> None:
        """Merge a batch, skipping it if its label has already been committed."""
        if self.has_taken(label):
            return
        segments = self._table.data_paths()
        if len(segments) < self._batches_per_compaction:
            self._table.append(self._rule(batch), label)
        else:
            large_segments = self._large_pieces(segments)
            compacted = self._rule.across_writes(
                self._table.read(segments[len(large_segments) :]), then=batch
            )
            self._table.replace(compacted, label, keep=large_segments)

    def read(self) -> DataFrame:
        """Return the current merged rows."""
        return self._table.read()

    def read_around(self, keys: DataFrame) -> DataFrame:
        """Return the current merged rows of the buckets that ``keys`` map to."""
        return self._table.read_around(keys)

    def _large_pieces(self, segments: list[str]) -> list[str]:
        """Return the leading segments that are each over twice the size of all newer ones combined.

        Excluding them from compaction keeps write amplification logarithmic in the table size.
        """
        sizes = [Location(self._table.spark, path).size() for path in segments]
        n_large = 0
        while n_large < len(segments) - 1 and sizes[n_large] > 2 * sum(
            sizes[n_large + 1 :]
        ):
            n_large += 1
        return segments[:n_large]


def build_merge_rule(
    keys: Sequence[str], **aggregates: Callable[[str], Column]
) -> MergeRule:
    """Build a merge rule that applies ``F.sum``, ``F.min`` or ``F.max`` to each named column."""
    return MergeRule(
        keys, aggregates={name: func.__name__ for name, func in aggregates.items()}
    )


def build_merge_job(
    source: DataFrame,
    folder: str,
    rule: MergeRule,
    build_result: Transform = lambda df: df,
) -> StreamJob:
    """Build a job that merges a stream into one table and applies ``build_result`` on read."""
    table = MergedTable(source, f"{folder}/table", rule)

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has_taken(batch_label(batch_id)):
            # A replayed batch still has to run, or the state store would not advance.
            batch.write.format("noop").mode("append").save()
        else:
            table.merge(batch, batch_label(batch_id))

    return StreamJob(source, folder, handle_batch, lambda: build_result(table.read()))


def build_reporting_job(
    source: DataFrame,
    folder: str,
    initial_state: DataFrame,
    rule: MergeRule,
    summarise: Transform,
    report_key: Sequence[str],
) -> StreamJob:
    """Build a job that maintains the ``report`` table as a summary of the ``state`` table.

    The state is seeded with ``initial_state``, and the stream is merged into it using ``rule``.
    Each batch reads only the affected buckets and upserts only the report rows for its own keys.
    """
    state = MergedTable(initial_state, f"{folder}/state", rule)
    report = MergedTable(
        summarise(initial_state), f"{folder}/report", MergeRule(report_key)
    )

    def seed_tables() -> None:
        state.merge(initial_state, "initial")
        report.merge(summarise(state.read()), "initial")

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        batch = pin(batch)
        state.merge(batch, batch_label(batch_id))
        keys = batch.select(*rule.bucket_by).distinct()
        affected_rows = lookup(
            state.read_around(keys), keys, rule.bucket_by, "left_semi"
        )
        report.merge(summarise(affected_rows), batch_label(batch_id))

    return StreamJob(source, folder, handle_batch, report.read, seed_tables)


def build_routing_job(
    source: DataFrame,
    folder: str,
    validate: Transform,
    routes: Mapping[str, Transform],
    build_result: Callable[[Mapping[str, DataFrame]], DataFrame],
) -> StreamJob:
    """Build a job that validates each batch once and appends each route's output to its table."""
    template_df = validate(source)
    tables = {
        name: MergedTable(route(template_df), f"{folder}/{name}", MergeRule())
        for name, route in routes.items()
    }

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        screened = pin(validate(batch))
        label = batch_label(batch_id)
        append_tasks = {
            name: partial(table.merge, routes[name](screened), label)
            for name, table in tables.items()
        }
        run_concurrently(append_tasks)

    def read_result() -> DataFrame:
        return build_result({name: table.read() for name, table in tables.items()})

    return StreamJob(source, folder, handle_batch, read_result)
