"""Jobs that monitor the update feed: new line items, statement completion and fetch sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.measures import seconds_between
from ledgerloom.schema import ITEM_KEY, SERIES_KEY, STATEMENT_TYPES, UPDATE_ORDER
from ledgerloom.sources.merge_rule import MergeRule
from ledgerloom.streaming.job import (
    STATE_BUCKETS,
    StreamJob,
    build_merge_rule,
    build_merge_job,
    build_reporting_job,
)
from ledgerloom.streaming.repeats import with_deduplication, track_seen_keys

SESSION_GAP_MINUTES = 30


def build_coverage_job(
    updates: DataFrame, facts: DataFrame, folder: str, n_buckets: int = STATE_BUCKETS
) -> StreamJob:
    """Build a job that maintains company counts per line item in the ``report`` table.

    A line item is flagged as new if it was absent from ``facts`` when the job first started.
    ``facts`` is not read again on later runs.
    """
    first_update = F.min(F.struct(*UPDATE_ORDER, "ticker")).alias("first")
    item_updates = track_seen_keys(
        updates.dropna(subset=list(SERIES_KEY)), SERIES_KEY, first_update
    ).select(
        *ITEM_KEY,
        F.col("is_new").cast("bigint").alias("n_companies"),
        "first",
        F.lit(True).alias("is_new"),
    )
    known_items = facts.select(
        *ITEM_KEY,
        F.lit(0).cast("bigint").alias("n_companies"),
        F.lit(None).cast(dict(item_updates.dtypes)["first"]).alias("first"),
        F.lit(False).alias("is_new"),
    )

    def summarise_coverage(items: DataFrame) -> DataFrame:
        return items.filter(F.col("n_companies") > 0).select(
            *ITEM_KEY,
            "n_companies",
            F.col("first.fetched_at").alias("first_seen"),
            F.col("first.ticker").alias("first_ticker"),
            "is_new",
        )

    aggregates = {"n_companies": "sum", "first": "min", "is_new": "min"}
    rule = MergeRule(
        ITEM_KEY, aggregates=aggregates, bucket_by=ITEM_KEY, buckets=n_buckets
    )
    return build_reporting_job(
        item_updates, folder, known_items, rule, summarise_coverage, ITEM_KEY
    )


def build_completion_job(updates: DataFrame, folder: str) -> StreamJob:
    """Build a job that tracks statement arrival times per company and period.

    It records when each statement type was first received and when all three were available.
    """
    arrival_columns = {
        f"{statement_type}_at": F.when(
            F.col("statement_type") == statement_type, F.col("received_at")
        )
        for statement_type in STATEMENT_TYPES
    }
    valid_updates = updates.dropna(subset=["ticker", "period", "value"])
    valid_updates = valid_updates.filter(F.col("statement_type").isin(*STATEMENT_TYPES))

    def add_completion_columns(periods: DataFrame) -> DataFrame:
        all_arrived = F.least(*[F.col(name).isNotNull() for name in arrival_columns])
        completed = periods.withColumn(
            "completed_at", F.when(all_arrived, F.greatest(*arrival_columns))
        )
        wait_seconds = seconds_between(F.least(*arrival_columns), "completed_at")
        return completed.withColumn("wait_seconds", wait_seconds)

    return build_merge_job(
        valid_updates.withColumns(arrival_columns).select(
            "ticker", "period", *arrival_columns
        ),
        folder,
        build_merge_rule(["ticker", "period"], **dict.fromkeys(arrival_columns, F.min)),
        add_completion_columns,
    )


def build_sessionization_job(
    updates: DataFrame, folder: str, gap_minutes: int = SESSION_GAP_MINUTES
) -> StreamJob:
    """Build a job that splits each company's updates into sessions at gaps over ``gap_minutes``.

    Updates are pre-aggregated into tumbling windows as long as the gap, so no window spans two
    sessions. Windows are merged into sessions on read. This lets a late update bridge two sessions,
    and a continuously fetched company needs only one row per window.
    """
    count_columns = {
        "n_updates": F.lit(1).cast("bigint"),
        **{
            f"n_{statement_type}": F.col("statement_type")
            .eqNullSafe(statement_type)
            .cast("bigint")
            for statement_type in STATEMENT_TYPES
        },
    }
    aggregates = {"first_at": F.min, "last_at": F.max}
    aggregates |= dict.fromkeys(count_columns, F.sum) | {"max_delay_seconds": F.max}
    update_metrics = updates.filter(F.col("ticker").isNotNull()).select(
        "update_id",
        "ticker",
        F.window("fetched_at", f"{gap_minutes} minutes").start.alias("slot"),
        F.col("fetched_at").alias("first_at"),
        F.col("fetched_at").alias("last_at"),
        *[count.alias(name) for name, count in count_columns.items()],
        seconds_between("fetched_at", "received_at").alias("max_delay_seconds"),
    )

    def sessionize(windowed_metrics: DataFrame) -> DataFrame:
        ticker_window = Window.partitionBy("ticker").orderBy("slot")
        gap_micros = F.unix_micros("first_at") - F.unix_micros(
            F.lag("last_at").over(ticker_window)
        )
        session_id = F.count_if(F.col("pause") > gap_minutes * 60_000_000).over(
            ticker_window
        )
        sessionized = windowed_metrics.withColumn("pause", gap_micros).withColumn(
            "run", session_id
        )
        return build_merge_rule(["ticker", "run"], **aggregates)(sessionized).drop(
            "run"
        )

    rule = build_merge_rule(["ticker", "slot"], **aggregates)
    return with_deduplication(
        "update_id", build_merge_job(update_metrics, folder, rule, sessionize)
    )
