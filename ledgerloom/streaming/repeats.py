"""Streaming deduplication that tolerates late data and skewed keys.

Streaming ``dropDuplicates`` shuffles all duplicates of a key to one task. Partial aggregation
reduces them before the shuffle, so this module aggregates by key instead and treats a key as new if
it has appeared in only one micro-batch.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.runtime.literals import create_literal_df
from ledgerloom.runtime.scratch import pin
from ledgerloom.streaming.job import StreamJob


def track_seen_keys(
    stream: DataFrame, key_columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each micro-batch's keys with an ``is_new`` flag and their cumulative aggregates."""
    is_new = F.min("_batch_time") == F.max("_batch_time")
    timestamped = stream.withColumn("_batch_time", F.current_timestamp())
    return timestamped.groupBy(*key_columns).agg(is_new.alias("is_new"), *aggregates)


def with_deduplication(id_column: str, job: StreamJob) -> StreamJob:
    """Wrap a job so that its input is deduplicated on ``id_column`` across micro-batches.

    Each record is delivered only in the first batch that contains its id. The state store tracks
    only ids, not full records.
    """
    spark = job.source.sparkSession

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        # Stateful streaming disables adaptive query execution, so skewed joins would not be split.
        # The union with an empty DataFrame rebinds the batch to the job's own session.
        batch = create_literal_df(spark, dict(batch.dtypes)).union(pin(batch))
        records = (
            batch.filter(F.col("is_new").isNull())
            .drop("is_new")
            .dropDuplicates([id_column])
        )
        job.handle_batch(
            records.join(batch.filter("is_new"), id_column, "left_semi"), batch_id
        )

    source = job.source.unionByName(
        track_seen_keys(job.source, [id_column]), allowMissingColumns=True
    )
    return replace(job, source=source, handle_batch=handle_batch)
