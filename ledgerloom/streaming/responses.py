"""Streaming jobs for provider responses, deduplicated on ``response_id``."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.measures import ratio
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.reshape import cell_count, unpivot_matrix
from ledgerloom.schema import STATEMENT_TYPES
from ledgerloom.streaming.job import (
    StreamJob,
    build_merge_rule,
    build_merge_job,
    build_routing_job,
)
from ledgerloom.streaming.repeats import with_deduplication


def build_extract_job(
    responses: DataFrame, registry: DataFrame, folder: str
) -> StreamJob:
    """Build a job that appends valid responses, in long format, to one table per statement type.

    Rejected responses are written unchanged to the ``set_aside`` table, with a ``reason``.
    """
    rejection_reason = (
        F.when(F.col("error").isNotNull(), "error")
        .when(F.col("company_name").isNull(), "unregistered")
        .when(~F.col("statement_type").isin(*STATEMENT_TYPES), "unknown_type")
        .when(cell_count() == 0, "empty")
    )

    def validate(batch: DataFrame) -> DataFrame:
        return lookup(batch, registry, ["ticker"], "left").withColumn(
            "reason", rejection_reason
        )

    routes = {
        statement_type: partial(_unpivot_valid_responses, statement_type=statement_type)
        for statement_type in STATEMENT_TYPES
    }
    routes["set_aside"] = lambda screened: screened.filter(F.col("reason").isNotNull())

    def union_statements(tables: dict[str, DataFrame]) -> DataFrame:
        return reduce(
            DataFrame.unionByName,
            [tables[statement_type] for statement_type in STATEMENT_TYPES],
        )

    return with_deduplication(
        "response_id",
        build_routing_job(responses, folder, validate, routes, union_statements),
    )


def _unpivot_valid_responses(screened: DataFrame, statement_type: str) -> DataFrame:
    valid_responses = screened.filter(
        F.col("reason").isNull() & (F.col("statement_type") == statement_type)
    )
    statement_columns = ["ticker", "company_name", "statement_type"]
    return unpivot_matrix(valid_responses, ["response_id", *statement_columns]).select(
        "response_id",
        "line_no",
        "period_no",
        *statement_columns,
        "line_item",
        "period",
        "value"
    )


def build_fetch_health_job(responses: DataFrame, folder: str) -> StreamJob:
    """Build a job that counts total, failed and empty responses per UTC hour of fetch time."""
    is_error = F.col("error").isNotNull()
    response_metrics = responses.select(
        "response_id",
        F.window("fetched_at", "1 hour").start.alias("hour_start"),
        F.lit(1).cast("bigint").alias("n_responses"),
        is_error.cast("bigint").alias("n_errors"),
        (~is_error & (cell_count() == 0)).cast("bigint").alias("n_empty"),
    )
    job = build_merge_job(
        response_metrics,
        folder,
        build_merge_rule(
            ["hour_start"], n_responses=F.sum, n_errors=F.sum, n_empty=F.sum
        ),
        lambda hourly_counts: hourly_counts.withColumn(
            "error_rate", ratio("n_errors", "n_responses")
        ),
    )
    return with_deduplication("response_id", job)
