"""Entry points for running the streaming jobs on a data folder.

Each call processes all available data and returns the cumulative result. A later call with the same
``output_dir`` resumes from the checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.runtime.scratch import new_scratch_path
from ledgerloom.schema import RESPONSES, UPDATES
from ledgerloom.sources.data_folder import DataFolder
from ledgerloom.streaming import facts, monitors, responses


def _resolve_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[DataFolder, str]:
    return DataFolder(spark, data_dir), output_dir or new_scratch_path(spark, "stream")


def stream_extract_statements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all valid responses received so far in long format.

    Unlike the batch extract, this keeps every response rather than only the latest, and writes one
    table per statement type.
    """
    data, folder = _resolve_folders(spark, data_dir, output_dir)
    return responses.build_extract_job(
        data.stream(RESPONSES), data.registry, folder
    ).catch_up()


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the provider's hourly error rate and empty response count.

    Responses are grouped by the UTC hour of their fetch time, however late they arrive.
    """
    data, folder = _resolve_folders(spark, data_dir, output_dir)
    return responses.build_fetch_health_job(data.stream(RESPONSES), folder).catch_up()


def stream_validate_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route updates to the accepted, quarantined or unreported table and return their verdicts."""
    data, folder = _resolve_folders(spark, data_dir, output_dir)
    job = facts.build_validation_job(
        data.stream(UPDATES), data.companies, data.core_metrics, folder
    )
    return job.catch_up()


def stream_upsert_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert updates from the feed and return the latest value of each fact.

    Late updates with an older fetch time and updates with a null value never overwrite a fact.
    """
    data, folder = _resolve_folders(spark, data_dir, output_dir)
    return facts.build_current_facts_job(data.stream(UPDATES), folder).catch_up()


def stream_net_margin(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return yearly net margins from the stored facts with the feed's restatements applied."""
    data, folder = _resolve_folders(spark, data_dir, output_dir)
    return facts.build_net_margin_job(
        data.stream(UPDATES), data.facts, data.companies, folder
    ).catch_up()


def stream_line_item_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the company count, first ticker and ``is_new`` flag for each line item in the feed."""
    data, folder = _resolve_folders(spark, data_dir, output_dir)
    return monitors.build_coverage_job(
        data.stream(UPDATES), data.facts, folder
    ).catch_up()


def stream_statement_completion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return statement arrival times and time to completion for each company and period."""
    data, folder = _resolve_folders(spark, data_dir, output_dir)
    return monitors.build_completion_job(data.stream(UPDATES), folder).catch_up()


def stream_fetch_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each company's fetch sessions with their update counts and maximum delivery delay.

    A gap of more than 30 minutes ends a session, unless a late update bridges it.
    """
    data, folder = _resolve_folders(spark, data_dir, output_dir)
    return monitors.build_sessionization_job(data.stream(UPDATES), folder).catch_up()
