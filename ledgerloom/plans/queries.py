"""Batch jobs that run against a data folder.

The data folder is read-only. Each job writes to ``output_dir``, which defaults to a new scratch
directory, and returns its main result.
"""

import uuid
from collections.abc import Sequence
from contextlib import nullcontext
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans import archive, extract, merge
from ledgerloom.plans.audit import run_audit
from ledgerloom.plans.end_to_end import rebuild_from_responses
from ledgerloom.plans.load import REJECTED_ROWS, DeliveryLoad
from ledgerloom.plans.refetch import update_and_publish
from ledgerloom.plans.strict import append_valid_batches
from ledgerloom.reports.sheets import DEFAULT_END, DEFAULT_START, MARK_COLUMNS
from ledgerloom.reports.view import read_core_view, read_reporting_view
from ledgerloom.runtime.scratch import pin, new_scratch_path
from ledgerloom.schema import INCOME, RESPONSES, UPDATES
from ledgerloom.sources.catalog import CatalogSchema
from ledgerloom.sources.data_folder import DataFolder
from ledgerloom.sources.raw_files import read_delivery, write_delivery
from ledgerloom.sources.warehouse import Warehouse


def _open_warehouse(data: DataFolder, output_dir: str | None, copy: bool) -> Warehouse:
    """Open the warehouse at ``output_dir``, seeding a new one from ``data`` if ``copy`` is set."""
    output_path = output_dir or new_scratch_path(data.spark, "warehouse")
    return Warehouse.open(data.spark, output_path, copy_of=data if copy else None)


def _run_delivery_load(
    data: DataFolder, warehouse: Warehouse, stop_after: str | None = None
) -> DeliveryLoad:
    load = DeliveryLoad(warehouse, data.delivery, data.sector_map, data.core_metrics)
    load.run(stop_after)
    return load


def extract_statements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each registered company's latest statements as long-format CSV and return the rows.

    Rows with empty values are retained. If a company's latest response for any statement type is an
    error, the company is skipped to avoid a partial load and is reported in ``extract_report``.
    """
    data = DataFolder(spark, data_dir)
    output_path = output_dir or new_scratch_path(spark, "raw")
    return extract.run_extract(data.read(RESPONSES), data.registry, output_path).rows


def extract_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract outcome for each registered company without reshaping its statements.

    ``status`` is ``error`` if any of the latest responses failed, ``no_data`` if all three are
    empty, and ``ok`` otherwise.
    """
    data = DataFolder(spark, data_dir)
    responses = data.read(RESPONSES)
    registry = data.registry
    return extract.build_run_report(
        extract.get_latest_statements(responses, registry, with_cells=False)
    )


def failed_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registered companies to retry because their fetch failed or returned no data."""
    failed = extract_run_report(spark, data_dir).filter(F.col("status") != "ok")
    return failed.select("ticker", F.col("status").alias("reason"), "error")


def raw_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw statements to CSV and read them back.

    All fields are preserved, except that CSV does not distinguish empty strings from nulls.
    """
    statements = DataFolder(spark, data_dir).delivery.statements
    paths = write_delivery(statements, output_dir or new_scratch_path(spark, "raw"))
    return read_delivery(spark, paths).rows()


def audit_line_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full line-item audit of the raw statements and return its summary.

    Run before a load to see which line items are comparable across companies and which dashboard
    metrics have no similarly named line item.
    """
    output_path = output_dir or new_scratch_path(spark, "audit")
    return run_audit(spark, DataFolder(spark, data_dir).delivery, output_path)[
        "summary"
    ]


def load_companies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the company table from the raw statements, quarantining invalid tickers.

    Each ticker must have exactly one name, and both must be within their column length limits.
    Invalid tickers are written to ``rejected_companies``.
    """
    data = DataFolder(spark, data_dir)
    warehouse = _open_warehouse(data, output_dir, copy=False)
    _run_delivery_load(data, warehouse, stop_after="rejected_companies")
    return warehouse.companies


def quarantine_raw_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a load through the quarantine stage and return the rejected rows with their verdicts."""
    data = DataFolder(spark, data_dir)
    warehouse = _open_warehouse(data, output_dir, copy=False)
    _run_delivery_load(data, warehouse, stop_after="rejected_rows")
    return warehouse.read(REJECTED_ROWS).drop("delivery")


def load_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a warehouse from the raw statements and return its fact table.

    Rows with missing values are dropped, and rows with the same key and value are deduplicated.
    Malformed or conflicting rows are written to ``rejected_rows``.
    """
    data = DataFolder(spark, data_dir)
    warehouse = _open_warehouse(data, output_dir, copy=False)
    _run_delivery_load(data, warehouse)
    return warehouse.facts


def resume_interrupted_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_after: str = INCOME,
) -> DataFrame:
    """Stop a load after the ``stop_after`` stage, resume it, and return control totals.

    The two runs share no state except the warehouse. The totals match an uninterrupted load.
    """
    data = DataFolder(spark, data_dir)
    warehouse = _open_warehouse(data, output_dir, copy=False)
    _run_delivery_load(data, warehouse, stop_after)
    _run_delivery_load(data, warehouse)
    return warehouse.facts.groupBy("ticker", "statement_type").agg(
        F.count("*").alias("n_facts"),
        F.count_distinct("id").alias("n_ids"),
        F.sum("value").alias("value_sum"),
    )


def append_new_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load the raw statements into the existing tables and return the new facts.

    Existing keys keep their values, even if null. New facts get ids above the current maximum.
    """
    data = DataFolder(spark, data_dir)
    return _run_delivery_load(
        data, _open_warehouse(data, output_dir, copy=True)
    ).appended_facts()


def append_all_or_nothing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append only fully valid raw files and return the validation result for each file.

    As in a database transaction, one malformed row or duplicate key rejects the whole batch.
    Tickers are not checked against the company table.
    """
    data = DataFolder(spark, data_dir)
    warehouse = _open_warehouse(data, output_dir, copy=False)
    return append_valid_batches(warehouse, data.delivery, check_companies=False)


def upsert_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the update feed into the fact table and return the table with each row's ``action``.

    The most recently fetched valid value is used for each fact. ``action`` is ``inserted``,
    ``updated`` or ``unchanged``.
    """
    data = DataFolder(spark, data_dir)
    return merge.merge_facts(
        _open_warehouse(data, output_dir, copy=True), data.read(UPDATES)
    )


def update_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the update feed and return the company-years whose results would change."""
    data = DataFolder(spark, data_dir)
    return merge.preview_margin_changes(data.facts, data.read(UPDATES), data.companies)


def upsert_companies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the registry and sector labels into the company table and return the table.

    Names and sectors are updated. Companies are never deleted.
    """
    data = DataFolder(spark, data_dir)
    warehouse = _open_warehouse(data, output_dir, copy=True)
    return merge.merge_companies(warehouse, data.registry, data.sector_map)


def statements_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline from provider responses to reports and return the annual margins.

    Rebuilds the ``raw``, ``audit``, ``warehouse`` and ``reports`` directories, in that order.
    """
    output_path = output_dir or new_scratch_path(spark, "run")
    return rebuild_from_responses(DataFolder(spark, data_dir), output_path)


def refetch_and_republish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Merge the latest responses into the existing tables and republish the dashboard.

    History that the provider no longer returns is retained. Returns the values of the assets and
    capital sheets with their positions and labels. ``tickers`` filters only the margin sheet.
    """
    data = DataFolder(spark, data_dir)
    sheets = update_and_publish(
        data, _open_warehouse(data, output_dir, copy=True), tickers
    )
    sheet_rows = sheets["assets"].unionByName(sheets["capital"]).dropna(subset="value")
    value = F.col("value").cast("double")
    return sheet_rows.select("sheet", "position", "ticker", "line_item", value, "label")


def archive_unregistered_companies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive companies removed from the registry and summarize live and archived data by ticker.

    The archive is a separate warehouse in the live warehouse's ``archive`` subdirectory. Orphan
    facts, whose ticker has no company row, remain in the live warehouse.
    """
    data = DataFolder(spark, data_dir)
    live = _open_warehouse(data, output_dir, copy=True)
    archived = Warehouse.open(spark, f"{live.path}/archive")
    archive.archive_unregistered(live, archived, data.registry)
    return archive.summarize_warehouse_by_ticker(live, "live").union(
        archive.summarize_warehouse_by_ticker(archived, "archive")
    )
