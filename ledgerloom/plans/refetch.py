"""Recurring refresh: extract the latest statements, merge them, and publish the dashboard.

Every step is idempotent, so an interrupted run can be safely retried.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.filters import sift
from ledgerloom.plans import extract
from ledgerloom.plans.merge import upsert_fact_values
from ledgerloom.plans.publish import refresh_dashboard
from ledgerloom.quality import screening
from ledgerloom.quality.screening import CONFLICTING_VALUES, is_accepted, is_rejected
from ledgerloom.reports.view import read_core_view
from ledgerloom.runtime.concurrency import run_concurrently
from ledgerloom.runtime.scratch import pin
from ledgerloom.schema import COMPANIES, FACT_KEY, RESPONSES, STATEMENT_TYPES
from ledgerloom.sources.data_folder import DataFolder
from ledgerloom.sources.raw_files import union_statements
from ledgerloom.sources.stored_table import replace_tables
from ledgerloom.sources.warehouse import Warehouse


def update_and_publish(
    inputs: DataFolder, warehouse: Warehouse, tickers: Sequence[str] | None = None
) -> dict[str, DataFrame]:
    """Merge the responses into the warehouse and publish to its ``dashboard`` subdirectory."""
    merge_responses(
        warehouse, inputs.read(RESPONSES), inputs.registry, inputs.sector_map
    )
    dashboard_path = f"{warehouse.path}/dashboard"
    return refresh_dashboard(
        read_core_view(warehouse), inputs.aliases, dashboard_path, tickers=tickers
    )


def merge_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    registry: DataFrame,
    sector_map: DataFrame,
) -> None:
    """Upsert facts from each registered company's latest statements.

    Existing companies, and facts that the provider no longer returns, are retained. New companies
    are inserted before their facts. ``extract_report`` records which companies failed and why, and
    ``rejected_cells`` holds values that violate a constraint or conflict with each other.
    """
    validated_companies = pin(
        screening.validate_companies(screening.get_distinct_company_names(registry))
    )
    # Validation converts empty tickers to null. Restore them to match the registry's join key.
    rejected_companies = (
        validated_companies.filter(is_rejected())
        .select("ticker", "verdict")
        .fillna({"ticker": ""})
    )
    statements = pin(
        extract.get_latest_statements(
            responses, registry.join(rejected_companies, "ticker", "left")
        )
        .withColumn("error", F.coalesce("error", "verdict"))
        .drop("verdict")
    )
    report = extract.build_run_report(statements)
    deduplicated = pin(
        screening.deduplicate_facts(_validate_cells(statements), name_rejected=True)
    )

    extracted_companies = validated_companies.join(
        report.filter(F.col("status") == "ok"), "ticker", "left_semi"
    )
    audit_tables = {
        "extract_report": report,
        "rejected_cells": _get_rejected_cells(statements, deduplicated),
    }
    run_concurrently(
        {
            "findings": partial(replace_tables, audit_tables, warehouse.path),
            "companies": partial(
                _append_new_companies, warehouse, extracted_companies, sector_map
            ),
        }
    )
    updates = deduplicated.filter(is_accepted()).select(
        *FACT_KEY, F.col("value").alias("update")
    )
    n_cells = F.zeroifnull(
        sum(F.sum(f"{statement_type}_rows") for statement_type in STATEMENT_TYPES)
    )
    upsert_fact_values(warehouse, updates, n_figures=report.agg(n_cells).first()[0])


def _validate_cells(statements: DataFrame) -> DataFrame:
    cells = union_statements(
        {
            statement_type: extract.to_long_format(statements, statement_type)
            for statement_type in STATEMENT_TYPES
        }
    )
    string_cells = cells.withColumns(
        {name: F.col(name).cast("string") for name in ("period", "value")}
    )
    return screening.validate_rows(screening.coerce_types(string_cells), unknown=None)


def _get_rejected_cells(statements: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return the cells to quarantine, reparsing only companies with known rejections."""
    rejections = pin(deduplicated.filter(is_rejected()))
    n_conflicts = rejections.filter(F.col("verdict") == CONFLICTING_VALUES).count()
    candidates = sift(statements, rejections, ["ticker"]).candidates
    return screening.rejected_rows(_validate_cells(candidates), rejections, n_conflicts)


def _append_new_companies(
    warehouse: Warehouse, screened: DataFrame, sector_map: DataFrame
) -> None:
    new_companies = screened.join(warehouse.companies, "ticker", "left_anti")
    new_companies = pin(screening.build_company_rows(new_companies, sector_map))
    if not new_companies.isEmpty():
        warehouse.stored(COMPANIES).append(new_companies)
