"""Extract: convert wide statements, from provider responses or files, to long-format CSV."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.parsing import is_missing
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.reshape import cell_count, unpivot_matrix
from ledgerloom.runtime.scratch import pin, staged
from ledgerloom.schema import STATEMENT_TYPES, require_statement_type
from ledgerloom.sources.raw_files import RAW_COLUMNS, union_statements, write_delivery
from ledgerloom.sources.stored_table import StoredTable, replace_tables
from ledgerloom.sources.wide_files import (
    BAD_HEADING,
    BAD_VALUE,
    read_wide_cells,
    read_wide_files,
)


@dataclass(frozen=True)
class ExtractResult:
    """The output of an extract: its typed rows, its report, and each statement type's CSV path."""

    rows: DataFrame
    report: DataFrame
    paths: dict[str, str]


def get_latest_statements(
    responses: DataFrame,
    registry: DataFrame,
    statement_types: Sequence[str] = STATEMENT_TYPES,
    with_cells: bool = True,
) -> DataFrame:
    """Return each registered company's latest responses, with one column per statement type.

    ``error`` is the first error among them. Without cells, only row counts and errors are shuffled.
    """
    fields = [
        "error",
        cell_count().alias("n_rows"),
        *(["periods", "matrix"] if with_cells else []),
    ]

    def get_latest_response(stmt_type: str) -> Column:
        matches_type = F.col("statement_type") == require_statement_type(stmt_type)
        sort_key = F.when(matches_type, F.struct("fetched_at", "response_id"))
        return F.max_by(F.struct(*fields), sort_key).alias(stmt_type)

    by_company = (
        responses.filter(F.col("statement_type").isin(list(statement_types)))
        .groupBy("ticker")
        .agg(*[get_latest_response(stmt_type) for stmt_type in statement_types])
    )
    first_error = F.coalesce(*[f"{stmt_type}.error" for stmt_type in statement_types])
    # The statements are already partitioned by ticker. A broadcast would collect them in one task.
    statements = registry.join(by_company.hint("merge"), "ticker", "left")
    return statements.withColumn("error", first_error)


def to_long_format(statements: DataFrame, statement_type: str) -> DataFrame:
    """Unpivot one type from :func:`get_latest_statements`, dropping companies with any error."""
    company_cols = ["ticker", "company_name"]
    valid_df = statements.filter(F.col("error").isNull()).select(
        *company_cols, f"{statement_type}.*"
    )
    return unpivot_matrix(valid_df, company_cols).select(*RAW_COLUMNS)


def build_run_report(
    statements: DataFrame, statement_types: Sequence[str] = STATEMENT_TYPES
) -> DataFrame:
    """Return each company's statement row counts and status: ``ok``, ``no_data`` or ``error``."""
    has_error = F.col("error").isNotNull()
    counts = {
        f"{stmt_type}_rows": F.zeroifnull(
            F.when(~has_error, F.col(f"{stmt_type}.n_rows"))
        )
        for stmt_type in statement_types
    }
    status = (
        F.when(has_error, "error")
        .when(sum(counts.values()) == 0, "no_data")
        .otherwise("ok")
    )
    return statements.withColumns(counts).select(
        "ticker", status.alias("status"), "error", *counts
    )


def run_extract(
    responses: DataFrame,
    registry: DataFrame,
    output_dir: str,
    statement_types: Sequence[str] = STATEMENT_TYPES,
) -> ExtractResult:
    """Write a raw delivery and the ``extract_report`` table to ``output_dir``."""
    statements = pin(get_latest_statements(responses, registry, statement_types))
    rows = {
        stmt_type: to_long_format(statements, stmt_type)
        for stmt_type in statement_types
    }
    return _write_extract(
        rows, build_run_report(statements, statement_types), output_dir
    )


def extract_wide_files(
    path: str, registry: DataFrame, output_dir: str
) -> ExtractResult:
    """Run the equivalent of :func:`run_extract` on wide files.

    A company fails if it has a non-numeric cell, or a value under a header that is not a date.
    """
    cells = read_wide_files(registry.sparkSession, path)
    cells = pin(cells.filter(F.col("statement_type").isin(*STATEMENT_TYPES)))
    statements = pin(registry.join(_summarize_cells(cells), "ticker", "left"))
    valid_df = lookup(cells, statements.filter(F.col("error").isNull()), ["ticker"])
    rows = {
        stmt_type: valid_df.filter(F.col("statement_type") == stmt_type).select(
            *RAW_COLUMNS
        )
        for stmt_type in STATEMENT_TYPES
    }
    return _write_extract(rows, build_run_report(statements), output_dir)


def import_wide_files(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Store wide files as one row per cell, and return all stored rows.

    Numeric and empty cells go to the ``cells`` table. Text that is not a valid amount, or whose
    header is not a date, goes to ``quarantined_cells`` unchanged. Unlike an extract, this needs no
    registry, and one invalid cell doesn't fail its company.
    """
    cells = staged(read_wide_cells(spark, path), "cells")
    is_invalid = F.col("status").isin(BAD_HEADING, BAD_VALUE)
    tables = {
        "cells": cells.filter(~is_invalid),
        "quarantined_cells": cells.filter(is_invalid),
    }
    return DataFrame.union(*replace_tables(tables, output_dir).values())


def _summarize_cells(cells: DataFrame) -> DataFrame:
    """Return each ticker's row counts and ``error``, shaped like :func:`get_latest_statements`."""
    row_counts = [
        F.struct(
            F.count_if(F.col("statement_type") == stmt_type).alias("n_rows")
        ).alias(stmt_type)
        for stmt_type in STATEMENT_TYPES
    ]
    error_counts = {
        "malformed cells": F.count_if(
            F.col("value").isNull() & ~is_missing(F.col("value_text"))
        ),
        "figures under unreadable headings": F.count_if(F.col("period").isNull()),
    }
    messages = [
        F.when(n > 0, F.format_string(f"{label}: %d", n))
        for label, n in error_counts.items()
    ]
    error = F.nullif(F.concat_ws("; ", *messages), F.lit(""))
    return cells.groupBy("ticker").agg(*row_counts, error.alias("error"))


def _write_extract(
    rows: dict[str, DataFrame], report: DataFrame, output_dir: str
) -> ExtractResult:
    paths = write_delivery(rows, output_dir)
    report = StoredTable(report.sparkSession, f"{output_dir}/extract_report").replace(
        report
    )
    return ExtractResult(union_statements(rows), report, paths)
