"""Audit: run the line-item audit on a raw delivery and write the results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.coverage.audit import SEARCH_TERMS, Coverage
from ledgerloom.runtime.literals import create_statement_types_df
from ledgerloom.sources.raw_files import Delivery
from ledgerloom.sources.stored_table import replace_tables


def get_input_status(spark: SparkSession, delivery: Delivery) -> DataFrame:
    """Return each statement type's input status: ``read``, or ``skipped`` if it is missing."""
    status = F.when(F.col("statement_type").isin(delivery.absent), "skipped").otherwise(
        "read"
    )
    return create_statement_types_df(spark).withColumn("status", status)


def get_input_counts(spark: SparkSession, delivery: Delivery) -> DataFrame:
    """Return :func:`get_input_status` with counts of rows and distinct named companies."""
    has_ticker_and_name = (F.col("ticker") != "") & (F.col("company_name") != "")
    counts = (
        delivery.rows()
        .groupBy("statement_type", "ticker", "company_name")
        .count()
        .groupBy("statement_type")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count_if(has_ticker_and_name).alias("n_pairs"),
        )
    )
    return (
        get_input_status(spark, delivery)
        .join(counts, "statement_type", "left")
        .fillna(0)
    )


def run_audit(
    spark: SparkSession,
    delivery: Delivery,
    output_dir: str,
    search_terms: Sequence[str] = SEARCH_TERMS,
    parsed: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Write the audit tables under ``output_dir``, and return them by name.

    ``inputs`` shows which statements were missing, ``summary`` has a row for each of the others,
    ``rarest_items`` the least common items, ``matches`` the results for each search term, and
    ``match_gaps`` the companies that lack those matches. Pass the delivery's ``parsed`` rows to
    avoid rereading its files.
    """
    coverage = Coverage(
        delivery.rows() if parsed is None else parsed, reuse=True, count_rows=True
    )
    audit_tables = {
        "inputs": get_input_status(spark, delivery),
        "summary": coverage.summary(search_terms),
        "rarest_items": coverage.rarest(),
        "matches": coverage.matches(search_terms),
        "match_gaps": coverage.match_gaps(search_terms),
    }
    return replace_tables(audit_tables, output_dir)
