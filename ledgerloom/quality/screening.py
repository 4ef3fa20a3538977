"""Validation rules for companies, raw rows and updates before they are loaded into the warehouse.

Nothing is written here. Each row gets a ``verdict`` so that jobs can load, quarantine and count it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.parsing import (
    blank_to_null,
    has_valid_length,
    is_missing,
    parse_amount,
    parse_period,
)
from ledgerloom.operators.filters import sift
from ledgerloom.operators.joins import lookup
from ledgerloom.runtime.literals import create_statement_types_df
from ledgerloom.schema import (
    COMPANIES,
    FACT_KEY,
    FACTS,
    RAW,
    STATEMENT_KEY,
    STATEMENT_TYPES,
)

ACCEPTED = "accepted"
MISSING_VALUE = "missing_value"
CONFLICTING_VALUES = "conflicting_values"


def is_accepted() -> Column:
    """True for a row that passed validation."""
    return F.col("verdict") == ACCEPTED


def is_rejected() -> Column:
    """True for a row that failed validation. Rows with a missing value are dropped, not rejected."""
    return ~F.col("verdict").isin(ACCEPTED, MISSING_VALUE)


def coerce_types(raw_df: DataFrame) -> DataFrame:
    """Parse ``period`` and ``value``, keeping the raw text as ``period_text`` and ``value_text``."""
    period_text = F.col("period_text")
    value_text = F.col("value_text")
    status = (
        F.when(F.col("period").isNull(), "malformed")
        .when(is_missing(value_text), "missing")
        .when(F.col("value").isNull(), "malformed")
        .otherwise("ok")
    )
    return (
        raw_df.withColumnsRenamed({"period": "period_text", "value": "value_text"})
        .withColumns(
            {"period": parse_period(period_text), "value": parse_amount(value_text)}
        )
        .withColumn("status", status)
    )


def get_distinct_company_names(raw_df: DataFrame) -> DataFrame:
    """Return the distinct (ticker, company name) pairs, with blank strings converted to null."""
    columns = [
        blank_to_null(F.col(name)).alias(name) for name in ("ticker", "company_name")
    ]
    return raw_df.select(*columns).distinct()


def check_company_field_lengths() -> Column:
    """Return a verdict on whether ``ticker`` and ``company_name`` fit their column widths."""
    return (
        F.when(F.char_length("ticker") > COMPANIES.widths["ticker"], "ticker_too_long")
        .when(
            F.char_length("company_name") > COMPANIES.widths["company_name"],
            "name_too_long",
        )
        .otherwise(ACCEPTED)
    )


def validate_companies(names_df: DataFrame) -> DataFrame:
    """Validate the output of :func:`get_distinct_company_names`, with one ``verdict`` per ticker.

    Each ticker must have exactly one company name.
    """
    verdict = (
        F.when(F.col("ticker").isNull(), "no_ticker")
        .when(F.col("n_names") == 0, "no_name")
        .when(F.col("n_names") > 1, "several_names")
        .otherwise(check_company_field_lengths())
    )
    return (
        names_df.groupBy("ticker")
        .agg(
            F.max("company_name").alias("company_name"),
            F.count("company_name").alias("n_names"),
        )
        .withColumn("verdict", verdict)
    )


def filter_valid_sectors(sector_map: DataFrame) -> DataFrame:
    """Keep the sector labels that fit the company table's column width."""
    return sector_map.filter(F.char_length("sector") <= COMPANIES.widths["sector"])


def build_company_rows(validated_df: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Build rows for the company table. Tickers without a valid sector label get a null sector."""
    accepted_df = validated_df.filter(is_accepted())
    return accepted_df.join(filter_valid_sectors(sector_map), "ticker", "left").select(
        *COMPANIES.columns
    )


def validate_rows(df: DataFrame, unknown: DataFrame | None) -> DataFrame:
    """Add a row-level ``verdict`` to the output of :func:`coerce_types`.

    ``unknown`` has one row per input ticker that is missing from the company table. It is counted
    here, so it should be checkpointed. Unlike the company table, it is usually small enough to
    broadcast. If it is None, any ticker that fits the fact table's column width counts as known.
    """
    if unknown is None:
        df = df.withColumn(
            "is_known", has_valid_length(F.col("ticker"), FACTS.widths["ticker"])
        )
    else:
        flags_df = unknown.select("ticker", F.lit(False).alias("is_known"))
        df = lookup(df, flags_df, ["ticker"], "left", table_rows=unknown.count())
        df = df.withColumn("is_known", F.coalesce("is_known", F.col("ticker") != ""))
    verdict = (
        F.when(is_missing(F.col("value_text")), MISSING_VALUE)
        .when(
            ~has_valid_length(F.col("line_item"), FACTS.widths["line_item"]),
            "bad_line_item",
        )
        .when(F.col("period").isNull(), "bad_period")
        .when(F.col("value").isNull(), "bad_value")
        .when(F.col("is_known"), ACCEPTED)
        .otherwise("unknown_company")
    )
    return df.withColumn("verdict", verdict).drop("is_known", "status")


def deduplicate_facts(
    validated_df: DataFrame, name_rejected: bool = False
) -> DataFrame:
    """Deduplicate accepted rows by natural key, recording the source row count as ``n_rows``.

    If duplicates differ in value, none can be trusted and the verdict is ``conflicting_values``.
    All other rows are reduced to one count per statement type and verdict before the shuffle. Their
    verdict is used as a placeholder line item, so a later join on the natural key needs no second
    shuffle. With ``name_rejected``, rejected rows are also grouped by ticker.
    """
    ticker = F.when(is_rejected(), F.col("ticker")) if name_rejected else None
    placeholders = {"ticker": ticker, "line_item": F.col("verdict"), "period": None}
    key_columns = {
        name: F.when(is_accepted(), F.col(name)).otherwise(placeholder)
        for name, placeholder in placeholders.items()
    }
    verdict = (
        F.when(F.col("period").isNull(), F.col("line_item"))
        .when(F.min("value") != F.max("value"), CONFLICTING_VALUES)
        .otherwise(ACCEPTED)
    )
    return (
        validated_df.withColumns(key_columns)
        .groupBy(*FACT_KEY)
        .agg(
            verdict.alias("verdict"),
            F.min("value").alias("value"),
            F.count("*").alias("n_rows"),
        )
    )


def rejected_rows(
    validated_df: DataFrame, deduped_df: DataFrame, n_conflicts: int | None = None
) -> DataFrame:
    """Return the invalid or conflicting rows with their original raw values."""
    conflicts_df = deduped_df.filter(F.col("verdict") == CONFLICTING_VALUES)
    conflicts_df = conflicts_df.select(*FACT_KEY, F.col("verdict").alias("key_verdict"))
    verdict = F.coalesce(F.when(is_accepted(), F.col("key_verdict")), "verdict")
    return (
        lookup(validated_df, conflicts_df, FACT_KEY, "left", table_rows=n_conflicts)
        .withColumn("verdict", verdict)
        .filter(is_rejected())
        .withColumns({"period": F.col("period_text"), "value": F.col("value_text")})
        .select("statement_type", *RAW.columns, "verdict")
    )


def prune_stored_facts(raw_df: DataFrame, facts: DataFrame) -> DataFrame:
    """Prefilter stored facts to the statements in ``raw_df``. A few false positives may remain.

    A batch covers only some companies and recent periods, so most stored facts can skip the join.
    Facts compress so well that Spark would underestimate their size and broadcast far too many
    rows, hence the sort-merge join hint.
    """
    statements_df = raw_df.withColumn("period", parse_period(F.col("period")))
    return sift(facts, statements_df, STATEMENT_KEY).candidates.hint("merge")


def count_raw_rows_where(condition: Column) -> Column:
    """Build an aggregate over :func:`deduplicate_facts` output that counts matching raw rows."""
    return F.zeroifnull(F.sum(F.when(condition, F.col("n_rows"))))


def aggregate_by_statement_type(
    deduped_df: DataFrame, *aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate :func:`deduplicate_facts` output by statement type, including types with no rows."""
    padded_df = deduped_df.unionByName(
        create_statement_types_df(deduped_df.sparkSession), allowMissingColumns=True
    )
    return padded_df.groupBy("statement_type", *by).agg(*aggregates)


def count_row_outcomes(
    deduped_df: DataFrame, *extra_aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Count raw rows per outcome, grouped by statement type and any ``by`` columns.

    The dropped, loaded, repeated and rejected counts sum to ``rows_read``.
    """
    n_loaded = F.count_if(is_accepted())
    return aggregate_by_statement_type(
        deduped_df,
        F.zeroifnull(F.sum("n_rows")).alias("rows_read"),
        count_raw_rows_where(F.col("verdict") == MISSING_VALUE).alias("rows_dropped"),
        n_loaded.alias("rows_loaded"),
        (count_raw_rows_where(is_accepted()) - n_loaded).alias("rows_repeated"),
        count_raw_rows_where(is_rejected()).alias("rows_rejected"),
        *extra_aggregates,
        by=by,
    )


def screen_updates(updates: DataFrame, companies: DataFrame) -> DataFrame:
    """Validate updates, adding the company name, sector and first matching ``verdict``."""
    known_df = companies.withColumn("is_known", F.lit(True))
    has_null_key = F.greatest(*[F.col(name).isNull() for name in FACT_KEY])
    verdict = (
        F.when(F.col("value").isNull(), MISSING_VALUE)
        .when(has_null_key, "null_key")
        .when(~F.col("statement_type").isin(*STATEMENT_TYPES), "unknown_type")
        .when(
            ~has_valid_length(F.col("line_item"), FACTS.widths["line_item"]),
            "bad_length",
        )
        .when(F.col("is_known"), ACCEPTED)
        .otherwise("unknown_company")
    )
    validated_df = lookup(updates, known_df, ["ticker"], "left").withColumn(
        "verdict", verdict
    )
    return validated_df.drop("is_known")
