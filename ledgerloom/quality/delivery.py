"""Pre-load checks that show how a raw delivery would affect the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.parsing import is_missing
from ledgerloom.operators.constraints import (
    find_field_violations,
    find_key_conflicts,
    find_orphan_keys,
)
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.ordering import with_position
from ledgerloom.quality.screening import (
    coerce_types,
    get_distinct_company_names,
    validate_companies,
    prune_stored_facts,
)
from ledgerloom.runtime.scratch import pin
from ledgerloom.schema import FACT_KEY, RAW, STATEMENT_KEY


def _filter_reported_rows(raw: DataFrame) -> DataFrame:
    return raw.filter(~is_missing(F.col("value")) & (F.col("ticker") != ""))


def _get_rows_with_complete_key(raw: DataFrame) -> DataFrame:
    """Return typed rows with a complete natural key and a reported, possibly malformed, value."""
    rows_with_line_item = _filter_reported_rows(raw).filter(F.col("line_item") != "")
    return coerce_types(rows_with_line_item).filter(F.col("period").isNotNull())


def _get_stored_ids(raw: DataFrame, facts: DataFrame) -> DataFrame:
    return prune_stored_facts(raw, facts).select(*FACT_KEY, "id")


def find_company_key_violations(raw: DataFrame, companies: DataFrame) -> DataFrame:
    """Return tickers that are null, have multiple names, or already exist in the company table."""
    existing = companies.select("ticker", F.lit(True).alias("is_stored"))
    rules = F.array(
        F.when(F.col("ticker").isNull(), "null_key").when(
            F.col("n_names") > 1, "duplicate_key"
        ),
        F.when(F.col("is_stored"), "already_stored"),
    )
    return (
        validate_companies(get_distinct_company_names(raw))
        .filter(F.col("n_names") > 0)
        .join(existing, "ticker", "left")
        .select("ticker", F.explode(F.array_compact(rules)).alias("rule"), "n_names")
    )


def find_fact_key_violations(raw: DataFrame, facts: DataFrame) -> DataFrame:
    """Return natural keys duplicated in the delivery or already present in the fact table."""
    conflicts = find_key_conflicts(
        _get_rows_with_complete_key(raw), _get_stored_ids(raw, facts), FACT_KEY
    )
    return conflicts.withColumnsRenamed({"n_rows": "n_in_batch", "id": "stored_id"})


def find_unknown_companies(raw: DataFrame, companies: DataFrame) -> DataFrame:
    """Return tickers with reported values but no matching company row, by statement type."""
    return find_orphan_keys(
        _filter_reported_rows(raw), companies, ["ticker"], by=["statement_type"]
    )


def find_invalid_fields(raw: DataFrame) -> DataFrame:
    """Return raw fields that violate a required-field or maximum-length constraint."""
    return find_field_violations(raw, RAW).select(
        "statement_type",
        "ticker",
        "line_item",
        "period",
        "column_name",
        "rule",
        "n_chars",
    )


def assign_ids(raw: DataFrame, facts: DataFrame) -> DataFrame:
    """Assign surrogate ids, reusing existing ones and numbering new natural keys in key order."""
    last_id = facts.agg(F.zeroifnull(F.max("id"))).first()[0]
    keys = _get_rows_with_complete_key(raw).select(*FACT_KEY).distinct()
    keys = pin(keys.join(_get_stored_ids(raw, facts), list(FACT_KEY), "left"))
    keys = keys.withColumn("is_new", F.col("id").isNull())
    new_keys = with_position(
        keys.filter("is_new").drop("id"), FACT_KEY, "id", after=last_id
    )
    return new_keys.unionByName(keys.filter(~F.col("is_new")))


def find_restatements(raw: DataFrame, facts: DataFrame) -> DataFrame:
    """Return facts that differ between the delivery and the warehouse.

    Only statements present on both sides are compared, because a delivery covers a subset of
    companies and periods.
    """
    incoming = (
        _get_rows_with_complete_key(raw)
        .groupBy(*FACT_KEY)
        .agg(F.min("value").alias("least"), F.max("value").alias("greatest"))
        .filter(F.col("least").isNotNull())
    )
    existing = prune_stored_facts(raw, facts.filter(F.col("value").isNotNull()))
    is_conflict = F.col("least") != F.col("greatest")
    change_type = (
        F.when(is_conflict, "conflict")
        .when(F.col("value").isNull(), "added")
        .when(F.col("least").isNull(), "removed")
        .when(F.col("least") != F.col("value"), "changed")
    )
    diff_columns = {
        "line_item": F.col("line_item"),
        "change": change_type,
        "old_value": F.col("value"),
        "new_value": F.when(~is_conflict, F.col("least")),
    }
    line_items = incoming.join(existing, list(FACT_KEY), "full").select(
        *STATEMENT_KEY,
        F.col("least").isNotNull().alias("is_delivered"),
        F.col("value").isNotNull().alias("is_stored"),
        *[
            F.when(change_type.isNotNull(), column).alias(name)
            for name, column in diff_columns.items()
        ],
    )
    # Deduplicate unchanged lines to one row per statement, enough to show it exists on both sides.
    line_items = pin(line_items.distinct())
    is_shared = (F.bool_or("is_delivered") & F.bool_or("is_stored")).alias("is_shared")
    shared_statements = (
        line_items.groupBy(*STATEMENT_KEY).agg(is_shared).filter("is_shared")
    )
    differences = lookup(
        line_items.dropna(subset="change"),
        shared_statements,
        STATEMENT_KEY,
        "left_semi",
    )
    return differences.select(*FACT_KEY, "change", "old_value", "new_value")
