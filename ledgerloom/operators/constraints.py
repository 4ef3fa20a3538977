"""Queries that find integrity constraint violations, since Parquet does not enforce constraints."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import lookup
from ledgerloom.runtime.literals import create_literal_df
from ledgerloom.schema import Table


def find_field_violations(rows: DataFrame, table: Table) -> DataFrame:
    """Return one row per violation: a null or empty required field, or one over its maximum length.

    Adds ``column_name``, ``rule`` and, for length violations, ``n_chars``.
    """

    def build_violation(name: str, rule: str, n_chars: Column) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(rule).alias("rule"),
            n_chars.alias("n_chars"),
        )

    checks = []
    for name in table.required:
        is_missing = F.col(name).isNull()
        if table.columns[name] == "string":
            is_missing |= F.col(name) == ""
        checks.append(
            F.when(
                is_missing, build_violation(name, "not_null", F.lit(None).cast("int"))
            )
        )
    for name, max_length in table.widths.items():
        length = F.char_length(name)
        checks.append(
            F.when(length > max_length, build_violation(name, "max_length", length))
        )
    invalid_rows = rows.filter(F.coalesce(*checks).isNotNull())
    return invalid_rows.select("*", F.inline(F.array(*checks))).filter(
        F.col("rule").isNotNull()
    )


def find_key_conflicts(
    rows: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return keys duplicated in ``rows`` or already in ``existing``, with the incoming ``n_rows``.

    Any other columns of ``existing`` are included, and are null for new keys.
    """
    key_counts = (
        rows.dropna(subset=list(key)).groupBy(*key).agg(F.count("*").alias("n_rows"))
    )
    joined = key_counts.join(
        existing.withColumn("_stored", F.lit(True)), list(key), "left"
    )
    return joined.filter((F.col("n_rows") > 1) | F.col("_stored")).drop("_stored")


def find_orphan_keys(
    rows: DataFrame, parents: DataFrame, key: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return non-null foreign keys with no parent row, counting ``n_rows`` per key and ``by``."""
    key_counts = (
        rows.dropna(subset=list(key))
        .groupBy(*key, *by)
        .agg(F.count("*").alias("n_rows"))
    )
    return lookup(key_counts, parents.select(*key), key, "left_anti")


def check_constraints(
    rows: DataFrame, table: Table, existing: DataFrame, parents: DataFrame | None = None
) -> DataFrame:
    """Return each constraint with the ``n_rows`` that would violate it if added to ``existing``."""
    key_constraints = [("primary_key", table.primary_key), ("unique", table.unique)]
    key_violations = {
        (rule, ", ".join(key)): find_key_conflicts(rows, existing.select(*key), key)
        for rule, key in key_constraints
        if key
    }
    if table.parent is not None:
        key = table.parent.primary_key
        key_violations["foreign_key", ", ".join(key)] = find_orphan_keys(
            rows, parents, key
        )
    constraints = [
        *key_violations,
        *[("not_null", name) for name in table.required],
        *[("max_length", name) for name in table.widths],
    ]
    schema = {"rule": "string", "column_name": "string", "n_rows": "bigint"}
    counts = [
        create_literal_df(
            rows.sparkSession, schema, [(*constraint, 0) for constraint in constraints]
        ),
        find_field_violations(rows, table).select("rule", "column_name", F.lit(1)),
        *[
            df.select(*map(F.lit, constraint), "n_rows")
            for constraint, df in key_violations.items()
        ],
    ]
    combined = reduce(DataFrame.union, counts)
    return combined.groupBy("rule", "column_name").agg(F.sum("n_rows").alias("n_rows"))
