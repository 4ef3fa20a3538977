"""Reconcile the data provider's values against the companies' exchange filings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.measures import ratio
from ledgerloom.functions.names import spelling_key
from ledgerloom.operators.slices import SLICE_COLUMN, Slices
from ledgerloom.schema import FACT_KEY, STATEMENT_KEY, TOTAL

# Scale errors caused by confusing units, thousands, millions and billions.
UNIT_SCALE_FACTORS = (10**3, 10**6, 10**9)

# Wider than a stored amount, but narrow enough to be compared without overflow.
_FILED_AMOUNT_TYPE = "decimal(36,6)"


def reconcile(facts: DataFrame, companies: DataFrame, filings: DataFrame) -> DataFrame:
    """Return a reconciliation ``status`` for each natural key with a stored or filed value.

    Amendments restate only some line items, so the latest filing is used for each item. Names are
    matched exactly where possible. An unmatched filed name falls back to a stored name that differs
    only in case and whitespace, unless the same filing also contains that name. Values match within
    a rounding tolerance of half the filing's ``unit``; values filed in single units must be equal.

    The status is the first of these that applies:

    - ``no_filing``: the statement has no filing, so the value is unverified.
    - ``not_filed``, ``not_stored``: the line item exists on only one side.
    - ``filing_conflict``: the filing has conflicting values for the line item.
    - ``confirmed``: the values match.
    - ``unit_unknown``: the filing has no valid unit, and the unscaled values differ.
    - ``sign_flipped``, ``unit_slip``, ``different``: a sign error, scale error or other mismatch.

    Filing rows with an incomplete key or a null value cannot verify any fact and are ignored.
    """
    filings = filings.dropna(subset=list(FACT_KEY))
    filed_statements = filings.select(
        *STATEMENT_KEY, F.lit(True).alias("has_filing")
    ).distinct()
    slices = Slices.of(facts.select("ticker").union(filings.select("ticker")), "ticker")
    combined = slices.deal(
        _union_facts_and_filings(facts, filings), spelling_key(F.col("line_item"))
    )
    line_items = slices.attach(
        _aggregate_by_fact_key(combined), filed_statements, ["period", "statement_type"]
    )
    stored_value = F.col("stored.value")
    filed_value = F.col("filed.value")
    difference = (stored_value - filed_value).cast(TOTAL)
    return slices.attach(line_items, companies).select(
        "ticker",
        "company_name",
        "sector",
        "statement_type",
        "line_item",
        "period",
        "filed.filing_id",
        stored_value.alias("stored_value"),
        filed_value.cast(TOTAL).alias("filed_value"),
        difference.alias("difference"),
        ratio(F.abs(difference), F.abs(filed_value)).alias("relative_gap"),
        _reconciliation_status(stored_value, filed_value, F.col("filed.unit")).alias(
            "status"
        ),
    )


def _union_facts_and_filings(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Union facts and filings into shared columns to keep rows narrow in their single shuffle."""
    stored = facts.select(*FACT_KEY, "id", "value", F.lit(False).alias("is_filed"))
    filed = filings.select(
        *FACT_KEY,
        F.col("filing_id").alias("id"),
        F.col("stated_value").alias("value"),
        F.lit(True).alias("is_filed"),
        "filed_on",
        "unit",
    )
    return stored.unionByName(filed, allowMissingColumns=True).dropna(subset="value")


def _aggregate_by_fact_key(combined: DataFrame) -> DataFrame:
    """Aggregate to one row per key with ``stored``, ``filed`` and ``mirrored`` structs.

    ``mirrored`` holds the negated filed value, so taking the max of each struct yields the latest
    filing's maximum and minimum values in a single aggregation.
    """
    unit = F.when(F.col("unit") > 0, F.col("unit"))
    scaled_value = F.try_multiply("value", F.coalesce(unit, F.lit(1))).try_cast(
        _FILED_AMOUNT_TYPE
    )
    is_filed = F.col("is_filed")
    filing_order = ["filed_on", F.col("id").alias("filing_id")]
    structs = {
        "stored": F.when(~is_filed, F.struct("id", "value")),
        "filed": F.when(
            is_filed,
            F.struct(*filing_order, scaled_value.alias("value"), unit.alias("unit")),
        ),
        "mirrored": F.when(
            is_filed, F.struct(*filing_order, (-scaled_value).alias("value"))
        ),
    }
    partition_columns = [*STATEMENT_KEY, SLICE_COLUMN, "spelling"]
    by_line_item = (
        combined.withColumn("spelling", spelling_key(F.col("line_item")))
        .groupBy(*partition_columns, "line_item")
        .agg(*[F.max(struct).alias(name) for name, struct in structs.items()])
    )

    is_stored = F.col("stored").isNotNull()
    # Nulls sort first, so a stored name with no exact match in the filings is preferred.
    fallback_match = F.min(F.when(is_stored, F.struct("filed.filing_id", "line_item")))
    should_remap = ~is_stored & ~F.equal_null("home.filing_id", "filed.filing_id")
    return (
        by_line_item.withColumn(
            "home", fallback_match.over(Window.partitionBy(*partition_columns))
        )
        .withColumn(
            "line_item",
            F.coalesce(F.when(should_remap, F.col("home.line_item")), "line_item"),
        )
        .groupBy(*partition_columns, "line_item")
        .agg(*[F.max(name).alias(name) for name in structs])
    )


def _reconciliation_status(
    stored_value: Column, filed_value: Column, unit: Column
) -> Column:
    def matches_filing(value: Column) -> Column:
        return F.abs(value - filed_value) * 2 <= F.when(unit > 1, unit).otherwise(0)

    scaled_matches = [
        matches_filing(stored_value * factor) | matches_filing(stored_value / factor)
        for factor in UNIT_SCALE_FACTORS
    ]
    return (
        F.when(F.col("has_filing").isNull(), "no_filing")
        .when(F.col("filed").isNull(), "not_filed")
        .when(stored_value.isNull(), "not_stored")
        .when(filed_value != -F.col("mirrored.value"), "filing_conflict")
        .when(matches_filing(stored_value), "confirmed")
        .when(unit.isNull() | filed_value.isNull(), "unit_unknown")
        .when(matches_filing(-stored_value), "sign_flipped")
        .when((filed_value != 0) & F.greatest(*scaled_matches), "unit_slip")
        .otherwise("different")
    )
