"""Data quality queries that run against a data folder."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.quality import companies, delivery, screening, stored
from ledgerloom.quality.filings import reconcile
from ledgerloom.runtime.scratch import pin
from ledgerloom.schema import FILINGS
from ledgerloom.sources.data_folder import DataFolder


def coerce_raw_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's period and value, and flag the row as ok, missing or malformed.

    A period must start with a valid ``yyyy-MM-dd`` date, and a value must be in decimal or
    scientific notation. Nulls, empty strings and ``NaN`` count as missing.
    """
    return screening.coerce_types(DataFolder(spark, data_dir).raw).select(
        "statement_type",
        "ticker",
        "line_item",
        "period_text",
        "value_text",
        "period",
        "value",
        "status",
    )


def distinct_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (ticker, company name) pairs in the raw statements."""
    return screening.get_distinct_company_names(DataFolder(spark, data_dir).raw)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run an initial load and count the rows it would load, drop, deduplicate and reject."""
    raw = DataFolder(spark, data_dir).raw
    validated_companies = screening.validate_companies(
        screening.get_distinct_company_names(raw)
    )
    rejected_companies = pin(validated_companies.filter(screening.is_rejected()))
    validated_rows = screening.validate_rows(
        screening.coerce_types(raw), rejected_companies
    )
    return screening.count_row_outcomes(screening.deduplicate_facts(validated_rows))


def check_company_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw tickers that would violate the company table's primary key.

    ``rule`` is ``null_key``, ``duplicate_key`` (multiple names), or ``already_stored``.
    """
    data = DataFolder(spark, data_dir)
    return delivery.find_company_key_violations(data.raw, data.companies)


def check_unique_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return natural keys duplicated in the delivery or already present in the fact table."""
    data = DataFolder(spark, data_dir)
    return delivery.find_fact_key_violations(data.raw, data.facts)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reported raw values with no matching company row, by ticker and statement type."""
    data = DataFolder(spark, data_dir)
    return delivery.find_unknown_companies(data.raw, data.companies)


def check_required_and_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw fields that violate a required-field or maximum-length constraint."""
    return delivery.find_invalid_fields(DataFolder(spark, data_dir).raw)


def assign_fact_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate ids to a delivery's natural keys, independent of input row order.

    Existing keys keep their ids. New keys get consecutive ids after the maximum id, in key order.
    """
    data = DataFolder(spark, data_dir)
    return delivery.assign_ids(data.raw, data.facts)


def restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the incoming statements against their stored versions by line item.

    Each difference is ``changed``, ``added``, ``removed``, or ``conflict`` if the delivery has
    different values for the same key.
    """
    data = DataFolder(spark, data_dir)
    return delivery.find_restatements(data.raw, data.facts)


def check_warehouse_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows that violate each key, foreign key, required and length constraint."""
    return stored.build_constraint_report(DataFolder(spark, data_dir))


def reporting_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year range of each company's statements and any missing years."""
    data = DataFolder(spark, data_dir)
    return stored.find_history_gaps(data.facts, data.companies)


def fiscal_year_end_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fiscal year-end changes, which distort year-over-year growth."""
    return stored.find_year_end_changes(DataFolder(spark, data_dir).facts)


def double_counted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find core metrics that appear twice in a year and are therefore overstated in reports."""
    data = DataFolder(spark, data_dir)
    return stored.find_double_counts(data.facts, data.core_metrics)


def balance_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each stored balance sheet satisfies the accounting identity.

    A violation makes the assets and capital sheets inconsistent. ``status`` is ``balanced``,
    ``unbalanced`` or ``incomplete``.
    """
    return stored.check_balance_identity(DataFolder(spark, data_dir).facts)


def unit_scale_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored values that spike or drop by a factor of 100 or more for a single period.

    This suggests a value was entered in thousands instead of units, or vice versa.
    """
    return stored.find_unit_scale_outliers(DataFolder(spark, data_dir).facts)


def check_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registry entries, sector labels and aliases out of sync with the company table."""
    data = DataFolder(spark, data_dir)
    return companies.find_label_drift(
        data.companies, data.registry, data.sector_map, data.aliases
    )


def company_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize data quality findings per company to indicate how reliable its charts are.

    A company with no reported facts, or with a missing statement in any year, is not marked clean.
    """
    data = DataFolder(spark, data_dir)
    return companies.build_scorecard(data.facts, data.companies, data.core_metrics)


def verification_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a 1% sample of core metric facts for manual verification against filings.

    The sample is deterministic and stratified by sector and line item, rounding up per stratum.
    """
    data = DataFolder(spark, data_dir)
    return stored.draw_verification_sample(
        data.facts, data.companies, data.core_metrics
    )


def reconcile_with_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each stored value against the latest value filed with the exchange.

    ``status`` distinguishes confirmed values, sign errors, scale errors, other mismatches, values
    present on only one side, and values that cannot be verified.
    """
    data = DataFolder(spark, data_dir)
    return reconcile(data.facts, data.companies, data.read(FILINGS))
