"""Strict load: each raw file is appended as a single all-or-nothing batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.constraints import find_orphan_keys
from ledgerloom.operators.ordering import number_rows
from ledgerloom.quality import screening
from ledgerloom.quality.screening import (
    ACCEPTED,
    CONFLICTING_VALUES,
    MISSING_VALUE,
    count_raw_rows_where,
)
from ledgerloom.runtime.literals import create_literal_df
from ledgerloom.runtime.scratch import pin
from ledgerloom.schema import FACT_KEY, FACTS
from ledgerloom.sources.raw_files import Delivery
from ledgerloom.sources.warehouse import Warehouse, cluster_for_data_skipping


def append_valid_batches(
    warehouse: Warehouse, delivery: Delivery, check_companies: bool = True
) -> DataFrame:
    """Append the files in which every row with a value is well-formed and has a new, unique key.

    Returns the validation result and row counts per statement type. If ``check_companies`` is set,
    rows whose ticker is not in the company table count as malformed.
    """
    raw = delivery.rows()
    unknown_tickers = (
        pin(find_orphan_keys(raw, warehouse.companies, ["ticker"]))
        if check_companies
        else None
    )
    deduplicated = screening.deduplicate_facts(
        screening.validate_rows(screening.coerce_types(raw), unknown_tickers)
    )
    existing = screening.prune_stored_facts(raw, warehouse.facts)
    existing = existing.select(*FACT_KEY, F.lit(True).alias("is_stored"))
    deduplicated = pin(deduplicated.join(existing, list(FACT_KEY), "left"))
    batch_results = _validate_batches(deduplicated)
    batches = batch_results.collect()
    for batch in batches:
        if batch.accepted and batch.rows_offered:
            in_batch = F.col("statement_type") == batch.statement_type
            facts = deduplicated.filter(in_batch & screening.is_accepted())
            facts = number_rows(facts, "id", warehouse.last_fact_id())
            warehouse.stored(FACTS).append(cluster_for_data_skipping(facts))
    row_counts = warehouse.facts.groupBy("statement_type").agg(
        F.count("*").alias("rows_stored")
    )
    report = create_literal_df(warehouse.spark, dict(batch_results.dtypes), batches)
    return report.join(row_counts, "statement_type", "left").fillna(0)


def _validate_batches(deduplicated: DataFrame) -> DataFrame:
    has_value = F.col("verdict") != MISSING_VALUE
    is_well_formed = F.col("verdict").isin(ACCEPTED, CONFLICTING_VALUES)
    has_key_conflict = (F.col("n_rows") > 1) | F.col("is_stored")
    return screening.aggregate_by_statement_type(
        deduplicated,
        count_raw_rows_where(has_value).alias("rows_offered"),
        count_raw_rows_where(has_value & ~is_well_formed).alias("rows_malformed"),
        count_raw_rows_where(is_well_formed & has_key_conflict).alias("rows_clashing"),
    ).withColumn("accepted", F.col("rows_malformed") + F.col("rows_clashing") == 0)
