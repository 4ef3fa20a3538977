"""Upsert facts and companies into the warehouse.

Each merge writes a new table version. The previous version stays current until the write completes.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.measures import calendar_year, sum_line_item, ratio
from ledgerloom.operators.filters import (
    MAX_FILTER_WORDS,
    estimate_filter_words,
    sparse_join,
)
from ledgerloom.operators.ordering import get_latest_per_key, number_rows
from ledgerloom.quality import screening
from ledgerloom.quality.screening import is_accepted, is_rejected
from ledgerloom.runtime.concurrency import run_concurrently
from ledgerloom.runtime.scratch import pin
from ledgerloom.schema import (
    COMPANIES,
    FACT_KEY,
    NET_INCOME,
    REGISTRY,
    REVENUE,
    UPDATE_ORDER,
    UPDATES,
    Table,
)
from ledgerloom.sources.warehouse import Warehouse

REJECTED_UPDATES = Table("rejected_updates", {**UPDATES.columns, "verdict": "string"})
IGNORED_REGISTRY = Table("ignored_registry", {**REGISTRY.columns, "verdict": "string"})


def _merge_action_column(is_new: Column, has_changed: Column) -> Column:
    action = (
        F.when(is_new, "inserted").when(has_changed, "updated").otherwise("unchanged")
    )
    return action.alias("action")


def merge_facts(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Upsert the latest valid update per fact and return the table with each row's ``action``.

    Null updates never overwrite stored values. Updates that violate a constraint are deduplicated
    and quarantined in the ``rejected_updates`` table.
    """
    validated = screening.screen_updates(updates, warehouse.companies)
    results = run_concurrently(
        {
            "quarantine": partial(
                _quarantine_updates, warehouse, validated.filter(is_rejected())
            ),
            "winners": partial(pin, _get_latest_valid_updates(validated)),
        }
    )
    changes = upsert_fact_values(warehouse, results["winners"]).select("id", "action")
    merged = sparse_join(warehouse.facts, changes, "id", "left", changes.count())
    return merged.fillna({"action": "unchanged"})


def upsert_fact_values(
    warehouse: Warehouse, updates: DataFrame, n_figures: int | None = None
) -> DataFrame:
    """Upsert the ``update`` value for each natural key and return the inserted or updated facts.

    ``updates`` must already be materialized with ``pin``. The fact table is scanned once, and only
    candidate matches for the updated keys are shuffled. Only files with a changed value are
    rewritten, so no-op updates cause no write. ``n_figures`` is the number of updates, or an upper
    bound, and sizes the filter that selects the candidates.
    """
    filter_words = (
        estimate_filter_words(warehouse.spark, n_figures)
        if n_figures
        else MAX_FILTER_WORDS
    )
    # Force a sort-merge join: facts compress so well that Spark would broadcast too many rows.
    existing = warehouse.facts_near(updates, FACT_KEY, filter_words).hint("merge")
    changes = pin(
        updates.join(existing, list(FACT_KEY), "left")
        .filter(~F.equal_null("update", "value"))
        .select(
            "id",
            *FACT_KEY,
            F.col("update").alias("value"),
            _merge_action_column(F.col("id").isNull(), F.lit(True)),
            "file",
        )
    )
    n_changed, n_updated, max_updated_id = changes.agg(
        F.count("*"), F.count("id"), F.max("id")
    ).first()
    last_id = warehouse.last_fact_id(max_updated_id)
    updated = changes.filter(F.col("id").isNotNull())
    inserted = number_rows(
        changes.filter(F.col("id").isNull()).drop("id"), "id", last_id
    )
    upserted = updated.unionByName(inserted).drop("file")
    if n_changed:
        warehouse.swap_facts(updated, "id", upserted, last_id + n_changed - n_updated)
    return upserted


def preview_margin_changes(
    facts: DataFrame, updates: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return old and new values of the annual results that :func:`merge_facts` would change."""
    is_margin_input = F.col("line_item").isin(REVENUE, NET_INCOME)
    latest_updates = _get_latest_valid_updates(
        screening.screen_updates(updates.filter(is_margin_input), companies)
    )

    def build_measures(version: str) -> list[Column]:
        revenue = sum_line_item(REVENUE, version)
        net_income = sum_line_item(NET_INCOME, version)
        return [
            revenue.alias(f"{version}_revenue"),
            net_income.alias(f"{version}_net_income"),
            ratio(net_income, revenue).alias(f"{version}_net_margin"),
        ]

    same_revenue = F.equal_null("old_revenue", "new_revenue")
    same_net_income = F.equal_null("old_net_income", "new_net_income")
    return (
        facts.filter(is_margin_input)
        .join(latest_updates, list(FACT_KEY), "full")
        .withColumns({"old": F.col("value"), "new": F.coalesce("update", "value")})
        .groupBy("ticker", calendar_year())
        .agg(*build_measures("old"), *build_measures("new"))
        .filter(~(same_revenue & same_net_income))
    )


def _get_latest_valid_updates(validated: DataFrame) -> DataFrame:
    """Return the latest valid value per natural key in the ``update`` column."""
    accepted = validated.filter(is_accepted()).select(*FACT_KEY, *UPDATE_ORDER, "value")
    return get_latest_per_key(accepted, FACT_KEY, UPDATE_ORDER).select(
        *FACT_KEY, F.col("value").alias("update")
    )


def _quarantine_updates(warehouse: Warehouse, rejected: DataFrame) -> None:
    quarantine = warehouse.stored(REJECTED_UPDATES)
    rejected = rejected.select(*REJECTED_UPDATES.columns).distinct()
    quarantine.append(rejected.join(quarantine.read(), "update_id", "left_anti"))


def merge_companies(
    warehouse: Warehouse, registry: DataFrame, sector_map: DataFrame
) -> DataFrame:
    """Upsert current company names and sectors and return the table with each row's ``action``.

    Companies removed from the registry are retained because their facts still reference them.
    Registry rows that fail the field length checks are written to the ``ignored_registry`` table.
    """
    validated = registry.withColumn("verdict", screening.check_company_field_lengths())
    warehouse.stored(IGNORED_REGISTRY).replace(validated.filter(is_rejected()))

    existing = warehouse.companies.toDF("ticker", "stored_name", "stored_sector")
    name = F.coalesce("company_name", "stored_name")
    sector = F.coalesce("sector", "stored_sector")
    has_changed = (name != F.col("stored_name")) | ~sector.eqNullSafe(
        F.col("stored_sector")
    )
    merged = pin(
        existing.join(validated.filter(is_accepted()), "ticker", "full")
        .join(screening.filter_valid_sectors(sector_map), "ticker", "left")
        .select(
            "ticker",
            name.alias("company_name"),
            sector.alias("sector"),
            _merge_action_column(F.col("stored_name").isNull(), has_changed),
        )
    )
    warehouse.stored(COMPANIES).replace(merged.drop("action"))
    return merged
