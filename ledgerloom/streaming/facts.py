"""Streaming jobs that incrementally maintain facts and reports from the update feed."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import lookup
from ledgerloom.quality.screening import (
    MISSING_VALUE,
    is_accepted,
    is_rejected,
    screen_updates,
)
from ledgerloom.reports.headlines import compute_yearly_results
from ledgerloom.reports.sheets import RESULT_ITEMS
from ledgerloom.reports.view import tag_core_metrics
from ledgerloom.schema import FACT_KEY, STATEMENT_TYPES, UPDATE_ORDER, UPDATES
from ledgerloom.sources.merge_rule import MergeRule
from ledgerloom.streaming.job import (
    STATE_BUCKETS,
    StreamJob,
    Transform,
    build_merge_job,
    build_reporting_job,
    build_routing_job,
)
from ledgerloom.streaming.repeats import with_deduplication


def _filter_complete_updates(updates: DataFrame) -> DataFrame:
    """Return updates whose key columns and value are all non-null."""
    return updates.select(*FACT_KEY, "value", *UPDATE_ORDER).dropna(
        subset=[*FACT_KEY, "value"]
    )


def build_validation_job(
    updates: DataFrame, companies: DataFrame, core_metrics: DataFrame, folder: str
) -> StreamJob:
    """Build a job that routes updates to the ``accepted``, ``quarantined`` or ``unreported`` table.

    Updates are deduplicated first. Accepted updates are tagged like rows of the reporting view.
    """

    def build_untagged_route(condition: Column) -> Transform:
        return lambda screened: screened.filter(condition).select(
            *UPDATES.columns, "verdict"
        )

    routes = {
        "accepted": lambda screened: tag_core_metrics(
            screened.filter(is_accepted()), core_metrics
        ),
        "quarantined": build_untagged_route(is_rejected()),
        "unreported": build_untagged_route(F.col("verdict") == MISSING_VALUE),
    }

    def union_verdicts(tables: dict[str, DataFrame]) -> DataFrame:
        routed = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tables.values()
        )
        return routed.select("update_id", "verdict", "sector", "is_core_metric")

    validate = partial(screen_updates, companies=companies)
    return with_deduplication(
        "update_id",
        build_routing_job(updates, folder, validate, routes, union_verdicts),
    )


def build_current_facts_job(updates: DataFrame, folder: str) -> StreamJob:
    """Build a job that upserts the most recently fetched value of each fact.

    The upsert is idempotent, so no deduplication state is needed.
    """
    return build_merge_job(
        _filter_complete_updates(updates), folder, MergeRule(FACT_KEY, UPDATE_ORDER)
    )


def build_net_margin_job(
    updates: DataFrame,
    facts: DataFrame,
    companies: DataFrame,
    folder: str,
    n_buckets: int = STATE_BUCKETS,
) -> StreamJob:
    """Build a job that maintains yearly net margins in the ``report`` table, seeded from ``facts``.

    Restatements replace earlier values, so the current values are also stored, bucketed by ticker.
    Only two line items are tracked, which keeps the row count per ticker small.
    """

    def filter_result_items(df: DataFrame) -> DataFrame:
        is_known_type = F.col("statement_type").isin(*STATEMENT_TYPES)
        return _filter_complete_updates(df).filter(
            is_known_type & F.col("line_item").isin(*RESULT_ITEMS)
        )

    def compute_margins(current_facts: DataFrame) -> DataFrame:
        return lookup(
            compute_yearly_results(current_facts), companies, ["ticker"], "left_semi"
        )

    # Stored facts have no fetch time, so any update takes precedence over them.
    null_order_columns = {
        name: F.lit(None).cast(UPDATES.columns[name]) for name in UPDATE_ORDER
    }
    initial_state = filter_result_items(facts.withColumns(null_order_columns))
    rule = MergeRule(FACT_KEY, UPDATE_ORDER, bucket_by=["ticker"], buckets=n_buckets)
    return build_reporting_job(
        filter_result_items(updates),
        folder,
        initial_state,
        rule,
        compute_margins,
        ["ticker", "year"],
    )
