"""Version history and point-in-time lookups built from the fact update feed.

Frequently fetched companies skew the feed, even within a single fact key. Both analyses therefore
use a :class:`Timeline`, which distributes a hot key's rows across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.measures import in_expected_statement, ratio
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.ordering import Timeline
from ledgerloom.reports.selections import explode_selected_companies
from ledgerloom.runtime.scratch import pin
from ledgerloom.schema import FACT_KEY, NET_INCOME, REVENUE, UPDATE_ORDER


def fact_versions(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive fetches of the same value."""
    columns = [*FACT_KEY, *UPDATE_ORDER, "value"]
    fetches = pin(updates.select(*columns).dropna().distinct())
    change_flag = (~F.col("previous.value").eqNullSafe(F.col("value"))).cast("bigint")
    versioned_fetches = (
        Timeline.of(fetches, FACT_KEY, UPDATE_ORDER)
        .max_before(previous=F.struct(*UPDATE_ORDER, "value"))
        .sum_before(earlier_runs=change_flag)
        .rows.withColumn("own_version", F.col("earlier_runs") + change_flag)
    )
    # A fetch that opens a version also closes the previous one, so emit a row for both.
    is_own_version = F.col("version") == F.col("own_version")
    versions = F.sequence(F.greatest("earlier_runs", F.lit(1)), F.col("own_version"))
    return (
        versioned_fetches.withColumn("version", F.explode(versions))
        .groupBy(*FACT_KEY, "version")
        .agg(
            F.max(F.when(is_own_version, F.col("value"))).alias("value"),
            F.count_if(is_own_version).alias("n_updates"),
            F.min("fetched_at").alias("valid_from"),
            F.max(F.when(~is_own_version, F.col("fetched_at"))).alias("valid_to"),
        )
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def get_margin_at_selection(selections: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each selected company's latest net margin received as of the selection time.

    This as-of join unions updates and selections into one timeline per company, where each
    selection takes the latest preceding values. Joining each selection to all earlier updates
    would be quadratic.
    """
    selection_events = explode_selected_companies(selections).select(
        "ticker",
        F.col("selected_at").alias("at"),
        F.lit(True).alias("is_selection"),
        F.col("selection_id").alias("id"),
    )
    update_events = _get_usable_updates(updates).select(
        "ticker",
        F.col("usable_at").alias("at"),
        F.lit(False).alias("is_selection"),
        F.col("update_id").alias("id"),
        "line_item",
        F.struct("period", *UPDATE_ORDER, "value").alias("figure"),
    )

    def get_figure(line_item: str) -> Column:
        return F.when(F.col("line_item") == line_item, F.col("figure"))

    events = pin(update_events.unionByName(selection_events, allowMissingColumns=True))
    return (
        Timeline.of(events, ["ticker"], ["at", "is_selection", "id"])
        .max_before(revenue=get_figure(REVENUE), net_income=get_figure(NET_INCOME))
        .rows.filter("is_selection")
        .select(
            F.col("id").alias("selection_id"),
            "ticker",
            "revenue.period",
            F.col("revenue.value").alias("revenue"),
            F.col("net_income.value").alias("net_income"),
            ratio("net_income.value", "revenue.value").alias("net_margin"),
        )
    )


def _get_usable_updates(updates: DataFrame) -> DataFrame:
    """Return revenue and net income updates with a ``usable_at`` timestamp.

    An update is usable once it has been received and its period has values for both line items.
    """
    margin_updates = updates.filter(in_expected_statement(REVENUE, NET_INCOME))
    margin_updates = margin_updates.dropna(
        subset=["ticker", "period", "value"]
    ).distinct()
    first_received = [
        F.min(F.when(F.col("line_item") == item, F.col("received_at"))).alias(name)
        for name, item in (("revenue_at", REVENUE), ("net_income_at", NET_INCOME))
    ]
    complete_periods = (
        margin_updates.groupBy("ticker", "period").agg(*first_received).dropna()
    )
    return lookup(margin_updates, complete_periods, ["ticker", "period"]).withColumn(
        "usable_at", F.greatest("received_at", "revenue_at", "net_income_at")
    )
