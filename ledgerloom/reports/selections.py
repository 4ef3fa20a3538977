"""Evaluate all user selections on the profitability sheet in one batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import lookup
from ledgerloom.reports.sheets import compute_profitability

# Value of the dashboard's axis parameter when no point is selected.
DEFAULT_AXIS_MAX = 3.42489319047367


def explode_selected_companies(selections: DataFrame) -> DataFrame:
    """Explode each selection into one row per distinct ticker in its filter."""
    tickers = F.array_distinct(F.array_compact("tickers"))
    return selections.select(
        "selection_id", "selected_at", F.explode(tickers).alias("ticker")
    )


def compute_profitability_by_selection(
    selections: DataFrame, view: DataFrame
) -> DataFrame:
    """Compute the profitability sheet filtered to each selection's companies."""
    selected_df = explode_selected_companies(selections).drop("selected_at")
    return lookup(selected_df, compute_profitability(view), ["ticker"])


def axis_end(
    selections: DataFrame, view: DataFrame, default_max: float = DEFAULT_AXIS_MAX
) -> DataFrame:
    """Return the highest net margin among each selection's points, or ``default_max`` if none."""
    points_df = selections.select(
        "selection_id", F.inline_outer(F.array_distinct("points"))
    )
    margins_df = compute_profitability(view).withColumn("year", F.year("period_year"))
    return (
        lookup(points_df, margins_df, ["ticker", "year"], "left")
        .groupBy("selection_id")
        .agg(
            F.count("net_margin").alias("n_points"),
            F.coalesce(F.max("net_margin"), F.lit(default_max)).alias("axis_end"),
        )
    )
