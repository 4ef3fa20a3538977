"""One-year-ahead forecasts of revenue and loss probability.

Facts after ``last_year`` are held out before any computation to prevent data leakage. Where
available, the following year's actuals are returned alongside the forecast for evaluation.
"""

import math
import statistics
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.measures import clip, log_abs, ratio
from ledgerloom.models.fitting import fit_linear, get_latest_per_year
from ledgerloom.operators.joins import lookup
from ledgerloom.runtime.scratch import pin
from ledgerloom.schema import NET_INCOME, REVENUE

LAST_KNOWN_YEAR = 2024
MAX_LOG_GROWTH = 0.5

_LOG_UNIT_ERROR = math.log(1_000)
# Scale of the asinh margin transform: roughly linear within this range of zero, logarithmic beyond.
_THIN_MARGIN = 0.05


def _split_by_year(facts: DataFrame, last_year: int) -> tuple[DataFrame, DataFrame]:
    """Split facts into history through ``last_year`` and a holdout set for the following year."""
    is_history = F.col("period") <= date(last_year, 12, 31)
    is_holdout = ~is_history & (F.col("period") <= date(last_year + 1, 12, 31))
    return facts.filter(is_history), facts.filter(is_holdout)


def forecast_revenue(
    facts: DataFrame,
    last_year: int = LAST_KNOWN_YEAR,
    max_log_growth: float = MAX_LOG_GROWTH,
) -> DataFrame:
    """Forecast next year's revenue for each company with revenue in ``last_year``.

    Growth is decomposed into market growth and company excess growth. Market growth is forecast as
    its historical median, and excess growth is regressed on the company's past excess growth. Past
    and forecast growth are clipped to +/- ``max_log_growth`` so a merger isn't treated as a trend.
    """
    history, holdout = _split_by_year(facts.filter(F.col("value") > 0), last_year)
    growth = pin(
        _with_log_growth(get_latest_per_year(history, revenue=REVENUE), max_log_growth)
    )
    market = pin(
        growth.groupBy("year").agg(F.percentile_approx("growth", 0.5).alias("market"))
    )
    market_growth_rates = [row.market for row in market.dropna().collect()]
    median_market_growth = (
        statistics.median(market_growth_rates) if market_growth_rates else 0.0
    )

    window = Window.partitionBy("ticker").orderBy("year")
    excess = F.col("growth") - F.col("market")
    examples = lookup(growth, market, ["year"], table_rows=market.count()).withColumns(
        {
            "last_lead": F.zeroifnull(excess),
            # Add one to the count to shrink short histories towards market growth.
            "usual_lead": F.zeroifnull(F.sum(excess).over(window))
            / (F.count(excess).over(window) + 1),
            "label": F.lead(excess).over(window),
        }
    )
    expected_growth = median_market_growth + fit_linear(
        examples, ["last_lead", "usual_lead"]
    )
    forecast = F.exp(
        F.col("level") + clip(expected_growth, -max_log_growth, max_log_growth)
    )
    actuals = get_latest_per_year(holdout, actual_revenue=REVENUE).drop("year")
    return (
        examples.filter(F.col("year") == last_year)
        .join(actuals, "ticker", "left")
        .select(
            "ticker",
            F.col("revenue").alias("last_revenue"),
            "actual_revenue",
            forecast.alias("forecast_revenue"),
        )
    )


def _with_log_growth(revenues: DataFrame, limit: float) -> DataFrame:
    """Add log revenue as ``level``, corrected for 1,000x unit errors, and its annual ``growth``."""
    company_window = Window.partitionBy("ticker")
    history_window = company_window.orderBy("year")
    log_revenue = log_abs("revenue")
    unit_error_exponent = F.round(
        (log_revenue - F.median(log_revenue).over(company_window)) / _LOG_UNIT_ERROR
    )
    # At least three years of data are needed to identify the outlier.
    level = (
        log_revenue
        - F.when(F.count("*").over(company_window) >= 3, unit_error_exponent).otherwise(
            0
        )
        * _LOG_UNIT_ERROR
    )
    log_change = F.col("level") - F.lag("level").over(history_window)
    growth = log_change / (F.col("year") - F.lag("year").over(history_window))
    return revenues.withColumn("level", level).withColumn(
        "growth", clip(growth, -limit, limit)
    )


def predict_loss(facts: DataFrame, last_year: int = LAST_KNOWN_YEAR) -> DataFrame:
    """Predict next year's loss probability for each company reporting net income in ``last_year``.

    Fits a logistic regression of next-year losses on historical margins and losses.
    """
    history, holdout = _split_by_year(facts, last_year)
    financials = get_latest_per_year(history, revenue=REVENUE, net_income=NET_INCOME)
    window = Window.partitionBy("ticker").orderBy("year")
    is_loss = (F.col("net_income") < 0).cast("double")
    # Fall back to the sign of net income when there is no positive revenue.
    margin = F.when(F.col("revenue") > 0, clip(ratio("net_income", "revenue"), -1, 1))
    scaled_margin = F.coalesce(F.asinh(margin / _THIN_MARGIN), F.signum("net_income"))
    has_next_year = F.lead("year").over(window) == F.col("year") + 1
    features = {
        "is_loss": is_loss,
        "loss_share": F.avg(is_loss).over(window),
        "margin": scaled_margin,
        "previous_margin": F.coalesce(F.lag(scaled_margin).over(window), scaled_margin),
        "usual_margin": F.avg(scaled_margin).over(window),
    }
    label = F.when(has_next_year, F.lead(is_loss).over(window))
    examples = pin(
        financials.dropna(subset="net_income").withColumns({**features, "label": label})
    )
    probability = fit_linear(examples, list(features), logistic=True)
    actuals = get_latest_per_year(holdout, actual=NET_INCOME).drop("year")
    return (
        examples.filter(F.col("year") == last_year)
        .join(actuals, "ticker", "left")
        .select(
            "ticker",
            F.col("net_income").alias("last_net_income"),
            (F.col("actual") < 0).alias("actual_loss"),
            probability.alias("loss_probability"),
        )
    )
