"""Rank statements by their most anomalous value to prioritize verification.

A value is anomalous if it deviates from the company's values in neighboring periods, or if its
share of revenue or assets deviates from the sector baseline. Both distances are measured on a log
scale and normalized by their typical spread for that item and sector. Log magnitudes ignore signs
and zeros, so a third distance measures how rare those are for the item and the company.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.analytics.ratios import compute_common_size
from ledgerloom.functions.measures import clip, log_abs, ratio
from ledgerloom.operators.joins import BROADCAST_ROWS, lookup
from ledgerloom.operators.ordering import with_position
from ledgerloom.operators.slices import SLICE_COLUMN, Slices
from ledgerloom.runtime.scratch import pin
from ledgerloom.schema import ITEM_KEY, SERIES_KEY, STATEMENT_KEY

# Pseudo-count for shrinking sector baselines toward the market, and the market toward a default.
PRIOR_SAMPLE_SIZE = 10

_PEER_GROUP_KEY = ("sector", *ITEM_KEY)
_SIGNS = (-1, 0, 1)
_DEFAULT_JUMP_SPREAD = 0.4
_DEFAULT_SHARE_SPREAD = 1.0
_MIN_SPREAD = 0.2
# Values with a jump this large are excluded from the baseline so outliers can't mask themselves.
_OUTLIER_JUMP_THRESHOLD = 1.5


def score_statements(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each statement with its ``score``, rank (``position``) and most anomalous value.

    The score is that value's distance minus the expected maximum for the same number of normal
    values, so a statement doesn't rank higher just because it has more line items.
    """
    features = pin(_build_features(facts, companies))
    baselines = pin(_compute_baselines(features))
    share_deviation = F.abs(F.col("log_share") - F.col("usual_share"))
    distances = {
        "history_distance": F.col("jump")
        / F.greatest("jump_spread", F.lit(_MIN_SPREAD)),
        "sector_distance": share_deviation
        / F.greatest("share_spread", F.lit(_MIN_SPREAD)),
        "sign_distance": _sign_z_score(),
    }
    distance = F.sqrt(sum(F.zeroifnull(name) ** 2 for name in distances)).alias(
        "distance"
    )
    statements = (
        _with_baselines(features, baselines)
        .withColumns(distances)
        .groupBy(*STATEMENT_KEY, "sector")
        .agg(
            F.count("*").alias("n_figures"),
            F.max(F.struct(distance, "line_item", "value", *distances)).alias(
                "farthest"
            ),
        )
    )
    score = F.col("farthest.distance") - F.sqrt(2 * F.log("n_figures"))
    scored = statements.select(
        *STATEMENT_KEY, "sector", score.alias("score"), "n_figures", "farthest.*"
    )
    return with_position(scored.drop("distance"), [F.desc("score"), *STATEMENT_KEY])


def _with_baselines(features: DataFrame, baselines: DataFrame) -> DataFrame:
    """Join each row to its baseline, shuffling only the rows of rare items.

    Line item cardinality is unbounded, so the baselines may be too large to broadcast. Those that
    each cover at least ``1 / BROADCAST_ROWS`` of the rows always fit in a broadcast.
    """
    total_rows = baselines.agg(F.zeroifnull(F.sum("n_peers"))).first()[0]
    is_common = F.col("n_peers") * BROADCAST_ROWS >= total_rows
    common, rare = (
        lookup(
            features,
            baselines.filter(is_common),
            _PEER_GROUP_KEY,
            how,
            True,
            table_rows=BROADCAST_ROWS,
        )
        for how in ("inner", "left_anti")
    )
    return common.unionByName(
        lookup(
            rare, baselines.filter(~is_common), _PEER_GROUP_KEY, "left", null_safe=True
        )
    )


def _sign_z_score() -> Column:
    """Score the rarity of a value's sign as a weighted Bernoulli z-score.

    A sign scores low if it is common for the item or is the majority sign in the company's other
    periods. Minor items are often zero, so the weight increases with the item's baseline share.
    """
    own_majority_share = F.when(F.col("own_sign_share") > 0.5, F.col("own_sign_share"))
    frequency = F.greatest(F.get("sign_shares", F.col("sign") + 1), own_majority_share)
    weight = F.coalesce(0.5 + clip(F.exp("usual_share"), 0, 1), F.lit(1))
    return weight * F.sqrt((1 - frequency) / frequency)


def _compute_baselines(features: DataFrame) -> DataFrame:
    """Compute the mean log share, both spreads and market sign frequencies per item and sector."""
    is_inlier = F.zeroifnull("jump") < _OUTLIER_JUMP_THRESHOLD
    share = F.when(is_inlier, F.col("log_share"))
    jump = F.when(is_inlier, F.col("jump"))
    peer_stats = features.groupBy(*_PEER_GROUP_KEY).agg(
        F.count("*").alias("n_peers"),
        F.count(share).alias("n_shares"),
        F.zeroifnull(F.sum(share)).alias("shares"),
        F.zeroifnull(F.sum(share**2)).alias("share_squares"),
        F.count(jump).alias("n_jumps"),
        F.zeroifnull(F.sum(jump**2)).alias("jump_squares"),
        F.count("sign").alias("n_signs"),
        F.array(*[F.count_if(F.col("sign") == sign) for sign in _SIGNS]).alias("signs"),
    )

    def market_sum(value: Column | str) -> Column:
        return F.sum(value).over(Window.partitionBy(*ITEM_KEY))

    def shrink(total: Column, count: Column, prior: Column | float) -> Column:
        return (total + PRIOR_SAMPLE_SIZE * prior) / (count + PRIOR_SAMPLE_SIZE)

    def sum_of_squares(mean: str) -> Column:
        return F.expr(
            f"greatest(share_squares - {mean} * (2 * shares - n_shares * {mean}), 0)"
        )

    n_shares = F.col("n_shares")
    n_jumps = F.col("n_jumps")
    share_variance = shrink(
        market_sum(sum_of_squares("market_share")),
        market_sum(n_shares),
        _DEFAULT_SHARE_SPREAD**2,
    )
    jump_variance = shrink(
        market_sum("jump_squares"), market_sum(n_jumps), _DEFAULT_JUMP_SPREAD**2
    )
    sign_counts = [market_sum(F.col("signs")[index]) for index in range(len(_SIGNS))]
    return (
        peer_stats.withColumn(
            "market_share", ratio(market_sum("shares"), market_sum(n_shares))
        )
        .withColumn(
            "usual_share", shrink(F.col("shares"), n_shares, F.col("market_share"))
        )
        .select(
            *_PEER_GROUP_KEY,
            "n_peers",
            "usual_share",
            F.sqrt(
                shrink(sum_of_squares("usual_share"), n_shares, share_variance)
            ).alias("share_spread"),
            F.sqrt(shrink(F.col("jump_squares"), n_jumps, jump_variance)).alias(
                "jump_spread"
            ),
            F.array(*[ratio(n, market_sum("n_signs")) for n in sign_counts]).alias(
                "sign_shares"
            ),
        )
    )


def _build_features(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Return facts with sector, ``sign``, ``log_share`` and ``jump`` from the closer neighbor.

    An isolated spike is far from both neighbors, while each of those stays close to its other
    neighbor. Nulls and zeros have no logarithm and are not used as neighbors.
    """
    level, sign = F.col("level"), F.col("sign")
    slices = Slices.of(facts, "ticker")
    series_window = Window.partitionBy(*SERIES_KEY, SLICE_COLUMN)
    sign_counts = F.array(*[F.count_if(sign == s).over(series_window) for s in _SIGNS])
    own_sign_share = ratio(
        F.get(sign_counts, sign + 1) - 1, F.count(sign).over(series_window) - 1
    )
    period_window = Window.partitionBy(
        *SERIES_KEY, SLICE_COLUMN, level.isNull()
    ).orderBy("period")
    prev_level = F.coalesce(
        F.lag(level).over(period_window), F.lead(level, 2).over(period_window)
    )
    next_level = F.coalesce(
        F.lead(level).over(period_window), F.lag(level, 2).over(period_window)
    )
    features = (
        compute_common_size(facts, slices)
        .withColumns({"level": log_abs("value"), "sign": F.signum("value").cast("int")})
        .withColumn("own_sign_share", own_sign_share)
        .select(
            *SERIES_KEY,
            SLICE_COLUMN,
            "period",
            "value",
            "sign",
            "own_sign_share",
            log_abs("share").alias("log_share"),
            F.least(F.abs(level - prev_level), F.abs(level - next_level)).alias("jump"),
        )
    )
    return slices.attach(features, companies.select("ticker", "sector")).drop(
        SLICE_COLUMN
    )
