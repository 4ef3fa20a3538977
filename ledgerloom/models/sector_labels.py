"""Predict a company's sector from its reported facts using naive Bayes.

The model is a table of feature counts. Subtracting a company's own contribution gives exactly the
model that would have been trained without it. Every prediction is therefore leave-one-out, and can
be used to validate the company's stored label.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.models.clusters import PROFILE_FEATURES, build_business_profiles
from ledgerloom.operators.joins import lookup
from ledgerloom.runtime.scratch import pin
from ledgerloom.schema import ITEM_KEY

MIN_LABELLED = 10

_SMOOTHING = 0.5
_RATIO_BIN_WIDTH = 0.1
# Sentinel feature assigned to every company, so its counts equal the sector sizes.
_ANY_COMPANY = 0


def predict_sectors(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Return ``predicted_sector`` and ``confidence`` for each company with facts.

    Both are null if fewer than ``MIN_LABELLED`` other companies have a label.
    """
    features = pin(_extract_shared_features(facts, companies))
    counts = pin(features.groupBy("trait", F.col("sector").alias("candidate")).count())
    n_counts, n_features = counts.agg(F.count("*"), F.count_distinct("trait")).first()
    is_sentinel = F.col("trait") == _ANY_COMPANY
    counts = counts.dropna()
    sector_totals = counts.groupBy("candidate").agg(
        F.sum(F.when(is_sentinel, F.col("count"))).alias("members"),
        F.sum("count").alias("all_traits"),
    )
    company_totals = features.groupBy("ticker", "sector").agg(
        F.count("*").alias("own_traits")
    )

    own_count = F.col("sector").eqNullSafe(F.col("candidate")).cast("int")
    log_count = _as_decimal(F.log1p((F.col("count") - own_count) / _SMOOTHING))
    log_count_sums = (
        lookup(features, counts, ["trait"], table_rows=n_counts)
        .groupBy("ticker", "candidate")
        .agg(F.sum(log_count).cast("double").alias("support"))
    )
    sector_size = F.col("members") - own_count
    smoothed_total = (
        F.col("all_traits") - own_count * F.col("own_traits") + _SMOOTHING * n_features
    )
    log_likelihood = F.col("support") - F.col("own_traits") * F.log(smoothed_total)
    # Features are highly correlated, so scale down the score to avoid overconfident predictions.
    score = (F.log(sector_size) + log_likelihood) / F.sqrt("own_traits")
    scores = (
        lookup(
            log_count_sums.join(company_totals, "ticker"),
            sector_totals,
            ["candidate"],
            table_rows=n_counts,
        )
        .filter(sector_size > 0)
        .select(
            "ticker", "candidate", sector_size.alias("members"), score.alias("score")
        )
    )
    return company_totals.join(_select_best_candidates(scores), "ticker", "left").drop(
        "own_traits"
    )


def _as_decimal(value: Column) -> Column:
    """Cast to decimal so that sums are deterministic regardless of row order."""
    return value.cast("decimal(8,5)")


def _extract_shared_features(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Extract line item and binned ratio features, excluding those unique to one company."""
    items = facts.select("ticker", F.xxhash64(*ITEM_KEY).alias("trait")).distinct()
    bins = [
        F.xxhash64(F.lit(name), F.floor(F.col(name) / _RATIO_BIN_WIDTH))
        for name in PROFILE_FEATURES
    ]
    ratios = build_business_profiles(facts).select(
        "ticker", F.explode(F.array(*bins)).alias("trait")
    )
    sentinels = items.select("ticker", F.lit(_ANY_COMPANY).alias("trait")).distinct()
    features = items.union(ratios).union(sentinels)
    features = pin(lookup(features, companies.select("ticker", "sector"), ["ticker"]))
    counts = features.groupBy("trait").count()
    shared_features = counts.filter(
        (F.col("count") > 1) | (F.col("trait") == _ANY_COMPANY)
    )
    return lookup(features, shared_features, ["trait"], "left_semi")


def _select_best_candidates(scores: DataFrame) -> DataFrame:
    odds = F.exp(F.col("score") - F.max("score").over(Window.partitionBy("ticker")))
    return (
        scores.withColumn("odds", odds)
        .groupBy("ticker")
        .agg(
            F.min_by("candidate", F.struct(-F.col("score"), "candidate")).alias(
                "predicted_sector"
            ),
            (1 / F.sum(_as_decimal(F.col("odds"))).cast("double")).alias("confidence"),
            F.sum("members").alias("n_labelled"),
        )
        .filter(F.col("n_labelled") >= MIN_LABELLED)
        .drop("n_labelled")
    )
