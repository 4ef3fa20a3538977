"""Suggest mappings from a company's line items to the core metrics it doesn't report.

Training examples come from companies that do report the metric: an item is labeled a match if its
values equal the metric's. A logistic regression predicts that label from features that remain
available when the metric is missing: the item's name, how that name maps at other companies, and
the magnitude and sign of its values.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.measures import clip, log_abs
from ledgerloom.functions.names import name_similarity
from ledgerloom.models.fitting import fit_linear
from ledgerloom.operators.filters import sift
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.ordering import get_latest_per_key
from ledgerloom.reports.view import filter_core_facts
from ledgerloom.runtime.scratch import pin
from ledgerloom.schema import SERIES_KEY, STATEMENT_KEY

MIN_CONFIDENCE = 0.5

_FEATURES = ("name_match", "agreement", "size_gap", "sign_gap")
# The name_match feature rises linearly from 0 to 1 between these similarity thresholds.
_UNRELATED, _MISTYPED = 0.65, 0.85
_EQUAL_VALUES_THRESHOLD = 0.8


def suggest_mappings(
    facts: DataFrame, core_metrics: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return the best candidate item and its evidence per company and missing core metric.

    ``agreement`` ranges from -1 (other companies reporting both names give them different values)
    to 1 (equal values). ``size_gap`` is the item's distance from the metric's mean magnitude, in
    standard deviations.
    """
    nonzero_facts = facts.filter(F.col("value") != 0)
    pairs = pin(_build_candidate_pairs(nonzero_facts, core_metrics))
    pairs = pin(_with_name_features(pairs))
    rounded_features = [F.round(name, 1).alias(name) for name in _FEATURES]
    examples = pairs.groupBy(*rounded_features, "label").agg(
        F.count("*").alias("weight")
    )
    confidence = fit_linear(examples, _FEATURES, logistic=True)

    unlabeled_pairs = pairs.filter(F.col("label").isNull())
    candidates = lookup(
        unlabeled_pairs, core_metrics, ["line_item"], "left_anti"
    ).select(
        "ticker",
        "core_item",
        "metric_category",
        "statement_type",
        "line_item",
        "name_similarity",
        "agreement",
        "size_gap",
        confidence.alias("confidence"),
    )
    suggestions = candidates.filter(F.col("confidence") >= min_confidence)
    return get_latest_per_key(
        suggestions, ["ticker", "core_item"], ["confidence", "line_item"]
    )


def _profile_series(facts: DataFrame) -> DataFrame:
    """Compute each series' length, positive rate and log ``size`` relative to the statement max."""
    series_stats = pin(
        facts.groupBy(*SERIES_KEY).agg(
            F.count("*").alias("n_figures"),
            F.avg(log_abs("value")).alias("size"),
            F.avg((F.col("value") > 0).cast("int")).alias("positive"),
        )
    )
    group_key = ["ticker", "statement_type"]
    max_sizes = series_stats.groupBy(*group_key).agg(F.max("size").alias("largest"))
    rel_size = F.col("size") - F.col("largest")
    return (
        lookup(series_stats, max_sizes, group_key)
        .withColumn("size", rel_size)
        .drop("largest")
    )


def _profile_core_metrics(
    core_series_stats: DataFrame, core_metrics: DataFrame
) -> DataFrame:
    """Compute each core metric's size and sign statistics for its most common statement type."""
    metric_stats = (
        lookup(core_series_stats, core_metrics, ["line_item"])
        .groupBy(
            F.col("line_item").alias("core_item"), "metric_category", "statement_type"
        )
        .agg(
            F.count("*").alias("n_companies"),
            F.avg("size").alias("usual_size"),
            F.greatest(F.stddev("size"), F.lit(0.5)).alias("size_spread"),
            F.avg("positive").alias("usually_positive"),
        )
    )
    return get_latest_per_key(
        metric_stats, ["core_item"], ["n_companies", "statement_type"]
    )


def _count_core_matches(facts: DataFrame, core_metrics: DataFrame) -> DataFrame:
    """Count the periods (``n_equal``) in which a series has the same value as a core metric."""
    join_key = [*STATEMENT_KEY, "value"]
    core_facts = filter_core_facts(facts, core_metrics).withColumnRenamed(
        "line_item", "core_item"
    )
    core_facts = pin(core_facts.select(*join_key, "core_item"))
    matches = lookup(sift(facts, core_facts, join_key).candidates, core_facts, join_key)
    return matches.groupBy(*SERIES_KEY, "core_item").agg(F.count("*").alias("n_equal"))


def _build_candidate_pairs(facts: DataFrame, core_metrics: DataFrame) -> DataFrame:
    """Pair each series with its statement's core metrics, with a ``label`` if both are reported."""
    series_stats = pin(_profile_series(facts))
    core_series_stats = filter_core_facts(series_stats, core_metrics)
    metric_stats = pin(_profile_core_metrics(core_series_stats, core_metrics))
    core_key = ["ticker", "statement_type", "core_item"]
    core_lengths = core_series_stats.select(*SERIES_KEY, "n_figures").toDF(
        *core_key, "n_core_figures"
    )
    pairs = lookup(
        series_stats, metric_stats, ["statement_type"], table_rows=metric_stats.count()
    )
    is_match = F.zeroifnull("n_equal") >= _EQUAL_VALUES_THRESHOLD * F.least(
        "n_figures", "n_core_figures"
    )
    size_gap = F.abs(F.col("size") - F.col("usual_size")) / F.col("size_spread")
    return (
        lookup(pairs, core_lengths, core_key, "left")
        .join(
            _count_core_matches(facts, core_metrics), [*SERIES_KEY, "core_item"], "left"
        )
        .select(
            *SERIES_KEY,
            "core_item",
            "metric_category",
            F.when(F.col("n_core_figures").isNotNull(), is_match.cast("int")).alias(
                "label"
            ),
            clip(size_gap, 0, 5).alias("size_gap"),
            F.abs(F.col("positive") - F.col("usually_positive")).alias("sign_gap"),
        )
    )


def _with_name_features(pairs: DataFrame) -> DataFrame:
    """Add name similarity and leave-one-out agreement among companies that report both names."""
    pair_key = ["line_item", "core_item"]
    vote = F.zeroifnull(
        F.when(F.col("line_item") != F.col("core_item"), 2 * F.col("label") - 1)
    )
    name_stats = pairs.groupBy(*pair_key).agg(
        F.sum(vote).alias("balance"),
        F.sum(F.abs(vote)).alias("n_votes"),
        name_similarity(F.col("line_item"), F.col("core_item")).alias(
            "name_similarity"
        ),
    )
    scaled_similarity = (F.col("name_similarity") - _UNRELATED) / (
        _MISTYPED - _UNRELATED
    )
    return lookup(pairs, name_stats, pair_key).withColumns(
        {
            "name_match": clip(scaled_similarity, 0, 1),
            "agreement": (F.col("balance") - vote)
            / (F.col("n_votes") - F.abs(vote) + 1),
        }
    )
