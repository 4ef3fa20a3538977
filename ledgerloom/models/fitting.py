"""Shared helpers for building yearly series and fitting linear models on a few feature columns."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.measures import calendar_year, in_expected_statement
from ledgerloom.runtime.scratch import pin

# Ridge penalty strength as a pseudo-count of examples, so it decays as the training set grows.
PRIOR_EXAMPLES = 1.0

_MIN_PENALTY = 1e-4


def get_latest_per_year(facts: DataFrame, **line_items: str) -> DataFrame:
    """Return the latest reported value of each given headline item per ticker and calendar year."""

    def latest_value(item: str) -> Column:
        return F.max_by("value", F.when(F.col("line_item") == item, F.col("period")))

    return (
        facts.filter(
            in_expected_statement(*line_items.values()) & F.col("value").isNotNull()
        )
        .groupBy("ticker", calendar_year())
        .agg(*[latest_value(item).alias(name) for name, item in line_items.items()])
    )


def fit_linear(
    examples: DataFrame, features: Sequence[str], logistic: bool = False
) -> Column:
    """Fit a ridge model to ``label`` and return its prediction as a column expression.

    Rows are weighted by the ``weight`` column, if present. If the label is constant, fitting is
    skipped and the prediction is the mean label (smoothed when ``logistic`` is set).
    """
    weight = F.col("weight") if "weight" in examples.columns else F.lit(1)
    training = pin(
        examples.filter(F.col("label").isNotNull()).select(
            array_to_vector(F.array(*features).cast("array<double>")).alias("features"),
            F.col("label").cast("double"),
            weight.cast("double").alias("weight"),
        )
    )
    weight_sum, label_sum, labels_vary = training.agg(
        F.zeroifnull(F.sum("weight")),
        F.zeroifnull(F.sum(F.col("label") * F.col("weight"))),
        F.min("label") < F.max("label"),
    ).first()
    if not labels_vary:
        return F.lit(
            (label_sum + 0.5) / (weight_sum + 1)
            if logistic
            else label_sum / max(weight_sum, 1)
        )
    model = GeneralizedLinearRegression(
        family="binomial" if logistic else "gaussian",
        weightCol="weight",
        regParam=_MIN_PENALTY + PRIOR_EXAMPLES / weight_sum,
        maxIter=15,
        tol=1e-2,
    ).fit(training)
    terms = [
        F.col(name) * float(coef) for name, coef in zip(features, model.coefficients)
    ]
    score = sum(terms, F.lit(model.intercept))
    return 1 / (1 + F.exp(-score)) if logistic else score
