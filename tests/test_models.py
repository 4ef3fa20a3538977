"""Tests for model holdout accuracy, target leakage and handling of insufficient training data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerloom.models.anomalies import score_statements
from ledgerloom.models.clusters import PROFILE_FEATURES, cluster_peers
from ledgerloom.models.core_mappings import suggest_mappings
from ledgerloom.models.fitting import fit_linear
from ledgerloom.models.forecasts import forecast_revenue, predict_loss
from ledgerloom.models.revenue_index import revenue_index
from ledgerloom.models.sector_labels import predict_sectors
from ledgerloom.schema import (
    ASSETS,
    COMPANIES,
    LIABILITIES,
    NET_INCOME,
    REVENUE,
    STATEMENT_KEY,
)
from ledgerloom.sources.data_folder import DataFolder
from tests.support import to_multiset, make_facts_df, make_df, sample_data_dir


@pytest.fixture(scope="module")
def data(spark) -> DataFolder:
    return DataFolder(spark, sample_data_dir("sf0.01"))


def collect_by_ticker(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("ticker").sort_index()


def with_scaled_values(facts_df, condition, factor):
    value = F.when(condition, F.col("value") * factor).otherwise(F.col("value"))
    return facts_df.withColumn("value", value.cast("decimal(28,6)"))


def test_revenue_forecast_beats_naive_baseline_without_leakage(data):
    forecasts = collect_by_ticker(forecast_revenue(data.facts))
    holdout = forecasts.dropna().astype(float)
    errors = (
        holdout.sub(holdout.actual_revenue, axis=0)
        .abs()
        .div(holdout.actual_revenue, axis=0)
    )
    assert len(holdout) > 100
    assert errors.forecast_revenue.median() < 0.9 * errors.last_revenue.median()
    perturbed_df = with_scaled_values(data.facts, F.year("period") > 2024, 3)
    perturbed_forecasts = collect_by_ticker(forecast_revenue(perturbed_df))
    np.testing.assert_allclose(
        perturbed_forecasts.forecast_revenue, forecasts.forecast_revenue, rtol=1e-9
    )


def test_forecast_handles_missing_history_and_unit_errors():
    single_year_df = make_facts_df(
        [("A", "income", REVENUE, 2024, 50), ("B", "income", REVENUE, 2024, 0)]
    )
    assert collect_by_ticker(
        forecast_revenue(single_year_df)
    ).forecast_revenue.to_dict() == {"A": pytest.approx(50)}
    misscaled_revenues = {2021: 100, 2022: 100, 2023: 100, 2024: 100_000}
    facts_df = make_facts_df(
        [("A", "income", REVENUE, *entry) for entry in misscaled_revenues.items()]
    )
    assert forecast_revenue(facts_df).first().forecast_revenue == pytest.approx(100)


def test_loss_prediction_has_high_auc_without_leakage(data):
    predictions = collect_by_ticker(predict_loss(data.facts))
    holdout = predictions.dropna()
    is_loss = holdout.actual_loss.astype(bool)
    positive_scores = holdout.loss_probability[is_loss]
    negative_scores = holdout.loss_probability[~is_loss]
    assert (
        np.greater.outer(positive_scores.values, negative_scores.values).mean() > 0.85
    )
    assert predictions.loss_probability.between(0, 1).all()
    perturbed_predictions = collect_by_ticker(
        predict_loss(with_scaled_values(data.facts, F.year("period") > 2024, -1))
    )
    np.testing.assert_allclose(
        perturbed_predictions.loss_probability, predictions.loss_probability, rtol=1e-9
    )


def test_loss_probability_is_low_without_historical_losses():
    facts_df = make_facts_df(
        [("A", "income", NET_INCOME, year, 1) for year in range(1990, 2025)]
    )
    assert 0 < predict_loss(facts_df).first().loss_probability < 0.05


def test_clusters_are_compact_and_assign_companies_to_nearest_centroid(data):
    companies = collect_by_ticker(cluster_peers(data.facts))
    points = companies[list(PROFILE_FEATURES)] / companies[list(PROFILE_FEATURES)].std()
    centroids = points.groupby(companies.cluster).mean()
    squared_distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (squared_distances.argmin(axis=1) == companies.cluster).mean() >= 0.95
    inertia = squared_distances[np.arange(len(points)), companies.cluster].sum()
    assert inertia <= 0.55 * ((points - points.mean()) ** 2).values.sum()


@pytest.mark.parametrize("n_companies", [0, 1, 3])
def test_fewer_companies_than_clusters(n_companies):
    items = {
        REVENUE: "income",
        NET_INCOME: "income",
        ASSETS: "balance",
        LIABILITIES: "balance",
    }
    rows = [
        (f"C{n}", statement_type, item, 2025, n if item == NET_INCOME else 10)
        for n in range(n_companies)
        for item, statement_type in items.items()
    ]
    clusters = [row.cluster for row in cluster_peers(make_facts_df(rows)).collect()]
    assert sorted(clusters) == list(range(n_companies))


def test_sector_prediction_is_accurate_without_label_leakage(data):
    predictions = collect_by_ticker(predict_sectors(data.facts, data.companies))
    labelled = predictions.dropna()
    assert (labelled.sector == labelled.predicted_sector).mean() > 0.85
    assert predictions.confidence.between(0, 1).all()

    least_confident = labelled.confidence.idxmin()
    sector = F.when(
        F.col("ticker") == least_confident, "A Sector Of Its Own"
    ).otherwise(F.col("sector"))
    perturbed_predictions = collect_by_ticker(
        predict_sectors(data.facts, data.companies.withColumn("sector", sector))
    )
    assert (
        perturbed_predictions.predicted_sector[least_confident]
        == predictions.predicted_sector[least_confident]
    )
    assert (
        perturbed_predictions.confidence[least_confident]
        == predictions.confidence[least_confident]
    )


def test_sector_prediction_requires_ten_other_labelled_companies():
    companies = [(f"C{n}", "Name", "Retail" if n < 10 else None) for n in range(11)]
    facts_df = make_facts_df(
        [(ticker, "income", ticker, 2025, None) for ticker, *_ in companies]
    )
    company_without_facts = ("IDLE", "Name", "Mining")
    predictions_df = predict_sectors(
        facts_df, make_df([*companies, company_without_facts], COMPANIES.ddl)
    )
    expected = [(f"C{n}", "Retail", None, None) for n in range(10)] + [
        ("C10", None, "Retail", 1.0)
    ]
    assert to_multiset(predictions_df) == to_multiset(expected)


def test_revenue_index_matches_least_squares_fit(data):
    revenues = data.facts.where(
        f"line_item = '{REVENUE}' AND statement_type = 'income'"
    )
    revenues = revenues.where("value > 0").join(data.companies.dropna(), "ticker")
    revenues = revenues.withColumn("year", F.year("period")).toArrow().to_pandas()
    revenues = revenues.sort_values("period").drop_duplicates(
        ["ticker", "year"], keep="last"
    )
    expected = {}
    for sector, rows in revenues.groupby("sector"):
        year_dummies = pd.get_dummies(rows.year)
        design_matrix = np.hstack([year_dummies, pd.get_dummies(rows.ticker)]).astype(
            float
        )
        coefficients = np.linalg.lstsq(
            design_matrix, np.log(rows.value.astype(float)), rcond=None
        )[0]
        for year, coefficient in zip(year_dummies, coefficients):
            expected[sector, year, year_dummies[year].sum()] = 100 * np.exp(
                coefficient - coefficients[0]
            )
    index_rows = revenue_index(data.facts, data.companies).collect()
    assert {row[:3]: row.revenue_index for row in index_rows} == pytest.approx(expected)


def test_revenue_index_is_null_for_years_disconnected_from_base_year():
    revenues = [("A", 2018, 10), ("A", 2020, 20), ("B", 2020, 7), ("B", 2019, 21)]
    revenues += [("C", 2022, 1), ("C", 2023, 2)]
    facts_df = make_facts_df(
        [(ticker, "income", REVENUE, year, value) for ticker, year, value in revenues]
    )
    index_df = revenue_index(
        facts_df, make_df([(t, "Name", "Retail") for t in "ABC"], COMPANIES.ddl)
    )
    assert dict(index_df.select("year", "revenue_index").collect()) == pytest.approx(
        {2018: 100, 2019: 600, 2020: 200, 2022: None, 2023: None}
    )


def test_missing_core_metric_maps_only_to_synonym_or_misspelling(data):
    def get_tickers_reporting(item):
        return {
            row.ticker for row in data.facts.where(F.col("line_item") == item).collect()
        }

    with_synonym = sorted(
        get_tickers_reporting(REVENUE) & get_tickers_reporting("Turnover")
    )[:8]
    without_synonym = sorted(
        get_tickers_reporting(REVENUE) - get_tickers_reporting("Turnover")
    )
    mistyped = without_synonym[:8]
    unreported = without_synonym[8:16]

    def is_revenue_of(tickers):
        return (F.col("line_item") == REVENUE) & F.col("ticker").isin(tickers)

    line_item = F.when(is_revenue_of(mistyped), "Total Revenues").otherwise(
        F.col("line_item")
    )
    facts_df = data.facts.where(~is_revenue_of(with_synonym + unreported))
    facts_df = facts_df.withColumn("line_item", line_item)
    suggestions_df = suggest_mappings(facts_df, data.core_metrics).where(
        F.col("core_item") == REVENUE
    )
    suggested_items = dict(suggestions_df.select("ticker", "line_item").collect())
    assert [
        suggested_items.get(ticker) for ticker in with_synonym + mistyped + unreported
    ] == (["Turnover"] * 8 + ["Total Revenues"] * 8 + [None] * 8)
    assert not suggested_items.keys() & set(without_synonym[16:])


@pytest.mark.parametrize("factor", [100, -1, 0])
def test_injected_anomalies_rank_near_the_top(data, factor):
    targets = data.facts.where(F.col("line_item") == ASSETS).where("value > 0")
    targets = targets.orderBy(F.xxhash64("id")).limit(20).collect()
    facts_df = with_scaled_values(
        data.facts, F.col("id").isin([row.id for row in targets]), factor
    )
    ranking = score_statements(facts_df, data.companies).collect()
    assert [row.position for row in ranking] == list(range(1, len(ranking) + 1))
    top_keys = {
        tuple(row[name] for name in STATEMENT_KEY)
        for row in ranking[: len(ranking) // 25]
    }
    assert {tuple(row[name] for name in STATEMENT_KEY) for row in targets} <= top_keys


def test_typical_loss_is_not_an_anomaly():
    def build_facts(net_income):
        peer_rows = [
            (f"C{n}", "income", NET_INCOME, year, -10 if (n + year) % 5 == 0 else 10)
            for n in range(30)
            for year in range(2020, 2026)
        ]
        target_history = [
            ("OWN", "income", NET_INCOME, year, 10) for year in range(2020, 2025)
        ]
        return make_facts_df(
            [
                *peer_rows,
                *target_history,
                ("OWN", "income", NET_INCOME, 2025, net_income),
            ]
        )

    def get_score(net_income):
        scores_df = score_statements(
            build_facts(net_income), make_df([], COMPANIES.ddl)
        )
        return scores_df.where("ticker = 'OWN' AND year(period) = 2025").first().score

    assert get_score(-10) < 2.5 and get_score(0) > 7


def test_sector_distance_changes_smoothly_with_sector_size():
    def get_sector_distance(n_peers):
        rent_shares = {f"C{n}": 20 + n % 3 for n in range(n_peers - 1)} | {"OWN": 60}
        rows = [(ticker, "income", REVENUE, 2025, 100) for ticker in rent_shares]
        rows += [
            (ticker, "income", "Rent", 2025, share)
            for ticker, share in rent_shares.items()
        ]
        companies_df = make_df(
            [(ticker, "Name", "Retail") for ticker in rent_shares], COMPANIES.ddl
        )
        top_row = score_statements(make_facts_df(rows), companies_df).first()
        assert top_row.ticker == "OWN"
        return top_row.sector_distance

    assert get_sector_distance(19) == pytest.approx(get_sector_distance(20), rel=0.05)


def test_logistic_fit_changes_smoothly_with_training_set_size(spark):
    def predict_probabilities(n_examples):
        training_df = spark.range(n_examples).selectExpr(
            "id % 2 AS label", "id % 2 * 4 - 2 AS x"
        )
        prediction = fit_linear(training_df, ["x"], logistic=True)
        return sorted(
            value for value, in training_df.select(prediction).distinct().collect()
        )

    low, high = predict_probabilities(19)
    assert 0 < low < 0.1 and 0.9 < high < 1
    assert predict_probabilities(20) == pytest.approx([low, high], abs=0.01)


def test_forecast_growth_cap_can_be_raised():
    facts_df = make_facts_df(
        [
            ("A", "income", REVENUE, year, 3 ** (year - 2020))
            for year in range(2020, 2025)
        ]
    )
    assert forecast_revenue(
        facts_df, max_log_growth=2
    ).first().forecast_revenue == pytest.approx(243)


def test_statement_without_comparison_data_scores_zero(market):
    facts_df = make_facts_df(
        [("A", "income", "Item", 2025, 5), ("B", "income", "Item", 2025, None)]
    )
    assert to_multiset(
        score_statements(facts_df, market.companies).select("ticker", "score")
    ) == to_multiset([("A", 0.0), ("B", 0.0)])
