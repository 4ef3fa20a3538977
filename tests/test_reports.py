"""Test dashboard reports against hand-calculated results for four companies."""

from datetime import date

from ledgerloom.coverage.audit import Coverage
from ledgerloom.reports import queries, selections, sheets
from ledgerloom.reports.view import financials, read_reporting_view
from ledgerloom.schema import ASSETS, EQUITY, LIABILITIES, NET_INCOME, SELECTIONS
from tests.small_market import FIGURES
from tests.support import at, to_multiset, make_facts_df, make_df, collect_tuples

Y24, Y25 = date(2024, 1, 1), date(2025, 1, 1)


def make_view_with_figures(market, *extra_figures):
    return financials(
        make_facts_df([*FIGURES, *extra_figures]), market.companies, market.core_metrics
    )


def test_financials_view_can_be_queried_by_name(spark, market):
    queries.financials_view(spark, market.path)
    counts = spark.sql(
        "SELECT is_core_metric, count(*) FROM financials GROUP BY is_core_metric"
    )
    assert dict(counts.collect()) == {True: 25, False: 6}


def test_profitability_distinguishes_null_from_zero(spark, market):
    assert to_multiset(queries.profitability_margin(spark, market.path)) == to_multiset(
        [
            ("AAA.XQ", Y24, 140, 100, 40, 0.4),
            ("AAA.XQ", Y25, 174, 120, 54, 0.45),
            ("BBB.XQ", Y24, -50, 10, -60, -6.0),
            ("BBB.XQ", Y25, -1, 0, -1, None),
            ("CCC.XQ", Y24, 5, None, 5, None),
            ("CCC.XQ", Y25, 50, 50, None, None),
        ]
    )


def test_profitability_filters_by_ticker(spark, market):
    filtered_df = queries.profitability_margin(
        spark, market.path, ["BBB.XQ", "unknown"]
    )
    assert to_multiset(filtered_df.select("ticker")) == to_multiset([("BBB.XQ",)] * 2)
    assert queries.profitability_margin(spark, market.path, []).isEmpty()


def test_core_metrics_match_by_exact_name_across_statement_types(market):
    view = make_view_with_figures(
        market,
        ("AAA.XQ", "cashflow", NET_INCOME, 2025, 54),
        ("AAA.XQ", "income", "total revenue", 2025, 1_000),
    )
    assert ("AAA.XQ", Y25, 228, 120, 108, 0.9) in to_multiset(
        sheets.compute_profitability(view)
    )


def test_total_assets_sums_periods_in_range_and_sorts_descending(market):
    view = make_view_with_figures(market, ("BBB.XQ", "balance", ASSETS, Y25, 970))
    assert collect_tuples(sheets.total_assets(view)) == [
        (1, "BBB.XQ", 1_010),
        (2, "AAA.XQ", 1_000),
    ]
    prior_year_df = sheets.total_assets(view, Y24, date(2024, 12, 31))
    assert collect_tuples(prior_year_df) == [(1, "AAA.XQ", 900), (2, "BBB.XQ", 50)]


def test_capital_structure_is_sorted_by_company_total(spark, market):
    assert collect_tuples(queries.capital_structure(spark, market.path)) == [
        (1, "AAA.XQ", LIABILITIES, 800, 1_000),
        (1, "AAA.XQ", EQUITY, 200, 1_000),
        (2, "BBB.XQ", LIABILITIES, 45, 40),
        (2, "BBB.XQ", EQUITY, -5, 40),
    ]


def test_axis_max_is_derived_from_selected_points(market):
    point_selections = [
        [("AAA.XQ", 2024), ("AAA.XQ", 2025)],
        [("BBB.XQ", 2024)],
        [("BBB.XQ", 2025)],
        None,
    ]
    selections_df = make_df(
        [(n, at(0), None, points) for n, points in enumerate(point_selections)],
        SELECTIONS.ddl,
    )
    default_max = selections.DEFAULT_AXIS_MAX
    assert to_multiset(
        selections.axis_end(selections_df, read_reporting_view(market))
    ) == to_multiset(
        [(0, 2, 0.45), (1, 1, -6.0), (2, 0, default_max), (3, 0, default_max)]
    )


def test_coverage_search_lists_missing_companies_and_ignores_values(market):
    result = Coverage(market.delivery.rows(["income"])).search(
        ["net income", "operating e", "tax"]
    )
    assert dict(result.select("line_item", "status").collect()) == {
        NET_INCOME: "ALL companies",
        "Net Income Common Stockholders": "MISSING for ['AAA.XQ', 'CCC.XQ']",
        "Operating Expense": "ALL companies",
        None: "NOT FOUND under this name in any company",
    }
