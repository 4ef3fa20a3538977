"""Tests for the analytics functions, using small synthetic inputs and hand-calculated results."""

from datetime import date

import pytest

from ledgerloom.analytics import growth, history, ratios, sectors
from ledgerloom.schema import (
    ASSETS,
    COMPANIES,
    NET_INCOME,
    REVENUE,
    SELECTIONS,
    UPDATES,
)
from tests.support import amount, at, to_multiset, make_facts_df, make_df, year_end


def make_income_facts(**income_by_ticker: dict[int, tuple]):
    """Build a facts DataFrame from each ticker's revenue and net income by year."""
    return make_facts_df(
        (ticker, "income", item, year, value)
        for ticker, income_by_year in income_by_ticker.items()
        for year, values in income_by_year.items()
        for item, value in zip((REVENUE, NET_INCOME), values)
    )


def make_companies_df(**tickers_by_sector: str):
    rows = [
        (ticker, "Name", sector)
        for sector, tickers in tickers_by_sector.items()
        for ticker in tickers
    ]
    return make_df(rows, COMPANIES.ddl)


def make_updates_df(*rows):
    """Build one company's updates from ``(item, year, value, fetched minute, received minute)``."""
    updates = [
        (
            n,
            "A",
            "income",
            item,
            year_end(year),
            amount(value),
            at(fetched),
            at(received),
        )
        for n, (item, year, value, fetched, received) in enumerate(rows)
    ]
    return make_df(updates * 2, UPDATES.ddl)


def test_ratios_are_null_for_missing_value_or_zero_denominator(market):
    rows = to_multiset(ratios.compute_financial_ratios(market.facts))
    assert ("AAA.XQ", year_end(2025), 0.45, None, 0.12, 0.054, 0.27, 0.8, 4.0) in rows
    assert ("BBB.XQ", year_end(2025), None, None, 0.0, -0.025, 0.2, 1.125, -9.0) in rows


def test_common_size_divides_by_revenue_or_assets(market):
    common_size_df = ratios.compute_common_size(market.facts).filter(
        "ticker = 'AAA.XQ' AND year(period) = 2024"
    )
    assert to_multiset(
        common_size_df.select("value", "base_value", "share")
    ) == to_multiset(
        [(100, 100, 1), (40, 100, 0.4), (70, 100, 0.7), (30, 100, 0.3), (20, 100, 0.2)]
        + [(900, 900, 1), (750, 900, 5 / 6), (150, 900, 1 / 6)]
    )


def test_balance_as_of_returns_latest_prior_balance_sheet(market):
    balances_df = ratios.get_balance_as_of(
        market.facts, market.companies, [date(2025, 1, 10)]
    )
    assert to_multiset(balances_df.drop("as_of")) == to_multiset(
        [
            ("AAA.XQ", year_end(2024), 10, 900, 750, 150),
            ("BBB.XQ", year_end(2024), 10, 50, 20, 30),
            ("CCC.XQ", None, None, None, None, None),
        ]
    )


def test_yearly_growth_is_positive_for_reduced_loss_and_null_after_gap():
    net_income_by_year = {2020: -50, 2021: -10, 2022: 0, 2023: 5, 2025: 9}
    facts_df = make_facts_df(
        [("A", "income", NET_INCOME, *entry) for entry in net_income_by_year.items()]
    )
    assert to_multiset(
        growth.yearly_growth(facts_df).select("year", "change", "growth")
    ) == to_multiset(
        [
            (2020, None, None),
            (2021, 40, 0.8),
            (2022, 10, 1.0),
            (2023, 5, None),
            (2025, None, None),
        ]
    )


def test_profitable_growth_requires_revenue_growth_and_profit_every_year():
    steady_growth = {2022: (10, 1), 2023: (20, 5), 2024: (40, 2), 2025: (80, 8)}
    facts_df = make_income_facts(
        STEADY=steady_growth,
        FLAT=steady_growth | {2024: (20, 2)},
        LOSS=steady_growth | {2022: (10, -1)},
        GAP={2021: (5, 1)} | {year: steady_growth[year] for year in (2022, 2024, 2025)},
    )
    assert growth.find_profitable_growth_companies(facts_df).collect() == [
        ("STEADY", 10, 80, pytest.approx(1), 0.05)
    ]


def test_loss_streak_ends_at_profit_or_missing_year():
    income_by_year = {
        2018: (10, -5),
        2019: (20, -2),
        2020: (20, 0),
        2021: (0, -3),
        2023: (10, 4),
    }
    assert to_multiset(
        growth.find_loss_streaks(make_income_facts(A=income_by_year))
    ) == to_multiset(
        [
            ("A", 2018, 2019, 2, -7, -0.5, -0.1, True),
            ("A", 2021, 2021, 1, -3, None, None, False),
        ]
    )


def test_asset_dominance_compares_sector_with_rest_of_market():
    facts_df = make_facts_df(
        [(ticker, "balance", ASSETS, 2025, n) for ticker, n in zip("ABC", (60, 20, 20))]
    )
    assert to_multiset(
        sectors.compute_asset_dominance(
            facts_df, make_companies_df(Banks="AB", Shops="C")
        )
    ) == to_multiset(
        [("Banks", 2025, 2, 80, 0.8, 2.0, 0.625), ("Shops", 2025, 1, 20, 0.2, 0.5, 1.0)]
    )


def test_sector_leaders_with_equal_revenue_have_same_rank():
    facts_df = make_income_facts(
        A={2024: [1], 2025: [40]}, B={2025: [40]}, C={2024: [3], 2025: [20]}
    )
    assert to_multiset(
        sectors.rank_sector_leaders(
            facts_df, make_companies_df(Shops="ABC"), top=1
        ).drop("sector")
    ) == to_multiset(
        [
            (2024, "C", 3, 1, 0.75, None),
            (2025, "A", 40, 1, 0.4, 2),
            (2025, "B", 40, 1, 0.4, None),
        ]
    )


def test_percentiles_tie_only_for_exactly_equal_margins():
    income_values = [
        (10, -25),
        (3, 1),
        ("0.3", "0.1"),
        (3 * 10**20, 10**20 + 1),
        ("0.000001", 10**21),
    ]
    facts_df = make_income_facts(
        **{ticker: {2025: values} for ticker, values in zip("ABCDE", income_values)}
    )
    benchmark = sectors.benchmark_margins(
        facts_df, make_companies_df(Shops="ABCDE")
    ).collect()
    assert {row.ticker: row.percentile for row in benchmark} == dict(
        A=0, B=0.25, C=0.25, D=0.75, E=1
    )
    assert benchmark[0].peer_median == pytest.approx(1 / 3)


def test_reverted_value_creates_new_version():
    updates_df = make_updates_df(
        *[
            (REVENUE, 2025, value, minute, 99)
            for minute, value in enumerate((5, 5, 6, 5))
        ]
    )
    versions_df = history.fact_versions(updates_df).selectExpr(
        "version",
        "value",
        "n_updates",
        "minute(valid_from)",
        "minute(valid_to)",
        "is_current",
    )
    assert to_multiset(versions_df) == to_multiset(
        [(1, 5, 2, 0, 2, False), (2, 6, 1, 2, 3, False), (3, 5, 1, 3, None, True)]
    )


def test_margin_uses_latest_complete_period_as_of_selection_time():
    updates_df = make_updates_df(
        (REVENUE, 2024, 10, 0, 10),
        (NET_INCOME, 2024, 1, 0, 20),
        (REVENUE, 2025, 20, 1, 30),
        (NET_INCOME, 2024, 2, 2, 40),
        (NET_INCOME, 2025, 8, 1, 50),
    )
    selections_df = make_df(
        [(minute, at(minute), ["A"], None) for minute in (15, 20, 45, 50)],
        SELECTIONS.ddl,
    )
    margins_df = history.get_margin_at_selection(selections_df, updates_df).select(
        "selection_id", "net_margin"
    )
    assert dict(margins_df.collect()) == {15: None, 20: 0.1, 45: 0.2, 50: 0.4}
