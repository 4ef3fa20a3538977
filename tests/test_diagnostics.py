"""Tests for gap and change diagnostics, using four fictional companies and hand-calculated results."""

from datetime import date

from ledgerloom.coverage import queries as coverage
from ledgerloom.coverage.naming import normalize_core_metric_names
from ledgerloom.plans.merge import preview_margin_changes
from ledgerloom.plans.queries import failed_companies
from ledgerloom.quality.companies import find_label_drift
from ledgerloom.quality.queries import distinct_companies
from ledgerloom.quality.stored import find_year_end_changes
from ledgerloom.reports.queries import dashboard_absences
from ledgerloom.reports.sheets import compute_profitability
from ledgerloom.reports.view import financials
from ledgerloom.schema import (
    ALIASES,
    NET_INCOME,
    REGISTRY,
    REVENUE,
    SECTOR_MAP,
    UPDATES,
)
from tests.small_market import NAMES
from tests.support import amount, at, to_multiset, make_facts_df, make_df, year_end


def test_lists_successful_and_failed_companies(spark, market):
    assert to_multiset(distinct_companies(spark, market.path)) == to_multiset(
        list(NAMES.items())[:3]
    )
    assert failed_companies(spark, market.path).collect() == [
        ("DDD.XQ", "no_data", None)
    ]


def test_coverage_is_scoped_to_companies_reporting_each_statement_type(spark, market):
    assert to_multiset(coverage.statement_profile(spark, market.path)) == to_multiset(
        [("income", 22, 3, 3, 2), ("balance", 12, 2, 3, 0), ("cashflow", 2, 1, 1, 0)]
    )
    net_income_common = "Net Income Common Stockholders"
    assert to_multiset(
        coverage.classify_line_items(spark, market.path).filter("NOT is_universal")
    ) == to_multiset(
        [
            ("income", item, 1, 3, False)
            for item in (net_income_common, "Net Interest Income")
        ]
    )
    assert to_multiset(coverage.missing_companies(spark, market.path)) == to_multiset(
        [
            ("income", net_income_common, "AAA.XQ"),
            ("income", net_income_common, "CCC.XQ"),
        ]
    )


def test_detects_year_end_changes_over_two_weeks():
    periods = [year_end(2019), date(2021, 1, 2), year_end(2022), date(2023, 3, 31)]
    changes_df = find_year_end_changes(
        make_facts_df([("A", "income", "X", period, 1) for period in periods])
    )
    assert changes_df.collect() == [("A", date(2023, 3, 31), year_end(2022), 90, 90)]


def test_detects_all_label_drift_types(market):
    registry_df = make_df(
        [("AAA.XQ", "Alpha"), ("BBB.XQ", "Beta Tech"), ("NEW", "New")], REGISTRY.ddl
    )
    sector_map_df = make_df(
        [("BBB.XQ", "Retail"), ("NEW", "Oil"), ("GONE", "Oil")], SECTOR_MAP.ddl
    )
    aliases_df = make_df([("AAA.XQ", "A"), ("OLD", "A")], ALIASES.ddl)
    expected_findings = {
        "AAA.XQ": ["name_differs", "shared_alias"],
        "BBB.XQ": ["sector_differs"],
        "CCC.XQ": ["no_longer_registered", "no_sector"],
        "NEW": ["never_loaded"],
        "GONE": ["stale_sector_label"],
        "OLD": ["stale_alias", "shared_alias"],
    }
    assert to_multiset(
        find_label_drift(market.companies, registry_df, sector_map_df, aliases_df)
    ) == to_multiset(
        [
            (ticker, finding)
            for ticker in expected_findings
            for finding in expected_findings[ticker]
        ]
    )


def test_core_metric_name_variant_is_included_after_normalization(market):
    line_items = {"total  revenue": 50, NET_INCOME: 5, "Total Revenues": 1_000}
    facts_df = make_facts_df(
        [("AAA.XQ", "income", item, 2025, value) for item, value in line_items.items()]
    )
    facts_df = normalize_core_metric_names(facts_df, market.core_metrics)
    assert compute_profitability(
        financials(facts_df, market.companies, market.core_metrics)
    ).collect() == [("AAA.XQ", date(2025, 1, 1), 55, 50, 5, 0.1)]


def test_dashboard_absences_reports_reason_for_each_missing_metric(spark, market):
    absences_df = dashboard_absences(
        spark, market.path, date(2026, 1, 1), year_end(2026)
    )
    assert to_multiset(absences_df.drop("line_item")) == {
        ("AAA.XQ", "outside_range", year_end(2025)): 3,
        ("BBB.XQ", "outside_range", year_end(2025)): 3,
        ("CCC.XQ", "never_reported", None): 3,
        ("DDD.XQ", "not_loaded", None): 5,
    }


def test_margin_preview_returns_only_changed_rows(market):
    new_values = [
        ("AAA.XQ", REVENUE, 108),
        ("BBB.XQ", REVENUE, 0),
        ("CCC.XQ", NET_INCOME, 10),
    ]
    updates = [
        (n, ticker, "income", item, year_end(2025), amount(value), at(0), at(0))
        for n, (ticker, item, value) in enumerate(new_values)
    ]
    assert to_multiset(
        preview_margin_changes(
            market.facts, make_df(updates, UPDATES.ddl), market.companies
        )
    ) == to_multiset(
        [
            ("AAA.XQ", 2025, 120, 54, 0.45, 108, 54, 0.5),
            ("CCC.XQ", 2025, 50, None, None, 50, 10, 0.2),
        ]
    )
