from datetime import date

from ledgerloom.coverage.naming import find_synonyms
from ledgerloom.quality.companies import build_scorecard
from ledgerloom.quality.filings import reconcile
from ledgerloom.quality.queries import (
    check_warehouse_constraints,
    reconcile_with_filings,
)
from ledgerloom.schema import ASSETS, COMPANIES, EQUITY, FACT_KEY, FILINGS, LIABILITIES
from tests.support import (
    amount,
    to_multiset,
    make_facts_df,
    make_df,
    sample_data_dir,
    year_end,
)


def filed(filing_id, day, item, value, unit=1):
    """Build a synthetic filing row."""
    key = ("AAA.XQ", "income", item, year_end(2025))
    return (filing_id, date(2026, 3, day), *key, amount(value), unit)


def test_reconciliation_classifies_mismatches(market):
    # Line item -> (stored value, synthetic filed value, filed unit, expected status).
    cases = {
        "Rounded": (1_234_499, 1_234, 1_000, "confirmed"),
        "Beyond Rounding": (1_234_501, 1_234, 1_000, "different"),
        "Rate": ("0.21", "0.25", 1, "different"),
        "No Unit": (7, 7, None, "confirmed"),
        "Unit Of Zero": (7_000, 7, 0, "unit_unknown"),
        "Sign": (-5_000, 5, 1_000, "sign_flipped"),
        "Unit Forgotten": (8_200, 8_200, 1_000_000, "unit_slip"),
        "Unit Doubled": (8_200_300_000, 8_200, 1_000, "unit_slip"),
        "Nil": (9_000, 0, 1_000, "different"),
        "Empty In Store": (None, 1, 1, "not_stored"),
        "Empty In Filing": (1, None, 1, "not_filed"),
    }
    stored_rows = [
        ("AAA.XQ", "income", item, 2025, case[0]) for item, case in cases.items()
    ]
    facts = make_facts_df(
        [*stored_rows, ("AAA.XQ", "income", "No Filing That Year", 2024, 1)]
    )
    amended = [filed(1, 20, item.upper(), *case[1:3]) for item, case in cases.items()]
    original = [filed(2, 1, "Rounded", 1, 1), filed(2, 1, "Not Amended", 1, 1)]
    filings = make_df(amended * 2 + original, FILINGS.ddl)
    result = reconcile(facts, market.companies, filings)
    assert to_multiset(
        result.selectExpr("initcap(line_item)", "status", "sector", "filing_id")
    ) == to_multiset(
        [
            (item, case[3], "Banking", None if case[1] is None else 1)
            for item, case in cases.items()
        ]
        + [("Not Amended", "not_stored", "Banking", 2)]
        + [("No Filing That Year", "no_filing", "Banking", None)]
    )


def test_reconciliation_prefers_exact_names_over_spelling_variants(market):
    stored_values = {
        "Net Income": 100,
        "NetIncome": 90,
        "Sales": 7,
        "Tax": 3,
        "Twice": 1,
    }
    facts = make_facts_df(
        [
            ("AAA.XQ", "income", item, 2025, value)
            for item, value in stored_values.items()
        ]
    )
    filed_values = {**stored_values, "Sales": 6, "TAX": 4}
    filing_rows = [filed(1, 1, *entry) for entry in filed_values.items()]
    filing_rows += [filed(1, 1, "Twice", 2), filed(2, 1, "SALES", 7)]
    result = reconcile(facts, market.companies, make_df(filing_rows, FILINGS.ddl))
    assert to_multiset(
        result.select("line_item", "filed_value", "status")
    ) == to_multiset(
        [
            (item, stored_values[item], "confirmed")
            for item in ("Net Income", "NetIncome", "Sales", "Tax")
        ]
        + [("TAX", 4, "not_stored"), ("Twice", 2, "filing_conflict")]
    )


def test_every_stored_fact_is_reconciled_once(spark, dense):
    result = reconcile_with_filings(spark, dense.path)
    stored_df = result.select(*FACT_KEY, "stored_value").dropna()
    assert to_multiset(stored_df) == to_multiset(dense.facts.drop("id").dropna())
    assert set(to_multiset(result.select(*FACT_KEY)).values()) == {1}


def test_sample_filings_have_low_mismatch_rate(spark):
    status_counts = dict(
        reconcile_with_filings(spark, sample_data_dir("sf0.01"))
        .groupBy("status")
        .count()
        .collect()
    )
    mismatch_counts = [
        status_counts[status] for status in ("different", "sign_flipped", "unit_slip")
    ]
    assert 0 < sum(mismatch_counts) < status_counts["confirmed"] / 10


def test_scorecard_is_clean_only_when_all_statements_are_complete(market):
    balance_sheet = {ASSETS: 3, LIABILITIES: 2, EQUITY: 1}
    line_items = [
        ("income", "X", 1),
        ("cashflow", "Y", 1),
        *[("balance", *entry) for entry in balance_sheet.items()],
    ]
    omission_rules = {
        "WHOLE": lambda item, year: False,
        "NO FLOWS": lambda item, year: item == "Y",
        "STOPS": lambda item, year: (item, year) == ("X", 2025),
        "NO EQUITY": lambda item, year: (item, year) == (EQUITY, 2024),
        "NO FACTS": lambda item, year: True,
    }
    facts = make_facts_df(
        (ticker, statement_type, item, year, value)
        for ticker, should_omit in omission_rules.items()
        for statement_type, item, value in line_items
        for year in (2024, 2025)
        if not should_omit(item, year)
    )
    companies = make_df(
        [(ticker, "Name", None) for ticker in omission_rules], COMPANIES.ddl
    )
    scorecard = build_scorecard(facts, companies, market.core_metrics)
    columns = [
        "ticker",
        "n_figures",
        "n_missing_statements",
        "n_incomplete",
        "is_clean",
    ]
    assert to_multiset(scorecard.select(*columns)) == to_multiset(
        [
            ("WHOLE", 10, 0, 0, True),
            ("NO FLOWS", 8, 2, 0, False),
            ("STOPS", 9, 1, 0, False),
            ("NO EQUITY", 9, 0, 1, False),
            ("NO FACTS", 0, 0, 0, False),
        ]
    )


def test_constraint_report_lists_all_checks_with_violation_counts(spark, awkward):
    report = check_warehouse_constraints(spark, awkward.path).collect()
    assert len(report) == 22
    assert {tuple(row) for row in report if row.n_rows} == {
        ("financial_statements", "foreign_key", "ticker", 20),
        ("financial_statements", "not_null", "line_item", 1),
    }


def test_synonyms_require_90_percent_match_rate_and_two_companies():
    fact_rows = [("C0", "income", f"Outlet {n}", 2020, 5) for n in range(300)]
    for n in range(200):
        base = n + 1
        values = {
            "Base": base,
            "Mostly": base if n < 180 else -1,
            "Less": base if n > 20 else -2,
        }
        fact_rows += [
            (f"C{n // 5}", "income", item, 2020 + n % 5, v)
            for item, v in values.items()
        ]
    assert to_multiset(find_synonyms(make_facts_df(fact_rows))) == to_multiset(
        [("income", "Base", "Mostly", 200, 180, 36)]
    )
