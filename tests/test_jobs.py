"""Tests for batch job outputs, crash recovery and idempotency."""

from pathlib import Path

import pytest

from ledgerloom.plans import merge, queries
from ledgerloom.plans.archive import archive_unregistered
from ledgerloom.plans.audit import get_input_counts, run_audit
from ledgerloom.plans.extract import extract_wide_files, import_wide_files, run_extract
from ledgerloom.plans.load import REJECTED_COMPANIES, REJECTED_ROWS, DeliveryLoad
from ledgerloom.plans.refetch import merge_responses
from ledgerloom.plans.strict import append_valid_batches
from ledgerloom.quality.stored import build_constraint_report
from ledgerloom.reports.view import read_reporting_view
from ledgerloom.runtime.scratch import pin
from ledgerloom.schema import (
    ASSETS,
    FACTS,
    NET_INCOME,
    RAW,
    REGISTRY,
    RESPONSES,
    REVENUE,
    SECTOR_MAP,
    UPDATES,
)
from ledgerloom.sources.raw_files import Delivery, find_delivery
from ledgerloom.sources.stored_table import StoredTable
from ledgerloom.sources.warehouse import Warehouse
from tests.small_market import CELLS, FIGURES, NAMES
from tests.support import amount, at, to_multiset, make_facts_df, make_df, year_end


def get_file_mtimes(folder) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def crash_before_commit(monkeypatch, path_fragment: str) -> None:
    """Make matching writes fail after writing their data files but before committing."""
    original_finish = StoredTable._finish

    def finish_or_crash(self, write, metadata):
        if path_fragment in write.folder:
            raise InterruptedError
        original_finish(self, write, metadata)

    monkeypatch.setattr(StoredTable, "_finish", finish_or_crash)


def make_delivery_load(warehouse, market, delivery=None, name=None) -> DeliveryLoad:
    delivery = delivery or market.delivery
    return DeliveryLoad(
        warehouse, delivery, market.sector_map, market.core_metrics, name
    )


@pytest.fixture
def empty(spark, tmp_path) -> Warehouse:
    return Warehouse.open(spark, str(tmp_path))


@pytest.fixture
def stocked(spark, market, tmp_path) -> Warehouse:
    return Warehouse.open(spark, str(tmp_path), copy_of=market)


def test_extract_writes_returned_rows_and_reports_every_company(
    spark, market, tmp_path
):
    extract = run_extract(market.read(RESPONSES), market.read(REGISTRY), str(tmp_path))
    cell_exprs = [
        "ticker",
        "statement_type",
        "line_item",
        "date(period)",
        "double(value)",
    ]
    written_df = find_delivery(spark, str(tmp_path)).rows()
    assert (
        to_multiset(written_df.selectExpr(*cell_exprs))
        == to_multiset(extract.rows.selectExpr(*cell_exprs))
        == to_multiset(CELLS)
    )
    assert to_multiset(
        StoredTable(spark, f"{tmp_path}/extract_report").read()
    ) == to_multiset(
        [
            ("AAA.XQ", "ok", None, 8, 6, 2),
            ("BBB.XQ", "ok", None, 8, 6, 0),
            ("CCC.XQ", "ok", None, 6, 0, 0),
            ("DDD.XQ", "no_data", None, 0, 0, 0),
        ]
    )


def test_extract_rejects_unknown_statement_type(market, tmp_path):
    with pytest.raises(ValueError, match="equity"):
        run_extract(
            market.read(RESPONSES), market.read(REGISTRY), str(tmp_path), ["equity"]
        )
    assert not get_file_mtimes(tmp_path)


def test_malformed_cell_in_wide_file_fails_entire_company(spark, market, tmp_path):
    # The malformed cell is synthetic.
    (tmp_path / "wide.csv").write_text(
        "ticker,statement_type,line_item,2025-12-31,2024-12-31\n"
        "AAA.XQ,income,X,1.5,NaN\n"
        "BBB.XQ,income,X,1,2\n"
        "BBB.XQ,balance,Y,abc,2\n"
        "CCC.XQ,equity,Z,abc,2\n"
        "UNLISTED,income,X,1,2\n"
    )
    extract = extract_wide_files(
        f"{tmp_path}/wide.csv", market.read(REGISTRY), str(tmp_path)
    )
    assert to_multiset(extract.report) == to_multiset(
        [
            ("AAA.XQ", "ok", None, 2, 0, 0),
            ("BBB.XQ", "error", "malformed cells: 1", 0, 0, 0),
            *[(ticker, "no_data", None, 0, 0, 0) for ticker in ("CCC.XQ", "DDD.XQ")],
        ]
    )
    written_df = find_delivery(spark, str(tmp_path)).rows().select("ticker", "value")
    assert to_multiset(written_df) == to_multiset(
        [("AAA.XQ", "1.500000"), ("AAA.XQ", None)]
    )


def test_values_under_unparseable_headers_are_reported_or_quarantined(
    spark, market, tmp_path
):
    # The unparseable header is synthetic.
    wide_path = tmp_path / "wide.csv"
    wide_path.write_text(
        "ticker,statement_type,line_item,2025-12-31,31/12/2024,note\n"
        "AAA.XQ,income,X,1,2,\n"
        "BBB.XQ,income,X,1,,audited\n"
    )
    report_df = extract_wide_files(
        str(wide_path), market.read(REGISTRY), f"{tmp_path}/raw"
    ).report
    errors = dict(
        report_df.filter("status != 'no_data'").select("ticker", "error").collect()
    )
    assert errors == {"AAA.XQ": "figures under unreadable headings: 1", "BBB.XQ": None}
    assert import_wide_files(spark, str(wide_path), f"{tmp_path}/import").count() == 6
    quarantined_df = StoredTable(spark, f"{tmp_path}/import/quarantined_cells").read()
    assert to_multiset(
        quarantined_df.select("heading", "value_text", "status")
    ) == to_multiset(
        [("31/12/2024", "2", "bad_heading"), ("note", "audited", "bad_heading")]
    )


def test_audit_skips_missing_inputs(spark, market, tmp_path):
    delivery = Delivery({"income": market.delivery.statements["income"]})
    findings = run_audit(spark, delivery, str(tmp_path), ["net income", "operating"])
    common_income = "Net Income Common Stockholders"
    interest_income = "Net Interest Income"
    assert dict(findings["inputs"].collect())["balance"] == "skipped"
    assert to_multiset(findings["summary"]) == to_multiset(
        [("income", 22, 3, 3, 2, [common_income, interest_income], [])]
    )
    assert to_multiset(findings["rarest_items"]) == to_multiset(
        [
            ("income", 1, common_income, 1, ["BBB.XQ"]),
            ("income", 2, interest_income, 1, ["AAA.XQ"]),
        ]
    )
    missing_counts = dict(
        findings["matches"].select("line_item", "n_missing").collect()
    )
    assert missing_counts == {NET_INCOME: 0, common_income: 2, "Operating Expense": 0}
    expected_gaps = [
        ("income", common_income, ticker) for ticker in ("AAA.XQ", "CCC.XQ")
    ]
    assert to_multiset(findings["match_gaps"]) == to_multiset(expected_gaps)
    assert to_multiset(get_input_counts(spark, delivery)) == to_multiset(
        [
            ("income", "read", 22, 3),
            ("balance", "skipped", 0, 0),
            ("cashflow", "skipped", 0, 0),
        ]
    )


@pytest.mark.parametrize("stage", ["companies", "rejected_rows", "balance"])
def test_load_resumed_after_crash_matches_clean_run(market, empty, monkeypatch, stage):
    crash_before_commit(monkeypatch, f".{stage}")
    with pytest.raises(InterruptedError):
        make_delivery_load(empty, market).run()
    monkeypatch.undo()
    mtimes_after_crash = get_file_mtimes(empty.path)

    load = make_delivery_load(empty, market)
    load.run()
    facts = empty.facts.collect()
    assert to_multiset([fact[1:] for fact in facts]) == to_multiset(FIGURES)
    assert len({fact.id for fact in facts}) == len(FIGURES)
    assert to_multiset(empty.companies) == to_multiset(market.companies)
    assert to_multiset(empty.core_metrics) == to_multiset(market.core_metrics)
    assert to_multiset(load.report()) == to_multiset(
        [
            ("income", "loaded", 22, 5, 17, 0, 0, 17),
            ("balance", "loaded", 12, 0, 12, 0, 0, 12),
            ("cashflow", "loaded", 2, 0, 2, 0, 0, 2),
        ]
    )
    final_mtimes = get_file_mtimes(empty.path)
    assert mtimes_after_crash.items() <= final_mtimes.items()
    make_delivery_load(empty, market).run()
    assert get_file_mtimes(empty.path) == final_mtimes


def test_load_reads_raw_rows_once(spark, market, stocked):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    income_df = market.delivery.statements["income"].mapInArrow(count_rows, RAW.ddl)
    make_delivery_load(
        stocked, market, Delivery({"income": income_df}), "counted"
    ).run()
    assert rows_read.value == 22


def test_incremental_load_appends_only_new_valid_rows(market, stocked):
    # The errors in these rows are synthetic.
    rows = [
        (REVENUE, "2025-12-31", "999", "AAA.XQ", "Alpha Bank"),
        (REVENUE, "2026-12-31", "130", "AAA.XQ", "Alpha Renamed"),
        (REVENUE, "2026-12-31 00:00:00", "1.3e2", "AAA.XQ", "Alpha Bank"),
        (REVENUE, "2026-12-31", "7", "NEW.XQ", "Newcomer"),
        (NET_INCOME, "2026-12-31", "1", "NEW.XQ", "Newcomer"),
        (NET_INCOME, "2026-12-31", "2", "NEW.XQ", "Newcomer"),
        (REVENUE, "2026-13-01", "7", "NEW.XQ", "Newcomer"),
        (REVENUE, "2026-12-31", "7", "TWO.XQ", "One"),
        (REVENUE, "2025-12-31", None, "TWO.XQ", "Other"),
    ]
    statements = {"income": make_df(rows, RAW.ddl)}
    load = make_delivery_load(stocked, market, Delivery(statements), "later")
    load.run()
    new_facts = load.appended_facts().collect()
    assert {(fact.ticker, fact.value) for fact in new_facts} == {
        ("AAA.XQ", 130),
        ("NEW.XQ", 7),
    }
    assert {fact.id for fact in new_facts} == {32, 33}
    assert to_multiset(stocked.companies) == to_multiset(
        market.companies
    ) + to_multiset([("NEW.XQ", "Newcomer", None)])
    assert to_multiset(stocked.read(REJECTED_COMPANIES)) == to_multiset(
        [("TWO.XQ", name, "several_names", "later") for name in ("One", "Other")]
    )
    rejection_reasons = [
        "conflicting_values",
        "conflicting_values",
        "bad_period",
        "unknown_company",
    ]
    assert to_multiset(stocked.read(REJECTED_ROWS)) == to_multiset(
        [
            ("income", *row, reason, "later")
            for row, reason in zip(rows[4:], rejection_reasons)
        ]
    )
    assert to_multiset(load.report()) == to_multiset(
        [
            ("income", "loaded", 9, 1, 3, 1, 4, 2),
            *[
                (statement_type, "skipped", 0, 0, 0, 0, 0, 0)
                for statement_type in ("balance", "cashflow")
            ],
        ]
    )

    make_delivery_load(stocked, market, Delivery(statements), "the-same-again").run()
    assert stocked.facts.count() == 33
    assert build_constraint_report(stocked).filter("n_rows > 0").collect() == []


def test_strict_append_stores_only_fully_valid_batches(stocked):
    def make_batch(*rows):
        return make_df([(*row, "A Name") for row in rows], RAW.ddl)

    valid_row = ("Item", "2026-12-31", "1", "AAA.XQ")
    statements = {
        "income": make_batch(valid_row, (REVENUE, "2025-12-31", "120", "AAA.XQ")),
        "balance": make_batch(valid_row, (None, "never", "NaN", None)),
        "cashflow": make_batch(
            valid_row, valid_row, ("Item", "2026-12-31", "1", "ZZZ.XQ")
        ),
    }
    assert to_multiset(
        append_valid_batches(stocked, Delivery(statements))
    ) == to_multiset(
        [
            ("income", 2, 0, 1, False, 17),
            ("balance", 1, 0, 0, True, 13),
            ("cashflow", 3, 1, 2, False, 2),
        ]
    )
    assert stocked.last_fact_id() == 32


def test_merge_facts_is_atomic_and_idempotent(stocked, monkeypatch):
    def make_update(update_id, ticker, year, value, minute):
        key = (ticker, "income", REVENUE, year_end(year))
        return (update_id, *key, amount(value), at(minute), at(60))

    updates = [
        make_update(1, "AAA.XQ", 2025, 125, minute=2),
        make_update(2, "AAA.XQ", 2025, 121, minute=1),
        make_update(3, "AAA.XQ", 2024, None, minute=1),
        make_update(4, "AAA.XQ", 2026, 130, minute=1),
        *[make_update(5, "ZZZ.XQ", 2025, 1, minute=1)] * 2,
    ]
    updates_df = make_df(updates, UPDATES.ddl)
    facts_before = to_multiset(stocked.facts)
    crash_before_commit(monkeypatch, "financial_statements")
    with pytest.raises(InterruptedError):
        merge.merge_facts(stocked, updates_df)
    monkeypatch.undo()
    assert to_multiset(stocked.facts) == facts_before

    changes_df = merge.merge_facts(stocked, updates_df).filter("action != 'unchanged'")
    assert to_multiset(changes_df.select("value", "action")) == to_multiset(
        [(125, "updated"), (130, "inserted")]
    )
    facts_after = to_multiset(stocked.facts)
    assert (
        merge.merge_facts(stocked, updates_df).filter("action != 'unchanged'").isEmpty()
    )
    assert to_multiset(stocked.facts) == facts_after
    quarantined_df = stocked.read(merge.REJECTED_UPDATES).select("update_id", "verdict")
    assert to_multiset(quarantined_df) == to_multiset([(5, "unknown_company")])


def test_upsert_rewrites_only_files_with_changed_values(spark, tmp_path):
    warehouse = Warehouse.open(spark, f"{tmp_path}/my warehouse")
    table = warehouse.stored(FACTS)
    table.append(make_facts_df(FIGURES).repartition(4), "first")

    def upsert_and_list_files(*facts) -> set[str]:
        updates_df = (
            make_facts_df(facts).drop("id").withColumnRenamed("value", "update")
        )
        merge.upsert_fact_values(warehouse, pin(updates_df))
        return set(warehouse.facts.inputFiles())

    new_fact = ("A", "income", "X", year_end(2025), 1)
    restated_fact = (*FIGURES[0][:4], 7)
    files_before = upsert_and_list_files()
    assert upsert_and_list_files(*FIGURES) == files_before and len(table.history()) == 2
    assert upsert_and_list_files(new_fact) > files_before
    assert len(files_before - upsert_and_list_files(restated_fact, *FIGURES[1:])) == 1
    assert to_multiset(warehouse.facts) == to_multiset(
        make_facts_df([restated_fact, *FIGURES[1:], new_fact])
    )
    assert spark.read.parquet(table.data_paths()[-1]).columns == list(FACTS.columns)
    assert (
        table.notes(table.current_writes()[-1])["last_id"]
        == warehouse.last_fact_id()
        == 32
    )
    assert [folder.rpartition("-")[2] for folder in table.unused_folders()] == ["link"]


@pytest.mark.parametrize("table", ["companies", "financial_statements"])
def test_refetch_upserts_idempotently_after_crash(
    spark, market, stocked, monkeypatch, table
):
    # These responses and their errors are synthetic.
    def make_response(response_id, ticker, *line_items, error=None):
        return (
            response_id,
            ticker,
            "balance",
            at(response_id),
            error,
            [year_end(2025)],
            list(line_items),
        )

    responses = [
        make_response(1, "AAA.XQ", (ASSETS, [1.0])),
        make_response(
            2,
            "AAA.XQ",
            (ASSETS, [1100.0]),
            ("Twice", [1.0]),
            ("Twice", [2.0]),
            ("Huge", [1e30]),
        ),
        make_response(3, "BBB.XQ", (ASSETS, [5.0]), error="timeout"),
        make_response(4, "DDD.XQ", (ASSETS, [7.0]), ("Empty", [None])),
        make_response(5, "ELEVENCHARS", (ASSETS, [8.0])),
    ]
    registry_df = make_df(
        (NAMES | {"AAA.XQ": "Renamed", "ELEVENCHARS": "Long"}).items(), REGISTRY.ddl
    )
    inputs = (
        make_df(responses, RESPONSES.ddl),
        registry_df,
        make_df([("DDD.XQ", "Oil")], SECTOR_MAP.ddl),
    )
    crash_before_commit(monkeypatch, f"/{table}/")
    with pytest.raises(InterruptedError):
        merge_responses(stocked, *inputs)
    monkeypatch.undo()

    for _ in range(2):
        merge_responses(stocked, *inputs)
        assert to_multiset(stocked.companies) == to_multiset(
            market.companies
        ) + to_multiset([("DDD.XQ", "Delta Shell", "Oil")])
        assert stocked.facts.count() == 32
        changes_df = stocked.facts.exceptAll(market.facts).select(
            "id", "ticker", "value"
        )
        assert to_multiset(changes_df) == to_multiset(
            [(19, "AAA.XQ", 1100), (32, "DDD.XQ", 7)]
        )
    report_df = StoredTable(spark, f"{stocked.path}/extract_report").read().dropna()
    assert dict(report_df.select("ticker", "error").collect()) == {
        "BBB.XQ": "timeout",
        "ELEVENCHARS": "ticker_too_long",
    }
    rejected_df = StoredTable(spark, f"{stocked.path}/rejected_cells").read()
    assert to_multiset(rejected_df.select("line_item", "verdict")) == {
        ("Twice", "conflicting_values"): 2,
        ("Huge", "bad_value"): 1,
    }


@pytest.mark.parametrize(
    "stop", ["old/financial_statements", "live/financial_statements", "live/companies"]
)
def test_interrupted_archive_loses_no_data_and_completes_on_rerun(
    spark, market, tmp_path, monkeypatch, stop
):
    live = Warehouse.open(spark, f"{tmp_path}/live", copy_of=market)
    archive = Warehouse.open(spark, f"{tmp_path}/old")
    registry_df = market.registry.filter("ticker != 'AAA.XQ'")
    crash_before_commit(monkeypatch, stop)
    with pytest.raises(InterruptedError):
        archive_unregistered(live, archive, registry_df)
    monkeypatch.undo()
    assert to_multiset(live.facts) | to_multiset(archive.facts) == to_multiset(
        market.facts
    )
    assert live.facts.join(live.companies, "ticker", "left_anti").isEmpty()

    assert archive_unregistered(live, archive, registry_df) == 1
    assert to_multiset(archive.facts) == to_multiset(
        market.facts.filter("ticker = 'AAA.XQ'")
    )
    assert to_multiset(live.facts) + to_multiset(archive.facts) == to_multiset(
        market.facts
    )
    assert to_multiset(live.companies) + to_multiset(archive.companies) == to_multiset(
        market.companies
    )
    assert live.last_fact_id() == 31
    final_mtimes = get_file_mtimes(tmp_path)
    assert (
        archive_unregistered(live, archive, registry_df) == 0
        and get_file_mtimes(tmp_path) == final_mtimes
    )


def test_merge_companies_deletes_nothing_and_is_idempotent(stocked):
    registry_df = make_df(
        [("AAA.XQ", "Alpha"), ("BBB.XQ", "n" * 101), ("NEW", "New")], REGISTRY.ddl
    )
    sectors_df = make_df([("CCC.XQ", "Food")], SECTOR_MAP.ddl)
    assert to_multiset(
        merge.merge_companies(stocked, registry_df, sectors_df)
    ) == to_multiset(
        [
            ("AAA.XQ", "Alpha", "Banking", "updated"),
            ("BBB.XQ", "Beta Tech", "Technology", "unchanged"),
            ("CCC.XQ", "Gamma Foods", "Food", "updated"),
            ("NEW", "New", None, "inserted"),
        ]
    )
    rerun_df = merge.merge_companies(stocked, registry_df, sectors_df)
    assert to_multiset(rerun_df.select("action")) == to_multiset([("unchanged",)] * 4)
    assert (
        "action"
        not in StoredTable(stocked.spark, f"{stocked.path}/companies").read().columns
    )
    ignored_df = stocked.read(merge.IGNORED_REGISTRY).select("ticker", "verdict")
    assert to_multiset(ignored_df) == to_multiset([("BBB.XQ", "name_too_long")])


@pytest.mark.parametrize(
    "query, folder", [(queries.refetch_and_republish, "dashboard")]
)
def test_published_sheets_have_ticker_filter_positions_and_labels(
    spark, market, tmp_path, query, folder
):
    def read_sheet(sheet, *columns):
        return set(
            to_multiset(
                StoredTable(spark, str(tmp_path / folder / sheet))
                .read()
                .select(*columns)
            )
        )

    query(spark, market.path, str(tmp_path), tickers=["CCC.XQ"])
    assert (
        read_sheet("margin", "ticker") == {("CCC.XQ",)} < read_sheet("trend", "ticker")
    )
    assert read_sheet("assets", "position", "display_name", "label") == {
        (1, "Alpha", "0 T"),
        (2, "BBB.XQ", "0 T"),
    }
    assert read_sheet("capital", "position", "label") == {
        (1, "0 T"),
        (2, "0 T"),
        (2, "-0 T"),
    }


def test_end_to_end_rerun_after_crash_builds_same_warehouse(
    spark, market, tmp_path, monkeypatch
):
    input_mtimes = get_file_mtimes(market.path)
    crash_before_commit(monkeypatch, ".cashflow")
    with pytest.raises(InterruptedError):
        queries.statements_end_to_end(spark, market.path, str(tmp_path))
    monkeypatch.undo()
    margins_df = queries.statements_end_to_end(spark, market.path, str(tmp_path))
    assert ("AAA.XQ", "Banking", 2025, 120.0, 54.0, 0.45) in to_multiset(margins_df)
    assert to_multiset(
        read_reporting_view(Warehouse(spark, f"{tmp_path}/warehouse"))
    ) == to_multiset(read_reporting_view(market))
    assert get_file_mtimes(market.path) == input_mtimes
