"""Tests for the number of passes jobs make over their data, and for edge cases in fast paths."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from ledgerloom.operators import filters
from ledgerloom.plans import merge, queries
from ledgerloom.plans.audit import run_audit
from ledgerloom.plans.load import parse_delivery
from ledgerloom.plans.refetch import merge_responses
from ledgerloom.runtime.scratch import pin
from ledgerloom.schema import FACTS, RAW, REGISTRY, RESPONSES
from ledgerloom.sources.raw_files import Delivery
from ledgerloom.sources.stored_table import StoredTable
from ledgerloom.sources.warehouse import Warehouse
from tests.small_market import FIGURES
from tests.support import (
    at,
    to_multiset,
    make_facts_df,
    make_df,
    physical_plan,
    settings,
    year_end,
)


@pytest.fixture
def steps(spark, monkeypatch) -> list:
    """Record the DataFrames that are checkpointed, collected or written during the test."""
    recorded_dfs = []

    def spy_on(action):
        return lambda df: recorded_dfs.append(df) or action(df)

    df_class = type(spark.range(0))
    monkeypatch.setattr(df_class, "checkpoint", spy_on(df_class.checkpoint))
    monkeypatch.setattr(df_class, "collect", spy_on(df_class.collect))
    monkeypatch.setattr(df_class, "write", property(spy_on(DataFrameWriter)))
    return recorded_dfs


def count_exploded_rows(df) -> int:
    """Execute the query and return the total output row count of its explode (Generate) nodes."""

    def sum_generated_rows(node) -> int:
        children = node.children()
        child_total = sum(
            sum_generated_rows(children.apply(index))
            for index in range(children.size())
        )
        is_explode = node.nodeName() == "Generate"
        return child_total + (
            node.metrics().apply("numOutputRows").value() if is_explode else 0
        )

    with settings({"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
    return sum_generated_rows(replanned_df._jdf.queryExecution().executedPlan())


def merge_balance_sheets(
    warehouse, market, balance_sheets: dict, registered_tickers: list
):
    """Merge one balance sheet per ticker, and return the quarantined cells."""
    responses = [
        (response_id, ticker, "balance", at(0), None, periods, matrix)
        for response_id, (ticker, (periods, matrix)) in enumerate(
            balance_sheets.items()
        )
    ]
    registry_df = make_df(
        [(ticker, "A Name") for ticker in registered_tickers], REGISTRY.ddl
    )
    merge_responses(
        warehouse, make_df(responses, RESPONSES.ddl), registry_df, market.sector_map
    )
    return StoredTable(warehouse.spark, f"{warehouse.path}/rejected_cells").read()


def test_refetch_explodes_valid_companies_only_once(spark, market, tmp_path, steps):
    # These responses and their errors are synthetic.
    balance_sheets = {
        "SOUND": ([year_end(2025)], [(f"Item {n}", [float(n)]) for n in range(500)]),
        "FAULTY": ([year_end(2025)], [("Huge", [1e30]), ("Fine", [1.0])]),
    }
    rejected_df = merge_balance_sheets(
        Warehouse.open(spark, str(tmp_path)),
        market,
        balance_sheets,
        list(balance_sheets),
    )
    (quarantine_df,) = [df for df in steps if df.columns == rejected_df.columns]
    assert 0 < count_exploded_rows(quarantine_df) < 10


def test_refetch_quarantines_every_occurrence_of_invalid_cells(spark, market, tmp_path):
    # These responses and their errors are synthetic.
    periods = [year_end(2025)]
    balance_sheets = {
        "NAMELESS": (periods, [(None, [1.0]), ("", [2.0]), (None, [None])]),
        "UNDATED": ([None], [("Item", [3.0])]),
        "TWICE": (periods, [("Item", [4.0]), ("Item", [5.0]), ("Fine", [6.0])]),
        "EMPTY": (None, None),
        None: (periods, [("Huge", [1e30])]),
    }
    warehouse = Warehouse.open(spark, str(tmp_path))
    rejected_df = merge_balance_sheets(
        warehouse, market, balance_sheets, [*balance_sheets, "TWICE"]
    )
    assert to_multiset(
        rejected_df.select("ticker", "line_item", "value", "verdict")
    ) == {
        ("NAMELESS", None, "1.0", "bad_line_item"): 1,
        ("NAMELESS", "", "2.0", "bad_line_item"): 1,
        ("UNDATED", "Item", "3.0", "bad_period"): 1,
        ("TWICE", "Item", "4.0", "conflicting_values"): 2,
        ("TWICE", "Item", "5.0", "conflicting_values"): 2,
    }
    assert to_multiset(warehouse.facts.select("id", "line_item")) == {(1, "Fine"): 1}


@pytest.mark.parametrize("restated_id", [5, len(FIGURES)])
def test_upsert_scans_for_max_id_only_above_matched_ids(
    spark, tmp_path, steps, restated_id
):
    warehouse = Warehouse.open(spark, str(tmp_path))
    warehouse.stored(FACTS).append(make_facts_df(FIGURES))
    updates_df = make_facts_df(
        [(*FIGURES[restated_id - 1][:4], 7), ("A", "income", "X", 2025, 1)]
    )
    updates_df = pin(updates_df.drop("id").withColumnRenamed("value", "update"))
    changes_df = merge.upsert_fact_values(warehouse, updates_df)
    assert any(f"GreaterThan(id,{restated_id})" in physical_plan(df) for df in steps)
    assert to_multiset(changes_df.select("id")) == to_multiset(
        [(restated_id,), (len(FIGURES) + 1,)]
    )


def test_bloom_filter_sized_for_partitioned_keys_is_selective_and_shuffles_each_block_once(
    spark, capsys
):
    n_keys = 64_000
    keys_df = pin(spark.range(n_keys).repartition(8, "id"))
    n_words = filters.estimate_filter_words(spark, n_keys)
    candidates_df = filters.sift(
        spark.range(3 * n_keys), keys_df, ["id"], n_words
    ).candidates
    assert n_keys <= candidates_df.toArrow().num_rows < n_keys + 13
    candidates_df.explain("formatted")
    exchange_row_counts = re.findall(r"rowCount=([\d.E+]+)", capsys.readouterr().out)
    assert max(map(float, exchange_row_counts)) < n_keys / 15
    assert filters.estimate_filter_words(spark, 10**12) <= filters.MAX_FILTER_WORDS


def test_end_to_end_run_scans_each_raw_file_once(spark, market, tmp_path, steps):
    queries.statements_end_to_end(spark, market.path, str(tmp_path))
    assert sum(physical_plan(df.select("*")).count("FileScan csv") for df in steps) == 3


@pytest.mark.usefixtures("many_partitions")
def test_load_counts_facts_once_and_assigns_contiguous_ids(
    spark, market, tmp_path, steps
):
    facts_df = queries.load_warehouse(spark, market.path, str(tmp_path))
    plans = [physical_plan(df) for df in steps]
    assert (
        sum(
            bool(re.search(r"(?s)Aggregate.*ExistingRDD\S*is_new", plan))
            for plan in plans
        )
        == 1
    )
    assert sorted(row.id for row in facts_df.collect()) == list(
        range(1, len(FIGURES) + 1)
    )


@pytest.mark.parametrize(
    "parse", [parse_delivery, lambda delivery: None], ids=["parsed", "raw"]
)
def test_audit_counts_rows_with_missing_or_duplicate_keys_without_listing_them(
    spark, tmp_path, parse
):
    # These rows and their errors are synthetic.
    keys = [
        ("Item", "A"),
        ("Item", "A"),
        ("Item", "B"),
        ("Own", "B"),
        (None, "C"),
        ("", "C"),
    ]
    keys += [("Item", None), ("Item", ""), (None, None)]
    raw_df = make_df(
        [(item, "never", None, ticker, None) for item, ticker in keys], RAW.ddl
    )
    null_ticker_df = raw_df.filter("ticker IS NULL")
    delivery = Delivery(
        {"income": raw_df, "balance": null_ticker_df, "cashflow": raw_df.limit(0)}
    )
    summary_df = run_audit(spark, delivery, str(tmp_path), parsed=parse(delivery))[
        "summary"
    ]
    assert to_multiset(summary_df.drop("terms_not_found")) == to_multiset(
        [("income", 9, 2, 1, 1, ["Own"]), ("balance", 2, 0, 0, 0, [])]
    )
