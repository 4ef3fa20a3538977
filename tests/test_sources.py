import csv
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.runtime import scratch
from ledgerloom.runtime.settings import default_settings
from ledgerloom.schema import (
    COMPANIES,
    DEFAULT_CORE_METRICS,
    FACTS,
    RAW,
    REGISTRY,
    REVENUE,
)
from ledgerloom.sources.data_folder import DataFolder, read_reference_table
from ledgerloom.sources.headed_csv import read_csv
from ledgerloom.sources.raw_files import (
    RAW_COLUMNS,
    find_delivery,
    read_delivery,
    write_delivery,
)
from ledgerloom.sources.stored_table import StoredTable
from ledgerloom.sources.warehouse import ConstraintViolation, Warehouse
from ledgerloom.sources.wide_files import (
    read_wide_cells,
    read_wide_files,
    write_wide_files,
)
from tests.support import (
    to_multiset,
    make_facts_df,
    make_df,
    settings,
    write_table,
    year_end,
)

CSV_SPECIAL_CHAR_TEXT = st.none() | st.text(" ,\"\\\n\r\t#'aN0é商\N{BANK}", max_size=6)


@hypothesis_settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(rows=st.lists(st.tuples(*[CSV_SPECIAL_CHAR_TEXT] * 5), min_size=30, max_size=60))
def test_csv_special_characters_round_trip_in_spark_and_python(
    spark, tmp_path_factory, rows
):
    output_dir = tmp_path_factory.mktemp("raw")
    paths = write_delivery({"income": make_df(rows, RAW.ddl)}, str(output_dir))
    expected = to_multiset([[field or None for field in row] for row in rows])
    assert to_multiset(read_delivery(spark, paths).statements["income"]) == expected
    records = []
    for path in output_dir.glob("*/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *lines = csv.reader(file)
        assert tuple(header) == RAW_COLUMNS
        records += [[field or None for field in line] for line in lines]
    assert to_multiset(records) == expected


def test_write_delivery_overwrites_existing_data(spark, tmp_path):
    write_delivery({"income": make_df([tuple("abcde")] * 3, RAW.ddl)}, str(tmp_path))
    write_delivery({"income": make_df([], RAW.ddl)}, str(tmp_path))
    delivery = find_delivery(spark, str(tmp_path))
    assert delivery.rows().count() == 0
    assert delivery.absent == ["balance", "cashflow"]


def test_write_delivery_rejects_overwriting_its_input_files(spark, tmp_path):
    delivery_dir = str(tmp_path / "raw files")
    write_delivery({"income": make_df([tuple("abcde")], RAW.ddl)}, delivery_dir)
    with pytest.raises(ValueError, match="would destroy"):
        write_delivery(find_delivery(spark, delivery_dir).statements, delivery_dir)
    assert find_delivery(spark, delivery_dir).rows().count() == 1


def test_read_csv_selects_spreadsheet_export_columns_by_name(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(
        'name,note,ticker\r\n"A ""x"", Co",,NA\r\nB,,0700\r\n', "utf-8-sig", newline=""
    )
    expected = [("NA", 'A "x", Co'), ("0700", "B")]
    assert to_multiset(read_csv(spark, str(path), ["ticker", "name"])) == to_multiset(
        expected
    )


def test_read_csv_handles_different_column_order_per_file(spark, tmp_path):
    (tmp_path / "a b.csv").write_text('ticker,name\nA,"ticker\nname"\n', "utf-8-sig")
    (tmp_path / "b.csv").write_text('"x,y","name",ticker\n1,Beta,B\n')
    (tmp_path / "empty.csv").touch()
    expected = [("A", "ticker\nname"), ("B", "Beta")]
    assert to_multiset(
        read_csv(spark, str(tmp_path), ["ticker", "name"])
    ) == to_multiset(expected)


def test_read_csv_raises_on_missing_required_column(spark, tmp_path):
    (tmp_path / "good.csv").write_text("ticker,name\nA,Alpha\n")
    (tmp_path / "bad.csv").write_text("ticker\nB\n")
    with pytest.raises(ValueError, match="lacks"):
        read_csv(spark, str(tmp_path / "bad.csv"), ["ticker", "name"])
    with pytest.raises(Exception, match="no header with .* in .*bad.csv"):
        read_csv(spark, str(tmp_path), ["ticker", "name"]).collect()


def test_delivery_fingerprint_is_stable_until_a_file_changes(spark, tmp_path):
    def compute_fingerprint() -> str:
        return read_delivery(spark, {"income": str(tmp_path)}, ["ticker"]).fingerprint(
            spark
        )

    (tmp_path / "a.csv").write_text("ticker\nA\n")
    before = compute_fingerprint()
    assert compute_fingerprint() == before
    (tmp_path / "a.csv").write_text("ticker\nB\n")
    assert compute_fingerprint() != before


def test_delivery_requires_input_files_and_known_statement_types(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        find_delivery(spark, str(tmp_path))
    with pytest.raises(ValueError, match="equity"):
        read_delivery(spark, {"equity": str(tmp_path)})


def test_wide_period_columns_are_resolved_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "ticker,statement_type,line_item,2025-12-31,2024-12-31\n007,income,X,1.5,\n"
    )
    (tmp_path / "b.csv").write_text(
        "2025-03-31,line_item,note,ticker,statement_type\n?,X,,B,income"
    )
    assert to_multiset(read_wide_files(spark, str(tmp_path))) == to_multiset(
        [
            ("007", "income", "X", year_end(2025), Decimal("1.5"), "1.5"),
            ("007", "income", "X", year_end(2024), None, None),
            ("B", "income", "X", date(2025, 3, 31), None, "?"),
        ]
    )


def test_wide_parquet_partition_values_are_read_as_strings(spark, tmp_path):
    partition_dir = tmp_path / "wide.parquet" / "statement_type=income"
    two_year_schema = "line_item string, `2025-12-31` double, `2024-12-31` double"
    rows = [("X", 1.5e16, float("nan")), ("Y", None, 2.0)]
    write_table(partition_dir / "ticker=007" / "a.parquet", rows, two_year_schema)
    march_schema = "line_item string, `2025-03-31` double"
    write_table(partition_dir / "ticker=0700" / "b.parquet", [("X", 3.0)], march_schema)
    assert to_multiset(
        read_wide_files(spark, str(partition_dir.parent)).drop("value_text")
    ) == to_multiset(
        [
            ("007", "income", "X", year_end(2025), 15 * 10**15),
            ("007", "income", "X", year_end(2024), None),
            ("007", "income", "Y", year_end(2025), None),
            ("007", "income", "Y", year_end(2024), 2),
            ("0700", "income", "X", date(2025, 3, 31), 3),
        ]
    )


def test_csv_and_parquet_preserve_all_null_periods_and_companies(spark, tmp_path):
    schema = "line_item string, `2025-12-31` double, `2024-12-31` double"
    for ticker, value in (("SOME", 1.5), ("NONE", None)):
        partition_dir = f"statement_type=income/ticker={ticker}"
        write_table(
            tmp_path / "wide.parquet" / partition_dir / "a.parquet",
            [("X", value, None)],
            schema,
        )
        (tmp_path / "wide" / partition_dir).mkdir(parents=True)
        (tmp_path / "wide" / partition_dir / "a.csv").write_text(
            f",2025-12-31,2024-12-31\nX,{value or ''},"
        )
    expected = [
        ("SOME", 2025, 1.5),
        ("SOME", 2024, None),
        ("NONE", 2025, None),
        ("NONE", 2024, None),
    ]
    for name in ("wide", "wide.parquet"):
        cells = read_wide_files(spark, f"{tmp_path}/{name}")
        assert to_multiset(
            cells.selectExpr("ticker", "year(period)", "value")
        ) == to_multiset(expected)


def test_read_wide_cells_preserves_raw_text_with_many_columns(spark, tmp_path):
    # The malformed data in this file is synthetic.
    headers = ['a "b",\nc', "ticker", *[f"{year}-12-31" for year in range(1950, 2000)]]
    partition_dir = tmp_path / "statement_type=income" / "ticker=0%2F7 +%25"
    partition_dir.mkdir(parents=True)
    rows = [["", *headers], [" x,\ny", "1", "", "?", *"2" * 49, "surplus"]]
    with (partition_dir / "a.csv").open("w") as file:
        csv.writer(file, lineterminator="\n").writerows(rows)
    cells = read_wide_cells(spark, str(tmp_path))
    assert set(to_multiset(cells.select("ticker", "line_item"))) == {
        ("0/7 +%", " x,\ny")
    }
    statuses = ["bad_heading", "empty", "bad_value", *["ok"] * 49, "bad_heading"]
    assert to_multiset(cells.select("heading", "status")) == to_multiset(
        list(zip([*headers, None], statuses))
    )


def test_read_wide_files_raises_on_missing_ticker(spark, tmp_path):
    (tmp_path / "a.csv").write_text("statement_type,line_item,2025-12-31\nincome,X,1\n")
    with pytest.raises(Exception, match="names the ticker of .*a.csv"):
        read_wide_files(spark, str(tmp_path)).collect()


def test_large_statement_is_split_into_wide_files_with_headers(spark, tmp_path):
    fact_rows = [("A", "income", f"Item {n}", 2024 + n % 2, n) for n in range(40)]
    facts = make_facts_df([*fact_rows, ("B", "income", "Item", date(2025, 6, 30), 1)])
    write_wide_files(facts, str(tmp_path / "wide"), facts_per_file=10)
    headers = [
        path.read_text().splitlines()[0] for path in tmp_path.glob("wide/*/part-*")
    ]
    assert sorted(headers) == [
        *["ticker,statement_type,line_item,2024-12-31,2025-12-31"] * 4,
        "ticker,statement_type,line_item,2025-06-30",
    ]
    cells = read_wide_files(spark, str(tmp_path / "wide")).drop("value_text")
    assert cells.count() == 81
    assert to_multiset(cells.dropna()) == to_multiset(facts.drop("id"))


def test_uncommitted_writes_are_not_visible_to_readers(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), {"id": "bigint"})
    assert table.read().collect() == []
    table.append(spark.range(2), "first", source="test")
    failing_df = spark.range(8).select(
        F.when(F.col("id") < 7, 1).otherwise(F.raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    spark.range(5).write.parquet(str(tmp_path / "000000009-append-unmarked"))
    table.append(spark.range(2, 3))
    assert to_multiset(table.read()) == to_multiset([(0,), (1,), (2,)])
    assert table.find("unmarked") is None
    assert table.notes(table.find("first"))["source"] == "test"
    assert table.has_taken("first") and not table.has_taken("unmarked")


def test_unused_folders_lists_only_replaced_and_uncommitted_writes(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.append(spark.range(1), "kept")
    table.append(spark.range(1, 2), "replaced")
    spark.range(5).write.parquet(str(tmp_path / "000000003-append-unfinished"))
    table.replace(spark.range(2, 3), keep=table.data_paths()[:1])
    assert to_multiset(table.read()) == to_multiset([(0,), (2,)])
    labels = [folder.rpartition("-")[2] for folder in table.unused_folders()]
    assert labels == ["replaced", "unfinished"]


def test_reads_have_snapshot_isolation(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.append(spark.range(3))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id > 1"))
    assert (snapshot_df.count(), table.read().count()) == (3, 1)


def test_reference_tables_have_defaults_but_facts_are_required(spark, tmp_path):
    data = DataFolder(spark, str(tmp_path))
    assert dict(data.core_metrics.collect()) == DEFAULT_CORE_METRICS
    assert data.sector_map.isEmpty()
    with pytest.raises(FileNotFoundError, match="financial_statements"):
        data.read(FACTS)


def test_csv_reference_tables_are_loaded_and_available_in_warehouse_copy(
    spark, tmp_path
):
    (tmp_path / "sector_map.csv").write_text("sector,ticker\nBanking,0700\n")
    (tmp_path / "core_metrics.csv").write_text(
        "line_item,metric_category\nTurnover,revenue\n"
    )
    data = DataFolder(spark, str(tmp_path))
    assert to_multiset(data.sector_map) == to_multiset([("0700", "Banking")])
    warehouse_copy = Warehouse.open(spark, f"{tmp_path}/copy", copy_of=data)
    assert to_multiset(warehouse_copy.core_metrics) == to_multiset(
        [("Turnover", "revenue")]
    )


@pytest.mark.parametrize("lines", ["A,Alpha\nA,Again\n", "A,\n"])
def test_reference_table_rejects_duplicate_keys_and_missing_values(
    spark, tmp_path, lines
):
    (tmp_path / "list.csv").write_text(f"ticker,company_name\nB,Beta\n{lines}")
    with pytest.raises(ValueError, match="entry for 'A'"):
        read_reference_table(spark, f"{tmp_path}/list.csv", REGISTRY)


def test_constraint_violations_reject_entire_batch(spark, market, tmp_path):
    warehouse = Warehouse.open(spark, str(tmp_path), copy_of=market)
    new_period = year_end(2026)
    valid_row = (100, "AAA.XQ", "income", REVENUE, new_period, None)
    invalid_rows = [
        (1, "AAA.XQ", "income", "Taken id", new_period, None),
        (101, "AAA.XQ", "income", REVENUE, year_end(2025), None),
        (102, "ELEVENCHARS", "income", REVENUE, new_period, None),
        (103, "AAA.XQ", "income", None, new_period, None),
        (104, "AAA.XQ", "income", "Twice", new_period, None),
        (105, "AAA.XQ", "income", "Twice", new_period, None),
    ]
    with pytest.raises(ConstraintViolation) as exc_info:
        warehouse.append_checked(FACTS, make_df([valid_row, *invalid_rows], FACTS.ddl))
    assert {row.rule: row.n_rows for row in exc_info.value.findings} == {
        "primary_key": 1,
        "unique": 3,
        "foreign_key": 1,
        "max_length": 1,
        "not_null": 1,
    }
    assert warehouse.facts.count() == 31
    warehouse.append_checked(FACTS, make_df([valid_row], FACTS.ddl))
    assert Warehouse.open(spark, str(tmp_path)).facts.count() == 32
    assert market.facts.count() == 31


def test_warehouse_opens_existing_partitioned_table(spark, market, tmp_path):
    market.facts.write.partitionBy("statement_type").parquet(
        f"{tmp_path}/{FACTS.name}.parquet"
    )
    assert to_multiset(
        Warehouse.open(spark, str(tmp_path)).stored(FACTS).read()
    ) == to_multiset(market.facts)


def test_new_warehouse_has_empty_tables_with_expected_schemas(spark, tmp_path):
    warehouse = Warehouse.open(spark, str(tmp_path))
    assert dict(warehouse.facts.dtypes) == FACTS.columns
    assert dict(warehouse.companies.dtypes) == COMPANIES.columns
    assert warehouse.last_fact_id() == 0


def test_scratch_path_uses_session_config(spark, tmp_path):
    scratch.pin(spark.range(1))
    with settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings({scratch.SHARED_FOLDER_SETTING: str(tmp_path)}):
            assert scratch.new_scratch_path(spark, "test").startswith(
                f"{tmp_path}/test-"
            )


def test_default_settings_respect_session_config_and_revert_on_failure(spark):
    def get_config_values() -> list:
        return [spark.conf.get(name, None) for name in ("test.chosen", "test.open")]

    with settings({"test.chosen": "own"}):
        with pytest.raises(InterruptedError):
            with default_settings(spark, {"test.chosen": "default", "test.open": 4}):
                assert get_config_values() == ["own", "4"]
                raise InterruptedError
        assert get_config_values() == ["own", None]


def test_checkpoint_on_cluster_requires_shared_directory(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.pin(spark.range(1))
