import shlex
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from ledgerloom.cli import main
from ledgerloom.quality.screening import coerce_types
from ledgerloom.query_index import all_queries
from ledgerloom.schema import FACT_KEY, FILINGS, REVENUE
from ledgerloom.sources.headed_csv import read_csv
from ledgerloom.sources.raw_files import CSV_NAMES, find_delivery
from tests.support import amount, to_multiset, write_table, year_end


@pytest.fixture
def run(capsys):
    """Provide a CLI runner that returns stdout with spaces removed, to ignore table padding."""

    def run_command(command: str) -> str:
        main(shlex.split(command))
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_pipeline_end_to_end_from_responses_to_report(spark, market, tmp_path, run):
    raw_dir = tmp_path / "raw"
    warehouse_dir = tmp_path / "warehouse"
    input_args = f"--responses {market.path}/wide_statements.parquet"
    input_args += f" --registry {market.path}/company_registry.parquet"
    assert "|DDD.XQ|no_data|" in run(
        f"extract {input_args} --output {raw_dir} --rows 1"
    )

    audit_output = run(
        f"audit --income {raw_dir / CSV_NAMES['income']} --output {tmp_path}/audit"
    )
    assert (
        "|income|read|22|3|3|2|" in audit_output and "|balance|skipped|" in audit_output
    )

    load_command = (
        f"load --raw {raw_dir} --warehouse {warehouse_dir} --labels {market.path}"
    )
    assert "|income|loaded|22|5|17|" in run(load_command)
    assert "|income|17|0|17|false|17|" in run(f"{load_command} --strict")
    assert "|31|" in run(
        f"sql --data {warehouse_dir} 'SELECT count(*) FROM financials'"
    )
    assert "|31|" in run(
        f"snapshot --data {warehouse_dir} --output {tmp_path}/snapshot"
    )

    options = f"--start 2024-01-01 --end 2024-12-31 --save {tmp_path}/assets"
    run(f"run total_assets_comparison --data {warehouse_dir} {options}")
    saved_df = spark.read.parquet(f"{tmp_path}/assets")
    assert to_multiset(saved_df) == to_multiset([(1, "AAA.XQ", 900), (2, "BBB.XQ", 50)])


def test_exported_wide_files_unpivot_to_original_facts(spark, market, tmp_path, run):
    run(f"export --data {market.path} --output {tmp_path}/wide")
    registry_path = f"{market.path}/company_registry.parquet"
    run(
        f"unpivot --wide {tmp_path}/wide --registry {registry_path} --output {tmp_path}/raw"
    )
    typed_df = coerce_types(find_delivery(spark, f"{tmp_path}/raw").rows())
    assert to_multiset(typed_df.select(*FACT_KEY, "value").dropna()) == to_multiset(
        market.facts.drop("id")
    )
    assert "|income|ok|17|" in run(
        f"ingest --wide {tmp_path}/wide --output {tmp_path}/cells"
    )


def test_verify_checks_facts_against_filings(market, tmp_path, run):
    # This filing is synthetic test data.
    filing_row = (
        1,
        date(2026, 3, 1),
        "CCC.XQ",
        "income",
        REVENUE,
        year_end(2025),
        amount(50),
        1,
    )
    write_table(tmp_path / "filings.parquet", [filing_row], FILINGS.ddl)
    output = run(f"verify --data {market.path} --filings {tmp_path}/filings.parquet")
    assert "|confirmed|" in output and "|not_filed|" in output


def test_save_writes_csv_and_does_not_overwrite(spark, market, tmp_path, run):
    command = (
        f"run total_assets_comparison --data {market.path} --save {tmp_path}/assets.csv"
    )
    run(command)
    with pytest.raises(AnalysisException, match="already exists"):
        run(command)
    saved_df = read_csv(spark, f"{tmp_path}/assets.csv", ["position", "ticker"])
    assert to_multiset(saved_df) == to_multiset([("1", "AAA.XQ"), ("2", "BBB.XQ")])


def test_fail_if_exits_only_when_rows_match(market, run):
    run(f"run check_foreign_keys --data {market.path} --fail-if true")
    with pytest.raises(SystemExit, match="1 rows"):
        run(f"run load_audit --data {market.path} --fail-if 'rows_dropped > 0'")


def test_every_query_is_listed(run):
    assert len(run("list").splitlines()) == len(all_queries())


@pytest.mark.parametrize(
    "command",
    [
        "run yearly_growth --data . --tickers A",
        "run unknown --data .",
        "audit --output unused",
    ],
)
def test_rejects_invalid_arguments(run, command):
    with pytest.raises(SystemExit):
        run(command)
