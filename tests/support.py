"""Helpers to build small tables, and to compare a result with SQL that DuckDB runs."""

import math
import os
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.schema import FACTS


def sample_data_dir(scale: str) -> str:
    """The folder of the sample tables at one scale."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(rows, ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(rows, ddl: str) -> DataFrame:
    """A DataFrame of tuples. Going through Arrow keeps Python workers out of its plan."""
    return SparkSession.active().createDataFrame(make_arrow_table(rows, ddl))


def write_table(path: Path, rows, ddl: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, ddl), path)


@contextmanager
def settings(changes: dict[str, str]):
    """Change session settings for a while."""
    conf = SparkSession.active().conf
    before = {name: conf.get(name, None) for name in changes}
    for name, value in changes.items():
        conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


def physical_plan(rows: DataFrame) -> str:
    """The plan as text; after an action, as it was finally executed."""
    return rows._jdf.queryExecution().executedPlan().toString()


def year_end(year: int) -> date:
    return date(year, 12, 31)


def at(minutes: float) -> datetime:
    """An instant so many minutes into an arbitrary day."""
    return datetime(2026, 5, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def amount(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def make_fact_rows(figures) -> list[tuple]:
    """Rows of the fact table for ``(ticker, type, item, period or year, value)`` tuples."""
    return [
        (
            n,
            ticker,
            kind,
            item,
            year_end(when) if isinstance(when, int) else when,
            amount(value),
        )
        for n, (ticker, kind, item, when, value) in enumerate(figures, start=1)
    ]


def make_facts_df(figures) -> DataFrame:
    return make_df(make_fact_rows(figures), FACTS.ddl)


def collect_tuples(rows: DataFrame) -> list[tuple]:
    """The rows in their own order."""
    return [tuple(row) for row in rows.collect()]


def to_multiset(rows) -> Counter:
    """A DataFrame or a list of tuples, without order but with repeats."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """The same columns, types and rows in any order; doubles may differ by rounding errors."""
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert _normalize_types(actual) == _normalize_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_match, row, expected_row)), f"{row} != {expected_row}"


def _normalize_types(table: pa.Table) -> list:
    return [
        [kind.value_type] if pa.types.is_list(kind) else kind
        for kind in table.schema.types
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def exact_fields_first(row: tuple) -> tuple:
        exact = ["" if isinstance(value, float) else str([value]) for value in row]
        return exact, [value for value in row if isinstance(value, float)]

    return sorted(
        zip(*[column.to_pylist() for column in table.columns]), key=exact_fields_first
    )


def _values_match(value, expected) -> bool:
    if isinstance(value, float) and isinstance(expected, float):
        return math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-15)
    return value == expected
