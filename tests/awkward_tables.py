"""Synthetic edge-case and deliberately malformed rows that extend the smallest sample tables."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from ledgerloom import schema
from ledgerloom.schema import ASSETS, EQUITY, LIABILITIES, NET_INCOME, REVENUE
from tests.support import (
    amount,
    at,
    make_fact_rows,
    sample_data_dir,
    write_table,
    year_end,
)

NAN = float("nan")
Y24, Y25 = year_end(2024), year_end(2025)
SPECIAL_CHARS_TEXT = ' "Q", \\ and\r\na line break\r '
# WIDE sorts before ASTRAL in code point order, but after it in UTF-16 order.
WIDE = "\N{FULLWIDTH LATIN CAPITAL LETTER Z}"
ASTRAL = "\N{BANK}"

COMPANIES = [
    ("ODD", SPECIAL_CHARS_TEXT, "Lone Sector"),
    ("ODD ", "Trailing Space", None),
    (WIDE, "Wide", "Ties"),
    (ASTRAL * 10, ASTRAL * 100, "Ties"),
    ("IDLE", "No Facts", "Ties"),
]
FIGURES = [
    *[
        (ticker, statement_type, line_item, year, value + year)
        for ticker in (WIDE, ASTRAL * 10, "ORPHAN")
        for year in range(2022, 2026)
        for statement_type, line_item, value in [
            ("income", REVENUE, 2**53),
            ("income", NET_INCOME, 7),
            ("income", "Takings", 2**53),
            ("balance", ASSETS, 10**21),
            ("balance", EQUITY, 5),
        ]
    ],
    ("ODD", "income", REVENUE, 2019, 0),
    ("ODD", "income", NET_INCOME, 2019, -1),
    ("ODD", "income", REVENUE, 2020, -2_500_000_000_000),
    ("ODD", "income", NET_INCOME, 2020, "-499999999999.999999"),
    ("ODD", "income", NET_INCOME, 2021, None),
    ("ODD", "income", REVENUE, 2022, 2000),
    ("ODD", "income", NET_INCOME, 2022, -1),
    ("ODD", "income", NET_INCOME, 2023, 0),
    ("ODD", "income", REVENUE, 2025, 10**10),
    ("ODD", "income", NET_INCOME, 2025, "-4999999.999999"),
    ("ODD", "cashflow", NET_INCOME, date(2024, 3, 31), 3),
    ("ODD", "equity", NET_INCOME, 2024, 4),
    ("ODD", "balance", ASSETS, date(2025, 1, 1), 950),
    ("ODD", "balance", ASSETS, 2025, 0),
    ("ODD", "balance", LIABILITIES, 2025, 5),
    ("ODD", "balance", EQUITY, 2025, -5),
    ("ODD", "income", f"{REVENUE} ", 2025, 1),
    ("ODD", "income", "total\N{NO-BREAK SPACE}revenue", 2025, 1),
    ("ODD", "income", f"Total Reve{ASTRAL}ue", 2025, 1),
    ("ODD", "income", SPECIAL_CHARS_TEXT, 2025, "0.000001"),
    ("ODD", "income", "", 2025, 2),
    ("ODD", "income", "ticker", 2025, 2),
    *[
        ("ODD", "cashflow", "Spike", 2020 + n, v)
        for n, v in enumerate([1, -100, 1, 0, 99, 1])
    ],
    ("ODD ", "balance", ASSETS, 2025, None),
    ("ODD ", "balance", EQUITY, 2025, None),
    ("ODD ", "income", REVENUE, 2025, None),
]

VALUE_TEXTS = [
    *[
        "+5.",
        "-.5",
        "1.5e+16",
        "1E3",
        "0.0000005",
        "-0.0000005",
        "2830000000000000.5",
        "1e-30",
    ],
    *[
        "",
        None,
        "NaN",
        "nan",
        " 5",
        "5\n",
        "1,250",
        "(480)",
        "inf",
        "1e+22",
        ".",
        "1e",
        "5d",
        "٥",
    ],
    *["9999999999999999999999.9999994", "9999999999999999999999.9999995"],
]
PERIOD_TEXTS = [
    "2024-02-29x",
    "2025-02-29",
    "2025",
    "2024-6-30",
    " 2025-12-31",
    "",
    None,
]
RAW_ROWS = [
    *[
        (f"Value {n}", "2025-12-31", text, "ODD", SPECIAL_CHARS_TEXT)
        for n, text in enumerate(VALUE_TEXTS)
    ],
    *[("Period", text, "1", "ODD", None) for text in PERIOD_TEXTS],
    (REVENUE, "2025-12-31", "1.0000001", "ODD", SPECIAL_CHARS_TEXT),
    (REVENUE, "2025-12-31 00:00:00", "1", "ODD", ""),
    (NET_INCOME, "2021-12-31", "1", "ODD", SPECIAL_CHARS_TEXT),
    (NET_INCOME, "2025-12-31", "1", "ODD", SPECIAL_CHARS_TEXT),
    (NET_INCOME, "2025-12-31", "2", "ODD", SPECIAL_CHARS_TEXT),
    (NET_INCOME, "2025-12-31", "two", "ODD", SPECIAL_CHARS_TEXT),
    ("NET INCOME and total assets", "2025-12-31", "1", "ODD ", "Renamed"),
    (ASTRAL * 150, "2025-12-31", "1", ASTRAL * 10, ASTRAL * 100),
    (ASTRAL * 151, "2025-12-31", "1", WIDE, "One Name"),
    (" ", "2025-12-31", "1", WIDE, "Another Name"),
    ("#Item", "2025-12-31", "1", "ELEVENCHARS", "Long Ticker"),
    ("Item", "2025-12-31", "1", "LONGNAME", "n" * 101),
    ("Item", "2025-12-31", "1", "NAMELESS", None),
    ("Item", "2025-12-31", None, "0007", "Never Reports"),
    ("Item", "2025-12-31", "1", "", "Empty Ticker"),
    ("line_item", "period", "value", "ticker", "company_name"),
    *[(None, None, None, None, None)] * 2,
]

LINES = [
    (REVENUE, [1.5e16, NAN, 3.0, 4.0]),
    (NET_INCOME, [1.0000001, 1.0]),
    (NET_INCOME, [1.0, 2.0]),
    (None, None),
    ("", [float("inf"), 1e30]),
    (SPECIAL_CHARS_TEXT, [None]),
    None,
]
RESPONSES = [
    (-1, "ODD", "income", at(5), None, [Y25, Y24, None], LINES),
    (-1, "ODD", "income", at(5), None, [Y25, Y24, None], LINES),
    (-2, "ODD", "income", at(5), "older error", None, None),
    (-3, "ODD", "balance", at(60), None, [], LINES),
    (-4, "ODD", "Income", at(59.999), "of no known type", [Y25], LINES),
    (-5, "ODD ", "income", at(0), None, [Y25], LINES),
    (-6, "ODD ", "cashflow", at(0), "second", None, None),
    (-7, "ODD ", "balance", at(0), "", [Y25], LINES),
    (-8, "ELEVENCHARS", "income", at(0), None, [Y25], LINES),
    (-9, "UNLISTED", "income", at(0), None, [Y25], LINES),
    (-10, "IDLE", "income", at(0), None, [Y25], None),
    (-11, "NAMELESS", "income", at(0), None, [Y25], LINES),
]
REGISTRY = [
    ("ODD", SPECIAL_CHARS_TEXT),
    ("ODD ", "n" * 101),
    ("ELEVENCHARS", "Long Ticker"),
    ("IDLE", "Renamed"),
    ("NAMELESS", ""),
]
SECTOR_MAP = [("ODD", "s" * 51), ("ODD ", "Labelled Late"), ("NOBODY", "Ties")]

# Fields: update id, natural key, value, and the fetched and received times as minute offsets.
UPDATES = [
    (-20, "ODD", "income", REVENUE, Y25, 10, 0, 1),
    (-20, "ODD", "income", REVENUE, Y25, 10, 0, 1),
    (-19, "ODD", "income", REVENUE, Y25, 0, 0, 500),
    (-18, "ODD", "income", REVENUE, Y25, 10, 30, 600),
    (-17, "ODD", "income", REVENUE, Y25, None, 60.01, 61),
    (-16, "ODD", "income", REVENUE, Y25, 99, -100, 700),
    (-15, "ODD", "income", NET_INCOME, Y25, 1, 120, 200),
    (-14, "ODD", "income", REVENUE, Y24, 8, 90, 90),
    (-13, "ODD", "income", NET_INCOME, Y24, 2, 90, 100),
    (-12, "ODD", "balance", ASSETS, Y25, 0, 300, 299.99),
    (-11, "ODD", "cashflow", "", Y25, 1, 400, 400.51),
    (-10, "ODD", "income", NET_INCOME, year_end(2021), 6, 400, 401),
    (-9, "ODD", "equity", NET_INCOME, Y24, 1, 400, 401),
    (-8, "ODD ", "income", "x" * 151, Y25, 1, 0, 0),
    (-7, "ORPHAN", "income", REVENUE, Y25, 1, 0, 0),
    (-6, None, None, None, None, 1, 0, 0),
]
SELECTIONS = [
    *[(-n, at(n), ["ODD", None, "ODD", "?"], None) for n in (99, 100, 200, 500, 800)],
    (-1, at(0), [], [("ODD", 2022), ("ODD", 2022), ("ODD", 2019), (None, 2022), None]),
    (-2, at(0), None, [("ODD", None)]),
]


def write(folder: Path) -> str:
    """Write each table as a directory with one file of sample rows and one of edge-case rows."""
    updates = [
        (*key, amount(value), at(fetched), at(received))
        for *key, value, fetched, received in UPDATES
    ]
    edge_cases = [
        (schema.COMPANIES, COMPANIES),
        (schema.FACTS, [(10**12 + n, *fact) for n, *fact in make_fact_rows(FIGURES)]),
        (schema.CORE_METRICS, [("Never Listed", "unlisted")]),
        (schema.REGISTRY, REGISTRY),
        (schema.SECTOR_MAP, SECTOR_MAP),
        (schema.ALIASES, [("ODD", "Same"), (WIDE, "Same")]),
        (schema.RESPONSES, RESPONSES),
        (schema.UPDATES, updates),
        (schema.SELECTIONS, SELECTIONS),
        (schema.FILINGS, []),
    ]
    tables = {table.name: (table.ddl, rows) for table, rows in edge_cases}
    tables["raw_income"] = (schema.RAW.ddl, RAW_ROWS)
    tables["raw_balance"] = (schema.RAW.ddl, RAW_ROWS[-3:])
    tables["raw_cashflow"] = (schema.RAW.ddl, [])
    for name, (ddl, rows) in tables.items():
        write_table(folder / f"{name}.parquet" / "odd.parquet", rows, ddl)
        sample = pq.read_table(f"{sample_data_dir('sf0.001')}/{name}.parquet")
        pq.write_table(sample, folder / f"{name}.parquet" / "sample.parquet")
    return str(folder)
