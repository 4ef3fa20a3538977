"""Four fictional test companies: a bank, one with losses, one with nulls, and one with no data."""

from pathlib import Path

from ledgerloom import schema
from ledgerloom.schema import (
    ASSETS,
    EQUITY,
    LIABILITIES,
    NET_INCOME,
    OPERATING_EXPENSE,
    REVENUE,
)
from tests.support import at, make_fact_rows, write_table, year_end

NAMES = {
    "AAA.XQ": "Alpha Bank",
    "BBB.XQ": "Beta Tech",
    "CCC.XQ": "Gamma Foods",
    "DDD.XQ": "Delta Shell",
}
SECTORS = {"AAA.XQ": "Banking", "BBB.XQ": "Technology"}
PERIODS = [year_end(2024), year_end(2025)]
STATEMENTS = {
    ("AAA.XQ", "income"): {
        REVENUE: [100, 120],
        NET_INCOME: [40, 54],
        "Net Interest Income": [70, 80],
        OPERATING_EXPENSE: [30, None],
    },
    ("BBB.XQ", "income"): {
        REVENUE: [10, 0],
        NET_INCOME: [-60, -1],
        "Net Income Common Stockholders": [-60, -1],
        OPERATING_EXPENSE: [None, None],
    },
    ("CCC.XQ", "income"): {
        REVENUE: [None, 50],
        NET_INCOME: [5, None],
        OPERATING_EXPENSE: [8, 9],
    },
    ("AAA.XQ", "balance"): {
        ASSETS: [900, 1000],
        LIABILITIES: [750, 800],
        EQUITY: [150, 200],
    },
    ("BBB.XQ", "balance"): {ASSETS: [50, 40], LIABILITIES: [20, 45], EQUITY: [30, -5]},
    ("AAA.XQ", "cashflow"): {"Free Cash Flow": [20, 25]},
}
CELLS = [
    (ticker, statement_type, item, period, value)
    for (ticker, statement_type), line_items in STATEMENTS.items()
    for item, values in line_items.items()
    for period, value in zip(PERIODS, values)
]
FIGURES = [cell for cell in CELLS if cell[-1] is not None]


def write(output_dir: Path) -> str:
    responses = [
        (
            response_id,
            ticker,
            statement_type,
            at(0),
            None,
            PERIODS,
            list(line_items.items()),
        )
        for response_id, ((ticker, statement_type), line_items) in enumerate(
            STATEMENTS.items()
        )
    ]
    companies = [
        (ticker, NAMES[ticker], SECTORS.get(ticker)) for ticker in list(NAMES)[:3]
    ]
    for table, rows in [
        (schema.REGISTRY, NAMES.items()),
        (schema.SECTOR_MAP, SECTORS.items()),
        (schema.ALIASES, [("AAA.XQ", "Alpha")]),
        (schema.CORE_METRICS, schema.DEFAULT_CORE_METRICS.items()),
        (schema.RESPONSES, responses),
        (schema.COMPANIES, companies),
        (schema.FACTS, make_fact_rows(FIGURES)),
    ]:
        write_table(output_dir / f"{table.name}.parquet", rows, table.ddl)
    for statement_type in schema.STATEMENT_TYPES:
        rows = [
            (
                item,
                str(period),
                None if value is None else str(value),
                ticker,
                NAMES[ticker],
            )
            for ticker, cell_statement_type, item, period, value in CELLS
            if cell_statement_type == statement_type
        ]
        write_table(output_dir / f"raw_{statement_type}.parquet", rows, schema.RAW.ddl)
    return str(output_dir)
