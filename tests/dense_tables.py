"""Random low-cardinality tables. All rows are synthetic and deliberately include invalid data."""

import random
from datetime import date
from pathlib import Path

from ledgerloom import schema
from ledgerloom.schema import ASSETS, DEFAULT_CORE_METRICS, STATEMENT_TYPES, Table
from tests.support import amount, at, make_fact_rows, write_table, year_end

TICKERS = [
    *[f"T{n}" for n in range(22)],
    "NA",
    "007",
    "7",
    "t1",
    "T1 ",
    "a,b",
    "ELEVENCHARS",
    "",
]
ITEMS = [
    *DEFAULT_CORE_METRICS,
    "total revenue",
    "Net Incom",
    "A",
    'q"\\',
    "x\ny",
    "Z" * 151,
    "",
]
TYPES = [*STATEMENT_TYPES * 4, "Income"]
PERIODS = [*map(year_end, range(2020, 2027)), date(2025, 1, 1), date(2024, 6, 30)]
VALUES = [0, 1, 1, 2, 3, -1, 100, -200, "0.25", 5 * 10**11]
CELLS = [None, float("nan"), float("inf"), 1.0, 0.0, 2.5e-6, 1e22, -3e15]


class RandomRowGenerator(random.Random):
    def or_null(self, value):
        return None if self.random() < 0.05 else value

    def field(self, values):
        """Return a random choice from ``values``, or occasionally null."""
        return self.or_null(self.choice(values))

    def several(self, factory, max_length: int):
        """Return a list of up to ``max_length`` generated elements, or occasionally null."""
        return self.or_null([factory() for _ in range(self.randint(0, max_length))])

    def most_tickers(self) -> list[str]:
        return self.sample(TICKERS, 25)

    def facts(self) -> list[tuple]:
        keys = [
            tuple(map(self.choice, (TICKERS, TYPES, ITEMS, PERIODS)))
            for _ in range(8_000)
        ]
        return make_fact_rows(
            [(*key, self.field(VALUES)) for key in dict.fromkeys(keys)]
        )

    def raw_row(self) -> tuple:
        ticker = self.choice(TICKERS)
        name = f"Name {ticker}" if self.random() > 0.003 else "Renamed"
        period = self.field(
            [*map(str, PERIODS), "2025-12-31 00:00:00", "2025-02-30", ""]
        )
        value = self.field([*map(str, VALUES), "NaN", "", "1e0", "1.0000004", "x"])
        return (
            self.field(ITEMS),
            period,
            value,
            self.or_null(ticker),
            self.or_null(name),
        )

    def response(self, response_id: int) -> tuple:
        def make_line_item():
            return self.or_null(
                (self.field(ITEMS), self.several(lambda: self.choice(CELLS), 4))
            )

        metadata = (
            self.choice(TICKERS),
            self.choice(TYPES),
            at(self.randrange(0, 200, 20)),
        )
        error = self.choice([None] * 14 + ["timeout", ""])
        periods = self.several(lambda: self.field(PERIODS), 3)
        return response_id, *metadata, error, periods, self.several(make_line_item, 13)

    def update(self, update_id: int) -> tuple:
        key = map(
            self.field, (TICKERS[::5], TYPES, ITEMS[:3] + ITEMS[-2:], PERIODS[:3])
        )
        minute = self.randrange(0, 9_000, 10)
        delay = self.choice([0, 0, 10, 500.01])
        return (
            update_id,
            *key,
            amount(self.field(VALUES[:4])),
            at(minute),
            at(minute + delay),
        )

    def filed_line(self) -> tuple:
        filing_id = self.randrange(6)
        key = map(self.field, (TICKERS[::3], TYPES, ITEMS, PERIODS[:3]))
        unit = self.field([1, 1, 1, 1_000, 0, 10**18])
        return (
            filing_id,
            date(2026, 3, 1 + filing_id % 4),
            *key,
            amount(self.field(VALUES)),
            unit,
        )

    def selection(self, selection_id: int) -> tuple:
        tickers = self.several(lambda: self.field(TICKERS), 8)
        points = self.several(
            lambda: (self.field(TICKERS), self.field(range(2019, 2027))), 3
        )
        return selection_id, at(self.randrange(0, 9_000, 10)), tickers, points


def generate_tables(seed: int = 0) -> dict[str, tuple[Table, list]]:
    """Return each table's definition and generated rows, keyed by table name."""
    rng = RandomRowGenerator(seed)
    core_metrics = DEFAULT_CORE_METRICS | {"A": "revenue", "total revenue": "other"}
    del core_metrics[ASSETS]
    sectors = ["Retail", "Retail ", "Mining"]

    def generate_registry_name(ticker: str) -> str:
        return rng.choice([f"Name {ticker}"] * 6 + ["", "Renamed", "n" * 101])

    table_data = [
        (schema.CORE_METRICS, list(core_metrics.items())),
        (
            schema.COMPANIES,
            [(t, f"Name {t}", rng.field(sectors)) for t in rng.most_tickers()],
        ),
        (schema.REGISTRY, [(t, generate_registry_name(t)) for t in rng.most_tickers()]),
        (
            schema.SECTOR_MAP,
            [(t, rng.choice([*sectors, "s" * 51])) for t in rng.most_tickers()],
        ),
        (schema.ALIASES, [(t, rng.choice("abcdefghijkl")) for t in rng.most_tickers()]),
        (schema.FACTS, rng.facts()),
        (schema.RESPONSES, rng.choices([rng.response(n) for n in range(200)], k=350)),
        (schema.UPDATES, rng.choices([rng.update(n) for n in range(2_500)], k=4_000)),
        (schema.SELECTIONS, [rng.selection(n) for n in range(300)]),
    ]
    tables = {table.name: (table, table_rows) for table, table_rows in table_data}
    for statement_type in STATEMENT_TYPES:
        tables[f"raw_{statement_type}"] = (
            schema.RAW,
            [rng.raw_row() for _ in range(1_500)],
        )
    tables[schema.FILINGS.name] = (
        schema.FILINGS,
        [rng.filed_line() for _ in range(3_000)],
    )
    return tables


def write(output_dir: Path) -> str:
    for name, (table, rows) in generate_tables().items():
        write_table(output_dir / f"{name}.parquet", rows, table.ddl)
    return str(output_dir)
