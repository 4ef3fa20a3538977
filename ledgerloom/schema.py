"""Data model: financial statement constants, table schemas and warehouse constraints."""

from collections.abc import Mapping
from dataclasses import dataclass, field

INCOME = "income"
BALANCE = "balance"
CASHFLOW = "cashflow"
STATEMENT_TYPES = (INCOME, BALANCE, CASHFLOW)

REVENUE = "Total Revenue"
NET_INCOME = "Net Income"
ASSETS = "Total Assets"
LIABILITIES = "Total Liabilities Net Minority Interest"
EQUITY = "Total Equity Gross Minority Interest"
OPERATING_EXPENSE = "Operating Expense"

# Line items that are comparable across companies, mapped to their reporting category.
DEFAULT_CORE_METRICS = {
    REVENUE: "revenue",
    NET_INCOME: "net_income",
    ASSETS: "total_assets",
    LIABILITIES: "total_liabilities",
    EQUITY: "total_equity",
    OPERATING_EXPENSE: "operating_expense",
}

# Statement type of each core metric. The same line item name can appear in other statements.
STATEMENT_TYPE_BY_ITEM = {
    REVENUE: INCOME,
    NET_INCOME: INCOME,
    ASSETS: BALANCE,
    LIABILITIES: BALANCE,
    EQUITY: BALANCE,
    OPERATING_EXPENSE: INCOME,
}

# Amounts can exceed 2^53, so keep them as decimals to preserve precision until computing a ratio.
AMOUNT_TYPE = "decimal(28,6)"
TOTAL = "decimal(38,6)"

ITEM_KEY = ("statement_type", "line_item")
SERIES_KEY = ("ticker", "statement_type", "line_item")
STATEMENT_KEY = ("ticker", "statement_type", "period")
FACT_KEY = ("ticker", "statement_type", "line_item", "period")


@dataclass(frozen=True)
class Table:
    """A table's schema and constraints."""

    name: str
    columns: Mapping[str, str]
    primary_key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    widths: Mapping[str, int] = field(default_factory=dict)
    parent: "Table | None" = None

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


COMPANIES = Table(
    "companies",
    {"ticker": "string", "company_name": "string", "sector": "string"},
    primary_key=("ticker",),
    required=("ticker", "company_name"),
    widths={"ticker": 10, "company_name": 100, "sector": 50},
)

CORE_METRICS = Table(
    "core_metrics",
    {"line_item": "string", "metric_category": "string"},
    primary_key=("line_item",),
    required=("line_item", "metric_category"),
    widths={"line_item": 150, "metric_category": 50},
)

FACTS = Table(
    "financial_statements",
    {
        "id": "bigint",
        "ticker": "string",
        "statement_type": "string",
        "line_item": "string",
        "period": "date",
        "value": AMOUNT_TYPE,
    },
    primary_key=("id",),
    unique=FACT_KEY,
    required=("id", *FACT_KEY),
    widths={"ticker": 10, "statement_type": 20, "line_item": 150},
    parent=COMPANIES,
)

# In dependency order: parent tables come before the tables that reference them.
STAR_SCHEMA = (COMPANIES, CORE_METRICS, FACTS)

# Reporting view that joins the three star schema tables.
VIEW_NAME = "financials"

REGISTRY = Table("company_registry", {"ticker": "string", "company_name": "string"})

SECTOR_MAP = Table("sector_map", {"ticker": "string", "sector": "string"})

ALIASES = Table("ticker_aliases", {"ticker": "string", "alias": "string"})

RESPONSES = Table(
    "wide_statements",
    {
        "response_id": "bigint",
        "ticker": "string",
        "statement_type": "string",
        "fetched_at": "timestamp",
        "error": "string",
        "periods": "array<date>",
        "matrix": "array<struct<line_item: string, cells: array<double>>>",
    },
)

RAW = Table(
    "raw",
    dict.fromkeys(("line_item", "period", "value", "ticker", "company_name"), "string"),
    required=("ticker", "company_name", "line_item", "period"),
    widths={
        "ticker": COMPANIES.widths["ticker"],
        "company_name": COMPANIES.widths["company_name"],
        "line_item": FACTS.widths["line_item"],
    },
)

UPDATES = Table(
    "fact_updates",
    {
        "update_id": "bigint",
        "ticker": "string",
        "statement_type": "string",
        "line_item": "string",
        "period": "date",
        "value": AMOUNT_TYPE,
        "fetched_at": "timestamp",
        "received_at": "timestamp",
    },
)

# Ordering columns for updates to the same fact. The update with the highest values is the latest.
UPDATE_ORDER = ("fetched_at", "update_id")

SELECTIONS = Table(
    "dashboard_selections",
    {
        "selection_id": "bigint",
        "selected_at": "timestamp",
        "tickers": "array<string>",
        "points": "array<struct<ticker: string, year: int>>",
    },
)

# Filings report values in multiples of `unit`, such as thousands or millions.
FILINGS = Table(
    "filings",
    {
        "filing_id": "bigint",
        "filed_on": "date",
        "ticker": "string",
        "statement_type": "string",
        "line_item": "string",
        "period": "date",
        "stated_value": AMOUNT_TYPE,
        "unit": "bigint",
    },
)


def require_statement_type(statement_type: str) -> str:
    """Return the statement type, or raise ``ValueError`` if it is unknown."""
    if statement_type not in STATEMENT_TYPES:
        raise ValueError(
            f"statement type {statement_type!r} is not one of {STATEMENT_TYPES}"
        )
    return statement_type
