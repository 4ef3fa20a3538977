"""Register the star schema and reporting view in the Spark catalog for SQL clients and BI tools."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.schema import VIEW_NAME, Table
from ledgerloom.sources.stored_table import StoredTable

# Adding the hash to the join key lets Spark split skewed tickers; see ``operators.joins.lookup``.
CREATE_VIEW = """
CREATE OR REPLACE VIEW {schema}.{view} AS
SELECT f.ticker, c.company_name, c.sector, f.statement_type, f.line_item, f.period, f.value,
       m.line_item IS NOT NULL AS is_core_metric, m.metric_category
FROM {schema}.financial_statements f
LEFT JOIN {schema}.core_metrics m ON m.line_item = f.line_item
JOIN {schema}.companies c ON c.ticker = f.ticker AND hash(c.ticker) = hash(f.ticker)
"""


@dataclass(frozen=True)
class CatalogSchema:
    """A schema in the session catalog, with external Parquet tables stored under ``folder``."""

    spark: SparkSession
    name: str
    folder: str

    def __post_init__(self) -> None:
        if not self.name.isidentifier():
            raise ValueError(f"{self.name!r} is not a plain schema name")

    def replace(self, table: Table, df: DataFrame) -> None:
        """Write a new table version and update its catalog location after the commit."""
        stored_table = StoredTable(self.spark, f"{self.folder}/{table.name}")
        stored_table.replace(df.select(*table.columns))
        sql_params = {"folder": self.folder, "files": stored_table.data_paths()[0]}
        table_name = f"{self.name}.{table.name}"
        for statement in (
            f"CREATE SCHEMA IF NOT EXISTS {self.name} LOCATION :folder",
            f"CREATE TABLE IF NOT EXISTS {table_name} ({table.ddl}) USING parquet LOCATION :files",
            f"ALTER TABLE {table_name} SET LOCATION :files",
        ):
            self.spark.sql(statement, sql_params)

    def create_view(self) -> None:
        """Create or replace the reporting view over the star schema tables."""
        self.spark.sql(CREATE_VIEW.format(schema=self.name, view=VIEW_NAME))

    def read_view(self) -> DataFrame:
        """Read the reporting view from the catalog."""
        return self.spark.table(f"{self.name}.{VIEW_NAME}")
