"""Access the library's tables by name within a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import schema
from ledgerloom.runtime.literals import create_core_metrics_df, create_literal_df
from ledgerloom.schema import Table
from ledgerloom.sources.files import Location, is_parquet
from ledgerloom.sources.headed_csv import read_csv
from ledgerloom.sources.raw_files import Delivery, find_delivery
from ledgerloom.sources.stored_table import StoredTable

# Maximum micro-batch size in bytes when processing a backlog.
BYTES_PER_BATCH = 16 * 1024**3

log = logging.getLogger(__name__)


def read_reference_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a manually maintained reference table.

    Paths ending in ``.parquet`` are read as Parquet. All others are read as CSV and checked for
    nulls and duplicate keys.
    """
    if is_parquet(path):
        return spark.read.schema(table.ddl).parquet(path)
    key, *value_columns = table.columns
    df = read_csv(spark, path, [key, *value_columns])
    has_nulls = F.greatest(*[F.col(name).isNull() for name in table.columns])
    checks_df = df.groupBy(key).agg(
        (F.bool_or(has_nulls) | (F.count("*") > 1)).alias("is_slip")
    )
    if invalid_row := checks_df.filter("is_slip").first():
        raise ValueError(
            f"{path} has an incomplete or repeated entry for {invalid_row[key]!r}"
        )
    return df


class DataFolder:
    """A directory of tables with explicit schemas.

    Each table resolves to the stored table ``<name>`` written by a load, falling back to a
    ``<name>.parquet`` file or directory. A warehouse is therefore also a valid data folder.
    Manually maintained reference tables can also be provided as ``<name>.csv``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def stored(self, table: Table) -> StoredTable:
        """Return the :class:`StoredTable` that jobs write to."""
        return StoredTable(self.spark, f"{self.path}/{table.name}", table.columns)

    def paths(self, table: Table) -> list[str]:
        """Return the table's data paths, or raise ``FileNotFoundError`` if it does not exist."""
        if self.stored(table).exists():
            return self.stored(table).data_paths()
        parquet_path = f"{self.path}/{table.name}.parquet"
        if not Location(self.spark, parquet_path).exists():
            raise FileNotFoundError(f"{self.path} holds no table {table.name}")
        return [parquet_path]

    def read(self, table: Table) -> DataFrame:
        """Read all rows of a table."""
        if paths := self.paths(table):
            return self.spark.read.schema(table.ddl).parquet(*paths)
        return create_literal_df(self.spark, table.columns)

    def stream(self, table: Table, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        """Read ``<name>.parquet`` as a stream, including files that arrive later."""
        name = f"{table.name}.parquet"
        if Location(self.spark, f"{self.path}/{name}").is_file():
            # The streaming file source accepts directories and globs, but not a single file.
            name = f"{{{name}}}"
        reader = self.spark.readStream.schema(table.ddl)
        return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(
            f"{self.path}/{name}"
        )

    @property
    def facts(self) -> DataFrame:
        return self.read(schema.FACTS)

    @property
    def companies(self) -> DataFrame:
        return self.read(schema.COMPANIES)

    @property
    def core_metrics(self) -> DataFrame:
        """The core metrics table, or the built-in defaults if it is missing."""
        try:
            return self._read_list(schema.CORE_METRICS)
        except FileNotFoundError as exc:
            log.warning("%s; using the built-in core metrics", exc)
            return create_core_metrics_df(self.spark)

    @property
    def registry(self) -> DataFrame:
        return self._read_list(schema.REGISTRY)

    @property
    def sector_map(self) -> DataFrame:
        return self._read_labels(schema.SECTOR_MAP)

    @property
    def aliases(self) -> DataFrame:
        return self._read_labels(schema.ALIASES)

    @property
    def delivery(self) -> Delivery:
        return find_delivery(self.spark, self.path)

    @property
    def raw(self) -> DataFrame:
        """The rows of all raw statements, tagged with their statement type."""
        return self.delivery.rows()

    def _read_list(self, table: Table) -> DataFrame:
        csv_path = f"{self.path}/{table.name}.csv"
        has_csv = Location(self.spark, csv_path).exists()
        return (
            read_reference_table(self.spark, csv_path, table)
            if has_csv
            else self.read(table)
        )

    def _read_labels(self, table: Table) -> DataFrame:
        try:
            return self._read_list(table)
        except FileNotFoundError as exc:
            log.warning("%s; going on without these labels", exc)
            return create_literal_df(self.spark, table.columns)
