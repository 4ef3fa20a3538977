"""Read and write raw deliveries: one long-format file of string columns per statement type.

The statement type is determined by the file name and is not stored in the data.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.schema import (
    BALANCE,
    CASHFLOW,
    INCOME,
    RAW,
    STATEMENT_TYPES,
    require_statement_type,
)
from ledgerloom.sources.files import Location, is_parquet
from ledgerloom.sources.headed_csv import read_csv, write_csv_outputs

# CSV file or directory name for each statement type within a delivery.
CSV_NAMES = {
    INCOME: "income_statement_raw.csv",
    BALANCE: "balance_sheet_raw.csv",
    CASHFLOW: "cashflow_raw.csv",
}
RAW_COLUMNS = tuple(RAW.columns)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Delivery:
    """A batch of raw statements, keyed by statement type, and their source paths."""

    statements: Mapping[str, DataFrame]
    paths: Sequence[str] = ()

    @property
    def absent(self) -> list[str]:
        """The statement types missing from this delivery."""
        return [
            stmt_type
            for stmt_type in STATEMENT_TYPES
            if stmt_type not in self.statements
        ]

    def rows(self, statement_types: Iterable[str] | None = None) -> DataFrame:
        """Union the given statement types (all by default), adding a ``statement_type`` column."""
        selected = statement_types or self.statements
        return union_statements(
            {stmt_type: self.statements[stmt_type] for stmt_type in selected}
        )

    def fingerprint(self, spark: SparkSession) -> str:
        """Hash file paths, sizes and modification times to detect changes without reading data."""
        if not self.paths:
            raise ValueError(
                "a delivery that wasn't read from files has to be given a name"
            )
        files_df = spark.read.load(
            list(self.paths), "binaryFile", recursiveFileLookup=True
        )
        metadata_hash = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        return files_df.agg(F.hex(F.zeroifnull(metadata_hash))).first()[0]


def union_statements(statements: Mapping[str, DataFrame]) -> DataFrame:
    """Union the statement DataFrames, tagging each row with its ``statement_type``."""
    tagged_dfs = [
        df.select(F.lit(stmt_type).alias("statement_type"), "*")
        for stmt_type, df in statements.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def read_delivery(
    spark: SparkSession, paths: Mapping[str, str], columns: Sequence[str] = RAW_COLUMNS
) -> Delivery:
    """Read the raw inputs, skipping missing ones. Raise ``FileNotFoundError`` if none exist.

    ``paths`` maps statement types to files or directories. Paths ending in ``.parquet`` are read
    as Parquet, and all others as CSV.
    """
    statements = {}
    for stmt_type, path in paths.items():
        require_statement_type(stmt_type)
        if not Location(spark, path).exists():
            log.warning(
                "skipping the %s statements: %s does not exist", stmt_type, path
            )
        elif is_parquet(path):
            statements[stmt_type] = (
                spark.read.schema(RAW.ddl).parquet(path).select(*columns)
            )
        else:
            statements[stmt_type] = read_csv(spark, path, columns)
    if not statements:
        raise FileNotFoundError(
            f"none of the raw inputs exists: {list(paths.values())}"
        )
    return Delivery(statements, [paths[stmt_type] for stmt_type in statements])


def find_delivery(
    spark: SparkSession, input_dir: str, columns: Sequence[str] = RAW_COLUMNS
) -> Delivery:
    """Read a delivery from a directory, preferring ``raw_<type>.parquet`` over each type's CSV."""
    paths = {}
    for stmt_type in STATEMENT_TYPES:
        parquet_path = f"{input_dir}/raw_{stmt_type}.parquet"
        has_parquet = Location(spark, parquet_path).exists()
        paths[stmt_type] = (
            parquet_path if has_parquet else f"{input_dir}/{CSV_NAMES[stmt_type]}"
        )
    return read_delivery(spark, paths, columns)


def write_delivery(
    statements: Mapping[str, DataFrame], output_dir: str
) -> dict[str, str]:
    """Overwrite the CSV output for each statement type and return the output paths."""
    paths = {
        stmt_type: f"{output_dir}/{CSV_NAMES[require_statement_type(stmt_type)]}"
        for stmt_type in statements
    }
    write_csv_outputs(
        {
            paths[stmt_type]: df.select(*RAW_COLUMNS)
            for stmt_type, df in statements.items()
        }
    )
    return paths
