"""CSV readers and writers. Columns are resolved by header name and read as strings."""

import os
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.joins import lookup
from ledgerloom.runtime.concurrency import run_concurrently
from ledgerloom.runtime.literals import create_literal_df
from ledgerloom.runtime.scratch import pin
from ledgerloom.runtime.settings import default_settings
from ledgerloom.sources.files import Location
from ledgerloom.sources.mounted import read_csv_records, list_files

# RFC 4180. By default, Spark escapes quotes with a backslash and trims whitespace on write.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so file size determines the size of a read task.
RECORDS_PER_FILE = 2_000_000
READ_TASKS_PER_CORE = 4

_BYTES_PER_TASK = 128 * 2**20
_SMALL_INPUT_BYTES = 2**20
_COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"
_DEFAULT_COLUMN_COUNT = 32
# Assume the header has ended after this many consecutive unnamed columns.
_EXTRA_COLUMN_COUNT = 8
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS_PER_CORE = 4


def write_csv(rows: DataFrame, path: str, overwrite: bool = True) -> None:
    """Write a directory of CSV files with headers, overwriting existing output by default."""
    if Location(rows.sparkSession, path).holds_any(rows.inputFiles()):
        raise ValueError(
            f"writing {path} would destroy the files that its rows come from"
        )
    writer = rows.write.options(**CSV_DIALECT, maxRecordsPerFile=RECORDS_PER_FILE)
    writer.csv(path, mode="overwrite" if overwrite else "error", header=True)


def write_csv_outputs(outputs: Mapping[str, DataFrame]) -> None:
    """Write multiple DataFrames concurrently with :func:`write_csv`."""
    run_concurrently(
        {path: partial(write_csv, df, path) for path, df in outputs.items()}
    )


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read the named columns from a file or directory, regardless of each file's column order."""
    location = Location(spark, path)
    if location.size() == 0:
        return create_literal_df(spark, dict.fromkeys(columns, "string"))
    if location.is_file() or Location(spark, f"{path}/_SUCCESS").exists():
        return _read_with_one_header(spark, path, columns)
    return _scan_records(spark, path, columns).select(
        *[field(name) for name in columns]
    )


def _read_with_one_header(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read a single file or a single job's output. Spark validates that the headers match."""
    reader = spark.read.options(**CSV_DIALECT)
    df = reader.csv(path, header=True, multiLine=True, enforceSchema=False)
    df = df.toDF(
        *[name.removeprefix(_BYTE_ORDER_MARK).strip('"') for name in df.columns]
    )
    if missing_columns := [name for name in columns if name not in df.columns]:
        raise ValueError(f"the header of {path} lacks {missing_columns}")
    return df.select(*columns)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with different headers into ``file``, ``header`` and ``fields`` columns.

    Each file is read by one task, so records from files above the target partition size are
    rebalanced. Tasks list and open files directly if the directory is mounted and has no compressed
    files. All other inputs use Spark's CSV reader.
    """
    local_path = Location(spark, path).mounted_path()
    if local_path and os.path.isdir(local_path):
        files_df = list_files(spark, local_path)
        total_bytes, max_size, n_compressed = files_df.agg(
            F.zeroifnull(F.sum("size")),
            F.zeroifnull(F.max("size")),
            F.count_if(F.col("path").rlike(_COMPRESSED_FILE_PATTERN)),
        ).first()
        if not n_compressed:
            return _read_listed_files(files_df, total_bytes, max_size)
    return _scan_records(spark, path).hint("rebalance")


def _read_listed_files(
    files_df: DataFrame, total_bytes: int, max_size: int
) -> DataFrame:
    n_tasks = (
        READ_TASKS_PER_CORE * files_df.sparkSession.sparkContext.defaultParallelism
    )
    task_bytes = min(max(total_bytes // n_tasks, _SMALL_INPUT_BYTES), _BYTES_PER_TASK)

    def read(condition: Column) -> DataFrame:
        return read_csv_records(
            files_df.filter(condition).repartition(max(total_bytes // task_bytes, 1))
        )

    is_small = F.col("size") <= task_bytes
    return (
        read(is_small)
        if max_size <= task_bytes
        else read(is_small).union(read(~is_small).hint("rebalance"))
    )


def _scan_records(
    spark: SparkSession, path: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read records in the :func:`read_records` format from any file system using Spark's reader.

    Spark would apply one file's header to every file, so records are read by position and joined
    to their own file's header. Extra columns are read beyond the widest header so that surplus
    fields can be detected. A file missing any ``required`` column raises an error.
    """
    n_columns = 0
    max_width = _DEFAULT_COLUMN_COUNT // 2
    while max_width + _EXTRA_COLUMN_COUNT > n_columns:
        n_columns = 2 * max_width
        records_df = _read_records_by_position(spark, path, n_columns)
        headers_df = pin(_extract_headers(records_df))
        n_files, max_width = headers_df.agg(
            F.count("*"), F.zeroifnull(F.max(F.size("header")))
        ).first()
    missing_columns = F.array_except(F.lit(list(required)), "header")
    header_error = F.raise_error(
        F.concat(F.lit(f"no header with {list(required)} in "), "file")
    )
    header = F.when(F.size(missing_columns) > 0, header_error).otherwise(
        F.col("header")
    )
    records_df = _read_records_by_position(
        spark, path, max_width + _EXTRA_COLUMN_COUNT, header=True
    )
    return lookup(records_df, headers_df, ["file"], table_rows=n_files).withColumn(
        "header", header
    )


def field(name: str) -> Column:
    """Extract a field by header name from the output of :func:`read_records`."""
    return F.element_at("fields", F.array_position("header", name).cast("int")).alias(
        name
    )


def _read_records_by_position(
    spark: SparkSession, path: str, n_columns: int, header: bool = False
) -> DataFrame:
    columns = [f"field_{index}" for index in range(n_columns)]
    reader = spark.read.options(**CSV_DIALECT, multiLine=True, recursiveFileLookup=True)
    # Spark defaults to one listing task per directory, and the overhead far exceeds the work.
    n_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    with default_settings(spark, {_LISTING_PARALLELISM_KEY: n_tasks}):
        df = reader.csv(
            path, ", ".join(f"{name} string" for name in columns), header=header
        )
    file_path = F.col("_metadata.file_path").alias("file")
    return df.select(file_path, F.array(*columns).alias("fields"))


def _extract_headers(records_df: DataFrame) -> DataFrame:
    """Return each file's first record as ``header``, dropping trailing unnamed columns.

    Relies on each file being read sequentially by a single task.
    """
    positions = F.transform(
        "header", lambda name, index: F.when(name.isNotNull(), index + 1)
    )
    return (
        records_df.withColumn("line_order", F.monotonically_increasing_id())
        .groupBy("file")
        .agg(F.min_by("fields", "line_order").alias("header"))
        .withColumn(
            "header", F.slice("header", 1, F.zeroifnull(F.array_max(positions)))
        )
    )
