"""Read and write wide statement files: one row per line item and one column per period.

Companies have their own fiscal year-ends and histories, so the period columns differ from file to
file. Statements with the same periods share files.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.parsing import is_missing, parse_amount, parse_period
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.slices import SLICE_COLUMN, Slices, deal
from ledgerloom.runtime.scratch import pin
from ledgerloom.schema import SERIES_KEY
from ledgerloom.sources.files import is_parquet
from ledgerloom.sources.headed_csv import CSV_DIALECT, READ_TASKS_PER_CORE, read_records

FACTS_PER_FILE = 5_000_000
EMPTY = "empty"
BAD_HEADING = "bad_heading"
BAD_VALUE = "bad_value"
OK = "ok"

_SMALL_FACT_COUNT = 10_000


def read_wide_cells(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per cell under ``path``, with its ``heading``, ``value_text`` and ``status``.

    Files are read as Parquet if the name of ``path`` indicates it, and as CSV otherwise. Ticker and
    statement type come from partition directories such as ``ticker=0700``, falling back to columns
    with those names. Line items come from the ``line_item`` column, falling back to the first
    column. Each file's remaining columns are preserved without schema merging, even if all empty.

    The status is the first that applies: ``empty`` if the value is missing, ``bad_heading`` if the
    heading doesn't start with a ``yyyy-MM-dd`` date, ``bad_value`` if the value can't be parsed as
    an amount, otherwise ``ok``.
    """
    records = (
        _read_parquet_records(spark, path)
        if is_parquet(path)
        else read_records(spark, path)
    )
    keyed_records = _with_series_key(records).drop("file")
    cell = F.posexplode(F.arrays_zip("header", "fields")).alias("index", "cell")
    heading = F.col("cell.header")
    value_text = F.col("cell.fields")
    is_cell = (F.col("index") < F.size("header")) | value_text.isNotNull()
    status = (
        F.when(is_missing(F.col("value_text")), EMPTY)
        .when(F.col("period").isNull(), BAD_HEADING)
        .when(F.col("value").isNull(), BAD_VALUE)
        .otherwise(OK)
    )
    return (
        keyed_records.select("*", cell)
        .filter(is_cell & ~F.array_contains("key_places", F.col("index") + 1))
        .select(
            *SERIES_KEY,
            heading.alias("heading"),
            parse_period(heading).alias("period"),
            parse_amount(value_text).alias("value"),
            value_text.alias("value_text"),
        )
        .withColumn("status", status)
    )


def read_wide_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the cells from :func:`read_wide_cells` in period columns, including empty ones.

    Numeric values under non-date headings are kept with a null period to avoid silent data loss.
    Other text under those headings is treated as notes and dropped.
    """
    cells = read_wide_cells(spark, path).dropna(how="all", subset=["period", "value"])
    return cells.select(*SERIES_KEY, "period", "value", "value_text")


def _with_series_key(records: DataFrame) -> DataFrame:
    """Add the series key and ``key_places``, the 1-based positions of its source columns."""
    key_columns, positions = {}, []
    for name in SERIES_KEY:
        position = F.zeroifnull(F.array_position("header", name)).cast("int")
        partition_value = _extract_partition_value(name)
        position = F.greatest(position, F.lit(1)) if name == "line_item" else position
        missing_key_error = F.raise_error(
            F.concat(F.lit(f"no folder or column names the {name} of "), "file")
        )
        column_value = F.when(
            position > 0, F.coalesce(F.get("fields", position - 1), F.lit(""))
        )
        key_columns[name] = F.coalesce(partition_value, column_value, missing_key_error)
        positions.append(F.when(partition_value.isNull(), position).otherwise(0))
    return records.withColumns({**key_columns, "key_places": F.array(*positions)})


def _extract_partition_value(name: str) -> Column:
    """Extract the value of the ``name=value`` partition directory from the file path.

    The value is decoded twice because it is escaped both as a directory name and as a URI.
    """

    def url_decode(text: Column) -> Column:
        return F.coalesce(
            F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text
        )

    encoded = F.regexp_substr("file", F.lit(f"(?<=/{name}=)[^/]+(?=/)"))
    return F.when(F.col("file").contains(f"/{name}="), url_decode(url_decode(encoded)))


def _read_parquet_records(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files into the schema returned by :func:`read_records`.

    A single scan would apply one schema to all files, so executors open each file separately.
    """

    def cast_to_string(column: pa.Array) -> pa.Array:
        return pc.if_else(
            column.is_null(nan_is_null=True), None, column.cast(pa.string())
        )

    def parse_files(file_batches):
        for file, content in (
            row for file_batch in file_batches for row in zip(*file_batch.columns)
        ):
            for batch in pq.ParquetFile(
                pa.BufferReader(content.as_buffer())
            ).iter_batches():
                n_rows, n_cols = batch.shape
                cells = pa.concat_arrays(
                    [cast_to_string(column) for column in batch.columns]
                )
                row_major = cells.take(
                    np.arange(len(cells)).reshape(n_cols, n_rows).T.ravel()
                )
                yield pa.record_batch(
                    {
                        "file": pa.repeat(file, n_rows),
                        "header": pa.repeat(batch.column_names, n_rows),
                        "fields": pa.ListArray.from_arrays(
                            np.arange(n_rows + 1) * n_cols, row_major
                        ),
                    }
                )

    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    records = files.select("_metadata.file_path", "content").mapInArrow(
        parse_files, "file string, header array<string>, fields array<string>"
    )
    # Each file is read by one task, so rebalance before parsing to avoid skew from large files.
    return records.hint("rebalance")


def write_wide_files(
    facts: DataFrame, path: str, facts_per_file: int = FACTS_PER_FILE
) -> None:
    """Write facts as wide CSV files, giving each statement only its own periods as columns.

    Spark's CSV writer supports one header per job, so rows are rendered as text and sorted with
    each file's header first. This takes one job regardless of the number of distinct headers.
    """
    n_facts = facts.count()
    slices = Slices.of(facts, "ticker")
    layouts = pin(_plan_file_layouts(facts, n_facts, facts_per_file))
    cell = F.struct("period", F.col("value").cast("string").alias("text"))
    partitioned = slices.deal(
        facts.dropna(subset=["ticker", "statement_type"]), "line_item"
    )
    series = partitioned.groupBy(*SERIES_KEY, SLICE_COLUMN).agg(
        F.collect_list(cell).alias("cells")
    )
    key_csv = F.to_csv(F.struct(*SERIES_KEY), {**CSV_DIALECT, "quoteAll": "true"})
    lines = slices.attach(series, layouts, ["statement_type"]).select(
        _build_file_name(F.pmod(F.xxhash64(*SERIES_KEY), "n_files")),
        F.lit(False).alias("is_header"),
        F.concat_ws(",", key_csv, F.transform("periods", _format_cell)).alias("line"),
    )
    headers = (
        layouts.select("periods", "n_files")
        .distinct()
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("n_files") - 1)))
        .select(
            _build_file_name(F.col("part")),
            F.lit(True).alias("is_header"),
            F.concat_ws(",", F.lit(list(SERIES_KEY)), _format_period_header()).alias(
                "line"
            ),
        )
    )
    (
        deal(lines.unionByName(headers), ["layout"], n_facts)
        .sortWithinPartitions("layout", F.desc("is_header"))
        .select("layout", "line")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("layout")
        .text(path)
    )


def _plan_file_layouts(
    facts: DataFrame, n_facts: int, facts_per_file: int
) -> DataFrame:
    """Return each statement's periods and the number of output files for that set of periods."""
    statements = pin(
        facts.groupBy("ticker", "statement_type").agg(
            F.sort_array(F.collect_set("period")).alias("periods"),
            F.count("*").alias("n_facts"),
        )
    )
    # Each file is read by one task. Keep files well below a task's share to avoid a shuffle.
    n_tasks = READ_TASKS_PER_CORE * facts.sparkSession.sparkContext.defaultParallelism
    target_size = n_facts // (2 * n_tasks) + 1
    file_counts = statements.groupBy("periods").agg(
        F.ceil(
            F.sum("n_facts") / min(facts_per_file, max(target_size, _SMALL_FACT_COUNT))
        ).alias("n_files")
    )
    return lookup(statements, file_counts, ["periods"])


def _format_cell(period: Column) -> Column:
    index = F.array_position("cells.period", period).cast("int") - 1
    return F.coalesce(F.get("cells", index)["text"], F.lit(""))


def _format_period_header() -> Column:
    return F.array_join(F.col("periods").cast("array<string>"), ",")


def _build_file_name(part: Column) -> Column:
    return F.concat_ws("-", F.md5(_format_period_header()), part).alias("layout")
