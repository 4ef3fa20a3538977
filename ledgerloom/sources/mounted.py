"""Distributed I/O for many small files on a file system mounted on every executor.

Spark's file sources hold every file's status on the driver and create a reader or writer per file.
With one file per company, that overhead far exceeds the cost of processing the data. This module
keeps the file listing in a DataFrame, and each task opens its assigned files directly.
"""

import csv
import os
import re
import uuid
from collections import deque
from collections.abc import Sequence
from itertools import batched, groupby
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.runtime.scratch import pin

# Each task traverses up to this many subdirectories, so a small tree is listed in a single job.
_SUBFOLDERS_PER_TASK = 1_000
_RECORDS_PER_BATCH = 10_000
# File names that Spark's readers ignore, and characters that its writers escape in partition paths.
_HIDDEN_FILE_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)
_PATH_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_CSV_FIELD_PATTERN = re.compile(r'(?:"((?:[^"]|"")*+)"|([^,]*)),')


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the ``path`` and ``size`` of all non-hidden files under ``root``."""

    def scan_dirs(batches):
        for batch in batches:
            entries, pending_dirs = [], deque(batch["path"].to_pylist())
            remaining_scans = len(pending_dirs) + _SUBFOLDERS_PER_TASK
            while pending_dirs and remaining_scans:
                remaining_scans -= 1
                for entry in os.scandir(pending_dirs.popleft()):
                    if _HIDDEN_FILE_PATTERN.fullmatch(entry.name):
                        continue
                    if entry.is_dir():
                        pending_dirs.append(entry.path)
                    elif entry.is_file():
                        entries.append(
                            {"path": entry.path, "size": entry.stat().st_size}
                        )
            entries += [{"path": path} for path in pending_dirs]
            yield pa.RecordBatch.from_pylist(
                entries, pa.schema({"path": "string", "size": "int64"})
            )

    files_df = None
    dirs_df = spark.range(0, 1, 1, 1).select(F.lit(root).alias("path"))
    n_dirs = 1
    while n_dirs:
        repartitioned_df = dirs_df.repartition(
            min(n_dirs, spark.sparkContext.defaultParallelism)
        )
        listing_df = pin(
            repartitioned_df.mapInArrow(scan_dirs, "path string, size bigint")
        )
        files_df = (
            listing_df.dropna()
            if files_df is None
            else files_df.union(listing_df.dropna())
        )
        dirs_df = listing_df.filter(F.col("size").isNull()).select("path")
        n_dirs = dirs_df.count()
    return files_df


def read_csv_records(files_df: DataFrame) -> DataFrame:
    """Read the listed CSV files incrementally into ``file``, ``header`` and ``fields`` columns.

    Empty strings are converted to null.
    """

    def parse_csv(file):
        raw_lines = []
        reader = csv.reader(
            (raw_lines.append(line) or line for line in file), strict=True
        )
        while True:
            try:
                for record in reader:
                    raw_lines.clear()
                    if record:
                        yield record
                return
            except csv.Error:
                # Keep fields with malformed quotes verbatim so they don't parse as valid numbers.
                fields = _CSV_FIELD_PATTERN.findall(
                    "".join(raw_lines).rstrip("\r\n") + ","
                )
                raw_lines.clear()
                yield [
                    unquoted or quoted.replace('""', '"') for quoted, unquoted in fields
                ]

    def iter_records(batches):
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open(path, encoding="utf-8-sig", errors="replace", newline="") as file:
                uri, records = f"file:{quote(path, safe='/=')}", parse_csv(file)
                header = next(records, [])
                while header and not header[-1]:
                    header.pop()
                yield from ((uri, header, fields) for fields in records)

    def to_list_array(values) -> pa.Array:
        list_array = pa.array(values, pa.list_(pa.string()))
        strings = pc.if_else(pc.equal(list_array.values, ""), None, list_array.values)
        return pa.ListArray.from_arrays(list_array.offsets, strings)

    def read_partition(batches):
        csv.field_size_limit(2**31 - 1)
        for chunk in batched(iter_records(batches), _RECORDS_PER_BATCH):
            uris, headers, fields = zip(*chunk)
            columns = [pa.array(uris), to_list_array(headers), to_list_array(fields)]
            yield pa.record_batch(columns, ["file", "header", "fields"])

    return files_df.mapInArrow(
        read_partition, "file string, header array<string>, fields array<string>"
    )


def write_partitioned_lines(
    df: DataFrame, keys: Sequence[str], root: str, filename: str
) -> None:
    """Write ``line`` values to ``filename`` in ``key=value`` partition directories under ``root``.

    ``root`` must not exist, and the rows for each partition key must be contiguous and ordered.
    Each file is written atomically.
    """

    def write_partition(batches):
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        temp_name = f".{uuid.uuid4().hex}"
        for values, group in groupby(rows, lambda row: row[:-1]):
            escaped = [
                _PATH_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
                for value in values
            ]
            partition_dir = os.path.join(
                root, *[f"{key}={value}" for key, value in zip(keys, escaped)]
            )
            os.makedirs(partition_dir, exist_ok=True)
            with open(
                f"{partition_dir}/{temp_name}", "w", encoding="utf-8", newline=""
            ) as file:
                file.writelines(f"{row[-1]}\n" for row in group)
            os.replace(f"{partition_dir}/{temp_name}", f"{partition_dir}/{filename}")
        yield from ()

    os.makedirs(root)
    df.select(*keys, "line").mapInArrow(write_partition, "path string").collect()
