"""A versioned Parquet table with atomic writes.

Each write goes to a new numbered directory and is committed by creating a marker file next to its
data. Incomplete writes have no marker and are never read. Nothing is deleted, so active readers
keep a consistent snapshot. Only one job may write to a table at a time.
"""

import json
import logging
import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.runtime.concurrency import run_concurrently
from ledgerloom.runtime.literals import create_literal_df
from ledgerloom.sources.files import Location, plain_path
from ledgerloom.sources.merge_rule import MergeRule

_COMMIT_MARKER = "_commit.json"
_BUCKET_COLUMN = "bucket"
_COMMIT_FOLDER_PATTERN = re.compile(r"(\d+)-(append|replace|link)(?:-([\w.-]+))?")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Write:
    """A single write to a table. Jobs can use its label as an idempotency key."""

    folder: str
    number: int
    mode: str
    label: str

    @classmethod
    def at(cls, folder: str) -> "Write":
        """Parse a write's version number, mode and label from its directory name."""
        match = _COMMIT_FOLDER_PATTERN.fullmatch(folder.rpartition("/")[2])
        if match is None:
            raise ValueError(f"{folder} is not named NUMBER-MODE or NUMBER-MODE-LABEL")
        return cls(folder, int(match[1]), match[2], match[3] or "")


class StoredTable:
    """A versioned table at ``path``. If ``columns`` is set, it can be read before its first write.

    With a merge ``rule``, the same key can be written repeatedly. The rule is saved in the commit
    metadata and applied on read to return one row per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str] | None = None,
        rule: MergeRule | None = None,
    ):
        self.spark = spark
        self.path = path
        self.columns = columns
        self._rule = rule

    def history(self) -> list[Write]:
        """Return all committed writes, oldest first."""
        return [write for write in self._attempts() if self._is_finished(write)][::-1]

    def current_writes(self) -> list[Write]:
        """Return the current snapshot's writes: the last replace or link and any later appends."""
        writes = []
        for write in filter(self._is_finished, self._attempts()):
            writes.append(write)
            if write.mode != "append":
                break
        return writes[::-1]

    def exists(self) -> bool:
        """Return True if the table has at least one committed write."""
        return any(map(self._is_finished, self._attempts()))

    def has_taken(self, label: str) -> bool:
        """Return True if a write with this label was committed, even if it was later replaced."""
        return any(map(self._is_finished, self._attempts(f"[0-9]*-{label}")))

    def unused_folders(self) -> list[str]:
        """Return the unreferenced directories left by replaced or uncommitted writes."""
        writes = self.current_writes()
        paths = self.data_paths(writes)
        referenced = {*paths, *[path.rpartition("/")[0] for path in paths]}
        referenced |= {write.folder for write in writes}
        return [
            write.folder for write in self._attempts() if write.folder not in referenced
        ][::-1]

    def find(self, label: str) -> Write | None:
        """Return the write with this label in the current snapshot, or ``None``."""
        return next(
            (write for write in self.current_writes() if write.label == label), None
        )

    def notes(self, write: Write) -> dict:
        """Read the commit metadata for a write."""
        return json.loads(
            Location(self.spark, f"{write.folder}/{_COMMIT_MARKER}").read_text()
        )

    def data_paths(self, writes: Sequence[Write] | None = None) -> list[str]:
        """Return the Parquet paths for the given writes, defaulting to the current snapshot."""
        paths = []
        for write in self.current_writes() if writes is None else writes:
            if write.mode != "append":
                paths += self.notes(write)["sources"]
            if write.mode != "link":
                paths.append(write.folder)
        return paths

    def read(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot, or the given :meth:`data_paths` without merging.

        Later writes are not visible in the returned DataFrame.
        """
        if paths is not None:
            return self._scan(paths)
        writes = self.current_writes()
        paths = self.data_paths(writes)
        rule = self._stored_rule(writes) if len(paths) > 1 else None
        return rule.across_writes(self._scan(paths)) if rule else self._scan(paths)

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read the current snapshot, pruned to the given keys' buckets if the table is bucketed."""
        writes = self.current_writes()
        rule = self._stored_rule(writes)
        if rule is None or not rule.bucket_by:
            return self.read()
        bucket_ids = {
            str(bucket)
            for bucket, in keys_df.select(rule.bucket()).distinct().collect()
        }
        bucket_dirs = [
            folder
            for path in self.data_paths(writes)
            for folder in Location(self.spark, path).glob(f"{_BUCKET_COLUMN}=*")
            if folder.rpartition("=")[2] in bucket_ids
        ]
        return (
            rule.across_writes(self._scan(bucket_dirs))
            if bucket_dirs
            else self.read().limit(0)
        )

    def append(self, rows: DataFrame, label: str = "", **metadata) -> DataFrame:
        """Append rows and return a DataFrame backed by the written files."""
        return self._write(rows, "append", label, metadata, count=False)

    def replace(
        self,
        rows: DataFrame,
        label: str = "",
        count: bool = False,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with ``rows``, retaining the :meth:`data_paths` listed in ``keep``.

        Returns a DataFrame backed by the written files. If ``count`` is true, the number of rows
        written is saved as ``n_rows`` in the commit metadata.
        """
        return self._write(rows, "replace", label, {"sources": list(keep)}, count)

    def rewrite(self, file_uris: Collection[str], rows: DataFrame, **metadata) -> None:
        """Replace the given data files with ``rows``, retaining all other files."""
        if not file_uris:
            self.append(rows, **metadata)
            return
        replaced_files = set(map(plain_path, file_uris))
        retained_paths = []
        for path in self.data_paths():
            files = set(map(plain_path, self._scan([path]).inputFiles()))
            retained_paths += (
                sorted(files - replaced_files) if files & replaced_files else [path]
            )
        self._write(
            rows, "replace", "", {**metadata, "sources": retained_paths}, count=False
        )

    def link(self, source_paths: Sequence[str]) -> None:
        """Replace the table with a shallow clone of Parquet data. The sources are not modified."""
        self._finish(self._begin("link", ""), {"sources": list(source_paths)})

    def clear(self) -> None:
        """Truncate the table by committing an empty version."""
        self.link([])

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.option("recursiveFileLookup", True)
        if self.columns is not None:
            empty_df = create_literal_df(self.spark, self.columns)
            return reader.schema(empty_df.schema).parquet(*paths) if paths else empty_df
        if not paths:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return reader.parquet(*paths)

    def _stored_rule(self, writes: Sequence[Write]) -> MergeRule | None:
        rule_config = self.notes(writes[-1]).get("rule") if writes else None
        return MergeRule(**rule_config) if rule_config else None

    def _write(
        self, rows: DataFrame, mode: str, label: str, metadata: dict, count: bool
    ) -> DataFrame:
        metadata = {**metadata, "started_at": datetime.now(UTC).isoformat()}
        write = self._begin(mode, label)
        if self._rule:
            metadata["rule"] = asdict(self._rule)
        if self._rule and self._rule.bucket_by:
            self._write_buckets(rows, write.folder)
        else:
            rows.write.parquet(write.folder)
        stored_df = self.spark.read.schema(rows.schema).parquet(
            write.folder, recursiveFileLookup=True
        )
        if count:
            metadata["n_rows"] = stored_df.count()
        self._finish(write, metadata)
        return stored_df

    def _write_buckets(self, rows: DataFrame, folder: str) -> None:
        existing_rule = self._stored_rule(self.current_writes())
        if existing_rule and existing_rule.buckets != self._rule.buckets:
            raise ValueError(
                f"{self.path} is laid out in {existing_rule.buckets} buckets"
            )
        bucketed_df = rows.withColumn(_BUCKET_COLUMN, self._rule.bucket()).hint(
            "rebalance", _BUCKET_COLUMN
        )
        bucketed_df.write.partitionBy(_BUCKET_COLUMN).parquet(folder)
        if not any(Location(self.spark, folder).glob(f"{_BUCKET_COLUMN}=*")):
            # An empty write creates no buckets, but readers need a file to infer the schema from.
            rows.limit(0).write.parquet(folder, mode="append")

    def _attempts(self, pattern: str = "[0-9]*") -> Iterator[Write]:
        """Iterate over committed and uncommitted writes, newest first."""
        return map(Write.at, Location(self.spark, self.path).glob(pattern))

    def _is_finished(self, write: Write) -> bool:
        return Location(self.spark, f"{write.folder}/{_COMMIT_MARKER}").exists()

    def _begin(self, mode: str, label: str) -> Write:
        version = next((write.number for write in self._attempts()), 0) + 1
        return Write.at(
            f"{self.path}/{version:09d}-{mode}" + (f"-{label}" if label else "")
        )

    def _finish(self, write: Write, metadata: dict) -> None:
        Location(self.spark, f"{write.folder}/{_COMMIT_MARKER}").create_text(
            json.dumps(metadata)
        )
        log.info("finished %s", write.folder)


def replace_tables(
    contents: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Overwrite tables under ``folder`` concurrently and return the stored DataFrames by name."""

    def replace_table(name: str, rows: DataFrame) -> DataFrame:
        return StoredTable(rows.sparkSession, f"{folder}/{name}").replace(rows)

    return run_concurrently(
        {name: partial(replace_table, name, df) for name, df in contents.items()}
    )
