"""Writable star schema tables: companies, core metrics and facts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.constraints import check_constraints
from ledgerloom.operators.filters import MAX_FILTER_WORDS, sift, sparse_join
from ledgerloom.schema import CORE_METRICS, FACTS, STAR_SCHEMA, Table
from ledgerloom.sources.data_folder import DataFolder
from ledgerloom.sources.files import Location, plain_path


class ConstraintViolation(ValueError):
    """Raised when a batch fails validation. ``findings`` has one entry per violated constraint."""

    def __init__(self, table: Table, findings: list[Row]):
        messages = [
            f"{row.rule} ({row.column_name}): {row.n_rows} rows"
            for row in sorted(findings)
        ]
        super().__init__(f"nothing was added to {table.name}: {'; '.join(messages)}")
        self.findings = findings


class Warehouse(DataFolder):
    """A data folder that holds the three tables of the star schema."""

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, copy_of: DataFolder | None = None
    ) -> "Warehouse":
        """Open the warehouse at ``path``, creating any missing tables.

        A new table is initialised from ``copy_of`` or from a plain Parquet table in the same
        folder, or starts empty. Source files are linked in place and never modified. Only
        partitioned tables are copied, since their data files don't contain the partition columns.
        """
        warehouse = cls(spark, path)
        for table in STAR_SCHEMA:
            stored_table = warehouse.stored(table)
            if stored_table.exists():
                continue
            try:
                source_paths = (copy_of or warehouse).paths(table)
            except FileNotFoundError:
                if copy_of and table is CORE_METRICS:
                    stored_table.replace(copy_of.core_metrics)
                else:
                    stored_table.clear()
                continue
            if len(source_paths) == 1 and any(
                Location(spark, source_paths[0]).glob("*=*")
            ):
                stored_table.replace(
                    (copy_of or warehouse).read(table).select(*table.columns)
                )
            else:
                stored_table.link(source_paths)
        return warehouse

    def last_fact_id(self, known_id: int | None = None) -> int:
        """Return the highest fact id ever assigned, or 0 if there is none.

        Only facts written after the last recorded high-water mark are scanned. Passing the id of
        any stored fact as ``known_id`` lets the scan skip row groups that have no higher id.
        """
        table = self.stored(FACTS)
        high_water_mark, writes_to_scan = 0, []
        for write in reversed(table.current_writes()):
            if high_water_mark := table.notes(write).get("last_id", 0):
                break
            writes_to_scan.append(write)
        new_facts = table.read(table.data_paths(writes_to_scan))
        if known_id is not None:
            high_water_mark = max(high_water_mark, known_id)
            new_facts = new_facts.filter(F.col("id") > known_id)
        return max(high_water_mark, new_facts.agg(F.zeroifnull(F.max("id"))).first()[0])

    def facts_near(
        self,
        keys_df: DataFrame,
        key_columns: Sequence[str],
        filter_words: int = MAX_FILTER_WORDS,
    ) -> DataFrame:
        """Return facts matching the keys, with their ``file`` URI. May include false positives."""
        file_uri = F.col("_metadata.file_path") if self.paths(FACTS) else F.lit("")
        return sift(
            self.facts.withColumn("file", file_uri), keys_df, key_columns, filter_words
        ).candidates

    def swap_facts(
        self, deletes: DataFrame, join_key: str, inserts: DataFrame, last_id: int
    ) -> None:
        """Delete facts matching ``deletes`` on ``join_key`` and add ``inserts`` in a single write.

        The ``file`` column of ``deletes`` must list every file containing those facts. No other
        file is read or rewritten.
        """
        table = self.stored(FACTS)
        deletes_per_file = dict(deletes.groupBy("file").count().collect())
        existing = table.read(list(map(plain_path, deletes_per_file)))
        retained = sparse_join(
            existing,
            deletes.select(join_key),
            join_key,
            "left_anti",
            sum(deletes_per_file.values()),
        )
        table.rewrite(
            deletes_per_file,
            retained.unionByName(cluster_for_data_skipping(inserts)),
            last_id=last_id,
        )

    def append_checked(self, table: Table, df: DataFrame, label: str = "") -> None:
        """Validate and append all rows, or raise :class:`ConstraintViolation` and append none."""
        df = df.select(
            *[F.col(name).cast(dtype) for name, dtype in table.columns.items()]
        )
        parent_df = self.read(table.parent) if table.parent else None
        check_results = check_constraints(df, table, self.read(table), parent_df)
        if findings := check_results.filter(F.col("n_rows") > 0).collect():
            raise ConstraintViolation(table, findings)
        self.stored(table).append(df, label)


def cluster_for_data_skipping(facts: DataFrame) -> DataFrame:
    """Sort facts within partitions so filters on line item and period skip most row groups."""
    return facts.select(*FACTS.columns).sortWithinPartitions("line_item", "period")
