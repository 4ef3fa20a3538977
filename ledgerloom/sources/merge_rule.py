"""Merge-on-read rules that reduce a changelog table to one row per key."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.ordering import get_latest_per_key


@dataclass(frozen=True)
class MergeRule:
    """A merge strategy, stored in the table metadata so that every reader applies it.

    Rows with the same ``key`` are merged using ``aggregates``, which maps each column to a function
    such as ``sum``. Without aggregates, rows are deduplicated to the latest by ``newest_by``, or by
    write order if that is unset. Without a key, all rows are retained. Rows are hash-partitioned
    into ``buckets`` directories by ``bucket_by``, a subset of the key, to allow bucket pruning.
    """

    key: Sequence[str] = ()
    newest_by: Sequence[str] = ()
    aggregates: Mapping[str, str] = field(default_factory=dict)
    bucket_by: Sequence[str] = ()
    buckets: int = 1

    def __call__(self, rows: DataFrame) -> DataFrame:
        """Merge the rows of a single write."""
        if self.aggregates:
            agg_exprs = [
                F.call_function(func, name).alias(name)
                for name, func in self.aggregates.items()
            ]
            return rows.groupBy(*self.key).agg(*agg_exprs)
        return (
            get_latest_per_key(rows, self.key, self.newest_by)
            if self.newest_by
            else rows
        )

    def across_writes(
        self, scan_df: DataFrame, then: DataFrame | None = None
    ) -> DataFrame:
        """Merge a scan of multiple writes with any newer rows given in ``then``.

        The scanned directory names must sort in write order.
        """
        df = scan_df.withColumns(
            {"_is_newer": F.lit(False), "_file": F.col("_metadata.file_path")}
        )
        if then is not None:
            updates_df = then.select(*scan_df.columns, F.lit(True).alias("_is_newer"))
            df = df.unionByName(updates_df, allowMissingColumns=True)
        if self.aggregates or self.newest_by or not self.key:
            return self(df.select(*scan_df.columns))
        return get_latest_per_key(df, self.key, ["_is_newer", "_file"]).select(
            *scan_df.columns
        )

    def bucket(self) -> Column:
        """Return an expression that computes each row's bucket ID."""
        return F.pmod(F.xxhash64(*self.bucket_by), F.lit(self.buckets))
