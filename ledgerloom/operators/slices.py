"""Repartitioning and key salting that keep task sizes bounded as the input grows.

Adaptive query execution sizes tasks by compressed bytes, and never creates more of them than the
session has shuffle partitions. Facts compress so well that such a task sorts or hashes millions of
rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import require_same_types
from ledgerloom.runtime.scratch import pin

ROWS_PER_TASK = 600_000
ROWS_PER_SLICE = 20_000
SLICE_COLUMN = "_slice"


def deal(rows: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for ``n_rows``, and at least one per core.

    Aggregates and windows whose keys include these then run without another shuffle.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(n_cores, ceil(n_rows / ROWS_PER_TASK)), *keys)


@dataclass(frozen=True)
class Slices:
    """A partitioning that co-locates the rows of a key, but salts skewed keys into slices.

    Rows are shuffled once, by :meth:`deal`. They aren't reshuffled by :meth:`attach`, or by any
    aggregate or window whose keys include the key and ``SLICE_COLUMN``. Build one with :meth:`of`.
    """

    _key: str
    _large: DataFrame
    _n_rows: int

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> "Slices":
        """Count the rows per key to detect skew.

        Only skewed keys are broadcast, and there is at most one per ``ROWS_PER_SLICE`` rows.
        """
        key_counts = pin(rows.groupBy(F.col(key).alias("_large_key")).count())
        n_slices = F.ceil(F.col("count") / ROWS_PER_SLICE).alias("_n_slices")
        skewed_keys = key_counts.select("_large_key", n_slices).filter(
            F.col("_n_slices") > 1
        )
        return cls(
            key, skewed_keys, key_counts.agg(F.zeroifnull(F.sum("count"))).first()[0]
        )

    def deal(self, rows: DataFrame, salt_by: Column | str) -> DataFrame:
        """Add ``SLICE_COLUMN`` and repartition. Rows with equal key and ``salt_by`` share a slice."""
        salt = F.when(F.col("_n_slices") > 1, F.pmod(F.xxhash64(salt_by), "_n_slices"))
        return self._shuffle(rows, F.zeroifnull(salt))

    def attach(
        self,
        salted: DataFrame,
        table: DataFrame,
        extra_keys: Sequence[str] = (),
        how: str = "left",
    ) -> DataFrame:
        """Join a table with few rows per key, by replicating them to every slice of their key."""
        aliases = {
            name: f"_table_{name}" for name in (self._key, SLICE_COLUMN, *extra_keys)
        }
        require_same_types(salted, table, [self._key, *extra_keys])
        all_salts = F.explode(
            F.sequence(F.lit(0), F.zeroifnull(F.col("_n_slices") - 1))
        )
        replicated = self._shuffle(table, all_salts).withColumnsRenamed(aliases)
        conditions = [
            F.col(name) == F.col(aliases[name]) for name in (self._key, SLICE_COLUMN)
        ]
        # Use between, as Spark would reshuffle both sides by any extra column compared with ==.
        conditions += [
            F.col(name).between(F.col(aliases[name]), F.col(aliases[name]))
            for name in extra_keys
        ]
        return salted.join(replicated.hint("shuffle_hash"), conditions, how).drop(
            *aliases.values()
        )

    def _shuffle(self, rows: DataFrame, salt: Column) -> DataFrame:
        is_skewed = F.col(self._key).eqNullSafe(F.col("_large_key"))
        with_slice_counts = rows.join(F.broadcast(self._large), is_skewed, "left")
        salted = with_slice_counts.select(*rows.columns, salt.alias(SLICE_COLUMN))
        return deal(salted, [self._key, SLICE_COLUMN], self._n_rows)
