"""Row numbers, ranks and running aggregates without sending a whole group to one task.

A window function sorts each window partition in a single task. These operators use range
partitioning instead to split a large group across tasks, then combine per-partition aggregates.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.joins import lookup
from ledgerloom.runtime.scratch import pin

type Aggregate = Callable[[Column | str], Column]

# Maximum rows per key to process with a plain window function.
WINDOW_ROWS = 50_000

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
# monotonically_increasing_id() stores a row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_MASK = 2**33 - 1


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``. Each task shuffles only one row per key."""
    payload = F.struct(*[name for name in rows.columns if name not in keys])
    latest = rows.groupBy(*keys).agg(
        F.max_by(payload, F.struct(*order)).alias("_winner")
    )
    return latest.select(*keys, "_winner.*").select(*rows.columns)


def number_rows(
    rows: DataFrame,
    output_col: str,
    after: int = 0,
    sizes: Mapping[int, int] | None = None,
) -> DataFrame:
    """Assign consecutive row numbers from ``after + 1`` in the existing row order.

    The rows are read twice, so they must be materialized by :func:`pin`, then at most filtered or
    projected. Only per-partition row counts are collected; pass them as ``sizes`` to skip one read.
    """
    if sizes is None:
        partition_ids = rows.select(F.spark_partition_id().alias("id"))
        sizes = dict(partition_ids.groupBy("id").count().collect())
    starts = [after + 1]
    for partition_id in range(max(sizes, default=0)):
        starts.append(starts[-1] + sizes.get(partition_id, 0))
    start = F.expr(f"array({', '.join(f'{number}L' for number in starts)})")[
        F.spark_partition_id()
    ]
    row_offset = F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    return rows.select((start + row_offset).alias(output_col), "*")


def with_position(
    rows: DataFrame,
    order: Sequence[Column | str],
    output_col: str = "position",
    after: int = 0,
) -> DataFrame:
    """Sort the rows and number them from ``after + 1``. ``order`` should leave no ties."""
    return number_rows(pin(rows.orderBy(*order)), output_col, after)


def with_rank(
    rows: DataFrame,
    group_cols: Sequence[str],
    value: str,
    tiebreak_col: str,
    descending: bool = False,
) -> DataFrame:
    """Add ``rank``, ``row_number`` and ``group_size`` within each group. Ties share a rank.

    The grouping and value columns must not contain nulls.
    """
    order = [*group_cols, F.desc(value) if descending else F.asc(value), tiebreak_col]
    numbered = with_position(rows, order, "_place")
    tie_starts = numbered.groupBy(*group_cols, value).agg(
        F.min("_place").alias("_tie_start")
    )
    group_stats = numbered.groupBy(*group_cols).agg(
        (F.min("_place") - 1).alias("_before"), F.count("*").alias("group_size")
    )
    return lookup(
        lookup(numbered, tie_starts, [*group_cols, value]), group_stats, group_cols
    ).select(
        *rows.columns,
        (F.col("_tie_start") - F.col("_before")).alias("rank"),
        (F.col("_place") - F.col("_before")).alias("row_number"),
        "group_size",
    )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key, with support for running aggregates over preceding rows.

    Create instances with :meth:`of`.
    """

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Timeline":
        """Create a timeline, range-partitioning the input if any key exceeds ``WINDOW_ROWS`` rows.

        Keys must not be null. The input is read more than once, so materialize it with :func:`pin`
        if it is expensive to compute.
        """
        max_key_rows = (
            rows.groupBy(*keys).count().agg(F.zeroifnull(F.max("count"))).first()[0]
        )
        if max_key_rows > WINDOW_ROWS:
            partitioned = pin(rows.repartitionByRange(*keys, *order))
            rows = partitioned.withColumn("_slice", F.spark_partition_id())
        return cls(rows, keys, order)

    @property
    def rows(self) -> DataFrame:
        """The input rows with any added aggregate columns."""
        return self._rows.drop("_slice")

    def max_before(self, **values: Column) -> "Timeline":
        """Add the running maximum over each key's preceding rows, or null if there are none."""
        return self._accumulate(values, F.max, F.greatest)

    def sum_before(self, **values: Column) -> "Timeline":
        """Add the running sum over each key's preceding rows, or 0 if there are none."""
        sums = self._accumulate(
            values, F.sum, lambda a, b: F.coalesce(a + b, a, b)
        )._rows
        return replace(
            self, _rows=sums.withColumns({name: F.zeroifnull(name) for name in values})
        )

    def _accumulate(
        self,
        values: dict[str, Column],
        aggregate: Aggregate,
        combine: Callable[[Column, Column], Column],
    ) -> "Timeline":
        is_range_partitioned = "_slice" in self._rows.columns
        partition_cols = [*self._keys, "_slice"] if is_range_partitioned else self._keys
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*self._order)
            .rowsBetween(*_PRECEDING_ROWS)
        )
        rows = self._rows.withColumns(
            {n: aggregate(v).over(window) for n, v in values.items()}
        )
        if is_range_partitioned:
            rows = (
                rows.join(
                    F.broadcast(self._carries(values, aggregate)),
                    partition_cols,
                    "left",
                )
                .withColumns(
                    {
                        name: combine(F.col(name), F.col("_carry")[name])
                        for name in values
                    }
                )
                .drop("_carry")
            )
        return replace(self, _rows=rows)

    def _carries(self, values: dict[str, Column], aggregate: Aggregate) -> DataFrame:
        """Aggregate each key's values from preceding range partitions into the struct ``_carry``.

        Only a partition's first key can appear in earlier partitions, so the result has at most
        one row per partition.
        """
        partition_cols = [*self._keys, "_slice"]
        window = (
            Window.partitionBy(*self._keys)
            .orderBy("_slice")
            .rowsBetween(*_PRECEDING_ROWS)
        )
        prefix_aggs = F.struct(
            *[aggregate(name).over(window).alias(name) for name in values]
        )
        return (
            self._rows.groupBy(*partition_cols)
            .agg(*[aggregate(value).alias(name) for name, value in values.items()])
            .select(
                *partition_cols,
                F.when(F.count("*").over(window) > 0, prefix_aggs).alias("_carry"),
            )
            .filter(F.col("_carry").isNotNull())
        )
