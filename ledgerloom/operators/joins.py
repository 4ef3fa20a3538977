"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 100_000
TILE_ROWS = 1_000


def require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Raise TypeError if key types differ, as equal values of different types hash differently."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"the key {key} is both {left_types[key]} and {right_types[key]}"
            )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    table_rows: int | None = None,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a lookup ``table`` with few rows per key.

    The table is broadcast only if Spark estimates it is small or ``table_rows`` is at most
    ``BROADCAST_ROWS``. Otherwise adaptive query execution (AQE) splits skewed partitions. AQE only
    does this if no other operator reuses the join's shuffles, so a hash of the keys is added as an
    extra join key. This stops upstream and downstream aggregations from sharing its partitioning.
    """
    require_same_types(rows, table, keys)
    if table_rows is not None and table_rows <= BROADCAST_ROWS:
        table = F.broadcast(table)
    else:
        rows, table = (df.withColumn("_route", F.hash(*keys)) for df in (rows, table))
        keys = ["_route", *keys]
    key_aliases = {key: f"_table_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) if null_safe else F.col(key) == F.col(alias)
        for key, alias in key_aliases.items()
    ]
    joined = rows.join(table.withColumnsRenamed(key_aliases), conditions, how)
    return joined.drop("_route", *key_aliases.values())


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a salted inner join on keys that may be skewed on both sides.

    Each key's matches are split into tiles of about ``tile_rows`` rows per side, which are
    shuffled separately. Rows per key in ``right`` are counted first, and if no key exceeds
    ``tile_rows``, :func:`lookup` is used instead.
    """
    key_counts = right.groupBy(*keys).count()
    max_key_rows, total_rows = key_counts.agg(
        F.zeroifnull(F.max("count")), F.zeroifnull(F.sum("count"))
    ).first()
    if max_key_rows <= tile_rows:
        # Use a hash: repartitioning by the columns themselves is optimized away after a distinct.
        return lookup(
            _repartition_for_join(left, [F.xxhash64(*left.columns)]),
            right,
            keys,
            table_rows=total_rows,
        )
    tile_counts = _count_tiles(left, keys, tile_rows, "_rows").join(
        _count_tiles(right, keys, tile_rows, "_columns"), list(keys)
    )
    return _join_tiles(
        lookup(left, tile_counts, keys), lookup(right, tile_counts, keys), keys
    )


def self_join_pairs(
    rows: DataFrame, keys: Sequence[str], id_col: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return pairs of rows with equal ``keys`` as structs ``a`` and ``b``, ordered by ``id_col``.

    Intended for keys shared by few rows. Rows with a unique key are filtered out first, and hot
    keys are salted as in :func:`tiled_join`.
    """
    tile_counts = _count_tiles(rows, keys, tile_rows, "_rows", at_least=2)
    payload = F.struct(*[name for name in rows.columns if name not in keys]).alias("a")
    candidates = lookup(rows, tile_counts, keys).select(
        *keys, payload, "_rows", F.col("_rows").alias("_columns")
    )
    pairs = _join_tiles(candidates, candidates.withColumnRenamed("a", "b"), keys)
    return pairs.filter(F.col("a")[id_col] < F.col("b")[id_col])


def _repartition_for_join(rows: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Repartition across all shuffle partitions before a fan-out join.

    AQE sizes tasks by their input, and would otherwise coalesce a small input into a single task.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _count_tiles(
    rows: DataFrame,
    keys: Sequence[str],
    tile_rows: int,
    output_col: str,
    at_least: int = 1,
) -> DataFrame:
    counts = rows.groupBy(*keys).count().filter(F.col("count") >= at_least)
    return counts.select(*keys, F.ceil(F.col("count") / tile_rows).alias(output_col))


def _join_tiles(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    def assign_salt(df: DataFrame, count_col: str) -> Column:
        return F.pmod(F.xxhash64(*df.columns), count_col)

    def explode_salts(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    left = left.withColumn("_row", assign_salt(left, "_rows")).withColumn(
        "_column", explode_salts("_columns")
    )
    right = right.withColumn("_column", assign_salt(right, "_columns"))
    right = right.withColumn("_row", explode_salts("_rows")).drop("_rows", "_columns")
    salted_keys = [*keys, "_row", "_column"]
    # Force a sort-merge join: salting replicates rows, so Spark underestimates the broadcast size.
    joined = _repartition_for_join(left, salted_keys).join(
        _repartition_for_join(right, salted_keys).hint("merge"), salted_keys
    )
    return joined.drop("_row", "_column", "_rows", "_columns")
