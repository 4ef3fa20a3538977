"""Column expressions and DataFrame transformations shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_COPIES_PER_ROW = 10_000


def sanitize_text(column: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def word_count(column: Column | str) -> Column:
    """Return the number of words, or 0 for null."""
    return F.regexp_count(sanitize_text(column), F.lit(WORD_PATTERN)).cast("bigint")


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def nest_columns(rows: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions, and add ``extra_columns``."""
    return rows.select(F.struct("*").alias("row"), *extra_columns)


def unnest_columns(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Reverse :func:`nest_columns` and add ``new_columns``, replacing any with the same name."""
    row = F.col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def replicate_rows(rows: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Replicate each row ``count_col`` times, with a zero-based copy index in ``index_col``.

    Copies are split into chunks and repartitioned so that no single task explodes a huge count.
    """
    last_index = F.col(count_col) - 1
    chunks = rows.filter(last_index >= 0).withColumn(
        index_col, F.explode(F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_ROW)))
    )
    indices = F.sequence(
        index_col, F.least(last_index, F.col(index_col) + _COPIES_PER_ROW - 1)
    )
    return chunks.repartition(get_shuffle_partitions(rows)).withColumn(
        index_col, F.explode(indices)
    )
