"""Unpivot statements from wide to long format. Empty cells are kept until the load step."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.parsing import parse_period

_PERIOD_HEADING = re.compile(r"\d{4}-\d{2}-\d{2}")


def cell_count() -> Column:
    """Return the number of rows that :func:`unpivot_matrix` produces for a response."""
    n_lines = F.array_size("matrix.line_item").cast("bigint")
    return F.zeroifnull(n_lines * F.array_size("periods"))


def unpivot_matrix(responses: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot to one row per ``matrix`` line and ``periods`` entry, with their 1-based positions.

    Cells are matched to periods by position. Missing or NaN cells become null, and extra cells
    are ignored.
    """
    lines = responses.select(
        *id_cols, "periods", F.posexplode("matrix").alias("line_index", "line")
    )
    cells = lines.select(
        *id_cols,
        "line_index",
        "line",
        F.posexplode("periods").alias("period_index", "period"),
    )
    return cells.select(
        *id_cols,
        (F.col("line_index") + 1).alias("line_no"),
        (F.col("period_index") + 1).alias("period_no"),
        "line.line_item",
        "period",
        F.nanvl(F.get("line.cells", F.col("period_index")), F.lit(None)).alias("value"),
    )


def unpivot_columns(wide_df: DataFrame) -> DataFrame:
    """Unpivot date-named columns into ``period`` and ``value``, keeping all other columns."""
    period_cols = [name for name in wide_df.columns if _PERIOD_HEADING.match(name)]
    if not period_cols:
        raise ValueError(f"none of {wide_df.columns} is headed by a yyyy-MM-dd date")
    id_cols = [f"`{name}`" for name in wide_df.columns if name not in period_cols]
    long_df = wide_df.unpivot(
        id_cols, [f"`{name}`" for name in period_cols], "period", "value"
    )
    return long_df.withColumn("period", parse_period(F.col("period")))
