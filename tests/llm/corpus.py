"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a\N{NO-BREAK SPACE}b \x1cc\x85d",
    "商 \N{BANK} É\0",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ter sun ba ri on"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(texts: Iterable[str | None]) -> DataFrame:
    return make_df(enumerate(texts), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns whose names collide with an operator's intermediate or output columns."""
    return df.withColumns(
        dict.fromkeys([*names.split(), "row", "_route", "count"], F.lit("own"))
    )


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}
