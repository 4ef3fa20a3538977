"""Fuzzy matching of line item names. The warehouse itself uses only exact matching."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def find_matching_terms(name: Column, terms: Sequence[str]) -> Column:
    """Return the terms that are literal substrings of the name, ignoring case."""
    matches = [F.when(F.lower(name).contains(term.lower()), term) for term in terms]
    return F.array_compact(F.array(*matches).cast("array<string>"))


def spelling_key(name: Column) -> Column:
    """Lowercase the name and remove all whitespace so that spelling variants share a key."""
    return F.regexp_replace(F.lower(name), r"\p{IsWhite_Space}+", "")


def name_similarity(name: Column, other: Column) -> Column:
    """Return the Levenshtein similarity of the spelling keys, from 0 (unrelated) to 1 (equal)."""
    key = spelling_key(name)
    other_key = spelling_key(other)
    max_length = F.greatest(F.char_length(key), F.char_length(other_key), F.lit(1))
    return 1 - F.levenshtein(key, other_key) / max_length
