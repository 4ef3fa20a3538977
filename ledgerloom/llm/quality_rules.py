"""Check text quality with threshold rules compiled to native Spark expressions (no Python UDFs)."""

from collections.abc import Callable, Collection, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.frames import (
    WORD_PATTERN,
    nest_columns,
    sanitize_text,
    unnest_columns,
)

WINDOW_WORDS = 5
SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]\s"
ELLIPSES = ("...", "…")

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a and are as at be by for from in is it of on that the this to was with "
    "als auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec dans de du en est et la le les par pas pour que qui sur un une "
    "al con del el es las los no para por se su una y".split()
)

# Counts computed for each text. Only lines that contain a word are counted as lines.
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_lettered_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


class QualityRule(NamedTuple):
    """Inclusive bounds on one of the ``COUNT_COLUMNS``, or on its ratio to the count ``per``.

    Ratios are unreliable for short texts, so texts with fewer than ``from_words`` words are exempt.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0

    def is_broken(self, counts: Column) -> Column:
        """Check for a violation, cross-multiplying so that 0/0 and ratios equal to a bound pass."""

        def compare_to_bound(bound: float) -> Column:
            ratio = Fraction(bound).limit_denominator(1_000_000)
            total = counts[self.per] if self.per else F.lit(1)
            return counts[self.count] * ratio.denominator - total * ratio.numerator

        too_low = (
            F.lit(False)
            if self.at_least is None
            else compare_to_bound(self.at_least) < 0
        )
        too_high = (
            F.lit(False) if self.at_most is None else compare_to_bound(self.at_most) > 0
        )
        return (counts["n_words"] >= self.from_words) & (too_low | too_high)


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=10),
    QualityRule("repeated_passages", "n_repeat_words", "n_words", at_most=0.2),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", "n_words", at_least=2, at_most=15),
    QualityRule("symbols", "n_symbols", "n_words", at_most=0.25),
    QualityRule("few_letters", "n_lettered_words", "n_words", at_least=0.6),
    QualityRule(
        "few_stop_words", "n_stop_words", "n_words", at_least=0.03, from_words=50
    ),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.4),
    QualityRule(
        "bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9, from_words=50
    ),
    QualityRule(
        "ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.5, from_words=50
    ),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Evaluate the rules on ``text``, adding the ``COUNT_COLUMNS``, ``failed_rules`` and ``kept``.

    Requires no shuffle and takes O(n log n) for a text of n words, however repetitive. Null and
    empty texts have counts of 0. All rows are returned, including duplicates, and the added columns
    replace any existing columns of the same name.
    """
    counts = F.col("counts")
    violations = [F.when(rule.is_broken(counts), rule.name) for rule in rules]
    failed_rules = F.array_compact(F.array(*violations).cast("array<string>"))
    # Using a generator stops Spark from inlining the counts into a later filter and recomputing them.
    with_counts = nest_columns(
        docs,
        F.explode(F.array(compute_text_counts("text", stop_words))).alias("counts"),
    )
    return unnest_columns(
        with_counts,
        **{name: counts[name] for name in COUNT_COLUMNS},
        failed_rules=failed_rules,
        kept=F.size(failed_rules) == 0,
    )


def compute_text_counts(
    text: Column | str, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """Return a struct of the ``COUNT_COLUMNS`` for a text."""

    def split_text(sanitized: Column) -> Column:
        lines = F.filter(
            F.split(sanitized, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        words = F.regexp_extract_all(sanitized, F.lit(WORD_PATTERN), 0)
        return F.struct(
            sanitized.alias("text"), words.alias("words"), lines.alias("lines")
        )

    def build_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(parts["text"], F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _evaluate_once(
                _word_windows(words), _count_words_in_repeated_windows
            ),
            "n_stop_words": _count_if(
                words, lambda word: word.isin(_expand_case_variants(stop_words))
            ),
            "n_lettered_words": _count_if(words, lambda word: word.rlike(r"\p{L}")),
            "n_lines": F.size(lines),
            "n_bullet_lines": _count_if(
                lines, lambda line: line.rlike(BULLET_LINE_PATTERN)
            ),
            "n_ellipsis_lines": _count_if(lines, _ends_with_ellipsis),
        }
        return F.struct(
            *[counts[name].cast("bigint").alias(name) for name in COUNT_COLUMNS]
        )

    return _evaluate_once(_evaluate_once(sanitize_text(text), split_text), build_counts)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once even if reused inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _count_if(items: Column, condition: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(items, condition))


def _expand_case_variants(words: Collection[str]) -> list[str]:
    """Return each word's case variants, which is far cheaper than lowercasing the whole corpus."""
    return sorted(
        {
            to_case(word)
            for word in words
            for to_case in (str.lower, str.title, str.upper)
        }
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return F.greatest(*[trimmed.endswith(ellipsis) for ellipsis in ELLIPSES])


def _word_windows(words: Column) -> Column:
    n_windows = F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0))
    return F.transform(
        F.slice(words, 1, n_windows),
        lambda _, start: F.concat_ws(
            " ", *[words[start + offset] for offset in range(WINDOW_WORDS)]
        ),
    )


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by repeated windows, sorting the windows to find the duplicates."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_window, next_window = (
                F.get(sorted_entries, index + step)["window"] for step in (-1, 1)
            )
            return (entry["window"] == prev_window) | (entry["window"] == next_window)

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        strides = F.transform(
            starts,
            lambda start, index: F.least(
                F.get(starts, index + 1) - start, F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(strides, F.lit(0), lambda total, stride: total + stride)

    entries = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("window"), start.alias("start")),
    )
    has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
    n_covered = _evaluate_once(
        _evaluate_once(F.sort_array(entries), find_duplicate_starts),
        count_covered_words,
    )
    return F.when(has_duplicates, n_covered).otherwise(0)
