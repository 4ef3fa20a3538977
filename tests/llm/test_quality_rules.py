import random
from collections import Counter

from ledgerloom.llm.quality_rules import COUNT_COLUMNS, QualityRule, apply_quality_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, physical_plan


def compute_expected_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_including_edge_case_and_long_texts():
    rng = random.Random(13)
    chars = ["a", "a", "b", "#", " ", " ", " ", "\n", "\r", "\N{BANK}"]
    texts = ["".join(rng.choices(chars, k=rng.randrange(200))) for _ in range(300)]
    texts += [" ".join(rng.choices("ab", k=length)) for length in range(40)]
    texts += [*EDGE_CASE_TEXTS, "x " * 100_000, generate_text(rng, 100_000, "a b")]
    docs_df = with_conflicting_columns(documents(texts), "counts n_words kept")
    result_df = apply_quality_rules(docs_df.union(docs_df))
    assert to_multiset(
        result_df.select("doc_id", "counts", *COUNT_COLUMNS[:5])
    ) == to_multiset(
        [(n, "own", *compute_expected_counts(text)) for n, text in enumerate(texts)] * 2
    )
    assert apply_quality_rules(documents([])).collect() == []


def test_each_default_rule_flags_matching_low_quality_text():
    lines = [f"the line number{n} of text{n} ends" for n in range(12)]
    cases = {
        "\n".join(lines): [],
        "the end": ["too_short"],
        " ".join(lines[:2] * 2): ["repeated_passages"],
        " ".join("abcdefghijkl"): ["word_length"],
        "### ".join(lines): ["symbols"],
        " ".join(map(str, range(100, 120))): ["few_letters"],
        " ".join(f"word{n}" for n in range(60)): ["few_stop_words"],
        "\n".join([*lines[:2], "yes", "no", "yes", "no", "no", "yes"]): [
            "repeated_lines"
        ],
        "\n".join(f"- {line}" for line in lines): ["bullet_lines"],
        "... \n".join(lines): ["ellipsis_lines"],
    }
    rows_by_text = collect_by_id(apply_quality_rules(documents(cases)), "text")
    assert {text: row.failed_rules for text, row in rows_by_text.items()} == cases
    assert all(row.kept == (not row.failed_rules) for row in rows_by_text.values())


def test_ratio_bounds_are_inclusive():
    rule = QualityRule("symbols", "n_symbols", "n_words", at_least=0.29, at_most=0.29)
    texts = ["#" * n_symbols + "a " * 100 for n_symbols in (28, 29, 30)]
    result_df = apply_quality_rules(documents(texts), [rule])
    assert to_multiset(result_df.select("n_symbols", "kept")) == to_multiset(
        [(28, False), (29, True), (30, False)]
    )


def test_filter_computes_counts_once_without_python_udf_or_shuffle(spark):
    docs_df = spark.range(3).selectExpr("string(id) AS text")
    plan = physical_plan(apply_quality_rules(docs_df).where("kept"))
    assert plan.count("sort_array(transform(") == 1
    assert not [
        node for node in ("Python", "Arrow", "Pandas", "Exchange") if node in plan
    ]
