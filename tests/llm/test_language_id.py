import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from ledgerloom.llm import language_id
from ledgerloom.llm.language_id import train_language_model
from ledgerloom.llm.training import draw_training_sample
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df

DOCS_SCHEMA = "doc_id bigint, text string, lang string"
# Syllables for two synthetic languages.
SYLLABLES = {"aa": "ka lo mi ter sun", "bb": "ké lu mö tir sun"}


def reference_ppm_code_length(
    training_texts: list[str], text: str, order: int
) -> float:
    """Compute the code length in bits with unvectorized PPM (escape method C, with exclusions)."""

    def iter_events(text):
        data = b" " * order + text.lower().encode()
        for end in range(order, len(data)):
            yield [data[end - depth : end] for depth in range(order, -1, -1)], data[end]

    context_counts = defaultdict(Counter)
    for contexts, byte in (
        event for example in training_texts for event in iter_events(example)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_events(text):
        excluded = set()
        for counts in filter(None, map(context_counts.get, contexts)):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2(counts.get(byte, len(counts)) / total)
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def examples() -> list[tuple]:
    rng = random.Random(4)
    return [
        (n, generate_text(rng, 30, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]


@pytest.fixture(scope="module")
def model(examples):
    invalid_rows = [
        (None, "xyz", "cc"),
        (100, "xyz", None),
        (101, None, "dd"),
        (102, "", "aa"),
    ]
    docs_df = with_conflicting_columns(
        make_df(examples * 2 + invalid_rows, DOCS_SCHEMA), "label gram share place"
    )
    return train_language_model(docs_df, order=3)


@pytest.mark.parametrize("window", [7, 2**21])
def test_code_lengths_match_reference_for_any_window_size(
    examples, model, monkeypatch, window
):
    monkeypatch.setattr(language_id, "_WINDOW_BYTES", window)
    texts = [
        "Kalo miter",
        "",
        "kélu sunmö tirka",
        "k",
        "商 unseen\0 bytes",
        examples[0][1],
    ]
    assert list(model.trees) == ["aa", "bb"]
    for text, lengths in zip(texts, model.code_lengths(pa.array(texts))):
        for lang, bits in zip(model.trees, lengths):
            training_texts = [
                example for _, example, label in examples if label == lang
            ]
            assert bits == pytest.approx(
                reference_ppm_code_length(training_texts, text, 3), abs=1e-4
            )


def test_prediction_uses_full_text_and_requires_a_letter(model):
    rng = random.Random(5)
    mixed_text = f"{generate_text(rng, 150_000, SYLLABLES['aa'])} {generate_text(rng, 400_000, SYLLABLES['bb'])}"
    texts = [
        "KALO MITER",
        mixed_text,
        "Совсем другой язык",
        None,
        "",
        "12 + 3 \N{BANK}",
    ]
    predictions = collect_by_id(
        documents(texts).select("doc_id", model.identify("text").alias("guess"))
    )
    known, mixed, unseen, *no_letters = (
        predictions[n].guess for n in range(len(texts))
    )
    assert (known.lang, mixed.lang) == ("aa", "bb") and known.score > 0.99
    assert unseen.bits_per_byte > 8 > mixed.bits_per_byte
    assert no_letters == [("und", 0, None)] * 3


def test_breaks_ties_by_language_code():
    tied_model = train_language_model(
        make_df([(1, "same text", "zz"), (2, "same text", "yy")], DOCS_SCHEMA)
    )
    assert tied_model.identify_batch(pa.array(["text"])).to_pylist()[0].items() >= {
        ("lang", "yy"),
        ("score", 0.5),
    }


def test_predicts_undetermined_without_training_data():
    prediction_col = train_language_model(make_df([], DOCS_SCHEMA)).identify("text")
    assert documents(["words"]).select(prediction_col).first()[0] == ("und", 0, None)
    assert documents([]).select(prediction_col).collect() == []


def test_training_sample_is_capped_per_label_and_deterministic(spark):
    docs_df = spark.range(3_000).selectExpr(
        "id AS doc_id", "string(id) AS text", "id < 7 AS label"
    )
    sample = draw_training_sample(docs_df, docs_df, per_label=20)
    assert sample.population == {True: 7, False: 2_993}
    assert to_multiset(sample.rows.select("label")) == {(True,): 7, (False,): 20}
    assert to_multiset(
        draw_training_sample(docs_df, docs_df.repartition(3), 20).rows
    ) == to_multiset(sample.rows)
