"""Tests for the toxicity model, using synthetic text with mild insults."""

import random

import pyarrow as pa
import pytest

from ledgerloom.llm.toxicity import (
    TOXICITY_THRESHOLD,
    hash_subwords,
    train_toxicity_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["nincompoop", "blockhead", "scoundrel"]


def generate_toxic_text(rng: random.Random, insults: list[str]) -> str:
    return " ".join(f"{generate_text(rng, 20)} {rng.choice(insults)}" for _ in range(3))


@pytest.fixture(scope="module")
def model():
    rng = random.Random(6)
    texts = [
        generate_text(rng, 60) if n % 5 else generate_toxic_text(rng, INSULTS)
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    edge_case_labels = [
        (0, 0),
        (5, None),
        (6, 7),
        (None, 1),
        (9_999, 1),
        (300, 0),
        (301, 0),
    ]
    docs_df = with_conflicting_columns(
        documents(texts + EDGE_CASE_TEXTS), "label toxic score"
    )
    return train_toxicity_model(
        docs_df.union(docs_df),
        with_conflicting_columns(
            make_df(labels * 2 + edge_case_labels, LABELS_SCHEMA), "text"
        ),
    )


def test_subwords_are_per_word_character_ngrams():
    text_indices, buckets = hash_subwords(
        pa.array(["Hello, a", "", "?!", "HELLO", "jello"])
    )
    # Including its two boundary markers, a five-letter word has 5 + 4 + 3 + 2 + 1 subwords.
    assert [(text_indices == n).sum() for n in range(5)] == [16, 0, 0, 15, 15]
    assert set(buckets[text_indices == 3]) < set(buckets[text_indices == 0])
    assert len(set(buckets[text_indices == 3]) & set(buckets[text_indices == 4])) == 6


@pytest.mark.parametrize(
    "insults", [INSULTS, ["NINCOMPOOOP!", "bl0ckhead", "scoundrell"]]
)
def test_model_generalizes_to_unseen_texts_and_misspellings(model, insults):
    rng = random.Random(7)
    toxic_scores = model.score_batch(
        pa.array([generate_toxic_text(rng, insults) for _ in range(100)])
    )
    clean_scores = model.score_batch(
        pa.array([generate_text(rng, 60) for _ in range(100)])
    )
    assert (toxic_scores >= TOXICITY_THRESHOLD).mean() > 0.9
    assert (clean_scores < TOXICITY_THRESHOLD).all()


def test_scores_edge_case_and_long_texts_without_truncation(model):
    long_text = generate_text(random.Random(8), 600_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text,
        f"{long_text} {'blockhead ' * 40_000}",
    ]
    rows = collect_by_id(
        documents(texts).select("doc_id", model.score("text").alias("score"))
    )
    *clean_scores, toxic_suffix_score = (rows[n].score for n in range(len(texts)))
    assert (
        all(0 <= score < TOXICITY_THRESHOLD for score in clean_scores)
        and toxic_suffix_score > TOXICITY_THRESHOLD
    )
    assert clean_scores[0] == clean_scores[1] and clean_scores[-1] == clean_scores[-2]
    assert documents([]).select(model.score("text")).collect() == []


@pytest.mark.parametrize(
    "labels, score", [([], 0), ([(0, 0)], 0), ([(0, 1)], 1), ([(0, 0), (1, 1)], 0.5)]
)
def test_degenerate_training_data_yields_constant_score(labels, score):
    model = train_toxicity_model(documents([None, ""]), make_df(labels, LABELS_SCHEMA))
    assert model.score_batch(pa.array(["", "some words"])) == pytest.approx(
        score, abs=1e-3
    )
