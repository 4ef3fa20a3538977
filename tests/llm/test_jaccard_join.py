import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import jaccard_join, overlap_join
from ledgerloom.llm.jaccard_join import drop_near_duplicates, find_similar_documents
from ledgerloom.llm.overlap_join import cheapest_boundary, overlapping_pairs
from ledgerloom.llm.shingles import compute_shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df

DOCS_SCHEMA = "doc_id bigint, text string"
SETS_SCHEMA = "label struct<id: bigint>, tokens array<bigint>"


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - width + 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_components(texts, width, threshold):
    sets = [shingles(text, width) for text in texts]
    components, n_links = list(range(len(sets))), [0] * len(sets)
    for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2):
        if set_a and len(set_a & set_b) >= Fraction(str(threshold)) * len(
            set_a | set_b
        ):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            low, high = sorted((components[a], components[b]))
            components = [
                low if component == high else component for component in components
            ]
    return list(zip(range(len(sets)), map(len, sets), components, n_links))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Generate clusters of texts above and below the similarity threshold.

    Also includes a transitive chain, exact duplicates and many texts sharing one passage.
    """
    rng = random.Random(2)
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one one",
        "one one one",
        "one  one\none one",
        "é",
        "É",
    ]
    for length in (4, 11, 12, 21, 40, 90, 300):
        original = generate_text(rng, length).split()
        for _ in range(16):
            words = original[rng.choice((0, 0, 1, 2)) :]
            for _ in range(rng.randint(0, length // 35 + 1)):
                words[rng.randrange(len(words))] = rng.choice(
                    ("x", "y", generate_text(rng, 1))
                )
            corpus.append(" ".join(words))
    chain = generate_text(rng, 160).split()
    passage = generate_text(rng, 60)
    corpus += [" ".join(chain[start : start + 80]) for start in range(0, 80, 4)]
    corpus += [f"{passage} {generate_text(rng, rng.randint(1, 12))}" for _ in range(60)]
    return rng.sample(corpus, len(corpus))


def test_shingle_hashing_preserves_intersection_sizes(texts):
    texts = [
        *texts,
        "abcdefgh12345678",
        "12345678abcdefgh",
        "a",
        "a\0",
        "w" * 9_999,
        "w" * 10_000,
    ]
    hashed = [
        set(hashes)
        for hashes in compute_shingle_sets([(t or "").encode() for t in texts], 3)
    ]
    unhashed = [shingles(text, 3) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


@pytest.mark.parametrize(
    "width, threshold, costs",
    [(3, 0.9, {}), (5, 0.8, {"bundle_sets": 3, "boundary": 8})],
)
def test_components_and_link_counts_match_brute_force(texts, width, threshold, costs):
    result_df = find_similar_documents(documents(texts), width, threshold, **costs)
    assert to_multiset(result_df) == to_multiset(
        brute_force_components(texts, width, threshold)
    )


def test_large_near_duplicate_cluster_yields_few_candidate_pairs(monkeypatch):
    rng, pair_counts = random.Random(4), []
    original = generate_text(rng, 80).split()
    edits = [(rng.randrange(80), f"edit{rng.randrange(30)}") for _ in range(6_000)]
    cluster = [
        original,
        *[[*original[:pos], word, *original[pos + 1 :]] for pos, word in edits],
    ]

    def overlapping_pairs_spy(*args):
        pairs_df = overlapping_pairs(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(jaccard_join, "overlapping_pairs", overlapping_pairs_spy)
    result_df = find_similar_documents(documents(map(" ".join, cluster)), 3, 0.9)
    assert to_multiset(result_df.select("component_id")) == {(0,): 6_001}
    assert pair_counts[0] < 30


@pytest.mark.parametrize("boundary", [0, 4, 99])
def test_overlap_join_result_is_independent_of_size_boundary(boundary):
    rng = random.Random(3)
    sets = [rng.sample(range(30), rng.randint(0, 9)) for _ in range(60)]
    rows = [({"id": n}, tokens) for n, tokens in enumerate(sets)]
    rows = make_df(rows, SETS_SCHEMA)
    pairs_df = overlapping_pairs(rows, F.lit(True), boundary)
    assert to_multiset(
        pairs_df.select(F.sort_array(F.array("a.id", "b.id")))
    ) == to_multiset(
        [
            ([a, b],)
            for a, b in combinations(range(60), 2)
            if len({*sets[a]} & {*sets[b]}) >= 2
        ]
    )


def test_cheapest_boundary_maximizes_cost_savings():
    assert cheapest_boundary([(2, 1, 9), (3, 9, 5), (4, 1, 8), (9, 50, 1)]) == 4
    assert cheapest_boundary([(2, 5, 4)]) == cheapest_boundary([]) == 0


@pytest.mark.parametrize("n_tokens, boundary", [(40, 5), (6, 0)])
def test_boundary_includes_small_sets_of_frequent_tokens_unless_highly_similar(
    monkeypatch, n_tokens, boundary
):
    rng, boundaries = random.Random(5), []
    rows = [({"id": n}, rng.sample(range(n_tokens), 5)) for n in range(200)]
    rows += [({"id": n}, list(range(100, 200))) for n in (200, 201)]
    monkeypatch.setattr(
        overlap_join,
        "cheapest_boundary",
        lambda costs: boundaries.append(cheapest_boundary(costs)),
    )
    overlapping_pairs(make_df(rows, SETS_SCHEMA), F.lit(True))
    assert boundaries == [boundary]


def test_handles_edge_case_rows():
    long_text = " ".join(map(str, range(100_004)))
    rows = [
        (None, "same"),
        (None, "same"),
        (7, "same"),
        (7, "same"),
        (8, "same"),
        (8, "other"),
    ]
    rows += [(9, None), (9, None), (10, long_text), (11, f"{long_text} more")]
    docs_df = with_conflicting_columns(
        make_df(rows, DOCS_SCHEMA), "size shared block n_links"
    )
    assert to_multiset(find_similar_documents(docs_df)) == to_multiset(
        [(None, 1, None, 0), (7, 1, 7, 2), (9, 0, 9, 0)] * 2
        + [(8, 1, 7, 2), (8, 1, 8, 0), (10, 100_000, 10, 1), (11, 100_001, 10, 1)]
    )
    assert find_similar_documents(make_df([], DOCS_SCHEMA)).collect() == []


def test_deduplication_keeps_one_document_per_component_with_all_columns():
    rows = [
        (3, "a b"),
        (2, "A  B"),
        (5, "c"),
        (5, "c"),
        (6, "c"),
        (7, ""),
        (8, ""),
        (None, "c"),
    ]
    docs_df = with_conflicting_columns(make_df(rows, DOCS_SCHEMA), "stays n_rows")
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id", "stays")) == to_multiset(
        [(n, "own") for n in (2, 5, 7, 8, None)]
    )


def test_rejects_threshold_of_one_half():
    with pytest.raises(ValueError, match="threshold"):
        find_similar_documents(make_df([], DOCS_SCHEMA), threshold=0.5)
