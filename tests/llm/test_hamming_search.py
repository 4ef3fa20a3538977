import random

import pytest

from ledgerloom.llm import hamming_search
from ledgerloom.llm.hamming_search import find_nearest_neighbours, binary_quantize
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, make_df, collect_tuples

CODES_SCHEMA = "id bigint, code binary"


def brute_force_top_k(rows, queries, k):
    def hamming_distance(a, b):
        return (int.from_bytes(a) ^ int.from_bytes(b)).bit_count()

    neighbours = []
    for query_id, query in queries:
        ranked = sorted(
            (hamming_distance(query, code), n) for n, code in rows if n != query_id
        )
        neighbours += [
            (query_id, rank, n, distance)
            for rank, (distance, n) in enumerate(ranked[:k], start=1)
        ]
    return neighbours


@pytest.mark.parametrize("n_bytes, k", [(3, 7), (9, 2)])
def test_matches_brute_force_with_ties_and_skewed_codes(n_bytes, k):
    rng = random.Random(n_bytes)
    codes = [rng.randbytes(n_bytes) for _ in range(400)]
    rows = list(enumerate(rng.sample(codes + codes[:1] * 200, 600)))
    queries = [*rows[::20], (-1, bytes(n_bytes))]
    result_df = find_nearest_neighbours(
        make_df(rows, CODES_SCHEMA), make_df(queries, CODES_SCHEMA), k
    )
    assert to_multiset(result_df) == to_multiset(brute_force_top_k(rows, queries, k))


def test_search_radius_stops_growing_once_kth_distance_is_covered(monkeypatch):
    radii = []
    original_probes = hamming_search._probes
    monkeypatch.setattr(
        hamming_search,
        "_probes",
        lambda *args: radii.append(args[-1]) or original_probes(*args),
    )
    rng = random.Random(1)
    codes = [rng.getrandbits(64) for _ in range(200)]
    rows = list(
        enumerate((code ^ mask).to_bytes(8) for code in codes for mask in (0, 5))
    )
    result_df = find_nearest_neighbours(
        make_df(rows, CODES_SCHEMA), make_df(rows[::2], CODES_SCHEMA), k=1
    )
    assert to_multiset(result_df) == to_multiset(
        [(n, 1, n + 1, 2) for n in range(0, 400, 2)]
    )
    assert max(radii) == 0


def test_skewed_bucket_search_is_exact_without_emitting_all_candidates(monkeypatch):
    candidate_counts = []
    original_verified = hamming_search._verified

    def verified_spy(*args):
        candidates_df = original_verified(*args)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(hamming_search, "_verified", verified_spy)
    rng = random.Random(2)
    rows = [(n, bytes(4) + rng.randbytes(2)) for n in range(3_000)]
    result_df = find_nearest_neighbours(
        make_df(rows, CODES_SCHEMA), make_df(rows[::30], CODES_SCHEMA), k=3
    )
    assert to_multiset(result_df) == to_multiset(brute_force_top_k(rows, rows[::30], 3))
    assert candidate_counts[1] < 3_000 * 100 / 20


def test_handles_edge_case_rows_and_fewer_than_k_rows():
    rows = [
        (1, b"\x03"),
        (1, b"\x03"),
        (1, b"\x01"),
        (2, b""),
        (3, None),
        (None, b"\x03"),
    ]
    codes_df = with_conflicting_columns(
        make_df(rows, CODES_SCHEMA), "rank query key distance"
    )
    assert to_multiset(find_nearest_neighbours(codes_df, codes_df)) == to_multiset(
        [(1, 1, 2, 2), (2, 1, 1, 2)]
    )
    assert find_nearest_neighbours(make_df([], CODES_SCHEMA), codes_df).collect() == []
    assert find_nearest_neighbours(codes_df, make_df([], CODES_SCHEMA)).collect() == []


def test_binary_quantize_encodes_component_signs():
    vectors = [[1.0, -1.0, 0.0, None, float("nan"), 2.0, 0.1, -0.1, 3.0], [], None]
    codes_df = make_df([(vector,) for vector in vectors], "v array<float>").select(
        binary_quantize("v")
    )
    assert collect_tuples(codes_df) == [
        (bytes([0b10000110, 0b10000000]),),
        (None,),
        (None,),
    ]
