"""Test set similarity and connected components against brute-force implementations."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from ledgerloom.operators.components import connected_components
from ledgerloom.operators.similarity import SimilarSets
from tests.support import to_multiset, make_df


def make_similar_sets(
    sets: dict[str, set], threshold: float, width: int | None = None
) -> SimilarSets:
    members = [
        (owner, str(element))
        for owner, elements in sets.items()
        for element in elements
    ]
    df_with_duplicates = make_df(members + members[:9], "owner string, element string")
    return SimilarSets(df_with_duplicates, threshold, width)


def brute_force_similar_pairs(sets: dict[str, set], threshold: float) -> list[tuple]:
    overlaps = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]
    min_jaccard = Fraction(str(threshold))
    return [
        (a, b, n, n / union)
        for a, b, n, union in overlaps
        if Fraction(n, union) >= min_jaccard
    ]


def brute_force_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.fixture(scope="module")
def families() -> dict[str, set]:
    """Generate sets of varying sizes, with duplicates and variants on both sides of the threshold."""
    rng = random.Random(3)
    sets = {}
    for size in (1, 9, 10, 19, 50, 62, 63, 66, 126, 135, 700):
        base = rng.sample(range(800), size)
        for variant in range(12):
            n_dropped, n_added = (
                rng.randint(0, size // 12 + 1) * (variant > 2) for _ in range(2)
            )
            extra = rng.sample(range(800, 900), n_added)
            sets[f"{size}/{variant}"] = set(
                rng.sample(base, max(size - n_dropped, 1)) + extra
            )
    return sets


@pytest.mark.parametrize(
    "threshold, width, crowd_size",
    [(0.9, None, 32), (0.5, None, 32), (0.9, 4, 32), (0.9, None, 1), (0.7, None, 3)],
)
def test_similar_pairs_match_brute_force(families, threshold, width, crowd_size):
    result = make_similar_sets(families, threshold, width).pairs(crowd_size)
    assert to_multiset(result) == to_multiset(
        brute_force_similar_pairs(families, threshold)
    )


@pytest.mark.parametrize("crowd_size", [1_000, 3])
def test_groups_are_transitive_even_with_skewed_signatures(families, crowd_size):
    chain = {f"chain/{n}": set(range(1_000 + 2 * n, 1_040 + 2 * n)) for n in range(12)}
    sets = families | chain
    expected = brute_force_components(sets, brute_force_similar_pairs(sets, 0.9))
    assert to_multiset(make_similar_sets(sets, 0.9).groups(crowd_size)) == to_multiset(
        expected.items()
    )


@pytest.mark.parametrize(
    "method, owners_per_item", [("pairs", 1), ("pairs", 2), ("groups", 2)]
)
def test_sets_with_common_base_avoid_all_pairs_comparison(
    monkeypatch, method, owners_per_item
):
    n_sets = 600
    candidate_counts = []
    original_plausible = SimilarSets._plausible

    def spy_plausible(self, candidates, **kwargs):
        candidate_counts.append(candidates.count())
        return original_plausible(self, candidates, **kwargs)

    monkeypatch.setattr(SimilarSets, "_plausible", spy_plausible)
    permutations = [
        random.Random(seed).sample(range(n_sets), n_sets) for seed in range(3)
    ]
    sets = {
        f"C{n}": {
            *range(45),
            *[(k, perm[n] // owners_per_item) for k, perm in enumerate(permutations)],
        }
        for n in range(n_sets)
    }
    pairs = brute_force_similar_pairs(sets, 0.9)
    expected = (
        pairs if method == "pairs" else brute_force_components(sets, pairs).items()
    )
    assert to_multiset(getattr(make_similar_sets(sets, 0.9), method)()) == to_multiset(
        expected
    )
    assert sum(candidate_counts) < 40 * n_sets


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="threshold"):
        make_similar_sets({"a": {1}}, 0)


def test_connected_components_on_shuffled_chain_star_and_cycle():
    chain = random.Random(4).sample(range(60), 60)
    star = [(199, n) for n in range(100, 150)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        *star,
        (201, 202),
        (202, 203),
        (203, 201),
        (300, 300),
    ]
    labels = brute_force_components({node for edge in edges for node in edge}, edges)
    expected = [
        (node, component_id)
        for node, component_id in labels.items()
        if node != component_id
    ]
    assert to_multiset(
        connected_components(make_df(edges, "a int, b int"))
    ) == to_multiset(expected)
