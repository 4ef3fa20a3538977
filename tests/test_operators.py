"""Tests comparing the generic operators with plain Python results on multi-partition inputs."""

import math
import random
from collections import Counter
from datetime import date
from decimal import Decimal
from functools import partial
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import ordering
from ledgerloom.operators.filters import filter_by_keys, sift, sparse_join
from ledgerloom.operators.joins import lookup, self_join_pairs, tiled_join
from ledgerloom.operators.ordering import (
    Timeline,
    get_latest_per_key,
    with_position,
    with_rank,
)
from ledgerloom.operators.reshape import unpivot_columns
from ledgerloom.operators.sampling import stratified_sample
from ledgerloom.operators.sketches import compute_amount_quantiles
from ledgerloom.runtime.concurrency import run_concurrently
from tests.support import to_multiset, make_df, collect_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")

DDL = "key string, id int, value int"


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    """Return rows with one hot key and many tied values."""
    rng = random.Random(1)
    return [(rng.choice("hhhhhhaz"), n, rng.randrange(12)) for n in range(400)]


def test_lookup_matches_null_keys_only_when_null_safe():
    df = make_df([("a", 1), (None, 2), ("b", 3)], "key string, id int")
    lookup_df = make_df([("a", "x"), (None, "y")], "key string, label string")
    assert to_multiset(lookup(df, lookup_df, ["key"])) == to_multiset([("a", 1, "x")])
    assert to_multiset(lookup(df, lookup_df, ["key"], null_safe=True)) == to_multiset(
        [("a", 1, "x"), (None, 2, "y")]
    )
    assert to_multiset(lookup(df, lookup_df, ["key"], "left_anti")) == to_multiset(
        [(None, 2), ("b", 3)]
    )


@pytest.mark.parametrize("operator", [lookup, sift])
def test_rejects_mismatched_join_key_types(spark, operator):
    with pytest.raises(TypeError, match="int and bigint"):
        operator(make_df([], DDL), spark.range(1), ["id"])


@pytest.mark.parametrize("max_literals", [2, 9])
def test_filter_by_keys_matches_semi_join_above_and_below_literal_limit(
    skewed, max_literals
):
    df = make_df([*skewed, (None, -1, 0)], DDL)
    keys_df = make_df([("a",), ("a",), (None,), ("unused",), ("z",)], "key string")
    filtered_df = filter_by_keys(df, keys_df, "key", max_literals)
    assert to_multiset(filtered_df) == to_multiset(
        [row for row in skewed if row[0] in "az"]
    )
    assert filter_by_keys(df, keys_df.limit(0), "key", max_literals).isEmpty()


@pytest.mark.parametrize("words, most_candidates", [(1, 401), (1_000, 45)])
def test_sift_preserves_all_rows_and_has_no_false_negatives(
    skewed, words, most_candidates
):
    rows = [*skewed, (None, None, 0)]
    matching_rows = skewed[::10]
    candidates_df, unmatched_df = sift(
        make_df(rows, DDL), make_df(matching_rows * 2, DDL), ["key", "id"], words
    )
    assert to_multiset(candidates_df) + to_multiset(unmatched_df) == to_multiset(rows)
    assert to_multiset(candidates_df) >= to_multiset(matching_rows)
    assert candidates_df.count() <= most_candidates


@pytest.mark.parametrize("how", ["left", "left_anti"])
@pytest.mark.parametrize("table_rows", [3, 10**9])
def test_sparse_join_matches_plain_join_for_each_strategy(spark, how, table_rows):
    left_df = spark.range(50)
    right_df = spark.range(48, 51).selectExpr("id", "-id AS other")
    assert to_multiset(
        sparse_join(left_df, right_df, "id", how, table_rows)
    ) == to_multiset(left_df.join(right_df, "id", how))


def test_tiled_join_matches_plain_join(skewed):
    left = skewed[:60] * 2
    right = [(key, n) for key, n, _ in skewed[60:100] if key != "a"]
    joined_df = tiled_join(
        make_df(left, DDL), make_df(right, "key string, other int"), ["key"], 7
    )
    assert to_multiset(joined_df) == to_multiset(
        [(*row, n) for row in left for key, n in right if key == row[0]]
    )


def test_self_join_pairs_are_unique_and_ordered(skewed):
    rows = [*skewed[:50], ("alone", 999, 0)]
    pairs_df = self_join_pairs(make_df(rows, DDL), ["key"], "id", tile_rows=6).select(
        "a.id", "b.id"
    )
    assert to_multiset(pairs_df) == to_multiset(
        [(a[1], b[1]) for a, b in combinations(rows, 2) if a[0] == b[0]]
    )


def test_latest_per_key_breaks_ties_by_subsequent_order_columns(skewed):
    latest_by_key = {
        key: (key, n, value)
        for key, n, value in sorted(skewed, key=lambda r: (r[2], r[1]))
    }
    assert to_multiset(
        get_latest_per_key(make_df(skewed, DDL), ["key"], ["value", "id"])
    ) == to_multiset(latest_by_key.values())


def test_positions_follow_sort_order_across_partitions(skewed):
    numbered_df = with_position(
        make_df(skewed, DDL), [F.desc("value"), "id"], after=10**12
    )
    sorted_rows = sorted(skewed, key=lambda row: (-row[2], row[1]))
    assert collect_tuples(numbered_df) == [
        (n, *row) for n, row in enumerate(sorted_rows, start=10**12 + 1)
    ]
    assert numbered_df.rdd.getNumPartitions() > 4


def test_positions_are_stable_under_downstream_transformations(skewed):
    numbered_df = with_position(make_df(skewed, DDL), ["id"]).select("position", "id")
    filtered_df = numbered_df.filter(F.col("id").isin(7, 399))
    assert to_multiset(filtered_df.union(filtered_df).coalesce(1)) == to_multiset(
        [(8, 7), (400, 399)] * 2
    )


def test_with_position_handles_empty_input():
    assert with_position(make_df([], DDL), ["id"]).collect() == []


def test_equal_values_share_a_rank(skewed):
    expected = []
    for key, n, value in skewed:
        group = [(-v, i) for k, i, v in skewed if k == key]
        rank = 1 + sum(other < -value for other, _ in group)
        expected.append(
            (key, n, value, rank, sorted(group).index((-value, n)) + 1, len(group))
        )
    assert to_multiset(
        with_rank(make_df(skewed, DDL), ["key"], "value", "id", True)
    ) == to_multiset(expected)


@pytest.mark.parametrize("window_rows", [10, 1_000])
def test_timeline_results_are_independent_of_window_row_limit(
    skewed, monkeypatch, window_rows
):
    monkeypatch.setattr(ordering, "WINDOW_ROWS", window_rows)
    sparse_id = F.when(F.col("id") % 150 == 9, F.col("id"))
    timeline = Timeline.of(make_df(skewed, DDL), ["key"], ["id"])
    result_df = (
        timeline.max_before(rare=sparse_id).sum_before(total=F.col("value")).rows
    )
    expected = []
    for key, n, value in skewed:
        preceding_rows = [row for row in skewed[:n] if row[0] == key]
        sparse_ids = [i for _, i, _ in preceding_rows if i % 150 == 9]
        expected.append(
            (
                key,
                n,
                value,
                max(sparse_ids, default=None),
                sum(r[2] for r in preceding_rows),
            )
        )
    assert to_multiset(result_df) == to_multiset(expected)


def test_unpivot_preserves_null_values():
    wide_df = make_df(
        [("A", 1.0, None)], "line_item string, `2024-12-31` double, `2025-03-31` double"
    )
    expected = [("A", date(2024, 12, 31), 1.0), ("A", date(2025, 3, 31), None)]
    assert to_multiset(unpivot_columns(wide_df)) == to_multiset(expected)
    with pytest.raises(ValueError, match="headed by"):
        unpivot_columns(wide_df.select("line_item"))


def test_stratified_sample_is_exact_uniform_and_deterministic():
    sizes = {"large": 30_001, "round": 200, "single": 1, None: 101}
    strata = [name for name, size in sizes.items() for _ in range(size)]
    rows = list(zip(strata, range(len(strata))))

    def draw_sample(rows, seed=0):
        return to_multiset(
            stratified_sample(
                make_df(rows, "key string, id int"), ["key"], "id", 100, seed
            )
        )

    sample = draw_sample(rows)
    sample_counts = Counter((key, size) for key, _, size in sample)
    assert sample_counts == {
        (key, size): math.ceil(size / 100) for key, size in sizes.items()
    }
    assert 120 < sum(n < 15_000 for _, n, _ in sample) < 180
    assert sample == draw_sample(rows[::-1]) != draw_sample(rows, seed=1)


def test_quantiles_are_group_members_even_beyond_double_precision():
    rng = random.Random(2)
    groups = {
        "spread": [
            Decimal(rng.randrange(-(10**27), 10**27)).scaleb(-6) for _ in range(5_000)
        ],
        "one double": [Decimal(10**27 + n).scaleb(-6) for n in range(3_000)],
        "few": [Decimal(2**53 + n) for n in range(5)],
        None: [Decimal("0.218734")],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.9}
    df = make_df(rows, "key string, value decimal(28,6)")
    results = compute_amount_quantiles(df, ["key"], "value", probabilities).collect()
    assert {row.key: row.n_rows for row in results} == {
        k: len(v) for k, v in groups.items()
    }
    for row in results:
        for name, probability in probabilities.items():
            rank = sorted(groups[row.key]).index(row[name]) + 1
            assert abs(rank - probability * row.n_rows) <= 0.01 * row.n_rows + 1


def test_run_concurrently_raises_after_other_tasks_complete():
    completed = []

    def run_task(name: str) -> None:
        completed.append(int(name))

    with pytest.raises(ValueError):
        run_concurrently({name: partial(run_task, name) for name in ("1", "one", "2")})
    assert sorted(completed) == [1, 2]
