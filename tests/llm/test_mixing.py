import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import mixing
from ledgerloom.llm.mixing import allocate_capped_shares, mix_sources, materialize_mix
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, make_df

DOCS_SCHEMA = "doc_id bigint, source string, n bigint"


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(10)
    sources = ["hot"] * 3 + ["B", "a", "é", None]
    sizes = [int(rng.lognormvariate(4, 1.3)) + 1 for _ in range(3_000)]
    return make_df(
        [(n, rng.choice(sources), size) for n, size in enumerate(sizes)], DOCS_SCHEMA
    )


def test_redistributes_excess_until_all_shares_are_within_caps():
    shares = allocate_capped_shares(
        100, np.array([5.0, 2, 1, 1, 0]), np.array([10, 30, 90, 90, 90])
    )
    assert list(shares) == [10, 30, 30, 30, 0]
    assert list(allocate_capped_shares(100, np.ones(2), np.array([3, 0]))) == [3, 0]


def test_exponentially_tilted_rates_and_copy_counts_meet_targets(docs, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_DOCUMENTS", 500)
    mix_df = mix_sources(docs, F.col("n"), (5, 2, 1), budget=1.1)
    mix_pdf = mix_df.toArrow().to_pandas().fillna({"source": "\N{BANK}"})
    sizes = mix_pdf.groupby("source").n.sum()
    targets = allocate_capped_shares(
        1.1 * sizes.sum(), np.array([5.0, 2, 1, 5, 2]), 2 * sizes.to_numpy()
    )
    for (_, group), size, target in zip(
        mix_pdf.groupby("source"), sizes, targets, strict=True
    ):
        assert set(group.source_size) == {
            size
        } and group.target.to_numpy() == pytest.approx(target)
        assert group.rate @ group.n == pytest.approx(target, rel=1e-5)
        assert group.taken.sum() == pytest.approx(target, rel=2e-3)
        tilts = (np.log(group.rate) / group.n)[group.rate < 2].to_numpy()
        assert tilts == pytest.approx(tilts[::-1])
    assert (mix_pdf.copies - mix_pdf.rate).abs().max() < 1 and set(mix_pdf.copies) == {
        0,
        1,
        2,
    }
    assert to_multiset(
        mix_sources(docs.repartition(5), F.col("n"), (5, 2, 1), budget=1.1)
    ) == to_multiset(mix_df)


def test_supports_keep_lengths_and_weights_by_source_name(docs):
    mix_df = mix_sources(
        docs, F.col("n"), {"hot": 3, None: 1}, budget=0.2, keep_lengths=True
    )
    mix_pdf = mix_df.toArrow().to_pandas()
    hot_pdf = mix_pdf[mix_pdf.source == "hot"]
    assert hot_pdf.rate.to_numpy() == pytest.approx(
        0.15 * mix_pdf.n.sum() / hot_pdf.n.sum(), rel=1e-5
    )
    assert mix_pdf[mix_pdf.source == "a"].copies.sum() == 0


def test_handles_edge_case_rows():
    rows = [(1, "a", None), (2, "a", -1), (None, "b", 4), (4, None, 3), (4, None, 3)]
    docs_df = with_conflicting_columns(
        make_df([*rows, (5, "c", 10**12)], DOCS_SCHEMA), "size copies tokens tilt"
    )
    mix_df = mix_sources(docs_df, F.col("n"), [1], budget=5)
    assert to_multiset(
        materialize_mix(mix_df).select("doc_id", "source_size", "taken", "tilt")
    ) == to_multiset(
        [(None, 4, 8, "own"), *[(4, 6, 6, "own")] * 2, (5, 10**12, 2 * 10**12, "own")]
        * 2
    )
    assert to_multiset(
        mix_df.where("source = 'a'").select("size", "target", "copies")
    ) == {(0, 0, 0): 2}
    assert mix_sources(make_df([], DOCS_SCHEMA), F.col("n"), [1]).collect() == []


@pytest.mark.parametrize("budget", [1e-9, 1.999999])
def test_newton_converges_on_extreme_sizes_and_targets(budget):
    docs_df = make_df([(n, "a", 10**n) for n in range(10)], DOCS_SCHEMA)
    expected_size_df = mix_sources(docs_df, F.col("n"), [1], budget).agg(
        F.sum(F.col("rate") * F.col("n"))
    )
    assert expected_size_df.first()[0] == pytest.approx(
        budget * 1_111_111_111, rel=1e-5
    )
