import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.packing import (
    DEFAULT_COSTS,
    pack_best_fit,
    fill_sequences,
    pack_documents,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, make_df

DOCS_SCHEMA = "doc_id bigint, n bigint"


def test_best_fit_uses_cheapest_capacity_then_shrinks_bins():
    packing = pack_best_fit([15, 7, 6, 4, 3, 2, 2, 2], {4: 6, 10: 10, 20: 30})
    assert packing.bins == [0, 1, 2, 2, 1, 0, 0, 3]
    assert packing.offsets == [0, 0, 0, 6, 7, 15, 17, 0]
    assert packing.capacities == [20, 10, 10, 4]


def test_packs_each_token_exactly_once_with_little_padding():
    rng = random.Random(9)
    rows = [(n, int(rng.lognormvariate(6, 1.2)) + 1) for n in range(4_000)]
    docs_df = make_df(rows, DOCS_SCHEMA)
    chunks = pack_documents(docs_df, F.col("n"), shard_pieces=1_000).collect()
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    capacities = {}
    for chunk in sorted(chunks, key=lambda chunk: chunk.doc_offset):
        assert (
            chunk.doc_offset == doc_lengths[chunk.doc_id]
            and chunk.doc_offset % 8_192 == 0
        )
        doc_lengths[chunk.doc_id] += chunk.n_tokens
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        assert chunk.capacity == capacities.setdefault(
            chunk.sequence_id, chunk.capacity
        )
        sequence_lengths[chunk.sequence_id] += chunk.n_tokens
    assert doc_lengths == dict(rows)
    for sequence_id, length in sequence_lengths.items():
        assert capacities[sequence_id] == min(
            size for size in DEFAULT_COSTS if size >= length
        )
    assert sum(sequence_lengths.values()) > 0.99 * sum(capacities.values())
    assert to_multiset(
        pack_documents(docs_df.repartition(5), F.col("n"), shard_pieces=1_000)
    ) == to_multiset(chunks)


def test_handles_edge_case_rows():
    rows = [(1, None), (2, 0), (3, -4), (None, 3), (5, 25), *[(6, 5)] * 12_000]
    docs_df = with_conflicting_columns(
        make_df(rows, DOCS_SCHEMA), "length copy piece ticket offset"
    )
    chunks_df = pack_documents(docs_df, F.col("n"), {10: 1})
    assert to_multiset(
        chunks_df.select("doc_id", "copy", "doc_offset", "n_tokens", "capacity")
    ) == to_multiset(
        [(n, 0, 0, 0, None) for n in (1, 2, 3)]
        + [
            (None, 0, 0, 3, 10),
            (5, 0, 0, 10, 10),
            (5, 0, 10, 10, 10),
            (5, 0, 20, 5, 10),
        ]
        + [(6, copy, 0, 5, 10) for copy in range(12_000)]
    )
    assert pack_documents(make_df([], DOCS_SCHEMA), F.col("n")).collect() == []


def test_fill_sequences_concatenates_chunks_and_pads():
    ids_by_doc = {1: [11, 12, 13, 14, 15], 2: [21, 22], 3: []}
    rows = [
        (doc_id, len(ids), np.array(ids, "<u4").tobytes())
        for doc_id, ids in ids_by_doc.items()
    ]
    tokens_df = make_df(rows, f"{DOCS_SCHEMA}, ids binary")
    sequences_df = fill_sequences(
        pack_documents(tokens_df, F.col("n"), {4: 1}), tokens_df, pad_id=70_000
    )
    sequences = [
        (list(np.frombuffer(row.ids, "<u4")), row.offsets)
        for row in sequences_df.collect()
    ]
    assert sorted(sequences) == [
        ([11, 12, 13, 14], [0]),
        ([21, 22, 15, 70_000], [0, 2]),
    ]


def test_requires_at_least_one_capacity():
    with pytest.raises(ValueError, match="capacity"):
        pack_documents(make_df([], DOCS_SCHEMA), F.col("n"), {})
