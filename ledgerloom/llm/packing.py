"""Pack documents into training sequences of several allowed lengths, using best-fit decreasing.

See Kang and Park, "Algorithms for the Variable Sized Bin Packing Problem" (2003). Pieces are
hash-partitioned into shards of bounded size, and each shard is packed by one task. Every shard has
the same length distribution as the corpus, so this is nearly as efficient as packing globally.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.frames import replicate_rows
from ledgerloom.llm.tasks import ship_library
from ledgerloom.operators.joins import lookup
from ledgerloom.runtime.scratch import pin

PIECES_PER_SHARD = 10_000

_ID_BYTES = 4


def step_cost(capacity: int) -> float:
    """Estimate a sequence's training cost: fixed overhead, per-token cost and attention cost."""
    return 64 + capacity + capacity**2 / 65_536


DEFAULT_COSTS = {
    capacity: step_cost(capacity) for capacity in (512, 1_024, 2_048, 4_096, 8_192)
}


class Packing(NamedTuple):
    """The bin and offset of each piece, and the capacity of each bin."""

    bins: list[int]
    offsets: list[int]
    capacities: list[int]


def pack_best_fit(lengths: Sequence[int], costs: Mapping[int, float]) -> Packing:
    """Assign each piece, in input order, to the bin where it leaves the least free space.

    If no bin fits, open one with the lowest cost per token that is large enough. Finally, resize
    each bin to the cheapest capacity that holds its contents.
    """
    by_unit_cost = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, -capacity)
    )
    by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    bins, offsets, loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    for length in lengths:
        index = bisect_left(open_bins, (length, 0))
        if index < len(open_bins):
            free_space, bin_id = open_bins.pop(index)
        else:
            free_space = next(size for size in by_unit_cost if size >= length)
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    capacities = [next(size for size in by_cost if size >= load) for load in loads]
    return Packing(bins, offsets, capacities)


def pack_documents(
    docs: DataFrame,
    length: Column,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign every token a position in a sequence. ``costs`` is keyed by allowed capacity.

    Only documents longer than the maximum capacity are split, into full pieces and a remainder.
    Returns one row per piece: ``n_tokens`` starting at ``doc_offset`` in document ``doc_id`` are
    placed at ``offset`` in sequence ``sequence_id``, which holds up to ``capacity`` tokens.

    Rows with the same id and length are all packed, and numbered by ``copy``; null is treated as a
    regular id. A row whose length is null or not positive gets one empty piece without a sequence.
    Ties are broken by a hash, so the result depends only on the rows. Other columns are ignored.
    """
    if not costs or min(costs) < 1:
        raise ValueError("at least one capacity is needed, and each must be positive")
    ship_library(docs.sparkSession)
    max_capacity = max(costs)
    length = F.greatest(length.cast("bigint"), F.lit(0))
    piece_counts = pin(
        docs.select(F.col("doc_id").cast("bigint"), length.alias("length"))
        .groupBy("doc_id", "length")
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "per_copy", F.greatest(F.ceil(F.col("length") / max_capacity), F.lit(1))
        )
        .withColumn("n_pieces", F.col("copies") * F.col("per_copy"))
    )
    n_shards = math.ceil(
        (piece_counts.agg(F.sum("n_pieces")).first()[0] or 1) / shard_pieces
    )
    doc_offset = F.col("piece") % F.col("per_copy") * max_capacity
    pieces = replicate_rows(piece_counts, "n_pieces", "piece").select(
        "doc_id",
        F.expr("piece div per_copy").alias("copy"),
        doc_offset.alias("doc_offset"),
        F.least(F.col("length") - doc_offset, F.lit(max_capacity)).alias("n_tokens"),
        F.xxhash64("doc_id", "length", "piece").alias("ticket"),
    )
    return pieces.groupBy(F.pmod("ticket", F.lit(n_shards))).applyInArrow(
        lambda shard: _pack_shard(shard, costs, n_shards),
        "doc_id bigint, copy bigint, doc_offset bigint, n_tokens bigint, "
        "sequence_id bigint, offset bigint, capacity bigint",
    )


def fill_sequences(pieces: DataFrame, tokens: DataFrame, pad_id: int) -> DataFrame:
    """Build the sequences planned by :func:`pack_documents`, padding each to its capacity.

    ``tokens`` has one row per ``doc_id`` with its ``ids`` as little-endian uint32, as read from a
    token store. Returns ``sequence_id``, ``capacity``, ``ids`` in the same encoding, and the start
    ``offsets`` of the pieces. Attention should be masked across these boundaries.
    """
    piece_tokens = F.substr(
        "ids", _ID_BYTES * F.col("doc_offset") + 1, _ID_BYTES * F.col("n_tokens")
    )
    concatenated = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    n_bytes = (_ID_BYTES * F.col("capacity")).cast("int")
    padded = F.rpad(concatenated, n_bytes, F.lit(pad_id.to_bytes(_ID_BYTES, "little")))
    assigned_pieces = pieces.filter(F.col("sequence_id").isNotNull())
    return (
        lookup(
            assigned_pieces, tokens.select("doc_id", "ids"), ["doc_id"], null_safe=True
        )
        .select(
            "sequence_id",
            "capacity",
            F.struct("offset", piece_tokens.alias("ids")).alias("part"),
        )
        .groupBy("sequence_id", "capacity")
        .agg(F.sort_array(F.collect_list("part")).alias("parts"))
        .select(
            "sequence_id",
            "capacity",
            padded.alias("ids"),
            F.expr("parts.offset AS offsets"),
        )
    )


def _pack_shard(shard: pa.Table, costs: Mapping[int, float], n_shards: int) -> pa.Table:
    shard = shard.sort_by([("n_tokens", "descending"), ("ticket", "ascending")])
    lengths = [length for length in shard["n_tokens"].to_pylist() if length]
    bins, offsets, capacities = (
        np.array(field, np.int64) for field in pack_best_fit(lengths, costs)
    )
    assignments = {
        "sequence_id": bins * n_shards + shard["ticket"][0].as_py() % n_shards,
        "offset": offsets,
        "capacity": capacities[bins],
    }
    null_padding = pa.nulls(len(shard) - len(lengths), pa.int64())
    for name, values in assignments.items():
        shard = shard.append_column(
            name, pa.concat_arrays([pa.array(values), null_padding])
        )
    return shard.drop_columns("ticket")
