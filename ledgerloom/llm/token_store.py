"""Store a corpus as a single stream of token ids in grammar-compressed shards.

A store is a directory with two Parquet tables, so Spark's commit protocol makes task retries
safe.

``shards`` has a row for each run of consecutive documents: their ids and lengths, and the
:class:`~ledgerloom.llm.grammar.Grammar` of their tokens. A shard's ``offset`` is relative to its
``part``, the output of one task. ``parts`` is written last and records each part's global offset.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.frames import sanitize_text
from ledgerloom.llm.grammar import Grammar
from ledgerloom.llm.tasks import (
    split_balanced_spans,
    lengths_to_offsets,
    ship_library,
    split_text_spans,
)
from ledgerloom.llm.tokenizing import encoder_for

TOKENS_PER_SHARD = 2**19

SHARDS_SCHEMA = (
    "part bigint, offset bigint, n_tokens bigint, first_doc bigint, last_doc bigint, "
    "doc_ids array<bigint>, doc_lengths array<bigint>, "
    "alphabet binary, rules binary, rule_lengths binary, sequence binary"
)
PARTS_SCHEMA = "part bigint, part_start bigint"

_ENCODING_BYTES = 24 * 2**20
# Length of the text prefix in the partition key, which spreads skewed ids (e.g. null) across tasks.
_RANGE_KEY_BYTES = 256
# Rows are large, so Parquet must check its buffer size after every row and keep row groups small.
_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


class TokenStore:
    """A directory-backed store of a corpus's token ids, in ascending order of ``doc_id``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._shards_path = f"{path}/shards"
        self._parts_path = f"{path}/parts"
        ship_library(spark)

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = TOKENS_PER_SHARD,
    ) -> None:
        """Tokenize each ``(doc_id, text)`` in full, append ``end_id``, and create the store.

        The tokenizer file is only needed on the driver. A null or empty text encodes to just
        ``end_id``. Every row is stored: null ids sort first, and duplicate ids are ordered by text.
        Documents are never split, so a shard may exceed ``shard_tokens``. Other columns are ignored.
        """
        definition = self._spark.sparkContext.broadcast(
            Path(tokenizer_path).read_text("utf-8")
        )
        text_prefix = F.substring(F.col("text").cast("binary"), 1, _RANGE_KEY_BYTES)
        shards = (
            docs.select(F.col("doc_id").cast("bigint"), "text")
            .repartitionByRange("doc_id", text_prefix)
            .sortWithinPartitions("doc_id", "text")
            .select(
                F.spark_partition_id().alias("part"),
                "doc_id",
                sanitize_text("text").alias("text"),
            )
            .mapInArrow(
                partial(_encode_shards, definition, end_id, shard_tokens), SHARDS_SCHEMA
            )
        )
        shards.write.options(**_FILE_OPTIONS).parquet(self._shards_path)
        # The unpartitioned window is cheap because there is only one row per task.
        preceding_parts = Window.orderBy("part").rowsBetween(
            Window.unboundedPreceding, -1
        )
        part_sizes = (
            self.shards().groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
        )
        part_start = F.zeroifnull(F.sum("n_tokens").over(preceding_parts))
        part_sizes.select("part", part_start.alias("part_start")).write.parquet(
            self._parts_path
        )

    def shards(self) -> DataFrame:
        """Read the shards table without decoding it."""
        return self._spark.read.schema(SHARDS_SCHEMA).parquet(self._shards_path)

    def read(self, doc_ids: range | None = None) -> DataFrame:
        """Read ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids`` (little-endian uint32).

        If a range of ``doc_ids`` is given, shards outside it are pruned from the scan, and only the
        requested documents are decoded.
        """
        shards = self.shards()
        if doc_ids is not None:
            if doc_ids.step != 1:
                raise ValueError("the ids must be consecutive")
            shards = shards.filter(
                (F.col("last_doc") >= doc_ids.start)
                & (F.col("first_doc") < doc_ids.stop)
            )
        parts = self._spark.read.schema(PARTS_SCHEMA).parquet(self._parts_path)
        return shards.join(F.broadcast(parts), "part").mapInArrow(
            partial(_decode_shards, doc_ids),
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )


def _encode_shards(
    definition: Broadcast,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for batch in batches:
        for span_start, span_end in split_text_spans(batch["text"], _ENCODING_BYTES):
            docs = batch[span_start:span_end]
            encoded = encoder_for(definition.value).encode(docs["text"])
            lengths = encoded.value_lengths().to_numpy()
            for start, end in split_balanced_spans(lengths + 1, shard_tokens):
                doc_ends = np.cumsum(lengths[start:end])
                token_ids = np.insert(
                    encoded[start:end].flatten().to_numpy(), doc_ends, end_id
                )
                yield _build_shard(
                    docs[start:end], lengths[start:end] + 1, token_ids, offset
                )
                offset += len(token_ids)


def _build_shard(
    docs: pa.RecordBatch, lengths: np.ndarray, token_ids: np.ndarray, offset: int
) -> pa.RecordBatch:
    non_null_doc_ids = docs["doc_id"].drop_null().to_pylist() or [None]
    scalar_fields = {
        "part": docs["part"][0].as_py(),
        "offset": offset,
        "n_tokens": len(token_ids),
        "first_doc": non_null_doc_ids[0],
        "last_doc": non_null_doc_ids[-1],
    }
    array_fields = {
        "doc_ids": docs["doc_id"].to_pylist(),
        "doc_lengths": lengths.tolist(),
    }
    return pa.record_batch(
        {name: pa.array([value], pa.int64()) for name, value in scalar_fields.items()}
        | {
            name: pa.array([value], pa.list_(pa.int64()))
            for name, value in array_fields.items()
        }
        | {
            name: pa.array([value])
            for name, value in Grammar.of(token_ids).to_bytes().items()
        }
    )


def _decode_shards(
    doc_ids: range | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            [shard] = batch.slice(row_index, 1).to_pylist()
            matching_indices = [
                index
                for index, doc_id in enumerate(shard["doc_ids"])
                if doc_ids is None or (doc_id is not None and doc_id in doc_ids)
            ]
            if matching_indices:
                yield _extract_documents(
                    shard, matching_indices[0], matching_indices[-1] + 1
                )


def _extract_documents(shard: dict, start: int, end: int) -> pa.RecordBatch:
    offsets = lengths_to_offsets(shard["doc_lengths"])[start : end + 1]
    token_ids = Grammar.from_bytes(shard).decode(offsets[0], offsets[-1])
    byte_offsets = (token_ids.itemsize * (offsets - offsets[0])).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
    return pa.record_batch(
        {
            "doc_id": pa.array(shard["doc_ids"][start:end], pa.int64()),
            "start": shard["part_start"] + shard["offset"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": pa.Array.from_buffers(pa.binary(), end - start, buffers),
        }
    )
