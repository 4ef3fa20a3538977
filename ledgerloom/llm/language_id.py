"""Identify languages using prediction by partial matching (PPM).

Each language has a tree of byte contexts, trained once and then frozen. A text is assigned to the
language whose tree encodes it in the fewest bits. Escapes follow method C with exclusions; see
Moffat, "Implementing the PPM Data Compression Scheme" (1990).

An n-gram is a byte and its preceding bytes, packed big-endian into one integer. Dropping its least
significant byte gives its context, and dropping its most significant gives its parent in the tree.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.frames import sanitize_text
from ledgerloom.llm.tasks import (
    find,
    lengths_to_offsets,
    releasing_memory,
    find_run_starts,
    ship_library,
)
from ledgerloom.llm.training import draw_training_sample

UNDETERMINED = "und"
MAX_ORDER = 6

_WINDOW_BYTES = 2**19
# Code lengths are summed as integer multiples of this, so totals are independent of batching.
_BIT_COST_RESOLUTION = 2.0**-24


class _ContextTreeLevel(NamedTuple):
    """The nodes at one depth, with the bit cost of each known n-gram and each context's escape."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """Immutable PPM statistics for one language, ordered from the empty context to the longest."""

    levels: tuple[_ContextTreeLevel, ...]

    @classmethod
    def of(
        cls, longest_ngrams: np.ndarray, occurrences: np.ndarray, order: int
    ) -> "ContextTree":
        """Build the tree from the counts of the n-grams with ``order`` bytes of context.

        After an escape, bytes seen in the longer context are excluded from its parent. Their
        probability mass in the parent is fixed, so the saving is precomputed into the escape cost.
        """
        levels, parent_probs = [], None
        for depth in range(order + 1):
            ngrams, inverse = np.unique(
                _ngram_suffix(longest_ngrams, depth + 1), return_inverse=True
            )
            counts = np.bincount(inverse, occurrences)
            starts = find_run_starts(ngrams >> 8)
            n_symbols = np.diff(starts, append=len(ngrams))
            totals = np.add.reduceat(counts, starts) + n_symbols
            if levels:
                parents = np.searchsorted(
                    levels[-1].grams, _ngram_suffix(ngrams, depth)
                )
                excluded_mass = np.add.reduceat(parent_probs[parents], starts)
            else:
                excluded_mass = n_symbols / 256
            parent_probs = counts / np.repeat(totals, n_symbols)
            escape_bits = -np.log2(n_symbols / totals / (1 - excluded_mass))
            levels.append(
                _ContextTreeLevel(
                    ngrams, -np.log2(parent_probs), ngrams[starts] >> 8, escape_bits
                )
            )
        return cls(tuple(levels))

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of each n-gram's last byte."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth, level in reversed(list(enumerate(self.levels))):
            suffixes = _ngram_suffix(ngrams[pending], depth + 1)
            is_known, indices = find(level.grams, suffixes)
            bits[pending[is_known]] += level.gram_bits[indices]
            pending = pending[~is_known]
            has_context, indices = find(level.contexts, suffixes[~is_known] >> 8)
            bits[pending[has_context]] += level.escape_bits[indices]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language. Build it with :func:`train_language_model`."""

    trees: dict[str, ContextTree]
    order: int

    def identify(self, text: Column | str) -> Column:
        """Return a struct of ``lang``, ``score`` and ``bits_per_byte``, using only the full text.

        The score is the language's posterior probability under a uniform prior, and ties go to the
        first language by name. A high ``bits_per_byte`` means that no language fits. Null texts and
        texts without letters get ``und`` with a score of 0, as do all texts if the model is empty.
        """
        spark = SparkSession.active()
        ship_library(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @F.arrow_udf("lang string, score double, bits_per_byte double")
        def identify_language(texts: pa.Array) -> pa.Array:
            return broadcast_model.value.identify_batch(texts)

        return identify_language(sanitize_text(text))

    @releasing_memory()
    def identify_batch(self, texts: pa.Array) -> pa.StructArray:
        """Compute the result of :meth:`identify` for an in-memory batch of texts."""
        is_unknown = ~np.asarray(pc.match_substring_regex(texts, r"\pL")) | (
            not self.trees
        )
        bits = self.code_lengths(texts) if self.trees else np.zeros((len(texts), 1))
        min_bits = bits.min(axis=1)
        languages = pa.array([*self.trees, UNDETERMINED])
        fields = {
            "lang": languages.take(
                np.where(is_unknown, len(self.trees), bits.argmin(axis=1))
            ),
            "score": np.where(
                is_unknown, 0, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            ),
            "bits_per_byte": pa.array(
                min_bits / np.maximum(pc.binary_length(texts), 1), mask=is_unknown
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length, in bits, of each text (row) in each language (column)."""
        totals = np.zeros((len(texts), len(self.trees)), np.int64)
        for text_indices, ngrams in _iter_ngram_windows(texts, self.order):
            starts = find_run_starts(text_indices)
            inverse, distinct_ngrams = pd.factorize(ngrams, sort=True, size_hint=2**16)
            for lang_index, tree in enumerate(self.trees.values()):
                costs = np.rint(
                    tree.bits(distinct_ngrams) / _BIT_COST_RESOLUTION
                ).astype(np.int64)
                totals[text_indices[starts], lang_index] += np.add.reduceat(
                    costs[inverse], starts
                )
        return totals * _BIT_COST_RESOLUTION


def train_language_model(
    docs: DataFrame, order: int = 4, max_docs_per_language: int = 1_000
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using up to ``max_docs_per_language`` documents per language.

    ``order`` is the maximum context length in bytes. Executors count the n-grams, and only the
    counts are collected to the driver. Rows with a null ``doc_id`` or ``lang``, or an empty text,
    are skipped. Duplicate rows count once, and other columns are ignored.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 0 and {MAX_ORDER}")
    ship_library(docs.sparkSession)
    labels = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    counts = (
        draw_training_sample(docs, labels, max_docs_per_language)
        .rows.mapInArrow(
            partial(_count_ngrams, order), "label string, gram bigint, n bigint"
        )
        .groupBy("label", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    trees = {}
    for language in sorted(counts["label"].unique().to_pylist()):
        lang_counts = counts.filter(pc.field("label") == language)
        trees[language] = ContextTree.of(
            lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy(), order
        )
    return LanguageModel(trees, order)


def _ngram_suffix(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & (256**n_bytes - 1)


def _iter_ngram_windows(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and n-gram for each byte of the lowercased texts, one window at a time.

    Each text is left-padded with spaces to provide its initial context.
    """
    lowercased = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    offsets = lengths_to_offsets([len(text) + order for text in lowercased])
    data = (b" " * order).join([b" " * 7, *lowercased])
    sliding_view = np.ndarray(offsets[-1], ">i8", data, strides=1)
    for start in range(0, offsets[-1], _WINDOW_BYTES):
        end = min(start + _WINDOW_BYTES, offsets[-1])
        lengths = np.diff(offsets.clip(start, end))
        text_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        pad_indices = (offsets[:-1, None] + np.arange(order)).ravel()
        is_text = np.ones(end - start, bool)
        is_text[pad_indices[(start <= pad_indices) & (pad_indices < end)] - start] = (
            False
        )
        yield text_indices[is_text], _ngram_suffix(sliding_view[start:end], order + 1)[
            is_text
        ]


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["label"].unique():
            texts = batch["text"].filter(pc.equal(batch["label"], language))
            for _, ngrams in _iter_ngram_windows(texts, order):
                distinct_ngrams, counts = np.unique(ngrams, return_counts=True)
                labels = pa.repeat(language, len(distinct_ngrams))
                yield pa.record_batch(
                    {"label": labels, "gram": distinct_ngrams, "n": counts}
                )
