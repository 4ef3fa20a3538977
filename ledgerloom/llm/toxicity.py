"""Score toxicity with a linear softmax classifier over mean-pooled subword embeddings.

See Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Each text is a bag of
its words' character n-grams, so a misspelled word shares most of its embeddings with the correct
spelling.

Executors compute each subword's document frequency per label, and only the most discriminative
subwords get an embedding. The rest are treated as zero vectors. This limits overfitting on small
samples and bounds the size of the training matrix regardless of text length.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.frames import sanitize_text
from ledgerloom.llm.tasks import (
    GOLDEN_RATIO_64,
    distinct,
    releasing_memory,
    ship_library,
    split_text_spans,
)
from ledgerloom.llm.training import draw_training_sample
from ledgerloom.runtime.scratch import pin

# Minimum score to classify a text as toxic. False negatives cost more than false positives.
TOXICITY_THRESHOLD = 0.3
# Subwords range from three characters to this length, including any word boundary markers.
MAX_SUBWORD_LENGTH = 7
BUCKET_BITS = 22

_EPOCHS = 300
_LEARNING_RATE = 0.03
_WEIGHT_DECAY = 0.3
# Relative subword frequencies are tiny, so they are scaled by this factor for training.
_SHARE_UNIT = 1_000
_TRAINING_BYTES = 2**18
_SCORING_BYTES = 2**21


@dataclass(frozen=True)
class ToxicityModel:
    """Embeddings for the subword buckets in ``vocabulary``, plus a clean/toxic softmax layer."""

    vocabulary: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, based solely on its full content.

        Null texts and texts without words have no subwords, so they are scored by the bias alone.
        """
        spark = SparkSession.active()
        ship_library(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(broadcast_model.value.score_batch(texts))

        return toxicity(sanitize_text(text))

    @releasing_memory()
    def score_batch(self, texts: pa.Array) -> np.ndarray:
        """Compute :meth:`score` for an in-memory batch of texts.

        Mean pooling and the output layer are both linear, so embeddings are projected up front and
        each distinct word is split into subwords only once.
        """
        subword_logits = np.append(self.embeddings @ np.diff(self.weights)[:, 0], 0)
        vocab_index = _build_vocabulary_index(self.vocabulary)
        logits = np.full(len(texts), np.diff(self.bias)[0], np.float64)
        for start, end in split_text_spans(texts, _SCORING_BYTES):
            split = pc.ascii_split_whitespace(texts[start:end])
            words = split.flatten().dictionary_encode()
            parent_idx, buckets = hash_subwords(words.dictionary)
            text_idx, word_idx = (
                split.value_parent_indices().to_numpy(),
                words.indices.to_numpy(),
            )
            total, count = (
                np.bincount(text_idx, per_word[word_idx], end - start)
                for per_word in (
                    np.bincount(
                        parent_idx,
                        subword_logits[vocab_index[buckets]],
                        len(words.dictionary),
                    ),
                    np.bincount(parent_idx, minlength=len(words.dictionary)),
                )
            )
            logits[start:end] += total / np.maximum(count, 1)
        return _sigmoid(logits)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    per_label: int = 4_000,
    vocabulary_size: int = 2_048,
    dimensions: int = 16,
) -> ToxicityModel:
    """Train on the ``text`` of at most ``per_label`` documents per class (clean and toxic).

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). Other values, null ids and labels with
    no matching document are ignored, and conflicting labels resolve to toxic. Rows are deduplicated
    and extra columns are ignored. The sample is reweighted to the original class distribution.
    If either class is missing, the model returns a constant score: near 1 if every label is toxic,
    otherwise near 0.
    """
    ship_library(docs.sparkSession)
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample, label_counts = draw_training_sample(docs, pin(valid_labels), per_label)
    if len(label_counts) < 2:
        bias = np.array([0.0, 10.0 if 1 in label_counts else -10.0])
        empty_vectors = np.zeros((0, dimensions))
        return ToxicityModel(
            np.zeros(0, np.int32), empty_vectors, np.zeros((dimensions, 2)), bias
        )

    vocabulary, prior_scales = _choose_vocabulary(sample, vocabulary_size)
    scales = (_SHARE_UNIT * prior_scales).astype(np.float32)
    bags = sample.mapInArrow(
        partial(_build_subword_bags, vocabulary),
        "doc_id bigint, label int, shares binary",
    )
    bags = bags.toArrow()
    order = np.argsort(bags["doc_id"].to_numpy())
    freqs = np.stack(
        [np.frombuffer(bags["shares"][row].as_buffer(), np.float16) for row in order]
    )
    is_toxic = bags["label"].to_numpy()[order]
    class_priors = np.array([label_counts[0], label_counts[1]]) / sum(
        label_counts.values()
    )
    sample_weights = (class_priors / np.bincount(is_toxic))[is_toxic]
    embeddings, weights, bias = _fit(
        freqs * scales, is_toxic, sample_weights, dimensions
    )
    return ToxicityModel(vocabulary, embeddings * scales[:, None], weights, bias)


def hash_subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the source text index and hash bucket of every subword in ``texts``."""
    joined = " ".join(["", *texts.to_pylist(), " " * MAX_SUBWORD_LENGTH])
    characters = _build_case_folding_table()[
        np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ]
    lengths = np.asarray(pc.utf8_length(texts)) + 1
    char_to_text = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    starts = np.flatnonzero(characters[1:])
    hashes = (
        (characters[starts] + np.uint64(1)) * GOLDEN_RATIO_64 + characters[starts + 1]
    ) * GOLDEN_RATIO_64
    text_idx, buckets = [], []
    for offset in range(2, MAX_SUBWORD_LENGTH):
        next_chars = characters[starts + offset]
        hashes = (hashes + next_chars) * GOLDEN_RATIO_64
        text_idx.append(char_to_text[starts])
        buckets.append((hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
        active_idx = np.flatnonzero(next_chars)
        starts = starts[active_idx]
        hashes = hashes[active_idx]
    return np.concatenate(text_idx), np.concatenate(buckets)


@cache
def _build_case_folding_table() -> np.ndarray:
    """Map each code point to its lowercase form, or to 0 if it is not a letter, mark or number."""
    folded = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    # Code points beyond the first two Unicode planes are treated as ideographs and left unchanged.
    folded[:0x20000] = [
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
        for character in map(chr, range(0x20000))
    ]
    return folded


def _build_vocabulary_index(vocabulary: np.ndarray) -> np.ndarray:
    """Map each bucket to its vocabulary index, or to ``len(vocabulary)`` if out of vocabulary."""
    vocab_index = np.full(
        2**BUCKET_BITS, len(vocabulary), np.min_scalar_type(len(vocabulary))
    )
    vocab_index[vocabulary] = np.arange(len(vocabulary))
    return vocab_index


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the two-class softmax probability from the difference between the class logits."""
    return (1 + np.tanh(logits / 2)) / 2


def _choose_vocabulary(sample: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``size`` buckets by G-test against the label, and their prior scales.

    The prior allows a larger embedding for buckets with a higher G-statistic and a higher fraction
    of toxic documents. Toxicity depends on what a text contains, so the absence of a benign subword
    should carry little weight.
    """
    counts = pin(
        sample.mapInArrow(
            _count_document_frequencies, "bucket int, clean bigint, toxic bigint"
        )
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    totals = counts.agg(
        *[F.zeroifnull(F.sum(label)) + 1 for label in ("clean", "toxic")]
    ).first()
    doc_freq = F.col("clean") + F.col("toxic")
    g_statistic = sum(
        F.zeroifnull(
            2 * F.col(label) * F.log(F.col(label) / (doc_freq * (total / sum(totals))))
        )
        for label, total in zip(("clean", "toxic"), totals)
    )
    top_buckets = (
        counts.withColumns(
            {"evidence": F.abs(g_statistic), "purity": F.col("toxic") / (doc_freq + 1)}
        )
        .orderBy(F.desc("evidence"), "bucket")
        .limit(size)
        .toArrow()
    )
    g_scores = top_buckets["evidence"].to_numpy()
    purity = top_buckets["purity"].to_numpy()
    return top_buckets["bucket"].to_numpy(), purity * np.sqrt(
        g_scores / g_scores.max(initial=1)
    )


def _iter_sample_subwords(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    with releasing_memory():
        for batch in batches:
            for start, end in split_text_spans(batch["text"], _TRAINING_BYTES):
                text_idx, buckets = hash_subwords(batch["text"][start:end])
                yield batch[start:end], text_idx.astype(np.int64), buckets


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, text_idx, buckets in _iter_sample_subwords(batches):
        buckets, text_idx = np.divmod(
            distinct(buckets * np.int64(len(batch)) + text_idx), len(batch)
        )
        unique_buckets, inverse, counts = np.unique(
            buckets, return_inverse=True, return_counts=True
        )
        n_toxic = np.bincount(
            inverse[batch["label"].to_numpy()[text_idx] == 1],
            minlength=len(unique_buckets),
        )
        yield pa.record_batch(
            {
                "bucket": unique_buckets.astype(np.int32),
                "clean": counts - n_toxic,
                "toxic": n_toxic,
            }
        )


def _build_subword_bags(
    vocabulary: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's relative subword frequencies over the vocabulary buckets."""
    vocab_index = _build_vocabulary_index(vocabulary)
    width = len(vocabulary) + 1
    for batch, text_idx, buckets in _iter_sample_subwords(batches):
        counts = np.bincount(
            text_idx * width + vocab_index[buckets], minlength=len(batch) * width
        )
        counts = counts.reshape(len(batch), width)
        freqs = counts[:, :-1] / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        packed = pa.array(
            [row.tobytes() for row in freqs.astype(np.float16)], pa.binary()
        )
        yield batch.select(["doc_id", "label"]).append_column("shares", packed)


def _fit(
    features: np.ndarray,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    dimensions: int,
) -> list[np.ndarray]:
    """Jointly train the embeddings, output weights and bias with Adam on cross-entropy loss."""
    rng = np.random.default_rng(0)
    embeddings = rng.normal(0, 0.01, (features.shape[1], dimensions))
    weights = rng.normal(0, dimensions**-0.5, (dimensions, 2))
    parameters = [embeddings, weights, bias := np.zeros(2)]
    first_moments, second_moments = (
        [np.zeros_like(p) for p in parameters] for _ in range(2)
    )
    decay = _WEIGHT_DECAY / len(features)
    class_signs = np.array([-1.0, 1.0])
    for step in range(1, _EPOCHS + 1):
        logits = (
            features @ (embeddings @ weights @ class_signs).astype(np.float32)
            + bias @ class_signs
        )
        errors = (_sigmoid(logits) - is_toxic) * sample_weights
        subword_grads = np.outer(errors.astype(np.float32) @ features, class_signs)
        gradients = (
            subword_grads @ weights.T + decay * embeddings,
            embeddings.T @ subword_grads + decay * weights,
            errors.sum() * class_signs,
        )
        for param, gradient, m, v in zip(
            parameters, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            denominator = np.sqrt(v / (1 - 0.99**step)) + 1e-9
            param -= _LEARNING_RATE * m / (1 - 0.9**step) / denominator
    return parameters
