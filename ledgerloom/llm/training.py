"""Sample labeled documents for classifier training."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.frames import get_shuffle_partitions, sanitize_text
from ledgerloom.operators.joins import lookup
from ledgerloom.runtime.scratch import pin

MAX_LABELS = 1_000

_HASH_RANGE = 2**53


class TrainingSample(NamedTuple):
    """Sampled ``(doc_id, label, text)`` rows and the document count per label before sampling."""

    rows: DataFrame
    population: dict


def is_held_out(doc_id: str = "doc_id", fold: int = 2, folds: int = 4) -> Column:
    """Return whether a document is in the holdout fold. Null ids are never held out."""
    return (F.crc32(F.col(doc_id).cast("string")) % folds).eqNullSafe(fold)


def draw_training_sample(
    docs: DataFrame, labels: DataFrame, per_label: int
) -> TrainingSample:
    """Draw a stratified sample of at most ``per_label`` full texts per label.

    ``labels`` has columns ``doc_id`` and ``label``. The ids with the lowest hashes are selected, so
    sampling is uniform and deterministic. Ids are selected before any text is read, and only the
    sampled texts are shuffled. Rows with a null id or label are ignored, and duplicate ids resolve
    to ``max(text)``.
    """
    labels = labels.select(F.col("doc_id").cast("bigint"), "label").dropna().distinct()
    label_counts = dict(labels.groupBy("label").count().limit(MAX_LABELS + 1).collect())
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"a classifier takes at most {MAX_LABELS} different labels")

    # Downsample to just above the quota first so a frequent label can't skew one window partition.
    presample_size = per_label + 10 * math.sqrt(per_label) + 50
    id_hash = F.pmod(F.xxhash64("doc_id"), F.lit(_HASH_RANGE))
    fractions = F.broadcast(
        labels.groupBy("label").agg((presample_size / F.count("*")).alias("share"))
    )
    row_num = F.row_number().over(
        Window.partitionBy("label").orderBy(id_hash, "doc_id")
    )
    sampled_ids = (
        labels.join(fractions, "label")
        .filter(id_hash < F.col("share") * _HASH_RANGE)
        .select("doc_id", "label", row_num.alias("place"))
        .filter(F.col("place") <= per_label)
    )
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sample = (
        lookup(texts, sampled_ids, ["doc_id"], table_rows=per_label * len(label_counts))
        .groupBy("doc_id", "label")
        .agg(sanitize_text(F.max("text")).alias("text"))
    )
    return TrainingSample(
        pin(sample.repartition(get_shuffle_partitions(docs), "doc_id")), label_counts
    )
