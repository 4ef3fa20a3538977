"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage consumes the full output of the previous stage. All but the last return rows of
``documents`` and pass extra columns through unchanged, regardless of their names. Every stage
processes texts without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.frames import nest_columns, unnest_columns, word_count
from ledgerloom.llm.jaccard_join import drop_near_duplicates
from ledgerloom.llm.language_id import train_language_model
from ledgerloom.llm.mixing import mix_sources, materialize_mix
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.queries import MIX_BUDGET, SOURCE_WEIGHTS, read_table
from ledgerloom.llm.toxicity import TOXICITY_THRESHOLD, train_toxicity_model
from ledgerloom.llm.training import is_held_out
from ledgerloom.runtime.scratch import staged

# Keep a text only if its language is predicted with high confidence and low cross-entropy. Prose in
# a known language takes 2-3 bits per byte; keys, numbers and other languages take 5 or more.
MIN_LANGUAGE_SCORE = 0.9
MAX_BITS_PER_BYTE = 5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table.

    The score depends only on the text, so identical texts get the same result. Null text is scored
    as an empty string.
    """
    model = train_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return docs.filter(model.score("text") < TOXICITY_THRESHOLD)


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents not confidently identified as one of the corpus's labelled languages.

    The prediction depends only on the text, so identical texts get the same result. Null texts,
    empty texts and ties between two languages are dropped. If no document has a ``lang`` label to
    train on, all documents are kept.
    """
    model = train_language_model(docs.filter(~is_held_out()))
    if not model.trees:
        return docs
    prediction = model.identify("text")
    is_known = (prediction.score >= MIN_LANGUAGE_SCORE) & (
        prediction.bits_per_byte < MAX_BITS_PER_BYTE
    )
    return docs.filter(is_known)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, using a Jaccard similarity threshold of 0.8 on five-word shingles.

    Each connected component keeps one row with its smallest id, even if that row is duplicated.
    Rows with no words or a null id are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source's share of words matches its weight.

    A null source is treated as a regular source. Rows with no words are dropped, and duplicate rows
    each get the same number of copies.
    """
    nested_docs = nest_columns(docs, "doc_id", "source")
    plan = mix_sources(nested_docs, word_count("row.text"), SOURCE_WEIGHTS, MIX_BUDGET)
    return unnest_columns(materialize_mix(plan))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document copy into a training sequence, counting its words plus an end token.

    Null or empty text counts as just the end token. Duplicate rows are numbered by ``copy``, and
    ties in length are broken by a hash of the id, which may be null.
    """
    return pack_documents(docs, word_count("text") + 1)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("jaccard_join", deduplicate),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
