"""Queries that run the corpus operators on a data directory's tables with default settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.frames import word_count
from ledgerloom.llm.hamming_search import find_nearest_neighbours, binary_quantize
from ledgerloom.llm.jaccard_join import find_similar_documents
from ledgerloom.llm.language_id import train_language_model
from ledgerloom.llm.mixing import mix_sources
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.page_diff import extract_main_text
from ledgerloom.llm.quality_rules import BASE_RULES, COUNT_COLUMNS, apply_quality_rules
from ledgerloom.llm.token_store import TokenStore
from ledgerloom.llm.tokenizing import resolve_tokenizer_path
from ledgerloom.llm.toxicity import TOXICITY_THRESHOLD, train_toxicity_model
from ledgerloom.llm.training import is_held_out
from ledgerloom.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from ledgerloom.runtime.literals import create_literal_df
from ledgerloom.runtime.scratch import pin, new_scratch_path
from ledgerloom.sources.files import Location

# (host, path prefix, verdict)
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
# Weights cycle over the sources in order. The total budget is a multiple of the corpus word count.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

_SMALL_BYTES_PER_CORE = 8 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a data directory.

    Small tables with fewer files than cores are repartitioned to avoid leaving cores idle.
    """
    path = f"{data_dir}/{name}.parquet"
    cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    has_few_files = len(df.inputFiles()) < cores
    if has_few_files and Location(spark, path).size() < cores * _SMALL_BYTES_PER_CORE:
        return df.repartition(cores)
    return df


def url_verdicts(
    spark: SparkSession, data_dir: str, blocked: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL.

    If no rule matches, a page is blocked when its ``url`` is in ``blocked`` after normalization.
    The blocklist defaults to the directory's ``blocked_urls`` table, if it exists.
    """
    rules = create_literal_df(
        spark, {"host": "string", "path": "string", "verdict": "string"}, URL_RULES
    )
    if blocked is None and Location(spark, f"{data_dir}/blocked_urls.parquet").exists():
        blocked = read_table(spark, data_dir, "blocked_urls")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules, blocked).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text by diffing it against its nearest neighbour by URL."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the exact nearest neighbours of every 100th embedding by sign-bit Hamming distance."""
    codes = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), binary_quantize("embedding").alias("code")
    )
    return find_nearest_neighbours(codes, codes.filter(F.col("id") % 100 == 0), k)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard threshold of 0.9."""
    docs = read_table(spark, data_dir, "documents")
    return find_similar_documents(docs, shingle_words=3, threshold=0.9)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the 25% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    prediction = train_language_model(docs.filter(~is_held_out())).identify("text")
    return docs.select(
        "doc_id", is_held_out().alias("held_out"), prediction.alias("guess")
    ).select(
        "doc_id",
        "held_out",
        F.col("guess.lang").alias("lang_pred"),
        "guess.score",
        "guess.bits_per_byte",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of 512 to 8,192 tokens, counting words plus an end token."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), word_count("text") + 1
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample each document up to twice, so that word counts per source follow the source weights."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = pin(docs.select("doc_id", "source", word_count("text").alias("size")))
    return mix_sources(doc_sizes, F.col("size"), SOURCE_WEIGHTS, MIX_BUDGET).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def token_store_round_trip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents as compressed token ids, and read back their offsets and checksums."""
    store = TokenStore(spark, output or new_scratch_path(spark, "tokens"))
    docs = read_table(spark, data_dir, "documents")
    store.write(docs, tokenizer or resolve_tokenizer_path(TOKENIZER), END_OF_DOCUMENT)
    return store.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words, symbols and repetitions, and flag whether it passes all rules."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in BASE_RULES])
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return apply_quality_rules(docs).select(
        "doc_id",
        *COUNT_COLUMNS[:5],
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the 25% holdout set's labels."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score("text").alias("score")
    ).withColumn("predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int"))
