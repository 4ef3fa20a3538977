"""Detect equivalent line item names: spelling variants, typos and synonyms."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.names import spelling_key
from ledgerloom.operators.filters import filter_by_keys, sift
from ledgerloom.operators.joins import lookup, self_join_pairs
from ledgerloom.operators.ordering import get_latest_per_key
from ledgerloom.operators.slices import ROWS_PER_SLICE, deal
from ledgerloom.runtime.scratch import pin
from ledgerloom.schema import FACT_KEY, ITEM_KEY, STATEMENT_KEY

_ITEM_PAIR_KEY = ("statement_type", "item_a", "item_b")


def _count_name_usage(facts: DataFrame) -> DataFrame:
    return facts.groupBy("line_item").agg(
        F.count("*").alias("n_facts"), F.count_distinct("ticker").alias("n_companies")
    )


def build_standard_name_mapping(facts: DataFrame, core_metrics: DataFrame) -> DataFrame:
    """Map names that differ only in case or whitespace to a standard name.

    Uses the core metric's spelling if there is one, otherwise the one used by the most companies.
    """
    key = spelling_key(F.col("line_item")).alias("key")
    names = _count_name_usage(facts).select("line_item", "n_companies", key)
    candidates = names.withColumn("is_core", F.lit(False)).unionByName(
        core_metrics.select("line_item", key, F.lit(True).alias("is_core")),
        allowMissingColumns=True,
    )
    precedence = F.struct(~F.col("is_core"), -F.col("n_companies"), "line_item")
    standard_names = candidates.groupBy("key").agg(
        F.min_by("line_item", precedence).alias("standard_name"),
        F.max("is_core").alias("is_core"),
    )
    return lookup(names, standard_names, ["key"]).drop("key")


def normalize_core_metric_names(facts: DataFrame, core_metrics: DataFrame) -> DataFrame:
    """Return core metric facts with spelling variants normalized to the names reports expect.

    If a statement has several spellings of a metric, deduplicate by preferring a non-null value,
    then an exact name match, then the most recently stored fact.
    """
    standard_names = core_metrics.groupBy(
        spelling_key(F.col("line_item")).alias("key")
    ).agg(F.min("line_item").alias("standard_name"))
    names = (
        facts.select("line_item")
        .distinct()
        .withColumn("key", spelling_key(F.col("line_item")))
    )
    mapping = pin(lookup(names, standard_names, ["key"]))
    matched = filter_by_keys(facts, mapping, "line_item")
    renamed = lookup(
        matched, mapping, ["line_item"], table_rows=mapping.count()
    ).withColumns(
        {
            "is_reported": F.col("value").isNotNull(),
            "is_exact": F.col("line_item") == F.col("standard_name"),
            "line_item": F.col("standard_name"),
        }
    )
    return get_latest_per_key(
        renamed, FACT_KEY, ["is_reported", "is_exact", "id"]
    ).select(*facts.columns)


def find_near_miss_names(
    facts: DataFrame, core_metrics: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Find non-core names within ``max_distance`` edits of a core metric name, ignoring case.

    An edit changes the length by at most one, so only names of similar length are compared.
    Usage counts are computed only for the matching names.
    """
    names = (
        facts.select("line_item")
        .distinct()
        .join(core_metrics, "line_item", "left_anti")
        .withColumn("length", F.char_length(F.lower("line_item")))
    )
    length = F.char_length(F.lower("line_item"))
    targets = core_metrics.select(
        F.col("line_item").alias("core_item"),
        F.explode(F.sequence(length - max_distance, length + max_distance)).alias(
            "length"
        ),
    )
    distance = F.levenshtein(F.lower("line_item"), F.lower("core_item"))
    matches = pin(
        lookup(names, targets, ["length"])
        .select("line_item", "core_item", distance.alias("distance"))
        .filter(F.col("distance") <= max_distance)
    )
    return matches.join(
        _count_name_usage(filter_by_keys(facts, matches, "line_item")), "line_item"
    )


def find_synonyms(
    facts: DataFrame, min_companies: int = 2, min_percent_equal: int = 90
) -> DataFrame:
    """Find item pairs that have equal values in nearly every statement containing both.

    Pairing all items in a statement would be quadratic, so candidate pairs are generated only from
    equal values. Their co-occurrences are then counted using statement bitmaps.
    """
    nonzero_facts = facts.filter(F.col("value") != 0).select(
        *STATEMENT_KEY, "line_item", "value"
    )
    n_facts = facts.count()
    candidates = pin(_find_equal_value_pairs(nonzero_facts, n_facts, min_companies))
    return (
        _count_cooccurrences(candidates, nonzero_facts, n_facts)
        .filter(F.col("n_equal") * 100 >= F.col("n_shared") * min_percent_equal)
        .select(*_ITEM_PAIR_KEY, "n_shared", "n_equal", "n_companies")
    )


def _find_equal_value_pairs(
    facts: DataFrame, n_facts: int, min_companies: int
) -> DataFrame:
    """Find item pairs with equal values in a statement for at least ``min_companies`` companies."""
    value_key = [*STATEMENT_KEY, "value"]
    # Most values are unique, so map-side aggregation would hold an entire scan in memory.
    counts = deal(facts, value_key, n_facts).groupBy(*value_key).count()
    duplicate_keys = pin(counts.filter(F.col("count") > 1))
    prefiltered = sift(facts, duplicate_keys, value_key).candidates
    duplicates = pin(lookup(prefiltered, duplicate_keys, value_key, "left_semi"))
    # One company may repeat a value under thousands of names; drop those before the self-join.
    common_items = (
        duplicates.groupBy(*ITEM_KEY)
        .agg(F.count_distinct("ticker").alias("n_companies"))
        .filter(F.col("n_companies") >= min_companies)
    )
    return (
        self_join_pairs(
            lookup(duplicates, common_items, ITEM_KEY, "left_semi"),
            value_key,
            "line_item",
        )
        .groupBy(
            "statement_type",
            F.col("a.line_item").alias("item_a"),
            F.col("b.line_item").alias("item_b"),
        )
        .agg(
            F.count("*").alias("n_equal"),
            F.count_distinct("ticker").alias("n_companies"),
        )
        .filter(F.col("n_companies") >= min_companies)
    )


def _count_cooccurrences(
    candidates: DataFrame, facts: DataFrame, n_facts: int
) -> DataFrame:
    """Add ``n_shared``, the number of statements containing both items, using 64-bit bitmaps."""
    items = candidates.select(
        "statement_type", F.explode(F.array("item_a", "item_b")).alias("line_item")
    )
    n_candidates = candidates.count()
    item_facts = lookup(
        facts, items.distinct(), ITEM_KEY, "left_semi", table_rows=2 * n_candidates
    )
    block = F.pmod(F.xxhash64(*STATEMENT_KEY), F.lit(n_facts // ROWS_PER_SLICE + 1))
    statement_no = F.dense_rank().over(
        Window.partitionBy("block").orderBy(*STATEMENT_KEY)
    )
    bitmaps = pin(
        deal(item_facts.withColumn("block", block), ["block"], n_facts)
        .withColumn("statement_no", statement_no)
        .groupBy(*ITEM_KEY, "block", F.shiftright("statement_no", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(statement_no % 64))")).alias("bits"))
    )
    bits_a = bitmaps.withColumnsRenamed({"line_item": "item_a", "bits": "bits_a"})
    bits_b = bitmaps.withColumnsRenamed({"line_item": "item_b", "bits": "bits_b"})
    paired = lookup(
        bits_a, candidates, ["statement_type", "item_a"], table_rows=n_candidates
    )
    return (
        lookup(paired, bits_b, ["statement_type", "item_b", "block", "word"])
        .groupBy(*candidates.columns)
        .agg(
            F.sum(F.bit_count(F.col("bits_a").bitwiseAND(F.col("bits_b")))).alias(
                "n_shared"
            )
        )
    )
