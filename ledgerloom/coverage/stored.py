"""Line-item coverage of the stored facts: by sector, over time and between companies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.measures import calendar_year, ratio
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.similarity import SimilarSets
from ledgerloom.operators.sketches import distinct_sketch
from ledgerloom.runtime.scratch import pin
from ledgerloom.schema import ITEM_KEY, SERIES_KEY

TEMPLATE_SIMILARITY = 0.9


def compute_sector_item_coverage(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute each item's coverage within a sector and that sector's share of the item's usage."""
    sectors = companies.filter(F.col("sector").isNotNull()).select("ticker", "sector")
    company_items = lookup(facts.select(*SERIES_KEY).distinct(), sectors, ["ticker"])
    counts = pin(
        company_items.groupBy("sector", *ITEM_KEY).agg(
            F.count("*").alias("n_companies")
        )
    )
    sector_totals = (
        lookup(facts.select("ticker", "statement_type").distinct(), sectors, ["ticker"])
        .groupBy("sector", "statement_type")
        .agg(F.count("*").alias("in_sector"))
    )
    item_totals = counts.groupBy(*ITEM_KEY).agg(F.sum("n_companies").alias("with_item"))
    counts = lookup(counts, sector_totals, ["sector", "statement_type"])
    return lookup(counts, item_totals, ITEM_KEY).select(
        "sector",
        *ITEM_KEY,
        "n_companies",
        ratio("n_companies", "in_sector").alias("sector_coverage"),
        ratio("n_companies", "with_item").alias("sector_share"),
        (F.col("n_companies") == F.col("in_sector")).alias("is_sector_universal"),
        (F.col("n_companies") == F.col("with_item")).alias("is_exclusive"),
    )


def estimate_item_coverage(facts: DataFrame) -> DataFrame:
    """Estimate the distinct companies reporting each item, per year and overall (null ``year``).

    The yearly sketches are merged for the total, so the facts are scanned once and tickers are
    never shuffled.
    """
    yearly_sketches = (
        facts.filter(F.col("value").isNotNull())
        .groupBy(*ITEM_KEY, calendar_year())
        .agg(
            F.count("*").alias("n_facts"), distinct_sketch("ticker").alias("companies")
        )
    )
    return yearly_sketches.groupingSets(
        [[*ITEM_KEY, "year"], ITEM_KEY], *ITEM_KEY, "year"
    ).agg(
        F.sum("n_facts").alias("n_facts"),
        F.hll_sketch_estimate(F.hll_union_agg("companies")).alias("approx_companies"),
    )


def _build_item_sets(facts: DataFrame, threshold: float) -> SimilarSets:
    # The length prefix prevents key collisions when the type or name contains the delimiter.
    item_key = F.concat_ws(":", F.length("statement_type"), *ITEM_KEY)
    company_items = facts.select(
        F.col("ticker").alias("owner"), item_key.alias("element")
    )
    return SimilarSets(company_items, threshold)


def find_similar_companies(
    facts: DataFrame, threshold: float = TEMPLATE_SIMILARITY
) -> DataFrame:
    """Find all company pairs whose line item sets have Jaccard similarity >= ``threshold``."""
    pairs = _build_item_sets(facts, threshold).pairs()
    return pairs.withColumnsRenamed({"a": "ticker_a", "b": "ticker_b"})


def find_template_groups(
    facts: DataFrame, threshold: float = TEMPLATE_SIMILARITY
) -> DataFrame:
    """Assign each company to its connected component in the similarity graph."""
    members = pin(
        _build_item_sets(facts, threshold).groups().toDF("ticker", "group_ticker")
    )
    group_sizes = members.groupBy("group_ticker").agg(F.count("*").alias("group_size"))
    return lookup(members, group_sizes, ["group_ticker"])
