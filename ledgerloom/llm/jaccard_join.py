"""Link all documents whose sets of word shingles have a high Jaccard similarity.

The join is exact, with no sampling or caps. Each step prunes only provable non-matches:

1. A document is a candidate only if most of its shingles also occur in other documents.
2. Documents with the same shared shingles and size have the same links, so they collapse into one
   *variant*. This covers exact duplicates, and near duplicates whose edits are unique.
3. Variants with the same MinHash are likely to be similar. They are grouped into *bundles* of
   bounded size, so a large near-duplicate cluster is joined as a few bundles, not document pairs.
4. Two linked sets share at least two of their rarest shingles, their *prefixes*. The heavy-light
   join finds the bundle pairs that pass this prefix filter.
5. Candidate pairs are verified exactly, producing link counts and a spanning forest, not pairs.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.llm.bundles import (
    NODE_TYPE,
    PACKED_BUNDLE_TYPE,
    Bundle,
    summarise_links,
)
from ledgerloom.llm.frames import nest_columns, replicate_rows, unnest_columns
from ledgerloom.llm.overlap_join import MIN_OVERLAP, overlapping_pairs
from ledgerloom.llm.shingles import find_shared_shingles
from ledgerloom.llm.tasks import distinct
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.joins import lookup
from ledgerloom.runtime.scratch import pin, staged

# Approximate upper bounds on the number of sets and shingles per bundle.
MAX_BUNDLE_SETS = 512
MAX_BUNDLE_SHINGLES = 1_000_000

_VARIANT_KEY = ["anchor", "variant"]
_BUNDLES_PER_BATCH = 256
_BUNDLE_SCHEMA = pa.schema(
    dict.fromkeys(("id", "n_sets", "smallest", "largest"), pa.int64())
    | {"prefix": pa.list_(pa.int64()), "packed": PACKED_BUNDLE_TYPE}
)


def find_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
    bundle_sets: int = MAX_BUNDLE_SETS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` per ``(doc_id, text)``.

    Two documents are linked if their similarity is at least ``threshold``, which must exceed 0.5.
    ``component_id`` is the minimum id in the connected component, including the document's own.
    Shingles are compared by 64-bit hashes. ``boundary`` and ``bundle_sets`` affect only the cost.

    Each row is a document, so duplicate rows are linked to each other. A row without words, text
    or id has no links. Texts are never truncated, and other columns are ignored.
    """
    if not 0.5 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must lie above 0.5 and up to 1, and a shingle needs a word"
        )
    share = Fraction(threshold).limit_denominator(1_000_000)
    profiles = find_shared_shingles(docs, shingle_words, share).withColumns(
        {"n_shared": F.array_size("shared"), "variant": F.xxhash64("shared", "size")}
    )
    profiles = staged(profiles, "shingles")
    candidates = profiles.where(F.col("anchor").isNotNull())
    variants = pin(
        candidates.groupBy(*_VARIANT_KEY, "size", "n_shared").agg(
            F.min("doc_id").alias("doc_id"), F.sum("n_rows").alias("n_docs")
        )
    )
    bundles = staged(
        _build_bundles(candidates, variants, share, bundle_sets), "bundles"
    )
    assignments = _assign_components(
        variants, pin(_find_links(bundles, share, boundary)), share
    )
    documents = lookup(candidates, assignments, _VARIANT_KEY, "left").unionByName(
        profiles.where(F.col("anchor").isNull()), allowMissingColumns=True
    )
    results = documents.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.zeroifnull("n_links").alias("n_links"),
        "n_rows",
    )
    return replicate_rows(results, "n_rows", "repeat").drop("n_rows", "repeat")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum id in each component of :func:`find_similar_documents`.

    All columns are preserved, and rows with a null id are always kept. If a linked id appears in
    several rows, only the row whose text sorts last is kept.
    """
    linked = find_similar_documents(docs, shingle_words, threshold).where(
        F.col("n_links") > 0
    )
    affected_ids = pin(
        linked.groupBy("doc_id")
        .agg(
            F.bool_or(F.col("component_id") == F.col("doc_id")).alias("stays"),
            F.count("*").alias("n_rows"),
        )
        .where(~F.col("stays") | (F.col("n_rows") > 1))
    )
    n_affected, n_duplicated = affected_ids.agg(
        F.count("*"), F.count_if("stays")
    ).first()
    rows = nest_columns(docs, F.col("doc_id").cast("bigint"))
    retained = lookup(
        rows, affected_ids, ["doc_id"], "left_anti", table_rows=n_affected
    )
    if n_duplicated:
        duplicates = lookup(
            rows, affected_ids.where("stays"), ["doc_id"], table_rows=n_duplicated
        )
        deduplicated = duplicates.groupBy("doc_id").agg(
            F.max_by("row", "row.text").alias("row")
        )
        retained = retained.unionByName(deduplicated)
    return unnest_columns(retained)


def _meets_threshold(part: Column, total: Column, share: Fraction) -> Column:
    return part * share.denominator >= total * share.numerator


def _build_bundles(
    candidates: DataFrame, variants: DataFrame, share: Fraction, bundle_sets: int
) -> DataFrame:
    """Bundle variants by anchor, splitting skewed anchors to keep the bundle size bounded."""
    load = F.greatest(
        F.count("*") / bundle_sets, F.sum("n_shared") / MAX_BUNDLE_SHINGLES
    )
    hot_keys = pin(
        variants.groupBy("anchor").agg(F.ceil(load).alias("parts")).where("parts > 1")
    )
    sets = candidates.groupBy(*_VARIANT_KEY, "size").agg(
        F.min("doc_id").alias("doc_id"),
        F.sum("n_rows").alias("n_docs"),
        F.first("shared").alias("shared"),
    )
    member = F.struct("doc_id", "variant", "size", "n_docs", "shared")
    return (
        lookup(sets, hot_keys, ["anchor"], "left", table_rows=hot_keys.count())
        .groupBy(F.xxhash64("anchor", F.pmod("variant", "parts")).alias("id"))
        .agg(F.collect_list(member).alias("members"))
        .mapInArrow(partial(_pack_bundles, share), from_arrow_schema(_BUNDLE_SCHEMA))
    )


def _pack_bundles(
    share: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def pack_bundle(bundle_id: pa.Scalar, member_list: pa.ListScalar) -> dict:
        members = member_list.values
        sets = [shared.values.to_numpy() for shared in members.field("shared")]
        sizes = members.field("size").to_pylist()
        # Prefix filter: too few shingles remain after the prefix to reach the required overlap.
        prefixes = [
            shared[: len(shared) - math.ceil(share * size) + MIN_OVERLAP]
            for shared, size in zip(sets, sizes)
        ]
        return {
            "id": bundle_id.as_py(),
            "n_sets": len(sets),
            "smallest": min(sizes),
            "largest": max(sizes),
            "prefix": distinct(np.concatenate(prefixes)),
            "packed": Bundle.of(members, sets).pack(),
        }

    for batch in batches:
        for start in range(0, len(batch), _BUNDLES_PER_BATCH):
            chunk = batch.slice(start, _BUNDLES_PER_BATCH)
            rows = list(map(pack_bundle, chunk["id"], chunk["members"]))
            yield pa.RecordBatch.from_pylist(rows, _BUNDLE_SCHEMA)


def _find_links(bundles: DataFrame, share: Fraction, boundary: int | None) -> DataFrame:
    """Summarise the links within each bundle and between bundles whose prefixes overlap."""
    a, b = F.col("a"), F.col("b")
    prefixes = bundles.select(
        F.struct("n_sets", "id", "smallest", "largest").alias("label"),
        F.col("prefix").alias("tokens"),
    )
    size_filter = _meets_threshold(a.largest, b.smallest, share) & _meets_threshold(
        b.largest, a.smallest, share
    )
    # Pairs end up partitioned by b. Put the larger bundle there to aggregate its summaries locally.
    pairs = overlapping_pairs(prefixes, size_filter, boundary).select(
        F.least(a, b).id.alias("a"), F.greatest(a, b).id.alias("b")
    )
    for join_key, side in (("a", "left"), ("b", "right")):
        payloads = bundles.select(
            F.col("id").alias(join_key), F.col("packed").alias(side)
        )
        pairs = lookup(pairs, payloads, [join_key])
    self_pairs = bundles.where(F.col("n_sets") > 1).select(
        F.col("id").alias("a"), F.col("id").alias("b"), F.col("packed").alias("left")
    )
    return pairs.unionByName(self_pairs, allowMissingColumns=True).mapInArrow(
        partial(summarise_links, share),
        f"node {NODE_TYPE}, root {NODE_TYPE}, n_links bigint",
    )


def _assign_components(
    variants: DataFrame, links: DataFrame, share: Fraction
) -> DataFrame:
    """Return ``component_id`` and per-document ``n_links`` for each variant that has a link."""
    components = connected_components(links.selectExpr("node AS a", "root AS b"))
    inter_variant_links = links.groupBy("node").agg(F.sum("n_links").alias("outside"))
    # The intersection of two documents of the same variant is exactly its shared shingles.
    is_similar = _meets_threshold(
        F.col("n_shared").cast("bigint"), F.expr("2 * size - n_shared"), share
    )
    intra_variant_links = F.when(is_similar, F.col("n_docs") - 1)
    return (
        variants.withColumn("node", F.struct("doc_id", "variant"))
        .join(inter_variant_links, "node", "left")
        .join(components, "node", "left")
        .select(
            *_VARIANT_KEY,
            F.coalesce("component.doc_id", "doc_id").alias("component_id"),
            (F.zeroifnull("outside") + F.zeroifnull(intra_variant_links)).alias(
                "n_links"
            ),
        )
        .where(F.col("n_links") > 0)
    )
