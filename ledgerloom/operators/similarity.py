"""An exact Jaccard similarity self-join on sets that are given as ``(owner, element)`` rows.

Similar sets differ in only a few elements. Elements are hashed into chunks, one for every seven
differences allowed, so that some chunk has at most six. If that chunk is split into eight parts,
two of them are equal in both sets. Each combination of two parts is a signature, and only sets that
share a signature are compared. See Arasu et al., "Efficient Exact Set-Similarity Joins" (2006).

Such a signature spans a quarter of a chunk, so it stays selective when every single element is
common, which is where prefix filters degrade to comparing all pairs. False positives still grow
quadratically with the number of sets, so large inputs get wider signatures: three parts of nine, or
four of ten. No set is ever held in one row.

Signatures fail when sets add a few unique elements to a shared template: all pairs become
candidates, though none may be similar. A prefix filter is selective in that case, as in Xiao et
al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). So in large signature buckets
each set probes for larger matches either by signature or by its rarest elements, whichever yields
fewer candidate pairs.
"""

from bisect import bisect_left
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.components import connected_components
from ledgerloom.operators.joins import lookup, self_join_pairs, tiled_join
from ledgerloom.operators.ordering import Timeline
from ledgerloom.runtime.scratch import pin

_DIFFERING_PARTS = 6
# Each extra part roughly triples the signature count, which only pays off above these set counts.
_WIDENING_THRESHOLDS = (10**7, 10**9)
_MAX_LEVELS = 64
# A signature's bucket is large if it holds more than this many sets.
LARGE_BUCKET_SIZE = 32
_CELL_SIZE = 3


class SimilarSets:
    """Sets prepared for comparison at a Jaccard ``threshold``.

    Identical sets are deduplicated by size and a 128-bit fingerprint, and are compared once through
    a representative (``leader``), their minimum owner. ``signature_width``, the number of parts in
    a signature, affects performance but never the result.
    """

    def __init__(
        self, members: DataFrame, threshold: float, signature_width: int | None = None
    ):
        if not 0 < threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {threshold}"
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        members = pin(members.select("owner", "element").distinct())
        self._owners = pin(_with_representatives(members))
        representatives = self._owners.filter(F.col("owner") == F.col("leader"))
        self._width = signature_width or 2 + bisect_left(
            _WIDENING_THRESHOLDS, representatives.count()
        )
        self._n_parts = _DIFFERING_PARTS + self._width
        self._chunks = pin(self._cut_into_chunks(members, representatives))

    def pairs(self, large_bucket_size: int = LARGE_BUCKET_SIZE) -> DataFrame:
        """Return every similar pair of owners ``a < b``, with ``n_common`` and ``similarity``."""
        duplicates = self._owners.filter(F.col("owner") != F.col("leader")).select(
            F.col("leader").alias("a"),
            F.col("leader").alias("b"),
            F.col("size").alias("n_common"),
            F.lit(1.0).alias("similarity"),
        )
        signatures, large_bucket_rows = self._signatures_by_crowding(large_bucket_size)
        bucket_pairs = self_join_pairs(
            signatures.filter("crowd IS NULL"), ["signature"], "owner"
        )
        candidates = self._plausible(bucket_pairs, complete=True)
        if large_bucket_rows is not None:
            keys = self._cheapest_keys(large_bucket_rows)
            candidates = candidates.unionByName(
                self._plausible(_join_larger_candidates(keys, keys))
            )
        pairs = pin(self._verify(candidates).unionByName(duplicates.distinct()))
        for side in ("a", "b"):
            owners = self._owners.select(
                F.col("leader").alias(side), F.col("owner").alias(f"owner_{side}")
            )
            pairs = tiled_join(pairs, owners, [side])
        is_canonical_pair = (F.col("a") != F.col("b")) | (
            F.col("owner_a") < F.col("owner_b")
        )
        return pairs.filter(is_canonical_pair).select(
            F.least("owner_a", "owner_b").alias("a"),
            F.greatest("owner_a", "owner_b").alias("b"),
            "n_common",
            "similarity",
        )

    def groups(self, large_bucket_size: int = LARGE_BUCKET_SIZE) -> DataFrame:
        """Return each ``owner`` with its ``group``, the minimum owner in its connected component.

        Connecting a large cluster of near-duplicates takes far fewer edges than it has similar
        pairs. Sets in a large bucket are therefore first compared within small random cells, which
        connects such a cluster. Pairs in those buckets that remain in different components are
        then compared exhaustively.
        """
        signatures, large_bucket_rows = self._signatures_by_crowding(large_bucket_size)
        cell = F.pmod(
            F.xxhash64("signature", "owner"), F.ceil(F.col("crowd") / _CELL_SIZE)
        )
        salted = signatures.withColumn("cell", F.zeroifnull(cell))
        bucket_pairs = self_join_pairs(salted, ["signature", "cell"], "owner")
        labels = connected_components(self._verify(self._plausible(bucket_pairs)))
        if large_bucket_rows is not None:
            bucket_pairs = _get_cross_component_pairs(
                self._cheapest_keys(large_bucket_rows), labels
            )
            edges = self._verify(self._plausible(bucket_pairs))
            labels = connected_components(edges.select("a", "b").union(labels))
        owners = self._owners.select("owner", F.col("leader").alias("node"))
        return lookup(owners, labels, ["node"], "left").select(
            "owner", F.coalesce("component", "node").alias("group")
        )

    def _differences_allowed(self, smaller_size: Column) -> Column:
        numerator, denominator = self._threshold.as_integer_ratio()
        return F.floor(smaller_size * (denominator - numerator) / numerator)

    def _level_for(self, smaller_size: Column) -> Column:
        """Return the lowest level whose ``2 ** level`` chunks suffice for a pair of sets."""
        extra_chunks = F.floor(
            self._differences_allowed(smaller_size) / (_DIFFERING_PARTS + 1)
        )
        return F.when(extra_chunks == 0, 0).otherwise(F.length(F.bin(extra_chunks)))

    def _cut_into_chunks(
        self, members: DataFrame, representatives: DataFrame
    ) -> DataFrame:
        """Split each set into ``2 ** level`` chunks, at each level that a smaller match may use."""
        numerator, denominator = self._threshold.as_integer_ratio()
        min_match_size = F.ceil(F.col("size") * numerator / denominator)
        levels = F.sequence(
            self._level_for(min_match_size), self._level_for(F.col("size"))
        )
        set_levels = representatives.select(
            "owner", "size", "bitmap", F.explode(levels).alias("level")
        )
        # Skip levels with only one set, such as a very large one, as they can't produce a pair.
        shared_levels = set_levels.groupBy("level").count().filter(F.col("count") > 1)
        set_levels = lookup(
            set_levels, shared_levels, ["level"], "left_semi", table_rows=_MAX_LEVELS
        )
        n_chunks = F.expr("shiftleft(1L, level)")
        chunked = lookup(members, set_levels, ["owner"]).withColumn(
            "chunk", F.pmod(F.xxhash64("element", F.lit("chunk")), n_chunks)
        )
        # The chunk in which two sets match may be empty, so every chunk gets a row.
        padding = set_levels.withColumn(
            "chunk", F.explode(F.sequence(F.lit(0), n_chunks - 1))
        )
        part = F.pmod(F.xxhash64("element", F.lit("part")), F.lit(self._n_parts))
        part_hashes = [
            F.zeroifnull(F.bit_xor(F.when(F.col("part") == index, F.hash("element"))))
            for index in range(self._n_parts)
        ]
        return (
            chunked.withColumn("part", part)
            .unionByName(padding, allowMissingColumns=True)
            .groupBy("owner", "size", "bitmap", "level", "chunk")
            .agg(
                F.collect_list("element").alias("elements"),
                F.array(*part_hashes).alias("parts"),
            )
        )

    def _signatures(self) -> DataFrame:
        """Return a row per chunk and combination of parts. ``last`` is its highest part index."""
        choices = [
            f"array{choice}"
            for choice in combinations(range(self._n_parts), self._width)
        ]
        exploded = self._chunks.withColumn(
            "choice", F.expr(f"explode(array({', '.join(choices)}))")
        )
        part_hashes = [
            F.col("parts")[F.col("choice")[index]] for index in range(self._width)
        ]
        signature = F.xxhash64("level", "chunk", "choice", *part_hashes).alias(
            "signature"
        )
        last_part = F.array_max("choice").alias("last")
        return exploded.select(
            signature, "owner", "size", "bitmap", "level", "parts", last_part
        )

    def _signatures_by_crowding(
        self, large_bucket_size: int
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return all signature rows, and those in large buckets (``None`` if there are none).

        ``crowd`` is the bucket size for large buckets, and null otherwise.
        """
        signatures = self._signatures()
        bucket_sizes = signatures.groupBy("signature").agg(F.count("*").alias("crowd"))
        large_buckets = pin(bucket_sizes.filter(F.col("crowd") > large_bucket_size))
        n_large = large_buckets.count()
        if not n_large:
            return signatures.withColumn("crowd", F.lit(None).cast("bigint")), None
        signatures = lookup(
            signatures, large_buckets, ["signature"], "left", table_rows=n_large
        )
        return signatures, signatures.filter("crowd IS NOT NULL")

    def _cheapest_keys(self, large_bucket_rows: DataFrame) -> DataFrame:
        """Return join keys for sets in large buckets: their signatures and their rarest elements.

        A set is indexed under both key types, but only probes (``seeks``) with the cheaper one.
        """
        own_level = self._level_for(F.col("size"))
        signature_keys = large_bucket_rows.select(
            "signature",
            "owner",
            "size",
            "bitmap",
            (F.col("level") == own_level).alias("seeks"),
        )
        keys = pin(
            signature_keys.withColumn("is_element", F.lit(False)).unionByName(
                self._prefixes(large_bucket_rows).withColumn("is_element", F.lit(True))
            )
        )
        n_candidates = F.col("count") - 1
        prefix_cost_delta = F.sum(
            F.when(F.col("is_element"), n_candidates).otherwise(-n_candidates)
        )
        strategies = (
            lookup(
                keys.filter("seeks"), keys.groupBy("signature").count(), ["signature"]
            )
            .groupBy("owner")
            .agg((prefix_cost_delta <= 0).alias("by_element"))
        )
        is_probe = F.col("seeks") & (F.col("is_element") == F.col("by_element"))
        return pin(
            lookup(keys, strategies, ["owner"], "left").select(
                "signature",
                "owner",
                "size",
                "bitmap",
                own_level.alias("level"),
                is_probe.alias("seeks"),
            )
        )

    def _prefixes(self, large_bucket_rows: DataFrame) -> DataFrame:
        """Return the prefix filter keys of the sets in large buckets.

        A prefix holds each element that could be the rarest one shared with a similar set. A set
        may differ less from a larger match than from a smaller one, so its probe prefix (``seeks``)
        is shorter.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        chunks = lookup(
            self._chunks,
            large_bucket_rows.select("owner", "level").distinct(),
            ["owner", "level"],
        )
        members = chunks.select(
            "owner", "size", "bitmap", F.explode("elements").alias("element")
        )
        members = members.distinct()
        counted = pin(lookup(members, members.groupBy("element").count(), ["element"]))
        ranked = Timeline.of(counted, ["owner"], ["count", "element"]).sum_before(
            rarer=F.lit(1)
        )
        remaining = F.col("size") - F.col("rarer")
        return ranked.rows.filter(
            (F.col("count") > 1)
            & (remaining * denominator >= F.col("size") * numerator)
        ).select(
            F.xxhash64("element").alias("signature"),
            "owner",
            "size",
            "bitmap",
            (
                remaining * (denominator + numerator) >= F.col("size") * 2 * numerator
            ).alias("seeks"),
        )

    def _plausible(self, bucket_pairs: DataFrame, complete: bool = False) -> DataFrame:
        """Prune candidate pairs of signature rows ``a`` and ``b`` by size, bitmap and level.

        If the input pairs are exhaustive (``complete``), a pair is kept only for its first shared
        signature in a chunk.
        """
        a, b = F.col("a"), F.col("b")
        smaller_size = F.least(a["size"], b["size"])
        # Each differing element changes the size by one and flips one bit of the bitmap.
        min_differences = F.greatest(
            F.abs(a["size"] - b["size"]),
            F.bit_count(a["bitmap"].bitwiseXOR(b["bitmap"])),
        )
        is_candidate = (min_differences <= self._differences_allowed(smaller_size)) & (
            a["level"] == self._level_for(smaller_size)
        )
        if complete:
            part_matches = [
                ((a["last"] >= index) & (a["parts"][index] == b["parts"][index])).cast(
                    "int"
                )
                for index in range(self._n_parts)
            ]
            is_candidate &= sum(part_matches) == self._width
        return bucket_pairs.filter(is_candidate).select(
            F.least(a["owner"], b["owner"]).alias("a"),
            F.greatest(a["owner"], b["owner"]).alias("b"),
            a["level"].alias("level"),
            (a["size"] + b["size"]).alias("both_sizes"),
        )

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs whose exact Jaccard similarity meets the threshold."""
        numerator, denominator = self._threshold.as_integer_ratio()
        n_union = F.col("both_sizes") - F.col("n_common")
        return (
            self._count_common(candidates.distinct())
            .filter(F.col("n_common") * denominator >= n_union * numerator)
            .select(
                "a", "b", "n_common", (F.col("n_common") / n_union).alias("similarity")
            )
        )

    def _count_common(self, candidates: DataFrame) -> DataFrame:
        def get_chunks(side: str) -> DataFrame:
            return self._chunks.select(
                F.col("owner").alias(side),
                "level",
                "chunk",
                F.col("elements").alias(f"in_{side}"),
            )

        chunked = lookup(candidates, get_chunks("a"), ["a", "level"])
        return (
            lookup(chunked, get_chunks("b"), ["b", "level", "chunk"])
            .groupBy("a", "b", "both_sizes")
            .agg(F.sum(F.size(F.array_intersect("in_a", "in_b"))).alias("n_common"))
        )


def _with_representatives(members: DataFrame) -> DataFrame:
    """Return each owner's ``size``, ``bitmap`` and representative (``leader``)."""
    fingerprint = ["size", "hash_a", "hash_b"]
    owners = members.groupBy("owner").agg(
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64(F.lit("a"), "element")).alias("hash_a"),
        F.bit_xor(F.xxhash64(F.lit("b"), "element")).alias("hash_b"),
        F.bit_xor(F.expr("shiftleft(1L, pmod(hash(element), 64))")).alias("bitmap"),
    )
    representatives = owners.groupBy(*fingerprint, "bitmap").agg(
        F.min("owner").alias("leader")
    )
    return lookup(owners, representatives, [*fingerprint, "bitmap"]).drop(
        "hash_a", "hash_b"
    )


def _join_larger_candidates(probe_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Join each probe row ``a`` to the rows ``b`` of larger sets with the same signature."""
    pairs = tiled_join(
        probe_df.filter("seeks").select("signature", F.struct("*").alias("a")),
        index_df.select("signature", F.struct("*").alias("b")),
        ["signature"],
    )
    return pairs.filter(F.struct("a.size", "a.owner") < F.struct("b.size", "b.owner"))


def _get_cross_component_pairs(signatures: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the :func:`_join_larger_candidates` pairs that span two components.

    Every such pair has a member outside the signature's largest component, so the members of that
    component are never paired with each other.
    """
    labelled = lookup(
        signatures, labels.withColumnRenamed("node", "owner"), ["owner"], "left"
    )
    labelled = pin(labelled.withColumn("component", F.coalesce("component", "owner")))
    largest_components = (
        labelled.groupBy("signature", "component")
        .count()
        .groupBy("signature")
        .agg(F.max(F.struct("count", "component"))["component"].alias("component"))
    )
    outside_largest = pin(
        lookup(labelled, largest_components, ["signature", "component"], "left_anti")
    )
    in_largest = lookup(
        labelled, largest_components, ["signature", "component"], "left_semi"
    )
    pairs = _join_larger_candidates(outside_largest, labelled).union(
        _join_larger_candidates(in_largest, outside_largest)
    )
    return pairs.filter(F.col("a.component") != F.col("b.component"))
