"""Pack similar sets into bit matrices (bundles) and find exact Jaccard matches between them."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerloom.llm.tasks import lengths_to_offsets

# A set's node id in the similarity graph. The lowest doc_id sorts first and labels the component.
NODE_TYPE = "struct<doc_id: bigint, variant: bigint>"
PACKED_BUNDLE_TYPE = pa.struct(
    dict.fromkeys(("members", "tokens", "bits"), pa.binary())
)

_MEMBER_DTYPE = np.dtype(
    [(field, np.int64) for field in ("doc_id", "variant", "size", "n_docs")]
)
_TOKENS_PER_PRODUCT = 4_096
_PAIRS_PER_FOREST = 256


class Bundle(NamedTuple):
    """A group of token sets stored as a packed bit matrix.

    ``bits`` has one row per entry in the sorted ``tokens`` and one bit per entry in ``members``.
    Each member record holds a node id, the full set size and the number of documents it represents.
    """

    members: np.ndarray
    tokens: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, members: pa.StructArray, sets: Sequence[np.ndarray]) -> "Bundle":
        records = np.rec.fromarrays(
            [members.field(name) for name in _MEMBER_DTYPE.names], _MEMBER_DTYPE
        )
        tokens, rows = np.unique(np.concatenate(sets), return_inverse=True)
        columns = np.repeat(np.arange(len(sets)), [len(tokens) for tokens in sets])
        bits = np.zeros((len(tokens), (len(sets) + 7) // 8), np.uint8)
        np.add.at(bits, (rows, columns // 8), (0x80 >> columns % 8).astype(np.uint8))
        return cls(records, tokens, bits)

    @classmethod
    def unpack(cls, packed: dict[str, bytes]) -> "Bundle":
        tokens = np.frombuffer(packed["tokens"], np.int64)
        bits = np.frombuffer(packed["bits"], np.uint8).reshape(len(tokens), -1)
        return cls(np.frombuffer(packed["members"], _MEMBER_DTYPE), tokens, bits)

    def pack(self) -> dict[str, bytes]:
        return {name: values.tobytes() for name, values in self._asdict().items()}

    def links_with(self, other: "Bundle", threshold: Fraction) -> np.ndarray:
        """Return a boolean matrix marking pairs with Jaccard similarity >= ``threshold``.

        Rows correspond to this bundle's members and columns to those of ``other``.
        """
        _, self_idx, other_idx = np.intersect1d(
            self.tokens, other.tokens, True, return_indices=True
        )
        overlap = np.zeros((len(self.members), len(other.members)), np.int64)
        for start in range(0, len(self_idx), _TOKENS_PER_PRODUCT):
            chunk = slice(start, start + _TOKENS_PER_PRODUCT)
            overlap += (
                self._rows(self_idx[chunk]).T @ other._rows(other_idx[chunk])
            ).astype(np.int64)
        union = self.members["size"][:, None] + other.members["size"] - overlap
        return overlap * threshold.denominator >= union * threshold.numerator

    def _rows(self, indices: np.ndarray) -> np.ndarray:
        return np.unpackbits(
            self.bits[indices], axis=1, count=len(self.members)
        ).astype(np.float32)


def summarise_links(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each row's ``left`` bundle with ``right``, or with itself if ``right`` is null.

    Individual edges are never emitted. Instead, each linked ``node`` gets one row with a ``root``
    it is connected to and ``n_links``, the number of documents it was linked with.
    """
    for batch in batches:
        for start in range(0, len(batch), _PAIRS_PER_FOREST):
            yield _build_spanning_forest(
                batch.slice(start, _PAIRS_PER_FOREST).to_pylist(), threshold
            )


def _build_spanning_forest(pairs: list[dict], threshold: Fraction) -> pa.RecordBatch:
    packed = {pair["a"]: pair["left"] for pair in pairs}
    packed |= {pair["b"]: pair["right"] for pair in pairs if pair["right"]}
    bundles = {
        bundle_id: Bundle.unpack(payload) for bundle_id, payload in packed.items()
    }
    members = np.concatenate([bundle.members for bundle in bundles.values()])
    offsets = dict(
        zip(
            bundles,
            lengths_to_offsets([len(bundle.members) for bundle in bundles.values()]),
        )
    )
    roots = np.arange(len(members))
    n_links = np.zeros(len(members), np.int64)
    for a, b in ((pair["a"], pair["b"]) for pair in pairs):
        is_link = bundles[a].links_with(bundles[b], threshold)
        rows, columns = np.nonzero(np.triu(is_link, 1) if a == b else is_link)
        src, dst = offsets[a] + rows, offsets[b] + columns
        np.add.at(n_links, src, members["n_docs"][dst])
        np.add.at(n_links, dst, members["n_docs"][src])
        roots = _union_components(roots, src, dst)
    nodes = pa.record_batch({name: members[name] for name in ("doc_id", "variant")})
    nodes = nodes.to_struct_array()
    forest = pa.record_batch(
        {"node": nodes, "root": nodes.take(roots), "n_links": n_links}
    )
    return forest.filter(n_links > 0)


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the components connected by the edges, using union-find with full path compression."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
