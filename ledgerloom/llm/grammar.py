"""Re-Pair: compress a sequence of ids into a grammar that supports random-access decoding.

See Larsson and Moffat, "Off-Line Dictionary-Based Compression" (2000). The original algorithm
replaces only the most frequent pair at each step. Here each pass replaces all pairs near the top
frequency, preferring the more frequent one on overlap, so only a few vectorized passes are needed.
"""

from dataclasses import dataclass

import numpy as np

from ledgerloom.llm.tasks import GOLDEN_RATIO_64, lengths_to_offsets, find_run_starts

# Storing a rule costs about three symbols, so replacing a less frequent pair saves no space.
MIN_PAIR_COUNT = 4

# Each pass lowers the pair count threshold by this factor.
_COUNT_THRESHOLD_DIVISOR = 8
# Once the threshold reaches MIN_PAIR_COUNT, stop when a pass saves less than this fraction.
_MIN_GAIN = 0.02


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar and its compressed sequence.

    Terminal symbols come first and map to the ids in ``alphabet``. Each nonterminal maps to a row
    of ``rules``, a pair of earlier symbols. ``rule_lengths`` holds each rule's expanded length.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> "Grammar":
        """Compress a sequence of vocabulary ids, which must be small non-negative integers."""
        is_used = np.bincount(ids) > 0
        alphabet = np.flatnonzero(is_used)
        sequence = (np.cumsum(is_used) - 1).astype(np.uint32)[ids]
        rules = np.zeros((0, 2), np.uint32)
        lengths = np.ones(len(alphabet), np.int64)
        threshold = len(sequence)
        while len(sequence) > MIN_PAIR_COUNT:
            base = (np.uint32 if len(lengths) < 2**16 else np.uint64)(len(lengths))
            pairs = sequence[:-1] * base + sequence[1:]
            top_pairs, threshold = _select_frequent_pairs(pairs, threshold)
            positions, rule_ids, replaced_pairs = _find_pair_occurrences(
                pairs, top_pairs
            )
            sequence[positions] = len(lengths) + rule_ids
            sequence = np.delete(sequence, positions + 1)
            new_rules = np.column_stack(np.divmod(replaced_pairs, base)).astype(
                np.uint32
            )
            rules = np.concatenate([rules, new_rules])
            lengths = np.concatenate([lengths, lengths[new_rules].sum(axis=1)])
            if threshold == MIN_PAIR_COUNT and len(positions) < _MIN_GAIN * len(
                sequence
            ):
                break
        return cls(alphabet, rules, lengths[len(alphabet) :], sequence)

    def decode(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Decode the ids in ``[start, end)``, expanding only the symbols that overlap the range."""
        lengths = np.concatenate(
            [np.ones(len(self.alphabet), np.int64), self.rule_lengths]
        )
        left_symbols, right_symbols = self.rules.T.astype(np.int64, order="C")
        symbols = self.sequence.astype(np.int64)
        offsets = lengths_to_offsets(lengths[symbols])
        end = offsets[-1] if end is None else min(end, offsets[-1])
        ids = np.empty(max(0, end - start), "<u4")
        positions = offsets[:-1] - start
        while len(symbols):
            if len(ids) < offsets[-1]:
                in_range = np.flatnonzero(
                    (positions < len(ids)) & (positions + lengths[symbols] > 0)
                )
                symbols = symbols[in_range]
                positions = positions[in_range]
            is_terminal = symbols < len(self.alphabet)
            terminals = np.flatnonzero(is_terminal)
            nonterminals = np.flatnonzero(~is_terminal)
            ids[positions[terminals]] = self.alphabet[symbols[terminals]]
            rule_ids = symbols[nonterminals] - len(self.alphabet)
            positions = positions[nonterminals]
            left = left_symbols[rule_ids]
            symbols = np.concatenate([left, right_symbols[rule_ids]])
            positions = np.concatenate([positions, positions + lengths[left]])
        return ids

    def to_bytes(self) -> dict[str, bytes]:
        """Serialize the four arrays as little-endian integers, using 16-bit symbols if they fit."""
        symbol_dtype = _symbol_dtype(len(self.alphabet) + len(self.rules))
        return {
            "alphabet": self.alphabet.astype("<u4").tobytes(),
            "rules": self.rules.astype(symbol_dtype).tobytes(),
            "rule_lengths": self.rule_lengths.astype("<u4").tobytes(),
            "sequence": self.sequence.astype(symbol_dtype).tobytes(),
        }

    @classmethod
    def from_bytes(cls, buffers: dict[str, bytes]) -> "Grammar":
        """Deserialize a grammar from the output of :meth:`to_bytes`."""
        alphabet = np.frombuffer(buffers["alphabet"], "<u4")
        rule_lengths = np.frombuffer(buffers["rule_lengths"], "<u4")
        symbol_dtype = _symbol_dtype(len(alphabet) + len(rule_lengths))
        rules = np.frombuffer(buffers["rules"], symbol_dtype).reshape(-1, 2)
        return cls(
            alphabet,
            rules,
            rule_lengths,
            np.frombuffer(buffers["sequence"], symbol_dtype),
        )


def _symbol_dtype(n_symbols: int) -> str:
    return "<u2" if n_symbols <= 2**16 else "<u4"


def _select_frequent_pairs(
    pairs: np.ndarray, prev_threshold: int
) -> tuple[np.ndarray, int]:
    """Return the pairs to replace in this pass, most frequent first, and the count threshold."""
    sorted_pairs = np.sort(pairs)
    starts = find_run_starts(sorted_pairs)
    counts = np.diff(starts, append=len(sorted_pairs))
    threshold = max(
        MIN_PAIR_COUNT,
        min(prev_threshold, int(counts.max())) // _COUNT_THRESHOLD_DIVISOR,
    )
    selected = np.flatnonzero(counts >= threshold)
    return (
        sorted_pairs[starts[selected[np.argsort(-counts[selected], kind="stable")]]],
        threshold,
    )


def _find_pair_occurrences(
    pairs: np.ndarray, top_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return non-overlapping positions of ``top_pairs``, their rule ids, and each rule's pair.

    When occurrences overlap, the more frequent pair takes priority. In a run of one symbol, every
    other occurrence is selected. No rule is created for a pair left with a single occurrence.
    """
    ranks = _lookup_pair_ranks(pairs, top_pairs)
    priority = 2 * ranks
    priority[1::2] += 1
    is_selected = ranks < len(top_pairs)
    is_selected[1:] &= priority[1:] < priority[:-1]
    is_selected[:-1] &= priority[:-1] < priority[1:]
    positions = np.flatnonzero(is_selected)
    ranks = ranks[positions].astype(np.int64)
    has_rule = np.bincount(ranks, minlength=len(top_pairs)) > 1
    rule_mask = has_rule[ranks]
    return (
        positions[rule_mask],
        (np.cumsum(has_rule) - 1)[ranks[rule_mask]],
        top_pairs[has_rule],
    )


def _lookup_pair_ranks(pairs: np.ndarray, top_pairs: np.ndarray) -> np.ndarray:
    """Return each pair's index in ``top_pairs``, or a value >= ``len(top_pairs)`` if not found.

    Uses a hash table without probing. On a collision, the less frequent pair is deferred to a later
    pass.
    """
    uint_type = pairs.dtype.type
    slot_bits = (16 * len(top_pairs) + 1).bit_length()
    multiplier = uint_type(GOLDEN_RATIO_64 >> np.uint64(64 - 8 * pairs.itemsize))
    shift = uint_type(8 * pairs.itemsize - slot_bits)
    table = np.full(2**slot_bits, len(top_pairs), np.int32)
    np.minimum.at(
        table,
        top_pairs * multiplier >> shift,
        np.arange(len(top_pairs), dtype=np.int32),
    )
    ranks = table.take((pairs * multiplier >> shift).astype(np.int64))
    is_mismatch = np.append(top_pairs, uint_type(0)).take(ranks) != pairs
    return ranks + is_mismatch * np.int32(len(top_pairs))
