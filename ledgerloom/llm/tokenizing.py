"""Encode texts as token ids using a Hugging Face ``tokenizers`` tokenizer file."""

import os
import string
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from ledgerloom.llm.tasks import split_text_spans

# Size limit for each worker's cache of words and their token ids.
MEMO_BYTES = 64 * 2**20

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_BYTES_PER_CALL = 2**13
_SPACING_PROBE = " Some words,  and\tthe\nsame\r\nwords\x0bagain:\x0c 12 . é "
# A plain word consists of Latin-1 letters with optional trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class Encoder:
    """Encodes full texts without special tokens, truncation or padding.

    If the tokenizer discards whitespace, a text's token ids are the concatenation of its words'
    ids. Most words repeat, so ids are cached per word and only cache misses are tokenized.
    Each fast path is enabled only if it matches the tokenizer's output on a probe input.
    """

    def __init__(self, definition: str):
        # Spark already allocates cores per task, so avoid oversubscribing them.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _TOKEN_IDS_TYPE)
        self._added = [
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self.is_word_by_word = self._ignores_spacing()
        self.plain_words = self._fitting_plain_words()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        if not self.is_word_by_word:
            return self._ask(texts)
        if self._words.nbytes + self._word_ids.nbytes > MEMO_BYTES:
            # Frequent words are cached early, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        n_cached = len(self._words)
        split_texts = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = pa.concat_arrays([self._words, split_texts.values]).dictionary_encode()
        word_ids = pa.concat_arrays(
            [self._word_ids, self._ask_words(words.dictionary[n_cached:])]
        )
        self._words, self._word_ids = words.dictionary, word_ids
        return _merge_split_ids(word_ids.take(words.indices[n_cached:]), split_texts)

    def _ask_words(self, words: pa.Array) -> pa.ListArray:
        if self.plain_words is None:
            return self._ask(words)
        is_plain = np.asarray(pc.match_substring_regex(words, _PLAIN_WORD), bool)
        plain_idx = np.flatnonzero(is_plain)
        other_idx = np.flatnonzero(~is_plain)
        encoded = [
            self.plain_words.encode(words.take(plain_idx)),
            self._ask(words.take(other_idx)),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate([plain_idx, other_idx]))
        )

    def _ask(self, texts: pa.Array) -> pa.ListArray:
        id_chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for start, end in split_text_spans(texts, _BYTES_PER_CALL):
            batch = texts[start:end].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(id_chunks)

    def _ignores_spacing(self) -> bool:
        probe = " ".join([_SPACING_PROBE, *self._added])
        return (
            self._ask(pa.array([probe])).values
            == self._ask(pa.array(probe.split())).values
        )

    def _fitting_plain_words(self) -> "PlainWords | None":
        if not getattr(self._tokenizer.model, "end_of_word_suffix", None):
            return None
        suffixes = [*_LETTERS, _LETTERS, *_PUNCTUATION, _PUNCTUATION, *self._added]
        probe = pa.array(
            [prefix + suffix for prefix in ("", "The") for suffix in suffixes]
        )
        probe = probe.filter(pc.match_substring_regex(probe, _PLAIN_WORD))
        plain_encoder = PlainWords(self._tokenizer)
        return (
            plain_encoder if plain_encoder.encode(probe) == self._ask(probe) else None
        )


class PlainWords:
    """Encodes plain words directly with a lowercase, byte-level model that has end-of-word markers.

    This bypasses the tokenizer's own normalizer and pre-tokenizer, which dominate its runtime.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._bare = Tokenizer(tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        steps = [pre_tokenizers.WhitespaceSplit(), byte_level]
        self._bare.pre_tokenizer = pre_tokenizers.Sequence(steps)
        suffix = tokenizer.model.end_of_word_suffix
        vocabulary = self._bare.get_vocab()
        self._last_ids = np.array(
            [i for token, i in vocabulary.items() if token.endswith(suffix)]
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return each plain word's token ids, encoding trailing punctuation separately."""
        spaced = pc.replace_substring_regex(
            pc.utf8_lower(words), f"[{_PUNCTUATION}]+", r" \0"
        )
        split_words = pc.ascii_split_whitespace(spaced)
        pieces = split_words.values.dictionary_encode()
        id_chunks = [np.zeros(0, np.uint32)]
        for start, end in split_text_spans(pieces.dictionary, _BYTES_PER_CALL):
            line = " ".join(pieces.dictionary[start:end].to_numpy(zero_copy_only=False))
            id_chunks.append(
                np.array(self._bare.encode_batch_fast([line])[0].ids, np.uint32)
            )
        ids = np.concatenate(id_chunks)
        end_offsets = np.flatnonzero(np.isin(ids, self._last_ids)) + 1
        piece_ids = pa.ListArray.from_arrays(np.append(0, end_offsets), ids)
        return _merge_split_ids(piece_ids.take(pieces.indices), split_words)


def _merge_split_ids(ids: pa.ListArray, split_texts: pa.ListArray) -> pa.ListArray:
    """Concatenate the token ids of each text's pieces into one list per text."""
    return pa.ListArray.from_arrays(ids.offsets.take(split_texts.offsets), ids.values)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the worker's encoder for a tokenizer JSON string, reusing its cache across tasks."""
    return Encoder(definition)
