import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from ledgerloom.llm import tokenizing
from ledgerloom.llm.grammar import Grammar
from ledgerloom.llm.queries import TOKENIZER
from ledgerloom.llm.token_store import TokenStore
from ledgerloom.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import to_multiset, make_df

DOCS_SCHEMA = "doc_id bigint, text string"


@hypothesis_settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 7, 70_000]), max_size=30),
    st.integers(1, 40),
    st.integers(0, 300),
    st.integers(0, 300),
)
def test_grammar_round_trips_any_slice(pattern, repeats, start, length):
    ids = np.array(pattern * repeats, np.uint32)
    grammar = Grammar.from_bytes(Grammar.of(ids).to_bytes())
    assert list(grammar.decode()) == list(ids)
    assert list(grammar.decode(start, start + length)) == list(
        ids[start : start + length]
    )


def test_most_frequent_pair_becomes_first_rule():
    grammar = Grammar.of(
        np.array([n for other in range(10, 15) for n in (8, 9, other)])
    )
    assert grammar.alphabet[grammar.rules].tolist() == [[8, 9]]
    assert (list(grammar.rule_lengths), len(grammar.sequence)) == ([2], 10)


@pytest.mark.parametrize("n_distinct", [1, 1_000, 70_000])
def test_grammar_compresses_repeats_at_both_symbol_widths(n_distinct):
    ids = np.resize(np.random.default_rng(0).permutation(n_distinct), 350_000)
    grammar = Grammar.from_bytes(Grammar.of(ids).to_bytes())
    assert len(grammar.sequence) < 100
    assert np.array_equal(grammar.decode(), ids)


@pytest.mark.parametrize(
    "name, by_word", [(TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_word_cache_does_not_change_token_ids(monkeypatch, name, by_word):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 5_000)
    path = resolve_tokenizer_path(name)
    tokenizer = Tokenizer.from_file(path)
    encoder = Encoder(Path(path).read_text("utf-8"))
    assert encoder.is_word_by_word == by_word
    rng = random.Random(11)
    fragments = [
        *"aeΣİß1.' \n\t\x0b\x1c\x85\xa0\u0301\u2003商\0",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    for _ in range(5):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(200)
        ]
        assert encoder.encode(pa.array(texts)[3:]).to_pylist() == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts[3:]
        ]


@pytest.mark.parametrize(
    "added, has_shortcut", [([], True), (["he"], False), (["?!"], False)]
)
def test_plain_word_fast_path_matches_tokenizer(added, has_shortcut):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    tokenizer.add_tokens(added)
    encoder = Encoder(tokenizer.to_str())
    rng = random.Random(14)
    assert (encoder.plain_words is not None) == has_shortcut
    fragments = [
        *map(chr, range(0xA0, 0x102)),
        *["The", "word", "É", " ", " ", *".,;:!?'"] * 12,
    ]
    mixed_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(2_000)]
    for texts in (
        ["Only plain words."],
        ["1 2 3"],
        [""],
        mixed_texts,
        [f"{'long' * 5_000}?!"],
    ):
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


@pytest.mark.usefixtures("many_partitions")
def test_store_round_trips_documents_in_order_and_supports_range_reads(spark, tmp_path):
    rng = random.Random(12)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 200_000),
        *[generate_text(rng, 50) for _ in range(200)],
    ]
    rows = [(None, "no id"), (-5, "a"), (-5, "b"), (-5, "b"), *enumerate(texts)]
    docs_df = with_conflicting_columns(
        make_df(rng.sample(rows, len(rows)), DOCS_SCHEMA), "part start ids"
    )
    store = TokenStore(spark, str(tmp_path))
    store.write(
        docs_df, resolve_tokenizer_path(TOKENIZER), end_id=1, shard_tokens=1_000
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    expected = []
    offset = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()))
        offset += len(ids)
    assert to_multiset(store.read()) == to_multiset(expected)
    assert to_multiset(store.read(range(40, 90))) == to_multiset(expected[44:94])
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 2 * offset
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(docs_df, resolve_tokenizer_path(TOKENIZER), end_id=1)


@pytest.mark.usefixtures("many_partitions")
def test_skewed_doc_id_is_split_across_tasks_preserving_order(spark, tmp_path):
    rng = random.Random(13)
    texts = [generate_text(rng, 20) for _ in range(400)] + [
        f"{'long ' * 60}{suffix}" for suffix in "bca"
    ]
    store = TokenStore(spark, str(tmp_path))
    store.write(
        make_df([(None, text) for text in texts], DOCS_SCHEMA),
        resolve_tokenizer_path(TOKENIZER),
        end_id=1,
    )
    assert (
        max(len(shard.doc_ids) for shard in store.shards().collect()) < len(texts) / 4
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    stored_rows = store.read().orderBy("start").collect()
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows] == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for text in sorted(texts)
    ]


def test_empty_corpus_produces_empty_store(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(make_df([], DOCS_SCHEMA), resolve_tokenizer_path(TOKENIZER), end_id=1)
    assert store.read().collect() == []
