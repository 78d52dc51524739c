"""Tests for BPE encoding and decoding against the tokenizers library and a naive merge implementation."""

import json
import tracemalloc
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import get_query_plan, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXT_SCHEMA, table
from wardflow.llm.bpe import BpeCodec, MergeRules, bpe_decode, bpe_encode
from wardflow.llm.tokenizer_files import drops_whitespace, tokenizer_path
from wardflow.llm.words import TOKEN_IDS_TYPE, WordTokenCache

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def codec(name: str) -> BpeCodec:
    return BpeCodec(Path(tokenizer_path(name)).read_text("utf-8"))


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_encode_and_decode_match_library_on_edge_case_and_duplicate_rows(spark, name):
    rows = [(None, "no id"), *enumerate(EDGE_CASE_TEXTS), (99, "twice"), (99, "twice")]
    expected_ids = [
        library(name).encode(text or "", add_special_tokens=False).ids
        for _, text in rows
    ]
    expected = [
        (row[0], ids, library(name).decode(ids, False))
        for row, ids in zip(rows, expected_ids, strict=True)
    ]
    encoded_df = bpe_encode(
        table(spark, TEXT_SCHEMA, rows), tokenizer_path(name), decode=True
    )
    assert collect_sorted_rows(encoded_df, "doc_id", "token_ids", "decoded") == expected
    assert "Exchange" not in get_query_plan(encoded_df)


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text("aeinrst' \n.Σ")))
def test_encode_matches_library_on_arbitrary_batches(name, texts):
    expected = [
        library(name).encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec(name).encode(pa.array(texts, pa.string())).to_pylist() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), max_size=30),
    st.lists(st.tuples(*[st.integers(0, 7)] * 2), unique=True),
)
def test_heap_merge_matches_naive_merge(symbols, pairs):
    merges = {pair: (rank, 3 + rank % 5) for rank, pair in enumerate(pairs)}
    expected = list(symbols)
    while candidates := [
        (merges[pair], pos)
        for pos, pair in enumerate(pairwise(expected))
        if pair in merges
    ]:
        (_, merged), pos = min(candidates)
        expected[pos : pos + 2] = [merged]
    assert (
        MergeRules([(*pair, result) for pair, (_, result) in merges.items()], 8).apply(
            symbols
        )
        == expected
    )


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_decoding_skips_null_and_unknown_ids(spark, name):
    tokens_df = table(
        spark,
        "n int, token_ids array<int>",
        [(0, None), (1, []), (2, [500, None, -1, 10**6, 158, 7])],
    )
    expected = [(0, None), (1, ""), (2, library(name).decode([500, 158, 7], False))]
    assert (
        collect_sorted_rows(bpe_decode(tokens_df, tokenizer_path(name)), "n", "decoded")
        == expected
    )


def test_encode_overwrites_existing_output_columns_and_handles_empty_input(spark):
    docs = table(
        spark, "text string, Token_Ids string, _results int", [("a", "old", 7)]
    )
    assert collect_sorted_rows(bpe_encode(docs, tokenizer_path(WORD_BPE))) == [
        ("a", 7, library(WORD_BPE).encode("a").ids)
    ]
    assert bpe_encode(docs.limit(0), tokenizer_path(WORD_BPE)).count() == 0


def test_only_word_level_tokenizer_drops_whitespace():
    assert drops_whitespace(library(WORD_BPE))
    assert not drops_whitespace(library(BYTE_BPE))


@pytest.mark.parametrize(
    ("capacity", "encoded"), [(1000, ["ab", "c", "d"]), (0, ["ab", "c", "c", "d"])]
)
def test_full_cache_reencodes_words_with_same_result(capacity, encoded):
    seen = []

    def encode(words: pa.Array) -> pa.Array:
        seen.extend(filter(None, words.to_pylist()))
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], TOKEN_IDS_TYPE
        )

    word_cache = WordTokenCache(encode, capacity)
    assert word_cache(pa.array([" ab c  ab ", ""])).to_pylist() == [list(b"abcab"), []]
    assert word_cache(pa.array(["c\nd"])).to_pylist() == [list(b"cd")]
    assert seen == encoded


def test_long_words_are_fully_encoded_but_not_cached():
    texts = ["gattaca" * repeats for repeats in range(500, 540)]
    encode = codec(BYTE_BPE).encode
    batch = pa.array(texts)
    encode(batch[:1])
    tracemalloc.start()
    try:
        encode(batch)
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < batch.nbytes / 4
    assert encode(batch).to_pylist() == [
        library(BYTE_BPE).encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_unsupported_tokenizer_option_raises():
    tokenizer_config = json.loads(library(WORD_BPE).to_str())
    tokenizer_config["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="byte_fallback"):
        BpeCodec(json.dumps(tokenizer_config))
