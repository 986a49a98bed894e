"""Tests for byte-pair encoding and the token store, using the tokenizers library as the reference."""

import json
import os
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spanmill.llm.bpe import BytePairEncoding, BpeCodec, MergeTable
from spanmill.llm.perfect_hash import PerfectHash
from spanmill.llm.token_store import TokenStore, write_token_store
from spanmill.llm.tokenizing import WordCache, load_tokenizer, vocabulary_path
from tests.helpers import assert_rows, plan_of, table
from tests.llm.samples import (
    random_edge_case_text,
    documents,
    assign_random_ids,
    random_text,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
RNG = random.Random(1)
TEXTS = [
    None,
    "",
    " ",
    "a" * 5001,
    "".join(RNG.choices("aeinrst", k=20_000)),
    random_text(RNG, 30_000),
]
TEXTS += [random_edge_case_text(RNG, RNG.randrange(60)) for _ in range(300)]


def _read_tokenizer_definition(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def _ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[WORD_BPE, BYTE_BPE])
def name(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def codec_and_library(name) -> tuple[BpeCodec, Tokenizer]:
    return BpeCodec(_read_tokenizer_definition(name)), load_tokenizer(
        _read_tokenizer_definition(name)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(" \n'st"), max_size=40),
        min_size=1,
        max_size=5,
    )
)
def test_encode_matches_reference_tokenizer(codec_and_library, texts):
    codec, tokenizer = codec_and_library
    assert codec.encode(pa.array(texts)).tolist() == [
        _ids(tokenizer, text) for text in texts
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 51_000), max_size=12))
def test_decode_matches_reference_tokenizer(codec_and_library, ids):
    codec, tokenizer = codec_and_library
    decoded = codec.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.tolist() == [tokenizer.decode(ids, skip_special_tokens=False)]


def test_joinable_byte_pairs_match_adjacent_pairs_in_vocabulary(name):
    model = json.loads(_read_tokenizer_definition(name))["model"]
    tokens = (
        token.removesuffix("</w>")
        for token in model["vocab"]
        if not token.endswith("text|>")
    )
    adjacent_pairs = {
        (ord(left), ord(right))
        for token in tokens
        for left, right in zip(token, token[1:])
    }
    assert (
        set(
            map(
                tuple, np.argwhere(MergeTable(model["vocab"], model["merges"]).joinable)
            )
        )
        == adjacent_pairs
    )


def test_columns_are_encoded_and_decoded_without_a_shuffle(
    spark, name, codec_and_library
):
    encoding = BytePairEncoding(spark, vocabulary_path(name))
    tokenizer = codec_and_library[1]
    result_df = documents(spark, assign_random_ids(TEXTS)).select(
        "doc_id", encoding.encode("text").alias("ids")
    )
    result_df = result_df.withColumn("decoded", encoding.decode("ids"))
    expected = [
        (n, _ids(tokenizer, text), tokenizer.decode(_ids(tokenizer, text), False))
        for n, text in assign_random_ids(TEXTS)
    ]
    assert_rows(result_df, expected)
    assert "Exchange" not in plan_of(result_df)
    invalid_ids_df = table(
        spark, "ids array<bigint>", [(None,), ([None, -1, 0, 10**6],)]
    )
    assert_rows(invalid_ids_df.select(encoding.decode("ids")), [("",), ("!",)])


def test_rejects_tokenizer_whose_tokens_cross_word_boundaries(spark, tmp_path):
    spec = json.loads(_read_tokenizer_definition(BYTE_BPE)) | {
        "normalizer": {"type": "Prepend", "prepend": "_"}
    }
    (tmp_path / "tokenizer.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="across the spaces"):
        BytePairEncoding(spark, str(tmp_path / "tokenizer.json"))


def test_word_cache_eviction_does_not_change_results():
    cache = WordCache(
        lambda words: pa.array(
            [list(word.encode()) for word in words], pa.list_(pa.int32())
        ),
        8,
    )
    for text in TEXTS[1:40]:
        assert cache.encode(pa.array([text])).tolist() == [list(text.encode())]


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_perfect_hash_is_minimal(count):
    keys = np.arange(count) * 1024 - 7
    perfect_hash = PerfectHash.from_bytes(PerfectHash.build(keys).to_bytes())
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert perfect_hash.words.nbytes <= count / 2 + 64


def test_token_store_writes_raw_ids_in_key_order_and_supports_lookups(spark, tmp_path):
    tokenizer = load_tokenizer(_read_tokenizer_definition(BYTE_BPE))
    rows = assign_random_ids(TEXTS)
    store_dir = tmp_path / "a store"
    null_or_duplicate_id_rows = [
        (None, "no id"),
        rows[7],
        (rows[1][0], "later by text"),
    ]
    write_token_store(
        documents(spark, rows + null_or_duplicate_id_rows),
        str(store_dir),
        vocabulary_path(BYTE_BPE),
        2,
        20,
    )
    keys, ids = zip(*((n, [*_ids(tokenizer, text), 2]) for n, text in sorted(rows)))
    shard_bytes = b"".join(
        file.read_bytes() for file in sorted(store_dir.glob("shards/*.ids"))
    )
    assert shard_bytes == np.concatenate(ids).astype("<u2").tobytes()

    # Simulate a partially written shard left by a lost executor.
    (store_dir / "shards" / "000000-lost.ids").write_bytes(b"cut short")
    store = TokenStore.open(spark, str(store_dir))
    expected = list(zip(keys, accumulate(map(len, ids), initial=0), map(len, ids), ids))
    assert_rows(store.fetch(store.keys(spark)), expected)
    lookup_keys = [
        (key,) for key in (*keys[::3], keys[0], None, *range(10**6, 10**6 + 500))
    ]
    assert_rows(store.fetch(table(spark, "doc_id bigint", lookup_keys)), expected[::3])
    assert [store.get(key).tolist() for key in keys] == list(ids)
    assert all(store.get(key) is None for key in range(10**6, 10**6 + 500))
