"""Byte-pair encoding and decoding, with forced-boundary splitting.

Two bytes that are not adjacent in any vocabulary token can never be merged, so there is a token boundary between
them regardless of context. Words are split at all such boundaries, the fragments are encoded independently, and
their ids are concatenated. The ids match those of the ``tokenizers`` library. That library is used here only for
normalization and pre-tokenization, so that both implementations handle every Unicode character identically.
"""

import heapq
import json
import re
from collections.abc import Sequence
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from spanmill.llm.batches import apply_to_texts, sizes_to_offsets, cache_per_worker
from spanmill.llm.tokenizing import (
    WordCache,
    format_ids,
    ids_type,
    load_tokenizer,
    read_tokenizer_definition,
)

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 0x100))
_ALPHABET_END = 0x100 + len(_CODE_POINT_TO_BYTE)
# Maximum fragment length for the vectorized path. It applies one merge per fragment per pass, which is quadratic.
_SHORT_FRAGMENT = 48
_WORDS_PER_PASS = 8192


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    suffixes = {"", model.get("end_of_word_suffix") or ""}
    if (
        model["type"] != "BPE"
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or "ByteLevel" not in json.dumps(spec["pre_tokenizer"])
        or any(
            chr(code) + suffix not in model["vocab"]
            for code in [*_PRINTABLE, *_CODE_POINT_TO_BYTE]
            for suffix in suffixes
        )
        or (spec["decoder"] and spec["decoder"]["type"] != "ByteLevel")
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
        or any(
            token["normalized"] and spec["normalizer"] for token in spec["added_tokens"]
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


class MergeTable:
    """A vocabulary's ranked BPE merges, with a lookup table of mergeable byte pairs."""

    def __init__(self, vocab: dict[str, int], merges: list):
        pairs = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in merges
        ]
        # Deduplicate merges, keeping the last occurrence.
        pairs = list(dict.fromkeys(reversed(pairs)))[::-1]
        self._ranks = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs], np.int64
        )
        self._results = np.array(
            [vocab[left + right] for left, right in pairs], np.int64
        )
        # Every adjacent byte pair in a token was joined by some merge, so recording merge boundaries is sufficient.
        self.joinable = np.zeros((_ALPHABET_END + 1, _ALPHABET_END + 1), bool)
        self.joinable[
            [ord(left[-1]) for left, _ in pairs], [ord(right[0]) for _, right in pairs]
        ] = True

    def merge(self, ids: np.ndarray, start_mask: np.ndarray) -> None:
        """Apply merges in place. ``start_mask`` marks each fragment's first symbol; removed symbols are set to -1."""
        starts = np.flatnonzero(start_mask)
        sizes = np.diff(starts, append=len(ids))
        is_long = sizes > _SHORT_FRAGMENT
        self._merge_short(ids, start_mask, np.flatnonzero(np.repeat(~is_long, sizes)))
        for start, size in zip(starts[is_long], sizes[is_long]):
            ids[start : start + size] = self._merge_long(
                ids[start : start + size].tolist()
            )

    def _merge_short(
        self, ids: np.ndarray, start_mask: np.ndarray, positions: np.ndarray
    ) -> None:
        no_merge_rank = len(self._ranks)
        while len(positions):
            symbols = ids[positions]
            starts = np.flatnonzero(start_mask[positions])
            sizes = np.diff(starts, append=len(positions))
            ranks = self._ranks.get_indexer(symbols << 32 | np.roll(symbols, -1))
            ranks[ranks < 0] = ranks[starts + sizes - 1] = no_merge_rank
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(positions)), starts
            )
            has_merge = best_merges >> 32 < no_merge_rank
            rank, left = np.divmod(best_merges[has_merge], 1 << 32)
            ids[positions[left]], ids[positions[left + 1]] = self._results[rank], -1
            positions = positions[np.repeat(has_merge, sizes) & (ids[positions] >= 0)]

    def _merge_long(self, ids: list[int]) -> list[int]:
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = []

        def push_candidate(i: int) -> None:
            if (
                i >= 0
                and next_pos[i] < len(ids)
                and (pair := ids[i] << 32 | ids[next_pos[i]]) in self._ranks
            ):
                heapq.heappush(heap, (self._ranks.get_loc(pair), i, pair))

        for position in range(len(ids)):
            push_candidate(position)
        while heap:
            rank, left, pair = heapq.heappop(heap)
            right = next_pos[left]
            if right < len(ids) and pair == ids[left] << 32 | ids[right]:
                ids[left], ids[right] = int(self._results[rank]), -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return ids


class BpeCodec:
    """Encodes and decodes Arrow arrays by the content of a ``tokenizer.json``."""

    def __init__(self, definition: bytes):
        spec = json.loads(definition)
        model = spec["model"]
        vocab = spec["model"]["vocab"]
        self._merges = MergeTable(vocab, model["merges"])
        tokenizer = load_tokenizer(
            json.dumps(spec | {"model": model | {"vocab": {}, "merges": []}}).encode()
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str

        # Represent each added token as an extra alphabet symbol that can never be merged.
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._letter_of_added = {
            content: chr(code)
            for code, content in enumerate(added_tokens, _ALPHABET_END)
        }
        self._added = re.compile(
            f"({'|'.join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or '(?!)'})"
        )
        self._inner_ids, self._final_ids = (
            np.array(
                [
                    *(
                        vocab.get(chr(code) + suffix, -1)
                        for code in range(_ALPHABET_END)
                    ),
                    *added_tokens.values(),
                ]
            )
            for suffix in ("", model.get("end_of_word_suffix") or "")
        )
        self._cache = WordCache(self._encode_words)

        self._restores_bytes = spec["decoder"] is not None
        id_to_bytes = {
            token_id: self._decoded(token)
            for token, token_id in (vocab | added_tokens).items()
        }
        self._tokens = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)],
            pa.binary(),
        )

    def _decoded(self, token: str) -> bytes:
        if self._restores_bytes and max(map(ord, token)) < _ALPHABET_END:
            return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
        return token.encode()

    def _pre_tokens(self, word: str) -> list[str]:
        pre_tokens = []
        for part in self._added.split(word):
            if part in self._letter_of_added:
                pre_tokens.append(self._letter_of_added[part])
            else:
                pre_tokens += [
                    pre_token
                    for pre_token, _ in self._pre_tokenize(self._normalize(part))
                ]
        return pre_tokens

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        return pa.concat_arrays(
            [self._encode_some(batch) for batch in batched(words, _WORDS_PER_PASS)]
        )

    def _encode_some(self, words: Sequence[str]) -> pa.ListArray:
        pre_tokens, word_offsets = [], [0]
        for word in words:
            pre_tokens += self._pre_tokens(word)
            word_offsets.append(len(pre_tokens))
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        pre_token_offsets = sizes_to_offsets(list(map(len, pre_tokens)))
        ids = self._inner_ids[code_points]
        last_positions = pre_token_offsets[1:] - 1
        ids[last_positions] = self._final_ids[code_points[last_positions]]

        code_points = np.minimum(code_points, _ALPHABET_END)
        start_mask = ~self._merges.joinable[np.roll(code_points, 1), code_points]
        start_mask[pre_token_offsets[:-1]] = True
        self._merges.merge(ids, start_mask)
        offsets = sizes_to_offsets(ids >= 0)[pre_token_offsets[word_offsets]]
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids[ids >= 0].astype(np.int32)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return self._cache.encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy().view(np.uint32)
        tokens = self._tokens.take(np.minimum(flat_ids, len(self._tokens) - 1))
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                sizes_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        token_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), tokens)
        if self._restores_bytes:
            return pa.array(
                [
                    text.decode(errors="replace")
                    for text in pc.binary_join(token_lists, b"").tolist()
                ],
                pa.utf8(),
            )
        return pc.binary_join(token_lists, b" ").view(pa.utf8())


class BytePairEncoding:
    """Column functions for the byte-level BPE tokenizer in a ``tokenizer.json``. They shuffle nothing.

    Texts of any length are encoded whole. Null and empty texts have no ids. No special token is added, but one that is
    written out in a text gets its id.
    """

    def __init__(self, spark: SparkSession, path: str):
        definition = read_tokenizer_definition(spark, path)
        _validate_tokenizer_spec(json.loads(definition))
        # Broadcast the prebuilt lookup tables, which needs far less worker memory than parsing the file there.
        self._codec = cache_per_worker(
            spark, cloudpickle.loads, cloudpickle.dumps(BpeCodec(definition))
        )

    def encode(self, text: Column | str, packed: bool = False) -> Column:
        """Encode a text column as token ids, either as a list or ``packed`` as little-endian uint32 values."""
        get_codec = self._codec
        return apply_to_texts(
            lambda texts: format_ids(get_codec().encode(texts), packed),
            ids_type(packed),
            text,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an ``array<int>`` column to text, or to space-separated tokens if the tokenizer has no decoder.

        Null and unknown ids are skipped, and a null array decodes to an empty string.
        """
        get_codec = self._codec

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return get_codec().decode(id_lists.cast(pa.list_(pa.int32())))

        return F.arrow_udf(decode_batch, "string")(ids)

    def round_trip(self, text: Column | str, packed: bool = False) -> Column:
        """Encode and decode a text column in a single UDF, returning a struct of ``ids`` and ``decoded`` text."""
        get_codec = self._codec

        def encode_and_decode(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
            ids = get_codec().encode(texts)
            return format_ids(ids, packed), get_codec().decode(ids)

        return apply_to_texts(
            encode_and_decode, f"struct<ids:{ids_type(packed)},decoded:string>", text
        )
