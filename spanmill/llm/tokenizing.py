"""Shared tokenization utilities: vocabulary files, a cache of encoded words and token id formats."""

import os
import string
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from spanmill.llm.batches import from_byte_buffer, to_byte_buffer
from spanmill.sources.storage import read_bytes

# Bytes that can start a whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_SPACING_PROBE = (
    "It's  a \n test , of 12 345 spaces.\n\n And... \t more,\n\nand e.g. so.\nOn "
)


def vocabulary_path(name: str) -> str:
    """Return the URI of a file in the local directory set by the ``TOKENIZER_DIR`` environment variable."""
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def load_tokenizer(definition: bytes) -> Tokenizer:
    """Load a tokenizer without truncation or padding, single-threaded by default to leave cores for other tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def read_tokenizer_definition(spark: SparkSession, path: str) -> bytes:
    """The content of a ``tokenizer.json``; fails for a tokenizer that cannot be applied word by word."""
    definition = read_bytes(spark, path)
    tokenizer = load_tokenizer(definition)
    probe = " ".join(
        [
            _SPACING_PROBE,
            *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
        ]
    )
    words, _ = split_words(pa.array([probe]))
    full_encoding, *word_encodings = tokenizer.encode_batch(
        [probe, *words.tolist()], add_special_tokens=False
    )
    if full_encoding.ids != list(
        chain.from_iterable(encoding.ids for encoding in word_encodings)
    ):
        raise ValueError(f"the tokens of {path} reach across the spaces between words")
    return definition


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words and return it with each text's offsets into that array.

    A word starts at a space or newline not followed by whitespace, and at a period or comma after a letter.
    """
    data, text_offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces, punctuation = (
        np.flatnonzero((data[:-1] == a) | (data[:-1] == b)) for a, b in (b" \n", b".,")
    )
    is_boundary[spaces], is_boundary[punctuation] = (
        ~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]],
        _IS_LETTER[data[punctuation - 1]],
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return from_byte_buffer(data, word_offsets).view(pa.string()), np.searchsorted(
        word_offsets, text_offsets
    )


class WordCache:
    """Word-by-word encoder that caches token ids for up to ``capacity`` bytes of words."""

    def __init__(
        self, encode_words: Callable[[list[str]], pa.ListArray], capacity: int = 3 << 20
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        words, text_offsets = split_words(texts)
        n_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_words = (
            dict_array.dictionary[n_cached:].to_numpy(zero_copy_only=False).tolist()
        )
        ids = (
            pa.concat_arrays([self._ids, self._encode_words(new_words)])
            if new_words
            else self._ids
        )
        # Frequent words tend to appear early, so evict the newest entries when the cache is full.
        _, cumulative_bytes = to_byte_buffer(dict_array.dictionary)
        n_retained = (
            len(ids)
            if cumulative_bytes[-1] <= self._capacity
            else np.searchsorted(cumulative_bytes, self._capacity * 3 // 4) - 1
        )
        self._words, self._ids = dict_array.dictionary[:n_retained], ids[:n_retained]
        ids_by_word = ids.take(dict_array.indices[n_cached:])
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(text_offsets), ids_by_word.values
        )


def ids_type(packed: bool) -> str:
    """Return the Spark type for a document's token ids: an array, or little-endian uint32 binary if ``packed``."""
    return "binary" if packed else "array<int>"


def format_ids(ids: pa.ListArray, packed: bool) -> pa.Array:
    """Convert lists of token ids to the type given by :func:`ids_type`."""
    return (
        from_byte_buffer(ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy())
        if packed
        else ids
    )
