"""Tokenization with character offsets.

Spark's regex functions return matches without their positions, and a cumulative sum of lengths requires a shuffle that
streaming queries do not support. Offsets are instead computed in one vectorized pass over each Arrow batch slice.
"""

import unicodedata
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from spanmill.functions.slices import sliced_udf
from spanmill.functions.text import WHITE_SPACE

_SPACE, _WORD, _SYMBOL = range(3)


def _classify_character(character: str) -> int:
    if character in WHITE_SPACE:
        return _SPACE
    return _WORD if unicodedata.category(character)[0] in "LN" else _SYMBOL


class TokenBatch:
    """The tokens of a batch of texts, stored as flat arrays.

    ``starts`` and ``ends`` are offsets into the concatenated text, ``rows`` holds each token's row index, and
    ``origins`` holds the start offset of each text.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.fill_null("")
        self.size = len(texts)
        self.text = " " + " ".join(texts.to_numpy(zero_copy_only=False)) + " "
        self.origins = np.cumsum(np.r_[0, pc.utf8_length(texts).to_numpy()] + 1)

        code_points = np.frombuffer(self.text.encode("utf-32-le"), np.int32)
        distinct_code_points = np.flatnonzero(np.bincount(code_points))
        class_lookup = np.zeros(distinct_code_points[-1] + 1, np.uint8)
        class_lookup[distinct_code_points] = [
            _classify_character(chr(code)) for code in distinct_code_points
        ]
        char_classes = class_lookup.take(code_points)
        is_boundary = (char_classes[1:] != _WORD) | (char_classes[:-1] != _WORD)
        self.starts = np.flatnonzero(is_boundary & (char_classes[1:] != _SPACE)) + 1
        self.ends = np.flatnonzero(is_boundary & (char_classes[:-1] != _SPACE)) + 1
        self.rows = np.repeat(
            np.arange(self.size), np.diff(np.searchsorted(self.starts, self.origins))
        )

    def tokens(self) -> pa.Array:
        """Return the text of every token."""
        data = self.text.encode()
        byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        bounds = np.r_[
            0, byte_offsets[np.column_stack([self.starts, self.ends]).ravel()]
        ]
        gaps_and_tokens = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
        )
        return gaps_and_tokens.take(np.arange(1, len(gaps_and_tokens), 2)).cast(
            pa.string()
        )

    def offsets(
        self, first: np.ndarray | slice, last: np.ndarray | slice
    ) -> dict[str, np.ndarray]:
        """Return the row-relative ``start_pos`` and ``end_pos`` of the token spans from ``first`` to ``last``."""
        row_offsets = self.origins[self.rows[first]]
        return {
            "start_pos": (self.starts[first] - row_offsets).astype(np.int32),
            "end_pos": (self.ends[last] - row_offsets).astype(np.int32),
        }

    def stretches(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """Return the original text of the token spans from ``first`` to ``last``."""
        bounds = zip(self.starts[first].tolist(), self.ends[last].tolist())
        return pa.array([self.text[start:end] for start, end in bounds], pa.string())

    def subdivide(self, parents: np.ndarray, lengths: np.ndarray) -> None:
        """Split tokens into subwords in place.

        ``parents`` holds each subword's token index. The last subword of a token extends to the end of that token.
        """
        offsets = np.cumsum(lengths) - lengths
        starts = (
            self.starts[parents]
            + offsets
            - offsets[np.flatnonzero(np.diff(parents, prepend=-1))][parents]
        )
        self.ends = np.where(
            np.diff(parents, append=-1) == 0, starts + lengths, self.ends[parents]
        )
        self.starts, self.rows = starts, self.rows[parents]


def iter_text_slices(texts: pa.Array, size: int = 2 << 20) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``size`` bytes, not counting the first text of each slice."""
    bucket_changes = np.diff(
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // size, prepend=-1
    )
    return (
        texts[start:end]
        for start, end in pairwise([*np.flatnonzero(bucket_changes), len(texts)])
    )


def nest(values: pa.Array | dict, rows: np.ndarray, size: int) -> pa.ListArray:
    """Group flat values or struct fields into ``size`` lists by the list indices in ``rows``, which must be sorted."""
    if isinstance(values, dict):
        values = pa.StructArray.from_arrays(list(values.values()), list(values))
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(size + 1)).astype(np.int32), values
    )


def unnest(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and the list index of each. This is the inverse of :func:`nest`."""
    return lists.flatten(), np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def expand_runs(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the inclusive spans from ``first`` to ``last`` into flat indices and the span id of each."""
    lengths = last - first + 1
    span_ids = np.repeat(np.arange(len(first)), lengths)
    return (
        np.arange(len(span_ids)) + (last + 1 - np.cumsum(lengths))[span_ids],
        span_ids,
    )


def token_spans(text: Column | str) -> Column:
    """Return the tokens of a text with end-exclusive offsets, or an empty array if the text is null or blank."""

    @sliced_udf("array<struct<start_pos:int,end_pos:int,token:string>>")
    def tokenize(texts: pa.Array) -> pa.Array:
        batch = TokenBatch(texts)
        fields = {**batch.offsets(slice(None), slice(None)), "token": batch.tokens()}
        return nest(fields, batch.rows, batch.size)

    return tokenize(text)


def token_starts_by_page(text: Column | str, page_length: int) -> Column:
    """Return each page's token start offsets and the number of tokens that start before it.

    Every text has at least one page, even if it is empty.
    """

    @sliced_udf("array<struct<tokens_before:int,token_starts:array<int>>>")
    def find_starts(texts: pa.Array) -> pa.Array:
        batch = TokenBatch(texts)
        starts = batch.offsets(slice(None), slice(None))["start_pos"]
        page_to_row = np.repeat(
            np.arange(batch.size), np.diff(batch.origins) // page_length + 1
        )
        token_to_page = np.searchsorted(page_to_row, batch.rows) + starts // page_length
        pages = nest(pa.array(starts), token_to_page, len(page_to_row))
        tokens_before = pages.offsets.to_numpy()[:-1] - np.searchsorted(
            batch.rows, page_to_row
        ).astype(np.int32)
        return nest(
            {"tokens_before": tokens_before, "token_starts": pages},
            page_to_row,
            batch.size,
        )

    return find_starts(text)
