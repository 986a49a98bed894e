"""NumPy routines for suffix-based deduplication: suffix selection, serialization and per-bucket sorting.

Sorting every suffix would shuffle each byte of the corpus ``span`` times. Instead, every window of ``span`` bytes is
mapped to its *anchor* (minimizer), its substring with the lowest hash. Equal windows have equal anchors at equal
offsets, and adjacent windows usually share one. Only the suffixes starting at anchors are sorted, each with its
preceding bytes, yet every window is still compared byte for byte.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from spanmill.llm.batches import sizes_to_offsets, mix64, ranges

# A suffix represents the windows that start between ``near`` and ``far`` bytes before it.
SUFFIX_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("offset", "<i4"), ("near", "u1"), ("far", "u1")]
)
_BLOCK_BITS = 16


def _reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeated doubling. The last two operands may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left << 13 | left >> 19) + right) * np.uint32(0x9E3779B1)


def _position_hashes(suffixes: np.ndarray) -> np.ndarray:
    return mix64(mix64(suffixes["doc_id"]) + suffixes["offset"].astype(np.uint64))


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix (Bentley and Sedgewick, 1997), using 8-byte keys.

    Each pass three-way partitions all unsorted ranges around a random pivot. Rows equal to the pivot advance to their
    next key.
    """
    words = (
        np.pad(strings, ((0, 0), (0, -strings.shape[1] % 8)))
        .view(">u8")
        .astype(np.uint64)
    )
    width = words.shape[1]
    rng = np.random.default_rng(0)
    order = np.empty(len(words), np.int64)
    rows = np.arange(len(words))
    starts = np.array([0])
    sizes = np.array([len(words)])
    depths = np.array([0])
    while True:
        is_active = (sizes > 1) & (depths < width)
        is_active_row = np.repeat(is_active, sizes)
        order[ranges(starts[~is_active], sizes[~is_active])] = rows[~is_active_row]
        rows = rows[is_active_row]
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        if not len(rows):
            return order
        offsets = sizes_to_offsets(sizes)[:-1]
        keys = words.take(rows * width + np.repeat(depths, sizes))
        pivots = np.repeat(
            keys[offsets + (rng.random(len(sizes)) * sizes).astype(np.int64)], sizes
        )
        is_less, is_greater = keys < pivots, keys > pivots
        n_less, n_greater = (
            np.add.reduceat(mask, offsets, dtype=np.int64)
            for mask in (is_less, is_greater)
        )
        rows = rows[
            np.argsort(is_greater.view(np.int8) - is_less.view(np.int8), kind="stable")
        ]
        starts = np.concatenate([starts, starts + n_less, starts + sizes - n_greater])
        sizes = np.concatenate([n_less, sizes - n_less - n_greater, n_greater])
        depths = np.concatenate([depths, depths + 1, depths])


def _common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix (LCP) of each row and the previous row."""
    is_mismatch = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=is_mismatch[1:, :-1])
    return is_mismatch.argmax(axis=1)


@dataclass(frozen=True)
class WindowGeometry:
    """Layout of ``span``-byte windows. A suffix's *context* is ``reach`` preceding bytes plus its first ``span``."""

    span: int

    @property
    def reach(self) -> int:
        return min(self.span * 3 // 5, 255)

    @property
    def anchor(self) -> int:
        return self.span - self.reach

    def choose(
        self, data: np.ndarray, doc_offsets: np.ndarray, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return :data:`SUFFIX_DTYPE` records covering all the documents' windows, and their positions in ``data``."""
        suffixes = [np.zeros(0, SUFFIX_DTYPE)]
        positions = [np.zeros(0, np.int64)]
        block_size = (1 << _BLOCK_BITS) - self.reach
        for start in range(0, len(data) - self.span + 1, block_size):
            hashes = _reduce_sliding_windows(
                data[start : start + block_size + self.span - 1].astype(np.uint32),
                self.anchor,
                _combine_hashes,
            )
            indexed_hashes = hashes >> _BLOCK_BITS << _BLOCK_BITS | np.arange(
                len(hashes), dtype=np.uint32
            )
            minimizers = _reduce_sliding_windows(
                indexed_hashes, self.reach + 1, np.minimum
            )
            run_offsets = np.flatnonzero(
                np.concatenate([[True], minimizers[1:] != minimizers[:-1], [True]])
            )
            anchor_starts = start + minimizers[run_offsets[:-1]].astype(np.int64) % (
                1 << _BLOCK_BITS
            )
            rows = np.searchsorted(doc_offsets, anchor_starts, "right") - 1
            first_window = np.maximum(start + run_offsets[:-1], doc_offsets[rows])
            last_window = np.minimum(
                start + run_offsets[1:] - 1, doc_offsets[rows + 1] - self.span
            )
            fields = (
                doc_ids[rows],
                anchor_starts - doc_offsets[rows],
                anchor_starts - last_window,
                anchor_starts - first_window,
            )
            suffixes.append(
                np.rec.fromarrays(
                    [field[first_window <= last_window] for field in fields],
                    SUFFIX_DTYPE,
                )
            )
            positions.append(anchor_starts[first_window <= last_window])
        return np.concatenate(suffixes), np.concatenate(positions)

    def contexts(self, data: np.ndarray) -> np.ndarray:
        """Return a view with one context row for each position in ``data``."""
        return sliding_window_view(
            np.pad(data, (self.reach, self.span)), self.reach + self.span
        )

    def anchors(self, contexts: np.ndarray) -> np.ndarray:
        """Return the anchor (leading bytes) of each suffix."""
        return contexts[:, self.reach : self.span]

    def keys(self, anchors: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        """Build each suffix's partition key: its anchor, salted with a position hash to spread hot anchors."""
        salt = _position_hashes(suffixes).view(np.uint8).reshape(-1, 8)
        return np.hstack([anchors, salt]).view(f"S{self.anchor + 8}").ravel()

    def pack(self, suffixes: np.ndarray, contexts: np.ndarray) -> bytes:
        """Serialize and compress suffixes, keeping only the context bytes that their windows cover."""
        shifts = np.arange(self.reach + 1)[:, None]
        columns = np.arange(-self.reach, self.span)
        is_covered = (columns >= -shifts)[suffixes["far"]] & (
            columns < self.span - shifts
        )[suffixes["near"]]
        byte_planes = suffixes.view(np.uint8).reshape(-1, SUFFIX_DTYPE.itemsize).T
        frames = (
            len(suffixes).to_bytes(4, "little") + byte_planes.tobytes(),
            contexts[is_covered],
        )
        return b"".join(pa.compress(frame, "zstd", asbytes=True) for frame in frames)

    def unpack(self, block: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Deserialize a block from :meth:`pack`. Context bytes outside a suffix's windows are arbitrary."""
        with pa.input_stream(pa.py_buffer(block), "zstd") as stream:
            count = int.from_bytes(stream.read(4), "little")
            byte_planes, data = np.split(
                np.frombuffer(stream.read(), np.uint8), [count * SUFFIX_DTYPE.itemsize]
            )
        suffixes = np.frombuffer(
            byte_planes.reshape(SUFFIX_DTYPE.itemsize, count).T.tobytes(), SUFFIX_DTYPE
        )
        max_shifts = suffixes["far"].astype(np.int64)
        return (
            suffixes,
            self.contexts(data)[
                sizes_to_offsets(max_shifts - suffixes["near"] + self.span)[:-1]
                + max_shifts
            ],
        )

    def compare(
        self, suffixes: np.ndarray, contexts: np.ndarray, shared_anchors: np.ndarray
    ) -> "Findings":
        """Find the windows in one bucket that also occur in a document with a smaller ``doc_id``.

        The ``shared_anchors`` also occur in other buckets, so windows with those anchors are marked undecided unless
        they are repeats within this bucket.
        """
        order = multikey_quicksort(contexts[:, self.reach :])
        forward_lcp = _common_prefix_lengths(contexts[order, self.reach :])
        group_starts = np.flatnonzero(forward_lcp < self.anchor)
        doc_ids = suffixes["doc_id"][order]
        group_sizes = np.diff(group_starts, append=len(order))
        is_shared = np.zeros(len(group_starts), bool)
        for end in (0, -1):
            is_shared[end] = (
                (shared_anchors == self.anchors(contexts)[order[end]]).all(axis=1).any()
            )
        has_multiple_docs = np.minimum.reduceat(
            doc_ids, group_starts
        ) < np.maximum.reduceat(doc_ids, group_starts)
        candidates = np.flatnonzero(
            np.repeat(has_multiple_docs | is_shared, group_sizes)
        )
        suffixes = suffixes[order[candidates]]
        contexts = contexts[order[candidates]]
        forward_lcp = forward_lcp[candidates]
        doc_ids = doc_ids[candidates]

        reversed_prefixes = np.ascontiguousarray(contexts[:, : self.reach][:, ::-1])
        order = multikey_quicksort(reversed_prefixes)
        backward_lcp = _common_prefix_lengths(reversed_prefixes[order])
        ranks = np.argsort(order)
        shifts = np.arange(self.reach + 1)[:, None]
        has_window = (suffixes["near"] <= shifts) & (shifts <= suffixes["far"])
        is_repeat = np.zeros_like(has_window)
        for shift, mask in enumerate(has_window):
            rows = np.flatnonzero(mask)
            # Two windows are equal if their suffixes fall in the same LCP interval in both sort orders.
            interval_keys = (
                np.cumsum(forward_lcp < self.span - shift)[rows] * (len(candidates) + 1)
                + np.cumsum(backward_lcp < shift)[ranks[rows]]
            )
            codes, unique_keys = pd.factorize(interval_keys)
            min_doc_ids = np.full(len(unique_keys), np.iinfo(np.int64).max)
            np.minimum.at(min_doc_ids, codes, doc_ids[rows])
            is_repeat[shift, rows] = min_doc_ids[codes] < doc_ids[rows]
        return Findings(
            suffixes,
            contexts,
            is_repeat,
            has_window & ~is_repeat & np.repeat(is_shared, group_sizes)[candidates],
        )


@dataclass(frozen=True)
class Splitters:
    """Sorted ``keys`` that range-partition the suffixes. Each range is hash-partitioned into ``parts`` buckets.

    Equal anchors go to the same bucket, unless a splitter has that anchor too. Such anchors may be hot keys, so they
    are spread across buckets.
    """

    windows: WindowGeometry
    keys: np.ndarray
    parts: int

    @property
    def n_ranges(self) -> int:
        return len(self.keys) + 1

    @property
    def _anchors(self) -> np.ndarray:
        return self.keys.view(np.uint8).reshape(-1, self.keys.itemsize)[
            :, : self.windows.anchor
        ]

    def buckets(self, anchors: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        """Return the bucket id of each suffix."""
        range_ids = np.searchsorted(self.keys, self.windows.keys(anchors, suffixes))
        if self.parts == 1:
            return range_ids
        boundary_indices = np.clip([range_ids - 1, range_ids], 0, len(self.keys) - 1)
        is_shared = (self._anchors[boundary_indices] == anchors).all(axis=2).any(axis=0)
        anchor_hashes = reduce(
            lambda acc, column: mix64(acc + column),
            anchors.T,
            np.ones(len(anchors), np.uint64),
        )
        sub_buckets = np.where(
            is_shared, mix64(_position_hashes(suffixes)), anchor_hashes
        ) % np.uint64(self.parts)
        return range_ids * self.parts + sub_buckets.astype(np.int64)

    def shared_anchors(self, bucket: int) -> np.ndarray:
        """Return the anchors of a bucket that may also occur in other buckets."""
        range_id = bucket // self.parts
        return self._anchors[max(range_id - 1, 0) : range_id + 1]


@dataclass(frozen=True)
class Findings:
    """Per-window comparison results: ``[shift, i]`` is the window that starts ``shift`` bytes before suffix ``i``."""

    suffixes: np.ndarray
    contexts: np.ndarray
    is_repeat: np.ndarray
    is_undecided: np.ndarray
