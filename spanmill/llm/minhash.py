"""Word shingling and one-permutation MinHash with optimal densification (Shrivastava, 2017)."""

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from spanmill.llm.batches import apply_to_texts, sizes_to_offsets, mix64, ranges

PARITY_WORDS = 16


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, and the count per text."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(token_lists.values).to_numpy() > 0
    n_words = np.diff(sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()])
    words = token_lists.values.filter(is_word).dictionary_encode()
    word_hashes = pd.util.hash_array(
        words.dictionary.to_numpy(zero_copy_only=False), categorize=False
    )

    # Zero padding stops shingles from crossing text boundaries and completes the single shingle of a short text.
    starts = sizes_to_offsets(n_words + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[ranges(starts[:-1], n_words)] = word_hashes[words.indices.to_numpy()]
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += padded[shift : shift + len(hashes)]
    counts = np.maximum(n_words - width + 1, n_words > 0)
    hashes = mix64(hashes[ranges(starts[:-1], counts)])
    offsets = sizes_to_offsets(counts)

    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first_occurrence = hashes != np.roll(hashes, 1)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return hashes[is_first_occurrence], np.diff(
        sizes_to_offsets(is_first_occurrence)[offsets]
    )


def compute_signatures(hashes: np.ndarray, sizes: np.ndarray, bins: int) -> np.ndarray:
    """Compute each set's MinHash signature: the minimum hash in each of ``bins`` equal ranges.

    Each empty bin probes the others in its own random order, shared by all sets, and copies the first non-empty bin.
    """
    bin_indices = np.repeat(np.arange(len(sizes)) * bins, sizes) + (
        (hashes >> 32).astype(np.int64) * bins >> 32
    )
    min_indices = np.flatnonzero(np.diff(bin_indices, prepend=-1))
    signatures = np.zeros(len(sizes) * bins, np.uint64)
    is_filled = np.zeros(len(sizes) * bins, bool)
    signatures[bin_indices[min_indices]], is_filled[bin_indices[min_indices]] = (
        hashes[min_indices],
        True,
    )

    empty_bins = np.flatnonzero(~is_filled & np.repeat(sizes > 0, bins))
    for probe_offsets in mix64(np.arange(bins * bins)).reshape(bins, bins).argsort(
        axis=0
    ) - np.arange(bins):
        probed_bins = empty_bins + probe_offsets[empty_bins % bins]
        signatures[empty_bins] = signatures[probed_bins]
        empty_bins = empty_bins[~is_filled[probed_bins]]
    return signatures.reshape(len(sizes), bins)


def _to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        sizes_to_offsets(sizes).astype(np.int32), values.ravel().view(np.int64)
    )


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH over shingles of ``width`` words, with signatures split into ``bands`` bands of ``rows`` values.

    Sets with Jaccard similarity s share no bucket with probability ``(1 - s ** rows) ** bands``: by default 6 in
    100,000 at 0.8, and 3 in 10 million at 0.85.
    """

    width: int = 5
    bands: int = 32
    rows: int = 6

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of ``n_shingles``, a 128-bit ``digest`` of the set, and LSH ``buckets`` (one per band)."""

        def compute(texts: pa.Array) -> tuple:
            hashes, sizes = compute_shingle_sets(texts, self.width)
            digests = [
                blake2b(text_hashes, digest_size=16).digest()
                for text_hashes in np.split(hashes, np.cumsum(sizes)[:-1])
            ]
            signatures = compute_signatures(
                hashes, sizes, self.bands * self.rows
            ).reshape(len(sizes), self.rows, self.bands)
            buckets = np.arange(self.bands, dtype=np.uint64)
            for row in range(self.rows):
                buckets = mix64(buckets + signatures[:, row])
            return (
                sizes,
                digests,
                _to_list_array(buckets, np.full_like(sizes, self.bands)),
            )

        return apply_to_texts(
            compute,
            "struct<n_shingles:bigint,digest:binary,buckets:array<bigint>>",
            text,
        )

    def full_set(self, text: Column | str) -> Column:
        """Return a struct of all ``shingles`` and their ``parity``, a bitmap in which each shingle flips one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
        """

        def compute(texts: pa.Array) -> tuple:
            hashes, sizes = compute_shingle_sets(texts, self.width)
            parity = np.zeros((len(sizes), PARITY_WORDS), np.uint64)
            indices = (
                np.repeat(np.arange(len(sizes)), sizes),
                (hashes >> 6) % PARITY_WORDS,
            )
            np.bitwise_xor.at(parity, indices, np.uint64(1) << (hashes & 63))
            return _to_list_array(hashes, sizes), _to_list_array(
                parity, np.full_like(sizes, PARITY_WORDS)
            )

        return apply_to_texts(
            compute, "struct<shingles:array<bigint>,parity:array<bigint>>", text
        )
