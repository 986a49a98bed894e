"""A minimal perfect hash function over 64-bit keys, using cascaded bit arrays (Limasset et al., 2017)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from spanmill.llm.batches import sizes_to_offsets, mix64

_BITS_PER_KEY = 2


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return (mix64(mix64(keys) + np.uint64(level + 1)) % np.uint64(64 * n_words)).astype(
        np.int64
    )


@dataclass
class PerfectHash:
    """Maps n keys one-to-one to 0 .. n-1, using about 3.3 bits per key and 1.6 probes per lookup on average.

    A key is assigned to the first level where its bit position has no collision. Its slot is the rank of that bit,
    i.e. the number of set bits before it.
    """

    level_bounds: np.ndarray
    words: np.ndarray

    def __post_init__(self):
        self._bits_before = sizes_to_offsets(np.bitwise_count(self.words))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for a set of keys."""
        keys, levels = np.unique(keys), []
        while len(keys):
            n_words = len(keys) * _BITS_PER_KEY // 64 + 1
            positions = _bit_positions(keys, len(levels), n_words)
            is_unique = np.bincount(positions, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        return cls(
            sizes_to_offsets(list(map(len, levels))),
            np.concatenate([np.zeros(0, "<u8"), *levels]),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, end) in enumerate(pairwise(self.level_bounds)):
            word, bit = np.divmod(
                _bit_positions(keys[pending], level, end - start) + 64 * start, 64
            )
            mask = np.uint64(1) << bit.astype(np.uint64)
            found = self.words[word] & mask != 0
            slots[pending[found]] = (
                self._bits_before[word]
                + np.bitwise_count(self.words[word] & (mask - 1))
            )[found]
            pending = pending[~found]
            if not len(pending):
                break
        return slots

    def to_bytes(self) -> bytes:
        """Serialize as little-endian 64-bit words: the number of level bounds, the bounds, then the bit arrays."""
        return (
            np.array([len(self.level_bounds), *self.level_bounds], "<i8").tobytes()
            + self.words.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        """Deserialize the output of :meth:`to_bytes`."""
        values = np.frombuffer(data, "<i8")
        return cls(values[1 : values[0] + 1], values[values[0] + 1 :].view("<u8"))
