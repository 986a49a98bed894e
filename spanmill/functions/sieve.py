"""Bloom filters over hashed phrase prefixes, used to find candidate token spans for phrase matching.

Each prefix sets a few bits in one 64-bit word, marking it as either a complete phrase or the start of a longer one.
The filter has no false negatives but may have false positives, so candidates are always verified against the actual
phrases. Its size is capped, which makes it safe to broadcast. A lexicon that exceeds its capacity is partitioned into
*shards* by the first two tokens. Each span is checked only against its own shard, so the false positive rate does not
grow with the size of the lexicon.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from spanmill.functions.tokens import TokenBatch, expand_runs, nest, unnest

MAX_SIEVE_WORDS = 1 << 23
# This load factor gives a false positive rate of about 1 in 200.
_MAX_PREFIXES_PER_WORD = 4
_ENDS = np.uint64(0xBF58476D1CE4E5B9)
_GOES_ON = np.uint64(0x94D049BB133111EB)
_SHARD = np.uint64(0xD6E8FEB86659FD93)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sieve_words(prefixes: int) -> int:
    """Return the number of 64-bit words per Bloom filter for the given prefix count, capped at 64 MiB."""
    return min(prefixes + 1, MAX_SIEVE_WORDS)


def bloom_shard_count(prefixes: int) -> int:
    """Return the number of Bloom filter shards needed for the given prefix count."""
    return prefixes // (_MAX_PREFIXES_PER_WORD * MAX_SIEVE_WORDS) + 1


def _hash_tokens(tokens: pa.DictionaryArray) -> np.ndarray:
    vocabulary = tokens.dictionary.to_numpy(zero_copy_only=False)
    return pd.util.hash_array(vocabulary, categorize=False)[tokens.indices.to_numpy()]


def _bloom_masks(hashes: np.ndarray, salt: np.ndarray) -> np.ndarray:
    mixed, one = hashes * salt, np.uint64(1)
    return (
        one << (mixed >> 58)
        | one << (mixed >> 52 & 63)
        | one << (mixed >> 46 & 63)
        | one << (mixed >> 40 & 63)
    )


def _shard_ids(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (hashes * _SHARD >> 32) * np.uint64(shards) >> 32


def build_bloom_masks(
    phrase_keys: pa.Array, num_words: int, shards: int = 1
) -> pa.RecordBatch:
    """Compute the Bloom filter bitmask of every phrase prefix, as ``shard, word, mask`` rows."""
    tokens, rows = unnest(pc.split_pattern(phrase_keys, " "))
    hashes = _hash_tokens(tokens.dictionary_encode())
    is_last = np.diff(rows, append=-1) != 0
    positions = phrase_starts = np.flatnonzero(np.diff(rows, prepend=-1))
    while len(positions):
        positions = positions[~is_last[positions]] + 1
        hashes[positions] += hashes[positions - 1] * _MULTIPLIER
    shard = _shard_ids(hashes[phrase_starts + ~is_last[phrase_starts]], shards)[rows]
    columns = {
        "shard": shard,
        "word": hashes % num_words,
        "mask": _bloom_masks(hashes, np.where(is_last, _ENDS, _GOES_ON)),
    }
    return pa.record_batch(
        {name: values.view(np.int64) for name, values in columns.items()}
    )


@dataclass(frozen=True)
class PhraseBloomFilter:
    """One shard of a Bloom filter over phrases of at most ``longest`` tokens."""

    bits: np.ndarray
    longest: int
    shard: int = 0
    shards: int = 1

    @staticmethod
    def filled(masks: pa.RecordBatch | pa.Table, num_words: int) -> np.ndarray:
        """Build the filter's bit array by ORing each mask into its word."""
        bits = np.zeros(num_words, np.int64)
        np.bitwise_or.at(bits, masks["word"].to_numpy(), masks["mask"].to_numpy())
        return bits.view(np.uint64)

    def _has(self, prefixes: np.ndarray, salt: np.uint64) -> np.ndarray:
        return (
            _bloom_masks(prefixes, salt)
            & ~self.bits[(prefixes % len(self.bits)).view(np.int64)]
            == 0
        )

    def _passing_runs(
        self, hashes: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find candidate spans by extending from all tokens at once while the filter reports a matching prefix."""
        has_next = np.diff(rows, append=-1) == 0
        first = np.arange(len(hashes))
        prefix_hashes = hashes
        candidates = [np.empty((2, 0), np.int64)]
        while len(first) and (length := len(candidates)) <= self.longest:
            in_shard = (
                length > 2 or _shard_ids(prefix_hashes, self.shards) == self.shard
            )
            match_starts = first[in_shard & self._has(prefix_hashes, _ENDS)]
            candidates.append(np.stack([match_starts, match_starts + length - 1]))
            # A longer span's shard depends on its first two tokens, so always extend to the second token.
            can_extend = has_next[first + length - 1] & (
                length == 1 or in_shard & self._has(prefix_hashes, _GOES_ON)
            )
            first = first[can_extend]
            prefix_hashes = (
                prefix_hashes[can_extend] * _MULTIPLIER + hashes[first + length]
            )
        spans = np.hstack(candidates)
        return tuple(spans[:, np.argsort(spans[0], kind="stable")])

    def sift(
        self, texts: pa.Array, phrase_keys: pa.Array | None, case_sensitive: bool
    ) -> pa.ListArray:
        """Return each text's candidate spans, sorted by start then end and restricted to ``phrase_keys`` if given."""
        batch = TokenBatch(texts)
        tokens = batch.tokens().dictionary_encode()
        if not case_sensitive:
            lowercased = [
                word.lower()
                for word in tokens.dictionary.to_numpy(zero_copy_only=False)
            ]
            tokens = pa.DictionaryArray.from_arrays(
                tokens.indices, pa.array(lowercased, pa.string())
            )

        first, last = self._passing_runs(_hash_tokens(tokens), batch.rows)
        token_indices, span_ids = expand_runs(first, last)
        keys = pc.binary_join(
            nest(tokens.take(token_indices).dictionary_decode(), span_ids, len(first)),
            " ",
        )
        if phrase_keys is not None:
            is_match = pc.is_in(keys, phrase_keys).to_numpy(zero_copy_only=False)
            first = first[is_match]
            last = last[is_match]
            keys = keys.filter(is_match)
        fields = {
            **batch.offsets(first, last),
            "entity_text": batch.stretches(first, last),
            "phrase_key": keys,
        }
        return nest(fields, batch.rows[first], batch.size)
