"""Feature hashing for tokens: the word, affixes and shape of each token and its neighbours."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Each template combines (attribute, offset) pairs, with offsets relative to the current token.
CONTEXT_TEMPLATES = (
    (),
    *(
        ((attr, 0),)
        for attr in (
            "word",
            "lower",
            "shape",
            "prefix",
            "suffix2",
            "suffix3",
            "suffix4",
            "suffix5",
        )
    ),
    *((("lower", offset),) for offset in (-2, -1, 1, 2)),
    *((("suffix3", offset),) for offset in (-1, 1, 2)),
    (("lower", -2), ("lower", -1)),
    (("lower", -1), ("lower", 0)),
    (("suffix3", -1), ("suffix3", 0)),
    (("suffix2", 0), ("suffix3", 1)),
    (("shape", -1), ("shape", 0), ("shape", 1)),
    (("lower", -3), ("lower", -2)),
)


def _apply_replacements(words: pa.Array, *replacements: tuple[str, str]) -> pa.Array:
    for pattern, replacement in replacements:
        words = pc.replace_substring_regex(words, pattern, replacement)
    return words


def _extract_attribute(name: str, words: pa.Array) -> pa.Array:
    if name == "word":
        return words
    if name == "shape":
        return _apply_replacements(
            words, (r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), (r"\p{N}+", "0")
        )
    lower = pc.utf8_lower(words)
    if name == "sounds":
        return _apply_replacements(
            lower, (r"[^\P{L}aeiou]", "c"), (r"(c*[aeiou]+c?)+", "a"), (r"\p{N}+", "0")
        )
    if name == "prefix":
        return pc.utf8_slice_codeunits(lower, 0, 3)
    return (
        lower
        if name == "lower"
        else pc.utf8_slice_codeunits(lower, -int(name.removeprefix("suffix")))
    )


def _hash_attribute(name: str, words: pa.Array) -> np.ndarray:
    """Hash an attribute of each word, appending a zero hash for padding positions outside a sequence."""
    values = _extract_attribute(name, words).to_numpy(zero_copy_only=False)
    return np.append(pd.util.hash_array(values, categorize=False), np.uint64(0))


def token_features(
    tokens: pa.Array, row_indices: np.ndarray, templates: tuple = CONTEXT_TEMPLATES
) -> np.ndarray:
    """Return one hash per token and template. Context stays within each token's sequence, given by ``row_indices``."""
    words = tokens.dictionary_encode()
    radius = max(abs(offset) for template in templates for _, offset in template)
    positions = np.arange(len(tokens)) + radius * (row_indices + 1)
    padded_word_ids = np.full(
        positions.max(initial=0) + radius + 1, len(words.dictionary)
    )
    padded_word_ids[positions] = words.indices.to_numpy()
    neighbours = {
        offset: padded_word_ids[positions + offset]
        for offset in range(-radius, radius + 1)
    }
    hashes = {
        name: _hash_attribute(name, words.dictionary)
        for name in {name for t in templates for name, _ in t}
    }

    features = np.empty((len(templates), len(tokens)), np.int32)
    for index, template in enumerate(templates):
        combined_hash = np.full(len(tokens), index + 1, np.uint64)
        for attr, offset in template:
            combined_hash = (
                combined_hash * _HASH_MULTIPLIER + hashes[attr][neighbours[offset]]
            )
        features[index] = (combined_hash * _HASH_MULTIPLIER) >> np.uint64(33)
    return features.T
