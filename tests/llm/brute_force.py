"""Brute-force reference implementations of the corpus rules. Input rows are ``(doc_id, text)`` with unique IDs."""

import re
from collections import Counter, defaultdict
from fractions import Fraction


def _ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def expected_exact_duplicates(rows: list[tuple]) -> list[tuple]:
    """Group exact duplicates and return ``(doc_id, keep_id, group_size, kept)`` for each document."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return [
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in groups.values()
        for doc_id in ids
    ]


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", _ascii_lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def expected_near_duplicates(rows: list[tuple], threshold: Fraction) -> list[tuple]:
    """Return ``(doc_id, n_shingles, component_id, kept)`` using Jaccard similarity on all pairs sharing a shingle."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for doc_id, doc_shingles in shingle_sets.items():
        for other, shared in Counter(
            other for shingle in doc_shingles for other in inverted_index[shingle]
        ).items():
            if doc_id not in groups[other] and shared >= threshold * (
                len(doc_shingles) + len(shingle_sets[other]) - shared
            ):
                groups |= dict.fromkeys(
                    merged := groups[doc_id] | groups[other], merged
                )
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def without_repeats(rows: list[tuple], ngram_size: int) -> list[tuple]:
    """Remove byte n-grams seen in earlier documents. Return each ``doc_id``, removed ranges and remaining bytes."""
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        content = (text or "").encode()
        ngrams, mask = [
            content[i : i + ngram_size] for i in range(len(content) - ngram_size + 1)
        ], bytearray(len(content))
        for i, ngram in enumerate(ngrams):
            if ngram in seen:
                mask[i : i + ngram_size] = b"x" * ngram_size
        seen.update(ngrams)
        removed_ranges = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        result.append(
            (
                doc_id,
                removed_ranges,
                bytes(byte for byte, masked in zip(content, mask) if not masked),
            )
        )
    return result


def expected_contamination(
    rows: list[tuple], benchmark_items: list[tuple]
) -> list[tuple]:
    """Return ``(doc_id, n_words, n_hit, item_ids, contaminated)`` based on n-gram overlap with benchmark items."""

    def tokenize(text: str | None) -> tuple:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _ascii_lower(text)))

    ngram_index, result = defaultdict(set), []
    for item_id, words in (
        (item_id, tokenize(text)) for item_id, text in benchmark_items
    ):
        for i in range(max(len(words) - 12, bool(words))):
            ngram_index[words[i : i + 13]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        matches = [
            (i, n)
            for n in ngram_sizes
            for i in range(len(words) - n + 1)
            if words[i : i + n] in ngram_index
        ]
        hit_positions = {pos for i, n in matches for pos in range(i, i + n)}
        item_ids = sorted(
            {item for i, n in matches for item in ngram_index[words[i : i + n]]}
            - {None}
        )
        result.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                item_ids,
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return result


def find_high_confidence_pii(text: str | None) -> list[tuple]:
    """Return ``(kind, start, end)`` for each PII match, grouped by kind and ordered by start offset."""

    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_valid_card_number(value: str) -> bool:
        luhn_sum = sum(
            sum(divmod(digit << i % 2, 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(float, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
