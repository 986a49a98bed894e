"""Tests for exact, near-duplicate and repeated-span deduplication against brute-force references."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spanmill.llm import near_duplicates, repeated_spans
from spanmill.llm.batches import to_byte_buffer
from spanmill.llm.exact_duplicates import (
    drop_exact_duplicates,
    compute_fingerprints,
    mark_exact_duplicates,
)
from spanmill.llm.minhash import compute_shingle_sets, compute_signatures
from spanmill.llm.near_duplicates import near_duplicate_groups
from spanmill.llm.repeated_spans import remove_repeated_spans
from spanmill.llm.suffixes import WindowGeometry, multikey_quicksort
from tests.helpers import assert_rows, assert_same_rows, table
from tests.llm import brute_force
from tests.llm.samples import (
    random_edge_case_text,
    documents,
    apply_random_edits,
    assign_random_ids,
    random_text,
    words,
)

EXACT_DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def _make_exact_duplicate_rows() -> list[tuple]:
    rng = random.Random(2)
    long_text = random_text(rng, 20_000)
    texts = [
        None,
        "",
        " ",
        "\x00",
        "a",
        "A",
        "é",
        "é",
        long_text,
        long_text + "x",
        long_text[:-1] + "x",
        "x" + long_text[1:],
    ]
    return assign_random_ids(texts + rng.choices(texts, k=30) + ["a hot text"] * 30)


def test_exact_dedup_keeps_largest_id(spark, join_strategy):
    marked_df = mark_exact_duplicates(documents(spark, _make_exact_duplicate_rows()))
    assert_rows(
        marked_df.select(*EXACT_DEDUP_COLUMNS),
        brute_force.expected_exact_duplicates(_make_exact_duplicate_rows()),
    )


def test_fingerprints_are_independent_of_chunk_size(spark):
    docs = documents(spark, _make_exact_duplicate_rows()[:12] * 2)
    assert_same_rows(
        compute_fingerprints(docs, chunk_bytes=97),
        compute_fingerprints(docs, chunk_bytes=1 << 20),
    )


def test_fingerprint_collisions_are_resolved_by_comparing_chunks(spark):
    rows = assign_random_ids([f"same start {suffix}" for suffix in "abcdef"] * 2)
    marked_df = mark_exact_duplicates(
        documents(spark, rows), chunk_bytes=4, primes=(2, 2)
    )
    assert_rows(
        marked_df.select(*EXACT_DEDUP_COLUMNS),
        brute_force.expected_exact_duplicates(rows),
    )


def test_exact_dedup_handles_null_and_duplicate_ids(spark):
    rows = [
        (1, "a", "y"),
        (1, "a", "x"),
        (None, "a", "z"),
        (None, "b", None),
        (1, "c", "w"),
        (2, "c", "v"),
    ]
    docs = table(spark, "doc_id bigint, text string, kept string", rows)
    expected = [(1, 1, 3, True)] * 2 + [
        (None, 1, 3, False),
        (None, None, 1, True),
        (1, 2, 2, False),
        (2, 2, 2, True),
    ]
    assert_rows(mark_exact_duplicates(docs).select(*EXACT_DEDUP_COLUMNS), expected)
    assert_rows(drop_exact_duplicates(docs), [rows[1], rows[3], rows[5]])


@pytest.mark.parametrize("length", [12, 40, 2000])
def test_densified_signatures_estimate_jaccard_similarity(length):
    rng = random.Random(length)
    estimates = []
    similarities = []
    for _ in range(60):
        original = random_text(rng, length)
        pair = [original, apply_random_edits(rng, original, 1 + length // 40)]
        left_signature, right_signature = compute_signatures(
            *compute_shingle_sets(pa.array(pair), 5), bins=192
        )
        left_shingles, right_shingles = map(brute_force.shingles, pair)
        assert left_signature.all() and right_signature.all()
        estimates.append(np.mean(left_signature == right_signature))
        similarities.append(
            len(left_shingles & right_shingles) / len(left_shingles | right_shingles)
        )
    assert np.mean(estimates) == pytest.approx(np.mean(similarities), abs=0.02)


def _make_near_duplicate_rows() -> list[tuple]:
    rng = random.Random(3)
    base_text = random_text(rng, 150)
    chain_words = words(rng, 400)
    passage = random_text(rng, 80)
    variants = [
        apply_random_edits(rng, base_text, rng.randrange(8)) for _ in range(400)
    ]
    chained_texts = [
        " ".join(chain_words[start : start + 104]) for start in range(0, 290, 7)
    ]
    # The first pair shares 17 of 20 shingles, exactly the Jaccard threshold; the second pair is just below it.
    borderline_texts = [
        " ".join(map(str, span))
        for span in (range(21), range(24), range(50, 138), range(50, 153))
    ]
    shared_prefix_texts = [f"{passage} {random_text(rng, 14)}" for _ in range(150)]
    short_texts = [
        None,
        "",
        " \t\n",
        "One two",
        "one\x0bTWO ",
        "one two three",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    short_texts += ["ha " * 9, "ha " * 5]
    edited_texts = [
        apply_random_edits(rng, text, num_edits)
        for text in (random_text(rng, 9000), random_text(rng, 30))
        for num_edits in (0, 1, 200)
    ]
    return assign_random_ids(
        variants
        + chained_texts
        + borderline_texts
        + shared_prefix_texts
        + short_texts * 2
        + edited_texts
    )


def test_near_duplicate_groups_match_brute_force_with_few_comparisons(
    spark, join_strategy, monkeypatch
):
    comparison_counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(edges, *args):
        comparison_counts.append(edges.count())
        return original_confirm(edges, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    rows = _make_near_duplicate_rows()
    expected = brute_force.expected_near_duplicates(rows, Fraction(85, 100))
    groups_df = near_duplicate_groups(
        documents(spark, [*rows, rows[0], (None, rows[0][1])]), 0.85
    )
    assert_rows(groups_df, [*expected, expected[0], (None, expected[0][1], None, True)])
    assert sum(comparison_counts) < 5 * len(rows)


def test_outliers_of_large_cluster_generate_few_candidate_pairs(spark, monkeypatch):
    pair_counts = []
    find_candidate_pairs = near_duplicates._meetings

    def candidate_pairs_spy(*args):
        pair_counts.append((pairs := find_candidate_pairs(*args)).count())
        return pairs

    def make_variant(doc_id: int) -> str:
        edit_positions = rng.sample(range(5, 295, 5), 6 if doc_id % 3 == 0 else 1)
        return " ".join(
            f"edit{doc_id}" if index in edit_positions else word
            for index, word in enumerate(base_words)
        )

    monkeypatch.setattr(near_duplicates, "_meetings", candidate_pairs_spy)
    base_words = words(rng := random.Random(7), 300)
    groups_df = near_duplicate_groups(
        documents(spark, [(n, make_variant(n)) for n in range(3000)]), 0.85
    )
    assert_rows(
        groups_df.select("doc_id", "component_id"),
        [(n, 1 if n % 3 else n) for n in range(3000)],
    )
    assert sum(pair_counts) < 3000


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 0, 0, 1, 255]), min_size=11, max_size=11),
        max_size=40,
    )
)
def test_multikey_quicksort_sorts_lexicographically(strings):
    matrix = np.array(strings, np.uint8).reshape(-1, 11)
    assert matrix[multikey_quicksort(matrix)].tolist() == sorted(strings)


def _make_repeated_span_rows() -> list[tuple]:
    rng = random.Random(4)
    source = random_text(rng, 20_000)
    common_line = "a line that a third of all documents have"

    def sample_excerpt() -> str:
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([30, 40, 45, 60, 300])]

    mixed_texts = [
        random_edge_case_text(rng, 5).join(
            sample_excerpt() for _ in range(rng.randrange(5))
        )
        for _ in range(100)
    ]
    skewed_texts = [
        rng.choice(["", "so ", "it is "])
        + common_line
        + "".join(rng.choices("xy", k=9))
        for _ in range(80)
    ]
    edge_case_texts = [
        "0123456789" * 5,
        "0123456789" * 5,
        ("0123456789" * 5)[:49],
        "only here " * 30,
        "a" * 3000,
        "a" * 70,
    ]
    return assign_random_ids(
        [
            None,
            "",
            source,
            source[::-1],
            source[500:],
            *mixed_texts,
            *skewed_texts,
            *edge_case_texts,
        ]
    )


@pytest.mark.parametrize(
    ("span", "bucket_size", "ranges"),
    [(50, 250_000, 1 << 20), (50, 600, 1 << 20), (50, 100, 2), (9, 20_000, 1 << 20)],
)
def test_repeated_span_removal_matches_brute_force(
    spark, span, bucket_size, ranges, monkeypatch
):
    monkeypatch.setattr(repeated_spans, "_MAX_RANGES", ranges)
    monkeypatch.setattr(repeated_spans, "_FAN_OUT", 20)
    monkeypatch.setattr(repeated_spans, "_DEAL_SUFFIXES", 3000)
    rows = _make_repeated_span_rows()
    expected = brute_force.without_repeats(rows, span)
    deduped_df = remove_repeated_spans(
        documents(spark, [*rows, max(rows), (None, "a" * 60)]), span, bucket_size
    )
    assert_rows(
        deduped_df.select("doc_id", "removed", "kept"),
        [*expected, expected[-1], (None, [], b"a" * 60)],
    )


def test_repeated_spans_are_removed_with_every_join_strategy(spark, join_strategy):
    deduped_df = remove_repeated_spans(documents(spark, _make_repeated_span_rows()))
    assert_rows(
        deduped_df.select("doc_id", "removed", "kept"),
        brute_force.without_repeats(_make_repeated_span_rows(), 50),
    )


def test_bucket_size_is_bounded_when_range_limit_is_reached(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "_MAX_RANGES", 2)
    geometry = WindowGeometry(50)
    contents = [random_text(random.Random(n), 200).encode() for n in range(300)]
    texts_df = table(spark, "doc_id bigint, content binary", list(enumerate(contents)))
    splitters = repeated_spans._sample_splitters(texts_df, geometry, bucket_size=500)
    data, offsets = to_byte_buffer(pa.array(contents))
    suffixes, positions = geometry.choose(data, offsets, np.arange(len(contents)))
    buckets = splitters.buckets(
        geometry.anchors(geometry.contexts(data))[positions], suffixes
    )
    assert (
        len(buckets) > 2000 * splitters.n_ranges and np.bincount(buckets).max() < 1000
    )


@pytest.mark.parametrize("ranges", [1 << 20, 2])
def test_frequent_passage_does_not_skew_buckets(spark, ranges, monkeypatch):
    monkeypatch.setattr(repeated_spans, "_MAX_RANGES", ranges)
    geometry = WindowGeometry(50)
    passage = random_text(random.Random(5), 20).encode()[:50]
    texts_df = table(
        spark, "doc_id bigint, content binary", [(n, passage) for n in range(4000)]
    )
    splitters = repeated_spans._sample_splitters(texts_df, geometry, bucket_size=300)
    data, offsets = to_byte_buffer(pa.array([passage] * 4000))
    suffixes, positions = geometry.choose(data, offsets, np.arange(4000))
    buckets = splitters.buckets(
        geometry.anchors(geometry.contexts(data))[positions], suffixes
    )
    assert len(buckets) == 4000 and np.bincount(buckets).max() < 1000
