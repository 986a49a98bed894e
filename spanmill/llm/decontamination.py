"""Detect benchmark contamination by winnowing (Schleimer et al., 2003), using only built-in Spark functions.

Both sides keep the minimum hash of every ``w`` consecutive word k-grams, so any shared sequence of ``w + k - 1`` words
shares a fingerprint. Documents are joined to the benchmark on fingerprint, and each match is expanded to the full
windows around it, which are compared exactly. No occurrence is missed, and hash collisions cause no false positives.
"""

import string
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanmill.functions.columns import bind_once
from spanmill.llm.corpus import document_key, text_or_empty
from spanmill.llm.findings import attach_findings, join_findings, sift
from spanmill.operators.joins import lookup_join, measure_size

# Digits, ASCII letters and all non-ASCII characters.
_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
# Low bits of a packed fingerprint that store its position; enough to index any Spark array of words.
_POSITION_BITS = 27


def _words() -> Column:
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def _window_starts(values: Column, width: Column | int) -> Column:
    """Return the 1-based start index of every sliding window of ``width`` elements in an array."""
    last_start = F.size(values) - width + 1
    return F.when(last_start > 0, F.sequence(F.lit(1), last_start)).otherwise(F.array())


@dataclass(frozen=True)
class _Winnowing:
    """Winnowing scheme for windows of ``shortest`` to ``longest`` words, using k-grams of ``gram`` words."""

    shortest: int
    longest: int
    gram: int

    @property
    def width(self) -> int:
        return self.shortest - self.gram + 1

    def marks(self, words: Column) -> Column:
        """Return the selected k-grams, each packed with its hash in the high bits and its position in the low bits."""

        def pack_fingerprint(start: Column) -> Column:
            return (
                F.shiftleft(
                    F.xxhash64(F.slice(words, start, self.gram)), _POSITION_BITS
                )
                + start
            )

        def sliding_min(hashes: Column) -> Column:
            return F.transform(
                _window_starts(hashes, self.width),
                lambda start: F.array_min(F.slice(hashes, start, self.width)),
            )

        return F.array_distinct(
            bind_once(
                F.transform(_window_starts(words, self.gram), pack_fingerprint),
                sliding_min,
            )
        )


def _build_winnowings(lengths: list[int], window: int) -> list[_Winnowing]:
    """Build one scheme per power-of-two length bucket, so short items do not reduce selectivity for longer ones."""
    buckets = (list(bucket) for _, bucket in groupby(sorted(lengths), int.bit_length))
    return [
        _Winnowing(bucket[0], bucket[-1], min(bucket[0], (window + 1) // 2))
        for bucket in buckets
    ]


def _join_benchmark(df: DataFrame, benchmark_index: DataFrame, on: str) -> DataFrame:
    """Inner join ``df`` to a benchmark index, prefiltering with a Bloom filter if the index is large."""
    table = measure_size(benchmark_index)
    candidates, _ = sift(df, table, on)
    return lookup_join(candidates, table, on, "inner", costly=True)


def _find_seeds(texts: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Return the candidate match positions (``seeds``) for each ``doc`` that shares a fingerprint with an item."""
    lengths = [row.length for row in items.select("length").distinct().collect()]
    winnowings = _build_winnowings(lengths or [window], window)
    fingerprint = F.shiftright("mark", _POSITION_BITS).alias("fingerprint")
    item_fingerprints = (
        items.filter(F.col("length").between(w.shortest, w.longest)).select(
            F.explode(w.marks(F.col("words"))).alias("mark"),
            F.struct("length", F.lit(w.width).alias("width")).alias("shape"),
        )
        for w in winnowings
    )
    benchmark_index = (
        reduce(DataFrame.union, item_fingerprints)
        .groupBy(fingerprint)
        .agg(F.collect_set("shape").alias("shapes"))
    )

    packed_fingerprints = bind_once(
        _words(), lambda words: F.concat(*(w.marks(words) for w in winnowings))
    )
    position = F.pmod("mark", F.lit(1 << _POSITION_BITS)).cast("int").alias("position")
    doc_fingerprints = texts.select(
        "doc", F.explode(packed_fingerprints).alias("mark")
    ).select("doc", fingerprint, position)
    matches = _join_benchmark(doc_fingerprints, benchmark_index, "fingerprint").select(
        "doc", "position", F.inline("shapes")
    )
    return matches.groupBy("doc").agg(
        F.collect_set(F.struct("position", "length", "width")).alias("seeds")
    )


def _windows_around_seeds(words: Column) -> Column:
    """Return ``start, passage`` for every window that has a seed among its first ``width`` k-grams."""

    def pack_spans(seed: Column) -> Column:
        starts = F.sequence(
            F.greatest(seed.position - seed.width + 1, F.lit(1)), seed.position
        )
        return F.transform(
            starts, lambda start: F.shiftleft(seed.length.cast("bigint"), 32) + start
        )

    def extract_window(packed_span: Column) -> Column:
        start = (packed_span % (1 << 32)).cast("int")
        length = F.shiftright(packed_span, 32).cast("int")
        return F.struct(
            start.alias("start"),
            F.array_join(F.slice(words, start, length), " ").alias("passage"),
        )

    return F.transform(
        F.array_distinct(F.flatten(F.transform("seeds", pack_spans))), extract_window
    )


def find_benchmark_occurrences(
    docs: DataFrame, benchmark: DataFrame, window: int = 13
) -> DataFrame:
    """Return ``doc, start, end, item_ids`` for each occurrence of a benchmark window, with 0-based word offsets."""
    items = benchmark.select("item_id", _words().alias("words"))
    items = items.withColumn("length", F.least(F.size("words"), F.lit(window))).filter(
        "length > 0"
    )
    words, length = F.col("words"), F.col("length")
    passages = F.transform(
        _window_starts(words, length),
        lambda start: F.array_join(F.slice(words, start, length), " "),
    )
    benchmark_windows = (
        items.select("item_id", "length", F.explode(passages).alias("passage"))
        .groupBy("passage", "length")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    texts = docs.select(document_key().alias("doc"), "text")
    candidate_docs = join_findings(texts, _find_seeds(texts, items, window), "doc")
    candidate_windows = candidate_docs.select(
        "doc", F.inline(bind_once(_words(), _windows_around_seeds))
    )
    matches = _join_benchmark(candidate_windows, benchmark_windows, "passage")
    return matches.selectExpr(
        "doc", "start - 1 AS start", "start - 1 + length AS end", "item_ids"
    )


def _aggregate_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Return ``doc, n_hit, item_ids`` for each document that contains a benchmark window."""
    covered_words_sql = """aggregate(
        sort_array(collect_set(struct(start, end))),
        struct(0L AS words, 0 AS reach),
        (seen, hit) -> struct(
            seen.words + greatest(hit.end - greatest(hit.start, seen.reach), 0) AS words,
            greatest(seen.reach, hit.end) AS reach
        ),
        seen -> seen.words
    )"""
    item_ids = F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids"))))
    by_document = find_benchmark_occurrences(docs, benchmark, window).groupBy("doc")
    return by_document.agg(
        F.expr(covered_words_sql).alias("n_hit"), item_ids.alias("item_ids")
    )


def _word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("bigint")


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, words_per_hit: int = 20
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, the sorted matching ``item_ids``, and ``contaminated``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A window is ``window`` consecutive
    words of a benchmark item (``item_id, text``), or the whole item if it is shorter. ``n_hit`` counts the words
    covered by any matching window. A document is contaminated if at least one in ``words_per_hit`` words is covered.

    Null and empty texts have no words and are never contaminated. Items with a null id count toward ``n_hit`` but are
    not listed. Null or duplicate ids and rows do not affect the result. If either table is empty, nothing matches.
    """
    with_counts = docs.withColumn("n_words", _word_count())
    joined, overlap = attach_findings(
        with_counts, document_key(), _aggregate_overlaps(docs, benchmark, window), "doc"
    )
    output_columns = {
        "n_hit": F.coalesce(overlap.n_hit, F.lit(0)),
        "item_ids": F.coalesce(overlap.item_ids, F.array()),
        "contaminated": F.coalesce(
            overlap.n_hit * words_per_hit >= F.col("n_words"), F.lit(False)
        ),
    }
    return joined.withColumns(output_columns).drop(overlap)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, words_per_hit: int = 20
) -> DataFrame:
    """Drop the rows that :func:`mark_contamination` would flag, preserving the input schema."""
    joined, overlap = attach_findings(
        docs,
        document_key(),
        _aggregate_overlaps(docs, benchmark, window),
        "doc",
        needs_text=True,
    )
    return joined.filter(
        overlap.isNull() | (overlap.n_hit * words_per_hit < _word_count())
    ).drop(overlap)
