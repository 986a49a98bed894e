"""Remove passages that also occur in an earlier document, using a distributed sparse suffix array.

Sampled splitters range-partition the suffixes by their leading bytes. Each range is a bucket of bounded size, which one
task sorts with multikey quicksort and scans for duplicate windows. To handle skew, a splitter can fall between suffixes
with the same prefix, so a passage found in a third of all documents is spread over many buckets. Windows left undecided
on either side of such a boundary are compared in a second, small shuffle. Sampling only affects load balance.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanmill.functions.columns import bind_once
from spanmill.llm.batches import (
    ARROW_BATCH_SETTING,
    from_byte_buffer,
    to_byte_buffer,
    mix64,
    cache_per_worker,
)
from spanmill.llm.corpus import text_or_empty
from spanmill.llm.findings import attach_findings
from spanmill.llm.suffixes import Findings, Splitters, WindowGeometry
from spanmill.operators.joins import lookup_join, measure_size, get_shuffle_partitions
from spanmill.session import session_settings
from spanmill.sources.storage import materialize

SUFFIXES_PER_BUCKET = 250_000
# Caps the splitters, which every task holds in memory, at about 30 MB. Above this limit a range has multiple buckets.
_MAX_RANGES = 1 << 20
_SAMPLES_PER_BUCKET = 256
_WINDOWS_PER_SNIPPET = 128
# Approximate batch sizes for serialization. A batch split into more than `_FAN_OUT` blocks would compress poorly.
_DEAL_BYTES = 8 << 20
_DEAL_SUFFIXES = 500_000
_FAN_OUT = 1 << 14
_BLOCK_SCHEMA = "bucket int, block binary"


def _sample_splitters(
    texts: DataFrame, geometry: WindowGeometry, bucket_size: int
) -> Splitters:
    sample_stride = max(1, bucket_size // _SAMPLES_PER_BUCKET)

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, _ = to_byte_buffer(batch["content"])
            width = min(_WINDOWS_PER_SNIPPET + geometry.span - 1, len(data))
            snippets = sliding_window_view(data, width)[
                :: _WINDOWS_PER_SNIPPET * sample_stride
            ].ravel()
            offsets = np.arange(0, len(snippets) + 1, width)
            suffixes, positions = geometry.choose(
                snippets,
                offsets,
                mix64(offsets).view(np.int64) ^ batch["doc_id"][0].as_py(),
            )
            keys = geometry.keys(
                geometry.anchors(geometry.contexts(snippets))[positions], suffixes
            )
            yield pa.record_batch(
                {"key": from_byte_buffer(keys, np.arange(len(keys) + 1))}
            )

    keys = measure_size(texts.mapInArrow(sample_keys, "key binary"))
    step = min(
        bucket_size // sample_stride,
        keys.rows // get_shuffle_partitions(texts.sparkSession),
    )
    step = max(step, keys.rows // _MAX_RANGES + 1)
    indexed_keys = keys.frame.orderBy("key").withColumn(
        "place", F.monotonically_increasing_id() % (1 << 33)
    )
    splitter_keys = (
        indexed_keys.filter(F.col("place") % step == 0).select("key").toArrow()["key"]
    )
    sorted_keys = np.sort(
        np.array(splitter_keys.to_pylist(), f"S{geometry.anchor + 8}")
    )
    return Splitters(
        geometry, sorted_keys, math.ceil(step * sample_stride / bucket_size)
    )


def _findings_to_spans(findings: Findings, geometry: WindowGeometry) -> pa.Table:
    """Return one span per suffix with repeats (its windows overlap), plus each undecided window with its bytes."""
    doc_ids = findings.suffixes["doc_id"]
    offsets = findings.suffixes["offset"].astype(np.int64)
    repeat_rows = np.flatnonzero(findings.is_repeat.any(axis=0))
    repeat_mask = findings.is_repeat[:, repeat_rows]
    min_shifts = repeat_mask.argmax(axis=0)
    max_shifts = geometry.reach - repeat_mask[::-1].argmax(axis=0)
    shifts, undecided_rows = np.nonzero(findings.is_undecided)
    window_bytes = sliding_window_view(findings.contexts, geometry.span, axis=1)[
        undecided_rows, geometry.reach - shifts
    ]
    passages = from_byte_buffer(
        window_bytes.ravel(), np.arange(len(shifts) + 1) * geometry.span
    )
    rows = np.concatenate([repeat_rows, undecided_rows])
    columns = {
        "doc_id": doc_ids[rows],
        "start": (offsets[rows] - np.concatenate([max_shifts, shifts])).astype(
            np.int32
        ),
        "end": (
            offsets[rows] - np.concatenate([min_shifts, shifts]) + geometry.span
        ).astype(np.int32),
        "passage": pa.concat_arrays(
            [pa.nulls(len(repeat_rows), pa.binary()), passages]
        ),
    }
    return pa.table(columns)


def _unpack_blocks(
    blocks: Iterable[pa.Scalar], geometry: WindowGeometry, size: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Deserialize blocks into ``(suffixes, contexts)`` batches, flushing once ``size`` suffixes are buffered."""
    buffer, count = [], 0
    for block in blocks:
        buffer.append(geometry.unpack(block.as_py()))
        if (count := count + len(buffer[-1][0])) >= size:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, count = [], 0
    if buffer:
        last_batch = tuple(map(np.concatenate, zip(*buffer)))
        buffer = []
        yield last_batch


def _partition_suffixes(
    texts: DataFrame,
    geometry: WindowGeometry,
    get_splitters: Callable[[], Splitters],
    n_buckets: int,
) -> DataFrame:
    """Serialize all suffixes into blocks by ``bucket``. With very many buckets, shuffle by bucket range first."""
    range_width = 1 if n_buckets <= _FAN_OUT else math.isqrt(n_buckets)

    def pack_blocks(
        suffixes: np.ndarray, contexts: np.ndarray, positions: np.ndarray, width: int
    ) -> pa.RecordBatch:
        bucket_ids = (
            get_splitters().buckets(geometry.anchors(contexts)[positions], suffixes)
            // width
        )
        bucket_ids, order = np.divmod(
            np.sort(bucket_ids << 32 | np.arange(len(bucket_ids))), 1 << 32
        )
        starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
        blocks = [
            geometry.pack(suffixes.take(rows), contexts[positions[rows]])
            for rows in np.split(order, starts[1:])
        ]
        return pa.record_batch(
            {"bucket": bucket_ids[starts].astype(np.int32), "block": blocks}
        )

    def partition_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, doc_offsets = to_byte_buffer(batch["content"])
            suffixes, positions = geometry.choose(
                data, doc_offsets, batch["doc_id"].to_numpy()
            )
            yield pack_blocks(suffixes, geometry.contexts(data), positions, range_width)

    def partition_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (block for batch in batches for block in batch["block"])
        for suffixes, contexts in _unpack_blocks(blocks, geometry, _DEAL_SUFFIXES):
            yield pack_blocks(suffixes, contexts, np.arange(len(suffixes)), 1)

    suffix_blocks = texts.mapInArrow(partition_texts, _BLOCK_SCHEMA)
    if range_width > 1:
        suffix_blocks = (
            suffix_blocks.hint("rebalance", "bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(partition_ranges, _BLOCK_SCHEMA)
        )
    return suffix_blocks


def _sort_buckets(
    texts: DataFrame, geometry: WindowGeometry, splitters: Splitters
) -> DataFrame:
    get_splitters = cache_per_worker(
        texts.sparkSession,
        partial(Splitters, geometry),
        splitters.keys,
        splitters.parts,
    )

    def sort_bucket(blocks: pa.Table) -> pa.Table:
        bucket, (suffixes, contexts) = blocks["bucket"][0].as_py(), next(
            _unpack_blocks(blocks["block"], geometry, math.inf)
        )
        return _findings_to_spans(
            geometry.compare(
                suffixes, contexts, get_splitters().shared_anchors(bucket)
            ),
            geometry,
        )

    suffix_blocks = _partition_suffixes(
        texts, geometry, get_splitters, splitters.n_ranges * splitters.parts
    )
    by_bucket = suffix_blocks.repartitionById(splitters.n_ranges, "bucket").groupBy(
        "bucket"
    )
    return by_bucket.applyInArrow(
        sort_bucket, "doc_id bigint, start int, end int, passage binary"
    )


def find_repeated_spans(
    docs: DataFrame, span: int = 50, bucket_size: int = SUFFIXES_PER_BUCKET
) -> DataFrame:
    """Return ``doc_id, start, end`` for each maximal byte range covered by repeated ``span``-byte windows.

    A window is repeated if it also occurs in a document with a smaller id. Each task holds one bucket of about
    ``bucket_size`` suffixes in memory, at roughly 400 bytes each.
    """
    if span < 2:
        raise ValueError("a span has at least 2 bytes")
    geometry = WindowGeometry(span)
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("content")
    )
    texts = texts.filter(f"doc_id IS NOT NULL AND length(content) >= {span}")
    with session_settings(docs.sparkSession, {ARROW_BATCH_SETTING: _DEAL_BYTES}):
        candidates = materialize(
            _sort_buckets(
                texts, geometry, _sample_splitters(texts, geometry, bucket_size)
            )
        )

    undecided = candidates.filter("passage IS NOT NULL")
    doc_id_bounds = undecided.groupBy("passage").agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")
    )
    cross_bucket_repeats = lookup_join(
        undecided, doc_id_bounds.filter("owner < last"), "passage", "inner"
    ).filter("owner < doc_id")
    spans = (
        candidates.filter("passage IS NULL")
        .drop("passage")
        .union(cross_bucket_repeats.select("doc_id", "start", "end"))
    )

    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opening",
            F.when(
                F.coalesce(prev_max_end, F.lit(-1)) < F.col("start"), F.col("start")
            ),
        )
        .withColumn("run_start", F.max("opening").over(doc_window))
        .groupBy("doc_id", F.col("run_start").alias("start"))
        .agg(F.max("end").alias("end"))
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    def get_segment(index: Column) -> Column:
        start = F.coalesce(F.get(spans, index - 1).end, F.lit(0))
        end = F.coalesce(F.get(spans, index).start, F.length(content))
        return F.substring(content, start + 1, end - start).cast("string")

    return F.array_join(
        F.transform(F.sequence(F.lit(0), F.size(spans)), get_segment), ""
    ).cast("binary")


def remove_repeated_spans(
    docs: DataFrame, span: int = 50, bucket_size: int = SUFFIXES_PER_BUCKET
) -> DataFrame:
    """Add ``removed`` (sorted UTF-8 byte ranges from :func:`find_repeated_spans`) and ``kept`` (the remaining bytes).

    Repeats are detected on the original input. They never cross document boundaries, and repetition within a document
    does not count. ``kept`` is binary because a range can end inside a character. Null texts are treated as empty, and
    texts shorter than ``span`` are unchanged. Rows with a null id are not compared. Rows that share an id are treated
    as one document, and ranges found in any of them are removed from all of them. Empty input gives empty output.
    """
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs")
    spans_by_doc = (
        find_repeated_spans(docs, span, bucket_size).groupBy("doc_id").agg(sorted_spans)
    )
    joined, findings = attach_findings(
        docs, F.col("doc_id"), spans_by_doc, "doc_id", needs_text=True
    )
    deduplicated = bind_once(
        text_or_empty().cast("binary"),
        lambda content: _remove_spans(content, F.col("removed")),
    )
    return (
        joined.withColumn("removed", F.coalesce(findings.runs, F.array()))
        .drop(findings)
        .withColumn("kept", deduplicated)
    )
