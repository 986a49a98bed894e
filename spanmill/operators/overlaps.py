"""Resolve overlapping spans by keeping the longer one.

Spans are scanned in start order, and each is compared only with the current candidate. A span that starts at or
after the candidate's end finalizes it and becomes the next candidate. An overlapping span replaces the candidate if
strictly longer and is dropped otherwise. Each step depends on the previous one, so the rule cannot be expressed as a
window function and runs as a sweep over each partition.

A *boundary* is a span that starts at or after all earlier ends. Spans before a boundary cannot affect those after it,
so long articles are partitioned at boundaries, and only runs of multiple spans between boundaries need the sweep.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanmill.functions.slices import sliced_udf
from spanmill.functions.tokens import nest, unnest
from spanmill.operators.joins import lookup_join

# Page size in characters. Articles are partitioned at the first boundary of each page.
PAGE_LENGTH = 1 << 17
# The only columns needed to resolve overlaps. Spark cannot prune columns through the sweep, so any others are
# shuffled too.
SPAN_COLUMNS = ("annotation_id", "article_id", "start_pos", "end_pos")


def _compute_keep_mask(
    is_first_in_text: np.ndarray, starts: pa.Array, ends: pa.Array
) -> np.ndarray:
    """Return a boolean mask of the spans to keep. Spans must be sorted by start within each text."""
    text_offsets = np.cumsum(is_first_in_text) << 33
    starts = text_offsets + starts.to_numpy()
    ends = text_offsets + ends.to_numpy()
    is_boundary = is_first_in_text | (starts >= np.roll(np.maximum.accumulate(ends), 1))
    keep_mask = is_boundary & np.roll(is_boundary, -1)

    overlapping = np.flatnonzero(~keep_mask)
    kept_indices = []
    current_end = 0
    current_length = 0
    for index, start, end in zip(
        overlapping.tolist(), starts[overlapping].tolist(), ends[overlapping].tolist()
    ):
        if start >= current_end:
            kept_indices.append(index)
        elif end - start > current_length:
            kept_indices[-1] = index
        else:
            continue
        current_end, current_length = end, end - start
    keep_mask[kept_indices] = True
    return keep_mask


def keep_longest_spans(spans: Column, spans_type: str) -> Column:
    """Resolve overlaps in an array of structs with ``start_pos`` and ``end_pos``, which must be sorted by start."""

    @sliced_udf(spans_type)
    def keep_longest(span_lists: pa.Array) -> pa.Array:
        flat, row_indices = unnest(span_lists)
        keep_mask = _compute_keep_mask(
            np.diff(row_indices, prepend=-1) != 0,
            flat.field("start_pos"),
            flat.field("end_pos"),
        )
        return nest(flat.filter(keep_mask), row_indices[keep_mask], len(span_lists))

    return keep_longest(spans)


def _differs_from_previous(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return np.any(
            [_differs_from_previous(field) for field in values.flatten()], axis=0
        )
    return np.r_[
        True, pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
    ]


def _sweep_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve overlaps in a sorted partition.

    The current candidate is the only state carried between batches. It is prepended to the next batch.
    """
    candidate = None
    for batch in filter(len, batches):
        batch = pa.concat_batches([candidate, batch]) if candidate else batch
        resolved = batch.filter(
            _compute_keep_mask(
                _differs_from_previous(batch["article_id"]),
                batch["start_pos"],
                batch["end_pos"],
            )
        )
        candidate = resolved[-1:]
        yield resolved[:-1]
    if candidate:
        yield candidate


def _find_page_boundaries(paged_mentions: DataFrame) -> DataFrame:
    """Find the first boundary of each page after an article's first.

    ``_cut`` is the boundary's start offset, and ``_previous`` is the closest earlier page that has a boundary.
    """

    def preceding_window(*cols: str) -> Window:
        return (
            Window.partitionBy(*cols[:-1])
            .orderBy(cols[-1])
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    page_keys = ["article_id", "_page"]
    # Both sides of the join share one scan only if their filters match, and the join implies _page IS NOT NULL.
    past_first_page = paged_mentions.filter(
        f"_page IS NOT NULL AND (start_pos >= {PAGE_LENGTH} OR end_pos > {PAGE_LENGTH})"
    )
    max_ends = past_first_page.groupBy(*page_keys, "start_pos").agg(
        F.max("end_pos").alias("reach")
    )
    preceding_ends = max_ends.groupBy(*page_keys).agg(
        F.max(F.max("reach")).over(preceding_window(*page_keys)).alias("carried")
    )
    max_offset = F.greatest(
        "start_pos",
        "carried",
        F.max("reach").over(preceding_window(*page_keys, "start_pos")),
    )
    return (
        max_ends.join(preceding_ends, page_keys)
        .withColumn("cut", F.when(max_offset == F.col("start_pos"), F.col("start_pos")))
        .groupBy(*page_keys)
        .agg(F.min("cut").alias("_cut"))
        .withColumn(
            "_previous",
            F.expr("max(nvl2(_cut, _page, 0))").over(preceding_window(*page_keys)),
        )
        .filter("_page > 0")
    )


def _prepare_sweep_candidates(mentions: DataFrame) -> DataFrame:
    """Return the candidate spans, partitioned by article and section and sorted for the sweep.

    Among spans with the same start, only the longest can be kept (lowest ``annotation_id`` on ties). Each such group
    is deduplicated to that span before the shuffle and sorted by the group's lowest ``annotation_id``. Empty and
    reversed spans never replace another span, so they all keep their own sort positions.
    """
    rank = F.expr("struct(-bigint(end_pos) AS minus_end, annotation_id)")
    extra_fields = F.min_by(F.struct(*mentions.drop(*SPAN_COLUMNS).columns), rank)
    end = F.expr("-best.minus_end").cast(mentions.schema["end_pos"].dataType)
    page = F.expr(f"greatest(start_pos, 0) div {PAGE_LENGTH}")
    deduplicated = (
        mentions.groupBy(
            "article_id",
            "start_pos",
            F.expr("if(end_pos > start_pos, NULL, annotation_id)"),
        )
        .agg(
            F.min(rank).alias("best"),
            extra_fields.alias("others"),
            F.min("annotation_id").alias("_turn"),
        )
        .select(
            "best.annotation_id",
            "article_id",
            "start_pos",
            end.alias("end_pos"),
            "others.*",
            "_turn",
        )
    )
    boundaries = _find_page_boundaries(mentions.withColumn("_page", page))
    with_boundaries = lookup_join(
        deduplicated.withColumn("_page", page), boundaries, ["article_id", "_page"]
    )
    section = F.expr("coalesce(if(start_pos >= _cut, _page, _previous), 0) AS _section")
    partitioned = with_boundaries.select(
        *mentions.columns, "_turn", section
    ).repartition("article_id", "_section")
    return partitioned.sortWithinPartitions("article_id", "start_pos", "_turn").select(
        *mentions.columns
    )


def resolve_overlaps(mentions: DataFrame) -> DataFrame:
    """Resolve overlapping mentions within each article, breaking ties by ``annotation_id``."""
    candidates = _prepare_sweep_candidates(mentions)
    return candidates.mapInArrow(_sweep_partition, candidates.schema)


def flag_overlaps(mentions: DataFrame) -> DataFrame:
    """Add a boolean ``kept`` column indicating whether :func:`resolve_overlaps` keeps the mention."""
    resolved = resolve_overlaps(mentions.select(*SPAN_COLUMNS))
    flagged = mentions.join(
        resolved.selectExpr("annotation_id", "true AS kept"), "annotation_id", "left"
    )
    return flagged.fillna({"kept": False})
