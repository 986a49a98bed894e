"""Shared tagger utilities for decoding token predictions into entities and evaluating them against gold tags."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanmill.functions.tokens import TokenBatch, nest
from spanmill.operators.evaluation import compute_overall_scores

ENTITIES_TYPE = "array<struct<text:string,type:string,score:double,start:int,end:int>>"
COMPARISON_TYPE = "struct<gold_tags:array<string>,predicted_tags:array<string>,loss:double,weight:double>"


def build_entity_lists(
    batch: TokenBatch,
    label_ids: np.ndarray,
    confidences: np.ndarray,
    labels: Sequence[str],
) -> pa.ListArray:
    """Decode BIO label ids into a list of entities per text, scored by mean confidence rounded to four decimals."""
    classes, label_to_class = np.unique(
        [label[2:] for label in labels], return_inverse=True
    )
    is_entity, is_inside = (
        np.array([label[0] in prefixes for label in labels])[label_ids]
        for prefixes in ("BI", "I")
    )
    token_class = label_to_class[label_ids]
    is_continuation = (
        is_inside
        & (np.diff(token_class, prepend=-1) == 0)
        & (np.diff(batch.rows, prepend=-1) == 0)
    )
    is_start = is_entity & ~is_continuation
    first = np.flatnonzero(is_start)
    last = np.flatnonzero(is_entity & ~np.roll(is_continuation, -1))

    confidence_sums = np.bincount(
        np.cumsum(is_start)[is_entity] - 1, confidences[is_entity]
    )
    offsets = batch.offsets(first, last)
    fields = {
        "text": batch.stretches(first, last),
        "type": pa.array(classes, pa.string()).take(token_class[first]),
        "score": np.round(confidence_sums / (last - first + 1), 4),
        "start": offsets["start_pos"],
        "end": offsets["end_pos"],
    }
    return nest(fields, batch.rows[first], batch.size)


def build_comparisons(
    probabilities: np.ndarray,
    gold_ids: np.ndarray,
    row_indices: np.ndarray,
    num_rows: int,
    labels: Sequence[str],
    loss_weights: Sequence[float],
) -> pa.StructArray:
    """Return gold tags, predicted tags and weighted loss per sequence, ignoring tokens with a negative gold id."""
    probabilities, row_indices, gold_ids = (
        values[gold_ids >= 0] for values in (probabilities, row_indices, gold_ids)
    )
    sample_weights = np.array(loss_weights)[gold_ids]
    label_names = pa.array(labels, pa.string())
    losses = -np.log(
        np.maximum(probabilities[np.arange(len(gold_ids)), gold_ids], 1e-30)
    )
    fields = {
        "gold_tags": nest(label_names.take(gold_ids), row_indices, num_rows),
        "predicted_tags": nest(
            label_names.take(probabilities.argmax(axis=1)), row_indices, num_rows
        ),
        "loss": np.bincount(row_indices, sample_weights * losses, num_rows).astype(
            np.float64
        ),
        "weight": np.bincount(row_indices, sample_weights, num_rows).astype(np.float64),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def compute_evaluation_metrics(comparisons: DataFrame) -> dict[str, float | None]:
    """Aggregate ``comparison`` into counts, precision, recall, F1, accuracy and weighted loss (None if no tokens)."""
    scores = compute_overall_scores(
        comparisons.select("comparison.*"),
        loss=F.expr("try_divide(sum(loss), sum(weight))"),
    )
    return scores.collect()[0].asDict()
