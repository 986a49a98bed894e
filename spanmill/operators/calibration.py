"""Temperature scaling (Guo et al., 2017) of a tagger's logits.

The mean loss is convex in the inverse temperature. Each pass over the data evaluates the loss and slope on a grid;
the two points where the slope changes sign bracket the minimum, and their tangents give a lower bound. The search
stops once the best loss is within tolerance of that bound, which usually takes two passes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanmill.operators.decoding import HAS_GOLD
from spanmill.operators.joins import collect_bounded
from spanmill.sources.storage import materialize
from spanmill.sources.tables import create_local_table

MIN_TEMPERATURE, MAX_TEMPERATURE = 0.05, 20.0
_GRID_POINTS = 25
_MAX_EPOCHS = 10_000


class _GridPoint(NamedTuple):
    scale: float
    loss: float
    slope: float
    pieces: int


def _evaluate_grids(
    examples: DataFrame, grids: dict[int, np.ndarray] | np.ndarray
) -> dict[int, list[_GridPoint]]:
    """Compute the mean loss and slope at each inverse temperature, using per-epoch grids or one shared grid."""
    columns = ["epoch", *_GridPoint._fields]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            epochs = batch["epoch"].to_numpy()
            gold_labels = batch["gold_label"].to_numpy()
            logits = (
                batch["logits"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), -1)
                .astype(np.float64)
            )
            logits -= logits.max(axis=1, keepdims=True)
            logit_gaps = -logits[np.arange(len(batch)), gold_labels]
            # Exclude the max logit and add its term back with log1p to preserve precision for very small losses.
            non_max_logits = np.sort(logits, axis=1)[:, :-1]
            sums = []
            for epoch in np.unique(epochs).tolist():
                epoch_logits = non_max_logits[epochs == epoch]
                gap_sum = logit_gaps[epochs == epoch].sum()
                for scale in grids[epoch] if isinstance(grids, dict) else grids:
                    odds = np.exp(scale * epoch_logits)
                    odds_sum = odds.sum(axis=1)
                    slope = (
                        gap_sum
                        + (
                            np.einsum("ij,ij->i", odds, epoch_logits) / (1 + odds_sum)
                        ).sum()
                    )
                    sums.append(
                        (
                            epoch,
                            scale,
                            scale * gap_sum + np.log1p(odds_sum).sum(),
                            slope,
                            len(epoch_logits),
                        )
                    )
            yield pa.record_batch([pa.array(column) for column in zip(*sums)], columns)

    if isinstance(grids, dict):
        examples = examples.filter(F.col("epoch").isin(list(grids)))
    grid_metrics = (
        examples.mapInArrow(
            compute_partial_sums,
            "epoch bigint, scale double, loss double, slope double, pieces bigint",
        )
        .groupBy("epoch", "scale")
        .agg(
            F.expr("sum(loss) / sum(pieces)"),
            F.expr("sum(slope) / sum(pieces)"),
            F.sum("pieces"),
        )
    )
    points_by_epoch: dict[int, list[_GridPoint]] = {}
    for epoch, *point in collect_bounded(
        grid_metrics, _MAX_EPOCHS * _GRID_POINTS, "grid points over all epochs"
    ):
        points_by_epoch.setdefault(epoch, []).append(_GridPoint(*point))
    return points_by_epoch


def _find_search_bracket(
    points: list[_GridPoint], tolerance: float
) -> tuple[float, float] | None:
    """Return the inverse temperature interval to refine next, or None if the search has converged."""
    points = sorted(points)
    for left, right in zip(points, points[1:]):
        if left.slope < 0 < right.slope:
            width = right.scale - left.scale
            intersection_offset = (left.loss - right.loss + right.slope * width) / (
                right.slope - left.slope
            )
            lower_bound = left.loss + left.slope * intersection_offset
            if (
                min(left.loss, right.loss) > lower_bound * (1 + tolerance)
                and width > 1e-9 * left.scale
            ):
                return left.scale, right.scale
    return None


def fit_temperatures(pieces: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Fit a temperature per epoch to within ``tolerance`` of the minimum mean loss; report loss before and after."""
    labelled = pieces.filter(HAS_GOLD).select(
        "article_id", "epoch", "piece_no", "gold_label", "logits"
    )
    examples = materialize(
        labelled.dropDuplicates(["article_id", "epoch", "piece_no"]).drop(
            "article_id", "piece_no"
        )
    )

    half = _GRID_POINTS // 2 + 1
    initial_grid = np.union1d(
        np.geomspace(1 / MAX_TEMPERATURE, 1, half),
        np.geomspace(1, 1 / MIN_TEMPERATURE, half),
    )
    evaluated = _evaluate_grids(examples, initial_grid)
    while brackets := {
        epoch: bounds
        for epoch, points in evaluated.items()
        if (bounds := _find_search_bracket(points, tolerance))
    }:
        grids = {
            epoch: np.geomspace(*bounds, _GRID_POINTS + 2)[1:-1]
            for epoch, bounds in brackets.items()
        }
        for epoch, points in _evaluate_grids(examples, grids).items():
            evaluated[epoch] += points

    results = []
    for epoch, points in evaluated.items():
        baseline = next(point for point in points if point.scale == 1)
        best = min([baseline, *points], key=lambda point: point.loss)
        results.append((epoch, best.pieces, 1 / best.scale, baseline.loss, best.loss))
    schema = "epoch int, pieces bigint, temperature double, loss_before double, loss_after double"
    return create_local_table(pieces.sparkSession, schema, results)
