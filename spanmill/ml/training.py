"""Data-parallel training by iterative parameter mixing (McDonald et al., 2010), with a checkpoint per epoch.

In each epoch, every shard trains a local copy of the weights, and a shuffle averages the copies block by block. This
takes one pass over the data per epoch, whereas a batch optimizer needs dozens in total. Sharding, ordering and batching
are determined by the example ids, so the model does not depend on file layout, partitioning or the cluster.
Only the fixed-size weights are broadcast or collected to the driver.

A model directory contains ``model.json``, the selected epoch's metadata, and every run's checkpoints under ``runs``.
"""

import hashlib
import json
import logging
import math
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import Broadcast
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanmill.sources.storage import write_json_atomic, exists, read_json, write_json

logger = logging.getLogger(__name__)

MAX_MODEL_BYTES = 512 << 20
MIN_SHARDS, EXAMPLES_PER_SHARD = 4, 100_000
_EXAMPLES_PER_BATCH = 4096
_BYTES_PER_AVERAGING_TASK = 32 << 20
_BLOCK_SCHEMA = "block bigint, values binary, loss double, weight double, count bigint"


class ShardStats(NamedTuple):
    """Per-shard totals: feature counts per weight row (``evidence``), weighted loss, sample weight and examples."""

    evidence: np.ndarray
    loss: float = 0.0
    weight: float = 0.0
    count: int = 0


# Updates a weight matrix in place, given the epoch number and batches of examples.
Fit = Callable[[np.ndarray, int, Iterator[pa.RecordBatch]], ShardStats]


class ModelError(Exception):
    """A saved model is missing, unreadable or not of the expected kind."""


@dataclass(frozen=True)
class SavedModel:
    """Broadcast weights and their saved metadata: ``settings``, ``epoch`` and ``metrics``."""

    description: Mapping[str, Any]
    weights: Broadcast

    @property
    def settings(self) -> Mapping[str, Any]:
        return self.description["settings"]


class Validation(NamedTuple):
    """A validation set and its evaluation function, used to select the epoch with the lowest ``loss``."""

    rows: DataFrame
    evaluate: Callable[[SavedModel, DataFrame], Mapping[str, float | None]]


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = pa.concat_batches([buffer, batch]) if buffer else batch
        while len(buffer) >= _EXAMPLES_PER_BATCH:
            yield buffer[:_EXAMPLES_PER_BATCH]
            buffer = buffer[_EXAMPLES_PER_BATCH:]
    if buffer:
        yield buffer


def _train_and_average_epoch(
    examples: DataFrame, shards: int, start_weights: Broadcast, fit: Fit, epoch: int
) -> DataFrame:
    """Train one epoch and return numbered weight blocks. Rows are averaged over shards, weighted by feature counts."""
    num_blocks = min(
        math.ceil(shards * start_weights.value.nbytes / _BYTES_PER_AVERAGING_TASK),
        len(start_weights.value),
    )
    column_names = ["block", "values", *ShardStats._fields[1:]]

    def fit_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = start_weights.value.copy()
        feature_counts, *stats = fit(weights, epoch, _rebatch(batches))
        feature_counts = feature_counts.astype(np.float32)[:, None]
        blocks = np.array_split(
            np.hstack(
                [(weights - start_weights.value) * feature_counts, feature_counts]
            ),
            num_blocks,
        )
        for block_id, block in enumerate(blocks):
            yield pa.record_batch(
                [[value] for value in (block_id, block.tobytes(), *stats)], column_names
            )

    def average_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_sum, stats = None, [0, 0, 0]
        for batch in batches:
            for block_id, values, *shard_stats in zip(*batch.to_pydict().values()):
                if block_sum is None:
                    old_weights = np.array_split(start_weights.value, num_blocks)[
                        block_id
                    ]
                    block_sum = np.zeros(np.add(old_weights.shape, (0, 1)))
                if values:
                    block_sum += np.frombuffer(values, np.float32).reshape(
                        block_sum.shape
                    )
                stats = [acc + x for acc, x in zip(stats, shard_stats)]
        new_weights = (
            old_weights + block_sum[:, :-1] / np.maximum(block_sum[:, -1:], 1)
        ).astype(np.float32)
        yield pa.record_batch(
            [[value] for value in (block_id, new_weights.tobytes(), *stats)],
            column_names,
        )

    placeholder_blocks = examples.sparkSession.range(0, num_blocks, 1, 1).selectExpr(
        "id", "binary(NULL)", "0D", "0D", "0L"
    )
    # The sort order is seeded by epoch and stable across attempts, so a retried task produces the same weights.
    return (
        examples.repartitionById(
            shards, F.expr(f"int(pmod(xxhash64(example_id), {shards}))")
        )
        .sortWithinPartitions(F.xxhash64(F.lit(epoch), "example_id"), "example_id")
        .drop("example_id")
        .mapInArrow(fit_shard, _BLOCK_SCHEMA)
        .union(placeholder_blocks)
        .repartitionById(num_blocks, F.expr("int(block)"))
        .sortWithinPartitions(F.xxhash64("values"))
        .mapInArrow(average_block, _BLOCK_SCHEMA)
    )


def _load_weights(
    spark: SparkSession, model_dir: str, metadata: Mapping[str, Any]
) -> SavedModel:
    """Load and broadcast a checkpoint's weights. Uses the training metrics if ``metadata`` has no ``metrics`` yet."""
    blocks_df = spark.read.schema(_BLOCK_SCHEMA).parquet(
        f"{model_dir}/{metadata['weights']}"
    )
    blocks = blocks_df.toArrow().sort_by("block")
    weights = np.frombuffer(b"".join(blocks["values"].to_pylist()), np.float32).reshape(
        metadata["shape"]
    )
    loss, total_weight, count = (
        blocks[name][0].as_py() for name in ShardStats._fields[1:]
    )
    metrics = {
        "train_loss": loss / total_weight if total_weight else None,
        "train_count": count,
    }
    return SavedModel(
        {"metrics": metrics, **metadata}, spark.sparkContext.broadcast(weights)
    )


def load_model(spark: SparkSession, model_dir: str, kind: str) -> SavedModel:
    """Load a model's selected epoch. Raises :class:`ModelError` if it is missing, unreadable or of the wrong kind."""
    if not exists(spark, f"{model_dir}/model.json"):
        raise ModelError(f"there is no model at {model_dir}")
    try:
        metadata = read_json(spark, f"{model_dir}/model.json")
        if metadata["settings"]["kind"] != kind:
            raise ModelError(
                f"the model at {model_dir} is a {metadata['settings']['kind']}, not a {kind}"
            )
        return _load_weights(spark, model_dir, metadata)
    except (ValueError, KeyError, TypeError, PySparkException, Py4JJavaError) as error:
        raise ModelError(f"the model at {model_dir} is unreadable: {error}") from error


def _fingerprint(df: DataFrame) -> list[int]:
    """Return the row count and an order-independent checksum."""
    return list(
        map(
            int,
            df.selectExpr(
                "count(*)", "coalesce(sum(cast(xxhash64(*) AS decimal(28))), 0)"
            ).first(),
        )
    )


def train(
    examples: DataFrame,
    initial_weights: np.ndarray,
    fit: Fit,
    epochs: int,
    model_dir: str,
    settings: Mapping[str, Any],
    validation: Validation | None = None,
    shards: int | None = None,
    on_epoch: Callable[[Mapping[str, Any]], None] | None = None,
) -> list[dict[str, Any]]:
    """Train and checkpoint each epoch, then select the one with the lowest validation ``loss``, or else the last.

    Examples are hash-partitioned into ``shards`` by ``example_id``, which must be unique. The default is one shard per
    100,000 examples, with a minimum of four. Checkpoints in ``model_dir`` with the same settings and data are reused,
    so an interrupted run resumes; any other run starts from scratch. ``on_epoch`` is called with each epoch's metadata
    once it is saved. Returns each epoch's number, its metrics and whether it was ``chosen``.
    """
    spark = examples.sparkSession
    if epochs < 1 or initial_weights.nbytes > MAX_MODEL_BYTES:
        raise ValueError(
            f"a model needs at least one epoch and at most {MAX_MODEL_BYTES} bytes of weights"
        )
    fingerprints = {
        "examples": _fingerprint(examples),
        "validation": validation and _fingerprint(validation.rows),
    }
    shards = shards or max(
        MIN_SHARDS, math.ceil(fingerprints["examples"][0] / EXAMPLES_PER_SHARD)
    )
    settings = {**settings, **fingerprints, "shards": shards}
    run_hash = hashlib.sha256(
        json.dumps(settings, sort_keys=True).encode()
    ).hexdigest()[:16]

    history, weights = [], None
    for epoch in range(1, epochs + 1):
        marker_path = f"{model_dir}/runs/{run_hash}/{epoch:03d}/epoch.json"
        if not exists(spark, marker_path):
            if weights is None:
                restored_weights = (
                    _load_weights(spark, model_dir, history[-1]).weights
                    if history
                    else None
                )
                weights = restored_weights or spark.sparkContext.broadcast(
                    initial_weights.astype(np.float32)
                )
            weights_path = (
                f"runs/{run_hash}/{epoch:03d}/weights-{uuid.uuid4().hex[:12]}"
            )
            _train_and_average_epoch(
                examples, shards, weights, fit, epoch
            ).write.parquet(f"{model_dir}/{weights_path}")
            weights.destroy()

            metadata = dict(
                settings=settings,
                run=run_hash,
                epoch=epoch,
                shape=initial_weights.shape,
                weights=weights_path,
            )
            candidate = _load_weights(spark, model_dir, metadata)
            weights = candidate.weights
            eval_metrics = (
                validation.evaluate(candidate, validation.rows) if validation else {}
            )
            write_json_atomic(
                spark,
                marker_path,
                metadata
                | {"metrics": {**candidate.description["metrics"], **eval_metrics}},
            )
        history.append(read_json(spark, marker_path))
        logger.info("%s, epoch %d: %s", settings["kind"], epoch, history[-1]["metrics"])
        if on_epoch:
            on_epoch(history[-1])

    evaluated_epochs = [
        entry for entry in history if entry["metrics"].get("loss") is not None
    ]
    best_epoch = min(
        evaluated_epochs,
        key=lambda entry: entry["metrics"]["loss"],
        default=history[-1],
    )
    write_json(spark, f"{model_dir}/model.json", best_epoch)
    return [
        {"epoch": entry["epoch"], **entry["metrics"], "chosen": entry is best_epoch}
        for entry in history
    ]
