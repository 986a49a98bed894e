"""Softmax regression over hashed features: one row of weights per feature bucket, one column per label."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from spanmill.functions.slices import iter_row_slices
from spanmill.ml.training import Fit, ShardStats

_MAX_MINIBATCH_SIZE = 256
_MIN_STEPS = 64
_SCORING_BATCH_SIZE = 4096
_FEATURIZING_BYTES = 4 << 20
# Skip the update for examples whose weighted error is below this threshold. Most fall below it early in training.
MIN_ERROR = 0.01

# Converts a batch into each example's feature hashes, label id and sample weight.
Featurize = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert each row of scores to probabilities."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def logits(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Compute the raw label scores for each example."""
    result = np.empty((len(features), weights.shape[1]), np.float32)
    for start in range(0, len(features), _SCORING_BATCH_SIZE):
        buckets = features[start : start + _SCORING_BATCH_SIZE].T % len(weights)
        result[start : start + _SCORING_BATCH_SIZE] = weights.take(buckets, axis=0).sum(
            axis=0
        )
    return result


def predict_probabilities(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Compute the label probabilities for each example."""
    return softmax(logits(weights, features))


def _bucketize_features(
    featurize: Featurize, batch: pa.RecordBatch, bucket_counts: np.ndarray
) -> Iterator[np.ndarray]:
    """Return bucket ids (in the smallest dtype), labels and sample weights. Updates ``bucket_counts`` in place."""
    parts = []
    for (batch_slice,) in iter_row_slices([batch], _FEATURIZING_BYTES):
        features, labels, sample_weights = featurize(batch_slice)
        features = (features % len(bucket_counts)).astype(
            np.min_scalar_type(len(bucket_counts) - 1), order="C"
        )
        for start in range(0, len(features), len(bucket_counts)):
            bucket_counts += np.bincount(
                features[start : start + len(bucket_counts)].ravel(),
                minlength=len(bucket_counts),
            )
        parts.append((features, labels, sample_weights))
    return map(np.concatenate, zip(*parts))


def _compute_gradients(
    buckets: np.ndarray, errors: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a minibatch's distinct buckets, a gradient matrix, and each bucket's row index in that matrix.

    Most buckets occur once, so their gradient is that example's error vector. Only shared buckets need an extra row.
    """
    batch_size = len(errors)
    index_bits = len(errors).bit_length()
    dtype = np.int32 if num_buckets << index_bits < 1 << 31 else np.int64
    packed_keys = np.sort(
        buckets.astype(dtype) << index_bits
        | np.arange(batch_size, dtype=dtype)[:, None],
        axis=None,
    ).astype(np.intp)
    bucket_ids = packed_keys >> index_bits
    row_indices = packed_keys & ((1 << index_bits) - 1)
    is_boundary = np.ones(len(packed_keys) + 1, bool)
    is_boundary[1:-1] = bucket_ids[1:] != bucket_ids[:-1]
    (bucket_starts,), (shared_indices,) = (
        is_boundary[:-1].nonzero(),
        (~(is_boundary[:-1] & is_boundary[1:])).nonzero(),
    )

    is_group_start = is_boundary[shared_indices]
    group_ids = is_group_start.cumsum() - 1
    num_groups = np.count_nonzero(is_group_start)
    incidence = np.bincount(
        group_ids * batch_size + row_indices[shared_indices],
        np.ones(len(group_ids)),
        num_groups * batch_size,
    ).reshape(num_groups, batch_size)
    gradients = np.empty((batch_size + num_groups, errors.shape[1]))
    gradients[:batch_size] = errors
    np.matmul(incidence, gradients[:batch_size], out=gradients[batch_size:])
    row_indices[shared_indices] = batch_size + group_ids
    return bucket_ids[bucket_starts], gradients, row_indices[bucket_starts]


def _adagrad_step(
    weights: np.ndarray,
    accumulator: np.ndarray,
    buckets: np.ndarray,
    errors: np.ndarray,
    learning_rate: float,
) -> None:
    """Apply one AdaGrad update in place. ``accumulator`` holds each bucket's sum of squared gradients."""
    bucket_ids, gradients, row_indices = _compute_gradients(
        buckets, errors, len(weights)
    )
    accumulator[bucket_ids] = totals = (
        accumulator[bucket_ids] + np.square(gradients).sum(axis=1)[row_indices]
    ).astype(accumulator.dtype)
    updates = (learning_rate * gradients).take(row_indices, axis=0)
    updates /= np.sqrt(totals).astype(updates.dtype)[:, None]
    new_weights = weights.take(bucket_ids, axis=0)
    new_weights -= updates
    weights[bucket_ids] = new_weights


def adagrad(
    featurize: Featurize,
    learning_rate: float,
    passes: int = 1,
    min_error: float = MIN_ERROR,
) -> Fit:
    """Build a fit function that minimizes weighted cross-entropy with AdaGrad, making ``passes`` passes per batch."""

    def fit(
        weights: np.ndarray, epoch: int, batches: Iterator[pa.RecordBatch]
    ) -> ShardStats:
        bucket_counts = np.zeros(len(weights))
        accumulator = np.ones(len(weights), np.float32)
        rng = np.random.default_rng(epoch)
        decayed_rate = learning_rate / epoch**0.5
        loss, total_weight, count = 0.0, 0.0, 0
        for batch in batches:
            features, labels, sample_weights = _bucketize_features(
                featurize, batch, bucket_counts
            )
            total_weight = total_weight + passes * sample_weights.sum(dtype=np.float64)
            count = count + len(labels)
            order = np.concatenate(
                [rng.permutation(len(labels)) for _ in range(passes)]
            )
            num_steps = max(_MIN_STEPS, len(order) // _MAX_MINIBATCH_SIZE + 1)
            for indices, gold_ids, step_sample_weights in zip(
                *(
                    np.array_split(values, num_steps)
                    for values in (order, labels[order], sample_weights[order])
                )
            ):
                buckets = features.take(indices, axis=0)
                gold_index = (np.arange(len(indices)), gold_ids)
                errors = softmax(weights.take(buckets.T, axis=0).sum(axis=0))
                gold_probabilities = errors[gold_index]
                loss -= float(
                    step_sample_weights @ np.log(np.maximum(gold_probabilities, 1e-30))
                )
                errors[gold_index] = gold_probabilities - 1
                errors *= step_sample_weights[:, None]
                (to_update,) = (np.abs(errors).max(axis=1) > min_error).nonzero()
                if len(to_update):
                    _adagrad_step(
                        weights,
                        accumulator,
                        buckets.take(to_update, axis=0),
                        errors.take(to_update, axis=0),
                        decayed_rate,
                    )
        return ShardStats(bucket_counts, loss, total_weight, count)

    return fit
