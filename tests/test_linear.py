"""Test the optimizer against a naive AdaGrad that accumulates one gradient term per example, feature and label."""

import numpy as np
import pytest

from spanmill.ml import linear


@pytest.mark.parametrize("bucket_count", [1, 50, 1 << 16])
@pytest.mark.parametrize("size", [1, 200])
def test_adagrad_step_matches_naive_implementation(bucket_count, size):
    rng = np.random.default_rng(size)
    buckets = rng.integers(bucket_count, size=(size, 22))
    errors = rng.standard_normal((size, 5), np.float32)
    weights = rng.standard_normal((bucket_count, 5), np.float32)
    grad_squares = np.ones(bucket_count, np.float32)

    gradient = np.zeros(weights.shape)
    np.add.at(gradient, buckets, errors[:, None, :])
    expected_squares = (grad_squares + np.square(gradient).sum(axis=1)).astype(
        np.float32
    )
    expected_weights = (
        weights - 0.7 * gradient / np.sqrt(expected_squares[:, None])
    ).astype(np.float32)

    linear._adagrad_step(weights, grad_squares, buckets, errors, 0.7)
    np.testing.assert_array_equal(grad_squares, expected_squares)
    np.testing.assert_array_equal(weights, expected_weights)


def test_gradients_are_summed_only_for_repeated_buckets():
    max_bucket = (1 << 30) - 1
    buckets = np.array([[7, 1, 2, 3], [7, 4, max_bucket, max_bucket]])
    errors = np.array([[1.0], [10.0]])
    active_buckets, gradients, row_indices = linear._compute_gradients(
        buckets, errors, max_bucket + 1
    )
    assert dict(zip(active_buckets, gradients[row_indices, 0])) == {
        1: 1,
        2: 1,
        3: 1,
        4: 10,
        7: 11,
        max_bucket: 20,
    }
    assert len(gradients) == len(errors) + 2
