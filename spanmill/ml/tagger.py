"""A linear BIO tagger using orthographic and context features. Supports texts of any length."""

from collections.abc import Callable, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from spanmill.functions.slices import sliced_udf
from spanmill.functions.tags import OUTSIDE_TAG
from spanmill.functions.tokens import TokenBatch, nest, unnest
from spanmill.ml.features import token_features
from spanmill.ml.labelling import (
    COMPARISON_TYPE,
    ENTITIES_TYPE,
    build_comparisons,
    build_entity_lists,
    compute_evaluation_metrics,
)
from spanmill.ml.linear import MIN_ERROR, adagrad, logits, predict_probabilities
from spanmill.ml.training import SavedModel, Validation, load_model, train
from spanmill.operators.balance import label_weights
from spanmill.operators.bio import LabelSet

_MODEL_KIND = "token tagger"


def _label_ids(tag_lists: pa.Array, labels: list[str]) -> np.ndarray:
    return pc.index_in(tag_lists.flatten(), pa.array(labels)).fill_null(-1).to_numpy()


class TokenTagger:
    """A trained tagger. Its column expressions are row-wise and stateless, so they also work in streaming queries."""

    def __init__(self, model: SavedModel):
        self.labels: list[str] = model.settings["labels"]
        self._costs = model.settings["label_weights"]
        self._weights = model.weights
        self.version: str = model.description["weights"]
        self.epoch: int = model.description["epoch"]

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "TokenTagger":
        """Load a saved tagger. Raises :class:`~spanmill.ml.training.ModelError` if it is missing or unreadable."""
        return cls(load_model(spark, model_dir, _MODEL_KIND))

    def tags(self, tokens: Column | str) -> Column:
        """Predict the tags for an array of tokens."""
        weights, labels = self._weights, self.labels

        @sliced_udf("array<string>")
        def predict_tags(token_lists: pa.Array) -> pa.Array:
            flat_tokens, row_indices = unnest(token_lists)
            predicted_ids = logits(
                weights.value, token_features(flat_tokens, row_indices)
            ).argmax(axis=1)
            return nest(
                pa.array(labels).take(predicted_ids), row_indices, len(token_lists)
            )

        return predict_tags(tokens)

    def logits(self, tokens: Column | str) -> Column:
        """Return one raw score per label for each token in an array. Apply softmax to get probabilities."""
        weights = self._weights

        @sliced_udf("array<array<float>>")
        def score_tokens(token_lists: pa.Array) -> pa.Array:
            flat_tokens, row_indices = unnest(token_lists)
            scores = logits(weights.value, token_features(flat_tokens, row_indices))
            token_scores = pa.ListArray.from_arrays(
                np.arange(len(flat_tokens) + 1) * scores.shape[1], scores.ravel()
            )
            return nest(token_scores, row_indices, len(token_lists))

        return score_tokens(tokens)

    def entities(self, text: Column | str) -> Column:
        """Extract non-overlapping entities from a text as ``struct<text, type, score, start, end>``."""
        weights, labels = self._weights, self.labels

        @sliced_udf(ENTITIES_TYPE)
        def find_entities(texts: pa.Array) -> pa.Array:
            batch = TokenBatch(texts)
            probabilities = predict_probabilities(
                weights.value, token_features(batch.tokens(), batch.rows)
            )
            return build_entity_lists(
                batch, probabilities.argmax(axis=1), probabilities.max(axis=1), labels
            )

        return find_entities(text)

    def evaluate(self, sequences: DataFrame) -> dict[str, float | None]:
        """Compute weighted loss, precision, recall, F1 and accuracy, ignoring tokens with tags unseen in training."""
        weights = self._weights
        labels = self.labels
        loss_weights = self._costs

        @sliced_udf(COMPARISON_TYPE)
        def compare(token_lists: pa.Array, tag_lists: pa.Array) -> pa.Array:
            flat_tokens, row_indices = unnest(token_lists)
            probabilities = predict_probabilities(
                weights.value, token_features(flat_tokens, row_indices)
            )
            return build_comparisons(
                probabilities,
                _label_ids(tag_lists, labels),
                row_indices,
                len(token_lists),
                labels,
                loss_weights,
            )

        return compute_evaluation_metrics(
            sequences.select(compare("tokens", "ner_tags").alias("comparison"))
        )


def train_tagger(
    sequences: DataFrame,
    model_dir: str,
    class_weights: Mapping[str, float] | None = None,
    validate: bool = True,
    epochs: int = 3,
    passes: int = 1,
    feature_bits: int = 16,
    learning_rate: float = 0.7,
    min_error: float = MIN_ERROR,
    shards: int | None = None,
    on_epoch: Callable[[Mapping[str, Any]], None] | None = None,
) -> list[dict[str, Any]]:
    """Train a tagger on the train split, save it to ``model_dir``, and return the metrics for each epoch.

    If ``validate`` is set, the epoch with the lowest weighted validation loss is selected; otherwise the last one is.
    The model has ``2 ** feature_bits`` weights per label; use 20 to 22 bits for a large vocabulary. Each shard iterates
    over its data ``passes`` times per epoch. Updates are skipped for tokens with weighted error at most ``min_error``,
    which saves most of the work; 0 updates on every token. See :func:`~spanmill.ml.training.train` for other arguments.
    """
    labels = list(LabelSet.of_training_split(sequences).labels) or [OUTSIDE_TAG]
    loss_weights = label_weights(labels, class_weights or {})

    def featurize(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        gold_ids = _label_ids(batch["ner_tags"], labels)
        return (
            token_features(*unnest(batch["tokens"])),
            gold_ids,
            np.array(loss_weights, np.float32)[gold_ids],
        )

    validation_df = sequences.filter("split_name = 'validation'").select(
        "tokens", "ner_tags"
    )
    optimizer_params = {
        "learning_rate": learning_rate,
        "passes": passes,
        "min_error": min_error,
    }
    return train(
        sequences.filter("split_name = 'train'").selectExpr(
            "seq_id AS example_id", "tokens", "ner_tags"
        ),
        np.zeros((1 << feature_bits, len(labels)), np.float32),
        adagrad(featurize, **optimizer_params),
        epochs,
        model_dir,
        {
            "kind": _MODEL_KIND,
            "labels": labels,
            "label_weights": loss_weights,
            "feature_bits": feature_bits,
            **optimizer_params,
        },
        (
            Validation(
                validation_df, lambda candidate, df: TokenTagger(candidate).evaluate(df)
            )
            if validate
            else None
        ),
        shards,
        on_epoch,
    )
