"""Predict a phrase's entity class without context, to assign types to dictionary matches."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanmill.functions.classes import FALLBACK_CLASS
from spanmill.functions.tokens import unnest
from spanmill.ml.features import token_features
from spanmill.ml.linear import adagrad, predict_probabilities
from spanmill.ml.training import load_model, train
from spanmill.operators.balance import MAX_LABELS
from spanmill.operators.joins import collect_bounded
from spanmill.operators.lexicons import count_labelled_phrases
from spanmill.sources.tables import write_output

_MODEL_KIND = "phrase classifier"
_WORD_ATTRIBUTES = ("lower", "suffix2", "suffix3", "suffix4", "sounds")
_FIRST_TOKEN_TEMPLATES = (
    (),
    *(((attr, offset),) for attr in _WORD_ATTRIBUTES for offset in (0, 1)),
    (("shape", 0), ("shape", 1), ("shape", 2)),
)
_LAST_TOKEN_TEMPLATES = (
    *(((attr, offset),) for attr in _WORD_ATTRIBUTES for offset in (0, -1)),
    (("suffix3", -1), ("suffix3", 0)),
)


def _phrase_features(phrase_keys: pa.Array) -> np.ndarray:
    tokens, row_indices = unnest(pc.split_pattern(phrase_keys, " "))
    features = token_features(
        tokens, row_indices, _FIRST_TOKEN_TEMPLATES + _LAST_TOKEN_TEMPLATES
    )
    is_first = np.diff(row_indices, prepend=-1) != 0
    is_last = np.diff(row_indices, append=-1) != 0
    return np.hstack(
        [
            features[is_first, : len(_FIRST_TOKEN_TEMPLATES)],
            features[is_last, len(_FIRST_TOKEN_TEMPLATES) :],
        ]
    )


def train_phrase_classifier(
    documents: DataFrame, model_dir: str, epochs: int = 1, feature_bits: int = 16
) -> None:
    """Train an entity type classifier on labelled phrases, and save it along with the training phrase counts."""
    examples = write_output(count_labelled_phrases(documents), model_dir, "phrases")
    types = collect_bounded(
        examples.select("type").distinct(), MAX_LABELS, "entity types"
    )
    classes = sorted(row.type for row in types) or [FALLBACK_CLASS]

    def featurize(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Unseen phrases resemble rare ones, so log-scale the counts to down-weight frequent phrases.
        sample_weights = 1 + np.log(batch["count"].to_numpy())
        return (
            _phrase_features(batch["phrase_key"]),
            pc.index_in(batch["type"], pa.array(classes)).to_numpy(),
            sample_weights,
        )

    initial_weights = np.zeros((1 << feature_bits, len(classes)), np.float32)
    settings = {"kind": _MODEL_KIND, "labels": classes, "feature_bits": feature_bits}
    examples = examples.withColumn("example_id", F.struct("phrase_key", "type"))
    train(
        examples,
        initial_weights,
        adagrad(featurize, learning_rate=0.5, passes=2),
        epochs,
        model_dir,
        settings,
    )


def classify_phrases(
    spark: SparkSession, model_dir: str, phrases: DataFrame
) -> DataFrame:
    """Return ``seen``, ``entity_class`` and ``confidence`` for each ``phrase_key``. Input keys must be distinct.

    The predicted probabilities are added to the phrase's training counts as a single pseudo-observation.
    """
    model = load_model(spark, model_dir, _MODEL_KIND)
    weights = model.weights
    classes = model.settings["labels"]

    @F.arrow_udf("struct<entity_class:string,confidence:double>")
    def classify(phrase_keys: pa.Array, type_count_lists: pa.Array) -> pa.Array:
        votes = predict_probabilities(
            weights.value, _phrase_features(phrase_keys)
        ).astype(np.float64)
        type_counts, row_indices = unnest(type_count_lists)
        votes[
            row_indices,
            pc.index_in(type_counts.field("type"), pa.array(classes)).to_numpy(),
        ] += type_counts.field("count")
        predictions = [
            pa.array(classes).take(votes.argmax(axis=1)),
            votes.max(axis=1) / votes.sum(axis=1),
        ]
        return pa.StructArray.from_arrays(predictions, ["entity_class", "confidence"])

    training_counts = spark.read.schema(
        "phrase_key string, type string, count bigint"
    ).parquet(f"{model_dir}/phrases")
    counts_by_phrase = training_counts.join(phrases, "phrase_key", "left_semi").groupBy(
        "phrase_key"
    )
    return (
        phrases.join(
            counts_by_phrase.agg(
                F.expr("collect_list(struct(type, count)) AS tallies")
            ),
            "phrase_key",
            "left",
        )
        .withColumn("best", classify("phrase_key", "tallies"))
        .selectExpr("phrase_key", "tallies IS NOT NULL AS seen", "best.*")
    )
