"""Entity tagging with a pretrained window encoder and low-rank adapters (LoRA), both loaded from tables.

For each subword piece, the encoder concatenates the embeddings in its context window, applies the ``context`` matrix
and a ReLU, and scores the labels with the ``head`` matrix. Adapters (Hu et al., 2021) add ``2 * up * down`` to
``context`` and replace the head. A model directory contains the Parquet tables ``piece_vocab``, ``piece_vectors``,
``encoder_weights`` and, after fine-tuning, ``adapter_weights``.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanmill.functions.logits import LABELS
from spanmill.functions.tokens import TokenBatch, iter_text_slices, unnest
from spanmill.ml.labelling import ENTITIES_TYPE, build_entity_lists
from spanmill.ml.linear import softmax
from spanmill.ml.training import MAX_MODEL_BYTES, ModelError
from spanmill.operators.joins import measure_size
from spanmill.operators.subwords import (
    CLOSING,
    CONTINUATION_PREFIX,
    OPENING,
    UNKNOWN,
    tokenize_word,
)
from spanmill.sources.storage import exists
from spanmill.sources.tables import read_table, get_table_path

logger = logging.getLogger(__name__)

_ADAPTER_SCALE = 2
_PIECES_PER_MATMUL = 1024


def _collect_model_table(df: DataFrame) -> pa.Table:
    """Collect a model table after checking its size. It is persisted on the executors so it is only read once."""
    df.persist(StorageLevel.DISK_ONLY)
    try:
        if measure_size(df, store=False).size > MAX_MODEL_BYTES:
            raise ModelError(
                f"a table of the model has more than {MAX_MODEL_BYTES} bytes"
            )
        return df.toArrow()
    finally:
        df.unpersist()


def _load_matrices(
    spark: SparkSession, model_dir: str, name: str
) -> dict[str, np.ndarray]:
    if not exists(spark, get_table_path(model_dir, name)):
        raise ModelError(f"{model_dir} has no {name}")
    rows_by_matrix: dict[str, list] = {}
    for row in (
        _collect_model_table(read_table(spark, model_dir, name))
        .sort_by("row_no")
        .to_pylist()
    ):
        rows_by_matrix.setdefault(row["matrix"], []).append(row["weights"])
    return {
        matrix: np.array(weights, np.float32)
        for matrix, weights in rows_by_matrix.items()
    }


def _merge_adapters(
    base: dict[str, np.ndarray], adapters: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    delta = _ADAPTER_SCALE * adapters["up"] @ adapters["down"]
    if (delta.shape, adapters["head"].shape) != (
        base["context"].shape,
        base["head"].shape,
    ):
        raise ModelError("the adapters do not fit the encoder")
    return {"context": base["context"] + delta, "head": adapters["head"]}


@dataclass(frozen=True)
class _Encoder:
    """A window encoder. Piece ids index the rows of ``vectors``, whose last row is the zero padding vector."""

    numbers: dict[str, int]
    lengths: np.ndarray
    vectors: np.ndarray
    context: np.ndarray
    head: np.ndarray

    def _best_labels(
        self, piece_ids: np.ndarray, row_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        radius = self.context.shape[1] // self.vectors.shape[1] // 2
        positions = np.arange(len(piece_ids)) + (row_indices + 1) * (radius + 2)
        padded = np.full(positions.max(initial=radius) + radius + 2, -1)
        padded[positions - 1], padded[positions + 1], padded[positions] = (
            self.numbers[OPENING],
            self.numbers[CLOSING],
            piece_ids,
        )
        windows = sliding_window_view(padded, 2 * radius + 1)

        labels = np.empty(len(piece_ids), np.int64)
        confidences = np.empty(len(piece_ids))
        for start in range(0, len(piece_ids), _PIECES_PER_MATMUL):
            chunk = slice(start, start + _PIECES_PER_MATMUL)
            inputs = self.vectors.take(
                windows[positions[chunk] - radius], axis=0
            ).reshape(-1, self.context.shape[1] - 1)
            hidden_states = np.maximum(
                inputs @ self.context[:, :-1].T + self.context[:, -1], 0
            )
            logits = (hidden_states @ self.head[:, :-1].T + self.head[:, -1]).astype(
                np.float64
            )
            labels[chunk], confidences[chunk] = logits.argmax(axis=1), softmax(
                logits
            ).max(axis=1)
        return labels, confidences

    def entities(self, texts: pa.Array) -> pa.ListArray:
        batch = TokenBatch(texts)
        words = batch.tokens().dictionary_encode()
        word_pieces = [
            tokenize_word(word, self.numbers, self.numbers[UNKNOWN])
            for word in words.dictionary.to_pylist()
        ]
        piece_ids, token_indices = unnest(
            pa.array(word_pieces, pa.list_(pa.int64())).take(words.indices)
        )
        batch.subdivide(token_indices, self.lengths[piece_ids.to_numpy()])
        return build_entity_lists(
            batch, *self._best_labels(piece_ids.to_numpy(), batch.rows), LABELS
        )


class EncoderTagger:
    """A saved encoder model. ``status`` is ``fine-tuned``, or ``base`` if its adapters are missing or unusable."""

    def __init__(self, spark: SparkSession, model_dir: str):
        matrices = _load_matrices(spark, model_dir, "encoder_weights")
        self.status = "fine-tuned"
        if matrices.keys() != {"context", "head"}:
            raise ModelError(
                f"the encoder in {model_dir} must have the matrices context and head"
            )
        try:
            matrices = _merge_adapters(
                matrices, _load_matrices(spark, model_dir, "adapter_weights")
            )
        except (
            ModelError,
            KeyError,
            ValueError,
            PySparkException,
            Py4JJavaError,
        ) as error:
            logger.warning(
                "no complete adapters (%r); falling back to the base model, whose tags mean little",
                error,
            )
            self.status = "base"

        vocabulary, vectors = (
            read_table(spark, model_dir, name)
            for name in ("piece_vocab", "piece_vectors")
        )
        embedding_table = _collect_model_table(vocabulary.join(vectors, "piece_id"))
        pieces = embedding_table["piece"].to_pylist()
        vectors = np.vstack(embedding_table["vector"].to_numpy())
        fields = {
            "numbers": {piece: index for index, piece in enumerate(pieces)},
            "lengths": np.array(
                [len(piece.removeprefix(CONTINUATION_PREFIX)) for piece in pieces]
            ),
            "vectors": np.pad(vectors, ((0, 1), (0, 0))),
        }
        self._shared = spark.sparkContext.broadcast(fields | matrices)

    def entities(self, text: Column | str) -> Column:
        """Extract entities from a text of any length as ``struct<text, type, score, start, end>``.

        Each piece gets its highest-scoring label, with ties broken by lowest id. An entity starts at ``B-X``, even
        mid-word, or at an orphan ``I-X``, and extends over the ``I-X`` tags that follow.
        """
        encoder_broadcast = self._shared

        @F.arrow_udf(ENTITIES_TYPE)
        def find_entities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                _Encoder(**encoder_broadcast.value).entities(texts)
                for batch in batches
                for texts in iter_text_slices(batch)
            )

        return find_entities(text)
