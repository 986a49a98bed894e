"""Language identification using averaged hashed subword embeddings and a linear softmax (Joulin et al., 2017).

A text is represented by the mean embedding of its subwords: character 2- to 4-grams of each lowercased word, including
word boundaries. The model is trained by stochastic gradient descent on a bounded sample. Its confidence is then
calibrated on held-out passages, so that a confidence threshold corresponds to an expected error rate.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanmill.llm.batches import apply_to_texts, sizes_to_offsets, cache_per_worker
from spanmill.llm.corpus import sample_texts, with_struct_fields
from spanmill.operators.joins import lookup_join

UNDETERMINED = "und"
_MAX_SUBWORD_LENGTH = 4
_PASSAGE_CHARS = 160
_BLOCK_CHARS = 1 << 15
_CALIBRATION_EVERY = 8


@dataclass(frozen=True)
class LanguageTraining:
    """Training settings. Up to ``max_passages`` 160-character passages are sampled from up to ``max_documents`` texts."""

    max_documents: int = 8_000
    max_passages: int = 16_000
    bucket_bits: int = 17
    dimensions: int = 16
    steps: int = 30_000
    learning_rate: float = 1.0
    seed: int = 0


def _build_case_folding_table() -> np.ndarray:
    """Map letters and marks to lowercase and other code points to 0. The last entry represents all rare ideographs."""
    characters = map(chr, range(0x20001))
    return np.array(
        [ord(c.lower()[0]) * (unicodedata.category(c)[0] in "LM") for c in characters],
        np.uint32,
    )


def _hash_subwords(
    text: str, folding_table: np.ndarray, bucket_bits: int
) -> Iterator[np.ndarray]:
    """For each subword length, yield the hash bucket of the subword starting at each character, or 0 if none does."""
    letters = folding_table.take(
        np.frombuffer((text + " " * _MAX_SUBWORD_LENGTH).encode("utf-32-le"), "<u4"),
        mode="clip",
    )
    hashes, *next_letters = (
        letters[shift : shift + len(text)] for shift in range(_MAX_SUBWORD_LENGTH)
    )
    is_subword = (hashes | next_letters[0]) != 0
    for letter in next_letters:
        hashes = hashes * np.uint32(1_000_003) + letter
        yield ((hashes * np.uint32(0x9E3779B1) >> (32 - bucket_bits)) + 1) * is_subword
        is_subword = is_subword & (letter != 0)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _calibrated_probabilities(
    logits: np.ndarray, n_subwords: np.ndarray, logit_scale: float, shrinkage: float
) -> np.ndarray:
    """Apply softmax to scaled logits.

    A mean over few subwords is noisy, so its logits are shrunk toward zero: by half at ``shrinkage`` subwords.
    """
    return _softmax(
        logits * (logit_scale * n_subwords / (n_subwords + shrinkage))[:, None]
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. Row 0 of ``embeddings`` is a zero padding vector for positions with no subword."""

    languages: list[str]
    folding: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_trust: float = 30.0

    def logits(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's logits and subword count, processing fixed-size blocks to bound working memory."""
        joined = " " + " ".join(texts)
        offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        sums = np.zeros((len(texts), self.embeddings.shape[1]))
        counts = np.zeros(len(texts))
        bucket_bits = len(self.embeddings).bit_length() - 1
        for start in range(0, offsets[-1], _BLOCK_CHARS):
            end = min(start + _BLOCK_CHARS, offsets[-1])
            rows = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, end),
            )
            local_offsets = np.maximum(offsets[rows] - start, 0)
            for buckets in _hash_subwords(
                joined[start : end + _MAX_SUBWORD_LENGTH], self.folding, bucket_bits
            ):
                sums[rows] += np.add.reduceat(
                    self.embeddings.take(buckets[: end - start], axis=0), local_offsets
                )
                counts[rows] += np.add.reduceat(
                    buckets[: end - start] > 0, local_offsets, dtype=np.int32
                )
        return sums / np.maximum(counts, 1)[:, None] @ self.weights, counts

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its calibrated probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        probabilities = _calibrated_probabilities(
            *self.logits(texts.tolist()), self.sharpness, self.half_trust
        )
        predictions = np.array(self.languages, object)[probabilities.argmax(axis=1)]
        return (
            np.where(has_letter, predictions, UNDETERMINED),
            probabilities.max(axis=1) * has_letter,
        )


def _sample_passages(docs: DataFrame, settings: LanguageTraining) -> pa.Table:
    """Sample passages from any position in the texts, roughly balanced across languages and their documents."""

    def sampling_key(*columns: str):
        return F.pmod(F.xxhash64(*columns, F.lit(settings.seed)), F.lit(1 << 52)).cast(
            "double"
        )

    labelled = docs.select("doc_id", "lang").dropna()
    with_counts = lookup_join(labelled, labelled.groupBy("lang").count(), "lang")
    passages = (
        sample_texts(
            docs,
            with_counts,
            settings.max_documents,
            sampling_key("doc_id") * F.col("count"),
        )
        .withColumn(
            "passages",
            F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_PASSAGE_CHARS}}}"), 0),
        )
        .select(
            "doc_id",
            "lang",
            F.size("passages").alias("share"),
            F.explode("passages").alias("passage"),
        )
        .filter(F.col("passage").rlike(r"\p{L}"))
        .groupBy("lang", "passage")
        .agg(F.min("doc_id").alias("doc_id"), F.min("share").alias("share"))
    )
    sample = passages.orderBy(
        sampling_key("passage") * F.col("share"), "passage", "lang"
    ).limit(settings.max_passages)
    return sample.select(
        "lang", "passage", (F.hash("doc_id") % _CALIBRATION_EVERY == 0).alias("spare")
    ).toArrow()


def _fit_sgd(
    model: LanguageModel,
    passages: list[str],
    labels: np.ndarray,
    settings: LanguageTraining,
) -> None:
    """Fit the model in place with SGD, one passage per step, decaying the learning rate linearly to zero."""
    features = []
    for passage in passages:
        buckets = np.concatenate(
            list(_hash_subwords(" " + passage, model.folding, settings.bucket_bits))
        )
        buckets, counts = np.unique(buckets[buckets > 0], return_counts=True)
        features.append((buckets, (counts / counts.sum()).astype(np.float32)))
    embeddings = model.embeddings
    weights = model.weights
    indices = np.random.default_rng(settings.seed).permutation(settings.steps) % len(
        features
    )
    for learning_rate, index in zip(
        np.linspace(settings.learning_rate, 0, settings.steps).tolist(), indices
    ):
        buckets, frequencies = features[index]
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ vectors
        error = _softmax(mean_embedding @ weights)
        error[labels[index]] -= 1
        embeddings[buckets] = vectors - np.outer(
            frequencies, learning_rate * weights @ error
        )
        weights -= np.outer(mean_embedding, learning_rate * error)


def _calibrate(
    model: LanguageModel, passages: list[str], labels: np.ndarray
) -> tuple[float, float]:
    """Grid search ``sharpness`` and ``half_trust`` to minimize log loss on passages truncated to 5-160 characters."""
    if not passages:
        return model.sharpness, model.half_trust
    logits, counts = model.logits(
        [passage[: _PASSAGE_CHARS >> i % 6] for i, passage in enumerate(passages)]
    )

    def log_loss(params: tuple[float, float]) -> float:
        return -np.log(
            _calibrated_probabilities(logits, counts, *params)[
                np.arange(len(labels)), labels
            ]
            + 1e-9
        ).sum()

    return min(
        product(
            np.geomspace(0.25, 16, 13).tolist(), np.geomspace(1, 1024, 11).tolist()
        ),
        key=log_loss,
    )


def train_language_model(
    docs: DataFrame, settings: LanguageTraining = LanguageTraining()
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of a bounded sample. Rows with no id, language or letters are ignored."""
    sample = _sample_passages(docs, settings)
    passage_langs, passages, is_holdout = (
        column.to_numpy(zero_copy_only=False) for column in sample.columns
    )
    languages, labels = np.unique(passage_langs, return_inverse=True)
    # Only hold out calibration passages for languages that also have training passages.
    is_holdout = is_holdout & np.isin(labels, labels[~is_holdout])

    embeddings = np.zeros(
        (1 + (1 << settings.bucket_bits), settings.dimensions), np.float32
    )
    weights = np.random.default_rng(settings.seed).normal(
        size=(settings.dimensions, len(languages))
    )
    model = LanguageModel(
        languages.tolist(),
        _build_case_folding_table(),
        embeddings,
        weights.astype(np.float32),
    )
    if len(passages):
        _fit_sgd(model, passages[~is_holdout].tolist(), labels[~is_holdout], settings)
    # With fewer languages than dimensions, QR decomposition reduces the embedding size without changing the scores.
    projection, weights = np.linalg.qr(model.weights)
    calibration = _calibrate(model, passages[is_holdout].tolist(), labels[is_holdout])
    return LanguageModel(
        model.languages, model.folding, embeddings @ projection, weights, *calibration
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_confidence: float = 0.9
) -> DataFrame:
    """Classify each full text, adding ``lang_pred``, its calibrated probability ``score`` and ``rejected``.

    Predictions below ``min_confidence`` are rejected. The result is ``und`` with score 0 if the text is null or has no
    letters, or if the model had no training data. Ties go to the first language by name. Rows are scored independently
    with no shuffle, so null and duplicate ids have no effect. Empty input produces empty output.
    """
    get_model = cache_per_worker(
        docs.sparkSession, LanguageModel, *asdict(model).values()
    )

    def predict(texts: pa.Array) -> tuple[np.ndarray, ...]:
        predictions, scores = get_model().predict(texts)
        return predictions, scores, scores < min_confidence

    return with_struct_fields(
        docs,
        apply_to_texts(
            predict, "struct<lang_pred:string,score:double,rejected:boolean>", "text"
        ),
    )
