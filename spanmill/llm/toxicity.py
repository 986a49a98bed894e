"""Score toxicity from the clauses matched by :mod:`spanmill.llm.toxicity_grammar`.

A clause's weight is the sum of its lexicon entries' weights, each scaled by the grammar's context multiplier. A
document's logit is the bias plus its clause weights, minus a length penalty. The lexicon is seeded with a few
unambiguous insults and learned from labels: words and stems are counted over all labelled documents, and the most
discriminative are fitted jointly, so a word that merely co-occurs with insults gets no weight.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanmill.llm.batches import apply_to_texts, cache_per_worker, iter_batch_slices
from spanmill.llm.corpus import sample_texts, text_or_empty, with_struct_fields
from spanmill.llm.findings import join_findings
from spanmill.llm.toxicity_grammar import (
    CLOSED_WORDS,
    STEM_LENGTHS,
    THREAT_ENTRY,
    TOKEN_PATTERN,
    Grammar,
    normalize_token,
)
from spanmill.operators.joins import measure_size

# Unambiguous insults in English, German, French and Spanish.
_PLAIN_INSULTS = """
    asshole bastard cretin dimwit dumbass idiot idiots imbecile jackass moron morons scumbag stupid
    arschloch dummkopf trottel vollidiot abruti connard crétin imbécile estúpido gilipollas idiota imbécil
"""
_PRIOR_LEXICON = dict.fromkeys([THREAT_ENTRY, *_PLAIN_INSULTS.split()], 3.0)
_COUNTING_BYTES = 8 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds weights per lexicon entry. The default needs no training and covers only plain insults and threats."""

    lexicon: dict[str, float] = field(default_factory=_PRIOR_LEXICON.copy)
    bias: float = -4.0
    length_allowance: float = 0.0


@dataclass(frozen=True)
class ToxicityTraining:
    """Training settings. Weights for up to ``max_entries`` new entries are fitted on up to ``max_documents`` documents.

    A candidate entry must be at least ``min_lift`` times as frequent in toxic documents as in clean ones.
    ``label_noise`` is the fraction of documents that may be labelled toxic without textual evidence; such labels are
    not attributed to the documents' words.
    """

    max_documents: int = 30_000
    max_entries: int = 5_000
    min_lift: float = 8.0
    label_noise: float = 0.02
    lasso: float = 0.03
    ridge: float = 0.03
    steps: int = 400


def _length_term(n_chars: np.ndarray) -> np.ndarray:
    return np.log1p(n_chars / 1000)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in iter_batch_slices(batch["text"], _COUNTING_BYTES)
    ):
        doc_freqs = Counter(), Counter()
        for text, is_toxic in zip(chunk["text"].tolist(), chunk["is_toxic"].tolist()):
            doc_freqs[is_toxic].update(
                set(TOKEN_PATTERN.findall(normalize_token(text))).difference(
                    CLOSED_WORDS
                )
            )
        for is_toxic, counter in enumerate(doc_freqs):
            counts = np.fromiter(counter.values(), np.int64)
            words = pa.array(list(counter), pa.string())
            yield pa.record_batch(
                {
                    "entry": words,
                    "toxic": counts * is_toxic,
                    "clean": counts * (1 - is_toxic),
                }
            )


def _select_discriminative_entries(
    examples: DataFrame, n_toxic: int, n_clean: int, settings: ToxicityTraining
) -> list[str]:
    """Return the words and stems most overrepresented in toxic documents relative to clean ones."""
    totals = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    word_counts = (
        examples.mapInArrow(_count_words, "entry string, toxic bigint, clean bigint")
        .groupBy("entry")
        .agg(*totals)
    )
    stem_exprs = ", ".join(
        f"if(length(entry) >= {length}, left(entry, {length}) || '*', NULL)"
        for length in STEM_LENGTHS
    )
    candidates = word_counts.selectExpr(
        f"explode(array(entry, {stem_exprs})) AS entry", "toxic", "clean"
    ).filter("entry IS NOT NULL")
    lift = F.col("toxic") / n_toxic / ((F.col("clean") + 0.5) / n_clean)
    ranked_entries = (
        candidates.groupBy("entry")
        .agg(*totals, F.count("*").alias("words"))
        .filter("toxic > 1 AND (words > 1 OR NOT endswith(entry, '*'))")
        .filter(lift >= settings.min_lift)
        .orderBy(F.desc(F.col("toxic") * F.log(lift)), "entry")
    )
    return [
        row.entry
        for row in ranked_entries.limit(settings.max_entries).select("entry").collect()
    ]


def _entry_counts(sample: DataFrame, entries: list[str]) -> pa.Table:
    """Collect each sampled document's label, length, matched ``entries`` and their grammar-weighted ``counts``."""
    entry_ids = {entry: index for index, entry in enumerate(entries)}
    get_grammar = cache_per_worker(sample.sparkSession, Grammar, entry_ids)

    def count_entries(texts: pa.Array) -> tuple[list, list]:
        counters = [Counter() for _ in range(len(texts))]
        for counter, text in zip(counters, texts.tolist()):
            for clause in get_grammar().clauses(text):
                counter.update(clause.counts)
        return [[entry_ids[entry] for entry in counter] for counter in counters], [
            list(counter.values()) for counter in counters
        ]

    features = with_struct_fields(
        sample,
        apply_to_texts(
            count_entries, "struct<entries:array<int>,counts:array<double>>", "text"
        ),
    )
    return features.selectExpr(
        "doc_id", "is_toxic", "length(text) AS n_chars", "entries", "counts"
    ).toArrow()


def _fit_logistic_regression(
    features: pa.Table,
    entries: list[str],
    prior: ToxicityModel,
    settings: ToxicityTraining,
) -> ToxicityModel:
    """Fit non-negative logistic regression by proximal RMSProp, with elastic-net regularization toward the prior."""
    features = features.sort_by("doc_id")
    entry_ids = features["entries"].combine_chunks()
    rows = entry_ids.value_parent_indices().to_numpy()
    columns = entry_ids.flatten().to_numpy()
    counts = features["counts"].combine_chunks().flatten().to_numpy()
    labels = features["is_toxic"].to_numpy()
    log_lengths = _length_term(features["n_chars"].to_numpy())

    prior_params = np.array(
        [
            prior.bias,
            prior.length_allowance,
            *(prior.lexicon.get(entry, 0.0) for entry in entries),
        ]
    )
    params = prior_params.copy()
    grad_sq_sum = np.ones(len(prior_params))
    for step in range(settings.steps):
        lexicon_scores = np.bincount(rows, counts * params[2:][columns], len(features))
        probs = _sigmoid(params[0] - params[1] * log_lengths + lexicon_scores)
        # The target is the posterior probability, given the label, that a document has toxicity the grammar can detect.
        errors = probs - labels * probs / (probs + settings.label_noise * (1 - probs))
        entry_grads = np.bincount(columns, counts * errors[rows], len(entries))
        grads = np.concatenate(
            [[errors.sum(), -errors @ log_lengths], entry_grads]
        ) + settings.ridge * (params - prior_params)
        grad_sq_sum = 0.95 * grad_sq_sum + grads**2
        learning_rates = (1 - step / settings.steps) / np.sqrt(grad_sq_sum + 1)
        deltas = params - prior_params - learning_rates * grads
        params = prior_params + np.sign(deltas) * np.maximum(
            np.abs(deltas) - learning_rates * settings.lasso, 0
        )
        params[1:] = np.maximum(params[1:], 0)
    bias, length_coef, *weights = params.tolist()
    return ToxicityModel(
        {entry: weight for entry, weight in zip(entries, weights) if weight},
        bias,
        length_coef,
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicityTraining = ToxicityTraining()
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id, toxic``).

    Null ids and labels are ignored, and duplicate texts count once. Returns the prior model if either class is missing.
    """
    valid_labels = (
        labels.selectExpr("doc_id", "int(toxic) = 1 AS is_toxic").dropna().distinct()
    )
    digests = docs.select("doc_id", F.xxhash64(text_or_empty()).alias("digest")).join(
        valid_labels, "doc_id"
    )
    deduplicated = (
        digests.groupBy("digest", "is_toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .drop("digest")
    )
    train_labels = measure_size(deduplicated, toxic=F.expr("count_if(is_toxic)"))
    prior = ToxicityModel()
    n_toxic = train_labels.figures["toxic"]
    if n_toxic in (0, train_labels.rows):
        return prior
    texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    examples = join_findings(texts, train_labels, "doc_id")
    entries = sorted(
        {
            *prior.lexicon,
            *_select_discriminative_entries(
                examples, n_toxic, train_labels.rows - n_toxic, settings
            ),
        }
    )
    sample = sample_texts(docs, train_labels.frame, settings.max_documents)
    return _fit_logistic_regression(
        _entry_counts(sample, entries), entries, prior, settings
    )


def _toxicity_column(docs: DataFrame, model: ToxicityModel) -> Column:
    get_grammar = cache_per_worker(docs.sparkSession, Grammar, model.lexicon)

    def score_clauses(text: str) -> list[tuple[int, int, float]]:
        return [
            (
                start,
                end,
                math.fsum(
                    model.lexicon.get(entry, 0.0) * count
                    for entry, count in counts.items()
                ),
            )
            for start, end, counts in get_grammar().clauses(text)
        ]

    def score_batch(batch: pa.Array) -> tuple[np.ndarray, list]:
        texts = batch.tolist()
        clauses = [score_clauses(text) for text in texts]
        lexicon_scores = np.array(
            [sum(weight for _, _, weight in doc_clauses) for doc_clauses in clauses]
        )
        length_penalty = model.length_allowance * _length_term(
            np.array([len(text) for text in texts])
        )
        return _sigmoid(model.bias - length_penalty + lexicon_scores), clauses

    return apply_to_texts(
        score_batch,
        "struct<score:double,clauses:array<struct<start:int,end:int,weight:double>>>",
        "text",
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full text and its contributing weighted ``clauses``, without a shuffle.

    Null and empty texts have no clauses and get the model's base rate. Rows are scored independently, so null and
    duplicate ids have no effect. Empty input gives empty output.
    """
    return with_struct_fields(docs, _toxicity_column(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with the schema unchanged."""
    return docs.filter(_toxicity_column(docs, model).score < threshold)
