"""Decode a tagger's raw output into tags and scored entities.

*Pieces* is a table of ``article_id, epoch, piece_no, start_pos, end_pos, gold_label, logits``. A sequence is keyed
by article and epoch. It corresponds to one model input window, so it has at most a few hundred pieces.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanmill.functions.logits import LABELS, label_names, top_label, top_probability
from spanmill.functions.columns import format_percent, round_half_even
from spanmill.functions.slices import sliced_udf
from spanmill.functions.tags import IGNORED_LABEL, chunks, mean_over_chunk
from spanmill.functions.text import is_blank
from spanmill.functions.tokens import nest, unnest

HAS_GOLD = f"gold_label != {IGNORED_LABEL}"
HAS_SPAN = "start_pos IS NOT NULL AND end_pos IS NOT NULL"

_TAGGING_TYPE = "struct<label_ids:array<int>,total_logit:double,changed_pieces:int>"
# Batch enough sequences to amortize the Python loop over their positions.
_DECODING_BYTES = 4 << 20


def _group_into_sequences(pieces: DataFrame, *fields: Column | str) -> DataFrame:
    """Return one row per sequence with its ``pieces`` in order. Duplicate rows are removed before the shuffle."""
    piece_structs = pieces.select(
        "article_id", "epoch", F.struct("piece_no", *fields).alias("piece")
    )
    return piece_structs.groupBy("article_id", "epoch").agg(
        F.expr("sort_array(collect_set(piece)) AS pieces")
    )


def decode_labelled(
    pieces: DataFrame, *extra_fields: Column, labels: Sequence[str] = LABELS
) -> DataFrame:
    """Return the parallel arrays ``pieces, gold_tags, predicted_tags`` for each sequence's gold-labelled pieces."""
    sequences = _group_into_sequences(
        pieces.filter(HAS_GOLD), "gold_label", top_label().alias("label"), *extra_fields
    )
    return sequences.withColumns(
        {
            "gold_tags": label_names("pieces.gold_label", labels),
            "predicted_tags": label_names("pieces.label", labels),
        }
    )


def scored_entities(pieces: DataFrame) -> DataFrame:
    """Return each sequence's ``entities``: predicted chunks, scored by the mean probability of their pieces.

    Sequences that have only special pieces are kept, with an empty list.
    """
    sequences = _group_into_sequences(
        pieces,
        "start_pos",
        "end_pos",
        top_label().alias("label"),
        top_probability().alias("p"),
    )

    def build_entity(chunk: Column) -> Column:
        first_piece = F.col("pieces")[chunk["first"]]
        last_piece = F.col("pieces")[chunk["last"]]
        return F.struct(
            first_piece["piece_no"].alias("first_piece"),
            (chunk["last"] - chunk["first"] + 1).alias("piece_count"),
            chunk["entity_class"].alias("entity_class"),
            first_piece["start_pos"].alias("start_pos"),
            last_piece["end_pos"].alias("end_pos"),
            mean_over_chunk("pieces", chunk, "p").alias("score"),
        )

    return (
        sequences.withColumn(
            "pieces",
            F.expr(
                "filter(pieces, p -> p.start_pos IS NOT NULL AND p.end_pos IS NOT NULL)"
            ),
        )
        .withColumn("tags", label_names("pieces.label"))
        .select(
            "article_id",
            "epoch",
            F.transform(chunks("tags"), build_entity).alias("entities"),
        )
    )


def latest_entities(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``article_id, epoch, entities, text`` for the latest epoch of each scored article that has a text."""
    latest = scored_entities(pieces).groupBy("article_id")
    latest = latest.agg(
        F.max("epoch").alias("epoch"), F.max_by("entities", "epoch").alias("entities")
    )
    return latest.join(texts, "article_id")


def entity_text(entity: Column) -> Column:
    """Return the substring of the ``text`` column at an entity's offsets."""
    return F.substr(
        "text", entity["start_pos"] + 1, entity["end_pos"] - entity["start_pos"]
    )


def build_entity_records(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Build the entity database record for each article, including its source ``epoch``."""
    entities = F.transform(
        "entities",
        lambda entity: F.struct(
            entity_text(entity).alias("text"),
            entity["entity_class"].alias("type"),
            round_half_even(entity["score"], 4).alias("score"),
            entity["start_pos"].alias("start"),
            entity["end_pos"].alias("end"),
        ),
    )
    return latest_entities(pieces, texts).select(
        F.expr("article_id AS doc_id"),
        "epoch",
        F.expr("text AS original_text"),
        entities.alias("extracted_entities"),
    )


def build_extraction_table(articles: DataFrame) -> DataFrame:
    """Format :func:`latest_entities` output as one row per entity with article totals, skipping blank articles."""
    entity_rows = F.transform(
        "entities",
        lambda entity, i: F.struct(
            (i + 1).alias("entity_no"),
            entity["entity_class"].alias("entity_group"),
            entity_text(entity).alias("word"),
            format_percent(entity["score"]).alias("confidence"),
            entity["start_pos"].alias("start_pos"),
            entity["end_pos"].alias("end_pos"),
        ),
    )
    with_totals = articles.filter(~is_blank("text")).selectExpr(
        "*",
        "size(entities) AS total_entities",
        "size(array_distinct(entities.entity_class)) AS unique_types",
    )
    return with_totals.select(
        "article_id", F.inline(entity_rows), "total_entities", "unique_types"
    )


def _best_valid_taggings(sequences: pa.Array) -> pa.Array:
    """Run Viterbi decoding on a batch, one position at a time, vectorized across sequences.

    Scores are computed in a backward pass so that the forward pass can break ties by the lowest label id.
    """
    flat_logits, row_indices = unnest(sequences)
    logits = (
        flat_logits.flatten()
        .to_numpy()
        .reshape(len(flat_logits), len(LABELS))
        .astype(np.float64)
    )
    inside_label_ids = np.array(
        [LABELS.index("O" if label == "O" else "I" + label[1:]) for label in LABELS]
    )
    is_valid_start = np.array([not label.startswith("I-") for label in LABELS])
    is_first = np.diff(row_indices, prepend=-1) != 0
    is_last = np.diff(row_indices, append=-1) != 0

    best_scores = logits.copy()
    positions = np.flatnonzero(is_last)
    while len(positions := positions[~is_first[positions]] - 1):
        next_scores = best_scores[positions + 1]
        best_scores[positions] += np.maximum(
            next_scores[:, is_valid_start].max(axis=1, keepdims=True),
            next_scores[:, inside_label_ids],
        )

    label_ids = np.zeros(len(flat_logits), np.int32)
    positions = np.flatnonzero(is_first)
    previous_label_ids = np.full(len(positions), LABELS.index("O"))
    while len(positions):
        is_allowed = is_valid_start | (
            inside_label_ids[previous_label_ids, None] == np.arange(len(LABELS))
        )
        label_ids[positions] = np.where(
            is_allowed, best_scores[positions], -np.inf
        ).argmax(axis=1)
        positions = positions[~is_last[positions]] + 1
        previous_label_ids = label_ids[positions - 1]

    batch_size = len(sequences)
    total_logits = np.bincount(
        row_indices, logits[np.arange(len(flat_logits)), label_ids], batch_size
    )
    changed_counts = np.bincount(
        row_indices[label_ids != logits.argmax(axis=1)], minlength=batch_size
    ).astype(np.int32)
    return pa.StructArray.from_arrays(
        [
            nest(pa.array(label_ids), row_indices, batch_size),
            total_logits,
            changed_counts,
        ],
        ["label_ids", "total_logit", "changed_pieces"],
    )


def decode_constrained_bio(pieces: DataFrame) -> DataFrame:
    """Return the tagging that maximizes each sequence's logit sum, such that every I-X follows B-X or I-X."""
    decode_udf = sliced_udf(_TAGGING_TYPE, _DECODING_BYTES)(_best_valid_taggings)
    decoded = _group_into_sequences(pieces.filter(HAS_SPAN), "logits").withColumn(
        "best", decode_udf("pieces.logits")
    )
    return decoded.select("article_id", "epoch", "best.*")
