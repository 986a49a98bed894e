"""Evaluate predicted tags against gold tags.

*Taggings* is any table with the parallel arrays ``gold_tags`` and ``predicted_tags``; *pieces* is a tagger's raw
output as in :mod:`spanmill.operators.decoding`. A predicted chunk is correct if a gold chunk has the same boundaries
and class. Chunks are compared within their row, so scoring needs no join.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanmill.functions.columns import (
    collection_literal,
    precision_recall_f1,
    safe_divide,
)
from spanmill.functions.logits import (
    LABELS,
    cross_entropy,
    label_name,
    top_label,
    top_probability,
)
from spanmill.functions.tags import chunks, compare_chunks, mean_over_chunk
from spanmill.operators.decoding import HAS_GOLD, decode_labelled

_PIECE_KEY = ("article_id", "epoch", "piece_no")
_CHUNK_COUNTS = ("gold_chunks", "predicted_chunks", "correct_chunks")


def count_matching_tags() -> Column:
    """Count the positions where ``gold_tags`` and ``predicted_tags`` match."""
    return F.expr(
        "size(array_remove(zip_with(gold_tags, predicted_tags, (gold, guess) -> gold = guess), false))"
    )


def _add_match_counts(taggings: DataFrame) -> DataFrame:
    return taggings.withColumn(
        "guesses", compare_chunks("predicted_tags", "gold_tags")
    ).withColumns(
        {
            "length": F.size("gold_tags"),
            "agreeing": count_matching_tags(),
            "gold_chunks": F.size(chunks("gold_tags")),
            "predicted_chunks": F.size("guesses"),
            "correct_chunks": F.expr(
                "size(filter(guesses, guess -> guess.other_class = guess.entity_class))"
            ),
        }
    )


def compute_overall_scores(
    taggings: DataFrame, *group_keys: str, **extra_aggregates: Column
) -> DataFrame:
    """Compute counts, entity-level precision, recall and F1, and token-level accuracy for each group."""
    sum_exprs = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("length", "agreeing", *_CHUNK_COUNTS)
    )
    return (
        _add_match_counts(taggings)
        .groupBy(*group_keys)
        .agg(
            *sum_exprs,
            *(aggregate.alias(name) for name, aggregate in extra_aggregates.items()),
        )
        .select(
            *group_keys,
            F.expr("length AS pieces"),
            *_CHUNK_COUNTS,
            *precision_recall_f1("correct_chunks", "predicted_chunks", "gold_chunks"),
            safe_divide("agreeing", "length").alias("accuracy"),
            *extra_aggregates,
        )
    )


def _explode_gold_and_predicted_chunks(
    taggings: DataFrame, keys: Sequence[str], *extra_fields: str
) -> DataFrame:
    chunk_fields = (
        f"chunk.{name} AS {name}"
        for name in ("entity_class", "other_class", "overlapped")
    )
    fields_sql = ", ".join([*extra_fields, *chunk_fields])
    chunks_by_side = {
        "gold": compare_chunks("gold_tags", "predicted_tags"),
        "predicted": compare_chunks("predicted_tags", "gold_tags"),
    }
    arrays_sql = ", ".join(
        f"transform({side}, chunk -> struct('{side}' AS side, {fields_sql}))"
        for side in chunks_by_side
    )
    return taggings.withColumns(chunks_by_side).selectExpr(
        *keys, f"inline(concat({arrays_sql}))"
    )


def compute_class_scores(taggings: DataFrame, *group_keys: str) -> DataFrame:
    """Compute entity-level counts, precision, recall and F1 per group and class."""
    counts = (
        _explode_gold_and_predicted_chunks(taggings, group_keys)
        .groupBy(*group_keys, "entity_class")
        .agg(
            F.expr("count_if(side = 'gold') AS gold_chunks"),
            F.expr("count_if(side = 'predicted') AS predicted_chunks"),
            F.expr(
                "count_if(side = 'predicted' AND other_class = entity_class) AS correct_chunks"
            ),
        )
    )
    return counts.select(
        "*", *precision_recall_f1("correct_chunks", "predicted_chunks", "gold_chunks")
    )


def match_entities(pieces: DataFrame) -> DataFrame:
    """Compare gold and predicted chunks, returning every chunk with its match ``outcome``."""
    boundary_fields = (
        "pieces[chunk.first].piece_no AS first_piece",
        "pieces[chunk.last].piece_no AS last_piece",
    )
    outcome = """CASE WHEN other_class = entity_class THEN 'correct' WHEN other_class IS NOT NULL THEN 'wrong_class'
                      WHEN overlapped THEN 'wrong_bounds' WHEN side = 'gold' THEN 'missed' ELSE 'spurious' END"""
    return _explode_gold_and_predicted_chunks(
        decode_labelled(pieces), ["article_id", "epoch"], *boundary_fields
    ).selectExpr(
        "* EXCEPT (other_class, overlapped)", f"{outcome} AS outcome", "other_class"
    )


def compare_epochs(pieces: DataFrame) -> DataFrame:
    """For each epoch pair and class, count the shared gold chunks predicted correctly in both, one or neither epoch.

    Chunks are first aggregated by outcome history, so epoch pairs are generated per distinct history, not per chunk.
    """
    history_counts = (
        match_entities(pieces)
        .filter("side = 'gold'")
        .groupBy("article_id", "first_piece", "last_piece", "entity_class")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(epoch, outcome = 'correct' AS found))) AS history"
            )
        )
        .groupBy("entity_class", "history")
        .count()
    )
    epoch_pairs = history_counts.selectExpr("*", "explode(history) AS old").selectExpr(
        "entity_class",
        "count",
        "old",
        "explode(filter(history, later -> later.epoch > old.epoch)) AS new",
    )
    conditions = {
        "found_by_both": "old.found AND new.found",
        "gained": "new.found AND NOT old.found",
        "lost": "old.found AND NOT new.found",
        "found_by_neither": "NOT (old.found OR new.found)",
    }
    return epoch_pairs.groupBy(
        F.expr("old.epoch AS old_epoch"),
        F.expr("new.epoch AS new_epoch"),
        "entity_class",
    ).agg(
        *(
            F.expr(f"sum(if({condition}, count, 0)) AS {name}")
            for name, condition in conditions.items()
        )
    )


def sweep_thresholds(
    pieces: DataFrame, labels: Sequence[str] = LABELS, step_pct: int = 5
) -> DataFrame:
    """For each epoch and threshold, score the predicted chunks whose mean probability is at least the threshold."""
    thresholds_sql = f"sequence(0, 99, {step_pct})"
    predictions = F.transform(
        compare_chunks("predicted_tags", "gold_tags"),
        lambda chunk: F.struct(
            mean_over_chunk("pieces", chunk, "p").alias("confidence"),
            F.lit(1).alias("kept"),
            chunk["other_class"]
            .eqNullSafe(chunk["entity_class"])
            .cast("int")
            .alias("correct"),
            F.lit(0).alias("gold"),
        ),
    )
    # Add each sequence's gold chunk count as one row that passes every threshold, so all thresholds are in the output.
    gold_row = F.expr("struct(1D AS confidence, 0 AS kept, 0 AS correct)").withField(
        "gold", F.size(chunks("gold_tags"))
    )
    sum_exprs = [
        F.expr(f"sum({name}) AS {name}") for name in ("kept", "correct", "gold")
    ]
    return (
        decode_labelled(pieces, top_probability(labels).alias("p"), labels=labels)
        .select("epoch", F.inline(F.concat(predictions, F.array(gold_row))))
        .groupBy(
            "epoch",
            F.expr(
                f"size(filter({thresholds_sql}, pct -> confidence >= pct / 100)) AS passed"
            ),
        )
        .agg(*sum_exprs)
        .selectExpr(
            "*", f"explode(slice({thresholds_sql}, 1, passed)) AS threshold_pct"
        )
        .groupBy("epoch", "threshold_pct")
        .agg(*sum_exprs)
        .select(
            "epoch",
            "threshold_pct",
            F.expr("kept AS kept_chunks"),
            F.expr("correct AS correct_chunks"),
            *precision_recall_f1("correct", "kept", "gold"),
        )
    )


def compute_confusion_matrix(
    pieces: DataFrame, labels: Sequence[str] = LABELS
) -> DataFrame:
    """Count pieces by epoch, gold tag and predicted tag, with each count's share of the gold tag's total."""
    labelled = (
        pieces.filter(HAS_GOLD)
        .select(*_PIECE_KEY, "gold_label", top_label().alias("label"))
        .distinct()
    )
    return (
        labelled.groupBy("epoch", "gold_label", "label")
        .count()
        .select(
            "epoch",
            label_name(F.col("gold_label"), labels).alias("gold_tag"),
            label_name(F.col("label"), labels).alias("predicted_tag"),
            F.expr("count AS pieces"),
            F.expr("count / sum(count) OVER (PARTITION BY epoch, gold_label) AS share"),
        )
    )


def weighted_loss(pieces: DataFrame, label_weights: Sequence[float]) -> DataFrame:
    """Compute the mean cross-entropy per epoch, both unweighted and weighted by each piece's gold label."""
    losses = pieces.filter(HAS_GOLD).select(
        *_PIECE_KEY, "gold_label", cross_entropy("gold_label").alias("loss")
    )
    return (
        losses.dropDuplicates(list(_PIECE_KEY))
        .withColumn(
            "weight",
            F.get(collection_literal(label_weights, "array<double>"), "gold_label"),
        )
        .groupBy("epoch")
        .agg(
            F.expr("count(*) AS pieces"),
            F.expr("sum(weight) AS weight_sum"),
            F.expr("try_divide(sum(weight * loss), sum(weight)) AS weighted_loss"),
            F.expr("avg(loss) AS plain_loss"),
        )
    )


def bootstrap_f1_interval(
    pieces: DataFrame,
    num_resamples: int = 4000,
    confidence_level: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Compute entity-level F1 per epoch with a bootstrap confidence interval over articles.

    Each article contributes only a pair of small counts to F1. Sampling n articles with replacement is therefore
    one multinomial draw over the distinct pairs, whose number is bounded by the sequence length regardless of n.
    """

    def compute_interval(histogram: pa.StructArray) -> np.ndarray:
        correct_counts, chunk_counts, article_counts = (
            field.to_numpy() for field in histogram.flatten()
        )
        rng, f1_scores = np.random.default_rng(seed), []
        for offset in range(0, num_resamples, 100):
            samples = rng.multinomial(
                article_counts.sum(),
                article_counts / article_counts.sum(),
                min(100, num_resamples - offset),
            )
            f1_scores.append(
                2 * (samples @ correct_counts) / np.maximum(samples @ chunk_counts, 1)
            )
        return np.quantile(
            np.concatenate(f1_scores),
            [(1 - confidence_level) / 2, (1 + confidence_level) / 2],
            method="inverted_cdf",
        )

    @F.arrow_udf("array<double>")
    def bootstrap_intervals(histograms: pa.Array) -> pa.Array:
        return pa.array(
            [compute_interval(histogram.values) for histogram in histograms],
            pa.list_(pa.float64()),
        )

    epoch_stats = (
        _add_match_counts(decode_labelled(pieces))
        .groupBy(
            "epoch",
            "correct_chunks",
            F.expr("gold_chunks + predicted_chunks AS all_chunks"),
        )
        .count()
        .groupBy("epoch")
        .agg(
            F.sum("count").alias("article_count"),
            safe_divide(
                F.expr("sum(2 * count * correct_chunks)"),
                F.expr("sum(count * all_chunks)"),
            ).alias("f1"),
            F.expr(
                "sort_array(collect_list(struct(correct_chunks, all_chunks, count))) AS histogram"
            ),
        )
    )
    return epoch_stats.withColumn(
        "bounds", bootstrap_intervals("histogram")
    ).selectExpr(
        "epoch", "article_count", "f1", "bounds[0] AS f1_low", "bounds[1] AS f1_high"
    )
