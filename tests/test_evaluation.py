import itertools
import math
import random

import numpy as np
import pytest

from spanmill.functions.logits import LABELS
from spanmill.jobs.model_output import EntityDatabase, extraction_table
from spanmill.operators import decoding, evaluation, training_log
from spanmill.operators.calibration import fit_temperatures
from tests import brute_force
from tests.helpers import (
    assert_rows,
    assert_same_rows,
    limit_input_size,
    records,
    table,
    collect_tuples,
)
from tests.samples import make_logits, make_piece_rows

TAGS = ["O", "O", "B-DRUG", "I-DRUG", "I-DRUG", "B-MISC", "I-MISC"]


def _make_tag_sequence_pairs(
    seed: int, count: int
) -> list[tuple[list[str], list[str]]]:
    rng = random.Random(seed)
    gold_sequences = [rng.choices(TAGS, k=rng.randrange(1, 14)) for _ in range(count)]
    return [
        (gold, [tag if rng.random() < 0.7 else rng.choice(TAGS) for tag in gold])
        for gold in gold_sequences
    ]


def _make_piece_logits_df(spark, tag_pairs):
    rows = [
        row
        for article, pair in enumerate(tag_pairs)
        for row in make_piece_rows(article, 1, *pair)
    ]
    return table(spark, "piece_logits", rows[::-1] + rows[::3])


def test_match_entities_assigns_outcome_to_every_chunk(spark):
    tag_pairs = _make_tag_sequence_pairs(1, 150)
    expected = []
    for article, (gold, predicted) in enumerate(tag_pairs):
        for side, tags, other_tags, unmatched in (
            ("gold", gold, predicted, "missed"),
            ("predicted", predicted, gold, "spurious"),
        ):
            other_chunks = {
                (first, last): label
                for first, last, label in brute_force.chunks(other_tags)
            }
            for first, last, label in brute_force.chunks(tags):
                match = other_chunks.get((first, last))
                overlaps = any(
                    start <= last and first <= end for start, end in other_chunks
                )
                outcome = (
                    "correct"
                    if match == label
                    else (
                        "wrong_class"
                        if match
                        else "wrong_bounds" if overlaps else unmatched
                    )
                )
                expected.append(
                    (article, 1, side, first + 1, last + 1, label, outcome, match)
                )
    assert len({row[6] for row in expected}) == 5
    assert_rows(
        evaluation.match_entities(_make_piece_logits_df(spark, tag_pairs)), expected
    )


def test_scores_are_zero_without_chunks(spark):
    pieces = _make_piece_logits_df(spark, [(["O", "O"], ["O", "O"])])
    assert_rows(
        evaluation.compute_overall_scores(decoding.decode_labelled(pieces), "epoch"),
        [(1, 2, 0, 0, 0, 0.0, 0.0, 0.0, 1.0)],
    )
    assert_rows(
        evaluation.sweep_thresholds(pieces),
        [(1, pct, 0, 0, 0.0, 0.0, 0.0) for pct in range(0, 100, 5)],
    )
    assert_rows(evaluation.bootstrap_f1_interval(pieces), [(1, 1, 0.0, 0.0, 0.0)])


def test_scoring_handles_extreme_and_tied_logits(spark):
    tied = [3000.0 if label_id in (3, 5) else -3000.0 for label_id in range(23)]
    pieces = table(
        spark,
        "piece_logits",
        [
            (1, 1, 0, 0, 1, 5, tied),
            (1, 1, 1, 2, 3, 22, tied),
            (1, 1, 2, 4, 5, None, tied),
        ],
    )
    entities = (
        decoding.scored_entities(pieces)
        .selectExpr("inline(entities)")
        .select("entity_class", "score")
    )
    assert collect_tuples(entities) == [("DIAGNOSTIC_TEST", 0.5)] * 3
    weights = [3.0 if label_id == 5 else 1.0 for label_id in range(23)]
    assert_rows(
        evaluation.weighted_loss(pieces, weights),
        [(1, 2, 4.0, math.log(2) + 1500, math.log(2) + 3000)],
    )
    chunk_counts = {
        row.threshold_pct: row.kept_chunks
        for row in evaluation.sweep_thresholds(pieces).collect()
    }
    assert (chunk_counts[50], chunk_counts[55]) == (2, 0)


def test_constrained_decoding_matches_exhaustive_search(spark, tiny_batches):
    rng = random.Random(2)
    candidate_labels = sorted(map(LABELS.index, set(TAGS)))
    rows, expected = [], []
    for article in range(60):
        logits = [
            [
                float(rng.randrange(3)) if label in candidate_labels else -50.0
                for label in range(23)
            ]
            for _ in range(1 + article % 5)
        ]
        rows += [
            (article, 1, n, n, n + 1, None, piece) for n, piece in enumerate(logits)
        ] * 2
        rows.append((article, 1, 9, None, None, None, make_logits("O")))
        valid_paths = [
            path
            for path in itertools.product(candidate_labels, repeat=len(logits))
            if all(
                LABELS[b][0] != "I" or LABELS[a][1:] == LABELS[b][1:]
                for a, b in zip((22, *path), path)
            )
        ]
        path_scores = {
            path: sum(piece[label] for piece, label in zip(logits, path))
            for path in valid_paths
        }
        best_path = max(path_scores, key=path_scores.get)
        changed_count = sum(
            piece.index(max(piece)) != label for piece, label in zip(logits, best_path)
        )
        expected.append(
            (article, 1, list(best_path), path_scores[best_path], changed_count)
        )
    assert_rows(
        decoding.decode_constrained_bio(table(spark, "piece_logits", rows)), expected
    )


@pytest.mark.parametrize("articles", [1, 3, 80])
def test_f1_interval_matches_article_level_bootstrap(spark, articles):
    tag_pairs = _make_tag_sequence_pairs(3, articles)
    chunk_pairs = [tuple(map(brute_force.chunks, pair)) for pair in tag_pairs]
    counts = np.array(
        [
            (2 * len(gold & predicted), len(gold) + len(predicted))
            for gold, predicted in chunk_pairs
        ]
    )
    sums = counts[
        np.random.default_rng(0).integers(articles, size=(20_000, articles))
    ].sum(axis=1)
    bounds = np.quantile(
        sums[:, 0] / np.maximum(sums[:, 1], 1), [0.005, 0.06, 0.94, 0.995]
    )

    (result,) = records(
        evaluation.bootstrap_f1_interval(_make_piece_logits_df(spark, tag_pairs))
    )
    assert result["f1"] == pytest.approx(counts[:, 0].sum() / counts[:, 1].sum())
    assert (
        bounds[0] <= result["f1_low"] <= bounds[1]
        and bounds[2] <= result["f1_high"] <= bounds[3]
    )
    assert records(
        evaluation.bootstrap_f1_interval(
            _make_piece_logits_df(spark, tag_pairs).repartition(3)
        )
    ) == [result]


def test_fitted_temperatures_reach_grid_search_minimum_loss(spark):
    rng = np.random.default_rng(4)
    gold = rng.integers(23, size=200)
    noisy = rng.normal(size=(200, 23)) + 3 * np.eye(23)[gold]
    epochs = [
        noisy,
        30 * noisy,
        noisy / 3,
        9 * np.eye(23)[gold],
        -noisy,
        0 * noisy,
        900 * noisy,
    ]
    epochs = [logits.astype(np.float32).astype(np.float64) for logits in epochs]
    rows = [
        (1, epoch, n, 0, 1, int(gold[n]), logits[n].tolist())
        for epoch, logits in enumerate(epochs)
        for n in range(200)
    ]

    def compute_loss(epoch: int, temperature: float) -> float:
        margins = (
            epochs[epoch] - epochs[epoch][np.arange(200), gold, None]
        ) / temperature
        return np.logaddexp.reduce(margins, axis=1).mean()

    fitted = records(fit_temperatures(table(spark, "piece_logits", rows + rows[::7])))
    assert [row["pieces"] for row in fitted] == [200] * len(epochs)
    for row in fitted:
        assert (
            0.05 <= row["temperature"] <= 20 and row["loss_after"] <= row["loss_before"]
        )
        assert row["loss_before"] == pytest.approx(compute_loss(row["epoch"], 1))
        assert row["loss_after"] == pytest.approx(
            compute_loss(row["epoch"], row["temperature"])
        )
        assert row["loss_after"] <= 1.0001 * min(
            compute_loss(row["epoch"], t) for t in np.geomspace(0.05, 20, 1500)
        )


@pytest.fixture
def scored_articles(spark):
    pieces = [
        *make_piece_rows(1, 1, ["O", "O"], ["B-MISC", "O"]),
        *make_piece_rows(1, 8, ["O"] * 4, ["I-DRUG", "I-DRUG", "O", "B-DRUG"]),
        *make_piece_rows(2, 1, ["O"], ["B-MISC"]),
        *make_piece_rows(2, 3, [], []),
        *make_piece_rows(3, 1, ["O"], ["B-MISC"]),
        *make_piece_rows(4, 1, ["O"], ["B-MISC"]),
    ]
    articles = [
        (1, None, "a", "b c"),
        (2, None, "d", None),
        (3, None, "\xa0", None),
        (5, None, "unscored", None),
    ]
    return table(spark, "piece_logits", pieces), table(spark, "articles", articles)


def test_entity_database_loads_epochs_in_any_order(spark, tmp_path, scored_articles):
    pieces, articles = scored_articles
    bulk_db, incremental_db = (
        EntityDatabase(spark, f"{tmp_path}/{name}") for name in "ab"
    )
    bulk_db.load(pieces, articles)
    assert [
        incremental_db.load(pieces.filter(f"epoch = {n}"), articles)
        for n in (8, 1, 3, 1, 8)
    ] == [1, 2, 1, 0, 0]
    assert_same_rows(incremental_db.read(), bulk_db.read())
    actual = bulk_db.read().selectExpr(
        "doc_id", "extracted_entities.text", "extracted_entities.score"
    )
    assert collect_tuples(actual) == [
        (1, ["a b", ""], [0.8709] * 2),
        (2, [], []),
        (3, ["\xa0"], [0.8709]),
    ]


def test_extraction_table_reports_skipped_articles(spark, tmp_path, scored_articles):
    for name, df in zip("pa", scored_articles):
        df.write.parquet(f"{tmp_path}/{name}")
    result = extraction_table(spark, f"{tmp_path}/p", f"{tmp_path}/a")
    assert result.figures == {"blank_articles": 1, "articles_without_entities": 1}
    assert collect_tuples(result.rows) == [
        (1, 1, "DRUG", "a b", "87.1%", 0, 3, 2, 1),
        (1, 2, "DRUG", "", "87.1%", 6, 7, 2, 1),
    ]


def test_training_log_handles_missing_values_ties_and_duplicates(spark):
    entries = [
        (1, 1, 0.5, 0.9, None, 0.3),
        (1, 2, 1.0, None, math.nan, None),
        (1, 3, None, 0.1, 0.1, 0.9),
        (1, 4, 2.0, 0.5, 0.4, None),
        (1, 5, 2.0, None, 0.4, 0.8),
        (2, 1, 1.0, 0.7, None, None),
    ]
    log = table(
        spark, "trainer_log", [(*entry, None, None, None) for entry in entries * 2]
    )
    assert_rows(training_log.select_best_epoch(log), [(1, 4, 2.0, 0.4, None, 2)])
    points = (
        training_log.extract_training_curves(log)
        .filter("run_id = 1")
        .select("entry_no", "series")
    )
    assert_rows(
        points,
        [
            (1, "loss"),
            (2, "eval_loss"),
            (4, "loss"),
            (4, "eval_loss"),
            (5, "eval_loss"),
            (5, "eval_f1"),
        ],
    )


def test_large_batch_is_decoded_in_bounded_slices(spark, monkeypatch):
    limit_input_size(monkeypatch, decoding, "_best_valid_taggings", 4 << 20)
    pieces = spark.range(0, 60_000, 1, 1).selectExpr(
        "id div 100 AS article_id",
        "1 AS epoch",
        *(f"int(id % 100) AS {name}" for name in ("piece_no", "start_pos", "end_pos")),
        "transform(sequence(0, 22), label -> float(label = id div 100 % 11)) AS logits",
    )
    expected = [(article, 1, [article % 11] * 100, 100.0, 0) for article in range(600)]
    assert_rows(decoding.decode_constrained_bio(pieces.coalesce(1)), expected)
