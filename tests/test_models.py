"""Tests for model quality on held-out data, persistence, resumed training and error handling."""

import json
from collections import Counter, defaultdict
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from spanmill.jobs import models as jobs
from spanmill.jobs.cleaning import clean_corpus
from spanmill.jobs.datasets import prepare_training_set
from spanmill.ml import tagger as tagging
from spanmill.ml.tagger import TokenTagger, train_tagger
from spanmill.ml.training import ModelError, ShardStats, Validation, load_model, train
from spanmill.operators import bio
from spanmill.operators.conflicts import to_mentions
from spanmill.operators.spans import article_texts
from spanmill.plans import models
from spanmill.session import session_settings
from spanmill.sources.datasets import read_sequences
from spanmill.sources.tables import read_table, get_table_path
from spanmill.sources.topics import FolderTopic
from spanmill.streaming.frames import build_article_messages, parse_articles
from spanmill.streaming.tagging import read_tagged, start_model_tagging
from tests import brute_force
from tests.helpers import (
    assert_rows,
    assert_same_rows,
    limit_input_size,
    records,
    table,
    collect_tuples,
)


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def _most_frequent_tags(sequences) -> dict[str, str]:
    tag_counts = defaultdict(Counter)
    for row in records(sequences.filter("split_name = 'train'")):
        for token, tag in zip(row["tokens"], row["ner_tags"]):
            tag_counts[token][tag] += 1
    return defaultdict(
        lambda: "O",
        {token: max(sorted(tags), key=tags.get) for token, tags in tag_counts.items()},
    )


@pytest.fixture(scope="module")
def most_frequent_tag(session, data_dir) -> dict[str, str]:
    return _most_frequent_tags(read_table(session, data_dir, "bio_sequences"))


def test_tagger_outperforms_most_frequent_tag_baseline_on_test_split(
    spark, data_dir, most_frequent_tag
):
    sequences = defaultdict(list)
    for row in records(
        models.train_token_classifier(spark, data_dir).orderBy("seq_id", "token_no")
    ):
        sequences[row["seq_id"]].append(
            (row["gold_tag"], row["predicted_tag"], most_frequent_tag[row["token"]])
        )
    gold, predicted, baseline = (
        {
            (seq_id, chunk)
            for seq_id, rows in sequences.items()
            for chunk in brute_force.chunks([r[n] for r in rows])
        }
        for n in range(3)
    )
    assert brute_force.f1(gold, predicted) > brute_force.f1(gold, baseline) + 0.2


def test_entity_database_outperforms_baseline_on_gold_annotations(
    spark, data_dir, most_frequent_tag
):
    gold = set(
        collect_tuples(
            read_table(spark, data_dir, "annotations").select(
                "article_id", "start_pos", "end_pos"
            )
        )
    )
    annotated_ids = {span[0] for span in gold}
    texts = dict(collect_tuples(article_texts(read_table(spark, data_dir, "articles"))))
    baseline = set()
    for article_id in annotated_ids & texts.keys():
        spans = brute_force.find_token_spans(texts[article_id])
        tags = [most_frequent_tag[texts[article_id][start:end]] for start, end in spans]
        baseline |= {
            (article_id, spans[first][0], spans[last][1])
            for first, last, _ in brute_force.chunks(tags)
        }

    entities = collect_tuples(models.build_entity_database(spark, data_dir))
    assert all(
        texts[article][start:end] == text and 0 < score <= 1
        for article, start, end, text, _, score in entities
    )
    predicted = {entity[:3] for entity in entities if entity[0] in annotated_ids}
    assert brute_force.f1(gold, predicted) > brute_force.f1(gold, baseline) + 0.2


def test_stream_tagging_matches_training_labels_for_frequent_tokens(spark, data_dir):
    label_counts = defaultdict(Counter)
    for row in records(
        read_table(spark, data_dir, "bio_sequences").filter("split_name = 'train'")
    ):
        single_token_types = {
            first: entity_type
            for first, last, entity_type in brute_force.chunks(row["ner_tags"])
            if first == last
        }
        for i, (token, tag) in enumerate(zip(row["tokens"], row["ner_tags"])):
            label_counts[token][
                single_token_types.get(i, "outside" if tag == "O" else "part")
            ] += 1
    majority_labels = {
        token: counts.most_common(1)[0]
        for token, counts in label_counts.items()
        if counts.total() >= 20
    }
    majority_labels = {
        token: label
        for token, (label, count) in majority_labels.items()
        if count > 0.9 * label_counts[token].total()
    }

    entities = defaultdict(dict)
    for frame_id, start, end, _, _, entity_type, _ in collect_tuples(
        models.stream_model_tagging(spark, data_dir)
    ):
        entities[frame_id][start, end] = entity_type
    agreement = defaultdict(list)
    frames = parse_articles(read_table(spark, data_dir, "feed_frames"))
    for frame_id, text in collect_tuples(frames.select("frame_id", "raw_text")):
        entity_offsets = {
            offset for span in entities[frame_id] for offset in range(*span)
        }
        for start, end in brute_force.find_token_spans(text):
            label = entities[frame_id].get(
                (start, end), "part" if start in entity_offsets else "outside"
            )
            if (expected := majority_labels.get(text[start:end], "part")) != "part":
                agreement[expected == "outside"].append(label == expected)
    assert np.mean(agreement[False]) > 0.9 and np.mean(agreement[True]) > 0.98


def test_phrase_classifier_halves_majority_class_baseline_error(spark, data_dir):
    gold_classes = defaultdict(set)
    mentions = (
        to_mentions(read_table(spark, data_dir, "annotations"))
        .select("mention", "entity_class")
        .distinct()
    )
    for mention, entity_class in collect_tuples(mentions):
        gold_classes[brute_force.phrase_key(mention)].add(entity_class)
    predictions = records(models.classify_dictionary_phrases(spark, data_dir))
    assert all(0 < row["confidence"] <= 1 for row in predictions)
    for seen in (True, False):
        labeled = [
            row
            for row in predictions
            if row["seen"] == seen and row["phrase_key"] in gold_classes
        ]
        majority_count = max(
            Counter(
                name for row in labeled for name in gold_classes[row["phrase_key"]]
            ).values()
        )
        errors = sum(
            row["entity_class"] not in gold_classes[row["phrase_key"]]
            for row in labeled
        )
        assert len(labeled) > 100 and errors <= (len(labeled) - majority_count) / 2


def test_tagger_trained_from_raw_corpus_outperforms_baseline(spark, data_dir, tmp_path):
    result = jobs.train_from_corpus(
        spark,
        get_table_path(data_dir, "corpus_files"),
        str(tmp_path),
        corpus_format="parquet",
    )
    sequences = read_sequences(spark, f"{tmp_path}/training")
    baseline_tags = _most_frequent_tags(sequences)
    test_split = records(sequences.filter("split_name = 'test'"))
    gold, baseline = set(), set()
    for row in test_split:
        gold |= {
            (row["seq_id"], chunk) for chunk in brute_force.chunks(row["ner_tags"])
        }
        baseline |= {
            (row["seq_id"], chunk)
            for chunk in brute_force.chunks([baseline_tags[t] for t in row["tokens"]])
        }

    totals = result.rows.selectExpr(
        "sum(gold_chunks)",
        "2 * sum(correct_chunks) / sum(gold_chunks + predicted_chunks)",
    )
    gold_count, f1 = totals.first()
    assert gold_count == len(gold) and f1 > brute_force.f1(gold, baseline) + 0.2


def test_corpus_split_is_independent_of_partitioning_and_entry_point(
    spark, data_root, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        jobs,
        "train_tagger",
        partial(train_tagger, validate=False, epochs=1, feature_bits=8),
    )
    corpus_path = get_table_path(str(data_root / "sf0.001"), "corpus_files")
    with session_settings(spark, {"spark.sql.shuffle.partitions": 1}):
        jobs.train_from_corpus(
            spark, corpus_path, f"{tmp_path}/a", corpus_format="parquet"
        )
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": False}
    ):
        clean_corpus(spark, corpus_path, f"{tmp_path}/b", corpus_format="parquet")
        prepare_training_set(spark, f"{tmp_path}/b/documents", f"{tmp_path}/b/training")
    assert_same_rows(
        *(spark.read.json(f"{tmp_path}/{run_dir}/training/tagged") for run_dir in "ab")
    )


def test_tagger_overfits_eight_sequences(spark, data_dir):
    rows = records(models.overfit_sanity_check(spark, data_dir))
    assert len(rows) == 8
    assert sum(row["correct_tokens"] for row in rows) >= 0.99 * sum(
        row["token_count"] for row in rows
    )


@pytest.fixture
def sequences(spark):
    drug = (["took", "zorvane", "salts", "."], ["O", "B-DRUG", "I-DRUG", "O"])
    organ = (["the", "quil"], ["O", "B-ORGAN"])
    rows = [("train", *example) for example in (drug, organ, ([], []))] * 40
    rows += [
        ("validation", *drug),
        ("validation", ["took", "novel"], ["O", "B-UNSEEN"]),
    ]
    return table(spark, "bio_sequences", [(n, *row) for n, row in enumerate(rows)])


def _weights(spark, model_dir) -> np.ndarray:
    return load_model(spark, str(model_dir), "token tagger").weights.value


def test_resumed_training_matches_uninterrupted_training(spark, sequences, tmp_path):
    train_tagger(sequences, f"{tmp_path}/resumed", epochs=1, feature_bits=10)
    history = train_tagger(sequences, f"{tmp_path}/resumed", epochs=2, feature_bits=10)
    train_tagger(sequences, f"{tmp_path}/straight", epochs=2, feature_bits=10)
    assert len(list(tmp_path.glob("resumed/runs/*/*/weights-*"))) == 2
    np.testing.assert_allclose(
        _weights(spark, tmp_path / "resumed"),
        _weights(spark, tmp_path / "straight"),
        atol=1e-6,
    )
    assert [(entry["f1"], entry["accuracy"]) for entry in history] == [(1, 1), (1, 1)]
    assert [entry for entry in history if entry["chosen"]] == [
        min(history, key=lambda entry: entry["loss"])
    ]


def test_retraining_in_same_directory_fits_new_data(spark, tmp_path):
    for i, tags in enumerate((["B-DRUG", "O"], ["O", "B-DRUG"])):
        table(
            spark, "bio_sequences", [(1, "train", ["quil", "zorvane"], tags)]
        ).write.parquet(f"{tmp_path}/{i}")
        assert (
            jobs.overfit_sanity_check(
                spark, f"{tmp_path}/{i}", f"{tmp_path}/check"
            ).figures["accuracy"]
            == 1
        )


def test_weights_are_independent_of_partitioning_and_batch_size(
    spark, data_root, tmp_path
):
    sequences = read_table(spark, str(data_root / "sf0.01"), "bio_sequences")
    for count in (1, 4, 64):
        settings = {
            "spark.sql.execution.arrow.maxRecordsPerBatch": 3 * count,
            "spark.sql.shuffle.partitions": count,
        }
        with session_settings(spark, settings):
            train_tagger(
                sequences.repartition(count),
                f"{tmp_path}/{count}",
                validate=False,
                epochs=1,
                feature_bits=12,
            )
        np.testing.assert_array_equal(
            _weights(spark, tmp_path / str(count)), _weights(spark, tmp_path / "1")
        )


def test_class_weights_shift_prediction_to_minority_class(spark, tmp_path):
    rows = [
        (n, "train", ["quil"], ["B-RARE" if n % 3 == 0 else "O"]) for n in range(90)
    ]
    sequences = table(spark, "bio_sequences", rows).coalesce(1)
    for weight, expected in ((1.0, "O"), (9.0, "B-RARE")):
        train_tagger(
            sequences,
            f"{tmp_path}/{expected}",
            {"RARE": weight},
            False,
            epochs=1,
            passes=30,
            feature_bits=8,
        )
        tagger = TokenTagger.load(spark, f"{tmp_path}/{expected}")
        assert sequences.select(tagger.tags("tokens")).first()[0] == [expected]


def test_training_selects_epoch_with_lowest_validation_loss(spark, tmp_path):
    def increment_weights(weights, epoch, batches):
        weights += 1
        return ShardStats(np.full(len(weights), sum(map(len, batches))))

    def compute_validation_loss(model, rows):
        return {"loss": abs(float(model.weights.value.mean()) - 2)}

    examples = spark.range(20).selectExpr("id AS example_id", "id")
    initial_weights = np.zeros((3, 2), np.float32)
    train(
        examples,
        initial_weights,
        increment_weights,
        3,
        str(tmp_path),
        {"kind": "counter"},
        Validation(examples, compute_validation_loss),
    )
    assert (
        load_model(spark, str(tmp_path), "counter").weights.value.tolist()
        == [[2, 2]] * 3
    )


def test_missing_mismatched_or_corrupt_model_raises(spark, sequences, tmp_path: Path):
    with pytest.raises(ModelError, match="there is no model"):
        jobs.build_entity_database(spark, str(tmp_path), "unread", f"{tmp_path}/out")
    train_tagger(sequences.limit(0), str(tmp_path), epochs=1, feature_bits=4)
    with pytest.raises(ModelError, match="not a phrase classifier"):
        load_model(spark, str(tmp_path), "phrase classifier")
    for file in tmp_path.rglob("*.parquet"):
        # Deliberately corrupt the file so the model cannot be loaded.
        file.write_bytes(b"damaged")
    with pytest.raises(ModelError, match="unreadable"):
        TokenTagger.load(spark, str(tmp_path))


def test_batch_and_stream_tagging_match(spark, sequences, tmp_path):
    main_model_dir, other_model_dir, archive_path, checkpoint = (
        f"{tmp_path}/{name}" for name in ("model", "other", "archive", "checkpoint")
    )
    for model_dir in (main_model_dir, other_model_dir):
        train_tagger(sequences, model_dir, validate=False, epochs=1, feature_bits=10)
    rows = [
        (1, "a", "took zorvane\xa0 salts", "."),
        (2, "b", "the", "quil"),
        (3, "c", None, None),
        (4, "d", "the", "quil"),
    ]
    articles = table(spark, "articles", rows)
    articles.write.parquet(f"{tmp_path}/articles")

    database = jobs.build_entity_database(
        spark, main_model_dir, f"{tmp_path}/articles", f"{tmp_path}/out"
    )
    lines = [
        json.loads(line)
        for file in tmp_path.glob("out/records/*.json")
        for line in file.read_text().splitlines()
    ]
    entities_by_doc = {
        record["doc_id"]: [(e["text"], e["type"]) for e in record["extracted_entities"]]
        for record in lines
    }
    assert entities_by_doc == {
        1: [("zorvane\xa0 salts", "DRUG")],
        2: [("quil", "ORGAN")],
        3: [],
        4: [("quil", "ORGAN")],
    }

    topic = FolderTopic(spark, f"{tmp_path}/broker", "articles")
    for predicate in ("article_id < 3", "article_id >= 3"):
        topic.publish(build_article_messages(articles.filter(predicate)))
        start_model_tagging(
            topic.read_stream(checkpoint), main_model_dir, archive_path, checkpoint
        ).awaitTermination()
    batch_entities = jobs.record_entities(database.rows)
    assert_same_rows(
        read_tagged(spark, archive_path)
        .withColumnRenamed("frame_id", "article_id")
        .select(batch_entities.columns),
        batch_entities,
    )
    with pytest.raises(ModelError, match="another model"):
        start_model_tagging(
            topic.read_stream(checkpoint), other_model_dir, archive_path, checkpoint
        )


def test_training_run_logs_each_epoch_once_and_saves_best_model(
    spark, sequences, tmp_path
):
    paths = [f"{tmp_path}/{name}" for name in ("sequences", "dataset", "model", "log")]
    sequences.write.parquet(paths[0])
    table(
        spark,
        "labeled_docs",
        [(1, "p", "", [("x", "DRUG", 0, 1), ("x", "ORGAN", 0, 1)])],
    ).write.parquet(paths[1])
    initial_entries = records(
        jobs.log_training_run(spark, 7, *paths, "parquet", epochs=1).rows.orderBy(
            "entry_no"
        )
    )
    entries = records(
        jobs.log_training_run(spark, 7, *paths, "parquet", epochs=2).rows.orderBy(
            "entry_no"
        )
    )
    assert (
        entries[:2] == initial_entries and 0 < entries[2]["loss"] < entries[0]["loss"]
    )
    counts = [
        (e["entry_no"], e["epoch"], e["token_count"], e["correct_chunks"], e["eval_f1"])
        for e in entries
    ]
    assert counts == [
        (0, 1, 240, None, None),
        (1, 1, 5, 1, 1),
        (2, 2, 240, None, None),
        (3, 2, 5, 1, 1),
    ]
    assert spark.read.parquet(f"{paths[3]}/curves").count() == 12
    assert (
        spark.read.parquet(f"{paths[3]}/best_epochs").first().epoch
        == TokenTagger.load(spark, paths[2]).epoch
    )

    sequences.limit(3).write.mode("append").parquet(paths[0])
    with pytest.raises(ModelError, match="choose another id"):
        jobs.log_training_run(spark, 7, *paths, "parquet", epochs=1)


def test_evaluation_uses_tagger_label_vocabulary(spark, sequences, tmp_path):
    test_rows = [(900, "test", ["the", "quil", " "], ["B-DRUG", "B-ORGAN", "B-NEW"])]
    sequences.union(table(spark, "bio_sequences", test_rows)).write.parquet(
        f"{tmp_path}/sequences"
    )
    train_tagger(sequences, f"{tmp_path}/model", epochs=1, feature_bits=10)
    tokens = jobs.judge_tagger(
        spark, f"{tmp_path}/model", f"{tmp_path}/sequences", str(tmp_path)
    ).rows
    rows = records(tokens.orderBy("seq_id", "token_no"))
    assert [row["gold_label"] for row in rows] == [3, 0, 2, 3, 3, -100, 0, 1, -100]
    for row in rows:
        exp_logits = np.exp(row["logits"])
        assert (
            row["predicted_tag"]
            == ["B-DRUG", "B-ORGAN", "I-DRUG", "O"][exp_logits.argmax()]
            and len(exp_logits) == 4
        )
        assert row["confidence"] == pytest.approx(exp_logits.max() / exp_logits.sum())

    expected_matrix = [(1, "B-DRUG", "O", 1, 1.0), (1, "B-ORGAN", "B-ORGAN", 1, 1.0)]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/token_confusion_matrix"), expected_matrix
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/evaluate_predictions"),
        [(1, 2, 2, 1, 1, 1.0, 0.5, 2 / 3, 0.5)],
    )
    assert (
        spark.read.parquet(f"{tmp_path}/confidence_threshold_sweep")
        .filter("threshold_pct = 0")
        .first()
        .f1
        == 1
    )
    assert spark.read.parquet(f"{tmp_path}/calibrate_confidence").first().pieces == 5


def test_large_batch_is_sliced_for_tagging_training_and_scoring(
    spark, tmp_path, monkeypatch
):
    limit_input_size(monkeypatch, bio, "TokenBatch", 1 << 20)
    limit_input_size(monkeypatch, tagging, "token_features", 4 << 20)
    documents = spark.range(0, 1000, 1, 1).selectExpr(
        "id AS seq_id",
        "if(id < 500, 'train', 'validation') AS split_name",
        "concat('quil ', repeat('x', 10000)) AS text",
        "array(struct('quil' AS text, 'DRUG' AS type, 0 AS start, 4 AS end)) AS entities",
    )
    sequences = bio.to_bio(documents)
    (epoch,) = train_tagger(
        sequences, str(tmp_path), epochs=1, feature_bits=10, shards=1
    )
    assert (epoch["train_count"], epoch["pieces"], epoch["f1"]) == (1000, 1000, 1)
    tagger = TokenTagger.load(spark, str(tmp_path))
    scored = sequences.select(
        tagger.tags("tokens"),
        F.size(tagger.logits("tokens")),
        tagger.entities("text")["text"],
    )
    assert_rows(scored, [(["B-DRUG", "O"], 2, ["quil"])] * 1000)
