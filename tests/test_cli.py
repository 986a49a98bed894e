import json

import pyarrow.parquet as pq
import pytest

from spanmill.cli import main
from spanmill.sources.topics import open_topic
from spanmill.streaming.speed import read_updates


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def _parse_metrics(output: str) -> dict:
    return json.loads(output.splitlines()[0])


def test_corpus_to_entity_database_end_to_end(run, data_root, tmp_path):
    corpus, cleaned, training, model = (
        tmp_path / name for name in ("corpus", "cleaned", "training", "model")
    )
    corpus.mkdir()
    for row in pq.read_table(data_root / "sf0.01" / "corpus_files.parquet").to_pylist():
        (corpus / f"{row['file_id']:05d}.txt").write_bytes(row["content"].encode())

    assert _parse_metrics(run("clean-corpus", corpus, cleaned))["text_conflicts"] > 0
    assert (
        _parse_metrics(run("class-balance-report", cleaned / "documents"))[
            "total_entities"
        ]
        > 1000
    )
    sizes = _parse_metrics(
        run(
            "prepare-training-set", cleaned / "documents", training, "--shares", 2, 1, 1
        )
    )
    assert abs(sizes["train"] - sizes["validation"] - sizes["test"]) <= 1
    assert "stray_inside_tags" in run("validate-splits", training)
    (epoch,) = _parse_metrics(
        run(
            "train-token-classifier",
            training,
            cleaned / "documents",
            model,
            "--epochs",
            1,
        )
    )["history"]
    assert epoch["f1"] > 0.5
    articles = data_root / "sf0.001" / "articles.parquet"
    assert (
        _parse_metrics(
            run("build-entity-database", model, articles, tmp_path / "database")
        )["entities"]
        > 100
    )
    assert "%" in run("extract", model, pq.read_table(articles)["title"][0])


def test_articles_to_archive_end_to_end(spark, run, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    broker = tmp_path / "broker"
    assert (
        _parse_metrics(
            run(
                "publish-articles",
                data_dir / "articles.parquet",
                broker,
                tmp_path / "quarantine",
            )
        )["sent"]
        > 0
    )
    dictionary = data_dir / "dictionary_lines.parquet"
    run(
        "process-feed",
        broker,
        dictionary,
        tmp_path / "archive",
        tmp_path / "state",
        "--dictionary-format",
        "parquet",
    )
    run("query", "match_dictionary", data_dir, "--output-path", tmp_path / "hits")
    published = spark.read.parquet(str(data_dir / "articles.parquet")).filter(
        "pmid IS NOT NULL"
    )
    expected = (
        spark.read.parquet(str(tmp_path / "hits")).join(published, "article_id").count()
    )
    assert spark.read.parquet(str(tmp_path / "archive")).count() == expected > 0

    view = tmp_path / "hourly"
    options = ("--dictionary-format", "parquet")
    assert "hour_start" in run(
        "follow-feed",
        "hourly-counts",
        broker,
        dictionary,
        view,
        tmp_path / "hours",
        *options,
    )
    assert (
        spark.read.parquet(str(view)).selectExpr("sum(hit_count)").first()[0]
        == expected
    )
    outputs = (tmp_path / "second", tmp_path / "stateless")
    run(
        "process-feed",
        broker,
        dictionary,
        *outputs,
        "--bounded",
        "--updates-topic",
        "frames",
        *options,
    )
    updates = read_updates(open_topic(spark, str(broker), "frames"))
    assert updates.selectExpr("sum(size(extracted_entities))").first()[0] == expected
    assert not list(outputs[1].rglob("state"))


def test_unknown_query_error_lists_available_queries(run):
    with pytest.raises(ValueError, match="match_dictionary"):
        run("query", "nothing", "nowhere")
