from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from spanmill.sources import storage
from spanmill.sources.committed import CommittedTable, KeyedTable, WriteStep, newest
from spanmill.sources.tables import write_output
from spanmill.sources.topics import (
    FolderTopic,
    KafkaTopic,
    kafka_records_to_frames,
    open_topic,
    replay_in_batches,
)
from tests.helpers import assert_rows, plan_of, table, collect_tuples


def test_temporary_scratch_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    materialized = storage.materialize(spark.range(3))
    with storage.temporary_scratch(spark):
        scratch_dir = storage.new_scratch_path(spark, "trial")
        storage.write_json(spark, f"{scratch_dir}/note.json", [1])
        assert storage.read_json(spark, f"{scratch_dir}/note.json") == [1]
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.startswith(checkpoint_dir) and not storage.exists(
        spark, scratch_dir
    )
    assert materialized.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(
            SimpleNamespace(sparkContext=context, conf={}), "trial"
        )


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    storage.write_json_atomic(spark, f"{tmp_path}/a.json", 1)
    with pytest.raises(FileExistsError):
        storage.write_json_atomic(spark, f"{tmp_path}/a.json", 2)
    assert storage.read_json(spark, f"{tmp_path}/a.json") == 1


def test_rerun_replaces_output_without_deleting_data(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    write_output(spark.range(5), str(tmp_path), "numbers")
    with pytest.raises(PySparkException):
        write_output(
            spark.range(9).filter("assert_true(id < 8) IS NULL"),
            str(tmp_path),
            "numbers",
        )
    assert spark.read.parquet(f"{tmp_path}/numbers").count() == 5
    assert write_output(spark.range(2), str(tmp_path), "numbers").count() == 2
    assert spark.read.parquet(f"{tmp_path}/_replaced/*").count() == 5
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_append_is_idempotent_per_writer_and_step(spark, tmp_path):
    target = CommittedTable(spark, str(tmp_path), "id bigint")
    assert target.read().count() == 0
    assert [
        target.append(spark.range(2), step)
        for step in (WriteStep("a", 0), WriteStep("a", 0), WriteStep("b", 0))
    ] == [2, 0, 2]
    reopened = CommittedTable(spark, str(tmp_path), "id bigint")
    assert reopened.append(spark.range(2), WriteStep("a", 0)) == 0
    assert reopened.read().count() == 4


def test_failed_append_commits_nothing_and_can_be_retried(spark, tmp_path, monkeypatch):
    target = CommittedTable(spark, str(tmp_path), "id bigint")
    target.append(spark.range(2))
    with pytest.raises(PySparkException):
        target.append(
            spark.range(100).filter("assert_true(id < 99) IS NULL"), WriteStep("a", 0)
        )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr("spanmill.sources.committed.move", None)
        target.append(spark.range(7), WriteStep("a", 0))
    assert target.read().count() == 2
    assert target.append(spark.range(7), WriteStep("a", 0)) == 7
    assert target.read().count() == 9


def test_concurrent_append_retries_and_conflicting_replace_raises(
    spark, tmp_path, monkeypatch
):
    writer, other_writer = (
        CommittedTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )

    def move_after_concurrent_append(*args):
        monkeypatch.undo()
        other_writer.append(spark.range(3))
        storage.move(*args)

    monkeypatch.setattr("spanmill.sources.committed.move", move_after_concurrent_append)
    assert writer.append(spark.range(2)) == 2 and other_writer.read().count() == 5
    parts = writer.manifest().parts
    other_writer.replace(parts, other_writer.read())
    with pytest.raises(RuntimeError, match="another writer"):
        writer.replace(parts, writer.scan(parts))
    assert writer.read().count() == 5


def test_upserts_merge_by_key_without_rewriting_large_segments(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("spanmill.sources.committed.MERGE_WIDTH", 3)
    schema = "key string, version int, value string"
    initial_rows = [(str(n), 1, "bulk") for n in range(500)]
    batches = [
        [("a", 2, "x"), (None, 1, "y")],
        [("a", 1, "late")],
        [(None, 3, None), ("b", 1, "z")],
    ]
    for rows in (initial_rows, *batches, *batches):
        target = KeyedTable(spark, str(tmp_path), schema, ["key"], newest("version"))
        target.upsert(table(spark, schema, rows))
    assert (
        target.manifest().parts["segment=0000000001"] == 500
        and len(target.manifest().parts) == 5
    )
    assert_rows(
        target.read(), [*initial_rows, ("a", 2, "x"), (None, 3, None), ("b", 1, "z")]
    )
    assert_rows(
        target.matching(table(spark, "key string", [("a",), ("c",)])), [("a", 2, "x")]
    )
    assert_rows(
        target.matching(spark.range(400, 600).selectExpr("string(id) AS key")),
        initial_rows[400:],
    )


def test_read_after_small_upserts_avoids_full_table_shuffle(spark, tmp_path):
    totals = KeyedTable(
        spark, str(tmp_path), "id bigint, n bigint", ["id"], "sum({})".format
    )
    for batch in (spark.range(100), spark.range(98, 101), spark.range(99, 100)):
        totals.upsert(batch.selectExpr("id", "1L AS n"))
    assert "LeftAnti" in plan_of(totals.read())
    assert_rows(totals.read(), [(n, {98: 2, 99: 3}.get(n, 1)) for n in range(101)])


def test_replay_delivers_all_rows_in_ascending_ranges(spark, tmp_path):
    target = CommittedTable(spark, str(tmp_path), "id bigint")
    snapshots = [
        {row.id for row in target.read().collect()}
        for _ in replay_in_batches(spark.range(-4, 5), "id", target, parts=3)
    ]
    assert snapshots == [set(range(-4, -1)), set(range(-4, 2)), set(range(-4, 5))]


def test_open_topic_selects_kafka_or_folder_backend(spark, tmp_path: Path):
    kafka = open_topic(spark, "kafka://one.invalid:9092,two.invalid:9092", "articles")
    assert isinstance(kafka, KafkaTopic)
    assert kafka.options == {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092"
    }
    assert isinstance(open_topic(spark, str(tmp_path), "articles"), FolderTopic)
    with pytest.raises(ValueError, match="earliest"):
        kafka.read_stream(str(tmp_path), "newest")


def test_kafka_frame_ids_increase_within_partition(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records = table(
        spark,
        schema,
        [
            (None, b"", "t", partition, offset, None)
            for partition in (0, 1)
            for offset in (0, 1)
        ],
    )
    assert collect_tuples(
        kafka_records_to_frames(records).select("partition_no", "frame_id")
    ) == [(0, 0), (0, 65536), (1, 1), (1, 65537)]
