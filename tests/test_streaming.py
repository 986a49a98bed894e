"""Test the streaming jobs across multiple batches and restarts, replaying each batch to simulate crash recovery."""

import json
import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from spanmill.jobs import feed as jobs
from spanmill.operators.compaction import CompactionPlan
from spanmill.operators.conflicts import MENTION_COLUMNS, to_mentions
from spanmill.operators.matching import PhraseMatcher
from spanmill.plans import feed, feed_sql
from spanmill.session import session_settings
from spanmill.sources.committed import CommittedTable, KeyedTable
from spanmill.sources.tables import SCHEMAS, read_table, get_table_path
from spanmill.sources.topics import FolderTopic
from spanmill.streaming import archive, frames, monitoring, speed
from spanmill.streaming.annotations import FrequentMentions, ReconciledMentions
from spanmill.streaming.day_archive import DayArchive
from spanmill.streaming.documents import CurrentEntities, DistinctDocuments
from spanmill.streaming.serving import ServingView
from tests import brute_force
from tests.helpers import (
    assert_rows,
    assert_same_rows,
    track_rows_read,
    records,
    count_scanned_rows,
    run_sql,
    table,
    collect_tuples,
)
from tests.samples import make_annotation_rows

# Synthetic payloads that are deliberately truncated, padded with garbage or not valid text.
MALFORMED_PAYLOADS = [
    *(
        b"",
        b" ",
        b"null",
        b"17",
        b'"quil"',
        b'[{"title":"quil"}]',
        b'{"title":"qu',
        b'{"title":"quil"} x',
        b"{}{}",
    ),
    *(
        b"{},{}",
        b"{}]",
        b"{'title':'quil'}",
        b'{"title":NaN}',
        b'{"title":"a\tb"}',
        b'{"title":"\xff"}',
        b"\xff\xfe",
    ),
]
DICTIONARY_ROWS = [
    ("quil", 1),
    ("Quil  gland", 2),
    ("QUIL", 2),
    ("zorvane", 1),
    ("salts", 3),
    ("", 1),
]


def _make_frame_rows() -> list[tuple]:
    """Generate a feed with duplicates, revisions, tombstones, null keys, tied timestamps and frames days late."""
    rng = random.Random(11)
    texts = [
        None,
        "",
        "the Quil",
        "gland, zorvane salts",
        "quil quil \U0001f9ec quil",
        "nothing",
    ]
    rows = []
    for frame_id in range(0, 450, 3):
        fields = rng.choice([("title", "abstract")] * 5 + [("doc_id", "text")])
        payload = json.dumps({field: rng.choice(texts) for field in fields}).encode()
        sent_at = datetime(2025, 3, 1, tzinfo=UTC) + timedelta(
            hours=frame_id // 9 - rng.choice([0, 0, 1, 2, 70])
        )
        topic = rng.choice(["articles"] * 6 + ["raw_text", "other"])
        key = rng.choice([b"0", b"0", None, str(rng.randrange(20)).encode()])
        value = rng.choice([payload] * 6 + [None, rng.choice(MALFORMED_PAYLOADS[:8])])
        rows.append((frame_id, topic, rng.randrange(2), sent_at, key, value))
    return rows


class Scenario:
    def __init__(self, spark, folder: Path, data_dir: str):
        self.spark = spark
        self.folder = folder
        self.data_dir = data_dir
        self.path = f"{folder}/output"
        self.checkpoint = f"{folder}/checkpoint"
        self.frames, self.lines = (
            read_table(spark, data_dir, name)
            for name in ("feed_frames", "dictionary_lines")
        )
        self.matcher = PhraseMatcher.from_lines(self.lines)
        self.source, self.updates = (
            FolderTopic(spark, str(folder), name) for name in ("feed", "updates")
        )

    def run(
        self, start, batch_filters=("frame_id % 2 = 1", "frame_id % 2 = 0")
    ) -> None:
        for batch_filter in batch_filters:
            self.source.table.append(self.frames.filter(batch_filter))
            _run_and_replay(
                lambda: start(self.source.table.read_stream()).awaitTermination(),
                self.folder,
            )

    def check(self, actual, sql: str) -> None:
        expected = run_sql(sql, self.data_dir)
        assert expected
        assert_same_rows(actual, expected)


def _run_and_replay(run_job, base_dir: Path) -> None:
    """Run the job, then rerun it as if it had crashed between writing its last batch and committing the checkpoint."""
    run_job()
    for commits_dir in base_dir.glob("checkpoint*/**/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in [
            *commits_dir.glob(str(last_batch_id)),
            *commits_dir.glob(f".{last_batch_id}.crc"),
        ]:
            file.unlink()
    run_job()


@pytest.fixture(scope="module")
def feed_dir(session, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("feed"))
    for name, rows in {
        "feed_frames": _make_frame_rows(),
        "dictionary_lines": DICTIONARY_ROWS,
    }.items():
        pq.write_table(
            table(session, name, rows).toArrow(), get_table_path(data_dir, name)
        )
    return data_dir


@pytest.fixture
def scenario(spark, tmp_path, feed_dir) -> Scenario:
    return Scenario(spark, tmp_path, feed_dir)


def test_payload_must_be_a_single_complete_json_object(spark):
    valid_payloads = {
        b' {"abstract":"\\u00e9\\n","x":{"title":"inner"},"Title":"other"}\r\n': (
            None,
            "é\n",
            "é\n",
        ),
        b'{"title":{"a": [1, true]},"abstract":2,"pmid":"ignored"}': (
            '{"a":[1,true]}',
            "2",
            '{"a":[1,true]} 2',
        ),
        b'{"title":"","abstract":null}': ("", None, ""),
        b"{}": (None, None, ""),
        b'{"title":12345678901234567890.123}': (
            "12345678901234567890.123",
            None,
            "12345678901234567890.123",
        ),
        b'{"abstract":[1e400 , "\\"1,", -0.10]}': (
            None,
            '[1e400,"\\"1,",-0.10]',
            '[1e400,"\\"1,",-0.10]',
        ),
    }
    rows = [
        (n, "articles", 0, None, b"007", value)
        for n, value in enumerate([None, *MALFORMED_PAYLOADS, *valid_payloads])
    ]
    parsed_df = frames.parse_articles(table(spark, "feed_frames", rows))
    assert_rows(
        parsed_df.select(
            "msg_value", "pmid", "status", "title", "abstract", "raw_text"
        ),
        [
            (None, "007", "tombstone", None, None, ""),
            *(
                (value, "007", "malformed", None, None, "")
                for value in MALFORMED_PAYLOADS
            ),
            *(
                (value, "007", "ok", *fields)
                for value, fields in valid_payloads.items()
            ),
        ],
    )


def test_parses_very_large_and_deeply_nested_payloads(spark):
    payloads = [
        b'{"abstract":"%b"}' % (b"a" * 20_000_100),
        b'{"ignored":%b,"abstract":"deep"}' % (b"[" * 3000 + b"]" * 3000),
        b'{"ignored":%b,"abstract":%b}' % (b"7" * 3000, b"7" * 3000),
    ]
    frames_df = table(
        spark,
        "feed_frames",
        [(n, "articles", 0, None, None, value) for n, value in enumerate(payloads)],
    )
    parsed_df = frames.parse_articles(frames_df).selectExpr(
        "status", "length(abstract)"
    )
    assert_rows(parsed_df, [("ok", 20_000_100), ("ok", 4), ("ok", 3000)])


def test_fuzzed_payload_status_matches_strict_json_parser(spark):
    rng, payloads = random.Random(1), []
    mutations = [
        "",
        '"',
        "\\",
        "\\q",
        "\t",
        ",",
        ":",
        "{",
        "}",
        "[",
        "]",
        " ",
        "0",
        "-",
        "/",
        '}],"items":[{},{',
    ]
    for _ in range(5000):
        # Start from a valid synthetic payload and corrupt it at random positions.
        value = rng.choice(
            [
                '{"title":"a b","abstract":"c"}',
                '{"title":[1,{"a":"b"}],"x":{"y":"z"},"pmid":"1"}',
            ]
        )
        for pos in rng.choices(range(len(value)), k=rng.randrange(1, 3)):
            value = (
                value[:pos] + rng.choice(mutations) + value[pos + rng.randrange(2) :]
            )
        payloads.append(value)

    def get_expected_status(value: str) -> str:
        try:
            return "ok" if isinstance(json.loads(value), dict) else "malformed"
        except ValueError:
            return "malformed"

    rows = [
        (n, "articles", 0, None, None, value.encode())
        for n, value in enumerate(payloads)
    ]
    parsed_df = frames.parse_articles(table(spark, "feed_frames", rows))
    assert_rows(
        parsed_df.selectExpr("string(msg_value)", "status"),
        [(value, get_expected_status(value)) for value in payloads],
    )


def test_parsing_quarantines_the_original_bytes(spark, scenario):
    scenario.run(
        lambda stream: frames.start_parsing(stream, scenario.path, scenario.checkpoint)
    )
    parsed_df = frames.read_parsed(spark, scenario.path)
    scenario.check(
        parsed_df.select("frame_id", "pmid", "status", "title", "abstract", "raw_text"),
        feed_sql.PARSED_FRAMES,
    )
    quarantined_df = parsed_df.filter("status = 'malformed'").select(
        "frame_id", "msg_value"
    )
    assert (
        quarantined_df.count()
        and quarantined_df.subtract(
            scenario.frames.select("frame_id", "msg_value")
        ).isEmpty()
    )


def test_speed_layer_accumulates_resent_messages(scenario):
    scenario.run(
        lambda stream: speed.start_speed_layer(
            stream, scenario.matcher, scenario.updates, scenario.checkpoint
        )
    )
    updates_df = speed.get_latest_updates(scenario.updates)
    scenario.check(
        updates_df.filter("processed_at IS NOT NULL").drop("processed_at"),
        feed_sql.LAST_UPDATES,
    )
    messages = [
        (row["msg_key"], json.loads(row["msg_value"]))
        for row in records(scenario.updates.read())
    ]
    assert len(messages) > updates_df.count()
    assert all((key and key.decode()) == value.get("pmid") for key, value in messages)
    most_complete_payload = max((value for _, value in messages), key=len)
    assert list(most_complete_payload) == [
        "pmid",
        "title",
        "abstract",
        "extracted_entities",
        "timestamp",
    ]


def test_bounded_speed_layer_is_stateless(scenario):
    queries = []

    def start_query(stream):
        queries.append(
            speed.start_bounded_speed_layer(
                stream, scenario.matcher, scenario.updates, scenario.checkpoint
            )
        )
        return queries[-1]

    scenario.run(start_query)
    columns = (
        "frame_id",
        "pmid",
        "size(extracted_entities) AS entity_count",
        "extracted_entities",
    )
    scenario.check(
        speed.read_updates(scenario.updates).selectExpr(*columns),
        feed_sql.FRAME_ENTITIES,
    )
    assert queries[-1].lastProgress["stateOperators"] == []


def test_archive_is_partitioned_by_processing_date(spark, scenario):
    scenario.run(
        lambda stream: archive.start_archive_layer(
            stream, scenario.matcher, scenario.path, scenario.checkpoint
        )
    )
    archive_df = archive.read_archive(spark, scenario.path)
    columns = (
        "frame_id",
        "entity.begin AS entity_begin",
        "entity.end AS entity_end",
        "pmid",
        "entity_text",
        "entity_type",
    )
    scenario.check(archive_df.selectExpr(*columns), feed_sql.ARCHIVED_HITS)
    for row in records(archive_df):
        assert (
            row["date_part"] == row["processed_at"].astimezone(UTC).date().isoformat()
        )
        assert Path(
            scenario.path, f"date_part={row['date_part']}", "entity_type=ENTITY"
        ).is_dir()
        text = " ".join(
            part for part in (row["title"], row["abstract"]) if part is not None
        )
        assert (
            text[row["entity"]["begin"] : row["entity"]["end"] + 1]
            == row["entity"]["result"]
        )


def test_closed_date_partitions_are_compacted_once_between_batches(
    spark, scenario, monkeypatch
):
    def process_on_day(day: int, batch: int) -> None:
        monkeypatch.setattr(
            archive, "utc_date", lambda column: F.lit(f"2025-04-0{day}")
        )
        scenario.source.table.append(scenario.frames.filter(f"frame_id % 4 = {batch}"))
        stream = scenario.source.table.read_stream()
        archive.start_archive_layer(
            stream, scenario.matcher, scenario.path, scenario.checkpoint
        ).awaitTermination()

    def compact() -> list[tuple]:
        report_df = archive.compact_archive(spark, scenario.path)
        archive_df = archive.read_archive(spark, scenario.path)
        assert_same_rows(
            archive_df, spark.read.schema(archive_df.schema).parquet(scenario.path)
        )
        return collect_tuples(report_df.select("date_part", "files_before"))

    process_on_day(1, batch=0)
    process_on_day(1, batch=1)
    assert compact() == []
    process_on_day(2, batch=2)
    assert compact() == [("2025-04-01", 2)]
    process_on_day(5, batch=3)
    assert compact() == [("2025-04-02", 1)]


def test_hits_from_both_topics_are_written_to_one_table(spark, scenario):
    scenario.run(
        lambda stream: frames.start_topic_hits(
            stream, scenario.matcher, scenario.path, scenario.checkpoint
        )
    )
    scenario.check(
        frames.read_topic_hits(spark, scenario.path), feed_sql.HITS_OF_BOTH_TOPICS
    )


@pytest.mark.parametrize(
    ("store_type", "sql"),
    [
        (DistinctDocuments, feed_sql.DISTINCT_DOCUMENTS),
        (CurrentEntities, feed_sql.CURRENT_ENTITIES),
        (monitoring.HourlyPhraseCounts, feed_sql.HOURLY_PHRASE_COUNTS),
        (ServingView, feed_sql.PHRASE_TOTALS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stores_do_not_depend_on_delivery_order(spark, scenario, store_type, sql):
    scenario.run(
        lambda stream: store_type(spark, scenario.path).start(
            stream, scenario.matcher, scenario.checkpoint
        )
    )
    store = store_type(spark, scenario.path)
    scenario.check(store.read().drop("hits"), sql)
    if store_type is DistinctDocuments:
        written_hit_count_df = spark.read.parquet(scenario.path).selectExpr(
            "sum(size(hits))"
        )
        assert collect_tuples(written_hit_count_df) == collect_tuples(
            store.read().selectExpr("sum(entity_count)")
        )


def test_lateness_is_measured_across_batches(spark, scenario):
    health = monitoring.FeedHealth(spark, scenario.path)
    scenario.run(
        lambda stream: health.start(stream, scenario.checkpoint),
        ["frame_id < 200", "frame_id >= 200"],
    )
    scenario.check(health.read(), feed_sql.FEED_HEALTH)


def test_trending_phrases_count_missing_days_as_zero(spark, scenario):
    scenario.check(
        feed.trending_phrases(spark, scenario.data_dir), feed_sql.TRENDING_PHRASES
    )


def _process_feed(scenario: Scenario, starting_offsets: str = "earliest") -> None:
    jobs.process_feed(
        scenario.source,
        scenario.matcher,
        scenario.updates,
        scenario.path,
        scenario.checkpoint,
        starting_offsets,
    )


def test_sinks_are_consistent_after_crash_recovery(scenario):
    for batch_filter in ("frame_id < 100", "frame_id >= 100"):
        scenario.source.table.append(
            scenario.frames.filter(f"topic = 'articles' AND {batch_filter}")
        )
        _run_and_replay(lambda: _process_feed(scenario), scenario.folder)
    scenario.check(
        jobs.reconcile_sinks(scenario.updates, scenario.path), feed_sql.SINK_TOTALS
    )


def test_latest_starting_offsets_apply_only_on_first_start(spark, scenario):
    for batch_filter in ("frame_id < 300", "frame_id >= 300"):
        scenario.source.table.append(
            scenario.frames.filter(f"topic = 'articles' AND {batch_filter}")
        )
        _process_feed(scenario, "latest")
    expected = [
        (row["frame_id"],)
        for row in run_sql(feed_sql.ARCHIVED_HITS, scenario.data_dir)
        if row["frame_id"] >= 300
    ]
    assert_rows(archive.read_archive(spark, scenario.path).select("frame_id"), expected)


def test_sink_failure_fails_the_job_and_stops_all_queries(spark, scenario, monkeypatch):
    def fail_publish(messages, step):
        raise OSError("the broker is down")

    monkeypatch.setattr(scenario.updates, "publish", fail_publish)
    scenario.source.table.append(scenario.frames)
    with pytest.raises(StreamingQueryException, match="the broker is down"):
        jobs.process_feed(
            scenario.source,
            scenario.matcher,
            scenario.updates,
            scenario.path,
            scenario.checkpoint,
            live=True,
        )
    assert not spark.streams.active


def test_articles_reach_both_sinks_exactly_once_after_publish_retry(
    spark, scenario, monkeypatch
):
    rows = [
        (1, "007", 'a "quil"\x1f\\/é\n', None),
        (2, "007", "", "quil gland"),
        (3, "8", None, None),
        (4, None, "quil", ""),
    ]
    articles_df = table(spark, "articles", [*rows, (5, *rows[1][1:])])
    base_dir = str(scenario.folder)
    expected_totals = [("007", 3, 2, 5, 5, 3), ("8", 1, 0, 0, 0, 0)]
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr("spanmill.sources.committed.move", None)
        jobs.publish_articles(articles_df, scenario.source, f"{base_dir}/quarantine")
    assert_rows(
        jobs.publish_and_annotate(
            articles_df, scenario.matcher, scenario.source, scenario.updates, base_dir
        ),
        expected_totals,
    )
    assert collect_tuples(
        scenario.source.read()
        .filter("frame_id < 4")
        .selectExpr("frame_id", "string(msg_value)")
    ) == [
        (1, r'{"pmid":"007","title":"a \"quil\"\u001F\\/é\n"}'),
        (2, '{"pmid":"007","title":"","abstract":"quil gland"}'),
        (3, '{"pmid":"8"}'),
    ]
    assert collect_tuples(spark.read.parquet(f"{base_dir}/quarantine/articles")) == [
        rows[3]
    ]

    jobs.process_feed(
        scenario.source,
        scenario.matcher,
        scenario.updates,
        f"{base_dir}/archive",
        f"{base_dir}/checkpoints",
    )
    assert_rows(
        jobs.reconcile_sinks(scenario.updates, f"{base_dir}/archive", scenario.source),
        expected_totals,
    )


def test_raw_texts_round_trip_through_topic(spark, tmp_path):
    rows = [(1, None), (-2, ""), (3, 'line\r\n"two" \U0001f9ec\x00')]
    table(spark, "documents", rows).write.parquet(
        get_table_path(str(tmp_path), "documents")
    )
    published = records(feed.publish_raw_texts(spark, str(tmp_path)))
    assert_same_rows(
        [(int(row["payload_doc_id"]), row["payload_text"]) for row in published], rows
    )
    for row in published:
        assert row["msg_key"] is None and "\n" not in row["msg_value"]
        assert list(json.loads(row["msg_value"]).items()) == [
            ("doc_id", str(row["doc_id"])),
            ("text", row["payload_text"]),
        ]


def _get_parquet_mtimes(path: str) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in Path(path).rglob("*.parquet")}


def test_backfill_matches_full_build_and_is_idempotent(spark, scenario):
    backfilled_archive = DayArchive(spark, scenario.path)
    full_archive = DayArchive(spark, f"{scenario.folder}/whole")
    old_lines_df = scenario.lines.filter("edition = 1")
    backfilled_archive.add_frames(
        scenario.frames, PhraseMatcher.from_lines(old_lines_df)
    )
    full_archive.add_frames(scenario.frames, scenario.matcher)
    mtimes_before = _get_parquet_mtimes(scenario.path)

    assert (
        backfilled_archive.backfill(
            scenario.frames.filter("frame_id < 200"), old_lines_df, scenario.lines
        )
        > 0
    )
    assert (
        backfilled_archive.backfill(scenario.frames, old_lines_df, scenario.lines) > 0
    )
    assert (
        backfilled_archive.backfill(scenario.frames, old_lines_df, scenario.lines) == 0
    )
    assert mtimes_before.items() < _get_parquet_mtimes(scenario.path).items()
    assert_same_rows(backfilled_archive.read(), full_archive.read())
    scenario.check(
        backfilled_archive.backfill_report(old_lines_df), feed_sql.BACKFILL_TOTALS
    )


def test_compaction_rewrites_files_and_preserves_rows(spark, scenario, monkeypatch):
    day_archive = DayArchive(spark, scenario.path)
    scenario.run(
        lambda stream: day_archive.start(stream, scenario.matcher, scenario.checkpoint)
    )
    rows_before = records(day_archive.read())

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stays as it was"
    ):
        incomplete_df = day_archive.read().filter("phrase_key != 'salts'")
        patch.setattr(CompactionPlan, "arranged", lambda _: incomplete_df)
        day_archive.compact()
    assert_same_rows(day_archive.read(), rows_before)

    small_target_report = records(day_archive.compact(target_file_bytes=1))
    assert max(row["files_after"] for row in small_target_report) == 2
    assert all(
        1 <= row["files_after"] <= row["files_before"] for row in small_target_report
    )
    report_df = day_archive.compact()
    assert {row.files_after for row in report_df.collect()} == {1}
    assert len(day_archive.read().inputFiles()) == report_df.count()
    scenario.check(
        report_df.drop("files_before", "files_after"), feed_sql.ARCHIVE_FOLDERS
    )
    assert_same_rows(day_archive.read(), rows_before)


def test_compaction_preserves_concurrent_commits_and_skips_compacted_partitions(
    spark, scenario, monkeypatch
):
    day_archive = DayArchive(spark, scenario.path)
    original_arranged = CompactionPlan.arranged
    for batch in (0, 1):
        day_archive.add_frames(
            scenario.frames.filter(f"frame_id % 4 = {batch}"), scenario.matcher
        )

    def arrange_after_concurrent_commit(plan):
        DayArchive(spark, scenario.path).add_frames(
            scenario.frames.filter("frame_id % 4 > 1"), scenario.matcher
        )
        return original_arranged(plan)

    with monkeypatch.context() as patch:
        patch.setattr(CompactionPlan, "arranged", arrange_after_concurrent_commit)
        scenario.check(
            day_archive.compact().drop("files_before", "files_after"),
            feed_sql.ARCHIVE_FOLDERS,
        )
    day_archive.compact()
    mtimes_before = _get_parquet_mtimes(scenario.path)
    day_archive.compact()
    assert _get_parquet_mtimes(scenario.path) == mtimes_before


def test_rows_scanned_per_batch_stay_nearly_constant_as_table_grows(
    spark, tmp_path, monkeypatch
):
    def make_mentions(start: int, end: int):
        columns = (
            "id",
            "id div 10",
            "int(id % 10)",
            "int(id % 10) + 1",
            "string(id % 500)",
            "'DRUG'",
            "string(id % 9)",
        )
        return spark.range(start, end).selectExpr(*columns).toDF(*MENTION_COLUMNS)

    def match_and_count_scanned_rows(keyed_table, lookup_keys):
        matched_df = original_matching(keyed_table, lookup_keys)
        rows_read[-1] += count_scanned_rows(matched_df)
        return matched_df

    rows_read = []
    original_matching = KeyedTable.matching
    monkeypatch.setattr(KeyedTable, "matching", match_and_count_scanned_rows)
    for size in (10_000, 100_000):
        # Use small Parquet pages to simulate a large table.
        with session_settings(
            spark,
            {"parquet.page.row.count.limit": 1000, "spark.sql.shuffle.partitions": 1},
        ):
            store = ReconciledMentions(spark, f"{tmp_path}/{size}")
            store.add(make_mentions(0, size))
            rows_read.append(0)
            earlier_duplicate_df = make_mentions(5, 6).withColumn(
                "annotation_id", F.lit(-1)
            )
            assert (
                store.add(make_mentions(size, size + 30).union(earlier_duplicate_df))
                == 32
            )
    assert 0 < rows_read[1] < 1.2 * rows_read[0] < 3000


def test_incremental_reconciliation_matches_full_recompute_after_each_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("spanmill.sources.committed.MERGE_WIDTH", 2)
    rng = random.Random(0)
    rows = make_annotation_rows(seed=12, count=300)
    rows = [
        (row[0], rng.choice([row[1], rng.randrange(10, 90)]), *row[2:]) for row in rows
    ]
    rng.shuffle(rows)
    source = CommittedTable(spark, f"{tmp_path}/source", SCHEMAS["annotations"])
    store = ReconciledMentions(spark, f"{tmp_path}/mentions")
    for batch in (rows[:100], rows[100:330], rows[330:357], rows[357:]):
        source.append(table(spark, "annotations", batch))
        _run_and_replay(
            lambda: store.start(
                source.read_stream(), f"{tmp_path}/checkpoint"
            ).awaitTermination(),
            tmp_path,
        )
        resolved_by_text = brute_force.naive_resolve_texts(
            records(to_mentions(source.read()))
        )
        assert_same_rows(
            store.read(),
            brute_force.naive_resolve_overlaps(
                brute_force.naive_resolve_concepts(resolved_by_text)
            ),
        )


def test_batch_deletes_relabels_and_restores_rows_of_other_articles(spark, tmp_path):
    store = ReconciledMentions(spark, str(tmp_path))
    first_batch = [
        (1, 1, 0, 9, "long name", "T047", "C1"),
        (2, 1, 0, 4, "long", "T047", "C2"),
        (3, 2, 0, 4, "quil", "T109", "C3"),
        (4, 3, 0, 4, "idle", "T109", "C4"),
    ]
    second_batch = [
        (5, 9, 0, 9, "long name", "T121", "C3"),
        (6, 9, 10, 14, "more", "T121", "C3"),
    ]
    assert [
        store.add(to_mentions(table(spark, "annotations", batch)))
        for batch in (first_batch, second_batch)
    ] == [4, 5]
    expected = [(2, "DISEASE"), (3, "DRUG"), (4, "CHEMICAL"), (5, "DRUG"), (6, "DRUG")]
    assert_rows(store.read().select("annotation_id", "entity_class"), expected)


def test_batch_is_scanned_once_for_keys_and_once_for_rows(spark, tmp_path):
    rows = make_annotation_rows(seed=4, count=50)
    rows_read = spark.sparkContext.accumulator(0)
    first_df, second_df = (
        to_mentions(table(spark, "annotations", batch))
        for batch in (rows[25:], rows[:25])
    )
    store = ReconciledMentions(spark, str(tmp_path))
    store.add(first_df)
    store.add(track_rows_read(second_df, rows_read))
    assert rows_read.value == 2 * 25


def test_reconciliation_handles_empty_batches_null_texts_and_duplicate_ids(
    spark, tmp_path, join_strategy
):
    # Synthetic rows. Null texts never conflict, and C1's classes are tied until the last batch.
    duplicate_row = (2, 1, 5, 9, "quil", "T109", "C1")
    first_batch = [
        (1, 1, 0, 4, None, "T047", None),
        (3, 2, 0, 4, "idle", "T047", "C1"),
        (4, 3, 0, 0, "", "T047", "-1"),
    ]
    last_batch = [
        (5, 4, 0, 4, None, "T121", None),
        (6, 4, 5, 9, "more", "T047", "C1"),
        (7, 4, 9, 3, "odd", None, "-1"),
    ]
    store = ReconciledMentions(spark, str(tmp_path))
    batches = (
        [*first_batch, duplicate_row, duplicate_row],
        [],
        [*last_batch, duplicate_row],
    )
    assert [
        store.add(to_mentions(table(spark, "annotations", batch))) for batch in batches
    ] == [4, 0, 5]
    expected = [*((n, "DISEASE") for n in (1, 2, 3, 4, 6)), (5, "DRUG"), (7, "MISC")]
    assert_rows(store.read().select("annotation_id", "entity_class"), expected)


def test_frequent_mentions_stay_within_error_bounds_beyond_sketch_capacity(
    spark, tmp_path
):
    rng = random.Random(13)
    mentions = (
        [f"rare {n}" for n in range(60_000)]
        + [f" Text {n}" for n in range(40) for _ in range(8 * n)]
        + [" "] * 300
    )
    rng.shuffle(mentions)
    source = CommittedTable(spark, f"{tmp_path}/source", "mention string")
    store = FrequentMentions(spark, f"{tmp_path}/texts")
    for batch in (mentions[:20_000], mentions[20_000:]):
        source.append(table(spark, "mention string", [(mention,) for mention in batch]))
        _run_and_replay(
            lambda: store.start(
                source.read_stream(), f"{tmp_path}/checkpoint"
            ).awaitTermination(),
            tmp_path,
        )

    exact_counts = Counter(mention.strip().lower() for mention in mentions)
    total = len(mentions)
    rows_by_text = {row["normal_text"]: row for row in records(store.read())}
    assert {
        text for text, n in exact_counts.items() if n >= 0.002 * total
    } <= rows_by_text.keys()
    for text, row in rows_by_text.items():
        assert row["total_rows"] == total and exact_counts[text] >= 0.001 * total
        assert abs(row["estimated_count"] - exact_counts[text]) <= 0.0005 * total
