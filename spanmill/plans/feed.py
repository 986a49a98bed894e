"""Queries that publish documents and run the streaming jobs over the stored feed."""

from pyspark.sql import DataFrame, SparkSession

from spanmill.functions.columns import evaluate_once
from spanmill.functions.payloads import parse_json_object
from spanmill.jobs import feed as jobs
from spanmill.operators.matching import PhraseMatcher
from spanmill.sources.committed import CommittedTable
from spanmill.sources.storage import new_scratch_path
from spanmill.sources.tables import SCHEMAS, read_table, stream_table
from spanmill.sources.topics import FolderTopic, replay_in_batches
from spanmill.streaming import archive, frames, monitoring, speed
from spanmill.streaming.annotations import FrequentMentions, ReconciledMentions
from spanmill.streaming.day_archive import DayArchive
from spanmill.streaming.documents import CurrentEntities, DistinctDocuments
from spanmill.streaming.frames import (
    ARTICLES_TOPIC,
    PAYLOAD_FIELDS,
    RAW_TEXT_TOPIC,
    UPDATES_TOPIC,
)
from spanmill.streaming.runner import run_concurrently
from spanmill.streaming.serving import ServingView

_MESSAGE_AS_TEXT = (
    "topic",
    "string(msg_key) AS msg_key",
    "string(msg_value) AS msg_value",
)


def _stream_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "feed_frames")


def _read_article_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_frames").filter(
        f"topic = '{ARTICLES_TOPIC}'"
    )


def _build_matcher(spark: SparkSession, data_dir: str) -> PhraseMatcher:
    return PhraseMatcher.from_lines(read_table(spark, data_dir, "dictionary_lines"))


def publish_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish articles that have a pmid as JSON messages keyed by pmid, then read them back."""
    scratch_dir = new_scratch_path(spark, "broker")
    topic = FolderTopic(spark, scratch_dir, ARTICLES_TOPIC)
    published_df = jobs.publish_articles(
        read_table(spark, data_dir, "articles"), topic, f"{scratch_dir}/quarantine"
    ).rows
    return published_df.selectExpr("frame_id AS article_id", *_MESSAGE_AS_TEXT)


def publish_raw_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish raw documents as unkeyed JSON messages, then read them back and parse the payloads."""
    topic = FolderTopic(spark, new_scratch_path(spark, "broker"), RAW_TEXT_TOPIC)
    published_df = jobs.publish_raw_texts(
        read_table(spark, data_dir, "documents", spread=True), topic
    ).rows
    return published_df.withColumn(
        "payload",
        evaluate_once(parse_json_object("msg_value", PAYLOAD_FIELDS[RAW_TEXT_TOPIC])),
    ).selectExpr(
        "frame_id AS doc_id",
        *_MESSAGE_AS_TEXT,
        "payload.doc_id AS payload_doc_id",
        "payload.text AS payload_text",
    )


def stream_parse_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's article frames into documents, flagging tombstones and malformed values."""
    scratch_dir = new_scratch_path(spark, "parsed-frames")
    frames.start_parsing(
        _stream_feed(spark, data_dir),
        f"{scratch_dir}/frames",
        f"{scratch_dir}/checkpoint",
    ).awaitTermination()
    parsed_df = frames.read_parsed(spark, f"{scratch_dir}/frames")
    return parsed_df.select(
        "frame_id", "pmid", "status", "title", "abstract", "raw_text"
    )


def stream_speed_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the speed layer and return each document's latest update, with hits accumulated across all deliveries."""
    scratch_dir = new_scratch_path(spark, "speed-layer")
    updates_topic = FolderTopic(spark, scratch_dir, UPDATES_TOPIC)
    matcher = _build_matcher(spark, data_dir)
    speed.start_speed_layer(
        _stream_feed(spark, data_dir),
        matcher,
        updates_topic,
        f"{scratch_dir}/checkpoint",
    ).awaitTermination()
    return speed.get_latest_updates(updates_topic)


def stream_bounded_speed_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stateless speed layer and return one message per frame with at least one hit."""
    scratch_dir = new_scratch_path(spark, "speed-layer")
    updates_topic = FolderTopic(spark, scratch_dir, UPDATES_TOPIC)
    matcher = _build_matcher(spark, data_dir)
    speed.start_bounded_speed_layer(
        _stream_feed(spark, data_dir),
        matcher,
        updates_topic,
        f"{scratch_dir}/checkpoint",
    ).awaitTermination()
    return speed.read_updates(updates_topic).selectExpr(
        "frame_id",
        "pmid",
        "size(extracted_entities) AS entity_count",
        "extracted_entities",
    )


def stream_archive_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every hit in the feed and read the archive back. ``entity_end`` is inclusive."""
    scratch_dir = new_scratch_path(spark, "archive-layer")
    archive_path = f"{scratch_dir}/archive"
    matcher = _build_matcher(spark, data_dir)
    feed_df = _stream_feed(spark, data_dir)
    run_concurrently(
        spark,
        lambda: archive.start_archive_layer(
            feed_df, matcher, archive_path, f"{scratch_dir}/checkpoint"
        ),
    )
    return archive.read_archive(spark, archive_path).selectExpr(
        "frame_id",
        "entity.begin AS entity_begin",
        "entity.end AS entity_end",
        "pmid",
        "entity_text",
        "entity_type",
        "processed_at",
        "date_part",
    )


def stream_dual_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the processor halfway through the feed, then reconcile the updates topic and the archive per pmid."""
    scratch_dir = new_scratch_path(spark, "processor")
    matcher = _build_matcher(spark, data_dir)
    source_topic = FolderTopic(spark, scratch_dir, ARTICLES_TOPIC)
    updates_topic = FolderTopic(spark, scratch_dir, UPDATES_TOPIC)
    for _ in replay_in_batches(
        _read_article_frames(spark, data_dir), "frame_id", source_topic.table, parts=2
    ):
        jobs.process_feed(
            source_topic,
            matcher,
            updates_topic,
            f"{scratch_dir}/archive",
            f"{scratch_dir}/checkpoints",
        )
    return jobs.reconcile_sinks(updates_topic, f"{scratch_dir}/archive")


def publish_and_annotate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and annotate the articles, returning message counts and processor output totals per pmid."""
    scratch_dir = new_scratch_path(spark, "processor")
    matcher = _build_matcher(spark, data_dir)
    source_topic = FolderTopic(spark, scratch_dir, ARTICLES_TOPIC)
    updates_topic = FolderTopic(spark, scratch_dir, UPDATES_TOPIC)
    totals_df = jobs.publish_and_annotate(
        read_table(spark, data_dir, "articles"),
        matcher,
        source_topic,
        updates_topic,
        scratch_dir,
    )
    return totals_df.drop("archive_frames")


def stream_both_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the hits from both feed topics (keyed articles and unkeyed raw texts) into one table."""
    scratch_dir = new_scratch_path(spark, "both-topics")
    hits_path = f"{scratch_dir}/hits"
    matcher = _build_matcher(spark, data_dir)
    frames.start_topic_hits(
        _stream_feed(spark, data_dir), matcher, hits_path, f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    return frames.read_topic_hits(spark, hits_path)


def _ingest_feed(spark: SparkSession, data_dir: str, store_type: type) -> DataFrame:
    """Ingest the dictionary hits from the entire feed into a new store and return its contents."""
    scratch_dir = new_scratch_path(spark, store_type.__name__)
    store = store_type(spark, f"{scratch_dir}/store")
    store.start(
        _stream_feed(spark, data_dir),
        _build_matcher(spark, data_dir),
        f"{scratch_dir}/checkpoint",
    ).awaitTermination()
    return store.read()


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed's documents, returning each with its delivery count and single-delivery hit count."""
    return _ingest_feed(spark, data_dir, DistinctDocuments).drop("hits")


def stream_latest_entities_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert entities by pmid: revisions replace, tombstones delete, and late frames never overwrite newer ones."""
    return _ingest_feed(spark, data_dir, CurrentEntities)


def stream_hourly_phrase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits and frames per phrase and event-time hour, including arbitrarily late frames."""
    return _ingest_feed(spark, data_dir, monitoring.HourlyPhraseCounts)


def serving_view_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute phrase totals by merging the archive of completed days with the current day's speed layer output."""
    return _ingest_feed(spark, data_dir, ServingView)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, missing keys, tombstones, malformed values and late frames per topic, partition and day."""
    scratch_dir = new_scratch_path(spark, "feed-health")
    source_table = CommittedTable(
        spark, f"{scratch_dir}/frames", SCHEMAS["feed_frames"]
    )
    feed_health = monitoring.FeedHealth(spark, f"{scratch_dir}/figures")
    for _ in replay_in_batches(
        read_table(spark, data_dir, "feed_frames"), "frame_id", source_table, parts=2
    ):
        feed_health.start(
            source_table.read_stream(in_order=True), f"{scratch_dir}/checkpoint"
        ).awaitTermination()
    return feed_health.read()


def trending_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten dictionary phrases by day-over-day increase in frame count."""
    return monitoring.find_trending_phrases(
        read_table(spark, data_dir, "feed_frames", spread=True),
        _build_matcher(spark, data_dir),
    )


def archive_backfill_new_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an archive with the first dictionary edition, backfill later editions and report the hits added per day."""
    frames_df = _read_article_frames(spark, data_dir)
    dictionary_df = read_table(spark, data_dir, "dictionary_lines")
    first_edition_df = dictionary_df.filter("edition = 1")
    day_archive = DayArchive(spark, new_scratch_path(spark, "day-archive"))
    day_archive.add_frames(frames_df, PhraseMatcher.from_lines(first_edition_df))
    day_archive.backfill(frames_df, first_edition_df, dictionary_df)
    return day_archive.backfill_report(first_edition_df)


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact an archive streamed in batches, reporting each partition's contents and file counts before and after."""
    scratch_dir = new_scratch_path(spark, "day-archive")
    matcher = _build_matcher(spark, data_dir)
    source_table = CommittedTable(
        spark, f"{scratch_dir}/frames", SCHEMAS["feed_frames"]
    )
    day_archive = DayArchive(spark, f"{scratch_dir}/archive")
    for _ in replay_in_batches(
        _read_article_frames(spark, data_dir), "frame_id", source_table, parts=3
    ):
        day_archive.start(
            source_table.read_stream(), matcher, f"{scratch_dir}/checkpoint"
        ).awaitTermination()
    return day_archive.compact()


def incremental_corpus_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile mentions incrementally as annotations arrive in batches."""
    scratch_dir = new_scratch_path(spark, "reconciled")
    source_table = CommittedTable(
        spark, f"{scratch_dir}/annotations", SCHEMAS["annotations"]
    )
    mentions = ReconciledMentions(spark, f"{scratch_dir}/mentions")
    for _ in replay_in_batches(
        read_table(spark, data_dir, "annotations"),
        "annotation_id",
        source_table,
        parts=3,
    ):
        mentions.start(
            source_table.read_stream(), f"{scratch_dir}/checkpoint"
        ).awaitTermination()
    return mentions.read()


def approx_frequent_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mention texts that make up roughly 0.2% or more of the streamed annotations, using bounded state."""
    scratch_dir = new_scratch_path(spark, "frequent-mentions")
    frequent_mentions = FrequentMentions(spark, f"{scratch_dir}/texts")
    frequent_mentions.start(
        stream_table(spark, data_dir, "annotations"), f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    return frequent_mentions.read()
