"""Producers of the document feed, and the stream processor that consumes it."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanmill.jobs.result import JobResult, finish_job
from spanmill.operators.matching import PhraseMatcher
from spanmill.sources.storage import observe_metrics
from spanmill.sources.tables import write_output
from spanmill.sources.topics import Topic
from spanmill.streaming.archive import read_archive, start_archive_layer
from spanmill.streaming.frames import (
    ARTICLES_TOPIC,
    build_article_messages,
    build_raw_text_messages,
)
from spanmill.streaming.runner import run_concurrently
from spanmill.streaming.speed import (
    get_latest_updates,
    start_bounded_speed_layer,
    start_speed_layer,
)

logger = logging.getLogger(__name__)


def _publish_messages(messages: DataFrame, topic: Topic) -> int:
    try:
        return topic.publish(messages)
    except Exception:
        logger.error("delivery to topic %s failed", topic.name)
        raise


def publish_articles(
    articles: DataFrame, topic: Topic, quarantine_dir: str
) -> JobResult:
    """Publish articles as JSON keyed by pmid, blocking until all are stored. A delivery failure fails the job.

    Articles with a null pmid are written to ``quarantine_dir/articles`` instead.
    """
    quarantine_df, quarantine_metrics = observe_metrics(
        articles.filter("pmid IS NULL"), quarantined=F.count("*")
    )
    write_output(quarantine_df, quarantine_dir, "articles")
    sent_count = _publish_messages(build_article_messages(articles), topic)
    return finish_job(
        "publish articles", topic.read(), {"sent": sent_count, **quarantine_metrics.get}
    )


def publish_raw_texts(documents: DataFrame, topic: Topic) -> JobResult:
    """Publish raw documents as unkeyed JSON, blocking until all are stored. A delivery failure fails the job."""
    sent_count = _publish_messages(build_raw_text_messages(documents), topic)
    return finish_job("publish raw texts", topic.read(), {"sent": sent_count})


def process_feed(
    source_topic: Topic,
    matcher: PhraseMatcher,
    updates_topic: Topic,
    archive_path: str,
    checkpoint_root: str,
    starting_offsets: str = "earliest",
    live: bool = False,
    bounded: bool = False,
) -> None:
    """Match a stream of articles against a dictionary and write to both the updates topic and the archive.

    Each sink has its own query and checkpoint, so a slow sink does not block the other. If either query fails, both
    are stopped and the error is raised. ``starting_offsets`` is ``earliest``, or ``latest`` to skip existing messages.
    With ``bounded``, the job is stateless and each update lists only the entities from its own frame.
    """
    start_speed_query = start_bounded_speed_layer if bounded else start_speed_layer
    frames = source_topic.read_stream(checkpoint_root, starting_offsets).withColumn(
        "topic", F.lit(ARTICLES_TOPIC)
    )
    run_concurrently(
        frames.sparkSession,
        lambda: start_speed_query(
            frames, matcher, updates_topic, f"{checkpoint_root}/speed", live
        ),
        lambda: start_archive_layer(
            frames, matcher, archive_path, f"{checkpoint_root}/archive", live
        ),
    )


def reconcile_sinks(
    updates_topic: Topic, archive_path: str, source_topic: Topic | None = None
) -> DataFrame:
    """Return per-pmid counts for each :func:`process_feed` sink, plus publish counts if ``source_topic`` is given.

    ``speed_entities`` and ``archive_rows`` are equal once both sinks have caught up, unless the job is ``bounded``.
    """
    speed = get_latest_updates(updates_topic).selectExpr(
        "pmid", "1L AS documents", "size(extracted_entities) AS speed_entities"
    )
    archive = (
        read_archive(speed.sparkSession, archive_path)
        .groupBy("pmid", "frame_id")
        .count()
    )
    archive = archive.selectExpr(
        "pmid", "count AS archive_rows", "1L AS archive_frames"
    )
    counts = speed.unionByName(archive, allowMissingColumns=True)
    if source_topic:
        published = source_topic.read().selectExpr(
            "string(msg_key) AS pmid", "1L AS published"
        )
        counts = published.unionByName(counts, allowMissingColumns=True)
    return counts.groupBy("pmid").agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in counts.columns[1:])
    )


def publish_and_annotate(
    articles: DataFrame,
    matcher: PhraseMatcher,
    source_topic: Topic,
    updates_topic: Topic,
    work_dir: str,
) -> DataFrame:
    """Publish articles, process them from the topic, and return per-pmid counts for each stage.

    Writes ``archive``, ``checkpoints`` and ``quarantine`` under ``work_dir``.
    """
    publish_articles(articles, source_topic, f"{work_dir}/quarantine")
    process_feed(
        source_topic,
        matcher,
        updates_topic,
        f"{work_dir}/archive",
        f"{work_dir}/checkpoints",
    )
    return reconcile_sinks(updates_topic, f"{work_dir}/archive", source_topic)
