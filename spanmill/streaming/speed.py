"""Speed layer: publishes each document's entities as JSON messages keyed by pmid.

Each message has the fields ``pmid, title, abstract, extracted_entities`` and a processing-time ``timestamp``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanmill.functions.columns import evaluate_once
from spanmill.functions.text import concat_text
from spanmill.operators.joins import get_shuffle_partitions
from spanmill.operators.matching import ENTITY_TYPE, PhraseMatcher
from spanmill.session import session_settings
from spanmill.sources.committed import WriteStep
from spanmill.sources.topics import Topic
from spanmill.streaming.frames import to_json_value, parse_articles
from spanmill.streaming.runner import for_each_batch

_DOCUMENT_COLUMNS = ("pmid", "title", "abstract")
_ENTITY_STRUCT = f"struct(text AS text, '{ENTITY_TYPE}' AS type)"
_UPDATE_SCHEMA = (
    "pmid string, title string, abstract string, extracted_entities array<struct<text:string,type:string>>, "
    "timestamp timestamp"
)


def _get_timestamped_articles(frames: DataFrame) -> DataFrame:
    articles = parse_articles(frames).filter("raw_text != ''")
    return articles.selectExpr(
        "frame_id", *_DOCUMENT_COLUMNS, "current_timestamp() AS timestamp"
    )


def _build_update_messages(
    documents: DataFrame, matcher: PhraseMatcher, entities_expr: str
) -> DataFrame:
    matched = matcher.annotate(documents, concat_text("title", "abstract"), "found")
    matched = matched.withColumn("hits", evaluate_once(F.col("found"))).filter(
        "size(hits) > 0"
    )
    value = to_json_value(
        *_DOCUMENT_COLUMNS, f"{entities_expr} AS extracted_entities", "timestamp"
    )
    return matched.select("frame_id", F.expr("pmid AS msg_key"), value)


def start_speed_layer(
    frames: DataFrame,
    matcher: PhraseMatcher,
    updates: Topic,
    checkpoint: str,
    live: bool = False,
    state_stores: int | None = None,
) -> StreamingQuery:
    """Publish an update when a document arrives, with its hits sorted by text and repeated once per delivery so far.

    Every delivery of a document has the same hits, so the state holds a count rather than a growing list, and each
    document is matched only once per micro-batch. State is still unbounded because distinct documents are never
    evicted; use :func:`start_bounded_speed_layer` for a long-running feed. ``state_stores`` is the number of state
    partitions. It defaults to the shuffle partition count and cannot change once the checkpoint exists.
    """
    deliveries = _get_timestamped_articles(frames).groupBy(*_DOCUMENT_COLUMNS)
    deliveries = deliveries.agg(
        F.count("*").alias("deliveries"),
        F.max("frame_id").alias("frame_id"),
        F.max("timestamp").alias("timestamp"),
    )
    entities_expr = f"flatten(transform(sort_array(hits.entity_text), text -> array_repeat({_ENTITY_STRUCT}, int(deliveries))))"

    def publish_batch(batch: DataFrame, step: WriteStep) -> None:
        if updates.has(step):
            # The batch is already published, but the replay must still be evaluated to update the state store.
            batch.count()
        else:
            updates.publish(_build_update_messages(batch, matcher, entities_expr), step)

    spark = frames.sparkSession
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": state_stores or get_shuffle_partitions(spark)},
    ):
        return for_each_batch(
            deliveries, publish_batch, checkpoint, live, output_mode="update"
        )


def start_bounded_speed_layer(
    frames: DataFrame,
    matcher: PhraseMatcher,
    updates: Topic,
    checkpoint: str,
    live: bool = False,
) -> StreamingQuery:
    """Publish one message per matching frame, listing that frame's hits by position. The query is stateless."""

    def publish_batch(articles: DataFrame, step: WriteStep) -> None:
        updates.publish(
            _build_update_messages(
                articles,
                matcher,
                f"transform(hits.entity_text, text -> {_ENTITY_STRUCT})",
            ),
            step,
        )

    return for_each_batch(
        _get_timestamped_articles(frames), publish_batch, checkpoint, live
    )


def read_updates(updates: Topic) -> DataFrame:
    """Read and deserialize all published messages, including their ``frame_id``."""
    update = evaluate_once(F.from_json(F.expr("string(msg_value)"), _UPDATE_SCHEMA))
    return (
        updates.read()
        .select("frame_id", update.alias("update"))
        .select("frame_id", "update.*")
    )


def get_latest_updates(updates: Topic) -> DataFrame:
    """Return the latest update for each document as ``pmid, title, abstract, extracted_entities, processed_at``."""
    return (
        read_updates(updates)
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(
            F.expr(
                "max_by(extracted_entities, struct(timestamp, size(extracted_entities))) AS extracted_entities"
            ),
            F.max("timestamp").alias("processed_at"),
        )
    )
