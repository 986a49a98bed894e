"""Serialization and parsing of the document feed's messages (frames).

All transformations are stateless and work on both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanmill.functions.columns import evaluate_once
from spanmill.functions.payloads import parse_json_object
from spanmill.functions.text import concat_text
from spanmill.operators.matching import PhraseMatcher
from spanmill.streaming.runner import append_to_files

ARTICLES_TOPIC = "articles"
RAW_TEXT_TOPIC = "raw_text"
UPDATES_TOPIC = "article_entities"
# JSON payload fields for each topic. All fields are strings.
PAYLOAD_FIELDS = {
    ARTICLES_TOPIC: ("pmid", "title", "abstract"),
    RAW_TEXT_TOPIC: ("doc_id", "text"),
}

_PARSED_SCHEMA = "frame_id bigint, pmid string, title string, abstract string, raw_text string, msg_value binary, status string"
_TOPIC_HITS_SCHEMA = "frame_id bigint, start_pos int, end_pos int, topic string, doc_ref string, entity_text string"


def to_json_value(*fields: str, keep_nulls: bool = False) -> Column:
    """Serialize the given fields to a JSON object column named ``msg_value``, with timestamps in UTC."""
    options = {"ignoreNullFields": str(not keep_nulls).lower(), "timeZone": "UTC"}
    return F.to_json(F.expr(f"struct({', '.join(fields)})"), options).alias("msg_value")


def build_article_messages(articles: DataFrame) -> DataFrame:
    """Build one message per article with a non-null pmid, keyed by pmid. Null fields are omitted from the payload."""
    return articles.filter("pmid IS NOT NULL").select(
        F.expr("article_id AS frame_id"),
        F.expr("pmid AS msg_key"),
        to_json_value(*PAYLOAD_FIELDS[ARTICLES_TOPIC]),
    )


def build_raw_text_messages(documents: DataFrame) -> DataFrame:
    """Build one message with a null key for each ``doc_id, text`` row."""
    value = to_json_value("string(doc_id) AS doc_id", "text", keep_nulls=True)
    return documents.select(
        F.expr("doc_id AS frame_id"), F.expr("string(NULL) AS msg_key"), value
    )


def parse_articles(frames: DataFrame) -> DataFrame:
    """Parse frames from the articles topic, adding ``pmid, status, title, abstract, raw_text``.

    ``pmid`` always comes from the message key, not the payload. ``status`` is ``tombstone`` for a null value, ``ok``
    for a single UTF-8 JSON object, and ``malformed`` otherwise. Invalid frames never fail the query.
    """
    status_expr = "CASE WHEN msg_value IS NULL THEN 'tombstone' WHEN payload IS NULL THEN 'malformed' ELSE 'ok' END"
    return (
        frames.filter(f"topic = '{ARTICLES_TOPIC}'")
        .withColumn(
            "payload",
            evaluate_once(
                parse_json_object("msg_value", PAYLOAD_FIELDS[ARTICLES_TOPIC])
            ),
        )
        .selectExpr(
            *frames.columns,
            "string(msg_key) AS pmid",
            f"{status_expr} AS status",
            "payload.title",
            "payload.abstract",
        )
        .withColumn("raw_text", concat_text("title", "abstract"))
    )


def start_parsing(
    frames: DataFrame, path: str, checkpoint: str, live: bool = False
) -> StreamingQuery:
    """Write parsed articles partitioned by status. ``status=malformed`` quarantines bad frames with their raw bytes."""
    raw_value = "if(status = 'malformed', msg_value, NULL) AS msg_value"
    parsed = parse_articles(frames).selectExpr(
        "frame_id", "pmid", "title", "abstract", "raw_text", raw_value, "status"
    )
    return append_to_files(parsed, path, checkpoint, ["status"], live)


def read_parsed(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`start_parsing`."""
    return spark.read.schema(_PARSED_SCHEMA).parquet(path)


def find_topic_hits(frames: DataFrame, matcher: PhraseMatcher) -> DataFrame:
    """Find hits in the articles and raw text topics. The topic alone determines the document ID and text fields."""
    fields = [
        field for topic_fields in PAYLOAD_FIELDS.values() for field in topic_fields
    ]
    is_article = F.expr(f"topic = '{ARTICLES_TOPIC}'")
    documents = (
        frames.filter(F.col("topic").isin(*PAYLOAD_FIELDS))
        .withColumn("payload", evaluate_once(parse_json_object("msg_value", fields)))
        .withColumn(
            "doc_ref",
            F.when(is_article, F.expr("string(msg_key)")).otherwise(
                F.col("payload.doc_id")
            ),
        )
    )
    text = F.when(
        is_article, concat_text("payload.title", "payload.abstract")
    ).otherwise(F.col("payload.text"))
    hits = matcher.hits(documents, text, "frame_id", "topic", "doc_ref")
    return hits.select(
        "frame_id", "start_pos", "end_pos", "topic", "doc_ref", "entity_text"
    )


def start_topic_hits(
    frames: DataFrame,
    matcher: PhraseMatcher,
    path: str,
    checkpoint: str,
    live: bool = False,
) -> StreamingQuery:
    """Start a query that appends the output of :func:`find_topic_hits` to a single table."""
    return append_to_files(
        find_topic_hits(frames, matcher), path, checkpoint, live=live
    )


def read_topic_hits(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`start_topic_hits`."""
    return spark.read.schema(_TOPIC_HITS_SCHEMA).parquet(path)
