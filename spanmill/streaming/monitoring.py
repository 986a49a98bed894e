"""Feed metrics aggregated by event time (``sent_at``).

Late frames are never dropped. Each micro-batch merges its counts into a persisted table, which updates past hours
and days without any streaming state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanmill.functions.columns import utc_date
from spanmill.functions.payloads import parse_json_object
from spanmill.operators.matching import PhraseMatcher
from spanmill.operators.ordering import add_preceding_max
from spanmill.sources.committed import KeyedTable, WriteStep
from spanmill.sources.storage import materialize
from spanmill.streaming.frames import parse_articles
from spanmill.streaming.runner import for_each_batch


class HourlyPhraseCounts:
    """Counts of hits and matching frames per UTC hour and phrase."""

    _SCHEMA = (
        "hour_start timestamp, phrase_key string, hit_count bigint, frame_count bigint"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, self._SCHEMA, ["hour_start", "phrase_key"], "sum({})".format
        )

    def start(
        self,
        frames: DataFrame,
        matcher: PhraseMatcher,
        checkpoint: str,
        live: bool = False,
    ) -> StreamingQuery:
        """Start a query that aggregates hit counts from a stream of frames."""
        increments_expr = """concat(
            transform(hits.phrase_key, key -> struct(key AS key, 1L AS hits, 0L AS frames)),
            transform(array_distinct(hits.phrase_key), key -> struct(key AS key, 0L AS hits, 1L AS frames)))"""

        def upsert_batch(articles: DataFrame, step: WriteStep) -> None:
            counts = matcher.annotate(articles, "raw_text").selectExpr(
                "hour_start",
                f"inline({increments_expr}) AS (phrase_key, hit_count, frame_count)",
            )
            self.table.upsert(self.table.merged(counts), step)

        hour_expr = "timestamp_seconds(floor(unix_seconds(sent_at) / 3600) * 3600) AS hour_start"
        return for_each_batch(
            parse_articles(frames).selectExpr(hour_expr, "raw_text"),
            upsert_batch,
            checkpoint,
            live,
        )

    def read(self) -> DataFrame:
        """Return the current hourly counts."""
        return self.table.read()


class FeedHealth:
    """Volume, null key, tombstone, malformed value and late frame metrics per topic, partition and UTC day.

    A frame is late if its ``sent_at`` is more than ``lateness`` behind that of any preceding frame in its partition.
    Each partition's frames must arrive in ``frame_id`` order across micro-batches, as they do from a broker.
    """

    _PARTITION = ("topic", "partition_no")
    _SCHEMA = (
        "topic string, partition_no int, sent_day date, frame_count bigint, unkeyed bigint, tombstones bigint, "
        "malformed bigint, late_frames bigint, value_bytes bigint, sent_at timestamp"
    )

    def __init__(self, spark: SparkSession, path: str, lateness: str = "1 hour"):
        self._lateness = lateness
        self.table = KeyedTable(
            spark,
            path,
            self._SCHEMA,
            [*self._PARTITION, "sent_day"],
            lambda column: "max(sent_at)" if column == "sent_at" else f"sum({column})",
        )

    def start(
        self, frames: DataFrame, checkpoint: str, live: bool = False
    ) -> StreamingQuery:
        """Start a query that aggregates health metrics from a stream of frames."""
        frame_metrics = frames.withColumn(
            "payload", parse_json_object("msg_value", [])
        ).selectExpr(
            *self._PARTITION,
            "frame_id",
            "sent_at",
            "1 AS frame_count",
            "int(msg_key IS NULL) AS unkeyed",
            "int(msg_value IS NULL) AS tombstones",
            "int(msg_value IS NOT NULL AND payload IS NULL) AS malformed",
            "coalesce(octet_length(msg_value), 0) AS value_bytes",
        )
        return for_each_batch(frame_metrics, self._add, checkpoint, live)

    def _add(self, frames: DataFrame, step: WriteStep) -> None:
        high_water_marks = (
            self.table.read()
            .groupBy(*self._PARTITION)
            .agg(F.max("sent_at").alias("stored_mark"))
        )
        is_late = f"coalesce(sent_at < greatest(batch_mark, stored_mark) - INTERVAL {self._lateness}, false)"
        frame_metrics = (
            add_preceding_max(
                materialize(frames),
                self._PARTITION,
                "frame_id",
                "sent_at",
                "batch_mark",
            )
            .join(high_water_marks, list(self._PARTITION), "left")
            .withColumns(
                {
                    "late_frames": F.expr(f"int({is_late})"),
                    "sent_day": utc_date("sent_at"),
                }
            )
        )
        self.table.upsert(self.table.merged(frame_metrics), step)

    def read(self) -> DataFrame:
        """Return the current health metrics."""
        return self.table.read().drop("sent_at")


def find_trending_phrases(
    frames: DataFrame, matcher: PhraseMatcher, top_n: int = 10
) -> DataFrame:
    """Return each UTC day's ``top_n`` phrases by day-over-day increase in frame count. Expects a batch DataFrame."""
    prev_day_window = "PARTITION BY phrase_key ORDER BY unix_date(sent_day) RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    return (
        matcher.annotate(parse_articles(frames), "raw_text")
        .select(
            utc_date("sent_at").alias("sent_day"),
            F.expr("explode(array_distinct(hits.phrase_key)) AS phrase_key"),
        )
        .groupBy("sent_day", "phrase_key")
        .agg(F.count("*").alias("frame_count"))
        .withColumn(
            "previous_count",
            F.expr(f"coalesce(sum(frame_count) OVER ({prev_day_window}), 0)"),
        )
        .withColumn("rise", F.expr("frame_count - previous_count"))
        .filter("rise > 0")
        .withColumn(
            "rank_no",
            F.expr(
                "row_number() OVER (PARTITION BY sent_day ORDER BY rise DESC, phrase_key)"
            ),
        )
        .filter(f"rank_no <= {top_n}")
        .select(
            "sent_day", "rank_no", "phrase_key", "frame_count", "previous_count", "rise"
        )
    )
