"""Serving layer: phrase totals from the archive for past days and from the speed layer for the current day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanmill.functions.columns import utc_date
from spanmill.operators.matching import PhraseMatcher
from spanmill.sources.committed import CommittedTable, WriteStep
from spanmill.sources.storage import materialize
from spanmill.streaming.day_archive import FRAME_COLUMNS, DayArchive
from spanmill.streaming.frames import parse_articles
from spanmill.streaming.runner import for_each_batch

_RECENT_SCHEMA = "frame_id bigint, pmid string, sent_at timestamp, phrase_keys array<string>, sent_day date"


class ServingView:
    """Archive and speed tables under one base path, written by one query that reads and matches each frame once."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.archive = DayArchive(spark, f"{base_path}/archive")
        self.recent = CommittedTable(
            spark, f"{base_path}/speed", _RECENT_SCHEMA, ["sent_day"]
        )

    def start(
        self,
        frames: DataFrame,
        matcher: PhraseMatcher,
        checkpoint: str,
        live: bool = False,
    ) -> StreamingQuery:
        """Start a query that populates the archive and the speed table from a stream of frames."""

        def write_batch(articles: DataFrame, step: WriteStep) -> None:
            annotated = matcher.annotate(articles, "raw_text").drop("raw_text")
            annotated = materialize(
                annotated.withColumn("sent_day", utc_date("sent_at"))
            )
            self.archive.add_hits(
                annotated.selectExpr(*FRAME_COLUMNS, "inline(hits)"), step
            )
            # Only a batch's latest day can be the current day. Keep frames without hits, as they advance the cutoff.
            latest_day_df = annotated.filter(
                F.col("sent_day") == annotated.selectExpr("max(sent_day)").scalar()
            )
            self.recent.append(
                latest_day_df.withColumn("phrase_keys", F.col("hits.phrase_key")), step
            )

        return for_each_batch(
            parse_articles(frames).select(*FRAME_COLUMNS, "raw_text"),
            write_batch,
            checkpoint,
            live,
        )

    def read(self) -> DataFrame:
        """Return each phrase's hits per table (without double counting), distinct pmid count and latest send time."""
        # Read the speed table first. The archive is written first, so reading it second covers all data to the cutoff.
        recent = self.recent.read()
        cutoff_day = F.lit(recent.selectExpr("max(sent_day)").first()[0]).cast("date")
        historical = self.archive.read().filter(F.col("sent_day") < cutoff_day)
        hits = historical.selectExpr(
            "phrase_key", "pmid", "sent_at", "false AS is_recent"
        ).union(
            recent.filter(F.col("sent_day") == cutoff_day).selectExpr(
                "explode(phrase_keys)", "pmid", "sent_at", "true"
            )
        )
        return hits.groupBy("phrase_key").agg(
            F.expr("count_if(NOT is_recent) AS archive_hits"),
            F.expr("count_if(is_recent) AS recent_hits"),
            F.expr("count(*) AS total_hits"),
            F.expr("count(DISTINCT pmid) AS pmid_count"),
            F.expr("max(sent_at) AS last_sent_at"),
        )
