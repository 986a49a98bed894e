"""Tables that track the feed's documents across retries, updates and deletes.

Frames can arrive arbitrarily late, so a watermark cannot safely expire state. History is instead persisted in the
tables themselves, on the file system, and micro-batches write to them without reading them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanmill.operators.matching import HITS_TYPE, PhraseMatcher
from spanmill.sources.committed import KeyedTable, WriteStep, newest
from spanmill.streaming.frames import parse_articles
from spanmill.streaming.runner import for_each_batch


class DistinctDocuments:
    """Documents deduplicated on ``pmid, title, abstract``, with delivery counts. Hits are computed and written once.

    Each document is keyed by its SHA-256 digest, so the state store holds only those 32 bytes per document.
    """

    _SCHEMA = (
        "digest binary, first_frame_id bigint, pmid string, first_sent_at timestamp, deliveries bigint, "
        f"entity_count int, hits {HITS_TYPE}"
    )
    _MERGE = {
        "first_frame_id": "min(first_frame_id)",
        "pmid": "any_value(pmid)",
        "first_sent_at": "min(first_sent_at)",
        "deliveries": "sum(deliveries)",
        "entity_count": "max(entity_count)",
        "hits": "max_by(hits, entity_count)",
    }

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, self._SCHEMA, ["digest"], self._MERGE.get)

    def start(
        self,
        frames: DataFrame,
        matcher: PhraseMatcher,
        checkpoint: str,
        live: bool = False,
    ) -> StreamingQuery:
        """Start a query that counts deliveries and matches phrases in previously unseen documents."""

        def upsert_batch(batch: DataFrame, step: WriteStep) -> None:
            if self.table.manifest().has(step):
                # The batch is already committed, but the replay must still be evaluated to update the state store.
                batch.count()
                return
            documents = batch.groupBy("digest", "pmid").agg(
                F.min("frame_id").alias("first_frame_id"),
                F.min("sent_at").alias("first_sent_at"),
                F.count("frame_id").alias("deliveries"),
                F.max("raw_text").alias("new_text"),
            )
            self.table.upsert(
                matcher.annotate(documents, "new_text").withColumn(
                    "entity_count", F.size("hits")
                ),
                step,
            )

        digest = F.expr("unhex(sha2(to_json(array(pmid, title, abstract)), 256))")
        articles = (
            parse_articles(frames).filter("status = 'ok'").withColumn("digest", digest)
        )
        deliveries = articles.select("digest", "pmid", "frame_id", "sent_at")
        new_texts = articles.select("digest", "pmid", "raw_text").dropDuplicates(
            ["digest"]
        )
        return for_each_batch(
            deliveries.unionByName(new_texts, allowMissingColumns=True),
            upsert_batch,
            checkpoint,
            live,
        )

    def read(self) -> DataFrame:
        """Return the distinct documents with their delivery counts and ``hits``."""
        return self.table.read().drop("digest")


class CurrentEntities:
    """The latest record for each pmid, ordered by ``sent_at`` and then ``frame_id``. A tombstone deletes the record.

    Tombstones are retained as soft deletes so that a late-arriving older frame cannot restore the record.
    """

    _SCHEMA = (
        "pmid string, frame_id bigint, sent_at timestamp, title string, entity_count int, phrase_keys array<string>, "
        "withdrawn boolean"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, self._SCHEMA, ["pmid"], newest("sent_at", "frame_id")
        )

    def start(
        self,
        frames: DataFrame,
        matcher: PhraseMatcher,
        checkpoint: str,
        live: bool = False,
    ) -> StreamingQuery:
        """Start a query that upserts from a stream of frames, skipping malformed frames and null keys."""

        def upsert_batch(articles: DataFrame, step: WriteStep) -> None:
            latest = (
                articles.groupBy("pmid")
                .agg(F.max("frame").alias("frame"))
                .select("pmid", "frame.*")
            )
            updates = matcher.annotate(latest, "raw_text").selectExpr(
                "*",
                "size(hits) AS entity_count",
                "sort_array(array_distinct(hits.phrase_key)) AS phrase_keys",
            )
            self.table.upsert(updates, step)

        frame_expr = "struct(sent_at, frame_id, title, raw_text, status = 'tombstone' AS withdrawn) AS frame"
        articles = parse_articles(frames).filter(
            "status != 'malformed' AND pmid IS NOT NULL"
        )
        return for_each_batch(
            articles.selectExpr("pmid", frame_expr), upsert_batch, checkpoint, live
        )

    def read(self) -> DataFrame:
        """Return the latest record for each pmid, excluding soft-deleted records."""
        return self.table.read().filter("NOT withdrawn").drop("withdrawn")
