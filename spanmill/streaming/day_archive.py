"""Archive of dictionary hits partitioned by send date, with support for backfills and compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanmill.functions.columns import utc_date
from spanmill.operators.compaction import DEFAULT_FILE_BYTES, CompactionPlan
from spanmill.operators.joins import lookup_join, measure_size
from spanmill.operators.matching import ENTITY_TYPE, PhraseMatcher, add_phrase_keys
from spanmill.sources.committed import CommittedTable, WriteStep
from spanmill.streaming.frames import parse_articles
from spanmill.streaming.runner import for_each_batch

FRAME_COLUMNS = ("frame_id", "pmid", "sent_at")
_PARTITION_COLUMNS = ("sent_day", "entity_type")
_SCHEMA = (
    "frame_id bigint, pmid string, sent_at timestamp, start_pos int, end_pos int, entity_text string, "
    "phrase_key string, sent_day date, entity_type string"
)


class DayArchive:
    """Parquet table with one row per hit per frame, partitioned by ``sent_day`` (UTC) and ``entity_type``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = CommittedTable(spark, path, _SCHEMA, _PARTITION_COLUMNS)

    def read(self) -> DataFrame:
        """Return all archived hits."""
        return self.table.read()

    def add_hits(self, hits: DataFrame, step: WriteStep | None = None) -> int:
        """Append hits atomically and return the row count. ``hits`` must include :data:`FRAME_COLUMNS`."""
        archive_df = hits.withColumns(
            {"sent_day": utc_date("sent_at"), "entity_type": F.lit(ENTITY_TYPE)}
        )
        # Rebalance so that a low-volume day is written as one file and a high-volume day is split across tasks.
        return self.table.append(archive_df.hint("rebalance", "sent_day"), step)

    def add_frames(
        self, frames: DataFrame, matcher: PhraseMatcher, step: WriteStep | None = None
    ) -> int:
        """Match phrases in a batch of feed frames and append the hits."""
        return self.add_hits(
            matcher.hits(parse_articles(frames), "raw_text", *FRAME_COLUMNS), step
        )

    def start(
        self,
        frames: DataFrame,
        matcher: PhraseMatcher,
        checkpoint: str,
        live: bool = False,
    ) -> StreamingQuery:
        """Start a query that appends the hits from a stream of frames exactly once."""
        return for_each_batch(
            frames,
            lambda batch, step: self.add_frames(batch, matcher, step),
            checkpoint,
            live,
        )

    def backfill(
        self, frames: DataFrame, old_dictionary: DataFrame, new_dictionary: DataFrame
    ) -> int:
        """Append hits for phrases in ``new_dictionary`` but not in ``old_dictionary``, and return the row count.

        Only the new phrases are matched, and existing files are not modified. Hits that are already archived are
        skipped, so the backfill is idempotent.
        """
        new_phrases = measure_size(
            _select_phrase_keys(new_dictionary).subtract(
                _select_phrase_keys(old_dictionary)
            )
        )
        hits = PhraseMatcher(new_phrases).hits(
            parse_articles(frames), "raw_text", *FRAME_COLUMNS
        )
        existing_hits = lookup_join(self.read(), new_phrases, "phrase_key", "left_semi")
        return self.add_hits(
            hits.join(existing_hits, ["frame_id", "start_pos", "end_pos"], "left_anti")
        )

    def backfill_report(self, old_dictionary: DataFrame) -> DataFrame:
        """Return daily hit counts for old and new phrases, and the number of frames containing a new phrase."""
        old_phrases = measure_size(
            _select_phrase_keys(old_dictionary)
            .distinct()
            .withColumn("old", F.lit(True))
        )
        return (
            lookup_join(self.read(), old_phrases, "phrase_key")
            .groupBy("sent_day")
            .agg(
                F.expr("count(old) AS hits_before"),
                F.expr("count_if(old IS NULL) AS hits_added"),
                F.expr("count(*) AS hits_after"),
                F.expr("count(DISTINCT if(old, NULL, frame_id)) AS frames_gaining"),
            )
        )

    def compact(self, target_file_bytes: int = DEFAULT_FILE_BYTES) -> DataFrame:
        """Compact partitions with too many files for their size, and return before/after stats for all partitions.

        Readers switch to the new files only after they have been verified against the old ones. The old files are
        retained for active readers, and files appended concurrently by a running stream are preserved.
        """
        parts = self.table.manifest().parts
        files = (
            self.table.scan(parts)
            .select(*_PARTITION_COLUMNS, "_file", "_file_bytes")
            .distinct()
            .groupBy(*_PARTITION_COLUMNS)
        )
        before = measure_size(
            files.agg(
                F.expr("int(count(*)) AS files_before"),
                F.expr("sum(_file_bytes) AS bytes"),
            )
        )
        fragmented = before.frame.filter(
            f"files_before > ceil(bytes / {target_file_bytes})"
        ).select(*_PARTITION_COLUMNS)
        partition_dirs = {
            f"sent_day={day}/entity_type={entity_type}"
            for day, entity_type in fragmented.collect()
        }
        if to_compact := [
            part for part in parts if part.partition("/")[2] in partition_dirs
        ]:
            compaction = CompactionPlan(
                self.table.scan(to_compact),
                _PARTITION_COLUMNS,
                "frame_id",
                target_file_bytes,
            )
            self.table.replace(to_compact, compaction.arranged(), compaction.verify)

        after = self.table.scan(self.table.manifest().parts).groupBy(
            *_PARTITION_COLUMNS
        )
        after = after.agg(
            F.expr("count(*) AS hit_count"),
            F.expr("count(DISTINCT frame_id) AS frame_count"),
            F.expr("count(DISTINCT phrase_key) AS phrase_count"),
            F.expr("int(count(DISTINCT _file)) AS files_after"),
        )
        return lookup_join(after, before, _PARTITION_COLUMNS).select(
            *after.columns[:-1], "files_before", "files_after"
        )


def _select_phrase_keys(dictionary: DataFrame) -> DataFrame:
    return add_phrase_keys(dictionary).select("phrase_key")
