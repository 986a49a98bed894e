"""The batch layer: archives every dictionary hit in the feed to Parquet, partitioned by processing date and entity type."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanmill.functions.columns import utc_date
from spanmill.operators.compaction import DEFAULT_FILE_BYTES, CompactionPlan
from spanmill.operators.matching import ENTITY_TYPE, PhraseMatcher
from spanmill.session import session_settings
from spanmill.sources.committed import FILE_COLUMNS, CommittedTable, WriteStep
from spanmill.streaming.frames import parse_articles
from spanmill.streaming.runner import append_to_files

_PARTITION_COLUMNS = ("date_part", "entity_type")
_COMPACTION = "compaction"
_ARCHIVE_SCHEMA = (
    "frame_id bigint, pmid string, title string, abstract string, "
    "entity struct<annotatorType:string,begin:int,end:int,result:string,metadata:map<string,string>>, "
    "entity_text string, processed_at timestamp, date_part string, entity_type string"
)
# A document's text is repeated in each of its hits. A Parquet dictionary page as large as a row group stores it once.
_PARQUET_SETTINGS = {
    "parquet.dictionary.page.size": 128 << 20,
    "parquet.column.statistics.enabled#abstract": False,
}


def append_by_date_and_type(
    entities: DataFrame, path: str, checkpoint: str, live: bool = False
) -> StreamingQuery:
    """Add ``processed_at`` and append the rows, partitioned by its UTC date (``date_part``) and ``entity_type``."""
    with_timestamp = entities.withColumn("processed_at", F.current_timestamp())
    with_date = with_timestamp.withColumn(
        "date_part", utc_date("processed_at").cast("string")
    )
    # The file sink reads these settings from the session at startup and ignores them as writer options.
    with session_settings(entities.sparkSession, _PARQUET_SETTINGS):
        return append_to_files(with_date, path, checkpoint, _PARTITION_COLUMNS, live)


def start_archive_layer(
    frames: DataFrame,
    matcher: PhraseMatcher,
    path: str,
    checkpoint: str,
    live: bool = False,
) -> StreamingQuery:
    """Append one row per hit per frame, with its document and its annotation struct, whose ``end`` is inclusive."""
    document_cols = ("frame_id", "pmid", "title", "abstract")
    annotation = f"""struct('chunk' AS annotatorType, start_pos AS begin, end_pos - 1 AS end, entity_text AS result,
                            map('entity', '{ENTITY_TYPE}', 'phrase', phrase_key) AS metadata)"""
    hits = matcher.hits(parse_articles(frames), "raw_text", *document_cols)
    entities = hits.selectExpr(
        *document_cols,
        f"{annotation} AS entity",
        "entity_text",
        f"'{ENTITY_TYPE}' AS entity_type",
    )
    return append_by_date_and_type(entities, path, checkpoint, live)


def _read_compacted_and_uncompacted(
    spark: SparkSession, path: str
) -> tuple[CommittedTable, DataFrame, DataFrame]:
    """Return the compacted table, its rows, and the stream's uncompacted rows for all later dates."""
    table = CommittedTable(
        spark, f"{path}/compacted", _ARCHIVE_SCHEMA, _PARTITION_COLUMNS
    )
    manifest = table.manifest()
    last_compacted_date = date.fromordinal(manifest.applied.get(_COMPACTION, 1))
    uncompacted = (
        spark.read.schema(_ARCHIVE_SCHEMA)
        .parquet(path)
        .filter(f"date_part > '{last_compacted_date}'")
    )
    return (
        table,
        table.scan(manifest.parts),
        uncompacted.selectExpr(*table.columns, *FILE_COLUMNS),
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows written by :func:`start_archive_layer`, using the compacted files where available."""
    table, compacted, uncompacted = _read_compacted_and_uncompacted(spark, path)
    return compacted.union(uncompacted).select(*table.columns)


def compact_archive(
    spark: SparkSession, path: str, target_file_bytes: int = DEFAULT_FILE_BYTES
) -> DataFrame:
    """Compact the archive's closed date partitions into fewer, larger files and return a summary per partition.

    A date is closed once the stream has written a later one, so this is safe while the stream is running, and each
    date is compacted only once. Readers switch over after the new files are verified; the old files are not deleted.
    """
    table, _, uncompacted = _read_compacted_and_uncompacted(spark, path)
    latest_date = uncompacted.selectExpr("max(date_part)").first()[0]
    plan = CompactionPlan(
        uncompacted.filter(F.col("date_part") < latest_date),
        _PARTITION_COLUMNS,
        "frame_id",
        target_file_bytes,
    )
    if plan.folders.rows:
        step = WriteStep(_COMPACTION, date.fromisoformat(latest_date).toordinal() - 1)
        with session_settings(spark, _PARQUET_SETTINGS):
            table.append(plan.arranged(), step, plan.verify)
    return plan.folders.frame.selectExpr(
        *_PARTITION_COLUMNS, "rows", "files AS files_before", "parts AS files_planned"
    )
