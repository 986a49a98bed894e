"""Schemas, readers and writers for the standard Parquet tables."""

import logging
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spanmill.sources.storage import exists, move, get_size_bytes

logger = logging.getLogger(__name__)

_MATRIX_SCHEMA = "weight_id bigint, matrix string, row_no int, weights array<float>"
SCHEMAS = {
    "adapter_weights": _MATRIX_SCHEMA,
    "annotations": (
        "annotation_id bigint, article_id bigint, start_pos int, end_pos int, mention string, type_ids string, "
        "concept_id string"
    ),
    "articles": "article_id bigint, pmid string, title string, abstract string",
    "bio_sequences": "seq_id bigint, split_name string, tokens array<string>, ner_tags array<string>",
    "corpus_files": "file_id bigint, content string",
    "dictionary_lines": "phrase string, edition int",
    "documents": "doc_id bigint, text string",
    "encoder_weights": _MATRIX_SCHEMA,
    "feed_frames": (
        "frame_id bigint, topic string, partition_no int, sent_at timestamp, msg_key binary, msg_value binary"
    ),
    "labeled_docs": (
        "doc_no bigint, pmid string, text string, entities array<struct<text:string,type:string,start:int,end:int>>"
    ),
    "piece_logits": (
        "article_id bigint, epoch int, piece_no int, start_pos int, end_pos int, gold_label int, logits array<float>"
    ),
    "piece_vectors": "piece_id bigint, vector array<float>",
    "piece_vocab": "piece_id bigint, piece string",
    "trainer_log": (
        "run_id bigint, entry_no int, epoch double, loss double, eval_loss double, eval_f1 double, "
        "eval_accuracy double, eval_precision double, eval_recall double"
    ),
    "word_tags": "word string, pos_tag string",
}

# Below this many bytes per core, a table has too few row groups to keep every core busy.
_SPREAD_BELOW_BYTES = 4 << 20
# A backlog is processed in micro-batches of about this many bytes per core.
_BATCH_BYTES = 256 << 20
# Gzip is not splittable, so keep files small. Higher compression levels are much slower and save little space.
_GZIP_OPTIONS = {"maxRecordsPerFile": 10_000, "zlib.compress.level": "THREE"}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a standard table in a data folder."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def repartition_if_small(df: DataFrame, source_path: str, *keys: str) -> DataFrame:
    """Repartition across all cores if the source is too small to be split. Larger tables are never shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        get_size_bytes(df.sparkSession, source_path) < num_cores * _SPREAD_BELOW_BYTES
    )
    return df.repartition(num_cores, *keys) if is_small else df


def read_parquet(
    spark: SparkSession, path: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read Parquet with a standard table's schema; set ``spread`` to repartition small inputs for costly row work."""
    df = spark.read.schema(SCHEMAS[table_name]).parquet(path)
    return repartition_if_small(df, path, df.columns[0]) if spread else df


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read a standard table from a data folder."""
    return read_parquet(spark, get_table_path(data_dir, table_name), table_name, spread)


def create_local_table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a local relation from a few rows, avoiding the Python tasks that ``createDataFrame`` needs for a list."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def stream_files(
    spark: SparkSession, pattern: str, schema: str, bounded: bool = True
) -> DataFrame:
    """Stream the Parquet files matching a glob pattern, by default in micro-batches of bounded size."""
    options = (
        {"maxBytesPerTrigger": spark.sparkContext.defaultParallelism * _BATCH_BYTES}
        if bounded
        else {}
    )
    return spark.readStream.schema(schema).options(**options).parquet(pattern)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a standard table stored as a single file or a folder, with no ordering guarantee."""
    return stream_files(
        spark, get_table_path(data_dir, f"{{{table_name}}}"), SCHEMAS[table_name]
    )


def write_output(
    df: DataFrame,
    output_dir: str,
    name: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Write a job's output to ``output_dir/name`` and return a DataFrame over the written files.

    A rerun is staged and replaces the previous output only once complete; the previous output moves to ``_replaced``.
    """
    spark = df.sparkSession
    output_dir = output_dir.rstrip("/")
    path = f"{output_dir}/{name}"
    writer = df.write.format(file_format).partitionBy(*partition_by)
    if compression:
        writer = writer.options(
            compression=compression, **(_GZIP_OPTIONS if compression == "gzip" else {})
        )
    if exists(spark, path):
        run_id = f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        writer.save(f"{output_dir}/_incoming/{run_id}")
        move(spark, path, f"{output_dir}/_replaced/{run_id}")
        move(spark, f"{output_dir}/_incoming/{run_id}", path)
    else:
        writer.save(path)
    logger.info("wrote %s", path)
    return (
        spark.read.format(file_format).schema(df.schema).load(path).select(*df.columns)
    )
