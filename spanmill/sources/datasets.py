"""Readers for labelled documents and tagged splits stored as JSON.

The ``json`` format has one record per line (JSON Lines); use it for large datasets. ``json-array`` has one array of
records per file and is not splittable. A malformed record or a file in the other format fails the read.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanmill.operators.ordering import rank_across_slices, rank_within_groups
from spanmill.sources.storage import exists, materialize, observe_metrics
from spanmill.sources.tables import read_parquet, repartition_if_small

SPLIT_NAMES = ("train", "validation", "test")
DOCUMENT_SCHEMA = "pmid string, text string, entities array<struct<text:string,type:string,start:int,end:int>>"
SEQUENCE_SCHEMA = "tokens array<string>, ner_tags array<string>"
_SOURCE_POSITION_COLUMNS = (
    "_metadata.file_path AS _file",
    "_metadata.file_block_start AS _split",
)


def read_json_records(
    spark: SparkSession, path: str, schema: str, file_format: str = "json"
) -> DataFrame:
    """Read a JSON file or folder, adding each record's source position as the columns ``_file`` and ``_split``."""
    if file_format == "json":
        return spark.read.json(
            path, schema, mode="FAILFAST", recursiveFileLookup=True
        ).selectExpr("*", *_SOURCE_POSITION_COLUMNS)
    if file_format != "json-array":
        raise ValueError(
            f"records are stored as 'json' or 'json-array', not as {file_format!r}"
        )
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    files = files.select(
        F.ltrim("value", F.lit("\ufeff \t\r\n")).alias("content"),
        *map(F.expr, _SOURCE_POSITION_COLUMNS),
    )
    # Require an array: parsing a JSON Lines file as one document would silently drop all records but the first.
    json_array = F.expr(
        "if(startswith(content, '[') OR content = '', content, raise_error(_file || ' holds no array'))"
    )
    records = F.from_json(json_array, f"array<struct<{schema}>>", {"mode": "FAILFAST"})
    return files.select(F.inline(records), "_file", "_split")


def _add_row_numbers(
    records: DataFrame, output_col: str, *order_cols: str
) -> DataFrame:
    """Number the records from 1, ordered by ``order_cols`` if populated and in file order otherwise.

    The records are materialized once, because re-reading JSON is slow.
    """
    observed, observation = observe_metrics(records, placed=F.count(order_cols[0]))
    materialized = materialize(
        observed.selectExpr("*", "monotonically_increasing_id() AS _record")
    )
    if observation.get["placed"]:
        numbered = rank_within_groups(
            materialized, [], [*order_cols, "_file", "_split", "_record"]
        )
    else:
        numbered = rank_across_slices(materialized, [], ["_file", "_split"], "_record")
    return numbered.selectExpr(
        f"rank_no AS {output_col}",
        *records.drop(*order_cols, "_file", "_split").columns,
    )


def read_documents(
    spark: SparkSession, path: str, file_format: str = "json"
) -> DataFrame:
    """Read a labelled dataset (``doc_no, pmid, text, entities``) from ``json``, ``json-array`` or ``parquet``."""
    if file_format == "parquet":
        return read_parquet(spark, path, "labeled_docs")
    records = read_json_records(
        spark, path, f"file_id bigint, block_no int, {DOCUMENT_SCHEMA}", file_format
    )
    return _add_row_numbers(records, "doc_no", "file_id", "block_no")


def read_raw_documents(
    spark: SparkSession, path: str, file_format: str = "json"
) -> DataFrame:
    """Read unlabelled documents (``doc_id`` as a string, ``text``) from ``json``, ``json-array`` or ``parquet``."""
    if file_format == "parquet":
        records = spark.read.parquet(path)
    else:
        records = read_json_records(
            spark, path, "doc_id string, text string", file_format
        )
    return repartition_if_small(
        records.selectExpr("string(doc_id)", "text"), path, "doc_id"
    )


def require_aligned(sequences: DataFrame) -> DataFrame:
    """Add a lazy assertion that fails the query if a sequence's tokens or tags are null or differ in length."""
    message_sql = """format_string('sequence %d of split %s has %d tokens but %d tags',
                               seq_id, split_name, array_size(tokens), array_size(ner_tags))"""
    return sequences.filter(
        f"assert_true(array_size(tokens) = array_size(ner_tags), {message_sql}) IS NULL"
    )


def read_splits(
    spark: SparkSession, paths: Mapping[str, str], file_format: str = "json"
) -> DataFrame:
    """Read one JSON path per split name into a single DataFrame: ``seq_id, split_name, tokens, ner_tags``."""
    splits = []
    for name, path in paths.items():
        if name not in SPLIT_NAMES:
            raise ValueError(
                f"unknown split {name!r}; expected one of {', '.join(SPLIT_NAMES)}"
            )
        if not exists(spark, path):
            raise FileNotFoundError(f"the {name} split is missing: {path}")
        records = read_json_records(
            spark, path, f"doc_no bigint, {SEQUENCE_SCHEMA}", file_format
        )
        splits.append(records.selectExpr(f"'{name}' AS split_name", "*"))
    return require_aligned(
        _add_row_numbers(reduce(DataFrame.unionByName, splits), "seq_id", "doc_no")
    )


def read_sequences(
    spark: SparkSession, source: str | Mapping[str, str], spread: bool = False
) -> DataFrame:
    """Read tagged splits from JSON paths keyed by split name, a prepared training set folder, or Parquet."""
    if not isinstance(source, str):
        return read_splits(spark, source)
    if exists(spark, f"{source}/labels.json"):
        paths = {name: f"{source}/tagged/split_name={name}" for name in SPLIT_NAMES}
        return read_splits(
            spark,
            {
                name: path
                for name, path in paths.items()
                if name == "train" or exists(spark, path)
            },
        )
    return require_aligned(read_parquet(spark, source, "bio_sequences", spread))
