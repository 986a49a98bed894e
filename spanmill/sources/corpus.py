"""Readers and parsers for annotated corpus files.

Blocks are separated by an empty line. A block has the lines ``pmid|t|title`` and ``pmid|a|abstract``, then one line
per mention with six tab-separated fields: pmid, start, end, text, semantic type ids and concept id. Both readers
return the same *blocks* schema (``file_id, block_no, block``), which is the input to the parsers.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanmill.functions.classes import DEFAULT_CLASS_RULES, ClassRules, first_type
from spanmill.functions.text import article_text, strip
from spanmill.operators.ordering import rank_across_slices
from spanmill.sources.storage import materialize
from spanmill.sources.tables import read_parquet, repartition_if_small

REJECT_REASONS = (
    "short_block",
    "no_title_marker",
    "no_abstract_marker",
    "field_count",
    "bad_offset",
)
_OFFSET = r"r'\A *[+-]?[0-9]{1,9} *\z'"


def split_blocks(files: DataFrame) -> DataFrame:
    """Split whole files (``file_id, content``) into stripped blocks, numbered from 0 within each file."""
    raw_blocks = F.split(F.regexp_replace("content", r"\r\n?", "\n"), "\n\n")
    blocks = F.array_remove(F.transform(raw_blocks, strip), "")
    return files.select("file_id", F.posexplode(blocks).alias("block_no", "block"))


def read_text_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read blocks from UTF-8 text files of any size; ``file_id`` numbers the non-empty files by name, from 1.

    Files are read line by line, because a two-newline record separator duplicates a block when an input split ends
    in a run of blank lines. The lines of each split are grouped into fragments; the fragment before the split's
    first empty line belongs to the last block started in an earlier split.
    """
    lines = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line_no",
        "value",
    )
    running_gap_count = F.expr("count_if(value = '')").over(
        Window.partitionBy("file", "split").orderBy("line_no")
    )
    fragments = materialize(
        lines.withColumn("gap", running_gap_count)
        .groupBy("file", "split", "gap")
        .agg(_concat_lines("line_no").alias("value"))
    )

    # These windows process only one row per input split.
    preceding_splits = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_open_block = F.max(F.expr("if(gap > 0, struct(split, gap), NULL)")).over(
        preceding_splits
    )
    splits = fragments.groupBy("file", "split").agg(F.max("gap").alias("gap"))
    splits = splits.select(
        "file",
        "split",
        last_open_block.alias("open"),
        F.dense_rank().over(Window.orderBy("file")).alias("file_id"),
    )

    blocks = (
        fragments.join(splits, ["file", "split"])
        .selectExpr(
            "bigint(file_id) AS file_id",
            "if(gap > 0, split, coalesce(open.split, 0)) AS home",
            "if(gap > 0, gap, coalesce(open.gap, 0)) AS gap",
            "split",
            "value",
        )
        .repartition("file_id", "home")
        .groupBy("file_id", "home", "gap")
        .agg(strip(_concat_lines("split")).alias("block"))
        .filter("block != ''")
        .withColumn(
            "position",
            F.row_number().over(Window.partitionBy("file_id", "home").orderBy("gap")),
        )
    )
    numbered = rank_across_slices(
        materialize(blocks), ["file_id"], ["home"], "position"
    )
    return numbered.selectExpr("file_id", "int(rank_no - 1) AS block_no", "block")


def _concat_lines(order_col: str):
    return F.expr(
        rf"array_join(sort_array(collect_list(struct({order_col}, value))).value, '\n')"
    )


def read_blocks(spark: SparkSession, path: str, file_format: str = "text") -> DataFrame:
    """Read the blocks of a corpus stored as ``text`` files or as a ``parquet`` table of whole files."""
    if file_format == "text":
        return read_text_blocks(spark, path)
    if file_format == "parquet":
        return repartition_if_small(
            split_blocks(read_parquet(spark, path, "corpus_files")),
            path,
            "file_id",
            "block_no",
        )
    raise ValueError(
        f"a corpus is stored as 'text' or 'parquet', not as {file_format!r}"
    )


def _mention_reject_reason_sql(fields: str) -> str:
    """Build a SQL expression for the reject reason of a mention line's fields, which is null if they are valid."""
    return f"""CASE WHEN size({fields}) != 6 THEN 'field_count'
                    WHEN NOT ({fields}[1] RLIKE {_OFFSET} AND {fields}[2] RLIKE {_OFFSET}) THEN 'bad_offset' END"""


def parse_documents(
    blocks: DataFrame, rules: ClassRules = DEFAULT_CLASS_RULES
) -> DataFrame:
    """Parse each block of at least two lines into one row: ``file_id, block_no, pmid, text, entities``.

    Malformed mention lines are skipped (see :func:`find_rejected_lines`). Offsets are not validated against the text.
    """
    mention_fields = F.expr(
        rf"""filter(transform(slice(lines, 3, size(lines)), line -> split(line, '\t')),
                    fields -> {_mention_reject_reason_sql("fields")} IS NULL)"""
    )
    entities = F.transform(
        mention_fields,
        lambda fields: F.struct(
            fields[1].cast("int").alias("start"),
            fields[2].cast("int").alias("end"),
            fields[3].alias("text"),
            rules.class_of(first_type(fields[4])).alias("type"),
            fields[5].alias("concept_id"),
        ),
    )
    title = F.expr(r"get(split(lines[0], r'\|t\|', 2), 1)")
    abstract = F.expr(r"get(split(lines[1], r'\|a\|', 2), 1)")
    return (
        blocks.filter(r"contains(block, '\n')")
        .withColumn("lines", F.split("block", "\n"))
        .select(
            "file_id",
            "block_no",
            F.expr("substring_index(lines[0], '|t|', 1)").alias("pmid"),
            article_text(title, abstract).alias("text"),
            entities.alias("entities"),
        )
    )


def find_rejected_lines(blocks: DataFrame) -> DataFrame:
    """Return the lines that :func:`parse_documents` skips or only partly parses, with the first matching reason."""
    lines = blocks.withColumn("alone", F.expr(r"NOT contains(block, '\n')")).selectExpr(
        "file_id",
        "block_no",
        "alone",
        r"posexplode(split(block, '\n')) AS (line_no, line)",
    )
    fields_sql = r"split(line, '\t')"
    reason_sql = f"""
        CASE WHEN alone THEN 'short_block'
             WHEN line_no = 0 THEN if(contains(line, '|t|'), NULL, 'no_title_marker')
             WHEN line_no = 1 THEN if(contains(line, '|a|'), NULL, 'no_abstract_marker')
             ELSE {_mention_reject_reason_sql(fields_sql)} END"""
    checked_lines = lines.selectExpr(
        "file_id", "block_no", "line_no", f"{reason_sql} AS reason", "line"
    )
    return checked_lines.filter("reason IS NOT NULL")
