"""Table readers, column expressions and sampling helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanmill.operators.joins import lookup_join
from spanmill.sources.tables import repartition_if_small, get_table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read all columns of a table. Set ``spread`` to repartition a small table before expensive per-row work."""
    path = get_table_path(data_dir, table_name)
    df = spark.read.parquet(path)
    return repartition_if_small(df, path, df.columns[0]) if spread else df


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def document_key() -> Column:
    """Build a join key from ``doc_id`` and a text hash, to distinguish different texts with duplicate or null ids."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("variant"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    name = unique_column_name(df, "fields")
    struct_df = df.withColumn(name, struct_col)
    return struct_df.withColumns(
        {f: F.col(name)[f] for f in struct_df.schema[name].dataType.names}
    ).drop(name)


def is_held_out() -> Column:
    """Flag the deterministic 20% holdout of ids excluded from all model training. Returns null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def sample_texts(
    docs: DataFrame, labelled_ids: DataFrame, size: int, priority: Column | None = None
) -> DataFrame:
    """Take the first ``size`` rows of ``labelled_ids`` by ``priority`` (default: an id hash) and join their ``text``.

    Sampling happens before the join to avoid shuffling text for unsampled rows.
    """
    sort_key = F.xxhash64("doc_id") if priority is None else priority
    sampled_ids = labelled_ids.orderBy(sort_key, *labelled_ids.columns).limit(size)
    return lookup_join(
        docs.select("doc_id", text_or_empty().alias("text")),
        sampled_ids.distinct(),
        "doc_id",
        "inner",
    )
