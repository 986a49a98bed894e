"""Class counts and loss weights of a labelled dataset (``doc_no, entities``)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanmill.functions.columns import round_half_even
from spanmill.functions.text import normalize_text
from spanmill.operators.joins import collect_bounded

# A tagger has one output per label, so label sets are small. Exceeding this limit indicates bad data.
MAX_LABELS = 10_000


def class_balance(documents: DataFrame) -> DataFrame:
    """Return each entity type's count, rank by count (ties: first seen) and weight (total count / type count)."""
    entities = documents.selectExpr(
        "doc_no", "posexplode(entities.type) AS (position, entity_type)"
    )
    # Encode (doc_no, position) as one decimal, since min() over a struct would force a sort-based aggregate.
    counts = entities.groupBy("entity_type").agg(
        F.count("*").alias("example_count"),
        F.expr("min(doc_no * 4294967296BD + position)").alias("first_seen"),
    )
    # Unpartitioned windows are safe here because there is only one row per type.
    ranked = counts.selectExpr(
        "entity_type",
        "row_number() OVER (ORDER BY example_count DESC, first_seen) AS rank_no",
        "example_count",
        "concat(sum(example_count) OVER (), ' / ', example_count) AS calculation",
        "sum(example_count) OVER () / example_count AS weight",
    )
    return ranked.withColumn("weight_2dp", round_half_even("weight", 2))


def class_weights(
    documents: DataFrame, only: Sequence[str] | None = None
) -> dict[str, float]:
    """Return :func:`class_balance` weights by type. ``only`` selects a subset and allows any number of other types."""
    entity_type = (
        F.col("type")
        if only is None
        else F.when(F.col("type").isin(*only), F.col("type"))
    )
    counts = (
        documents.selectExpr("explode(entities.type) AS type")
        .groupBy(entity_type)
        .count()
    )
    counts = dict(collect_bounded(counts, MAX_LABELS, "entity types"))
    total = sum(counts.values())
    return {name: total / count for name, count in counts.items() if name is not None}


def label_weights(labels: Sequence[str], weights: Mapping[str, float]) -> list[float]:
    """Return the class weight of each BIO label, defaulting to 1 for ``O`` and for classes without a weight."""
    return [1.0 if label == "O" else weights.get(label[2:], 1.0) for label in labels]


def top_mentions(documents: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the most frequent entity texts per type, ignoring case and surrounding whitespace; break ties by text."""
    entities = documents.selectExpr("doc_no", "inline(entities)").select(
        "doc_no",
        F.col("type").alias("entity_type"),
        normalize_text("text").alias("normal_text"),
    )
    entities = entities.filter("normal_text != ''")
    text_counts = entities.groupBy("entity_type", "normal_text").agg(
        F.count("*").alias("mention_count"),
        F.count_distinct("doc_no").alias("doc_count"),
    )
    # Filter on rank directly after the window so each task shuffles only its local top rows per type.
    rank_window = Window.partitionBy("entity_type").orderBy(
        F.desc("mention_count"), "normal_text"
    )
    top_texts = text_counts.withColumn(
        "rank_no", F.row_number().over(rank_window)
    ).filter(f"rank_no <= {top_n}")
    return top_texts.join(
        entities.groupBy("entity_type").count(), "entity_type"
    ).selectExpr(
        "entity_type",
        "rank_no",
        "normal_text",
        "mention_count",
        "doc_count",
        "mention_count / count AS share",
    )
