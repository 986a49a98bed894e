"""Detect and resolve entity class conflicts between mentions across a corpus.

The operators here and in the neighbouring modules work on a *mentions* table: ``annotation_id, article_id,
start_pos, end_pos, mention, entity_class, concept_id``. ``annotation_id`` is unique and defines the corpus order
used to break ties; both ids may be of any orderable type.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanmill.functions.classes import (
    DEFAULT_CLASS_RULES,
    ClassRules,
    first_type,
    is_linked,
)
from spanmill.functions.columns import most_frequent
from spanmill.functions.text import normalize_text
from spanmill.operators.joins import SizedFrame, lookup_join
from spanmill.sources.storage import materialize

MENTION_COLUMNS = (
    "annotation_id",
    "article_id",
    "start_pos",
    "end_pos",
    "mention",
    "entity_class",
    "concept_id",
)
_SPAN_KEY = ("article_id", "start_pos", "end_pos", "mention")


def classify(
    annotations: DataFrame, rules: ClassRules = DEFAULT_CLASS_RULES
) -> DataFrame:
    """Add ``first_type`` and the ``entity_class`` derived from it. Subsequent type ids are ignored."""
    typed = annotations.withColumn("first_type", first_type("type_ids"))
    return typed.withColumn("entity_class", rules.class_of("first_type"))


def to_mentions(
    annotations: DataFrame, rules: ClassRules = DEFAULT_CLASS_RULES
) -> DataFrame:
    """Convert raw annotations to a mentions table."""
    return classify(annotations, rules).select(*MENTION_COLUMNS)


def resolve_text_classes(
    mentions: DataFrame, rules: ClassRules = DEFAULT_CLASS_RULES
) -> DataFrame:
    """Return ``mention, winner`` for texts with multiple classes, where ``winner`` is the highest-precedence class."""
    text_classes = mentions.select(
        rules.text().alias("mention"), "entity_class"
    ).distinct()
    text_stats = text_classes.groupBy("mention").agg(
        F.min(rules.rank()).alias("best"), F.count("*").alias("classes")
    )
    return text_stats.filter("classes > 1").selectExpr(
        "mention", "best.entity_class AS winner"
    )


def drop_lower_precedence_classes(
    mentions: DataFrame,
    resolved_classes: DataFrame | SizedFrame,
    rules: ClassRules = DEFAULT_CLASS_RULES,
) -> DataFrame:
    """Drop, rather than relabel, mentions whose class differs from the one chosen by :func:`resolve_text_classes`."""
    joined = lookup_join(
        mentions.withColumns({"as_written": F.col("mention"), "mention": rules.text()}),
        resolved_classes,
        "mention",
    )
    filtered = joined.filter("winner IS NULL OR winner = entity_class")
    return filtered.withColumn("mention", F.col("as_written")).select(*mentions.columns)


def deduplicate_spans(mentions: DataFrame) -> DataFrame:
    """Deduplicate mentions by article, offsets and text, keeping the lowest ``annotation_id``."""
    value_columns = ", ".join(
        name for name in mentions.columns if name not in ("annotation_id", *_SPAN_KEY)
    )
    deduplicated = mentions.groupBy(*_SPAN_KEY).agg(
        F.expr(f"min(struct(annotation_id, {value_columns}))").alias("first")
    )
    return deduplicated.select(*_SPAN_KEY, "first.*").select(*mentions.columns)


def find_ambiguous_texts(
    mentions: DataFrame, rules: ClassRules = DEFAULT_CLASS_RULES
) -> DataFrame:
    """Return texts with multiple classes, with the ranked classes, chosen class, and kept and dropped row counts."""
    ranked_count = F.struct(rules.rank().alias("rank"), "count")
    return (
        mentions.groupBy(rules.text().alias("mention"), "entity_class")
        .count()
        .groupBy("mention")
        .agg(
            F.sort_array(F.collect_list(ranked_count)).alias("tallies"),
            F.sum("count").alias("rows"),
        )
        .filter("size(tallies) > 1")
        .selectExpr(
            "mention",
            "tallies.rank.entity_class AS classes",
            "classes[0] AS winner",
            "tallies[0].count AS winning_rows",
            "rows - winning_rows AS losing_rows",
        )
    )


def find_normalized_text_conflicts(
    mentions: DataFrame, rules: ClassRules = DEFAULT_CLASS_RULES
) -> DataFrame:
    """Find class conflicts among texts that are equal after normalizing case and surrounding whitespace.

    ``hidden`` is true if no individual spelling has a conflict.
    """
    spellings = mentions.groupBy("mention", "entity_class").count().groupBy("mention")
    spellings = spellings.agg(
        F.sum("count").alias("rows"), F.collect_list(rules.rank()).alias("ranks")
    )
    text_stats = spellings.groupBy(normalize_text("mention").alias("normal_text")).agg(
        F.sum("rows").alias("annotation_count"),
        F.expr("int(count(*)) AS spellings"),
        F.expr("array_distinct(flatten(collect_set(ranks))) AS ranks"),
        F.expr("every(size(ranks) = 1) AS hidden"),
    )
    return text_stats.filter("size(ranks) > 1").selectExpr(
        "normal_text",
        "annotation_count",
        "spellings",
        "size(ranks) AS class_count",
        "array_min(ranks).entity_class AS winner",
        "hidden",
    )


def _count_concept_classes(
    mentions: DataFrame, precomputed_counts: DataFrame | None
) -> DataFrame:
    counts = mentions.selectExpr(
        "concept_id", "entity_class", "1L AS rows", "annotation_id AS first_id"
    )
    counts = (
        counts if precomputed_counts is None else counts.unionByName(precomputed_counts)
    )
    grouped = counts.filter(is_linked()).groupBy("concept_id", "entity_class")
    return grouped.agg(F.sum("rows").alias("rows"), F.min("first_id").alias("first_id"))


def find_ambiguous_concepts(
    mentions: DataFrame, precomputed_counts: DataFrame | None = None
) -> DataFrame:
    """Return concepts with multiple classes and their majority class, breaking ties by first occurrence.

    ``precomputed_counts`` adds pre-aggregated mentions with the columns ``concept_id, entity_class, rows, first_id``.
    """
    concept_stats = (
        _count_concept_classes(mentions, precomputed_counts)
        .groupBy("concept_id")
        .agg(
            F.expr("int(count(*))").alias("class_count"),
            F.sum("rows").alias("annotation_count"),
            most_frequent("entity_class", "rows", "first_id").alias("majority_class"),
            F.max("rows").alias("majority_count"),
            F.expr("get(sort_array(collect_list(rows), false), 1) = max(rows)").alias(
                "tied"
            ),
        )
    )
    return concept_stats.filter("class_count > 1")


def get_majority_classes(
    mentions: DataFrame, precomputed_counts: DataFrame | None = None
) -> DataFrame:
    """Return ``concept_id, majority_class`` for concepts with multiple classes; see :func:`find_ambiguous_concepts`."""
    return find_ambiguous_concepts(mentions, precomputed_counts).select(
        "concept_id", "majority_class"
    )


def relabel_concepts(
    mentions: DataFrame, majority_classes: DataFrame | SizedFrame, costly: bool = False
) -> DataFrame:
    """Relabel the mentions of each concept returned by :func:`get_majority_classes` with its majority class."""
    joined = lookup_join(mentions, majority_classes, "concept_id", costly=costly)
    return joined.withColumn(
        "entity_class", F.coalesce("majority_class", "entity_class")
    ).select(*mentions.columns)


def reconcile_until_stable(mentions: DataFrame) -> DataFrame:
    """Return each mention's final class and ``removed_in_round`` once conflict resolution converges.

    This is equivalent to alternately resolving text and concept conflicts, but needs no loop. The first pass leaves
    every concept with one class, and dropping rows cannot undo that, so nothing is relabelled again. The second pass
    drops the lower-precedence mentions in conflicts created by the relabelling, and a third would be a no-op.
    """
    deduplicated = materialize(
        deduplicate_spans(
            drop_lower_precedence_classes(mentions, resolve_text_classes(mentions))
        )
    )
    relabelled = relabel_concepts(deduplicated, get_majority_classes(deduplicated))
    outcomes = lookup_join(
        relabelled, resolve_text_classes(relabelled), "mention"
    ).selectExpr(
        "annotation_id",
        "entity_class AS final_class",
        "winner != entity_class AS loses",
    )
    return mentions.join(outcomes, "annotation_id", "left").selectExpr(
        "annotation_id",
        "coalesce(final_class, entity_class) AS entity_class",
        "CASE WHEN final_class IS NULL THEN 1 WHEN loses THEN 2 END AS removed_in_round",
    )
