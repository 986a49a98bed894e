"""Apply the cleaning rules in their required order: text conflicts, concept conflicts, overlaps, span boundaries."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanmill.functions.classes import DEFAULT_CLASS_RULES, ClassRules
from spanmill.operators.conflicts import (
    get_majority_classes,
    drop_lower_precedence_classes,
    deduplicate_spans,
    relabel_concepts,
    resolve_text_classes,
)
from spanmill.operators.joins import measure_size
from spanmill.operators.overlaps import SPAN_COLUMNS, resolve_overlaps
from spanmill.operators.spans import trim_and_flag_mentions
from spanmill.sources.storage import materialize

STAGES = ("mapped", "text_resolved", "concept_resolved", "overlaps_removed", "refined")


class ReconciliationStages:
    """Exposes the mentions after each corpus-wide rule, preserving the original class in ``marked_class``."""

    def __init__(self, mentions: DataFrame, rules: ClassRules = DEFAULT_CLASS_RULES):
        resolved_classes = measure_size(resolve_text_classes(mentions, rules))
        deduplicated = materialize(
            deduplicate_spans(
                drop_lower_precedence_classes(mentions, resolved_classes, rules)
            )
        )
        self._survivors = deduplicated.withColumn("marked_class", F.col("entity_class"))
        self._majorities = measure_size(get_majority_classes(deduplicated))
        self.text_conflicts, self.concept_conflicts = (
            resolved_classes.rows,
            self._majorities.rows,
        )

    def text_resolved(self) -> DataFrame:
        """Return the mentions with lower-precedence classes and duplicate spans removed."""
        return self._survivors

    def concept_resolved(self) -> DataFrame:
        """Return the text-resolved mentions relabelled with each concept's majority class."""
        return relabel_concepts(self._survivors, self._majorities)

    def overlaps_removed(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Return the mentions left after overlap resolution. Pass ``columns`` to prune the rest before shuffling."""
        columns = columns or self._survivors.columns
        needs_class = "entity_class" in columns
        required = {*SPAN_COLUMNS, *columns, *(["concept_id"] if needs_class else [])}
        resolved = resolve_overlaps(
            self._survivors.select(
                *(col for col in self._survivors.columns if col in required)
            )
        )
        if needs_class:
            # Overlap resolution does not depend on classes, so only the remaining rows need relabelling.
            resolved = relabel_concepts(resolved, self._majorities, costly=True)
        return resolved.select(*columns)


def extract_document_mentions(documents: DataFrame) -> DataFrame:
    """Extract mentions from parsed documents, treating each block as an article and deriving ids from its position."""
    return documents.selectExpr(
        "file_id", "block_no", "posexplode(entities) AS (line_no, entity)"
    ).selectExpr(
        "struct(file_id, block_no, line_no) AS annotation_id",
        "struct(file_id, block_no) AS article_id",
        "entity.start AS start_pos",
        "entity.end AS end_pos",
        "entity.text AS mention",
        "entity.type AS entity_class",
        "entity.concept_id",
    )


def extract_document_texts(documents: DataFrame) -> DataFrame:
    """Extract document texts keyed by the same ``article_id`` as :func:`extract_document_mentions`."""
    return documents.selectExpr("struct(file_id, block_no) AS article_id", "text")


def attach_entities(
    documents: DataFrame, mentions: DataFrame, **fields: str
) -> DataFrame:
    """Replace each document's ``entities`` with its mentions in text order; ``fields`` maps field names to columns."""
    fields_sql = ", ".join(f"{column} AS `{name}`" for name, column in fields.items())
    agg_sql = f"sort_array(collect_list(struct(start_pos, annotation_id.line_no, struct({fields_sql}) AS entity))).entity"
    entity_lists = mentions.groupBy("article_id.file_id", "article_id.block_no").agg(
        F.expr(agg_sql).alias("entities")
    )
    joined = documents.drop("entities").join(
        entity_lists, ["file_id", "block_no"], "left"
    )
    return joined.withColumn("entities", F.expr("coalesce(entities, array())"))


def build_cleaning_funnel(
    mentions: DataFrame, texts: DataFrame, trimmed_words: Collection[str]
) -> DataFrame:
    """Return one row per stage in :data:`STAGES` with its remaining, removed, changed and conflict counts."""
    stages = ReconciliationStages(mentions)
    flagged = trim_and_flag_mentions(
        stages.overlaps_removed(SPAN_COLUMNS), texts, trimmed_words
    )
    # Tag each row with the range of stages it counts towards, so each table is scanned only once.
    stage_rows = (
        mentions.selectExpr("article_id", "1 AS first", "1 AS last", "false AS changed")
        .union(
            stages.concept_resolved().selectExpr(
                "article_id", "2", "3", "entity_class != marked_class"
            )
        )
        .union(
            flagged.selectExpr(
                "article_id",
                "4",
                "if(drop_reason IS NULL, 5, 4)",
                "drop_reason IS NULL AND trimmed",
            )
        )
    )
    stage_numbers = range(1, len(STAGES) + 1)
    article_counts = stage_rows.groupBy("article_id").agg(
        *(
            F.expr(f"count_if({n} BETWEEN first AND last) AS left_{n}")
            for n in stage_numbers
        ),
        *(
            F.expr(f"count_if(changed AND last = {n}) AS changed_{n}")
            for n in stage_numbers
        ),
    )
    conflicts = {2: stages.text_conflicts, 3: stages.concept_conflicts}
    report_sql = ", ".join(
        f"""struct({n} AS stage_no, '{stage}' AS stage,
                   coalesce(sum(left_{n}), 0) AS mentions_left, count_if(left_{n} > 0) AS articles_left,
                   coalesce(sum(left_{max(n - 1, 1)} - left_{n}), 0) AS removed,
                   coalesce(sum(changed_{n}), 0) AS changed, {conflicts.get(n, 0)}L AS conflicts)"""
        for n, stage in zip(stage_numbers, STAGES)
    )
    return article_counts.selectExpr(f"inline(array({report_sql}))")
