"""Streaming jobs that process annotations."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanmill.functions.classes import UNLINKED_CONCEPT, is_linked
from spanmill.functions.text import normalize_text
from spanmill.operators.conflicts import (
    MENTION_COLUMNS,
    get_majority_classes,
    drop_lower_precedence_classes,
    deduplicate_spans,
    resolve_text_classes,
    to_mentions,
)
from spanmill.operators.joins import SizedFrame, lookup_join, measure_size
from spanmill.operators.overlaps import flag_overlaps
from spanmill.sources.committed import CommittedTable, KeyedTable, WriteStep, newest
from spanmill.sources.storage import materialize
from spanmill.streaming.runner import for_each_batch


class ReconciledMentions:
    """An incrementally maintained mentions table that matches a full run of the corpus-wide rules after every batch.

    A text's resolved class can only increase in precedence, and a span's first annotation can only get earlier, so
    rows deleted by those two rules never reappear. All other rows are stored by article with their original class,
    their ``final_class`` and a ``kept`` flag from overlap resolution. Class counts per text and per concept summarize
    the rest of the corpus. Each batch therefore reads the rows of its own articles, looks up only the texts and
    concepts whose resolved class it may change, and writes only the changed rows.
    """

    _SCHEMA = (
        "annotation_id bigint, article_id bigint, start_pos int, end_pos int, mention string, entity_class string, "
        "concept_id string, kept boolean, final_class string, change string, version bigint"
    )
    _TALLY_SCHEMA = "key string, is_text boolean, entity_class string, rows bigint"

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark,
            f"{path}/rows",
            self._SCHEMA,
            ["article_id", "annotation_id"],
            newest("version"),
        )
        count_keys = ["key", "is_text", "entity_class"]
        self._tallies = KeyedTable(
            spark, f"{path}/tallies", self._TALLY_SCHEMA, count_keys, "sum({})".format
        )

    def start(
        self, annotations: DataFrame, checkpoint: str, live: bool = False
    ) -> StreamingQuery:
        """Start a streaming query that keeps the table up to date with incoming annotations."""
        return for_each_batch(to_mentions(annotations), self.add, checkpoint, live)

    def add(self, mentions: DataFrame, step: WriteStep | None = None) -> int:
        """Merge new mentions atomically and return the number of rows inserted, updated or deleted."""
        manifest = self.table.manifest()
        if manifest.has(step):
            return 0
        if manifest.parts:
            self._tally(next(reversed(manifest.parts)))
            changes = self._changes_by(mentions)
        else:
            retained = _survivors(mentions, resolve_text_classes(mentions))
            changes = _reconcile_mentions(
                retained, get_majority_classes(retained)
            ).withColumn("change", F.lit("insert"))
        return self.table.upsert(
            changes.withColumn("version", F.expr(f"{manifest.version}L")), step
        )

    def read(self) -> DataFrame:
        """Return the retained mentions with their final classes."""
        retained = self.table.read().filter("kept")
        return retained.withColumn("entity_class", F.col("final_class")).select(
            *MENTION_COLUMNS
        )

    def _tally(self, latest_part: str) -> None:
        """Idempotently apply the previous batch to the class counts.

        Counts are derived from committed rows, so a failure between the two writes loses no data.
        """
        changes = self.table.scan([latest_part])
        keys_sql = f"stack(2, mention, true, nullif(concept_id, '{UNLINKED_CONCEPT}'), false) AS (key, is_text)"
        deltas = changes.selectExpr(
            keys_sql,
            "entity_class",
            "decode(change, 'insert', 1L, 'delete', -1L, 0L) AS rows",
        )
        step = WriteStep("rows", changes.select("version").first()[0])
        self._tallies.upsert(
            self._tallies.merged(deltas).filter("key IS NOT NULL AND rows != 0"), step
        )

    def _rows(self, lookup_keys: DataFrame) -> DataFrame:
        return (
            self.table.matching(lookup_keys)
            .filter("change != 'delete'")
            .drop("change", "version")
        )

    def _changes_by(self, batch: DataFrame) -> DataFrame:
        batch_texts, batch_articles = _get_distinct_texts_and_articles(batch)
        stored_texts = self._tallies.matching(
            batch_texts.selectExpr("mention AS key")
        ).filter("is_text AND rows > 0")
        stored_texts = materialize(
            stored_texts.selectExpr("key AS mention", "entity_class")
        )
        text_classes = measure_size(
            resolve_text_classes(stored_texts.union(batch_texts))
        )
        superseded_texts = (
            stored_texts.join(text_classes.for_join(), "mention")
            .filter("winner != entity_class")
            .select("mention")
        )
        before = materialize(
            self._rows(
                self._rows(superseded_texts).select("article_id").union(batch_articles)
            )
        )
        retained = _survivors(_union_mentions(before, batch), text_classes)

        class_deltas = materialize(_count_class_changes(before, retained))
        leading_classes = materialize(self._leads(class_deltas))
        to_recount = leading_classes.filter("lead IS NULL")
        stable_majorities = leading_classes.filter("lead IS NOT NULL").drop("others")
        other_mentions = self._rows(
            to_recount.filter("others > 0").select("concept_id")
        )
        other_mentions = materialize(
            other_mentions.join(before, "annotation_id", "left_anti")
        )
        retained_counts = class_deltas.filter("come > 0").selectExpr(
            "concept_id", "entity_class", "come AS rows", "first_id"
        )
        new_majorities = get_majority_classes(
            other_mentions, retained_counts.join(to_recount, "concept_id", "left_semi")
        )
        majority_classes = measure_size(new_majorities.union(stable_majorities))

        relabelled = _with_final_class(
            other_mentions.withColumnRenamed("final_class", "old_class"),
            majority_classes,
        )
        updates = relabelled.filter("final_class != old_class").selectExpr(
            *before.columns, "'update' AS change"
        )
        return _compute_changes(
            before, _reconcile_mentions(retained, majority_classes)
        ).unionByName(updates)

    def _leads(self, class_deltas: DataFrame) -> DataFrame:
        """Find the stable majority class, if any, of each affected concept that has multiple classes.

        ``others`` counts the concept's rows not covered by ``class_deltas``. If there are any, ``lead`` is the class
        with the strictly highest count both before and after the batch. In all other cases it is null.
        """
        batch_counts = class_deltas.selectExpr(
            "concept_id", "entity_class", "0L AS stored", "gone", "come"
        )
        stored_counts = self._tallies.matching(
            batch_counts.selectExpr("concept_id AS key")
        ).filter("NOT is_text")

        def unique_top_class_sql(count_sql: str) -> str:
            sorted_counts = f"sort_array(collect_list({count_sql}), false)"
            return f"if(max({count_sql}) > coalesce(get({sorted_counts}, 1), 0), max_by(entity_class, {count_sql}), NULL)"

        return (
            batch_counts.union(
                stored_counts.selectExpr("key", "entity_class", "rows", "0L", "0L")
            )
            .groupBy("concept_id", "entity_class")
            .agg(
                F.expr("sum(stored) AS old"),
                F.expr("sum(stored - gone) AS others"),
                F.expr("sum(come) AS come"),
            )
            .groupBy("concept_id")
            .agg(
                F.expr(unique_top_class_sql("old")),
                F.expr(unique_top_class_sql("others + come")),
                F.sum("others"),
                F.count("*"),
            )
            .toDF("concept_id", "old_lead", "new_lead", "others", "classes")
            .filter("classes > 1")
            .selectExpr(
                "concept_id",
                "others",
                "if(others > 0 AND old_lead = new_lead, new_lead, NULL) AS lead",
            )
        )


def _get_distinct_texts_and_articles(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a batch's distinct ``mention, entity_class`` pairs and distinct ``article_id`` values in a single pass."""
    text_cols = ["mention", "entity_class"]
    article_cols = ["article_id"]
    keys = batch.groupingSets([text_cols, article_cols], *text_cols, *article_cols).agg(
        F.expr("grouping(mention) = 0 AS is_text")
    )
    keys = materialize(keys)
    return keys.filter("is_text").select(*text_cols), keys.filter("NOT is_text").select(
        *article_cols
    )


def _count_class_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count old rows (``gone``) and new rows (``come``) per concept and class, with the new rows' ``first_id``."""
    old_rows = before.selectExpr(
        "concept_id",
        "entity_class",
        "1L AS gone",
        "0L AS come",
        "NULL AS annotation_id",
    )
    new_rows = after.selectExpr(
        "concept_id", "entity_class", "0L", "1L", "annotation_id"
    )
    grouped = (
        old_rows.union(new_rows)
        .filter(is_linked())
        .groupBy("concept_id", "entity_class")
    )
    return grouped.agg(
        *map(
            F.expr,
            (
                "sum(gone) AS gone",
                "sum(come) AS come",
                "min(annotation_id) AS first_id",
            ),
        )
    )


def _with_final_class(
    mentions: DataFrame, majority_classes: DataFrame | SizedFrame
) -> DataFrame:
    joined = lookup_join(mentions, majority_classes, "concept_id", costly=True)
    return joined.withColumn(
        "final_class", F.coalesce("majority_class", "entity_class")
    ).drop("majority_class")


def _union_mentions(stored_mentions: DataFrame, new_mentions: DataFrame) -> DataFrame:
    return stored_mentions.select(*MENTION_COLUMNS).unionByName(new_mentions)


def _survivors(mentions: DataFrame, text_classes: DataFrame | SizedFrame) -> DataFrame:
    return materialize(
        deduplicate_spans(drop_lower_precedence_classes(mentions, text_classes))
    )


def _reconcile_mentions(
    retained: DataFrame, majority_classes: DataFrame | SizedFrame
) -> DataFrame:
    return _with_final_class(flag_overlaps(retained), majority_classes)


def _compute_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``before`` into ``after``. Deletes have a null ``kept``."""
    joined = after.join(
        before.selectExpr("annotation_id", "struct(*) AS old"), "annotation_id", "full"
    )
    return joined.filter(
        "NOT (kept <=> old.kept AND final_class <=> old.final_class)"
    ).selectExpr(
        *(f"coalesce({name}, old.{name}) AS {name}" for name in MENTION_COLUMNS),
        "kept",
        "final_class",
        "CASE WHEN kept IS NULL THEN 'delete' WHEN old IS NULL THEN 'insert' ELSE 'update' END AS change",
    )


class FrequentMentions:
    """Tracks a stream's most frequent mention texts in a fixed-size sketch, ignoring case and surrounding whitespace.

    With a threshold of ``min_share`` of all rows, every text at or above the threshold is listed, none below half
    of it is, and the error of each count is less than a quarter of the threshold.
    """

    def __init__(self, spark: SparkSession, path: str, min_share: float = 0.002):
        self._min_share = min_share
        self.table = CommittedTable(
            spark, path, "normal_text string, estimated_count bigint, total_rows bigint"
        )

    def start(
        self, annotations: DataFrame, checkpoint: str, live: bool = False
    ) -> StreamingQuery:
        """Start a streaming query that updates the sketch and overwrites the stored results after every batch."""
        # Spark's frequent-items sketch never underestimates; it overestimates by at most 3.5 / max_tracked of all rows.
        max_tracked = math.ceil(16 / self._min_share)
        top_k = math.ceil(2 / self._min_share)
        sketch = annotations.select(normalize_text("mention").alias("text")).selectExpr(
            f"approx_top_k(text, {top_k}, {max_tracked}) AS top",
            "count(*) AS total_rows",
        )

        def write_batch(batch: DataFrame, step: WriteStep) -> None:
            text_counts = batch.selectExpr(
                "inline(top) AS (normal_text, estimated_count)", "total_rows"
            )
            frequent_texts = text_counts.filter(
                f"estimated_count >= {0.75 * self._min_share}D * total_rows"
            )
            self.table.replace(self.table.manifest().parts, frequent_texts)

        return for_each_batch(
            sketch, write_batch, checkpoint, live, output_mode="complete"
        )

    def read(self) -> DataFrame:
        """Return the frequent texts as of the latest batch."""
        return self.table.read()
