"""Convert between entity spans and BIO tags. A *sequences* table has ``seq_id, split_name, tokens, ner_tags``."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanmill.functions.columns import collection_literal
from spanmill.functions.slices import sliced_udf
from spanmill.functions.tags import (
    OUTSIDE_TAG,
    base_class,
    chunks,
    count_orphan_inside_tags,
)
from spanmill.functions.tokens import TokenBatch, expand_runs, nest, unnest
from spanmill.operators.balance import MAX_LABELS, class_balance
from spanmill.operators.joins import collect_bounded
from spanmill.sources.storage import read_json, write_json


@dataclass(frozen=True)
class LabelSet:
    """BIO labels ordered by label id."""

    labels: Sequence[str]

    @classmethod
    def of_training_split(cls, sequences: DataFrame) -> "LabelSet":
        """Build a label set from the distinct tags in the train split, sorted by code point."""
        rows = collect_bounded(_train_tags(sequences).distinct(), MAX_LABELS, "labels")
        return cls(sorted(row.label for row in rows))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LabelSet":
        """Load a label set written by :meth:`save`."""
        return cls(read_json(spark, path)["labels"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the labels and the ``label2id`` and ``id2label`` mappings to a single JSON file."""
        write_json(
            spark,
            path,
            {
                "labels": self.labels,
                "label2id": self.label_to_id,
                "id2label": self.id_to_label,
            },
        )

    @property
    def label_to_id(self) -> dict[str, int]:
        return {label: label_id for label_id, label in enumerate(self.labels)}

    @property
    def id_to_label(self) -> dict[int, str]:
        return dict(enumerate(self.labels))

    def ids(self, tags: Column | str) -> Column:
        """Map an array of tags to label ids, with null for unknown tags."""
        id_map = collection_literal(self.label_to_id, "map<string,int>")
        return F.transform(tags, lambda tag: F.try_element_at(id_map, tag))

    def unseen(self, tags: Column | str) -> Column:
        """Return the distinct tags in an array that are not in the label set."""
        return F.array_except(tags, collection_literal(self.labels, "array<string>"))


def _find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if it is not found."""
    indices = np.searchsorted(sorted_array, values)
    return np.where(
        indices < np.searchsorted(sorted_array, values, side="right"), indices, -1
    )


def _tag_batch(texts: pa.Array, entity_lists: pa.Array) -> pa.Array:
    batch = TokenBatch(texts)
    entities, rows = unnest(entity_lists)
    starts, ends = (
        batch.origins[rows] + entities.field(name).fill_null(-1).to_numpy()
        for name in ("start", "end")
    )
    first_token = _find_sorted_indices(batch.starts, starts)
    last_token = _find_sorted_indices(batch.ends, ends)
    in_bounds = (starts >= batch.origins[rows]) & (ends < batch.origins[rows + 1])
    aligned = np.flatnonzero(
        in_bounds & (first_token >= 0) & (last_token >= first_token)
    )

    # Tag id 0 is O, and entity e uses 2e + 1 (B) and 2e + 2 (I), so the maximum id selects the last entity.
    token_indices, run_ids = expand_runs(first_token[aligned], last_token[aligned])
    tag_ids = np.zeros(len(batch.starts), np.int64)
    np.maximum.at(
        tag_ids,
        token_indices,
        2 * aligned[run_ids] + 1 + (token_indices > first_token[aligned][run_ids]),
    )
    prefixes = pa.array(["B", "I"] * len(entities), pa.string())
    entity_tags = pc.binary_join_element_wise(
        prefixes, entities.field("type").take(np.arange(len(prefixes)) // 2), "-"
    )
    tags = pa.concat_arrays([pa.array([OUTSIDE_TAG]), entity_tags]).take(tag_ids)
    list_arrays = [
        nest(values, batch.rows, batch.size) for values in (batch.tokens(), tags)
    ]
    return pa.StructArray.from_arrays(list_arrays, ["tokens", "ner_tags"])


def to_bio(documents: DataFrame) -> DataFrame:
    """Add ``tokens`` and ``ner_tags`` to documents with ``text`` and ``entities`` columns.

    Entities not aligned to token boundaries are ignored. Later entities overwrite earlier ones on overlapping tokens.
    """
    tag_udf = sliced_udf("struct<tokens:array<string>,ner_tags:array<string>>")(
        _tag_batch
    )
    return documents.withColumn("tagged", tag_udf("text", "entities")).select(
        *documents.columns, "tagged.*"
    )


def _train_tags(sequences: DataFrame) -> DataFrame:
    return sequences.filter("split_name = 'train'").selectExpr(
        "explode(ner_tags) AS label"
    )


def label_vocabulary(sequences: DataFrame) -> DataFrame:
    """Return each label in the train split with its id (in code-point order), base class and token count."""
    return (
        _train_tags(sequences)
        .groupBy("label")
        .count()
        .select(
            "label",
            F.expr("row_number() OVER (ORDER BY label) - 1 AS label_id"),
            base_class("label").alias("base_class"),
            F.expr("count AS token_count"),
        )
    )


def label_weight_vector(sequences: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each training label's loss weight: its class weight in ``documents``, defaulting to 1."""
    weights = class_balance(documents).selectExpr("entity_type AS base_class", "weight")
    weighted = label_vocabulary(sequences).join(weights, "base_class", "left")
    return weighted.selectExpr(
        "label", "label_id", "if(label = 'O', 1D, coalesce(weight, 1D)) AS weight"
    )


def validate_splits(sequences: DataFrame) -> DataFrame:
    """Report counts and data quality issues per split: empty sequences, orphan I- tags and tags unseen in train."""
    sequence_stats = sequences.select(
        "split_name",
        F.size("tokens").alias("length"),
        F.expr("size(array_remove(ner_tags, 'O'))").alias("tagged"),
        count_orphan_inside_tags("ner_tags").alias("strays"),
        LabelSet.of_training_split(sequences).unseen("ner_tags").alias("unseen"),
    ).selectExpr("* EXCEPT (unseen)", "posexplode_outer(unseen) AS (nth, unseen_tag)")
    first_row_filter = "FILTER (WHERE coalesce(nth, 0) = 0)"
    return sequence_stats.groupBy("split_name").agg(
        F.expr(f"count(*) {first_row_filter} AS sequence_count"),
        F.expr("count_if(length = 0) AS empty_sequences"),
        F.expr(f"sum(length) {first_row_filter} AS token_count"),
        F.expr(f"sum(tagged) {first_row_filter} AS entity_tokens"),
        F.expr(f"sum(strays) {first_row_filter} AS stray_inside_tags"),
        F.expr("sort_array(collect_set(unseen_tag)) AS unseen_tags"),
        F.expr("count_if(nth = 0) AS unseen_sequences"),
    )


def extract_chunks(sequences: DataFrame) -> DataFrame:
    """Return one row per chunk with ``seq_id, first_token, last_token, entity_class`` and its space-joined tokens."""
    chunks_expr = """transform(chunks, chunk -> struct(
        chunk.first AS first_token, chunk.last AS last_token, chunk.entity_class AS entity_class,
        array_join(slice(tokens, chunk.first + 1, chunk.last - chunk.first + 1), ' ') AS chunk_text))"""
    return sequences.withColumn("chunks", chunks("ner_tags")).selectExpr(
        "seq_id", f"inline({chunks_expr})"
    )
