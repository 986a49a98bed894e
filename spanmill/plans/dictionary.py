"""Queries that match phrase dictionaries against the articles."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanmill.operators import lexicons
from spanmill.operators.annotator import build_annotator
from spanmill.operators.conflicts import to_mentions
from spanmill.operators.matching import (
    ENTITY_TYPE,
    PhraseMatcher,
    aggregate_dictionary_phrases,
)
from spanmill.operators.spans import article_texts
from spanmill.sources.storage import new_scratch_path
from spanmill.sources.tables import read_table, stream_table
from spanmill.streaming.runner import append_to_files


def _read_dictionary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dictionary_lines")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return article_texts(read_table(spark, data_dir, "articles", spread=True))


def load_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dictionary and deduplicate its lines by token sequence, ignoring case and whitespace."""
    return aggregate_dictionary_phrases(_read_dictionary_lines(spark, data_dir))


def match_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all case-insensitive dictionary matches in the articles, including nested and overlapping matches."""
    matches = PhraseMatcher.from_lines(_read_dictionary_lines(spark, data_dir)).hits(
        _read_texts(spark, data_dir), "text", "article_id"
    )
    return matches.withColumn("entity_type", F.lit(ENTITY_TYPE))


def longest_dictionary_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dictionary matches in the articles, resolving overlaps by keeping the longer match."""
    return lexicons.find_longest_matches(
        _read_texts(spark, data_dir),
        PhraseMatcher.from_lines(_read_dictionary_lines(spark, data_dir)),
    )


def dictionary_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each dictionary phrase in the articles, including phrases with no matches."""
    return lexicons.compute_dictionary_usage(
        _read_texts(spark, data_dir), _read_dictionary_lines(spark, data_dir)
    )


def dictionary_vs_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dictionary's per-class recall and overall precision against the gold annotations."""
    texts = article_texts(read_table(spark, data_dir, "articles"))
    mentions = to_mentions(read_table(spark, data_dir, "annotations"))
    return lexicons.compute_dictionary_recall(
        texts,
        mentions,
        PhraseMatcher.from_lines(_read_dictionary_lines(spark, data_dir)),
    )


def match_typed_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the articles using the phrases and entity classes from the labelled dataset."""
    return lexicons.match_typed_lexicon(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "labeled_docs")
    )


def link_entities_to_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each dictionary match to the most frequently annotated concept for its phrase."""
    annotations = read_table(spark, data_dir, "annotations")
    return lexicons.link_to_concepts(
        _read_texts(spark, data_dir),
        _read_dictionary_lines(spark, data_dir),
        annotations,
    )


def dictionary_gaps_from_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find model-predicted phrases missing from the dictionary, as candidates for its next edition."""
    texts = article_texts(read_table(spark, data_dir, "articles"))
    return lexicons.find_dictionary_gaps(
        read_table(spark, data_dir, "piece_logits"),
        texts,
        _read_dictionary_lines(spark, data_dir),
    )


def saved_annotator_batch_and_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one saved annotator in batch and streaming modes and return token counts and matches per article and mode."""
    scratch_dir = new_scratch_path(spark, "annotator")
    build_annotator(_read_dictionary_lines(spark, data_dir)).save(
        f"{scratch_dir}/model"
    )
    annotator = PipelineModel.load(f"{scratch_dir}/model")

    def annotate(articles: DataFrame, run_mode: str) -> DataFrame:
        return annotator.transform(articles).selectExpr(
            f"'{run_mode}' AS run_mode",
            "article_id",
            "size(tokens) AS token_count",
            "dictionary_entities",
        )

    batch_df = annotate(read_table(spark, data_dir, "articles", spread=True), "batch")
    stream_df = annotate(stream_table(spark, data_dir, "articles"), "stream")
    append_to_files(
        stream_df, f"{scratch_dir}/annotated", f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    return batch_df.union(
        spark.read.schema(batch_df.schema).parquet(f"{scratch_dir}/annotated")
    )
