"""Queries about the concepts and semantic types in the annotations."""

from pyspark.sql import DataFrame, SparkSession

from spanmill.operators import centrality, concepts, synonyms
from spanmill.operators.conflicts import to_mentions
from spanmill.sources.storage import new_scratch_path
from spanmill.sources.tables import read_table, write_output


def unmapped_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the semantic type IDs that default to MISC, to help extend the type mapping."""
    return concepts.build_unmapped_type_report(
        read_table(spark, data_dir, "annotations")
    )


def approx_distinct_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct text, concept and article counts per entity class and overall."""
    return concepts.approx_distinct_by_class(
        to_mentions(read_table(spark, data_dir, "annotations"))
    )


def concept_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of each concept's preferred name, synonyms, class and frequency."""
    lexicon = concepts.build_concept_lexicon(
        to_mentions(read_table(spark, data_dir, "annotations"))
    )
    return write_output(lexicon, new_scratch_path(spark, "concepts"), "lexicon")


def concept_article_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an inverted index from concepts to ranked articles, sorted so lookups skip most row groups."""
    index = concepts.build_concept_article_index(
        read_table(spark, data_dir, "annotations"),
        read_table(spark, data_dir, "articles"),
    )
    return write_output(
        index.sortWithinPartitions("concept_id", "rank_no"),
        new_scratch_path(spark, "concepts"),
        "index",
    )


def drug_disease_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute article-level co-occurrence counts and lift for drug-disease pairs."""
    return concepts.compute_drug_disease_cooccurrence(
        to_mentions(read_table(spark, data_dir, "annotations"))
    )


def synonym_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of concepts that share names, to identify duplicate and ambiguous concepts."""
    return synonyms.find_synonym_groups(read_table(spark, data_dir, "annotations"))


def concept_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each concept in the co-occurrence graph."""
    return centrality.compute_concept_centrality(
        read_table(spark, data_dir, "annotations")
    )
