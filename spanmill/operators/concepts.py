"""Tables and reports about the concepts and semantic types of a mentions table."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from spanmill.functions.classes import FALLBACK_CLASS, DEFAULT_CLASS_RULES, is_linked
from spanmill.functions.columns import most_frequent
from spanmill.functions.text import normalize_text
from spanmill.operators.conflicts import classify
from spanmill.operators.joins import lookup_join, tiled_join
from spanmill.operators.ordering import rank_within_groups
from spanmill.sources.storage import materialize

# 2^14 registers give a standard error of 0.8% with 16 KiB HyperLogLog sketches.
_SKETCH_BITS = 14


def group_by_facets(df: DataFrame, key: str, *facets: str) -> GroupedData:
    """Create one ``(key, facet)`` grouping set per facet, so the aggregations share one scan and one shuffle."""
    return df.groupingSets([[key, facet] for facet in facets], key, *facets)


def _count_by_concept(mentions: DataFrame, *facets: str) -> DataFrame:
    grouped = group_by_facets(mentions.filter(is_linked()), "concept_id", *facets)
    return grouped.agg(
        F.count("*").alias("rows"), F.min("annotation_id").alias("first_id")
    )


def build_unmapped_type_report(annotations: DataFrame) -> DataFrame:
    """Report the first type ids that fall back to MISC; ``rescuable`` counts rows where a later type id is mapped."""
    has_mapped_id = F.exists(
        F.split("type_ids", ","),
        lambda type_id: DEFAULT_CLASS_RULES.class_of(type_id) != FALLBACK_CLASS,
    )
    unmapped = (
        classify(annotations)
        .filter(f"entity_class = '{FALLBACK_CLASS}'")
        .withColumns(
            {
                "first_type": F.expr("coalesce(first_type, '')"),
                "has_mapped_id": has_mapped_id,
            }
        )
    )
    facet_counts = group_by_facets(unmapped, "first_type", "mention", "article_id").agg(
        F.count("*").alias("rows"),
        F.min("annotation_id").alias("first_id"),
        F.count_if("has_mapped_id").alias("rescuable"),
    )
    type_stats = facet_counts.groupBy("first_type").agg(
        F.expr("sum(rows) FILTER (WHERE article_id IS NOT NULL)").alias(
            "annotation_count"
        ),
        F.count("article_id").alias("article_count"),
        F.expr("sum(rescuable) FILTER (WHERE article_id IS NOT NULL)").alias(
            "rescuable"
        ),
        most_frequent("mention", "rows", "first_id").alias("top_mention"),
    )
    share = F.col("annotation_count") / annotations.selectExpr("count(*)").scalar()
    return type_stats.select(
        "first_type",
        "annotation_count",
        "article_count",
        share.alias("share"),
        "rescuable",
        "top_mention",
    )


def build_concept_lexicon(mentions: DataFrame) -> DataFrame:
    """Return each concept's most frequent name and class (ties: first seen), distinct names and occurrence counts."""
    normalized_name = F.nullif(normalize_text("mention"), F.lit(""))
    return (
        _count_by_concept(mentions, "mention", "entity_class", "article_id")
        .groupBy("concept_id")
        .agg(
            most_frequent("mention", "rows", "first_id").alias("preferred_name"),
            most_frequent("entity_class", "rows", "first_id").alias("entity_class"),
            F.sort_array(F.collect_set(normalized_name)).alias("names"),
            F.expr("sum(rows) FILTER (WHERE entity_class IS NOT NULL)").alias(
                "annotation_count"
            ),
            F.count("article_id").alias("article_count"),
        )
    )


def build_concept_article_index(
    annotations: DataFrame, articles: DataFrame
) -> DataFrame:
    """Build an inverted index of each concept's articles, ranked by number of distinct mention offsets, then by id."""
    postings = (
        annotations.filter(is_linked())
        .groupBy("concept_id", "article_id")
        .agg(F.expr("sort_array(collect_set(start_pos))").alias("starts"))
        .join(articles.select("article_id", "pmid"), "article_id")
        .withColumn("mention_count", F.size("starts"))
    )
    ranked = rank_within_groups(
        postings, ["concept_id"], [F.desc("mention_count"), "article_id"]
    )
    return ranked.selectExpr(
        "concept_id",
        "article_id",
        "pmid",
        "starts",
        "mention_count",
        "rank_no",
        "group_size AS article_count",
    )


def compute_drug_disease_cooccurrence(mentions: DataFrame) -> DataFrame:
    """Return the drug-disease pairs that co-occur in an article, with the lift of each pair.

    The output requires enumerating every pair, so duplicates and other classes are filtered out before the join,
    and the pairs from a very long article are spread across tasks to limit skew.
    """
    facet_counts = materialize(
        _count_by_concept(mentions, "entity_class", "article_id")
    )
    memberships = facet_counts.filter("article_id IS NOT NULL").select(
        "article_id", "concept_id"
    )
    concepts = facet_counts.groupBy("concept_id").agg(
        most_frequent("entity_class", "rows", "first_id").alias("entity_class"),
        F.count("article_id").alias("articles"),
    )
    classified = lookup_join(
        memberships,
        concepts.filter("entity_class IN ('DRUG', 'DISEASE')"),
        "concept_id",
        "inner",
    )
    drugs, diseases = (
        classified.filter(f"entity_class = '{class_name.upper()}'").selectExpr(
            "article_id",
            f"concept_id AS {class_name}_id",
            f"articles AS {class_name}_articles",
        )
        for class_name in ("drug", "disease")
    )
    total_articles = memberships.selectExpr("count(DISTINCT article_id)").scalar()
    lift = (
        F.expr("double(both_articles)")
        * total_articles
        / F.expr("double(drug_articles) * disease_articles")
    )
    return (
        tiled_join(drugs, diseases, "article_id")
        .groupBy("drug_id", "disease_id", "drug_articles", "disease_articles")
        .agg(F.count("*").alias("both_articles"))
        .select(
            "drug_id",
            "disease_id",
            "both_articles",
            "drug_articles",
            "disease_articles",
            lift.alias("lift"),
        )
    )


def approx_distinct_by_class(mentions: DataFrame) -> DataFrame:
    """Estimate distinct texts, concepts and articles per class; the ``ALL`` row merges the per-class HLL sketches."""
    sketch_inputs = {
        "distinct_mentions": F.xxhash64("mention"),
        "distinct_concepts": F.when(is_linked(), F.xxhash64("concept_id")),
        "distinct_articles": F.col("article_id"),
    }
    sketches = mentions.groupBy("entity_class").agg(
        F.count("*").alias("annotation_count"),
        *(
            F.hll_sketch_agg(column, _SKETCH_BITS).alias(name)
            for name, column in sketch_inputs.items()
        ),
    )
    overall = sketches.selectExpr(
        "'ALL'",
        "coalesce(sum(annotation_count), 0)",
        *(f"hll_union_agg({name}, true)" for name in sketch_inputs),
    )
    return sketches.union(overall).selectExpr(
        "entity_class",
        "annotation_count",
        *(f"hll_sketch_estimate({name}) AS {name}" for name in sketch_inputs),
    )
