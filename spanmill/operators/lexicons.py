"""Apply, evaluate and extend phrase dictionaries. *Texts* is a table of ``article_id, text``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanmill.functions.classes import class_to_bitmask, bitmask_to_classes, is_linked
from spanmill.functions.columns import most_frequent, safe_divide
from spanmill.functions.text import phrase_key
from spanmill.operators.concepts import group_by_facets
from spanmill.operators.decoding import entity_text, latest_entities
from spanmill.operators.joins import lookup_join, measure_size
from spanmill.operators.matching import HITS_TYPE, PhraseMatcher, add_phrase_keys
from spanmill.operators.overlaps import keep_longest_spans


def find_longest_matches(texts: DataFrame, matcher: PhraseMatcher) -> DataFrame:
    """Return dictionary hits, resolving overlaps by keeping the longer span."""
    longest_hits = matcher.annotate(texts, "text").select(
        "article_id", keep_longest_spans(F.col("hits"), HITS_TYPE).alias("hits")
    )
    # Use inline_outer so that Spark does not infer a size filter, which would compute the array twice.
    return longest_hits.select("article_id", F.inline_outer("hits")).filter(
        "start_pos IS NOT NULL"
    )


def compute_dictionary_usage(texts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the hit count, article count and most frequent spelling of each phrase, including unmatched phrases.

    Ties between spellings are broken by ascending sort order.
    """
    hits = PhraseMatcher.from_lines(dictionary).hits(texts, "text", "article_id")
    usage = (
        group_by_facets(hits, "phrase_key", "entity_text", "article_id")
        .count()
        .unionByName(
            add_phrase_keys(dictionary).select("phrase_key"), allowMissingColumns=True
        )
    )
    return usage.groupBy("phrase_key").agg(
        F.expr(
            "coalesce(sum(count) FILTER (WHERE entity_text IS NOT NULL), 0) AS hit_count"
        ),
        F.count("article_id").alias("article_count"),
        most_frequent("entity_text", "count", "entity_text").alias("common_form"),
    )


def compute_dictionary_recall(
    texts: DataFrame, mentions: DataFrame, matcher: PhraseMatcher
) -> DataFrame:
    """Compute span recall per class over the annotated articles, plus overall recall and precision under ``ALL``."""
    span_key = ["article_id", "start_pos", "end_pos"]
    annotated_texts = texts.join(
        mentions.select("article_id").distinct(), "article_id", "left_semi"
    )
    gold_spans = mentions.select(
        *span_key, class_to_bitmask().alias("class_bits"), F.lit(False).alias("is_hit")
    )
    hit_spans = matcher.hits(annotated_texts, "text", "article_id").selectExpr(
        *span_key, "0", "true"
    )
    span_counts = (
        gold_spans.union(hit_spans)
        .groupBy(*span_key)
        .agg(
            F.bit_or("class_bits").alias("class_bits"),
            F.bool_or("is_hit").alias("is_hit"),
        )
        .groupBy("article_id", "class_bits", "is_hit")
        .count()
        .join(texts.select("article_id"), "article_id", "left_semi")
        .groupBy("class_bits", "is_hit")
        .agg(F.sum("count").alias("spans"))
    )
    class_counts = (
        span_counts.union(texts.sparkSession.sql("SELECT 0, false, 0L"))
        .withColumn(
            "entity_class",
            F.explode(F.array_append(bitmask_to_classes("class_bits"), "ALL")),
        )
        .groupBy("entity_class")
        .agg(
            F.expr("sum(if(class_bits > 0, spans, 0)) AS gold_spans"),
            F.expr("sum(if(class_bits > 0 AND is_hit, spans, 0)) AS found_spans"),
            F.expr(
                "if(entity_class = 'ALL', sum(if(is_hit, spans, 0)), NULL) AS hit_count"
            ),
        )
    )
    return class_counts.select(
        "entity_class",
        "gold_spans",
        "found_spans",
        safe_divide("found_spans", "gold_spans").alias("recall"),
        "hit_count",
        F.when(F.isnotnull("hit_count"), safe_divide("found_spans", "hit_count")).alias(
            "precision"
        ),
    )


def count_labelled_phrases(documents: DataFrame) -> DataFrame:
    """Return ``phrase_key, type, count`` for a labelled dataset's entities that contain at least one token."""
    grouped = documents.selectExpr("inline(entities)").groupBy(
        phrase_key("text").alias("phrase_key"), "type"
    )
    return grouped.count().filter("phrase_key != ''")


def match_typed_lexicon(texts: DataFrame, documents: DataFrame) -> DataFrame:
    """Match a labelled dataset's phrases in ``texts`` and label each hit with its phrase's most frequent type.

    Ties between types are broken by ascending sort order.
    """
    lexicon = measure_size(
        count_labelled_phrases(documents)
        .groupBy("phrase_key")
        .agg(
            most_frequent("type", "count", "type").alias("entity_class"),
            F.max("count").alias("support"),
        )
    )
    candidates = PhraseMatcher(lexicon).candidates(texts, "text", "article_id")
    typed_hits = lookup_join(candidates, lexicon, "phrase_key", "inner", costly=True)
    return typed_hits.select(*candidates.columns, "entity_class", "support")


def link_to_concepts(
    texts: DataFrame, dictionary: DataFrame, annotations: DataFrame
) -> DataFrame:
    """Link each hit to its phrase's most frequently annotated concept, breaking ties by first occurrence.

    ``share`` is the fraction of the phrase's linked annotations that have that concept.
    """
    concept_counts = (
        annotations.filter(is_linked())
        .groupBy("mention", "concept_id")
        .agg(F.count("*").alias("rows"), F.min("annotation_id").alias("first_id"))
        .groupBy(phrase_key("mention").alias("phrase_key"), "concept_id")
        .agg(F.sum("rows").alias("rows"), F.min("first_id").alias("first_id"))
    )
    links = concept_counts.groupBy("phrase_key").agg(
        most_frequent("concept_id", "rows", "first_id").alias("concept_id"),
        F.expr("int(count(*)) AS candidates"),
        F.expr("max(rows) / sum(rows) AS share"),
    )
    # Only dictionary phrases can match, so filter to them to keep the lookup table no larger than the dictionary.
    links = links.join(add_phrase_keys(dictionary), "phrase_key", "left_semi")
    hits = (
        PhraseMatcher.from_lines(dictionary)
        .hits(texts, "text", "article_id")
        .drop("entity_text")
    )
    return lookup_join(hits, links, "phrase_key", costly=True).selectExpr(
        *hits.columns, "concept_id", "coalesce(candidates, 0) AS candidates", "share"
    )


def find_dictionary_gaps(
    pieces: DataFrame, texts: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Return the phrases in a model's latest predictions that are missing from the dictionary, by class."""
    keyed_entities = F.transform(
        "entities",
        lambda entity: entity.withField("phrase_key", phrase_key(entity_text(entity))),
    )
    predicted_phrases = (
        latest_entities(pieces, texts)
        .select("article_id", F.inline(keyed_entities))
        .filter("phrase_key != ''")
        .groupBy("phrase_key", "entity_class")
        .agg(
            F.count("*").alias("entity_count"),
            F.count_distinct("article_id").alias("article_count"),
            F.avg("score").alias("mean_score"),
        )
    )
    return predicted_phrases.join(
        add_phrase_keys(dictionary), "phrase_key", "left_anti"
    )
