"""Queries that parse and clean annotated corpora."""

from pyspark.sql import DataFrame, SparkSession

from spanmill.functions.classes import TYPE_MAP, ClassRules
from spanmill.jobs import cleaning as jobs
from spanmill.jobs.result import log_metrics
from spanmill.operators import cleaning, conflicts, overlaps, spans
from spanmill.operators.joins import measure_size
from spanmill.sources import corpus
from spanmill.sources.storage import materialize, observe_metrics, new_scratch_path
from spanmill.sources.tables import read_table, get_table_path

# Adds three entity classes, gives symptoms the highest precedence and ignores case and surrounding whitespace.
CLINICAL_RULES = ClassRules(
    type_map=TYPE_MAP | {"T901": "ORGANISM", "T903": "POPULATION", "T904": "DEVICE"},
    precedence=("SYMPTOM", "DISEASE", "ORGANISM", "CHEMICAL", "DRUG", "GENE_PROTEIN"),
    normalize=True,
)


def _read_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return conflicts.to_mentions(read_table(spark, data_dir, "annotations"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spans.article_texts(read_table(spark, data_dir, "articles"))


def _read_function_words(spark: SparkSession, data_dir: str) -> list[str]:
    return spans.collect_function_words(read_table(spark, data_dir, "word_tags"))


def read_annotated_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the corpus files into documents with typed mentions, without any cleaning."""
    return corpus.parse_documents(
        corpus.read_blocks(spark, get_table_path(data_dir, "corpus_files"), "parquet")
    )


def corpus_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every skipped or partially parsed corpus line with its location and rejection reason."""
    source_path = get_table_path(data_dir, "corpus_files")
    return jobs.quarantine_rejects(
        spark, source_path, new_scratch_path(spark, "quarantine"), "parquet"
    ).rows


def clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the corpus by resolving conflicts and overlaps, refining span boundaries and dropping noisy mentions."""
    source_path = get_table_path(data_dir, "corpus_files")
    output_path = new_scratch_path(spark, "cleaned")
    return jobs.clean_corpus(
        spark,
        source_path,
        output_path,
        _read_function_words(spark, data_dir),
        "parquet",
    ).rows


def clean_corpus_no_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve conflicts and overlaps in the corpus, preserving the original span boundaries and concept ids."""
    source_path = get_table_path(data_dir, "corpus_files")
    output_path = new_scratch_path(spark, "cleaned")
    return jobs.clean_corpus(spark, source_path, output_path, None, "parquet").rows


def map_semantic_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each annotation's first semantic type id to its entity class."""
    classified = conflicts.classify(read_table(spark, data_dir, "annotations"))
    return classified.select("annotation_id", "first_type", "entity_class")


def ambiguous_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mention texts that have multiple classes, with the highest-precedence class for each."""
    return conflicts.find_ambiguous_texts(_read_mentions(spark, data_dir))


def normalized_text_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find class conflicts between mentions with the same text, ignoring case and surrounding whitespace."""
    return conflicts.find_normalized_text_conflicts(_read_mentions(spark, data_dir))


def dedup_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first annotation per span, with its class and concept, for corpora that only need deduplication."""
    return conflicts.deduplicate_spans(_read_mentions(spark, data_dir))


def resolve_text_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the annotations with the highest-precedence class for their text, then deduplicate by span."""
    mentions = _read_mentions(spark, data_dir)
    resolved_classes = measure_size(conflicts.resolve_text_classes(mentions))
    log_metrics("resolve text ambiguity", {"text_conflicts": resolved_classes.rows})
    return conflicts.deduplicate_spans(
        conflicts.drop_lower_precedence_classes(mentions, resolved_classes)
    )


def ambiguous_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the concepts that have multiple classes, with the majority class for each."""
    return conflicts.find_ambiguous_concepts(_read_mentions(spark, data_dir))


def enforce_concept_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel each annotation with its concept's majority class, keeping the original in ``old_class``."""
    mentions = _read_mentions(spark, data_dir).selectExpr(
        "annotation_id", "concept_id", "entity_class AS old_class", "entity_class"
    )
    majority_classes = measure_size(conflicts.get_majority_classes(mentions))
    log_metrics(
        "enforce concept consistency", {"concept_conflicts": majority_classes.rows}
    )
    return conflicts.relabel_concepts(mentions, majority_classes)


def reconcile_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternate text and concept reconciliation until no conflicts remain, and return each annotation's outcome."""
    return conflicts.reconcile_until_stable(_read_mentions(spark, data_dir))


def reconcile_with_custom_rules(
    spark: SparkSession, data_dir: str, rules: ClassRules = CLINICAL_RULES
) -> DataFrame:
    """Return the reconciled annotations and their classes using a custom type map, precedence and normalization."""
    stages = cleaning.ReconciliationStages(
        conflicts.to_mentions(read_table(spark, data_dir, "annotations"), rules), rules
    )
    log_metrics(
        "reconcile",
        {
            "text_conflicts": stages.text_conflicts,
            "concept_conflicts": stages.concept_conflicts,
        },
    )
    span_cols = ("annotation_id", "article_id", "start_pos", "end_pos", "mention")
    return stages.concept_resolved().selectExpr(
        *span_cols, "marked_class AS mapped_class", "entity_class", "concept_id"
    )


def resolve_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve overlapping annotations within each article by keeping the longer span."""
    return overlaps.resolve_overlaps(
        read_table(spark, data_dir, "annotations").drop("type_ids", "concept_id")
    )


def refine_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading function words and drop annotations that are not token-aligned, are too short or are stop words."""
    annotations = read_table(spark, data_dir, "annotations", spread=True).drop(
        "mention", "type_ids", "concept_id"
    )
    flagged = spans.trim_and_flag_mentions(
        annotations, _read_texts(spark, data_dir), _read_function_words(spark, data_dir)
    )
    flagged, drop_metrics = observe_metrics(flagged, **spans.count_drop_reasons())
    valid_mentions = materialize(
        flagged.filter("drop_reason IS NULL").drop("trimmed", "drop_reason")
    )
    log_metrics("refine mentions", drop_metrics.get)
    return valid_mentions


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many mentions each cleaning stage removes or changes and how many conflicts it resolves."""
    return cleaning.build_cleaning_funnel(
        _read_mentions(spark, data_dir),
        _read_texts(spark, data_dir),
        _read_function_words(spark, data_dir),
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw document into word and punctuation tokens with their offsets."""
    return spans.tokenize(
        read_table(spark, data_dir, "documents", spread=True), "doc_id"
    )


def align_mentions_to_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each annotation's token range, or the reason it could not be aligned."""
    return spans.align_to_tokens(
        read_table(spark, data_dir, "annotations", spread=True),
        _read_texts(spark, data_dir),
    )
