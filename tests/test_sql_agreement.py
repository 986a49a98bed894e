"""Check that every query expressible in SQL returns the same rows as its reference SQL statement."""

import pytest

from spanmill.plans import (
    cleaning,
    cleaning_sql,
    concepts,
    concepts_sql,
    datasets,
    datasets_sql,
    dictionary,
    dictionary_sql,
    evaluation,
    evaluation_sql,
    feed,
    feed_sql,
)
from tests.helpers import assert_same_rows, run_sql

SQL_BY_QUERY = {
    cleaning.read_annotated_corpus: cleaning_sql.PARSED_CORPUS,
    cleaning.corpus_rejects: cleaning_sql.CORPUS_REJECTS,
    cleaning.clean_corpus: cleaning_sql.CLEANED_CORPUS,
    cleaning.clean_corpus_no_refine: cleaning_sql.UNREFINED_CORPUS,
    cleaning.map_semantic_types: cleaning_sql.MAPPED_TYPES,
    cleaning.ambiguous_texts: cleaning_sql.AMBIGUOUS_TEXTS,
    cleaning.normalized_text_conflicts: cleaning_sql.NORMALIZED_TEXT_CONFLICTS,
    cleaning.dedup_mentions: cleaning_sql.DISTINCT_SPANS,
    cleaning.resolve_text_ambiguity: cleaning_sql.TEXT_RESOLVED_MENTIONS,
    cleaning.ambiguous_concepts: cleaning_sql.AMBIGUOUS_CONCEPTS,
    cleaning.enforce_concept_consistency: cleaning_sql.CONCEPT_RESOLVED_MENTIONS,
    cleaning.reconcile_until_stable: cleaning_sql.STABLE_MENTIONS,
    cleaning.reconcile_with_custom_rules: cleaning_sql.CLINICALLY_RECONCILED_MENTIONS,
    cleaning.resolve_overlaps: cleaning_sql.NON_OVERLAPPING_MENTIONS,
    cleaning.refine_mentions: cleaning_sql.REFINED_MENTIONS,
    cleaning.cleaning_funnel: cleaning_sql.CLEANING_FUNNEL,
    cleaning.tokenize_documents: cleaning_sql.DOCUMENT_TOKENS,
    cleaning.align_mentions_to_tokens: cleaning_sql.TOKEN_ALIGNMENT,
    concepts.unmapped_type_report: concepts_sql.UNMAPPED_TYPES,
    concepts.concept_lexicon: concepts_sql.CONCEPT_LEXICON,
    concepts.concept_article_index: concepts_sql.CONCEPT_ARTICLE_INDEX,
    concepts.drug_disease_cooccurrence: concepts_sql.DRUG_DISEASE_COOCCURRENCE,
    concepts.synonym_groups: concepts_sql.SYNONYM_GROUPS,
    concepts.concept_centrality: concepts_sql.CONCEPT_CENTRALITY,
    datasets.class_balance_report: datasets_sql.CLASS_BALANCE,
    datasets.top_mentions_per_class: datasets_sql.TOP_MENTIONS,
    datasets.split_sizes: datasets_sql.SPLIT_SIZES,
    datasets.convert_to_bio: datasets_sql.BIO_TAGS,
    datasets.label_vocabulary: datasets_sql.LABEL_VOCABULARY,
    datasets.label_weight_vector: datasets_sql.LABEL_WEIGHTS,
    datasets.validate_bio_splits: datasets_sql.SPLIT_CHECKS,
    datasets.extract_chunks: datasets_sql.CHUNKS,
    datasets.encode_model_inputs: datasets_sql.MODEL_INPUTS,
    datasets.truncation_report: datasets_sql.TRUNCATION_REPORT,
    evaluation.decode_predictions: evaluation_sql.DECODED_TAGS,
    evaluation.evaluate_predictions: evaluation_sql.EPOCH_SCORES,
    evaluation.entity_scores_by_class: evaluation_sql.CLASS_SCORES,
    evaluation.match_entities: evaluation_sql.MATCHED_ENTITIES,
    evaluation.compare_epochs: evaluation_sql.EPOCH_CHANGES,
    evaluation.token_confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.weighted_token_loss: evaluation_sql.WEIGHTED_LOSS,
    evaluation.confidence_threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.group_scored_pieces: evaluation_sql.GROUPED_PIECES,
    evaluation.extraction_table: evaluation_sql.EXTRACTION_TABLE,
    evaluation.entity_database_from_logits: evaluation_sql.ENTITY_RECORDS,
    evaluation.training_curves: evaluation_sql.TRAINING_CURVES,
    evaluation.best_epoch: evaluation_sql.BEST_EPOCHS,
    dictionary.load_dictionary: dictionary_sql.DICTIONARY_PHRASES,
    dictionary.match_dictionary: dictionary_sql.DICTIONARY_HITS,
    dictionary.longest_dictionary_matches: dictionary_sql.LONGEST_HITS,
    dictionary.dictionary_usage: dictionary_sql.DICTIONARY_USAGE,
    dictionary.dictionary_vs_annotations: dictionary_sql.DICTIONARY_RECALL,
    dictionary.match_typed_lexicon: dictionary_sql.TYPED_HITS,
    dictionary.link_entities_to_concepts: dictionary_sql.LINKED_HITS,
    dictionary.dictionary_gaps_from_model: dictionary_sql.DICTIONARY_GAPS,
    dictionary.saved_annotator_batch_and_stream: dictionary_sql.ANNOTATED_ARTICLES,
    feed.publish_articles: feed_sql.ARTICLE_MESSAGES,
    feed.stream_parse_frames: feed_sql.PARSED_FRAMES,
    feed.stream_speed_layer: feed_sql.LAST_UPDATES,
    feed.stream_bounded_speed_layer: feed_sql.FRAME_ENTITIES,
    feed.stream_archive_layer: feed_sql.ARCHIVED_HITS,
    feed.stream_dual_sinks: feed_sql.SINK_TOTALS,
    feed.publish_and_annotate: feed_sql.PUBLISHED_TOTALS,
    feed.stream_both_payloads: feed_sql.HITS_OF_BOTH_TOPICS,
    feed.stream_drop_resends: feed_sql.DISTINCT_DOCUMENTS,
    feed.stream_latest_entities_upsert: feed_sql.CURRENT_ENTITIES,
    feed.stream_hourly_phrase_counts: feed_sql.HOURLY_PHRASE_COUNTS,
    feed.serving_view_merge: feed_sql.PHRASE_TOTALS,
    feed.stream_feed_health: feed_sql.FEED_HEALTH,
    feed.trending_phrases: feed_sql.TRENDING_PHRASES,
    feed.archive_backfill_new_phrases: feed_sql.BACKFILL_TOTALS,
    feed.archive_compaction: feed_sql.ARCHIVE_FOLDERS,
    feed.incremental_corpus_cleaning: cleaning_sql.RECONCILED_MENTIONS,
}
# Processing times and file counts depend on the run; tests/test_streaming.py checks them.
RUN_DEPENDENT_COLUMNS = ("processed_at", "date_part", "files_before", "files_after")
QUERIES_WITH_LOOKUPS = (
    cleaning.clean_corpus,
    cleaning.cleaning_funnel,
    concepts.drug_disease_cooccurrence,
    datasets.encode_model_inputs,
    dictionary.match_typed_lexicon,
    dictionary.link_entities_to_concepts,
    dictionary.saved_annotator_batch_and_stream,
    feed.stream_dual_sinks,
    feed.stream_drop_resends,
)


def _assert_matches_sql(spark, query, data_dir):
    result = query(spark, str(data_dir)).drop(*RUN_DEPENDENT_COLUMNS)
    expected = run_sql(SQL_BY_QUERY[query], str(data_dir))
    assert expected
    assert_same_rows(result, expected)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, data_root, query):
    _assert_matches_sql(spark, query, data_root / "sf0.01")


@pytest.mark.parametrize(
    "query", QUERIES_WITH_LOOKUPS, ids=lambda query: query.__name__
)
def test_query_matches_sql_without_broadcast(spark, data_root, no_broadcast, query):
    _assert_matches_sql(spark, query, data_root / "sf0.001")
