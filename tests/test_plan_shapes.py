"""Tests for physical plan properties that results and timings on small inputs would not reveal."""

import re
from collections import Counter

import pytest

from spanmill.operators import centrality, overlaps, spans
from spanmill.plans import cleaning, datasets, dictionary, evaluation, feed
from spanmill.session import session_settings
from spanmill.sources.storage import materialize
from tests.helpers import plan_of, collect_tuples


@pytest.fixture
def plan(spark, data_root, monkeypatch):
    """Yield a function that returns a query's physical plan as it would be for large, splittable tables."""
    monkeypatch.setattr("spanmill.sources.tables._SPREAD_BELOW_BYTES", 0)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        yield lambda query: plan_of(query(spark, str(data_root / "sf0.001")))


@pytest.mark.parametrize(
    ("query", "shuffles", "python_passes"),
    [
        (cleaning.read_annotated_corpus, 0, 0),
        (cleaning.tokenize_documents, 0, 1),
        (cleaning.enforce_concept_consistency, 0, 0),
        (cleaning.resolve_text_ambiguity, 1, 0),
        (datasets.stratified_split, 0, 0),
        (datasets.convert_to_bio, 0, 1),
        (datasets.extract_chunks, 0, 0),
        (datasets.truncation_report, 1, 1),
        (evaluation.match_entities, 1, 0),
        (evaluation.group_scored_pieces, 1, 0),
        (evaluation.valid_bio_decoding, 1, 1),
        (dictionary.match_dictionary, 0, 1),
        (dictionary.match_typed_lexicon, 0, 1),
        (dictionary.longest_dictionary_matches, 0, 1),
        (dictionary.dictionary_usage, 2, 1),
        (feed.trending_phrases, 3, 1),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_shuffle_and_python_udf_pass_counts(plan, query, shuffles, python_passes):
    plan_text = plan(query)
    assert (
        len(re.findall(r"\bExchange ", plan_text)),
        plan_text.count("ArrowEvalPython"),
    ) == (shuffles, python_passes)
    assert "BatchEvalPython" not in plan_text


def test_overlap_resolution_scans_once_without_sort_merge_join(plan):
    plan_text = plan(cleaning.resolve_overlaps)
    assert (
        plan_text.count("annotations.parquet"),
        len(re.findall(r"\bExchange ", plan_text)),
    ) == (1, 2)
    assert "SortMergeJoin" not in plan_text and "partial_min_by" in plan_text


def test_cleaning_funnel_shuffles_only_ids_and_offsets_for_overlaps(plan):
    lines = plan(cleaning.cleaning_funnel).splitlines()
    for operator in ("partial_min", "MapInArrow"):
        (line,) = (line for line in lines if operator in line)
        assert not re.search("mention|concept_id|_class", line)


def test_find_page_boundaries_scans_once(spark, no_broadcast):
    mentions = spark.range(9).selectExpr(
        "id AS article_id", "int(id) AS start_pos", "int(id + 1) AS end_pos"
    )
    paged = materialize(mentions).selectExpr(
        "*", f"start_pos div {overlaps.PAGE_LENGTH} AS _page"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert plan_of(overlaps._find_page_boundaries(paged)).count("FileScan") == 1


def test_sweep_partitions_large_article_and_deduplicates_hot_span(spark):
    start_expr = "int(if(id % 3 = 0, 0, id * 500))"
    mentions = spark.range(30_000).selectExpr(
        "id AS annotation_id", "1 AS article_id", f"{start_expr} AS start_pos"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        candidates = overlaps._prepare_sweep_candidates(
            mentions.selectExpr("*", "start_pos + 9 AS end_pos")
        )
        rows_per_task = Counter(
            collect_tuples(candidates.selectExpr("spark_partition_id()"))
        )
    assert rows_per_task.total() == 20_001 and max(rows_per_task.values()) < 6000


def test_pagerank_iterations_shuffle_only_scores(spark, monkeypatch):
    annotations = spark.range(200).selectExpr(
        "id div 4 AS article_id", "string(id % 30) AS concept_id"
    )
    nodes, edges = centrality._build_bipartite_graph(annotations, spokes_per_task=1000)
    monkeypatch.setattr(centrality, "_MIN_SPOKES_PER_TASK", 50)
    monkeypatch.setattr(centrality, "materialize", plan_of)
    plan_text, _ = centrality._pagerank(nodes, edges, steps=3, damping=0.85)
    # The initial scores are shuffled once; each iteration then shuffles only the per-hub and per-node sums.
    assert (
        plan_text.count("ENSURE_REQUIREMENTS") == 1 + 2 * 3
        and plan_text.count("InMemoryTableScan") == 2 * 3
    )


def test_scans_prune_columns_and_push_down_filters(plan):
    assert "ReadSchema: struct<entities:array<struct<type:string>>>" in plan(
        datasets.split_sizes
    )
    assert "ReadSchema: struct<mention:string,type_ids:string>" in plan(
        cleaning.ambiguous_texts
    )
    assert "Not(EqualTo(gold_label,-100))" in plan(evaluation.evaluate_predictions)


def test_payload_is_parsed_once_and_top_k_is_applied_before_shuffle(plan):
    trending_plan = plan(feed.trending_phrases)
    assert (
        trending_plan.count("from_json") == 1
        and "EqualTo(topic,articles)" in trending_plan
    )
    assert "10, Partial" in trending_plan and "20, Partial" in plan(
        datasets.top_mentions_per_class
    )


@pytest.mark.parametrize(
    ("operator", "joins"),
    [(spans.locate_spans, 1), (spans.align_to_tokens, 2)],
    ids=["locate", "align"],
)
def test_aqe_applies_skew_join_to_hot_span(spark, no_broadcast, operator, joins):
    mentions = spark.range(0, 30_000, 1, 8).selectExpr(
        "id AS annotation_id",
        "if(id % 3 = 0, 0, id) AS article_id",
        "int(id % 3) AS start_pos",
        "4 AS end_pos",
        "md5(string(id)) AS mention",
    )
    texts = spark.range(100).selectExpr("id AS article_id", "'quil' AS text")
    small_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, small_thresholds):
        result = operator(mentions, texts)
        result.collect()
    assert plan_of(result).count("SortMergeJoin(skew=true)") == joins
