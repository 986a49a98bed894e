import random

import numpy as np
import pytest

from spanmill.operators.centrality import compute_concept_centrality
from spanmill.operators.components import connected_components
from spanmill.plans import cleaning, cleaning_sql, concepts, concepts_sql
from spanmill.plans.common_sql import MENTIONS
from spanmill.sources.tables import get_table_path
from tests.helpers import assert_rows, assert_same_rows, records, run_sql, table
from tests.samples import make_annotation_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (cleaning.ambiguous_texts, cleaning_sql.AMBIGUOUS_TEXTS),
        (cleaning.ambiguous_concepts, cleaning_sql.AMBIGUOUS_CONCEPTS),
        (cleaning.normalized_text_conflicts, cleaning_sql.NORMALIZED_TEXT_CONFLICTS),
        (concepts.unmapped_type_report, concepts_sql.UNMAPPED_TYPES),
        (concepts.concept_lexicon, concepts_sql.CONCEPT_LEXICON),
        (concepts.synonym_groups, concepts_sql.SYNONYM_GROUPS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_reports_match_sql_on_edge_case_annotations(spark, tmp_path, query, sql):
    table(spark, "annotations", make_annotation_rows(seed=2, count=300)).write.parquet(
        get_table_path(str(tmp_path), "annotations")
    )
    assert_same_rows(query(spark, str(tmp_path)), run_sql(sql, str(tmp_path)))


def test_connected_components_merges_chains_across_partitions(spark):
    rng = random.Random(4)
    nodes = rng.sample(range(1000), 260)
    chain = nodes[:120]
    ordered_chain = sorted(nodes[120:200])
    star = nodes[200:]
    pairs = [
        *zip(chain, chain[1:]),
        *zip(ordered_chain, ordered_chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
    ]
    edges = table(
        spark, "high int, low int", [(max(pair), min(pair)) for pair in pairs * 2]
    )
    expected = [
        (node, min(group))
        for group in (chain, ordered_chain, star)
        for node in group
        if node != min(group)
    ]
    assert_rows(connected_components(edges, nodes_per_merge=2), expected)


@pytest.mark.parametrize("spokes_per_task", [5, 1_000_000])
def test_centrality_matches_dense_matrix_pagerank(spark, spokes_per_task):
    rng = random.Random(6)
    articles = [
        range(150),
        range(100, 180),
        [200],
        [201],
        [201],
        [0],
        *(rng.sample(range(199), 4) + [7] for _ in range(30)),
    ]
    rows = [
        (article, f"C{concept}")
        for article, concept_ids in enumerate(articles)
        for concept in concept_ids
    ]
    rows += [*rows[:20], (0, "-1"), (2, None), (99, None)]

    nodes = sorted({concept for concept_ids in articles for concept in concept_ids})
    incidence = np.array(
        [[concept in concept_ids for concept_ids in articles] for concept in nodes],
        float,
    )
    weights = incidence @ incidence.T * (1 - np.eye(len(nodes)))
    transitions = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(12):
        scores = 0.15 / len(nodes) + 0.85 * scores @ (
            transitions / transitions.sum(axis=1, keepdims=True)
        )

    annotations = table(spark, "article_id bigint, concept_id string", rows)
    expected = zip(
        (f"C{node}" for node in nodes),
        np.count_nonzero(weights, axis=1).tolist(),
        scores.tolist(),
    )
    assert_rows(
        compute_concept_centrality(
            annotations, steps=12, spokes_per_task=spokes_per_task
        ),
        expected,
    )


def test_distinct_estimates_are_within_five_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    exact = run_sql(
        f"""WITH {MENTIONS}
            SELECT coalesce(entity_class, 'ALL') AS entity_class, count(*) AS annotation_count,
                   count(DISTINCT mention) AS distinct_mentions,
                   count(DISTINCT nullif(concept_id, '-1')) AS distinct_concepts,
                   count(DISTINCT article_id) AS distinct_articles
            FROM mentions GROUP BY ROLLUP (mentions.entity_class)""",
        data_dir,
    )
    estimates = {
        row.pop("entity_class"): row
        for row in records(concepts.approx_distinct_by_class(spark, data_dir))
    }
    assert len(estimates) == len(exact)
    for row in exact:
        estimate = estimates[row.pop("entity_class")]
        assert estimate["annotation_count"] == row["annotation_count"]
        assert estimate == pytest.approx(row, rel=0.05, abs=2)
