import itertools
import random

import pytest

from spanmill.operators import conflicts, spans
from spanmill.operators.cleaning import (
    STAGES,
    ReconciliationStages,
    build_cleaning_funnel,
)
from spanmill.operators.overlaps import resolve_overlaps
from spanmill.session import session_settings
from tests import brute_force
from tests.helpers import assert_rows, assert_same_rows, records, table
from tests.samples import make_annotation_rows, random_edge_case_text

INT_MAX = 2**31 - 1


@pytest.fixture
def mentions(spark):
    return conflicts.to_mentions(
        table(spark, "annotations", make_annotation_rows(seed=1, count=400))
    )


def test_classify_matches_first_type_id_exactly(spark):
    type_ids = {
        "T047,T028": "DISEASE",
        "T999,T028": "MISC",
        " T047": "MISC",
        "t047": "MISC",
        "": "MISC",
        None: "MISC",
    }
    classified = conflicts.classify(
        table(spark, "type_ids string", [(ids,) for ids in type_ids])
    )
    assert_rows(classified.select("type_ids", "entity_class"), type_ids.items())


def test_reconciliation_stages_apply_in_order(mentions, join_strategy):
    stages = ReconciliationStages(mentions)
    expected = brute_force.naive_resolve_texts(records(mentions))
    assert_same_rows(stages.text_resolved().select(*mentions.columns), expected)
    expected = brute_force.naive_resolve_concepts(expected)
    assert_same_rows(stages.concept_resolved().select(*mentions.columns), expected)
    assert_same_rows(
        stages.overlaps_removed().select(*mentions.columns),
        brute_force.naive_resolve_overlaps(expected),
    )


def test_reconcile_until_stable_matches_naive_iteration(mentions, join_strategy):
    current, expected = records(mentions), []
    for iteration in itertools.count(1):
        retained = brute_force.naive_resolve_texts(current)
        expected += [
            (m["annotation_id"], m["entity_class"], iteration)
            for m in current
            if m not in retained
        ]
        previous, current = current, brute_force.naive_resolve_concepts(retained)
        if current == previous:
            break
    assert iteration == 3
    expected += [(m["annotation_id"], m["entity_class"], None) for m in current]
    assert_rows(conflicts.reconcile_until_stable(mentions), expected)


def test_resolve_overlaps_edge_cases(spark):
    cases = [
        ([(0, 5), (5, 9)], [0, 1]),
        ([(0, 5), (3, 8)], [0]),
        ([(0, 5), (3, 9)], [1]),
        ([(0, 10), (9, 20), (19, 31)], [2]),
        ([(0, 4), (0, 6), (0, 6)], [1]),
        ([(3, 3), (3, 1), (3, 5), (3, 3), (3, 9), (4, 4), (9, 9)], [0, 1, 4, 6]),
        ([(-INT_MAX - 1, INT_MAX), (0, INT_MAX), (INT_MAX, -INT_MAX - 1)], [0, 2]),
    ]
    rows = [
        (100 * case + n, case, *span)
        for case, (inputs, _) in enumerate(cases)
        for n, span in enumerate(inputs)
    ]
    result = resolve_overlaps(
        table(
            spark,
            "annotation_id bigint, article_id bigint, start_pos int, end_pos int",
            rows,
        )
    )
    assert_rows(
        result.select("annotation_id"),
        [(100 * case + n,) for case, (_, ns) in enumerate(cases) for n in ns],
    )


def test_resolve_overlaps_preserves_state_across_batches(mentions, tiny_batches):
    assert_same_rows(
        resolve_overlaps(mentions),
        brute_force.naive_resolve_overlaps(records(mentions)),
    )


def test_long_articles_are_partitioned_without_splitting_overlaps(spark, monkeypatch):
    monkeypatch.setattr("spanmill.operators.overlaps.PAGE_LENGTH", 16)
    rng = random.Random(8)
    span_specs = [
        (rng.randrange(-9, 900), rng.choice([-2, 0, 1, 3, 3, 5, 8, 16, 60]))
        for _ in range(500)
    ]
    rows = [
        (n, n % 3, start, start + length)
        for n, (start, length) in enumerate(span_specs)
    ]
    mentions = table(
        spark,
        "annotation_id bigint, article_id bigint, start_pos int, end_pos int",
        rows,
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        assert_same_rows(
            resolve_overlaps(mentions),
            brute_force.naive_resolve_overlaps(records(mentions)),
        )


@pytest.fixture
def marked(spark, monkeypatch):
    """Build multi-page edge-case texts with token-aligned, misaligned and out-of-range spans."""
    monkeypatch.setattr(spans, "PAGE_LENGTH", 16)
    rng = random.Random(5)
    texts = {
        n: random_edge_case_text(rng, word_count)
        for n, word_count in enumerate([0, 1, 3, 30, 30, 30])
    } | {6: "of the " * 4 + "quil"}
    rows = [
        (99, 0, 3),
        (3, 5, INT_MAX),
        (3, 0, INT_MAX),
        (3, INT_MAX, 0),
        (3, -INT_MAX - 1, 4),
        (6, 0, 27),
        (6, 0, 32),
    ]
    for article_id, text in texts.items():
        bounds = [
            -1,
            0,
            len(text),
            len(text) + 1,
            *itertools.chain(*brute_force.find_token_spans(text)),
        ]
        for _ in range(250):
            start = rng.choice(bounds)
            end = rng.choice([rng.choice(bounds), start + rng.randrange(18)])
            rows.append((article_id, start, end))
    rows = [(n, *row, "quil", None, None) for n, row in enumerate(rows)]
    return (
        rows,
        texts,
        table(spark, "annotations", rows),
        table(spark, "article_id bigint, text string", list(texts.items())),
    )


def _covered_tokens(
    text: str, start: int, end: int
) -> list[tuple[int, tuple[int, int]]]:
    covered = [
        (n, span)
        for n, span in enumerate(brute_force.find_token_spans(text))
        if start <= span[0] and span[1] <= end
    ]
    return (
        covered
        if covered and (covered[0][1][0], covered[-1][1][1]) == (start, end)
        else []
    )


def test_alignment_across_pages(marked):
    rows, texts, *dfs = marked
    expected = []
    for annotation_id, article_id, start, end, mention, *_ in rows:
        if article_id not in texts:
            expected.append((annotation_id, "no_article", None, None, None))
        elif not 0 <= start < end <= len(text := texts[article_id]):
            expected.append((annotation_id, "out_of_range", None, None, None))
        elif covered := _covered_tokens(text, start, end):
            expected.append(
                (
                    annotation_id,
                    "aligned",
                    covered[0][0],
                    covered[-1][0],
                    text[start:end] == mention,
                )
            )
        else:
            expected.append(
                (annotation_id, "misaligned", None, None, text[start:end] == mention)
            )
    assert_rows(spans.align_to_tokens(*dfs), expected)


def test_refinement_across_pages(marked):
    rows, texts, *dfs = marked
    expected = []
    for annotation_id, article_id, start, end, *_ in rows:
        text = texts.get(article_id, "")
        covered = [span for _, span in _covered_tokens(text, start, end)]
        if not covered:
            expected.append((annotation_id, start, None, "misaligned"))
            continue
        start = next(
            (s for s, e in covered if text[s:e].lower() not in ("of", "the")),
            covered[-1][0],
        )
        is_stop_word = text[start:end].lower() in spans.STOP_MENTIONS
        expected.append(
            (
                annotation_id,
                start,
                text[start:end],
                "short" if end - start < 3 else "stop_word" * is_stop_word or None,
            )
        )
    assert {row[3] for row in expected} == {None, *spans.DROP_REASONS}
    flagged = spans.trim_and_flag_mentions(*dfs, ["of", "the"])
    assert_rows(
        flagged.select("annotation_id", "start_pos", "entity_text", "drop_reason"),
        expected,
    )


def test_funnel_reports_all_stages_for_empty_corpus(spark):
    empty_mentions = conflicts.to_mentions(table(spark, "annotations", []))
    funnel = build_cleaning_funnel(
        empty_mentions, table(spark, "article_id bigint, text string", []), []
    )
    assert_rows(
        funnel,
        [(stage_no, stage, 0, 0, 0, 0, 0) for stage_no, stage in enumerate(STAGES, 1)],
    )


def test_funnel_counts_null_texts_duplicate_ids_and_empty_spans(spark, join_strategy):
    # Synthetic data. Article 2 has null text, and article 9 is missing.
    rows = [
        *[(1, 1, 0, 8, "the quil", "T047", "C1")] * 2,
        (2, 1, 4, 8, None, "T121", "C1"),
        (3, 1, 9, 16, None, "T047", None),
        (3, 2, 0, 4, "quil", "T047", "C1"),
        (4, 9, 5, 5, "", None, "-1"),
    ]
    texts = table(
        spark, "article_id bigint, text string", [(1, "the quil zorvane"), (2, None)]
    )
    funnel = build_cleaning_funnel(
        conflicts.to_mentions(table(spark, "annotations", rows)), texts, ["the"]
    )
    expected = [
        (1, 6, 3, 0, 0, 0),
        (2, 5, 3, 1, 0, 1),
        (3, 5, 3, 0, 1, 1),
        (4, 4, 3, 1, 0, 0),
        (5, 2, 1, 2, 1, 0),
    ]
    assert_rows(funnel.drop("stage"), expected)


def test_overlap_resolution_is_independent_of_selected_columns(mentions):
    stages = ReconciliationStages(mentions)
    full_rows = records(stages.overlaps_removed())
    for columns in (["article_id", "end_pos"], ["entity_class", "annotation_id"]):
        assert_same_rows(
            stages.overlaps_removed(columns),
            [{name: row[name] for name in columns} for row in full_rows],
        )
