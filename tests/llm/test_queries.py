"""Tests for the full-table queries and the pipeline on the supplied tables, edge-case rows and empty input."""

import html
import os
import random
import re
import zlib
from fractions import Fraction
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from spanmill.llm import queries, queries_sql
from spanmill.llm.tokenizing import load_tokenizer
from tests.helpers import (
    assert_rows,
    assert_same_rows,
    plan_of,
    records,
    run_sql,
    collect_tuples,
)
from tests.llm import brute_force
from tests.llm.samples import apply_random_edits, random_text


def _sha256_hex(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def _rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def _expected_encodings(tokenizer_file: str, rows: list[tuple]) -> list[tuple]:
    tokenizer = load_tokenizer(
        Path(os.environ["TOKENIZER_DIR"], tokenizer_file).read_bytes()
    )
    id_lists = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    return [
        (row[0], ids, tokenizer.decode(ids, skip_special_tokens=False))
        for row, ids in zip(rows, id_lists)
    ]


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir) -> list[tuple]:
    return _rows(data_dir, "documents", "doc_id", "text")


def test_bpe_round_trip(spark, data_dir, texts):
    result_df = queries.bpe_round_trip(spark, data_dir)
    encoded = _expected_encodings("word_bpe_49k.json", texts)
    assert_rows(
        result_df,
        [
            (n, len(ids), _sha256_hex(np.array(ids, "<u4")), _sha256_hex(text))
            for n, ids, text in encoded
        ],
    )
    assert plan_of(result_df.select("*")).count("ArrowEvalPython") == 1


def test_token_store_round_trip(spark, data_dir, texts):
    stored = [
        (n, np.array([*ids, 2], "<u4"))
        for n, ids, _ in _expected_encodings("byte_bpe_50k.json", sorted(texts))
    ]
    offsets = accumulate((len(ids) for _, ids in stored), initial=0)
    expected = [
        (n, offset, len(ids), zlib.crc32(ids))
        for (n, ids), offset in zip(stored, offsets)
    ]
    assert_rows(queries.token_store_round_trip(spark, data_dir), expected)


def test_exact_duplicates(spark, data_dir, texts):
    expected = [
        (*row, _sha256_hex(dict(texts)[row[0]]))
        for row in brute_force.expected_exact_duplicates(texts)
    ]
    groups_df = queries.exact_duplicates(spark, data_dir)
    assert_rows(groups_df, expected)
    assert_same_rows(groups_df, run_sql(queries_sql.EXACT_DUPLICATE_GROUPS, data_dir))


def test_near_duplicates(spark, data_dir, texts):
    groups_df = queries.near_duplicates(spark, data_dir)
    assert_rows(
        groups_df, brute_force.expected_near_duplicates(texts, Fraction(85, 100))
    )
    assert_same_rows(groups_df, run_sql(queries_sql.NEAR_DUPLICATE_GROUPS, data_dir))


def test_repeated_span_removal(spark, data_dir, texts):
    sizes = {n: len(text.encode()) for n, text in texts}
    deduped_rows = brute_force.without_repeats(texts, 50)
    expected = [
        (
            n,
            sizes[n],
            sizes[n] - len(kept_bytes),
            len(removed_spans),
            _sha256_hex(kept_bytes),
        )
        for n, removed_spans, kept_bytes in deduped_rows
    ]
    assert_rows(queries.repeated_span_removal(spark, data_dir), expected)


def test_benchmark_contamination(spark, data_dir, texts):
    reference_rows = brute_force.expected_contamination(
        texts, _rows(data_dir, "benchmark", "item_id", "text")
    )
    expected = [
        (*row, len(ids), _sha256_hex(",".join(sorted(map(str, ids)))), is_contaminated)
        for *row, ids, is_contaminated in reference_rows
    ]
    assert any(row[-1] for row in expected)
    assert_rows(queries.benchmark_contamination(spark, data_dir), expected)


def test_personal_data(spark, data_dir, texts):
    results_by_id = {
        row[0]: row[1:]
        for row in collect_tuples(queries.personal_data(spark, data_dir))
    }
    for doc_id, text in texts:
        high_confidence_spans = brute_force.find_high_confidence_pii(text)
        counts = [
            sum(span[0] == kind for span in high_confidence_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        expected_spans, actual_spans = [
            ":".join(map(str, span)) for span in high_confidence_spans
        ], results_by_id[doc_id][-1]
        assert results_by_id[doc_id][:-1] == (
            *counts,
            _sha256_hex(",".join(expected_spans)),
        )
        assert [
            span for span in actual_spans.split(",") if span in expected_spans
        ] == expected_spans
        assert all(
            re.search("[0-9]", text[int(start) : int(end)])
            for start, end in re.findall(r"(\d+):(\d+)", actual_spans)
        )


def test_page_texts(spark, data_dir):
    expected = []
    for page_id, url, page in _rows(data_dir, "pages", "page_id", "url", "html"):
        article = re.sub(
            "<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0]
        )
        text = " ".join(html.unescape(article).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_texts(spark, data_dir), expected)


RNG = random.Random(10)
STORY = random_text(RNG, 300)
ITEM = random_text(RNG, 30)
LONG = random_text(RNG, 150_000)
# The insult is synthetic test data.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, STORY),
    (5, STORY),
    (5, STORY),
    (6, apply_random_edits(RNG, STORY, 2) + " end"),
]
EDGE_CASE_ROWS += [
    (7, "you stupid idiot"),
    (8, f"{ITEM} and more"),
    (9, f"{LONG} {ITEM}"),
    (None, "no id"),
    (-3, "\x00 é"),
]
CONFLICTING_COLUMNS = "kept score ids spans doc node row finding Finding_ fields n_words n_hit lang_pred held_out removed".split()


@pytest.fixture(scope="module", params=["odd", "empty"])
def odd_dir(request, tmp_path_factory) -> str:
    table_dir, (ids, edge_case_texts) = tmp_path_factory.mktemp(request.param), zip(
        *EDGE_CASE_ROWS
    )
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, ["theirs", None] * 6)
    tables = {
        "documents": {
            "doc_id": ids,
            "text": edge_case_texts,
            "lang": ["xx", None, "yy"] * 4,
            **extra_columns,
        },
        "pages": {
            "page_id": ids,
            "url": edge_case_texts[:3] * 4,
            "html": edge_case_texts,
            "text": ids,
            **extra_columns,
        },
        "labels": {
            "doc_id": [4, None, 4, 6],
            "toxic": [0, 1, 0, None],
            "text": [1] * 4,
        },
        "benchmark": {
            "item_id": [1, None, 1],
            "text": [ITEM, None, ITEM],
            "doc_id": [9] * 3,
        },
    }
    for name, columns in tables.items():
        pq.write_table(
            pa.table(columns)[: None if request.param == "odd" else 0],
            table_dir / f"{name}.parquet",
        )
    return str(table_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.bpe_round_trip,
        queries.toxicity_scores,
        queries.near_duplicates,
        queries.repeated_span_removal,
        queries.personal_data,
        queries.token_store_round_trip,
        queries.page_texts,
        queries.benchmark_contamination,
        queries.exact_duplicates,
        queries.languages,
    ],
    ids=lambda query: query.__name__,
)
def test_query_returns_one_result_per_edge_case_row(
    spark, odd_dir, query, detector, monkeypatch
):
    monkeypatch.setattr(queries, "train_pii_detector", lambda examples: detector)
    result_df = query(spark, odd_dir)
    expected_ids = [doc_id for (doc_id,) in _rows(odd_dir, "documents", "doc_id")]
    rows = collect_tuples(result_df)
    if query is queries.token_store_round_trip:
        expected_ids = set(expected_ids) - {None}
    assert sorted((row[0] for row in rows), key=str) == sorted(expected_ids, key=str)
    assert all(
        "theirs" not in row and (row[0] is None or None not in row[2:]) for row in rows
    )
    assert "Cartesian" not in plan_of(result_df) and "NestedLoop" not in plan_of(
        result_df
    )


def test_each_stage_drops_expected_rows_and_preserves_columns(
    spark, odd_dir, monkeypatch
):
    source_df = spark.read.parquet(f"{odd_dir}/documents.parquet")
    stage_input_ids = []

    def spy_on_stage(stage):
        def wrapper(spark, docs, sf_dir):
            assert (
                docs.dtypes == source_df.dtypes and docs.exceptAll(source_df).isEmpty()
            )
            stage_input_ids.append(
                sorted(
                    (row["doc_id"] for row in records(docs.select("doc_id"))), key=str
                )
            )
            return stage(spark, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    result_df = corpus_pipeline.run(spark, odd_dir)
    if source_df.isEmpty():
        assert result_df.isEmpty()
        return
    assert stage_input_ids[1:] == [
        [-3, 1, 2, 3, 4, 5, 5, 6, 8, 9, None],
        [-3, 2, 3, 5, 6, 8, 9, None],
        [-3, 2, 3, 5, 8, 9, None],
        [-3, 2, 3, 5, 9, None],
    ]
    encoded = _expected_encodings(
        "word_bpe_49k.json", [(n, dict(EDGE_CASE_ROWS)[n]) for n in stage_input_ids[-1]]
    )
    assert_rows(
        result_df, [(n, len(ids), ids, _sha256_hex(text)) for n, ids, text in encoded]
    )
