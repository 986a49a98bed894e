import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spanmill.functions import columns, sieve, text, tokens
from spanmill.functions.tokens import TokenBatch, nest
from spanmill.operators.matching import PhraseMatcher
from spanmill.operators.spans import tokenize
from tests import brute_force
from tests.helpers import assert_rows, limit_input_size, table, collect_tuples
from tests.samples import random_edge_case_text


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.none() | st.text(max_size=30), max_size=5))
def test_token_batch_tokenizes_each_text_independently(texts):
    batch = TokenBatch(pa.array(texts, pa.string()))
    assert nest(batch.tokens(), batch.rows, batch.size).to_pylist() == [
        brute_force.tokens(t or "") for t in texts
    ]


def test_tokens_have_code_point_offsets(spark, tiny_batches):
    rng = random.Random(1)
    texts = [None, "", " \xa0\n", *(random_edge_case_text(rng, 12) for _ in range(60))]
    expected = [
        (doc_id, token_index, start, end, doc_text[start:end])
        for doc_id, doc_text in enumerate(texts)
        for token_index, (start, end) in enumerate(
            brute_force.find_token_spans(doc_text or "")
        )
    ]
    assert_rows(
        tokenize(table(spark, "documents", list(enumerate(texts))), "doc_id"), expected
    )


def test_column_expressions_match_reference_tokenizer(spark):
    rng = random.Random(2)
    texts = [random_edge_case_text(rng, 8) for _ in range(60)]
    df = table(spark, "documents", list(enumerate(texts)))
    assert_rows(
        df.select(text.token_list("text"), text.phrase_key("text")),
        [
            (brute_force.tokens(doc_text), brute_force.phrase_key(doc_text))
            for doc_text in texts
        ],
    )


def test_normalize_text_strips_only_unicode_whitespace(spark):
    df = table(
        spark, "documents", [(1, "\xa0 A  b \t"), (2, "\x1cA"), (3, "　"), (4, None)]
    )
    assert collect_tuples(
        df.select("doc_id", text.normalize_text("text"), text.is_blank("text"))
    ) == [
        (1, "a  b", False),
        (2, "\x1ca", False),
        (3, "", True),
        (4, None, True),
    ]


def test_article_text_keeps_separator_for_nulls_and_concat_text_omits_it(spark):
    df = table(
        spark,
        "articles",
        [(1, "p", None, "b"), (2, "p", "a", None), (3, "p", None, None)],
    )
    concatenated_df = df.select(
        "article_id", text.article_text(), text.concat_text("title", "abstract")
    )
    assert collect_tuples(concatenated_df) == [
        (1, " b", "b"),
        (2, "a ", "a"),
        (3, " ", ""),
    ]


def test_rounding_uses_binary_floating_point_value(spark):
    values = [2.675, 0.125, 0.375, 1234567.895, 0.9995, 1.0]
    df = table(spark, "x double", [(value,) for value in values])
    assert_rows(
        df.select("x", columns.round_half_even("x", 2)),
        [(value, round(value, 2)) for value in values],
    )
    percentages_df = df.filter("x <= 1").select(columns.format_percent(F.col("x")))
    assert_rows(percentages_df, [(f"{value:.1%}",) for value in values if value <= 1])


def test_large_batch_is_tokenized_in_chunks(spark, monkeypatch):
    for module in (tokens, sieve):
        limit_input_size(monkeypatch, module, "TokenBatch", 1 << 20)
    documents_df = spark.range(100, 400, 1, 1).selectExpr(
        "id", "concat(repeat('é', 5000), ' ', id) AS text"
    )
    spans_by_id = {
        n: [(0, 0, 5000, "é" * 5000), (1, 5001, 5004, str(n))] for n in range(100, 400)
    }
    assert_rows(
        tokenize(documents_df, "id"),
        [(n, *span) for n, spans in spans_by_id.items() for span in spans],
    )

    sizes_df = documents_df.select(
        F.size(tokens.token_spans("text")),
        F.size(tokens.token_starts_by_page("text", 1024)),
    )
    assert_rows(sizes_df, [(2, 5)] * 300)
    matcher = PhraseMatcher.from_lines(
        table(spark, "dictionary_lines", [("100", 1), ("399", 1)])
    )
    assert_rows(
        matcher.hits(documents_df, "text", "id").select("id", "start_pos"),
        [(100, 5001), (399, 5001)],
    )
