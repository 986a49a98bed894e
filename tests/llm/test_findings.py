"""Tests that joining findings to documents is correct for every join strategy and avoids shuffling most documents."""

from pyspark.sql import functions as F

from spanmill.llm.corpus import document_key
from spanmill.llm.findings import semi_join_keys, attach_findings, sift, anti_join_keys
from spanmill.operators.joins import BROADCAST_SETTING, measure_size
from spanmill.session import session_settings
from tests.helpers import assert_rows, plan_of, table

ROWS = [
    (n, f"text {n}", "theirs", None, "theirs")
    for n in (*range(-50, 600), 0, 0, 1, None)
]


def _docs(spark):
    return table(
        spark,
        "doc_id int, text string, Cell string, bits string, finding_key string",
        ROWS,
    )


def _has_finding(row: tuple) -> bool:
    return row[0] is not None and row[0] % 3 == 0


def test_semi_and_anti_joins_match_int_keys_to_bigint_keys(spark, join_strategy):
    docs = _docs(spark)
    ids_df = spark.range(-300, 900, 3)
    assert_rows(
        semi_join_keys(docs, F.col("doc_id"), ids_df),
        [row for row in ROWS if _has_finding(row)],
    )
    assert_rows(
        anti_join_keys(docs, F.col("doc_id"), ids_df),
        [row for row in ROWS if not _has_finding(row)],
    )
    assert_rows(anti_join_keys(docs, F.col("doc_id"), ids_df.limit(0)), ROWS)


def test_attach_findings_returns_matching_finding_or_null(spark, join_strategy):
    docs = _docs(spark)
    findings_df = (
        docs.filter("doc_id IS NULL OR doc_id % 3 = 0")
        .select(document_key().alias("doc"), "text")
        .distinct()
    )
    joined_df, finding_col = attach_findings(
        docs, document_key(), findings_df, "doc", needs_text=True
    )
    expected = [
        (*row, row[1] if row[0] is None or _has_finding(row) else None) for row in ROWS
    ]
    assert_rows(
        joined_df.withColumn("found", finding_col.text).drop(finding_col), expected
    )
    assert ("LeftAnti" in plan_of(joined_df)) == (join_strategy == "sifted")


def test_join_prefilter_has_low_false_positive_rate(spark):
    with session_settings(spark, {BROADCAST_SETTING: 8192}):
        candidates_df, unmatched_df = sift(
            spark.range(100_000), measure_size(spark.range(1000)), "id"
        )
    assert candidates_df.filter("id < 1000").count() == 1000
    assert 100_000 - unmatched_df.count() == candidates_df.count() < 3000
