"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random

from spanmill.llm.pii import find_personal_data, redact_personal_data
from spanmill.llm.pii_examples import generate_synthetic_examples
from tests.helpers import assert_rows, plan_of, records
from tests.llm import brute_force
from tests.llm.samples import documents, assign_random_ids


def _to_span_set(spans: list[dict]) -> set[tuple]:
    return {(span["kind"], span["start"], span["end"]) for span in spans}


def test_high_confidence_spans_match_brute_force(spark, detector):
    rng = random.Random(7)
    fragments = [
        "a@b.cd",
        "@",
        ".",
        ".",
        "-",
        " ",
        "+",
        "+1 (555) ",
        "4111111111111111",
        "10.0.0.255",
        "256",
        "007",
        "5",
    ]
    fragments += [
        "x",
        "_",
        "é",
        "\U0001f9ec",
        "\n",
        "5500 0000-0000 0004",
        "0" * 30,
        "٣",
    ]
    rows = assign_random_ids(
        [
            None,
            "",
            *(
                "".join(rng.choices(fragments, k=rng.randrange(30)))
                for _ in range(1500)
            ),
        ]
    )
    detected_df = find_personal_data(documents(spark, rows).repartition(4), detector)
    for row in records(detected_df):
        high_confidence_spans = [span for span in row["spans"] if span["is_certain"]]
        assert sorted(_to_span_set(high_confidence_spans)) == sorted(
            brute_force.find_high_confidence_pii(row["text"])
        ), row["text"]
    assert (
        "Python" not in plan_of(detected_df)
        and "UDF" not in plan_of(detected_df)
        and "hashpartitioning" not in plan_of(detected_df)
    )


def test_precision_and_recall_on_unseen_examples(spark, detector):
    labelled_df = (
        generate_synthetic_examples(spark, 1500, seed=99)
        .withColumnRenamed("spans", "truth")
        .repartition(4)
    )
    rows = records(find_personal_data(labelled_df, detector))
    gold, predicted = (
        {(n, *span) for n, row in enumerate(rows) for span in _to_span_set(row[c])}
        for c in ("truth", "spans")
    )
    model_predicted = {
        (n, *s)
        for n, row in enumerate(rows)
        for s in _to_span_set([s for s in row["spans"] if not s["is_certain"]])
    }
    assert len(gold & predicted) > 0.95 * len(gold) and len(
        gold & model_predicted
    ) > 0.93 * len(model_predicted)


def test_redaction_depends_on_context(spark, detector):
    digest = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    redactions = {
        "\U0001f9ec write to kim@example.org, é +49 30 5550100.": "\U0001f9ec write to [EMAIL], é [PHONE].",
        "kim.lee [at] example [dot] org": "[EMAIL]",
        "my phone is 5550104477 now": "my phone is [PHONE] now",
        f'token = "{digest}"': 'token = "[SECRET]"',
        "ssn 078-05-1120, from 2001:db8::7334": "ssn [ID_NUMBER], from [IP]",
        "pay to DE89 3704 0044 0532 0130 00 or 4111 1111 1111 1111": "pay to [IBAN] or [CARD]",
        "a.10.0.0.1@example.org": "[EMAIL]",
    }
    non_pii_texts = [
        None,
        "",
        "order 5550104477 of 2024-03-15 at 12:30:45",
        f"commit {digest}",
        "1998-2004, 12 500 000 km",
    ]
    rows = assign_random_ids([*redactions, *non_pii_texts])
    redacted_df = redact_personal_data(documents(spark, rows), detector).drop("spans")
    assert_rows(redacted_df, [(n, redactions.get(text, text)) for n, text in rows])


def test_handles_long_repetitive_text_and_thousands_of_spans(spark, detector):
    span_counts = {
        "a" * 300_000 + " @ x@y.z": 1,
        "1 " * 100_000: 0,
        "a@" + "b." * 50_000: 1,
        "é 10.0.0.1 " * 10_000: 10_000,
    }
    detected_df = find_personal_data(
        documents(spark, list(enumerate(span_counts))).repartition(4), detector
    )
    assert_rows(
        detected_df.selectExpr("doc_id", "size(spans)"), enumerate(span_counts.values())
    )
