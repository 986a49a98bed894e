"""Tests for the toxicity and language classifiers on held-out rows. The abusive sentences are synthetic."""

import random

import numpy as np
import pytest

from spanmill.llm import queries
from spanmill.llm.corpus import is_held_out, read_corpus_table
from spanmill.llm.language import (
    LanguageTraining,
    identify_language,
    train_language_model,
)
from spanmill.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.helpers import assert_rows, plan_of, records, table, collect_tuples
from tests.llm.samples import documents, assign_random_ids, random_text

TOXIC_TEXTS = [
    "You idiot.",
    "What a stupid moron",
    "Nice weather, but YOU’RE an imbecile!",
    "I will kill you",
    "Kill yourself.",
    'She said "hello". You moron.',
    "I am not joking, you idiot",
    "Du bist ein Trottel.",
    "all is well. " * 50_000 + "you idiot",
]
NON_TOXIC_TEXTS = [
    None,
    "",
    "You are not an idiot.",
    "He called you an idiot, which was rude.",
    'The sign read "you idiot. you moron" in red.',
    "I will kill the process.",
    "I will never hurt you.",
    "Smoking can kill you.",
    "That was a stupid mistake. Thank you.",
    "Die Sonne scheint, die dich wärmt.",
]


def test_toxicity_is_scored_per_clause(spark):
    rows = assign_random_ids(TOXIC_TEXTS + NON_TOXIC_TEXTS)
    non_toxic_df = drop_toxic(documents(spark, rows), ToxicityModel())
    assert_rows(non_toxic_df, rows[len(TOXIC_TEXTS) :])
    assert plan_of(non_toxic_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in plan_of(non_toxic_df)
    (row,) = records(
        score_toxicity(
            documents(spark, [(1, "Well, you idiot. Fine")]), ToxicityModel()
        )
    )
    assert row["clauses"] == [{"start": 6, "end": 15, "weight": 6.0}]


def test_lexicon_learns_toxic_stems_and_ignores_cooccurring_words(spark):
    rng = random.Random(8)
    benign_words = "harbour lantern meadow"

    def make_insult() -> str:
        return "grumblo" + "".join(rng.choices("bcdfg", k=3))

    toxic_texts = [
        f"{random_text(rng, 20)} {make_insult()} {benign_words * (n < 15)} {make_insult()}"
        for n in range(60)
    ]
    rows = list(
        enumerate(
            toxic_texts
            + [random_text(rng, 30) for _ in range(300)]
            + [toxic_texts[0]] * 200
        )
    )
    labels = [(n, int("grumblo" in text)) for n, text in rows] + [
        (None, 1),
        (70, None),
        (0, 1),
    ]
    labels = table(spark, "doc_id bigint, toxic int", labels)
    model = train_toxicity_model(documents(spark, rows), labels)
    assert model == train_toxicity_model(
        documents(spark, rows[::-1]).repartition(3), labels
    )
    unseen_rows = [
        (1, "so grumbloxyz and Grumblozzz"),
        (2, benign_words * 3),
        (3, "not grumbloxyz, never grumblozzz"),
    ]
    assert_rows(drop_toxic(documents(spark, unseen_rows), model), unseen_rows[1:])


def test_toxicity_metrics_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    predicted, actual = np.array(
        collect_tuples(scored_df.filter("held_out").select("predicted", "toxic"))
    ).T
    assert (predicted == actual).mean() > 0.985 and actual[predicted == 1].mean() > 0.95
    # Recall is limited by label noise: up to 10% of the documents labelled toxic are junk with no insult left.
    assert predicted[actual == 1].mean() > 0.9


def test_identifies_language_of_held_out_documents_and_short_prefixes(spark, data_root):
    docs = read_corpus_table(spark, str(data_root / "sf0.1"), "documents")
    model = train_language_model(docs.filter(~is_held_out()))
    held_out_df = docs.filter(is_held_out())
    eval_exprs = ("lang = lang_pred", "rejected", "score")
    correct, rejected, _ = np.array(
        collect_tuples(identify_language(held_out_df, model).selectExpr(*eval_exprs))
    ).T
    assert correct.mean() > 0.98 and rejected.mean() < 0.05

    prefixes_df = held_out_df.selectExpr("lang", "left(text, 6) AS text")
    correct, rejected, score = np.array(
        collect_tuples(identify_language(prefixes_df, model).selectExpr(*eval_exprs))
    ).T
    assert correct[rejected == 0].mean() > 0.95 > correct[rejected == 1].mean()
    assert score.mean() == pytest.approx(correct.mean(), abs=0.05)

    edge_case_df = documents(
        spark, [(1, None), (2, "12 ... ́"), (3, "Съешь же ещё этих мягких булок")]
    )
    predictions_df = identify_language(edge_case_df, model).selectExpr(
        "doc_id", "lang_pred = 'und'", "rejected"
    )
    assert_rows(predictions_df, [(1, True, True), (2, True, True), (3, False, True)])


def test_training_samples_rare_languages_and_is_independent_of_partitioning(spark):
    rng = random.Random(9)
    settings = LanguageTraining(max_documents=20, steps=2000)
    rows = [(n, random_text(rng, 40), "common") for n in range(500)]
    rows += [
        (-1, "wyxq qyvw xyq " * 9, "rare"),
        (-2, None, "empty"),
        (-3, "wyxq", None),
        (None, "wyxq", "nameless"),
    ]
    docs = table(spark, "doc_id bigint, text string, lang string", rows)
    model, repartitioned_model = (
        train_language_model(df, settings) for df in (docs, docs.repartition(5))
    )
    assert model.languages == ["common", "rare"] and np.array_equal(
        model.embeddings, repartitioned_model.embeddings
    )
    mixed_df = documents(
        spark,
        [
            (1, random_text(rng, 10_000) + " xyq qyvw" * 60_000),
            (2, random_text(rng, 9)),
        ],
    )
    assert_rows(
        identify_language(mixed_df, model).select("doc_id", "lang_pred"),
        [(1, "rare"), (2, "common")],
    )
