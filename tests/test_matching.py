import random
import unicodedata

import pytest
from pyspark.ml import PipelineModel

from spanmill.operators import lexicons, matching
from spanmill.operators.annotator import build_annotator
from spanmill.operators.matching import PhraseMatcher, aggregate_dictionary_phrases
from spanmill.sources.dictionary import read_dictionary
from spanmill.sources.storage import temporary_scratch
from spanmill.streaming.runner import append_to_files
from tests import brute_force
from tests.helpers import assert_rows, assert_same_rows, table, collect_tuples
from tests.samples import random_edge_case_text

RNG = random.Random(9)
TEXTS = [None, "", *(random_edge_case_text(RNG, 14) for _ in range(40)), "quil " * 40]
PHRASES = [
    "",
    " \t",
    "QUIL " * 35,
    *(random_edge_case_text(RNG, 1 + n % 3) for n in range(150)),
]


@pytest.fixture
def texts(spark):
    return table(spark, "article_id bigint, text string", list(enumerate(TEXTS)))


@pytest.fixture
def lines(spark):
    return table(spark, "dictionary_lines", [(phrase, 1) for phrase in PHRASES * 2])


def _expected_matches(filter_hits=lambda hits: hits):
    return [
        (n, *hit)
        for n, text in enumerate(TEXTS)
        for hit in filter_hits(brute_force.hits(text or "", PHRASES))
    ]


def test_hits_match_brute_force(texts, lines, join_strategy, tiny_batches):
    assert_rows(
        PhraseMatcher.from_lines(lines).hits(texts, "text", "article_id"),
        _expected_matches(),
    )


def test_saturated_prefilter_does_not_change_hits(
    texts, lines, join_strategy, monkeypatch
):
    monkeypatch.setattr(matching, "sieve_words", lambda prefixes: 1)
    assert_rows(
        PhraseMatcher.from_lines(lines).hits(texts, "text", "article_id"),
        _expected_matches(),
    )


def test_false_positives_stay_low_when_lexicon_exceeds_prefilter_capacity(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr("spanmill.functions.sieve.MAX_SIEVE_WORDS", 512)
    texts = spark.range(200).selectExpr(
        "id", "concat_ws(' ', 'the', sequence(id * 50, id * 50 + 48)) AS text"
    )
    for size in (600, 6000):
        lines = spark.range(size).selectExpr(
            "concat_ws(' ', 'the', id, id + 1) AS phrase"
        )
        candidates = collect_tuples(
            PhraseMatcher.from_lines(lines)
            .candidates(texts.coalesce(1), "text")
            .select("phrase_key")
        )
        hits = [(f"the {n} {n + 1}",) for n in range(0, size, 50)]
        assert (
            all(candidates.count(hit) == 1 for hit in hits)
            and len(candidates) < len(hits) + 0.03 * 200 * 50
        )


def test_unicode_alphanumeric_phrases_match_themselves(spark):
    characters = [
        c for c in map(chr, range(0x110000)) if unicodedata.category(c)[0] in "LN"
    ]
    phrases = [
        "a" + "".join(characters[i : i + 50]) + "z"
        for i in range(0, len(characters), 50)
    ]
    lines = table(spark, "phrase string", [(phrase,) for phrase in phrases])
    assert_same_rows(
        PhraseMatcher.from_lines(lines)
        .hits(lines, "phrase")
        .selectExpr("entity_text AS phrase"),
        lines,
    )


def test_overlapping_hits_resolve_to_longest_match(texts, lines, join_strategy):
    assert_rows(
        lexicons.find_longest_matches(texts, PhraseMatcher.from_lines(lines)),
        _expected_matches(brute_force.without_overlaps),
    )


def test_empty_dictionary_matches_nothing(texts, lines, join_strategy):
    matcher = PhraseMatcher.from_lines(lines.filter("phrase = ''"))
    assert {tuple(row.hits) for row in matcher.annotate(texts, "text").collect()} == {
        ()
    }


def test_dictionary_phrases_are_normalized_and_deduplicated(spark, tmp_path):
    (tmp_path / "terms.txt").write_bytes("KV-12\r\n kv -\xa012\n\n \nÉa\nEa".encode())
    phrases = aggregate_dictionary_phrases(
        read_dictionary(spark, str(tmp_path / "terms.txt"))
    )
    assert_rows(phrases, [("kv - 12", 3, 2, 1), ("éa", 1, 1, 1), ("ea", 1, 1, 1)])


def test_saved_annotator_preserves_params_and_supports_streaming(
    spark, tmp_path, join_strategy
):
    lines = table(spark, "dictionary_lines", [("Quil", 1), ("Quil gland", 1)])
    build_annotator(
        lines, ("a", "b"), output_col="found", case_sensitive=True, entity_value="ORGAN"
    ).save(f"{tmp_path}/m")
    annotator = PipelineModel.load(f"{tmp_path}/m")
    notes = table(
        spark,
        "a string, b string",
        [("quil Quil", "gland"), (None, "Quil"), (None, "Quil"), (None, None)],
    )
    annotated = annotator.transform(notes)
    assert collect_tuples(
        annotated.selectExpr(
            "size(tokens)", "found.begin", "found.end", "found.result", "found.entity"
        )
    ) == [
        (0, [], [], [], []),
        *[(1, [0], [3], ["Quil"], ["ORGAN"])] * 2,
        (3, [5, 5], [8, 14], ["Quil", "Quil gland"], ["ORGAN"] * 2),
    ]

    notes.write.parquet(f"{tmp_path}/in")
    stream = annotator.transform(
        spark.readStream.schema(notes.schema).parquet(f"{tmp_path}/in")
    )
    append_to_files(
        stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    ).awaitTermination()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), annotated)


def test_non_broadcast_annotator_is_reusable_across_micro_batches(
    spark, texts, lines, no_broadcast
):
    annotator = build_annotator(lines, ("text",))
    for _ in range(2):
        with temporary_scratch(spark):
            assert annotator.transform(texts).selectExpr(
                "sum(size(dictionary_entities))"
            ).first()[0] == len(_expected_matches())
