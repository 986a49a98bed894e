import json
import math
import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from spanmill.jobs import datasets as jobs
from spanmill.operators import balance, bio, splits, subwords
from spanmill.plans import datasets
from spanmill.session import session_settings
from spanmill.sources.datasets import (
    SPLIT_NAMES,
    read_documents,
    read_sequences,
    read_splits,
)
from spanmill.sources.tables import read_table
from tests import brute_force
from tests.helpers import assert_rows, assert_same_rows, records, table, collect_tuples
from tests.samples import random_edge_case_text


def _make_document_rows(*type_lists):
    return [
        (
            10 * n,
            "0",
            "x",
            (
                types
                if types is None
                else [("x", entity_type, 0, 1) for entity_type in types]
            ),
        )
        for n, types in enumerate(type_lists)
    ]


def test_class_balance_breaks_ties_by_first_occurrence(spark):
    report = balance.class_balance(
        table(spark, "labeled_docs", _make_document_rows(None, "", "CB", "AAAB", "CA"))
    )
    assert_rows(
        report,
        [
            ("A", 1, 4, "8 / 4", 2.0, 2.0),
            ("C", 2, 2, "8 / 2", 4.0, 4.0),
            ("B", 3, 2, "8 / 2", 4.0, 4.0),
        ],
    )


def test_document_label_is_most_frequent_entity_type(spark):
    labelled = splits.label_documents(
        table(spark, "labeled_docs", _make_document_rows(None, "", "BAAB", "ZAA"))
    )
    assert_rows(
        labelled.select("doc_no", "doc_label"),
        [(0, "NO_ENTITY"), (10, "NO_ENTITY"), (20, "B"), (30, "A")],
    )


@pytest.mark.parametrize("count", [1, 2, 7, 1003])
def test_stratified_split_has_exact_sizes_regardless_of_partitioning(
    spark, count, caplog
):
    rng = random.Random(count)
    rows = _make_document_rows(
        "Z", *(rng.choice(["A", "A", "A", "B", "C", None]) for _ in range(count - 1))
    )
    documents = table(spark, "labeled_docs", rows)
    assignments = records(
        splits.stratified_split(documents).select("doc_no", "doc_label", "split_name")
    )

    held_out = math.ceil(count / 5)
    sizes = Counter(row["split_name"] for row in assignments)
    assert [sizes[name] for name in SPLIT_NAMES] == [
        count - held_out,
        held_out // 2,
        math.ceil(held_out / 2),
    ]
    counts = Counter((row["doc_label"], row["split_name"]) for row in assignments)
    for quota in records(splits.compute_split_sizes(documents)):
        assert [counts[quota["doc_label"], name] for name in SPLIT_NAMES] == [
            quota[f"{n}_docs"] for n in SPLIT_NAMES
        ]
    assert "cannot be stratified" in caplog.text

    reordered = table(spark, "labeled_docs", rows[::-1]).repartition(3)
    assert_same_rows(
        splits.stratified_split(reordered).select("doc_no", "doc_label", "split_name"),
        assignments,
    )


def test_stratified_split_respects_seed_and_ratios(spark, join_strategy):
    documents = table(spark, "labeled_docs", _make_document_rows(*"A" * 100))
    test_dfs = (
        splits.stratified_split(documents, (1, 0, 1), seed).filter(
            "split_name = 'test'"
        )
        for seed in (1, 2)
    )
    first, second = ({row.doc_no for row in df.collect()} for df in test_dfs)
    assert len(first) == len(second) == 50
    assert 10 < len(first & second) < 40


def test_bio_tagging_overwrites_earlier_entities_in_list_order(spark, tiny_batches):
    rng = random.Random(7)
    rows = [(0, "0", " ", None)]
    expected = [(0, [], [])]
    for doc_no in range(1, 40):
        text = random_edge_case_text(rng, rng.randrange(9))
        spans = brute_force.find_token_spans(text)
        offsets = [
            *range(-8, len(text) + 8),
            *(bound for span in spans * 6 for bound in span),
        ]
        entities = [
            ("", rng.choice("XY"), *rng.choices(offsets, k=2)) for _ in range(25)
        ]
        tags = ["O"] * len(spans)
        for _, label, start, end in entities:
            if start in dict(spans) and end in dict(spans).values():
                tags = [
                    f"{'BI'[s > start]}-{label}" if start <= s < end else tag
                    for tag, (s, _) in zip(tags, spans)
                ]
        rows.append((doc_no, "0", text, entities))
        expected.append((doc_no, brute_force.tokens(text), tags))
    assert_rows(
        bio.to_bio(table(spark, "labeled_docs", rows)).select(
            "doc_no", "tokens", "ner_tags"
        ),
        expected,
    )


def test_extract_chunks_handles_invalid_bio_sequences(spark):
    rng = random.Random(8)
    tag_sequences = [
        rng.choices(["O", "B-X", "I-X", "I-Y", "B-O", "I-O"], k=n % 9)
        for n in range(120)
    ]
    rows = [
        (n, "test", list(map(str, range(len(tags)))), tags)
        for n, tags in enumerate(tag_sequences)
    ]
    expected = [
        (n, first, last, entity_type, " ".join(map(str, range(first, last + 1))))
        for n, tags in enumerate(tag_sequences)
        for first, last, entity_type in brute_force.chunks(tags)
    ]
    assert_rows(bio.extract_chunks(table(spark, "bio_sequences", rows)), expected)


def test_validate_splits_reports_tags_unseen_in_training(spark):
    rows = [
        (1, "train", ["a", "b"], ["O", "I-X"]),
        (2, "train", [], []),
        (3, "test", ["a", "b", "c"], ["I-Z", "B-Y", "B-Y"]),
        (4, "test", ["a"], ["O"]),
    ]
    assert_rows(
        bio.validate_splits(table(spark, "bio_sequences", rows)),
        [("train", 2, 1, 2, 1, 1, [], 0), ("test", 2, 0, 4, 3, 1, ["B-Y", "I-Z"], 1)],
    )


def _make_json_documents(count: int, first_id: int = 0) -> list[dict]:
    entity = {"text": "quil", "start": 4, "end": 8}
    return [
        {
            "pmid": f"{n:03d}",
            "text": "the quil.",
            "entities": [entity | {"type": "AB"[n % 2]}],
        }
        for n in range(first_id, first_id + count)
    ]


def test_read_documents_preserves_order_in_both_json_formats(spark, tmp_path):
    for name, first_id in (("a array.json", 0), ("c array.json", 3)):
        (tmp_path / name).write_text(
            "\n" * 5000 + json.dumps(_make_json_documents(3, first_id), indent=2)
        )
    (tmp_path / "b.json").write_text(
        "\n".join(map(json.dumps, _make_json_documents(30)))
    )
    for pattern, file_format, count in (
        ("*array.json", "json-array", 6),
        ("b.json", "json", 30),
    ):
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
            documents = read_documents(
                spark, f"{tmp_path}/{pattern}", file_format
            ).select("doc_no", "pmid")
        assert_rows(documents, [(n + 1, f"{n:03d}") for n in range(count)])
        with pytest.raises((PySparkException, Py4JJavaError)):
            read_documents(spark, str(tmp_path), file_format)
    assert jobs.class_balance_report(spark, str(tmp_path / "b.json")).figures == {
        "total_entities": 30
    }


def test_prepared_training_set_round_trips(spark, tmp_path):
    source = tmp_path / "dataset.json"
    output = str(tmp_path / "out")
    for count in (40, 20):
        source.write_text(json.dumps(_make_json_documents(count)))
        result = jobs.prepare_training_set(spark, str(source), output)
    assert result.figures == {"train": 16, "validation": 2, "test": 2, "labels": 3}
    assert {tuple(row.label_ids) for row in result.rows.collect()} == {
        (2, 0, 2),
        (2, 1, 2),
    }
    assert spark.read.json(f"{output}/documents/split_name=test").count() == 2

    loaded = read_sequences(spark, output)
    assert_same_rows(
        loaded.drop("seq_id"), result.rows.select("split_name", "tokens", "ner_tags")
    )
    labels = bio.LabelSet.load(spark, f"{output}/labels.json")
    assert (
        labels.label_to_id == {"B-A": 0, "B-B": 1, "O": 2}
        and labels.id_to_label[1] == "B-B"
    )


def test_invalid_splits_raise_descriptive_errors(spark, tmp_path):
    (tmp_path / "train.json").write_text(
        json.dumps([{"tokens": ["a", "b"], "ner_tags": ["O"]}])
    )
    with pytest.raises(FileNotFoundError, match="the test split is missing"):
        read_splits(spark, {"test": str(tmp_path / "test.json")})
    with pytest.raises(
        (PySparkException, Py4JJavaError),
        match="sequence 1 of split train has 2 tokens but 1 tags",
    ):
        bio.validate_splits(
            read_splits(spark, {"train": str(tmp_path / "train.json")})
        ).collect()


PIECES = [
    "[UNK]",
    "[CLS]",
    "[SEP]",
    "un",
    "unab",
    "##able",
    "##l",
    "##e",
    "a",
    "##a",
    "\U0001d6fc",
]


def test_subword_tokenization_uses_greedy_longest_match(spark, join_strategy):
    cases = {
        "unable": ["unab", "##l", "##e"],
        "Unable": ["[UNK]"],
        "unx": ["[UNK]"],
        "\xa0 ": [],
        "\U0001d6fca": ["\U0001d6fc", "##a"],
        "a" * 100: ["a", *["##a"] * 99],
        "a" * 101: ["[UNK]"],
    }
    vocabulary = subwords.SubwordVocabulary(
        table(spark, "piece_vocab", list(enumerate(PIECES)))
    )
    tokenized = vocabulary.cut(
        table(spark, "seq_id bigint, tokens array<string>", [(1, list(cases)), (2, [])])
    )
    expected = [[PIECES.index(piece) for piece in pieces] for pieces in cases.values()]
    assert collect_tuples(tokenized.select("seq_id", "pieces")) == [
        (1, expected),
        (2, []),
    ]


def test_encoding_truncates_mid_token_and_quarantines_unseen_tags(spark, tmp_path):
    rows = [
        (
            1,
            "train",
            ["[UNK]", " ", "x", "unable", "a"],
            ["O", "B-X", "O", "B-X", "B-X"],
        ),
        (2, "validation", [], []),
        (3, "test", ["a"], ["B-Y"]),
    ]
    sequences = table(spark, "bio_sequences", rows)
    pieces = table(spark, "piece_vocab", list(enumerate(PIECES)))
    sequences.write.parquet(f"{tmp_path}/sequences")
    pieces.write.parquet(f"{tmp_path}/pieces")
    result = jobs.encode_model_inputs(
        spark, f"{tmp_path}/sequences", f"{tmp_path}/pieces", f"{tmp_path}/out", 6
    )
    assert collect_tuples(result.rows) == [
        (1, "train", [1, 0, 0, 4, 6, 2], [-100, 1, 1, 0, -100, -100]),
        (2, "validation", [1, 2], [-100, -100]),
    ]
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/out/quarantine").select("seq_id", "unseen_tags")
    ) == [(3, ["B-Y"])]
    assert bio.LabelSet.load(spark, f"{tmp_path}/out/labels.json").labels == [
        "B-X",
        "O",
    ]
    report = subwords.build_truncation_report(
        sequences, subwords.SubwordVocabulary(pieces), 6
    )
    assert collect_tuples(report.filter("split_name = 'train'")) == [
        ("train", 1, 6, 1, 1, 2, 1)
    ]


def test_length_quantile_rank_error_is_within_half_a_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vocabulary = subwords.SubwordVocabulary(read_table(spark, data_dir, "piece_vocab"))
    tokenized = records(
        vocabulary.cut(read_table(spark, data_dir, "bio_sequences")).select(
            "split_name", "pieces"
        )
    )
    estimates = records(datasets.sequence_length_quantiles(spark, data_dir))
    assert len(estimates) == 12
    for row in estimates:
        lengths = [
            2 + sum(map(len, seq["pieces"]))
            for seq in tokenized
            if seq["split_name"] == row["split_name"]
        ]
        assert (row["sequence_count"], row["max_length"]) == (
            len(lengths),
            max(lengths),
        )
        assert row["piece_length"] in lengths
        assert 100 * sum(n <= row["piece_length"] for n in lengths) >= (
            row["pct"] - 0.5
        ) * len(lengths)
        assert 100 * sum(n < row["piece_length"] for n in lengths) <= (
            row["pct"] + 0.5
        ) * len(lengths)
