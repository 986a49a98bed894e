"""Check reports against hand-calculated results on small synthetic inputs, including ties and nulls."""

import json
import math
from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spanmill.functions.logits import LABELS
from spanmill.plans import cleaning, concepts, datasets, dictionary, evaluation, feed
from spanmill.sources.tables import SCHEMAS, get_table_path
from tests.helpers import assert_rows
from tests.samples import make_piece_rows

DISEASE = "T047"
DRUG = "T121"
GENE = "T028"
CHEMICAL = "T109"


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes the given tables as Parquet and runs a query. Tables persist across calls."""

    def run_query(query, **tables: list[tuple]):
        for name, rows in tables.items():
            schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
            records = [dict(zip(schema.names, row, strict=True)) for row in rows]
            pq.write_table(
                pa.Table.from_pylist(records, schema),
                get_table_path(str(tmp_path), name),
            )
        return query(spark, str(tmp_path))

    return run_query


def _make_annotation_rows(*rows: tuple) -> list[tuple]:
    """Build annotations from ``article_id, mention, type_ids, concept_id``, numbered from 1 and returned in reverse."""
    return [
        (n, article_id, 10 * n, 10 * n + 4, *rest)
        for n, (article_id, *rest) in enumerate(rows, 1)
    ][::-1]


def _make_labelled_documents(*documents: list[tuple] | None) -> list[tuple]:
    return [
        (n, "p", "", entities and [(*entity, 0, 1) for entity in entities])
        for n, entities in enumerate(documents)
    ]


def test_text_resolves_to_highest_priority_class_regardless_of_frequency(run):
    annotations = _make_annotation_rows(
        *[(1, "quil", DISEASE, None)] * 2,
        (1, "quil", None, None),
        (2, "quil", GENE, None),
        (2, "Quil", DRUG, None),
        (2, "\xa0Zor", CHEMICAL, None),
        (2, "zor", DRUG, None),
        (2, "a  b", DRUG, None),
        (2, "a b", GENE, None),
        (2, " ", DRUG, None),
        (2, "", DISEASE, None),
    )
    classes = ["GENE_PROTEIN", "DISEASE", "MISC"]
    assert_rows(
        run(cleaning.ambiguous_texts, annotations=annotations),
        [("quil", classes, "GENE_PROTEIN", 1, 3)],
    )
    assert_rows(
        run(cleaning.normalized_text_conflicts),
        [
            ("quil", 5, 2, 4, "GENE_PROTEIN", False),
            ("zor", 2, 2, 2, "DRUG", True),
            ("", 2, 2, 2, "DRUG", True),
        ],
    )


def test_concept_uses_most_frequent_class_and_name_with_first_seen_tiebreak(run):
    annotations = _make_annotation_rows(
        (1, "zor", None, "C1"),
        (1, " Quil", GENE, "C1"),
        (1, "a", DRUG, "C2"),
        (2, "b", DISEASE, "C2"),
        (2, "b", DISEASE, "C2"),
        (3, " ", DRUG, "C3"),
        *(
            (3, "x", type_id, unlinked_id)
            for type_id in (DRUG, GENE)
            for unlinked_id in ("-1", None)
        ),
    )
    assert_rows(
        run(cleaning.ambiguous_concepts, annotations=annotations),
        [("C1", 2, 2, "MISC", 1, True), ("C2", 2, 3, "DISEASE", 2, False)],
    )
    assert_rows(
        run(concepts.concept_lexicon),
        [
            ("C1", "zor", "MISC", ["quil", "zor"], 2, 1),
            ("C2", "b", "DISEASE", ["a", "b"], 3, 2),
            ("C3", " ", "DRUG", [], 1, 1),
        ],
    )


def test_custom_rules_change_conflict_resolution(run):
    annotations = _make_annotation_rows(
        (1, "quil", GENE, None),
        (1, " Quil", DISEASE, "C1"),
        (1, "zor", "T903", None),
        (1, "ZOR", "T904", "C1"),
        (1, "zor", None, None),
        (2, "zor", "T904", "C1"),
        (2, "yeast", DRUG, None),
        (2, "yeast", "T901", None),
    )
    reconciled_df = run(
        cleaning.reconcile_with_custom_rules,
        annotations=[*annotations, (9, *annotations[0][1:])],
    )
    assert_rows(
        reconciled_df.select(
            "annotation_id", "mention", "mapped_class", "entity_class"
        ),
        [
            (2, " Quil", "DISEASE", "DEVICE"),
            (4, "ZOR", "DEVICE", "DEVICE"),
            (6, "zor", "DEVICE", "DEVICE"),
            (8, "yeast", "ORGANISM", "ORGANISM"),
        ],
    )


def test_unmapped_type_report(run):
    annotations = _make_annotation_rows(
        (1, "z", f"T999,{DRUG}", None),
        (1, "a", f"T999, {DRUG}", None),
        (1, "b", None, None),
        (2, "c", f",{DRUG}", None),
        (3, "c", "", None),
        (3, "d", f"{DRUG},T999", None),
    )
    expected = [("T999", 2, 1, 2 / 6, 1, "z"), ("", 3, 3, 3 / 6, 1, "c")]
    assert_rows(run(concepts.unmapped_type_report, annotations=annotations), expected)


def test_concept_index_ranks_by_mention_count_then_article_id(run):
    annotations = _make_annotation_rows(
        *((article_id, "x", DRUG, "C1") for article_id in (3, 3, 2, 1, 99)),
        (1, "x", DRUG, "-1"),
    )
    articles = [(1, None, "", ""), (2, "same", "", ""), (3, "same", "", "")]
    assert_rows(
        run(
            concepts.concept_article_index,
            annotations=[*annotations, (7, 2, 30, 99, "y", GENE, "C1")],
            articles=articles,
        ),
        [
            ("C1", 3, "same", [10, 20], 2, 1, 3),
            ("C1", 1, None, [40], 1, 2, 3),
            ("C1", 2, "same", [30], 1, 3, 3),
        ],
    )


def test_drug_disease_cooccurrence_uses_majority_class(run):
    annotations = _make_annotation_rows(
        *(
            (article_id, "x", type_id, "drug")
            for article_id, type_id in ((1, DRUG), (1, DRUG), (2, DISEASE))
        ),
        *((article_id, "x", DISEASE, "ill") for article_id in (1, 2, 3)),
        (4, "x", GENE, "gene"),
        (5, "x", DRUG, "-1"),
    )
    assert_rows(
        run(concepts.drug_disease_cooccurrence, annotations=annotations),
        [("drug", "ill", 2, 2, 3, 2 * 4 / 6)],
    )


def test_top_mentions_break_ties_by_text_and_are_limited_to_twenty(run):
    documents = _make_labelled_documents(
        [("Quil ", "A"), ("quil", "A"), (" ", "A")],
        None,
        [(letter, "A") for letter in "zyxwvutsrqponmlkjihgfe"],
    )
    tied_rows = [
        ("A", rank, letter, 1, 1, 1 / 24)
        for rank, letter in enumerate("efghijklmnopqrstuvw", 2)
    ]
    assert_rows(
        run(datasets.top_mentions_per_class, labeled_docs=documents),
        [("A", 1, "quil", 2, 1, 2 / 24), *tied_rows],
    )


def test_labels_and_their_weights_come_from_the_train_split(run):
    tags = ["O", "I-Z", "B-a", "B-Z", "B-O"]
    sequences = [
        (1, "train", [" "] * 5, tags),
        (2, "train", ["x"], ["O"]),
        (3, "test", ["x"], ["B-A"]),
    ]
    assert_rows(
        run(datasets.label_vocabulary, bio_sequences=sequences),
        [
            ("B-O", 0, "O", 1),
            ("B-Z", 1, "Z", 1),
            ("B-a", 2, "a", 1),
            ("I-Z", 3, "Z", 1),
            ("O", 4, "O", 2),
        ],
    )
    documents = _make_labelled_documents(
        [("x", "Z"), ("x", "Z"), ("x", "A")], None, [("x", "A"), ("x", "O")]
    )
    assert_rows(
        run(datasets.label_weight_vector, labeled_docs=documents),
        [
            ("B-O", 0, 5.0),
            ("B-Z", 1, 2.5),
            ("B-a", 2, 1.0),
            ("I-Z", 3, 2.5),
            ("O", 4, 1.0),
        ],
    )


def test_entity_scores_epoch_comparison_and_confusion_matrix(run):
    gold_tags = ["B-DRUG", "I-DRUG", "B-DRUG", "B-MISC"]
    pieces = [
        *make_piece_rows(1, 1, gold_tags, ["B-DRUG", "O", "B-DRUG", "B-DISEASE"]) * 2,
        *make_piece_rows(1, 2, gold_tags, ["I-DRUG", "I-DRUG", "O", "O"]),
        (2, 2, 1, 0, 1, LABELS.index("B-ANATOMY"), [1.0] * 23),
        (3, 2, 1, 0, 1, None, [1.0] * 23),
    ]
    assert_rows(
        run(evaluation.entity_scores_by_class, piece_logits=pieces),
        [
            (1, "DRUG", 2, 2, 1, 0.5, 0.5, 0.5),
            (1, "MISC", 1, 0, 0, 0.0, 0.0, 0.0),
            (1, "DISEASE", 0, 1, 0, 0.0, 0.0, 0.0),
            (2, "DRUG", 2, 1, 1, 1.0, 0.5, 2 / 3),
            (2, "MISC", 1, 0, 0, 0.0, 0.0, 0.0),
            (2, "ANATOMY", 1, 1, 1, 1.0, 1.0, 1.0),
        ],
    )
    assert_rows(
        run(evaluation.compare_epochs),
        [(1, 2, "DRUG", 0, 1, 1, 0), (1, 2, "MISC", 0, 0, 0, 1)],
    )
    assert_rows(
        run(evaluation.token_confusion_matrix),
        [
            (1, "B-DRUG", "B-DRUG", 2, 1.0),
            (1, "I-DRUG", "O", 1, 1.0),
            (1, "B-MISC", "B-DISEASE", 1, 1.0),
            (2, "B-DRUG", "I-DRUG", 1, 0.5),
            (2, "B-DRUG", "O", 1, 0.5),
            (2, "I-DRUG", "I-DRUG", 1, 1.0),
            (2, "B-MISC", "O", 1, 1.0),
            (2, "B-ANATOMY", "B-ANATOMY", 1, 1.0),
        ],
    )


def test_weighted_loss_handles_high_cardinality_entity_types(run):
    documents = _make_labelled_documents(
        [("x", "DRUG"), *(("x", f"type {n}") for n in range(19_999))]
    )
    pieces = [
        (1, 1, n, 0, 1, LABELS.index(tag), [0.0] * 23)
        for n, tag in enumerate(["B-DRUG", "O"])
    ]
    loss_df = run(
        evaluation.weighted_token_loss, piece_logits=pieces, labeled_docs=documents
    )
    assert_rows(loss_df, [(1, 2, 20_001.0, math.log(23), math.log(23))])


ARTICLES = [(1, "a", "quil gland", "QUIL"), (2, "b", None, "Quil-x")]
DICTIONARY_ROWS = [
    ("quil", 1),
    ("QUIL", 2),
    ("Quil  gland", 1),
    ("unused", 1),
    (" ", 1),
]


def test_dictionary_usage_recall_and_entity_linking(run):
    assert_rows(
        run(
            dictionary.dictionary_usage,
            articles=ARTICLES,
            dictionary_lines=DICTIONARY_ROWS,
        ),
        [
            ("quil", 3, 2, "QUIL"),
            ("quil gland", 1, 1, "quil gland"),
            ("unused", 0, 0, None),
        ],
    )
    annotations = [
        (4, 1, 0, 4, "quil", DRUG, "C1"),
        (3, 1, 0, 4, "Quil ", GENE, "C9"),
        (2, 1, 5, 10, "quil", DRUG, "-1"),
        (1, 7, 0, 4, "quil gland", DISEASE, None),
    ]
    assert_rows(
        run(dictionary.dictionary_vs_annotations, annotations=annotations),
        [
            ("DRUG", 2, 1, 0.5, None, None),
            ("GENE_PROTEIN", 1, 1, 1.0, None, None),
            ("ALL", 2, 1, 0.5, 3, 1 / 3),
        ],
    )
    linked_rows = [
        (*span, "quil", "C9", 2, 0.5) for span in ((1, 0, 4), (1, 11, 15), (2, 1, 5))
    ]
    assert_rows(
        run(dictionary.link_entities_to_concepts),
        [*linked_rows, (1, 0, 10, "quil gland", None, 0, None)],
    )


def test_typed_lexicon_uses_most_frequent_type_with_alphabetical_tiebreak(run):
    documents = _make_labelled_documents(
        [("Gland", "Z"), ("gland", "A"), (" ", "A"), ("quil - X", "A")],
        [("quil-x", "Z")] * 2,
    )
    assert_rows(
        run(dictionary.match_typed_lexicon, articles=ARTICLES, labeled_docs=documents),
        [(1, 5, 10, "gland", "gland", "A", 1), (2, 1, 7, "Quil-x", "quil - x", "Z", 2)],
    )


def test_dictionary_gaps_come_from_the_latest_epoch(run):
    pieces = [
        *make_piece_rows(1, 1, ["O"], ["B-MISC"]),
        *make_piece_rows(
            1,
            2,
            ["O"] * 6,
            ["B-DRUG", "B-DRUG", "B-DRUG", "B-MISC", "I-MISC", "B-DRUG"],
        ),
        *make_piece_rows(9, 1, ["O"], ["B-MISC"]),
    ]
    tables = {
        "articles": [(1, "a", "x X k a", "b")],
        "dictionary_lines": [("K", 3)],
        "piece_logits": pieces,
    }
    score = math.exp(5) / (math.exp(5) + 22)
    expected = [("x", "DRUG", 2, 1, score), ("a b", "MISC", 1, 1, score)]
    assert_rows(run(dictionary.dictionary_gaps_from_model, **tables), expected)


def _make_timestamp(day: int, hour: int, minute: int = 0) -> datetime:
    return datetime(2025, 3, day, hour, minute, tzinfo=UTC)


def _make_title_payload(title: str) -> bytes:
    return json.dumps({"title": title}).encode()


FRAMES = [
    (n, "articles", 0, *frame)
    for n, frame in enumerate(
        [
            (_make_timestamp(1, 23, 59), b"a", _make_title_payload("quil quil")),
            (_make_timestamp(2, 0), b"a", _make_title_payload("Quil gland")),
            (_make_timestamp(2, 0), b"a", _make_title_payload("none")),
            (_make_timestamp(4, 12), b"b", None),
            (_make_timestamp(4, 11), b"b", _make_title_payload("quil gland")),
            (_make_timestamp(4, 10, 59), b"a", b"{"),
            (_make_timestamp(1, 23), None, _make_title_payload("quil")),
        ]
    )
]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (
            feed.trending_phrases,
            [
                (date(2025, 3, 1), 1, "quil", 2, 0, 2),
                (date(2025, 3, 2), 1, "quil gland", 1, 0, 1),
                (date(2025, 3, 4), 1, "quil", 1, 0, 1),
                (date(2025, 3, 4), 2, "quil gland", 1, 0, 1),
            ],
        ),
        (
            feed.stream_latest_entities_upsert,
            [("a", 2, _make_timestamp(2, 0), "none", 0, [])],
        ),
        (
            feed.stream_hourly_phrase_counts,
            [
                (_make_timestamp(1, 23), "quil", 3, 2),
                *(
                    (hour, key, 1, 1)
                    for hour in (_make_timestamp(2, 0), _make_timestamp(4, 11))
                    for key in ("quil", "quil gland")
                ),
            ],
        ),
        (
            feed.serving_view_merge,
            [
                ("quil", 4, 1, 5, 2, _make_timestamp(4, 11)),
                ("quil gland", 1, 1, 2, 2, _make_timestamp(4, 11)),
            ],
        ),
        (
            feed.stream_feed_health,
            [
                ("articles", 0, date(2025, 3, 1), 2, 1, 0, 0, 1, 22 + 17),
                ("articles", 0, date(2025, 3, 2), 2, 0, 0, 0, 0, 23 + 17),
                ("articles", 0, date(2025, 3, 4), 3, 0, 1, 1, 1, 23 + 1),
            ],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_feed_views_handle_ties_tombstones_and_late_frames(run, query, expected):
    assert_rows(
        run(query, feed_frames=FRAMES, dictionary_lines=DICTIONARY_ROWS), expected
    )
