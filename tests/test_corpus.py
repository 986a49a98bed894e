import json
import random

import pytest

from spanmill.jobs.cleaning import clean_corpus, quarantine_rejects
from spanmill.session import session_settings
from spanmill.sources.corpus import (
    parse_documents,
    read_text_blocks,
    find_rejected_lines,
    split_blocks,
)
from tests.helpers import assert_rows, assert_same_rows, records, table

# Synthetic corpus with deliberately malformed lines and blocks.
MALFORMED_CORPUS = "\n".join(
    [
        "",
        "",
        "1|t|The zorvane|t|x",
        "1|a|of quil study",
        "1\t0\t11\tThe zorvane\tT121,T047\tC1",
        "1\t +4 \t011\tzorvane\tT999\t",
        "1\t7.0\t11\tbad\tT047\tC1",
        "1\t1234567890\t11\tlong\tT047\tC1",
        "1\t0\t3\tfive fields\tT047",
        "1\t0\t3\tseven\tT047\tC1\tmore",
        "1\t0\t3\tloses its last tab\tT047\t",
        "",
        " \xa0",
        "",
        "",
        "only one line",
        "",
        "no markers",
        "at all",
    ]
)


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_malformed_lines_are_skipped_and_reported(spark, line_end):
    blocks = split_blocks(
        table(
            spark,
            "corpus_files",
            [(7, MALFORMED_CORPUS.replace("\n", line_end)), (8, "")],
        )
    )
    entities = [
        {
            "start": 0,
            "end": 11,
            "text": "The zorvane",
            "type": "DRUG",
            "concept_id": "C1",
        },
        {"start": 4, "end": 11, "text": "zorvane", "type": "MISC", "concept_id": ""},
    ]
    assert_rows(
        parse_documents(blocks),
        [
            (7, 0, "1", "The zorvane|t|x of quil study", entities),
            (7, 2, "no markers", " ", []),
        ],
    )
    assert_rows(
        find_rejected_lines(blocks).select("block_no", "line_no", "reason"),
        [
            *((0, line_no, "bad_offset") for line_no in (4, 5)),
            *((0, line_no, "field_count") for line_no in (6, 7, 8)),
            (1, 0, "short_block"),
            (2, 0, "no_title_marker"),
            (2, 1, "no_abstract_marker"),
        ],
    )


@pytest.mark.parametrize("split_bytes", [61, 777, 1 << 27])
def test_text_blocks_are_independent_of_input_split_size(spark, tmp_path, split_bytes):
    rng = random.Random(split_bytes)
    lines = ["1|t|same é", "1|a|" + "long " * 40, "x\t1\t2", " ", "\xa0", "", "", ""]
    contents = [
        line_end.join(rng.choices(lines, k=80)) + "last"
        for line_end in ("\n", "\r\n", "\r")
    ]
    for file_no, content in enumerate(contents):
        (tmp_path / f"part {file_no}.txt").write_bytes(content.encode())
    (tmp_path / "zero.txt").write_bytes(b"")

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        blocks = records(read_text_blocks(spark, str(tmp_path)))
    assert_same_rows(
        blocks, split_blocks(table(spark, "corpus_files", list(enumerate(contents, 1))))
    )


def _make_pubtator_block(pmid: int, title: str, *mentions: tuple) -> str:
    lines = (
        f"{pmid}\t{title.index(text)}\t{title.index(text) + len(text)}\t{text}\t{ids}\t{c}"
        for text, ids, c in mentions
    )
    return "\n".join([f"{pmid}|t|{title}", f"{pmid}|a|", *lines])


@pytest.fixture
def corpus(tmp_path):
    corpus_dir = tmp_path / "corpus"
    corpus_dir.mkdir()
    (corpus_dir / "a.txt").write_text(
        _make_pubtator_block(
            1,
            "Zorvane of the quil gland study",
            ("Zorvane", "T109", "C1"),
            ("of the quil gland", "T023", "C2"),
        )
        + "\n\n"
        + _make_pubtator_block(
            2,
            "quil gland study x",
            ("quil", "T047", "C2"),
            ("study", "T999", "-1"),
            ("x", "T028", "C3"),
        )
    )
    (corpus_dir / "b.txt").write_text(
        _make_pubtator_block(
            1, "Zorvane salts", ("Zorvane", "T121", "C1"), ("alts", "T109", "C4")
        )
        + "\n\nodd"
    )
    return str(corpus_dir)


def _read_output_documents(output) -> list[tuple]:
    lines = [
        line
        for file in (output / "documents").glob("*.json")
        for line in file.read_text().splitlines()
    ]
    return sorted(
        (doc["pmid"], doc["text"], [tuple(e.values()) for e in doc["entities"]])
        for doc in map(json.loads, lines)
    )


def test_clean_corpus_processes_directory_of_text_files(spark, corpus, tmp_path):
    output = tmp_path / "new" / "out"
    unrefined = clean_corpus(spark, corpus, str(output), function_words=None)
    assert unrefined.figures == {"text_conflicts": 1, "concept_conflicts": 1}
    assert _read_output_documents(output)[0] == (
        "1",
        "Zorvane of the quil gland study ",
        [(8, 25, "of the quil gland", "ANATOMY", "C2")],
    )

    refined = clean_corpus(spark, corpus, str(output))
    assert refined.figures == unrefined.figures | {
        "misaligned": 1,
        "short": 1,
        "stop_word": 1,
    }
    assert _read_output_documents(output) == [
        ("1", "Zorvane of the quil gland study ", [("quil gland", "ANATOMY", 15, 25)]),
        ("1", "Zorvane salts ", [("Zorvane", "DRUG", 0, 7)]),
        ("2", "quil gland study x ", [("quil", "ANATOMY", 0, 4)]),
    ]


def test_rejects_are_quarantined_and_counted(spark, corpus, tmp_path):
    result = quarantine_rejects(spark, corpus, str(tmp_path / "out"))
    assert {reason: count for reason, count in result.figures.items() if count} == {
        "short_block": 1
    }
    assert_rows(
        spark.read.parquet(str(tmp_path / "out" / "rejects")),
        [(2, 1, 0, "short_block", "odd")],
    )
