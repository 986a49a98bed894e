"""Test the pretrained encoder against a reference model that scores one subword at a time."""

import gzip
import json
import random
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

from spanmill.functions.logits import LABELS
from spanmill.jobs import models as jobs
from spanmill.ml.encoder import EncoderTagger
from spanmill.ml.training import ModelError
from spanmill.sources.tables import read_table
from tests import brute_force
from tests.helpers import assert_rows, assert_same_rows, track_rows_read, table
from tests.samples import random_edge_case_text

BASE_TABLES = ("piece_vocab", "piece_vectors", "encoder_weights")


class ReferenceModel:
    def __init__(self, model_dir, fine_tuned: bool):
        vocabulary, vectors, base, adapters = (
            pq.read_table(model_dir / f"{name}.parquet").to_pylist()
            for name in (*BASE_TABLES, "adapter_weights")
        )

        def matrix(rows: list[dict], name: str) -> np.ndarray:
            return np.array(
                [
                    r["weights"]
                    for r in sorted(rows, key=lambda r: r["row_no"])
                    if r["matrix"] == name
                ]
            )

        vectors_by_id = {row["piece_id"]: row["vector"] for row in vectors}
        self.vectors = {
            row["piece"]: vectors_by_id[row["piece_id"]] for row in vocabulary
        }
        self.context = matrix(base, "context") + fine_tuned * 2 * matrix(
            adapters, "up"
        ) @ matrix(adapters, "down")
        self.head = matrix(adapters if fine_tuned else base, "head")

    def pieces(self, text: str, start: int, end: int) -> list[tuple]:
        subwords, pos = [], start
        while pos < end:
            candidates = [
                ("##" * (pos > start) + text[pos:stop], pos, stop)
                for stop in range(end, pos, -1)
            ]
            if end - start > 100 or not (
                matches := [piece for piece in candidates if piece[0] in self.vectors]
            ):
                return [("[UNK]", start, end)]
            subwords, pos = [*subwords, matches[0]], matches[0][2]
        return subwords

    def entities(self, text: str) -> list[dict]:
        pieces = [
            piece
            for span in brute_force.find_token_spans(text)
            for piece in self.pieces(text, *span)
        ]
        tokens = ["[CLS]", *(piece[0] for piece in pieces), "[SEP]"]
        padding = [[0] * 32] * 3
        vectors = padding + [self.vectors[token] for token in tokens] + padding
        tags = []
        probs = []
        for pos in range(len(pieces)):
            logits = self.head @ np.append(
                np.maximum(self.context @ np.append(vectors[pos : pos + 9], 1), 0), 1
            )
            tags.append(LABELS[logits.argmax()])
            probs.append(1 / np.exp(logits - logits.max()).sum())
        entities = []
        for first, last, entity_type in sorted(brute_force.chunks(tags)):
            start = pieces[first][1]
            end = pieces[last][2]
            score = round(float(np.mean(probs[first : last + 1])), 4)
            entities.append(
                {
                    "text": text[start:end],
                    "type": entity_type,
                    "score": score,
                    "start": start,
                    "end": end,
                }
            )
        return entities


@pytest.mark.parametrize("adapters", ["complete", "missing", "incomplete"])
def test_tags_full_documents_with_or_without_adapters(
    spark, data_root, tmp_path, adapters, tiny_batches
):
    data_dir = data_root / "sf0.001"
    rng = random.Random(3)
    for name in BASE_TABLES:
        shutil.copy(data_dir / f"{name}.parquet", tmp_path)
    if adapters != "missing":
        rows = pq.read_table(data_dir / "adapter_weights.parquet")
        pq.write_table(
            rows[int(adapters == "incomplete") :], tmp_path / "adapter_weights.parquet"
        )

    abstracts = (
        pq.read_table(data_dir / "articles.parquet")["abstract"]
        .drop_null()
        .to_pylist()[:12]
    )
    texts = [
        None,
        "",
        " \n",
        "x" * 101,
        " ".join(abstracts),
        *abstracts,
        *(random_edge_case_text(rng, 9) for _ in range(9)),
    ]
    lines = [
        json.dumps({"doc_id": f"RAW_{n}", "text": text}) for n, text in enumerate(texts)
    ]
    (tmp_path / "raw.json").write_text("\n".join(lines))

    result = jobs.tag_documents(
        spark, str(tmp_path), str(tmp_path / "raw.json"), str(tmp_path / "out")
    )
    model = ReferenceModel(data_dir, fine_tuned=adapters == "complete")
    assert_rows(
        result.rows,
        [
            (f"RAW_{n}", text, model.entities(text or ""))
            for n, text in enumerate(texts)
        ],
    )
    assert result.figures["model"] == (
        "fine-tuned" if adapters == "complete" else "base"
    )
    assert result.figures["entities"] > 100


def test_missing_encoder_raises_model_error(spark, tmp_path):
    with pytest.raises(ModelError, match="has no encoder_weights"):
        EncoderTagger(spark, str(tmp_path))


def test_model_tables_are_read_once_and_unpersisted(spark, data_root, monkeypatch):
    data_dir = data_root / "sf0.001"
    rows_read = spark.sparkContext.accumulator(0)
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    monkeypatch.setattr(
        "spanmill.ml.encoder.read_table",
        lambda *args: track_rows_read(read_table(*args), rows_read),
    )
    assert EncoderTagger(spark, str(data_dir)).status == "fine-tuned"
    row_counts = [
        pq.read_metadata(data_dir / f"{name}.parquet").num_rows
        for name in (*BASE_TABLES, "adapter_weights")
    ]
    assert rows_read.value == sum(row_counts)

    monkeypatch.setattr("spanmill.ml.encoder.MAX_MODEL_BYTES", 1000)
    with pytest.raises(ModelError, match="more than 1000 bytes"):
        EncoderTagger(spark, str(data_dir))
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before


def test_tagging_preserves_rows_with_duplicate_ids_and_null_texts(
    spark, data_root, tmp_path
):
    # Synthetic data.
    documents = [
        (1, "quil zorvane"),
        (1, "quil zorvane"),
        (1, None),
        (None, ""),
        (2, " \n"),
    ]
    data_dir = data_root / "sf0.001"
    source = f"{tmp_path}/documents"
    table(spark, "documents", documents).write.parquet(source)
    result = jobs.tag_documents(
        spark, str(data_dir), source, f"{tmp_path}/out", "parquet"
    )
    model = ReferenceModel(data_dir, fine_tuned=True)
    assert_rows(
        result.rows,
        [(n and str(n), text, model.entities(text or "")) for n, text in documents],
    )


def test_records_are_stored_as_gzipped_json_lines(spark, tmp_path):
    # Stub model that tags each subword as a separate entity.
    matrices = [
        (0, "context", 0, [0.0] * 4),
        *((1 + n, "head", n, [0.0, 0.0]) for n in range(len(LABELS))),
    ]
    model = {
        "piece_vocab": list(enumerate(["[UNK]", "[CLS]", "[SEP]"])),
        "piece_vectors": [(n, [0.0] * 3) for n in range(3)],
        "encoder_weights": matrices,
    }
    documents = [(0, None), *((n, "quil zorvane " * n) for n in range(1, 100))]
    for name, rows in (model | {"documents": documents}).items():
        table(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    inputs = (spark, str(tmp_path), f"{tmp_path}/documents.parquet")
    compressed = jobs.tag_documents(*inputs, f"{tmp_path}/packed", "parquet")
    uncompressed = jobs.tag_documents(
        *inputs, f"{tmp_path}/plain", "parquet", compression="none"
    )
    assert_same_rows(compressed.rows, uncompressed.rows)

    gzip_parts = [
        file.read_bytes() for file in tmp_path.glob("packed/records/*.json.gz")
    ]
    lines = b"".join(
        file.read_bytes() for file in tmp_path.glob("plain/records/*.json")
    ).splitlines()
    assert (
        sorted(b"".join(map(gzip.decompress, gzip_parts)).splitlines()) == sorted(lines)
        and len(lines) == 100
    )
    assert 4 * sum(map(len, gzip_parts)) < sum(map(len, lines))
