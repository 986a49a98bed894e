"""Jobs that build statistics, splits and model inputs from a cleaned dataset."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanmill.jobs.result import JobResult, finish_job
from spanmill.operators.balance import MAX_LABELS, class_balance
from spanmill.operators.bio import LabelSet, label_vocabulary, to_bio
from spanmill.operators.joins import collect_bounded
from spanmill.operators.splits import DEFAULT_SEED, DEFAULT_SHARES, stratified_split
from spanmill.operators.subwords import (
    MAX_SEQUENCE_LENGTH,
    SubwordVocabulary,
    encode_sequences,
)
from spanmill.sources.datasets import SPLIT_NAMES, read_documents, read_sequences
from spanmill.sources.storage import materialize, observe_metrics
from spanmill.sources.tables import read_parquet, write_output


def _split_counts() -> dict[str, Column]:
    return {name: F.expr(f"count_if(split_name = '{name}')") for name in SPLIT_NAMES}


def class_balance_report(
    spark: SparkSession, dataset_path: str, dataset_format: str = "json"
) -> JobResult:
    """Count the entities of a labelled dataset by class and derive cost-sensitive training weights."""
    balance_df = class_balance(read_documents(spark, dataset_path, dataset_format))
    balance_df, observation = observe_metrics(
        balance_df, total_entities=F.expr("coalesce(sum(example_count), 0)")
    )
    return finish_job("class balance", materialize(balance_df), observation.get)


def write_training_set(
    documents: DataFrame, tagged_df: DataFrame, output_dir: str
) -> JobResult:
    """Write the outputs of :func:`prepare_training_set`, given the split documents and their tagged version."""
    observed_df, split_metrics = observe_metrics(documents, **_split_counts())
    write_output(observed_df, output_dir, "documents", "json", ["split_name"])
    tagged_df = tagged_df.select(
        "doc_no", "doc_label", "split_name", "tokens", "ner_tags"
    )
    tagged_df = write_output(tagged_df, output_dir, "tagged", "json", ["split_name"])

    labels = LabelSet.of_training_split(tagged_df)
    labels.save(tagged_df.sparkSession, f"{output_dir}/labels.json")
    output_df = tagged_df.withColumn("label_ids", labels.ids("ner_tags"))
    return finish_job(
        "prepare training set",
        output_df,
        {**split_metrics.get, "labels": len(labels.labels)},
    )


def prepare_training_set(
    spark: SparkSession,
    dataset_path: str,
    output_dir: str,
    dataset_format: str = "json",
    shares: tuple[int, int, int] = DEFAULT_SHARES,
    seed: int = DEFAULT_SEED,
) -> JobResult:
    """Split a labelled dataset and assign BIO tags to its tokens.

    Writes JSON under ``output_dir``: ``documents`` and ``tagged``, both partitioned by ``split_name``, and
    ``labels.json`` with the training labels and their ids. Returns the tagged splits, read back from storage.
    """
    documents = stratified_split(
        read_documents(spark, dataset_path, dataset_format), shares, seed
    )
    return write_training_set(documents, to_bio(documents), output_dir)


def list_labels(
    spark: SparkSession, splits: str | Mapping[str, str], output_dir: str
) -> JobResult:
    """Write the training split's labels to ``output_dir``, as the ``vocabulary`` table and as ``labels.json``."""
    vocabulary = write_output(
        label_vocabulary(read_sequences(spark, splits)), output_dir, "vocabulary"
    )
    labels = LabelSet(
        sorted(row.label for row in collect_bounded(vocabulary, MAX_LABELS, "labels"))
    )
    labels.save(spark, f"{output_dir}/labels.json")
    return finish_job(
        "list labels",
        vocabulary,
        {"label2id": labels.label_to_id, "id2label": labels.id_to_label},
    )


def encode_model_inputs(
    spark: SparkSession,
    splits: str | Mapping[str, str],
    vocabulary_path: str,
    output_dir: str,
    max_length: int = MAX_SEQUENCE_LENGTH,
) -> JobResult:
    """Encode tagged splits as subword ids with aligned label ids.

    Writes under ``output_dir``: ``encoded``, partitioned by split, ``labels.json``, and ``quarantine`` for
    sequences containing a tag not seen in the training split.
    """
    sequences = read_sequences(spark, splits)
    labels = LabelSet.of_training_split(sequences)
    labels.save(spark, f"{output_dir}/labels.json")

    quarantine_df = sequences.withColumn(
        "unseen_tags", labels.unseen("ner_tags")
    ).filter("size(unseen_tags) > 0")
    quarantine_df, quarantine_metrics = observe_metrics(
        quarantine_df, quarantined=F.count("*")
    )
    write_output(quarantine_df, output_dir, "quarantine")

    vocab = SubwordVocabulary(read_parquet(spark, vocabulary_path, "piece_vocab"))
    encoded, split_metrics = observe_metrics(
        encode_sequences(sequences, vocab, labels, max_length), **_split_counts()
    )
    output_df = write_output(
        encoded, output_dir, "encoded", partition_by=["split_name"]
    )
    return finish_job(
        "encode model inputs", output_df, split_metrics.get | quarantine_metrics.get
    )
