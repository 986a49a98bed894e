"""Filter toxic documents, deduplicate, decontaminate and tokenize a raw corpus.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``, ``labels``
and ``benchmark`` tables. Filter stages preserve all input columns, regardless of their names. Null texts are treated
as empty strings, and one empty document is retained. Rows with a null id are never treated as near duplicates,
duplicate rows are reduced to one, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanmill.llm.batches import configure_arrow_batch_size
from spanmill.llm.bpe import BytePairEncoding
from spanmill.llm.corpus import is_held_out, read_corpus_table
from spanmill.llm.decontamination import drop_contaminated
from spanmill.llm.exact_duplicates import drop_exact_duplicates
from spanmill.llm.near_duplicates import drop_near_duplicates
from spanmill.llm.tokenizing import vocabulary_path
from spanmill.llm.toxicity import drop_toxic, train_toxicity_model
from spanmill.session import build_session
from spanmill.sources.storage import new_scratch_path, temporary_scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents in ``sf_dir`` and drop documents scoring 0.5 or higher."""
    configure_arrow_batch_size(spark)
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_toxic(
        docs,
        train_toxicity_model(
            read_corpus_table(spark, sf_dir, "documents", spread=True), labels
        ),
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id."""
    configure_arrow_batch_size(spark)
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the smallest id in each cluster."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, similarity=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark 13-grams cover at least 5% of the words."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents with BPE, returning ``doc_id, n_tokens, ids`` and the SHA-256 of the decoded text."""
    configure_arrow_batch_size(spark)
    encoded = BytePairEncoding(spark, vocabulary_path("word_bpe_49k.json")).round_trip(
        "text"
    )
    return docs.select("doc_id", encoded.alias("coded")).select(
        "doc_id",
        F.size("coded.ids").cast("bigint").alias("n_tokens"),
        "coded.ids",
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each one's result is written under ``spark.checkpoint.dir`` and read again."""
    docs = read_corpus_table(spark, sf_dir, "documents", spread=True)
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with temporary_scratch(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="new folder for the token ids, as Parquet")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with temporary_scratch(spark):
        run(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
