"""Queries that profile the labelled dataset and convert it to training data."""

from pyspark.sql import DataFrame, SparkSession

from spanmill.jobs import datasets as jobs
from spanmill.operators import balance, bio, splits, subwords
from spanmill.sources.datasets import read_sequences
from spanmill.sources.storage import new_scratch_path
from spanmill.sources.tables import read_table, get_table_path


def class_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and cost-sensitive training weight of each entity class."""
    return jobs.class_balance_report(
        spark, get_table_path(data_dir, "labeled_docs"), "parquet"
    ).rows


def top_mentions_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent entity texts per class."""
    return balance.top_mentions(read_table(spark, data_dir, "labeled_docs"))


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document counts per label for an 80/10/10 train/validation/test split."""
    return splits.compute_split_sizes(read_table(spark, data_dir, "labeled_docs"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to a reproducible 80/10/10 split, stratified by label (the most frequent entity type)."""
    split_df = splits.stratified_split(read_table(spark, data_dir, "labeled_docs"))
    return split_df.select("doc_no", "doc_label", "split_name")


def convert_to_bio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each document to parallel arrays of tokens and BIO tags."""
    return bio.to_bio(read_table(spark, data_dir, "labeled_docs")).select(
        "doc_no", "tokens", "ner_tags"
    )


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split and BIO-tag the labelled dataset, encoding tags with the train split's label vocabulary."""
    input_path = get_table_path(data_dir, "labeled_docs")
    output_path = new_scratch_path(spark, "training-set")
    return jobs.prepare_training_set(spark, input_path, output_path, "parquet").rows


def label_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train split's BIO labels with IDs, classes and counts, and save both ID mappings as JSON."""
    return jobs.list_labels(
        spark,
        get_table_path(data_dir, "bio_sequences"),
        new_scratch_path(spark, "labels"),
    ).rows


def label_weight_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training label's loss weight from the class distribution of the labelled dataset."""
    return bio.label_weight_vector(
        read_table(spark, data_dir, "bio_sequences"),
        read_table(spark, data_dir, "labeled_docs"),
    )


def validate_bio_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each split's sizes, empty sequences, orphan I- tags and tags missing from the train split."""
    return bio.validate_splits(
        read_sequences(spark, get_table_path(data_dir, "bio_sequences"))
    )


def extract_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed entity chunks from each BIO sequence."""
    return bio.extract_chunks(read_table(spark, data_dir, "bio_sequences"))


def encode_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the tagged splits as subword IDs with aligned label IDs, truncated to the model's 512-subword limit."""
    sequences_path = get_table_path(data_dir, "bio_sequences")
    vocab_path = get_table_path(data_dir, "piece_vocab")
    return jobs.encode_model_inputs(
        spark, sequences_path, vocab_path, new_scratch_path(spark, "model-inputs")
    ).rows


def truncation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each split's out-of-vocabulary words and the subwords and entity tokens lost to truncation."""
    vocabulary = subwords.SubwordVocabulary(read_table(spark, data_dir, "piece_vocab"))
    return subwords.build_truncation_report(
        read_table(spark, data_dir, "bio_sequences", spread=True), vocabulary
    )


def sequence_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of subword sequence length per split, for comparison with the 512-subword limit."""
    vocabulary = subwords.SubwordVocabulary(read_table(spark, data_dir, "piece_vocab"))
    return subwords.compute_length_quantiles(
        read_table(spark, data_dir, "bio_sequences", spread=True), vocabulary
    )
