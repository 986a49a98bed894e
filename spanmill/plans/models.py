"""Queries for model training and inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanmill.jobs import models as jobs
from spanmill.ml.tagger import train_tagger
from spanmill.operators.balance import class_weights
from spanmill.operators.spans import collect_function_words
from spanmill.sources.storage import new_scratch_path
from spanmill.sources.tables import read_table, stream_table, get_table_path
from spanmill.streaming.tagging import read_tagged, start_model_tagging


def _train_tagger(spark: SparkSession, data_dir: str) -> str:
    """Train a new tagger on the train split only and return its model directory."""
    model_dir = new_scratch_path(spark, "tagger")
    train_tagger(
        read_table(spark, data_dir, "bio_sequences"),
        model_dir,
        validate=False,
        epochs=2,
    )
    return model_dir


def train_token_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class-weighted tagger, select the best model on the validation split and tag the test split."""
    sequences_path = get_table_path(data_dir, "bio_sequences")
    dataset_path = get_table_path(data_dir, "labeled_docs")
    return jobs.train_token_classifier(
        spark,
        sequences_path,
        dataset_path,
        new_scratch_path(spark, "tagger"),
        "parquet",
    ).rows


def log_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the tagger for 15 epochs and return the log of each epoch's training loss and validation metrics."""
    sequences_path = get_table_path(data_dir, "bio_sequences")
    dataset_path = get_table_path(data_dir, "labeled_docs")
    scratch_dir = new_scratch_path(spark, "logged-run")
    return jobs.log_training_run(
        spark,
        1,
        sequences_path,
        dataset_path,
        f"{scratch_dir}/model",
        f"{scratch_dir}/log",
        "parquet",
    ).rows


def judge_trained_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class-weighted tagger and return the stored logits, prediction and confidence for each held-out token."""
    scratch_dir = new_scratch_path(spark, "judged")
    weights = class_weights(read_table(spark, data_dir, "labeled_docs"))
    train_tagger(
        read_table(spark, data_dir, "bio_sequences"), f"{scratch_dir}/model", weights
    )
    return jobs.judge_tagger(
        spark,
        f"{scratch_dir}/model",
        get_table_path(data_dir, "bio_sequences"),
        f"{scratch_dir}/scores",
    ).rows


def train_from_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, split and tag the raw corpus, train a tagger on it and return per-class test metrics."""
    corpus_path = get_table_path(data_dir, "corpus_files")
    function_words = collect_function_words(read_table(spark, data_dir, "word_tags"))
    return jobs.train_from_corpus(
        spark,
        corpus_path,
        new_scratch_path(spark, "from-corpus"),
        function_words,
        "parquet",
    ).rows


def overfit_sanity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overfit a tagger to the first eight training sequences and tag them. Accuracy should be near perfect."""
    sequences_path = get_table_path(data_dir, "bio_sequences")
    return jobs.overfit_sanity_check(
        spark, sequences_path, new_scratch_path(spark, "sanity-check")
    ).rows


def build_entity_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the entity database from the articles with a trained tagger and read back the scored entities."""
    articles_path = get_table_path(data_dir, "articles")
    output_path = new_scratch_path(spark, "entity-database")
    result = jobs.build_entity_database(
        spark, _train_tagger(spark, data_dir), articles_path, output_path, "gzip"
    )
    return jobs.record_entities(result.rows)


def tag_with_pretrained_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract article entities with the pretrained encoder in ``data_dir`` and report whether its adapters were used."""
    articles_path = get_table_path(data_dir, "articles")
    output_path = new_scratch_path(spark, "entity-database")
    result = jobs.build_entity_database(
        spark, data_dir, articles_path, output_path, "gzip"
    )
    return jobs.record_entities(result.rows).withColumn(
        "model", F.lit(result.figures["model"])
    )


def tag_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a JSON entity record for each raw document using the pretrained encoder and adapters in ``data_dir``."""
    documents_path = get_table_path(data_dir, "documents")
    output_path = new_scratch_path(spark, "entity-database")
    return jobs.tag_documents(
        spark, data_dir, documents_path, output_path, "parquet"
    ).rows


def stream_model_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trained tagger on the streaming feed and return the entities with their types and scores."""
    scratch_dir = new_scratch_path(spark, "tagged-feed")
    frames_df = stream_table(spark, data_dir, "feed_frames")
    archive_path = f"{scratch_dir}/archive"
    start_model_tagging(
        frames_df,
        _train_tagger(spark, data_dir),
        archive_path,
        f"{scratch_dir}/checkpoint",
    ).awaitTermination()
    columns = (
        "frame_id",
        "start_pos",
        "end_pos",
        "pmid",
        "entity_text",
        "entity_type",
        "score",
    )
    return read_tagged(spark, archive_path).select(*columns)


def classify_dictionary_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an entity class for each dictionary phrase with a classifier trained on the labelled dataset."""
    dataset_path = get_table_path(data_dir, "labeled_docs")
    dictionary_path = get_table_path(data_dir, "dictionary_lines")
    output_path = new_scratch_path(spark, "typed-dictionary")
    return jobs.classify_dictionary(
        spark, dataset_path, dictionary_path, output_path, "parquet", "parquet"
    ).rows
