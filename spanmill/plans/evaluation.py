"""Evaluation queries over raw tagger output and training logs."""

from pyspark.sql import DataFrame, SparkSession

from spanmill.functions.classes import PRECEDENCE
from spanmill.functions.logits import LABELS
from spanmill.jobs import model_output as jobs
from spanmill.operators import decoding, evaluation, training_log
from spanmill.operators.balance import class_weights, label_weights
from spanmill.sources.storage import new_scratch_path
from spanmill.sources.tables import read_table, get_table_path


def _read_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "piece_logits")


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and gold tags for each sequence, excluding ignored positions."""
    return decoding.decode_labelled(_read_pieces(spark, data_dir)).select(
        "article_id",
        "epoch",
        "gold_tags",
        "predicted_tags",
        evaluation.count_matching_tags().alias("correct_pieces"),
    )


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute token accuracy and entity-level precision, recall and F1 per epoch."""
    return jobs.evaluate_predictions(spark, get_table_path(data_dir, "piece_logits"))


def entity_scores_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute entity-level precision, recall and F1 per epoch and class to expose underperforming rare classes."""
    return evaluation.compute_class_scores(
        decoding.decode_labelled(_read_pieces(spark, data_dir)), "epoch"
    )


def match_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every gold and predicted entity with its error type, if any."""
    return evaluation.match_entities(_read_pieces(spark, data_dir))


def compare_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the gold entities a later epoch gains or loses per class, over articles scored in both epochs."""
    return evaluation.compare_epochs(_read_pieces(spark, data_dir))


def token_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of gold and predicted tags per epoch."""
    return jobs.token_confusion_matrix(spark, get_table_path(data_dir, "piece_logits"))


def weighted_token_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-entropy loss per epoch, using class weights from the labelled dataset."""
    weights = label_weights(
        LABELS,
        class_weights(read_table(spark, data_dir, "labeled_docs"), only=PRECEDENCE),
    )
    return evaluation.weighted_loss(_read_pieces(spark, data_dir), weights)


def confidence_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision-recall trade-off across minimum confidence thresholds."""
    return jobs.confidence_threshold_sweep(
        spark, get_table_path(data_dir, "piece_logits")
    )


def f1_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each epoch's entity F1 by resampling its articles."""
    return evaluation.bootstrap_f1_interval(_read_pieces(spark, data_dir))


def calibrate_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the temperature that best calibrates the model's confidence scores for each epoch."""
    return jobs.calibrate_confidence(spark, get_table_path(data_dir, "piece_logits"))


def group_scored_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent predicted pieces into entities with a span and a mean confidence."""
    entities_df = decoding.scored_entities(_read_pieces(spark, data_dir))
    # Use inline_outer so that Spark does not infer a size filter, which would evaluate the array twice.
    return entities_df.selectExpr(
        "article_id", "epoch", "inline_outer(entities)"
    ).filter("first_piece IS NOT NULL")


def valid_bio_decoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the highest-scoring valid BIO tags for each sequence, with no orphan I- tags."""
    return decoding.decode_constrained_bio(_read_pieces(spark, data_dir))


def extraction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's entities with formatted confidence scores and per-article entity and type counts."""
    return jobs.extraction_table(
        spark,
        get_table_path(data_dir, "piece_logits"),
        get_table_path(data_dir, "articles"),
    ).rows


def entity_database_from_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON entity database with one record per scored article, using the article's latest epoch."""
    logits_path = get_table_path(data_dir, "piece_logits")
    articles_path = get_table_path(data_dir, "articles")
    return jobs.update_entity_database(
        spark, logits_path, articles_path, new_scratch_path(spark, "entity-database")
    ).rows


def training_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for each run's loss, F1, accuracy, precision and recall curves."""
    return training_log.extract_training_curves(
        read_table(spark, data_dir, "trainer_log")
    )


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the epoch with the lowest validation loss for each training run."""
    return training_log.select_best_epoch(read_table(spark, data_dir, "trainer_log"))
