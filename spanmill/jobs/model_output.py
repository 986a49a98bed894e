"""Jobs that process a tagger's stored raw output, which has one row of logits per subword piece.

An output directory may define its labels in ``_labels.json``; otherwise the default labels are used.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanmill.functions.logits import LABELS
from spanmill.functions.text import is_blank
from spanmill.jobs.result import JobResult, finish_job
from spanmill.ml.labelling import ENTITIES_TYPE
from spanmill.operators import decoding
from spanmill.operators.bio import LabelSet
from spanmill.operators.calibration import fit_temperatures
from spanmill.operators.evaluation import (
    compute_confusion_matrix,
    compute_overall_scores,
    sweep_thresholds,
)
from spanmill.operators.spans import article_texts
from spanmill.sources.committed import KeyedTable, newest
from spanmill.sources.storage import exists, materialize, observe_metrics
from spanmill.sources.tables import read_parquet


def save_labels(spark: SparkSession, logits_path: str, labels: Sequence[str]) -> None:
    """Write the labels to ``_labels.json`` in a model output directory."""
    LabelSet(labels).save(spark, f"{logits_path}/_labels.json")


def read_model_output(
    spark: SparkSession, logits_path: str
) -> tuple[DataFrame, Sequence[str]]:
    """Read stored model output and return it with its labels in logit order."""
    labels_path = f"{logits_path}/_labels.json"
    labels = (
        LabelSet.load(spark, labels_path).labels
        if exists(spark, labels_path)
        else LABELS
    )
    return read_parquet(spark, logits_path, "piece_logits"), labels


def evaluate_predictions(spark: SparkSession, logits_path: str) -> DataFrame:
    """Compute entity-level precision, recall and F1, plus token accuracy, for each epoch of stored model output."""
    logits_df, labels = read_model_output(spark, logits_path)
    return compute_overall_scores(
        decoding.decode_labelled(logits_df, labels=labels), "epoch"
    )


def token_confusion_matrix(spark: SparkSession, logits_path: str) -> DataFrame:
    """Compute the confusion matrix of gold versus predicted tags for each epoch of stored model output."""
    return compute_confusion_matrix(*read_model_output(spark, logits_path))


def confidence_threshold_sweep(spark: SparkSession, logits_path: str) -> DataFrame:
    """Compute precision and recall across entity confidence thresholds for each epoch of stored model output."""
    return sweep_thresholds(*read_model_output(spark, logits_path))


def calibrate_confidence(spark: SparkSession, logits_path: str) -> DataFrame:
    """Fit the temperature that best calibrates the confidence scores for each epoch of stored model output."""
    return fit_temperatures(read_parquet(spark, logits_path, "piece_logits"))


class EntityDatabase:
    """JSON table of ``doc_id, original_text, extracted_entities`` that keeps the highest epoch for each article."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"doc_id bigint, epoch int, original_text string, extracted_entities {ENTITIES_TYPE}"
        self._table = KeyedTable(
            spark, path, schema, ["doc_id"], newest("epoch"), "json"
        )

    def load(self, logits_df: DataFrame, articles: DataFrame) -> int:
        """Upsert entity records built from model output and return how many were new or from a higher epoch."""
        stored_epochs = self._table.read().selectExpr("doc_id", "epoch AS stored_epoch")
        records = decoding.build_entity_records(
            logits_df, article_texts(articles)
        ).join(stored_epochs, "doc_id", "left")
        return self._table.upsert(
            records.filter("stored_epoch IS NULL OR epoch > stored_epoch")
        )

    def read(self) -> DataFrame:
        """Return the current records."""
        return self._table.read().drop("epoch")


def update_entity_database(
    spark: SparkSession, logits_path: str, articles_path: str, database_dir: str
) -> JobResult:
    """Upsert stored model output into the entity database. Loads are idempotent and epochs may arrive out of order."""
    database = EntityDatabase(spark, database_dir)
    records_written = database.load(
        read_parquet(spark, logits_path, "piece_logits"),
        read_parquet(spark, articles_path, "articles"),
    )
    return finish_job(
        "update entity database", database.read(), {"records_written": records_written}
    )


def extraction_table(
    spark: SparkSession, logits_path: str, articles_path: str
) -> JobResult:
    """Build a report of each article's latest entities, and count articles that are blank or have no entities."""
    texts = article_texts(read_parquet(spark, articles_path, "articles"))
    articles, skipped_metrics = observe_metrics(
        decoding.latest_entities(
            read_parquet(spark, logits_path, "piece_logits"), texts
        ),
        blank_articles=F.count_if(is_blank("text")),
        articles_without_entities=F.count_if(
            ~is_blank("text") & F.expr("size(entities) = 0")
        ),
    )
    return finish_job(
        "extraction table",
        materialize(decoding.build_extraction_table(articles)),
        skipped_metrics.get,
    )
