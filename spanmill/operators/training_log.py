"""Reports on sparse training run logs. Entries are deduplicated on ``run_id, entry_no``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVALUATION_METRICS = (
    "eval_loss",
    "eval_f1",
    "eval_accuracy",
    "eval_precision",
    "eval_recall",
)


def extract_training_curves(training_log: DataFrame) -> DataFrame:
    """Unpivot the log to one row per run, entry and metric. Evaluation metrics are skipped if ``eval_loss`` is null."""
    return (
        training_log.filter("epoch IS NOT NULL")
        .dropDuplicates(["run_id", "entry_no"])
        .withColumn("evaluated", F.expr("eval_loss IS NOT NULL"))
        .unpivot(
            ["run_id", "entry_no", "epoch", "evaluated"],
            ["loss", *EVALUATION_METRICS],
            "series",
            "metric_value",
        )
        .filter("metric_value IS NOT NULL AND (series = 'loss' OR evaluated)")
        .select("run_id", "entry_no", "series", "epoch", "metric_value")
    )


def select_best_epoch(training_log: DataFrame) -> DataFrame:
    """Return each run's lowest-loss evaluation (the earliest on ties) and its number of valid evaluations."""
    return (
        training_log.filter(
            "epoch IS NOT NULL AND eval_loss IS NOT NULL AND NOT isnan(eval_loss)"
        )
        .select("run_id", "entry_no", "epoch", "eval_loss", "eval_f1")
        .distinct()
        .groupBy("run_id")
        .agg(
            F.expr("min(struct(eval_loss, entry_no, epoch, eval_f1)) AS best"),
            F.expr("int(count(*)) AS evaluations"),
        )
        .select(
            "run_id",
            "best.entry_no",
            "best.epoch",
            "best.eval_loss",
            "best.eval_f1",
            "evaluations",
        )
    )
