"""Log training runs in the format read by :mod:`spanmill.operators.training_log`."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from spanmill.ml.training import ModelError
from spanmill.operators.training_log import EVALUATION_METRICS
from spanmill.sources.committed import CommittedTable, WriteStep
from spanmill.sources.tables import SCHEMAS, create_local_table

_CHUNK_COUNTS = ("gold_chunks", "predicted_chunks", "correct_chunks")
_SCHEMA = ", ".join(
    [
        SCHEMAS["trainer_log"],
        *(f"{name} bigint" for name in ("token_count", *_CHUNK_COUNTS)),
    ]
)


class RunLog:
    """A log with a training entry followed by an evaluation entry per epoch. Metrics are 0 if there are no tokens."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = CommittedTable(spark, path, _SCHEMA)

    def record(self, run_id: int, metadata: Mapping[str, Any]) -> None:
        """Append both entries for a checkpointed epoch. Idempotent across retries of the same run."""
        epoch = metadata["epoch"]
        metrics = metadata["metrics"]
        writer_id = f"{run_id} {metadata['run']}"
        if any(
            other_id != writer_id and other_id.startswith(f"{run_id} ")
            for other_id in self._table.manifest().applied
        ):
            raise ModelError(
                f"the log has a run {run_id} with other data or settings; choose another id"
            )
        train_metrics = {
            "loss": metrics["train_loss"] or 0.0,
            "token_count": metrics["train_count"],
        }
        eval_metrics = {
            name: metrics[name.removeprefix("eval_")] or 0
            for name in (*EVALUATION_METRICS, *_CHUNK_COUNTS)
        }
        eval_metrics["token_count"] = metrics["pieces"]
        entries = [
            {
                "run_id": run_id,
                "entry_no": entry_no,
                "epoch": float(epoch),
                **entry_metrics,
            }
            for entry_no, entry_metrics in enumerate(
                [train_metrics, eval_metrics], 2 * epoch - 2
            )
        ]
        entries_df = create_local_table(
            self._table.spark,
            _SCHEMA,
            (map(entry.get, self._table.columns) for entry in entries),
        )
        self._table.append(entries_df.coalesce(1), WriteStep(writer_id, epoch))

    def read(self) -> DataFrame:
        """Return the log entries for all runs."""
        return self._table.read()
