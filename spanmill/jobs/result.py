"""Job results and metrics logging."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """A job's main output DataFrame and its reported metrics."""

    rows: DataFrame
    figures: Mapping[str, Any]


def log_metrics(job_name: str, metrics: Mapping[str, Any]) -> None:
    """Log a job's metrics on one line."""
    logger.info(
        "%s: %s",
        job_name,
        ", ".join(f"{name}={value}" for name, value in metrics.items()),
    )


def finish_job(
    job_name: str, output_df: DataFrame, metrics: Mapping[str, Any]
) -> JobResult:
    """Log a job's metrics and return them with its output as a :class:`JobResult`."""
    log_metrics(job_name, metrics)
    return JobResult(output_df, metrics)
