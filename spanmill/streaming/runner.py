"""Helpers for starting and monitoring streaming queries.

By default, a query processes all available data and stops. Restarting it with the same checkpoint resumes where it
left off. With ``live=True``, it runs until stopped.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spanmill.session import UNSORTED_WRITES, session_settings
from spanmill.sources.committed import WriteStep
from spanmill.sources.storage import is_local, read_json, temporary_scratch

_FILE_MANAGER = "spark.sql.streaming.checkpointFileManagerClass"
_PLAIN_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, live: bool
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    # On a locally mounted file system, the default checkpoint file manager spawns several shell commands per rename.
    use_fs_manager = is_local(spark, checkpoint) and not spark.conf.get(
        _FILE_MANAGER, None
    )
    with session_settings(
        spark, {_FILE_MANAGER: _PLAIN_FILE_MANAGER} if use_fs_manager else {}
    ):
        return (writer if live else writer.trigger(availableNow=True)).start()


def append_to_files(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: Sequence[str] = (),
    live: bool = False,
) -> StreamingQuery:
    """Append a stream to Parquet files exactly once."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return _start_query(stream.sparkSession, writer, checkpoint, live)


def for_each_batch(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, WriteStep], object],
    checkpoint: str,
    live: bool = False,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_fn`` on each micro-batch with a ``WriteStep`` that is stable across replays after a restart.

    The step's writer ID is the query ID stored in the checkpoint, so a new checkpoint is never mistaken for a replay.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with temporary_scratch(spark):
            batch_fn(
                batch,
                WriteStep(read_json(spark, f"{checkpoint}/metadata")["id"], batch_id),
            )

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start_query(stream.sparkSession, writer, checkpoint, live)


def run_concurrently(
    spark: SparkSession, *start_fns: Callable[[], StreamingQuery]
) -> None:
    """Run queries concurrently until all terminate. On the first failure, stop the others and raise the error."""
    queries: list[StreamingQuery] = []
    with session_settings(spark, UNSORTED_WRITES):
        try:
            for start_fn in start_fns:
                queries.append(start_fn())
            running = queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            for query in queries:
                query.stop()
