"""Message topics backed by Kafka or by a folder.

Both are read as *frames*: ``frame_id, topic, partition_no, sent_at, msg_key, msg_value``, with a binary key and
value. Both publish *messages*: ``frame_id, msg_key, msg_value``, with a string key and value.
"""

from collections.abc import Iterator, Mapping
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanmill.sources.committed import CommittedTable, WriteStep
from spanmill.sources.storage import (
    write_json_atomic,
    exists,
    observe_metrics,
    read_json,
)
from spanmill.sources.tables import SCHEMAS

STARTING_POSITIONS = ("earliest", "latest")
# Unless overridden in the options, a Kafka backlog is processed in micro-batches of this many records per core.
_BATCH_RECORDS = 100_000


def _validate_starting_position(starting_position: str) -> None:
    if starting_position not in STARTING_POSITIONS:
        raise ValueError(
            f"a stream starts at 'earliest' or 'latest', not at {starting_position!r}"
        )


class FolderTopic:
    """A folder-backed topic. Messages keep their original ``frame_id``, and writes are idempotent per step."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.name = name
        self.table = CommittedTable(
            spark, f"{folder.rstrip('/')}/{name}", SCHEMAS["feed_frames"]
        )

    def has(self, step: WriteStep) -> bool:
        """Return whether the messages of a write step are already committed."""
        return self.table.manifest().has(step)

    def publish(self, messages: DataFrame, step: WriteStep | None = None) -> int:
        """Append the messages atomically and return the number written."""
        frames = messages.select(
            "frame_id",
            F.lit(self.name).alias("topic"),
            F.expr("0 AS partition_no"),
            F.expr("current_timestamp() AS sent_at"),
            F.expr("binary(msg_key) AS msg_key"),
            F.expr("binary(msg_value) AS msg_value"),
        )
        return self.table.append(frames, step)

    def read(self) -> DataFrame:
        """Read all frames committed so far."""
        return self.table.read()

    def read_stream(
        self, checkpoint_root: str, starting_position: str = "earliest"
    ) -> DataFrame:
        """Read the frames as a stream. As with Kafka, ``starting_position`` only applies to a new checkpoint."""
        _validate_starting_position(starting_position)
        spark = self.table.spark
        marker_path = f"{checkpoint_root}/start-of-{self.name}.json"
        if not exists(spark, marker_path):
            write_json_atomic(
                spark,
                marker_path,
                self.table.manifest().version if starting_position == "latest" else 0,
            )
        return self.table.read_stream(after_version=read_json(spark, marker_path))


class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's ``spark-sql-kafka-0-10`` package."""

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark, self.name = spark, name
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def has(self, step: WriteStep) -> bool:
        """Always return False: Kafka does not track write steps, so a replayed step is published again."""
        return False

    def publish(self, messages: DataFrame, step: WriteStep | None = None) -> int:
        """Send the messages, wait for all in-sync replicas to acknowledge them, and return the number sent."""
        records, observation = observe_metrics(
            messages.selectExpr("msg_key AS key", "msg_value AS value"),
            sent=F.count("*"),
        )
        records.write.format("kafka").options(
            **{"kafka.acks": "all", **self.options, "topic": self.name}
        ).save()
        return observation.get["sent"]

    def read(self) -> DataFrame:
        """Read all frames that the broker retains."""
        return kafka_records_to_frames(
            self.spark.read.format("kafka")
            .options(**self.options, subscribe=self.name)
            .load()
        )

    def read_stream(
        self, checkpoint_root: str, starting_position: str = "earliest"
    ) -> DataFrame:
        """Read the frames as a stream; ``starting_position`` only applies to a new checkpoint."""
        _validate_starting_position(starting_position)
        max_offsets = self.spark.sparkContext.defaultParallelism * _BATCH_RECORDS
        reader = self.spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", max_offsets
        )
        return kafka_records_to_frames(
            reader.options(
                **self.options, subscribe=self.name, startingOffsets=starting_position
            ).load()
        )


def kafka_records_to_frames(records: DataFrame) -> DataFrame:
    """Convert Kafka records to frames; ``frame_id`` is unique within a topic and increases within each partition."""
    return records.selectExpr(
        "offset * 65536 + partition AS frame_id",
        "topic",
        "partition AS partition_no",
        "timestamp AS sent_at",
        "key AS msg_key",
        "value AS msg_value",
    )


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, broker: str, name: str) -> Topic:
    """Open a Kafka topic if ``broker`` is ``kafka://host:port[,host:port]``; otherwise treat it as a folder path."""
    url = urlsplit(broker)
    return (
        KafkaTopic(spark, url.netloc, name)
        if url.scheme == "kafka"
        else FolderTopic(spark, broker, name)
    )


def replay_in_batches(
    df: DataFrame, order_col: str, target: CommittedTable, parts: int
) -> Iterator[int]:
    """Append rows unchanged to ``target`` in ``parts`` ascending ranges of ``order_col``, yielding after each batch.

    Running a stream over the table at each yield simulates the original arrival of the rows.
    """
    quantiles = ", ".join(f"{batch_no / parts}D" for batch_no in range(1, parts + 1))
    boundaries = (
        df.selectExpr(
            f"percentile_approx({order_col}, array({quantiles}), 1000)"
        ).first()[0]
        or [0] * parts
    )
    for batch_no in range(parts):
        lower_filter = (
            f"{order_col} > {boundaries[batch_no - 1]}" if batch_no else "true"
        )
        upper_filter = (
            f"{order_col} <= {boundaries[batch_no]}" if batch_no < parts - 1 else "true"
        )
        target.append(df.filter(f"{lower_filter} AND {upper_filter}"))
        yield batch_no
