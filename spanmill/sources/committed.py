"""File-based tables with atomic commits, for writes that Spark's file sink does not support.

A write stages its rows and a small manifest in a hidden directory, then commits by renaming it to the next
``segment=...``. Interrupted writes are invisible to batch and streaming readers, and committed files are never
overwritten or deleted. If two writers conflict on a version, the loser retries with the next one. As with Spark's own
checkpoints, the file system must support atomic renames.
"""

import math
import operator
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanmill.operators.joins import get_broadcast_limit, measure_size
from spanmill.sources.storage import (
    exists,
    move,
    observe_metrics,
    read_json,
    list_subfolders,
    write_json,
)
from spanmill.sources.tables import stream_files

# Number of similarly sized segments that triggers compaction in a keyed table.
MERGE_WIDTH = 8
FILE_COLUMNS = ("_metadata.file_path AS _file", "_metadata.file_size AS _file_bytes")
# Maximum number of lookup keys pushed down to Parquet as equality predicates. Larger sets use a range predicate.
_MAX_PUSHDOWN_KEYS = 64

# Validates staged rows before they are committed, and raises to abort the commit.
Validator = Callable[[DataFrame], None]


class WriteStep(NamedTuple):
    """Idempotency key for a ``writer``'s ``number``-th write, such as a micro-batch. A table applies each step once."""

    writer: str
    number: int


@dataclass(frozen=True)
class Manifest:
    """Snapshot of a table's state: its ``parts``, oldest first, and each writer's last committed step.

    A part is a segment or, in a partitioned table, a partition directory within one. Each part maps to the row count
    of its whole segment.
    """

    version: int = 0
    parts: dict[str, int] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)

    def has(self, step: WriteStep | None) -> bool:
        """Return whether the step has already been applied."""
        return (
            step is not None
            and step.writer in self.applied
            and step.number <= self.applied[step.writer]
        )


def _format_segment_name(version: int) -> str:
    return f"segment={version:010d}"


class CommittedTable:
    """A table with atomic, idempotent appends."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)
        self.file_format = file_format
        self._empty = spark.sql(
            f"SELECT inline(cast(array() AS array<struct<{schema}>>)) LIMIT 0"
        )
        self.columns = self._empty.columns
        self._manifest = Manifest()

    def _manifest_at(self, version: int) -> Manifest:
        """Reconstruct the manifest for a version.

        To keep files small, each stores only the delta from its base: the version with the lowest set bit cleared.
        """
        if version in (0, self._manifest.version):
            return self._manifest if version else Manifest()
        base_parts = self._manifest_at(version & version - 1).parts
        delta = read_json(
            self.spark, f"{self.path}/{_format_segment_name(version)}/_manifest.json"
        )
        parts = {
            part: row_count
            for part, row_count in (base_parts | delta["parts"]).items()
            if row_count
        }
        return Manifest(version, parts, delta["applied"])

    def manifest(self) -> Manifest:
        """Return the latest manifest. Versions are consecutive, so exponential search avoids a directory listing."""
        version, stride = self._manifest.version, 1
        while stride:
            if exists(
                self.spark, f"{self.path}/{_format_segment_name(version + stride)}"
            ):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        self._manifest = self._manifest_at(version)
        return self._manifest

    def _load(self, base_path: str, paths: list[str]) -> DataFrame:
        if not paths:
            return self._empty.selectExpr(
                "*", "string(NULL) AS _file", "0L AS _file_bytes"
            )
        reader = (
            self.spark.read.format(self.file_format)
            .schema(self.schema)
            .option("basePath", base_path)
        )
        return reader.load(paths).selectExpr(*self.columns, *FILE_COLUMNS)

    def scan(self, parts: Collection[str]) -> DataFrame:
        """Read the rows stored in the given parts, including :data:`FILE_COLUMNS`."""
        return self._load(self.path, [f"{self.path}/{part}" for part in parts])

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self.scan(self.manifest().parts).select(*self.columns)

    def read_stream(self, after_version: int = 0, in_order: bool = False) -> DataFrame:
        """Stream the rows committed after ``after_version``. The table must be append-only.

        With ``in_order``, each micro-batch reads all available data, so a commit is never split across batches.
        """
        stream_df = stream_files(
            self.spark, f"{self.path}/segment=*", self.schema, bounded=not in_order
        )
        if after_version:
            stream_df = stream_df.filter(
                f"bigint(regexp_extract(_metadata.file_path, '.*/segment=([0-9]+)')) > {after_version}"
            )
        return stream_df.select(*self.columns)

    def _commit(
        self,
        df: DataFrame,
        replaced_parts: Collection[str],
        step: WriteStep | None,
        validator: Validator | None,
    ) -> int:
        staging_dir = f"{self.path}/_drafts/{uuid.uuid4().hex}"
        observed_df, observation = observe_metrics(
            df.select(*self.columns), rows=F.count("*")
        )
        observed_df.write.format(self.file_format).partitionBy(*self.partition_by).save(
            staging_dir
        )
        rows_written = observation.get["rows"]
        partition_dirs = (
            list_subfolders(self.spark, staging_dir, depth=len(self.partition_by))
            if rows_written
            else []
        )
        if validator:
            validator(
                self._load(
                    staging_dir, [staging_dir + subdir for subdir in partition_dirs]
                )
            )

        while not (current := self.manifest()).has(step):
            if not current.parts.keys() >= set(replaced_parts):
                raise RuntimeError(
                    f"another writer has rewritten the same parts of {self.path}"
                )
            version, applied = current.version + 1, current.applied | (
                dict([step]) if step else {}
            )
            parts = (
                current.parts
                | dict.fromkeys(replaced_parts, 0)
                | {
                    _format_segment_name(version) + subdir: rows_written
                    for subdir in partition_dirs
                }
            )
            base_parts = self._manifest_at(version & version - 1).parts
            changed_parts = {
                part: n
                for part, n in (dict.fromkeys(base_parts, 0) | parts).items()
                if n != base_parts.get(part, 0)
            }
            write_json(
                self.spark,
                f"{staging_dir}/_manifest.json",
                {"parts": changed_parts, "applied": applied},
            )
            try:
                move(
                    self.spark,
                    staging_dir,
                    f"{self.path}/{_format_segment_name(version)}",
                )
                return rows_written
            except FileExistsError:
                if self.manifest().version < version:
                    raise
        return 0

    def append(
        self,
        df: DataFrame,
        step: WriteStep | None = None,
        validator: Validator | None = None,
    ) -> int:
        """Append rows unless the step has already been applied, and return the number of rows added."""
        return 0 if self.manifest().has(step) else self._commit(df, (), step, validator)

    def replace(
        self, parts: Collection[str], df: DataFrame, validator: Validator | None = None
    ) -> None:
        """Atomically replace the given parts with ``df``, preserving concurrent appends."""
        self._commit(df, parts, None, validator)


class KeyedTable(CommittedTable):
    """A merge-on-read table with one row per key. Upserts append rows, and reads merge them by key.

    ``merge`` returns the SQL aggregate for each non-key column. The aggregate must be associative and commutative,
    like sum or max, so that an upsert only has to write its own rows. Periodic size-tiered compaction rewrites each
    row about once for every eightfold increase in table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge: Callable[[str], str],
        file_format: str = "parquet",
    ):
        super().__init__(spark, path, schema, file_format=file_format)
        self.keys = list(keys)
        self._aggregates = [
            F.expr(f"{merge(name)} AS {name}")
            for name in self.columns
            if name not in keys
        ]

    def merged(self, df: DataFrame) -> DataFrame:
        """Aggregate ``df`` to one row per key."""
        return df.groupBy(*self.keys).agg(*self._aggregates).select(*self.columns)

    def _merge_segments(self) -> None:
        while True:
            tiers: dict[int, list[str]] = {}
            for segment, row_count in self.manifest().parts.items():
                tiers.setdefault(int(math.log(row_count, MERGE_WIDTH)), []).append(
                    segment
                )
            if (
                len(candidate_segments := max(tiers.values(), key=len, default=[]))
                < MERGE_WIDTH
            ):
                return
            merged_df = self.merged(
                self.scan(candidate_segments).repartitionByRange(*self.keys)
            )
            self.replace(candidate_segments, merged_df.sortWithinPartitions(*self.keys))

    def upsert(self, df: DataFrame, step: WriteStep | None = None) -> int:
        """Upsert ``df`` as the newest part unless the step has already been applied. Keys in ``df`` must be unique."""
        self._merge_segments()
        return self.append(df.sortWithinPartitions(self.keys[0]), step)

    def matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows that match a value in ``lookup_df``, whose single column must be one upserts never change.

        Files are sorted by the first key column, so lookups on it skip pages that cannot contain a match.
        """
        column = F.col(lookup_df.columns[0])
        lookup_values = measure_size(
            lookup_df.distinct(), low=F.min(column), high=F.max(column)
        )
        if lookup_values.rows <= _MAX_PUSHDOWN_KEYS:
            pushdown_filter = reduce(
                operator.or_,
                (column == value for (value,) in lookup_values.frame.collect()),
                F.lit(False),
            )
        else:
            pushdown_filter = column.between(
                lookup_values.figures["low"], lookup_values.figures["high"]
            )
        return self.merged(
            super()
            .read()
            .filter(pushdown_filter)
            .join(lookup_values.for_join(), lookup_df.columns, "left_semi")
        )

    def read(self) -> DataFrame:
        """Read the current snapshot, merged to one row per key."""
        segments = self.manifest().parts
        if len(segments) < 2:
            return self.scan(segments).select(*self.columns)
        *other_segments, largest_segment = sorted(segments, key=segments.get)
        other_row_count = sum(segments[name] for name in other_segments)
        if 4 * other_row_count > segments[
            largest_segment
        ] or 24 * other_row_count > get_broadcast_limit(self.spark):
            return self.merged(self.scan(segments))

        # Broadcast the few keys outside the largest segment so that most of the table avoids a shuffle.
        base_df, changes_df = (
            self.scan(parts).withColumn("_key", F.xxhash64(*self.keys))
            for parts in ([largest_segment], other_segments)
        )
        changed_keys_df = F.broadcast(changes_df.select("_key"))
        affected_df = base_df.join(changed_keys_df, "_key", "left_semi").unionByName(
            changes_df
        )
        return (
            base_df.join(changed_keys_df, "_key", "left_anti")
            .select(*self.columns)
            .union(self.merged(affected_df))
        )


def newest(*version_columns: str) -> Callable[[str], str]:
    """Return a merge function that keeps the entire latest row for each key, ordered by ``version_columns``."""
    order_expr = (
        version_columns[0]
        if len(version_columns) == 1
        else f"struct({', '.join(version_columns)})"
    )
    return lambda column: f"max_by({column}, {order_expr})"
