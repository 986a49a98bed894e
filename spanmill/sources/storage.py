"""Utilities for small files and scratch space on the cluster's shared file system."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

_created_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_made", default=None
)


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on a mounted file system rather than on HDFS or an object store."""
    return _locate(spark, path)[0].getUri().getScheme() == "file"


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark would resolve the path to, for use by other libraries."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_subfolders(spark: SparkSession, path: str, depth: int) -> list[str]:
    """List the folders ``depth`` levels below ``path``, as suffixes to append to it."""
    if not depth:
        return [""]
    file_system, hadoop_path = _locate(spark, path)
    names = sorted(
        status.getPath().getName()
        for status in file_system.listStatus(hadoop_path)
        if status.isDirectory()
    )
    return [
        f"/{name}{suffix}"
        for name in names
        for suffix in list_subfolders(spark, f"{path}/{name}", depth - 1)
    ]


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_bytes(spark, path))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing one."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file, overwriting any existing one."""
    write_bytes(spark, path, json.dumps(content, indent=2).encode())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; fails if the target already exists."""
    file_system, target_path = _locate(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        _locate(spark, source)[1], target_path
    ):
        raise FileExistsError(
            f"cannot move {source} to {target}, which another writer may have created"
        )


def write_json_atomic(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a small JSON file; fails if the path already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json(spark, temp_path, content)
    move(spark, temp_path, path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spanmill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under the shared folder named by ``spark.checkpoint.dir``."""
    path = (
        f"{_get_scratch_root(spark).rstrip('/')}/spanmill/{prefix}-{uuid.uuid4().hex}"
    )
    if (created_paths := _created_scratch_folders.get()) is not None:
        created_paths.append(path)
    return path


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch folders created inside this context."""
    created_paths: list[str] = []
    token = _created_scratch_folders.set(created_paths)
    try:
        yield
    finally:
        _created_scratch_folders.reset(token)
        for path in created_paths:
            file_system, hadoop_path = _locate(spark, path)
            file_system.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once into shared scratch space and read it back; the result survives executor loss."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics that are computed as part of the next action on the DataFrame."""
    observation = Observation()
    return (
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )
