"""Test helpers for comparing results and querying a data directory with DuckDB."""

import math
from pathlib import Path

import duckdb
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from spanmill.session import session_settings
from spanmill.sources.tables import SCHEMAS, create_local_table, get_table_path


def records(frame: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return frame.toArrow().to_pylist()


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query on the tables in ``data_dir``. Exceeding the memory limit fails instead of spilling."""
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(get_table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table().to_pylist()


def _sort_key(value) -> str:
    if isinstance(value, dict):
        return repr([_sort_key(item) for item in value.values()])
    if isinstance(value, (list, tuple)):
        return repr([_sort_key(item) for item in value])
    return f"{value:.3f}" if isinstance(value, float) else f"{value is None}{value}"


def _is_close(left, right) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and _is_close(
            list(left.values()), list(right.values())
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that rows and column names match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(records(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if not _is_close(actual_row, expected_row):
            raise AssertionError(
                f"{len(actual)} rows against {len(expected)}:\n{actual_row!r:.1500}\n{expected_row!r:.1500}"
            )
    assert len(actual) == len(expected)


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of a standard table."""
    return create_local_table(spark, SCHEMAS.get(schema, schema), rows)


def collect_tuples(frame: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted((tuple(row.values()) for row in records(frame)), key=_sort_key)


def assert_rows(frame: DataFrame, expected: list[tuple]) -> None:
    """Assert that a DataFrame matches the expected tuples, using :func:`assert_same_rows`."""
    assert_same_rows(collect_tuples(frame), list(expected))


def plan_of(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(frame: DataFrame) -> int:
    """Evaluate a DataFrame and return the total number of rows output by its scan nodes."""
    with session_settings(frame.sparkSession, {"spark.sql.adaptive.enabled": False}):
        (executed_df := frame.select("*")).collect()
    scans = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def track_rows_read(frame: DataFrame, rows_read: Accumulator) -> DataFrame:
    """Pass rows through unchanged, adding the row count to an accumulator each time they are read."""

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return frame.mapInArrow(count_rows, frame.schema)


def limit_input_size(monkeypatch, module, name: str, max_bytes: int) -> None:
    """Patch a function to raise if its first argument exceeds ``max_bytes``, including when serialized to tasks."""
    original_fn = getattr(module, name)

    def wrapper(values, *args):
        if values.nbytes > max_bytes:
            raise ValueError(f"{name} got {values.nbytes} bytes at once")
        return original_fn(values, *args)

    monkeypatch.setattr(module, name, wrapper)
