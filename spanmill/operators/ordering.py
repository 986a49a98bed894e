"""Skew-resistant ranks and running aggregates for groups that are too large for one task.

A window function shuffles each group to a single task. These operators range-partition the rows into ordered slices
first, so the group-level window only processes one summary row per group and slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanmill.sources.storage import materialize


def _preceding_rows_window(keys: Sequence[str], order_cols: Sequence[str]):
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _range_partition(df: DataFrame, order_cols: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort the rows, adding ``_slice`` (the partition id) and ``_position``.

    Range bounds are sampled, so the result is materialized to give every consumer the same partitioning.
    """
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    return materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _position",
        )
    )


def rank_across_slices(
    df: DataFrame, keys: Sequence[str], slice_cols: Sequence[str], position_col: str
) -> DataFrame:
    """Convert per-slice positions to a 1-based ``rank_no`` within each group, and add ``group_size``.

    ``position_col`` must be consecutive within each slice. ``keys`` and ``slice_cols`` must not contain nulls. Pass
    empty ``keys`` for a global ranking.
    """
    slice_stats = df.groupBy(*keys, *slice_cols).agg(
        F.min(position_col).alias("first"), F.count("*").alias("rows")
    )
    rows_before = F.coalesce(
        F.sum("rows").over(_preceding_rows_window(keys, slice_cols)), F.lit(0)
    )
    rank_offsets = slice_stats.select(
        *keys,
        *slice_cols,
        (rows_before - F.expr("first - 1")).alias("_shift"),
        F.sum("rows").over(Window.partitionBy(*keys)).alias("group_size"),
    )
    ranked = df.join(rank_offsets, [*keys, *slice_cols]).withColumn(
        "rank_no", F.expr(f"{position_col} + _shift")
    )
    return ranked.drop("_shift", position_col, *slice_cols)


def rank_within_groups(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``rank_no`` and ``group_size`` for each group.

    ``keys`` must not contain nulls, and ``order_cols`` must have no ties within a group.
    """
    return rank_across_slices(
        _range_partition(df, [*keys, *order_cols]), keys, ["_slice"], "_position"
    )


def add_preceding_max(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the running maximum of ``value_col`` within each group, excluding the current row.

    The result is null for the first row of a group. ``keys`` must not contain nulls.
    """
    partitioned = _range_partition(df, [*keys, order_col])
    slice_max = partitioned.groupBy(*keys, "_slice").agg(F.max(value_col).alias("peak"))
    preceding_max = slice_max.select(
        *keys,
        "_slice",
        F.max("peak").over(_preceding_rows_window(keys, ["_slice"])).alias("_carried"),
    )
    local_max = F.max(value_col).over(
        _preceding_rows_window([*keys, "_slice"], [order_col])
    )
    return partitioned.join(preceding_max, [*keys, "_slice"]).select(
        *df.columns, F.greatest("_carried", local_max).alias(output_col)
    )
