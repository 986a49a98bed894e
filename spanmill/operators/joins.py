"""Joins that handle skewed keys.

A table's size is always measured before it is broadcast. Above the broadcast limit, a shuffle join with salted hot
keys is used instead. The limit is the session setting ``spark.spanmill.broadcastBytes``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from spanmill.sources.storage import materialize, observe_metrics

BROADCAST_SETTING = "spark.spanmill.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame with a known row count and in-memory size."""

    frame: DataFrame
    rows: int
    size: int
    figures: Mapping[str, Any]

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= get_broadcast_limit(self.frame.sparkSession)

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is within the limit.

        Use :func:`lookup_join` if the other side may be skewed.
        """
        return F.broadcast(self.frame) if self.fits_broadcast else self.frame


def _field_size_sql(field: StructField) -> str:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, AtomicType):
        return "8L"
    return f"16L + coalesce(octet_length(to_json(`{field.name}`)), 0)"


def measure_size(frame: DataFrame, store: bool = True, **metrics: Column) -> SizedFrame:
    """Compute a DataFrame's row count, size and extra ``metrics`` in one pass, materializing it if ``store`` is set."""
    row_size_sql = " + ".join(_field_size_sql(field) for field in frame.schema)
    metrics |= {
        "rows": F.expr("count(*)"),
        "size": F.expr(f"coalesce(sum(16L + {row_size_sql}), 0)"),
    }
    if store:
        observed, observation = observe_metrics(frame, **metrics)
        frame, metric_values = materialize(observed), observation.get
    else:
        metric_values = dict(zip(metrics, frame.agg(*metrics.values()).collect()[0]))
    return SizedFrame(
        frame, metric_values.pop("rows"), metric_values.pop("size"), metric_values
    )


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small table, such as a label list. Raise rather than truncate if it exceeds ``limit`` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def lookup_join(
    facts: DataFrame,
    lookup_table: DataFrame | SizedFrame,
    on: str | Sequence[str],
    how: str = "left",
    costly: bool = False,
) -> DataFrame:
    """Join a fact table with skewed keys to a lookup table that has one row per key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. The lookup table is broadcast if it fits.
    Otherwise each key with more rows than half an average shuffle partition is salted into buckets of that size.
    Finding those keys takes an extra pass, so set ``costly`` to first materialize facts that are expensive to compute.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    lookup_table = (
        lookup_table
        if isinstance(lookup_table, SizedFrame)
        else measure_size(lookup_table)
    )
    if lookup_table.fits_broadcast:
        return facts.join(lookup_table.for_join(), join_keys, how)

    facts = materialize(facts) if costly else facts
    key_hash = F.xxhash64(*join_keys).alias("_key")
    key_counts, observation = observe_metrics(
        facts.groupBy(key_hash).count(), rows=F.expr("coalesce(sum(count), 0)")
    )
    key_counts = materialize(key_counts.filter("count > 1"))
    rows_per_salt = (
        observation.get["rows"] // (2 * get_shuffle_partitions(facts.sparkSession)) + 1
    )
    # Safe to broadcast: there are fewer than two hot keys per shuffle partition, and each row holds two numbers.
    hot_keys = F.broadcast(
        key_counts.filter(f"count > {rows_per_salt}").selectExpr(
            "_key", f"ceil(count / {rows_per_salt}) AS _salts"
        )
    )

    def add_salt_counts(side: DataFrame) -> DataFrame:
        return side.select("*", key_hash).join(hot_keys, "_key", "left").drop("_key")

    salted = scatter(add_salt_counts(facts), "_salts")
    return salted.join(
        replicate(add_salt_counts(lookup_table.frame), "_salts"),
        [*join_keys, "_part"],
        how,
    ).drop("_part")


def scatter(frame: DataFrame, parts: str) -> DataFrame:
    """Replace the ``parts`` column (the key's salt count, null meaning one) with a per-row salt in ``_part``."""
    return frame.selectExpr(
        "*", f"pmod(xxhash64(*), coalesce({parts}, 1)) AS _part"
    ).drop(parts)


def replicate(frame: DataFrame, parts: str) -> DataFrame:
    """Replicate each row once per salt value (``_part``) of its key, to join with the output of :func:`scatter`."""
    return frame.selectExpr(
        "*", f"explode(sequence(0L, coalesce({parts}, 1) - 1)) AS _part"
    ).drop(parts)


def tiled_join(
    left: DataFrame, right: DataFrame, on: str, rows_per_tile: int = 100_000
) -> DataFrame:
    """Perform a many-to-many inner join, splitting keys with high fan-out into tiles, one per task.

    Adaptive query execution detects skew by input size, so it misses keys with small input but large output.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    all_keys = left.selectExpr(on, "true AS is_left").unionByName(
        right.selectExpr(on, "false AS is_left")
    )
    tile_count_sql = f"least({num_partitions}, ceil(count_if(is_left) / {rows_per_tile} * count_if(NOT is_left)), count_if(is_left))"
    hot_keys = measure_size(
        all_keys.groupBy(on)
        .agg(F.expr(tile_count_sql).alias("_tiles"))
        .filter("_tiles > 1")
    )
    partition_id = F.expr(f"int(pmod(hash({on}) + _part, {num_partitions}))")
    salted, replicated = (
        add_salt(lookup_join(side, hot_keys, on), "_tiles")
        .withColumn("_part", partition_id)
        .repartitionById(num_partitions, "_part")
        for add_salt, side in ((scatter, left), (replicate, right))
    )
    return salted.join(replicated, [on, "_part"]).drop("_part")
