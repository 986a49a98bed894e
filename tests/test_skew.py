"""Tests for the skew mitigation helpers that distribute hot keys across tasks."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from spanmill.operators.joins import (
    collect_bounded,
    lookup_join,
    measure_size,
    tiled_join,
)
from spanmill.operators.ordering import add_preceding_max, rank_within_groups
from spanmill.session import session_settings
from tests.helpers import assert_rows, assert_same_rows, plan_of, table


@pytest.fixture
def facts(spark):
    return spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 3 = 1 THEN id END AS key"
    )


@pytest.fixture
def dimension(spark):
    return spark.range(0, 2000, 2).selectExpr("id AS key", "string(id) AS value")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(facts, dimension, join_strategy, how):
    assert_same_rows(
        lookup_join(facts, dimension, "key", how), facts.join(dimension, "key", how)
    )


def test_lookup_join_broadcasts_based_on_measured_size(facts, dimension, join_strategy):
    measured = measure_size(dimension)
    assert measured.rows == 1000
    assert ("SortMergeJoin" in plan_of(lookup_join(facts, measured, "key"))) == (
        join_strategy == "shuffled"
    )


def test_lookup_join_distributes_hot_and_null_keys_across_partitions(
    spark, facts, dimension, no_broadcast
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_rows = (
            lookup_join(facts, dimension, "key")
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    for hot_key in (0, None):
        assert len({row.task for row in joined_rows if row.key == hot_key}) >= 3


def test_tiled_join_matches_native_join(spark, join_strategy):
    left = spark.range(60).selectExpr("least(id % 9, 3) AS key", "id AS x")
    right = spark.range(40).selectExpr("least(id % 7, 4) AS key", "id AS y")
    assert_same_rows(
        tiled_join(left, right, "key", rows_per_tile=20), left.join(right, "key")
    )


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    assert len(collect_bounded(spark.range(5), 5, "numbers")) == 5
    with pytest.raises(ValueError, match="at most 4 numbers"):
        collect_bounded(spark.range(5), 4, "numbers")


def _group_by_key(rows):
    return [list(group) for _, group in itertools.groupby(rows, key=lambda row: row[0])]


@pytest.fixture
def rows():
    rng = random.Random(3)
    return [(rng.choice("aaaabcd"), row_id, rng.randrange(50)) for row_id in range(400)]


def test_ranks_are_consecutive_across_partitions(spark, rows):
    ranked = rank_within_groups(
        table(spark, "key string, id int, value int", rows),
        ["key"],
        [F.desc("value"), "id"],
    )
    groups = _group_by_key(sorted(rows, key=lambda row: (row[0], -row[2], row[1])))
    expected = [
        (*row, rank, len(group))
        for group in groups
        for rank, row in enumerate(group, 1)
    ]
    assert_rows(ranked.select("key", "id", "value", "rank_no", "group_size"), expected)


def test_preceding_max_propagates_across_partitions(spark, rows):
    result = add_preceding_max(
        table(spark, "key string, id int, value int", rows),
        ["key"],
        "id",
        "value",
        "mark",
    )
    groups = _group_by_key(sorted(rows))
    expected = [
        (*row, max((r[2] for r in group[:i]), default=None))
        for group in groups
        for i, row in enumerate(group)
    ]
    assert_rows(result, expected)
