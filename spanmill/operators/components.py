"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanmill.operators.joins import lookup_join, measure_size
from spanmill.sources.storage import materialize

_NODES_PER_MERGE = 500_000


def _merge_locally(edges: DataFrame, max_nodes: int) -> DataFrame:
    """Run union-find per partition, emitting stars rooted at their minimum node and flushing every ``max_nodes``."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict = {}

        def find_root(node):
            while node in parent:
                parent[node] = parent.get(parent[node], parent[node])
                node = parent[node]
            return node

        def flush_star_edges(schema: pa.Schema) -> pa.RecordBatch:
            nodes = list(parent)
            star_edges = pa.record_batch(
                [nodes, [find_root(node) for node in nodes]], schema=schema
            )
            parent.clear()
            return star_edges

        for batch in batches:
            for endpoints in zip(*batch.to_pydict().values()):
                low, high = sorted(map(find_root, endpoints))
                if low != high:
                    parent[high] = low
                if len(parent) >= max_nodes:
                    yield flush_star_edges(batch.schema)
        if parent:
            yield flush_star_edges(batch.schema)

    return edges.hint("rebalance", "low").mapInArrow(merge_partition, edges.schema)


def connected_components(
    edges: DataFrame, nodes_per_merge: int = _NODES_PER_MERGE
) -> DataFrame:
    """Return ``node, component`` for edges ``high, low`` (``high > low``), omitting each component's minimum node.

    Each iteration links every node to its minimum neighbour, does one round of pointer jumping and rewires the
    remaining edges (Liu and Tarjan, 2019). The edge count never grows, and each iteration halves a path's length.
    """
    while True:
        edges = materialize(_merge_locally(edges, nodes_per_merge))
        adjacency = edges.selectExpr(
            "inline(array(struct(high AS node, low AS other), struct(low AS node, high AS other)))"
        )
        nodes = adjacency.groupBy("node").agg(
            F.min("other").alias("lowest"), F.max("other").alias("highest")
        )
        # In a converged star, each node is either the minimum or has the minimum as its only neighbour.
        unconverged = measure_size(
            nodes.filter("lowest < node AND lowest != highest").select("node", "lowest")
        )
        if not unconverged.rows:
            return edges.selectExpr("high AS node", "low AS component").distinct()

        edges = lookup_join(
            edges.withColumnRenamed("high", "node"), unconverged, "node"
        )
        edges = edges.selectExpr(
            "if(lowest != low, lowest, node) AS other", "low AS node"
        )
        edges = lookup_join(edges, unconverged, "node").selectExpr(
            "other", "coalesce(lowest, node) AS node"
        )
        edges = edges.filter("other != node").selectExpr(
            "greatest(other, node) AS high", "least(other, node) AS low"
        )
