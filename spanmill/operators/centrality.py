"""PageRank over the concept co-occurrence graph, computed without materializing that graph.

An article with k concepts implies k * (k - 1) edges. Scores are instead propagated through the bipartite graph of
concepts and articles, which needs one row per concept-article pair. In this module, a *node* is a concept, a *hub*
is an article, and a *spoke* is an edge between the two.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanmill.functions.classes import is_linked
from spanmill.operators.joins import (
    SizedFrame,
    lookup_join,
    measure_size,
    get_shuffle_partitions,
    tiled_join,
)
from spanmill.session import session_settings
from spanmill.sources.storage import materialize

_STEPS_PER_CHECKPOINT = 5
_MIN_SPOKES_PER_TASK = 25_000
_MAX_SPOKES_PER_TASK = 1_000_000
# Every iteration has the same plan, so plan and compile it once instead of after every shuffle.
_STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.codegen.useIdInClassName": False,
}


def _neighbour_counts(nodes: DataFrame, spokes: DataFrame) -> DataFrame:
    """Add ``neighbours`` to ``nodes``: the exact number of other concepts that share an article with each concept.

    A concept's largest article (``home``) is counted by size alone, so the largest article in the corpus is never
    expanded into pairs. Its other articles add the concepts missing from ``home``, compared as 64-bit masks; node
    ids are assigned by ``home`` to keep the masks dense. Articles with identical concept sets are deduplicated to
    the highest hub id, matching the tie-break used to choose ``home``.
    """
    hub_digests = spokes.groupBy("hub").agg(
        F.expr(
            "struct(count(*), bit_xor(xxhash64(node)), bit_xor(xxhash64(node, 1))) AS digest"
        )
    )
    distinct_hubs = (
        hub_digests.groupBy("digest").agg(F.max("hub").alias("hub")).select("hub")
    )
    spokes = materialize(
        lookup_join(
            spokes.select("hub", "node", "home"), distinct_hubs, "hub", "left_semi"
        )
    )
    masks = materialize(
        spokes.groupBy("hub", F.expr("node div 64 AS word")).agg(
            F.expr("bit_or(shiftleft(1L, int(node % 64))) AS mask")
        )
    )
    neighbour_masks = tiled_join(spokes.filter("hub != home"), masks, "hub")
    non_home_counts = (
        neighbour_masks.groupBy("node", "home", "word")
        .agg(F.bit_or("mask").alias("mask"))
        .join(masks.toDF("home", "word", "home_mask"), ["home", "word"], "left")
        .groupBy("node")
        .agg(F.expr("sum(bit_count(mask & ~coalesce(home_mask, 0L)))").alias("others"))
    )
    nodes_with_counts = nodes.join(non_home_counts, "node", "left")
    return nodes_with_counts.withColumn(
        "neighbours", F.expr("home_size - 1 + coalesce(others, 0)")
    )


def _propagate_scores(
    scores: DataFrame, spokes: DataFrame, join_keys: list[str], target: str, weight: str
) -> DataFrame:
    """Propagate scores along the edges, replicating them for each salt value if ``join_keys`` includes a salt."""
    if len(join_keys) > 1:
        scores = scores.selectExpr(
            "*", f"explode(sequence(0, parts - 1)) AS {join_keys[1]}"
        )
    grouped = spokes.join(scores.hint("shuffle_hash"), join_keys).groupBy(target)
    return grouped.agg(
        F.expr(f"max({target}_parts) AS parts"),
        F.expr(f"sum(score * {weight}) AS score"),
    )


def _build_bipartite_graph(
    annotations: DataFrame, spokes_per_task: int
) -> tuple[SizedFrame, DataFrame]:
    """Build nodes and edges with numeric ids, salting vertices over ``spokes_per_task`` into ``*_parts`` buckets."""
    memberships = materialize(
        annotations.filter(is_linked()).select("article_id", "concept_id").distinct()
    )
    articles = memberships.groupBy("article_id").agg(F.count("*").alias("size"))
    memberships = lookup_join(
        memberships,
        articles.withColumn("hub", F.monotonically_increasing_id()),
        "article_id",
    )
    concepts = memberships.groupBy("concept_id").agg(
        F.expr("max(struct(size, hub)).hub AS home"),
        F.expr("max(size) AS home_size"),
        F.expr("sum(size - 1) AS strength"),
        F.expr("count_if(size > 1) AS degree"),
        F.expr(f"int(ceil(count_if(size > 1) / {spokes_per_task})) AS node_parts"),
    )
    sorted_concepts = concepts.hint("rebalance", "home").sortWithinPartitions("home")
    nodes = measure_size(
        sorted_concepts.withColumn("node", F.monotonically_increasing_id()),
        spokes=F.expr("coalesce(sum(degree), 0)"),
        isolated=F.expr("count_if(strength = 0)"),
        has_hot_node=F.expr("count_if(node_parts > 1) > 0"),
        has_hot_hub=F.expr(f"count_if(home_size > {spokes_per_task}) > 0"),
    )

    # Routing scores through articles creates self-loops. A virtual hub per concept, with a negative id, cancels them.
    node_exprs = ("node", "node_parts", "home", "1 / strength AS outward")
    spokes = (
        lookup_join(memberships.filter("size > 1"), nodes, "concept_id")
        .selectExpr(
            *node_exprs,
            "hub",
            f"int(ceil(size / {spokes_per_task})) AS hub_parts",
            "1D AS inward",
        )
        .union(
            nodes.frame.filter("strength > 0").selectExpr(
                *node_exprs, "-1 - node", "1", "-degree"
            )
        )
        .selectExpr(
            "*",
            "pmod(hash(hub), node_parts) AS node_part",
            "pmod(hash(node), hub_parts) AS hub_part",
        )
    )
    return nodes, materialize(spokes)


def _pagerank(
    nodes: SizedFrame, spokes: DataFrame, steps: int, damping: float
) -> tuple[DataFrame, float]:
    """Return the scores of non-isolated nodes and the base score, which is the whole score of an isolated node."""
    spark = spokes.sparkSession
    num_nodes = max(nodes.rows, 1)
    base_score = 1 / num_nodes
    scores = nodes.frame.filter("strength > 0").selectExpr(
        "node", "node_parts AS parts", f"{base_score}D AS score"
    )
    partitions = min(
        get_shuffle_partitions(spark),
        nodes.figures["spokes"] // _MIN_SPOKES_PER_TASK + 1,
    )
    node_keys, hub_keys = (
        [key, f"{key}_part"] if nodes.figures[f"has_hot_{key}"] else [key]
        for key in ("node", "hub")
    )
    with session_settings(
        spark, _STATIC_PLAN_CONF | {"spark.sql.shuffle.partitions": partitions}
    ), ExitStack() as stack:
        # Partition and cache the edges by each endpoint so only scores are shuffled. Lost partitions are re-read.
        by_node, by_hub = (
            spokes.repartition(partitions, *keys).persist()
            for keys in (node_keys, hub_keys)
        )
        stack.callback(by_node.unpersist)
        stack.callback(by_hub.unpersist)
        for step in range(1, steps + 1):
            base_score = (
                1 - damping + damping * nodes.figures["isolated"] * base_score
            ) / num_nodes
            scores = _propagate_scores(
                _propagate_scores(scores, by_node, node_keys, "hub", "outward"),
                by_hub,
                hub_keys,
                "node",
                "inward",
            )
            scores = scores.selectExpr(
                "node", "parts", f"{base_score}D + {damping}D * score AS score"
            )
            if step % _STEPS_PER_CHECKPOINT == 0 or step == steps:
                scores = materialize(scores)
    return scores, base_score


def compute_concept_centrality(
    annotations: DataFrame,
    steps: int = 20,
    damping: float = 0.85,
    spokes_per_task: int = _MAX_SPOKES_PER_TASK,
) -> DataFrame:
    """Compute each concept's ``neighbours`` count and PageRank ``score``, weighting edges by shared articles."""
    nodes, spokes = _build_bipartite_graph(annotations, spokes_per_task)
    scores, base_score = _pagerank(nodes, spokes, steps, damping)
    scored_nodes = _neighbour_counts(nodes.frame, spokes.filter("hub >= 0")).join(
        scores, "node", "left"
    )
    return scored_nodes.selectExpr(
        "concept_id", "neighbours", f"coalesce(score, {base_score}D) AS score"
    )
