"""Near-duplicate grouping with MinHash LSH, without enumerating all pairs in a bucket.

1. Documents with identical shingle sets collapse into one node, and each node is assigned to one bucket per band.
2. Each bucket forms a star graph: its highest-ranked member is the centre and is compared with every other member.
   This limits each node to one candidate edge per band, regardless of bucket size.
3. A star misses the edges of members that are not similar enough to its centre. Those members become additional
   centres, and their candidate edges are pruned with two exact upper bounds on the intersection size. The first bound
   is checked once per set size in the bucket, so a centre is never joined to members of a size it cannot match.
4. Every candidate edge is verified against the full shingle sets, and the connected components form the groups.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanmill.llm.findings import join_findings, anti_join_keys
from spanmill.llm.minhash import PARITY_WORDS, MinHash
from spanmill.operators.components import connected_components
from spanmill.operators.joins import lookup_join, tiled_join
from spanmill.sources.storage import materialize


def _meets_jaccard_threshold(
    similarity: Fraction, intersection_size: str, size_sum: str
) -> Column:
    """Check the Jaccard threshold in integer arithmetic, given the intersection size and the sum of the set sizes."""
    numerator, denominator = similarity.as_integer_ratio()
    return F.expr(
        f"{numerator + denominator}L * ({intersection_size}) >= {numerator}L * ({size_sum})"
    )


def _semi_join_nodes(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    return join_findings(rows, nodes.distinct(), "node", "left_semi")


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``bucket, node, size, rank`` for multi-node buckets, ranking nodes by the total size of their buckets."""
    banded = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    members = lookup_join(
        banded, banded.groupBy("bucket").count().filter("count > 1"), "bucket", "inner"
    )
    collisions = F.sum("count").over(Window.partitionBy("node"))
    return members.select(
        "bucket",
        "node",
        "size",
        F.struct(collisions.alias("company"), "node", "size").alias("rank"),
    )


def _star_edges(members: DataFrame, similarity: Fraction) -> DataFrame:
    with_centre = lookup_join(
        members, members.groupBy("bucket").agg(F.max("rank").alias("centre")), "bucket"
    )
    size_filter = _meets_jaccard_threshold(
        similarity, "least(size, centre.size)", "size + centre.size"
    )
    edges = with_centre.filter(size_filter).filter("node != centre.node")
    return edges.selectExpr(
        "node AS member", "centre.node AS node", "centre AS rank"
    ).distinct()


def _confirm(edges: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Keep the edges between a centre (``node``) and a ``member`` whose full shingle sets meet the Jaccard threshold.

    The members' sets are joined first, so that adaptive query execution sees the skew on a hot centre and splits it.
    """
    pairs = edges.join(
        sets.selectExpr("node AS member", "shingles AS others"), "member"
    ).join(sets, "node")
    is_similar = _meets_jaccard_threshold(
        similarity,
        "size(array_intersect(shingles, others))",
        "size(shingles) + size(others)",
    )
    return pairs.filter(is_similar).select(*edges.columns)


def _unresolved_bucket_members(members: DataFrame, star_edges: DataFrame) -> DataFrame:
    """Return the members of multi-star buckets with their ``star``; ``is_main`` flags the bucket's main star."""
    stars = star_edges.groupBy(F.col("member").alias("node")).agg(
        F.max("rank").node.alias("star")
    )
    members = members.join(stars, "node", "left").withColumn(
        "star", F.coalesce("star", "node")
    )
    buckets = members.groupBy("bucket").agg(
        F.expr("max_by(star, rank) AS main"), F.expr("min(star) < max(star) AS mixed")
    )
    unresolved = lookup_join(
        members, buckets.filter("mixed").drop("mixed"), "bucket", "inner"
    )
    return unresolved.selectExpr(
        "bucket", "node", "size", "star", "star = main AS is_main"
    )


def _may_meet_threshold(similarity: Fraction) -> Column:
    return _meets_jaccard_threshold(
        similarity, "least(shared, centre_shared)", "size + centre_size"
    )


def _meetings(viable: DataFrame, similarity: Fraction) -> DataFrame:
    """Join each additional centre to the members of every *tier* (same bucket and set size) that it could match."""
    centre_cols = (
        f"{name} AS centre_{name}"
        for name in ("node", "size", "star", "shared", "parity")
    )
    centres = viable.filter("NOT is_main").selectExpr("bucket", *centre_cols)
    tiers = viable.groupBy("bucket", "size").agg(F.max("shared").alias("shared"))
    tier_key = F.xxhash64("bucket", "size")
    centre_tiers = (
        tiled_join(centres, tiers, "bucket")
        .filter(_may_meet_threshold(similarity))
        .withColumn("tier", tier_key)
    )
    return tiled_join(
        viable.withColumn("tier", tier_key),
        materialize(centre_tiers.drop(*tiers.columns)),
        "tier",
    )


def _cross_star_edges(
    unresolved: DataFrame, sets: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return candidate edges between a bucket's stars, skipping provably dissimilar or already connected pairs.

    Shingles unique to one node cannot be part of an intersection. This bound filters out documents that only share a
    passage or a template before any pairs are generated; the parity bitmaps then bound each remaining pair.
    """
    sets = _semi_join_nodes(sets, unresolved.select("node"))
    by_shingle = sets.select("node", F.explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    unique_shingles = by_shingle.agg(
        F.min("node").alias("node"), F.count("*").alias("owners")
    ).filter("owners = 1")
    bounds = sets.select("node", "parity").join(
        unique_shingles.groupBy("node").count(), "node", "left"
    )
    viable = (
        unresolved.join(bounds, "node")
        .withColumn("shared", F.expr("size - coalesce(count, 0)"))
        .drop("count")
    )
    viable = materialize(
        viable.filter(_meets_jaccard_threshold(similarity, "shared", "size + shared"))
    )

    hamming_distance = " + ".join(
        f"bit_count(parity[{i}] ^ centre_parity[{i}])" for i in range(PARITY_WORDS)
    )
    edges = _meetings(viable, similarity).filter(
        F.expr("star != centre_star AND (is_main OR node < centre_node)")
        & _may_meet_threshold(similarity)
        & _meets_jaccard_threshold(
            similarity,
            f"(size + centre_size - ({hamming_distance})) DIV 2",
            "size + centre_size",
        )
    )
    return edges.selectExpr("node AS member", "centre_node AS node").distinct()


def _build_similarity_edges(
    docs: DataFrame, nodes: DataFrame, similarity: Fraction, minhash: MinHash
) -> DataFrame:
    members = materialize(_bucket_members(nodes))
    # Full shingle sets are larger than the texts, so compute them only for nodes that share a bucket.
    texts = _semi_join_nodes(
        docs.selectExpr("doc_id AS node", "text"), members.select("node")
    )
    sets = materialize(
        texts.select("node", minhash.full_set("text").alias("set")).select(
            "node", "set.*"
        )
    )
    star_edges = materialize(
        _confirm(_star_edges(members, similarity), sets, similarity)
    )
    candidate_edges = materialize(
        _cross_star_edges(
            materialize(_unresolved_bucket_members(members, star_edges)),
            sets,
            similarity,
        )
    )
    candidate_sets = _semi_join_nodes(
        sets, candidate_edges.selectExpr("explode(array(member, node)) AS node")
    )
    edges = star_edges.drop("rank").unionByName(
        _confirm(candidate_edges, candidate_sets, similarity)
    )
    return edges.selectExpr(
        "greatest(member, node) AS high", "least(member, node) AS low"
    )


def near_duplicate_groups(
    docs: DataFrame, similarity: float = 0.8, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row; the smallest ``doc_id`` per group is kept.

    Text is split on ASCII whitespace and A-Z is lowercased; a text shorter than the shingle size is one shingle. Two
    documents are linked if the Jaccard similarity of their sets is at least ``similarity``, and links are transitive.

    Null and blank texts have no shingles and are never linked. Rows with a null id are never linked either; they are
    kept and have a null ``component_id``. Duplicate rows get the same result; different texts with the same id may be
    treated as one document. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < similarity <= 1:
        raise ValueError("the similarity lies above 0 and at most at 1")
    sketches = materialize(
        docs.select("doc_id", minhash.sketch("text").alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    by_set = valid_sketches.groupBy(
        "digest", F.col("n_shingles").alias("size"), "buckets"
    )
    nodes = materialize(
        by_set.agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    )

    components = connected_components(
        _build_similarity_edges(
            docs, nodes, Fraction(similarity).limit_denominator(10_000), minhash
        )
    )
    groups = nodes.join(components, "node", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    groups = groups.selectExpr("digest", "coalesce(component, node) AS component")
    return (
        lookup_join(sketches.drop("buckets"), groups, "digest")
        .selectExpr(
            "doc_id",
            "n_shingles",
            "nvl2(doc_id, coalesce(component, doc_id), NULL) AS component_id",
        )
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: float = 0.8, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the rows whose id is kept by :func:`near_duplicate_groups`, with their columns unchanged."""
    keep_flags = (
        near_duplicate_groups(docs, similarity, minhash)
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"))
    )
    return anti_join_keys(
        docs, F.col("doc_id"), keep_flags.filter("NOT kept").select("doc_id")
    )
