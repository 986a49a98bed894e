"""Exact stratified train, validation and test splits of a labelled dataset (``doc_no, entities``)."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanmill.operators.joins import lookup_join, measure_size
from spanmill.sources.storage import observe_metrics

logger = logging.getLogger(__name__)

NO_ENTITY = "NO_ENTITY"
DEFAULT_SHARES = (80, 10, 10)
DEFAULT_SEED = 42
# The top 16 bits of the hash distribute documents uniformly across 2^16 buckets.
_BUCKET = "shiftright(draw.hash, 48)"


def label_documents(documents: DataFrame) -> DataFrame:
    """Add ``doc_label``: the most frequent entity type (first occurrence on ties), or ``NO_ENTITY`` if there is none."""
    top_type_sql = """array_max(transform(array_distinct(entities.type), (type, i) ->
                  struct(size(filter(entities.type, other -> other = type)), -i, type AS type))).type"""
    return documents.withColumn(
        "doc_label", F.expr(f"coalesce({top_type_sql}, '{NO_ENTITY}')")
    )


def _allocate_by_largest_remainder(
    label_counts: DataFrame,
    count_sql: str,
    share: int,
    total_shares: int,
    output_col: str,
) -> DataFrame:
    """Allocate ``share / total_shares`` of the documents, rounded down, using the largest remainder method.

    ``label_counts`` has one row per label, and ``count_sql`` gives the number of documents available for each.
    """
    total_sql = f"sum({count_sql}) OVER ()"
    with_totals = label_counts.selectExpr(
        "*",
        f"{total_sql} AS _total",
        f"{total_sql} * {share} div {max(total_shares, 1)} AS _places",
    )
    numerator_sql = f"cast({count_sql} AS decimal(18)) * cast(_places AS decimal(18))"
    base_quotas = with_totals.selectExpr(
        "*",
        f"{numerator_sql} div greatest(_total, 1) AS _floor",
        f"{numerator_sql} % greatest(_total, 1) AS _remainder",
    )
    round_up_sql = "row_number() OVER (ORDER BY _remainder DESC, doc_label) <= _places - sum(_floor) OVER ()"
    return base_quotas.selectExpr(
        *label_counts.columns, f"_floor + int({round_up_sql}) AS {output_col}"
    )


def _compute_split_quotas(
    label_counts: DataFrame, shares: tuple[int, int, int]
) -> DataFrame:
    train, validation, test = shares
    if min(shares) < 0 or not sum(shares):
        raise ValueError(f"shares must not be negative or all zero: {shares}")
    quotas = _allocate_by_largest_remainder(
        label_counts, "documents", train, sum(shares), "train_docs"
    )
    quotas = _allocate_by_largest_remainder(
        quotas,
        "documents - train_docs",
        validation,
        validation + test,
        "validation_docs",
    )
    return quotas.withColumn(
        "test_docs", F.expr("documents - train_docs - validation_docs")
    )


def compute_split_sizes(
    documents: DataFrame, shares: tuple[int, int, int] = DEFAULT_SHARES
) -> DataFrame:
    """Return each label's document count and the number that :func:`stratified_split` assigns to each split."""
    return _compute_split_quotas(
        label_documents(documents)
        .groupBy("doc_label")
        .agg(F.count("*").alias("documents")),
        shares,
    )


def stratified_split(
    documents: DataFrame,
    shares: tuple[int, int, int] = DEFAULT_SHARES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``doc_label`` and ``split_name``, exactly matching the counts from :func:`compute_split_sizes`.

    Each label's documents are ordered by a seeded hash of ``doc_no`` and split at two boundaries. A histogram of the
    hashes locates the buckets containing those boundaries, and only those buckets are sorted. The full document rows
    are never shuffled.
    """
    hashed_docs = label_documents(documents).withColumn(
        "draw", F.expr(f"struct(xxhash64({seed}, doc_no) AS hash, doc_no)")
    )
    sort_keys = hashed_docs.selectExpr("doc_label", "draw", f"{_BUCKET} AS bucket")
    histogram = sort_keys.groupBy("doc_label", "bucket").count()
    quotas = _compute_split_quotas(
        histogram.groupBy("doc_label").agg(F.sum("count").alias("documents")), shares
    )
    buckets, singleton_metrics = observe_metrics(
        histogram.selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY doc_label ORDER BY bucket) - count AS before",
        ).join(
            quotas.selectExpr(
                "doc_label",
                "documents",
                "array(train_docs, documents - test_docs) AS cuts",
            ),
            "doc_label",
        ),
        labels=F.expr("count_if(documents < 2)"),
        example=F.expr("min(if(documents < 2, doc_label, NULL))"),
    )
    boundary_buckets = measure_size(
        buckets.filter(
            "exists(cuts, cut -> before <= cut AND cut < before + count)"
        ).drop("documents", "count")
    )
    if singleton_metrics.get["labels"]:
        logger.warning(
            "%(labels)d label(s), such as %(example)s, have one document and cannot be stratified",
            singleton_metrics.get,
        )

    ranked = lookup_join(
        sort_keys, boundary_buckets, ["doc_label", "bucket"], "inner"
    ).selectExpr(
        "*",
        "before + row_number() OVER (PARTITION BY doc_label, bucket ORDER BY draw) - 1 AS place",
    )
    boundaries = ranked.groupBy("doc_label").agg(
        F.expr("min(draw) FILTER (WHERE place = cuts[0])").alias("first_held_out"),
        F.expr("min(draw) FILTER (WHERE place = cuts[1])").alias("first_test"),
    )
    split_sql = "CASE WHEN draw >= first_test THEN 'test' WHEN draw >= first_held_out THEN 'validation' ELSE 'train' END"
    return lookup_join(hashed_docs, boundaries, "doc_label").selectExpr(
        *documents.columns, "doc_label", f"{split_sql} AS split_name"
    )
