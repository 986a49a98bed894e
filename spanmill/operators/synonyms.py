"""Find synonym groups: connected components of concepts linked by shared names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanmill.functions.classes import is_linked
from spanmill.functions.text import normalize_text
from spanmill.operators.components import connected_components
from spanmill.operators.joins import lookup_join
from spanmill.sources.storage import materialize


def find_synonym_groups(annotations: DataFrame) -> DataFrame:
    """Return each concept's group id (the lowest concept id) and the group's concept and distinct name counts."""
    name = F.nullif(normalize_text("mention"), F.lit("")).alias("name")
    concept_names = materialize(
        annotations.filter(is_linked()).select("concept_id", name).distinct()
    )
    # Link concepts that share a name to the lowest concept id, which connects them without generating all pairs.
    shared_names = (
        concept_names.filter("name IS NOT NULL")
        .groupBy("name")
        .agg(F.min("concept_id").alias("owner"), F.count("*").alias("concepts"))
        .filter("concepts > 1")
    )
    concept_names = lookup_join(concept_names, shared_names.drop("concepts"), "name")
    edges = concept_names.filter("owner != concept_id").selectExpr(
        "concept_id AS high", "owner AS low"
    )

    concepts = materialize(
        concept_names.groupBy("concept_id")
        .agg(
            F.expr(
                "count_if(name IS NOT NULL AND coalesce(owner = concept_id, true)) AS names"
            )
        )
        .join(
            connected_components(edges).withColumnRenamed("node", "concept_id"),
            "concept_id",
            "left",
        )
        .selectExpr(
            "concept_id", "coalesce(component, concept_id) AS group_id", "names"
        )
    )
    group_stats = concepts.groupBy("group_id").agg(
        F.count("*").alias("size"), F.sum("names").alias("all_names")
    )
    return lookup_join(concepts, group_stats.filter("size > 1"), "group_id").selectExpr(
        "concept_id",
        "group_id",
        "coalesce(size, 1) AS group_size",
        "coalesce(all_names, names) AS group_names",
    )
