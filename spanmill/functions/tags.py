"""Expressions over arrays of BIO tags. They take column names and run in time linear in the array's length.

A chunk of class X starts at ``B-X``, or at an ``I-X`` that does not directly follow ``B-X`` or ``I-X``, and includes
the consecutive ``I-X`` tags after it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

OUTSIDE_TAG = "O"
# Label id for positions excluded from both the loss and the evaluation metrics.
IGNORED_LABEL = -100


def base_class(tag_col: str) -> Column:
    """Strip the BIO prefix from a tag, leaving ``O`` unchanged."""
    return F.expr(f"if({tag_col} = 'O', 'O', substr({tag_col}, 3))")


def _continues_chunk_sql(tags_col: str, position: str) -> str:
    """Build a SQL predicate for whether the tag at ``position`` continues a chunk; false when out of bounds."""
    return f"coalesce(get({tags_col}, {position}) = concat('I', substr(get({tags_col}, {position} - 1), 2)), false)"


def _tag_positions_sql(tags_col: str, condition: str) -> str:
    return f"array_compact(transform({tags_col}, (tag, i) -> if(tag != 'O' AND {condition}, i, NULL)))"


def _build_chunks(tags_col: str, *extra_fields: str) -> Column:
    fields = [
        "first AS first",
        "last AS last",
        f"substr({tags_col}[first], 3) AS entity_class",
        *extra_fields,
    ]
    starts = _tag_positions_sql(tags_col, f"NOT {_continues_chunk_sql(tags_col, 'i')}")
    ends = _tag_positions_sql(
        tags_col, f"NOT {_continues_chunk_sql(tags_col, 'i + 1')}"
    )
    return F.expr(
        f"zip_with({starts}, {ends}, (first, last) -> struct({', '.join(fields)}))"
    )


def chunks(tags_col: str) -> Column:
    """Extract chunks as ``struct<first, last, entity_class>``, with 0-based inclusive positions."""
    return _build_chunks(tags_col)


def compare_chunks(tags_col: str, other_tags_col: str) -> Column:
    """Extract :func:`chunks` and compare each with a second tag sequence over the same tokens.

    ``other_class`` is the class of the other sequence's chunk with the same boundaries, or null if there is none.
    ``overlapped`` is true if the chunk overlaps any chunk in the other sequence.
    """
    same_bounds = f"""
        {other_tags_col}[first] != 'O' AND NOT {_continues_chunk_sql(other_tags_col, "last + 1")}
        AND forall(sequence(first, last), i -> {_continues_chunk_sql(other_tags_col, "i")} = (i > first))"""
    return _build_chunks(
        tags_col,
        f"if({same_bounds}, substr({other_tags_col}[first], 3), NULL) AS other_class",
        f"exists(sequence(first, last), i -> {other_tags_col}[i] != 'O') AS overlapped",
    )


def count_orphan_inside_tags(tags_col: str) -> Column:
    """Count the ``I-`` tags that start a chunk."""
    return F.expr(
        f"""size({_tag_positions_sql(tags_col, f"startswith(tag, 'I') AND NOT {_continues_chunk_sql(tags_col, 'i')}")})"""
    )


def mean_over_chunk(array_col: str, chunk: Column, field: str) -> Column:
    """Average one field of an array of structs over the positions of a chunk."""
    first = chunk["first"]
    length = chunk["last"] - first + 1
    values = F.slice(array_col, first + 1, length)[field]
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / length
