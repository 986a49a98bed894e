"""General-purpose column expressions: literals, ratios, rounding, mode aggregation and UTC dates."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def collection_literal(value: object, data_type: str) -> Column:
    """Build a single literal from a list or dict, avoiding the JVM call that ``lit`` makes for every element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so that it is evaluated only once per row.

    Predicate pushdown inlines a column's expression into every pushed filter, even when it parses JSON or calls an
    Arrow UDF. Filters on a generator's output are never pushed below the generator.
    """
    return F.explode(F.array(expr))


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once and pass it to ``func``, so that nested lambdas do not recompute it per element."""
    return F.transform(F.array(expr), func)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan in O(n log n) by stride doubling. ``combine`` must be associative."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            scan_step,
        )

    return bind_once(values, scan)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def precision_recall_f1(
    correct_col: str, predicted_col: str, gold_col: str
) -> list[Column]:
    """Compute the ``precision``, ``recall`` and ``f1`` columns from three count columns."""
    return [
        safe_divide(correct_col, predicted_col).alias("precision"),
        safe_divide(correct_col, gold_col).alias("recall"),
        safe_divide(
            F.expr(f"2 * {correct_col}"), F.expr(f"{predicted_col} + {gold_col}")
        ).alias("f1"),
    ]


def round_half_even(value: Column | str, decimals: int) -> Column:
    """Round the exact binary value of a double, with ties to even.

    ``bround`` rounds the shortest decimal representation instead, so it rounds 2.675 (stored as 2.67499...) to 2.68.
    """
    return F.replace(F.format_number(value, decimals), F.lit(",")).cast("double")


def format_percent(fraction: Column) -> Column:
    """Format a fraction between 0 and 1 as a percentage such as ``97.3%``."""
    return F.concat(F.format_number(fraction * 100, 1), F.lit("%"))


def most_frequent(value_col: str, count_col: str, tie_break: str) -> Column:
    """Aggregate precomputed counts to the most frequent non-null value, breaking ties by the lowest ``tie_break``."""
    return F.expr(
        f"min_by({value_col}, struct(-{count_col}, {tie_break})) FILTER (WHERE {value_col} IS NOT NULL)"
    )


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"
    )
