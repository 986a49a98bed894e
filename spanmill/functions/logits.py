"""Expressions over the ``logits`` column of a tagger's raw output."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spanmill.functions.classes import PRECEDENCE
from spanmill.functions.columns import collection_literal
from spanmill.functions.tags import OUTSIDE_TAG

# Default labels in label id (and logit) order, for model output that has no label list.
LABELS = (
    *(f"{prefix}-{name}" for prefix in "BI" for name in sorted(PRECEDENCE)),
    OUTSIDE_TAG,
)

# Unroll sums of up to this many logits, since `aggregate` does not support codegen.
_UNROLLED_TERMS = 64


def _shifted_exp_sum_sql(labels: Sequence[str]) -> str:
    """Build SQL for the softmax denominator, subtracting the maximum logit to prevent overflow."""
    if len(labels) <= _UNROLLED_TERMS:
        return " + ".join(
            f"exp(double(logits[{i}]) - array_max(logits))" for i in range(len(labels))
        )
    return "transform(array(array_max(logits)), top -> aggregate(logits, 0D, (s, x) -> s + exp(double(x) - top)))[0]"


def label_name(label_id: Column, labels: Sequence[str] = LABELS) -> Column:
    """Map a label id to its name."""
    return F.get(collection_literal(list(labels), "array<string>"), label_id)


def label_names(label_ids_col: str, labels: Sequence[str] = LABELS) -> Column:
    """Map an array of label ids to their names."""
    return F.transform(label_ids_col, lambda label_id: label_name(label_id, labels))


def top_label() -> Column:
    """Return the label id with the highest logit (argmax), breaking ties by the lowest id."""
    return F.expr("int(array_position(logits, array_max(logits))) - 1")


def top_probability(labels: Sequence[str] = LABELS) -> Column:
    """Return the softmax probability of :func:`top_label`."""
    return F.expr(f"1 / ({_shifted_exp_sum_sql(labels)})")


def cross_entropy(label_id_col: str, labels: Sequence[str] = LABELS) -> Column:
    """Return the negative natural logarithm of a label's softmax probability."""
    return F.expr(
        f"ln({_shifted_exp_sum_sql(labels)}) + (array_max(logits) - double(get(logits, {label_id_col})))"
    )
