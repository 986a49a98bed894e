"""Detect and redact PII with gradient-boosted trees over candidate spans, using built-in Spark functions.

High-recall patterns generate overlapping candidate spans. The trees score each span on its format and context, and a
per-kind threshold, calibrated on held-out examples, selects the spans to redact. Spans that pass a strict rule, such
as a card number with a valid checksum, are always selected. The trees are compiled to a single SQL expression, so
detection is a plain projection: it needs no shuffle or Python UDF and works on streaming DataFrames.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanmill.functions.columns import collection_literal, bind_once, prefix_scan
from spanmill.llm.corpus import text_or_empty
from spanmill.llm.pii_candidates import PII_KINDS, candidates, features
from spanmill.sources.storage import materialize

_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class PiiTraining:
    """Training settings for the PII detector.

    ``max_candidates`` caps the number of labelled candidates. ``miss_cost`` is the cost of a false negative relative
    to a false positive.
    """

    max_candidates: int = 100_000
    trees: int = 12
    depth: int = 6
    step_size: float = 0.3
    miss_cost: float = 2.0


@dataclass(frozen=True)
class PiiDetector:
    """A trained detector. ``score`` is a SQL expression: the PII probability of candidate ``c``, given ``c.x``.

    ``c.x`` is the candidate's feature array, and ``thresholds`` holds the decision threshold for each kind.
    """

    score: str
    thresholds: dict[str, float]


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert a tree's Spark debug string to SQL. Each node is a leaf prediction or a split with two branches."""
    line = next(lines).strip()
    if not (split := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line)):
        return f"{float(line.removeprefix('Predict:'))!r}D"
    left = _tree_to_sql(lines)
    _ = next(lines)
    right = _tree_to_sql(lines)
    return f"if(c.x[{split[1]}] <= {split[2]}D, {left}, {right})"


def _calibrate_thresholds(
    examples: DataFrame, score_sql: str, miss_cost: float
) -> dict[str, float]:
    """Return the threshold with the lowest misclassification cost per kind; ties go to the one closest to 0.5."""
    inputs = examples.selectExpr("kind", "label", "struct(x) AS c")
    histogram = (
        inputs.groupBy(
            "kind", "label", F.expr(f"floor({score_sql} * {_THRESHOLD_STEPS})")
        )
        .count()
        .collect()
    )

    def find_best_step(kind: str) -> int:
        def cost(step: int) -> tuple[float, float]:
            errors = (
                (label, n)
                for k, label, score_bin, n in histogram
                if k == kind and (score_bin >= step) != label
            )
            return sum(n * (miss_cost if label else 1) for label, n in errors), abs(
                step - _THRESHOLD_STEPS / 2
            )

        return min(range(1, _THRESHOLD_STEPS), key=cost)

    return {kind: find_best_step(kind) / _THRESHOLD_STEPS for kind in PII_KINDS}


def train_pii_detector(
    labelled: DataFrame, settings: PiiTraining = PiiTraining()
) -> PiiDetector:
    """Train on ``text`` and its ground-truth ``spans`` (kind, start, end), holding out 25% to calibrate thresholds."""
    candidate = F.col("candidate")
    split_hash = F.hash("text").alias("draw")
    exploded = labelled.select(
        "spans", split_hash, F.explode(candidates(text_or_empty())).alias("candidate")
    )
    is_pii = F.array_contains(
        "spans",
        F.struct(*(candidate[name].alias(name) for name in ("kind", "start", "end"))),
    )
    label = F.coalesce(is_pii, F.lit(False)).cast("int").alias("label")
    examples = exploded.select(
        "draw", "candidate.kind", label, features(candidate).alias("x")
    )
    examples = materialize(
        examples.orderBy(*examples.columns).limit(settings.max_candidates)
    )

    train_examples = examples.filter("draw % 4 != 0").select(
        array_to_vector("x").alias("features"), "label"
    )
    if train_examples.isEmpty():
        return PiiDetector("0D", dict.fromkeys(PII_KINDS, 0.5))
    classifier = GBTClassifier(
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.step_size,
        seed=0,
    )
    model = classifier.setMinInstancesPerNode(3).fit(train_examples)
    trees = (
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees
    )
    margin = " + ".join(
        f"{weight!r}D * {tree}" for weight, tree in zip(model.treeWeights, trees)
    )
    score_sql = f"(1 / (1 + exp(-2 * ({margin}))))"
    return PiiDetector(
        score_sql,
        _calibrate_thresholds(
            examples.filter("draw % 4 = 0"), score_sql, settings.miss_cost
        ),
    )


def _max_preceding_ends(spans: Column) -> Column:
    """For spans sorted by start, return the maximum end offset of each span's predecessors, then that of all spans."""
    return F.array_prepend(prefix_scan(spans.end, F.greatest), 0)


def _drop_covered_spans(spans: Column) -> Column:
    def filter_spans(max_ends: Column) -> Column:
        return F.filter(
            spans, lambda span, i: span.is_certain | (span.end > max_ends[i])
        )

    return bind_once(_max_preceding_ends(spans), filter_spans)


def find_personal_data(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add a ``spans`` column of ``kind, start, end, is_certain, score`` structs, sorted by start, then longest first.

    Offsets are in code points. ``is_certain`` marks email addresses, IPv4 addresses, 16 to 19 digits that pass the Luhn
    check, and 8 to 15 digits after a plus sign. Any other selected span is dropped only if another span contains it.
    Texts are scanned in full regardless of length; null and empty texts have no spans. Rows are processed
    independently, so null and duplicate ids have no effect, and empty input returns no rows.
    """
    fields = ("kind", "start", "end", "is_certain")
    featurized = F.transform(
        candidates(text_or_empty()),
        lambda c: F.struct(*(c[f].alias(f) for f in fields), features(c).alias("x")),
    )
    scored = F.expr(
        f"transform(spans, c -> struct(c.{', c.'.join(fields)}, {detector.score} AS score))"
    )
    thresholds = collection_literal(detector.thresholds, "map<string,double>")
    selected = F.filter(
        scored, lambda span: span.is_certain | (span.score >= thresholds[span.kind])
    )
    keyed = F.transform(
        selected,
        lambda s: F.struct(s.start, -s.end, ~s.is_certain, -s.score, s.alias("span")),
    )
    return docs.withColumn("spans", featurized).withColumn(
        "spans", bind_once(F.sort_array(keyed).span, _drop_covered_spans)
    )


def redact_personal_data(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Run :func:`find_personal_data` and replace each span in ``text`` with a kind placeholder such as ``[EMAIL]``.

    Overlapping spans share one placeholder. Offsets in ``spans`` refer to the original text, and null text stays null.
    """
    spans = F.col("spans")

    def build_redacted_text(context: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.decode(
                F.substring(context.units, 4 * start + 1, 4 * (end - start)), "UTF-32"
            )

        def redact_segment(span: Column, i: Column) -> Column:
            segment = F.concat(
                slice_text(context.reach[i], span.start),
                F.lit("["),
                F.upper(span.kind),
                F.lit("]"),
            )
            return F.when(span.start >= context.reach[i], segment)

        suffix = slice_text(F.element_at(context.reach, -1), F.length("text"))
        return F.concat(F.array_join(F.transform(spans, redact_segment), ""), suffix)

    # Fixed-width UTF-32 makes each slice O(slice length); slicing a string would scan from its start every time.
    context = F.struct(
        F.encode("text", "UTF-32").alias("units"),
        _max_preceding_ends(spans).alias("reach"),
    )
    redacted = F.when(
        F.size(spans) > 0, bind_once(context, build_redacted_text)
    ).otherwise(F.col("text"))
    return find_personal_data(docs, detector).withColumn("text", redacted)
