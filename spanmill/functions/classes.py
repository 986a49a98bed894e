"""Entity classes, semantic type mappings and precedence rules for conflict resolution."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from spanmill.functions.columns import collection_literal
from spanmill.functions.text import normalize_text

FALLBACK_CLASS = "MISC"

# UMLS semantic type ids for each entity class.
SEMANTIC_TYPES = {
    "DISEASE": ("T019", "T020", "T046", "T047", "T048", "T191"),
    "SYMPTOM": ("T184",),
    "GENE_PROTEIN": ("T028", "T085", "T086", "T087", "T116"),
    "DRUG": ("T121", "T122", "T127", "T131"),
    "CHEMICAL": ("T103", "T104", "T109", "T120", "T197"),
    "ANATOMY": ("T022", "T023", "T024", "T029", "T030"),
    "CELL_LINE": ("T025", "T026"),
    "DIAGNOSTIC_TEST": ("T034", "T059", "T060"),
    "TREATMENT": ("T061",),
    "QUANTITY": ("T080", "T081", "T082"),
}
TYPE_MAP = {
    type_id: name for name, type_ids in SEMANTIC_TYPES.items() for type_id in type_ids
}

# Entity classes in descending order of precedence.
PRECEDENCE = (
    "GENE_PROTEIN",
    "DRUG",
    "DISEASE",
    "SYMPTOM",
    "ANATOMY",
    "CELL_LINE",
    "DIAGNOSTIC_TEST",
    "TREATMENT",
    "CHEMICAL",
    "QUANTITY",
    FALLBACK_CLASS,
)

# Sentinel concept id for mentions that annotators could not link.
UNLINKED_CONCEPT = "-1"

_PRECEDENCE_ARRAY = f"array({', '.join(map(repr, PRECEDENCE))})"


def first_type(type_ids: Column | str) -> Column:
    """Return the first of the comma-separated type ids, without trimming or normalizing it."""
    return F.substring_index(type_ids, ",", 1)


@dataclass(frozen=True)
class ClassRules:
    """Rules for mapping semantic types to classes, resolving class conflicts and normalizing case and padding.

    Classes missing from ``precedence`` remain distinct and rank after the listed ones, in code-point order.
    """

    type_map: Mapping[str, str] = field(default_factory=TYPE_MAP.copy)
    precedence: Sequence[str] = PRECEDENCE
    normalize: bool = False

    def class_of(self, type_id: Column | str) -> Column:
        """Map a semantic type id to its entity class; unknown and null ids fall back to MISC."""
        class_by_type = collection_literal(dict(self.type_map), "map<string,string>")
        return F.coalesce(
            F.try_element_at(class_by_type, type_id), F.lit(FALLBACK_CLASS)
        )

    def rank(self) -> Column:
        """Return a ``struct<place, entity_class>`` sort key that orders classes by precedence, highest first."""
        position = F.array_position(
            collection_literal(list(self.precedence), "array<string>"),
            F.col("entity_class"),
        )
        return F.struct(
            F.pmod(position - 1, len(self.precedence) + 1).alias("place"),
            "entity_class",
        )

    def text(self) -> Column:
        """Return the ``mention`` column as a comparison key, normalized if ``normalize`` is set."""
        return normalize_text("mention") if self.normalize else F.col("mention")


DEFAULT_CLASS_RULES = ClassRules()


def class_to_bitmask(class_col: str = "entity_class") -> Column:
    """Encode a standard class as a single bit, so that ``bit_or`` can aggregate sets of classes cheaply."""
    return F.expr(
        f"shiftleft(1, int(array_position({_PRECEDENCE_ARRAY}, {class_col})) - 1)"
    )


def bitmask_to_classes(bitmask_col: str) -> Column:
    """Decode a bitmask into an array of classes, ordered by precedence."""
    return F.expr(
        f"filter({_PRECEDENCE_ARRAY}, (name, i) -> getbit({bitmask_col}, i) = 1)"
    )


def is_linked() -> Column:
    """Return whether ``concept_id`` is neither null nor the unlinked sentinel."""
    return F.expr(f"concept_id IS NOT NULL AND concept_id != '{UNLINKED_CONCEPT}'")
