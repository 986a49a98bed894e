"""Text expressions. All lengths and offsets are measured in Unicode code points."""

import re

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)
_SPACES = r"\t-\r\x85\p{Z}"
SPACE_PATTERN = f"[{_SPACES}]"
# The JVM's Unicode tables are older than Python's. To tokenize identically in both, code points unassigned in the JVM
# fall back to Python's definition of letters and numbers, all of which are in the first four planes.
_WORD_RUNS = re.findall(
    r"[^\W_]+", np.arange(0x40000, dtype="<u4").tobytes().decode("utf-32-le", "replace")
)
_WORD_RANGES = "".join(f"{run[0]}-{run[-1]}" for run in _WORD_RUNS)
WORD_CHARACTER_PATTERN = rf"[\p{{L}}\p{{N}}[\p{{Cn}}&&[{_WORD_RANGES}]]]"
# A token is a sequence of letters and numbers, or any other single non-whitespace character.
TOKEN_PATTERN = f"{WORD_CHARACTER_PATTERN}+|[^{_SPACES}]"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase the text, preserving internal whitespace and the Unicode normalization form."""
    return F.lower(strip(text))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return ~F.regexp_like(F.coalesce(text, F.lit("")), F.lit(f"[^{_SPACES}]"))


def token_list(text: Column | str) -> Column:
    """Split the text into unnormalized tokens. See :mod:`spanmill.functions.tokens` for tokens with offsets."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def token_count(text: Column | str) -> Column:
    """Count the tokens in the text."""
    return F.regexp_count(text, F.lit(TOKEN_PATTERN))


def phrase_key(text: Column | str, case_sensitive: bool = False) -> Column:
    """Build a phrase's match key: its tokens joined by single spaces, lowercased by default."""
    key = F.array_join(token_list(text), " ")
    return key if case_sensitive else F.lower(key)


def article_text(
    title: Column | str = "title", abstract: Column | str = "abstract"
) -> Column:
    """Join title and abstract with a space, treating nulls as empty. Annotation offsets refer to this text."""
    empty = F.lit("")
    return F.concat(F.coalesce(title, empty), F.lit(" "), F.coalesce(abstract, empty))


def concat_text(*parts: Column | str) -> Column:
    """Build a feed document's text by joining the non-null parts with single spaces."""
    return F.concat_ws(" ", *parts)
