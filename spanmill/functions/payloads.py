"""Strict parsing of JSON message payloads."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spanmill.functions.columns import bind_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNestingDepth", "maxNumLen"), str(2**31 - 1)
)
# Captures the text up to the next number outside a string literal, then that number if it is a valid JSON value.
_NEXT_NUMBER = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=[ \t\r\n]*+[,\]}])"
)
_NUMBER_SENTINEL = uuid.uuid4().hex
_MARKED_NUMBER = f'"?{_NUMBER_SENTINEL}<(.*?)>"?'


def parse_json_object(payload_col: str, field_names: Sequence[str]) -> Column:
    """Parse top-level fields into a struct of strings; null unless the payload is one complete UTF-8 JSON object.

    ``from_json`` ignores content after the first value and returns partial results for malformed input. To reject
    both, the payload is parsed as the only array element between two copies of its checksum. ``from_json`` also rounds
    numbers to doubles, so they are wrapped in sentinel strings and restored verbatim. There is no length or depth
    limit, except that Spark cannot serialize a requested field nested more than 1,000 levels deep.
    """
    fields_ddl = ", ".join(f"`{name}` string" for name in [*field_names, "_crc"])
    checksum = F.crc32(payload_col).cast("string")
    text = F.try_validate_utf8(F.col(payload_col).cast("string"))
    escaped = F.regexp_replace(text, _NEXT_NUMBER, f'$1"{_NUMBER_SENTINEL}<$2>"')
    guard = F.format_string('{"_crc":%s}', checksum)
    wrapped = F.concat(
        F.lit('{"items":['), guard, F.lit(","), escaped, F.lit(","), guard, F.lit("]}")
    )

    def extract_valid_payload(envelope: Column) -> Column:
        items = envelope["items"]
        has_guards = (
            (F.size(items) == 3)
            & (F.get(items, 0)["_crc"] == checksum)
            & (F.get(items, 2)["_crc"] == checksum)
        )
        fields = (
            F.regexp_replace(items[1][name], _MARKED_NUMBER, "$1").alias(name)
            for name in field_names
        )
        return F.when(
            envelope["fault"].isNull() & has_guards & F.get(items, 1).isNotNull(),
            F.struct(*fields),
        )

    parsed = F.from_json(
        wrapped,
        f"items array<struct<{fields_ddl}>>, fault string",
        _STRICT_JSON_OPTIONS | _UNLIMITED_JSON_OPTIONS,
    )
    return bind_once(parsed, extract_valid_payload)
