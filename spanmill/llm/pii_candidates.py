"""Spark expressions that extract candidate PII spans and the features used to classify them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from spanmill.functions.columns import bind_once, prefix_scan

# Keywords that typically precede each kind of PII, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": "email mail contact write correo courriel kontakt",
    "ip": "ip host server client address login adresse dirección",
    "card": "card visa mastercard amex credit debit karte carte tarjeta",
    "phone": "phone tel call mobile cell fax telefon téléphone teléfono",
    "id_number": "ssn social taxpayer",
    "iban": "iban account bank konto compte cuenta",
    "secret": "token key secret password bearer passwort contraseña",
}
PII_KINDS = tuple(CONTEXT_KEYWORDS)
# Preceding keywords and trailing units that indicate a number or code is not PII.
NON_PII_KEYWORDS = "order invoice version release section isbn sku serial tracking ticket commit checksum hash total price"
UNITS = "km kg bytes people euros dollars items"

_CONTEXT_CHARS = 32
_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_AT = r" ?[\[(]at[\])] ?| at "
_DOT = r" ?[\[(]dot[\])] ?| dot "


def _count_characters(value: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(value, f"[^{char_class}]+", ""))


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        product = (F.ascii(digit) - 48) * (position % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0)
    return (
        F.aggregate(F.transform(digits, weight_digit), F.lit(0), lambda acc, x: acc + x)
        % 10
        == 0
    )


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.concat(F.substring(value, 5, 64), F.substring(value, 1, 4))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


def _has_valid_octets(value: Column) -> Column:
    return value.rlike(rf"^{_OCTET}(\.{_OCTET}){{3}}$")


def _digit_count_between(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: _count_characters(value, "0-9").between(min_digits, max_digits)


def _always_true(value: Column) -> Column:
    return F.lit(True)


def _always_false(value: Column) -> Column:
    return F.lit(False)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost non-overlapping matches of ``pattern`` that satisfy ``plausible``.

    ``needs`` is a prefilter regex: only texts that match it are searched. ``check`` is the checksum or range validation
    for this kind. Matches that satisfy ``certain`` are treated as PII regardless of the model score.
    """

    kind: str
    needs: str
    pattern: str
    plausible: Callable[[Column], Column] = _always_true
    check: Callable[[Column], Column] = _always_false
    certain: Callable[[Column], Column] = _always_false


# Possessive quantifiers and lookbehinds keep matching linear-time and non-recursive on runs of any length.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        certain=_always_true,
    ),
    CandidateGenerator(
        "email",
        r"[\[( ](?:at[\])]|at [\w-]{1,63}+\.[A-Za-z]|dot[\]) ])",
        rf"(?<![\w.+-])[\w.+-]{{1,64}}+(?:{_AT})[\w-]{{1,63}}+(?:(?:{_DOT}|\.)[A-Za-z][\w-]{{0,62}}+){{1,5}}",
    ),
    CandidateGenerator(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        check=_has_valid_octets,
        certain=_has_valid_octets,
    ),
    CandidateGenerator(
        "ip", "[0-9]", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        "[0-9]",
        r"[0-9](?:[ -]?[0-9])++",
        _digit_count_between(13, 19),
        _passes_luhn,
        lambda value: _digit_count_between(16, 19)(value) & _passes_luhn(value),
    ),
    CandidateGenerator(
        "card",
        "[0-9]",
        r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        check=_passes_luhn,
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _digit_count_between(7, 15),
        certain=_digit_count_between(8, 15),
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<![\w.+-])(?:\+[0-9]{1,3} )?(?:\([0-9]{2,5}\) ?)?"
        r"[0-9]{2,12}(?:([ ./-])[0-9]{2,8}(?:\1[0-9]{2,6}){0,3})?(?!\w)",
        _digit_count_between(7, 15),
    ),
    CandidateGenerator(
        "id_number", "[0-9]", r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])"
    ),
    CandidateGenerator(
        "iban",
        "[0-9]",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
        check=_passes_mod_97,
    ),
    CandidateGenerator(
        "secret",
        "[0-9]",
        r"(?<![\w+/-])[\w+/-]{20,}+={0,2}",
        lambda v: v.rlike("[0-9]") & v.rlike("[A-Za-z]"),
    ),
)


def _keyword_pattern(keywords: str) -> str:
    return rf"(?iu)(?<!\p{{L}})(?:{'|'.join(keywords.split())})(?!\p{{L}})"


def _extract_candidates(text: Column, generator: CandidateGenerator) -> Column:
    """Extract one generator's candidates. Offsets are cumulative sums of the gap and match lengths."""

    def build_candidate(match: Column, gaps: Column) -> Column:
        before = F.right(gaps[match.place], F.lit(_CONTEXT_CHARS))
        return F.struct(
            F.lit(generator.kind).alias("kind"),
            (match.end - F.length(match.value)).alias("start"),
            match.end.alias("end"),
            generator.certain(match.value).alias("is_certain"),
            generator.check(match.value).alias("is_valid"),
            before.rlike(_keyword_pattern(CONTEXT_KEYWORDS[generator.kind])).alias(
                "is_announced"
            ),
            match.value.alias("value"),
            before.alias("before"),
            F.left(gaps[match.place + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
        )

    def locate_candidates(parts: Column) -> Column:
        lengths = F.transform(
            parts.found, lambda value, i: F.length(parts.gaps[i]) + F.length(value)
        )
        matches = F.transform(
            prefix_scan(lengths, lambda acc, x: acc + x),
            lambda end, i: F.struct(
                end.alias("end"), i.alias("place"), parts.found[i].alias("value")
            ),
        )
        plausible = F.filter(matches, lambda match: generator.plausible(match.value))
        return F.transform(plausible, lambda match: build_candidate(match, parts.gaps))

    values = F.regexp_extract_all(text, F.lit(generator.pattern), 0)
    return bind_once(
        F.struct(values.alias("found"), F.split(text, generator.pattern).alias("gaps")),
        locate_candidates,
    )


def candidates(text: Column) -> Column:
    """Return the candidates from all generators as structs with code-point offsets. Spans may overlap."""
    by_prefilter: dict[str, list[Column]] = {}
    for generator in CANDIDATE_GENERATORS:
        matches = F.when(
            text.rlike(generator.pattern), _extract_candidates(text, generator)
        ).otherwise(F.array())
        by_prefilter.setdefault(generator.needs, []).append(matches)
    return F.concat(
        *(
            F.when(text.rlike(prefilter), F.concat(*cols)).otherwise(F.array())
            for prefilter, cols in by_prefilter.items()
        )
    )


def features(candidate: Column) -> Column:
    """Return a candidate's format and context features as an ``array<double>``."""
    value = candidate.value
    before = candidate.before
    after = candidate.after
    format_features = [
        *(candidate.kind == kind for kind in PII_KINDS),
        candidate.is_valid,
        F.length(value),
        *(
            _count_characters(value, char_class)
            for char_class in (
                "0-9",
                "A-Z",
                "G-Zg-z",
                ".",
                " ",
                r"\-",
                ":",
                "/",
                r"(\[",
            )
        ),
        F.length(F.regexp_extract(value, "^[0-9]*", 0)),
        F.length(F.regexp_extract(F.reverse(value), "^[0-9]*", 0)),
        value.rlike("^[0+]"),
        value.rlike(r"^(19|20)[0-9]{2}[ ./-]|[ ./-](19|20)[0-9]{2}$"),
    ]
    context_features = [
        candidate.is_announced,
        before.rlike(_keyword_pattern(NON_PII_KEYWORDS) + "|[$€£] ?$"),
        F.left(after, F.lit(10)).rlike(_keyword_pattern(UNITS)),
        before.rlike(r"(\w|[0-9][.,:/-])\z") | after.rlike(r"^(\w|[.,:/-][0-9])"),
        before.rlike(r"[0-9] \z") | after.rlike("^ [0-9]"),
    ]
    return F.array(
        *(feature.cast("double") for feature in format_features + context_features)
    )
