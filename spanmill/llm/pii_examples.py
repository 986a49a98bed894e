"""Synthetic sentences with labelled PII spans, used to train the default detector.

Corpora rarely come with such labels, and real examples would themselves be PII. Each sentence contains one value,
either PII or a hard negative, with or without a preceding context keyword.
"""

import random
import string

from pyspark.sql import DataFrame, SparkSession

from spanmill.llm.pii_candidates import CONTEXT_KEYWORDS, NON_PII_KEYWORDS, UNITS
from spanmill.sources.tables import create_local_table

LABELLED_SCHEMA = "text string, spans array<struct<kind:string,start:int,end:int>>"

# Each placeholder in a template is replaced with a random character from its alphabet.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
# Templates labelled as PII unless preceded by a non-PII keyword.
_DISTINCTIVE_TEMPLATES = {
    "email": [
        "~~~~~@~~~~~~.com",
        "~~~~.~~~ [at] ~~~~~ [dot] org",
        "~~~~(at)~~~~~~.de",
        "~~~~~ at ~~~~ dot com",
    ],
    "ip": [
        "1##.##.#.1##",
        "2001:%%%:%%%%:%%:%%%%:%%%%:%%%:%%%%",
        "fe80::%%%%:%%%:%%%%:%%%%",
        "2001:%%%::%%",
    ],
    "card": [
        "################",
        "4### #### #### ####",
        "5###-####-####-####",
        "37## ###### #####",
    ],
    "phone": [
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0### #######",
        "+1 (###) ###-####",
    ],
    "id_number": ["###-##-####"],
    "iban": [
        "DE## #### #### #### #### ##",
        "FR#########################",
        "ES## #### #### #### #### ####",
    ],
    "secret": ["sk_" + "*" * 32, "*" * 40],
}
# Templates labelled as PII only when preceded by a context keyword for their kind.
_AMBIGUOUS_TEMPLATES = {
    "email": ["~~~~~ at ~~~~~~.com"],
    "phone": ["##########", "###-####", "### ### ###"],
    "id_number": ["#########", "### ## ####"],
    "secret": ["%" * 32, "%" * 40, "%" * 64, "^" * 20],
}
_NON_PII_TEMPLATES = [
    "20##-0#-1#",
    "1#.0#.19##",
    "0#/2#/20##",
    "19##-20##",
    "1#:3#:4#",
    "3##.4##.##.9##",
    "1# ### ###",
    "1#.######",
    "#######",
    "1############",
    "1#################",
    "978-#-###-#####-#",
    "19## 19## 20## 20##",
    "1# 2# 3# 4# 5# 6# 7# 8#",
    "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%",
    "~~~~/~~~~~~/20##/~~~~~~~",
    "~~~~~-~~~~~~-~~~-~~~~~-##",
    "%%%%~##############~%%",
]
_FILLER_WORDS = "the of and was from see here my our is der und mit la de et pour el con para".split()


def _with_checksum(kind: str, value: str) -> str:
    if kind == "card":
        digits = [int(c) for c in reversed(value[:-1]) if c.isdigit()]
        return value[:-1] + str(
            -sum(sum(divmod(digit * (2 - i % 2), 10)) for i, digit in enumerate(digits))
            % 10
        )
    if kind == "iban":
        number = int(
            "".join(str(int(c, 36)) for c in f"{value[4:]}{value[:2]}00" if c != " ")
        )
        return f"{value[:2]}{98 - number % 97:02d}{value[4:]}"
    return value


def _generate_example(rng: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    def generate_filler() -> str:
        return " ".join(rng.choices(_FILLER_WORDS, k=rng.randrange(5)))

    templates = rng.choices(
        [_DISTINCTIVE_TEMPLATES, _AMBIGUOUS_TEMPLATES, {"": _NON_PII_TEMPLATES}],
        [4, 3, 3],
    )[0]
    kind = rng.choice(list(templates))
    value = "".join(
        rng.choice(_PLACEHOLDER_ALPHABETS.get(char, char))
        for char in rng.choice(templates[kind])
    )
    keyword_type = rng.choices(["own", "other", "none"], [4 * bool(kind), 2, 4])[0]
    is_pii = keyword_type == "own" or (
        keyword_type == "none" and templates is _DISTINCTIVE_TEMPLATES
    )
    # Leave some checksums uncorrected: a number with a mistyped digit can still identify a person.
    if is_pii and rng.random() < 0.7:
        value = _with_checksum(kind, value)
    if kind == "secret" and rng.random() < 0.2:
        value = value.upper()

    before = generate_filler() + " "
    after = rng.choice([" ", ". ", ", ", "\n"]) + generate_filler()
    if keyword_type != "none":
        keywords = CONTEXT_KEYWORDS[kind] if keyword_type == "own" else NON_PII_KEYWORDS
        before += rng.choice(keywords.split()) + rng.choice(
            [" ", ": ", " is ", " number ", ' = "', "="]
        )
    elif not is_pii and rng.random() < 0.2:
        after = " " + rng.choice(UNITS.split())
    return (
        before + value + after,
        [(kind, len(before), len(before) + len(value))] * is_pii,
    )


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 4_000, seed: int = 0
) -> DataFrame:
    """Generate ``n_examples`` labelled sentences. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    return create_local_table(
        spark, LABELLED_SCHEMA, (_generate_example(rng) for _ in range(n_examples))
    )
