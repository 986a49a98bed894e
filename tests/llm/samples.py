"""Small test corpora covering edge cases. All words and texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import table

SYLLABLES = "ka lo mi zu ren th é ß ñ 態 or Bi".split()
EDGE_CASE_FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x1c",
        "\x00",
        "\x85",
        "\xa0",
        " ",
        "　",
        "́",
        "'s",
        "'LL",
    ),
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|end",
        "</w>",
        "ΟΔΟΣ",
        "İ",
        "é",
        "\U0001f9ec",
        "²",
        "123",
        "!!",
        "-",
    ),
]


def words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randrange(1, 5))) for _ in range(count)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def random_edge_case_text(rng: random.Random, num_fragments: int) -> str:
    return "".join(
        rng.choice([rng.choice(EDGE_CASE_FRAGMENTS), " ", random_text(rng, 1)])
        for _ in range(num_fragments)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randrange(2)] = words(rng, rng.randrange(2))
    return " ".join(tokens)


def assign_random_ids(texts: list, seed: int = 0) -> list[tuple]:
    """Pair each text with a unique random ID. IDs are unordered, non-contiguous and may be negative."""
    return list(
        zip(
            random.Random(seed).sample(range(-len(texts), 9 * len(texts)), len(texts)),
            texts,
        )
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, "documents", rows)
