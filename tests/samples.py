"""Small random test inputs covering edge cases. All words, IDs and texts are synthetic."""

import random

from spanmill.functions.logits import LABELS

EDGE_CASE_WORDS = (
    *(
        "zorvane",
        "Zorvane",
        "ZORVANE",
        "quil",
        "the",
        "of",
        "Of",
        "study",
        "K9",
        "x",
        "-",
        ",",
        "_",
        "ΟΔΟΣ",
        "İzol",
    ),
    *("é", "é", "\U0001d6fc7", "\U0001f9ec", "²", "態", "\x1c"),
)
WHITESPACE_VARIANTS = ("", " ", " ", " ", "  ", "\t", "\n", "\xa0", " ", "\x85")


def random_edge_case_text(rng: random.Random, num_words: int) -> str:
    return "".join(
        rng.choice(WHITESPACE_VARIANTS) + rng.choice(EDGE_CASE_WORDS)
        for _ in range(num_words)
    )


def make_annotation_rows(seed: int, count: int) -> list[tuple]:
    """Generate annotations with many conflicts, duplicates and invalid spans.

    The keys are skewed: article 1 and concept C1 each account for about half of the rows.
    """
    rng = random.Random(seed)
    rows = []
    for annotation_id in rng.sample(range(-count, 5 * count), count):
        start = rng.randrange(-2, 40)
        rows.append(
            (
                annotation_id,
                rng.choice([1, rng.randrange(2, 9)]),
                start,
                start + rng.choice([-3, 0, 1, 2, 2, 3, 3, 5, 9]),
                rng.choice(
                    ["", " Quil", "quil", *(f"name {n}" for n in range(count // 4))]
                ),
                rng.choice(
                    [
                        "T047",
                        "T047",
                        "T047",
                        "T121,T047",
                        "T028",
                        "T999,T047",
                        "t047",
                        "",
                        None,
                    ]
                ),
                rng.choice(
                    [
                        "C1",
                        rng.choice(
                            ["-1", None, "", *(f"C{n}" for n in range(count // 8))]
                        ),
                    ]
                ),
            )
        )
    duplicates = [
        (5 * count + n, *rng.choice(rows)[1:6], f"C{n % 3}") for n in range(count // 5)
    ]
    return rows + duplicates


def make_logits(tag: str, tag_logit: float = 5.0) -> list[float]:
    return [tag_logit if label == tag else 0.0 for label in LABELS]


def make_piece_rows(
    article_id: int, epoch: int, gold: list[str], predicted: list[str]
) -> list[tuple]:
    """Build a sequence with one word piece per tag between two special tokens.

    Piece n covers offsets 2n - 2 to 2n - 1.
    """
    tag_pairs = enumerate(zip(gold, predicted, strict=True), 1)
    tagged_pieces = [
        (n, 2 * n - 2, 2 * n - 1, LABELS.index(gold_tag), make_logits(predicted_tag))
        for n, (gold_tag, predicted_tag) in tag_pairs
    ]
    special_pieces = [
        (n, None, None, -100, make_logits("B-DRUG"))
        for n in (0, len(tagged_pieces) + 1)
    ]
    return [(article_id, epoch, *piece) for piece in tagged_pieces + special_pieces]
