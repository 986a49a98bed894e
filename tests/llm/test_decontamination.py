import random

from spanmill.llm.decontamination import drop_contaminated, mark_contamination
from tests.helpers import assert_rows, plan_of, table
from tests.llm import brute_force
from tests.llm.samples import (
    random_edge_case_text,
    documents,
    assign_random_ids,
    random_text,
    words,
)

RNG = random.Random(6)
BENCHMARK_ITEM_WORDS = [
    words(RNG, length) for length in (2, 3, 5, 7, 8, 12, 13, 14, 40, 40, 200)
]
BENCHMARK_ROWS = [
    (3 * n, " ".join(item)) for n, item in enumerate(BENCHMARK_ITEM_WORDS)
]
BENCHMARK_ROWS += [
    (100, None),
    (101, "?!"),
    (102, "Solo"),
    (103, "ha " * 20),
    (104, BENCHMARK_ROWS[8][1]),
    BENCHMARK_ROWS[9],
]
BENCHMARK_ROWS += [(None, "nameless item"), (105, "ΟΔΟΣ É")]


def _rows() -> list[tuple]:
    def sample_benchmark_passage() -> str:
        item = RNG.choice(BENCHMARK_ITEM_WORDS)
        start = RNG.choice([0, RNG.randrange(len(item))])
        passage = RNG.choice([" ", ", ", "\n", "_", "\x00"]).join(
            item[start : start + RNG.choice([12, 13, 14, 30])]
        )
        return RNG.choice([passage, passage.encode().upper().decode(), passage.upper()])

    overlapping_texts = [
        f"{random_text(RNG, prefix_length)} {sample_benchmark_passage()} {random_edge_case_text(RNG, 3)} {sample_benchmark_passage()}"
        for prefix_length in (0, 5, 250) * 70
    ]
    borderline_texts = [f"{'1 ' * count}solo" for count in (19, 20)]
    edge_case_texts = [
        None,
        "",
        "...",
        "ha " * 12,
        "ha " * 500,
        "a nameless item",
        "οδος é",
        "ΟΔΟΣ.É",
    ]
    rows = assign_random_ids(
        [
            *overlapping_texts,
            *borderline_texts,
            *edge_case_texts,
            random_text(RNG, 60_000) + " solo",
        ]
    )
    return [*rows, rows[0], (None, "solo"), (None, "duo"), (rows[1][0], "solo solo")]


def test_finds_all_matching_ngrams_without_python_udfs(spark, join_strategy):
    rows = _rows()
    benchmark_df = table(spark, "item_id bigint, text string", BENCHMARK_ROWS)
    marked_df = mark_contamination(documents(spark, rows), benchmark_df)
    assert_rows(
        marked_df.drop("text"), brute_force.expected_contamination(rows, BENCHMARK_ROWS)
    )
    assert "Python" not in plan_of(marked_df) and "Arrow" not in plan_of(marked_df)


def test_only_contaminated_rows_are_dropped(spark, join_strategy):
    rows = _rows()
    benchmark_df = table(spark, "item_id bigint, text string", BENCHMARK_ROWS[6:11])
    clean_rows = [
        row
        for row, result in zip(
            rows, brute_force.expected_contamination(rows, BENCHMARK_ROWS[6:11])
        )
        if not result[-1]
    ]
    assert 0 < len(clean_rows) < len(rows)
    assert_rows(drop_contaminated(documents(spark, rows), benchmark_df), clean_rows)
    assert_rows(drop_contaminated(documents(spark, rows), benchmark_df.limit(0)), rows)
