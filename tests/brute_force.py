"""Brute-force reference implementations for verifying the Spark versions on small inputs."""

import itertools
import unicodedata

from spanmill.functions.classes import PRECEDENCE


def is_space(character: str) -> bool:
    return character in "\t\n\v\f\r\x85" or unicodedata.category(character)[0] == "Z"


def find_token_spans(text: str) -> list[tuple[int, int]]:
    spans = []
    for is_word, run in itertools.groupby(
        range(len(text)), lambda i: unicodedata.category(text[i])[0] in "LN"
    ):
        run = list(run)
        spans += (
            [(run[0], run[-1] + 1)]
            if is_word
            else [(i, i + 1) for i in run if not is_space(text[i])]
        )
    return spans


def tokens(text: str) -> list[str]:
    return [text[start:end] for start, end in find_token_spans(text)]


def phrase_key(text: str) -> str:
    return " ".join(token.lower() for token in tokens(text))


def hits(text: str, phrases: list[str]) -> list[tuple[int, int, str, str]]:
    """Return every token-aligned span whose phrase key matches one of the phrases."""
    keys = {phrase_key(phrase) for phrase in phrases}
    spans = [
        (first[0], last[1])
        for first, last in itertools.combinations_with_replacement(
            find_token_spans(text), 2
        )
    ]
    return [
        (s, e, text[s:e], phrase_key(text[s:e]))
        for s, e in spans
        if phrase_key(text[s:e]) in keys
    ]


def chunks(tags: list[str]) -> set[tuple[int, int, str]]:
    """Return the BIO chunks: maximal spans of one tag followed by I- tags of the same class."""
    spans = set()
    for start, tag in enumerate(tags):
        inside_tag = "I" + tag[1:]
        if tag != "O" and not (
            tag == inside_tag and start and tags[start - 1][1:] == tag[1:]
        ):
            length = len(
                list(
                    itertools.takewhile(
                        inside_tag.__eq__, itertools.islice(tags, start + 1, None)
                    )
                )
            )
            spans.add((start, start + length, tag[2:]))
    return spans


def f1(gold: set, predicted: set) -> float:
    return 2 * len(gold & predicted) / max(len(gold) + len(predicted), 1)


def without_overlaps(spans: list[tuple]) -> list[tuple]:
    """Remove overlaps from sorted ``(start, end, ...)`` spans. A longer overlapping span replaces the current one."""
    if not spans:
        return []
    (start, end, *_), rest = spans[0], spans[1:]
    for i, span in enumerate(rest):
        if span[0] >= end:
            return [spans[0], *without_overlaps(rest[i:])]
        if span[1] - span[0] > end - start:
            return without_overlaps(rest[i:])
    return [spans[0]]


def naive_resolve_overlaps(mentions: list[dict]) -> list[dict]:
    resolved = []
    for article_id in {m["article_id"] for m in mentions}:
        article_mentions = sorted(
            (m for m in mentions if m["article_id"] == article_id),
            key=lambda m: (m["start_pos"], m["annotation_id"]),
        )
        resolved += [
            span[2]
            for span in without_overlaps(
                [(m["start_pos"], m["end_pos"], m) for m in article_mentions]
            )
        ]
    return resolved


def naive_resolve_texts(mentions: list[dict]) -> list[dict]:
    def supersedes(other: dict, mention: dict) -> bool:
        rank_diff = PRECEDENCE.index(mention["entity_class"]) - PRECEDENCE.index(
            other["entity_class"]
        )
        same_span = all(
            other[key] == mention[key] for key in ("article_id", "start_pos", "end_pos")
        )
        is_earlier_duplicate = (
            rank_diff == 0
            and same_span
            and other["annotation_id"] < mention["annotation_id"]
        )
        return other["mention"] == mention["mention"] and (
            rank_diff > 0 or is_earlier_duplicate
        )

    return [
        mention
        for mention in mentions
        if not any(supersedes(other, mention) for other in mentions)
    ]


def naive_resolve_concepts(mentions: list[dict]) -> list[dict]:
    def majority_vote(concept_id: str) -> str:
        votes = [
            m["entity_class"]
            for m in sorted(mentions, key=lambda m: m["annotation_id"])
            if m["concept_id"] == concept_id
        ]
        return max(votes, key=votes.count)

    return [
        (
            m
            if m["concept_id"] in (None, "-1")
            else m | {"entity_class": majority_vote(m["concept_id"])}
        )
        for m in mentions
    ]
