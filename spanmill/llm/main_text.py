"""Extract the main text of web pages with a two-pass, rule-based block classifier (after Pomikálek, 2011).

The first pass classifies each block independently by link density, length and stop-word density. Short and borderline
blocks are left undecided, and the second pass labels them from their nearest classified neighbours. Markup that
identifies an article, menu or advert is trusted. Inside a marked-up article, low stop-word density never rejects a
block, which preserves code, tables and text in other languages.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column

from spanmill.llm.batches import apply_to_texts
from spanmill.llm.html_blocks import HEADINGS, PAGE, Block, extract_text_blocks

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he his i in is it not of on or she that the their they this to
    was we were which will with you
    als auch auf aus bei das dem den der des die ein eine einer er es für im ist mit nicht sich sie und von wird zu
    au avec ce dans de du elle en est et il la le les ne par pas pour que qui sur un une
    al como con del el las lo los no para por se su una y
    """.split())
_PROSE_TAGS = frozenset("blockquote caption dd dt li p pre td th".split())

# To become GOOD, a LIKELY block needs one GOOD neighbour, a SHORT block needs two, and a HEADING needs one after it.
GOOD = "good"
BAD = "bad"
LIKELY = "likely"
SHORT = "short"
HEADING = "heading"


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass classification. Lengths are in characters."""

    max_link_share: float = 0.5
    short_length: int = 70
    long_length: int = 200
    low_stop_share: float = 0.1
    high_stop_share: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS

    def judge(self, block: Block) -> str:
        """Classify a block without considering its neighbours."""
        if block.link_share > self.max_link_share and not (
            block.tag == "h1" and block.zone > PAGE
        ):
            return BAD
        if block.tag in HEADINGS:
            return HEADING
        is_prose = block.tag in _PROSE_TAGS and (
            block.zone > PAGE or block.text.endswith((".", "!", "?"))
        )
        if block.zone == PAGE and "©" in block.text:
            return BAD
        if len(block.text) < self.short_length:
            return LIKELY if is_prose else SHORT
        words = block.text.lower().split()
        stop_word_density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if (
            stop_word_density >= self.high_stop_share
            and len(block.text) >= self.long_length
        ):
            return GOOD
        return (
            LIKELY
            if stop_word_density >= self.low_stop_share or is_prose or block.zone > PAGE
            else BAD
        )


def _follows_good_block(labels: Iterable[str], boundary_label: str) -> list[bool]:
    """Return, for each block, whether the nearest preceding GOOD or BAD label is GOOD."""
    forward_filled = accumulate(
        labels,
        lambda prev, label: label if label in (GOOD, BAD) else prev,
        initial=boundary_label,
    )
    return [label == GOOD for label in forward_filled][:-1]


def _propagate_labels(labels: list[str], boundary_label: str) -> list[str]:
    """Resolve undecided blocks to GOOD or BAD. LIKELY blocks are resolved first and then count as neighbours."""
    for rules in ({LIKELY: any}, {SHORT: all, HEADING: lambda is_good: is_good[1]}):
        neighbours = zip(
            _follows_good_block(labels, boundary_label),
            reversed(_follows_good_block(reversed(labels), boundary_label)),
        )
        labels = [
            label if label not in rules else GOOD if rules[label](is_good) else BAD
            for label, is_good in zip(labels, neighbours)
        ]
    return labels


def extract_main_blocks(html: str, rules: BlockRules = BlockRules()) -> list[str]:
    """Return the text of each main content block, in document order."""
    blocks = extract_text_blocks(html)
    content_zone = max(
        [
            PAGE,
            *(
                block.zone
                for block in blocks
                if block.link_share <= rules.max_link_share
            ),
        ]
    )
    if content_zone > PAGE:
        blocks = [block for block in blocks if block.zone == content_zone]
    labels = [
        rules.judge(block) if block.zone == content_zone else BAD for block in blocks
    ]
    if GOOD not in labels:
        # A short article has no long block, so fall back to promoting the longest LIKELY block.
        length, index = max(
            [
                (0, 0),
                *(
                    (len(b.text), i)
                    for i, b in enumerate(blocks)
                    if labels[i] == LIKELY
                ),
            ]
        )
        if length >= rules.short_length:
            labels[index] = GOOD
    # The boundary of a marked-up article counts as a GOOD neighbour; a plain page boundary counts as BAD.
    labels = _propagate_labels(labels, GOOD if content_zone > PAGE else BAD)
    return [block.text for block, label in zip(blocks, labels) if label == GOOD]


def extract_main_text(
    html: Column | str, separator: str = " ", rules: BlockRules = BlockRules()
) -> Column:
    """Extract a page's main text, decoding character references and joining blocks with ``separator``.

    Pages of any length or nesting depth are parsed in full, and malformed HTML is tolerated. Null or empty pages and
    pages with no main content return an empty string. Rows are processed independently with no shuffle.
    """

    def extract(pages: pa.Array) -> list[str]:
        return [
            separator.join(extract_main_blocks(page, rules)) for page in pages.tolist()
        ]

    return apply_to_texts(extract, "string", html)
