"""Parse HTML into text blocks, each tagged with the page zone it belongs to."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Page zones. FURNITURE is boilerplate; zones above PAGE are explicitly marked up as content.
FURNITURE, FORM, PAGE, MAIN, ARTICLE = range(5)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BLOCK_TAGS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure form header hr "
    "html legend li main ol p pre section summary table td th tr ul".split()
).union(HEADINGS, _BOILERPLATE_TAGS)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Words in class names, ids and roles that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sharing sidebar social sponsor "
    "sponsored subscribe toolbar".split()
)
_CONTENT_NAME_PATTERN = re.compile(
    r"(article|content|entry|main|post|story)([-_]?(body|content|text))?"
)
# Modifier names such as has-sidebar or tag-social describe the page, not the element's role.
_MODIFIER_NAME_PATTERN = re.compile(r"(category|has|is|no|tag|with)[-_]")


class Block(NamedTuple):
    """Whitespace-normalized text between two block-level tags; ``link_share`` is the fraction inside links."""

    text: str
    tag: str
    zone: int
    link_share: float


class _Element(NamedTuple):
    tag: str
    block_tag: str
    zone: int
    is_shown: bool


def _classify_zone(
    tag: str, attributes: dict[str, str | None], parent_zone: int
) -> int:
    if tag == "main" or attributes.get("role") == "main":
        return max(parent_zone, MAIN)
    if parent_zone == FURNITURE or tag in _BOILERPLATE_TAGS:
        return FURNITURE
    names, words = [], set()
    if attributes and tag not in ("html", "body"):
        names = (
            " ".join(
                attributes.get(key) or "" for key in ("class", "id", "role", "itemprop")
            )
            .lower()
            .split()
        )
        words = {
            word
            for name in names
            if not _MODIFIER_NAME_PATTERN.match(name)
            for word in re.findall("[a-z]+", name)
        }
    # A heading's id is usually a slug of its text, so it does not indicate the element's role.
    if tag not in HEADINGS and not words.isdisjoint(_BOILERPLATE_WORDS):
        return FURNITURE
    if (tag == "header" or "header" in words) and parent_zone != ARTICLE:
        return FURNITURE
    if tag in ("article", "form"):
        return ARTICLE if tag == "article" else FORM
    return (
        max(parent_zone, MAIN)
        if any(map(_CONTENT_NAME_PATTERN.fullmatch, names))
        else parent_zone
    )


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element("", "", PAGE, True)]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._owner = self._open[0]
        self._in_link = False
        self._linked_chars = 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(
                    text,
                    self._owner.block_tag,
                    self._owner.zone,
                    self._linked_chars / len(text),
                )
            )
        self._parts, self._linked_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and (
            self._open[-1].is_shown or not any(map(self._open_tags.get, _HIDDEN_TAGS))
        ):
            self.end_block()
            while (
                open_block_tag := self._open[-1].block_tag
            ) == "p" or open_block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_block_tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        parent, attributes = self._open[-1], dict(attrs)
        style = (attributes.get("style") or "").replace(" ", "").lower()
        is_shown = parent.is_shown and not (
            tag in _HIDDEN_TAGS or "hidden" in attributes or "display:none" in style
        )
        zone = _classify_zone(tag, attributes, parent.zone)
        if tag in _BLOCK_TAGS:
            self._open.append(_Element(tag, tag, zone, is_shown))
        else:
            # Skip inline boilerplate without splitting the surrounding sentence.
            self._open.append(
                parent._replace(tag=tag, is_shown=is_shown and zone >= parent.zone)
            )
        self._open_tags[tag] += 1
        self._in_link |= tag == "a" and "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            self._in_link &= closed_tag != "a"
        if tag in _BLOCK_TAGS and self._open[-1].is_shown:
            self.end_block()

    def handle_data(self, data: str) -> None:
        if self._open[-1].is_shown:
            self._owner = self._open[-1]
            self._parts.append(data)
            if self._in_link:
                self._linked_chars += len(" ".join(data.split()))


def extract_text_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in order. As in a browser, an unterminated tag or comment ends the page."""
    parser = _BlockParser()
    # HTMLParser fails on unknown marked sections and overlong numeric character references; browsers tolerate both.
    html = re.sub(r"&#0*[1-9][0-9]{7,}", "&#65533", html.replace("<![", "<! ["))
    # The trailing space makes the parser treat a character reference at the end of the input as complete.
    parser.feed(re.sub(r"&#0{8,}", "&#0", html) + " ")
    parser.end_block()
    return parser.blocks
