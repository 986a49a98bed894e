"""Tests for main-text extraction. The pages, notices and reader comments are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spanmill.llm.main_text import extract_main_blocks, extract_main_text
from tests.helpers import assert_rows, table

PROSE = (
    "It was the first of the days on which the river rose, and the people of the town were on the bridge. "
    * 3
)
PROSE = PROSE.strip()
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))


def test_removes_boilerplate_from_page_with_article_tag():
    page = f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{ color: red }}</style>
        <script>var end = "</p>";</script><body class="with-sidebar"><form><header><h1>Site</h1></header>
        <div id="cookie-notice"><p>{PROSE}</div><nav><ul>{LINKS}</ul></nav><!-- <p>{PROSE}</p> -->
        <main><article class="post tag-social"><header><h1><a href="/">Fish &amp; chips</a></h1></header>
          <p><b>{PROSE}<br>Caf&eacute;&nbsp; <a href="/x">un</a>broken <span class="ad">Buy!</span>&#x1F9EC;
          <p>Yes.<div class="ad-slot">{PROSE}</div><p hidden>Unseen<pre>x = 1 | y = 2</pre>
          <h2>Read on</h2><ul>{LINKS}</ul><div>Share this</div><form><label>Name</label><input></form>
          <section id="comments"><article><p>{PROSE}</article></section><footer>Filed today</footer>
        </article></main><aside><p>{PROSE}</aside><div>{PROSE}</div><footer>&copy; Site"""
    assert extract_main_blocks(page) == [
        "Fish & chips",
        f"{PROSE} Café unbroken \U0001f9ec",
        "Yes.",
        "x = 1 | y = 2",
    ]


def test_short_blocks_are_classified_by_neighbours_without_article_tag():
    keywords = "river bridge flood weather travel hotels flights tickets maps photos videos prices"
    page = f"""<div>Welcome</div><ul>{LINKS}</ul><div>Log in</div><h2>The flood</h2><div>{PROSE}</div>
        <div>A pause</div><div>{PROSE}</div><p>It ended.</p><div>Print</div><ul>{LINKS}</ul><p>Stay tuned.</p>
        <div>{keywords}</div><h3>More</h3><div>© Site. {PROSE}</div>"""
    assert extract_main_blocks(page) == [
        "The flood",
        PROSE,
        "A pause",
        PROSE,
        "It ended.",
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            '< > </ <! <![ <? -- ]]> & &# x 9 ; " = / p a li script article CDATA[ if'.split()
        )
    )
)
def test_malformed_markup_does_not_raise(fragments):
    assert all(
        block == " ".join(block.split()) != ""
        for block in extract_main_blocks("<article>" + "".join(fragments))
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<div>" * 50_000 + PROSE, [PROSE]),
        ("<article>" + "<p>Again." * 20_000, ["Again."] * 20_000),
        (f"<article>a &#{'9' * 5000}; b &amp", ["a � b &"]),
        ('<article><p>Cut off <a href="/', ["Cut off"]),
    ],
    ids=["deep", "long", "references", "truncated"],
)
def test_handles_pathological_pages(page, blocks):
    assert extract_main_blocks(page) == blocks


def test_pages_without_main_content_return_empty_string(spark):
    pages_df = table(
        spark,
        "html string",
        [(None,), ("",), (f"<nav>{PROSE}</nav>",), (f"<p>{PROSE}<p>{PROSE}",)],
    )
    assert_rows(
        pages_df.select(extract_main_text("html", "\n")),
        [("",), ("",), ("",), (f"{PROSE}\n{PROSE}",)],
    )
