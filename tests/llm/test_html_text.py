"""Tests for main text extraction across page layouts. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterline.llm.html_text import (
    composite_density,
    extract_article,
    extract_main_text,
)
from meterline.llm.html_tree import parse
from meterline.llm.queries import page_texts
from tests.llm.corpus import make_documents_df, read_sample_rows

FIRST, SECOND, THIRD = (
    f"Paragraph {number} tells of" + " many things" * 15 + "." for number in (1, 2, 3)
)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{number}">Section {number}</a>' for number in range(6))
    + "</ul>"
)
NOTICE = "This site keeps small files on your device to learn how it is used."
COMMENTS = "".join(
    f"<article><a href=/u>reader</a><p>{'I have an opinion. ' * 30}</p></article>"
    for _ in range(5)
)
REPLIES = (
    "<h3>Replies</h3>" + f"<div><a href=/u>reader</a><p>{NOTICE * 3}</p></div>" * 4
)
STORY = f"<p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"
TEASER = f"<article><h1>Elsewhere</h1><p>{NOTICE}</p></article>"
TAG_SOUP_FRAGMENTS = [
    "<a href=/>",
    *'</a> <p> </p> <nav> <h1> <li> <b> </b> <div> </div> < > <!-- & " x'.split(),
]

LAYOUTS = {
    "a long discussion without hints": f"<div><h1>Title</h1>{STORY}</div><div>{f'<div>{NOTICE * 3}</div>' * 8}</div>",
    "semantic tags": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header><h1>Title</h1></header>
        <p>{FIRST}<aside>{NOTICE}</aside><p>{SECOND}<form><label>Your mail</label></form><p>{THIRD}
        <section id=comments>{COMMENTS}</section></article></main><footer>{NOTICE}</footer>""",
    "class names": f"""<div class="cookieBanner">{NOTICE * 20}</div><div class="page has-sidebar">
        <div id="header">Site</div><div><div class="post-header"><h1>Title</h1></div>
        <p>{FIRST}</p><div class="ad-slot">{NOTICE}</div><p>{SECOND}<span hidden>unseen</span></p><p>{THIRD}</p></div>
        <div id="sidebar"><p>{NOTICE}</p></div></div>""",
    "no hints at all": f"""<div class=q1>{LINKS}</div><div class=q2>{NOTICE}</div>
        <div class=q3><h2>Title</h2><div class=q4>{STORY}<div class=q5>{LINKS}</div></div></div>
        <div class=q6><div><a href=/u>reader</a><p>{NOTICE}</p></div></div>""",
    "a story in sections": f"""<div>{LINKS * 3}</div><div><h1>Title</h1>
        <div class=part><p>{FIRST}</p><p>{SECOND}</p></div><div>{LINKS}</div>
        <div class=part><p>{THIRD}</p></div></div>""",
    "a table with line breaks": f"""<TABLE><TR><TD>{LINKS}<TD><B>Title</B><BR>{FIRST}<BR><BR>{SECOND}<BR><BR>{THIRD}
        <TR><TD><A HREF=/>Home</A></TABLE>""",
    "a linked title": f"{LINKS}<article><header><h1><a href=/x>Title</a></h1></header><div>{STORY}</div></article>",
    "a teaser after the story": f"<div><h1>Title</h1>{STORY}<article><h2><a href=/x>Next</a></h2></article></div>",
    "a wrapper named after its sidebar": f"""<div class="content-sidebar-wrap"><article class="comments-open">
        <h2>Title</h2>{STORY}</article><div class=sidebar>{NOTICE}</div></div>""",
    "a linked title without an article": f"{LINKS}<div><h2><a href=/x>Title</a></h2><div>{STORY}</div></div>",
    "a title in a box of its own": f"{LINKS}<div><div><h1><a href=/x>Title</a></h1></div><div>{STORY}</div></div>",
    "a linked logo": f"<div><h1><a href=/>Site</a></h1><div><h2>Title</h2>{STORY}</div>{LINKS}</div>",
    "a header element of the post": f"""<header class=top><h1>Site</h1></header>{LINKS}
        <div><header class=entry-header><h1>Title</h1></header><div class=entry-content>{STORY}</div></div>""",
    "bare replies beside the story": f"<div>{LINKS * 3}<div><h1>Title</h1>{STORY}</div><div>{REPLIES}</div></div>",
    "bare replies built like the story": f"""<div>{LINKS * 3}<div><h1>Title</h1><div>{STORY}</div></div>
        <div>{REPLIES}</div></div>""",
    "a story in bare parts": f"""<div>{LINKS * 3}<div><h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p></div>
        <div><p>{THIRD}</p></div></div>""",
    "paragraphs as divs": f"""{LINKS}<div class=q1><h1>Title</h1>{STORY.replace("p>", "div>")}</div>
        <div class=q2><p>{NOTICE * 4}</p></div>""",
    "a teaser with the only headline": f"{LINKS}{TEASER}<div><h2>Title</h2>{STORY}</div>",
    "a teaser beside the article": f"{LINKS}<main>{TEASER}<article><h1>Title</h1>{STORY}</article></main>",
    "a long teaser in the main element": f"""<main><article><h1>Elsewhere</h1><p>{NOTICE * 4}</p></article></main>
        <div><h1>Title</h1>{STORY}</div>""",
    "a story in sibling articles": f"""{LINKS}<article><h1>Title</h1><p>{FIRST}</p></article>
        <article><p>{SECOND}</p></article><article><p>{THIRD}</p></article>{TEASER}""",
    "a form around the page": f"<form><div>{LINKS}</div><div><h1>Title</h1>{STORY}</div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_article(LAYOUTS[layout]).split("\n") == [
        "Title",
        FIRST,
        SECOND,
        THIRD,
    ]


@pytest.mark.parametrize(
    "section",
    [
        "<section id={anchor}><h2>{heading}</h2><p>{text}</p></section>",
        "<h2 id={anchor}>{heading}</h2><p>{text}</p>",
        "<h2><span id={anchor}>{heading}</span></h2><p>{text}</p>",
    ],
)
@pytest.mark.parametrize(
    ("anchor", "heading"),
    [("related-work", "2. Related work"), ("Side_effects", "Side effects")],
)
def test_heading_anchor_id_is_not_treated_as_boilerplate(section, anchor, heading):
    page = f"<article><h1>Title</h1><p>{FIRST}</p>{section.format(anchor=anchor, heading=heading, text=SECOND)}"
    assert extract_article(page).split("\n") == ["Title", FIRST, heading, SECOND]


@pytest.mark.parametrize(
    "opening",
    [
        "<div id=reader-comments><h2>Reader comments</h2>",
        "<div id=related><h2>Related</h2>",
        "<div id=side-box><h2>Offers</h2>",
        "<div id=social-media class=widget><h2>Social media</h2>",
    ],
)
def test_removes_boilerplate_with_heading(opening):
    page = f"<article><h1>Title</h1>{STORY}{opening}<p>{NOTICE}</p></div></article>"
    assert extract_article(page).split("\n") == ["Title", FIRST, SECOND, THIRD]


def test_preserves_comments_in_code_blocks():
    code_block = '<pre><button>Copy</button><code>x = 1 <span class="token comment"># one</span></code></pre>'
    assert extract_article(f"<article><p>{FIRST}</p>{code_block}</article>").split(
        "\n"
    ) == [FIRST, "x = 1 # one"]


def test_strips_markup_and_decodes_entities_once():
    page = """<title>No</title><script>var p = "<p>no</p>";</script><article><!-- <p>no</p> --><h2>A&amp;amp;B</h2>
        <p title="a > b">un<b>bro</b>ken,\n\t <a href=/>linked</a> &lt;p&gt; &#233; 1 < 2<style>p{}</style>
        <ul><li>one<li>two</ul></i></div></article>"""
    assert extract_article(page) == "A&amp;B\nunbroken, linked <p> é 1 < 2\none\ntwo"


def test_links_lower_composite_density():
    half = len(FIRST) // 2
    pages = [
        f"<p>{FIRST[:offset]}<a href=/>{FIRST[offset:]}</a></p>"
        for offset in (len(FIRST) - 5, half, 0)
    ]
    mostly_text, half_linked, all_linked = (
        composite_density(parse(page)[1], 0.1) for page in pages
    )
    assert mostly_text > half_linked > all_linked == 0


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(TAG_SOUP_FRAGMENTS)))
def test_malformed_html_yields_trimmed_lines(fragments):
    text = extract_article("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_long_and_deeply_nested_pages(spark):
    expected = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav><footer>{NOTICE}</footer>": "",
        f"<aside><article><h2>Teaser</h2><p>{NOTICE}</p></article></aside>": "",
        f"<div id=comments>{COMMENTS}</div>": "",
        "no markup": "no markup",
        "<div>" * 50_000 + "deep": "deep",
        "<p>cut short <a" + ' x="' * 100_001: "cut short",
        f"<p>&#{'9' * 5000};</p>": "\ufffd",
        f"<p>{FIRST}</p>" * 20_000: "\n".join([FIRST] * 20_000),
    }
    assert (
        dict(
            make_documents_df(spark, enumerate(expected))
            .select("text", extract_main_text("text"))
            .collect()
        )
        == expected
    )
    assert (
        make_documents_df(spark, []).select(extract_main_text("text")).collect() == []
    )


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    rows = page_texts(spark, sample_dir).orderBy("page_id").collect()
    for row, (url, page) in zip(
        rows, read_sample_rows(sample_dir, "pages", "url", "html"), strict=True
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert row[1:] == (url, text, len(text))
