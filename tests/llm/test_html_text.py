"""Test main-text extraction on synthetic HTML pages, some of them deliberately malformed."""

import html
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm import queries
from duebook.llm.html_text import extract_main_text, html_to_main_text
from tests.llm.corpus import make_corpus_df, generate_sentences
from tests.support import collect_rows

BLOCKS = [
    "A title",
    generate_sentences(1, 60).replace(". ", ", ", 3),
    "Short.",
    generate_sentences(2, 90),
    generate_sentences(3, 40),
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
PARAGRAPHS = [f"<p>{block}</p>" for block in BLOCKS[1:]]
SUBTITLE = f"<h2>{BLOCKS[0]}</h2>"
BODY = "".join(PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_sentences(n, 8)}</a>' for n in range(12))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><p>{generate_sentences(n, 120).replace('. ', ', ')}</p></div>"
    for n in range(9)
)
FRAGMENTS = [
    "<a href>",
    *'< > / = " x &amp <p> </p> <b> </b> </a> <li> <td> </div> <div> <nav> <h1> <header>'.split(),
]

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>{TITLE}</header>{BODY}
        <footer>Filed under news</footer></article><section id="comments">{COMMENTS_HTML}</section></main>
        <aside>{COMMENTS_HTML}</aside><footer>© Example</footer>""",
    "named divs": f"""<div class="cookie-notice"><p>{generate_sentences(7, 30)}</p></div><div class="page has-sidebar">
        <div class="postBody">{TITLE}{BODY}</div><div id="sideBar">{COMMENTS_HTML}</div>
        <div class="comment-list">{COMMENTS_HTML}</div></div>""",
    "unnamed divs": f"<div>{LINKS}</div><div><div>{TITLE}{BODY}</div></div><div>{LINKS}</div><div>Imprint</div>",
    "unnamed thread": f"""<div><h1>Site</h1><p>Its motto</p></div><p>{generate_sentences(7, 30)}</p>
        <div class="a1">{TITLE}{BODY}</div><div class="a2">{COMMENTS_HTML}</div>""",
    "names in one word": f"""<div class="topnav">Home</div>{TITLE}{BODY}<div id="commentlist">{COMMENTS_HTML}</div>""",
    "lead apart": f"<div>{TITLE}{PARAGRAPHS[0]}</div><div>{''.join(PARAGRAPHS[1:])}</div><div>{LINKS}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{TITLE}{BODY}<tr><td>Imprint</table>",
    "siblings": f"""<div>{TITLE}<div class="part">{"".join(PARAGRAPHS[:2])}</div><div class="ad">Buy, buy, buy</div>
        <div class="part">{PARAGRAPHS[2]}</div>{PARAGRAPHS[3]}<div>{LINKS}</div></div>""",
    "sections": f"<article>{TITLE}{''.join(f'<section><div>{paragraph}</div></section>' for paragraph in PARAGRAPHS)}</article>",
    "clutter inside": f"""<article>{TITLE}{PARAGRAPHS[0]}<div class="share">Share this</div><script>"</p>"</script>
        <form><label>Mail</label><input></form><p hidden>Unseen</p>{LINKS}{"".join(PARAGRAPHS[1:])}</article>""",
    "form around everything": f"<form><div>{LINKS}</div><div>{TITLE}{BODY}</div></form>",
    "unclosed": f"<title>Tab</title><BODY><DIV>{TITLE}{BODY.replace('</p>', '<br>').replace('<p>', '<P><b>')}<!-- cut",
    "bare": TITLE + BODY,
    "header of a post": f"""<header><h1>Site</h1></header><div class="post"><header>{TITLE}</header>
        <div class="entry-content">{BODY}</div></div>""",
    "named header": f'<div id="content"><div class="post-header">{TITLE}</div>{BODY}</div>',
    "title before the article": f"<main>{TITLE}<div>{LINKS}</div><article>{BODY}</article></main>",
    "site title before a heading": f"<div><div><h1>Site</h1></div><div>{SUBTITLE}{BODY}</div></div>",
    "unnamed parts": f"""<div>{TITLE}{"".join(f'<div>{paragraph}</div><div class="ad">Buy</div>' for paragraph in PARAGRAPHS)}
        </div><div>Imprint</div>""",
    "wrapper named after its sidebar": f"""<div class="content-sidebar-wrap"><article>{SUBTITLE}{BODY}</article>
        <aside>{COMMENTS_HTML}</aside></div>""",
    "wrapper beside a long thread": f"""<div class="layout sidebar-right"><article>{TITLE}{BODY}</article></div>
        <div id="comments">{COMMENTS_HTML}</div>""",
    "article with flags": f"""<article class="post comments-open">{TITLE}{BODY}</article>
        <div class="comments">{COMMENTS_HTML}</div>""",
    "form without a title": f"<form><div>{SUBTITLE}{BODY}</div></form>",
    "thread inside": f"<article>{TITLE}{BODY}<h2>9 Comments</h2><h3>First</h3>{COMMENTS_HTML}</article>",
    "thread under a heading": f"<div>{SUBTITLE}{BODY}</div><div><h3>Kommentare (9)</h3>{COMMENTS_HTML}</div>",
    "unclosed link": f'<div><div><a href="/a">One<a href="/b">Two</a></div><a href="/"><a href="/"></a>{TITLE}{BODY}',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_the_article(layout):
    assert html_to_main_text(LAYOUTS[layout]).split("\n") == BLOCKS


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p> a &amp;lt;\n b&nbsp;&#x1F642;&copy </p>", "a &lt; b 🙂©"),
        (
            "<p>un<b>broken</b> 1 < 2<br>line<br> <br>block",
            "unbroken 1 < 2 line\nblock",
        ),
        ('<p title="a > b">x<span class="ad">y</span>z<a href="/cut', "xz"),
        (
            "<div>before<p>inside</p>after<ul><li>one<li>two</ul></div>",
            "before\ninside\nafter\none\ntwo",
        ),
        (
            '<article><p>Text.</p><p><a href="/">A link alone</a></p></article>',
            "Text.\nA link alone",
        ),
        ("<article>first</article><article>equal</article>", "first"),
        ("<nav>menu</nav><footer>footer</footer>", ""),
        (
            '<p>a<i aria-hidden="true">b</i><i style="VISIBILITY: hidden">c</i><label>d</label>',
            "a",
        ),
        (
            '<pre>x = 1 <span class="token comment"># set x</span></pre>',
            "x = 1 # set x",
        ),
        (
            '<article><h2 id="related-work">Related work</h2><p>Text.</article>',
            "Related work\nText.",
        ),
        (
            "<article><p>a<h2>Comments</h2><p>b<h2>Sources</h2><p>c</article>",
            "a\nSources\nc",
        ),
        ("&#" + "9" * 5_000 + ";", "�"),
    ],
)
def test_handles_blocks_entities_and_whitespace(source, text):
    assert html_to_main_text(source) == text


def test_keeps_short_lead_between_title_and_body():
    page = f'<div>{TITLE}<div><p>Lead.</p></div><div class="ad">Buy</div><div>{BODY * 3}</div></div>'
    assert html_to_main_text(page).split("\n") == [BLOCKS[0], "Lead.", *BLOCKS[1:] * 3]


def test_keeps_all_sections_of_main_element():
    page = f"<main><section>{TITLE}{BODY}</section><section><h2>More</h2>{PARAGRAPHS[0]}</section></main>"
    assert html_to_main_text(page).split("\n") == [*BLOCKS, "More", BLOCKS[1]]


@pytest.mark.parametrize(
    "start",
    [
        "<aside>",
        '<div class="sidebar">',
        '<div id="comments"><div class="comment-body">',
    ],
)
def test_boilerplate_only_page_returns_empty_text(start):
    assert (
        html_to_main_text(f"<header><h1>Site</h1></header>{start}{SUBTITLE}{BODY}")
        == ""
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<div>x",
        "<b>x",
        "<p>x</i></div>",
        '<a href="x',
        "<!--x",
        "<",
        "<li><ul>x",
        "<a =",
    ],
)
def test_pathological_markup_parses_in_linear_time(piece):
    start_time = time.process_time()
    html_to_main_text(piece * 30_000)
    assert time.process_time() - start_time < 10


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    text = html_to_main_text(" ".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


def test_null_and_duplicate_pages_each_produce_a_row(spark):
    pages_df = make_corpus_df(
        spark,
        "pages",
        [(None, None, None), *[(1, "http://example.org", "<p>🙂é</p>")] * 2],
    )
    assert collect_rows(extract_main_text(pages_df)) == [
        (None, None, "", 0),
        *[(1, "http://example.org", "🙂é", 2)] * 2,
    ]


def test_sample_page_text_matches_article_element(spark, large_source):
    expected = []
    for page in pq.read_table(f"{large_source}/pages.parquet").to_pylist():
        text_nodes = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        expected.append(
            (
                page["page_id"],
                "\n".join(
                    " ".join(html.unescape(node).split())
                    for node in text_nodes
                    if node.strip()
                ),
            )
        )
    assert collect_rows(
        queries.page_texts(spark, large_source), "page_id", "text"
    ) == sorted(expected)
