from __future__ import annotations

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routelens.llm import queries
from routelens.llm.html_text import extract_main_text, extract_page_text
from tests.llm.samples import collect_rows, random_text, read_parquet_rows, table

# The pages, ads and reader comments are synthetic test data.
FIRST, SECOND, CHATTER = (random_text(random.Random(seed), 60) for seed in range(3))
ARTICLE_HTML = f"<h1>A title</h1><p>{FIRST}<p>Short.</p><ul><li>one<li>two</ul><p>{SECOND}</p><p>The <a href=/e>end</a>.</p>"
ARTICLE_TEXT = f"A title\n{FIRST}\nShort.\none\ntwo\n{SECOND}\nThe end."
LINKS = "".join(f"<a href=/{index}>Section {index}</a> " for index in range(8))
HTML_FRAGMENTS = "<p> </p> <div> </div> <a> </a> <li> <td> <svg> </svg> <h1> <b> </b> <![ <!-- &# < x".split()
HTML_FRAGMENTS += [
    "<article>",
    "</article>",
    "<main>",
    "<header>",
    "</header>",
    "<h2>Comments</h2>",
    LINKS,
    FIRST,
]
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{ARTICLE_HTML}<div class=share-bar>Share
        </div></article><section id=comments><article><p>{CHATTER * 9}</article></section></main>
        <aside>{CHATTER}</aside>""",
    "named": f"""<body class=has-sidebar><div class=cookieNotice>{CHATTER}</div><div id=content>{ARTICLE_HTML}
        <div class="box ad">Buy now</div></div><div class=sidebar><p>{CHATTER}</div><form>Your mail <input></form>""",
    "nameless": f"""<div class=x1>{LINKS}</div><div class=x2>Buy it now at half the price</div>
        <div class=x3>{ARTICLE_HTML}</div><div class=x4><div><b>Kim</b> said: <i>nice</i></div><div>{LINKS}</div></div>
        <div class=x5>All rights reserved</div>""",
    "ids": f"<div id=header>{CHATTER}</div><div id=story>{ARTICLE_HTML}</div><div id=extra><p>{CHATTER}</div>",
    "only divs": f"<div>{LINKS}</div><div><div>{'</div><div>'.join(ARTICLE_TEXT.splitlines())}</div></div><div>Imprint",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}</td><td>Weather: fine</td></tr><tr><td>Imprint</table>",
    "inside a form": f"<form><div>{LINKS}</div><div>{ARTICLE_HTML}</div><button>Send</button></form><div>Imprint</div>",
    "flat": f"<div>{LINKS}</div>{ARTICLE_HTML}<p>{LINKS}</p>",
    "title apart": f"<div>{LINKS}</div><div class=a>{ARTICLE_HTML.replace('</h1>', '</h1></div><div class=b>')}</div>Imprint",
    "title area": f"<article><header>{ARTICLE_HTML.replace('</h1>', '</h1>By Kim</header>')}<footer>Tags</footer></article>",
    "longer nameless comments": f"<div class=x1>{ARTICLE_HTML}</div><div class=x2>{f'<p>{CHATTER}' * 9}</div>",
    "one huge nameless comment": f"<div class=x1>{ARTICLE_HTML}</div><div class=x2><div><p>{CHATTER * 30}</div></div>",
    "longer nameless sidebar": f"<div class=x1><h3>About</h3>{f'<p>{CHATTER}' * 5}</div><div class=x2>{ARTICLE_HTML}</div>",
    "site name as title": f"""<div class=x1><h1>Site</h1><p>All the news that fits</div><div>{LINKS}</div>
        <div class=x2>{ARTICLE_HTML.replace('h1', 'h2')}</div>""",
    "comments in a like container": f"<div>{ARTICLE_HTML}</div><div><h3>3 Comments</h3>{f'<p>{CHATTER}' * 3}</div>",
    "comments in the article": f"<article>{ARTICLE_HTML}<section><h2>Kommentare (1)</h2><p>{CHATTER}</section></article>",
    "comments as articles": f"<main><article>{ARTICLE_HTML}</article><div>{f'<article><p>{CHATTER * 3}</article>' * 2}</div>",
    "comments as inner articles": f"<article>{ARTICLE_HTML}<div><article><p>{CHATTER}</article></div></article>",
    "body as inner article": f"<article>{ARTICLE_HTML.replace('</h1>', '</h1><article>')}</article></article>",
    "title above the article": f"<main><header>{ARTICLE_HTML.replace('</h1>', '</h1>By Kim</header><article>')}</article>",
    "tools below the title": f"""<div>{ARTICLE_HTML.replace('</h1>', f'</h1><div>{LINKS}</div><div class=b>')}</div></div>
        <div class=c>Imprint</div>""",
    "named after its sidebar": f"""<div class=with-sidebar><div class=b>{ARTICLE_HTML}</div><div class=sidebar>{CHATTER}</div>
        </div><div class=c><p>{CHATTER * 3}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<!DOCTYPE html><head><title>Tab</title><style>p {}</style></head>"
    assert extract_page_text(head + LAYOUTS[layout]) == ARTICLE_TEXT


def test_extracts_body_after_long_lead_or_comment_count():
    body = f"<p>{FIRST}<p>{SECOND}"
    page_with_lead = (
        f"<div class=a><h1>A title</h1><p>{CHATTER}</div><div class=b>{body}</div>"
    )
    assert extract_page_text(page_with_lead) == f"A title\n{CHATTER}\n{FIRST}\n{SECOND}"
    assert extract_page_text(
        f"<article><h1>A title</h1><h4>3 comments</h4>{body}</article>"
    ).endswith(f"{FIRST}\n{SECOND}")


def test_decodes_entities_and_normalizes_visible_text():
    hidden_html = '<!-- no --><script>x("</p>")</script><span hidden>no</span>'
    page = f"<p> Tom &amp;\n\tJerry &lt;3 <b>caf</b>&#233;{hidden_html}!<br>Bye"
    assert extract_page_text(page) == "Tom & Jerry <3 café!\nBye"


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_arbitrary_markup(fragments):
    assert all(
        line == line.strip()
        for line in extract_page_text("".join(fragments)).split("\n")
    )


def test_extract_main_text_handles_edge_cases(spark):
    expected = {
        None: "",
        "": "",
        "plain": "plain",
        f"<nav>{LINKS}</nav>": "",
        "<div><b>" * 20_000 + "deep" + "</i>" * 20_000: "deep",
        f"<p>{FIRST}" * 5_000: "\n".join([FIRST] * 5_000),
        f"<p>&#{'9' * 5_000};": "\N{REPLACEMENT CHARACTER}",
    }
    rows = [(page_id, page, "stale") for page in expected for page_id in (None, 1, 1)]
    actual = collect_rows(
        extract_main_text(table(spark, rows, "page_id long, html string, text string"))
    )
    assert [row["text"] for row in actual] == [expected[page] for _, page, _ in rows]


def test_query_returns_article_text_for_each_page(spark, dataset):
    expected = []
    for page_id, url, page in read_parquet_rows(
        dataset, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted(map(tuple, queries.page_texts(spark, dataset).collect())) == sorted(
        expected
    )
