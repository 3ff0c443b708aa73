"""Tests for main-text extraction from synthetic HTML pages, with and without semantic markup."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import collect_column, generate_text, with_conflicting_columns
from tests.support import values
from tillhouse.llm import extraction, queries
from tillhouse.llm.extraction import extract_article

ARTICLE_BLOCKS = [
    "The headline",
    generate_text(60, 1),
    "Short.",
    generate_text(90, 2),
    generate_text(40, 3),
    "End.",
]
ARTICLE_HTML = "<h1>{}</h1><p>{}</p><p>{}</p><p>{}</p><p>{}</p><p>{}</p>".format(
    *ARTICLE_BLOCKS
)
HEADLINE = ARTICLE_HTML.split("</h1>")[0] + "</h1>"
PARAGRAPHS = ARTICLE_HTML.split("</h1>")[1]
MENU_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(2, n)}</a></li>' for n in range(7))
    + "</ul>"
)
NOTICE = generate_text(35, "notice")
REMARK = generate_text(120, "remark")
COMMENTS_HTML = "".join(
    f"<div><b>reader {n}</b><p>{REMARK}</p></div>" for n in range(5)
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f'<section id="comments"><article>{COMMENTS_HTML}</article></section></main>'
    f"<aside><p>{NOTICE}</p></aside><footer>{NOTICE}</footer>",
    "classes": f'<div class="cookieBanner">{NOTICE}</div><div class="page has-sidebar">'
    f'<div class="post">{ARTICLE_HTML}<div class="comment-list">{COMMENTS_HTML}</div></div>'
    f'<div id="sidebar"><p>{NOTICE}</p></div></div><div class="site-footer">{NOTICE}</div>',
    "nameless": f"<div>{NOTICE}</div><div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML}</div>"
    f"</div><div>{MENU_HTML}<p>{NOTICE}</p></div>",
    "headline apart": f"<div>{MENU_HTML}</div><div><div>{HEADLINE}</div><div>{PARAGRAPHS}</div></div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{NOTICE}<tr><td>Imprint</table>",
    "flat": f"{MENU_HTML}<div>{NOTICE}</div>{ARTICLE_HTML}{MENU_HTML}<div>Imprint</div>",
    "all in a form": f'<form><div class="nav">{MENU_HTML}</div><div>{ARTICLE_HTML}</div></form>',
    "interrupted": "<article><header>{}<p>By someone</p></header>{}</article>".format(
        HEADLINE,
        PARAGRAPHS.replace(
            "</p><p>",
            f'</p><div class="ad">{NOTICE}</div><form><label>Mail <input></label></form>'
            f'<script>document.write("<p>x</p>")</script><p hidden>x</p><!-- <p>x -->{MENU_HTML}<p>',
        ),
    ),
    "sections": "<div>{}</div><div><section>{}</section></div>".format(
        MENU_HTML, ARTICLE_HTML.replace("Short.</p>", "Short.</p></section><section>")
    ),
    "comments in main": f"<main><div>{ARTICLE_HTML}</div><div><h3>Readers</h3>{COMMENTS_HTML}</div></main>",
    "like columns": f'<div><div class="c">{ARTICLE_HTML}</div><div class="c"><p>a<p>{NOTICE}</div></div>',
    "div paragraphs": "<div>{}</div><div>{}</div><div>{}</div>".format(
        NOTICE, ARTICLE_HTML.replace("p>", "div>"), NOTICE
    ),
    "in two parts": "<div>{}<div>{}</div></div>".format(
        HEADLINE,
        PARAGRAPHS.replace(
            "Short.</p>", f"Short.</p></div><div>{MENU_HTML}</div><div>"
        ),
    ),
    "lead and body": "<div>{}</div></div>".format(
        ARTICLE_HTML.replace("<p>Short", "<div><p>Short")
    ),
    "site name": f"<div><h1>Site</h1>{MENU_HTML}</div><div>{REMARK}</div><div>{ARTICLE_HTML}</div>",
    "teasers": f"<div>{ARTICLE_HTML}</div><div><article><p>{NOTICE}</p></article></div>",
    "unclosed": f"<nav>{MENU_HTML}</nav><div>{ARTICLE_HTML.replace('</p>', '').replace('<p>', '<p><b>')}<a hre",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = (
        "<!DOCTYPE html><html><head><title>Site</title><style>p{}</style></head><body>"
    )
    assert extract_article(head + LAYOUTS[layout]).split("\n") == ARTICLE_BLOCKS


@pytest.mark.parametrize("tag", ["main", "article"])
def test_prefers_dense_text_over_sparse_semantic_element(tag):
    promo_html = f"<{tag}><p><b>New</b> <i>offers</i></p></{tag}>"
    assert (
        extract_article(f"{promo_html}{MENU_HTML}<div>{PARAGRAPHS}</div>").split("\n")
        == ARTICLE_BLOCKS[1:]
    )


def test_normalises_html_entities_whitespace_and_inline_markup():
    page = (
        "<article><p> Fish\n\t&amp;&nbsp;chips &lt;b&gt; &#233;&#x1F9FF; &amp;amp; un<i>cut</i> "
        '<a href="/">link</a>.</p><ul><li>one<li>two</ul>loose<br>line</article>'
    )
    assert (
        extract_article(page)
        == "Fish & chips <b> é🧿 &amp; uncut link.\none\ntwo\nloose\nline"
    )


def test_sample_pages_match_reference(spark, sample_dir):
    def reference_extract(page):
        blocks = re.split(
            r"</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        texts = [
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        ]
        return "\n".join(filter(None, texts))

    pages = values(queries.read_corpus(spark, sample_dir, "pages"))
    expected = [
        (page_id, url, reference_extract(page), len(reference_extract(page)))
        for page_id, url, page in pages
    ]
    assert values(queries.page_texts(spark, sample_dir)) == expected


def test_handles_edge_case_pages_conflicting_columns_and_empty_input(spark):
    cases = {
        None: "",
        "": "",
        "plain words": "plain words",
        f"<nav>{MENU_HTML}</nav><footer>{NOTICE}</footer>": "",
        "<![odd]><p>&#" + "9" * 5_000 + ";": "�",
        "<div>" * 20_000 + "deep": "deep",
        "<p>a long page</p>" * 50_000: "\n".join(["a long page"] * 50_000),
    }
    pages_df = spark.createDataFrame(
        enumerate([*cases, *cases]), "page_id long, html string"
    )
    extracted_df = extraction.extract_main_text(
        with_conflicting_columns(pages_df, "text")
    )
    assert collect_column(extracted_df, "text", "page_id") == [*cases.values()] * 2
    assert extraction.extract_main_text(pages_df.limit(0)).collect() == []


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(re.split("(?=<)", "".join(LAYOUTS.values()))) | st.text())
)
def test_arbitrary_markup_produces_trimmed_lines(fragments):
    text = extract_article("".join(fragments))
    assert text == "\n".join(
        " ".join(line.split()) for line in text.split("\n") if line
    )


def test_gaussian_smoothing_and_cluster_threshold():
    np.testing.assert_allclose(extraction.gaussian_smooth(np.full(4, 2.0), 1.0), 2)
    assert 0 < extraction.gaussian_smooth(np.array([9.0, 0, 9]), 1.0)[1] < 9
    assert extraction.cluster_threshold(np.array([0.1, 5, 0.3, 4, 6, 1])) == 4
