"""Tests for HTML main text extraction. All pages are synthetic; some are deliberately malformed."""

import html
import re

import pytest

from beatlens.llm import queries
from beatlens.llm.html_text import extract_main_text

PAGE_SCHEMA = "page_id string, html string"
FIRST_PARAGRAPH = "The harbour reopened on Monday after the storm, and the first boats were out before dawn."
SECOND_PARAGRAPH = "Repairs to the outer wall will go on until spring, the council said in a short statement."
ASIDE_TEXT = "A long remark that somebody left beneath the story, going on and on about other things."
BODY_HTML = (
    f"<h1>Harbour</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
)
ARTICLE_TEXT = f"Harbour\n{FIRST_PARAGRAPH}\nYes.\n{SECOND_PARAGRAPH}"
MENU_HTML = "<ul><li><a href='/'>Home</a></li><li><a href='/news'>News and more news</a></li></ul>"

CASES = {
    "semantic": (
        f"<title>T</title><header><h1>Site</h1></header><nav>{MENU_HTML}</nav><article>{BODY_HTML}</article>"
        f"<aside><p>{ASIDE_TEXT}</p></aside><form><label>Mail</label></form><footer>{ASIDE_TEXT}</footer>",
        ARTICLE_TEXT,
    ),
    "distribution alone": (
        f"<body><div>{MENU_HTML}</div><div>We use biscuits.</div><div><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div>"
        f"<div><div><p>Ann</p><p>{ASIDE_TEXT}</p></div></div><div>All rights reserved</div></body>",
        f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
    ),
    "named furniture": (
        f"<div class='cookie-notice'>{ASIDE_TEXT}</div><div id='story'>{BODY_HTML}</div>"
        f"<div id='readerComments'>{f'<article><p>{ASIDE_TEXT}</p></article>' * 30}</div>",
        ARTICLE_TEXT,
    ),
    "interrupted": (
        f"<article><header><h1>Harbour</h1><p>By Ann</p></header><p>{FIRST_PARAGRAPH}<div class='ad'>Buy</div>"
        f"<p class='promo'>Join<p>Yes.<script>let p = '</p>';</script>{MENU_HTML}<p hidden>No</p>"
        f"<div><div><div><p>{SECOND_PARAGRAPH}</p></div></div></div><!-- <p>old</p> --></article>",
        ARTICLE_TEXT,
    ),
    "sections": (
        f"<h1>Harbour</h1><section><p>{FIRST_PARAGRAPH}</p><p>{FIRST_PARAGRAPH}</p></section>"
        f"<section><h2>Later</h2><p>{SECOND_PARAGRAPH}</p></section><div>Contact</div>",
        f"Harbour\n{FIRST_PARAGRAPH}\n{FIRST_PARAGRAPH}\nLater\n{SECOND_PARAGRAPH}",
    ),
    "wrapped paragraphs": (
        f"<div>Sign in</div><div><div><div>{FIRST_PARAGRAPH}</div></div><div><div>{SECOND_PARAGRAPH}</div></div></div>",
        f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
    ),
    "table layout": (
        f"<table><tr><td>{MENU_HTML}<td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<td>Weather</table>",
        f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
    ),
    "wrapped in a form": (
        f"<form><div class='has-sidebar'><div>{BODY_HTML}</div><div class='sidebar'>{ASIDE_TEXT}</div></div>",
        ARTICLE_TEXT,
    ),
    "main part in a form": (
        f"<form><main><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</main></form>",
        f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
    ),
    "named after its topics": (
        f"<article class='post tag-social category-ads has-comments'>{BODY_HTML}</article>"
        f"<div class='comments has-avatars'>{f'<p>{ASIDE_TEXT}</p>' * 30}</div>",
        ARTICLE_TEXT,
    ),
    "named after its neighbour": (
        f"<div class='page-with-sidebar'><p>{FIRST_PARAGRAPH}<p><span class='noAds'>{SECOND_PARAGRAPH}</span></div>",
        f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
    ),
    "short article": (
        f"<div>{ASIDE_TEXT}</div><article><h1>Hi</h1><p><b>Ho.<br></article>",
        "Hi\nHo.",
    ),
    "references": (
        "<p> a&amp;b \n&lt;p&gt;\t<i>c</i>d &#x1F600; <a>e</a></p>",
        "a&b <p> cd 😀 e",
    ),
    "broken": ("</div><![odd]><p>1 < 2 <b><i>so</b></p></p>", "1 < 2 so"),
    "deep": ("<div>" * 20_000 + FIRST_PARAGRAPH, FIRST_PARAGRAPH),
    "very long": (
        f"<article>{f'<p>{FIRST_PARAGRAPH}</p>' * 60_000}</article>",
        "\n".join([FIRST_PARAGRAPH] * 60_000),
    ),
    "furniture only": (f"<nav>{MENU_HTML}</nav><footer>{ASIDE_TEXT}</footer>", ""),
    "plain text": ("no markup", "no markup"),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages = spark.createDataFrame(
        [(name, page) for name, (page, _) in CASES.items()], PAGE_SCHEMA
    )
    return {
        row.page_id: (row.text, row.n_chars)
        for row in extract_main_text(pages).collect()
    }


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text(extracted, name):
    expected = CASES[name][1]
    assert extracted[name] == (expected, len(expected))


def test_duplicate_rows_and_column_name_collisions(spark):
    schema = f"{PAGE_SCHEMA}, text int, lines string"
    result = extract_main_text(
        spark.createDataFrame([(None, "<p>a", 5, "mine")] * 2, schema)
    )
    assert list(map(tuple, result.collect())) == [(None, "<p>a", "a", "mine", 1)] * 2


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], PAGE_SCHEMA)).collect() == []


def test_extracts_articles_with_and_without_semantic_markup(spark, folder):
    def extract_article_text(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    def strip_semantic_markup(page):
        return re.sub(r"<(/?)(article|nav|footer|div)\b[^>]*>", r"<\1div>", page)

    pages = queries.read_corpus_table(spark, folder, "pages").collect()
    expected = {row.page_id: extract_article_text(row.html) for row in pages}
    stripped = [(row.page_id, strip_semantic_markup(row.html)) for row in pages]
    stripped = extract_main_text(
        spark.createDataFrame(stripped, "page_id long, html string")
    )
    for result in (queries.main_texts(spark, folder), stripped):
        assert {row.page_id: row.text for row in result.collect()} == expected
