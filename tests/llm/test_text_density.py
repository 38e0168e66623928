"""Test main text extraction on synthetic pages with known article content."""

import html
import math
import re

import pytest

from glyphline.llm import queries
from glyphline.llm.page_tree import parse_page
from glyphline.llm.text_density import extract_main_text, main_text, measure
from glyphline.session import create_local_df
from tests.brute_force import read_rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import collect_by_id, random_text, with_conflicting_columns

PARAGRAPHS = [random_text(40, seed) for seed in range(4)]
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
STORY = f"<h1>Title</h1>{BODY}"
TEXT = " ".join(["Title", *PARAGRAPHS])
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(12)) + "</ul>"
)
COMMENTS_HTML = "".join(
    f'<div class="comment"><p>{random_text(80, seed)}</p></div>'
    for seed in range(10, 16)
)

LAYOUTS = {
    "no hints at all": f"<div>{LINKS}</div><div><div>{STORY}</div><div>{LINKS}</div></div><div>All rights kept</div>",
    "tables": f"<table><tr><td>{LINKS}<td>{STORY}<tr><td>Made in 1999</table>",
    "straight in the body": f"{LINKS}{STORY}<div><a href=a>Legal</a> | <a href=b>Contact</a></div>",
    "longer comments": f'<main><div>{STORY}</div><section id="comments">{COMMENTS_HTML}</section></main>',
    "furniture inside": f'<article>{STORY}<div class="ad">Buy</div><form>Sign up</form><div>{LINKS}</div></article>',
    "a misleading wrapper": f'<div class="has-sidebar"><div>{STORY}</div><aside>{random_text(30, 9)}</aside></div>',
    "a headline apart": f"<div>{LINKS}</div><div><h1>Title</h1><div>{BODY}</div></div>",
    "sections": f"{LINKS}<div><h1>Title</h1><section>{BODY.replace('</p><p>', '</p></section><section><p>')}</div>",
    "its own header": f"<header><h1>Site</h1></header><article><header><h1>Title</h1>May 5</header>{BODY}</article>",
    "comments as articles": f"<article>{STORY}<section><article><p>{random_text(300, 9)}</p></article></section></article>",
    "all in one form": f"<form><div>{LINKS}</div><div>{STORY}</div></form>",
    "unseen parts": f'<title>No</title><div>{STORY}<script>"</p>"</script><!-- no --><p hidden>No</p></div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert main_text(f"<html><body>{LAYOUTS[layout]}</body></html>") == TEXT


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a&amp;b &lt;i&gt; &#233;&#x1F600; &amp;amp;</p>", "a&b <i> é😀 &amp;"),
        (
            "<p> in<b>line</b>\n\t <a href=x>and</a> more<br>lines<p>unclosed",
            "inline and more lines unclosed",
        ),
        ("no markup", "no markup"),
        ("</div><p>stray</b> ends</span><![bogus]>", "stray ends"),
        (f"<nav>{LINKS}</nav>", ""),
    ],
)
def test_handles_html_entities_whitespace_and_malformed_markup(page, text):
    assert main_text(page) == text


def test_composite_density_matches_formula():
    measure(
        nodes := parse_page(
            "<div><p>twelve chars</p><p>some<a>link</a></p></div><a>elsewhere</a>"
        )
    )
    div = nodes[1]
    assert (div.chars, div.link_chars, div.tags, div.links) == (20, 4, 3, 1)
    base = math.log(20 / 16 * 4 + 13 / 29 * 20 + math.e)
    assert div.density == pytest.approx(20 / 3 * math.log(20 / 4 * 3 / 1, base))
    assert div.density_sum == pytest.approx(
        sum(child.density for child in div.children)
    )


def test_handles_empty_deeply_nested_and_very_long_pages(spark):
    long_text = random_text(300_000, 1)
    cases = [
        (None, ""),
        ("", ""),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<p>{long_text}", long_text),
        *[(STORY, TEXT)] * 2,
    ]
    pages_df = create_local_df(
        spark,
        [(None, None, page) for page, _ in cases],
        "page_id bigint, url string, html string",
    )
    assert_same_rows(
        extract_main_text(with_conflicting_columns(pages_df)).collect(),
        [(None, None, text) for _, text in cases],
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_page_texts_returns_article_text_for_each_page(spark, larger_dir):
    actual = collect_by_id(
        queries.page_texts(spark, larger_dir), "url", "text", "n_chars"
    )
    for row in read_rows(larger_dir, "pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert actual[row["page_id"]] == (row["url"], text, len(text))
