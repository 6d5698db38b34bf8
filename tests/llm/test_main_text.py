"""Test article extraction and boilerplate removal across page layouts. All pages are synthetic."""

import html
import random
import re

import pytest

from dunlin.llm.main_text import extract_main_text, extract_article_text
from dunlin.llm.queries import page_texts
from tests.llm.support import documents, make_text
from tests.support import read_rows

FIRST, SECOND, THIRD = (
    f"{make_text(seed, 30)}, {make_text(seed + 10, 20)}." for seed in range(3)
)
ARTICLE = f"<h1>The title</h1><p>{FIRST}</p><p>{SECOND}</p><p>Short.</p>"
EXPECTED = f"The title\n\n{FIRST}\n\n{SECOND}\n\nShort."
LINKS = "".join(f'<li><a href="/{i}">{make_text(i, 6)}</a></li>' for i in range(12))
FILLER_PARAGRAPHS = "".join(
    f"<p>{make_text(50 + i, 40)}, really, truly.</p>" for i in range(9)
)
READER_COMMENTS = f"<div><b>A reader</b><p>{THIRD}</p></div>" * 3

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article>{ARTICLE}</article>"
    f"<aside>{FILLER_PARAGRAPHS}</aside></main><footer><p>{THIRD}</p></footer>",
    "named": f'<div id="top-menu">{LINKS}</div><div class="layout with-sidebar"><div class="postBody">{ARTICLE}</div>'
    f'<div class="sidebar">{FILLER_PARAGRAPHS}</div></div><div class="cookie-notice"><p>{THIRD}</p></div>',
    "nameless": f"<div><ul>{LINKS}</ul></div><div><div>{ARTICLE}</div></div><div><p>All rights reserved.</p></div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE}<tr><td>Imprint</table>",
    "long comments": f'<article>{ARTICLE}<section id="comments"><article>{FILLER_PARAGRAPHS}</article></section></article>',
    "unnamed comments": f"<div>{ARTICLE}</div><div><h3>9 Comments</h3><div>{FILLER_PARAGRAPHS}</div></div>",
    "furniture inside": f'<article><div class="ad">Buy now, pay later</div>{ARTICLE}<form><p>{THIRD}</p></form>'
    f'<ul>{LINKS}</ul><p style="display: none">{THIRD}</p><script>write("</p>{THIRD}")</script></article>',
    "title box": f"<article><header><h1>The title</h1><p>By someone</p></header><div>{ARTICLE[18:]}</div></article>",
    "in parts": f'<div><h1>The title</h1><div class="part"><p>{FIRST}</p><p>{SECOND}</p></div>'
    '<div class="advert">Sale</div>'
    f'<div class="part"><p>Short.</p></div><div><ul>{LINKS}</ul></div></div>',
    "inside a form": f'<form><div class="menu">{LINKS}</div><div id="content">{ARTICLE}</div></form>',
    "misnamed": f'<div class="left-of-sidebar">{ARTICLE}</div><div class="sidebar"><ul>{LINKS}</ul></div>',
    "thread": f'<div class="x1">{ARTICLE}</div><h2>Opinions</h2><div class="x2">{f"<div>{THIRD}</div>" * 4}</div>',
    "teasers": f'<div class="sidebar"><div class="post">{FILLER_PARAGRAPHS}</div></div><article>{ARTICLE}</article>',
    "short form": f'<form><p>Sign in</p></form><div>{ARTICLE}</div><div class="ad-slot"><p>{THIRD}</p></div>',
    "named thread": f'<article>{ARTICLE}<div id="discussion"><h2>Talk</h2>{READER_COMMENTS}</div></article>',
    "headed thread": f"<article>{ARTICLE}<h2>Responses</h2><div>{READER_COMMENTS}</div></article>",
    "line breaks": f"<div>The title<br><br>{FIRST}<br>\n<br/>{SECOND}<br><br>Short.</div><div>{LINKS}</div>",
    "unclosed": f"<head><title>Tab</title><div><h1>The title<p><b>{FIRST}<br><p>{SECOND}</b></span><p>Short.",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_article_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}")
        == EXPECTED
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a &amp;amp;\n\t&lt;b&gt;&#233;&#x1F642; <i>in</i>line<br>end </p>",
            "a &amp; <b>é🙂 inline end",
        ),
        (
            '<p>See <a href="/">this</a> and more of it.</p><!-- <p>not this</p> -->',
            "See this and more of it.",
        ),
        (f"&#{'9' * 5000};", "\N{REPLACEMENT CHARACTER}"),
        ("<p>cut off</p>" + "<a " * 50_000, "cut off"),
        ("<p>open</p><!-- comment <p>never closed</p>", "open"),
        (
            '<p>an <a href="unclosed>odd</a> quote in running text</p>',
            "an odd quote in running text",
        ),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        ("<![if odd]><![x[y]]><p>text</p></div></p>", "text"),
        ("<nav>only a menu</nav>", ""),
        (
            f'<div class="cookie-notice">{FILLER_PARAGRAPHS}</div><form><p>Sign in</p></form>',
            "",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<article><p>same</p></article><article><p>size</p></article>", "same"),
    ],
    ids=lambda value: value[:12],
)
def test_handles_minimal_and_malformed_html(page, text):
    assert extract_article_text(page) == text


@pytest.mark.parametrize(
    "page",
    [
        f'<article>{ARTICLE}<section id="discussion"><h2>Discussion</h2><p>{THIRD}</p></section></article>',
        f"<article>{ARTICLE}<h2>Responses</h2><p>{THIRD}</p><h2>Outlook</h2><p>Fine.</p></article>",
        f'<div>{ARTICLE}<p>It closed at <span class="share-price">41 dollars</span> on Monday.</p></div>',
        f'<div>{ARTICLE}<h2 class="section-header">Later</h2><pre><span class="comment"># why</span></pre></div>',
        f"<form><p>{FIRST}</p></form>",
    ],
    ids=range(5),
)
def test_boilerplate_keywords_alone_do_not_remove_article_content(page):
    blocks = re.split(r"<[^>]*>", re.sub(r"</?span[^>]*>", "", page))
    assert extract_article_text(page) == "\n\n".join(filter(None, blocks))


@pytest.mark.parametrize("count", [5, 6, 20])
@pytest.mark.parametrize("name", ["left-of-sidebar", "content-sidebar-wrap"])
def test_extracts_article_of_any_length_despite_boilerplate_wrapper_class(name, count):
    texts = [f"{make_text(seed, 15)}." for seed in range(count)]
    inner_html = f'<div><p>{"<p>".join(texts)}</div><div class="sidebar">{FILLER_PARAGRAPHS}</div>'
    assert extract_article_text(
        f'<div class="{name}">{inner_html}</div><div>Powered by Foo</div>'
    ) == "\n\n".join(texts)


def test_keeps_container_with_highest_reference_score():
    rng = random.Random(0)

    def make_container(depth):
        """Generate a random ``div`` and return its markup and each nested paragraph's (text, link text, depth)."""
        markup, paragraphs = "", []
        for _ in range(rng.randint(1, 4)):
            if depth and rng.random() < 0.6:
                child_markup, child_paragraphs = make_container(depth - 1)
                markup += child_markup
                paragraphs += [
                    (text, link, level + 1) for text, link, level in child_paragraphs
                ]
            else:
                clauses = ", ".join(
                    make_text(rng.random(), 12) for _ in range(rng.randint(1, 5))
                )
                link = make_text(rng.random(), rng.randint(1, 5))
                markup += f'<p>{clauses} <a href="/">{link}</a></p>'
                paragraphs.append((f"{clauses} {link}", link, 0))
        containers.append(paragraphs)
        return f"<div>{markup}</div>", paragraphs

    def score_container(paragraphs):
        depth_weights = (1, 1 / 2, 1 / 6, 1 / 9)
        score = sum(
            (1 + text.count(",") + min(len(text) / 100, 3)) * depth_weights[level]
            for text, _, level in paragraphs
        )
        return score * (
            1
            - sum(len(link) for _, link, _ in paragraphs)
            / sum(len(text) for text, _, _ in paragraphs)
        )

    for _ in range(200):
        containers = []
        extracted_text = extract_article_text(make_container(3)[0])
        assert (
            "\n\n".join(text for text, _, _ in max(containers, key=score_container))
            in extracted_text
        )


def test_handles_null_duplicate_and_long_pages(spark):
    long_text = [make_text(seed, 50) for seed in range(5000)]
    rows = [
        (1, "old", None),
        (2, "old", ""),
        *[(None, "old", "<p>é🙂</p>")] * 2,
        (3, "old", "<p>".join(long_text)),
    ]
    pages_df = documents(spark, rows, "html string")
    actual = extract_main_text(pages_df).orderBy("doc_id").collect()
    assert [(row.text, row.n_chars) for row in actual[:4]] == [
        ("é🙂", 2),
        ("é🙂", 2),
        ("", 0),
        ("", 0),
    ]
    assert actual[4].text.split("\n\n") == long_text and actual[4].key == "extra"
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_articles_from_sample_pages(spark, larger_sample):
    def get_expected_text(page):
        blocks = re.split(
            r"</?(?:p|h1)>", page.partition("<article>")[2].partition("</article>")[0]
        )
        texts = (
            " ".join(html.unescape(re.sub(r"<\w+>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = {
        row["page_id"]: get_expected_text(row["html"])
        for row in read_rows(larger_sample, "pages")
    }
    assert {
        row.page_id: row.text for row in page_texts(spark, larger_sample).collect()
    } == expected
