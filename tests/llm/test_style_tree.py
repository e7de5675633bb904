"""Tests for main text extraction on synthetic sites."""

import math
from collections import Counter
from itertools import product

import pytest

from tests.llm import sites
from tests.llm.support import generate_prose, make_dirty_df
from tests.support import create_df, collect_sorted_rows
from tidemark.llm.html_dom import parse
from tidemark.llm.html_pruning import extract_page_text
from tidemark.llm.style_tree import extract_main_text, build_site_style_tree

PAGES_SCHEMA = "page_id long, url string, html string"
ARTICLE_TEXT = generate_prose("story", 6)

SINGLE_PAGE_CASES = [
    ("", ""),
    ("just  text &amp;\n1 < 2", "just text & 1 < 2"),
    ("<nav><a href=/>Home</a></nav><footer>Imprint</footer>", ""),
    (
        "<title>T</title><script>a='</p><p>x'</script><!-- <p>y --><P>a<B>b<br>c<p>d",
        "ab\nc\nd",
    ),
    (
        '<p title="a>b">&#x41;&nbsp;&lt;b&gt; <a href="/x?a=1">link</a>.</i></div>',
        "A <b> link.",
    ),
    (
        "<article><ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table>",
        "one\ntwo\na\nb\nc",
    ),
    (
        "<p>seen<span hidden>no</span> too<button>Go</button><p style='display: none'>no",
        "seen too",
    ),
    ("<pre><span class=comment># why</span> code</pre>", "# why code"),
    (
        "<header><h1>Site</h1></header><div class='cookieBanner'>Cookies</div><main><article>"
        "<header><h1>Title</h1></header><p>Body<aside>Aside</aside><div class='ad-slot'>Ad</div>"
        "<blockquote>Quote</blockquote><form>Sign up</form><footer>Tags</footer></article>"
        f"<section id=comments><article><p>{ARTICLE_TEXT}</article></section></main>",
        "Title\nBody\nQuote",
    ),
    (
        f"<article><h1>Title</h1><p>Body</p><article><p>{ARTICLE_TEXT}</article></article>",
        "Title\nBody",
    ),
    (
        f"<form><div class=has-sidebar><h1>Title</h1><p>{ARTICLE_TEXT}</div></form>",
        f"Title\n{ARTICLE_TEXT}",
    ),
    (
        "<div><a href=/a>One</a> <a href=/b>Two</a></div><div class=x><h1>Title</h1>"
        f"<div class=y><p>{ARTICLE_TEXT}<p>End</div></div><div class=z>Elsewhere</div>",
        f"Title\n{ARTICLE_TEXT}\nEnd",
    ),
    (
        f"<section><p>{ARTICLE_TEXT}</section><section><p>{ARTICLE_TEXT}!</section>",
        f"{ARTICLE_TEXT}\n{ARTICLE_TEXT}!",
    ),
    ("<div>" * 20_000 + "deep" + "<b>" * 20_000 + "</i>" * 20_000, "deep"),
]


def make_templated_page(page_number, seed=None):
    """Return the HTML and article text of a page whose tags and classes do not mark boilerplate."""
    title, first_paragraph, last_paragraph = (
        generate_prose(f"{seed or page_number}/{part}", part) for part in (1, 2, 3)
    )
    html = (
        f"<div class=k1><p>{generate_prose('about', 30)}</div><div class=k2><h1>{title}</h1><p>{first_paragraph}</p>"
        f"<div class=k3>Read us daily.</div><h2>Details</h2><p>{last_paragraph}</p>"
        f"<p class=k4>{'Buy now.' if page_number % 9 else 'On sale.'}</p></div><div>Imprint</div>"
    )
    return html, f"{title}\n{first_paragraph}\nDetails\n{last_paragraph}"


@pytest.mark.parametrize(
    ("html", "text"), SINGLE_PAGE_CASES, ids=range(len(SINGLE_PAGE_CASES))
)
def test_extracts_page_text_without_site_style_tree(html, text):
    assert extract_page_text(parse(html), {}, threshold=0.5) == text


@pytest.mark.parametrize("joins", ["spark", "no_broadcast"])
def test_removes_boilerplate_shared_by_pages_of_a_host(spark, request, joins):
    request.getfixturevalue(joins)
    pages = [
        make_templated_page(n, seed="copy" if n >= 12 else None) for n in range(60)
    ]
    assert extract_page_text(parse(pages[1][0]), {}, threshold=0.5) != pages[1][1]
    urls = ["https://news.example/a", "HTTP://user@News.Example:8080?b"]
    rows = [(n, urls[n % 2], html) for n, (html, _) in enumerate(pages)]
    result = extract_main_text(create_df(spark, rows, PAGES_SCHEMA))
    assert collect_sorted_rows(result, "page_id", "text") == [
        (n, text) for n, (_, text) in enumerate(pages)
    ]


def assert_small_section_cleaned(spark):
    pages = [make_templated_page(n) for n in range(1, 9)]
    pages += [
        (f"<article><p>{generate_prose(n, 3)}</article>", generate_prose(n, 3))
        for n in range(100)
    ]
    urls = ["https://small.example/"] * 4 + ["https://large.example/"] * 103 + [None]
    rows = [(n, urls[n], html) for n, (html, _) in enumerate(pages)]
    result = extract_main_text(create_df(spark, rows, PAGES_SCHEMA))
    assert collect_sorted_rows(result, "page_id", "text") == [
        (n, text) for n, (_, text) in enumerate(pages)
    ]


def test_removes_template_from_small_section_of_large_host(spark):
    assert_small_section_cleaned(spark)


@pytest.mark.parametrize("joins", ["spark", "no_broadcast"])
def test_output_is_unchanged_when_style_tree_exceeds_node_limit(
    spark, request, monkeypatch, joins
):
    request.getfixturevalue(joins)
    node_limit = len(parse(make_templated_page(1)[0]).nodes)
    monkeypatch.setattr("tidemark.llm.style_tree._WHOLE_TREE_NODES", node_limit)
    assert_small_section_cleaned(spark)


def test_extracts_articles_from_every_layout_even_without_semantic_markup(spark):
    cases = list(product(sites.STYLES, sites.LAYOUTS, range(60)))
    pages = [sites.page(*case) for case in cases]
    rows = [
        (n, f"https://site{n // 60}.example/", html)
        for n, (html, _) in enumerate(pages)
    ]
    actual = collect_sorted_rows(
        extract_main_text(create_df(spark, rows, PAGES_SCHEMA)), "page_id", "text"
    )
    mismatches = Counter(cases[n][:2] for n, text in actual if text != pages[n][1])
    assert {style for style, _ in mismatches} <= {
        "opaque",
        "bare",
    } and mismatches.total() <= 5, mismatches


def test_section_with_site_wide_heading_is_not_treated_as_comment_thread(spark):
    page_blocks = [
        [generate_prose(f"{n}/{part}", 2) for part in range(3)] for n in range(5)
    ]
    html = "<article><h1>{}</h1><p>{}<section><h2>Method</h2><div class=steps><p>{}</div></section>"
    rows = [
        (n, "https://a.example/", html.format(*blocks))
        for n, blocks in enumerate(page_blocks)
    ]
    actual = collect_sorted_rows(
        extract_main_text(create_df(spark, rows, PAGES_SCHEMA)), "page_id", "text"
    )
    assert actual == [
        (n, "{}\n{}\nMethod\n{}".format(*blocks))
        for n, blocks in enumerate(page_blocks)
    ]


def test_importance_is_entropy_with_page_count_as_log_base(spark):
    pages = [
        f"<article>{n}</article><div>{n % 2}</div>{'<p>x' * (n == 0)}" for n in range(4)
    ]
    rows = [(n, "http://a.example/", html) for n, html in enumerate(pages)]
    tree = {
        row.path: row
        for row in build_site_style_tree(create_df(spark, rows, PAGES_SCHEMA)).collect()
    }
    body, article, div, rare_node = (
        tree.get(node.path) for node in parse(pages[0]).nodes
    )
    assert (body.styles, body.presentation) == (
        2,
        pytest.approx(1 - 0.75 * math.log(3, 4)),
    )
    assert (article.content, div.content, rare_node) == (1, pytest.approx(0.5), None)


def test_handles_edge_case_pages(spark):
    paragraphs = [generate_prose(n, 2) for n in range(5000)]
    rows = [
        (0, None, "<p>no address", "no address"),
        (1, "not an address", "<p>no host", "no host"),
        (2, "http://a.example/", None, ""),
        (3, "http://a.example/", "", ""),
        (4, "http://a.example/", "<p>".join(["", *paragraphs]), "\n".join(paragraphs)),
        *(
            (n, "http://mirror.example/", "<p>all the same", "all the same")
            for n in range(5, 10)
        ),
    ]
    pages_df = create_df(spark, [row[:3] for row in rows], PAGES_SCHEMA)
    result = extract_main_text(
        make_dirty_df(pages_df, "page_id", "host", "tree", "text")
    )
    assert collect_sorted_rows(result) == [(n, url, text) for n, url, _, text in rows]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_df(spark, [], PAGES_SCHEMA)).count() == 0
