"""Test HTML extraction on synthetic markup, much of it deliberately malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirelake.operators.bullets import bullets_with_headings
from hirelake.operators.cards import listing_cards
from hirelake.operators.extraction import attribute, all_matches, first, text
from hirelake.operators.markup import Page, parse_element_path
from hirelake.operators.postings import (
    content_lists,
    content_text,
    parse_stored_pages,
    split_parent_child,
)
from tests import dom, site
from tests.support import table, values


def read(extractor, html):
    return extractor.read(Page(html), 0)


@pytest.mark.parametrize(
    ("description", "raw_text", "lists"),
    [
        ("<p>Hi</p>", "Hi", []),
        ("<ul></ul>", "", [""]),
        ("<ul><li>a</li><li>b</li></ul>", "a\nb", ["a\nb"]),
        (
            "<ul><li>use <b>SQL</b> daily</li></ul>",
            "use \nSQL\n daily",
            ["use \nSQL\n daily"],
        ),
        ("<ul><li>a<ul><li>b</li></ul></li></ul>", "a\nb", ["a\nb", "b"]),
        ("<ul>\n  <li>a</li></ul>", "\n\na", ["\n\na"]),
        ("<ol><li>a</li></ol>", "a", []),
        ("x &amp; y<br>z<!-- c --><script>q</script>", "x & y\nz", []),
        (
            "<pre> \n <b>  </b></pre> \t<i>&nbsp;</i>&amp;lt;",
            " \n \n  \n \n\xa0\n&lt;",
            [],
        ),
        ("<a title='1 > 0'>a</a><SCRIPT>'</div>'</SCRIPT >b < c", "a\nb < c", []),
    ],
)
def test_description_text_and_lists(description, raw_text, lists):
    page = site.detail_page(description)
    assert (read(content_text(), page), read(content_lists(), page)) == (
        raw_text,
        lists,
    )


def test_description_requires_full_path_match():
    assert (
        read(
            content_text(),
            site.detail_page("a", wrapper="<article><div>{}</div></article>"),
        )
        is None
    )
    assert read(content_text(), site.detail_page("a").replace("my-3", "my-30")) is None
    assert (
        read(
            content_text(),
            site.detail_page("a", wrapper="<div>{}</div><div>second</div>"),
        )
        == "a"
    )


def test_first_match_uses_document_order():
    assert (
        read(first("div > p", text()), "<div><div><p>inner</p></div><p>outer</p></div>")
        == "inner"
    )


def test_attribute_decodes_entities_once_and_preserves_query_parameters():
    link = read(
        first("a", attribute("href")),
        '<a data-href="no" href="?a&amp;amp;b&copy=2&region=3&#38;" href=x>',
    )
    assert link == "?a&amp;b&copy=2&region=3&"


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "<a ",
        '<a b="',
        '<a b=">" ',
        "<!--",
        "<script>",
        "&#99",
        "9",
        "</p>",
        "<",
    ],
)
def test_parses_long_pathological_pages(piece):
    assert read(first("p", text()), "<p>start &#" + piece * 100_000).startswith("start")


def test_truncated_tag_yields_no_partial_value():
    assert (
        read(first("time", attribute("datetime")), '<p>a<time datetime="2024-0') is None
    )
    assert read(first("p", text()), '<p>a<time datetime="2024-0') == "a"


def test_empty_path_is_rejected():
    with pytest.raises(ValueError, match="no steps"):
        parse_element_path(" > ")


HTML_FRAGMENTS = [
    "<ul>",
    "</ul>",
    "<li>",
    "</li>",
    "<div class='a b'>",
    "</div>",
    "<pre>",
    "</pre>",
    "<br>",
    "<!-- <ul> -->",
]
HTML_FRAGMENTS += [
    "<script>'<li>'</script>",
    '<img alt="a > b">',
    "x",
    " ",
    "\n ",
    "&amp;",
    "&nbsp;",
    "&#32;",
    "é🚀",
]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_malformed_html_extraction_matches_standard_parser(html):
    root = dom.parse(html)
    assert read(all_matches("ul", text("\n")), html) == [
        dom.text(node) for node in root.find_all("ul")
    ]
    items = [node for node in root.find_all("li") if node.ancestors[0].matches("div b")]
    assert read(all_matches("div.b > li", text("\n")), html) == [
        dom.text(node) for node in items
    ]


def test_deeply_nested_page_with_unmatched_end_tags_parses_within_time_limit():
    start_time = time.process_time()
    assert (
        read(first("p", text()), "<p>" + "<b>" * 100_000 + "</i>" * 100_000 + "end")
        == "end"
    )
    assert time.process_time() - start_time < 10


def test_malformed_card_does_not_affect_other_cards(spark):
    page = site.results_page(
        site.card("a?x=1&y", "One"),
        "<li>Advert</li>",
        site.card("", "Two", company_name=""),
    )
    pages = [
        (1, 0, page),
        (1, 0, page),
        (1, 1, site.results_page()),
        (1, 2, site.SIGN_IN_PAGE),
        (1, 3, None),
    ]
    cards_df = listing_cards(table(spark, "result_pages", pages))
    assert values(
        cards_df, "page_no", "pos", "link", "job_title", "company_name", "error"
    ) == [
        (0, 0, "a?x=1&y", "One", "Acme", None),
        (0, 1, None, None, None, "bad_card"),
        (0, 2, "", "Two", "", None),
        (2, None, None, None, None, "no_list"),
        (3, None, None, None, None, "no_list"),
    ]


def test_posting_without_lists_keeps_one_child_row(spark):
    pages = enumerate(map(site.detail_page, ["plain", "<ul></ul><ul><li>a</li></ul>"]))
    postings_df = table(
        spark,
        "raw_postings",
        [{"posting_id": n, "posting_html": page} for n, page in pages],
    )
    _, child_df = split_parent_child(parse_stored_pages(postings_df))
    assert values(child_df, "posting_id", "list_pos", "parsed_lists") == [
        (0, None, None),
        (1, 0, ""),
        (1, 1, "a"),
    ]


def test_bullets_use_nearest_preceding_heading_outside_lists(spark):
    page = site.detail_page(
        "<ul><li>a</li></ul><p> Our\nperks </p> <ol><li>b<ul><li>c <b>d</b><ol>e</ol></ul></ol>"
    )
    bullets_df = bullets_with_headings(
        table(spark, "posting_id long, posting_html string", [(1, page)])
    )
    assert values(bullets_df, "list_pos", "depth", "heading", "bullet") == [
        (0, 0, None, "a"),
        (1, 1, "Our perks", "c d"),
    ]
