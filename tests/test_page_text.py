"""Page text and listing rules on small hand-written pages."""

import pytest

from quayside.functions import html as H
from quayside.operators.extract import parse_listing_pages, resolve_links

ROOT = "https://example.org"


def summary(body: str, wrap: bool = True) -> str:
    page = f"<html><body>{body}</body></html>" if wrap else body
    return H.summarize_blocks(H.page_blocks(page))


@pytest.mark.parametrize("body,expected", [
    ("<nav><p>Site menu</p></nav><p>Real content</p>", "Real content"),
    ("<p>View cookies</p><p>Real content</p>", "Real content"),
    ('<p>Outside text</p><div class="govuk-main-wrapper"><p>Inside text</p></div>', "Inside text"),
    ("<p>12345</p><p>123456</p>", "123456"),
    ('<p>See <a href="/x">the rules</a>.</p>', "See the rules ."),
    ("<li><p>Only child</p></li>", "Only child"),
    ("<p><b>First part<br><p>Second part</p>", "First part Second part Second part"),
    ("<p>A design update</p>", ""),
    ('<script>var t="</p>";</script><p>After script</p>', "After script"),
    ("<p>Fees &amp; charges</p><p>Fees &amp; charges</p>", "Fees & charges"),
    ('<div class="govuk-accordion"><p>Hidden section</p></div><p>Shown text</p>', "Shown text"),
    ("<!-- cookies on gov.uk --><p>Comment parent goes</p>", ""),
])
def test_summary_rules(body, expected):
    assert summary(body) == expected


def test_no_body_gives_empty_summary():
    assert summary("<p>Fragment only</p>", wrap=False) == ""


def test_summary_cut_mid_word():
    words = " ".join(["abcdefghij"] * 300)
    out = summary(f"<p>{words}</p>")
    assert len(out) == 2000 and out == words[:2000]


def test_main_class_in_removed_element_is_gone():
    body = '<aside><div class="govuk-main-wrapper"><p>Inside aside</p></div></aside><p>Body text</p>'
    assert summary(body) == "Body text"


def listing(html: str):
    rules = H.ListingRules(site_root=ROOT)
    root = H.parse_html(html)
    return H.listing_items(root, rules), H.next_link(root, rules)


def item(inner: str) -> str:
    return f'<li class="gem-c-document-list__item">{inner}</li>'


def title(a: str) -> str:
    return f'<div class="gem-c-document-list__item-title">{a}</div>'


def test_listing_item_fields():
    items, _ = listing(item(title('<a href="/a"> Fees </a>') + "<time datetime='x'>3 March 2024</time>"))
    assert items == [("Fees", "/a", "3 March 2024")]


def test_listing_item_without_time_or_link():
    html = (item(title('<a href="/a">A</a>')) + item(title("no link")) + item('<a href="/c">C</a>'))
    items, _ = listing(html)
    assert items == [("A", "/a", "N/A")]


def test_links_resolve_against_site_root(spark):
    cases = {
        "../a": f"{ROOT}/a", "/a": f"{ROOT}/a", "a/b": f"{ROOT}/a/b", "//cdn.example.org/x": "https://cdn.example.org/x", None: ROOT, "": ROOT,
        "/p?x=1&y=2#top": f"{ROOT}/p?x=1&y=2#top", "?page=2": f"{ROOT}?page=2", "#top": f"{ROOT}#top", "/a?": f"{ROOT}/a?", "b#": f"{ROOT}/b#",
        "HTTPS://Host.example/a/../b": "HTTPS://Host.example/a/../b", "mailto:a@b.example": "mailto:a@b.example",
        "/a/b/../c/./d": f"{ROOT}/a/c/d", "/a/b/..": f"{ROOT}/a/", "/a/.": f"{ROOT}/a/", "/..": f"{ROOT}/", "/": f"{ROOT}/", "/a/": f"{ROOT}/a/",
        "a?b=../c": f"{ROOT}/a?b=../c", "/a//b": f"{ROOT}/a//b", "../../é x": f"{ROOT}/é x",
    }
    links = resolve_links(spark.createDataFrame([(h,) for h in cases], "href string"), base=ROOT)
    assert {r["href"]: r["url"] for r in links.collect()} == cases


def test_next_link_and_items_of_a_page(spark):
    html = (item(title('<a href="/p?x=1&amp;y=2#top">T</a>')) + item(title("<a>U</a>")) + '<div class="govuk-pagination__next">'
            '<a class="govuk-link govuk-pagination__link">n</a></div>')
    pages = spark.createDataFrame([(1, html), (2, "<p>none</p>"), (3, None)], "id int, html string")
    rows = parse_listing_pages(pages, rules=H.ListingRules(site_root=ROOT)).orderBy("id").collect()
    assert [tuple(i) for i in rows[0]["items"]] == [("T", "/p?x=1&y=2#top", f"{ROOT}/p?x=1&y=2#top", "N/A"), ("U", None, ROOT, "N/A")]
    assert [r["next_url"] for r in rows] == [ROOT, None, None] and rows[1]["items"] == []


def test_next_link_needs_exact_class():
    nav = ('<div class="govuk-pagination__next x">'
           '<a class="govuk-link govuk-pagination__link extra" href="/p3">n</a>'
           '<a class="govuk-link govuk-pagination__link" href="/p2">n</a></div>')
    assert listing(nav)[1] == "/p2"
    only_extra = ('<div class="govuk-pagination__next">'
                  '<a class="govuk-link govuk-pagination__link extra" href="/p3">n</a></div>')
    assert listing(only_extra)[1] is None


def test_next_link_only_in_first_pagination_div():
    html = ('<div class="govuk-pagination__next"></div>'
            '<div class="govuk-pagination__next"><a class="govuk-link govuk-pagination__link" href="/2">n</a></div>')
    assert listing(html)[1] is None


def test_summary_path_stops_early_but_agrees(data_root):
    import os
    import time

    import duckdb

    folder = os.path.join(data_root, "sf0.01")
    rows = duckdb.connect().sql(
        f"SELECT html FROM read_parquet('{folder}/publication_pages.parquet') WHERE html IS NOT NULL").fetchall()
    for (page,) in rows:
        full = H.page_blocks(page)
        short = H.page_blocks(page, for_summary=True)
        assert H.summarize_blocks(short) == H.summarize_blocks(full)
        if full is None:
            assert short is None
        else:
            assert full[:len(short)] == short
    # Made up for the test: 3,000 unclosed paragraphs, so each block holds all later text.
    nested = "<html><body>" + "".join(f"<p>paragraph number {i} " for i in range(3000)) + "</body></html>"
    start = time.time()
    short = H.page_blocks(nested, for_summary=True)
    assert time.time() - start < 5 and len(short) == 1
    assert H.summarize_blocks(short) == H.summarize_blocks([short[0]])
