"""Tests for HTML text extraction. The pages are synthetic, and many are deliberately malformed."""

import re
from html import unescape

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationlake.llm import queries
from stationlake.llm.pages.extraction import extract_text, visible_text
from tests.support import assert_same_rows

SPACING_CASES = {
    "<h1>Top</h1><p>one\n  <b>t</b>wo <i> three</i><p>four": "Top\n\none two three\n\nfour",
    "a<div>b<div></div></div>c<br>d<br><br>e</p>f": "a\nb\nc\nd\n\ne\n\nf",
    "x<pre>\n a  b\n\n  c</pre>y": "x\n\n a  b\n\n  c\n\ny",
    "1 < 2 &amp; 3&nbsp;&nbsp;&#x41;&copy <a title='>'>z</a>": "1 < 2 & 3  A© z",
    "a<span style='display:block'>b</span><div style='display: inline'>c</div>d": "a\nb\ncd",
    "<h1>a<h2>b</h1>c<blockquote>q<p>r</blockquote>": "a\n\nb\n\nc\n\n  q\n\n  r",
    "<b><p>un</b>broken<div><i><div>a</i>b</div>c</div>": "unbroken\n\nab\nc",
}
VISIBILITY_CASES = {
    "<title>t</title><script>if (a<b) '</p>'</script><style>p{}</style><!-- c -->shown": "shown",
    "<p hidden>a<b>b</b><p>c<template><p>d</template><noscript><p>e</noscript>": "c",
    "<div STYLE='Display: None'><div>a</div>b</div>c<dialog>d</dialog>": "c",
    "<p style='visibility:hidden'>a <b style='visibility:visible'>b</b> c": "b",
    "<style>.x, #y {display:none} @media print {b {display:none}}</style>"
    "<i class='w x'>a</i><i id=y>b</i><b>c</b>": "c",
    "<svg><title/><text>a</text></svg> <ul><li hidden>b<li>c</ul><!-- open": "a\n\n- c",
    "<span><div hidden>a</span>b</div>c<a hidden><p>d</a></p>e": "ce",
    "<p class=ad>a<p>b<style>.ad {display:none}</style>": "b",
    "<style>p {display:none}</style><p>a</p><style>p {display:block}</style>": "a",
    "<style media=print>p {display:none}</style><template><style>p {display:none}</style>"
    "</template><style media='Screen, print'>b {display:none}</style><p>a<b>b": "a",
}
LIST_CASES = {
    "<ul><li>a<ul><li>b<li>c<br>d</ul><li>e</ul>f": "- a\n  - b\n  - c\n    d\n- e\n\nf",
    "<ol start=9><li>a<li>b<li value=20>c<li>d</ol>": "9. a\n10. b\n20. c\n21. d",
    "<ol reversed><li>a<li>b</ol><dl><dt>t<dd>d<dt>u</dl>": "2. a\n1. b\n\nt\n  d\nu",
    "<ol type=A start=26><li>a<ol type=i start=1994><li>b</ol><li>c<li value=0>d": (
        "Z. a\n   mcmxciv. b\nAA. c\n0. d"
    ),
}
TABLE_CASES = {
    "<table><th>name<th>n<tr><td>a<td>12<tr><td><td>3</table>": "name  n\na     12\n      3",
    "<table><tr><td rowspan=2>r<td>a<td>b<tr><td>cc<td>d<tr><td colspan=2>wide<td>e": (
        "r  a   b\n   cc  d\nwide   e"
    ),
    "<table><caption>cap</caption><tr>stray<td>a<br>b<td>日本<td>x<tr><td>c<td>d<td>y": (
        "cap\nstray\na  日本  x\nb\nc  d     y"
    ),
    "<table><td><table><td>a<td>b<tr><td>c</table><td>d</table><td>e": "a  b  d\nc\n\ne",
}
TAGS = "p div b a ul ol li dl dd table tbody tr td caption colgroup pre h1 br select option".split()


@pytest.mark.parametrize(
    "html, text", (SPACING_CASES | VISIBILITY_CASES | LIST_CASES | TABLE_CASES).items()
)
def test_layout(html, text):
    assert visible_text(html) == text


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from([*(f"<{s}{tag}>" for tag in TAGS for s in ("", "/")), *"§" * 9])
    )
)
def test_malformed_html_does_not_drop_or_duplicate_text(parts):
    assert visible_text("".join(parts) * 20).count("§") == parts.count("§") * 20


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<p>", "</i>", "<"]
)
def test_preserves_all_text_in_large_and_deeply_nested_pages(opening):
    assert visible_text(f"{opening}§ " * 20_000).count("§") == 20_000


def test_query_preserves_all_words_in_order(spark, sample_tables):
    texts = {
        row.page_id: row.text
        for row in queries.page_texts(spark, sample_tables).collect()
    }
    for page in pq.read_table(f"{sample_tables}/pages.parquet").to_pylist():
        body = page["html"].partition("<body>")[2].replace("<li>", "-")
        expected = unescape(re.sub("<[^>]*>", "", body))
        assert "".join(texts[page["page_id"]].split()) == "".join(expected.split())


def test_returns_one_row_per_edge_case_input_row(spark):
    rows = [(1, None, "old"), (None, "", "old"), (2, "<p>a", None), (2, "<p>a", None)]
    pages = spark.createDataFrame(rows, "page_id bigint, html string, text string")
    assert_same_rows(extract_text(pages), [(1, ""), (None, ""), (2, "a"), (2, "a")])
    assert extract_text(pages.limit(0)).collect() == []
