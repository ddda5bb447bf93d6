"""Tests for HTML text extraction. All markup, valid or malformed, is synthetic test data."""

import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairloom.llm.html_text import extract_text, visible_text
from tests.llm.corpus import (
    make_documents_df,
    collect_row_counts,
    with_conflicting_columns,
)

LAYOUT_CASES = {
    "<h1>T</h1><p>a  <b>b</b>\n c<i>d</i></p><div>e</div><div>f</div>": "T\n\na b cd\n\ne\nf",
    "a<br>b<br/><br>c</br>d": "a\nb\n\nc\nd",
    "x<pre>\n a\n\n  b</pre><span style='white-space:pre'>c  d</span>": "x\n\n a\n\n  b\n\nc  d",
    "<blockquote><p>a<p>b</blockquote>c": "  a\n\n  b\n\nc",
    "a<span style='display: block'>b</span><div style=display:inline>c</div>d": "a\nb\ncd",
    "a&nbsp;&nbsp;b &amp; &#x41;&copy; 1 < 2 &nosuch;": "a  b & A© 1 < 2 &nosuch;",
    "<ul><li>a<li>b<ol start=9><li>c<li>d<br>e<li value=3>f</ol></ul>": (
        "* a\n* b\n  9. c\n  10. d\n      e\n  3. f"
    ),
    "<dl><dt>a<dd>b<dt>c<dd>d</dl>": "a\n  b\nc\n  d",
}
TABLE_CASES = {
    "<table><caption>T<tr><th>name<th>qty<tr><td>apple pie<td align=right>3</table>": (
        "T\nname       qty\napple pie    3"
    ),
    "<table><td>a<br>bbb<td>c<tbody><tr><td><td>d</table>": "a    c\nbbb\n     d",
    "<table><td rowspan=2>a<td>b<td>c<tr><td colspan=2>wide<td>d</table>": "a  b  c\n   wide  d",
    "<table><tr><td>漢字<td>a<tr><td>b<td>c</table>": "漢字  a\nb     c",
    "<table><tr><td>a<td><table><tr><td>b<tr><td>c</table><td>d</table>": "a  b  d\n   c",
    "<table>stray<tr hidden><td>no<tr><td hidden>no<td>a</table>": "stray\na",
}
VISIBILITY_CASES = {
    "<head><title>t</title><style>p{}</style><script>x='</p><b>'</SCRIPT></head>a": "a",
    "<!DOCTYPE html>a<!-- <p>no --><?x no?><![no]>b<template><p>no</template>c": "abc",
    "<p hidden>no<p>a<span style='color:red; DISPLAY: none !important'>no<b>no</b></span>": "a",
    "<div style='visibility:hidden'>no<b style='visibility:visible'>a</b></div>": "a",
    "<dialog>no</dialog><dialog open>a</dialog><noscript>no</noscript>": "a",
    "<a title='x > y' href=/z/>a</a><img alt=no hidden>b": "ab",
}
MALFORMED_CASES = {
    "<p><b>a<br><p>b</div></p></p>c": "a\n\nb\n\nc",
    "<b><p>a</b>b</p>c": "ab\n\nc",
    "<h1>a<h2>b</h2>c": "a\n\nb\n\nc",
    "a<script>never closed": "a",
    "a<!-- never closed": "a",
    'a<img src="never closed': "a",
    f"&#{'9' * 5000};": "\ufffd",
}


@pytest.mark.parametrize(
    "cases", [LAYOUT_CASES, TABLE_CASES, VISIBILITY_CASES, MALFORMED_CASES]
)
def test_visible_text_matches_expected_output(cases):
    assert {markup: visible_text(markup) for markup in cases} == cases


VISIBLE_TAGS = (
    "p div b a ul ol li dd table tr td th tbody caption form pre br h1 option".split()
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sampled_from(["", "/"]), st.sampled_from(VISIBLE_TAGS)),
        max_size=40,
    )
)
def test_arbitrary_tag_nesting_does_not_drop_or_duplicate_text(tags):
    text = visible_text(
        "".join(f"<{slash}{tag}>[{n}]" for n, (slash, tag) in enumerate(tags))
    )
    assert all(text.count(f"[{n}]") == 1 for n in range(len(tags)))


@pytest.mark.parametrize(
    "unit", ["<div>x", "<b>x", "<table><td>x", "<ul><li>x", "<td rowspan=9>x"]
)
def test_deeply_nested_and_wide_pages_preserve_all_text(unit):
    start_time = time.process_time()
    assert visible_text(f"<table>{unit * 5000}").count("x") == 5000
    assert time.process_time() - start_time < 20


def test_extracts_text_for_every_row(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>é"),
        (3, "a"),
        (3, "a"),
        (4, "<p>word " * 20_000),
    ]
    pages_df = with_conflicting_columns(
        make_documents_df(spark, rows, ["page_id", "html"])
    ).selectExpr("*", "0 AS text")
    expected_texts = ["", "", "é", "a", "a", "\n\n".join(["word"] * 20_000)]
    expected = Counter(
        (page_id, text, "mine") for (page_id, _), text in zip(rows, expected_texts)
    )
    assert (
        collect_row_counts(extract_text(pages_df), "page_id", "text", "key") == expected
    )
