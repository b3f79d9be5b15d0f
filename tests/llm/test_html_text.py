"""Tests for HTML text extraction. All pages are synthetic, and many are deliberately malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import evaluate_column, documents, with_conflicting_columns
from tests.support import get_physical_plan
from tideline.llm.html_layout import render
from tideline.llm.html_text import extract_visible_text

LAYOUT_CASES = {
    "white space collapses": ("<p> a \n\t b<b> c </b> <i>d</i>e </p>", "a b c de"),
    "blocks and paragraphs": (
        "a<div>b</div><div><div>c</div></div><p>d</p><h2>e</h2>f",
        "a\nb\nc\n\nd\n\ne\n\nf",
    ),
    "line breaks": ("a<br>b<br><br>c</br>d<br><p>e", "a\nb\n\nc\nd\n\ne"),
    "implied paragraph ends": ("<p>a<p hidden>b<div>c</div></p>d", "a\n\nc\n\nd"),
    "implied item ends": (
        "<ul><li hidden>a<li>b<ul><li>c<li>d</ul><li>e</ul>",
        "* b\n  * c\n  * d\n* e",
    ),
    "numbered items": (
        "<ol start=9><li>a<br>b<li>c<li value=3>d<li>e</ol>",
        "9. a\n   b\n10. c\n3. d\n4. e",
    ),
    "reversed items": ("<ol reversed><li>a<li>b</ol>", "2. a\n1. b"),
    "lettered items": (
        "<ol type=A start=26><li>a<li>b<li value=0>c</ol>",
        "Z. a\nAA. b\n0. c",
    ),
    "roman items": (
        "<ol type=i start=4><li>a<li value=1999>b<li value=4000>c</ol>",
        "iv. a\nmcmxcix. b\n4000. c",
    ),
    "styled markers": (
        "<ul style='list-style-type:none'><li>a<li style='list-style-type:decimal'>b</ul>",
        "a\n2. b",
    ),
    "head rows first, foot rows last": (
        "<table><tfoot><td>c<tbody><td>b<thead><td>a</table>",
        "a\nb\nc",
    ),
    "definitions and quotes": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d<br>e</blockquote>",
        "a\n  b\nc\n\n  d\n  e",
    ),
    "preformatted": ("a<pre>\n x  <b>y</b>\r\n\n  z</pre>b", "a\n\n x  y\n\n  z\n\nb"),
    "entities": (
        "a&amp;b&nbsp;&lt;p&gt; &#x41;&#00066; &nope; &copy",
        "a&b <p> AB &nope; ©",
    ),
    "spacers": ("<p>&nbsp;</p><table><td>&nbsp;<td>a</table><p>&nbsp;", "a"),
    "aligned cells": (
        "<table><tr><th>name<th>n<tr><td>a<td>100</table>",
        "name  n\na     100",
    ),
    "right alignment": (
        "<table><td>a<td align=right>1<tr><td>b<td>100</table>",
        "a    1\nb  100",
    ),
    "cells of several lines": (
        "<table><tr><td>a<br>bb<td>c<br>d<br>e</table>",
        "a   c\nbb  d\n    e",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td>b<td>c<tr><td colspan=2>wide one<tr><td>x<td>y<td>z</table>",
        "a  b  c\n   wide one\nx  y  z",
    ),
    "wide characters": (
        "<table><tr><td>日本<td>a<tr><td>é<td>b</table>",
        "日本  a\né     b",
    ),
    "nested table": (
        "<table><tr><td>a<td><table><tr><td>b<td>c<tr><td>d</table></table>",
        "a  b  c\n   d",
    ),
    "caption and stray text": (
        "<table><caption>a</caption><tr><td>c</td>b</tr></table>d",
        "a\nb\nc\n\nd",
    ),
    "cells outside a table": ("<td>a</td><tr>b", "ab"),
    "head and scripts": (
        "<title>t</title><script>x='</p><b>'</script><noscript>n</noscript>a<!-- <p>c -->",
        "a",
    ),
    "attributes with brackets": (
        "<a title='x > y' href=\"a>b\">a</a> 1 < 2",
        "a 1 < 2",
    ),
    "hidden attribute": (
        "a<div hidden>x<p>y</div><span aria-hidden=true>b</span><template><p>z</template>",
        "ab",
    ),
    "inline styles": (
        '<i style="DISPLAY : none">x</i><i style="opacity:0.0">y</i><i style="opacity:0.5">a</i>',
        "a",
    ),
    "visibility is inherited": (
        '<div style="visibility:hidden">x<b>y</b><b style="visibility:visible">a</b>',
        "a",
    ),
    "font size": (
        '<div style="font-size:0">x<b style="font-size:2em">y</b><b style="font-size:9px">a</b>',
        "a",
    ),
    "style sheets": (
        "<style>/* c */ .off, #no {display:none} b.on {display:inline} @media print { i {display:none} }</style>"
        '<b class="x off">x</b><b id=no>y</b><b class="off on">a</b><i>b</i><u class=off style="display:inline">c</u>',
        "abc",
    ),
    "compound selectors": (
        "<style>B.x.y {display:none}</style><b class='y x'>x</b><b class=y>a</b>",
        "a",
    ),
    "descendant selectors": (
        "<style>.m i {display:none}</style><i class=m>a<u><i>x</i></u></i><i>b</i>",
        "ab",
    ),
    "child selectors": (
        "<style>#m>u > i {display:none}</style><b id=m><u><i>x</i><s><i>a</i></s></u></b>",
        "a",
    ),
    "the more specific selector wins": (
        "<style>.open .sub {display:inline} .sub {display:none}</style>"
        "<b class=open><i class=sub>a</i></b><i class=sub>x",
        "a",
    ),
    "unknown selectors hide nothing": (
        "<style>b:hover, i + b, > b, b >, b[x] {display:none}</style><b>a</b>",
        "a",
    ),
    "display changes boxes": (
        '<b style="display:block">a</b>b<div style="display:inline">c</div>',
        "a\nbc",
    ),
    "closed widgets": (
        "<details><summary>a</summary>x</details><details open>b</details><dialog>y</dialog>",
        "a\nb",
    ),
    "form controls": (
        "<input type=hidden value=x><input value=a><button>b</button>c",
        "a b c",
    ),
    "misnested formatting": ("<b hidden><p>x</b></p>a", "a"),
    "self-closing graphics": (
        "<svg><title/><desc>x</desc><text>a</text></svg>b",
        "a b",
    ),
    "cut off": ("<p>a<a href='b", "a"),
}


@pytest.mark.parametrize("page, expected", LAYOUT_CASES.values(), ids=LAYOUT_CASES)
def test_layout(page, expected):
    assert render(page) == expected


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<b>", "<ul><li>", "<table><td>", "</p></x><i>", "<table>" + "<td>" * 3],
)
def test_deep_nesting_preserves_text_with_bounded_output(opening):
    page = f"{opening}w " * 5_000
    text = render(page)
    assert text.count("w") == 5_000 and len(text) < 10 * len(page)


def test_descendant_selector_matches_at_any_depth():
    stylesheet = ".top i {display:none} .absent b {display:none}" * 2_000
    assert (
        render(f"<style>{stylesheet}</style><p class=top>" + "<b>w" * 20_000 + "<i>x")
        == "w" * 20_000
    )


def test_oversized_cell_or_span_does_not_pad_every_row():
    page = (
        f"<table><tr><td>{'x' * 100_000}<td colspan=999999999 rowspan=999999999>y"
        + "<tr><td>a<td>b" * 2_000
    )
    assert len(render(page + "&#" + "9" * 10_000)) < 3 * len(page)


TAGS = "p div li ul ol table tr td th tbody caption b a h1 pre br dd select option svg button".split()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [*(f"<{tag}>" for tag in TAGS), *(f"</{tag}>" for tag in TAGS), *["§"] * 15]
        )
    )
)
def test_malformed_html_preserves_text(tokens):
    assert render("".join(tokens)).count("§") == tokens.count("§")


def test_handles_edge_case_rows(spark):
    pages = [None, "", "<p>a", "<p>a", "<script>x", "<p>long</p>" * 30_000]
    assert evaluate_column(spark, extract_visible_text("value"), pages) == [
        "",
        "",
        "a",
        "a",
        "",
        "\n\n".join(["long"] * 30_000),
    ]
    assert evaluate_column(spark, extract_visible_text("value"), []) == []


def test_preserves_other_columns_without_shuffle(spark):
    pages = with_conflicting_columns(
        documents(spark, [(None, "<b>a")]), "html"
    ).withColumn("text", extract_visible_text("text"))
    assert "Exchange" not in get_physical_plan(pages) and pages.collect() == [
        (None, "a", "clash")
    ]
