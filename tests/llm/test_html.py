"""HTML text extraction tests. All markup is synthetic, and much of it is deliberately malformed."""

from __future__ import annotations

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df
from tests.support import bag, get_executed_plan, collect_as_dicts
from yardbook.llm import queries
from yardbook.llm.html_text import extract_text, render

BLOCK_CASES = {
    "<h1>A</h1><p>b  c\n d<p>e<div>f</div><div>g</div>": "A\n\nb c d\n\ne\n\nf\ng",
    "a<b>b</b> <i> c</i>d": "ab cd",
    "a<br>b<br><br>c<br><p>d</br>e": "a\nb\n\nc\n\nd\ne",
    "a</p>b<hr>c</div>d": "a\n\nb\n\ncd",
    "x<pre>\n  a\n\n   <b>b</b>\n</pre>c": "x\n\n  a\n\n   b\n\nc",
    "<blockquote>a<br>b</blockquote><dl><dt>c<dd>d<dt>e</dl>": "  a\n  b\n\nc\n  d\ne",
    "a &amp; b &lt;p&gt; &copy &#x41;&nbsp;&nbsp;1 < 2 &bogus;": "a & b <p> © A  1 < 2 &bogus;",
    "&#" + "9" * 5000 + ";": "�",
    '<a title="x > y" href=/a/>b</a><a href="cut': "b",
}
VISIBILITY_CASES = {
    "<!DOCTYPE html><head><title>t</title><script>x='</p><p>'</script><style>p{}</style>a<!-- <p>b -->c<!-- d": "ac",
    "a<span hidden>b</span><i style='color:red; DISPLAY : none'>c</i><template><p>d</template>e": "ae",
    "<p hidden>a<p>b<ul><li hidden>c<li>d</ul>": "b\n\n* d",
    "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b></div>": "b",
    "<style>.x,#y{display:none} @media print{p{display:none}}</style><p class='w x'>a<p id=y>b<p>c": "c",
    "<style>.x{display:none} #y{display:inline}</style><div class=x id=y>a</div>b": "ab",
    "<dialog>a</dialog><dialog open>b</dialog><noscript>c</noscript><svg><title/><path/></svg>d": "b\nd",
    "<b hidden><p>a</b></p>b": "b",
    "<style>.x{display:none !important} .x,#y{display:block}</style><p class=x id=y style='display:block'>a<p>b": "b",
    "<style>p#y{display:none} #y{display:block}</style><p id=y>a</p><div id=y>b</div>": "b",
    "<i style='display:none!important;display:inline'>a</i><i style='display:none;display:inline'>b</i>": "b",
    "a<input type=Submit value=Go><input type=hidden value=x><input type=password value=y>b": "a Go b",
}
SELECTOR_CASES = {
    "<style>.tab.on{display:block} .tab{display:none}</style><p class=tab>a<p class='on tab'>b<p class=on>c": "b\n\nc",
    "<style>p{display:none} #main P{display:block}</style><p>a</p><div id=main><div><p>b</div></div><p>c": "b",
    "<style>.x > b, .y>*{display:none}</style><i class=x><b>a</b><u><b>b</b></u></i><i class=y>c<u>d</u></i>": "bc",
    "<style>.x .x{display:none}</style><div class=x>a<div class=x>b</div></div><div class=x>c</div>": "a\nc",
    "<style>#x{display:inline} i.a.b.c{display:none} .a{display:inline}</style><i id=x class='a b c'>a</i>": "a",
    "<style>p:hover, p + p, :is(h1, p, h2) b, [title='x, p, y']{display:none}</style><p>a<p>b": "a\n\nb",
    "<style><!-- @media screen{i{display:none} @media print{b{display:none}}} --></style><i>a</i><b>b</b>": "b",
    "<style>table > tbody td.n{text-align:right}</style><table><td class=n>1<tr><td>100</table>": "  1\n100",
}
LIST_CASES = {
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li><p>f</ul>g": "* a\n* b\n  9. c\n     d\n  10. e\n\n* f\n\ng",
    "<ol reversed><li>a<li><li value=7>b</ol>": "3. a\n7. b",
    "<ul><li><ul><li>a</ul></ul><ul><li></ul>b": "* * a\n\nb",
    "<ol type=a start=26><li>a<li>b<li value=0>c</ol>": "z. a\naa. b\n0. c",
    "<ol type=I start=4><li>a<li value=1994>b<li value=4000>c</ol>": "IV. a\nMCMXCIV. b\n4000. c",
    "<ul style='list-style:none'><li>a<li style='list-style-type:upper-latin'>b</ul>": "a\nB. b",
}
TABLE_CASES = {
    "<table><caption>T<tr><th>name<th>n<tr><td>a<td align=right>1<tr><td>日本語<td>100</table>": (
        "T\nname    n\na         1\n日本語  100"
    ),
    "<table><td rowspan=2>a<td>b<td>c<tr><td colspan=2>d e<tr><td>long<td><td>f": "a     b  c\n      d e\nlong     f",
    "<table><tr><td>a<br>bb<td>c<td><table><td>d<td>e<tr><td>ff<td>g</table></table>": "a   c  d   e\nbb     ff  g",
    "<table>stray<tfoot><td>z<tbody><tr hidden><td>b<tr><td hidden>c<td>a</table><td>d": "stray\n\na\nz\n\nd",
    "<ul><li><table><td>a<td>b<tr><td>c<td>d</table></ul>": "* a  b\n  c  d",
}
TAGS = "p div b a ul ol li dl dd h1 h2 pre br table caption thead tr td th select option button svg".split()


@pytest.mark.parametrize(
    "cases",
    [BLOCK_CASES, VISIBILITY_CASES, SELECTOR_CASES, LIST_CASES, TABLE_CASES],
    ids=["blocks", "hidden", "selectors", "lists", "tables"],
)
def test_renders_expected_text(cases):
    assert [render(markup) for markup in cases] == list(cases.values())


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["<", "<", "</"]), st.sampled_from(TAGS), st.booleans()
        ),
        max_size=60,
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(tag_specs):
    markup = "".join(
        f"{prefix}{tag}>" + f" w{i} " * has_word
        for i, (prefix, tag, has_word) in enumerate(tag_specs)
    )
    assert sorted(re.findall(r"w\d+", render(markup))) == sorted(
        re.findall(r"w\d+", markup)
    )


@pytest.mark.parametrize("opening", ["<div><b>", "<ul><li>", "<table><td>"])
def test_deep_nesting_preserves_text_with_bounded_output_size(opening):
    depth = 20_000
    text = render(f"{opening}x" * depth)
    assert text.count("x") == depth and len(text) < 50 * depth


def test_large_stylesheet_hides_only_matching_elements_in_deep_tree():
    stylesheet = "".join(f".menu{i} div > b{{display:none}}" for i in range(5_000))
    text = render(
        f"<style>{stylesheet}</style>"
        + "<div><b>x</b>" * 10_000
        + "<p class=menu7><b>y</b></p>"
    )
    assert (text.count("x"), text.count("y")) == (10_000, 1)
    assert (
        render(
            f"<style>{stylesheet}</style><nav class=menu7>"
            + "<div><b>x</b>" * 10_000
            + "y"
        )
        == "y"
    )


def test_one_long_cell_does_not_pad_every_row():
    text = render("<table><td>" + "x" * 100_000 + "<td>y" + "<tr><td>a<td>b" * 1_000)
    assert text.count("x") == 100_000 and len(text) < 200_000


def test_extracts_text_from_edge_case_rows_without_shuffle(spark):
    rows = [(1, None), (2, ""), (None, "<p>a"), (3, "<p>b"), (3, "<p>b")]
    pages_df = create_documents_df(spark, rows).selectExpr("*", "text AS html")
    extracted_df = extract_text(pages_df)
    assert extracted_df.columns == pages_df.columns
    assert bag(extracted_df, "doc_id", "text") == bag(
        [(1, ""), (2, ""), (None, "a"), (3, "b"), (3, "b")]
    )
    plan = get_executed_plan(extracted_df.filter("text != ''"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert extract_text(pages_df.filter("false")).count() == 0


def test_preserves_visible_characters_in_sample_pages(spark, sample_dir):
    def strip_formatting(text: str) -> str:
        return re.sub(r"[\s*]", "", text)

    texts = {
        row["page_id"]: row["text"]
        for row in collect_as_dicts(queries.page_texts(spark, sample_dir))
    }
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        body = re.sub(
            r"(?s)<head>.*?(</head>|\Z)|<!--.*?(-->|\Z)|<[a-zA-Z/!][^>]*(>|\Z)",
            "",
            page["html"],
        )
        assert strip_formatting(texts[page["page_id"]]) == strip_formatting(
            html.unescape(body)
        )
