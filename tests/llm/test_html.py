"""Test HTML rendering against hand-written output. Pages are synthetic, some deliberately malformed."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide.llm.html_text import extract_text, render
from tagtide.llm.queries import page_texts
from tests.support import plan_text, rows_of, make_df, read_input_rows

SPACING_CASES = {
    "<h1>Title</h1><p>one\n  two<p>three": "Title\n\none two\n\nthree",
    "<div>a</div><div><div>b</div></div>c": "a\nb\nc",
    "in<b>line</b> <i> words </i>!": "inline words !",
    "<br>a<br>b<br><br>c</br>d<br>": "a\nb\n\nc\nd",
    "a</p>b": "a\n\nb",
    "<pre>\n  x  y\n\n z</pre>after": "  x  y\n\n z\n\nafter",
    "<blockquote>a<p>b</blockquote>c": "  a\n\n  b\n\nc",
    "<span style='display: block'>a</span><div style='DISPLAY:inline'>b</div>c": "a\nbc",
    "1 < 2 &amp;&lt;b&gt; &copy &#x41;&#0000000066;&nbsp;c": "1 < 2 &<b> © AB c",
    "<a title='x > y' href=/a>link</a><b <cut": "link",
}
VISIBILITY_CASES = {
    "<!DOCTYPE html><head><title>t</title><style>p{}</style><body>a": "a",
    "<SCRIPT>var t = '</p><p>no';</script >a<!-- <p>no -->b<!-- no": "ab",
    "<p hidden>no<p>yes": "yes",
    "<ul><li style='color: red; display : none'>no<li>yes</ul>": "- yes",
    "<div style='visibility:hidden'>no<b style='visibility:visible'>yes</b></div>": "yes",
    "<details><summary>yes</summary>no</details><details open>too</details>": "yes\ntoo",
    "<dialog>no</dialog><template><p>no</template><noscript>no</noscript>yes": "yes",
    "<svg><title/><desc>no</desc><text>yes</text></svg>": "yes",
    "<b><p hidden>no</b>still no</p>yes": "yes",
    "<nav>menu</nav><footer aria-hidden=true>foot</footer>": "menu\nfoot",
}
LIST_CASES = {
    "x<ul><li>a<li>b<ul><li>c</ul><li>d</ul>y": "x\n\n- a\n- b\n  - c\n- d\n\ny",
    "<ol start=9><li>a<br>b<li hidden>c<li>d<li value=3>e</ol>": "9. a\n   b\n10. d\n3. e",
    "<ul><li><ol><li>a<li>b</ol><li></ul>c": "- 1. a\n  2. b\n\nc",
    "<ol type=a start=26><li>x<li>y<li value=0>z</ol>": "z. x\naa. y\n0. z",
    "<ol type=I start=1994><li>x<li style='list-style:lower-roman'>y": "MCMXCIV. x\nmcmxcv. y",
    "<ol reversed><li>a<li>b</ol><li>stray": "2. a\n1. b\n\n- stray",
    "<ul style='list-style: inside none'><li>a<ul style='list-style: inside'><li>b": "a\n- b",
    "<dl><dt>term<dd>meaning<dt>next</dl>": "term\n  meaning\nnext",
}
TABLE_CASES = {
    "<table><tr><th>name<th>n<tr><td>a<td>100<tr><td><td>7</table>": "name  n\na     100\n      7",
    "<table><td>a<br>bb<td>c<tr><td>日本<td>d</table>": "a     c\nbb\n日本  d",
    "<table><td colspan=2>wide cell<td>x<tr><td>a<td>b<td>c</table>": "wide cell  x\na  b       c",
    "<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d</table>": "a  b\n   c\nd",
    "<table><tr><td>a</td>stray<tr hidden><td>no<caption>cap</table>": "stray\ncap\na",
    "<table><tr><td><table><td>a<td>b</table><td>c<tr><td>d<td>e</table>": "a  b  c\nd     e",
    "<td>no</td> <tr>table": "no table",
}
CASES = SPACING_CASES | VISIBILITY_CASES | LIST_CASES | TABLE_CASES

STYLED_HTML = "<b class='x y' id=one>1</b> <i class=x>2</i> <u>3</u>"
STYLESHEET_CASES = {
    ".x { color: red; DISPLAY: none }": "3",
    "@import 'more.css'; i.x, U {visibility:hidden} /* b {display:none} */": "1",
    "#one {display:inline} .x {display:none}": "1 3",
    ".x {display:none} .y {display:inline}": "1 3",
    ".x {display:none !important} #one {display:inline}": "3",
    "i {display:block}": "1\n2\n3",
    ".X {display:none} html, body {display:none}": "1 2 3",
    "@media print { .x {display:none} } u {display:none}": "1 2",
    ".x {display:none} @media (min-width: 9px) { .y {display:inline} }": "1 3",
    ".x {display:none} body > .y:not(.z) {display:inline}": "1 3",
    "}} .x {{ display:none": "1 2 3",
}


@pytest.mark.parametrize("html", CASES)
def test_layout(html):
    assert render(html) == CASES[html]


@pytest.mark.parametrize("sheet", STYLESHEET_CASES)
def test_stylesheets_only_remove_unambiguously_hidden_elements(sheet):
    assert render(f"<style>{sheet}</style>{STYLED_HTML}") == STYLESHEET_CASES[sheet]
    assert render(f"{STYLED_HTML}<style>{sheet}") == STYLESHEET_CASES[sheet]
    assert render(f"<style media=print>{sheet}</style>{STYLED_HTML}") == "1 2 3"
    assert (
        render(f"<template><style>{sheet}</style></template>{STYLED_HTML}") == "1 2 3"
    )


def test_inline_styles_override_all_but_important_rules():
    sheet = "<style>#a {display:none} #b {display:none!important}</style>"
    assert (
        render(f"{sheet}<p id=a style=display:block>a<p id=b style=display:block>b")
        == "a"
    )


@pytest.mark.parametrize(
    "unit", [".a{display:block}", "{", "/*", "[(", "</style\xa0><b>"]
)
def test_adversarial_stylesheets_do_not_drop_text(unit):
    html = f"<style>{unit * 20_000}{{display:block}}</style>" + "<p class=a>x" * 20_000
    assert render(html).count("x") == 20_000


TAGS = "a b blockquote br caption dd div h1 li ol option p pre table tbody td tr ul".split()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["<", "</"]), st.sampled_from(TAGS), st.booleans())
    )
)
def test_malformed_html_does_not_drop_or_duplicate_visible_words(tag_specs):
    html = "".join(
        f"{prefix}{tag}>{f' w{i} ' * has_word}"
        for i, (prefix, tag, has_word) in enumerate(tag_specs)
    )
    assert sorted(re.findall(r"w\d+", render(html))) == sorted(
        re.findall(r"w\d+", html)
    )


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<b></i>x",
        "<ul><li>x",
        "<td>x<br>",
        "<tr><td rowspan=99 colspan=999>x",
        "x< ",
    ],
)
def test_adversarial_pages_preserve_text_with_bounded_output_size(unit):
    html = "<table>" * ("<t" in unit) + unit * 20_000
    text = render(html)
    assert text.count("x") == 20_000 and len(text) < 10 * len(html)


def test_handles_oversized_numbers():
    digits = "9" * 10_000
    assert render(f"&#{digits};<ol start={digits}><li>a") == "�\n\n999999999. a"


def test_page_texts_strips_markup_and_preserves_paragraphs(spark, sample_dir):
    texts = {row.page_id: row.text for row in page_texts(spark, sample_dir).collect()}
    pages = read_input_rows(sample_dir, "pages")
    assert len(texts) == len(pages)
    for page in pages:
        text = texts[page["page_id"]]
        assert not re.search(r"</?p>|track\(|margin:|<!--", text)
        for paragraph in re.findall(r"<p>([^<&]+)</p>", page["html"]):
            assert " ".join(paragraph.split()) in text


def test_renders_edge_case_and_duplicate_rows_without_shuffle(spark):
    rows = [
        (None, None, 1),
        (1, "", 1),
        (2, "<p>a", 1),
        (2, "<p>a", 1),
        (3, "<script>", 1),
    ]
    result_df = extract_text(
        make_df(spark, "page_id bigint, html string, text int", rows)
    )
    assert [row[2] for row in rows_of(result_df)] == ["", "", "a", "a", ""]
    assert "Exchange" not in plan_text(result_df)
