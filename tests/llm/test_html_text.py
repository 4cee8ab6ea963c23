"""Tests for HTML text extraction. The pages are synthetic, and many are deliberately malformed."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from polypin.llm import jobs
from polypin.llm.html_text import extract_text
from polypin.llm.kernels.html_layout import render
from polypin.llm.kernels.html_style import apply_style_sheets
from polypin.llm.kernels.html_tree import parse
from tests.llm import corpus
from tests.support.compare import rows
from tests.support.frames import frame

PAGES = {
    "<h1>Head</h1>one <b> two</b>\n three<p>four<p>five": "Head\n\none two three\n\nfour\n\nfive",
    "<div>a</div><div>b<br>c<br><br>d</div>": "a\nb\nc\n\nd",
    "<p><b>a<br><p>b</b>c</p>": "a\n\nbc",
    "<b>a<div>b</b>c</div>d": "a\nbc\nd",
    "<ul><li>a<li>b<br>c<ol start=9><li>d<li>e</ol><li>f": "* a\n* b\n  c\n  9. d\n  10. e\n* f",
    "<dl><dt>term<dd>meaning</dl><blockquote>said</blockquote>": "term\n  meaning\n\n  said",
    "<pre>\n a  b\n\n  c</pre>d": " a  b\n\n  c\n\nd",
    "<pre>a\n<b>\nb</b></pre>": "a\n\nb",
    "<table><tr><th>name<th>n<tr><td>x<td>100</table>": "name  n\nx     100",
    "<table><td colspan=2>wide cell<td>c<tr><td>a<td>b<td>c</table>": "wide cell  c\na  b       c",
    "<table><td rowspan=2>aa<td>b<tr><td>c</table>": "aa  b\n    c",
    "<table><caption>t</caption><td>a<br>bb<td>c</td>stray</table>": "t\nstray\na   c\nbb",
    "<table><td>漢字<td>a<tr><td>b<td><table><td>c<td>d</table></table>": "漢字  a\nb     c  d",
    "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c -->seen": "seen",
    "a<span hidden>b</span><i style='color: red; DISPLAY: none'>c</i><template>d</template>": "a",
    "<div style=visibility:hidden>a<i style=visibility:visible>b</i></div>": "b",
    "<details><summary>a</summary>b</details><details open>c</details><dialog>d": "a\nc",
    "<p hidden>a<p>b": "b",
    "<svg><title/><path/></svg>a": "a",
    "<a title='1 > 0'>a</a> &lt;&amp;&#233;&nbsp;1 < 2</td></div>": "a <&é 1 < 2",
    "a<img alt='cut short": "a",
}


def text_of(html):
    apply_style_sheets(document := parse(html))
    return "\n".join(render(document.children))


@pytest.mark.parametrize("html", PAGES)
def test_layout(html):
    assert text_of(html) == PAGES[html]


STYLED_HTML = "<body class=js><i id=top class='x y'>a <b class=x>b <u>c</u></b></i> <u class=m:z>d</u>"
STYLESHEET_CASES = {
    "U { color: red; DISPLAY: none }": "a b",
    "#top, .other {display:none}": "d",
    "b.x{display:none} .y.other{display:none}": "a d",
    "i u{display:none}": "a b d",
    "i > u{display:none} html>body>u{display:none}": "a b c",
    ".js .m\\:z{display:none": "a b c",
    "#top{display:inline} .x{display:none}": "a d",
    ".x{display:none} .y{display:inline}": "a d",
    "i{display:none !important} #top{display:inline}": "d",
    "i{visibility:hidden} i u{visibility:visible}": "c d",
    "b{display:block}": "a\nb c\nd",
    "@import 'a{'; /* u{display:none} */ b{content:'}'; display:none}": "a d",
    "@media screen{b{display:none}} @media print{u{display:none} b{display:inline}}": "a d",
    "@media (max-width:9em){b{display:none}} u:last-child, [id], i + u{display:none}": "a b c d",
    "b{display:none} @media (min-width:9em){b{display:inline}}": "a b c d",
    "b{display:none} b:not(.y, .z){display:inline}": "a b c d",
    "b{display:none} i:hover b, b::after{display:block}": "a d",
    "html, body{display:none}": "a b c d",
}


@pytest.mark.parametrize("sheet", STYLESHEET_CASES)
def test_stylesheets(sheet):
    assert text_of(f"<style>{sheet}</style>{STYLED_HTML}") == STYLESHEET_CASES[sheet]


def test_stylesheet_scope_and_precedence():
    hide_rule = "b{display:none}</style>"
    assert text_of(f"<b>a</b><b style='display:inline'>b</b><style>{hide_rule}") == "b"
    assert (
        text_of(
            f"<style media=print>{hide_rule}<template><style>{hide_rule}</template><b>a"
        )
        == "a"
    )
    assert (
        text_of("<style>li{display:inline}</style><ul><li>a</li><li>b</li></ul>")
        == "a b"
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(
    st.lists(st.sampled_from([*"{}{}()[],;:>+*.#@\\'/ b", "display:block", "@media"]))
)
def test_stylesheet_without_hiding_rules_preserves_words(tokens):
    sheet = "".join(tokens) + "{display:block}"
    assert text_of(f"<style>{sheet}</style>{STYLED_HTML}").split() == [*"abcd"]


TAGS = "p div b a li ul ol table tr td th tbody caption h1 h2 pre br dd select option".split()


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(
    st.lists(
        st.tuples(st.sampled_from(["<", "</"]), st.sampled_from(TAGS)), max_size=40
    )
)
def test_arbitrary_tag_order_does_not_drop_or_duplicate_words(tags):
    html = "".join(f"{prefix}{tag}> w{i} " for i, (prefix, tag) in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)", text_of(html)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "piece", ["<div>x", "<table><td>x", "<ul><li>x", "x<", "x&#" + "9" * 5000]
)
def test_deeply_nested_and_long_pages_preserve_text(piece):
    assert text_of((piece + " ") * 1500).count("x") == 1500


def test_extract_text_handles_edge_case_rows(spark):
    pages = [
        (1, None),
        (1, ""),
        (None, "\ufeff<title> A &amp;\nB</title>\0c"),
        (2, "d"),
        (2, "d"),
    ]
    result = extract_text(frame(spark, "page_id int, html string", pages)).drop("html")
    expected = [
        (1, None, ""),
        (1, None, ""),
        (None, "A & B", "c"),
        (2, None, "d"),
        (2, None, "d"),
    ]
    corpus.assert_rows(result, expected)


def test_page_texts_preserves_words_between_tags(spark):
    texts = {
        page_id: text
        for page_id, _, text in rows(jobs.page_texts(spark, corpus.sample_database()))
    }
    for page_id, html in corpus.table("pages", "page_id", "html"):
        stripped = re.sub(
            r"<head>.*?</head>|<[^>]*>|&#?\w+;", " ", html, flags=re.DOTALL
        )
        assert re.findall(r"\w+", texts[page_id]) == re.findall(r"\w+", stripped)
