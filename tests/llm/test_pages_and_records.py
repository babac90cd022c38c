"""Page texts, token totals and revisits on small made-up rows."""

import re
from collections import Counter

from tokenizers import Tokenizer

import pytest

from grovecart.llm import html_text, revisits
from grovecart.llm.components import components
from grovecart.llm.token_rollup import TokenLedger, corpus_token_totals, with_token_counts
from grovecart.llm.tokens import tokenizer_path

PAGE = """<html><head><title>x</title></head><body><h1>Head  line</h1>one <b>two</b>three<p>para<p>next<br>line
<div hidden>no</div><ul><li>a<li>b<ol start=3><li>x<li>y</ol><li>c</ul><table><tr><th>Name<th>Qty<tr><td>apple<td>3
<tr><td>fig<br>dried<td>12</table>tail<pre>  x\n    y</pre><p style='display:none'>no<p>end &amp; done"""
SHOWN = """Head line

one twothree

para

next
line

- a
- b
  3. x
  4. y
- c

Name   Qty
apple  3
fig    12
dried

tail

  x
    y

end & done"""


def test_page_layout():
    assert html_text.visible_text(PAGE) == SHOWN


def test_a_head_ends_where_the_page_begins():
    head = "<html><head><title>x</title><noscript><img src=y></noscript><style>z</style>\n"
    for body in ("<body><p>text</body></html>", "<p>text", "<img src=a>text", "text", "</head><body>text"):
        assert html_text.visible_text(head + body) == "text"


def test_white_space_between_elements_of_a_pre_is_kept():
    code = "<p>a<pre>\n<span>def</span> <span>f</span>\n\n  <span>x</span>\n<b>y</b>\n</pre><p>b"
    assert html_text.visible_text(code) == "a\n\ndef f\n\n  x\ny\n\nb"
    assert html_text.visible_text("<pre><span>def</span> <span>f</span>\n<span>x</span></pre>") == "def f\nx"


def test_formulas_and_labels_of_drawings_are_shown():
    formula = "<p>so <math><semantics><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></semantics></math> holds"
    drawing = "<svg><title>t</title><desc>d</desc><defs><text>no</text></defs><path d='M0'/><text>Jan</text><text>Feb</text></svg>"
    assert html_text.visible_text(formula) == "so x=2 holds"
    assert html_text.visible_text(f"<p>Sales {drawing} end") == "Sales\nJan\nFeb\nend"


def test_odd_pages_do_not_fail(spark):
    pages = [(1, None), (2, ""), (3, "<td>x"), (4, "</p></table>"), (5, "<li>" * 3000 + "z"), (6, "<script>"), (7, "<b>x" * 20000)]
    found = html_text.extract(spark.createDataFrame([(k, h, 1) for k, h in pages], "page_id int, html string, text int"))
    texts = {r.page_id: r.text for r in found.collect()}
    assert [texts[k] for k in (1, 2, 3, 4, 6)] == ["", "", "x", "", ""]
    assert texts[5].endswith("- z") and texts[7] == "x" * 20000


def test_token_totals_follow_changes_and_ignore_repeats(spark, scratch):
    ledger = TokenLedger(spark, scratch)
    assert ledger.totals().count() == 0
    schema = "change string, source string, lang string, tokenizer string, tokens bigint, old_tokens bigint"
    first = spark.createDataFrame([("insert", "a", "en", "v1", 10, None), ("insert", "a", "en", "v1", 5, None), ("insert", None, "de", "v1", None, None)], schema)
    second = spark.createDataFrame([("delete", "a", "en", "v1", 5, None), ("revise", "a", "en", "v1", 12, 10), ("delete", None, "de", "v1", None, None)], schema)
    assert ledger.commit("1", first) and ledger.commit("2", second)
    assert not ledger.commit("1", first)
    assert [tuple(r) for r in ledger.totals().collect()] == [("a", "en", "v1", 1, 12)]


def test_corpus_totals_count_the_revised_texts(spark, scratch):
    texts = ["One two ----- three", "four!!!!! five", "bad ,,,, words", None, "six... seven"]  # made up, junk marks included
    docs = spark.createDataFrame([(k, t, "s", "en") for k, t in enumerate(texts)], "doc_id bigint, text string, source string, lang string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(2, 1), (0, 0)], "doc_id bigint, toxic int").write.parquet(f"{scratch}/labels.parquet")
    tokenizer, expected = Tokenizer.from_file(tokenizer_path()), Counter()
    for text in (t or "" for k, t in enumerate(texts) if k != 2):
        expected.update(docs=1, tokens=len(tokenizer.encode(re.sub(r"([^\w\s])\1\1+", r"\1", text), add_special_tokens=False).ids))
    totals = corpus_token_totals(spark, scratch)
    assert totals.where("tokenizer = 'byte_bpe_50k.json'").count() == 1
    assert [(r.docs, r.tokens) for r in totals.where("tokenizer = 'word_bpe_49k.json'").collect()] == [(expected["docs"], expected["tokens"])]


def test_token_counts_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, "a", None), (2, "", "a", "en"), (3, "One two, three", None, "en")], "doc_id int, text string, source string, lang string")
    assert {r.doc_id: r.tokens for r in with_token_counts(docs, tokenizer_path()).collect()} == {1: 0, 2: 0, 3: 4}


def test_revisits_take_the_latest_earlier_response(spark):
    day = "2026-03-0{} 10:00:00".format
    url = "https://www.Example.org/a/?utm_source=x#top"
    data = [
        (1, "response", url, day(1), 200, {"etag": '"a"', "server": "s", "date": "1"}),
        (2, "response", "http://example.org/a", day(3), 200, {"etag": '"b"', "date": "3", "last-modified": "m"}),
        (3, "response", url, day(4), 500, {"etag": '"c"'}),
        (10, "revisit", "http://example.org/a/", day(2), 304, {"etag": 'W/"a"', "date": "2", "server": "other"}),
        (11, "revisit", url, day(3), 304, {"etag": '"a"'}),
        (12, "revisit", url, day(6), 304, {"last-modified": "m"}),
        (13, "revisit", url, day(6), 304, {"etag": '"a"'}),
        (14, "revisit", url, day(7), 304, None),
        (15, "revisit", None, day(7), 304, {"etag": '"a"'}),
        (16, "revisit", "http://example.org/b", None, 304, {}),
    ]
    records = spark.createDataFrame(data, "record_id int, type string, url string, captured_at string, status int, headers map<string,string>")
    found = {r.record_id: r for r in revisits.resolve(records).collect()}
    assert {k: (r.outcome, r.refers_to) for k, r in found.items()} == {
        10: ("resolved", 1), 11: ("resolved", 1), 12: ("resolved", 2), 13: ("changed", None),
        14: ("unvalidated", None), 15: ("missing", None), 16: ("missing", None),
    }
    assert found[10].headers == {"etag": 'W/"a"', "server": "s", "date": "2"}
    assert revisits.resolve(records.limit(0)).count() == 0


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 150)] + [(200, 201), (201, 202), (202, 200), (202, 200), (300, 300)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    expected = {k: 0 for k in range(41)} | {k: 100 for k in range(100, 150)} | {k: 200 for k in (200, 201, 202)}
    assert found == expected


def test_cells_stand_under_their_column_whatever_spans_above():
    table = (
        "<table><tr><th rowspan=2>City<th colspan=2>Sales<th>Note<tr><td>May<td>June<td>x"
        "<tr><td>Rome<td>10<td>20<td>y<tr><td colspan=3>Total<td>z</table>"
    )
    assert html_text.visible_text(table) == (
        "City   Sales        Note\n       May    June  x\nRome   10     20    y\nTotal               z"
    )


def test_visible_parts_of_invisible_elements_are_shown():
    page = "<div style='visibility: hidden'>a<p>b</p><p style='visibility:visible'>c <b>d</b></p>e</div>f"
    assert html_text.visible_text(page) == "c d\n\nf"
    assert html_text.visible_text("<div style='display:none'>a<p style='display:block;visibility:visible'>b</p></div>c") == "c"


@pytest.mark.parametrize(
    "page",
    [
        "<table><tr><td>" + "long " * 10_000 + "<td>x" + "<tr><td>a<td>b" * 3000 + "</table>",
        "<table><tr>" + "<td>x" * 1000 + "<td>" + "y<br>" * 1000 + "</table>",
        "<table>" + "<tr><td colspan=1000>a<td colspan=1000 rowspan=9>b" * 500 + "</table>",
        "<ul><li>a" * 2000,
    ],
)
def test_text_stays_in_proportion_to_the_page(page):
    text = html_text.visible_text(page)
    assert len(text) < 25 * len(page)
    shown = Counter(re.sub("<[^>]*>", " ", page).split())
    assert Counter(text.replace("- ", " ").split()) == shown
