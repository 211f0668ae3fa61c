"""Extraction of title, text and hrefs, compared with the standard library's HTML parser."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sievecraft.functions import html as H
from sievecraft.operators.links import href_array
from sievecraft.operators.pages import with_markup, with_raw_text, with_title

# Small pages made up for the tests, each with one awkward construct.
CASES = [
    ("<title> T </title><script>x</script><p>a</p><p>b</p>", "T", " T ab", []),
    ("<html><body><p>no title</p></body></html>", "", "no title", []),
    ("<title></title><p>x</p>", "", "x", []),
    ('<script>var s = "</p><a href=\'/trap\'>x</a>";</script><p>after</p>', "", "after", []),
    ("<!-- <a href='/c'>c</a> --><p>k</p>", "", "k", []),
    ('<a href="/x" title="a > b">go</a>', "", "go", ["/x"]),
    ("<A HREF='/y?a=1&amp;b=2'>y</A><a href=z>z</a><a href=''>e</a><a>n</a>", "", "yzen", ["/y?a=1&b=2", "z"]),
    ("<p>caf&eacute; &amp &#233;t&#xE9; &hellip;&nbsp;x</p>", "", "café & été …\xa0x", []),
    ("<TITLE>Up &amp; Down</TITLE><p>t", "Up & Down", "Up & Downt", []),
    ("<!DOCTYPE html>\n<html lang=en>\n<head><title>A</title></head>\n<body>b</body></html>\n", "A", "A\nb\n", []),
    ("<style>p > a { x: 1 }</style><p>s</p><a href=\"/a\"></a><a href=\"/a\">dup</a>", "", "sdup", ["/a"]),
    ("<p>x</p><div", "", "x", []),
    ("a < b and c > d", "", "a < b and c > d", []),
    ('<meta content="<title>fake</title>"><title>real</title>', "real", "real", []),
    ("<textarea><title>fake</title></textarea><title>real</title>", "real", "<title>fake</title>real", []),
    ('<meta content="<title>fake</title>">x', "", "x", []),
    ('<iframe><a href="/x">y</a></iframe><a href="/z">z</a>', "", '<a href="/x">y</a>z', ["/z"]),
    ("<xmp>a &amp; <b>b</b> &lt;</xmp> &amp; <noembed>&copy;</noembed>&copy;", "", "a &amp; <b>b</b> &lt; & &copy;©", []),
]


@pytest.mark.parametrize("html, title, text, hrefs", CASES)
def test_edge_cases(spark, html, title, text, hrefs):
    df = spark.createDataFrame([("https://h.example/p", html)], "url string, html string")
    df = with_raw_text(with_title(with_markup(df))).withColumn("hrefs", F.array_sort(href_array(F.col("_elements"))))
    r = df.collect()[0]
    assert (r.title, r.raw_text, list(r.hrefs)) == (title, text, sorted(hrefs))


def test_pdf_urls_give_empty_text(spark):
    df = spark.createDataFrame([("https://eos.example/x.PDF", "<title>T</title>body")], "url string, html string")
    r = with_raw_text(with_title(with_markup(df))).collect()[0]
    assert (r.title, r.raw_text) == ("", "")


def _bodies(spark, base_dir):
    rows = spark.read.parquet(f"{base_dir}/page_fetches.parquet").where("html is not null").collect()
    return {r.fetch_id: r for r in rows}


@pytest.mark.parametrize("html, text, title, hrefs", [
    ('<p title="<!--">one</p><p>two</p>', "onetwo", None, []),
    ('<p title="<script>">one</p><p>two</p>', "onetwo", None, []),
    ("<div data-x=\"<a href='/trap'>\"><a href='/real'>x</a></div>", "x", None, ["/real"]),
    ("<title>a<!-- b -->c</title>d", "a<!-- b -->cd", "a<!-- b -->c", []),
    ("<textarea><b>x</b></textarea>y<!-- <a href='/no'> -->", "<b>x</b>y", None, []),
])
def test_markup_in_attributes_and_titles_is_text(spark, html, text, title, hrefs):
    seen = H.visible_markup(F.col("h"))
    row = spark.createDataFrame([(html,)], "h string").select(
        H.raw_text_markup(seen).alias("text"), H.title_markup(H.elements_of(seen)).alias("title"), H.anchor_hrefs_markup(H.elements_of(seen)).alias("hrefs")
    ).first()
    assert (row.text, row.title, row.hrefs) == (text, title, hrefs)


def test_long_texts_are_decoded_without_copies_of_the_batch():
    texts = pa.array(["x" * 100_000] * 300 + ["a &amp; b", None, "&lt;"])
    tracemalloc.start()
    decoded = H.decode_text.func(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert decoded.to_pylist()[-3:] == ["a & b", None, "<"] and decoded[0] == texts[0]
    assert peak < 1_000_000  # the batch has 30 MB
