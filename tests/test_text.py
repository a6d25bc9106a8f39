"""Markup cleaning, chunk counts and BM25 scores on small made-up texts."""

import math

import pytest

from irisvec.functions.text import clean_wikitext
from irisvec.operators import text as tx


def test_clean_wikitext(spark):
    # made-up wiki markup for the test
    raw = (
        "{{Infobox|a={{nested|b}}}}\n'''Bold''' and ''it'' [[Link|label]] [[Plain]] <!-- note -->"
        "<ref>cite</ref>\n== Head ==\n[[File:x.jpg|thumb|cap [[inner]]]] [[Category:Z]] &amp;lt; &quot;q&quot; {| t |}  end"
    )
    got = spark.createDataFrame([(raw,)], "t string").select(clean_wikitext("t").alias("c")).collect()[0].c
    assert got == 'Bold and it label Plain Head &lt; "q" end'


@pytest.mark.parametrize("n,chunks", [(1, 1), (200, 1), (201, 2), (350, 2), (351, 3), (500, 3), (501, 4)])
def test_chunk_counts(spark, n, chunks):
    text = " ".join(f"w{i}" for i in range(n))
    arts = spark.createDataFrame([(7, text)], "article_id long, text string")
    rows = tx.chunk_text(arts).orderBy("chunk_no").collect()
    assert len(rows) == chunks
    assert rows[0].passage_id == 700000
    for r in rows:
        first = int(r.text.split(" ")[0][1:])
        assert first == 150 * r.chunk_no and r.n_words == min(200, n - first)
    assert rows[-1].text.endswith(f"w{n - 1}")


def test_extract_pages(spark):
    # made-up pages for the test
    page = (
        "<html><head><title>A &amp; B</title><script>var t='</p>'; track();</script><style>p{}</style></head>"
        "<body><nav><a href='/x'>menu</a></nav><!-- ad --><article><h1>Head</h1><p>One &lt;two&gt;<br>"
        "<img src='/i/a.png' alt=''> three</p><aside>side</aside></article><footer>foot</footer></body></html>"
    )
    no_article = "<html><body><p>Only body text</p><script>x()</script></body></html>"
    rows = [(1, "u1", page), (2, "u2", page), (3, "u3", no_article), (4, "u4", "<html><body><script>x()</script></body></html>")]
    out = {r.page_id: r for r in tx.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert set(out) == {1, 3}
    assert out[1].title == "A & B" and out[1].text == "Head One <two> three" and out[1].images == ["/i/a.png"]
    assert out[3].text == "Only body text"
