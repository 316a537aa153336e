from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_root
from tracetick.llm.byte_bpe import encode_texts
from tracetick.llm.html_text import page_texts, visible_text
from tracetick.llm.packing import best_boundaries, length_batches, token_batches
from tracetick.llm.quality import fit_quality, quality_scores
from tracetick.llm.queries import quality_predictions, read_table


def test_boundaries_equal_brute_force():
    lengths, rows = np.array([1, 3, 4, 9, 10, 30]), np.array([5, 1, 7, 2, 2, 1])

    def padding(ends):
        return sum(n * (min(e for e in ends if e >= x) - x) for x, n in zip(lengths, rows))

    for k in range(1, 7):
        best = min(padding((*c, 30)) for c in combinations(lengths[:-1], k - 1))
        assert padding(best_boundaries(lengths, rows, lengths * rows, k)) == best


def test_batches_are_full_and_hold_every_row(odd_docs, no_docs, spark):
    docs = spark.range(3000).selectExpr("id + 100 as doc_id", "repeat('w ', int(id % 90)) as text", "'s' as source")
    docs = docs.unionByName(odd_docs, allowMissingColumns=True)
    rows = length_batches(docs, buckets=4, budget=1000).collect()
    assert len(rows) == docs.count()
    batches = defaultdict(list)
    for r in rows:
        assert r["length"] <= r["padded_length"] and r["length"] == len((r["text"] or "").split())
        batches[r["bucket"], r["batch"]].append(r)
    for (bucket, batch), members in batches.items():
        room = max(1, 1000 // max(1, members[0]["padded_length"]))
        assert sorted(r["place"] for r in members) == list(range(len(members)))
        assert len(members) == room or (bucket, batch + 1) not in batches
    assert length_batches(no_docs).count() == 0


def test_full_batches_keep_to_a_budget_of_tokens(spark, odd_docs):
    docs = spark.range(400).selectExpr("id + 100 as doc_id", "repeat('incomprehensibilities,', int(id % 20)) as text")
    n_tokens = {r["doc_id"]: len(r["ids"]) for r in encode_texts(docs).collect()}
    batches = defaultdict(list)
    for r in token_batches(docs, buckets=4, budget=1000).collect():
        assert r["length"] == n_tokens[r["doc_id"]]
        batches[r["bucket"], r["batch"]].append(r["length"])
    assert len(batches) > 10 and all(sum(lengths) <= 1000 for lengths in batches.values())
    assert token_batches(odd_docs).count() == odd_docs.count()


def test_quality_on_held_out_rows(spark, odd_docs, no_docs):
    found = quality_predictions(spark, f"{data_root()}/sf0.1").join(read_table(spark, f"{data_root()}/sf0.1", "labels"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95
    docs, labels = (read_table(spark, f"{data_root()}/odd", t) for t in ("documents", "labels"))
    model = fit_quality(docs, labels, sample_rows=50)
    scores = [r["score"] for r in quality_scores(odd_docs, model).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
    untaught = fit_quality(no_docs, labels)
    assert {r["score"] for r in quality_scores(odd_docs, untaught).collect()} == {0.5}


def test_page_layout():
    page = """<head><title>no</title></head><h1>Top</h1><p>a <b>b</b>c<p>d&amp;e<br>f
    <ul><li>one<li>two<ol><li>x<li>y</ol></ul><table><tr><th>Name<th>Age<tr><td>Anna<td>5</table>
    <div style="display: none">no</div><p hidden>no</p><script>no()</script><pre>
 a  b
   c</pre>end"""
    expected = ["Top", "", "a bc", "", "d&e", "f", "", "- one", "- two", "  1. x", "  2. y", "", "Name  Age", "Anna  5", "", "", " a  b", "   c", "", "end"]
    assert visible_text(page).split("\n") == expected


def test_what_styles_hide():
    page = """<style>/* .a {display:none} */ @import "x"; .ad, #top.x { display: none } p.ad { display: block }
    @media print { .b { display: none } } li { visibility: hidden } li.c { visibility: visible !important }
    div > i { display: none } .late { display: none } .late { display: inline }</style>
    <style media="print">b { display: none }</style><!-- <style>b { display: none }</style> -->
    <div class="a">1</div><div class="big ad">no</div><div id="top" class="x">no</div><p class="ad">2</p><div class="b">3</div>
    <ul><li>no<li class="c" style="visibility: hidden">4<li>no <span style="visibility: visible">5</span></ul>
    <div style="visibility: hidden">no<p style="visibility: visible">6</p>no</div>
    <div style="display: none">no<p style="display: block; visibility: visible">no</p></div>
    <div class="ad" style="display: block">7</div><i>8</i> <b>9</b> <i class="late">10</i> <i class="end">no</i>
    <style>.end { display: none"""
    assert [line.strip("- ") for line in visible_text(page).split("\n") if line] == ["1", "2", "3", "4", "5", "6", "7", "8 9 10"]


def test_cells_of_nested_tables_stay_aligned():
    inner = "<table><tr><td>a<td>b<tr><td>long<td>c</table>"
    page = "<table><tr><td>" * 60 + inner + "</table>" * 60
    assert visible_text(page).split("\n") == ["a     b", "long  c"]


def test_pages_that_repeat_or_have_a_text_column(spark):
    pages = spark.createDataFrame([(1, "<p>a", "old"), (1, "<p>a", "old"), (None, "b", None)], "page_id long, html string, text string")
    assert sorted(r["text"] for r in page_texts(pages).collect()) == ["a", "a", "b"]
    assert page_texts(pages.where("false")).count() == 0


def test_broken_pages(spark):
    pages = [(1, None), (2, ""), (3, "<"), (4, "</p></table><td>x"), (5, "<div>" * 3000 + "deep"), (6, "<ul><li>" * 500 + "deep"), (7, "a<!-- b")]
    found = {r["page_id"]: r["text"] for r in page_texts(spark.createDataFrame(pages, "page_id long, html string")).collect()}
    assert found[1] == found[2] == "" and found[4] == "x" and found[5] == "deep" and found[6].endswith("deep")
