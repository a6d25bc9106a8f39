"""The insults and threats are made up to test how clauses are scored."""

import numpy as np
from pyspark.sql import functions as F

from irisvec.llm import toxicity

GRAMMAR = toxicity.Grammar({f"{w} ": toxicity.INSULT_WEIGHT for w in toxicity.INSULTS})


def score(text):
    return toxicity.toxicity(np.array([toxicity.clause_totals(text, toxicity.Lexicon(GRAMMAR))]), GRAMMAR)[0]


def test_clauses_decide():
    filler = "and so on it went for a while"
    aimed, plain = score(f"you are an idiot. {filler}"), score(f"what an idiot. {filler}")
    denied, told = score(f"this is not stupid. {filler}"), score(f"she said you idiot. {filler}")
    assert aimed > plain > max(denied, told) > score(filler) == score("")
    assert score(f"i will kill you. {filler}") > score(f"i will kill time. {filler}")


def test_learned_beginnings_need_evidence(spark):
    rows = [(i, f"word{i % 7} zorbat{'aeiou'[i % 5]} text" if i % 4 == 0 else f"word{i % 7} plain text", int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = toxicity.fit_grammar(labelled, labelled)
    assert "zorbat" in grammar.beginnings
    assert not any(b.startswith(("word", "plain", "text")) for b in grammar.beginnings)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 9.0), (2, "", 9.0), (2, "you idiot", 9.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(docs, labels).collect()
    assert sorted((r.doc_id, r.predicted) for r in rows) == [(1, 0), (2, 0), (2, 1)]
    assert toxicity.drop_toxic(docs, labels).columns == docs.columns
    assert toxicity.score_toxicity(docs.limit(0), labels.limit(0)).collect() == []


def test_held_out_accuracy(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    rows = toxicity.score_document_toxicity(spark, sf01).join(labels, "doc_id").where("held_out")
    right = rows.groupBy("toxic").agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int")).alias("share"))
    got = {r.toxic: r.share for r in right.collect()}
    assert got[0] > 0.98 and got[1] > 0.9
