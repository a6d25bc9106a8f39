import pytest
from pyspark.sql import functions as F

from irisvec.llm import language

TEXTS = {
    "en": "the cat and the dog went to the house with their friends",
    "de": "der hund und die katze gingen mit ihren freunden in das haus",
    "fr": "le chien et le chat sont dans la maison avec leurs amis",
}


def test_small_corpus_and_odd_rows(spark):
    rows = [(i, t, lang) for i, (lang, t) in enumerate(list(TEXTS.items()) * 4)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["de", "en", "fr"]
    odd = [(1, "the dog", "x"), (2, "DER HUND", "x"), (3, None, "x"), (4, "", "x"), (5, "123 ²!", "x"), (6, "hundchen und katzen", "x"), (7, "le " * 30_000, "x")]
    docs = spark.createDataFrame(odd, "doc_id long, text string, Score string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.predict_languages(docs, model).collect()}
    assert [got[i][0] for i in range(1, 8)] == ["en", "de", "und", "und", "und", "de", "fr"]
    assert all(0 <= s <= 1 for _, s in got.values())


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in language.identify_languages(docs).collect()] == ["und"]
    assert language.identify_languages(docs.limit(0)).collect() == []


def test_longer_grams_come_first():
    model = language.LanguageModel(["a", "b"], {"known": (1.0, -1.0)}, {" ": (0.0, 0.0), "xyz": (-2.0, 2.0), "x": (5.0, -5.0)})
    scores = language.WordScores(model)
    assert tuple(scores.score("known")) == (1.0, -1.0)
    assert tuple(scores.score("xyzq")) == (-2.0, 2.0)
    assert tuple(scores.score("xq")) == pytest.approx((5 / 3, -5 / 3))


def test_held_out_accuracy(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").where("lang IS NOT NULL").select("doc_id", "lang")
    rows = language.identify_document_languages(spark, sf001)
    assert rows.columns == ["doc_id", "held_out", "lang_pred", "score"]
    right = rows.where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98
