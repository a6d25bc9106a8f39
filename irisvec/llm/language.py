"""Language identification: known words first, then ever shorter character n-grams."""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from irisvec.llm.common import add_text_columns, bounded_sample, fold, staged
from irisvec.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 5
UNKNOWN = "und"

# Training rows per language, and entries kept per language and kind.
TRAIN_ROWS = 400
TABLE_SIZE = 20_000


class LanguageModel(NamedTuple):
    languages: list[str]
    words: dict[str, tuple]
    grams: dict[str, tuple]


def grams(word: str, size: int) -> list[str]:
    """Character n-grams of a word with its ends marked by spaces."""
    marked = f" {word} "
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


def _counted(batches):
    """Counts of words and n-grams per language over one task's rows (lang, text)."""
    import pandas as pd

    for batch in batches:
        counts: Counter = Counter()
        for lang, rows in batch.groupby("lang"):
            words = Counter(w for t in rows["text"] for w in WORD.findall(t.lower()))
            counts.update({(lang, 0, w): n for w, n in words.items()})
            for w, n in words.items():
                for size in range(1, LONGEST_GRAM + 1):
                    for g in grams(w, size):
                        counts[lang, size, g] += n
        yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["lang", "size", "item", "n"])


def fit_languages(docs: DataFrame, rows: int = TRAIN_ROWS, table_size: int = TABLE_SIZE) -> LanguageModel:
    """Log frequencies per language from ``docs`` (text, lang, doc_id).

    Fits on at most about ``rows`` documents of each language, and keeps
    the ``table_size`` most frequent words and n-grams of each.
    """
    sample = bounded_sample(docs, docs, "lang", rows).select("lang", "text")
    counts = (
        sample.mapInPandas(_counted, "lang string, size int, item string, n long")
        .groupBy("lang", "size", "item")
        .agg(F.sum("n").alias("n"))
    )
    counts = staged(counts, "language-counts")
    totals = {(r.lang, r["size"]): r.n for r in counts.groupBy("lang", "size").agg(F.sum("n").alias("n")).collect()}
    languages = sorted({lang for lang, _ in totals})
    best = Window.partitionBy("lang", F.col("size") > 0).orderBy(F.desc("n"), "item", "size")
    kept = counts.withColumn("place", F.row_number().over(best)).where(F.col("place") <= table_size).select("size", "item")
    tables: tuple[dict, dict] = ({}, {})
    place = {lang: i for i, lang in enumerate(languages)}
    for r in counts.join(kept.distinct(), ["size", "item"]).toLocalIterator():
        tables[r["size"] > 0].setdefault(r["item"], (r["size"], [0] * len(languages)))[1][place[r.lang]] = r.n

    def logs(size: int, found: list[int]) -> tuple:
        freq = [np.log((n + 0.5) / (totals.get((lang, size), 0) + 1)) for lang, n in zip(languages, found)]
        return tuple(np.subtract(freq, np.mean(freq)))

    return LanguageModel(languages, *({item: logs(*found) for item, found in table.items()} for table in tables))


class WordScores(dict):
    """Row of each word in a table of scores per language; words beyond ``MOST`` start it anew."""

    MOST = 200_000

    def __init__(self, model: LanguageModel):
        self.model = model
        self.rows = np.zeros((1024, len(model.languages)))

    def score(self, word: str) -> tuple | float:
        if known := self.model.words.get(word):
            return known
        for size in range(min(LONGEST_GRAM, len(word) + 2), 0, -1):
            if found := [s for g in grams(word, size) if (s := self.model.grams.get(g))]:
                return np.mean(found, axis=0)
        return 0.0

    def __missing__(self, word: str) -> int:
        at = self[word] = len(self)
        if at >= len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[at] = self.score(word)
        return at


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the share of belief in it, 0 to 1).

    A text that is null or has no letter gets ``und`` and 0, as does
    every text when the model knows no language. Rows, repeats included,
    and other columns pass through; input columns named like the new
    ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        scores = WordScores(shared.value)

        def predict(text: str) -> tuple[str, float]:
            words = Counter(WORD.findall(text.lower()))
            if not scores.model.languages or not any(c.isalpha() for w in words for c in w):
                return UNKNOWN, 0.0
            if len(scores) > scores.MOST:
                scores.clear()
            at = list(map(scores.__getitem__, words))
            total = np.fromiter(words.values(), float, len(words)) @ scores.rows[at]
            best = int(total.argmax())
            return scores.model.languages[best], float(1 / np.exp(total - total[best]).sum())

        def batch(texts: list[bytes]):
            return zip(*[predict(t.decode("utf-8", "replace")) for t in texts])

        return batch

    return add_text_columns(docs, {"lang_pred": "string", "score": "double"}, start, text)


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from two folds of ``docs`` and predict the language of every row."""
    held_out = fold("doc_id", 3) == 1
    model = fit_languages(docs.where(~held_out))
    return predict_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every text of ``documents``, learned from two thirds of its labelled rows."""
    return identify_languages(read_table(spark, tables_dir, "documents"))
