"""Toxicity by a weighted finite-state grammar over clauses.

Three machines run one after the other:

* a lexicon reads the letters of a word and ends in a class: insult
  (with a weight), threat, target, negation, reported speech, or none.
  Insults come from a short list and from word beginnings that the
  labelled documents show to mark toxic texts;
* a clause machine reads the classes up to the next stop and keeps what
  it has met: a clause that names a target counts more, one that is
  negated or that reports somebody else's words counts less;
* the clause totals, taken per hundred words, meet in one logistic score.

How much each kind of clause counts is fitted on labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from irisvec.llm.common import add_text_columns, bounded_sample, fold, staged
from irisvec.llm.logistic import sigmoid
from irisvec.sources.tables import read_table

# Closed word lists of the grammar.
INSULTS = "idiot moron loser scum trash stupid pathetic worthless disgusting clown imbecile bastard vermin filth".split()
THREATS = "kill hurt destroy smash burn hang shoot stab strangle beat crush".split()
TARGETS = "you your yours he she him her they them their those these people everyone".split()
NEGATIONS = "not never no isn aren wasn don doesn didn cannot without neither nor".split()
REPORTS = "said says say told tells wrote writes claimed claims called calls quoted quotes reported according".split()

TARGET, NEGATION, REPORT, THREAT, INSULT = 1, 2, 4, 8, 16
WORD = re.compile(r"[^\W\d_]+")
TOKEN = re.compile(r"[^\W\d_]+|[.!?;:\n]")

# What a clause's insults count as: plain, aimed at a target, negated, reported.
CLAUSE_KINDS = ("plain", "aimed", "negated", "reported")
CLAUSE_WEIGHTS = (2.0, 3.0, 1.0, 1.0)
INSULT_WEIGHT = 4.0

LONGEST_BEGINNING = 12
# What is counted of each word beginning: texts that hold it, and words that have it.
COUNTS = ("toxic_texts", "clean_texts", "toxic_words", "clean_words")
# A beginning must be this many times as frequent among the words of toxic texts.
LEAST_LIFT = 15
# Labelled training documents of each class.
TRAIN_ROWS = 3000


class Grammar(NamedTuple):
    """``beginnings`` maps word beginnings (a final space marks a whole word) to insult weights."""

    beginnings: dict[str, float]
    clauses: tuple[float, ...] = CLAUSE_WEIGHTS
    intercept: float = -3.0


class Lexicon(dict):
    """Class flags and insult weight of each word; the table starts anew when it is large."""

    MOST = 200_000

    def __init__(self, grammar: Grammar):
        self.beginnings = grammar.beginnings
        self.longest = max(map(len, grammar.beginnings), default=0)
        self.classes: Counter = Counter()
        for flag, words in ((TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS), (THREAT, THREATS)):
            self.classes.update(dict.fromkeys(words, flag))

    def __missing__(self, word: str) -> tuple[int, float]:
        if len(self) >= self.MOST:
            self.clear()
        marked = f"{word} "
        weight = max((self.beginnings.get(marked[:n], 0.0) for n in range(1, min(len(marked), self.longest) + 1)), default=0.0)
        flags = self.classes[word] if word in self.classes else 0
        value = self[word] = (flags | INSULT * (weight > 0), weight)
        return value


def clause_totals(text: str, lexicon: Lexicon) -> list[float]:
    """Insult weight per hundred words met in each kind of clause of one text."""
    totals = [0.0] * len(CLAUSE_KINDS)
    low = text.lower()
    tokens = TOKEN.findall(low)
    if not any(lexicon[w][0] >= THREAT for w in set(tokens)):
        return totals
    state, weight, words = 0, 0.0, 0
    for token in [*tokens, "."]:
        if token in ".!?;:\n":
            if state & THREAT and state & TARGET:  # a threat needs somebody to threaten
                weight += INSULT_WEIGHT
            if weight:
                kind = 3 if state & REPORT else 2 if state & NEGATION else 1 if state & TARGET else 0
                totals[kind] += weight
            state, weight = 0, 0.0
        else:
            flags, insult = lexicon[token]
            state |= flags
            weight += insult
            words += 1
    return [100 * t / words for t in totals]


def toxicity(totals: np.ndarray, grammar: Grammar) -> np.ndarray:
    """Score from 0 to 1 of each row of clause totals; high totals saturate."""
    return sigmoid(grammar.intercept + np.log1p(totals) @ np.asarray(grammar.clauses))


def _beginning_counts(batches):
    """Over one task's texts: in how many toxic and clean ones each word beginning occurs, and how often.

    The empty beginning counts all words.
    """
    for batch in batches:
        texts, times = {0: Counter(), 1: Counter()}, {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch["text"], batch["toxic"]):
            seen = Counter()
            for word, n in Counter(WORD.findall(text.lower())).items():
                for size in (0, *range(2, min(len(word) + 1, LONGEST_BEGINNING) + 1)):
                    seen[f"{word} "[:size]] += n
            texts[toxic].update(seen.keys())
            times[toxic].update(seen)
        items = list(texts[0] | texts[1])
        columns = zip(COUNTS, (texts[1], texts[0], times[1], times[0]))
        yield pd.DataFrame({"item": items} | {name: [counts[i] for i in items] for name, counts in columns})


def _evidence(toxic: int, clean: int, all_toxic: int, all_clean: int) -> float:
    """Log-likelihood ratio (G squared) of a word beginning being more frequent in toxic texts."""
    if toxic * all_clean <= clean * all_toxic:
        return 0.0
    share = (toxic + clean) / (all_toxic + all_clean)
    side = lambda k, n: (k * math.log(k / n / share) if k else 0) + ((n - k) * math.log((1 - k / n) / (1 - share)) if k < n else 0)
    return 2 * (side(toxic, all_toxic) + side(clean, all_clean))


def learn_beginnings(counts: pd.DataFrame, all_toxic: int, all_clean: int) -> dict[str, float]:
    """Word beginnings that mark toxic texts, each with its weight: the log of how much more frequent it is there.

    A beginning must stand out beyond what the number of candidates
    would bring about by chance. One that has a longer one in nearly the
    same toxic texts gives way to it; of the rest, the shortest are kept.
    """
    found = {item: tuple(map(int, row)) for item, *row in counts[["item", *COUNTS]].itertuples(index=False)}
    *_, toxic_words, clean_words = found.pop("", (0, 0, 1, 1))
    least = 2 * math.log(max(len(found), 1) / 0.05)
    sharper = set()
    for item, (toxic, clean, *_) in found.items():
        shorter = found.get(item[:-1])
        if shorter and toxic >= 0.9 * shorter[0] and clean <= shorter[1]:
            sharper.add(item[:-1])
    learned: dict[str, float] = {}
    for item in sorted(found, key=lambda i: (len(i), i)):
        toxic, clean, often, rarely = found[item]
        lift = (often + 0.5) / (toxic_words + 1) * (clean_words + 1) / (rarely + 0.5)
        if item in sharper or lift < LEAST_LIFT or _evidence(toxic, clean, all_toxic, all_clean) < least:
            continue
        if not any(item[:n] in learned for n in range(1, len(item))):
            learned[item] = math.log(lift)
    return learned


def fit_grammar(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> Grammar:
    """Learn insult beginnings and clause weights from texts and their labels (doc_id, toxic 0 or 1).

    Fits on at most about ``rows`` documents of each class; without
    documents of both classes the grammar keeps its own lists and weights.
    """
    known = {f"{w} ": INSULT_WEIGHT for w in INSULTS}
    labels = labels.where(F.col("toxic").isin(0, 1)).withColumn("toxic", F.col("toxic").cast("int"))
    sample = staged(bounded_sample(docs, labels, "toxic", rows), "toxicity-sample")
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Grammar(known)
    counts = (
        sample.mapInPandas(_beginning_counts, "item string, " + ", ".join(f"{c} long" for c in COUNTS))
        .groupBy("item")
        .agg(*[F.sum(c).alias(c) for c in COUNTS])
        .where((F.col("item") == "") | (F.col("toxic_texts") >= 3) & (F.col("toxic_texts") * sizes[0] > F.col("clean_texts") * sizes[1] * 3))
    )
    grammar = Grammar(known | learn_beginnings(counts.toPandas(), sizes[1], sizes[0]))
    totals = add_clause_totals(sample, grammar).select("toxic", "totals").toPandas()
    return _fit_clauses(np.array(totals["totals"].tolist()), totals["toxic"].to_numpy(), grammar)


def _fit_clauses(totals: np.ndarray, toxic: np.ndarray, grammar: Grammar, steps: int = 2000) -> Grammar:
    """Fit what each kind of clause counts, held near the grammar's own weights and above zero."""
    x, start = np.log1p(totals), np.array([*grammar.clauses, grammar.intercept])
    share = np.where(toxic == 1, 0.5 / max(toxic.sum(), 1), 0.5 / max((1 - toxic).sum(), 1))
    fit = start.copy()
    for _ in range(steps):
        error = (sigmoid(x @ fit[:-1] + fit[-1]) - toxic) * share
        fit -= 0.2 * (np.append(error @ x, error.sum()) + 0.001 * (fit - start))
        fit[:-1] = np.maximum(fit[:-1], 0.1)
    return grammar._replace(clauses=tuple(fit[:-1]), intercept=float(fit[-1]))


def add_clause_totals(docs: DataFrame, grammar: Grammar, names: tuple[str, str] = ("totals", "score")) -> DataFrame:
    """Add the insult weight per kind of clause and the score (0 to 1) of each row's text, under ``names``.

    Rows, repeats included, and other columns pass through; input columns
    named like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(grammar)

    def start():
        lexicon = Lexicon(shared.value)

        def batch(texts: list[bytes]):
            totals = [clause_totals(t.decode("utf-8", "replace"), lexicon) for t in texts]
            return totals, toxicity(np.array(totals), shared.value)

        return batch

    return add_text_columns(docs, dict(zip(names, ("array<double>", "double"))), start)


def learn_from(docs: DataFrame, labels: DataFrame) -> Grammar:
    """Fit the grammar on the labelled documents outside the held-out fold."""
    return fit_grammar(docs, labels.where(fold("doc_id", 5) != 0))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document; null and empty texts get the score of a text without insults."""
    held_out = (fold("doc_id", 5) == 0).alias("held_out")
    scored = add_clause_totals(docs.select("doc_id", held_out, "text"), learn_from(docs, labels))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below 0.5, columns unchanged."""
    scored = add_clause_totals(docs, learn_from(docs, labels), names=("__clause_totals", "__toxicity"))
    return scored.where(F.col("__toxicity") < 0.5).select(docs.columns)


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every text of ``documents``, learned from the labelled rows outside the held-out fold."""
    return score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
