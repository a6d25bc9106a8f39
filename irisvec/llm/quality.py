"""Text quality: fixed rules, then a calibrated classifier over hashed n-grams.

The classifier is a logistic regression on hashed word and character
n-grams, fitted on labelled documents. A second fold of the labelled
documents turns its scores into probabilities, so that the threshold
means the same after each training run.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from irisvec.llm.common import WordHashes, add_text_columns, bounded_sample, fold, window_hashes
from irisvec.llm.logistic import calibrate, fit_logistic, sigmoid
from irisvec.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"

# Fixed rules: fewest words, and the largest share of words in repeated windows.
FEWEST_WORDS = 20
WINDOW = 8
MOST_REPEATED_PERCENT = 30

BUCKETS = 1 << 16
WORD_GRAMS = (1, 2)
CHARACTER_GRAMS = (3, 5)
KEEP_FROM = 0.5
# Labelled training documents of each class.
TRAIN_ROWS = 1500


class QualityModel(NamedTuple):
    weights: np.ndarray
    slope: float
    intercept: float


def _members(of: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(of)] = True
    return table


IS_SYMBOL, IS_SPACE = _members(SYMBOLS), _members(WHITE_SPACE)


def repeated_words(hashes: np.ndarray) -> int:
    """Words inside any window of eight words that occurs twice or more in the text."""
    windows = window_hashes(hashes, WINDOW)
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[which] > 1)
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: bytes, hashes: np.ndarray) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of one text."""
    data = np.frombuffer(text, np.uint8)
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return (
        len(hashes),
        int(((data & 0xC0) != 0x80).sum() - IS_SPACE[data].sum()),
        int(IS_SYMBOL[data].sum()),
        len(lines) - len(set(lines)),
        repeated_words(hashes) if len(hashes) > WINDOW else 0,
    )


def features(text: bytes, hashes: np.ndarray) -> np.ndarray:
    """Buckets of every word and character n-gram of one text, repeats included."""
    data = np.frombuffer(text, np.uint8).astype(np.uint64)
    found = [window_hashes(hashes, n) for n in WORD_GRAMS] + [window_hashes(data, n) for n in CHARACTER_GRAMS]
    return (np.concatenate([f + np.uint64(i) for i, f in enumerate(found)]) & np.uint64(BUCKETS - 1)).astype(np.int64)


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> QualityModel | None:
    """Fit on at most about ``rows`` documents of each class, labelled by doc_id and quality (0 or 1).

    Three quarters of them set the weights, the rest the calibration.
    Without documents of both classes there is no model.
    """
    sample = bounded_sample(docs, labels.where(F.col("quality").isin(0, 1)), "quality", rows)

    def start():
        words = WordHashes()

        def batch(texts: list[bytes]):
            counted = [np.unique(features(t, words.of(t.split())), return_counts=True) for t in texts]
            return [b.astype("<i4").tobytes() for b, _ in counted], [n.astype("<f4").tobytes() for _, n in counted]

        return batch

    found = add_text_columns(sample, {"buckets": "binary", "counts": "binary"}, start)
    got = found.select("quality", (fold("doc_id", 4) == 0).alias("check"), "buckets", "counts").toPandas()
    label = got["quality"].to_numpy(np.int64)
    if len(set(label)) < 2:
        return None
    buckets = [np.frombuffer(b, "<i4") for b in got["buckets"]]
    shares = [(c := np.frombuffer(n, "<f4")) / max(c.sum(), 1) * 100 for n in got["counts"]]
    check = got["check"].to_numpy(bool)
    if len(set(label[check])) < 2 or len(set(label[~check])) < 2:
        check[:] = False
    fit_on = np.flatnonzero(~check)
    row = np.repeat(np.arange(len(fit_on)), [len(buckets[i]) for i in fit_on])
    weights, _ = fit_logistic(
        row, np.concatenate([buckets[i] for i in fit_on]), np.concatenate([shares[i] for i in fit_on]), label[fit_on], BUCKETS
    )
    judged = np.flatnonzero(check) if check.any() else fit_on
    score = np.array([weights[buckets[i]] @ shares[i] for i in judged])
    return QualityModel(weights.astype(np.float32), *calibrate(score, label[judged]))


def judge_quality(docs: DataFrame, model: QualityModel | None, keep_from: float = KEEP_FROM) -> DataFrame:
    """Add the rule counts, ``base_failed``, the probability ``quality`` and ``kept`` to each row.

    Null and empty texts have no words and fail the rules. Without a
    model the rules alone decide and ``quality`` is null. Rows, repeats
    included, and other columns pass through; input columns named like
    the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model, words = shared.value, WordHashes()

        def probability(text: bytes, hashes: np.ndarray) -> float | None:
            if model is None:
                return None
            at = features(text, hashes)
            score = 100 * model.weights[at].mean(dtype=np.float64) if len(at) else 0.0
            return float(sigmoid(model.slope * score + model.intercept))

        def batch(texts: list[bytes]):
            hashed = [words.of(t.split()) for t in texts]
            counts = [text_counts(t, h) for t, h in zip(texts, hashed)]
            return [*zip(*counts), [probability(t, h) for t, h in zip(texts, hashed)]]

        return batch

    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    counted = add_text_columns(docs, dict.fromkeys(names, "bigint") | {"quality": "double"}, start)
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(F.col("quality") >= keep_from, F.lit(True))
    )


def judge_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every text of ``documents`` with a classifier fitted on the rows of ``labels``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return judge_quality(docs, fit_quality(docs, read_table(spark, tables_dir, "labels"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )
