import random
import re

from pyspark.sql import functions as F

from irisvec.llm import quality

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    n = len(words)
    counts = (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
    return *counts, n < 20 or 100 * len(repeated) > 30 * n


def test_rule_counts_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "é x <b>|</b>\n\n a \na\n a ", "again " * 30, "one two three four five six seven eight " * 2]
    for _ in range(40):
        words = rng.choices(["a", "bb", "ccc#", "dé", "e f"], k=rng.randint(1, 120))
        texts.append("".join(w + rng.choice([" ", "  ", "\n", "\r\n"]) for w in words))
    texts.append(" ".join(str(i) for i in range(30_000)))
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean")
    rows = {r.doc_id: r for r in quality.judge_quality(docs, None).collect()}
    for i, text in enumerate(texts[:-1]):
        assert tuple(rows[i][c] for c in COUNTS) == brute_force(text)
        assert rows[i].kept is not rows[i].base_failed
    assert rows[len(texts) - 1].n_words == 30_000 and rows[len(texts) - 1].n_repeat_words == 0
    assert quality.judge_quality(docs.limit(0), None).collect() == []


def test_classifier_separates_labelled_texts(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "quality")
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    learn = F.col("doc_id") % 2 == 0
    model = quality.fit_quality(docs, labels.where(learn))
    truth = labels.where(~learn).withColumnRenamed("quality", "label")
    right = F.avg((F.col("kept") == (F.col("label") == 1)).cast("int")).alias("share")
    rows = quality.judge_quality(docs, model).join(truth, "doc_id").where("n_words >= 20").groupBy("label").agg(right)
    assert all(r.share > 0.9 for r in rows.collect())
