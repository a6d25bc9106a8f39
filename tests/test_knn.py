"""The block top-k kernel against a NumPy brute force, including ties, filters, k per query and query blocks."""

import numpy as np
import pandas as pd
import pytest

from irisvec.operators.knn import knn


def _frames(spark, n=300, q=25, d=8, seed=0):
    rng = np.random.default_rng(seed)
    X = rng.standard_normal((n, d)).astype(np.float32)
    X[10] = X[11]  # equal vectors under different keys
    X[20] = 2 * X[21]  # same direction, other length
    ids = rng.permutation(np.arange(1000, 1000 + n)).astype(np.int64)
    cats = np.array(["a", "b", None, "c"], dtype=object)[rng.integers(0, 4, n)]
    Q = rng.standard_normal((q, d)).astype(np.float32)
    Q[0] = X[10]
    ks = rng.integers(-1, 15, q)
    qcat = np.array(["a", None, "b", "zz"], dtype=object)[rng.integers(0, 4, q)]
    items = spark.createDataFrame(
        pd.DataFrame({"id": ids, "vector": list(X), "category": cats}),
        "id long, vector array<float>, category string",
    )
    queries = spark.createDataFrame(
        pd.DataFrame({"query_id": np.arange(q, dtype=np.int64), "vector": list(Q), "k": ks.astype(np.int32), "category": qcat}),
        "query_id long, vector array<float>, k int, category string",
    )
    return X, ids, cats, Q, ks, qcat, items, queries


def _brute(X, ids, Q, k, metric, allowed=None):
    Xd, Qd = X.astype(np.float64), Q.astype(np.float64)
    rows = []
    for j in range(len(Qd)):
        if metric == "cosine":
            s = Xd @ Qd[j] / (np.linalg.norm(Xd, axis=1) * np.linalg.norm(Qd[j]))
            key = -np.round(s, 6)
        else:
            s = ((Xd - Qd[j]) ** 2).sum(axis=1)
            key = np.round(s, 6)
        idx = np.arange(len(X)) if allowed is None else np.flatnonzero(allowed[j])
        order = sorted(idx, key=lambda i: (key[i], ids[i]))
        kk = k[j] if hasattr(k, "__len__") else k
        for r, i in enumerate(order[: max(kk, 0)]):
            rows.append((j, int(ids[i]), r + 1))
    return sorted(rows)


@pytest.mark.parametrize("metric", ["cosine", "l2"])
def test_plain_top_k(spark, metric):
    X, ids, _, Q, _, _, items, queries = _frames(spark)
    got = knn(items, queries, k=7, metric=metric).collect()
    assert sorted((r.query_id, r.id, r["rank"]) for r in got) == _brute(X, ids, Q, 7, metric)


def test_per_query_k_filter_and_blocks(spark):
    X, ids, cats, Q, ks, qcat, items, queries = _frames(spark, seed=3)
    allowed = np.array([[qc is None or c == qc for c in cats] for qc in qcat])
    want = _brute(X, ids, Q, ks, "cosine", allowed)
    for max_bytes in (64 * 1024 * 1024, 600):  # the second forces many query blocks
        got = knn(
            items,
            queries,
            k_column="k",
            item_filter="category",
            query_filter="category",
            max_query_bytes=max_bytes,
        ).collect()
        assert sorted((r.query_id, r.id, r["rank"]) for r in got) == want


def test_scores_are_exact_doubles(spark):
    X, ids, _, Q, _, _, items, queries = _frames(spark, n=50, q=3)
    got = knn(items, queries, k=3).collect()
    pos = {int(i): n for n, i in enumerate(ids)}
    for r in got:
        a, b = X[pos[r.id]].astype(np.float64), Q[r.query_id].astype(np.float64)
        assert abs(r.score - a @ b / (np.linalg.norm(a) * np.linalg.norm(b))) < 1e-12


def test_fewer_items_than_k(spark):
    items = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "id long, vector array<float>")
    queries = spark.createDataFrame([(9, [1.0, 1.0])], "query_id long, vector array<float>")
    got = knn(items, queries, k=10).orderBy("rank").collect()
    assert [r.id for r in got] == [1, 2]


def test_grouped_top_k_brute_force_and_blocks(spark):
    from irisvec.operators.grouped import grouped_knn

    rng = np.random.default_rng(8)
    n, d = 200, 6
    X = rng.standard_normal((n, d)).astype(np.float32)
    ids = np.arange(n, dtype=np.int64) * 3
    groups = rng.integers(0, 12, n).astype(np.int64)
    groups[:60] = 5  # one group holds a large share of the items
    Q = rng.standard_normal((15, d)).astype(np.float32)
    items = spark.createDataFrame(
        pd.DataFrame({"id": ids, "vector": list(X), "g": groups}), "id long, vector array<float>, g long"
    )
    queries = spark.createDataFrame(
        pd.DataFrame({"query_id": np.arange(15, dtype=np.int64), "vector": list(Q)}), "query_id long, vector array<float>"
    )
    want = []
    Xd = X.astype(np.float64)
    for j, q in enumerate(Q.astype(np.float64)):
        s = np.round(Xd @ q / (np.linalg.norm(Xd, axis=1) * np.linalg.norm(q)), 6)
        best = {}
        for g in set(groups):
            members = sorted(np.flatnonzero(groups == g), key=lambda i: (-s[i], ids[i]))[:2]
            best[g] = members
        order = sorted(best, key=lambda g: (-s[best[g][0]], g))[:4]
        for gr, g in enumerate(order, 1):
            for hr, i in enumerate(best[g], 1):
                want.append((j, int(g), int(ids[i]), gr, hr))
    for bound in (64 * 1024 * 1024, 200):  # the second splits the queries into blocks
        got = grouped_knn(items, queries, group_column="g", groups=4, per_group=2, max_query_bytes=bound).collect()
        assert sorted((r.query_id, r.g, r.id, r.group_rank, r.hit_rank) for r in got) == sorted(want)


def test_grouped_search_collects_no_queries(spark, monkeypatch):
    """Whatever is collected on the way is a single row of counts, and only the best groups of tied ones leave a task."""
    from pyspark.sql.classic.dataframe import DataFrame

    from irisvec.operators.grouped import grouped_knn

    items = spark.range(3000).selectExpr("id", "array(1.0f, 2.0f) AS vector", "id div 3 AS g").coalesce(1)
    queries = spark.createDataFrame([(7, [1.0, 1.0]), (8, [2.0, 1.0])], "query_id long, vector array<float>")
    seen, collect = [], DataFrame.collect
    monkeypatch.setattr(DataFrame, "collect", lambda df: seen.append(rows := collect(df)) or rows)
    hits = grouped_knn(items, queries, group_column="g", groups=3, per_group=2, max_query_bytes=80)
    assert all(len(rows) <= 1 for rows in seen)
    monkeypatch.undo()
    want = [(q, g, 3 * g + i, g + 1, i + 1) for q in (7, 8) for g in range(3) for i in range(2)]
    assert sorted((r.query_id, r.g, r.id, r.group_rank, r.hit_rank) for r in hits.collect()) == want
    assert grouped_knn(items, queries.limit(0), group_column="g").collect() == []


def test_a_zero_vector_hides_no_hits(spark):
    items = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, [0.5, 0.5])], "id long, vector array<float>")
    queries = spark.createDataFrame([(7, [1.0, 0.1])], "qid long, qv array<float>")
    hits = knn(items, queries, k=10, query_key="qid", query_vector="qv").collect()
    assert sorted(h.id for h in hits) == [1, 3]


@pytest.mark.parametrize("metric", ["cosine", "l2"])
def test_top_k_over_many_small_batches(spark, metric):
    X, ids, _, Q, _, _, items, queries = _frames(spark, seed=8)
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "9")
    try:
        got = knn(items.coalesce(1), queries, k=7, metric=metric).collect()
    finally:
        spark.conf.set(name, before)
    assert sorted((r.query_id, r.id, r["rank"]) for r in got) == _brute(X, ids, Q, 7, metric)


def test_queries_do_not_pass_through_the_driver(spark, monkeypatch):
    """Whatever is collected on the way is a single row of counts, never a query vector."""
    from pyspark.sql.classic.dataframe import DataFrame

    X, ids, _, Q, _, _, items, queries = _frames(spark, seed=4)
    seen, collect = [], DataFrame.collect
    monkeypatch.setattr(DataFrame, "collect", lambda df: seen.append((df.columns, rows := collect(df))) or rows)
    hits = knn(items, queries, k=5, max_query_bytes=600)
    assert all(len(rows) <= 1 and "_qvector" not in columns for columns, rows in seen)
    monkeypatch.undo()
    assert sorted((r.query_id, r.id, r["rank"]) for r in hits.collect()) == _brute(X, ids, Q, 5, "cosine")


def test_ties_do_not_multiply_candidates(spark):
    """Of many equal items only k leave a task, those with the smallest keys."""
    from irisvec.operators.knn import topk_candidates

    items = spark.range(3000).selectExpr("id", "array(1.0f, 2.0f) AS vector").coalesce(1)
    queries = spark.createDataFrame([(7, [1.0, 1.0])], "query_id long, vector array<float>")
    found, _ = topk_candidates(items, queries, k=4)
    assert found.count() <= 8
    assert [r.id for r in knn(items, queries, k=4).orderBy("rank").collect()] == [0, 1, 2, 3]


def test_many_hits_do_not_multiply_candidates(spark):
    """Tasks return little more than the k best items of all, not k each; a repeated key loses none."""
    from irisvec.operators.knn import topk_candidates

    rng = np.random.default_rng(12)
    X = rng.standard_normal((4000, 8)).astype(np.float32)
    ids = np.arange(4000, dtype=np.int64)
    Q = rng.standard_normal((3, 8)).astype(np.float32)
    items = spark.createDataFrame(pd.DataFrame({"id": ids, "vector": list(X)}), "id long, vector array<float>").repartition(8)
    queries = spark.createDataFrame(
        pd.DataFrame({"query_id": [0, 1, 2], "vector": list(Q), "k": [300, 300, 5]}), "query_id long, vector array<float>, k int"
    )
    found, _ = topk_candidates(items, queries, k_column="k")
    assert found.where("_k = 300").count() < 2 * 400
    for bound in (64 * 1024 * 1024, 100):
        got = knn(items, queries, k_column="k", max_query_bytes=bound).collect()
        assert sorted((r.query_id, r.id, r["rank"]) for r in got) == _brute(X, ids, Q, [300, 300, 5], "cosine")
    twice = queries.where("query_id = 0").unionByName(queries.where("query_id = 1").selectExpr("0L AS query_id", "vector", "5 AS k"))
    alone = topk_candidates(items, queries.where("query_id = 1").selectExpr("query_id", "vector", "5 AS k"), k_column="k")[0]
    both = topk_candidates(items, twice, k_column="k")[0].where("_k = 5")
    assert {r._ikey for r in alone.collect()} == {r._ikey for r in both.collect()}
