import numpy as np
import pytest

from irisvec.llm import vector_duplicates as vd

SCHEMA = "vec_id long, embedding array<float>, component_id string"


def brute_force(rows, min_cosine=0.9):
    """Links and smallest linked key of every row, from all pairs."""
    n = len(rows)
    good = [k is not None and v is not None and None not in v and np.isfinite(v).all() and any(v) for k, v in rows]
    linked = np.zeros((n, n), bool)
    for i in range(n):
        for j in range(n):
            if good[i] and good[j] and len(rows[i][1]) == len(rows[j][1]):
                a, b = (np.array(np.float32(rows[x][1]), float) for x in (i, j))
                linked[i, j] = i != j and a @ b / np.sqrt(a @ a) / np.sqrt(b @ b) >= min_cosine
    component = [k for k, _ in rows]
    for _ in range(n):
        after = [min([component[i], *(component[j] for j in np.flatnonzero(linked[i]))]) if good[i] else component[i] for i in range(n)]
        if after == component:
            break
        component = after
    return sorted(((k, int(linked[i].sum()), component[i]) for i, (k, _) in enumerate(rows)), key=str)


def made_up_vectors():
    """Random directions, tight and loose groups around some of them, copies, multiples and unusable rows."""
    rng = np.random.default_rng(7)
    rows = [rng.normal(size=12) for _ in range(80)]
    for spread in (0.02, 0.1, 0.2, 0.3):
        centre = rng.normal(size=12)
        rows += [centre + spread * rng.normal(size=12) for _ in range(60)]
    rows += [rows[3], rows[3], 2 * rows[100], 1e-20 * rows[100], [1.0, 0.0], [1.0, 0.1], [0.0] * 12, [], None]
    rows += [[None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] + [1.0] * 11]
    rows = [(i, None if v is None else [x if x is None else float(x) for x in v]) for i, v in enumerate(rows, 5)]
    return rows + [(None, rows[3][1]), (7, rows[200][1]), (7, rows[200][1])]


def result(df):
    return sorted(((r.vec_id, r.n_links, r.component_id) for r in df.collect()), key=str)


@pytest.mark.parametrize("block_numbers", [4_000_000, 500])
def test_links_equal_brute_force(spark, monkeypatch, block_numbers):
    monkeypatch.setattr(vd, "BLOCK_NUMBERS", block_numbers)
    rows = made_up_vectors()
    vectors = spark.createDataFrame([(k, v, "clash") for k, v in rows], SCHEMA)
    assert result(vd.near_duplicate_vectors(vectors)) == brute_force(rows)


def test_wide_and_tight_trees_find_the_same(monkeypatch):
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.normal(size=8) + s * rng.normal(size=(300, 8)) for s in (0.05, 0.25, 0.4)])
    units = vd.unit(vectors)
    want = (units @ units.T >= 0.9).sum(axis=1)
    monkeypatch.setattr(vd, "SMALL_NODE", 1)
    tree = vd.CoverTree(vectors, np.ones(900, np.int64), np.arange(900), 0.9)
    links, _, _ = vd.walk(tree, tree, 0.9)
    assert (links == want[tree.ids]).all()
    owner = vd.cover(units, 0.3)
    assert (np.linalg.norm(units - units[owner], axis=1) <= 0.3 + 1e-3).all() and len(np.unique(owner)) < 900


def test_empty_table(spark):
    assert vd.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
