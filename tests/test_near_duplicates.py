"""Near-duplicate pairs equal a brute-force all-pairs scan, whatever the cell and block sizes."""

import numpy as np
import pandas as pd
import pytest

from irisvec.operators import neardup
from irisvec.operators.neardup import near_duplicates


@pytest.mark.parametrize(
    "rows_per_cell,block_rows,split_over",
    [(10_000, 10_000, None), (40, 16, None), (8, 5, None), (40, 8, 20), (100, 6, 12)],
)
def test_exact(spark, rows_per_cell, block_rows, split_over):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((60, 6))
    X = np.concatenate([base, base[:15] + 0.05 * rng.standard_normal((15, 6)), base[:5]])  # near and exact copies
    ids = rng.permutation(np.arange(len(X))).astype(np.int64) * 7 + 3
    items = spark.createDataFrame(
        pd.DataFrame({"id": ids, "vector": list(X.astype(np.float32))}), "id long, vector array<float>"
    )
    Xf = X.astype(np.float32).astype(np.float64)
    U = Xf / np.linalg.norm(Xf, axis=1, keepdims=True)
    S = U @ U.T
    want = {(min(ids[i], ids[j]), max(ids[i], ids[j])) for i, j in zip(*np.nonzero(np.triu(S >= 0.98, 1)))}
    got = near_duplicates(
        items, 0.98, rows_per_cell=rows_per_cell, block_rows=block_rows, split_over=split_over
    ).collect()
    assert len(got) == len(want)
    assert {(r.id_a, r.id_b) for r in got} == want
    assert all(r.id_a < r.id_b and r.score >= 0.98 for r in got)


@pytest.mark.parametrize("rows_per_cell", [150, 200, 400])
def test_scattered_vectors_are_stored_once(spark, monkeypatch, tmp_path, rows_per_cell):
    rng = np.random.default_rng(2)
    X = rng.standard_normal((600, 100)).astype(np.float32)
    X[300:400] = X[:100] + 0.1 * rng.standard_normal((100, 100))
    X[599] = 0.0  # has no direction, so it is near to nothing
    items = spark.createDataFrame(pd.DataFrame({"id": np.arange(600), "vector": list(X)}), "id long, vector array<float>")
    monkeypatch.setattr(neardup, "new_work_dir", lambda spark, label: str(tmp_path / label))
    got = near_duplicates(items, 0.98, rows_per_cell=rows_per_cell, block_rows=64).collect()
    assert sorted((r.id_a, r.id_b) for r in got) == [(i, i + 300) for i in range(100)]
    assert spark.read.parquet(*map(str, tmp_path.iterdir())).count() == 600


def test_no_items(spark):
    assert near_duplicates(spark.createDataFrame([], "id long, vector array<float>")).collect() == []
