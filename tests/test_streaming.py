"""Streams give the batch result across micro-batches, a stop and a restart, and repeated deliveries."""

import datetime as dt

import numpy as np
import pandas as pd

from irisvec.operators import changes as ch
from irisvec.session import new_work_dir
from irisvec.streaming import changes as sc

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def _land(df, landing, parts):
    for p in parts:
        df.where(df["_part"] == p).drop("_part").coalesce(1).write.mode("append").parquet(landing)


def _items(spark, d=4):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {
            "id": np.arange(50, dtype=np.int64),
            "path": [f"p{i}" for i in range(50)],
            "vector": list(rng.standard_normal((50, d)).astype(np.float32)),
            "category": ["a", "b"] * 25,
        }
    )
    return spark.createDataFrame(pdf, "id long, path string, vector array<float>, category string")


def test_late_changes_lose_to_newer(spark):
    v = [1.0, 0.0]
    start = spark.createDataFrame(
        [(1, "a", "x", v, None, None, T0), (2, "b", "x", v, None, None, T0)],
        "id long, path string, category string, vector array<float>, article_id long, attrs string, created_at timestamp",
    )
    rows = [
        (10, 1, "upsert", "new", "x", [0.0, 1.0], T0 + dt.timedelta(hours=5), 0),
        (11, 1, "upsert", "old", "x", [1.0, 1.0], T0 + dt.timedelta(hours=1), 2),  # arrives late, loses
        (12, 2, "delete", None, None, None, T0 + dt.timedelta(hours=2), 1),
        (12, 2, "delete", None, None, None, T0 + dt.timedelta(hours=2), 3),  # redelivered
        (13, 3, "upsert", "c", "y", [2.0, 0.0], T0 + dt.timedelta(hours=3), 3),
    ]
    feed = spark.createDataFrame(
        rows,
        "change_id long, id long, op string, path string, category string, vector array<float>, changed_at timestamp, _part int",
    )
    work = new_work_dir(spark, "test_stream_changes")
    landing, out, ckpt = f"{work}/landing", f"{work}/out", f"{work}/ckpt"
    src_schema = feed.drop("_part").schema
    _land(feed, landing, [0, 1])
    sc.change_stream(spark.readStream.schema(src_schema).option("maxFilesPerTrigger", 1).parquet(landing), out, ckpt, dim=2)
    _land(feed, landing, [2, 3])
    sc.change_stream(spark.readStream.schema(src_schema).option("maxFilesPerTrigger", 1).parquet(landing), out, ckpt, dim=2)
    got = sorted((r.id, r.path) for r in sc.collection_after(start, out).collect())
    want = sorted((r.id, r.path) for r in ch.apply_changes(start, feed.drop("_part"), dim=2).collect())
    assert got == want == [(1, "new"), (3, "c")]
