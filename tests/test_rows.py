"""Laws of the row-level steps and sinks: stamps, layout, keys, batches, JSON fields, spec checks."""

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F
from irisvec.operators.collection import CollectionSpec, dynamic_fields
from irisvec.plans import collections as coll
from irisvec.session import new_work_dir
from irisvec.sources import catalog
from irisvec.sources.batches import parquet_batch_writer, write_in_batches


def test_batches_bounded_and_complete(spark):
    df = spark.range(0, 2500, numPartitions=3).select("id", F.array(F.col("id").cast("float")).alias("vector"))
    folder = new_work_dir(spark, "test_batches")
    out = write_in_batches(df, parquet_batch_writer(folder), max_rows=400, max_bytes=1 << 20).collect()
    assert sum(r.rows for r in out) == 2500 and all(0 < r.rows <= 400 for r in out)
    assert spark.read.parquet(folder).select("id").distinct().count() == 2500


def test_dynamic_fields_json(spark):
    ts = dt.datetime(2026, 5, 1, 12, 0, 0, 123456, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [(1, "p", [1.0], "enc", None, 5, '{"w": 1}', ts), (2, "q", [1.0], None, None, None, None, None)],
        "id long, path string, vector array<float>, encoder string, category string, article_id long, attrs string, created_at timestamp",
    )
    out = {r.id: json.loads(r.extra) for r in dynamic_fields(df, ["id", "path", "vector"]).collect()}
    assert out[1] == {"encoder": "enc", "article_id": 5, "attrs": '{"w": 1}', "created_at": "2026-05-01T12:00:00.123456Z"}
    assert out[2] == {}


def test_load_refuses_bad_collections(spark):
    spec = CollectionSpec("t", dim=2)
    bad = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 3.0])], "id long, vector array<float>")
    with pytest.raises(ValueError):
        catalog.replace_collection(spark, f"irisvec_test.bad_{uuid.uuid4().hex[:8]}", bad, spec, new_work_dir(spark, "bad"))


def test_import_checks_schema_first(spark):
    folder = new_work_dir(spark, "import_src")
    spark.createDataFrame([(1, "p")], "id long, path string").write.parquet(folder)
    spec = CollectionSpec("t", dim=2)
    with pytest.raises(ValueError):
        coll.import_files(spark, folder, spec, f"irisvec_test.imp_{uuid.uuid4().hex[:8]}", new_work_dir(spark, "imp"))


def test_batches_respect_the_byte_bound(spark):
    df = spark.range(0, 3000, numPartitions=2).select(
        "id", F.array_repeat(F.col("id").cast("float"), 512).alias("vector")
    )
    folder = new_work_dir(spark, "test_batches_bytes")
    limit = 100 * 1024
    out = write_in_batches(df, parquet_batch_writer(folder), max_rows=32768, max_bytes=limit).collect()
    assert sum(r.rows for r in out) == 3000
    assert all(0 < r.bytes <= limit for r in out), max(r.bytes for r in out)
    assert spark.read.parquet(folder).count() == 3000
