"""Reject reasons on hand-made odd rows, in rule order."""

import math
import re

from irisvec.operators.collection import CollectionSpec, accepted_rows, conform_collection, split_by_repeated_key

SCHEMA = "id long, path string, vector array<float>, encoder string"
ENC = "enc-a"


def test_reasons(spark):
    v = [1.0, 0.0, 0.0]
    at_limit = "é" * 5  # 10 UTF-8 bytes, 5 characters
    over = "é" * 5 + "x"  # 11 bytes
    rows = [
        (None, "p", v, ENC),
        (1, "a", v, ENC),
        (1, "b", v, ENC),  # another distinct row under key 1
        (2, "c", v, ENC),
        (2, "c", v, ENC),  # an exact repeat counts once
        (3, "d", v, "enc-b"),
        (4, "e", None, ENC),
        (5, "f", [1.0, 0.0], ENC),
        (6, "g", [1.0, None, 0.0], ENC),
        (7, "h", [1.0, math.nan, 0.0], ENC),
        (8, "i", [math.inf, 0.0, 0.0], ENC),
        (9, "j", [0.0, 0.0, 0.0], ENC),
        (10, None, v, ENC),
        (11, at_limit, v, ENC),
        (12, over, v, ENC),
        (13, "k", v, None),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    spec = CollectionSpec("t", dim=3, max_text_bytes=10, encoder=ENC)
    got = sorted(((r.id if r.id is not None else -1), r.reason) for r in conform_collection(df, spec).collect())
    assert got == [
        (-1, "null_key"),
        (1, "duplicate_key"),
        (1, "duplicate_key"),
        (2, "ok"),
        (3, "wrong_encoder"),
        (4, "null_vector"),
        (5, "wrong_dim"),
        (6, "bad_element"),
        (7, "bad_element"),
        (8, "bad_element"),
        (9, "zero_vector"),
        (10, "null_path"),
        (11, "ok"),
        (12, "path_too_long"),
        (13, "wrong_encoder"),
    ]
    assert sorted(r.id for r in accepted_rows(df, spec).collect()) == [2, 11]


def test_rows_that_differ_only_in_where_nulls_stand_share_a_key(spark):
    spec = CollectionSpec("t", dim=3, max_text_bytes=10, encoder=ENC)
    schema = "id long, path string, vector array<float>, encoder string, category string, attrs string"
    rows = [
        (1, "a", [1.0, 0.0, 0.0], ENC, "x", None),
        (1, "a", [1.0, 0.0, 0.0], ENC, None, "x"),
        (2, "a", None, ENC, "x", "y"),
        (2, "a", [], ENC, "x", "y"),
        (3, "a", [1.0, 0.0, 0.0], ENC, "x", None),
        (3, "a", [1.0, 0.0, 0.0], ENC, "x", None),
    ]
    reasons = conform_collection(spark.createDataFrame(rows, schema), spec).collect()
    assert sorted((r.id, r.reason) for r in reasons) == [(1, "duplicate_key")] * 2 + [(2, "duplicate_key")] * 2 + [(3, "ok")]


def test_only_rows_with_repeated_keys_are_shuffled(spark, tmp_path):
    rows = [(i, f"p{i}", [1.0, 0.0, 0.0], ENC) for i in range(500)] + [(3, "x", None, ENC), (None, "y", None, ENC), (None, "y", None, ENC)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "rows"))
    stored = spark.read.parquet(str(tmp_path / "rows"))
    single, repeated = split_by_repeated_key(stored, "id")
    assert sorted(r.path for r in repeated.collect()) == ["p3", "x", "y", "y"]
    assert single.count() == 499
    single.collect()
    plan = single._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    shuffled = re.findall(r"\) (?:Exchange|ShuffleQueryStage)\nInput \[\d+\]: \[(.*)\]", plan)
    assert shuffled and not any("vector" in columns for columns in shuffled)
