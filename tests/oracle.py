"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

import datetime as dt
import math

import duckdb

from tests.conftest import TABLES


def duckdb_relation(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con, con.sql(sql)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 5)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(spark_df, folder: str, sql: str):
    con, rel = duckdb_relation(folder, sql)
    want_cols = list(rel.columns)
    want = _rows(rel.fetchall())
    assert spark_df.columns == want_cols, (spark_df.columns, want_cols)
    got = _rows(spark_df.collect())
    assert len(got) == len(want), (len(got), len(want))
    mism = [(x, y) for x, y in zip(got, want) if x != y]
    assert not mism, mism[:3]
