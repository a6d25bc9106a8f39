"""Catalog tables: the ingest log and versioned collections.

A collection is an external Parquet table whose location is switched to
a freshly written, validated folder, so readers see the old or the new
content and never a mix; nothing is deleted in place.  The collection's
spec travels with it as table properties.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from irisvec.operators.collection import CollectionSpec

LOG_SCHEMA = "path STRING, processed_at TIMESTAMP"


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(namespace)}")


def ensure_ingest_log(spark: SparkSession, table: str, location: str | None = None, provider: str = "parquet") -> DataFrame:
    """Create the namespace and the (path, processed_at) log if absent; existing rows are never touched."""
    if "." in table:
        ensure_namespace(spark, table.rsplit(".", 1)[0])
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(table)} ({LOG_SCHEMA}) USING {provider}{loc}")
    return spark.table(table)


def append_rows(table: str, rows: DataFrame) -> None:
    """Append to a catalog table (V1 Parquet tables take ``insertInto``)."""
    rows.write.insertInto(table)


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` to a new version folder under ``root`` and return its location."""
    location = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:16]}"
    df.write.mode("errorifexists").parquet(location)
    return location


def switch_table(spark: SparkSession, table: str, location: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Point ``table`` at ``location``: create it when absent, else move its location in one catalog call."""
    if "." in table:
        ensure_namespace(spark, table.rsplit(".", 1)[0])
    props = ""
    if properties:
        props = " TBLPROPERTIES (" + ", ".join(f"'{k}' = '{v}'" for k, v in properties.items()) + ")"
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{location}'")
        if properties:
            spark.sql(f"ALTER TABLE {_quote(table)} SET" + props.replace(" TBLPROPERTIES", " TBLPROPERTIES"))
        spark.sql(f"REFRESH TABLE {_quote(table)}")
    else:
        schema = spark.read.parquet(location).schema.toDDL()
        spark.sql(f"CREATE TABLE {_quote(table)} ({schema}) USING parquet LOCATION '{location}'{props}")
    return spark.table(table)


def table_spec(spark: SparkSession, table: str) -> CollectionSpec:
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {_quote(table)}").collect()}
    return CollectionSpec.from_properties(props)


def validate_collection(df: DataFrame, spec: CollectionSpec) -> None:
    """Fail when a vector has the wrong length or a key is null or repeated."""
    key, vec = spec.key_column, spec.vector_column
    r = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
        F.count_distinct(F.col(key)).alias("keys"),
        F.count_if(F.coalesce(F.size(F.col(vec)) != spec.dim, F.lit(True))).alias("bad_dim"),
    ).collect()[0]
    problems = []
    if r["null_keys"]:
        problems.append(f"{r['null_keys']} null keys")
    if r["keys"] != r["n"] - r["null_keys"]:
        problems.append(f"{r['n'] - r['null_keys'] - r['keys']} repeated keys")
    if r["bad_dim"]:
        problems.append(f"{r['bad_dim']} vectors not {spec.dim} long")
    if problems:
        raise ValueError(f"collection {spec.collection} is invalid: " + ", ".join(problems))


def replace_collection(spark: SparkSession, table: str, rows: DataFrame, spec: CollectionSpec, root: str) -> DataFrame:
    """Full refresh: stage the new rows, validate them, then switch the table to them.

    If staging or validation fails the old collection stays as it was.
    """
    location = write_version(rows, root)
    validate_collection(spark.read.parquet(location), spec)
    return switch_table(spark, table, location, spec.as_properties())


def append_collection(spark: SparkSession, table: str, rows: DataFrame, spec: CollectionSpec, root: str) -> DataFrame:
    """Add rows to a collection: write a new version holding old and new rows, validate, switch."""
    if spark.catalog.tableExists(table):
        rows = spark.table(table).unionByName(rows)
    return replace_collection(spark, table, rows, spec, root)


def load_collection(spark: SparkSession, table: str, spec: CollectionSpec | None = None, cache: bool = False) -> DataFrame:
    """Rows of a written collection, checked against its spec (the stored one by default)."""
    spec = spec or table_spec(spark, table)
    df = spark.table(table)
    validate_collection(df, spec)
    if cache:
        df = df.persist()
    return df
