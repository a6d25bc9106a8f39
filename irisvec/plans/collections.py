"""Collection jobs: validated loads, full refreshes, batched writes, imports and change merges."""

from __future__ import annotations

import datetime as dt
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from irisvec.operators import changes as ch
from irisvec.operators import rows as rw
from irisvec.operators.collection import (
    CollectionSpec,
    dynamic_fields as _dynamic_fields,
    load_spec,
    with_reject_reason,
)
from irisvec.operators.knn import knn
from irisvec.plans.common import image_items, image_spec, with_items
from irisvec.plans.report import write_report
from irisvec.session import checkpoint_root, new_work_dir
from irisvec.sources import catalog
from irisvec.sources.batches import write_vectors as _write_vectors
from irisvec.sources.tables import read_table

COLLECTION_COLUMNS = ["id", "path", "vector", "category", "article_id", "attrs", "created_at"]
NAMESPACE = "irisvec"


def collection_root(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark).rstrip('/')}/collections/{name}"


def load_vectors(
    spark: SparkSession,
    rows: DataFrame,
    spec: CollectionSpec,
    table: str,
    work_dir: str,
    columns: list[str] = COLLECTION_COLUMNS,
) -> DataFrame:
    """Validate caller rows, write rejects with reasons, replace the collection with the accepted rows.

    Staging and validation happen before the table is switched, so a
    failure leaves the previous collection as it was.  Reports input,
    distinct, accepted and rejected counts.
    """
    reasoned = with_reject_reason(rows, spec).persist()
    try:
        reasoned.where(F.col("reason") != "ok").write.mode("overwrite").parquet(f"{work_dir}/rejects")
        accepted = reasoned.where(F.col("reason") == "ok").select(*columns)
        out = catalog.replace_collection(spark, table, accepted, spec, collection_root(spark, spec.collection))
        c = reasoned.agg(
            F.count(F.lit(1)).alias("distinct_rows"), F.count_if(F.col("reason") == "ok").alias("accepted")
        ).collect()[0]
        write_report(
            spark,
            {
                "input": rows.count(),
                "distinct_rows": c["distinct_rows"],
                "accepted": c["accepted"],
                "rejected": c["distinct_rows"] - c["accepted"],
            },
            f"{work_dir}/report",
        )
    finally:
        reasoned.unpersist()
    return out


def ingest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load caller-keyed image vectors into a fresh images collection; rejects go aside."""
    spec = image_spec(spark, tables_dir)
    rows = read_table(spark, tables_dir, "image_vectors")
    work = new_work_dir(spark, "ingest_vectors")
    return load_vectors(spark, rows, spec, f"{NAMESPACE}.{spec.collection}", work)


INGEST_VECTORS_SQL = with_items("SELECT id, path, vector, category, article_id, attrs, created_at FROM items")


def replace_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh of the images collection with the accepted rows only; spec stored as table properties."""
    spec = image_spec(spark, tables_dir)
    items = image_items(spark, tables_dir).select("id", "path", "vector")
    out = catalog.replace_collection(
        spark, f"{NAMESPACE}.{spec.collection}_vectors", items, spec, collection_root(spark, spec.collection + "_vectors")
    )
    return out.select("id", "path", "vector")


REPLACE_COLLECTION_SQL = with_items("SELECT id, path, vector FROM items")


def load_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the images collection written by ``ingest_vectors``, checked against its stored spec."""
    table = ingest_vectors(spark, tables_dir)
    name = f"{NAMESPACE}.{image_spec(spark, tables_dir).collection}"
    del table
    return catalog.load_collection(spark, name).select("id", "path", "vector")


LOAD_COLLECTION_SQL = REPLACE_COLLECTION_SQL


def write_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the accepted rows in bounded, counted batches; one (rows, bytes) row per batch."""
    items = image_items(spark, tables_dir).select("id", "path", "vector")
    return _write_vectors(items, new_work_dir(spark, "write_vectors") + "/batches")


# The declared columns of a caller-keyed vector file and the Spark types they must have.
BULK_REQUIRED = {"id": T.LongType(), "path": T.StringType(), "vector": T.ArrayType(T.FloatType())}


def check_file_schema(schema: T.StructType, required: dict = BULK_REQUIRED) -> None:
    fields = {f.name: f.dataType for f in schema.fields}
    for name, typ in required.items():
        if name not in fields:
            raise ValueError(f"import file lacks column {name}")
        got = fields[name]
        if isinstance(typ, T.ArrayType):
            if not (isinstance(got, T.ArrayType) and isinstance(got.elementType, (T.FloatType, T.DoubleType))):
                raise ValueError(f"column {name} has type {got.simpleString()}, expected array<float>")
        elif got != typ:
            raise ValueError(f"column {name} has type {got.simpleString()}, expected {typ.simpleString()}")


def import_files(
    spark: SparkSession, uri: str, spec: CollectionSpec, table: str, work_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Import vector files into a collection: schema check first, then row rules, append, rejects, report.

    Columns the spec does not declare are kept as one JSON object
    (``extra``) per row.
    """
    reader = spark.read.format(file_format)
    check_file_schema(reader.load(uri).schema)
    rows = reader.load(uri).withColumn("vector", F.col("vector").cast("array<float>"))
    files = len(reader.load(uri).inputFiles())
    reasoned = with_reject_reason(rows, spec).persist()
    try:
        reasoned.where(F.col("reason") != "ok").write.mode("overwrite").parquet(f"{work_dir}/rejects")
        accepted = _dynamic_fields(reasoned.where(F.col("reason") == "ok").drop("reason"), ["id", "path", "vector"])
        out = catalog.append_collection(spark, table, accepted, spec, collection_root(spark, spec.collection + "_import"))
        c = reasoned.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("reason") == "ok").alias("ok")).collect()[0]
        write_report(
            spark,
            {"files": files, "rows": rows.count(), "accepted": c["ok"], "rejected": c["n"] - c["ok"]},
            f"{work_dir}/report",
        )
    finally:
        reasoned.unpersist()
    return out


def bulk_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the image_vectors files into a new, empty collection keyed by the files' ids."""
    spec = image_spec(spark, tables_dir)
    work = new_work_dir(spark, "bulk_import")
    table = f"{NAMESPACE}.import_{work.rsplit('-', 1)[-1]}"
    return import_files(spark, f"{tables_dir.rstrip('/')}/image_vectors.parquet", spec, table, work)


BULK_IMPORT_SQL = with_items(
    """SELECT id, path, vector, json_object(
  'encoder', encoder, 'category', category, 'article_id', article_id, 'attrs', attrs,
  'created_at', strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ')) AS extra FROM items"""
)


# The smoke job's collection: five 2-d vectors, i/10 and (i+1)/10 for i in 1..5, and its query.
DEMO_ROWS = [(i, [i / 10, (i + 1) / 10], f"sample {i}") for i in range(1, 6)]
DEMO_QUERY = [0.3, 0.4]


def demo_search(spark: SparkSession, specs: DataFrame, k: int = 5) -> DataFrame:
    """Load the demo rows into a flat L2 collection (replacing it) and search it with the demo query."""
    spec = load_spec(specs, "demo_2d")
    schema = T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("vector", T.ArrayType(T.FloatType())),
            T.StructField(spec.text_column, T.StringType()),
        ]
    )
    rows = spark.createDataFrame(DEMO_ROWS, schema)
    table = f"{NAMESPACE}.{spec.collection}"
    coll = catalog.replace_collection(spark, table, rows, spec, collection_root(spark, spec.collection))
    inserted = coll.count()
    if inserted != len(DEMO_ROWS):
        raise RuntimeError(f"demo collection holds {inserted} rows, expected {len(DEMO_ROWS)}")
    write_report(spark, {"inserted": inserted}, new_work_dir(spark, "demo_report"))
    query = spark.createDataFrame([(0, DEMO_QUERY)], "query_id long, vector array<float>")
    hits = knn(coll, query, k=k, metric=spec.metric.lower())
    return hits.select("id", F.round("score", 6).alias("dist"), "rank")


def smoke_demo_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smoke job: five demo vectors, one flat L2 search; expects five ranked rows."""
    return demo_search(spark, read_table(spark, tables_dir, "collection_specs"))


SMOKE_DEMO_VECTORS_SQL = """
WITH d AS (SELECT i AS id, [(i / 10)::FLOAT, ((i + 1) / 10)::FLOAT] AS v FROM range(1, 6) t(i)),
s AS (SELECT id, round((v[1]::DOUBLE - 0.3::FLOAT::DOUBLE) ** 2 + (v[2]::DOUBLE - 0.4::FLOAT::DOUBLE) ** 2, 6) AS dist FROM d)
SELECT id::BIGINT AS id, dist, (row_number() OVER (ORDER BY dist, id))::INTEGER AS rank FROM s
"""


def upsert_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest valid upsert per key replaces or adds the row (deletes ignored)."""
    start = image_items(spark, tables_dir).select("id", "path", "category", "vector", "article_id", "created_at")
    return ch.apply_upserts(start, read_table(spark, tables_dir, "vector_changes"))


_VALID_CHANGES = """, c AS (SELECT * FROM (SELECT DISTINCT ON (change_id) * FROM vector_changes ORDER BY change_id)),
vc AS (SELECT *, lower(trim(op)) AS nop FROM c WHERE id IS NOT NULL AND lower(trim(op)) IN ('upsert', 'delete')
  AND (lower(trim(op)) = 'delete' OR (vector IS NOT NULL AND len(vector) = 512
  AND NOT list_bool_or(list_transform(vector, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
  AND list_sum(list_transform(vector, lambda x: x::DOUBLE * x::DOUBLE)) > 0)))
"""

UPSERT_VECTORS_SQL = with_items(
    _VALID_CHANGES
    + """, w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM vc WHERE nop = 'upsert') WHERE rn = 1)
SELECT id, path, category, vector, article_id, created_at FROM items WHERE id NOT IN (SELECT id FROM w)
UNION ALL SELECT id, path, category, vector, NULL::BIGINT, changed_at FROM w"""
)


def delete_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove rows whose key has a delete; the result is written to a new location and read back."""
    start = image_items(spark, tables_dir).select("id", "path", "category", "vector", "article_id", "created_at")
    kept = ch.apply_deletes(start, read_table(spark, tables_dir, "vector_changes"))
    location = catalog.write_version(kept, collection_root(spark, "images_after_deletes"))
    return spark.read.parquet(location)


DELETE_VECTORS_SQL = with_items(
    """SELECT id, path, category, vector, article_id, created_at FROM items
WHERE id NOT IN (SELECT id FROM vector_changes WHERE id IS NOT NULL AND lower(trim(op)) = 'delete')"""
)


def merge_change_feed(
    spark: SparkSession, start: DataFrame, changes: DataFrame, table: str, spec: CollectionSpec, work_dir: str
) -> DataFrame:
    """Merge a change feed into a collection: write the merged version, then switch; ignored changes aside."""
    start = start.persist()
    ch.ignored_changes(changes, spec.dim).write.mode("overwrite").parquet(f"{work_dir}/ignored_changes")
    counts = ch.change_counts(start, changes, spec.dim).collect()[0].asDict()
    merged = ch.apply_changes(start, changes, spec.dim)
    out = catalog.replace_collection(spark, table, merged, spec, collection_root(spark, table.split(".")[-1]))
    write_report(spark, counts, f"{work_dir}/report")
    start.unpersist()
    return out


def apply_vector_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the change feed into the images collection; the latest change per key wins."""
    spec = image_spec(spark, tables_dir)
    start = image_items(spark, tables_dir).select(*COLLECTION_COLUMNS)
    work = new_work_dir(spark, "apply_vector_changes")
    out = merge_change_feed(
        spark, start, read_table(spark, tables_dir, "vector_changes"), f"{NAMESPACE}.images_merged", spec, work
    )
    return out.select("id", "path", "category", "vector", "article_id", "attrs", "created_at")


APPLY_VECTOR_CHANGES_SQL = with_items(
    _VALID_CHANGES
    + """, w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM vc) WHERE rn = 1)
SELECT id, path, category, vector, article_id, attrs, created_at FROM items WHERE id NOT IN (SELECT id FROM w)
UNION ALL SELECT id, path, category, vector, NULL::BIGINT, NULL::VARCHAR, changed_at FROM w WHERE nop = 'upsert'"""
)


# ---- row-level steps over image_vectors -------------------------------------------------------


def drop_failed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of image_vectors whose vector is present."""
    return rw.drop_failed_embeddings(read_table(spark, tables_dir, "image_vectors"))


DROP_FAILED_EMBEDDINGS_SQL = "SELECT * FROM image_vectors WHERE vector IS NOT NULL"


def drop_empty_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose vector has at least one element; the rest are counted in a warning."""
    return rw.drop_empty_vectors(read_table(spark, tables_dir, "image_vectors"))


DROP_EMPTY_VECTORS_SQL = "SELECT * FROM image_vectors WHERE vector IS NOT NULL AND len(vector) > 0"


def stamp_processed_at(spark: SparkSession, tables_dir: str, run_ts: Optional[dt.datetime] = None) -> DataFrame:
    """id and path with one processing timestamp for the whole run."""
    ts = rw.run_timestamp(run_ts)
    return rw.stamp_processed_at(read_table(spark, tables_dir, "image_vectors").select("id", "path"), ts)


def project_outputs(spark: SparkSession, tables_dir: str, run_ts: Optional[dt.datetime] = None) -> DataFrame:
    """Collection columns (path, vector) of embedded rows; the log columns are written as a side output."""
    ts = rw.run_timestamp(run_ts)
    embedded = rw.drop_failed_embeddings(read_table(spark, tables_dir, "image_vectors"))
    collection, log_rows = rw.project_outputs(embedded, ts)
    log_rows.write.mode("overwrite").parquet(new_work_dir(spark, "project_outputs") + "/log_rows")
    return collection


PROJECT_OUTPUTS_SQL = "SELECT path, vector FROM image_vectors WHERE vector IS NOT NULL"


def rebalance(spark: SparkSession, tables_dir: str, writers: int = 2) -> DataFrame:
    """image_vectors spread round-robin over the writer tasks."""
    return rw.rebalance(read_table(spark, tables_dir, "image_vectors"), writers)


REBALANCE_SQL = "SELECT * FROM image_vectors"


def cast_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request vectors as 32-bit floats and image paths as strings."""
    req = read_table(spark, tables_dir, "search_requests")
    return rw.cast_vectors(req, "query_vector", "image_path").select(
        "request_id", F.col("image_path").alias("path"), F.col("query_vector").alias("vector")
    )


CAST_VECTORS_SQL = "SELECT request_id, image_path AS path, query_vector::FLOAT[] AS vector FROM search_requests"


def dynamic_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """id, path, vector plus the undeclared columns as one JSON object per row."""
    return _dynamic_fields(read_table(spark, tables_dir, "image_vectors"), ["id", "path", "vector"])


DYNAMIC_FIELDS_SQL = """SELECT id, path, vector, json_object(
  'encoder', encoder, 'category', category, 'article_id', article_id, 'attrs', attrs,
  'created_at', strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ')) AS extra FROM image_vectors"""


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct caller rows per conform reason and encoder: what a load keeps and why it drops the rest."""
    spec = image_spec(spark, tables_dir)
    reasoned = with_reject_reason(read_table(spark, tables_dir, "image_vectors"), spec)
    return reasoned.groupBy("reason", "encoder").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("keys")
    )


REJECT_SUMMARY_SQL = with_items(
    "SELECT reason, encoder, count(*) AS rows, count(DISTINCT id) AS keys FROM r GROUP BY reason, encoder"
)
