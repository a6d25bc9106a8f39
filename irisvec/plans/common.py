"""Inputs shared by the jobs: the image collection and its spec."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from irisvec.operators.collection import CollectionSpec, accepted_rows, load_spec
from irisvec.sources.tables import read_table

IMAGE_SPEC = "images_clip"


def image_spec(spark: SparkSession, tables_dir: str, name: str = IMAGE_SPEC) -> CollectionSpec:
    """The spec row of ``name``; vectors handed in by callers keep their own keys."""
    return load_spec(read_table(spark, tables_dir, "collection_specs"), name)


def image_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accepted rows of ``image_vectors``: what every image search reads."""
    spec = image_spec(spark, tables_dir)
    return accepted_rows(read_table(spark, tables_dir, "image_vectors"), spec)


# DuckDB reference for the accepted image rows; the other reference queries build on it.
ACCEPTED_ITEMS_SQL = """
WITH d AS (SELECT DISTINCT * FROM image_vectors),
kc AS (SELECT id, count(*) AS c FROM d WHERE id IS NOT NULL GROUP BY id),
r AS (
  SELECT d.*,
    CASE WHEN d.id IS NULL THEN 'null_key'
      WHEN kc.c > 1 THEN 'duplicate_key'
      WHEN d.encoder IS DISTINCT FROM 'clip-ViT-B-32' THEN 'wrong_encoder'
      WHEN d.vector IS NULL THEN 'null_vector'
      WHEN len(d.vector) <> 512 THEN 'wrong_dim'
      WHEN list_bool_or(list_transform(d.vector, lambda x: x IS NULL OR isnan(x) OR isinf(x))) THEN 'bad_element'
      WHEN list_sum(list_transform(d.vector, lambda x: x::DOUBLE * x::DOUBLE)) = 0 THEN 'zero_vector'
      WHEN d.path IS NULL THEN 'null_path'
      WHEN strlen(d.path) > 500 THEN 'path_too_long'
      ELSE 'ok' END AS reason
  FROM d LEFT JOIN kc ON d.id = kc.id)
"""


def with_items(sql_body: str) -> str:
    """Prefix a reference query with the accepted-items CTEs (``r`` holds reasons, ``items`` the ok rows)."""
    return ACCEPTED_ITEMS_SQL.rstrip() + ",\nitems AS (SELECT * EXCLUDE (reason) FROM r WHERE reason = 'ok')\n" + sql_body
