"""Jobs over image listings and the ingest log: scans, counts, summaries, compaction, reconciliation."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from irisvec.operators import ingest_log as il
from irisvec.operators import rows as rw
from irisvec.plans.collections import NAMESPACE, collection_root
from irisvec.sources import catalog
from irisvec.sources.images import scan_listing
from irisvec.sources.tables import read_table

# Where the service's images live and which names an ingest reads.
IMAGE_PREFIX = "s3a://media-lake/images/"
IMAGE_GLOB = "*.jpg"


def scanned_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """image_files rows an ingest run reads (content included)."""
    return scan_listing(read_table(spark, tables_dir, "image_files"), IMAGE_PREFIX, IMAGE_GLOB)


def scan_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files an ingest run would read: glob on the name, no subfolders, hidden names skipped."""
    return scanned_files(spark, tables_dir).select("path", "modification_time", "length")


SCANNED_FILES_SQL = """sc AS (SELECT * FROM image_files WHERE starts_with(path, 's3a://media-lake/images/')
  AND position('/' IN substr(path, length('s3a://media-lake/images/') + 1)) = 0
  AND suffix(path, '.jpg')
  AND NOT starts_with(substr(path, length('s3a://media-lake/images/') + 1), '_')
  AND NOT starts_with(substr(path, length('s3a://media-lake/images/') + 1), '.'))"""

SCAN_IMAGES_SQL = f"WITH {SCANNED_FILES_SQL} SELECT path, modification_time, length FROM sc"


def count_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the number of files a run scans, empty files included."""
    return scanned_files(spark, tables_dir).agg(F.count(F.lit(1)).alias("files"))


COUNT_INPUTS_SQL = f"WITH {SCANNED_FILES_SQL} SELECT count(*) AS files FROM sc"


def require_files(files: DataFrame) -> DataFrame:
    """The file count, failing the run (before any write) when it is zero."""
    n = files.agg(F.count(F.lit(1)).alias("files")).collect()[0]["files"]
    if n == 0:
        raise RuntimeError("no input image matches; nothing was written")
    return files.sparkSession.createDataFrame([(n,)], "files long")


def require_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Like count_inputs, but no matching file fails the run."""
    return require_files(scanned_files(spark, tables_dir).select("path"))


REQUIRE_INPUTS_SQL = COUNT_INPUTS_SQL


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stable 64-bit key per scanned path; a collision fails the job."""
    return rw.assign_ids(scanned_files(spark, tables_dir).select("path")).select("path", "id")


def latest_ingest_per_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per path: first and last ingest, distinct runs and log rows."""
    return il.latest_ingest_per_path(read_table(spark, tables_dir, "ingest_log"))


LATEST_INGEST_PER_PATH_SQL = """SELECT path, min(processed_at) AS first_at, max(processed_at) AS last_at,
  count(DISTINCT processed_at) AS runs, count(*) AS rows FROM ingest_log GROUP BY path"""


def ingest_run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: rows, distinct paths, retry repeats, first-time paths."""
    return il.ingest_run_history(read_table(spark, tables_dir, "ingest_log"))


INGEST_RUN_HISTORY_SQL = """WITH f AS (SELECT path, min(processed_at) AS first_at FROM ingest_log GROUP BY path),
r AS (SELECT processed_at, count(*) AS rows, count(DISTINCT path) AS paths FROM ingest_log GROUP BY processed_at)
SELECT r.processed_at, r.rows, r.paths, r.rows - r.paths AS repeated,
  (SELECT count(*) FROM f WHERE f.first_at = r.processed_at) AS new_paths FROM r"""


def compact_ingest_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (path, processed_at) rows written to a new version, then the log table switched to it."""
    compacted = il.compact(read_table(spark, tables_dir, "ingest_log"))
    location = catalog.write_version(compacted, collection_root(spark, "ingest_log_compacted"))
    return catalog.switch_table(spark, f"{NAMESPACE}.ingest_log_compacted", location)


COMPACT_INGEST_LOG_SQL = "SELECT DISTINCT path, processed_at FROM ingest_log"


def ensure_ingest_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the ingest log in the catalog (namespace and table created only when absent)."""
    location = f"{tables_dir.rstrip('/')}/ingest_log.parquet"
    # One catalog entry per log location, so two folders never share a table.
    name = f"{NAMESPACE}_meta.image_ingest_log_{hashlib.sha256(location.encode()).hexdigest()[:12]}"
    return catalog.ensure_ingest_log(spark, name, location)


ENSURE_INGEST_LOG_SQL = "SELECT path, processed_at FROM ingest_log"


def reconcile_log_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files never logged, logged files gone from storage, files edited since their last ingest."""
    return il.reconcile(scanned_files(spark, tables_dir), read_table(spark, tables_dir, "ingest_log"))


RECONCILE_LOG_COLLECTION_SQL = f"""WITH {SCANNED_FILES_SQL},
l AS (SELECT path, max(processed_at) AS last_processed_at FROM ingest_log GROUP BY path),
j AS (SELECT coalesce(sc.path, l.path) AS path, sc.modification_time, l.last_processed_at FROM sc FULL OUTER JOIN l ON sc.path = l.path)
SELECT path, CASE WHEN last_processed_at IS NULL THEN 'not_logged' WHEN modification_time IS NULL THEN 'gone' ELSE 'changed' END AS status,
  modification_time, last_processed_at FROM j
WHERE last_processed_at IS NULL OR modification_time IS NULL OR modification_time > last_processed_at"""


