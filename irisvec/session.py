"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def local_session(app_name: str = "irisvec", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """Session for tests and single-machine runs; clusters bring their own."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (spark.checkpoint.dir).

    When the session names none (a local run), a folder under the
    session's warehouse directory is set as the checkpoint directory, so
    both ``DataFrame.checkpoint`` and the jobs' staged tables land in one
    shared place.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    root = warehouse.rstrip("/") + "/_irisvec_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's staged tables, under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_worker_imports(spark: SparkSession) -> None:
    """Let local Python workers import this package.

    Clusters ship the package with ``--py-files`` or an image; in local
    mode the workers inherit ``sc.environment``, so the package's parent
    folder is added to their PYTHONPATH there.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    current = sc.environment.get("PYTHONPATH", "")
    if root not in current.split(os.pathsep):
        sc.environment["PYTHONPATH"] = os.pathsep.join(p for p in (root, current) if p)


def exists(spark: SparkSession, uri: str) -> bool:
    """Whether a path exists, asked through the Hadoop file system of the URI."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


__all__ = ["local_session", "checkpoint_root", "new_work_dir", "exists", "ensure_worker_imports"]
