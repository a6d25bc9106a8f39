"""Change feeds for stored vectors: upserts and deletes merged by key.

The latest change per key is found with ``max_by`` over
(changed_at, change_id) in a grouped aggregate.  Partial aggregation runs
before the shuffle, so a key changed millions of times costs one row per
task, not one task's worth of rows.  The merge is an anti-join of the
collection against the changed keys plus a union of the surviving new
rows; arrival order never matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from irisvec.functions.vectors import is_valid_vector
from irisvec.session import new_work_dir

NORMALIZED_OP = "_op"


def normalized_changes(changes: DataFrame) -> DataFrame:
    """Distinct changes (a redelivery repeats the change_id) with the op trimmed and lower-cased."""
    return changes.dropDuplicates(["change_id"]).withColumn(NORMALIZED_OP, F.lower(F.trim(F.col("op"))))


def change_problem(dim: int = 512):
    """Why a normalized change is ignored, or null when it applies."""
    op = F.col(NORMALIZED_OP)
    return (
        F.when(F.col("id").isNull(), "null_key")
        .when(~op.isin("upsert", "delete") | op.isNull(), "unknown_op")
        .when((op == "upsert") & ~is_valid_vector("vector", dim), "bad_vector")
    )


def latest_per_key(changes: DataFrame, key: str = "id") -> DataFrame:
    """One change per key: latest changed_at, ties by larger change_id."""
    cols = [c for c in changes.columns if c != key]
    win = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(F.col("changed_at"), F.col("change_id")))
    return changes.groupBy(key).agg(win.alias("_w")).select(key, *[F.col(f"_w.{c}").alias(c) for c in cols])


def without_keys(start: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``start`` whose key is not among ``keys``.

    The keys are stored first, so Spark knows how many there are when it
    plans the join: few are sent to the rows, which then stay where they
    are, and many are joined by a shuffle that spreads the rows evenly.
    """
    spark = start.sparkSession
    folder = new_work_dir(spark, "changed-keys")
    keys.select(key).write.parquet(folder)
    return start.join(spark.read.schema(keys.select(key).schema).parquet(folder), on=key, how="left_anti")


def merge_changes(start: DataFrame, winners: DataFrame, key: str = "id") -> DataFrame:
    """Drop every key that has a winning change, then add the winning upserts as rows.

    ``winners`` holds one normalized change per key with the columns of
    ``start`` already filled for upserts.
    """
    kept = without_keys(start, winners, key)
    upserts = winners.where(F.col(NORMALIZED_OP) == "upsert").select(*start.columns)
    return kept.unionByName(upserts)


def upsert_rows(winners: DataFrame, columns: list[str]) -> DataFrame:
    """Upsert winners shaped as collection rows: new path, category and vector; no article or attrs."""
    values = {
        "path": F.col("path"),
        "category": F.col("category"),
        "vector": F.col("vector").cast("array<float>"),
        "article_id": F.lit(None).cast("long"),
        "attrs": F.lit(None).cast("string"),
        "created_at": F.col("changed_at"),
    }
    return winners.select("id", F.col(NORMALIZED_OP), *[values[c].alias(c) for c in columns if c != "id"])


def apply_upserts(start: DataFrame, changes: DataFrame, dim: int = 512) -> DataFrame:
    """Latest valid upsert per key replaces or adds the row; deletes are ignored."""
    valid = normalized_changes(changes).where(change_problem(dim).isNull() & (F.col(NORMALIZED_OP) == "upsert"))
    winners = upsert_rows(latest_per_key(valid), start.columns)
    return merge_changes(start, winners)


def apply_deletes(start: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows whose key has any delete in the feed are removed; upserts are ignored."""
    keys = (
        normalized_changes(changes)
        .where(F.col("id").isNotNull() & (F.col(NORMALIZED_OP) == "delete"))
        .select("id")
        .distinct()
    )
    return without_keys(start, keys)


def apply_changes(start: DataFrame, changes: DataFrame, dim: int = 512) -> DataFrame:
    """Latest valid change per key wins: an upsert replaces or adds the row, a delete removes it."""
    valid = normalized_changes(changes).where(change_problem(dim).isNull())
    winners = upsert_rows(latest_per_key(valid), start.columns)
    return merge_changes(start, winners)


def ignored_changes(changes: DataFrame, dim: int = 512) -> DataFrame:
    """Changes that apply to nothing, with the reason."""
    return (
        normalized_changes(changes)
        .withColumn("reason", change_problem(dim))
        .where(F.col("reason").isNotNull())
        .drop(NORMALIZED_OP)
    )


def change_counts(start: DataFrame, changes: DataFrame, dim: int = 512) -> DataFrame:
    """One row: upserted (existing keys replaced), inserted (new keys), deleted (existing keys removed), ignored."""
    norm = normalized_changes(changes)
    valid = norm.where(change_problem(dim).isNull())
    winners = latest_per_key(valid).select("id", F.col(NORMALIZED_OP).alias("w"))
    present = start.select("id", F.lit(True).alias("present"))
    joined = winners.join(present, on="id", how="left")
    counted = joined.agg(
        F.count_if((F.col("w") == "upsert") & F.col("present").isNotNull()).alias("upserted"),
        F.count_if((F.col("w") == "upsert") & F.col("present").isNull()).alias("inserted"),
        F.count_if((F.col("w") == "delete") & F.col("present").isNotNull()).alias("deleted"),
    )
    ignored = norm.where(change_problem(dim).isNotNull()).agg(F.count(F.lit(1)).alias("ignored"))
    return counted.crossJoin(ignored)
