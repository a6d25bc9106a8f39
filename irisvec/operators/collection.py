"""Collections: a vector table plus a spec (key, dimension, metric, limits).

A collection is a plain table; the spec says what a valid row is.
``conform_collection`` gives every distinct input row the first rule it
breaks (or ``ok``), so bad rows become reject rows instead of failing a
load, and the accepted rows are what every search reads.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import Optional

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from irisvec.functions.vectors import bad_element, sq_norm


@dataclass(frozen=True)
class CollectionSpec:
    collection: str
    key_column: str = "id"
    auto_id: bool = False
    vector_column: str = "vector"
    dim: int = 512
    metric: str = "COSINE"
    index_type: str = "FLAT"
    nlist: Optional[int] = None
    text_column: str = "path"
    max_text_bytes: int = 500
    encoder: Optional[str] = None

    def as_properties(self) -> dict[str, str]:
        """Spec as string table properties, stored with the collection."""
        return {f"irisvec.{k}": ("" if v is None else str(v)) for k, v in asdict(self).items()}

    @staticmethod
    def from_properties(props: dict[str, str]) -> "CollectionSpec":
        vals = {k[len("irisvec."):]: v for k, v in props.items() if k.startswith("irisvec.")}
        return CollectionSpec(
            collection=vals["collection"],
            key_column=vals.get("key_column", "id"),
            auto_id=vals.get("auto_id", "False") == "True",
            vector_column=vals.get("vector_column", "vector"),
            dim=int(vals.get("dim", "512")),
            metric=vals.get("metric", "COSINE"),
            index_type=vals.get("index_type", "FLAT"),
            nlist=int(vals["nlist"]) if vals.get("nlist") else None,
            text_column=vals.get("text_column", "path"),
            max_text_bytes=int(vals.get("max_text_bytes", "500")),
            encoder=vals.get("encoder") or None,
        )


def load_spec(specs: DataFrame, name: str) -> CollectionSpec:
    """One row of a collection-spec table (a handful of rows) as a spec."""
    rows = specs.where(F.col("collection") == name).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"collection spec {name!r} not found exactly once")
    r = rows[0].asDict()
    return CollectionSpec(
        collection=r["collection"],
        key_column=r["key_column"],
        auto_id=bool(r["auto_id"]),
        vector_column=r["vector_column"],
        dim=int(r["dim"]),
        metric=r["metric"],
        index_type=r["index_type"],
        nlist=r.get("nlist"),
        text_column=r["text_column"],
        max_text_bytes=int(r["max_text_bytes"]),
        encoder=r.get("encoder"),
    )


# Reject reasons, in the order rules are checked.
REJECT_REASONS = [
    "null_key",
    "duplicate_key",
    "wrong_encoder",
    "null_vector",
    "wrong_dim",
    "bad_element",
    "zero_vector",
    "null_path",
    "path_too_long",
]


# 64-bit words of the filter that tells which keys may repeat: two megabytes at most, whatever the table holds.
FILTER_WORDS = 2**17


def split_by_repeated_key(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose key surely stands alone, and the others: all rows of repeated keys and a few more.

    Only keys are counted, and those that repeat set one bit each in a
    Bloom filter of fixed size. The filter is broadcast to the rows, so
    telling them apart shuffles none of their other columns.
    """
    place = F.pmod(F.xxhash64(key), F.lit(64 * FILTER_WORDS))
    repeated = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select(place.alias("_place"))
    word = F.shiftright("_place", 6).alias("_word")
    words = repeated.groupBy(word).agg(F.bit_or(F.expr("shiftleft(1L, int(_place & 63))")).alias("_bits"))
    bloom = F.broadcast(words)  # FILTER_WORDS rows at most
    is_set = (F.shiftright(place, 6) == F.col("_word")) & (F.getbit("_bits", place.bitwiseAND(63).cast("int")) == 1)
    return rows.join(bloom, is_set, "left_anti"), rows.join(bloom, is_set, "left_semi")


def with_reject_reason(rows: DataFrame, spec: CollectionSpec, check_encoder: bool = True) -> DataFrame:
    """Distinct rows of ``rows`` with a ``reason`` column: the first failed rule or 'ok'.

    Exact repeats count once.  A key is a duplicate when another distinct
    row carries it.  Rows whose key stands alone stay where they were
    read; only rows whose key repeats are shuffled and compared.  Their
    keys are counted with partial aggregation, so a hot key costs nothing
    extra, and joined back; Spark broadcasts the counts when its size
    estimate allows and splits skewed partitions otherwise.
    """
    key, vec, text = spec.key_column, spec.vector_column, spec.text_column
    single, rows = split_by_repeated_key(rows, key)
    distinct = rows.dropDuplicates()
    # Distinct rows per key, counted by a 96-bit row fingerprint (two independent hashes). Hashes
    # skip nulls, so where nulls stand and how long arrays are is hashed as well. This
    # branch shuffles (key, fingerprint) pairs only, never the vectors, and partial aggregation
    # keeps a hot key from landing whole in one task.
    cols = [F.col(c) for c in rows.columns]
    cols += [F.col(c).isNull() for c in rows.columns]
    for f in rows.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            cols += [F.size(f.name), F.transform(f.name, lambda x: x.isNull())]
    key_counts = (
        rows.groupBy(key)
        .agg(F.count_distinct(F.xxhash64(*cols), F.hash(*cols)).alias("_key_rows"))
        .where(F.col("_key_rows") > 1)
    )
    repeated = distinct.join(key_counts, on=key, how="left")
    joined = single.withColumn("_key_rows", F.lit(None).cast("long")).unionByName(repeated)
    v = F.col(vec)
    reason = (
        F.when(F.col(key).isNull(), "null_key")
        .when(F.col("_key_rows").isNotNull(), "duplicate_key")
    )
    if check_encoder and spec.encoder is not None and "encoder" in rows.columns:
        reason = reason.when(~F.coalesce(F.col("encoder") == F.lit(spec.encoder), F.lit(False)), "wrong_encoder")
    reason = (
        reason.when(v.isNull(), "null_vector")
        .when(F.size(v) != spec.dim, "wrong_dim")
        .when(bad_element(v), "bad_element")
        .when(sq_norm(v) == 0, "zero_vector")
        .when(F.col(text).isNull(), "null_path")
        .when(F.octet_length(F.col(text)) > spec.max_text_bytes, "path_too_long")
        .otherwise("ok")
    )
    return joined.withColumn("reason", reason).drop("_key_rows")


def conform_collection(rows: DataFrame, spec: CollectionSpec) -> DataFrame:
    """(id, path, reason) per distinct input row."""
    out = with_reject_reason(rows, spec)
    return out.select(
        F.col(spec.key_column).alias("id"), F.col(spec.text_column).alias("path"), "reason"
    )


def accepted_rows(rows: DataFrame, spec: CollectionSpec) -> DataFrame:
    """The distinct rows that pass every rule, with their original columns."""
    return with_reject_reason(rows, spec).where(F.col("reason") == "ok").drop("reason")


def rejected_rows(rows: DataFrame, spec: CollectionSpec) -> DataFrame:
    return with_reject_reason(rows, spec).where(F.col("reason") != "ok")


def dynamic_fields(rows: DataFrame, declared: list[str], name: str = "extra") -> DataFrame:
    """Declared columns plus one JSON object of the other columns, null values left out.

    Timestamps are written as ISO-8601 UTC text with microseconds.
    """
    extras = [c for c in rows.columns if c not in declared]
    if not extras:
        return rows.select(*declared, F.lit("{}").alias(name))
    # to_json leaves out null fields; an all-null struct gives '{}'.
    js = F.to_json(
        F.struct(*[F.col(c) for c in extras]),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC", "ignoreNullFields": "true"},
    )
    return rows.select(*declared, F.coalesce(js, F.lit("{}")).alias(name))


def collection_stats(items: DataFrame, by: str = "category", vector: str = "vector") -> DataFrame:
    """Per group: items, distinct non-null paths, rows with an article, unit-length vectors."""
    n = F.sqrt(sq_norm(F.col(vector)))
    return items.groupBy(by).agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct(F.col("path")).alias("paths"),
        F.count(F.col("article_id")).alias("with_article"),
        F.count_if(F.abs(n - 1.0) <= 0.001).alias("unit"),
    )
