"""Shared helpers: per-text columns computed in Arrow batches, and the held-out fold."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from irisvec.session import ensure_worker_imports, new_work_dir

# Rows whose texts and results a worker holds as Python objects at a time.
ROWS_AT_ONCE = 1000

ARROW_TYPES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<bigint>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null counts as empty."""
    return [b or b"" for b in column.cast(pa.binary()).to_pylist()]


def give_back_memory() -> None:
    """Return freed memory to the machine: Spark reuses Python workers, and the next step may need it elsewhere."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


def add_text_columns(
    docs: DataFrame,
    fields: dict[str, str],
    start: Callable[[], Callable[[list[bytes]], list]],
    text: str = "text",
) -> DataFrame:
    """``docs`` with new columns computed from the text column in Arrow batches.

    ``start`` runs once per task and returns the batch function, which
    takes the texts as UTF-8 bytes (null: empty) and returns one list or
    array per field. Every other column passes through; an input column
    whose name equals a new one (in any case) is replaced.
    """
    ensure_worker_imports(docs.sparkSession)
    new = {name.lower() for name in fields}
    kept = [f for f in docs.schema.fields if f.name.lower() not in new]
    types = {name: ARROW_TYPES[kind] for name, kind in fields.items()}
    schema = T.StructType(kept + T.StructType.fromDDL(", ".join(f"`{n}` {k}" for n, k in fields.items())).fields)
    # the text travels as the last column, so it is there even when a new column replaces it
    source = docs.select(*[F.col(f"`{f.name}`") for f in kept], F.col(f"`{text}`").alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_columns = start()
        for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE)):
            made = batch_columns(text_bytes(batch.column(batch.num_columns - 1)))
            arrays = [pa.array(values, type=kind) for values, kind in zip(made, types.values(), strict=True)]
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + arrays, names=[f.name for f in schema.fields])
        batch_columns = batch = made = arrays = None
        give_back_memory()

    return source.mapInArrow(run, schema)


def fold(key: str | Column, folds: int) -> Column:
    """Stable fold of a row: crc32 of its key as text, modulo the number of folds."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % F.lit(folds)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class WordHashes(dict):
    """64-bit hash of each word, kept while the table is small."""

    MOST = 200_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.MOST:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


# Odd multipliers, one for each place in a window of words.
PLACES = np.array([xxhash.xxh3_64_intdigest(b"place", seed=i) | 1 for i in range(64)], np.uint64)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """64-bit hash of every ``width`` consecutive words; shorter texts have none."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total += words[i : i + n] * PLACES[i]
    total ^= total >> np.uint64(32)
    total *= np.uint64(0x9E3779B97F4A7C15)
    total ^= total >> np.uint64(29)
    return total


def bounded_sample(docs: DataFrame, labels: DataFrame, stratum: str, most: int) -> DataFrame:
    """doc_id, text and label of at most about ``most`` documents for each value of ``stratum`` in ``labels``.

    Only for fitting models. A hash of the doc_id chooses, so the sample is
    stable, and a stratum with fewer rows is taken whole. The choice is
    made among the labels; their bounded number of ids is then sent to the
    scan of ``docs``, whose texts are never shuffled.
    """
    labels = labels.select("doc_id", stratum).where(F.col(stratum).isNotNull())
    sizes = labels.groupBy(stratum).agg(F.count(F.lit(1)).alias("__rows"))
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit("sample")), F.lit(1_000_000))
    chosen = labels.join(sizes, stratum).where(place < F.lit(1_000_000.0 * most) / F.col("__rows")).drop("__rows")
    return docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
