"""Write rows in bounded batches, each counted, for stores with request limits.

Each task cuts its Arrow batches into slices of at most ``max_rows`` rows
and ``max_bytes`` bytes and hands every slice to a writer; the writer's
own count is returned per batch, so the counts add up to the rows
written, and a failing batch fails the task (and, after Spark's retries,
the job) rather than being counted as zero.  The default writer stores
each batch as a Parquet file whose name is fixed by partition and batch
number, so a retried task overwrites its own files instead of adding
copies.
"""

from __future__ import annotations

from typing import Callable, Optional

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from irisvec.sources.storage import open_storage

# A store's request limits: rows per insert and bytes per request.
MAX_BATCH_ROWS = 32768
MAX_BATCH_BYTES = 64 * 1024 * 1024

BATCH_SCHEMA = T.StructType([T.StructField("rows", T.LongType()), T.StructField("bytes", T.LongType())])


def parquet_batch_writer(folder: str) -> Callable:
    """A writer storing each batch as ``part-<partition>-<batch>.parquet`` under ``folder``."""

    def write(table, partition: int, number: int) -> int:
        import pyarrow.parquet as pq

        fs, base = open_storage(folder)
        fs.create_dir(base, recursive=True)
        pq.write_table(table, f"{base}/part-{partition:05d}-{number:05d}.parquet", filesystem=fs)
        return table.num_rows

    return write


def write_in_batches(
    df: DataFrame,
    writer: Callable,
    max_rows: int = MAX_BATCH_ROWS,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Run ``writer(table, partition, batch_no) -> rows`` over bounded slices; one (rows, bytes) row per batch."""

    def run(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        number = 0
        pending, pending_rows, pending_bytes = [], 0, 0

        def flush():
            nonlocal number, pending, pending_rows, pending_bytes
            table = pa.Table.from_batches(pending)
            size = table.nbytes
            written = writer(table, part, number)
            if written != table.num_rows:
                raise RuntimeError(f"batch {part}/{number}: wrote {written} of {table.num_rows} rows")
            number += 1
            pending, pending_rows, pending_bytes = [], 0, 0
            return pa.RecordBatch.from_arrays(
                [pa.array([written], pa.int64()), pa.array([size], pa.int64())], names=["rows", "bytes"]
            )

        for rb in batches:
            start = 0
            while start < rb.num_rows:
                per_row = max(1, rb.nbytes // max(rb.num_rows, 1))
                room_rows = min(max_rows - pending_rows, max(1, (max_bytes - pending_bytes) // per_row))
                piece = rb.slice(start, room_rows)
                if pending and pending_bytes + piece.nbytes > max_bytes:
                    yield flush()
                    continue
                pending.append(piece)
                pending_rows += piece.num_rows
                pending_bytes += piece.nbytes
                start += piece.num_rows
                if pending_rows >= max_rows or pending_bytes >= max_bytes:
                    yield flush()
        if pending:
            yield flush()

    return df.mapInArrow(run, BATCH_SCHEMA)


def write_vectors(df: DataFrame, folder: str, writer: Optional[Callable] = None) -> DataFrame:
    """Write ``df`` to ``folder`` (or through ``writer``) in bounded batches; returns the per-batch counts."""
    return write_in_batches(df, writer or parquet_batch_writer(folder))
