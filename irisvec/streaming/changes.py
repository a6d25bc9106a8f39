"""Apply a change feed as it arrives, late changes included.

Each micro-batch stores only its own latest valid change per key (its
state delta, named by batch id).  The collection is the start rows with
the latest change per key over all deltas applied: ``max_by`` over
(changed_at, change_id) is associative, so arrival order, late rows,
redeliveries and restarts cannot change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from irisvec.operators import changes as ch
from irisvec.streaming.common import read_batches, run, write_batch

STATE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("change_id", T.LongType()),
        T.StructField("_op", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("vector", T.ArrayType(T.FloatType())),
        T.StructField("changed_at", T.TimestampType()),
    ]
)


def change_stream(changes: DataFrame, out: str, checkpoint: str, dim: int = 512, available_now: bool = True):
    """Record each micro-batch's latest valid change per key, and its ignored changes, under its batch id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        norm = ch.normalized_changes(batch)
        valid = norm.where(ch.change_problem(dim).isNull()).select(*[f.name for f in STATE_SCHEMA.fields])
        write_batch(ch.latest_per_key(valid).select(*[f.name for f in STATE_SCHEMA.fields]), out, "state", batch_id)
        write_batch(ch.ignored_changes(batch, dim), out, "ignored", batch_id)

    return run(changes, handle, checkpoint, available_now)


def collection_after(start: DataFrame, out: str) -> DataFrame:
    """The start rows with the latest recorded change per key applied."""
    state = read_batches(start.sparkSession, out, "state", STATE_SCHEMA)
    winners = ch.upsert_rows(ch.latest_per_key(state), start.columns)
    return ch.merge_changes(start, winners)


__all__ = ["change_stream", "collection_after"]
