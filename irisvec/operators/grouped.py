"""Grouped top-k: the best groups (say, wiki articles) per query, a few hits each.

Two passes over the items, both inside Arrow batches. The queries are
stored in blocks of bounded size in the shared checkpoint folder, and
tasks read one block after another:

1. each run of items gives the best groups it holds for each query, by
   their best item. A group among a query's best is also among the best of
   the run that holds its best item, so Spark only has to merge these.
2. the items of each query's chosen groups are scored, and the best
   ``per_group`` of each group are ranked.

Neither pass shuffles item vectors or sends queries through the driver, and
a hot group is just rows in many batches, never one task's whole input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from irisvec.operators.knn import (
    DEFAULT_MAX_QUERY_BYTES,
    ITEM_BYTES,
    ITEM_CHUNK,
    PAIR_CHUNK,
    _best_of_each,
    _item_runs,
    _read_block,
    _write_blocks,
)
from irisvec.session import ensure_worker_imports, new_work_dir

# Queries scored per matrix product inside a task, bounding its memory.
QUERY_CHUNK = 512
# Items of chosen groups scored at a time, each with one query.
PAIRS = 1 << 18

_BEST_SCHEMA = T.StructType(
    [T.StructField("_qkey", T.LongType()), T.StructField("_group", T.LongType()), T.StructField("score", T.DoubleType())]
)
_HIT_SCHEMA = T.StructType(
    [
        T.StructField("_qkey", T.LongType()),
        T.StructField("_group", T.LongType()),
        T.StructField("_ikey", T.LongType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def _unit(X: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return X / np.where(norms > 0, norms, 1.0)[:, None]


class _Items:
    """A run of items in the order of their groups: group ``g`` holds rows ``starts[g]`` to ``starts[g + 1]``."""

    def __init__(self, batch: pa.RecordBatch, dim: int):
        group = batch.column(2).to_numpy()
        order = np.argsort(group, kind="stable")
        flat = pc.list_flatten(batch.column(1)).to_numpy(zero_copy_only=False)
        if flat.size != batch.num_rows * dim:
            raise ValueError(f"item vectors must all have {dim} elements")
        X = flat.reshape(-1, dim).astype(np.float64)
        norms = np.sqrt(np.einsum("ij,ij->i", X, X))
        order = order[(norms[order] > 0) & np.isfinite(norms[order])]  # a zero vector is near to nothing
        self.ids, self.X, self.norms = batch.column(0).to_numpy()[order], X[order], norms[order]
        self.units = _unit(self.X, self.norms)
        self.groups, starts, self.sizes = np.unique(group[order], return_index=True, return_counts=True)
        self.starts = np.append(starts, len(order))

    def exact(self, rows: np.ndarray, block: dict, queries: np.ndarray) -> np.ndarray:
        score = np.empty(len(rows))
        for start in range(0, len(rows), PAIR_CHUNK):
            i, j = rows[start : start + PAIR_CHUNK], queries[start : start + PAIR_CHUNK]
            score[start : start + PAIR_CHUNK] = np.einsum("ij,ij->i", self.X[i], block["Q"][j]) / (self.norms[i] * block["norms"][j])
        return score


def _read_queries(folder: str, number: int, code_mode: str | None) -> dict | None:
    block = _read_block(folder, number, code_mode)
    if block is not None:
        block["norms"] = np.sqrt(block["qsq"])
        block["units"] = _unit(block["Q"], block["norms"])
        block["usable"] = np.flatnonzero(block["norms"] > 0)
        if code_mode:
            # the groups that queries chose, in order, where each one's queries start, and those queries
            groups, queries = zip(*sorted(block["lists"].items()))
            starts = np.cumsum([0, *map(len, queries), 0])
            block["choices"] = np.append(groups, np.iinfo(np.int64).min), starts, np.concatenate(queries)
    return block


def _over_blocks(folder: str, n_blocks: int, code_mode: str | None, score: Callable[[_Items, dict], Iterator], schema: T.StructType):
    """A task's kernel: ``score`` of every run of items with every query block."""

    def kernel(batches):
        held, reached = {}, {}
        for run in _item_runs(batches, ITEM_BYTES if n_blocks > 1 else 1):
            for number in range(n_blocks):
                if number not in held:
                    held = {number: _read_queries(folder, number, code_mode)}
                if held[number] is None:
                    continue
                # what a block's queries have reached outlives the block
                held[number]["reached"] = reached.setdefault(number, np.full(len(held[number]["keys"]), -np.inf))
                for batch in (b.slice(start, ITEM_CHUNK) for b in run for start in range(0, b.num_rows, ITEM_CHUNK)):
                    for columns in score(_Items(batch, held[number]["Q"].shape[1]), held[number]):
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=schema.names)

    return kernel


def _best_groups(most: int):
    """(query, group, score): the groups of a run that can be among a query's ``most`` best, by their best item."""

    def score(items: _Items, block: dict):
        reached, usable = block["reached"], block["usable"]
        for q0 in range(0, len(usable) if len(items.ids) else 0, QUERY_CHUNK):
            queries = usable[q0 : q0 + QUERY_CHUNK]
            S = items.units @ block["units"][queries].T
            best = np.maximum.reduceat(S, items.starts[:-1], axis=0)
            # scores this close to the last one may tie with it once rounded to six decimals
            near = best >= reached[queries] - 2e-6
            rising = np.flatnonzero(np.count_nonzero(near, axis=0) >= most)
            if len(rising):
                last = np.partition(best[:, rising], len(best) - most, axis=0)[len(best) - most]
                reached[queries[rising]] = np.maximum(reached[queries[rising]], last)
                near[:, rising] &= best[:, rising] >= last - 2e-6
            group, query = np.nonzero(near)
            if not len(group):
                continue
            # the first of each group's items that has its best score
            many = items.sizes[group]
            pair = np.repeat(np.arange(len(group)), many)
            row = np.arange(len(pair)) + np.repeat(items.starts[group] - np.cumsum(many) + many, many)
            is_best = np.flatnonzero(S[row, query[pair]] == best[group, query][pair])
            row = row[is_best[np.unique(pair[is_best], return_index=True)[1]]]
            exact, group = items.exact(row, block, queries[query]), items.groups[group]
            top = _best_of_each(query, -exact, group, np.full(len(queries), most))
            yield block["keys"][queries[query[top]]], group[top], exact[top]

    return score


def _group_hits(per_group: int):
    """(query, group, item, score): the best ``per_group`` items of a run for each query that chose their group."""

    def score(items: _Items, block: dict):
        groups, starts, choosers = block["choices"]
        group = np.repeat(items.groups, items.sizes)
        at = np.searchsorted(groups[:-1], group)
        many = np.where(groups[at] == group, starts[at + 1] - starts[at], 0)
        done = np.cumsum(many)
        end = 0
        while end < len(group):
            first, before = end, done[end - 1] if end else 0
            end = max(first + 1, int(np.searchsorted(done, before + PAIRS, side="right")))
            part = many[first:end]
            row = np.repeat(np.arange(first, end), part)
            place = np.arange(len(row)) - np.repeat(np.cumsum(part) - part, part)
            query = choosers[np.repeat(starts[at[first:end]], part) + place]
            exact = items.exact(row, block, query)
            pair = np.unique(np.column_stack([query, group[row]]), axis=0, return_inverse=True)[1].ravel()
            top = _best_of_each(pair, -exact, items.ids[row], np.full(len(row), per_group))
            yield block["keys"][query[top]], group[row[top]], items.ids[row[top]], exact[top]

    return score


def grouped_knn(
    items: DataFrame,
    queries: DataFrame,
    *,
    group_column: str,
    groups: int = 10,
    per_group: int = 2,
    item_key: str = "id",
    item_vector: str = "vector",
    query_key: str = "query_id",
    query_vector: str = "vector",
    max_query_bytes: int = DEFAULT_MAX_QUERY_BYTES,
) -> DataFrame:
    """Per query the ``groups`` best groups by their best item (cosine), ``per_group`` hits each.

    Returns (query_key, group_column, item_key, score, group_rank, hit_rank).
    Scores are compared rounded to six decimals; ties go to the smaller
    item key within a group and the smaller group key between groups.
    Items with a null group take no part.
    """
    spark = items.sparkSession
    ensure_worker_imports(spark)
    isel = items.where(F.col(group_column).isNotNull()).select(
        F.col(item_key).cast("long"), F.col(item_vector), F.col(group_column).cast("long")
    )
    asked = queries.select(
        F.col(query_key).cast("long").alias("_qkey"), F.col(query_vector).alias("_qvector"), F.lit(per_group).alias("_k")
    )
    folder, n_blocks, asked = _write_blocks(asked, max_query_bytes)
    best = isel.mapInArrow(_over_blocks(folder, n_blocks, None, _best_groups(groups), _BEST_SCHEMA), _BEST_SCHEMA)
    best = best.groupBy("_qkey", "_group").agg(F.max("score").alias("score"))
    by_query = Window.partitionBy("_qkey").orderBy(F.round("score", 6).desc(), F.col("_group").asc())
    ranked = best.withColumn("group_rank", F.row_number().over(by_query)).where(F.col("group_rank") <= groups)
    # stored once, as both the second pass and the final ranks read the chosen groups
    table = new_work_dir(spark, "chosen-groups")
    ranked.select("_qkey", "_group", "group_rank").write.parquet(table)
    chosen = spark.read.schema("_qkey long, _group long, group_rank int").parquet(table)

    lists = chosen.groupBy("_qkey").agg(F.collect_list("_group").alias("_code"))
    folder, n_blocks, _ = _write_blocks(asked.join(lists, "_qkey"), max_query_bytes)
    hits = isel.mapInArrow(_over_blocks(folder, n_blocks, "int", _group_hits(per_group), _HIT_SCHEMA), _HIT_SCHEMA)
    by_group = Window.partitionBy("_qkey", "_group").orderBy(F.round("score", 6).desc(), F.col("_ikey").asc())
    hits = hits.withColumn("hit_rank", F.row_number().over(by_group)).where(F.col("hit_rank") <= per_group)
    return hits.join(chosen, on=["_qkey", "_group"]).select(
        F.col("_qkey").alias(query_key),
        F.col("_group").alias(group_column),
        F.col("_ikey").alias(item_key),
        "score",
        "group_rank",
        "hit_rank",
    )
