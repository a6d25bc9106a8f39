"""Exact top-k vector search as a grid of query blocks and item batches.

Scoring every item against every query is a dense matrix product, which
Spark expressions cannot do efficiently (array lambdas are interpreted
per row).  Instead the queries are written once, in blocks of bounded
size, to the shared checkpoint folder.  Inside ``mapInArrow`` each task
reads its share of the item table once and multiplies it with one query
block after another; no query passes through the driver, and a task holds
one block and a bounded run of items.  Only the candidates that can still
be in a query's top k leave a task.  Spark then ranks the few candidates
per query with a ``row_number`` window whose limit is pushed below the
shuffle (``WindowGroupLimit``), so only about k rows per query and task
cross the network.  For cosine queries that want many hits a first pass
counts the scores of all items in narrow steps: it gives each such query a
score that at least k items reach, and no task returns items below it.

Items may carry a code (a category, an inverted-list cell): each batch is
split by code and every part is multiplied only with the queries allowed
to see that code.  A category filter therefore costs nothing extra, and
an IVF probe of ``nprobe`` of ``nlist`` cells costs ``nprobe / nlist`` of
an exhaustive scan.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import Optional

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from irisvec.session import ensure_worker_imports, new_work_dir
from irisvec.sources.storage import open_storage

# Largest query block that a task holds, in bytes of float64 vectors.
DEFAULT_MAX_QUERY_BYTES = 32 * 1024 * 1024
# Items read before the next query block is taken, in bytes.
ITEM_BYTES = 32 * 1024 * 1024
# Queries scored per matrix product inside a task, bounding its memory.
QUERY_CHUNK = 1024
# Items scored per matrix product.
ITEM_CHUNK = 2048
# Pairs whose vectors are held side by side, to compute their exact scores.
PAIR_CHUNK = 4096
# Queries that want more hits than this have the scores of all items counted first, in so many equal steps from -1 to 1.
MANY_HITS = 64
STEPS = 1024

CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("_qkey", T.LongType()),
        T.StructField("_ikey", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("_k", T.IntegerType()),
    ]
)


def _item_runs(batches: Iterator[pa.RecordBatch], most_bytes: int) -> Iterator[list[pa.RecordBatch]]:
    run, size = [], 0
    for batch in batches:
        run.append(batch)
        size += batch.nbytes
        if size >= most_bytes:
            yield run
            run, size = [], 0
    if run:
        yield run


def _best_of_each(query: np.ndarray, cost: np.ndarray, key: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Positions of the ``k[query]`` pairs of each query with the lowest cost to six decimals, ties by smaller key."""
    compared = np.sign(cost) * np.floor(np.abs(cost) * 1e6 + 0.5)
    order = np.lexsort((key, compared, query))
    place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
    return order[place < k[query[order]]]


def _make_kernel(folder: str, n_blocks: int, metric: str, code_mode: Optional[str], carry: tuple, out_schema, chunk: int = QUERY_CHUNK, count: bool = False):
    """Scores the items of a task against all query blocks: candidates, or with ``count`` how many scores lie in each step."""

    def kernel(batches):
        held, reached = {}, {}
        # with one block there is nothing to wait for
        for run in _item_runs(batches, ITEM_BYTES if n_blocks > 1 else 1):
            for b in range(n_blocks):
                if b not in held:
                    held = {b: _read_block(folder, b, code_mode)}
                if held[b] is not None and count:
                    counts = np.zeros((len(held[b]["keys"]), STEPS), dtype=np.int64)
                    for _ in score(run, held[b], None, counts):
                        pass
                    yield highest(b, held[b], counts)
                elif held[b] is not None:
                    reached.setdefault(b, held[b]["floor"].copy())
                    yield from score(run, held[b], reached[b])

    def highest(b, st, counts):
        # steps below a query's k best items of this run can't raise the score that k items reach
        above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        query, step = np.nonzero((counts > 0) & (above < st["k"][:, None]))
        columns = [np.full(len(query), b), query, st["keys"][query], st["k"][query], step, counts[query, step]]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=out_schema)

    def score(batches, st, reached, counts=None):
        def margin(x):
            # Scores this close to the k-th may tie with it once rounded to six decimals.
            return 1e-6 + 1e-9 * np.abs(x)

        qkeys, Q, qsq, ks = st["keys"], st["Q"], st["qsq"], st["k"]
        lists = st.get("lists")  # code -> query indices allowed to see items of that code
        open_queries = st.get("open")  # queries that see every item
        values = st.get("values")
        d = Q.shape[1]
        qn = np.sqrt(qsq)
        schema = out_schema
        first_carry = 3 if code_mode is not None else 2

        def block(X, ids, qidx, rows, rb):
            n = X.shape[0]
            xsq = np.einsum("ij,ij->i", X, X)
            xn = np.sqrt(xsq)
            for q0 in range(0, len(qidx), chunk):
                qi = qidx[q0 : q0 + chunk]
                S = X @ Q[qi].T
                if metric == "cosine":
                    S /= xn[:, None] * qn[None, qi]
                else:
                    S = -(xsq[:, None] + qsq[None, qi] - 2.0 * S)
                S[~np.isfinite(S)] = -np.inf  # a zero vector must not set the threshold
                if counts is not None:
                    item, query = np.nonzero(S > -np.inf)
                    step = np.clip((S[item, query] + 1.0) * (STEPS / 2), 0, STEPS - 1).astype(np.int64)
                    counts[qi] += np.bincount(query * STEPS + step, minlength=len(qi) * STEPS).reshape(-1, STEPS)
                    continue
                kk = np.minimum(ks[qi], n)
                kmax = int(kk.max())
                if kmax <= 0:
                    continue
                top = -np.partition(-S, kmax - 1, axis=0)[:kmax] if kmax < n else S
                top = -np.sort(-top, axis=0)
                thr = top[np.maximum(kk - 1, 0), np.arange(len(qi))]
                reached[qi] = np.where((kk > 0) & (kk == ks[qi]), np.maximum(reached[qi], thr), reached[qi])
                thr = np.maximum(thr, reached[qi])
                thr = np.where(kk > 0, thr - margin(thr), np.inf)
                ii, jj = np.nonzero((S >= thr[None, :]) & np.isfinite(S))
                if ii.size == 0:
                    continue
                exact = np.empty(len(ii))
                for p0 in range(0, len(ii), PAIR_CHUNK):
                    pair = slice(p0, p0 + PAIR_CHUNK)
                    a, b = X[ii[pair]], Q[qi[jj[pair]]]
                    if metric == "cosine":
                        exact[pair] = np.einsum("ij,ij->i", a, b) / (xn[ii[pair]] * qn[qi[jj[pair]]])
                    else:
                        exact[pair] = np.einsum("ij,ij->i", a - b, a - b)
                # however many items tie with the k-th, only k of them can be hits
                best = _best_of_each(jj, exact if metric == "l2" else -exact, ids[ii], ks[qi])
                ii, exact, qq = ii[best], exact[best], qi[jj[best]]
                take = pa.array(rows[ii])
                extra = [rb.column(first_carry + c).take(take) for c in range(len(carry))]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(qkeys[qq], pa.int64()),
                        pa.array(ids[ii], pa.int64()),
                        pa.array(exact, pa.float64()),
                        pa.array(ks[qq].astype(np.int32), pa.int32()),
                    ]
                    + extra,
                    schema=schema,
                )

        everyone = np.arange(len(qkeys))
        for rb in (rb.slice(start, ITEM_CHUNK) for rb in batches for start in range(0, rb.num_rows, ITEM_CHUNK)):
            n = rb.num_rows
            ids = rb.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            flat = pc.list_flatten(rb.column(1)).to_numpy(zero_copy_only=False)
            if flat.size != n * d:
                raise ValueError(f"item vectors must all have {d} elements")
            X = flat.astype(np.float64).reshape(n, d)
            if code_mode is None:
                yield from block(X, ids, everyone, np.arange(n), rb)
                continue
            if code_mode == "string":
                codes = pc.index_in(rb.column(2), value_set=values).fill_null(-1).to_numpy(zero_copy_only=False)
            else:
                codes = rb.column(2).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
            order = np.argsort(codes, kind="stable")
            sc = codes[order]
            bounds = np.flatnonzero(np.r_[True, sc[1:] != sc[:-1], True])
            for b0, b1 in zip(bounds[:-1], bounds[1:]):
                code = int(sc[b0])
                rows = order[b0:b1]
                allowed = lists.get(code)
                qidx = open_queries if allowed is None else np.union1d(allowed, open_queries)
                if qidx.size:
                    yield from block(X[rows], ids[rows], qidx, rows, rb)

    return kernel


def _write_blocks(
    queries: DataFrame, max_query_bytes: int, finish: Callable[[DataFrame], DataFrame] = lambda written: written
) -> tuple[str, int, DataFrame]:
    """Write the queries in blocks of bounded size: the folder, the number of blocks and the queries as written.

    ``finish`` may add columns to the written queries before they go into blocks.
    """
    spark = queries.sparkSession
    folder = new_work_dir(spark, "query-blocks")
    queries.write.parquet(f"{folder}/all")
    written = spark.read.schema(queries.schema).parquet(f"{folder}/all")
    numbers, rows = written.agg(F.sum(F.size("_qvector")), F.count(F.lit(1))).first()
    n_blocks = math.ceil((8 * (numbers or 0) + 64 * rows) / max_query_bytes)
    block = F.monotonically_increasing_id() % F.lit(max(n_blocks, 1))
    finish(written).withColumn("_block", block.cast("int")).repartition("_block").write.partitionBy("_block").parquet(f"{folder}/blocks")
    return f"{folder}/blocks", n_blocks, written


def _read_block(folder: str, block: int, code_mode: Optional[str]) -> Optional[dict]:
    """One query block as arrays, with the queries that may see each code; None if no query fell into it."""
    files, path = open_storage(f"{folder}/_block={block}")
    if files.get_file_info(path).type == pafs.FileType.NotFound:
        return None
    rows = pq.read_table(path, filesystem=files, partitioning=None).combine_chunks()
    vectors = pc.list_flatten(rows["_qvector"]).to_numpy().astype(np.float64)
    if rows["_qvector"].null_count or len(pc.unique(pc.list_value_length(rows["_qvector"]))) != 1:
        raise ValueError("query vectors must all have the same length")
    Q = vectors.reshape(rows.num_rows, -1)
    ks = rows["_k"].fill_null(0).to_numpy().astype(np.int64)
    state = {"keys": rows["_qkey"].to_numpy(), "Q": Q, "qsq": np.einsum("ij,ij->i", Q, Q), "k": ks}
    floor = rows["_floor"].fill_null(-np.inf).to_numpy() if "_floor" in rows.column_names else np.full(len(Q), -np.inf)
    state["floor"] = np.array(floor)
    if code_mode is None:
        return state
    query = np.arange(rows.num_rows)
    if code_mode == "string":
        state["values"] = pc.unique(rows["_code"].drop_null())
        codes = pc.index_in(rows["_code"], value_set=state["values"]).fill_null(-1).to_numpy().astype(np.int64)
    else:
        query = pc.list_parent_indices(rows["_code"]).to_numpy()
        codes = pc.list_flatten(rows["_code"]).to_numpy().astype(np.int64)
    order = np.argsort(codes, kind="stable")
    found, starts = np.unique(codes[order], return_index=True)
    lists = dict(zip(found.tolist(), np.split(query[order], starts[1:]))) if len(found) else {}
    state["open"] = lists.pop(-1, query[:0]) if code_mode == "string" else query[:0]
    state["lists"] = lists
    return state


def _with_floors(written: DataFrame, items: DataFrame, code_mode: Optional[str], max_query_bytes: int) -> DataFrame:
    """Add ``_floor`` to cosine queries that want many hits: a score that at least k of the items reach, or null."""
    from pyspark.sql.pandas.types import to_arrow_schema

    folder, n_blocks, _ = _write_blocks(written.where(F.col("_k") > MANY_HITS), max_query_bytes)
    if n_blocks == 0:
        return written
    query = ["_block", "_place", "_qkey", "_k"]
    schema = T.StructType([T.StructField(name, T.LongType()) for name in [*query, "_step", "_n"]])
    kernel = _make_kernel(folder, n_blocks, "cosine", code_mode, (), to_arrow_schema(schema), count=True)
    steps = items.mapInArrow(kernel, schema).groupBy(*query, "_step").agg(F.sum("_n").alias("_n"))
    above = F.sum("_n").over(Window.partitionBy(*query).orderBy(F.col("_step").desc()))
    enough = F.max(F.when(F.col("_above") >= F.col("_k"), F.col("_step") * F.lit(2.0 / STEPS) - 1.0))
    floors = steps.withColumn("_above", above).groupBy(*query).agg(F.coalesce(enough, F.lit(-2.0)).alias("_floor"))
    # keys may repeat with other vectors: the lowest score holds for all of them
    lowest = floors.groupBy("_qkey").agg(F.min("_floor").alias("_floor"))
    floor = F.when(F.col("_k") > MANY_HITS, F.col("_floor"))
    return written.join(lowest, "_qkey", "left").withColumn("_floor", floor)


def topk_candidates(
    items: DataFrame,
    queries: DataFrame,
    *,
    metric: str = "cosine",
    k: int = 10,
    item_key: str = "id",
    item_vector: str = "vector",
    query_key: str = "query_id",
    query_vector: str = "vector",
    k_column: Optional[str] = None,
    item_filter: Optional[str] = None,
    query_filter: Optional[str] = None,
    item_cell: Optional[str] = None,
    query_cells: Optional[str] = None,
    carry: tuple = (),
    max_query_bytes: int = DEFAULT_MAX_QUERY_BYTES,
) -> tuple[DataFrame, int]:
    """Candidates (_qkey, _ikey, score, _k) that may be in each query's top k, and the largest k.

    ``metric`` is 'cosine' (higher wins) or 'l2' (squared distance, lower
    wins; the kernel ranks by its negation and emits the distance).  The
    per-query k comes from ``k_column`` when given.  With ``item_filter``
    and ``query_filter``, a query with a non-null filter value only sees
    items whose value equals it exactly.  With ``item_cell`` and
    ``query_cells`` (an array of cells per query), a query only sees items
    of its cells.  Item columns named in ``carry`` ride along with each
    candidate, so no join back to the items is needed.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    spark = items.sparkSession
    metric = metric.lower()
    if metric not in ("cosine", "l2"):
        raise ValueError(f"unknown metric {metric}")
    code_mode = None
    qcols = [
        F.col(query_key).cast("long").alias("_qkey"),
        F.col(query_vector).alias("_qvector"),
        (F.col(k_column).cast("int") if k_column else F.lit(k)).alias("_k"),
    ]
    icols = [F.col(item_key).cast("long"), F.col(item_vector)]
    if item_filter is not None and query_filter is not None:
        code_mode = "string"
        qcols.append(F.col(query_filter).cast("string").alias("_code"))
        icols.append(F.col(item_filter).cast("string"))
    elif item_cell is not None and query_cells is not None:
        code_mode = "int"
        qcols.append(F.col(query_cells).alias("_code"))
        icols.append(F.col(item_cell).cast("long"))
    icols += [F.col(c) for c in carry]
    qsel = queries.select(*qcols)
    isel = items.select(*icols)
    out_struct = T.StructType(list(CANDIDATE_SCHEMA.fields) + [items.schema[c] for c in carry])
    arrow_schema = to_arrow_schema(out_struct)

    ensure_worker_imports(spark)
    if metric == "cosine":
        folder, n_blocks, written = _write_blocks(
            qsel, max_query_bytes, lambda asked: _with_floors(asked, isel, code_mode, max_query_bytes)
        )
    else:
        folder, n_blocks, written = _write_blocks(qsel, max_query_bytes)
    if n_blocks == 0:
        return spark.createDataFrame([], out_struct), 0
    k_max = written.agg(F.max("_k")).first()[0] or 0
    if code_mode == "int":
        # Only cells some query probes are read; with items partitioned by cell this prunes files.
        probed = [r[0] for r in written.select(F.explode("_code")).distinct().collect()]
        isel = isel.where(F.col(isel.columns[2]).isin(probed))
    return isel.mapInArrow(_make_kernel(folder, n_blocks, metric, code_mode, tuple(carry), arrow_schema), out_struct), k_max


def rank_candidates(cands: DataFrame, k_max: int, descending: bool = True, decimals: int = 6) -> DataFrame:
    """Keep each query's best candidates: order by the score rounded to ``decimals``, ties by smaller key.

    ``k_max`` is a literal, so Spark applies the limit per task before the
    shuffle; each row's own ``_k`` is applied after it.
    """
    r = F.round(F.col("score"), decimals)
    w = Window.partitionBy("_qkey").orderBy(r.desc() if descending else r.asc(), F.col("_ikey").asc())
    return (
        cands.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(k_max))
        .where(F.col("rank") <= F.col("_k"))
    )


def knn(
    items: DataFrame,
    queries: DataFrame,
    *,
    k: int = 10,
    metric: str = "cosine",
    item_key: str = "id",
    item_vector: str = "vector",
    query_key: str = "query_id",
    query_vector: str = "vector",
    k_column: Optional[str] = None,
    item_filter: Optional[str] = None,
    query_filter: Optional[str] = None,
    item_cell: Optional[str] = None,
    query_cells: Optional[str] = None,
    carry: tuple = (),
    max_query_bytes: int = DEFAULT_MAX_QUERY_BYTES,
) -> DataFrame:
    """Exact top-k per query: (query_key, item_key, score, rank, *carry).

    Cosine ranks by highest similarity, 'l2' by smallest squared distance;
    scores are compared rounded to six decimals, ties go to the smaller
    item key.  Queries whose k is below 1 return no rows.
    """
    cands, k_max = topk_candidates(
        items,
        queries,
        metric=metric,
        k=k,
        item_key=item_key,
        item_vector=item_vector,
        query_key=query_key,
        query_vector=query_vector,
        k_column=k_column,
        item_filter=item_filter,
        query_filter=query_filter,
        item_cell=item_cell,
        query_cells=query_cells,
        carry=carry,
        max_query_bytes=max_query_bytes,
    )
    k_max = max(1, min(k_max, 2**31 - 1))
    ranked = rank_candidates(cands, k_max, descending=(metric.lower() == "cosine"))
    return ranked.select(
        F.col("_qkey").alias(query_key),
        F.col("_ikey").alias(item_key),
        "score",
        F.col("rank").cast("int").alias("rank"),
        *carry,
    )
