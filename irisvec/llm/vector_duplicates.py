"""Near-duplicate vectors: every pair above a cosine, found by walking two cover trees at once.

On unit vectors a cosine is a distance, so the triangle inequality holds. A
node of a cover tree stands for all vectors within its radius; the radius
halves from level to level. Two nodes that are further apart than the
linking distance and both radii hold no link between them; two that are
close enough hold nothing but links, which are counted without listing
them. Only what lies between is opened, down to single vectors, whose
cosine decides.

The vectors are dealt to cells around a few of them and each cell is cut
into blocks of bounded size, one tree each. Two blocks are compared in one
task, and only if their cells are near enough. Levels below a cell start at
the linking distance: wider balls of high-dimensional vectors overlap
nearly all others and rule nothing out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from irisvec.llm.common import staged
from irisvec.llm.components import connected_components
from irisvec.session import ensure_worker_imports, new_work_dir
from irisvec.sources.storage import open_storage
from irisvec.sources.tables import read_table

MIN_COSINE = 0.9
# Numbers in the vectors of one block; a task holds two blocks.
BLOCK_NUMBERS = 4_000_000
# Cells around sampled vectors, at most.
MOST_CELLS = 1024
LEVELS = 4
# A node with no more vectors than this is opened into single ones at once.
SMALL_NODE = 8
# Rounding of distances, in double precision and in the single precision that picks the pairs of nodes to look at.
SLACK, COARSE_SLACK = 1e-9, 1e-5


def reach(min_cosine: float) -> float:
    """Distance of two unit vectors with this cosine."""
    return math.sqrt(2 - 2 * min_cosine)


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors * np.exp2(-np.frexp(np.abs(vectors).max(axis=1))[1])[:, None]  # exact; squares stay finite
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


def cover(units: np.ndarray, radius: float) -> np.ndarray:
    """For each vector the position of a centre within ``radius``; centres are further apart than that."""
    single, least = units.astype(np.float32), 1 - radius**2 / 2
    owner, centres = np.full(len(units), -1), np.empty(0, np.int64)
    for at in range(0, len(units), 512):
        here = np.arange(at, min(at + 512, len(units)))
        if len(centres):
            likeness = single[here] @ single[centres].T
            best = likeness.argmax(axis=1)
            near = likeness[np.arange(len(here)), best] >= least
            owner[here[near]] = centres[best[near]]
            here = here[~near]
        close = single[here] @ single[here].T >= least
        np.fill_diagonal(close, True)
        for i in range(len(here)):
            if owner[here[i]] < 0:
                owner[here[close[i] & (owner[here] < 0)]] = here[i]
        centres = np.append(centres, here[owner[here] == here])
    return owner


class CoverTree:
    """Nodes over an order of the vectors in which each node is a range that begins with its centre."""

    def __init__(self, vectors: np.ndarray, weights: np.ndarray, ids: np.ndarray, min_cosine: float):
        units = unit(vectors)
        order = np.arange(len(units))
        nodes, queue = [(np.array([0]), np.array([len(units)]), np.array([2.0]))], [(0, 0, len(units), 0)]
        self.first_child, self.children, n_nodes = {}, {}, 1
        while queue:
            node, low, high, level = queue.pop()
            members = order[low:high]
            single = high - low <= SMALL_NODE or level == LEVELS
            owner = np.arange(high - low) if single else cover(units[members], reach(min_cosine) / 2**level)
            by_owner = np.lexsort((np.arange(len(owner)) != owner, owner))  # the centre first
            order[low:high] = members = members[by_owner]
            starts = np.flatnonzero(np.diff(owner[by_owner], prepend=-1))
            sizes = np.diff(np.append(starts, high - low))
            apart = units[members] - units[np.repeat(members[starts], sizes)]
            radii = np.maximum.reduceat(np.sqrt(np.einsum("ij,ij->i", apart, apart)), starts)
            nodes.append((low + starts, low + starts + sizes, np.where(sizes > 1, radii, 0)))
            self.first_child[node], self.children[node] = n_nodes, len(starts)
            queue += [(n_nodes + i, low + starts[i], low + starts[i] + sizes[i], level + 1) for i in np.flatnonzero(sizes > 1).tolist()]
            n_nodes += len(starts)
        self.low, self.high, self.radius = (np.concatenate(x) for x in zip(*nodes))
        self.units, self.single = units[order], units[order].astype(np.float32)
        self.weights, self.ids = weights[order], ids[order]
        self.weight = np.diff(np.append(0, self.weights.cumsum())[np.stack([self.low, self.high])], axis=0)[0]

    def below(self, node: int) -> np.ndarray:
        """The children of a node, widest first; a single vector is its own child."""
        if node not in self.children:
            return np.array([node])
        children = np.arange(self.first_child[node], self.first_child[node] + self.children[node])
        return children[np.argsort(-self.radius[children], kind="stable")]


class Groups:
    """Which of n vectors are joined by links, directly or not."""

    def __init__(self, n: int):
        self.root, self.waiting, self.size = np.arange(n), [], 0

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        self.waiting.append((a, b))
        self.size += len(a)
        if self.size > 1_000_000:
            self.settle()

    def settle(self) -> np.ndarray:
        a, b = (np.concatenate([x, *y]) for x, y in zip(([self.root[:0]] * 2), zip(*self.waiting))) if self.waiting else (self.root[:0],) * 2
        self.waiting, self.size = [], 0
        while len(a):
            a, b = self.root[a], self.root[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]
        return self.root


def walk(a: CoverTree, b: CoverTree, min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights of the vectors linked to each vector of a and of b, and the groups of both (b after a).

    With the same tree on both sides every vector also meets itself.
    """
    far = reach(min_cosine)
    links = [np.zeros(len(t.ids) + 1, np.int64) for t in (a, b)]  # changes from one position to the next
    joined = [np.zeros(len(t.ids) + 1, np.int64) for t in (a, b)]
    offset = 0 if a is b else len(a.ids)
    groups, stack = Groups(offset + len(b.ids)), [(0, 0)]

    def look(i: np.ndarray, j: np.ndarray) -> None:
        """Decide pairs of nodes: no link, all linked, or to be opened."""
        cosine = np.einsum("ij,ij->i", a.units[a.low[i]], b.units[b.low[j]])
        apart, radii = np.sqrt(np.maximum(2 - 2 * cosine, 0)), a.radius[i] + b.radius[j]
        single = (a.high[i] - a.low[i] == 1) & (b.high[j] - b.low[j] == 1)
        linked = np.where(single, cosine >= min_cosine, apart + radii <= far - SLACK)
        stack.extend(zip(*(x[~single & ~linked & (apart <= far + radii + SLACK)].tolist() for x in (i, j))))
        i, j = i[linked], j[linked]
        for change, nodes, tree, weight in ((links[0], i, a, b.weight[j]), (links[1], j, b, a.weight[i])):
            np.add.at(change, tree.low[nodes], weight)
            np.subtract.at(change, tree.high[nodes], weight)
        for change, nodes, tree in ((joined[0], i, a), (joined[1], j, b)):
            np.add.at(change, tree.low[nodes] + 1, 1)
            np.subtract.at(change, tree.high[nodes], 1)
        groups.join(a.low[i], b.low[j] + offset)

    while stack:
        i, j = stack.pop()
        i, j = a.below(i), b.below(j)
        for at in range(0, len(i), 512):
            some = i[at : at + 512]
            rows = a.single[a.low[some]]
            for to in range(0, len(j), 4096):
                others = j[to : to + 4096]
                least = 1 - (far + a.radius[some[0]] + b.radius[others[0]]) ** 2 / 2 - COARSE_SLACK
                near = np.flatnonzero(rows @ b.single[b.low[others]].T >= least)
                for part in range(0, len(near), 50_000):
                    x, y = np.divmod(near[part : part + 50_000], len(others))
                    look(some[x], others[y])
    for change, start in zip(joined, (0, offset)):
        inside = np.flatnonzero(change.cumsum()[:-1] > 0)  # joined with the position before
        groups.join(inside + start - 1, inside + start)
    return links[0].cumsum()[:-1], links[1].cumsum()[:-1], groups.settle()


def usable(vector: str) -> F.Column:
    """Whether a vector has a direction: no null or non-finite number, and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and vectors of a list column, those of equal length together."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.append(0, sizes.cumsum())
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, values[starts[rows, None] + np.arange(size)]


def deal_to_cells(classes: DataFrame) -> tuple[DataFrame, list[np.ndarray]]:
    """``classes`` (node, copies, vector) with the cell of each vector and its distance from the cell's centre.

    Up to MOST_CELLS sampled vectors are centres, and one more for every
    length that vectors have, as only vectors of one length are compared.
    """
    numbers, parallel = classes.agg(F.sum(F.size("vector"))).first()[0] or 0, classes.sparkSession.sparkContext.defaultParallelism
    # enough cells to give every core a pair of blocks
    n_cells = min(MOST_CELLS, max(math.ceil(numbers / BLOCK_NUMBERS), math.ceil(math.sqrt(2 * parallel)) - 1))
    place = F.xxhash64("node")
    sample = classes.orderBy(place).limit(n_cells).select("node", "vector")
    each_length = classes.groupBy(F.size("vector")).agg(F.min_by(F.struct("node", "vector"), place).alias("x")).select("x.*")
    chosen = {row["node"]: np.array([row["vector"]], np.float64) for row in sample.union(each_length).collect()}
    centres = [unit(v)[0] for v in chosen.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, radius = np.zeros(batch.num_rows, np.int32), np.zeros(batch.num_rows)
            for rows, vectors in _matrices(batch.column("vector")):
                same = [i for i, c in enumerate(centres) if len(c) == vectors.shape[1]]
                likeness = unit(vectors) @ np.stack([centres[i] for i in same]).T
                cell[rows] = np.array(same)[likeness.argmax(axis=1)]
                radius[rows] = np.sqrt(np.maximum(2 - 2 * likeness.max(axis=1), 0))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(radius)], names=[*batch.schema.names, "cell", "radius"])

    schema = T.StructType([*classes.schema.fields, *T.StructType.fromDDL("cell int, radius double").fields])
    return classes.mapInArrow(run, schema), centres


def link_vectors(classes: DataFrame, min_cosine: float) -> DataFrame:
    """``node``, ``links`` and ``root`` from every comparison of two blocks in which a vector has links.

    ``links`` counts the copies of all linked vectors, its own included;
    ``root`` is a node that it is joined with.
    """
    spark = classes.sparkSession
    ensure_worker_imports(spark)
    dealt, centres = deal_to_cells(classes)
    cells = dealt.groupBy("cell").agg(F.sum(F.size("vector")).alias("numbers"), F.max("radius").alias("radius")).collect()
    parts = {row["cell"]: math.ceil(row["numbers"] / BLOCK_NUMBERS) for row in cells}
    radius = {row["cell"]: row["radius"] for row in cells}
    n_parts = F.element_at(F.create_map(*[F.lit(x) for pair in parts.items() for x in pair]), F.col("cell")) if parts else F.lit(1)
    folder = new_work_dir(spark, "vector-blocks")
    blocks = dealt.withColumn("part", F.pmod(F.xxhash64("node"), n_parts)).select("cell", "part", "node", "copies", "vector")
    blocks.repartition("cell", "part").sortWithinPartitions("cell", "part").write.partitionBy("cell", "part").parquet(folder)

    near = lambda i, j: len(centres[i]) == len(centres[j]) and np.linalg.norm(centres[i] - centres[j]) <= radius[i] + radius[j] + reach(min_cosine) + SLACK
    pairs = [(i, j, parts[i], parts[j]) for i in parts for j in parts if i <= j and near(i, j)]
    pairs = spark.createDataFrame(pairs, "a int, b int, parts_a int, parts_b int")
    pairs = pairs.withColumn("part_a", F.explode(F.sequence(F.lit(0), F.col("parts_a") - 1)))
    pairs = pairs.withColumn("part_b", F.explode(F.sequence(F.when(F.col("a") == F.col("b"), F.col("part_a")).otherwise(0), F.col("parts_b") - 1)))

    def tree(cell: int, part: int) -> CoverTree:
        files, path = open_storage(f"{folder}/cell={cell}/part={part}")
        rows = pq.read_table(path, filesystem=files, columns=["node", "copies", "vector"], partitioning=None).combine_chunks()
        ((_, vectors),) = _matrices(rows["vector"].chunk(0))
        return CoverTree(vectors, rows["copies"].to_numpy(), rows["node"].to_numpy(), min_cosine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                a = tree(pair["a"], pair["part_a"])
                same = (pair["a"], pair["part_a"]) == (pair["b"], pair["part_b"])
                b = a if same else tree(pair["b"], pair["part_b"])
                links_a, links_b, root = walk(a, b, min_cosine)
                ids, links = (a.ids, links_a) if same else (np.append(a.ids, b.ids), np.append(links_a, links_b))
                linked = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[linked], links[linked], ids[root[linked]])], names=["node", "links", "root"])

    order = F.xxhash64("a", "b", "part_a", "part_b")
    tasks = max(1, min(len(parts) ** 2, 4 * spark.sparkContext.defaultParallelism))
    return pairs.repartition(tasks, order).mapInArrow(run, "node long, links long, root long")


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per row: n_links (other vectors with at least this cosine), component_id (smallest key it reaches) and kept.

    Cosines are computed in double precision. Rows whose vector is null,
    empty or all zeros, or holds a null or non-finite number, and rows
    without a key link with nothing, and so do vectors of different
    lengths. Rows that repeat a key are vectors of their own. Equal vectors
    are compared once, with the number of their copies.
    """
    sums = [F.xxhash64(F.lit(seed), "vector").alias(name) for seed, name in ((1, "high"), (2, "low"))]
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    found = rows.where(F.col("key").isNotNull() & usable("vector"))
    classes = found.select("key", "vector", *sums).groupBy("high", "low")
    classes = classes.agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"))
    classes = staged(classes.withColumn("node", F.monotonically_increasing_id()), "vector-classes")

    linked = staged(link_vectors(classes.select("node", "copies", "vector"), min_cosine), "vector-links")
    groups = connected_components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    per_class = classes.select("node", "first", "high", "low").join(links, "node").join(groups, "node", "left")
    per_class = per_class.withColumn("component", F.coalesce("component", "node"))
    smallest = per_class.groupBy("component").agg(F.min("first").alias("component_id"))
    per_class = per_class.join(smallest, "component").select("high", "low", "links", "component_id")

    plain = rows.select("key", F.when(F.col("key").isNotNull() & usable("vector"), F.struct(*sums)).alias("sums"))
    out = plain.select("key", "sums.*").join(per_class, ["high", "low"], "left")
    component = F.coalesce("component_id", "key")
    return out.select(
        F.col("key").alias(key),
        F.coalesce(F.col("links") - 1, F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("key").eqNullSafe(component).alias("kept"),
    )


def group_embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the near duplicates among all vectors of ``embeddings``."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
