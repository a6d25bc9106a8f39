"""The prefix trie of conversations: which beginnings they share, and how many tokens that saves.

Conversations become sequences of turn keys, and equal ones are counted
once. In sorted order, all conversations that begin with the same turns
stand side by side, and the common prefix (LCP) of neighbours says how many
turns they share. A sparse table answers the smallest LCP of any range in
one step, so each prefix finds the left and the right end of its own range
by binary search, independently of all others. What a node has to count is
then the difference of two running sums.

The sorted order is cut into shards. A prefix whose range runs across a cut
is counted in each of its shards, and these few parts are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from irisvec.llm.common import staged
from irisvec.session import ensure_worker_imports
from irisvec.sources.tables import read_table

# Turns in one shard, about.
SHARD_TURNS = 500_000
# A conversation takes fewer turns than this from the one that opens its hundred.
MOST_SHARED = 6
# Ids of one class that are put together before its digest is taken.
IDS_TOGETHER = 4096

SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE = f"conv_id long, depth long, parent_conv_id long, {', '.join(f'{s} long' for s in SUMS)}, ends string, node_key binary, parent_key binary"


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """conv_id with its turns in order: two 64-bit hashes of role and text each (``keys``), and their code points (``chars``)."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id IS NOT NULL").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    numbered = turns.select(
        "conv_id",
        F.row_number().over(order).alias("at"),
        F.array(*[F.xxhash64(F.lit(seed), "role", "text") for seed in (1, 2)]).alias("key"),
        F.length("text").cast("long").alias("chars"),
    )
    grouped = numbered.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "key", "chars"))).alias("turns"))
    return grouped.select("conv_id", "turns.key", "turns.chars")


def with_shared_openings(sequences: DataFrame) -> DataFrame:
    """Each conversation rebuilt: its first turns are those of the conversation that opens its hundred."""
    opening = F.col("conv_id") - F.col("conv_id") % 100
    heads = sequences.where(F.col("conv_id") % 100 == 0).select(
        F.col("conv_id").alias("opening"), *[F.slice(c, 1, MOST_SHARED).alias(f"head_{c}") for c in ("key", "chars")]
    )
    shared = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % MOST_SHARED).cast("int")
    joined = sequences.withColumn("opening", opening).withColumn("shared", shared).join(heads, "opening", "left")
    rebuilt = [
        F.concat(F.coalesce(F.slice(f"head_{c}", F.lit(1), F.col("shared")), F.array()), F.slice(c, F.col("shared") + 1, F.greatest(F.size(c), F.lit(1))))
        for c in ("key", "chars")
    ]
    return joined.select("conv_id", rebuilt[0].alias("key"), rebuilt[1].alias("chars"))


def sequence_classes(sequences: DataFrame) -> DataFrame:
    """Distinct sequences (keys, chars) with their smallest conv_id, number and a digest of all their ids in order.

    Ids are put together in bounded blocks first; one task then reads the
    blocks of a class in order and never holds more than one.
    """
    digests = [F.xxhash64(F.lit(seed), "key").alias(name) for seed, name in ((3, "high"), (4, "low"))]
    block = F.floor(F.col("conv_id") / IDS_TOGETHER).alias("block")
    blocks = sequences.select("conv_id", F.flatten("key").alias("keys"), "chars", block, *digests).groupBy("high", "low", "block")
    blocks = blocks.agg(
        F.first("keys").alias("keys"),
        F.first("chars").alias("chars"),
        F.min("conv_id").alias("first"),
        F.count(F.lit(1)).alias("n"),
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest, open_class = None, None, None
        for batch in batches:
            done = []
            for i, (high, low, ids, first, n) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("high", "low", "ids", "first", "n")))):
                if (high, low) != key:
                    if open_class:
                        done.append((*open_class, digest.hexdigest()))
                    key, digest, open_class = (high, low), hashlib.sha256(ids.encode()), (batch.slice(i, 1), first, n)
                else:
                    digest.update(b"," + ids.encode())
                    open_class = (*open_class[:2], open_class[2] + n)
            yield from finished(done)
        if open_class:
            yield from finished([(*open_class, digest.hexdigest())])

    def finished(classes: list) -> Iterator[pa.RecordBatch]:
        if classes:
            rows, first, n, ends = zip(*classes)
            rows = pa.Table.from_batches(rows).select(["keys", "chars"]).combine_chunks()
            for name, values in (("first", first), ("n", n), ("ends", ends)):
                rows = rows.append_column(name, pa.array(values))
            yield from rows.to_batches()

    ordered = blocks.repartition("high", "low").sortWithinPartitions("high", "low", "block")
    return ordered.mapInArrow(run, "keys array<long>, chars array<long>, first long, n long, ends string")


class SparseTable:
    """Smallest value of any range: row k holds the minimum of every 2^k neighbours."""

    def __init__(self, values: np.ndarray):
        self.rows, self.size = [values], len(values)
        while 2 ** len(self.rows) <= self.size:
            half = 2 ** (len(self.rows) - 1)
            self.rows.append(np.minimum(self.rows[-1][:-half], self.rows[-1][half:]))

    def least(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Minimum from low to high, both included."""
        level = np.frexp(high - low + 1)[1] - 1
        out = np.empty(len(low), self.rows[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.rows[k][low[at]], self.rows[k][high[at] - 2**k + 1])
        return out

    def extents(self, at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last position that share ``depth`` turns with each position; the values are LCPs with the position before."""
        low, high = at.copy(), at.copy()
        for k in reversed(range(len(self.rows))):
            row, step = self.rows[k], 2**k
            fits = low - step >= 0
            low -= step * (fits & (row[np.where(fits, low - step + 1, 0)] >= depth))
            fits = high + step < self.size
            high += step * (fits & (row[np.where(fits, high + 1, 0)] >= depth))
        return low, high


def common_turns(keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Turns that each sequence but the first shares with the one before it."""
    both = np.minimum(sizes[1:], sizes[:-1])
    row = np.repeat(np.arange(len(both)), both)
    turn = np.arange(len(row)) - np.repeat(both.cumsum() - both, both)
    differ = (keys[starts[1:][row] + turn] != keys[starts[:-1][row] + turn]).any(axis=1)
    common = both.copy()
    np.minimum.at(common, row[differ], turn[differ])
    return common


def prefix_keys(keys: np.ndarray, depth: int) -> list[bytes]:
    """One key for each of the first prefixes of a sequence, the empty one first."""
    found = [xxhash.xxh3_128_digest(b"")]
    for turn in keys[:depth]:
        found.append(xxhash.xxh3_128_digest(found[-1] + turn.tobytes()))
    return found


def shard_nodes(rows: pa.Table) -> pa.Table:
    """Nodes of one shard: its sequences in order, with the neighbours before and after it (``n`` null)."""
    rows = rows.take(np.argsort(rows["place"].to_numpy())).combine_chunks()
    sizes = np.diff(rows["chars"].chunk(0).offsets.to_numpy())
    keys = rows["keys"].chunk(0).flatten().to_numpy().reshape(-1, 2)
    starts = sizes.cumsum() - sizes
    shared = np.concatenate([[-1], common_turns(keys, starts, sizes), [-1]])
    own = np.flatnonzero(rows["n"].is_valid().to_numpy())
    before, after = int(shared[own[0]]), int(shared[own[-1] + 1])
    lcp, following, sizes, starts = shared[own], shared[own + 1], sizes[own], starts[own]
    first, n, last = rows["first"].to_numpy()[own].astype(np.int64), rows["n"].to_numpy()[own].astype(np.int64), len(own) - 1

    text = np.append(0, rows["chars"].chunk(0).flatten().to_numpy().cumsum())
    length = lambda row, depth: text[starts[row] + np.maximum(depth, 0)] - text[starts[row]]  # of the first turns
    every = np.arange(len(own))
    whole = length(every, sizes)
    running = lambda values: np.append(0, values.cumsum())
    members, leaves = running(n), running(following < sizes)
    told, stored = running(n * whole), running(whole - length(every, lcp))
    branches = np.sort(lcp * len(own) + every)

    # the nodes that begin at each position, and at the first one also those that run into the shard
    from_depth = np.where(every == 0, 0, lcp + 1)
    row = np.repeat(every, sizes - from_depth + 1)
    depth = np.arange(len(row)) - np.repeat((sizes - from_depth + 1).cumsum() - sizes - 1, sizes - from_depth + 1)
    table, smallest = SparseTable(lcp), SparseTable(first)
    low, high = table.extents(row, depth)
    begins = lcp[row] < depth
    count = members[high + 1] - members[low]
    children = np.searchsorted(branches, depth * len(own) + high, "right") - np.searchsorted(branches, depth * len(own) + low, "right")
    children += np.where(begins, sizes[row] > depth, lcp[row] == depth)
    saved = told[high + 1] - told[low] - count * length(row, depth - 1)
    saved -= stored[high + 1] - stored[low] + np.where(begins, length(row, lcp[row]) - length(row, depth - 1), 0)

    edges = prefix_keys(keys[starts[0] :], before), prefix_keys(keys[starts[last] :], after)

    def crossing(low: np.ndarray, high: np.ndarray, depth: np.ndarray) -> pa.Array:
        """Keys of the prefixes whose range goes on in another shard."""
        left, right = (low == 0) & (depth <= before) & (depth >= 0), (high == last) & (depth <= after) & (depth >= 0)
        found = np.full(len(low), None, object)
        for at, names in ((right, edges[1]), (left, edges[0])):
            found[at] = [names[d] for d in depth[at].tolist()]
        return pa.array(found, pa.binary())

    above_low, above_high = table.extents(row, depth - 1)
    ends = np.where(begins & (sizes[row] == depth), row, -1)
    columns = [
        pa.array(smallest.least(low, high)),
        pa.array(depth),
        pa.array(smallest.least(above_low, above_high), mask=depth == 0),
        *map(pa.array, (count, children, leaves[high + 1] - leaves[low], saved)),
        rows["ends"].chunk(0).take(pa.array(own[ends], mask=ends < 0)),
        crossing(low, high, depth),
        crossing(above_low, above_high, depth - 1),
    ]
    names = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends", "node_key", "parent_key"]
    return pa.table(dict(zip(names, columns)))


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """One row per distinct prefix of the sequences (conv_id, key, chars), the empty one included.

    conv_id is the smallest member, parent_conv_id that of the prefix one
    turn shorter. A node counts its members, children and the childless
    nodes below it; saved_tokens adds up, over all nodes below it, the code
    points that its members after the first need not repeat. ends_sha256 is
    the digest of the ids that end here. No sequences give no rows.
    """
    spark = sequences.sparkSession
    ensure_worker_imports(spark)
    classes = staged(sequence_classes(sequences), "turn-sequences")
    turns = classes.agg(F.sum(F.size("chars") + 1)).first()[0] or 0
    ordered = classes.repartitionByRange(turns // SHARD_TURNS + 1, "keys").sortWithinPartitions("keys")
    ordered = staged(ordered.withColumn("place", F.monotonically_increasing_id()).withColumn("shard", F.spark_partition_id()), "sorted-sequences")

    # each shard also gets its neighbours' nearest sequences
    side = F.struct("place", "keys", "chars")
    outer = ordered.groupBy("shard").agg(F.min_by(side, "place").alias("first_row"), F.max_by(side, "place").alias("last_row"))
    by_shard = Window.orderBy("shard")  # one row for each shard
    outer = outer.select("shard", F.array(F.lag("last_row").over(by_shard), F.lead("first_row").over(by_shard)).alias("rows"))
    outer = outer.select("shard", F.explode("rows").alias("row"))
    parts = ordered.unionByName(outer.where("row IS NOT NULL").select("shard", "row.*"), allowMissingColumns=True)
    nodes = staged(parts.groupBy("shard").applyInArrow(shard_nodes, NODE), "prefix-nodes")

    ends = F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")
    across = nodes.where("node_key IS NOT NULL").groupBy("node_key", "depth", "parent_key")
    across = across.agg(F.min("conv_id").alias("conv_id"), *[F.sum(s).alias(s) for s in SUMS], F.max("ends").alias("ends"))
    inner = nodes.where("node_key IS NULL")
    children = across.drop("node_key").unionByName(inner.where("parent_key IS NOT NULL").drop("node_key", "parent_conv_id"))
    parents = across.select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    out = ["conv_id", "depth", "parent_conv_id", *SUMS, ends]
    return inner.where("parent_key IS NULL").select(*out).union(children.join(parents, "parent_key", "left").select(*out))


def conversation_prefix_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prefix trie of all ``conversations``, each rebuilt to share an opening with its hundred."""
    return prefix_trie(with_shared_openings(turn_sequences(read_table(spark, tables_dir, "conversations"))))
