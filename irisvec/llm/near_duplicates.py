"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation.

Documents with equal shingle sets form a class and are handled once. Each
class has MinHash samples; documents that agree on all samples of a band
meet in a bucket. Before any sets are compared, odd sketches estimate how
similar two members are: the smallest hashes of a set are folded into a
bitmap of parities. Shared hashes cancel out, so the number of bits in
which two bitmaps differ tells how many are not shared, most precisely
where the sets are much alike. Pairs that may pass are confirmed on their
full shingle sets.

A bucket is never expanded into all its pairs. First every member is
compared with the most central ones of its buckets only, which joins most
groups; after that only members still in different groups are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from irisvec.llm.common import PLACES, WordHashes, add_text_columns, staged, window_hashes
from irisvec.llm.components import connected_components
from irisvec.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75

# A pair at similarity 0.75 shares none of 32 bands of 4 samples with probability 5e-6.
BANDS, BAND_ROWS = 32, 4
SAMPLES = BANDS * BAND_ROWS

SKETCH_BITS = 2048
# Sets of fewer shingles are folded whole; of larger ones, the smallest half, quarter and so on.
WHOLE_BELOW = 1024
# Estimates below the threshold by less than this are still confirmed (over five and over four standard deviations).
MARGIN, MARGIN_OF_SAMPLES = 0.04, 0.1
# Members of a bucket that are compared with each other in one place, and the shingles that they have.
BLOCK_MEMBERS = 2000
BLOCK_SHINGLES = 2_000_000

_random = np.random.default_rng(911)
FLIPS = _random.integers(0, 2**64, SAMPLES, np.uint64)
FACTORS = _random.integers(0, 2**64, SAMPLES, np.uint64) | np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes, words: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of every five words; a shorter text is one shingle, an empty one none."""
    found = words.of(text.lower().split())
    return np.unique(window_hashes(found, min(SHINGLE_WORDS, len(found)))) if len(found) else found


def minhash(items: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each of the hash functions."""
    least = np.full(SAMPLES, 2**64 - 1, np.uint64)
    for at in range(0, len(items), 512):  # a block stays in the processor's cache
        np.minimum(least, ((items[at : at + 512, None] ^ FLIPS) * FACTORS).min(axis=0), out=least)
    return least


def band_keys(samples: np.ndarray) -> np.ndarray:
    keys = (samples.reshape(BANDS, BAND_ROWS) * PLACES[:BAND_ROWS]).sum(axis=1, dtype=np.uint64)
    return (((keys ^ (keys >> np.uint64(31))) * MIX) ^ np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def odd_sketches(items: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """How often the sorted set was halved, and its bitmaps of parities: as it is then, and halved once more."""
    halved = max(0, len(items).bit_length() - WHOLE_BELOW.bit_length() + 1)

    def fold(times: int) -> np.ndarray:
        least = items[: np.searchsorted(items, np.uint64(2 ** (64 - times) - 1), "right")]
        bits = (least * MIX) >> np.uint64(64 - SKETCH_BITS.bit_length() + 1)
        return np.packbits((np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1).astype(np.uint8)).view(np.int64)

    return halved, fold(halved), fold(halved + 1)


def may_be_similar(a: str, b: str) -> Column:
    """Whether the sketches of two sets (columns with these prefixes) leave it open that they are similar enough."""
    size_a, size_b, halved_a, halved_b = (F.col(f"{x}_{c}") for c in ("size", "halved") for x in (a, b))
    sizes = 100 * F.least(size_a, size_b) >= SIMILAR_PERCENT * F.greatest(size_a, size_b)
    margin = F.when((halved_a == 0) & (halved_b == 0), MARGIN).otherwise(MARGIN_OF_SAMPLES)
    return sizes & (estimated_similarity(a, b) >= SIMILAR_PERCENT / 100 - margin)


def estimated_similarity(a: str, b: str) -> Column:
    """Similarity of two sets from how many bits of their odd sketches differ, at the level that both have."""
    halved_a, halved_b = F.col(f"{a}_halved"), F.col(f"{b}_halved")
    bits_a = F.when(halved_a >= halved_b, F.col(f"{a}_odd")).otherwise(F.col(f"{a}_odd_half"))
    bits_b = F.when(halved_b >= halved_a, F.col(f"{b}_odd")).otherwise(F.col(f"{b}_odd_half"))
    # a loop over the array: 32 terms side by side would make a method too long for the JVM to compile
    differ = F.aggregate(F.zip_with(bits_a, bits_b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
    folded = -SKETCH_BITS / 2 * F.log(F.greatest(1 - 2 * differ / SKETCH_BITS, F.lit(1e-9)))
    unshared = folded * F.pow(F.lit(2.0), F.greatest(halved_a, halved_b))
    total = F.col(f"{a}_size") + F.col(f"{b}_size")
    return (total - unshared) / (total + unshared)


def sketch(docs: DataFrame) -> DataFrame:
    """doc_id with the size and key of its shingle set and its band keys."""

    def start():
        words = WordHashes()

        def one(text: bytes):
            items = shingles(text, words)
            if not len(items):
                return 0, b"", []
            return len(items), xxhash.xxh3_128_digest(items.tobytes()), band_keys(minhash(items))

        def batch(texts: list[bytes]):
            return zip(*map(one, texts))

        return batch

    fields = {"n_shingles": "bigint", "set_key": "binary", "bands": "array<bigint>"}
    return add_text_columns(docs.select("doc_id", "text"), fields, start).drop("text")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id with its whole shingle set and the set's odd sketches."""

    def start():
        words = WordHashes()

        def batch(texts: list[bytes]):
            sets = [shingles(t, words) for t in texts]
            return [[s.view(np.int64) for s in sets], [len(s) for s in sets], *zip(*map(odd_sketches, sets))]

        return batch

    fields = {"items": "array<bigint>", "size": "int", "halved": "int", "odd": "array<bigint>", "odd_half": "array<bigint>"}
    return add_text_columns(docs.select("doc_id", "text"), fields, start).drop("text")


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("items").alias(f"{name}_items"))
    both = F.size(F.array_intersect("a_items", "b_items"))
    joined = pairs.join(side("b"), "b").join(side("a"), "a")
    return joined.where(100 * both >= SIMILAR_PERCENT * (F.size("a_items") + F.size("b_items") - both)).select("a", "b")


def _open_block(rows: pa.Table) -> list[tuple[int, int]]:
    """Links of one block that join two groups; pairs whose groups are joined already are not compared.

    Sketches pick the pairs that may be similar, and their full shingle
    sets decide. At most one link less than there are members comes out.
    """
    node, size, halved, part = (rows[c].to_numpy() for c in ("node", "size", "halved", "part"))
    odd, odd_half = (rows[c].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(node), -1) for c in ("odd", "odd_half"))
    across = np.bool_(rows["low"][0].as_py() != rows["high"][0].as_py())
    groups, group = np.unique(rows["group"].to_numpy(), return_inverse=True)
    root, group = list(range(len(groups))), group.tolist()

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    shingle_ids, items = np.unique(rows["items"].combine_chunks().flatten().to_numpy(), return_inverse=True)
    ends = size.cumsum().tolist()
    sets = [items[end - n : end] for end, n in zip(ends, size.tolist())]
    held = np.zeros(len(shingle_ids), bool)
    links = []

    def confirm(a: int, others: list[int]) -> None:
        held[sets[a]] = True
        for b in others:
            one, other = find(group[a]), find(group[b])
            if one != other:
                both = int(np.count_nonzero(held[sets[b]]))
                if 100 * both >= SIMILAR_PERCENT * (len(sets[a]) + len(sets[b]) - both):
                    root[max(one, other)] = min(one, other)
                    links.append((int(node[a]), int(node[b])))
        held[sets[a]] = False

    for level in np.unique(halved):
        # sets this alike in size are halved equally often or once more
        here, near = np.flatnonzero(halved == level), np.flatnonzero((halved == level) | (halved == level - 1))
        bits = np.where((halved[near] == level)[:, None], odd[near], odd_half[near])
        margin = MARGIN if level == 0 else MARGIN_OF_SAMPLES
        for at in range(0, len(here), 32):
            a = here[at : at + 32, None]
            differ = np.bitwise_count(odd[a[:, 0], None] ^ bits[None]).sum(axis=2)
            unshared = -SKETCH_BITS / 2 * np.log(np.maximum(1 - 2 * differ / SKETCH_BITS, 1e-9)) * 2.0**level
            total = size[a] + size[near]
            open_pair = (total - unshared) / (total + unshared) >= SIMILAR_PERCENT / 100 - margin
            open_pair &= 100 * np.minimum(size[a], size[near]) >= SIMILAR_PERCENT * np.maximum(size[a], size[near])
            open_pair &= (a < near) | (halved[near] < level)  # each pair once
            open_pair &= (part[a] != part[near]) | ~across
            for i in np.flatnonzero(open_pair.any(axis=1)).tolist():
                confirm(int(a[i, 0]), near[open_pair[i]].tolist())
    return links


def open_links(members: DataFrame) -> DataFrame:
    """Links (a, b) that join different groups of bucket members (bucket, node, group, items, sketches).

    A bucket is cut into blocks of bounded size, and every two blocks are
    compared in one place, so no task holds more than two blocks.
    """
    n_blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_MEMBERS, F.sum("size") / BLOCK_SHINGLES))
    blocks = members.groupBy("bucket").agg(n_blocks.cast("int").alias("blocks"))
    part = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = members.join(blocks, "bucket").withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    place = ["bucket", "low", "high"]
    dealt = dealt.select(
        "bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "node", "group", "items", *SKETCH_COLUMNS
    )

    def run(batches):
        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            waiting = table if waiting is None else pa.concat_tables([waiting, table])
            yield from compared(waiting, last=False)
            waiting = waiting.slice(starts(waiting)[-1])
        if waiting is not None:
            yield from compared(waiting, last=True)

    def starts(rows: pa.Table) -> np.ndarray:
        keys = np.stack([rows[c].to_numpy() for c in place], 1)
        return np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1])

    def compared(rows: pa.Table, last: bool):
        edges = [*starts(rows).tolist(), *([rows.num_rows] if last else [])]
        links = [p for a, b in zip(edges, edges[1:]) if b - a > 1 for p in _open_block(rows.slice(a, b - a))]
        if links:
            a, b = zip(*links)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return dealt.repartition(*place).sortWithinPartitions(*place).mapInArrow(run, "a long, b long")


SKETCH_COLUMNS = ("size", "halved", "odd", "odd_half")


def link_classes(classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Components of the classes (node, bands) under confirmed links: node, component."""
    members = classes.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = staged(members.join(shared, "bucket"), "bucket-members")
    # the text that others were copied from meets more of them than they meet each other
    central = members.groupBy("node").agg(F.sum("n").alias("meets"))
    centre = members.join(central, "node").groupBy("bucket").agg(F.max_by("node", F.struct("meets", -F.col("node"))).alias("centre"))
    met = members.select("node").distinct()
    sets = staged(shingle_sets(docs.join(met, docs["doc_id"] == met["node"], "left_semi")).withColumnRenamed("doc_id", "node"), "shingle-sets")
    sketches = sets.select("node", *SKETCH_COLUMNS)

    # each member with the most similar of its buckets' centres
    side = lambda name: sketches.select(F.col("node").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in SKETCH_COLUMNS])
    centres = members.join(centre, "bucket").where("node <> centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
    centres = centres.join(side("b"), "b").join(side("a"), "a").where(may_be_similar("a", "b"))
    nearest = centres.groupBy("a").agg(F.max_by("b", F.struct(estimated_similarity("a", "b"), -F.col("b"))).alias("b"))
    links = staged(confirmed(nearest, sets), "links")
    groups = connected_components(links)

    # then members of a bucket that are still in different groups
    grouped = members.join(groups, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("group"))
    split = grouped.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("bucket")
    open_members = grouped.join(split, "bucket").join(sets, "node")
    return connected_components(links.union(open_links(open_members)))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per document: n_shingles, component_id (smallest doc_id it is linked to) and kept.

    Two documents are linked when at least 75% of their distinct five-word
    shingles are shared. A text of fewer words is one shingle; null and
    empty texts have none and are linked with nothing. Rows that share a
    doc_id count as one document; a row without doc_id takes the component
    of its equals, or none.
    """
    sketches = staged(sketch(docs), "minhash-sketches")
    classes = (
        sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    )
    classes = staged(classes, "shingle-classes")
    groups = link_classes(classes, docs)
    component = classes.select("set_key", "node").join(groups, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    return (
        sketches.select("doc_id", "n_shingles", "set_key")
        .join(component, "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, columns unchanged."""
    dropped = near_duplicate_groups(docs).where("NOT kept").select(F.col("doc_id").alias("__dropped"))
    return docs.join(dropped, docs["doc_id"] == F.col("__dropped"), "left_anti")


def group_document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the near duplicates among all texts of ``documents``."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
