"""Remove long byte strings that occur more than once in a corpus, by sorting suffixes.

Sorting the suffix of every byte would move two hundred bytes per byte of
text. Instead each 200-byte window points to an anchor inside it: the
place whose 32 bytes hash lowest. Equal windows have equal anchors, so it
is enough to compare what stands around anchors:

1. neighbouring windows with one anchor form a run. Runs are counted by
   the hashes of their anchor and their whole text; a run that occurs
   twice is repeated as a whole;
2. a run that occurs once, while its anchor occurs elsewhere too, may be
   repeated in part (the edges of a passage). For those, and one copy of
   each run they could match, the suffixes from the anchor on are dealt
   out by range of their first bytes (Spark samples the splitters), sorted
   within each bucket by multikey quicksort, and compared with their
   neighbours. The text before the anchor is sorted the same way. A
   window is repeated when another one agrees with it on both sides;
3. an anchor may stand in more different runs than one sort should hold,
   as at the edges of a passage that very many texts share. The windows of
   those runs are hashed one by one and counted, so that no task needs all
   runs of an anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from irisvec.llm.common import add_text_columns, staged
from irisvec.sources.tables import read_table

LENGTH = 200
ANCHOR = 32
GRAMS = LENGTH - ANCHOR + 1
# Suffixes sorted at once; a bucket is taken in parts of about this size, never within one anchor.
# The windows of anchors with more suffixes are counted instead.
SORTED_AT_ONCE = 50_000

# Runs whose windows are hashed at once.
HASHED_AT_ONCE = 1000

_FACTORS = [np.uint64(xxhash.xxh3_64_intdigest(b"gram", seed=i) | 1) for i in range(12)]
_HIGH = np.uint64(0xFFFFFFFF00000000)


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """64-bit hash of the 32 bytes at each place, built by doubling."""
    found, width = data.astype(np.uint64) + np.uint64(1), 1
    while width < ANCHOR:
        left, right = _FACTORS[width.bit_length()], _FACTORS[-width.bit_length()]
        found = found[:-width] * left + found[width:] * right
        found ^= found >> np.uint64(31)
        width *= 2
    return found * _FACTORS[0]


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :])


def window_runs(text: bytes) -> tuple[np.ndarray, ...] | None:
    """Runs of windows that share an anchor: first window, number of windows, bytes before the anchor, anchor hash."""
    if len(text) < LENGTH:
        return None
    hashes = anchor_hashes(np.frombuffer(text, np.uint8))
    places = np.arange(len(hashes), dtype=np.uint64)
    anchors = (sliding_least((hashes & _HIGH) | places, GRAMS) & ~_HIGH).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(anchors)) + 1])
    return first, np.diff(np.append(first, len(anchors))), anchors[first] - first, hashes[anchors[first]]


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Union of (start, end) rows as sorted, separate spans; touching ones become one."""
    if not len(spans):
        return np.empty((0, 2), np.int64)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    opens = np.concatenate([[True], spans[1:, 0] > reach[:-1]])
    return np.stack([spans[opens, 0], reach[np.append(np.flatnonzero(opens)[1:] - 1, len(spans) - 1)]], 1)


RUN_FIELDS = ("first", "windows", "lead", "anchor", "content", "times")


def add_runs(docs: DataFrame) -> DataFrame:
    """Add each text's distinct runs, and ``own``: the spans of runs that the text itself repeats."""

    def one(text: bytes):
        runs = window_runs(text)
        if runs is None:
            return ([],) * (len(RUN_FIELDS) + 1)
        first, windows, lead, anchor = runs
        content = np.array(
            [xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(first.tolist(), (first + windows + LENGTH - 1).tolist())], np.uint64
        )
        _, at, which, times = np.unique(content ^ anchor, return_index=True, return_inverse=True, return_counts=True)
        again = times[which] > 1
        own = merge_spans(np.stack([first[again], first[again] + windows[again] + LENGTH - 1], 1))
        columns = (first[at], windows[at], lead[at], anchor[at].view(np.int64), content[at].view(np.int64), times)
        return (*columns, own.ravel())

    def start():
        return lambda texts: zip(*map(one, texts))

    kinds = {f: "array<bigint>" if f in ("anchor", "content") else "array<int>" for f in RUN_FIELDS}
    return add_text_columns(docs, kinds | {"own": "array<int>"}, start)


def multikey_order(rows: np.ndarray) -> np.ndarray:
    """Order of byte rows by multikey quicksort over tokens of eight bytes.

    Every step sorts by one token within groups that agree on all tokens
    before; rows alone in their group are done.
    """
    tokens = np.ascontiguousarray(rows).view(">u8").astype(np.uint64)
    order, group = np.arange(len(rows)), np.zeros(len(rows), np.int64)
    open_places = np.arange(len(rows))
    for k in range(tokens.shape[1]):
        token, within = tokens[order[open_places], k], group[open_places]
        by = np.lexsort((token, within))
        order[open_places] = order[open_places][by]
        token, within = token[by], within[by]
        new = np.concatenate([[True], (token[1:] != token[:-1]) | (within[1:] != within[:-1])])
        group[open_places] = open_places[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        alone = new & np.append(new[1:], True)
        open_places = open_places[~alone]
        if not len(open_places):
            break
    return order


class SortedSide:
    """Texts on one side of their anchors, sorted; tells which agree on their first bytes."""

    def __init__(self, rows: np.ndarray):
        self.order = multikey_order(rows)
        ordered = rows[self.order]
        differ = ordered[1:] != ordered[:-1]
        self.shared = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])

    def classes(self, depth: int) -> np.ndarray:
        """Number of each row's class: rows of one class agree on their first ``depth`` bytes."""
        found = np.empty(len(self.order), np.int64)
        found[self.order] = np.concatenate([[0], np.cumsum(self.shared < depth)])
        return found


def repeated_windows(texts: list[bytes], lead: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """For each run (rows) and number of bytes before the anchor (columns): whether another run has the same window."""
    after = np.zeros((len(texts), LENGTH), np.uint8)
    before = np.zeros((len(texts), -(-GRAMS // 8) * 8), np.uint8)
    for i, (text, at) in enumerate(zip(texts, lead.tolist())):
        right = np.frombuffer(text, np.uint8)[at : at + LENGTH]
        after[i, : len(right)] = right
        before[i, :at] = np.frombuffer(text, np.uint8)[:at][::-1]
    right, left = SortedSide(after), SortedSide(before)
    found = np.zeros((len(texts), GRAMS), bool)
    for back in range(GRAMS):
        rows = np.flatnonzero((back <= lead) & (back > lead - windows))
        if len(rows) > 1:
            both = right.classes(LENGTH - back)[rows] * len(texts) + left.classes(back)[rows]
            _, which, counts = np.unique(both, return_inverse=True, return_counts=True)
            found[rows, back] = counts[which] > 1
    return found


def _compare_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of the repeated windows among one bucket's runs, which arrive ordered by their suffixes' first bytes."""

    def compared(rows: pa.Table) -> pa.RecordBatch:
        lead, windows, first = (rows[c].to_numpy().astype(np.int64) for c in ("lead", "windows", "first"))
        found = repeated_windows(rows["piece"].to_pylist(), lead, windows)
        found[rows["times"].to_numpy() > 1] = False  # these are repeated as a whole and marked already
        row, back = np.nonzero(found)
        start = first[row] + lead[row] - back
        kept = [rows[c].combine_chunks().take(pa.array(row)) for c in ("doc", "part")]
        return pa.RecordBatch.from_arrays(
            [*kept, pa.array(start, pa.int32()), pa.array(start + LENGTH, pa.int32())], names=["doc", "part", "start", "end"]
        )

    waiting: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        waiting = table if waiting is None else pa.concat_tables([waiting, table])
        if waiting.num_rows >= SORTED_AT_ONCE:
            anchors = waiting["anchor"].to_numpy()
            # the last anchor may go on in the next batch
            whole = int(np.flatnonzero(anchors != anchors[-1])[-1]) + 1 if (anchors != anchors[-1]).any() else 0
            if whole:
                yield compared(waiting.slice(0, whole))
                waiting = waiting.slice(whole)
    if waiting is not None and waiting.num_rows:
        yield compared(waiting)


def _hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of each run: where it starts, its anchor and the hash of its bytes."""
    for batch in (b.slice(at, HASHED_AT_ONCE) for b in batches for at in range(0, b.num_rows, HASHED_AT_ONCE)):
        windows, first = (batch.column(c).to_numpy().astype(np.int64) for c in ("windows", "first"))
        row = np.repeat(np.arange(len(windows)), windows)
        place = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        pieces = zip(batch.column("piece").to_pylist(), windows.tolist())
        hashes = (xxhash.xxh3_64_intdigest(piece[at : at + LENGTH]) for piece, n in pieces for at in range(n))
        kept = [batch.column(c).take(pa.array(row)) for c in ("doc", "part", "anchor")]
        made = [pa.array(first[row] + place, pa.int32()), pa.array(np.fromiter(hashes, np.uint64, len(row)).view(np.int64))]
        yield pa.RecordBatch.from_arrays(kept + made, names=["doc", "part", "anchor", "start", "window"])


def counted_windows(runs: DataFrame) -> DataFrame:
    """Spans (doc, part, start, end) of the windows that more than one of ``runs`` has, by counting their hashes."""
    hashed = lambda rows: rows.mapInArrow(_hash_windows, "doc long, part long, anchor long, start int, window long")
    same = ["anchor", "window"]
    again = staged(hashed(runs).groupBy(same).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(same), "repeated-windows")
    # runs that occur several times are repeated as a whole and marked already
    found = hashed(runs.where("times = 1")).join(again, same)
    return found.select("doc", "part", "start", (F.col("start") + LENGTH).alias("end"))


def text_key() -> list[Column]:
    """Columns doc and part, which tell texts apart: the doc_id and a hash; without a doc_id, two hashes."""
    data = F.coalesce("text", F.lit("")).cast("binary")
    return [F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(F.lit("doc"), data)).alias("doc"), F.xxhash64(data).alias("part")]


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Texts (doc, part, text) that hold repeated strings, with the byte spans these cover.

    ``doc`` and ``part`` stand for the doc_id and a hash of the text (see
    ``text_key``), so rows that share an id stay apart.
    """
    keyed = docs.select(*text_key(), "text")
    found = staged(add_runs(keyed).drop("text"), "window-runs")
    runs = found.select("doc", "part", F.explode(F.arrays_zip(*RUN_FIELDS)).alias("run")).select("doc", "part", "run.*")
    again = runs.groupBy("anchor").agg(F.sum("times").alias("n")).where("n > 1").select("anchor")
    runs = staged(runs.join(again, "anchor"), "repeated-anchors")

    one = F.struct("doc", "part", "first", "windows", "lead")
    contents = staged(runs.groupBy("anchor", "content").agg(F.sum("times").alias("times"), F.min(one).alias("one")), "run-contents")
    end = (F.col("first") + F.col("windows") + (LENGTH - 1)).alias("end")
    whole = runs.join(contents.where("times > 1").select("anchor", "content"), ["anchor", "content"])
    whole = whole.select("doc", "part", F.col("first").alias("start"), end)
    several = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("times").alias("least")).where("n > 1 AND least = 1")
    several = several.select("anchor", (F.col("n") > SORTED_AT_ONCE).alias("crowded"))
    wanted = contents.join(several, "anchor").select("one.*", "anchor", "times", "crowded")

    own = found.where(F.size("own") > 0).select(
        "doc", "part", F.explode(F.sequence(F.lit(0), F.size("own") - 2, F.lit(2))).alias("k"), "own"
    ).select("doc", "part", F.col("own")[F.col("k")].alias("start"), F.col("own")[F.col("k") + 1].alias("end"))
    key = ["doc", "part"]
    spans = whole.union(own).groupBy(key).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    pieces = wanted.groupBy(key).agg(F.collect_list(F.struct("first", "windows", "lead", "anchor", "times", "crowded")).alias("pieces"))
    # repeated rows are one text here
    touched = staged(keyed.join(spans.join(pieces, key, "full"), key).dropDuplicates(key), "touched-texts")

    data = F.col("text").cast("binary")

    def cut(chosen: Callable[[Column], Column]) -> DataFrame:
        """The chosen runs with their bytes."""
        piece = lambda p: F.struct(p.alias("p"), F.substring(data, p["first"] + 1, p["windows"] + (LENGTH - 1)).alias("piece"))
        pieces = F.transform(F.filter("pieces", chosen), piece)
        return touched.where(F.exists("pieces", chosen)).select(*key, F.explode(pieces).alias("c")).select(*key, "c.p.*", "c.piece")

    suffixes = cut(lambda p: ~p["crowded"]).withColumn("head", F.substring("piece", F.col("lead") + 1, F.lit(ANCHOR)))
    buckets = suffixes.repartitionByRange("head").sortWithinPartitions("head", "anchor").drop("head")
    partly = buckets.mapInArrow(_compare_suffixes, "doc long, part long, start int, end int")
    partly = partly.union(counted_windows(cut(lambda p: p["crowded"])))
    partly = partly.groupBy(key).agg(F.collect_list(F.struct("start", "end")).alias("more"))
    none = F.array().cast("array<struct<start:int,end:int>>")
    return touched.join(partly, key, "left").select(
        *key, "text", F.concat(F.coalesce("spans", none), F.coalesce("more", none)).alias("spans")
    )


def cut_spans(texts: DataFrame) -> DataFrame:
    """Merge each text's spans and cut them: n_removed, n_spans and ``kept``, the remaining bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for text, spans in zip(batch.column("data").to_pylist(), batch.column("spans")):
                inner = spans.values
                merged = merge_spans(np.stack([inner.field(0).to_numpy(), inner.field(1).to_numpy()], 1).astype(np.int64))
                edges = [0, *merged.ravel().tolist(), len(text)]
                made.append((int((merged[:, 1] - merged[:, 0]).sum()), len(merged), b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))))
            removed, n_spans, kept = zip(*made) if made else ((), (), ())
            arrays = [pa.array(removed, pa.int64()), pa.array(n_spans, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("part"), *arrays], names=["doc", "part", "n_removed", "n_spans", "kept"])

    source = texts.select("doc", "part", F.col("text").cast("binary").alias("data"), "spans")
    return source.mapInArrow(run, "doc long, part long, n_removed long, n_spans long, kept binary").where("n_removed > 0")


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """Per document: n_bytes, n_removed, n_spans and the digest of the bytes that remain.

    A byte goes when a 200-byte string covers it that also starts anywhere
    else in the corpus, its own text included. Null and empty texts have
    no bytes; texts under 200 bytes stay whole. Repeated rows repeat each
    other's text and get equal results. Other columns are not used.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    cut = cut_spans(repeated_spans(docs)).select("doc", "part", "n_removed", "n_spans", F.sha2("kept", 256).alias("cut_sha256"))
    whole = docs.select(
        "doc_id",
        *text_key(),
        F.octet_length(data).cast("long").alias("n_bytes"),
        F.sha2(data, 256).alias("whole_sha256"),
    )
    return whole.join(cut, ["doc", "part"], "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0).cast("long")).alias("n_spans"),
        F.coalesce("cut_sha256", "whole_sha256").alias("kept_sha256"),
    )


def remove_document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove the repeated strings among all texts of ``documents``."""
    return remove_repeated_text(read_table(spark, tables_dir, "documents"))
