"""Find benchmark items that leaked into documents, light edits included.

Comparing every part of a document with every item by edit distance is
costly, so short windows of both are embedded by a random walk (CGK): the
walk reads a character and moves on or stays by a coin that depends on the
step and the character. Two texts with few edits fall back into step, so
their walks differ in few places: edit distance becomes Hamming distance.
A few sampled places of the walk then make a hash key that similar windows
often share. Every word start of a document begins a window, and so does
every character of an item, so the number of windows that can meet grows
with the item. How many walks an item needs is measured on edited copies
of the items themselves, until the target share of copies is found.
Meetings are sifted by the edit distance of 64 characters around them, and
confirmed by that between the whole item and the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from irisvec.llm.common import add_text_columns, staged
from irisvec.sources.tables import read_table

# An item has leaked when this share of its characters or fewer must be edited to find it in the document.
MOST_EDITS = 0.25
# Share of items with that many random edits that must meet their copy.
TARGET_RECALL = 0.97
# Edited copies that each group of items of similar length is measured on, at least.
TRIALS = 200

# Items shorter than this leak only as they are, as whole words.
SHORTEST_EDITED = 16
# Steps of a walk over a window (it stays about every other time), and how many of its places make a key.
STEPS, SAMPLED = 20, 10
# Only items of under 32 characters can ask for so many walks.
MOST_WALKS = 24
FILTER_BITS = 22
# Items of one pass over the documents hold this many characters at most (or are a single item).
BLOCK_CHARACTERS = 1_000_000

# Meetings are sifted by slices of an item, which begin this far apart; bytes are told apart by their low bits there.
SLICE, SLICE_STEP, SYMBOLS = 64, 32, 64
# Edits may be spread unevenly over an item, so a slice may hold more than its share.
SLICE_ALLOWANCE = 1.5
# How far edits may shift a slice against the window that met.
SHIFT = 16
# Windows and meetings handled at a time, few enough for the processor's cache.
AT_ONCE = 8192

_random = np.random.default_rng(20240607)
MOVES = _random.integers(0, 2, (MOST_WALKS, STEPS, 256)).astype(np.int64)
# One sampled place in each of equal stretches of the walk.
PLACES = [set((np.arange(SAMPLED) * STEPS // SAMPLED + _random.integers(0, STEPS // SAMPLED, SAMPLED)).tolist()) for _ in range(MOST_WALKS)]
MIX = np.uint64(0x9E3779B97F4A7C15)


def normalise(text: bytes) -> bytes:
    """Lower-case letters A to Z and single spaces between words."""
    return b" ".join(text.lower().split())


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts in one buffer, padded for reads past the end, and where each begins."""
    ends = np.cumsum([len(t) + 1 for t in texts])
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n" + bytes(2 * SLICE), np.uint8)
    return data, np.concatenate([[1], ends + 1]).astype(np.int64)


def _word_starts(data: np.ndarray) -> np.ndarray:
    gap = (data == 32) | (data == 10) | (data == 0)
    return np.flatnonzero(gap[:-1] & ~gap[1:]) + 1


def walk_keys(data: np.ndarray, starts: np.ndarray, walk: int) -> np.ndarray:
    """Key of the window at each start: the sampled places of its embedding, hashed."""
    at = starts.copy()
    keys = np.full(len(starts), walk + 1, np.uint64)
    for step in range(STEPS):
        symbols = data.take(at, mode="clip")
        if step in PLACES[walk]:
            keys ^= symbols
            keys *= MIX
            keys ^= keys >> np.uint64(31)
        at += MOVES[walk, step].take(symbols)
    return keys


def edited(text: bytes, share: float, random: np.random.Generator) -> bytes:
    """``text`` with that share of its characters replaced, left out or followed by another."""
    letters = np.frombuffer(text, np.uint8).copy()
    at = random.choice(len(letters), int(share * len(letters)), replace=False)
    kind = random.integers(0, 3, len(at))
    times = np.ones(len(letters), np.int64)
    times[at[kind == 1]], times[at[kind == 2]] = 0, 2
    others = random.choice(letters, len(at))
    letters[at[kind == 0]] = others[kind == 0]
    made = np.repeat(letters, times)
    made[np.cumsum(times)[at[kind == 2]] - 1] = others[kind == 2]
    return normalise(made.tobytes())


def _entries(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number from each ``low`` up to its ``high``, and which pair it comes from."""
    which = np.repeat(np.arange(len(low)), high - low)
    return which, np.arange(len(which)) + np.repeat(low - np.cumsum(high - low) + (high - low), high - low)


def edit_distance_within(item: bytes, text: bytes) -> int:
    """Fewest edits that turn ``item`` into some part of ``text`` (bit-parallel dynamic programming)."""
    if item in text:
        return 0
    masks: dict[int, int] = {}
    for i, ch in enumerate(item):
        masks[ch] = masks.get(ch, 0) | 1 << i
    every, last = (1 << len(item)) - 1, 1 << len(item) - 1
    plus, minus, score = every, 0, len(item)
    best = score
    for ch in text:
        equal = masks.get(ch, 0)
        across = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | (every & ~(across | plus)), plus & across
        score += bool(up & last) - bool(down & last)
        best = min(best, score)
        up, down = up << 1 & every, down << 1 & every
        plus, minus = down | (every & ~(equal | minus | up)), up & (equal | minus)
    return best


class ShortItems:
    """Items too short for edits, looked up as whole words by a rolling hash."""

    def __init__(self, texts: list[bytes]):
        self.texts = texts
        self.by_length: dict[int, dict[int, list[int]]] = {}
        for i, text in enumerate(texts):
            if 0 < len(text) < SHORTEST_EDITED:
                code = 0
                for ch in text:
                    code = ((code ^ ch) * int(MIX)) & (1 << 64) - 1
                self.by_length.setdefault(len(text), {}).setdefault(code, []).append(i)
        self.codes = {n: np.array(sorted(codes), np.uint64) for n, codes in self.by_length.items()}

    def search(self, data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int]]:
        """Start and item of each place where an item stands between gaps."""
        code = np.zeros(len(starts), np.uint64)
        for n in range(1, max(self.codes, default=0) + 1):
            code = (code ^ data.take(starts + n - 1, mode="clip")) * MIX
            if n in self.codes:
                ends = np.isin(data.take(starts + n, mode="clip"), (10, 32))
                for at in np.flatnonzero(ends & np.isin(code, self.codes[n])).tolist():
                    start = int(starts[at])
                    for i in self.by_length[n][int(code[at])]:
                        if data[start : start + n].tobytes() == self.texts[i]:
                            yield start, i


class ItemIndex:
    """Keys of the windows of a block of items, and the search for them in documents."""

    def __init__(self, items: list[tuple[int | None, str]], most_edits: float = MOST_EDITS):
        self.most_edits = most_edits
        self.ids = [i for i, _ in items]
        self.texts = [normalise(t.encode("utf-8", "replace")) for _, t in items]
        self.short = ShortItems(self.texts)
        data, begins = _joined(self.texts)
        self.sizes = np.diff(begins) - 1
        place = np.arange(begins[-1])
        owner = np.searchsorted(begins, place, "right") - 1
        inside = (owner >= 0) & (owner < len(self.sizes))
        place, owner = place[inside], owner[inside]
        offset = place - begins[owner]
        whole = (self.sizes[owner] >= SHORTEST_EDITED) & (offset + STEPS // 2 <= self.sizes[owner])
        place, self.owner, self.offset = place[whole], owner[whole].astype(np.int32), offset[whole].astype(np.int32)
        self._slice(data, begins)
        self._add_walks(data, place)

    def _slice(self, data: np.ndarray, begins: np.ndarray) -> None:
        """For each slice of 64 characters, the bits of the places where each symbol stands."""
        counts = np.maximum(-(-(self.sizes - SLICE) // SLICE_STEP), 0) + 1
        self.first_slice = np.cumsum(counts) - counts
        item, number = _entries(np.zeros(len(counts), np.int64), counts)
        # the last slice of a long item ends with it
        self.slice_begin = np.minimum(number * SLICE_STEP, np.maximum(self.sizes[item] - SLICE, 0))
        self.slice_size = np.minimum(self.sizes[item], SLICE)
        allowed = np.where(self.sizes[item] > SLICE, self.most_edits * SLICE_ALLOWANCE, self.most_edits)
        self.slice_edits = (allowed * self.slice_size).astype(np.int64)
        self.masks = np.zeros(len(item) * SYMBOLS, np.uint64)
        rows = np.arange(len(item)) * SYMBOLS
        for i in range(SLICE):
            used = i < self.slice_size
            symbols = data[(begins[item] + self.slice_begin + i)[used]] % SYMBOLS
            self.masks[rows[used] + symbols] |= np.uint64(1 << i)

    def _add_walks(self, data: np.ndarray, place: np.ndarray) -> None:
        """Add walks for items of each magnitude of length until enough of their edited copies are found."""
        random = np.random.default_rng(11)
        group = np.frexp(self.sizes)[1]
        open_groups = {int(g) for g in np.unique(group[self.sizes >= SHORTEST_EDITED])}
        tried = [i for g in open_groups for i in np.resize(np.flatnonzero(group == g), max(TRIALS, (group == g).sum())).tolist()]
        copies, copy_begins = _joined([edited(self.texts[i], self.most_edits, random) for i in tried])
        tried = np.array(tried, np.int64)
        starts = _word_starts(copies)
        copy = np.searchsorted(copy_begins, starts, "right") - 1
        found = np.zeros(len(tried), bool)
        own = lambda keys, items: keys ^ (items.astype(np.uint64) + np.uint64(1)) * MIX
        self.walks: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while open_groups and len(self.walks) < MOST_WALKS:
            walk = len(self.walks)
            used = np.flatnonzero(np.isin(group[self.owner], list(open_groups)))
            keys = walk_keys(data, place[used], walk)
            met = np.isin(own(walk_keys(copies, starts, walk), tried[copy]), own(keys, self.owner[used]))
            found[copy[met]] = True
            order = np.argsort(keys, kind="stable")
            near = np.zeros(1 << FILTER_BITS, bool)
            near[keys >> np.uint64(64 - FILTER_BITS)] = True
            self.walks.append((near, keys[order], used[order].astype(np.int32)))
            open_groups = {g for g in open_groups if found[group[tried] == g].mean() < TARGET_RECALL}

    def _meetings(self, data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Starts in the texts and entries of the index whose keys are equal."""
        for walk, (near, known, entries) in enumerate(self.walks):
            keys = walk_keys(data, starts, walk)
            maybe = np.flatnonzero(near.take(keys >> np.uint64(64 - FILTER_BITS)))
            keys = keys[maybe]
            which, entry = _entries(np.searchsorted(known, keys), np.searchsorted(known, keys, "right"))
            for at in range(0, len(which), AT_ONCE):
                yield starts[maybe[which[at : at + AT_ONCE]]], entries[entry[at : at + AT_ONCE]]

    def _alike(self, data: np.ndarray, start: np.ndarray, entry: np.ndarray) -> np.ndarray:
        """Whether the slice of the item around each meeting is found near it with few enough edits."""
        item, offset = self.owner[entry], self.offset[entry]
        last = np.append(self.first_slice[1:], len(self.slice_begin))[item] - 1
        part = np.minimum(self.first_slice[item] + np.maximum(offset - SLICE // 4, 0) // SLICE_STEP, last)
        size = self.slice_size[part]
        rows, at = part * SYMBOLS, start - offset + self.slice_begin[part] - SHIFT
        one, end = np.uint64(1), (size - 1).astype(np.uint64)
        plus, minus = np.full(len(part), ~np.uint64(0)), np.zeros(len(part), np.uint64)
        score = size.copy()
        best = score.copy()
        for step in range(int(size.max(initial=0)) + 2 * SHIFT):
            equal = self.masks.take(rows + data.take(at + step, mode="clip") % SYMBOLS)
            across = (((equal & plus) + plus) ^ plus) | equal
            up, down = minus | ~(across | plus), plus & across
            score += (up >> end & one).astype(np.int64)
            score -= (down >> end & one).astype(np.int64)
            np.minimum(best, score, out=best)
            up, down = up << one, down << one
            plus, minus = down | ~(equal | minus | up), up & (equal | minus)
        return best <= self.slice_edits[part]

    def search(self, texts: list[bytes]) -> list[dict[int, int]]:
        """For each text, the items found in it (by place in the block) with their number of edits."""
        found: list[dict[int, int]] = [{} for _ in texts]
        data, begins = _joined(texts := [normalise(t) for t in texts])
        words = _word_starts(data)
        likely = set()
        for at in range(0, len(words), AT_ONCE):
            starts = words[at : at + AT_ONCE]
            for start, i in self.short.search(data, starts):
                found[np.searchsorted(begins, start, "right") - 1][i] = 0
            for start, entry in self._meetings(data, starts):
                alike = self._alike(data, start, entry)
                start, entry = start[alike], entry[alike]
                doc = np.searchsorted(begins, start, "right") - 1
                # meetings of one occurrence agree on where the item begins, up to its edits
                near = (start - self.offset[entry] - begins[doc]) // SHIFT
                likely.update(zip(doc.tolist(), self.owner[entry].tolist(), near.tolist()))
        for d, i, near in sorted(likely):
            pattern = self.texts[i]
            allowed = int(self.most_edits * len(pattern))
            if found[d].get(i) == 0:
                continue
            part = texts[d][max(0, near * SHIFT - allowed) : max(0, (near + 1) * SHIFT + len(pattern) + allowed)]
            edits = edit_distance_within(pattern, part)
            if edits <= allowed:
                found[d][i] = min(edits, found[d].get(i, edits))
        return found


def item_blocks(benchmark: DataFrame, most: int = BLOCK_CHARACTERS) -> Iterator[list[tuple[int | None, str]]]:
    """The items in blocks of bounded size, read one after the other."""
    block: list = []
    size = 0
    for row in benchmark.where(F.col("text").isNotNull()).select("item_id", "text").toLocalIterator():
        if block and size + len(row.text) > most:
            yield block
            block, size = [], 0
        block.append((row.item_id, row.text))
        size += len(row.text)
    if block:
        yield block


def add_leaks(docs: DataFrame, items: list[tuple[int | None, str]], names: tuple[str, str] = ("item_ids", "edits")) -> DataFrame:
    """Add the ids of the leaked items of one block, and their numbers of edits, to each row.

    Null and empty texts hold none. Rows, repeats included, and other
    columns pass through; input columns named like the new ones are
    replaced.
    """
    index = docs.sparkSession.sparkContext.broadcast(ItemIndex(items))

    def start():
        def batch(texts: list[bytes]):
            found = index.value.search(texts)
            return [[index.value.ids[i] for i in f] for f in found], [list(f.values()) for f in found]

        return batch

    return add_text_columns(docs, dict(zip(names, ("array<bigint>", "array<int>"))), start)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item found in it: doc_id, item_id, edits.

    The items are searched for in blocks; each pass writes what it finds
    before the next begins. Items shorter than 16 characters are found
    only unedited, as whole words; items without text are never found. A
    row that repeats gives its leaks again.
    """
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, edits int")
    for items in item_blocks(benchmark):
        leaks = add_leaks(docs.select("doc_id", "text"), items).where(F.size("item_ids") > 0)
        pairs = leaks.select("doc_id", F.explode(F.arrays_zip("item_ids", "edits")).alias("leak"))
        found = found.union(staged(pairs.select("doc_id", F.col("leak.item_ids").alias("item_id"), "leak.edits"), "leaks"))
    return found


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, columns unchanged."""
    kept = docs
    for items in item_blocks(benchmark):
        marked = add_leaks(kept, items, names=("__leaked_items", "__leak_edits"))
        kept = marked.where(F.size("__leaked_items") == 0).select(docs.columns)
    return kept


def find_document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search every text of ``documents`` for every item of ``benchmark``."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
