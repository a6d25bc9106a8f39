"""How the tokens of two vocabularies line up in the same texts, and how often each pair does.

Both tokenizers encode every text. Where a token of one ends at the same
byte as a token of the other, the text is cut; what lies between two cuts
is a group, and the two tokens that end there are linked.

Linked tokens end at the same byte, so the bytes of one end with the bytes
of the other. The pairs that can ever be linked are therefore known from
the two vocabularies alone: at most one for each ending of each token,
whatever the corpus holds. They get consecutive numbers from a minimal
perfect hash. A first pass over the texts counts links in dense vectors
indexed by these numbers, and the vectors of all tasks are summed as a
tree. A second pass aligns the texts again and looks the counts up.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from irisvec.llm.bpe import encode_text
from irisvec.llm.common import ROWS_AT_ONCE, add_text_columns, text_bytes
from irisvec.session import ensure_worker_imports
from irisvec.sources.tables import read_table

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

# Both tokenizers start a new token at a single space between two such characters, whatever else the text holds.
SAFE_SPACE = re.compile(r"(?<=[!-~\w]) (?=[!-~\w])")
SAFE_CHARACTER = re.compile(r"[!-~\w]")
# Parts that are encoded in one call.
JOINED_PARTS = 500
# Characters of text whose alignment a worker remembers before it starts afresh.
REMEMBERED_CHARS = 8_000_000
# The tree of sums has at most this many branches at its root, and each of these as many again.
FAN_IN = 32


class PerfectHash:
    """Numbers 0 to n - 1 for n distinct 64-bit keys.

    Keys that share their place with no other get it; the rest go on to a
    smaller level with another hash function. A key's number is the count
    of taken places before its own. The keys are kept, so that a foreign
    one is told apart.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, left, taken = [], np.asarray(keys, np.uint64), 0
        while len(left):
            size = 2 * len(left)
            places = self._places(left, len(self.levels), size)
            single = np.bincount(places, minlength=size) == 1
            self.levels.append((single, taken + np.cumsum(single, dtype=np.int64) - 1))
            taken += int(single.sum())
            left = left[~single[places]]
        self.keys = np.zeros(taken, np.uint64)
        self.keys[self._numbers(np.asarray(keys, np.uint64))] = keys

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        numbers = np.full(len(keys), -1, np.int64)
        open_keys = np.arange(len(keys))
        for level, (single, ranks) in enumerate(self.levels):
            places = self._places(keys[open_keys], level, len(single))
            hit = single[places]
            numbers[open_keys[hit]] = ranks[places[hit]]
            open_keys = open_keys[~hit]
        return numbers

    def __len__(self) -> int:
        return len(self.keys)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        numbers = self._numbers(keys)
        if len(keys) and (numbers.min() < 0 or (self.keys[numbers] != keys).any()):
            raise KeyError("a pair of tokens that cannot end together")
        return numbers


def byte_level_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if visible, else the next from 256 on."""
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level tokenizer (A) and a piece tokenizer (B), as the bytes of their model files."""

    byte_level: bytes
    pieces: bytes

    @classmethod
    def read(cls, folder: str) -> TokenizerPair:
        """The two model files of a folder, read where the job is submitted and sent to the workers."""
        with open(os.path.join(folder, BYTE_LEVEL_FILE), "rb") as a, open(os.path.join(folder, PIECE_FILE), "rb") as b:
            return cls(a.read(), b.read())

    @cached_property
    def ranks(self) -> bytes:
        """The byte-level vocabulary as a rank file: its ids are the order of its merges."""
        return b"\n".join(base64.b64encode(token) + b" %d" % i for i, token in enumerate(self.bytes_a) if i not in self.added)

    @cached_property
    def added(self) -> set[int]:
        """Ids of special tokens, which no text is encoded to."""
        return {token["id"] for token in json.loads(self.byte_level)["added_tokens"]}

    @cached_property
    def b(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self.pieces)

    def __getstate__(self) -> dict:
        return {"byte_level": self.byte_level, "pieces": self.pieces}

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Token ids of a space and the text on both sides; none if the bytes of either differ from that."""
        a, b = encode_text(" " + text, self.ranks), self.b.encode(text)
        same = b"".join([self.bytes_a[i] for i in a]) == (" " + text).encode() == b"".join([self.bytes_b[i] for i in b])
        return (a, b) if same else ([], [])

    @cached_property
    def bytes_a(self) -> list[bytes]:
        alphabet = byte_level_alphabet()
        vocabulary = json.loads(self.byte_level)["model"]["vocab"]
        return [bytes(map(alphabet.__getitem__, token)) for token in sorted(vocabulary, key=vocabulary.get)]

    @cached_property
    def bytes_b(self) -> list[bytes]:
        piece = lambda i: bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
        return [piece(i) for i in range(self.b.get_piece_size())]

    def possible_links(self) -> np.ndarray:
        """Keys of all pairs of tokens whose bytes end alike, one of them whole."""
        found = set()
        for one, other, swapped in ((self.bytes_a, self.bytes_b, False), (self.bytes_b, self.bytes_a, True)):
            ids = defaultdict(list)
            for j, token in enumerate(other):
                ids[token].append(j)
            for i, token in enumerate(one):
                for at in range(len(token)):
                    found.update((j << 32 | i) if swapped else (i << 32 | j) for j in ids.get(token[at:], ()))
        return np.fromiter(found, np.uint64, len(found))


class PartNumbers(dict):
    """Consecutive numbers of parts; ``new`` lists those that were not known before."""

    def __init__(self):
        self.new = []

    def __missing__(self, part: str) -> int:
        self.new.append(part)
        number = self[part] = len(self)
        return number


class Aligner:
    """Aligns texts and remembers the parts that it has met.

    A text is cut at spaces where both tokenizers start anew, so its
    alignment is that of its parts one after the other. Each part has a
    row in ``sizes`` (tokens A, tokens B, groups) and, if ``written``, its
    groups written out, each with a semicolon behind it. ``links`` holds
    the numbers of the links of all parts in turn, one for each group. A
    part whose tokens do not give its bytes again is in ``lost``.
    """

    def __init__(self, tokenizers: TokenizerPair, numbers: PerfectHash, written: bool):
        self.tokenizers, self.numbers, self.written = tokenizers, numbers, written
        self.length_a, self.length_b = (np.array([len(t) for t in side]) for side in (tokenizers.bytes_a, tokenizers.bytes_b))
        # every id as it is written inside a group and at its end
        self.digits = [f"{i}{mark}" for size, marks in ((len(self.length_a), ",|"), (len(self.length_b), ",;")) for i in range(size) for mark in marks]
        self.forget()

    def forget(self) -> None:
        self.known, self.chars, self.lost = PartNumbers(), 0, set()
        self.sizes, self.links, self.groups = [np.empty((0, 3), np.int64)], [np.empty(0, np.int64)], []

    def learn(self) -> None:
        """Align the parts that were numbered since the last time."""
        new, self.known.new = self.known.new, []
        first = len(self.known) - len(new)
        blocks, at = [], 0
        for plain, run in groupby(new, lambda part: bool(SAFE_CHARACTER.match(part[0]) and SAFE_CHARACTER.match(part[-1]))):
            run = list(run)
            # parts that begin and end safely are encoded many at a time
            size = JOINED_PARTS if plain else 1
            blocks += [run[i : i + size] for i in range(0, len(run), size)]
        a, b, n_bytes = [], [], []
        while blocks:
            block = blocks.pop()
            ids_a, ids_b = self.tokenizers.encode(" ".join(block))
            if ids_a or len(block) == 1:
                a.append(ids_a)
                b.append(ids_b)
                n_bytes.append([len(p.encode()) + 1 if ids_a else 0 for p in block])
            else:  # a part among them loses bytes
                blocks += [[p] for p in block]
        a, b, n_bytes = (np.fromiter(chain.from_iterable(reversed(x)), np.int64) for x in (a, b, n_bytes))
        self.lost.update((first + np.flatnonzero(n_bytes == 0)).tolist())
        self.chars += sum(map(len, new))
        self._align(a, b, n_bytes.cumsum())

    def _align(self, a: np.ndarray, b: np.ndarray, ends: np.ndarray) -> None:
        """Align all new parts in one go: put end to end, both sides of each part end at the same byte."""
        ends_a, ends_b = self.length_a[a].cumsum(), self.length_b[b].cumsum()
        n_a, n_b = (np.diff(np.searchsorted(side, ends, "right"), prepend=0) for side in (ends_a, ends_b))
        cut_a, cut_b = np.isin(ends_a, ends_b, assume_unique=True), np.isin(ends_b, ends_a, assume_unique=True)
        group_a, group_b = cut_a.cumsum() - cut_a, cut_b.cumsum() - cut_b
        self.links.append(self.numbers[(a[cut_a] << 32 | b[cut_b]).astype(np.uint64)])
        self.sizes.append(np.column_stack([n_a, n_b, np.diff(np.append(0, cut_a.cumsum())[np.append(0, n_a.cumsum())])]))
        if self.written:
            places = np.concatenate([2 * a + cut_a, 2 * (len(self.length_a) + b) + cut_b])
            places = places[np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")]
            ids, ends = [self.digits[i] for i in places.tolist()], (n_a + n_b).cumsum().tolist()
            self.groups += ["".join(ids[low:high]) for low, high in zip([0, *ends], ends)]

    def parts_of(self, texts: list[bytes]) -> list[np.ndarray]:
        """Numbers of the parts of each text; a text that has no tokens has no parts."""
        split = [SAFE_SPACE.split(t.decode()) if t else [] for t in texts]
        numbers = [np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts)) for parts in split]
        self.learn()
        return [n[:0] if self.lost and not self.lost.isdisjoint(n.tolist()) else n for n in numbers]

    @property
    def full(self) -> bool:
        return self.chars > REMEMBERED_CHARS


def count_links(docs: DataFrame, tokenizers: TokenizerPair, links: PerfectHash) -> np.ndarray:
    """How often each pair is linked in all texts, by its number."""
    ensure_worker_imports(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((tokenizers, links))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value, written=False)
        total, met = np.zeros(len(aligner.numbers), np.int64), np.zeros(0, np.int64)

        def add() -> None:
            if len(met):
                np.add.at(total, np.concatenate(aligner.links), np.repeat(met, np.concatenate(aligner.sizes)[:, 2]))

        for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE)):
            parts = aligner.parts_of(text_bytes(batch.column(0)))
            now = np.bincount(np.concatenate(parts), minlength=len(aligner.known))
            now[: len(met)] += met
            met = now
            if aligner.full:
                add()
                aligner.forget()
                met = met[:0]
        add()
        if total.any():
            yield _vector(TaskContext.get().partitionId(), total)

    counted = docs.select("text").where("text <> ''").mapInArrow(run, "part int, counts binary")
    return tree_sum(counted, len(links))


def _vector(part: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([counts.tobytes()], pa.binary())], names=["part", "counts"])


def tree_sum(vectors: DataFrame, size: int) -> np.ndarray:
    """Sum of count vectors (part, counts), a bounded number of them in each task; only the last one leaves Spark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for counts in batch.column(1):
                total += np.frombuffer(counts.as_buffer(), np.int64)
        if total.any():
            yield _vector(TaskContext.get().partitionId(), total)

    for width in (FAN_IN**2, FAN_IN):
        vectors = vectors.repartition(F.col("part") % width).mapInArrow(run, "part int, counts binary")
    last = vectors.coalesce(1).mapInArrow(run, "part int, counts binary").first()
    return np.frombuffer(last["counts"], np.int64) if last else np.zeros(size, np.int64)


def align(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """``docs`` with the alignment of each text between the two tokenizers.

    Adds n_a and n_b (tokens), n_groups, n_links, n_best (links whose count
    is the highest of all pairs with their token B, ties included),
    count_sum (counts of the text's links, summed) and groups, written
    ``a1,a2|b1;a3|b2`` with decimal ids. A null or empty text, and one
    whose tokens do not give its bytes again, has zeros and no groups.
    Repeated rows count each time.
    """
    links = PerfectHash(tokenizers.possible_links())
    counts = count_links(docs, tokenizers, links)
    token_b = (links.keys & np.uint64(2**32 - 1)).astype(np.int64)
    highest = np.zeros(len(tokenizers.bytes_b), np.int64)
    np.maximum.at(highest, token_b, counts)
    shared = docs.sparkSession.sparkContext.broadcast((tokenizers, links, counts, counts == highest[token_b]))

    def start():
        tokenizers, links, counts, is_best = shared.value
        aligner = Aligner(tokenizers, links, written=True)
        table = np.zeros((0, 6), np.int64)  # one row for each known part, summed for each text

        def batch(texts: list[bytes]):
            nonlocal table
            if aligner.full:
                aligner.forget()
                table = table[:0]
            parts = aligner.parts_of(texts)
            sizes, links = aligner.sizes[-1], aligner.links[-1]
            edges = np.append(0, sizes[:, 2].cumsum())
            looked_up = [np.diff(np.append(0, values[links].cumsum())[edges]) for values in (is_best, counts)]
            table = np.concatenate([table, np.column_stack([sizes, sizes[:, 2], *looked_up])])
            sums = np.array([table[p].sum(axis=0) for p in parts], np.int64).reshape(-1, 6)
            return [*sums.T, ["".join(map(aligner.groups.__getitem__, p.tolist()))[:-1] for p in parts]]

        return batch

    fields = dict.fromkeys(("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"), "bigint") | {"groups": "string"}
    return add_text_columns(docs, fields, start)


def align_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align all texts of ``documents`` between the tokenizers in TOKENIZER_DIR; groups as a digest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    aligned = align(docs, TokenizerPair.read(os.environ["TOKENIZER_DIR"]))
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
