"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from irisvec.llm.common import add_text_columns
from irisvec.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary splits a text before merging bytes (published with the rank file).
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts beyond this many characters are encoded in chunks.
CHUNK_CHARS = 100_000
# No match of the split pattern runs across these places, whatever stands before or after.
SAFE_BOUNDARY = regex.compile(
    r"(?<=\P{White_Space})(?=\p{White_Space})|(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})"
)
# The regex engine inside tiktoken overflows its stack on white space this long.
LONG_SPACE = regex.compile(r"\p{White_Space}{10000,}")


def read_ranks(path: str) -> bytes:
    """The rank file's bytes, read where the job is submitted and sent to the workers."""
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=4)
def _encodings(rank_file: bytes) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """The encoding, and one with the same ranks that takes each text as a single match."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tuple(
        tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        for name, pattern in (("split", SPLIT_PATTERN), ("whole", r"(?s:.+)"))
    )


def _spans(text: str):
    """(start, end, is one match) pieces that encode separately to the same ids as the whole text."""
    at = 0
    for run in LONG_SPACE.finditer(text):
        yield at, run.start(), False
        # the last white-space character before a word belongs to the next match
        at = run.end() - (run.end() < len(text))
        yield run.start(), at, True
    yield at, len(text), False


def encode_text(text: str, rank_file: bytes, chunk: int = CHUNK_CHARS) -> list[int]:
    """Token ids of one text; long texts are cut at safe boundaries first."""
    split, whole = _encodings(rank_file)
    if len(text) <= min(chunk, 10_000):
        return split.encode_ordinary(text)
    ids: list[int] = []
    for start, end, one_match in _spans(text):
        if one_match:
            ids += whole.encode_ordinary(text[start:end])
            continue
        while end - start > chunk:
            cut = SAFE_BOUNDARY.search(text, start + chunk, end)
            if cut is None:
                break
            ids += split.encode_ordinary(text[start : cut.start()])
            start = cut.start()
        ids += split.encode_ordinary(text[start:end])
    return ids


def encode(docs: DataFrame, rank_file: bytes, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit ids, packed) to each row.

    Null and empty texts have no tokens. Special tokens are ordinary text.
    Bytes that are not UTF-8 are read as the replacement character. Rows,
    repeats included, and other columns pass through; input columns named
    like the new ones are replaced.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(rank_file)

    def start():
        def batch(texts: list[bytes]):
            # packed one by one: a batch of ids as Python integers would take ten times the space
            packed = [np.asarray(encode_text(t.decode("utf-8", "replace"), ranks.value), "<u4").tobytes() for t in texts]
            return [len(p) // 4 for p in packed], packed

        return batch

    return add_text_columns(docs, {"n_tokens": "bigint", "token_ids": "binary"}, start, text)


def decode(tokens: DataFrame, rank_file: bytes, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the raw bytes the packed token ids stand for (null ids: no bytes).

    Bytes are joined before any UTF-8 reading, since one character may
    span several tokens.
    """
    ranks = tokens.sparkSession.sparkContext.broadcast(rank_file)

    def start():
        encoding = _encodings(ranks.value)[0]

        def batch(packed: list[bytes]):
            return [[encoding.decode_bytes(np.frombuffer(p, dtype="<u4").tolist()) for p in packed]]

        return batch

    return add_text_columns(tokens, {"decoded": "binary"}, start, ids)


def token_digests(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Per document: token count, digest of its ids and digest of the bytes decoded from them."""
    tokens = encode(docs.select("doc_id", "text"), rank_file).select("doc_id", "n_tokens", "token_ids")
    return decode(tokens, rank_file).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize every text of ``documents``, decode it again and return the digests of both.

    ``tokenizer_dir`` holds the rank file; it defaults to ``$TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(read_table(spark, tables_dir, "documents"), read_ranks(os.path.join(folder, RANK_FILE)))
