import hashlib
import os

import numpy as np
import pytest

from irisvec.llm import bpe

PIECES = ["it's  a test", " \n\n x", "12ab34 ", "naïve café…", "\t\t", "!?'s", "漢字かな", "  y", "\x1c z", "'re'VE"]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))


def test_chunks_encode_like_the_whole_text(ranks):
    rng = np.random.default_rng(3)
    whole = bpe._encodings(ranks)[0]
    for _ in range(40):
        text = "".join(rng.choice(PIECES, 3000))
        assert len(text) > 10_000
        assert bpe.encode_text(text, ranks, chunk=int(rng.integers(1, 60))) == whole.encode_ordinary(text)


def test_long_white_space_is_one_match(ranks):
    split, _ = bpe._encodings(ranks)
    for text in ["a" + " " * 12_000 + "b c", "a" + "\n" * 12_001, " " * 11_000 + "\nb", "\n" * 12_000 + "x"]:
        assert bpe.encode_text(text, ranks) == split.encode_ordinary(text)
    text = " " * 1_000_001 + "x"  # too long for the plain encoder
    assert split.decode_bytes(bpe.encode_text(text, ranks)) == text.encode()


def test_documents_round_trip(spark, ranks):
    texts = [None, "", "plain words", "plain words", "<|endoftext|>", "ü" * 50, " ".join(["long"] * 60_000)]
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, N_Tokens int")
    encoded = bpe.encode(docs, ranks)
    assert encoded.columns == ["doc_id", "text", "n_tokens", "token_ids"]
    decoded = {r.doc_id: bytes(r.decoded) for r in bpe.decode(encoded, ranks).collect()}
    assert decoded == {i: (t or "").encode() for i, t in enumerate(texts)}
    split, _ = bpe._encodings(ranks)
    for row in bpe.token_digests(docs, ranks).collect():
        ids = split.encode_ordinary(texts[row.doc_id] or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()


def test_empty_table(spark, ranks):
    assert bpe.token_digests(spark.createDataFrame([], "doc_id long, text string"), ranks).collect() == []
