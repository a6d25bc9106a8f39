import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from irisvec.llm import alignment


@pytest.fixture(scope="module")
def tokenizers():
    return alignment.TokenizerPair.read(os.environ["TOKENIZER_DIR"])


TEXTS = [
    None,
    "",
    " ",
    "Hello world, it's a test.",
    "Hello world, it's a test.",
    "  two  spaces, tabs\tand\nlines \r\n end ",
    "naïve Ünïcödé – 漢字かな交じり文 🙂🙂 é  x  y",
    "a literal ▁ mark",
    "<|endoftext|> <s> </s> <unk> <0x41>",
    "don't 'tis 12345 3.14159 x==y != $%&* __init__ (a b)",
    "word " * 300 + "a" * 3000 + " " * 3000 + "漢" * 300,
    "\x00 control \x1c \x85 characters",
]


def brute_force(texts, tokenizers):
    """Groups and links of every whole text, and counts over all of them."""
    whole_a = Tokenizer.from_str(tokenizers.byte_level.decode())
    whole_a.encode_special_tokens = True
    aligned = []
    for text in texts:
        want = (" " + (text or "")).encode()
        a = whole_a.encode(" " + (text or ""), add_special_tokens=False).ids
        b = tokenizers.b.encode(text or "")
        groups, links = [], []
        if text and all(b"".join(t[i] for i in ids) == want for t, ids in ((tokenizers.bytes_a, a), (tokenizers.bytes_b, b))):
            ends = [np.cumsum([len(t[i]) for i in ids]).tolist() for t, ids in ((tokenizers.bytes_a, a), (tokenizers.bytes_b, b))]
            low = 0
            for cut in sorted(set(ends[0]) & set(ends[1])):
                groups.append([[i for i, e in zip(ids, end) if low < e <= cut] for ids, end in zip((a, b), ends)])
                links.append((groups[-1][0][-1], groups[-1][1][-1]))
                low = cut
        aligned.append((groups, links))
    count = Counter(link for _, links in aligned for link in links)
    best = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    for groups, links in aligned:
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        sizes = [sum(len(g[side]) for g in groups) for side in (0, 1)]
        yield (*sizes, len(groups), len(links), sum(count[link] == best[link[1]] for link in links), sum(count[link] for link in links), written)


def test_alignment_equals_whole_text_encoding(spark, tokenizers, monkeypatch):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, N_A string")
    got = {r.doc_id: r for r in alignment.align(docs.repartition(3), tokenizers).collect()}
    for i, want in enumerate(brute_force(TEXTS, tokenizers)):
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) == want, TEXTS[i]
    assert got[7].n_a == 0 and got[3].n_groups > 5


def test_forgetting_parts_changes_nothing(tokenizers, monkeypatch):
    monkeypatch.setattr(alignment, "REMEMBERED_CHARS", 10)
    aligner = alignment.Aligner(tokenizers, alignment.PerfectHash(tokenizers.possible_links()), written=True)
    aligner.parts_of([b"more than ten characters"])
    assert aligner.full
    aligner.forget()
    assert not aligner.full and [len(p) for p in aligner.parts_of([b"one two", b""])] == [2, 0]


def test_empty_table(spark, tokenizers):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align(docs, tokenizers).collect() == []


def test_perfect_hash_is_minimal_and_knows_its_keys():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 10_000, np.uint64))
    numbers = alignment.PerfectHash(keys)
    assert sorted(numbers[keys].tolist()) == list(range(len(keys)))
    with pytest.raises(KeyError):
        numbers[np.array([int(keys.max()) + 1], np.uint64)]
    assert len(alignment.PerfectHash(keys[:0])) == 0
