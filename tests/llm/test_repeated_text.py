import hashlib
import random
import zlib
from collections import Counter

import numpy as np

from irisvec.llm import repeated_text as rt


def brute_force(texts):
    windows = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - 199):
            if windows[t[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((len(t), int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum()), hashlib.sha256(kept).hexdigest()))
    return out


def made_up_texts():
    rng = random.Random(6)
    text = lambda n: "".join(rng.choices("abcdé \n", k=n))
    passages = [text(n) for n in (150, 199, 201, 260, 700)]
    texts = [None, "", "short", "a" * 199, "a" * 200, "b" * 201, "the " * 300, "xyz" * 400, "xyz" * 100]
    for _ in range(60):
        parts = [text(rng.randint(0, 400))]
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            a, b = sorted((rng.randint(0, len(p)), rng.randint(0, len(p))))
            parts += [rng.choice((p, p[a:b])), text(rng.randint(0, 300))]
        texts.append("".join(parts))
    base = text(1500)
    for _ in range(25):  # near copies: the repeated parts end at every changed letter
        at = rng.randrange(1500)
        texts.append(base[:at] + "#" + base[at + 1 :])
    return texts + [text(900)] * 3


def test_equals_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    want = brute_force([(t or "").encode() for t in texts])
    got = {r.doc_id: tuple(r)[1:] for r in rt.remove_repeated_text(docs).collect()}
    assert [got[i] for i in range(len(texts))] == want


def test_no_sort_holds_all_surroundings_of_a_common_passage(spark, monkeypatch):
    most, compare = 8, rt._compare_suffixes

    def checked(batches):
        batches = list(batches)
        runs = Counter(anchor for b in batches for anchor in b.column("anchor").to_pylist())
        assert max(runs.values(), default=0) <= most
        return compare(iter(batches))

    monkeypatch.setattr(rt, "SORTED_AT_ONCE", most)
    monkeypatch.setattr(rt, "_compare_suffixes", checked)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in rt.remove_repeated_text(docs).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force([(t or "").encode() for t in texts])


def test_repeated_rows_and_missing_ids(spark):
    long = " ".join(map(str, range(200)))
    rows = [(1, long), (1, long), (1, "other"), (None, long + "!"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r)[:4] for r in rt.remove_repeated_text(docs).collect()), key=str)
    n = len(long)
    assert got == sorted([(1, n, n, 1), (1, n, n, 1), (1, 5, 0, 0), (None, n + 1, n, 1), (None, 0, 0, 0)], key=str)
    assert rt.remove_repeated_text(docs.limit(0)).collect() == []


def test_multikey_order_sorts_rows():
    rng = np.random.default_rng(0)
    rows = rng.integers(0, 2, (500, 24)).astype(np.uint8)
    rows[100:200] = rows[:100]
    order = rt.multikey_order(rows)
    assert [bytes(rows[i]) for i in order] == sorted(map(bytes, rows))


def test_texts_without_id_and_of_equal_checksum_stay_apart(spark):
    rng = random.Random(4)
    shared, single = ("".join(rng.choices("abcdefgh ", k=300)) for _ in range(2))
    ends = [str(rng.random()) for _ in range(300_000)]
    checksums = {zlib.crc32((shared + end).encode()): shared + end for end in ends}
    other = next(single + end for end in ends if zlib.crc32((single + end).encode()) in checksums)
    texts = [checksums[zlib.crc32(other.encode())], other]
    docs = spark.createDataFrame([(None, texts[0]), (None, texts[1]), (1, shared)], "doc_id long, text string")
    got = sorted((r.n_bytes, r.n_removed) for r in rt.remove_repeated_text(docs).where("doc_id IS NULL").collect())
    assert got == sorted([(len(texts[0]), 300), (len(texts[1]), 0)])
