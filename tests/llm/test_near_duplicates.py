import random

import numpy as np
import pytest

from irisvec.llm import near_duplicates as nd
from irisvec.llm.components import connected_components

SCHEMA = "doc_id long, text string, component_id string"


def sets(texts):
    out = {}
    for i, t in texts:
        words = (t or "").encode().lower().split()
        width = min(5, len(words))
        out[i] = {tuple(words[j : j + width]) for j in range(len(words) - width + 1)} if words else set()
    return out


def brute_force(texts):
    """Size of each shingle set and the smallest linked doc_id, from all pairs."""
    found, component = sets(texts), {i: i for i, _ in texts}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    ids = sorted(found)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            both = len(found[a] & found[b])
            if both and 100 * both >= 75 * len(found[a] | found[b]):
                low, high = sorted((root(a), root(b)))
                component[high] = low
    return {i: (len(found[i]), root(i)) for i in ids}


def made_up_texts():
    """Random words: groups of near copies with one to ten changed words, exact copies and odd rows."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts = [None, "", " \n ", "one", "One", "a b c d", "a b c d e", "a b c d f", "x " * 30, "word " * 5000]
    for size in (3, 12, 40):
        base = [word() for _ in range(120)]
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = word()
            texts += [" ".join(copy)] * rng.choice((1, 1, 2))
    texts += [" ".join(word() for _ in range(rng.randint(5, 200))) for _ in range(60)]
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


def test_groups_equal_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicate_groups(docs).collect()}
    want = brute_force(texts)
    assert got == want
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, (_, c) in want.items() if i == c)


def test_empty_table_and_rows_without_id(spark):
    assert nd.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []
    docs = spark.createDataFrame([(None, "a b c", ""), (7, "A b C", ""), (7, "A b C", ""), (None, "z", "")], SCHEMA)
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in nd.near_duplicate_groups(docs).collect()), key=str)
    assert got == [(7, 7, True), (7, 7, True), (None, 7, False), (None, None, True)]


@pytest.mark.parametrize("size", [200, 1500, 9000])
def test_odd_sketches_estimate_similarity(spark, size):
    rng = np.random.default_rng(1)
    rows = []
    for _ in range(150):
        items = rng.integers(0, 2**64, 2 * size, np.uint64)
        both = int(1.5 / 1.75 * size)  # similarity 0.75
        a, b = np.sort(items[:size]), np.sort(np.concatenate([items[:both], items[size : 2 * size - both]]))
        sketches = [(len(s), *nd.odd_sketches(s)) for s in (a, b)]
        rows.append(tuple(v.tolist() if isinstance(v, np.ndarray) else v for s in sketches for v in s))
    columns = ", ".join(f"{x}_{c} {k}" for x in "ab" for c, k in (("size", "int"), ("halved", "int"), ("odd", "array<long>"), ("odd_half", "array<long>")))
    pairs = spark.createDataFrame(rows, columns)
    got = pairs.select(nd.estimated_similarity("a", "b"), nd.may_be_similar("a", "b")).collect()
    assert abs(np.mean([r[0] for r in got]) - 0.75) < 0.01
    assert all(r[1] for r in got)


MEMBERS = "bucket long, node long, group long, items array<long>, size int, halved int, odd array<long>, odd_half array<long>"


def set_columns(items):
    halved, odd, half = nd.odd_sketches(np.sort(items))
    return np.sort(items).view(np.int64).tolist(), len(items), halved, odd.tolist(), half.tolist()


def test_large_group_just_below_the_threshold_stays_small(spark):
    rng = np.random.default_rng(5)
    shared, rows = rng.integers(0, 2**64, 168, np.uint64), []
    for i in range(400):  # any two share 168 of 232 shingles: 72%
        rows.append((1, i, i, *set_columns(np.concatenate([shared, rng.integers(0, 2**64, 32, np.uint64)]))))
    rows += [(1, 400 + i, 400 + i, *rows[0][3:]) for i in range(50)]
    links = nd.open_links(spark.createDataFrame(rows, MEMBERS)).collect()
    assert len(links) == 50 and {n for link in links for n in link} == {0, *range(400, 450)}


def test_links_are_found_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_MEMBERS", 4)
    rng = np.random.default_rng(7)
    rows, want = [], set()
    for bucket in range(30):
        items = rng.integers(0, 2**64, 4000, np.uint64)
        for i in range(10):  # members 0 and 1 of each bucket are similar, the others are not
            size = 1010 if i else 1030  # on both sides of where sets are halved
            part = np.concatenate([items[:900], items[900 + 130 * (i > 0) :][: size - 900]]) if i < 2 else rng.integers(0, 2**64, size, np.uint64)
            rows.append((bucket, 10 * bucket + i, 10 * bucket + i, *set_columns(part)))
        want.add((10 * bucket, 10 * bucket + 1))
    members = spark.createDataFrame(rows, MEMBERS)
    assert {tuple(sorted(r)) for r in nd.open_links(members).collect()} == want
    one_group = members.withColumn("group", members.bucket)
    assert nd.open_links(one_group).collect() == []


def test_components_of_a_long_chain(spark):
    order = list(range(60))
    random.Random(2).shuffle(order)
    edges = list(zip(order, order[1:])) + [(100, 101), (101, 100), (102, 102)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == dict.fromkeys(range(1, 60), 0) | {101: 100}
