"""Fine-tuning pairs against a pure-Python BM25 over the same passages."""

import math

import regex

from irisvec.plans import text


def test_pairs_match_brute_force(spark, sf001):
    got = {r.passage_id: r for r in text.synthetic_pairs(spark, sf001).collect()}
    ps = [(r.passage_id, r.article_id, r.text) for r in text.chunk_text(spark, sf001).collect()]

    def toks(s):
        return regex.findall(r"[\p{L}\p{Nd}]+", s.lower())

    docs = {pid: toks(t) for pid, _, t in ps}
    owner = {pid: a for pid, a, _ in ps}
    n = len(docs)
    avg = sum(len(t) for t in docs.values()) / n
    df = {}
    for t in docs.values():
        for term in set(t):
            df[term] = df.get(term, 0) + 1

    def bm25(query, d):
        s = 0.0
        for term in set(toks(query)):
            f = docs[d].count(term)
            if f:
                idf = math.log(1 + (n - df[term] + 0.5) / (df[term] + 0.5))
                s += idf * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * len(docs[d]) / avg))
        return s

    want = {}
    for pid, art, t in ps:
        if "." not in t:
            continue
        q = t[: t.index(".") + 1].strip()
        if len(q.split()) < 3:
            continue
        scored = [(round(bm25(q, d), 6), d) for d in docs if owner[d] != art]
        scored = sorted([x for x in scored if x[0] > 0], key=lambda x: (-x[0], x[1]))[:3]
        want[pid] = (q, [d for _, d in scored])
    assert set(got) == set(want)
    for pid, (q, negs) in want.items():
        assert got[pid].query == q and list(got[pid].negatives) == negs
    split = {}
    for pid, r in got.items():
        assert r.split in ("train", "test")
        assert split.setdefault(owner[pid], r.split) == r.split  # one split per article
