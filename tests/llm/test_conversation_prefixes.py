import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from irisvec.llm import conversation_prefixes as cp

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute_force(rows):
    """The trie of the rebuilt conversations, node by node."""
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        rebuilt = tuple(own.get(c - c % 100, [])[:h] + turns[h:])
        ends[rebuilt].append(c)
        for d in range(len(rebuilt) + 1):
            members[rebuilt[:d]].append(c)
    children, below = defaultdict(int), defaultdict(lambda: [0, 0])
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        saved = (len(convs) - 1) * len(node[-1][1]) if node else 0
        for d in range(len(node) + 1):
            below[node[:d]][0] += node not in children
            below[node[:d]][1] += saved
    digest = lambda node: hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
    first = {node: min(convs) for node, convs in members.items()}
    return sorted(
        ((first[n], len(n), first[n[:-1]] if n else None, len(members[n]), children[n], *below[n], digest(n)) for n in list(members)), key=str
    )


def made_up_turns(seed):
    """Turns made up for the test: few different texts, so that conversations share beginnings, and odd rows."""
    rng = random.Random(seed)
    rows = []
    for conv in [*range(40), *range(100, 130), *range(250, 270), 5000, 9001]:
        for turn in range(rng.choice((0, 1, 2, 3, 5, 8))):
            rows.append((conv, turn, rng.choice(("user", "assistant")), rng.choice(("hi", "héllo", "", "a longer turn"))))
    rows += [(7, None, None, None), (7, None, "user", "x"), (8, 1, None, "tie"), (8, 1, "user", "tie"), (8, 1, "user", "tie"), (None, 1, "user", "lost")]
    rows += [(9001, i, "user", "x" * i) for i in range(60)]
    rows += [(conv, i, "user", "same") for conv in range(10_000, 10_060) for i in range(2)]
    return rows


def trie(spark, rows):
    conversations = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    return sorted(map(tuple, cp.prefix_trie(cp.with_shared_openings(cp.turn_sequences(conversations))).collect()), key=str)


@pytest.mark.parametrize("shard_turns", [500_000, 40])
def test_trie_equals_brute_force(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(cp, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(cp, "IDS_TOGETHER", 16)
    rows = made_up_turns(shard_turns)
    assert trie(spark, rows) == brute_force(rows)


def test_empty_and_turnless(spark):
    assert trie(spark, []) == []
    rows = [(2, 0, "user", "gone")]  # takes all its turns from a conversation that does not exist
    assert zlib.crc32(b"2") % 6 > 0 and trie(spark, rows) == brute_force(rows)
