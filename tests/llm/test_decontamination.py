import random

from irisvec.llm import decontamination as dc


def edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        before, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
    return min(row)


def test_edit_distance_equals_the_table():
    rng = random.Random(2)
    text = lambda n: bytes(rng.choices(b"abc ", k=n))
    for _ in range(200):
        item, other = text(rng.randint(1, 90)), text(rng.randint(0, 120))
        assert dc.edit_distance_within(item, other) == edit_distance(item, other)


def _texts(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("aeinorst", k=rng.randint(2, 7)))
    return rng, lambda n: " ".join(word() for _ in range(n))


def test_finds_leaks_and_leaves_clean_documents(spark):
    rng, text = _texts(5)
    items = {i: text(rng.randint(8, 60)) for i in range(40)}

    def edited(item):
        letters = list(item)
        for _ in range(len(letters) // 25):
            letters[rng.randrange(len(letters))] = rng.choice(["", "x", "ee"])
        return "".join(letters)

    rows = [(i, f"{text(50)}\n{items[i].upper().replace(' ', '  ')}\n{text(9)}") for i in range(20)]
    rows += [(i, f"{text(200)} {edited(items[i])} {text(20)}") for i in range(20, 40)]
    rows += [(100 + i, text(150)) for i in range(60)] + [(200, None), (201, ""), (202, f"{items[0]} {items[1]} {items[0]}")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, item_ids string")
    benchmark = spark.createDataFrame([*items.items(), (90, None), (91, ""), (92, "of a")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in dc.find_leaks(docs, benchmark).collect()}
    assert set(found) == {(i, i) for i in range(40)} | {(202, 0), (202, 1)}
    assert all(found[i, i] == 0 for i in range(20)) and all(found[i, i] > 0 for i in range(20, 40))
    kept = dc.drop_leaked(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in rows if i >= 100} - {202}
    assert dc.find_leaks(docs.limit(0), benchmark).collect() == dc.find_leaks(docs, benchmark.limit(0)).collect() == []


def test_items_are_read_in_blocks(spark):
    benchmark = spark.createDataFrame([(i, "x" * 10) for i in range(7)], "item_id long, text string")
    assert [len(b) for b in dc.item_blocks(benchmark, most=30)] == [3, 3, 1]
