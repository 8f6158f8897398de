import random

import pytest

from sparkyard.llm.near_duplicates import near_duplicates


def shingles(text):
    table = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    words = [w for w in (text or "").translate(table).translate({i: " " for i in range(9, 14)}).split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [shingles(t) for _, t in rows]
    label = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and label[j] < label[i] and 100 * len(a & b) >= 75 * len(a | b):
                    label[i], changed = label[j], True
    return [(d, len(s), x, d == x) for (d, _), s, x in zip(rows, sets, label)]


def test_matches_all_pairs(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    rows = [(900, None), (901, ""), (902, " \t\n "), (903, "Two words"), (904, "two  WORDS"), (905, "x " * 3000)]
    for group in range(6):
        base = [draw.choice(words) for _ in range(120)]
        for copy in range(12):  # from exact copies to texts that only chains of others link
            text = list(base)
            for _ in range(copy % 7):
                text[draw.randrange(len(text))] = draw.choice(words)
            rows.append((group * 100 + copy, (" " if copy % 2 else "\n").join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as node", "1 as kept")
    found = [tuple(r) for r in near_duplicates(docs).orderBy("doc_id").collect()]
    assert found == sorted(brute_force(rows))


LONG = " ".join(f"w{i}" for i in range(44))


@pytest.mark.parametrize("rows, expected", [
    ([], []),
    ([(None, LONG), (7, LONG + " more"), (7, "something else")],  # near copies, with and without an id, and an id used twice
     [(None, 40, 7, False), (7, 41, 7, True), (7, 1, 7, True)]),
    ([(None, "a b"), (4, "A b"), (4, "a b"), (None, "c")],
     [(None, 1, 4, False), (None, 1, None, True), (4, 1, 4, True), (4, 1, 4, True)]),
])
def test_odd_tables(spark, rows, expected):
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
