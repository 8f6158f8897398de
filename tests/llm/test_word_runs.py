"""Periodic runs against a search that compares all words at every distance. All texts are made up."""

import hashlib
import random

import numpy as np
import pytest

from sparkyard.llm.word_runs import collapse_runs, run_digests


def every_run(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(24, 3 * period):
                found.setdefault((start, end), period)
            start = max(end - period + 1, start + 1)
    return sorted((s, p, e) for (s, e), p in found.items())


def phrase(draw, n, letters="abcde"):
    return [draw.choice(letters) + draw.choice(letters) for _ in range(n)]


def texts():
    draw = random.Random(3)
    out = [None, "", " \n\t", "one", "z " * 500, "z " * 23, "z " * 24, "A b a B " * 9, "x\ty\x0b" * 12 + "x"]
    for n in (1, 2, 3, 5, 8, 9, 16, 31, 64, 100):
        own = phrase(draw, n)
        out.append(" ".join(phrase(draw, draw.randint(0, 70)) + own * 4 + own[:n // 2] + phrase(draw, draw.randint(0, 70))))
        out.append(" ".join((own * 3)[:-1] + phrase(draw, 9) + (own * 3)))
    for _ in range(60):  # few different words: many runs, also inside each other
        out.append(" ".join(w for _ in range(draw.randint(1, 5)) for w in phrase(draw, draw.randint(1, 12), "ab") * draw.randint(1, 14)))
    out += [" ".join(phrase(draw, 400)), out[12]]
    return out


@pytest.mark.parametrize("tile", [1 << 14, 64, 256])
def test_runs_and_what_they_leave(spark, tile):
    rows = [*enumerate(texts()), (None, "z " * 30), (4, "z " * 500)]
    table = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], "doc_id long, text string, runs long, document long")
    found = collapse_runs(table, tile).collect()
    want = []
    for i, text in rows:
        words = (text or "").split()
        runs = every_run(words)
        gone = {k for s, p, e in runs for k in range(s + p, e)}
        want.append((-1 if i is None else i, runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    key = lambda row: (row[0], row[2])
    assert sorted(((-1 if r.doc_id is None else r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found), key=key) == sorted(want, key=key)


def test_digests(spark):
    lead, twice = " ".join(map(str, range(7))), "a b c " * 10 + "x " + "d e f " * 10
    rows = [(1, f"{lead} {twice}"), (2, "no run here"), (3, None)]
    found = {r.doc_id: r for r in run_digests(collapse_runs(spark.createDataFrame(rows, "doc_id long, text string"))).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(found[1]) == (1, 2, 7, 30, 3, 10_000, sha("7,30,3\n38,30,3\n"), sha(f"{lead} a b c x d e f"))
    assert tuple(found[2]) == (2, 0, None, None, None, None, sha(""), sha("no run here"))
    assert tuple(found[3])[-1] == sha("")


def test_no_documents(spark):
    assert run_digests(collapse_runs(spark.createDataFrame([], "doc_id long, text string"))).count() == 0


def test_a_long_run_takes_near_linear_time():
    from time import process_time

    from sparkyard.llm.word_runs import periodic_stretches
    took = []
    for n in (100_000, 400_000):
        began = process_time()
        runs = periodic_stretches(np.full(n, 5, np.uint64), 1, n)
        took.append(process_time() - began)
        assert [x.tolist() for x in runs] == [[0], [n], [1]]
    assert took[1] < 12 * took[0]
