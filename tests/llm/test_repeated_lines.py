"""Repeated lines against a plain version, on random lines made up for the test."""

import random
from collections import defaultdict

from sparkyard.llm.repeated_lines import drop_repeated_lines, line_bitmaps

WHITE = " \t\n\x0b\x0c\r"


def plain_version(rows):
    holders = defaultdict(set)
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(WHITE))
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or doc == max(holders[key(x)])]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def test_random_lines(spark):
    draw = random.Random(9)
    lines = ["".join(draw.choice("abÉ xyz") for _ in range(draw.choice([5, 19, 20, 21, 40]))) for _ in range(60)]
    common = "This line stands in nearly every document"
    dress = lambda x: draw.choice(["", " ", "\t"]) + draw.choice([x, x.upper() if x.isascii() else x]) + draw.choice(["", "\r", " \x0b"])
    rows = [(i, "\n".join(dress(draw.choice([*lines, common, ""])) for _ in range(draw.randint(1, 150)))) for i in range(300)]
    rows += [(300, None), (301, ""), (302, common)]
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, line int, occurrence int")
    assert sorted(tuple(r) for r in drop_repeated_lines(table).collect()) == plain_version(rows)


def test_first_occurrences_stream_in_sorted_order(spark):
    table = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    plan = line_bitmaps(table)._jdf.queryExecution().optimizedPlan().toString()
    assert "row_number() windowspecdefinition(key" in plan and "line" in plan.split("row_number()")[1][:80]
    plan = drop_repeated_lines(table)._jdf.queryExecution().executedPlan().toString()
    assert "Window [row_number()" in plan and "rangepartitioning(key" in plan and "Sort [key" in plan
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas"))


def test_no_documents(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
