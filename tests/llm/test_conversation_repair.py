"""Conversation repair against a search over all edits. All chat turns are made up."""

import hashlib
import heapq
import random
import re

import numpy as np
import pytest

from sparkyard.llm import conversation_repair
from sparkyard.llm.conversation_repair import repair_digests


def plain_repair(rows):
    """Cheapest audit and its result, by trying edits in order of cost, then audit."""
    seen, faults = set(), []
    for role, text in rows:
        kind = ("blank" if not text.strip(" \t\n\x0b\x0c\r") else "duplicate" if (role, text) in seen
                else "truncated" if text.strip(" \t\n\x0b\x0c\r")[-1] not in ".!?" else "none")
        seen.add((role, text))
        faults.append(kind)
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, roles, out = heapq.heappop(queue)
        if (i, roles[-1:]) in done:
            continue
        done.add((i, roles[-1:]))
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, out, faults
        moves = [("I", 2, i, role, ("" if role else "")) for role in ("user", "assistant")]
        if i < len(rows):
            role, text = rows[i]
            moves.append(("D", 3, i + 1, None, None))
            if faults[i] in ("none", "truncated"):
                extra = faults[i] == "truncated"
                moves += [("K", extra, i + 1, role, text), *(("R", 2 + extra, i + 1, r, text) for r in ("user", "assistant"))]
        for letter, price, to, role, text in moves:
            if role is None:
                heapq.heappush(queue, (cost + price, audit + letter, to, roles, out))
            elif role and re.fullmatch("s?(ua)*u?", roles + role[0]):
                heapq.heappush(queue, (cost + price, audit + letter, to, roles + role[0], (*out, f"{role}:{text}")))


def chats():
    draw = random.Random(8)
    out = [["user", "assistant"], ["system"], ["user"], ["assistant"], ["tool", "user"], ["system", "system", "user", "assistant"]]
    out = [[(r, f"{k} is fine.") for k, r in enumerate(roles)] for roles in out]
    for _ in range(400):
        out.append([(draw.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
                     draw.choice(["Yes.", "Why?", "Go on!", "cut off", " \n", "", "A.\n", f"{draw.random()}."]))
                    for _ in range(draw.randint(1, 12))])
    return out


@pytest.mark.parametrize("gathered", [4096, 2])
def test_cheapest_and_smallest_audit(spark, monkeypatch, gathered):
    monkeypatch.setattr(conversation_repair, "GATHERED", gathered)
    monkeypatch.setattr(conversation_repair, "BATCH_ROWS", 100 * gathered)
    rows, want = [], {}
    for conv, chat in enumerate(chats()):
        turns = [None if k == 0 and conv % 5 == 0 else k + (k > 3) for k in range(len(chat))]
        cost, audit, out, faults = plain_repair(chat)
        known = [t for t in turns if t is not None]
        initials = [r[:1] for r, _ in chat]
        want[conv] = (conv, max(known) - min(known) + 1 - len(set(known)) if known else 0, *(
            faults.count(k) for k in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(out).encode()).hexdigest())
        rows += [(conv, t, r or None, x or None, "clash") for t, (r, x) in zip(turns, chat, strict=True)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    found = {r.conv_id: tuple(r) for r in repair_digests(table).collect()}
    assert found == want


def test_one_long_conversation():
    rng = np.random.default_rng(0)
    kinds = rng.choice([0, 1, 2, 3, 4, 9, 13], 50_000)
    cost, owner, letter, row, _ = conversation_repair.cheapest_repairs(kinds, np.array([0, len(kinds)]))
    assert (row[letter != ord("I")] == np.arange(len(kinds))).all() and not owner.any()
    priced = {"D": 3, "I": 2, "K": 0, "R": 2}
    spent = sum(priced[chr(x)] for x in letter) + ((letter != ord("D")) & (letter != ord("I")) & (np.append(kinds, 0)[row] // 4 == 3)).sum()
    assert spent == cost[0]


def test_odd_rows(spark):
    columns = "conv_id long, turn long, role string, text string"
    rows = [(None, None, None, None), (None, 1, "user", "Hi."), (None, 1, "user", "Hi."), (1, None, "user", None)]
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.cost, r.audit) for r in repair_digests(spark.createDataFrame(rows, columns)).collect()}
    assert found == {None: (0, 1, 1, 8, "DKDI"), 1: (0, 1, 0, 3, "D")}
    assert repair_digests(spark.createDataFrame([], columns)).count() == 0
