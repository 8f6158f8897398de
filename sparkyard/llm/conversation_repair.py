"""Repair conversations at the least cost: the turns left must alternate between
user and assistant and end with the assistant, after one system turn at most.

Blank and repeated rows have to go. Any other row can be kept, get another role
or be deleted, and empty turns can be inserted; each edit has a cost. The *audit*
of a repair has one letter per edit, in order: ``K`` keep, ``R`` re-role, ``D``
delete, ``I`` insert. Of all cheapest repairs, the one with the smallest audit wins.

1. Rows are range-partitioned in conversation order, and each becomes a single
   character: who speaks, and the first fault found. Only these characters are
   gathered by conversation, never the texts.
2. A row turns costs before it into costs after it. Products of such steps over
   1, 2, 4, ... rows give the least cost from every row and state to the end.
3. Edits on cheapest repairs are the arcs of a graph. Its nodes are ranked by the
   first 1, 2, 4, ... letters of their smallest audits, with pointers to the node
   reached. Ranks select each node's arc, and the doubled pointers read off the
   whole path.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkyard.llm.groups import column
from sparkyard.llm.storage import stored

DELETE, REROLE, INSERT, TRUNCATED = 3, 2, 2, 1
LETTERS = np.frombuffer(b"DIKR", np.uint8)
FAULTS = ("none", "blank", "duplicate", "truncated")
ROLES = {2: "user", 3: "assistant"}
# Rows whose characters are gathered first, before conversations are.
GATHERED = 4096
# Rows that are repaired at once, except in longer conversations.
BATCH_ROWS = 1 << 17

_FAR = 1 << 40
# States: 0 nothing yet, 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
_SPEAKS = np.array([2, 2, 3, 2])  # whose turn it is
_ACCEPTED = np.array([0, _FAR, _FAR, 0])
# Where a kept row leads, by state and first letter of its role (s, u, a or another); -1: nowhere.
_KEPT = np.array([[1, 2, -1, -1], [-1, 2, -1, -1], [-1, -1, 3, -1], [-1, 2, -1, -1]])


def _then(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least costs of one step after another; steps are tables of state by state."""
    out = a[:, :, 0, None] + b[:, None, 0]
    for k in range(1, 4):
        np.minimum(out, a[:, :, k, None] + b[:, None, k], out=out)
    return np.minimum(out, _FAR)


def _steps() -> tuple[np.ndarray, np.ndarray]:
    """Least costs of any insertions, and of those and one row, for each kind of row."""
    insert = np.full((1, 4, 4), _FAR)
    insert[0, range(4), range(4)] = 0
    once = insert.copy()
    once[0, range(4), _SPEAKS] = np.minimum(once[0, range(4), _SPEAKS], INSERT)
    insert = _then(_then(once, once), once)
    rows = np.full((16, 4, 4), _FAR)
    for kind in range(16):
        fault, first = divmod(kind, 4)
        rows[kind, range(4), range(4)] = DELETE
        if FAULTS[fault] in ("none", "truncated"):
            extra = TRUNCATED * (FAULTS[fault] == "truncated")
            for state in range(4):
                for to, cost in ((_SPEAKS[state], REROLE), (_KEPT[state, first], 0)):
                    if to >= 0:
                        rows[kind, state, to] = min(rows[kind, state, to], cost + extra)
    return insert, _then(np.broadcast_to(insert, rows.shape), rows)


_INSERTIONS, _ROWS = _steps()


def _costs_to_end(kinds: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each row and state the least cost of the rest of its conversation; ``ends``
    holds the number of the row after each row's conversation."""
    product, width = _ROWS[kinds], 1
    while True:
        more = np.flatnonzero(np.arange(len(kinds)) + width < ends)
        if not len(more):
            return (product + (_INSERTIONS + _ACCEPTED).min(2)[0]).min(2)
        product[more] = _then(product[more], product[more + width])
        width *= 2


def cheapest_repairs(kinds: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Repair many conversations at once.

    ``kinds`` has ``4 * fault + role`` for every row, ``bounds`` each conversation's first
    row and the end. Returns each conversation's cost and, for every edit, its
    conversation, letter, row (-1: inserted) and the state it leads to.
    """
    n, sizes = len(kinds), np.diff(bounds)
    # Every conversation has one more place, its end.
    place = np.arange(n) + np.repeat(np.arange(len(sizes)), sizes)
    costs = np.tile((_INSERTIONS + _ACCEPTED).min(2)[0], (n + len(sizes), 1))
    costs[place] = _costs_to_end(kinds, np.repeat(bounds[1:], sizes))
    row = np.full(len(costs), -1)
    row[place] = np.arange(n)
    kind = np.where(row >= 0, np.append(kinds, 0)[row], 0)

    at, state = np.divmod(np.arange(costs.size), 4)
    here, fault, first, inside = costs.ravel(), kind[at] // 4, kind[at] % 4, row[at] >= 0
    sound, extra = inside & (fault % 3 == 0), TRUNCATED * (fault == 3)
    kept = _KEPT[state, first]
    # Deletion, insertion, keeping and re-roling: whether possible, cost, and the node it leads to.
    arcs = [(inside, DELETE, 4 * at + 4 + state), (np.ones(len(at), bool), INSERT, 4 * at + _SPEAKS[state]),
            (sound & (kept >= 0), extra, 4 * at + 4 + kept), (sound, REROLE + extra, 4 * at + 4 + _SPEAKS[state])]
    targets = np.stack([np.where(can, to, 0) for can, _, to in arcs])
    best = np.stack([can & (cost + here[to] == here) for (can, cost, _), to in zip(arcs, targets, strict=True)])
    best &= here < _FAR

    node = np.arange(len(here))
    closed = ~best.any(0)  # an audit ends here
    letter = np.where(closed, 0, best.argmax(0) + 1)
    rank, pointer = letter, np.where(closed, node, targets[letter - 1, node])
    while not closed[pointer].all():
        rank = np.unique(rank * (len(node) + 1) + rank[pointer], return_inverse=True)[1]
        pointer = pointer[pointer]
    order = np.where(best, np.arange(1, 5)[:, None] * (len(node) + 1) + rank[targets], 1 << 60)
    choice = order.argmin(0)

    pointers = [np.where(closed, node, targets[choice, node])]
    while not closed[pointers[-1]].all():
        pointers.append(pointers[-1][pointers[-1]])
    path, owner = 4 * (bounds[:-1] + np.arange(len(sizes))), np.arange(len(sizes))
    total = here[path]
    for pointer in reversed(pointers):
        path, owner = np.stack([path, pointer[path]], 1).ravel(), np.repeat(owner, 2)
        path, owner = path[~closed[path]], owner[~closed[path]]
    edit = choice[path]
    return total, owner, LETTERS[edit], np.where(edit == 1, -1, row[path // 4]), targets[edit, path] % 4


_REPAIRS = ("conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "roles array<int>, places array<long>")


def _repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        lengths = column(whole, "n")
        cuts = np.append(np.flatnonzero(np.diff(np.cumsum(lengths) // BATCH_ROWS, prepend=-1)), whole.num_rows)
        for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            batch = whole.slice(i, j - i)
            parts = batch.column("parts").flatten()
            codes = np.frombuffer(b"".join(x.as_buffer() for x in parts.field("codes").cast(pa.binary())), np.uint8) - 65
            held = np.array([len(x.as_buffer()) for x in parts.field("codes").cast(pa.binary())], np.int64)
            starts = parts.field("place").to_numpy()
            places = np.arange(len(codes)) + np.repeat(starts - np.cumsum(held) + held, held)
            bounds = np.append(0, np.cumsum(lengths[i:j]))
            kinds = codes.astype(np.int64)
            cost, owner, letter, row, state = cheapest_repairs(kinds, bounds)
            cut = np.searchsorted(owner, np.arange(len(bounds)))
            add = lambda x: np.diff(np.append(0, np.cumsum(x))[bounds])
            first = kinds % 4
            legal = np.isin(4 * first[:-1] + first[1:], (4 * 0 + 1, 4 * 1 + 2, 4 * 2 + 1))
            illegal = np.append(~legal, False)
            illegal[bounds[1:] - 1] = False  # the next row is another conversation's
            lists = pa.array(cut, pa.int32())
            edited = np.where((letter == ord("R")) | (letter == ord("I")), state, 0).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *(pa.array(add(kinds // 4 == k)) for k in (1, 2, 3)), pa.array(add(illegal)),
                 pa.array(cost), pa.array([letter[a:b].tobytes().decode() for a, b in zip(cut[:-1], cut[1:], strict=True)], pa.string()),
                 pa.ListArray.from_arrays(lists, pa.array(edited)),
                 pa.ListArray.from_arrays(lists, pa.array(np.where(row < 0, -1, places[row])))],
                [c.split()[0] for c in _REPAIRS.split(", ")])


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the cheapest repair of every conversation of ``conv_id, turn, role, text``.

    Returns, first, one row per conversation: ``conv_id``, ``gaps`` (turn numbers
    missing between the smallest and the largest), the number of rows whose first
    fault is ``blank``, ``duplicate`` or ``truncated`` (the text doesn't end in ``.``,
    ``!`` or ``?``), ``illegal`` (neighbouring roles out of order), ``cost`` and
    ``audit``. Second, the repaired rows: ``conv_id, step, role, text``, ordered by ``step``.

    Rows count in the order of ``turn``, nulls first, then ``role`` and text. A null
    role or text is an empty one; a null ``conv_id`` names a conversation, too. Roles
    are told by their first letter. Other columns are not read.
    """
    space, end = r"\x20\x09-\x0D", r"\z"
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("said", F.xxhash64("role", "text")).withColumn("copy", F.monotonically_increasing_id())
    order = ["conv_id", "turn", "role", "said", "copy"]  # ``copy`` lets ranges split equal rows
    lines = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("copy")
                   .withColumn("place", F.monotonically_increasing_id()), "lines")

    first = lines.groupBy("conv_id", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    fault = (F.when(~F.col("text").rlike(f"[^{space}]"), 1).when(F.col("new").isNull(), 2)
             .when(F.col("text").rlike(f"[^.!?{space}][{space}]*{end}"), 3).otherwise(0))
    who = F.when(F.col("role").startswith("s"), 0).when(F.col("role").startswith("u"), 1).when(
        F.col("role").startswith("a"), 2).otherwise(3)
    told = lines.select("conv_id", "place", "said", who.alias("who"), "text").join(first, "place", "left").select(
        "conv_id", "place", F.char(65 + 4 * fault + F.col("who")).alias("code"))
    near = told.groupBy("conv_id", F.expr(f"place div {GATHERED}").alias("near")).agg(
        F.array_sort(F.collect_list(F.struct("place", "code"))).alias("codes"))
    parts = near.select("conv_id", F.struct(F.col("codes")[0]["place"].alias("place"), F.array_join("codes.code", "").alias("codes")).alias("part"))
    gathered = parts.groupBy("conv_id").agg(
        F.array_sort(F.collect_list("part")).alias("parts"), F.sum(F.length("part.codes")).alias("n"))
    repairs = stored(gathered.mapInArrow(_repair, _REPAIRS), "repairs")

    turns = lines.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    report = repairs.drop("roles", "places").join(turns, repairs["conv_id"].eqNullSafe(turns["conv_id"])).select(
        repairs["conv_id"], "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    edits = repairs.select("conv_id", F.split("audit", "").alias("edit"), "roles", "places").select(
        "conv_id", F.posexplode(F.arrays_zip("edit", "roles", "places")).alias("step", "e")).select("conv_id", "step", "e.*")
    edits = edits.where("edit <> 'D'").withColumn("new_role", F.element_at(F.create_map(*(
        F.lit(x) for pair in ROLES.items() for x in pair)), F.nullif("roles", F.lit(0))))
    kept = edits.where("edit <> 'I'").withColumnRenamed("places", "place").join(
        lines.select("place", "role", "text"), "place").select("conv_id", "step", F.coalesce("new_role", "role").alias("role"), "text")
    added = edits.where("edit = 'I'").select("conv_id", "step", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return report, kept.unionByName(added)


def repair_digests(conversations: DataFrame) -> DataFrame:
    """The report of :func:`repair_conversations` with a checksum of each repaired
    conversation, written as ``role:text`` lines."""
    report, rows = repair_conversations(conversations)
    # The checksum needs a conversation's text in one piece.
    texts = rows.groupBy(F.col("conv_id").alias("_conv_id")).agg(F.array_sort(F.collect_list(
        F.struct("step", F.concat("role", F.lit(":"), "text").alias("line")))).alias("lines"))
    return report.join(texts, F.col("conv_id").eqNullSafe(F.col("_conv_id")), "left").select(
        *report.columns, F.sha2(F.coalesce(F.array_join("lines.line", "\n"), F.lit("")), 256).alias("repaired_sha256"))
