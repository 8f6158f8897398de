"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated as often as
its target needs. A document's virtual finish time is the number of source
words up to and including it, divided by its source's target. Serving all
queues in the order of finish times gives every source its weight at any
moment; the mix is that order, cut at the total budget.

Running totals over large queues are taken in two levels, inside and across
slots of a few thousand rows, so no source has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkyard.llm.storage import stored
from sparkyard.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
SLOT_ROWS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def running_total(df: DataFrame, value: str, slot: F.Column, order: list[str], within: list[str], name: str) -> DataFrame:
    """Add ``name``, the sum of ``value`` over each row and those before it.

    Rows are ordered by ``slot`` first (a monotone function of ``order``) and
    by ``order`` inside a slot, separately for each combination of ``within``.
    """
    df = df.withColumn("slot", slot)
    keys = [*within, "slot"]
    sums = df.groupBy(*keys).agg(F.sum(value).alias("slot_total"))
    # One row per slot: a few thousandths of the rows.
    before = sums.withColumn("slots_before", F.sum("slot_total").over(
        Window.partitionBy(*within).orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)) - F.col("slot_total"))
    inside = df.withColumn("inside", F.sum(value).over(
        Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
    return (inside.join(before.drop("slot_total"), keys)
            .withColumn(name, F.col("slots_before") + F.col("inside")).drop("slots_before", "inside", "slot"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.0,
                   most: float = MOST_REPEATS) -> DataFrame:
    """``queue, source_size, target`` from ``source, queue, source_size``, one
    row per source.

    Sources in the order of their code points, nulls last, weigh ``weights`` in
    turn and share ``share`` of all words by weight. No target exceeds ``most``
    times its source's size; what a source can't take goes to the others.
    """
    # One row per source, not per document.
    order, everything = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod(F.row_number().over(order) - 1, len(weights)) + 1)
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
              .withColumn("ratio", F.col("limit") / F.col("weight"))
              .withColumn("budget", F.sum("source_size").over(everything) * float(share))
              .withColumn("capped", F.coalesce(F.sum("limit").over(by_ratio), F.lit(0.0)))
              .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_ratio), F.lit(0.0))))
    # The first source, by ratio, whose limit isn't reached sets the words per weight for all others.
    spare = F.col("budget") - F.col("capped")
    level = F.max(F.when(F.col("ratio") * F.col("open") >= spare, spare / F.col("open"))).over(everything)
    return ranked.withColumn("level", level).select(
        "queue", "source_size", F.least("limit", F.col("weight") * F.coalesce("level", F.lit(float("inf")))).alias("target"))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.0,
                most: int = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """How often the mix takes each row of ``documents``: ``doc_id, place, size,
    source_size, target, repeats``.

    ``size`` is the row's number of words (null text: 0), ``target`` what its
    source should contribute and ``repeats`` (0 to ``most``) how often the row is
    taken, always whole. Only ``doc_id``, ``text`` and ``source`` are read; a null
    source is a source of its own. Rows without words aren't taken. The shuffle
    follows ``place``, a hash of the row and ``seed``, so reruns agree and equal
    rows are taken equally often.
    """
    rows = stored(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), "source", place_of(seed).alias("place"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    rows = rows.withColumn("queue", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    entries = rows.groupBy("queue", "source", "place").agg(
        F.sum("size").alias("load"))  # equal rows are served together
    sources = entries.groupBy("queue", "source").agg(F.sum("load").alias("source_size"), F.count("*").alias("rows"))
    slots = sources.select("queue", F.ceil(F.col("rows") / SLOT_ROWS).alias("slots"))
    sources = stored(source_targets(sources, weights, share, most).join(slots, "queue"), "sources")

    turn = F.shiftrightunsigned("place", 1)
    queued = running_total(
        entries.where("load > 0").join(sources, "queue").withColumn("turn", turn), "load",
        F.floor(F.col("turn") / F.lit(2.0**63) * F.col("slots")), ["turn", "place"], ["queue"], "served")
    finish = (F.col("round") * F.col("source_size") + F.col("served")) / F.col("target")
    turns = (queued.where("target > 0")
             .select("*", F.explode(F.sequence(F.lit(0), F.lit(most - 1))).alias("round"))
             .withColumn("finish", finish).where("finish <= 2")  # every queue has met its target by then
             .select("queue", "place", "load", "round", "finish"))
    budget, parts = sources.agg(F.sum("target"), F.sum("slots")).first()
    served = running_total(turns, "load", F.floor(F.col("finish") * F.lit(float(parts or 1))),
                           ["finish", "queue", "place"], [], "mixed")
    taken = served.where(F.col("mixed") <= round(budget or 0)).groupBy("queue", "place").agg(
        F.count("*").cast("int").alias("repeats"))
    return (rows.join(sources, "queue").join(taken, ["queue", "place"], "left")
            .select("doc_id", "place", "size", "source_size", "target", F.coalesce("repeats", F.lit(0)).alias("repeats")))


def place_of(seed: int = 0) -> F.Column:
    """A row's place in its source's shuffled queue."""
    return F.xxhash64("doc_id", "text", "source", F.lit(seed))


def take_mix(documents: DataFrame, **options) -> DataFrame:
    """``documents`` as mixed: each row as often as :func:`mix_sources` takes it."""
    seed = options.get("seed", 0)
    repeats = (mix_sources(documents, **options).where("repeats > 0")
               .select(F.col("place").alias("_place"), F.col("repeats").alias("_repeats")).distinct())
    return (documents.join(repeats, F.col("_place") == place_of(seed))
            .withColumn("_repeats", F.explode(F.sequence(F.lit(1), F.col("_repeats"))))
            .drop("_place", "_repeats"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of each row of the table ``documents``, in words."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))
