"""Periodic runs of words: phrases that a text repeats three times or more in a row.

A run is a stretch of consecutive words in which words ``period`` apart are equal,
at least :data:`LEAST_WORDS` words and three periods long, and that neither
neighbouring word extends. ``period`` is the smallest one that fits.

Periods are searched by octaves, ``P`` to ``2 P - 1``. A run of such a period
reaches over several multiples of ``P``, the boundaries. At each boundary a
Z-function tells how far the words from there on equal those one period later,
and the same backwards; both together give the run.

Long texts are cut into overlapping tiles that grow with the octave, so the work
for all octaves is spread over tasks and stays near-linear. A tile only sees a
fragment of a run that leaves it. Fragments are shuffled by document and period
and stitched where they overlap. Other texts are a single tile, solved where they
are read.

Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkyard.llm.words import byte_runs, mix, powers, span_hashes, word_spans

LEAST_WORDS, LEAST_PERIODS = 24, 3
# Words in the core of the smallest tiles; texts of up to four times as many bytes are a single tile.
TILE = 1 << 14
# Words from a boundary that must agree before its Z-function is evaluated.
GLANCE = 8

FRAGMENTS = "document long, period long, start long, end long"
RUNS = "array<struct<start: long, period: long, end: long>>"
COLLAPSED = f"doc_id long, runs {RUNS}, collapsed string"


def _agreeing(sums: np.ndarray, inverse: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``a`` on equal those from ``b`` on, ``most`` at the most;
    with ``step`` -1, how many words before them."""
    found = np.zeros(len(a), np.int64)
    width = 1 << int(most.max(initial=0)).bit_length()
    while width:
        longer = np.flatnonzero(found + width <= most)
        i, j = a[longer] + step * found[longer], b[longer] + step * found[longer]
        if step < 0:
            i, j = i - width, j - width
        same = (sums[i + width] - sums[i]) * inverse[i] == (sums[j + width] - sums[j]) * inverse[j]
        found[longer[same]] += width
        width //= 2
    return found


def periodic_stretches(words: np.ndarray, least: int, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and periods of all stretches of ``words`` (64-bit hashes) that are
    long enough for a run, in the octaves of the powers of two from ``least`` to
    ``most``. A stretch that also has a smaller period found here is left out."""
    sums = np.append(np.uint64(0), np.cumsum(mix(words) * powers(len(words))))
    inverse = powers(len(words) + 1, inverse=True)
    found = np.zeros((0, 3), np.int64)
    octave = least
    while octave <= most and LEAST_PERIODS * octave <= len(words):
        width = max(octave, GLANCE)
        # The hash of the ``width`` words from each place on, zeros where fewer follow.
        ahead = np.zeros(len(words), np.uint64)
        inside = max(len(words) - width + 1, 0)
        ahead[:inside] = (sums[width:] - sums[:inside]) * inverse[:inside]
        n = len(words) // octave - 1
        later = ahead[octave:octave * (n + 1)].reshape(n, octave)
        boundary, shift = np.nonzero((later == ahead[:octave * n:octave, None]) & (later != 0))
        boundary, shift = boundary * octave, shift + octave
        right = _agreeing(sums, inverse, boundary, boundary + shift, len(words) - boundary - shift, 1)
        left = _agreeing(sums, inverse, boundary, boundary + shift, boundary, -1)
        runs = np.stack([boundary - left, boundary + shift + right, shift], 1)
        runs = runs[runs[:, 1] - runs[:, 0] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * shift)]
        # Multiples of a period give the same stretch again.
        found = np.concatenate([found, np.unique(runs, axis=0)])
        found = found[np.lexsort(found.T[::-1])]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:, :2] != found[:-1, :2]).any(1)
        found, octave = found[new], 2 * octave
    return found[:, 0], found[:, 1], found[:, 2]


def _without_repeats(data: np.ndarray, spans: tuple[np.ndarray, ...], text: np.ndarray, start: np.ndarray,
                     period: np.ndarray, end: np.ndarray) -> pa.Array:
    """Each text without the words that a run holds after its first period, and with
    one space between all others; ``text`` is the number of each run's text."""
    starts, ends, firsts = spans
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, firsts[text] + start + period, 1)
    np.add.at(change, firsts[text] + end, -1)
    kept = np.cumsum(change)[:-1] == 0
    before = np.append(0, np.cumsum(kept))[firsts]
    # Each kept word with the byte after it, which becomes a space.
    sizes = ends[kept] - starts[kept] + 1
    bounds = np.append(0, np.cumsum(sizes))
    source = np.arange(bounds[-1]) + np.repeat(starts[kept] - bounds[:-1], sizes)
    out = np.append(data, np.uint8(32))[source]
    out[bounds[1:] - 1] = 32
    cuts = bounds[before]
    last = cuts[1:] - (before[1:] > before[:-1])
    return pa.array([out[i:j].tobytes() for i, j in zip(cuts[:-1], last, strict=True)], pa.binary()).cast(pa.string())


def _solve_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs and collapsed texts of whole texts, many at a time."""
    for batch in batches:
        for row, data, offsets in byte_runs(batch.column("text")):
            starts, ends, firsts = word_spans(data, offsets)
            counts = np.diff(firsts)
            # A word of its own kind between two texts stops every run there.
            place = np.arange(len(starts)) + np.repeat(np.arange(len(counts)), counts)
            words = mix(np.arange(len(starts) + len(counts), dtype=np.uint64) + np.uint64(1 << 62))
            words[place] = span_hashes(data, starts, ends)
            start, end, period = periodic_stretches(words, 1, len(words))
            first = firsts[:-1] + np.arange(len(counts))
            text = np.searchsorted(first, start, "right") - 1
            order = np.lexsort((period, start, text))
            text, start, end, period = (x[order] for x in (text, start - first[text], end - first[text], period))
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, period, end)], ["start", "period", "end"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(counts) + 1)), pa.int32()), runs)
            collapsed = _without_repeats(data, (starts, ends, firsts), text, start, period, end)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(counts)), lists, collapsed],
                                             ["doc_id", "runs", "collapsed"])


def _cut_tiles(tile: int):
    """The word hashes of long texts, cut into overlapping tiles for each octave."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in byte_runs(batch.column("text")):
                starts, ends, firsts = word_spans(data, offsets)
                hashes = span_hashes(data, starts, ends)
                for k, (i, j) in enumerate(zip(firsts[:-1], firsts[1:], strict=True), row):
                    words, core, least, most = hashes[i:j], tile, 1, tile // 16
                    while LEAST_PERIODS * least <= len(words):
                        for at in range(0, len(words), core):
                            # Half a core on both sides holds three periods of the octave.
                            begin = max(at - core // 2, 0)
                            part = words[begin:at + core + core // 2]
                            yield pa.RecordBatch.from_arrays(
                                [batch.column("document").slice(k, 1), *(pa.array([int(x)], pa.int64()) for x in (begin, least, most)),
                                 pa.array([part.tobytes()], pa.binary())], ["document", "first", "least", "most", "words"])
                        core, least, most = 2 * core, 2 * most, 2 * most
    return run


def _solve_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for document, first, least, most, words in zip(*batch.columns, strict=True):
            start, end, period = periodic_stretches(np.frombuffer(words.as_buffer(), np.uint64), least.as_py(), most.as_py())
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (np.full(len(start), document.as_py()), period, start + first.as_py(), end + first.as_py())],
                ["document", "period", "start", "end"])


def _stitched(fragments: DataFrame) -> DataFrame:
    """Whole stretches from fragments: of one period, those that overlap belong together."""
    order = Window.partitionBy("document", "period").orderBy("start", "end")
    # Less than a period of overlap doesn't carry a run on.
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") + F.col("period") > reach, F.lit(True)).cast("long")
    group = F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0))
    whole = (fragments.withColumn("opens", opens).withColumn("group", group)
             .groupBy("document", "period", "group").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    return whole.groupBy("document", "start", "end").agg(F.min("period").alias("period"))


def _add_collapsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collapsed texts for runs that are known already."""
    for batch in batches:
        for row, data, offsets in byte_runs(batch.column("text")):
            runs = batch.column("runs").slice(row, len(offsets) - 1)
            text = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy())
            start, period, end = (runs.flatten().field(k).to_numpy() for k in range(3))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, len(runs)), runs,
                 _without_repeats(data, word_spans(data, offsets), text, start, period, end)], ["doc_id", "runs", "collapsed"])


def collapse_runs(documents: DataFrame, tile: int = TILE) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``documents``.

    ``runs`` lists every run as ``start, period, end`` in this order, places counted in
    words from 0, ``end`` exclusive. ``collapsed`` keeps only the first period of each
    run: all words that no run holds after its first ``period`` words, with one space
    between them. Only ``doc_id`` and ``text`` are read. Null and blank texts have no
    runs and collapse to an empty text; repeated rows all come back.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    long = F.octet_length("text") > 4 * tile
    # Rows without a doc_id, or that share one, are told apart by their texts.
    texts = rows.where(long).withColumn("document", F.xxhash64("doc_id", "text"))
    tiles = texts.dropDuplicates(["document"]).select("document", "text").mapInArrow(
        _cut_tiles(tile), "document long, first long, least long, most long, words binary")
    found = _stitched(tiles.repartition("document", "first", "least").mapInArrow(_solve_tiles, FRAGMENTS)).groupBy(
        "document").agg(F.sort_array(F.collect_list(F.struct("start", "period", "end"))).alias("runs"))
    stitched = (texts.join(found, "document", "left")
                .select("doc_id", "text", F.coalesce("runs", F.array().cast(RUNS)).alias("runs")).mapInArrow(_add_collapsed, COLLAPSED))
    return rows.where(~long).mapInArrow(_solve_texts, COLLAPSED).unionByName(stitched)


def run_digests(collapsed: DataFrame) -> DataFrame:
    """What :func:`collapse_runs` found, in one row of numbers and checksums per document:
    the number of runs, the run that repeats its period most often, and digests of
    all runs and of the remaining text."""
    length = lambda r: r["end"] - r["start"]
    # Compare lengths over periods exactly, by multiplying crosswise; the earlier run wins ties.
    better = lambda a, b: F.when(a.isNull() | (length(b) * a["period"] > length(a) * b["period"]), b).otherwise(a)
    top = F.aggregate("runs", F.lit(None).cast("struct<start: long, period: long, end: long>"), better)
    listed = F.transform("runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), length(r).cast("string"),
                                                    F.lit(","), r["period"].cast("string"), F.lit("\n")))
    return collapsed.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("top.start").alias("start"),
        length(F.col("top")).alias("length"), F.col("top.period").alias("period"),
        F.expr("1000 * (top.end - top.start) div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
