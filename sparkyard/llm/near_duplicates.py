"""Near-duplicate documents by MinHash bands and odd sketches.

A document's set holds its distinct five-word shingles (a shorter text is one
shingle). Documents whose sets overlap by at least 75% (Jaccard) are linked,
and each linked group keeps its smallest ``doc_id``.

1. One pass over the texts gives every set a 64-bit identity, MinHash bands
   and an *odd sketch*: the MinHash samples folded into a bitmap in which each
   flips one bit. The share of differing bits of two sketches estimates high
   similarities closely. Equal sets become one node.
2. In each shared band the strongest sketch similarities that span its members
   are confirmed on the full sets; their links form components.
3. Bands that still touch several components are compared again, every pair
   across components, so that no link between components is missed. Sketches
   of many more samples, made for these few sets alone, leave only pairs very
   close to 75% to the full sets.

A pair at exactly 75% escapes all bands with probability below 1e-5; the
sketch thresholds lie 4.5 standard deviations below 75%.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.llm.components import connected_components
from sparkyard.llm.groups import column, whole_groups
from sparkyard.llm.storage import stored
from sparkyard.llm.words import byte_runs, mix, shingle_sets
from sparkyard.sources.tables import read_table

WIDTH = 5
PERCENT = 75
BANDS, ROWS = 43, 5
SKETCH_WORDS, LEAST_ESTIMATE = 16, 0.61
FINE_SAMPLES, FINE_WORDS, LEAST_FINE = 2048, 160, 0.705
# Members of one band that are compared within one block.
BLOCK = 512

_SAMPLES = BANDS * ROWS
_FACTOR = mix(np.arange(1, FINE_SAMPLES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_SHIFT = mix(np.arange(FINE_SAMPLES + 1, 2 * FINE_SAMPLES + 1, dtype=np.uint64)).astype(np.uint32)


def _samples(sets: list[np.ndarray], n: int = _SAMPLES) -> np.ndarray:
    """``n`` MinHash samples of non-empty sets, one row per set."""
    firsts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]]).astype(np.int64)
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(sets), n), np.uint32)
    for k in range(n):
        out[:, k] = np.minimum.reduceat(values * _FACTOR[k] + _SHIFT[k], firsts)
    return out


def _bands(samples: np.ndarray) -> np.ndarray:
    out = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(samples), 1))
    for k in range(ROWS):
        out = mix(out ^ samples[:, k::ROWS].astype(np.uint64)) + np.uint64(k)
    return out.view(np.int64)


def odd_sketch(samples: np.ndarray, words: int = SKETCH_WORDS) -> np.ndarray:
    """Fold each row's samples into a parity bitmap of that many 64-bit words."""
    own = np.arange(samples.shape[1], dtype=np.uint64) << np.uint64(32)
    bits = mix(samples.astype(np.uint64) | own) % np.uint64(64 * words)
    out = np.zeros((len(samples), words), np.uint64)
    rows = np.broadcast_to(np.arange(len(samples))[:, None], bits.shape)
    np.bitwise_xor.at(out, (rows, (bits >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (bits & np.uint64(63)))
    return out.view(np.int64)


def estimate(differing: np.ndarray, samples: float = _SAMPLES, words: int = SKETCH_WORDS) -> np.ndarray:
    """Jaccard similarity from the number of bits in which two sketches differ."""
    rate = np.minimum(2 * differing / (64 * words), 0.999)
    return 1 + 64 * words * np.log1p(-rate) / (4 * samples)


def _sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in byte_runs(batch.column("text")):
            sets = shingle_sets(data, offsets, WIDTH)
            sizes = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(sizes)
            ids = np.zeros((2, len(sets)), np.uint64)
            for i in full:
                ids[0, i] = np.add.reduce(mix(sets[i]))
                ids[1, i] = np.bitwise_xor.reduce(mix(sets[i] + np.uint64(7)))
            bands = np.zeros((len(sets), BANDS), np.int64)
            sketch = np.zeros((len(sets), SKETCH_WORDS), np.int64)
            if len(full):
                samples = _samples([sets[i] for i in full])
                bands[full], sketch[full] = _bands(samples), odd_sketch(samples)
            lists = [pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)),
                                              pa.array(x.ravel())) for x in (bands, sketch)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k).slice(first, len(sets)) for k in ("row", "doc_id")), pa.array(sizes),
                 pa.array(mix(ids[0] ^ mix(ids[1])).view(np.int64)), *lists],
                ["row", "doc_id", "n_shingles", "node", "bands", "sketch"])


def _differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int64)


def _possible(sketch_a, sketch_b, size_a, size_b) -> np.ndarray:
    """Whether sizes and sketches, coarse or fine, allow a similarity of 75%."""
    sized = 100 * np.minimum(size_a, size_b) >= PERCENT * np.maximum(size_a, size_b)
    words = sketch_a.shape[-1]
    samples, least = (_SAMPLES, LEAST_ESTIMATE) if words == SKETCH_WORDS else (FINE_SAMPLES, LEAST_FINE)
    return sized & (estimate(_differing(sketch_a, sketch_b), samples, words) >= least)


def _sketches(table: pa.Table) -> np.ndarray:
    words = table.column("sketch").combine_chunks().flatten()
    return words.to_numpy().view(np.uint64).reshape(table.num_rows, -1)


def _strongest_span(sketch: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of a maximum spanning tree over the members of a band (Prim)."""
    n = len(size)
    best, near = np.full(n, 1 << 30), np.zeros(n, np.int64)
    inside, at, a, b = np.zeros(n, bool), 0, [], []
    for _ in range(n - 1):
        inside[at] = True
        apart = _differing(sketch, sketch[at])
        closer = (apart < best) & ~inside
        best[closer], near[closer] = apart[closer], at
        at = int(np.argmin(np.where(inside, 1 << 31, best)))
        a.append(near[at])
        b.append(at)
    a, b = np.array(a), np.array(b)
    good = _possible(sketch[a], sketch[b], size[a], size[b])
    return a[good], b[good]


def _pairs(a: list[np.ndarray], b: list[np.ndarray]) -> pa.RecordBatch:
    a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (a, b))
    return pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["a", "b"])


def _span_bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, starts in whole_groups(batches, ["band", "block"]):
        node, size, sketch = column(table, "node"), column(table, "n_shingles"), _sketches(table)
        counts = np.diff(starts)
        twos = starts[:-1][counts == 2]
        good = _possible(sketch[twos], sketch[twos + 1], size[twos], size[twos + 1])
        a, b = [node[twos[good]]], [node[twos[good] + 1]]
        for i, n in zip(starts[:-1][counts > 2], counts[counts > 2], strict=True):
            x, y = _strongest_span(sketch[i:i + n], size[i:i + n])
            a.append(node[i + x])
            b.append(node[i + y])
        yield _pairs(a, b)


def _cross_components(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, starts in whole_groups(batches, ["band", "block"]):
        node, size, root = (column(table, k) for k in ("node", "n_shingles", "root"))
        sketch, visits = _sketches(table), column(table, "visits")
        a, b = [], []
        for i, j in zip(starts[:-1], starts[1:], strict=True):
            home = i + np.flatnonzero(~visits[i:j])
            for k in i + np.flatnonzero(visits[i:j]):
                other = home[root[home] != root[k]]
                other = other[100 * np.minimum(size[other], size[k]) >= PERCENT * np.maximum(size[other], size[k])]
                # A tenth of a fine sketch holds a tenth of the samples: enough to rule out most pairs.
                part = _differing(sketch[other, :SKETCH_WORDS], sketch[k, :SKETCH_WORDS])
                other = other[estimate(part, FINE_SAMPLES * SKETCH_WORDS / FINE_WORDS) >= LEAST_ESTIMATE]
                other = other[_possible(sketch[other], sketch[k], size[other], size[k])]
                a.append(node[other])
                b.append(np.full(len(other), node[k]))
        yield _pairs(a, b)


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in byte_runs(batch.column("text")):
            sets = shingle_sets(data, offsets, WIDTH)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").slice(first, len(sets)), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["node", "shingles"])


def _fine_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, 256):
            part = batch.slice(i, 256)
            sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in part.column("shingles")]
            sketch = odd_sketch(_samples(sets, FINE_SAMPLES), FINE_WORDS)
            bounds = pa.array(np.arange(0, sketch.size + 1, FINE_WORDS, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [part.column("node"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.ListArray.from_arrays(bounds, pa.array(sketch.ravel()))], ["node", "n_shingles", "sketch"])


def _confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        good = np.zeros(batch.num_rows, bool)
        sets = zip(batch.column("set_a"), batch.column("set_b"), strict=True)
        for i, (x, y) in enumerate(sets):
            x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
            both = np.sort(np.concatenate([x, y]))
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            good[i] = 100 * common >= PERCENT * (len(x) + len(y) - common)
        yield batch.select(["a", "b"]).filter(pa.array(good))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets reach the threshold."""
    both = (pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
            .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a"))
    return both.mapInArrow(_confirm, "a long, b long")


def _blocks(n: str) -> F.Column:
    return F.ceil(F.col(n) / BLOCK).cast("int")


def _row() -> F.Column:
    """Rows may share a doc_id or have none, so a hash of both columns finds a text again."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def _grouped(documents: DataFrame) -> DataFrame:
    """``row, doc_id, n_shingles, root``: each row's group, null for texts without words."""
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", _row().alias("row"))
    signed = stored(docs.mapInArrow(
        _sign, "row long, doc_id long, n_shingles long, node long, bands array<long>, sketch array<long>"), "signatures")
    nodes = signed.where("n_shingles > 0").select("node", "n_shingles", "bands", "sketch").dropDuplicates(["node"])
    nodes = stored(nodes, "nodes")

    places = nodes.select("node", F.explode("bands").alias("band"))
    shared = places.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(places.join(shared, "band"), "bands")
    sketched = members.join(nodes.select("node", "n_shingles", "sketch"), "node")

    blocked = sketched.withColumn("block", F.pmod(F.xxhash64("node", "band"), _blocks("n")))
    tried = stored(blocked.repartition("band", "block").sortWithinPartitions("band", "block")
                   .select("band", "block", "node", "n_shingles", "sketch")
                   .mapInArrow(_span_bands, "a long, b long").distinct(), "pairs")

    # Sets of the nodes that share a band: only these can have links.
    wanted = signed.join(members.select("node").distinct(), "node", "left_semi").groupBy("node").agg(
        F.min("row").alias("row"))
    sets = stored(docs.join(wanted, "row").select("node", "text").mapInArrow(
        _sets, "node long, shingles binary"), "sets")
    links = stored(_confirmed(tried, sets), "links")
    roots = connected_components(links)

    placed = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    per_root = placed.groupBy("band", "root").agg(F.count("*").alias("m"))
    mixed = (per_root.groupBy("band").agg(F.count("*").alias("roots"), F.max_by("root", "m").alias("main"))
             .where("roots > 1").select("band", "main"))
    open_bands = stored(placed.join(mixed, "band").withColumn("blocks", _blocks("n")), "open-bands")
    fine = stored(sets.join(open_bands.select("node").distinct(), "node", "left_semi").mapInArrow(
        _fine_sketches, "node long, n_shingles long, sketch array<long>"), "fine-sketches")
    homes = open_bands.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    visits = open_bands.where("root <> main").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cols = ["band", "block", "node", "root", "visits"]
    across = (homes.withColumn("visits", F.lit(False)).select(cols)
              .unionByName(visits.withColumn("visits", F.lit(True)).select(cols)).join(fine, "node")
              .repartition("band", "block").sortWithinPartitions("band", "block")
              .mapInArrow(_cross_components, "a long, b long").distinct()
              .join(tried, ["a", "b"], "left_anti"))
    across = stored(across, "pairs")
    # Stored first: a task that confirms links and contracts them too would keep two Python workers.
    links = links.unionByName(stored(_confirmed(across, sets), "links"))
    roots = stored(connected_components(links), "roots")

    return signed.select("row", "doc_id", "n_shingles", "node").join(roots, "node", "left").withColumn(
        "root", F.when(F.col("n_shingles") > 0, F.coalesce("root", "node")))

def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at
    least 75% similarity, itself included; ``kept`` marks rows that hold it.
    Only ``doc_id`` and ``text`` are read. Null and blank texts have an empty
    set and no links. Rows with a null ``doc_id`` are compared like any other
    but never name a component; alone in one, their ``component_id`` is null
    and ``kept`` is true. Repeated rows all come back.
    """
    found = _grouped(documents)
    first = found.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("first"))
    component = F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("first"))
    return (found.join(first, "root", "left").withColumn("component_id", component)
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of every group of near-duplicates: that of the
    smallest ``doc_id``, or any if none has one. Texts without words all stay,
    exactly repeated rows once."""
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    kept = _grouped(documents).groupBy(F.coalesce("root", "row")).agg(first.alias("first")).select(
        F.col("first.row").alias("_row"))
    return documents.withColumn("_row", _row()).join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the table ``documents``."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
