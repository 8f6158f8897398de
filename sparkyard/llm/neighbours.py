"""Approximate nearest neighbours by inner product, over balanced posting lists.

1. Centroids are fitted on a bounded sample, with a penalty that keeps the lists
   of similar size. Vectors get one more component that makes all norms equal;
   the largest inner product then is the smallest distance.
2. A graph links every centroid to its nearest ones and is searched greedily,
   in memory, for all vectors of a batch at once.
3. Each vector enters its nearest list, and also those that are hardly farther:
   vectors at a boundary are found from either side.
4. A query reads all lists whose centroid is hardly farther than its nearest one.
   The ratio of distances that still counts is measured: sampled queries are
   compared with all vectors, and it is the smallest one that reaches the wanted
   share of their true neighbours. Queries between clusters read more lists than
   others. Scores are exact inner products of the original vectors.
5. The nearest lists are read first. From the others only scores count that beat
   the ``k``-th best so far.

Lists and their queries are cut into blocks, so a list of any size is spread
over tasks and no list is ever capped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkyard.llm.groups import column, whole_groups
from sparkyard.llm.storage import stored
from sparkyard.sources.tables import read_table

# Vectors that the centroids are fitted on, at most.
SAMPLE = 20_000
# Lists hold about so many vectors; from ``LISTS`` lists on, their size grows with their number.
LIST_SIZE, LISTS = 256, 2048
COPIES, BOUNDARY = 3, 1.05
# Share of the true neighbours that the lists read must hold, measured on so many queries.
RECALL, TRIALS = 0.95, 256
# Lists of each query that are read before the others.
READ_FIRST = 2
LINKS, BEAM = 24, 96
BLOCK = 2048


def balanced_centroids(sample: np.ndarray, n_lists: int, rounds: int = 8) -> np.ndarray:
    """Centroids by k-means in which crowded lists are farther away."""
    rng = np.random.default_rng(0)
    centres = sample[rng.permutation(len(sample))[:n_lists]].copy()
    load = np.ones(len(centres))
    for _ in range(rounds):
        far = (centres**2).sum(1) - 2 * sample @ centres.T
        far += 0.02 * np.abs(far).mean() * (load * len(centres) / load.sum())
        own = far.argmin(1)
        load = np.bincount(own, minlength=len(centres)) + 0.0
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        full = load > 0
        centres[full] = sums[full] / load[full, None]
    return centres


@dataclass
class CentroidGraph:
    """Centroids and, for each, the numbers of its neighbours."""

    centres: np.ndarray
    links: np.ndarray

    @classmethod
    def build(cls, centres: np.ndarray) -> CentroidGraph:
        n = len(centres)
        squares = (centres**2).sum(1)
        near = np.concatenate([np.argsort(squares - 2 * centres[i:i + 512] @ centres.T, axis=1)[:, 1:LINKS + 1]
                               for i in range(0, n, 512)])
        # A few far links let the search leave a local group.
        far = np.random.default_rng(1).integers(0, n, (n, min(n, 4)))
        return cls(centres, np.concatenate([near, far], axis=1))

    def nearest(self, x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """For every row of ``x`` the ``k`` nearest centroids found, and their distances."""
        n, rows = len(self.centres), np.arange(len(x))[:, None]
        squares = (self.centres**2).sum(1)

        def distance(at: np.ndarray) -> np.ndarray:
            return squares[at] - 2 * np.einsum("ijk,ik->ij", self.centres[at], x)

        width = min(n, max(BEAM, k))
        beam = np.broadcast_to(np.linspace(0, n - 1, width).astype(np.int64), (len(x), width)).copy()
        far, seen, opened = distance(beam), np.zeros((len(x), n), bool), np.zeros((len(x), n), bool)
        seen[rows, beam] = True
        while True:
            closed = opened[rows, beam]
            best = np.where(closed, np.inf, far).argmin(1)[:, None]
            active = ~closed.all(1)
            # Stop where the best centroid left to open is outside the nearest k.
            edge = np.partition(far, min(k, width) - 1, axis=1)[:, min(k, width) - 1]
            active &= far[rows, best][:, 0] <= edge
            if not active.any():
                break
            at = beam[rows, best]
            opened[rows, at] = True
            more = self.links[at[:, 0]]
            more_far = np.where(seen[rows, more], np.inf, distance(more))
            seen[rows, more] = True
            beam, far = np.concatenate([beam, more], 1), np.concatenate([far, more_far], 1)
            best = np.argpartition(far, width - 1, axis=1)[:, :width]
            beam, far = beam[rows, best], far[rows, best]
        order = np.argsort(far, axis=1)[:, :k]
        return beam[rows, order], np.sqrt(np.maximum(far[rows, order] + (x**2).sum(1)[:, None], 0))

    def within(self, x: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All centroids found at most ``ratio`` times as far from a row of ``x`` as its
        nearest one: the row, the centroid, and its place among the row's."""
        n, k, left, out = len(self.centres), 16, np.arange(len(x)), []
        while len(left):
            lists, far = self.nearest(x[left], min(k, n))
            near = far <= ratio * far[:, :1]
            done = ~near[:, -1] | (k >= n)
            row, place = np.nonzero(near & done[:, None])
            out.append((left[row], lists[row, place], place))
            left, k = left[~done], 2 * k
        return tuple(np.concatenate(c) for c in zip(*out, strict=True)) if out else (left, left, left)


def _matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = table.column("vector")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(values), -1) if len(values) else flat.reshape(0, 0)


def _levelled(x: np.ndarray, norm: float) -> np.ndarray:
    return np.append(x, np.sqrt(np.maximum(norm**2 - (x**2).sum(1), 0))[:, None], axis=1)


def _best(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, k: int
          ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query with its ``k`` best vectors and their scores, if they reach its ``least``."""
    rough = queries @ vectors.T
    for i, own in enumerate(query_ids):
        scores = np.where(ids == own, -np.inf, rough[i])
        edge = max(np.partition(scores, len(scores) - k)[len(scores) - k] if len(scores) > k else -np.inf, least[i])
        close = np.flatnonzero((scores >= edge - 1e-9 * (1 + abs(edge) if np.isfinite(edge) else 0)) & (ids != own))
        exact = (vectors[close] * queries[i]).sum(1)  # the same sum for equal vectors, wherever they lie
        close, exact = close[exact >= least[i]], exact[exact >= least[i]]
        order = np.lexsort((ids[close], -exact))[:k]
        yield own, ids[close][order], exact[order]


def _true_neighbours(rows: DataFrame, queries: np.ndarray, query_ids: np.ndarray, k: int) -> DataFrame:
    """``trial, vec_id``: the ``k`` best of all rows for each of a few queries, by their number."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, ids = np.full((len(queries), k), -np.inf), np.zeros((len(queries), k), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            own = np.broadcast_to(column(batch, "vec_id"), (len(queries), batch.num_rows))
            scores = np.where(own == query_ids[:, None], -np.inf, queries @ _matrix(batch).T)
            best, ids = np.concatenate([best, scores], 1), np.concatenate([ids, own], 1)
            top = np.argpartition(-best, k - 1, axis=1)[:, :k]
            best, ids = np.take_along_axis(best, top, 1), np.take_along_axis(ids, top, 1)
        trial, at = np.nonzero(np.isfinite(best))
        yield pa.RecordBatch.from_arrays([pa.array(trial), pa.array(ids[trial, at]), pa.array(best[trial, at])],
                                         ["trial", "vec_id", "score"])

    order = Window.partitionBy("trial").orderBy(F.desc("score"), "vec_id")
    return (rows.mapInArrow(compare, "trial long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("trial", "vec_id"))


def _ratio_to_read(rows: DataFrame, postings: DataFrame, queries: DataFrame, graph: CentroidGraph, k: int) -> float:
    """How much farther than its nearest list a query has to read to find the share ``RECALL`` of its neighbours."""
    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRIALS).toArrow()
    if not sample.num_rows:
        return 1.0
    x = _matrix(sample)
    held = _true_neighbours(rows, x, column(sample, "vec_id"), k).join(postings, "vec_id").toPandas()
    wide = np.append(x, np.zeros((len(x), 1)), axis=1)
    far = np.sqrt(np.maximum((wide**2).sum(1)[:, None] + (graph.centres**2).sum(1) - 2 * wide @ graph.centres.T, 0))
    far /= np.maximum(far.min(1, keepdims=True), 1e-12)
    held["ratio"] = far[held["trial"], held["list"]]
    needed = np.sort(held.groupby(["trial", "vec_id"])["ratio"].min().to_numpy())
    return float(needed[int(np.ceil(RECALL * len(needed))) - 1]) * (1 + 1e-9) if len(needed) else 1.0


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, vector`` of rows that can be compared: an id, no null or
    non-finite component, not all zero, and the most frequent length."""
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"),
                             F.col("embedding").cast("array<double>").alias("vector")).where(
        "vec_id is not null and vector is not null and forall(vector, x -> x is not null and abs(x) < double('infinity'))"
        " and exists(vector, x -> x <> 0)")
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length["n"] if length else 0))


def nearest_neighbours(embeddings: DataFrame, queries: F.Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``embeddings`` that fulfils
    ``queries``, its ``k`` nearest other rows found, by largest inner product,
    ties to the smaller ``vec_id``.

    Only ``vec_id`` and ``embedding`` are read. Rows that :func:`usable_vectors`
    leaves out take no part. Exactly repeated rows count once. With ``k`` or fewer
    others, all are returned.
    """
    rows = stored(usable_vectors(embeddings).distinct(), "vectors")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    n, longest = rows.agg(F.count("*"), F.max(norm)).first()
    n_lists = max(1, min(n // LIST_SIZE, max(LISTS, isqrt(n))))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(SAMPLE, 8 * n_lists)).toArrow()
    graph = CentroidGraph.build(balanced_centroids(_levelled(_matrix(sample), longest), n_lists)) if n else None

    def place(ratio: float | None):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for i in range(0, whole.num_rows, 512):
                    batch = whole.slice(i, 512)
                    x = _matrix(batch)
                    if ratio is None:
                        lists, far = graph.nearest(_levelled(x, longest), COPIES)
                        row, at = np.nonzero(far <= BOUNDARY * far[:, :1])
                        lists = lists[row, at]
                    else:
                        row, lists, at = graph.within(np.append(x, np.zeros((len(x), 1)), axis=1), ratio)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column(batch, "vec_id")[row]), pa.array(lists.astype(np.int32)), pa.array(at.astype(np.int32))],
                        ["vec_id", "list", "place"])
        return run

    places = "vec_id long, list int, place int"
    postings = stored(rows.mapInArrow(place(None), places).drop("place"), "postings")
    ratio = _ratio_to_read(rows, postings, rows.where(queries), graph, k) if n_lists > 1 else 1.0
    probes = stored(rows.where(queries).mapInArrow(place(ratio), places).withColumn("least", F.lit(float("-inf"))), "probes")

    def found_in(probes: DataFrame) -> DataFrame:
        def blocks(df: DataFrame, name: str) -> DataFrame:
            return df.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

        sizes = blocks(postings, "v").join(blocks(probes, "q"), "list")
        own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
        every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        sides = (postings.join(sizes, "list").select("vec_id", "list", own("v").alias("v"), every("q").alias("q"), F.lit(False).alias("asks"), F.lit(0.0).alias("least"))
                 .unionByName(probes.join(sizes, "list").select(
                     "vec_id", "list", every("v").alias("v"), own("q").alias("q"), F.lit(True).alias("asks"), "least")))

        def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table, starts in whole_groups(batches, ["list", "v", "q"]):
                ids, asks, least, x = (*(column(table, c) for c in ("vec_id", "asks", "least")), _matrix(table))
                for i, j in zip(starts[:-1], starts[1:], strict=True):
                    held, asking = i + np.flatnonzero(~asks[i:j]), i + np.flatnonzero(asks[i:j])
                    if not len(held) or not len(asking):
                        continue
                    best = list(_best(x[held], ids[held], x[asking], ids[asking], least[asking], k))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat([b[0] for b in best], [len(b[1]) for b in best])),
                         pa.array(np.concatenate([b[1] for b in best])), pa.array(np.concatenate([b[2] for b in best]))],
                        ["query_id", "vec_id", "score"])

        return (sides.join(rows, "vec_id").repartition("list", "v", "q").sortWithinPartitions("list", "v", "q")
                .select("list", "v", "q", "vec_id", "asks", "least", "vector")
                .mapInArrow(search, "query_id long, vec_id long, score double"))

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda df: (df.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order))
                         .where(F.col("rank") <= k))
    found = stored(ranked(found_in(probes.where(F.col("place") < READ_FIRST))), "nearest")
    if n_lists > READ_FIRST:
        reached = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("reached"))
        others = probes.where(F.col("place") >= READ_FIRST).join(reached, "vec_id", "left").withColumn(
            "least", F.coalesce("reached", "least"))
        found = stored(ranked(found.drop("rank").unionByName(found_in(others))), "neighbours")
    # Queries whose lists hold too few rows read all lists.
    short = probes.select("vec_id").distinct().join(
        found.groupBy(F.col("query_id").alias("vec_id")).count().where(F.col("count") >= min(k, n - 1)), "vec_id", "left_anti")
    if n_lists > 1 and not short.isEmpty():
        again = short.select("vec_id", F.explode(F.sequence(F.lit(0), F.lit(n_lists - 1))).alias("list"), F.lit(float("-inf")).alias("least"))
        found = found.join(short.withColumnRenamed("vec_id", "query_id"), "query_id", "left_anti").unionByName(
            ranked(found_in(again)))
    return found.select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of the table ``embeddings`` to every 20th id."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
