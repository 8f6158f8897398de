"""Text quality from random-indexing word vectors and a small neural network.

1. *Word vectors.* Every word has a fixed sparse random index vector; a word's
   own vector is the sum of the index vectors of its neighbours, over all
   documents. Words (runs of letters, of digits or of signs, as written) share
   ``BUCKETS`` hash buckets, so that the vectors have a fixed size.
2. *Documents.* A document is the mean of its words' vectors, and the mean
   similarity of neighbouring words, which is high where words repeat.
3. *Network.* One hidden layer in NumPy, fitted on a bounded sample of labelled
   documents; a temperature, fitted on labelled documents that the weights
   haven't seen, calibrates its probabilities.

The text alone decides a score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sparkyard.llm.groups import column
from sparkyard.llm.words import byte_runs, mix, powers, prefix_hashes
from sparkyard.sources.tables import read_table

BUCKETS, SIZE = 4096, 48
NEIGHBOURS = (-2, -1, 1, 2)
INDEX_SIGNS = 2
# Buckets that travel together when the tasks' sums are added up.
SLICE = 256
# Labelled documents that the network is fitted on, at most.
MOST_LABELLED = 20_000
HIDDEN, STEPS, RATE, DECAY = 32, 600, 0.01, 1e-4
KEEP_FROM = 0.7

_KIND = np.full(256, 3, np.uint8)  # signs
_KIND[[0x20, *range(0x09, 0x0E)]] = 0
_KIND[48:58] = 2
_KIND[65:91] = _KIND[97:123] = _KIND[128:] = 1


def _word_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word, and each text's first word."""
    kind = _KIND[data]
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = kind[1:] != kind[:-1]
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    starts, ends = edges[:-1], edges[1:]
    solid = kind[starts] > 0 if len(starts) else np.zeros(0, bool)
    starts, ends = starts[solid], ends[solid]
    sums = prefix_hashes(data)
    hashes = mix((sums[ends] - sums[starts]) * powers(len(data) + 1, inverse=True)[starts])
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), np.searchsorted(starts, offsets)


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the non-zero parts of each bucket's index vector."""
    draw = mix(np.arange(1, BUCKETS * INDEX_SIGNS + 1, dtype=np.uint64)).reshape(BUCKETS, INDEX_SIGNS)
    return (draw % np.uint64(SIZE)).astype(np.int64), 1.0 - 2.0 * (draw >> np.uint64(63))


def _add_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place, sign = _index_vectors()
    total = np.zeros(BUCKETS * SIZE)
    for batch in batches:
        for _, data, offsets in byte_runs(batch.column("text")):
            words, firsts = _word_buckets(data, offsets)
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
            for step in NEIGHBOURS:
                here, there = (words[-step:], words[:step]) if step < 0 else (words[:-step], words[step:])
                same = text[abs(step):] == text[:-abs(step)]
                here, there = here[same], there[same]
                for k in range(INDEX_SIGNS):
                    total += np.bincount(here * SIZE + place[there, k], sign[there, k], BUCKETS * SIZE)
    parts = total.reshape(-1, SLICE * SIZE)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts), dtype=np.int32)),
                                      pa.array([p.astype(np.float32).tobytes() for p in parts], pa.binary())],
                                     ["slice", "sums"])


def _add_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, sums in zip(batch.column("slice").to_pylist(), batch.column("sums"), strict=True):
            totals[part] = totals.get(part, 0.0) + np.frombuffer(sums.as_buffer(), np.float32).astype(np.float64)
    yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()),
                                      pa.array([t.tobytes() for t in totals.values()], pa.binary())],
                                     ["slice", "sums"])


def word_vectors(documents: DataFrame) -> np.ndarray:
    """One unit vector per word bucket, from the neighbours in all ``text``s."""
    schema, out = "slice int, sums binary", np.zeros((BUCKETS * SIZE // (SLICE * SIZE), SLICE * SIZE))
    sums = documents.select("text").mapInArrow(_add_contexts, schema).repartition("slice").mapInArrow(_add_slices, schema)
    for row in sums.collect():  # a fixed number of slices, whatever the corpus
        out[row["slice"]] = np.frombuffer(row["sums"])
    out = np.round(out).reshape(BUCKETS, SIZE)
    length = np.linalg.norm(out, axis=1, keepdims=True)
    return np.divide(out, length, out=np.zeros_like(out), where=length > 0).astype(np.float32)


def pooled(column_of_texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Each text's mean word vector and mean similarity of neighbouring words;
    zeros for a text without words."""
    out = np.zeros((len(column_of_texts), vectors.shape[1] + 1))
    for row, data, offsets in byte_runs(column_of_texts, 1 << 19):
        words, firsts = _word_buckets(data, offsets)
        counts = np.diff(firsts)
        full = np.flatnonzero(counts)
        if len(full):
            found = vectors[words]
            alike = np.append(np.einsum("ij,ij->i", found[:-1], found[1:]), 0)
            alike[firsts[full + 1] - 1] = 0  # the next word belongs to another text
            out[row + full, :-1] = np.add.reduceat(found, firsts[full], dtype=np.float64) / counts[full, None]
            out[row + full, -1] = np.add.reduceat(alike, firsts[full], dtype=np.float64) / counts[full]
    return out


@dataclass
class QualityModel:
    """Scores texts between 0 and 1; higher means good quality is likelier."""

    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((features - self.centre) / self.spread @ w1 + b1) @ w2 + b2

    def add_score(self, documents: DataFrame, name: str = "score") -> DataFrame:
        """``documents`` with the column ``name`` added or replaced; reads ``text``, where null is empty."""
        @F.arrow_udf(DoubleType())
        def score(texts: pa.Array) -> pa.Array:  # only texts go to Python, only numbers come back
            return pa.array(_sigmoid(self.logits(pooled(texts, self.vectors)) / self.temperature))

        return documents.withColumn(name, score("text"))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit_network(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, ...]:
    """Weights of the two layers, by Adam on the mean log loss."""
    rng = np.random.default_rng(0)
    p = [rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
         rng.normal(0, 1 / np.sqrt(HIDDEN), HIDDEN), np.zeros(1)]
    m, v = [np.zeros_like(w) for w in p], [np.zeros_like(w) for w in p]
    for step in range(1, STEPS + 1):
        hidden = np.tanh(x @ p[0] + p[1])
        off = (_sigmoid(hidden @ p[2] + p[3]) - y) / len(y)
        back = np.outer(off, p[2]) * (1 - hidden**2)
        for k, g in enumerate((x.T @ back, back.sum(0), hidden.T @ off, off.sum(keepdims=True))):
            g = g + DECAY * p[k]
            m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g * g
            p[k] = p[k] - RATE * m[k] / (1 - 0.9**step) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
    return tuple(p)


def fit_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits with the least log loss."""
    choices = np.geomspace(0.25, 16, 97)
    loss = [np.logaddexp(0, np.where(y > 0, -logits, logits) / t).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def fit_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit word vectors on all ``documents`` and the network on labelled ones.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; other values and
    nulls don't count). Of more than ``MOST_LABELLED`` labels, those with the
    smallest hashed ids are used. Without labels of both kinds all scores are
    the labels' mean, or 0.5.
    """
    vectors = word_vectors(documents)
    chosen = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), "quality")
              .where("doc_id is not null and quality in (0, 1)").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = pooled(batch.column("text"), vectors).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality").cast(pa.int32()),
                 pa.array([f.tobytes() for f in features], pa.binary())], ["doc_id", "quality", "features"])

    rows = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .join(F.broadcast(chosen), "doc_id")  # at most MOST_LABELLED ids
            .select("doc_id", "text", "quality")
            .mapInArrow(run, "doc_id long, quality int, features binary")
            .dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id"))
    y = rows["quality"].to_numpy(np.float64)
    if len(set(y)) < 2:
        prior = min(max(float(y.mean()) if len(y) else 0.5, 1e-3), 1 - 1e-3)
        flat = (np.zeros((SIZE + 1, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array([np.log(prior / (1 - prior))]))
        return QualityModel(vectors, np.zeros(SIZE + 1), np.ones(SIZE + 1), flat, 1.0)
    x = np.stack([np.frombuffer(f, np.float32) for f in rows["features"]]).astype(np.float64)
    centre, spread = x.mean(0), x.std(0) + 1e-6
    x = (x - centre) / spread
    apart = np.arange(len(y)) % 5 == 0
    model = QualityModel(vectors, centre, spread, fit_network(x[~apart], y[~apart]), 1.0)
    w1, b1, w2, b2 = model.weights
    model.temperature = fit_temperature(np.tanh(x[apart] @ w1 + b1) @ w2 + b2, y[apart])
    return model


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept apart from fitting, for honest evaluation."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict for every row of the table ``documents``."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality(documents, read_table(spark, data_dir, "labels").where(~held_out()))
    return model.add_score(documents.select("doc_id", "text")).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
