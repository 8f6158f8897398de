"""Text to fixed-length vectors.

The default encoder is signed feature hashing (Weinberger et al., 2009):
lower-cased word tokens are hashed with the built-in ``xxhash64`` to one of
``dim`` buckets with a +/-1 sign, summed and scaled to unit length. A constant
bias token keeps empty text at unit length. It is lexical, not semantic:
texts score high when they share words.

A pretrained model plugs in as ``encoder``: a function from a pandas Series of
texts to a 2-D NumPy array, run batch by batch through ``mapInPandas``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOKEN_PATTERN = r"[^\p{L}\p{N}]+"
BIAS_TOKEN = "<text>"
# Vectors that a task holds in Python at once.
ROWS = 1000


def token_hashes(text: Column | str) -> Column:
    """``xxhash64`` of the bias token and of every lower-cased word token."""
    t = F.col(text) if isinstance(text, str) else text
    words = F.filter(F.split(F.lower(F.coalesce(t, F.lit(""))), TOKEN_PATTERN), lambda w: w != "")
    return F.transform(F.concat(F.array(F.lit(BIAS_TOKEN)), words), lambda w: F.xxhash64(w))


def _bucket_vectors(dim: int):
    """Vectorised helper: token hashes to signed bucket counts of unit length."""

    def vectors(hashes: pa.Array) -> pa.Array:
        n = len(hashes)
        h = hashes.flatten().to_numpy()
        row = np.repeat(np.arange(n), hashes.value_lengths().to_numpy())
        sign = np.where((h >> 32) & 1 == 1, 1.0, -1.0)
        v = np.bincount(row * dim + np.mod(h, dim), weights=sign, minlength=n * dim).reshape(n, dim)
        norm = np.sqrt((v * v).sum(axis=1))
        v[norm == 0, 0] = norm[norm == 0] = 1.0
        flat = (v / norm[:, None]).astype(np.float32).ravel()
        return pa.ListArray.from_arrays(np.arange(0, n * dim + 1, dim, dtype=np.int32), flat)

    @F.arrow_udf(T.ArrayType(T.FloatType()))
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for hashes in batches:
            for start in range(0, len(hashes), ROWS):
                yield vectors(hashes.slice(start, ROWS))

    # else a filter on the vectors would encode every text a second time
    return run.asNondeterministic()


def hashed_embedding(text: Column | str, dim: int = 384) -> Column:
    """Unit-length ``array<float>`` of ``dim`` elements for a text column.

    Tokenising and hashing run in the JVM; only the hash arrays travel, in
    Arrow batches, to a NumPy ``bincount`` (linear in the number of tokens).
    Vectors return :data:`ROWS` at a time, so a task's memory does not depend on
    the size of its batches."""
    return _bucket_vectors(dim)(token_hashes(text))


def embed(df: DataFrame, text_col: str, out_col: str = "values", dim: int = 384,
          encoder: Callable[[pd.Series], np.ndarray] | None = None, batch_size: int = 100) -> DataFrame:
    """Add ``out_col`` with the encoding of ``text_col``.

    Without ``encoder`` this is :func:`hashed_embedding`. With one,
    rows go to Python in Arrow batches of ``batch_size`` and the encoder's
    output is checked to have ``dim`` columns.
    """
    if encoder is None:
        return df.withColumn(out_col, hashed_embedding(text_col, dim))
    out_schema = T.StructType(df.schema.fields + [T.StructField(out_col, T.ArrayType(T.FloatType()))])

    def run(batches):
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                part = pdf.iloc[start:start + batch_size]
                vecs = np.asarray(encoder(part[text_col].fillna("")), dtype=np.float32)
                if vecs.ndim != 2 or vecs.shape[1] != dim:
                    raise ValueError(f"encoder returned shape {vecs.shape}, expected (n, {dim})")
                yield part.assign(**{out_col: list(vecs)})

    return df.mapInPandas(run, out_schema)
