"""Words and word shingles of many texts at once, as 64-bit hashes in NumPy.

A word is a run of bytes other than ASCII white space (``\\x20``,
``\\x09``-``\\x0D``); A-Z count as a-z. All functions work on the bytes of an
Arrow string column, so no text is split in Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
# Texts are handled in runs of about this many bytes; a longer text is a run of its own.
RUN_BYTES = 1 << 21

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@lru_cache(maxsize=2)
def _usual_powers(base: int) -> np.ndarray:
    return _powers(base, RUN_BYTES + 1)


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers (mod 2**64) of the hash base or of its inverse."""
    base = _INVERSE if inverse else _BASE
    return _usual_powers(base)[:n] if n <= RUN_BYTES + 1 else _powers(base, n)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """``h`` with ``(h[j] - h[i]) * base**-i`` the hash of bytes ``i`` to ``j``."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * powers(len(data)), out=out[1:])
    return out


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, the same wherever the span lies."""
    sums = prefix_hashes(data)
    return mix((sums[ends] - sums[starts]) * powers(len(data) + 1, inverse=True)[starts])


_kept: dict[tuple, Any] = {}


def _stage() -> int | None:
    context = TaskContext.get()
    return context.stageId() if context else None


def kept_for_stage(make: Callable[..., Any], *args: Any) -> Any:
    """``make(*args)``, remembered by this worker as long as it works on one stage.
    Workers are used again for later stages, which need the memory."""
    key = (_stage(), make, args)
    if key not in _kept:
        _kept.clear()
        _kept[key] = make(*args)
    return _kept[key]


def byte_runs(column: pa.Array | pa.ChunkedArray, run_bytes: int = RUN_BYTES
              ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column (null: empty) into runs of whole texts.

    Yields the first row's number, the run's bytes and each text's offsets in
    them (one more than texts).
    """
    if any(key[0] != _stage() for key in _kept):
        _kept.clear()
    # Arrow keeps the memory of earlier batches; a reused worker would hold it through all later stages.
    pa.default_memory_pool().release_unused()
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + run_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last
    del column, offsets, data
    pa.default_memory_pool().release_unused()


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the number of words before it."""
    solid = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.empty(len(data), bool)
    before[:1] = False
    before[1:] = solid[:-1]
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    after = np.empty(len(data), bool)
    after[-1:] = False
    after[:-1] = solid[1:]
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and for each text the number of words before it."""
    starts, ends, firsts = word_spans(data, offsets)
    return span_hashes(_LOWER[data], starts, ends), firsts


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``width``-word shingles, repeats included, and their first
    position for each text. A text with fewer words has its whole sequence as
    its only shingle; one without words has none."""
    counts = np.diff(firsts)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(bounds[-1]) + np.repeat(firsts[:-1] - bounds[:-1], sizes)
    length = np.repeat(np.minimum(counts, width), sizes)
    out = length.astype(np.uint64)
    for k in range(width):
        inside = length > k
        word = words[np.minimum(at + k, len(words) - 1)] if len(words) else words
        out = np.where(inside, (out ^ word) * np.uint64(_BASE) + np.uint64(k), out)
    return mix(out), bounds


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    hashes, bounds = shingle_hashes(*word_hashes(data, offsets), width)
    out = []
    for i, j in zip(bounds[:-1], bounds[1:], strict=True):
        own = np.sort(hashes[i:j])
        out.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) > 1 else own)
    return out
