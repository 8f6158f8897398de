"""Exact removal of passages that repeat anywhere in the corpus.

Every byte covered by a 200-byte string that also starts elsewhere is removed.
The method is suffix sorting by bucket refinement, spread over the cluster:

1. *Initial buckets.* Each 200-byte string is represented by the smallest
   50-byte gram in it, so all strings that share a smallest gram, a run of
   neighbouring starts, form one *unit*. Equal strings have equal grams: only
   units in one gram's bucket can repeat each other, and about one byte in 76
   starts a gram that has to be shuffled.
2. Units whose whole text occurs twice repeat entirely; grams that occur once
   repeat nothing. Only the rest is looked at byte by byte.
3. *Refinement.* Inside the open buckets, starts are sorted by the bucket of
   their own first bytes and the bucket 25, 50 and 100 bytes later, each round
   reusing the buckets of the round before, until buckets hold equal 200-byte
   strings.

A bucket with very many different units isn't gathered: its starts are counted
by the hash of their 200 bytes, which combines before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.llm.groups import column, whole_groups
from sparkyard.llm.storage import stored
from sparkyard.llm.words import byte_runs, mix, powers, prefix_hashes
from sparkyard.sources.tables import read_table

LENGTH = 200
GRAM = 50
FIRST_GRAM = 25  # LENGTH is this times a power of two
WINDOW = LENGTH - GRAM + 1
# Buckets with more different units than this are counted start by start.
LARGE_BUCKET = 5000

_PACK = pa.Codec("zstd", compression_level=1)


def _hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, inverse: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def _units_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, gram, hash of the whole unit, first start and number of starts."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sums, inverse = prefix_hashes(data), powers(len(data) + 1, inverse=True)
    at = np.arange(len(data) - GRAM + 1)
    bits = np.uint64(len(data).bit_length())
    # The place in the low bits makes the leftmost of equal grams the smallest.
    ranked = (_hashes(sums, at, at + GRAM, inverse) >> bits << bits) | at.astype(np.uint64)
    gram_at = (_window_minimum(ranked, WINDOW) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    room = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    text = np.repeat(np.arange(len(room)), room)
    start = np.arange(len(text)) + np.repeat(offsets[:-1] - np.concatenate([[0], np.cumsum(room)[:-1]]), room)
    if not len(start):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    place = gram_at[start]
    new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (text[1:] != text[:-1])]))
    count = np.diff(np.append(new, len(start)))
    first, place = start[new], place[new]
    gram = _hashes(sums, place, place + GRAM, inverse)
    whole = _hashes(sums, first, first + count - 1 + LENGTH, inverse)
    whole = mix(whole ^ mix((place - first).astype(np.uint64) + np.uint64(1)))
    return text[new], gram.view(np.int64), whole.view(np.int64), first - offsets[text[new]], count


def _units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = column(batch, "document")
        for row, data, offsets in byte_runs(batch.column("text")):
            text, gram, whole, first, count = _units_of(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[row + text]), pa.array(gram), pa.array(whole), pa.array(first.astype(np.int64)),
                 pa.array(count.astype(np.int16))], ["document", "gram", "unit", "first", "starts"])


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch.column("text").cast(pa.large_binary())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("document"), pa.array([len(t) for t in texts], pa.int64()),
             pa.array([_PACK.compress(t, asbytes=True) for t in texts], pa.binary())],
            ["doc_id", "document", "n_bytes", "packed"])


def _text(packed: pa.Scalar, size: int) -> bytes:
    return _PACK.decompress(packed.as_buffer(), size, asbytes=True)


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each requested unit."""
    for batch in batches:
        texts = []
        for packed, size, wanted in zip(batch.column("packed"), batch.column("n_bytes").to_pylist(),
                                        batch.column("wanted").to_pylist(), strict=True):
            text = _text(packed, size)
            texts.append([text[u["first"]:u["first"] + u["starts"] - 1 + LENGTH] for u in wanted])
        sizes = [len(t) for t in texts]
        flat = batch.column("wanted").flatten()
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(column(batch, "document"), sizes)), *(flat.field(k) for k in ("gram", "first", "starts")),
             pa.array([x for t in texts for x in t], pa.binary())], ["document", "gram", "first", "starts", "text"])


def _strings(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of a table's units, and for each 200-byte start its unit and its places in text and unit."""
    texts = table.column("text").combine_chunks().cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    starts = column(table, "starts").astype(np.int64)
    unit = np.repeat(np.arange(len(starts)), starts)
    within = np.arange(len(unit)) - np.repeat(np.cumsum(starts) - starts, starts)
    return data, unit, (offsets[:-1] - offsets[0])[unit] + within, within


def _numbered(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1].astype(np.uint64)


def repeated_starts(data: np.ndarray, begin: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """Whether each 200-byte string of ``data`` at ``begin`` equals another one
    in its bucket, by refining bucket numbers with those of later offsets."""
    at, width, high = np.arange(len(data) - FIRST_GRAM + 1), FIRST_GRAM, np.uint64(32)
    number = _numbered(_hashes(prefix_hashes(data), at, at + FIRST_GRAM, powers(len(data) + 1, inverse=True)))
    while width < LENGTH:
        number, width = _numbered((number[:-width] << high) | number[width:]), 2 * width
    own = (number[begin] << high) | bucket.astype(np.uint64)
    order = np.argsort(own)
    same = own[order][1:] == own[order][:-1]
    out = np.zeros(len(begin), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _refine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, groups in whole_groups(batches, ["gram"]):
        data, unit, begin, within = _strings(table)
        bucket = np.repeat(np.arange(len(groups) - 1), np.diff(groups))[unit]
        hit = repeated_starts(data, begin, bucket)
        unit, start = unit[hit], (column(table, "first")[unit] + within)[hit]
        joined = (unit[1:] == unit[:-1]) & (start[1:] == start[:-1] + 1)
        opens = np.concatenate([[True], ~joined])[:len(unit)]
        closes = np.concatenate([~joined, [True]])[:len(unit)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column(table, "document")[unit[opens]]), pa.array(start[opens]), pa.array(start[closes])],
            ["document", "first", "last"])


def _each_start(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([batch])
            data, unit, begin, within = _strings(table)
            string = _hashes(prefix_hashes(data), begin, begin + LENGTH, powers(len(data) + 1, inverse=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column(table, "document")[unit]), pa.array(column(table, "first")[unit] + within),
                 pa.array(string.view(np.int64))], ["document", "first", "string"])


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, kept = [], []
        for packed, size, runs in zip(batch.column("packed"), batch.column("n_bytes").to_pylist(),
                                      batch.column("runs"), strict=True):
            text = _text(packed, size)
            if not runs.is_valid:
                spans.append([])
                kept.append(text)
                continue
            first, last = (runs.values.field(k).to_numpy() for k in ("first", "last"))
            order = np.argsort(first)
            first, end = first[order], np.maximum.accumulate(last[order]) + LENGTH
            opens = np.concatenate([[True], first[1:] > end[:-1]])
            starts, ends = first[opens], end[np.append(np.flatnonzero(opens)[1:] - 1, len(end) - 1)]
            spans.append([{"start": i, "end": j} for i, j in zip(starts.tolist(), ends.tolist(), strict=True)])
            kept.append(b"".join(text[i:j] for i, j in zip([0, *ends.tolist()], [*starts.tolist(), size], strict=True)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_bytes"),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
             pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, removed, kept`` for every row of ``documents``.

    ``removed`` lists the byte ranges (end exclusive, in order, not touching)
    covered by 200-byte strings that also start elsewhere in any text, the same
    one included; ``kept`` is what remains of the UTF-8 text, as bytes. Only
    ``doc_id`` and ``text`` are read. A null text is empty; texts below 200
    bytes stay whole. Repeated rows are copies of each other and lose all
    repeated text, like any other copies.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn(
        "document", F.xxhash64("doc_id", "text"))
    packed = docs.mapInArrow(_packed, "doc_id long, document long, n_bytes long, packed binary")
    units = stored(docs.where(F.octet_length("text") >= LENGTH).select("document", "text").mapInArrow(
        _units, "document long, gram long, unit long, first long, starts short"), "units")

    shared = units.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    units = stored(units.join(shared, "gram"), "shared-units")
    kinds = stored(units.groupBy("gram", "unit").agg(
        F.count("*").alias("n"), F.min(F.struct("document", "first", "starts")).alias("place")), "kinds")
    whole = (units.join(kinds.where("n > 1").select("gram", "unit"), ["gram", "unit"])
             .select("document", "first", (F.col("first") + F.col("starts") - 1).alias("last")))

    open_grams = kinds.groupBy("gram").agg(F.count("*").alias("kinds"), F.count_if(F.col("n") == 1).alias("single")).where(
        "kinds > 1 and single > 0")
    wanted = kinds.join(open_grams, "gram").select(
        "place.document", F.struct("gram", "place.first", "place.starts").alias("unit")).groupBy("document").agg(
        F.collect_list("unit").alias("wanted"))
    texts = packed.join(wanted, "document").select("document", "n_bytes", "packed", "wanted").mapInArrow(
        _cut, "document long, gram long, first long, starts short, text binary")
    texts = stored(texts, "open-units")
    large = open_grams.where(F.col("kinds") > LARGE_BUCKET).select("gram")
    refined = (texts.join(large, "gram", "left_anti").repartition("gram").sortWithinPartitions("gram")
               .select("document", "gram", "first", "starts", "text")
               .mapInArrow(_refine, "document long, first long, last long"))
    each = texts.join(large, "gram").select("document", "first", "starts", "text").mapInArrow(
        _each_start, "document long, first long, string long")
    twice = each.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    counted = each.join(twice, "string").select("document", "first", F.col("first").alias("last"))

    runs = whole.unionByName(refined).unionByName(counted).groupBy("document").agg(
        F.collect_list(F.struct("first", "last")).alias("runs"))
    return packed.join(runs, "document", "left").select("doc_id", "n_bytes", "packed", "runs").mapInArrow(
        _remove, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def strip_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated passages leave of each text of the table ``documents``."""
    out = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return out.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
