"""Pack documents into as few training sequences as possible.

Documents become token pieces; only those longer than a sequence are cut. Full
pieces are sequences of their own. The others are packed in three steps:

1. *Deal.* Pieces are dealt at random to partitions of bounded size. Each one is
   packed by best-fit decreasing: the longest piece first, always into the
   fullest sequence that still has room.
2. *Certify.* A dual-feasible function gives every length a share of a sequence
   such that no sequence can hold shares of more than one. The sum of all shares
   is a lower bound on the number of sequences, whatever the packing. Sequences
   whose shares add up to one are final: they waste nothing.
3. *Exchange.* A partition that needs more sequences than its bound has a gap. It
   gives away the pieces of all sequences that aren't final; they are dealt anew,
   to fewer partitions, and packed again, until the bound is reached, one
   partition is left or an exchange no longer pays.

Rounds only move places (some numbers for each piece), never tokens.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkyard.llm.groups import column, whole_groups
from sparkyard.llm.storage import stored
from sparkyard.llm.token_files import WordEncoder
from sparkyard.llm.words import byte_runs, kept_for_stage
from sparkyard.sources.tables import read_table

CAPACITY = 2048
# Pieces that one partition packs, about.
DEALT = 1 << 14
# An exchange pays if it saves more than this share of the sequences taking part.
LEAST_SAVED = 1e-4
ENCODE_BYTES = 1 << 19

PIECES = "piece_id long, doc_id long, piece int, start long, length long, ids_crc32 long"
PLACES = f"{PIECES}, sequence_id long, offset long"


def _encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(Tokenizer.from_str(tokenizer_json))


def token_pieces(documents: DataFrame, tokenizer_json: str, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise ``text`` of every row, append ``end_id`` and cut what is longer than
    ``capacity``: ``piece_id, doc_id, piece, start, length, ids_crc32, ids``.

    ``ids`` holds little-endian unsigned 32-bit ids, ``ids_crc32`` their checksum,
    ``start`` the number of the document's ids before the piece. The tokenizer
    must be one that drops white space. Null and empty texts have the end id
    alone; repeated rows and rows without a ``doc_id`` are pieces like any others.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_for_stage(_encoder, tokenizer_json)
        next_id = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first, data, offsets in byte_runs(batch.column("text"), ENCODE_BYTES):
                rows, numbers, starts, ids = [], [], [], []
                for row, own in enumerate(encoder.encode(data, offsets), first):
                    own = np.append(own, np.uint32(end_id)).astype("<u4")
                    for number, start in enumerate(range(0, len(own), capacity)):
                        rows.append(row)
                        numbers.append(number)
                        starts.append(start)
                        ids.append(own[start:start + capacity].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(next_id, next_id + len(ids))), batch.column("doc_id").take(pa.array(rows)),
                     pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(map(zlib.crc32, ids), pa.int64()),
                     pa.array(ids, pa.binary())],
                    ["piece_id", "doc_id", "piece", "start", "length", "ids_crc32", "ids"])
                next_id += len(ids)

    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return stored(docs.mapInArrow(cut, f"{PIECES}, ids binary"), "pieces")


def best_shares(counts: np.ndarray) -> np.ndarray:
    """The share of a sequence that each length from 0 to the capacity takes, so that
    no sequence holds more than one in all: of three families of dual-feasible
    functions, the one with the largest sum over ``counts``, the number of pieces
    of each length."""
    capacity = len(counts) - 1
    sizes = np.arange(capacity + 1)
    number, total = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(counts * sizes))
    # For a small t: lengths above capacity - t count fully, those below t not at all, others by their volume.
    small = np.arange(capacity // 2 + 1)
    sums = number[-1] - number[capacity - small + 1] + (total[capacity - small + 1] - total[small]) / capacity
    t = int(sums.argmax())
    best, most = np.where(sizes > capacity - t, 1.0, np.where(sizes < t, 0.0, sizes / capacity)), sums[t]
    # Rounded to k-ths: a length takes the whole k-ths of a sequence that it fills beyond one (k + 1)-th.
    for k in range(1, 64):
        parts = sizes * (k + 1)
        shares = np.where(parts % capacity == 0, sizes / capacity, parts // capacity / k)
        if (counts * shares).sum() > most + 1e-6:
            best, most = shares, (counts * shares).sum()
    return best


def least_sequences(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """A number of sequences that no packing of pieces of these ``lengths`` can go below."""
    return int(np.ceil(best_shares(np.bincount(lengths, minlength=capacity + 1))[lengths].sum() - 1e-6))


def best_fit_decreasing(lengths: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """The sequence of each piece, numbered from 0; ``lengths`` must not increase.

    Equal lengths are handled together: the fullest sequence with room takes as
    many pieces as fit before the next one gets any.
    """
    out = np.empty(len(lengths), np.int64)
    room: dict[int, np.ndarray] = {}  # sequences by the number of tokens they still take
    rooms = opened = 0  # ``rooms`` has a bit for each number of tokens that some sequence still takes
    edges = np.append(np.flatnonzero(np.diff(lengths, prepend=-1)), len(lengths))
    for begin, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        size = int(lengths[begin])
        while begin < end:
            fitting = rooms >> size
            if fitting:
                left = size + (fitting & -fitting).bit_length() - 1
                bins = room.pop(left)
                rooms ^= 1 << left
            else:
                left = capacity
                bins = np.arange(opened, opened + -(-(end - begin) // (capacity // size)))
                opened += len(bins)
            each = left // size
            used = min(len(bins), -(-(end - begin) // each))
            took = np.full(used, each)
            took[-1] = min(each, end - begin - each * (used - 1))
            out[begin:begin + took.sum()] = np.repeat(bins[:used], took)
            begin += int(took.sum())
            for rest, part in ((left, bins[used:]), (left - each * size, bins[:used - 1]),
                               (left - int(took[-1]) * size, bins[used - 1:used])):
                if rest and len(part):
                    room[rest] = np.append(room[rest], part) if rest in room else part
                    rooms |= 1 << rest
    return out


def _pack(capacity: int, shares: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["part"]):
            for i, j in zip(starts[:-1], starts[1:], strict=True):
                own = table.slice(i, j - i)
                order = np.lexsort((column(own, "piece_id"), -column(own, "length")))
                own = own.take(pa.array(order))
                lengths = column(own, "length")
                bins = best_fit_decreasing(lengths, capacity)
                final = np.bincount(bins, shares[lengths]) > 1 - 1e-9
                by_bin = np.argsort(bins, kind="stable")
                firsts = np.flatnonzero(np.diff(bins[by_bin], prepend=-1))
                ends = np.cumsum(lengths[by_bin])
                sizes = np.diff(np.append(firsts, len(bins)))
                before = np.append(0, ends)[firsts]
                places = own.select(PIECES.replace(",", " ").split()[::2]).take(pa.array(by_bin))
                yield from (places
                            .append_column("sequence_id", pa.array(np.repeat(column(places, "piece_id")[firsts], sizes)))
                            .append_column("offset", pa.array(ends - lengths[by_bin] - np.repeat(before, sizes)))
                            .append_column("share", pa.array(shares[lengths[by_bin]]))
                            .append_column("final", pa.array(final[bins[by_bin]])).combine_chunks().to_batches())
    return run


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, dealt: int = DEALT) -> DataFrame:
    """A place for every row of :func:`token_pieces`: its columns but ``ids``, and
    ``sequence_id, offset``. Pieces fill a sequence from 0 without gaps.

    No piece may be longer than ``capacity``. An empty table gives an empty one.
    """
    columns = PIECES.replace(",", " ").split()[::2]
    whole = pieces.where(F.col("length") == capacity).select(
        *columns, F.col("piece_id").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    final, pool, turn = [whole], pieces.where(F.col("length") < capacity).select(columns), 0
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in pool.groupBy("length").count().collect():  # fewer rows than a sequence has tokens
        counts[length] = count
    shares, n, before = best_shares(counts), int(counts.sum()), None
    parts = -(-n // dealt)
    while n:
        deal = F.pmod(F.xxhash64("piece_id", F.lit(turn)), F.lit(parts))
        packed = stored(pool.withColumn("part", deal).repartition("part").sortWithinPartitions("part")
                        .mapInArrow(_pack(capacity, shares), f"{PLACES}, share double, final boolean"), "packed")
        rest = packed.where("not final")
        used = packed.where("offset = 0").count()
        n, left, bound = rest.agg(F.count("*"), F.count_if(F.col("offset") == 0), F.coalesce(F.sum("share"), F.lit(0.0))).first()
        pays = before is None or before - used > LEAST_SAVED * before
        if parts == 1 or left <= np.ceil(bound - 1e-6) or not pays:
            final.append(packed.drop("share", "final"))
            break
        final.append(packed.where("final").drop("share", "final"))
        pool, before, turn = rest.select(columns), left, turn + 1
        parts = max(1, min(parts - 1, -(-n // dealt)))
    out = final[0]
    for more in final[1:]:
        out = out.unionByName(more)
    return out


def sequences(pieces: DataFrame, places: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id, length, ids``, the ids as in
    :func:`token_pieces`."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    return (places.select("piece_id", "sequence_id", "offset").join(pieces.select("piece_id", "length", "ids"), "piece_id")
            .groupBy("sequence_id").agg(parts.alias("parts"))  # at most ``capacity`` pieces
            .select("sequence_id", F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["length"]).alias("length"),
                    F.aggregate("parts", F.lit(b""), lambda x, p: F.concat(x, p["ids"])).alias("ids")))


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of the table ``documents`` lies in sequences of 2048 tokens.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = token_pieces(read_table(spark, data_dir, "documents"), file.read())
    return pack_pieces(pieces).drop("piece_id")
