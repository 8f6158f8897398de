"""Token ids as length-delimited binary records with a separate offset index.

Texts are tokenised and written in ascending ``doc_id`` order, one data file
per range of ids. A record is framed as

    length of the payload (uint64) | masked checksum of those 8 bytes (uint32)
    payload: token ids             | masked checksum of the payload (uint32)

all little-endian. Ids take 2 bytes where the vocabulary allows, else 4. A
masked checksum is the CRC-32 rotated right by 15 bits plus ``0xA282EAD8``, so
that checksums of data which holds checksums stay useful. The index, a Parquet
table, names each document's file, offset and token count, so that training
jobs can read records in any order.

Every task attempt writes a file of its own and only files of attempts that
succeeded are in the index; a lost executor leaves at most an unused file.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkyard.llm.words import byte_runs, kept_for_stage, span_hashes, word_spans
from sparkyard.session import fresh_folder
from sparkyard.sources.tables import read_table

HEADER, FOOTER = struct.Struct("<QI"), struct.Struct("<I")
INDEX_SCHEMA = "doc_id long, shard int, before long, n_tokens long, file string, position long, id_bytes int"
# Distinct words whose ids a Python worker remembers.
REMEMBERED_WORDS = 1_000_000
READ_BYTES = 4 << 20
# Texts are encoded in runs of about this many bytes.
ENCODE_BYTES = 1 << 19


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, FOOTER.pack(masked_checksum(length)), payload, FOOTER.pack(masked_checksum(payload))))


def unframe(record: bytes) -> bytes:
    """The payload of one framed record; raises if a checksum doesn't match."""
    length, check = HEADER.unpack_from(record)
    payload = record[HEADER.size:HEADER.size + length]
    if (masked_checksum(record[:8]) != check or len(payload) != length
            or masked_checksum(payload) != FOOTER.unpack_from(record, HEADER.size + length)[0]):
        raise ValueError("damaged token record")
    return payload


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


class WordEncoder:
    """Encodes texts word by word and remembers each word's ids.

    Right for vocabularies that drop white space: no token then reaches over
    it, and a text's ids are those of its words in a row. Words are told apart
    by 64-bit hashes.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        # Hashes of the words seen, sorted, and each one's place among ``starts``.
        self.known, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.pieces: dict[str, list[int]] = {}
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def ids_of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        joined = " ".join(words)
        if self.tokenizer.pre_tokenizer and not any(t in joined for t in self.added):
            if self.tokenizer.normalizer:
                joined = self.tokenizer.normalizer.normalize_str(joined)
            starts = np.append(0, np.flatnonzero(np.frombuffer(joined.encode("utf-32-le"), np.uint32) == 32) + 1)
            if len(starts) == len(words):
                return self._ids_of_pieces(joined, starts)
        if len(words) > 1:  # an added token or a rare space: look for it in ever shorter lists
            half = len(words) // 2
            left, right = self.ids_of(words[:half]), self.ids_of(words[half:])
            return np.concatenate([left[0], right[0]]), np.concatenate([left[1], right[1]])
        ids = _encode_texts(self.tokenizer, words)[0]
        return np.array(ids, np.uint32), np.array([len(ids)])

    def _ids_of_pieces(self, joined: str, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As above for a normalised text with one word at each of ``starts``: the
        vocabulary sees every distinct piece of a word once."""
        cut = self.tokenizer.pre_tokenizer.pre_tokenize_str(joined)
        known, tokenize = self.pieces, self.tokenizer.model.tokenize
        for piece in {piece for piece, _ in cut}.difference(known):
            known[piece] = [t.id for t in tokenize(piece)]
        found = [known[piece] for piece, _ in cut]
        owners = np.searchsorted(starts, np.fromiter((span[0] for _, span in cut), np.int64, len(cut)), "right") - 1
        sizes = np.bincount(owners, np.fromiter(map(len, found), np.int64, len(found)), len(starts))
        return np.fromiter(chain.from_iterable(found), np.uint32), sizes.astype(np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        if len(self.number) > REMEMBERED_WORDS:
            self.forget()
        starts, ends, firsts = word_spans(data, offsets)
        hashes, example, own = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        place = np.searchsorted(self.known, hashes)
        new = np.searchsorted(self.known, hashes, "right") == place
        if new.any():
            at = example[new]
            text = data.tobytes()
            ids, sizes = self.ids_of([text[i:j].decode() for i, j in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
            self.number = np.insert(self.number, place[new], len(self.number) + np.arange(len(at)))
            self.known = np.insert(self.known, place[new], hashes[new])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
            self.ids = np.concatenate([self.ids, ids])
        at = self.number[np.searchsorted(self.known, hashes)][own]
        first, sizes = self.starts[at], self.starts[at + 1] - self.starts[at]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(bounds[-1]) + np.repeat(first - bounds[:-1], sizes)]
        cuts = bounds[firsts]
        return [ids[i:j] for i, j in zip(cuts[:-1], cuts[1:], strict=True)]


def _encoder(tokenizer_json: str, by_word: bool) -> tuple[Callable[[np.ndarray, np.ndarray], list[np.ndarray]], int]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    size = tokenizer.get_vocab_size()
    if by_word:
        return WordEncoder(tokenizer).encode, size

    def encode(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        texts = [data[i:j].tobytes().decode() for i, j in zip(offsets[:-1], offsets[1:], strict=True)]
        return [np.array(ids, np.uint32) for ids in _encode_texts(tokenizer, texts)]

    return encode, size


def _at(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("file:", "file://", 1) if path.startswith("file:/")
                                  and not path.startswith("file://") else path)


def write_token_files(documents: DataFrame, folder: str, tokenizer_json: str, end_id: int,
                      by_word: bool = False) -> DataFrame:
    """Tokenise ``text`` of every row, append ``end_id`` and write the records
    and their index below ``folder``; returns the index.

    ``tokenizer_json`` is the content of a tokenizer file. ``by_word`` encodes
    word by word, for vocabularies that drop white space. Null and empty texts
    have the end id alone; rows with a null ``doc_id`` come first; repeated
    rows are all written; other columns are not read.
    """
    spark = documents.sparkSession

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, vocabulary = kept_for_stage(_encoder, tokenizer_json, by_word)
        kind = np.dtype("<u2" if max(vocabulary, end_id + 1) <= 1 << 16 else "<u4")
        shard = TaskContext.get().partitionId()
        path = f"{folder}/tokens-{shard:05d}-{uuid.uuid4().hex[:12]}.bin"
        store, place = _at(path)
        position = before = 0
        with store.open_output_stream(place) as out:
            for batch in batches:
                positions, sizes = [], []
                for _, data, offsets in byte_runs(batch.column("text"), ENCODE_BYTES):
                    for ids in encode(data, offsets):
                        record = frame(np.append(ids, end_id).astype(kind).tobytes())
                        out.write(record)
                        positions.append(position)
                        sizes.append(len(ids) + 1)
                        position += len(record)
                n = len(sizes)
                counts = np.array(sizes, np.int64)
                ends = before + np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.full(n, shard, np.int32)), pa.array(ends - counts),
                     pa.array(counts), pa.array([path] * n, pa.string()), pa.array(positions, pa.int64()),
                     pa.array(np.full(n, kind.itemsize, np.int32))],
                    ["doc_id", "shard", "before", "n_tokens", "file", "position", "id_bytes"])
                before = int(ends[-1]) if n else before

    store, place = _at(folder)
    store.create_dir(place, recursive=True)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def _records(table: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The ids of the index rows' records, read in long pieces."""
    name, source, piece, begin = None, None, b"", 0
    for file, position, n, size in zip(*(table.column(k).to_pylist() for k in (
            "file", "position", "n_tokens", "id_bytes")), strict=True):
        length = HEADER.size + n * size + FOOTER.size
        if file != name:
            store, place = _at(file)
            name, source, piece = file, store.open_input_file(place), b""
        if not begin <= position <= position + length <= begin + len(piece):
            piece, begin = source.read_at(max(length, READ_BYTES), position), position
        yield np.frombuffer(unframe(piece[position - begin:position - begin + length]), f"<u{size}")


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for ids in _records(batch)]
        counts, sums = np.array(found, np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), pa.array(counts),
                                          pa.array(sums)], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_digests(index: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every record, read back from
    the data files with all checksums verified; ``start`` counts the tokens of
    all records before it."""
    # One row per data file.
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    bases = totals.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("base"))
    placed = index.join(bases, "shard").withColumn("start", F.col("base") + F.col("before"))
    return placed.select("doc_id", "start", "n_tokens", "file", "position", "id_bytes").mapInArrow(
        _digests, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None,
                       end_id: int = 2) -> DataFrame:
    """Write the table ``documents`` as token files and read their digests back.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    """
    return read_token_digests(write_documents(read_table(spark, data_dir, "documents"), tokenizer_file, end_id))


def write_documents(documents: DataFrame, tokenizer_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Token files of ``documents`` in a new shared folder; returns their index."""
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    return write_token_files(documents, fresh_folder(documents.sparkSession, "tokens"), content, end_id, by_word=True)
