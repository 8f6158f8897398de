"""Find benchmark questions in documents, re-parameterised ones included.

Texts are brought to a template: words in lower case without punctuation, with
numbers, units and names replaced by typed placeholders. Windows of ten template
words are hashed and joined with those of the benchmark. What fills the
placeholders must then fit: one value in the question has to become one and the
same value wherever it recurs, else the resemblance is chance. This is judged for
each occurrence by itself (windows equally far apart in question and document),
as a document may hold a question several times with different values.

Windows of ten plain words, in lower case, are compared too. They find verbatim
copies of questions that consist mostly of numbers, units and names. For shorter
questions, documents are also cut into windows of just their lengths.

Documents only shuffle windows that the benchmark has. For that, tasks get its
window hashes in slices of bounded size; a larger benchmark takes more passes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.llm.groups import column
from sparkyard.llm.storage import stored
from sparkyard.llm.words import byte_runs, mix, powers, prefix_hashes, shingle_hashes
from sparkyard.sources.tables import read_table

WINDOW = 10
# Words of a window that must not be placeholders.
LEAST_LITERAL = 6
# Windows of one question that a document has to hold (half, if it has few).
LEAST_WINDOWS = 3
# Window hashes that a task holds at once.
SLICE = 1_000_000
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces "
         "pound pounds ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours "
         "day days week weeks month months year years cent cents dollar dollars euro euros percent degree degrees").split()
NUMBERS = ("zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "
           "seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million").split()

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[48:58] = _LETTER[128:] = True
_DIGIT, _CAPITAL, _STOP = (np.zeros(256, bool) for _ in range(3))
_DIGIT[48:58] = _CAPITAL[65:91] = True
_STOP[list(b".!?:;\n\r\"|")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Lower case of the letters that take two bytes in UTF-8 (accented Latin, Greek, Cyrillic).
_LOWER_PAIR = np.array([ord(x) if len(x := chr(c).lower()) == 1 and 0x80 <= ord(x) < 0x800 else c for c in range(0x800)])
NUMBER, UNIT, NAME = (np.uint64(k) for k in (1, 2, 3))


def _lowered(data: np.ndarray) -> np.ndarray:
    out = _LOWER[data]
    at = np.flatnonzero((data[:-1] >= 0xC2) & (data[:-1] < 0xE0) & (data[1:] & 0xC0 == 0x80))
    letter = _LOWER_PAIR[(data[at].astype(np.int64) & 0x1F) << 6 | data[at + 1] & 0x3F]
    out[at], out[at + 1] = 0xC0 | letter >> 6, 0x80 | letter & 0x3F
    return out


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = prefix_hashes(data)
    return mix((sums[ends] - sums[starts]) * powers(len(data) + 1, inverse=True)[starts]) | np.uint64(4)


def _known(words: list[str]) -> np.ndarray:
    return np.sort(np.concatenate([_hash_words(np.frombuffer(w.encode(), np.uint8), np.array([0]), np.array([len(w)]))
                                   for w in words]))


_UNITS, _NUMBERS = _known(UNITS), _known(NUMBERS)


def template(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Template words (hashes, or ``NUMBER``, ``UNIT``, ``NAME``), what stands there,
    and each text's first word. Neighbouring equal placeholders count as one. Then
    the hashes of all plain words, and each text's first one."""
    solid = _LETTER[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid & (edge[:-1] | ~np.append(False, solid[:-1])[:len(data)]))
    ends = np.flatnonzero(solid & (edge[1:] | ~np.append(solid[1:], False)[:len(data)])) + 1
    value = _hash_words(_lowered(data), starts, ends)
    firsts = np.searchsorted(starts, offsets)
    digits, stops = (np.concatenate([[0], np.cumsum(k[data])]) for k in (_DIGIT, _STOP))
    opening = np.zeros(len(starts) + 1, bool)
    opening[firsts] = True
    opening = opening[:-1]
    opening[1:] |= stops[starts[1:]] > stops[ends[:-1]]
    word = value.copy()
    word[_CAPITAL[data[starts]] & ~opening] = NAME
    word[np.isin(value, _UNITS)] = UNIT
    word[(digits[ends] > digits[starts]) | np.isin(value, _NUMBERS)] = NUMBER
    again = np.zeros(len(word), bool)
    again[1:] = (word[1:] == word[:-1]) & (word[1:] <= NAME)
    again[firsts[:-1][firsts[:-1] < len(word)]] = False
    kept = np.flatnonzero(~again)
    return word[kept], value[kept], np.searchsorted(kept, firsts), value, firsts


def _windows(data: np.ndarray, offsets: np.ndarray, lengths: Iterable[int]) -> tuple[np.ndarray, ...]:
    """Text, hash, place in the text, first word, length and number of plain words
    (0: a template) of all windows; the words' template and values. Templates need
    enough literal words. Plain windows have no place and no slots; they are also
    made for the given shorter lengths."""
    words, values, firsts, plain, plain_firsts = template(data, offsets)
    hashes, bounds = shingle_hashes(words, firsts, WINDOW)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    first = np.arange(len(hashes)) - bounds[text] + firsts[text]
    length = np.minimum(np.diff(firsts), WINDOW)[text]
    literal = np.concatenate([[0], np.cumsum(words > NAME)])
    good = WINDOW * (literal[first + length] - literal[first]) >= LEAST_LITERAL * length
    found = [[x[good] for x in (text, hashes, first - firsts[text], first, length, np.zeros_like(text))]]
    for width in (WINDOW, *lengths):
        hashes, bounds = shingle_hashes(plain, plain_firsts, width)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        none = np.zeros_like(text)
        # One bit tells plain windows from templates without placeholders.
        found.append([text, hashes ^ np.uint64(1), none, none, none, np.minimum(np.diff(plain_firsts), width)[text]])
    return *map(np.concatenate, zip(*found, strict=True)), words, values


def _rows(batches: Iterable[pa.RecordBatch], wanted: np.ndarray | None = None, lengths: Iterable[int] = ()
          ) -> Iterator[pa.RecordBatch]:
    """``id, window, at, plain, slots`` of all windows, or of the wanted (sorted) hashes."""
    if wanted is not None:
        near = np.zeros(1 << 24, bool)
        near[wanted & np.uint64((1 << 24) - 1)] = True
    for batch in batches:
        ids = column(batch, "id")
        for row, data, offsets in byte_runs(batch.column("text")):
            *windows, words, values = _windows(data, offsets, lengths)
            if wanted is not None:
                hit = np.flatnonzero(near[windows[1] & np.uint64((1 << 24) - 1)])
                hit = hit[np.isin(windows[1][hit], wanted)]
                windows = [x[hit] for x in windows]
            text, hashes, at, first, length, plain = windows
            slots = [values[i:i + n][words[i:i + n] <= NAME].view(np.int64).tolist()
                     for i, n in zip(first.tolist(), length.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[row + text]), pa.array(hashes.view(np.int64)), pa.array(at), pa.array(plain),
                 pa.array(slots, pa.list_(pa.int64()))], ["id", "window", "at", "plain", "slots"])


_SCHEMA = "id long, window long, at long, plain long, slots array<long>"


def _texts(table: DataFrame, key: str) -> DataFrame:
    """``id, text`` and the key. Rows may share a key or have none, so ``id`` is a hash of both columns."""
    key_column = F.col(key).cast("long")
    return table.where("text is not null").select(F.xxhash64(key_column, "text").alias("id"), key_column.alias(key), "text")


def _held_questions(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc, item, n_windows``: the ids of texts and of the questions they hold."""
    docs, items = docs.select("id", "text"), items.select("id", "text")
    # Of equal windows of a question, slots included, the first stands for all.
    questions = stored(items.mapInArrow(_rows, _SCHEMA).groupBy("id", "window", "plain", "slots").agg(
        F.min("at").alias("at")), "questions")
    passes = -(-questions.select("window").distinct().count() // SLICE) or 1
    lengths = [n.plain for n in questions.where(F.col("plain").between(1, WINDOW - 1)).select("plain").distinct().collect()]
    hits = None
    for k in range(passes):
        part = questions.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == k).select("window").distinct()
        wanted = np.sort(part.toPandas()["window"].to_numpy(np.int64).view(np.uint64))  # about SLICE hashes
        found = docs.mapInArrow(lambda b, wanted=wanted: _rows(b, wanted, lengths), _SCHEMA)
        hits = found if hits is None else hits.unionByName(found)
    hits = stored(hits.select(F.col("id").alias("doc"), "window", F.col("at").alias("own_at"), F.col("slots").alias("own"))
                  .distinct(), "hits")
    pairs = hits.join(questions.withColumnRenamed("id", "item"), "window").withColumn(
        "shift", F.when(F.col("plain") == 0, F.col("own_at") - F.col("at")))

    occurrence = ["doc", "item", "shift"]
    values = pairs.where(F.size("slots") > 0).select(*occurrence, F.explode(F.arrays_zip("slots", "own")).alias("v")).groupBy(
        *occurrence, "v.slots").agg((F.min("v.own") == F.max("v.own")).alias("fits"))
    chance = values.groupBy(occurrence).agg(F.avg(F.col("fits").cast("double")).alias("fitting")).where("fitting <= 0.5")
    # Templates and plain words are counted apart; either can tell.
    literal = (F.col("plain") > 0).alias("literal")
    counts = pairs.join(chance, occurrence, "left_anti").groupBy("doc", "item", literal).agg(
        F.count_distinct("window").alias("n_windows"))
    sizes = questions.groupBy(F.col("id").alias("item"), literal).agg(
        F.least(F.ceil(F.count_distinct("window") / 2), F.lit(LEAST_WINDOWS)).alias("needed"))
    return (counts.join(sizes, ["item", "literal"]).where("n_windows >= needed")
            .groupBy("doc", "item").agg(F.max("n_windows").alias("n_windows")))


def contaminated_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, n_windows`` for every document and the question it holds.

    ``documents`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``; other
    columns are not read. Rows with a null id or text are not reported, repeated
    rows count once. A question below ten words is found where it stands word for
    word, so a single common word as a question matches many documents.
    """
    docs, items = _texts(documents, "doc_id"), _texts(benchmark, "item_id")
    return (_held_questions(docs, items)
            .join(docs.where("doc_id is not null").select(F.col("id").alias("doc"), "doc_id"), "doc")
            .join(items.where("item_id is not null").select(F.col("id").alias("item"), "item_id"), "item")
            .groupBy("doc_id", "item_id").agg(F.max("n_windows").alias("n_windows")))


def without_questions(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents``, with or without an id, that hold no question of ``benchmark``."""
    held = _held_questions(_texts(documents, "doc_id"), _texts(benchmark, "item_id")).select(F.col("doc").alias("_row")).distinct()
    return documents.withColumn("_row", F.xxhash64(F.col("doc_id").cast("long"), "text")).join(
        held, "_row", "left_anti").drop("_row")


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of ``documents`` that hold questions of the table ``benchmark``."""
    return contaminated_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
