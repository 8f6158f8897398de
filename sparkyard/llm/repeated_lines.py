"""Corpus-wide removal of repeated lines, by bitmaps.

Lines travel as hashes, never as text. The hashes are range-partitioned and
sorted by line, document and position, so that each document's first occurrence
of a line streams out once; counts and the last document per line combine before
they are shuffled again. Dropped lines are folded into bitmaps of 64 lines a
word, and only these compact bitmaps go back to the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkyard.llm.storage import stored
from sparkyard.sources.tables import read_table

LEAST_LENGTH = 20
LEAST_DOCUMENTS = 3
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_bitmaps(documents: DataFrame) -> DataFrame:
    """``document, dropped``: for each row's hash, the dropped lines as an array
    of 64-bit words (bit ``i % 64`` of word ``i / 64`` for line ``i``); rows
    that keep all lines are left out."""
    lines = stored(documents.select(
        document_key().alias("document"), F.col("doc_id").cast("long").alias("doc_id"),
        F.posexplode(F.split(F.col("text"), "\n", -1)).alias("line", "value"))
        .withColumn("value", F.translate(F.btrim("value", F.lit(" \t\n\x0b\x0c\r")), _UPPER, _LOWER))
        .where(F.char_length("value") >= LEAST_LENGTH)
        .select("document", "doc_id", "line", F.xxhash64("value").alias("key")), "lines")
    # Ranges of (key, document) split even a line that most documents share.
    occurrence = F.row_number().over(Window.partitionBy("key", "doc_id").orderBy("line"))
    first = lines.repartitionByRange("key", "doc_id").withColumn("occurrence", occurrence).where("occurrence = 1")
    holders = (first.groupBy("key").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
               .where(F.col("n") >= LEAST_DOCUMENTS).select("key", "keeper"))
    dropped = lines.join(holders, "key").where("doc_id is null or doc_id < keeper")
    word = F.floor(F.col("line") / 64).cast("int")
    bits = F.bit_or(F.expr("shiftleft(1L, line % 64)"))
    words = dropped.groupBy("document", word.alias("word")).agg(bits.alias("bits"))
    found = words.groupBy("document").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("by_word"),
                                          F.max("word").alias("last"))
    return found.select("document", F.transform(
        F.sequence(F.lit(0), "last"), lambda w: F.coalesce(F.try_element_at("by_word", w), F.lit(0).cast("long"))).alias("dropped"))


def document_key() -> F.Column:
    """Identity of a row; equal rows share it and lose the same lines."""
    return F.xxhash64("doc_id", "text")


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept`` for every row of ``documents``.

    A line's key is the line without ASCII white space at both ends, A-Z in
    lower case. Keys of at least 20 characters that occur in at least three
    documents lose all their lines except in the largest ``doc_id`` holding
    them; ``kept`` joins the other lines. Only ``doc_id`` and ``text`` are read. A
    null text is one empty line. Rows with one ``doc_id`` count as one document;
    a null ``doc_id`` counts as the smallest.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    bits = line_bitmaps(docs).withColumnRenamed("document", "_document")
    lines = docs.withColumn("_key", document_key()).join(bits, F.col("_key") == F.col("_document"), "left").select(
        "doc_id", F.split("text", "\n", -1).alias("lines"), "dropped")
    kept = F.expr("filter(lines, (x, i) -> (shiftright(coalesce(get(dropped, i div 64), 0L), i % 64) & 1L) = 0)")
    return lines.withColumn("left", F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(kept)).select(
        "doc_id", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("left")).cast("long").alias("n_dropped"), F.array_join("left", "\n").alias("kept"))


def strip_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated lines leave of each text of the table ``documents``."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
