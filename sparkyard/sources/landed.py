"""Landed CSV deliveries, one row per physical line, parsed with built-in
expressions.

Input shape: ``file_path, line_no, line`` (line 1 is the header). Lines can
come from a table of landed lines or from files read with
:func:`read_landed_files`. A record's fields are split at commas outside
double quotes; a quoted field loses its quotes and ``""`` inside becomes
``"``. An empty unquoted field is NULL; a quoted empty field is ``''`` for
text and NULL for typed columns.

Each record is checked against a list of :class:`Field` specs. Every field is
validated whatever columns a caller later selects, because the good/reject
split depends on all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# One CSV field: a double-quoted run (with "" escapes) or unquoted text without commas or quotes.
# Possessive quantifiers keep fields of any length off the matcher's stack.
_FIELD = '"(?:[^"]++|"")*+"|[^,"]*+'
_LINE_RE = f"^(?:{_FIELD})(?:,(?:{_FIELD}))*+$"
# Every field follows a comma once the text is prefixed with one, so no match is empty.
_FIELDS_RE = f",({_FIELD})"

# Accepted text forms of typed values.
_INT_RE = r"^[+-]?[0-9]+$"
_DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIMESTAMP_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

LINE_COLUMNS = ["file_path", "line_no", "line"]
REJECT_COLUMNS = ["file_path", "line_no", "line", "reason"]


@dataclass(frozen=True)
class Field:
    """Column ``name`` of kind ``int``, ``decimal``, ``date``, ``timestamp`` or
    ``string``; ``required`` rejects an empty value; ``max_length`` bounds text."""
    name: str
    kind: str = "string"
    required: bool = False
    max_length: int | None = None


_TYPES = {"int": "bigint", "decimal": "double", "date": "date", "timestamp": "timestamp_ntz",
          "string": "string"}
_PATTERNS = {"int": _INT_RE, "decimal": _DECIMAL_RE, "date": _DATE_RE, "timestamp": _TIMESTAMP_RE}


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Files below ``path`` (any depth) as ``file_path, line_no, line``. Each
    file is read whole by one task (a delivery is a bounded unit) and split at
    ``\n``; a carriage return stays on its line, as in a line table."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_path"), "value")
    lines = files.select("file_path", F.posexplode(F.split("value", "\n")).alias("_pos", "line"))
    # a final newline does not start another line
    last = F.max("_pos").over(Window.partitionBy("file_path"))
    return (lines.withColumn("_last", last)
            .where(~((F.col("_pos") == F.col("_last")) & (F.col("line") == "")))
            .select("file_path", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line"))


def feed_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Lines of the deliveries whose path contains ``/<feed>/``."""
    return lines.where(F.col("file_path").contains(f"/{feed}/"))


def split_records(lines: DataFrame) -> DataFrame:
    """Records (every line but the header) with ``_text`` (trailing carriage
    return removed), ``_ok_quotes``, ``_raw`` fields and unquoted ``_vals``."""
    text = F.regexp_replace("line", "\r$", "")
    raw = F.regexp_extract_all(F.concat(F.lit(","), F.col("_text")), F.lit(_FIELDS_RE), 1)
    return (lines.where(F.col("line_no") > 1)
            .withColumn("_text", text)
            .withColumn("_ok_quotes", F.col("_text").rlike(_LINE_RE))
            .withColumn("_raw", raw)
            .withColumn("_vals", F.transform("_raw", _unquote)))


def _unquote(f: Column) -> Column:
    """Field text: quotes removed and doubled quotes made single; an empty
    unquoted field is NULL."""
    inner = F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.when(f.startswith('"'), inner).when(f == "", F.lit(None).cast("string")).otherwise(f)


def _typed(v: Column, f: Field) -> Column:
    if f.kind == "string":
        return v
    empty = v.isNull() | (v == "")
    parsed = F.when(v.rlike(_PATTERNS[f.kind]), v.try_cast(_TYPES[f.kind]))
    return F.when(empty, F.lit(None).cast(_TYPES[f.kind])).otherwise(parsed)


def _problem(v: Column, typed: Column, f: Field) -> Column:
    """Reason text when field ``f`` is bad, else NULL."""
    empty = v.isNull() | ((v == "") & F.lit(f.kind != "string"))
    checks = []
    if f.required:
        checks.append((empty, f"empty {f.name}"))
    if f.kind != "string":
        checks.append((~empty & typed.isNull(), f"bad {f.name}"))
    if f.max_length is not None:
        checks.append((F.length(v) > f.max_length, f"{f.name} longer than {f.max_length}"))
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    return expr if expr is not None else F.lit(None).cast("string")


def parse_records(lines: DataFrame, fields: list[Field]) -> DataFrame:
    """Validate every record against ``fields``; returns all records with the
    typed columns, ``_reason`` (NULL for a good record) and the line columns."""
    recs = split_records(lines)
    n = len(fields)
    vals = [F.get("_vals", i) for i in range(n)]
    # Values first, reasons from them afterwards: wide records in one step exceed the JVM's limit for a method.
    typed = recs.select("*", *(F.when(F.size("_raw") == n, _typed(v, f)).alias(f.name) for v, f in zip(vals, fields)))
    problems = [_problem(v, F.col(f.name), f) for v, f in zip(vals, fields)]
    reason = (F.when(F.col("_text") == "", "blank line")
              .when(~F.col("_ok_quotes"), "malformed quoting")
              .when(F.size("_raw") != n, F.format_string("expected %d fields, got %d", F.lit(n), F.size("_raw")))
              .otherwise(F.coalesce(*problems)))
    return typed.select(*LINE_COLUMNS, *(f.name for f in fields), reason.alias("_reason"))


def good_and_rejects(parsed: DataFrame, fields: list[Field]) -> tuple[DataFrame, DataFrame]:
    """Split parsed records into good rows (typed columns only) and rejects."""
    good = parsed.where(F.col("_reason").isNull()).select(*[f.name for f in fields])
    rejects = parsed.where(F.col("_reason").isNotNull()).select(
        *LINE_COLUMNS, F.col("_reason").alias("reason"))
    return good, rejects
