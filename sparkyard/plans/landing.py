"""Loads of landed CSV deliveries into raw tables.

Deliveries land under ``landing/<feed>/<day>/<name>.csv`` and arrive here as
lines (``file_path, line_no, line``; table ``landed_csv``). Every job parses
with :mod:`sparkyard.sources.landed`, keeps bad records aside with a reason and
writes through a :class:`TableStore`, so a failed load leaves the old table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkyard.sinks.store import TableStore, align_to
from sparkyard.sources.landed import Field, feed_lines, good_and_rejects, parse_records
from sparkyard.sources.tables import read_table

TERMINATION_FIELDS = [Field("individual_id", "int", required=True), Field("acct_suspd_date", "date")]

SESSION_TIMESTAMP_FIELDS = [Field("sessionId", "string", max_length=32), Field("ts", "timestamp")]

USER_SESSION_CHANNEL_FIELDS = [Field("userId", "int", required=True),
                               Field("sessionId", "string", max_length=32),
                               Field("channel", "string", max_length=32)]

# Header of the traffic turning-movement deliveries, in file order.
TURNING_MOVEMENT_HEADER = (
    "X,Y,OBJECTID,FACILITYID,INTID,INTNAME,NODENO,LONGITUDE,LATITUDE,PERIOD,TIME,DATE,"
    "AUTONBL,AUTONBT,AUTONBR,AUTOEBL,AUTOEBT,AUTOEBR,AUTOSBL,AUTOSBT,AUTOSBR,AUTOWBL,AUTOWBT,AUTOWBR,"
    "BIKENBL,BIKENT,BIKENBR,BIKEEBL,BIKEEBT,BIKEEBR,BIKESBL,BIKESBT,BIKESBR,BIKEWBL,BIKEWBT,BIKEWBR,"
    "PEDNBCCW,PEDNBCW,PEDEBCCW,PEDEBCW,PEDSBCCW,PEDSBCW,PEDWBCCW,PEDWBCW,DAY,CREATIONDATE,LASTUPDATE,NOTES"
).split(",")
_TM_DECIMAL = {"X", "Y", "LONGITUDE", "LATITUDE"}
_TM_TEXT = {"INTNAME", "PERIOD", "TIME", "DATE", "DAY", "CREATIONDATE", "LASTUPDATE", "NOTES"}
TURNING_MOVEMENT_FIELDS = [
    Field(name.lower(), "decimal" if name in _TM_DECIMAL else "string" if name in _TM_TEXT else "int")
    for name in TURNING_MOVEMENT_HEADER]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_csv")


def line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical lines of every landed file (header and blank lines included)."""
    return (_lines(spark, data_dir).groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"))
            .withColumn("records", F.col("lines") - 1))


def build_delivery_manifest(lines: DataFrame) -> DataFrame:
    """``file_path, feed, resend_of``: each file's feed (the folder after ``landing/``)
    and the first file of that feed with the same content, if that is another one.

    Files are compared by fingerprints: their number of lines and 128 bits summed
    over hashes of line number and line, so that lines combine where they are
    stored, in any order. A carriage return at the end of a line doesn't count.
    """
    text = F.when(F.endswith("line", F.lit("\r")), F.expr("left(line, char_length(line) - 1)")).otherwise(F.col("line"))
    digest = F.sha2(F.concat(F.col("line_no").cast("string"), F.lit(":"), text), 256)
    half = lambda first: F.conv(F.substring(digest, first, 15), 16, 10).cast("decimal(38,0)")
    files = lines.groupBy("file_path").agg(
        F.count("*").alias("n"), F.sum(half(1)).alias("high"), F.sum(half(16)).alias("low")).withColumn(
        "feed", F.regexp_extract("file_path", "(?:^|/)landing/([^/]*)/", 1))
    content = ["feed", "n", "high", "low"]
    first = files.groupBy(*content).agg(F.min("file_path").alias("first"))
    return files.join(first, content).select("file_path", "feed", F.when(F.col("first") != F.col("file_path"), F.col("first")).alias("resend_of"))


def delivery_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_delivery_manifest(_lines(spark, data_dir))


def load_feed(store: TableStore, lines: DataFrame, feed: str, fields: list[Field],
              table: str) -> tuple[DataFrame, DataFrame]:
    """Full refresh of ``table`` from every record of the feed's deliveries
    (re-sent files included); rejects go to ``<table>_rejects``. The parse is
    materialised once, so the good rows and rejects come from one pass."""
    parsed = store.replace(f"{table}_parsed", parse_records(feed_lines(lines, feed), fields))
    good, rejects = good_and_rejects(parsed, fields)
    rejects = store.replace(f"{table}_rejects", rejects)
    return store.replace(table, good), rejects


def churn_files_load(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace the raw termination table with every good landed record."""
    store = store or TableStore.fresh(spark, "landing")
    good, _ = load_feed(store, _lines(spark, data_dir), "termination", TERMINATION_FIELDS, "termination")
    return good


def session_times_tolerant_load(spark: SparkSession, data_dir: str,
                                store: TableStore | None = None) -> DataFrame:
    """Good session start-time records of every file; bad ones set aside."""
    store = store or TableStore.fresh(spark, "landing")
    good, _ = load_feed(store, _lines(spark, data_dir), "session_timestamp",
                        SESSION_TIMESTAMP_FIELDS, "session_timestamp")
    return good


def turning_movement_load(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Typed raw table with all 48 columns, then its staging projection of
    intersection ids and coordinates."""
    store = store or TableStore.fresh(spark, "landing")
    raw, _ = load_feed(store, _lines(spark, data_dir), "turning_movement",
                       TURNING_MOVEMENT_FIELDS, "turning_movement")
    return raw.select("objectid", "facilityid", "intid", "intname", "nodeno",
                      F.col("longitude").alias("tm_lon"), F.col("latitude").alias("tm_lat"))


# ---------------------------------------------------------------- strict appends
USER_SESSION_CHANNEL_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType(), False), T.StructField("sessionId", T.StringType()),
    T.StructField("channel", T.StringType()), T.StructField("source_file", T.StringType())])
SESSION_TIMESTAMP_SCHEMA = T.StructType([
    T.StructField("sessionId", T.StringType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType())])
COLUMN_DEFAULTS = {"user_session_channel": {"channel": "direct"}, "session_timestamp": {}}


def append_files_strictly(store: TableStore, lines: DataFrame, feed: str, fields: list[Field],
                          table: str, schema: T.StructType) -> DataFrame:
    """Append whole files: a file with any bad record (blank lines included)
    loads nothing and is reported once with its first bad line; a file whose
    path is already in the table is not parsed again, so a rerun adds nothing.
    Each row keeps its ``source_file``, which is also the record of loaded
    paths. A rejected file is tried again, as it may have been corrected."""
    store.ensure(table, schema)
    loaded = store.read(table).select(F.col("source_file").alias("file_path")).distinct()
    new = feed_lines(lines, feed).join(loaded, "file_path", "left_anti")
    parsed = store.replace(f"{table}_parsed", parse_records(new, fields))
    first_bad = F.min_by(F.struct("line_no", "line", F.col("_reason").alias("reason")), "line_no")
    bad_files = (parsed.where(F.col("_reason").isNotNull()).groupBy("file_path").agg(first_bad.alias("_first"))
                 .select("file_path", "_first.*"))
    reported = store.read(f"{table}_rejected_files")
    store.append(f"{table}_rejected_files", bad_files if reported is None else bad_files.subtract(reported))
    rows = (parsed.join(bad_files.select("file_path"), "file_path", "left_anti")
            .withColumn("source_file", F.col("file_path")))
    store.append(table, align_to(rows.select(*[f.name for f in fields], "source_file"), schema,
                                 COLUMN_DEFAULTS.get(table)))
    return store.read(table)


def load_session_files(store: TableStore, lines: DataFrame) -> dict[str, DataFrame]:
    """Create both raw session tables if absent and append their new files."""
    return {
        "user_session_channel": append_files_strictly(
            store, lines, "user_session_channel", USER_SESSION_CHANNEL_FIELDS,
            "user_session_channel", USER_SESSION_CHANNEL_SCHEMA),
        "session_timestamp": append_files_strictly(
            store, lines, "session_timestamp", SESSION_TIMESTAMP_FIELDS,
            "session_timestamp", SESSION_TIMESTAMP_SCHEMA),
    }


def session_raw_load(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """One strict run over all landed session files, starting from empty tables."""
    store = store or TableStore.fresh(spark, "sessions-raw")
    tables = load_session_files(store, _lines(spark, data_dir))
    return tables["user_session_channel"].select("userId", "sessionId", "channel")


# ---------------------------------------------------------------- oracle SQL (DuckDB)
LINE_COUNT_SQL = "SELECT file_path, count(*) AS lines, count(*) - 1 AS records FROM landed_csv GROUP BY file_path"


def _fields_sql(feed: str) -> str:
    """Records of one feed with their raw fields, split by the same rule."""
    text = "regexp_replace(line, '\\r$', '')"
    return f"""
(SELECT file_path, line_no, line, {text} AS t,
        regexp_matches({text}, '^(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*$') AS ok,
        list_transform(regexp_extract_all(',' || {text}, ',("(?:[^"]|"")*"|[^,"]*)', 1),
          lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') WHEN f = '' THEN NULL ELSE f END) AS v
 FROM landed_csv WHERE line_no > 1 AND contains(file_path, '/{feed}/'))
"""


CHURN_FILES_LOAD_SQL = f"""
SELECT CAST(v[1] AS BIGINT) AS individual_id, CAST(NULLIF(v[2], '') AS DATE) AS acct_suspd_date
FROM {_fields_sql('termination')} r
WHERE t <> '' AND ok AND len(v) = 2 AND regexp_matches(v[1], '^[+-]?[0-9]+$')
  AND TRY_CAST(v[1] AS BIGINT) IS NOT NULL
  AND (v[2] IS NULL OR v[2] = '' OR (regexp_matches(v[2], '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                                     AND TRY_CAST(v[2] AS DATE) IS NOT NULL))
"""

SESSION_TIMES_TOLERANT_LOAD_SQL = f"""
SELECT v[1] AS sessionId, CAST(NULLIF(v[2], '') AS TIMESTAMP) AS ts
FROM {_fields_sql('session_timestamp')} r
WHERE t <> '' AND ok AND len(v) = 2 AND (v[1] IS NULL OR length(v[1]) <= 32)
  AND (v[2] IS NULL OR v[2] = ''
       OR (regexp_matches(v[2], '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?$')
           AND TRY_CAST(v[2] AS TIMESTAMP) IS NOT NULL))
"""


def _typed_ok_sql(i: int, field: Field) -> str:
    """DuckDB test that field ``i`` (1-based) of ``v`` is acceptable."""
    v = f"v[{i}]"
    empty = f"({v} IS NULL OR {v} = '')"
    if field.kind == "int":
        ok = f"(regexp_matches({v}, '^[+-]?[0-9]+$') AND TRY_CAST({v} AS BIGINT) IS NOT NULL)"
    elif field.kind == "decimal":
        ok = f"regexp_matches({v}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$')"
    else:
        ok = "true"
    cond = f"({empty} OR {ok})" if not field.required else f"(NOT {empty} AND {ok})"
    if field.max_length is not None:
        cond += f" AND ({v} IS NULL OR length({v}) <= {field.max_length})"
    return cond


def _good_records_sql(feed: str, fields: list[Field]) -> str:
    checks = " AND ".join(_typed_ok_sql(i + 1, f) for i, f in enumerate(fields))
    return (f"SELECT *, t <> '' AND ok AND len(v) = {len(fields)} AND {checks} AS good "
            f"FROM {_fields_sql(feed)} r")


TURNING_MOVEMENT_LOAD_SQL = f"""
SELECT CAST(v[3] AS BIGINT) AS objectid, CAST(v[4] AS BIGINT) AS facilityid, CAST(v[5] AS BIGINT) AS intid,
       v[6] AS intname, CAST(v[7] AS BIGINT) AS nodeno, CAST(NULLIF(v[8], '') AS DOUBLE) AS tm_lon,
       CAST(NULLIF(v[9], '') AS DOUBLE) AS tm_lat
FROM ({_good_records_sql('turning_movement', TURNING_MOVEMENT_FIELDS)}) g WHERE good
"""

SESSION_RAW_LOAD_SQL = f"""
WITH g AS ({_good_records_sql('user_session_channel', USER_SESSION_CHANNEL_FIELDS)}),
bad AS (SELECT DISTINCT file_path FROM g WHERE NOT good)
SELECT CAST(v[1] AS BIGINT) AS userId, v[2] AS sessionId, v[3] AS channel
FROM g WHERE file_path NOT IN (SELECT file_path FROM bad)
"""

DELIVERY_MANIFEST_SQL = r"""
WITH f AS (SELECT file_path, regexp_extract(file_path, '(?:^|/)landing/([^/]*)/', 1) AS feed,
                  list((line_no, CASE WHEN line LIKE '%' || chr(13) THEN left(line, length(line) - 1) ELSE line END) ORDER BY line_no) AS content
           FROM landed_csv GROUP BY file_path)
SELECT file_path, feed, nullif(min(file_path) OVER (PARTITION BY feed, content), file_path) AS resend_of FROM f
"""
