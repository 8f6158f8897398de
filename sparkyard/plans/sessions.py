"""Web session jobs: the session summary (channel joined to start time), its
audited publish and type-2 history, channel statistics and key audits.

Raw tables: ``session_channels`` (userId, sessionId, channel; one crawler
account owns a large share of rows) and ``session_times`` (sessionId, ts; rows
equal in sessionId are copies). The joins and groupings key on ``sessionId``
or on (month/day, channel), never on ``userId`` alone, and every aggregation is
partially combined before its shuffle, so the crawler's volume stays spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.operators import quality
from sparkyard.sinks.history import record_run
from sparkyard.sinks.store import TableStore
from sparkyard.sources.tables import read_table

SUMMARY_COLUMNS = ["userId", "sessionId", "channel", "ts"]


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "session_channels"), read_table(spark, data_dir, "session_times")


def build_session_summary(channels: DataFrame, times: DataFrame, require_ts: bool = True) -> DataFrame:
    """Channel rows with a session id joined to every start-time row of that
    id; with ``require_ts``, rows without a time are dropped. Repeats multiply."""
    t = times.where(F.col("ts").isNotNull()) if require_ts else times
    return (channels.where(F.col("sessionId").isNotNull())
            .join(t.select("sessionId", "ts"), "sessionId", "inner")
            .select(*SUMMARY_COLUMNS))


def session_summary(spark: SparkSession, data_dir: str, require_ts: bool = True) -> DataFrame:
    channels, times = _inputs(spark, data_dir)
    return build_session_summary(channels, times, require_ts)


def build_channel_mix(summary: DataFrame) -> DataFrame:
    """Monthly distinct sessions and users per channel (text as stored)."""
    return (summary.groupBy(F.trunc("ts", "month").alias("month"), "channel")
            .agg(F.count_distinct("sessionId").alias("sessions"),
                 F.count_distinct("userId").alias("users")))


def distinct_times(times: DataFrame) -> DataFrame:
    """Distinct start-time rows. Rows equal in sessionId are copies, so this
    de-duplicates on sessionId alone: the result stays partitioned on the join
    key and copies combine map-side."""
    return times.dropDuplicates(["sessionId"])


def session_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    channels, times = _inputs(spark, data_dir)
    return build_channel_mix(build_session_summary(channels.distinct(), distinct_times(times)))


CHANNEL_ALIASES = {"fb": "facebook", "e-mail": "email"}


def canonical_channel() -> Column:
    """The name of ``channel`` without regard to case, padding and
    :data:`CHANNEL_ALIASES`; NULL if blank."""
    name = F.nullif(F.lower(F.btrim("channel", F.lit(" \t\n\x0b\x0c\r"))), F.lit(""))
    for alias, canonical in CHANNEL_ALIASES.items():
        name = F.when(name == alias, canonical).otherwise(name)
    return name


def build_canonical_mix(channels: DataFrame) -> DataFrame:
    """Distinct ``sessions`` per :func:`canonical_channel`, and how many ``spellings``
    were mapped to it. NULL and blank channels are one group, named NULL."""
    return (channels.where(F.col("sessionId").isNotNull()).select(canonical_channel().alias("name"), "channel", "sessionId")
            .groupBy("name").agg(F.count_distinct("sessionId").alias("sessions"), F.count_distinct("channel").alias("spellings"))
            .withColumnRenamed("name", "channel"))


def channel_canonical_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session counts per channel, with variant spellings under one name."""
    return build_canonical_mix(_inputs(spark, data_dir)[0])


def top_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user with the most session rows (ties to the smallest id)."""
    channels = read_table(spark, data_dir, "session_channels")
    return quality.top_group(channels, "userId", "sessions")


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-key audit of the raw start-time table on ``sessionId``."""
    return quality.check_primary_key(read_table(spark, data_dir, "session_times"), "sessionId")


def check_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated whole rows in the raw channel table."""
    return quality.check_duplicate_rows(read_table(spark, data_dir, "session_channels"))


def approx_users_per_channel(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per channel; sketches merge
    map-side, so neither repeats nor a hot user move work to one task."""
    channels = read_table(spark, data_dir, "session_channels")
    return channels.groupBy("channel").agg(
        F.approx_count_distinct("userId", rsd).alias("users_estimate"))


# ---------------------------------------------------------------- publish and history
def publish_audited(store: TableStore, table: str, df: DataFrame, key: str) -> DataFrame:
    """Rebuild ``<table>_staging`` from ``df``, audit its key and whole rows,
    and only if both pass make the staged rows the published ``table``.

    Raises :class:`quality.CheckFailed` naming the failed audit; the published
    table is then untouched. Empty input passes.
    """
    staged = store.replace(f"{table}_staging", df)
    quality.require(quality.check_primary_key(staged, key), f"primary key {key} of {table}", "passed")
    quality.require(quality.check_duplicate_rows(staged), f"duplicate rows of {table}", "passed")
    store.promote(f"{table}_staging", table)
    return store.read(table)


def snapshot_sessions(store: TableStore, summary: DataFrame, as_of) -> DataFrame:
    """One run of the session summary's type-2 history keyed on ``sessionId``
    with ``ts`` as update time; sessions missing from ``summary`` close at ``as_of``."""
    return record_run(store, "session_summary_snapshot", summary.select(*SUMMARY_COLUMNS),
                      ["sessionId"], "ts", as_of)


# ---------------------------------------------------------------- oracle SQL (DuckDB)
SESSION_SUMMARY_SQL = """
SELECT c.userId, c.sessionId, c.channel, t.ts
FROM session_channels c JOIN session_times t ON c.sessionId = t.sessionId
WHERE c.sessionId IS NOT NULL AND t.ts IS NOT NULL
"""

SESSION_CHANNEL_MIX_SQL = """
SELECT CAST(date_trunc('month', t.ts) AS DATE) AS month, c.channel,
       count(DISTINCT c.sessionId) AS sessions, count(DISTINCT c.userId) AS users
FROM (SELECT DISTINCT * FROM session_channels) c
JOIN (SELECT DISTINCT * FROM session_times) t ON c.sessionId = t.sessionId
WHERE c.sessionId IS NOT NULL AND t.ts IS NOT NULL
GROUP BY 1, 2
"""

TOP_GROUP_SQL = """
SELECT userId, count(*) AS sessions FROM session_channels GROUP BY userId
ORDER BY sessions DESC, userId LIMIT 1
"""

CHECK_PRIMARY_KEY_SQL = """
SELECT * FROM (
  SELECT sessionId AS key_value, count(*) AS occurrences, count(*) < 2 AS passed
  FROM session_times GROUP BY sessionId ORDER BY occurrences DESC, key_value NULLS LAST LIMIT 1)
UNION ALL
SELECT NULL, 0, true WHERE NOT EXISTS (SELECT 1 FROM session_times)
"""

CHECK_DUPLICATE_ROWS_SQL = """
SELECT count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM session_channels)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM session_channels)) AS duplicate_rows,
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT * FROM session_channels)) AS passed
FROM session_channels
"""

CHANNEL_CANONICAL_MIX_SQL = """
WITH t AS (SELECT sessionId, channel AS spelling,
                  nullif(lower(trim(channel, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '') AS name
           FROM session_channels WHERE sessionId IS NOT NULL)
SELECT CASE name WHEN 'fb' THEN 'facebook' WHEN 'e-mail' THEN 'email' ELSE name END AS channel,
       count(DISTINCT sessionId) AS sessions, count(DISTINCT spelling) AS spellings
FROM t GROUP BY 1
"""
