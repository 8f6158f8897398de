"""Who comes back: monthly retention, active users per channel and moves between
channels, from the web session tables (see :mod:`sparkyard.plans.sessions`).

One crawler account owns a large share of all sessions. No step gathers the
sessions of one user in a task: users are first combined per month, or the
sessions are cut into ranges of equal size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkyard.plans.sessions import build_session_summary, canonical_channel
from sparkyard.session import checkpointed
from sparkyard.sinks.store import TableStore
from sparkyard.sources.tables import read_table


def started_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``userId, sessionId, channel, ts`` of sessions with a start time, channels by
    their canonical name, each different row once."""
    channels = read_table(spark, data_dir, "session_channels").select(
        "userId", "sessionId", canonical_channel().alias("channel")).distinct()
    return build_session_summary(channels, read_table(spark, data_dir, "session_times").select("sessionId", "ts").distinct())


# ---------------------------------------------------------------- retention
def build_retention(sessions: DataFrame) -> DataFrame:
    """Of the users first seen in ``cohort_month``, how many have a session in each
    later month, and their share ``retention``."""
    months = sessions.select("userId", F.trunc("ts", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("userId"))  # a user has one row per month
    counts = (months.select(first.alias("cohort_month"), "month").groupBy("cohort_month", "month").agg(F.count("*").alias("active_users"))
              .withColumn("months_since", F.months_between("month", "cohort_month").cast("int")))
    everyone = F.first("active_users").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return counts.withColumn("cohort_users", everyone).select(
        "cohort_month", "months_since", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_retention(started_sessions(spark, data_dir))


# ---------------------------------------------------------------- active users
def summarise_channel_days(sessions: DataFrame) -> DataFrame:
    """One row per day and channel: exact distinct ``sessions`` and a HyperLogLog
    sketch of their ``users``. Sketches merge, so they answer any range of days."""
    return (sessions.groupBy(F.to_date("ts").alias("day"), "channel")
            .agg(F.count_distinct("sessionId").alias("sessions"), F.hll_sketch_agg("userId", 12).alias("users")))


def users_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Approximate distinct ``users`` per channel from day ``first`` to ``last``, both
    included, from the rows of :func:`summarise_channel_days` alone."""
    return (summaries.where(F.col("day").between(F.lit(first), F.lit(last))).groupBy("channel")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users")))


def build_active_users(summaries: DataFrame, longest: int = 28) -> DataFrame:
    """Per day and channel the exact ``sessions`` of the day and approximate users of
    the 1, 7 and ``longest`` days that end with it. Days on which a channel rests
    have a row as long as the longest range still reaches a session."""
    channel = Window.partitionBy("channel").orderBy("day")  # one row per day
    last_day = summaries.agg(F.max("day")).scalar()
    until = F.least(F.date_add("day", longest - 1), F.date_sub(F.lead("day").over(channel), 1), last_day)
    days = summaries.withColumn("until", until).withColumn("on", F.explode(F.sequence("day", "until"))).select(
        F.col("on").alias("day"), "channel", F.when(F.col("on") == F.col("day"), F.col("sessions")).alias("sessions"),
        F.when(F.col("on") == F.col("day"), F.col("users")).alias("users"))

    def users(n: int):
        ending = Window.partitionBy("channel").orderBy(F.unix_date("day")).rangeBetween(1 - n, 0)
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users").over(ending)), F.lit(0)).alias(f"users_{n}d")

    return days.select("day", "channel", F.coalesce("sessions", F.lit(0)).alias("sessions"), users(1), users(7), users(longest))


def channel_active_users(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the daily summaries as ``channel_days`` and report active users from them."""
    store = store or TableStore.fresh(spark, "audience")
    return build_active_users(store.replace("channel_days", summarise_channel_days(started_sessions(spark, data_dir))))


# ---------------------------------------------------------------- moves between channels
def build_transitions(sessions: DataFrame) -> DataFrame:
    """How often a user's next session comes through ``to_channel`` after one through
    ``from_channel``, by how many ``users``, and after how many days on average.

    Sessions are range-partitioned in order of user and time. The one that follows a
    range's last session is the first of the next range, carried over from one row
    per range.
    """
    order = ["userId", "ts", "sessionId", "channel"]
    visits = checkpointed(sessions.select(*order).distinct().repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    firsts = visits.groupBy("range").agg(F.min(F.struct(*order)).alias("first"))  # one row per partition
    following = firsts.select("range", F.lead("first").over(Window.orderBy("range")).alias("following"))
    inside = F.lead(F.struct(*order)).over(Window.partitionBy("range").orderBy(*order))
    moves = (visits.withColumn("next", inside).join(F.broadcast(following), "range")
             .withColumn("next", F.coalesce("next", "following")).where(F.col("next.userId") == F.col("userId")))
    waited = F.unix_micros(F.col("next.ts").cast("timestamp")) - F.unix_micros(F.col("ts").cast("timestamp"))
    return (moves.groupBy(F.col("channel").alias("from_channel"), F.col("next.channel").alias("to_channel"))
            .agg(F.count("*").alias("transitions"), F.count_distinct("userId").alias("users"), (F.avg(waited) / 86_400_000_000).alias("avg_days")))


def channel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_transitions(started_sessions(spark, data_dir))


_SESSIONS_SQL = """
(SELECT DISTINCT c.userId, c.sessionId, t.ts, CASE name WHEN 'fb' THEN 'facebook' WHEN 'e-mail' THEN 'email' ELSE name END AS channel
 FROM (SELECT *, nullif(lower(trim(channel, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '') AS name
       FROM session_channels) c JOIN session_times t ON c.sessionId = t.sessionId WHERE t.ts IS NOT NULL)
"""

USER_RETENTION_COHORTS_SQL = f"""
WITH m AS (SELECT DISTINCT userId, CAST(date_trunc('month', ts) AS DATE) AS month FROM {_SESSIONS_SQL} s),
f AS (SELECT userId, min(month) AS cohort_month FROM m GROUP BY userId),
n AS (SELECT cohort_month, count(*) AS cohort_users FROM f GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention
FROM m JOIN f USING (userId) JOIN n USING (cohort_month) GROUP BY cohort_month, month, cohort_users
"""

# Exact counts, for comparison with the estimates.
CHANNEL_ACTIVE_USERS_SQL = f"""
WITH s AS (SELECT DISTINCT CAST(ts AS DATE) AS day, channel, sessionId, userId FROM {_SESSIONS_SQL} x),
days AS (SELECT CAST(unnest(range(min(day)::TIMESTAMP, max(day)::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT d.day, channel, count(DISTINCT sessionId) FILTER (s.day = d.day) AS sessions,
       count(DISTINCT userId) FILTER (s.day = d.day) AS users_1d,
       count(DISTINCT userId) FILTER (s.day > d.day - 7) AS users_7d, count(DISTINCT userId) AS users_28d
FROM days d JOIN s ON s.day BETWEEN d.day - 27 AND d.day GROUP BY d.day, channel
"""

CHANNEL_TRANSITIONS_SQL = f"""
WITH v AS (SELECT *, lead(channel) OVER w AS to_channel, lead(ts) OVER w AS next_ts FROM {_SESSIONS_SQL} s
           WINDOW w AS (PARTITION BY userId ORDER BY ts, sessionId, channel NULLS FIRST))
SELECT channel AS from_channel, to_channel, count(*) AS transitions, count(DISTINCT userId) AS users,
       avg(date_diff('microsecond', ts, next_ts)) / 86400000000 AS avg_days
FROM v WHERE next_ts IS NOT NULL GROUP BY ALL
"""
