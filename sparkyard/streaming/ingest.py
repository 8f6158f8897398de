"""Structured Streaming ingest jobs.

Sources are folders where new Parquet files land (landed CSV lines, quote
payloads, session start times). Each job keeps its progress in a checkpoint
folder, so a stopped job resumes where it left off. Outputs go to a
:class:`TableStore`; every micro-batch commits under a tag made of the query's
id, which its checkpoint keeps, and the batch id. A batch replayed after a
failure adds nothing twice, and a query with a new checkpoint adds only what
earlier ones haven't stored.

Start a job with :func:`run_available` to process everything that has landed
and stop (a scheduled run), or call the ``start_*`` function with another
trigger for a continuous job.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sparkyard.plans.landing import TERMINATION_FIELDS
from sparkyard.session import checkpointed
from sparkyard.sinks.store import TableStore
from sparkyard.sources import quotes
from sparkyard.sources.landed import feed_lines, good_and_rejects, parse_records

LINE_SCHEMA = T.StructType([T.StructField("file_path", T.StringType()),
                            T.StructField("line_no", T.LongType()),
                            T.StructField("line", T.StringType())])
PAYLOAD_SCHEMA = T.StructType([T.StructField("symbol", T.StringType()),
                               T.StructField("fetched_at", T.TimestampNTZType()),
                               T.StructField("payload", T.StringType())])
SESSION_TIME_SCHEMA = T.StructType([T.StructField("sessionId", T.StringType()),
                                    T.StructField("ts", T.TimestampNTZType())])


def _source(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def _query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a query keeps in its checkpoint over all restarts."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


def _append_new(store: TableStore, table: str, rows: DataFrame, keys: list[str], query: str, batch_id: int) -> None:
    """Append a batch's rows, without those whose ``keys`` another query stored."""
    others = {t for t in store.tags(table) if not t.startswith(f"{query}-")}
    stored = store.read(table, tags=others) if others else None
    if stored is not None:
        rows = rows.join(stored.select(*keys).distinct(), keys, "left_anti").select(*rows.columns)
    store.append(table, rows, tag=f"{query}-{batch_id}")


def run_available(query: StreamingQuery) -> None:
    """Wait for a job started with an available-now trigger to finish."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- terminations
def start_termination_stream(spark: SparkSession, landing: str, store: TableStore, checkpoint: str,
                             available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Append the good termination records of each newly landed file to
    ``termination`` (with ``file_path`` and ``line_no``); bad records go to
    ``termination_rejects``. A delivery may land in several files."""

    def batch(lines: DataFrame, batch_id: int) -> None:
        parsed = parse_records(feed_lines(lines, "termination"), TERMINATION_FIELDS)
        good = parsed.where(F.col("_reason").isNull()).select(
            "file_path", "line_no", "individual_id", "acct_suspd_date")
        _, rejects = good_and_rejects(parsed, TERMINATION_FIELDS)
        query = _query_id(spark, checkpoint)
        _append_new(store, "termination_rejects", rejects, ["file_path", "line_no"], query, batch_id)
        _append_new(store, "termination", good, ["file_path", "line_no"], query, batch_id)

    writer = _source(spark, landing, LINE_SCHEMA, max_files).writeStream.foreachBatch(batch) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------- quotes
BAR_STATE = "quote_bar_state"


def latest_bar_state(bars: DataFrame) -> DataFrame:
    """One row per (symbol, date) with the winning bar and its fetch time."""
    winner = F.max_by(F.struct("fetched_at", "open", "high", "low", "close", "volume"),
                      F.struct("fetched_at", "close")).alias("_w")
    return bars.groupBy("symbol", "date").agg(winner).select("symbol", "date", "_w.*")


def start_quote_stream(spark: SparkSession, landing: str, store: TableStore, checkpoint: str,
                       available_now: bool = True, max_files: int | None = None,
                       compact_every: int = 20) -> StreamingQuery:
    """Keep the latest bar per (symbol, date) across batches and restarts.

    Each batch appends its own winners to the state log under its batch tag
    (a replayed batch adds nothing); every ``compact_every`` batches the log
    is replaced by one winner per key. Winners compose (latest fetch, then
    greater close), so arrival order does not matter. Payloads without bars
    are quarantined."""

    def batch(payloads: DataFrame, batch_id: int) -> None:
        query = _query_id(spark, checkpoint)
        _append_new(store, "quote_quarantine", quotes.quarantined_payloads(payloads).distinct(),
                    ["symbol", "fetched_at", "reason"], query, batch_id)
        store.append(BAR_STATE, latest_bar_state(quotes.quote_bars(payloads, fill_missing=0)), tag=f"{query}-{batch_id}")
        if (batch_id + 1) % compact_every == 0:
            store.replace(BAR_STATE, latest_bar_state(store.read(BAR_STATE)))

    writer = _source(spark, landing, PAYLOAD_SCHEMA, max_files).writeStream.foreachBatch(batch) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def quote_bars_from_state(store: TableStore) -> DataFrame:
    """One bar per (symbol, date): the winner over the state log."""
    return latest_bar_state(store.read(BAR_STATE)).select(*quotes.BAR_COLUMNS)


# ---------------------------------------------------------------- sessions
def start_session_summary_stream(spark: SparkSession, landing: str, channels: DataFrame, sink: str,
                                 checkpoint: str, available_now: bool = True,
                                 max_files: int | None = None) -> StreamingQuery:
    """Join arriving start times (non-NULL ts) to the static channel table
    and append to a Parquet sink; the file sink's own log makes the output
    exactly once across restarts."""
    times = _source(spark, landing, SESSION_TIME_SCHEMA, max_files).where(F.col("ts").isNotNull())
    joined = (channels.where(F.col("sessionId").isNotNull())
              .join(times, "sessionId", "inner").select("userId", "sessionId", "channel", "ts"))
    writer = joined.writeStream.format("parquet").option("path", sink) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


SESSION_SET = "channel_day_sessions"


def start_channel_day_stream(spark: SparkSession, landing: str, channels: DataFrame, store: TableStore,
                             checkpoint: str, available_now: bool = True, max_files: int | None = None,
                             compact_every: int = 20) -> StreamingQuery:
    """Distinct sessions per (day, channel), counting rows however late they
    arrive. Each batch adds its unseen (day, channel, sessionId) triples to a
    stored set (written sorted by day and compared only on the batch's day
    range) and appends the updated counts of the groups it touched. Every
    ``compact_every`` batches the set is written anew in fewer, larger parts."""
    chan = channels.where(F.col("sessionId").isNotNull()).select("sessionId", "channel")

    def batch(times: DataFrame, batch_id: int) -> None:
        tag = f"{_query_id(spark, checkpoint)}-{batch_id}"
        triples = checkpointed(times.where(F.col("ts").isNotNull()).join(chan, "sessionId", "inner")
                               .select(F.to_date("ts").alias("day"), "channel", "sessionId").distinct())
        lo, hi = triples.agg(F.min("day"), F.max("day")).first()
        if lo is None:
            return
        in_range = F.col("day").between(lo, hi)
        # groups this batch touches, new sessions or not: a replayed batch
        # still reports them
        touched = triples.select("day", "channel").distinct()
        seen = store.read(SESSION_SET)
        if seen is not None:
            # the set is stored sorted by day, so this range skips most row groups
            seen = seen.where(in_range)
            cond = [triples["day"] == seen["day"], triples["channel"].eqNullSafe(seen["channel"]),
                    triples["sessionId"] == seen["sessionId"]]
            triples = triples.join(seen, cond, "left_anti")
        store.append(SESSION_SET, triples.sortWithinPartitions("day"), tag=tag)
        counts = (store.read(SESSION_SET).where(in_range).groupBy("day", "channel")
                  .agg(F.count(F.lit(1)).alias("sessions")))
        updates = counts.alias("c").join(
            touched.alias("t"), (F.col("c.day") == F.col("t.day")) & F.col("c.channel").eqNullSafe(F.col("t.channel")),
            "left_semi").withColumn("batch_id", F.lit(batch_id))
        store.append("channel_day_updates", updates, tag=tag)
        if (batch_id + 1) % compact_every == 0:
            whole = store.read(SESSION_SET)
            store.replace(SESSION_SET, whole.repartitionByRange("day", "sessionId").sortWithinPartitions("day"))

    writer = _source(spark, landing, SESSION_TIME_SCHEMA, max_files).writeStream.foreachBatch(batch) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def channel_day_counts(store: TableStore) -> DataFrame:
    """Current ``day, channel, sessions`` from the stored session set."""
    return (store.read(SESSION_SET).groupBy("day", "channel")
            .agg(F.count(F.lit(1)).alias("sessions")))
