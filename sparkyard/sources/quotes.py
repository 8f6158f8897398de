"""Daily-quote payloads (JSON text) to typed bars, with built-in JSON functions.

A payload yields bars only if it is valid JSON with an object under
``"Time Series (Daily)"``; each entry of that object is one bar keyed by its
ISO date. Notes, error messages and truncated text yield none and can be
quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Key of the daily series and the field names of one bar, as the service sends them.
SERIES_KEY = "Time Series (Daily)"
BAR_FIELDS = [("open", "1. open", "double"), ("high", "2. high", "double"),
              ("low", "3. low", "double"), ("close", "4. close", "double"),
              ("volume", "5. volume", "bigint")]

PAYLOAD_SCHEMA = (f"struct<`{SERIES_KEY}`: map<string, map<string, string>>, "
                  "`Note`: string, `Information`: string, `Error Message`: string>")

# Casts alone would also take 5d or 5f, as Java writes numbers.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

BAR_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume"]


def _parsed(payloads: DataFrame) -> DataFrame:
    return (payloads
            .withColumn("_valid", F.json_object_keys("payload").isNotNull())
            .withColumn("_j", F.from_json("payload", PAYLOAD_SCHEMA)))


def quote_bars(payloads: DataFrame, fill_missing: float | None = None) -> DataFrame:
    """One row per series entry: ``symbol, fetched_at, date, open .. volume``.

    A missing, empty or non-numeric value becomes NULL, or ``fill_missing``.
    """
    p = _parsed(payloads).where(F.col("_valid"))
    entries = p.select("symbol", "fetched_at",
                       F.explode(F.col("_j").getField(SERIES_KEY)).alias("_day", "_bar"))
    values = []
    for name, key, dtype in BAR_FIELDS:
        text = F.col("_bar").getItem(key)
        number = text.try_cast("double")
        # whole numbers may be written as 1234.0 or 1.2E3; NaN and infinities aren't numbers
        v = number if dtype == "double" else text.try_cast("decimal(38,6)").try_cast(dtype)
        v = F.when(text.rlike(NUMBER) & (F.abs(number) < float("inf")), v)
        if fill_missing is not None:
            v = F.coalesce(v, F.lit(fill_missing).cast(dtype))
        values.append(v.alias(name))
    return entries.select("symbol", "fetched_at",
                          F.try_to_date(F.col("_day"), "yyyy-MM-dd").alias("date"), *values)


def quarantined_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows that yield no bars: ``symbol, fetched_at, reason``."""
    p = _parsed(payloads)
    series = F.col("_j").getField(SERIES_KEY)
    reason = (F.when(~F.col("_valid"), "invalid json")
              .when(F.col("_j.Note").isNotNull(), "note")
              .when(F.col("_j.`Error Message`").isNotNull(), "error message")
              .when(F.col("_j.Information").isNotNull(), "information")
              .when(series.isNull(), "no daily series")
              .when(F.size(series) == 0, "empty daily series"))
    return p.select("symbol", "fetched_at", reason.alias("reason")).where(F.col("reason").isNotNull())


def latest_bars(bars: DataFrame) -> DataFrame:
    """One bar per (symbol, date): the latest ``fetched_at`` wins, then the
    greater close. A single partially-aggregated group-by."""
    values = F.struct(*[F.col(n) for n, _, _ in BAR_FIELDS])
    best = F.max_by(values, F.struct("fetched_at", "close")).alias("_best")
    return (bars.groupBy("symbol", "date").agg(best)
            .select("symbol", "date", *[F.col(f"_best.{n}").alias(n) for n, _, _ in BAR_FIELDS]))
