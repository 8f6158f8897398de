"""Per-symbol time-series indicators over daily bars.

Every window partitions by symbol and orders by date; frames count rows, not
days. Copies are removed first by a map-side-combining aggregation; all
windows of a job then share one window spec, so Spark plans one exchange on
``symbol`` and one sort for every indicator (bars of one symbol are bounded
by its trading days, so one series fits one task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkyard.functions.columns import approx_equal, clamp, symbol_date_key


def series_window():
    """Each symbol's bars in date order."""
    return Window.partitionBy("symbol").orderBy("date")


def trailing(n: int):
    """Frame of the current row and up to ``n - 1`` preceding rows."""
    return series_window().rowsBetween(1 - n, 0)


def series_bars(price_bars: DataFrame, require_close: bool = True) -> DataFrame:
    """Distinct bars, one per (symbol, date).

    Rows equal in (symbol, date) are copies. They are dropped by an
    aggregation that combines map-side, so even a bar copied a million times
    crosses the shuffle once per task; the per-symbol windows that follow then
    see bounded series (one row per trading day).
    """
    bars = price_bars.where(F.col("close").isNotNull()) if require_close else price_bars
    return bars.dropDuplicates(["symbol", "date"])


def price_change() -> Column:
    """Close minus the previous close; NULL on a series' first bar."""
    return F.col("close") - F.lag("close").over(series_window())


def trend_label(short: Column, long: Column, rel: float = 1e-9) -> Column:
    """``uptrend`` / ``downtrend`` / ``sideways``; averages within ``rel``
    (relative) count as equal."""
    return (F.when(short.isNull() | long.isNull(), F.lit(None).cast("string"))
            .when(approx_equal(short, long, rel), "sideways")
            .when(short > long, "uptrend").otherwise("downtrend"))


def with_indicators(bars: DataFrame) -> DataFrame:
    """Add ``ma_5, ma_20, trend, avg_gain, avg_loss, rsi, daily_price_return``
    and ``symbol_date_key`` to de-duplicated, non-NULL-close bars.

    RSI is the plain variant: simple 14-row means of gains and losses, the
    first bar's gain and loss are 0 and count in the means, and RSI is 100
    when the mean loss is 0.
    """
    prev = F.lag("close").over(series_window())
    x = bars.withColumn("_prev", prev).withColumn("_chg", F.col("close") - F.col("_prev"))
    gain = F.when(F.col("_chg") > 0, F.col("_chg")).otherwise(F.lit(0.0))
    loss = F.when(F.col("_chg") < 0, -F.col("_chg")).otherwise(F.lit(0.0))
    x = x.withColumn("_gain", gain).withColumn("_loss", loss)
    x = x.select(
        "*",
        F.avg("close").over(trailing(5)).alias("ma_5"),
        F.avg("close").over(trailing(20)).alias("ma_20"),
        F.avg("_gain").over(trailing(14)).alias("avg_gain"),
        F.avg("_loss").over(trailing(14)).alias("avg_loss"),
    )
    rsi = F.when(F.col("avg_loss") == 0, F.lit(100.0)).otherwise(
        100 - 100 / (1 + F.col("avg_gain") / F.col("avg_loss")))
    ret = F.when(F.col("_prev") != 0, F.col("_chg") / F.col("_prev"))
    return (x.withColumn("trend", trend_label(F.col("ma_5"), F.col("ma_20")))
            .withColumn("rsi", rsi)
            .withColumn("daily_price_return", ret)
            .withColumn("symbol_date_key", symbol_date_key())
            .drop("_prev", "_chg", "_gain", "_loss"))


def with_analytics(bars: DataFrame, warmup_days: int = 14) -> DataFrame:
    """Add ``moving_avg_7d, moving_avg_14d, rsi_14d`` (guarded RSI).

    Guarded RSI: a zero mean loss becomes 1 before the formula, the result is
    clamped to [0, 100], and it is NULL for bars dated before the earliest date
    of *all* bars plus ``warmup_days`` (a scalar subquery, evaluated once).
    """
    chg = price_change()
    x = bars.withColumn("_chg", chg)
    x = (x.withColumn("_gain", F.when(F.col("_chg") > 0, F.col("_chg")).otherwise(F.lit(0.0)))
         .withColumn("_loss", F.when(F.col("_chg") < 0, -F.col("_chg")).otherwise(F.lit(0.0))))
    x = x.select(
        "*",
        F.avg("close").over(trailing(7)).alias("moving_avg_7d"),
        F.avg("close").over(trailing(14)).alias("moving_avg_14d"),
        F.avg("_gain").over(trailing(14)).alias("_avg_gain"),
        F.avg("_loss").over(trailing(14)).alias("_avg_loss"),
    )
    first_day = bars.agg(F.min("date")).scalar()
    loss = F.when(F.col("_avg_loss") == 0, F.lit(1.0)).otherwise(F.col("_avg_loss"))
    rsi = clamp(100 - 100 / (1 + F.col("_avg_gain") / loss), 0.0, 100.0)
    cutoff = F.date_add(first_day, warmup_days)
    return (x.withColumn("rsi_14d", F.when(F.col("date") >= cutoff, rsi))
            .drop("_chg", "_gain", "_loss", "_avg_gain", "_avg_loss"))


def daily_returns(bars: DataFrame) -> DataFrame:
    """``symbol, date, daily_price_return`` for de-duplicated bars."""
    prev = F.lag("close").over(series_window())
    return bars.select("symbol", "date",
                       F.when(prev != 0, (F.col("close") - prev) / prev).alias("daily_price_return"))
