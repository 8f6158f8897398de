"""What a price series would have earned and how far it fell: a back-test of the
trend signal and a risk report per symbol.

Both use bars with a close above 0, so that every return is defined. ``*_SQL``
constants state the results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.operators.indicators import series_bars, series_window, with_indicators
from sparkyard.plans.market import INDICATORS_SQL
from sparkyard.session import checkpointed
from sparkyard.sinks.store import TableStore
from sparkyard.sources.tables import read_table


def priced_bars(price_bars: DataFrame) -> DataFrame:
    """One bar per symbol and date, without missing closes and zero ticks."""
    return series_bars(price_bars.where("close > 0").select("symbol", "date", "close"))


def build_trend_backtest(price_bars: DataFrame) -> DataFrame:
    """Growth per symbol from holding it only on bars that follow an uptrend bar
    (``trend_growth``) and from holding it throughout (``hold_growth``), without costs.

    The signal of a bar is the trend of the bar before, so no trade uses the close
    that it is made at.
    """
    bars = with_indicators(priced_bars(price_bars)).select(
        "symbol", "date", "close", (F.col("close") / F.lag("close").over(series_window())).alias("growth"),
        (F.lag("trend").over(series_window()) == "uptrend").alias("held"))
    return bars.groupBy("symbol").agg(
        F.count("*").alias("bars"), F.count_if("held").alias("bars_held"),
        F.coalesce(F.product(F.when(F.col("held"), F.col("growth"))), F.lit(1.0)).alias("trend_growth"),
        (F.max_by("close", "date") / F.min_by("close", "date")).alias("hold_growth"))


def trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_trend_backtest(read_table(spark, data_dir, "price_bars"))


def build_risk_report(store: TableStore, price_bars: DataFrame, min_bars: int = 3) -> DataFrame:
    """Per symbol with at least ``min_bars`` bars: ``volatility`` of its returns, ``beta``
    against the mean return of all symbols, and ``max_drawdown``, the worst fall from
    an earlier close, with its dates (ties: the earlier trough, then the earlier peak).

    The mean return of each date is stored as ``market_returns``.
    """
    # the highest earlier close, at its first date
    highest = F.max(F.struct("close", (-F.unix_date("date")).alias("first"))).over(series_window().rowsBetween(-(1 << 31), -1))
    bars = checkpointed(priced_bars(price_bars).select(
        "symbol", "date", "close", (F.col("close") / F.lag("close").over(series_window()) - 1).alias("change"), highest.alias("peak")))
    market = store.replace("market_returns", bars.where("change is not null").groupBy("date").agg(F.avg("change").alias("market_change")))
    fall = 1 - F.col("close") / F.col("peak.close")
    worst = F.max(F.when(fall > 0, F.struct(fall.alias("fall"), (-F.unix_date("date")).alias("trough"), F.col("peak.first").alias("peak"))))
    spread = F.var_samp(F.when(F.col("change").isNotNull(), F.col("market_change")))
    return (bars.join(market, "date", "left").groupBy("symbol")
            .agg(F.count("*").alias("bars"), F.stddev_samp("change").alias("volatility"),
                 F.when(spread != 0, F.covar_samp("change", "market_change") / spread).alias("beta"), worst.alias("worst"))
            .where(F.col("bars") >= min_bars)
            .select("symbol", "volatility", "beta", F.coalesce("worst.fall", F.lit(0.0)).alias("max_drawdown"),
                    F.date_from_unix_date(-F.col("worst.peak")).alias("peak_date"),
                    F.date_from_unix_date(-F.col("worst.trough")).alias("trough_date")))


def market_risk_report(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    return build_risk_report(store or TableStore.fresh(spark, "market"), read_table(spark, data_dir, "price_bars"))


TREND_BACKTEST_SQL = f"""
WITH i AS ({INDICATORS_SQL.replace("WHERE close IS NOT NULL", "WHERE close > 0")}),
h AS (SELECT symbol, date, close, close / lag(close) OVER w AS growth, lag(trend) OVER w = 'uptrend' AS held
      FROM i WINDOW w AS (PARTITION BY symbol ORDER BY date))
SELECT symbol, count(*) AS bars, count(*) FILTER (held) AS bars_held,
       coalesce(product(growth) FILTER (held), 1) AS trend_growth, arg_max(close, date) / arg_min(close, date) AS hold_growth
FROM h GROUP BY symbol
"""

MARKET_RISK_REPORT_SQL = """
WITH b AS (SELECT DISTINCT symbol, date, close FROM price_bars WHERE close > 0),
r AS (SELECT *, close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS change FROM b),
m AS (SELECT date, avg(change) AS market FROM r GROUP BY date),
s AS (SELECT symbol, stddev_samp(change) AS volatility,
             CASE WHEN var_samp(market) FILTER (change IS NOT NULL) <> 0
                  THEN covar_samp(change, market) / var_samp(market) FILTER (change IS NOT NULL) END AS beta
      FROM r JOIN m USING (date) GROUP BY symbol HAVING count(*) >= 3),
falls AS (SELECT t.symbol, 1 - t.close / p.close AS fall, p.date AS peak_date, t.date AS trough_date
          FROM b t JOIN b p ON t.symbol = p.symbol AND p.date < t.date AND t.close < p.close
          QUALIFY row_number() OVER (PARTITION BY t.symbol ORDER BY 1 - t.close / p.close DESC, t.date, p.date) = 1)
SELECT s.symbol, volatility, beta, coalesce(fall, 0) AS max_drawdown, peak_date, trough_date
FROM s LEFT JOIN falls f ON s.symbol = f.symbol
"""
