"""Market data jobs: price loads, quote ingest, indicators, forecasts and the
checks around them.

Raw tables: ``price_bars`` (symbol, date, open, high, low, close, volume;
rows equal in (symbol, date) are copies) and ``quote_payloads`` (symbol,
fetched_at, payload). ``*_SQL`` constants state results in DuckDB SQL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkyard.functions.columns import strip_quotes, symbol_date_key
from sparkyard.operators import forecast as fc
from sparkyard.operators import quality
from sparkyard.operators.indicators import daily_returns, series_bars, with_analytics, with_indicators
from sparkyard.session import checkpointed
from sparkyard.sinks.buckets import deal_rows, merge_rows, replace_keys
from sparkyard.sinks.history import record_run
from sparkyard.sinks.store import TableStore
from sparkyard.sources import quotes
from sparkyard.sources.tables import read_table

PRICE_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume"]
INDICATOR_COLUMNS = ["symbol_date_key", "symbol", "close", "ma_5", "ma_20", "trend",
                     "avg_gain", "avg_loss", "rsi", "daily_price_return"]
DEFAULT_AS_OF = dt.date(2025, 1, 1)
DEFAULT_TRAIN_END = dt.date(2024, 12, 20)


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_bars").select(*PRICE_COLUMNS)


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


# ---------------------------------------------------------------- indicators
def build_indicators(price_bars: DataFrame) -> DataFrame:
    """Per-bar indicators of distinct non-NULL-close bars (see
    :func:`with_indicators`), with ``date`` kept for joins and snapshots."""
    return with_indicators(series_bars(price_bars))


def stock_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """5- and 20-bar moving averages and the trend label comparing them."""
    ind = build_indicators(_bars(spark, data_dir))
    return (ind.where(F.col("ma_5").isNotNull() & F.col("ma_20").isNotNull())
            .select("symbol_date_key", "symbol", "close", "ma_5", "ma_20", "trend"))


def stock_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain 14-bar RSI with simple means of gains and losses."""
    return build_indicators(_bars(spark, data_dir)).select(
        "symbol_date_key", "symbol", "close", "avg_gain", "avg_loss", "rsi")


def stock_indicators_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join form: only bars present in the return, moving-average,
    trend and RSI models, ordered by date then symbol. All four come from one
    window pass, so the join is a filter on the trend model's NULL rule."""
    ind = build_indicators(_bars(spark, data_dir))
    return (ind.where(F.col("ma_5").isNotNull() & F.col("ma_20").isNotNull())
            .select("date", "symbol", "close", "daily_price_return", "ma_5", "ma_20", "trend",
                    "avg_gain", "avg_loss", "rsi")
            .orderBy("date", "symbol"))


def market_trend_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trading date, how many symbols are in an uptrend, downtrend or sideways."""
    ind = build_indicators(_bars(spark, data_dir))
    return (ind.groupBy("date").agg(
        F.count_if(F.col("trend") == "uptrend").alias("uptrend"),
        F.count_if(F.col("trend") == "downtrend").alias("downtrend"),
        F.count_if(F.col("trend") == "sideways").alias("sideways"))
        .withColumn("symbols", F.col("uptrend") + F.col("downtrend") + F.col("sideways")))


def approx_return_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of each symbol's daily
    returns; the sketch's rank error is 1/accuracy of the series length."""
    r = daily_returns(series_bars(_bars(spark, data_dir))).where(F.col("daily_price_return").isNotNull())
    q = F.percentile_approx("daily_price_return", [0.01, 0.5, 0.99], accuracy)
    return (r.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_returns"), q.alias("_q"))
            .select("symbol", "n_returns", F.col("_q")[0].alias("p01"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p99")))


# ---------------------------------------------------------------- keyed input
def build_stock_input(price_bars: DataFrame) -> DataFrame:
    """Distinct bars keyed by ``symbol_date_key``; NULL values kept."""
    return price_bars.distinct().select(
        symbol_date_key().alias("symbol_date_key"), "date", "symbol",
        "open", "high", "low", "close", "volume")


def replace_relational_copy(df: DataFrame, store: TableStore, table: str,
                            jdbc_url: str | None = None, jdbc_properties: dict | None = None) -> None:
    """Replace a relational copy of ``df`` as a whole.

    With a JDBC url Spark empties the table first and commits per partition, so
    a failed write doesn't leave the old copy; without one the copy is a stored
    table, replaced all or nothing.
    """
    if jdbc_url:
        df.write.jdbc(jdbc_url, table, mode="overwrite", properties=jdbc_properties or {})
    else:
        store.replace(table, df)


def check_key(df: DataFrame, key: str) -> None:
    """Raise unless ``key`` is never NULL and never repeated."""
    quality.require(quality.check_not_null(df, key), f"not_null_{key}")
    quality.require(quality.check_unique(df, key), f"unique_{key}")


def stock_input_build(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                      jdbc_url: str | None = None) -> DataFrame:
    """Build the keyed daily price input, test its key and replace its copy."""
    store = store or TableStore.fresh(spark, "market")
    stored = store.replace("stock_input", build_stock_input(_bars(spark, data_dir)))
    check_key(stored, "symbol_date_key")
    replace_relational_copy(stored, store, "stock_input_relational", jdbc_url)
    return stored


def stock_indicators_refresh(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                             jdbc_url: str | None = None) -> DataFrame:
    """Keyed input, its relational copy and key tests, then the indicators
    table computed from the stored input."""
    store = store or TableStore.fresh(spark, "market")
    stored = stock_input_build(spark, data_dir, store, jdbc_url)
    ind = build_indicators(stored.select(*PRICE_COLUMNS)).select(*INDICATOR_COLUMNS)
    return store.replace("stock_indicators", ind)


# ---------------------------------------------------------------- loads
def build_price_history(price_bars: DataFrame, symbols: Sequence[str] | None = None,
                        days: int = 180, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct bars of the listed symbols with ``as_of - days <= date < as_of``.
    Both predicates reach the Parquet scan; copies combine map-side."""
    as_of = _as_date(as_of)
    rows = price_bars.where((F.col("date") >= F.lit(as_of - dt.timedelta(days=days)))
                            & (F.col("date") < F.lit(as_of)))
    if symbols is not None:
        rows = rows.where(F.col("symbol").isin(list(symbols)))
    return series_bars(rows, require_close=False)


def price_history(spark: SparkSession, data_dir: str, symbols: Sequence[str] | None = None,
                  days: int = 180, as_of=DEFAULT_AS_OF) -> DataFrame:
    return build_price_history(_bars(spark, data_dir), symbols, days, as_of)


def latest_n(spark: SparkSession, data_dir: str, n: int = 90) -> DataFrame:
    """Newest ``n`` distinct bars of every symbol: copies combine map-side,
    then ``row_number`` per symbol is planned as a per-partition group limit."""
    w = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    bars = series_bars(_bars(spark, data_dir), require_close=False)
    return bars.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).select(*PRICE_COLUMNS)


def ensure_price_table(store: TableStore, price_bars: DataFrame) -> None:
    """The stored price table starts as the distinct raw bars, in buckets by symbol."""
    if not store.exists("price_bars"):
        deal_rows(store, "price_bars", price_bars.distinct(), "symbol")


def market_prices_load(spark: SparkSession, data_dir: str, symbols: Sequence[str] | None = None,
                       days: int = 180, as_of=DEFAULT_AS_OF, store: TableStore | None = None) -> DataFrame:
    """Daily load: in the stored price table, the rows of the listed symbols (default:
    all of ``price_bars``) are replaced with their trailing-window bars, all or nothing.
    Only buckets of listed symbols are rewritten."""
    store = store or TableStore.fresh(spark, "market")
    bars = _bars(spark, data_dir)
    ensure_price_table(store, bars)
    source = build_price_history(bars, symbols, days, as_of)
    listed = bars.select("symbol").distinct() if symbols is None else list(symbols)
    return replace_keys(store, "price_bars", source.select(*PRICE_COLUMNS), "symbol", listed)


def check_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load twice (the second on the first's result) and compare
    per-symbol row counts."""
    store = TableStore.fresh(spark, "market-rerun")
    first = market_prices_load(spark, data_dir, store=store)
    second = market_prices_load(spark, data_dir, store=store)
    return quality.row_count_comparison(first, second, "symbol")


# ---------------------------------------------------------------- quotes
def quotes_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payload's daily series as typed bars (repeated payloads repeat)."""
    return quotes.quote_bars(read_table(spark, data_dir, "quote_payloads"))


def build_quote_load(payloads: DataFrame) -> DataFrame:
    """Payloads to one bar per (symbol, date); missing values are 0."""
    return quotes.latest_bars(quotes.quote_bars(payloads, fill_missing=0))


def load_quotes(store: TableStore, payloads: DataFrame) -> DataFrame:
    """Store the parsed ``quote_bars`` and, in ``quote_quarantine``, payloads without bars."""
    store.replace("quote_quarantine", quotes.quarantined_payloads(payloads).distinct())
    return store.replace("quote_bars", build_quote_load(payloads))


def quote_payload_load(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Parse payloads, keep the newest fetch of each bar, quarantine payloads
    without bars and replace the loaded symbols' rows in the price table."""
    store = store or TableStore.fresh(spark, "market")
    bars = load_quotes(store, read_table(spark, data_dir, "quote_payloads"))
    ensure_price_table(store, _bars(spark, data_dir))
    replace_keys(store, "price_bars", bars.select(*PRICE_COLUMNS), "symbol")
    return bars


def quote_bars_merge(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Upsert parsed quote bars into the stored price table on (symbol, date)."""
    store = store or TableStore.fresh(spark, "market")
    ensure_price_table(store, _bars(spark, data_dir))
    source = build_quote_load(read_table(spark, data_dir, "quote_payloads"))
    return merge_rows(store, "price_bars", source.select(*PRICE_COLUMNS), ["symbol", "date"])


# ---------------------------------------------------------------- forecasts
def forecast_fit(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Drift parameters of every series long enough to fit; series that are
    too short are stored as a report with their number of closes."""
    store = store or TableStore.fresh(spark, "market")
    params, skipped = fc.fit_drift(series_bars(_bars(spark, data_dir)))
    store.replace("forecast_skipped", skipped)
    return store.replace("forecast_params", params)


def forecast_predict(spark: SparkSession, data_dir: str, horizon: int = 7, z: float = fc.Z95,
                     weekdays_only: bool = False) -> DataFrame:
    params, _ = fc.fit_drift(series_bars(_bars(spark, data_dir)))
    return fc.predict_drift(params, horizon, z, weekdays_only)


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.backtest_drift(series_bars(_bars(spark, data_dir)))


def build_market_data(bars: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Actuals (forecast columns NULL) stacked on forecasts (actual NULL);
    series names lose any double quotes on the way back to symbols."""
    actual = bars.select("symbol", "date", F.col("close").alias("actual"),
                         F.lit(None).cast("double").alias("forecast"),
                         F.lit(None).cast("double").alias("lower_bound"),
                         F.lit(None).cast("double").alias("upper_bound"))
    predicted = forecasts.select(strip_quotes("series").alias("symbol"), F.to_date("ts").alias("date"),
                                 F.lit(None).cast("double").alias("actual"),
                                 "forecast", "lower_bound", "upper_bound")
    return actual.unionByName(predicted)


def run_forecast(store: TableStore, bars: DataFrame, horizon: int = 7, z: float = fc.Z95) -> DataFrame:
    """Fit, predict, report skipped series and stack ``market_data``; every
    output is stored. Returns the stored forecast table."""
    params, skipped = fc.fit_drift(bars)
    params = store.replace("forecast_params", params)
    store.replace("forecast_skipped", skipped)
    return store.replace("forecast", fc.predict_drift(params, horizon, z))


def market_forecast_daily(spark: SparkSession, data_dir: str, horizon: int = 7,
                          store: TableStore | None = None, symbols: Sequence[str] | None = None) -> DataFrame:
    """Closes and forecasts of ``symbols`` (default: all), stacked and stored."""
    store = store or TableStore.fresh(spark, "market")
    prices = _bars(spark, data_dir)
    bars = series_bars(prices if symbols is None else prices.where(F.col("symbol").isin(*symbols)))
    forecasts = run_forecast(store, bars, horizon)
    return store.replace("market_data", build_market_data(bars, forecasts))


def market_quotes_refresh(spark: SparkSession, data_dir: str, symbols: Sequence[str] | None = None,
                          store: TableStore | None = None) -> DataFrame:
    """Daily run: merge new quotes into the price table, then forecast the chosen
    ``symbols`` (default: those with a new quote) from their whole history and store
    their closes and forecasts as ``market_data``, in order of symbol and date.

    Series too short to forecast are listed in ``forecast_skipped``.
    """
    store = store or TableStore.fresh(spark, "market")
    quoted = load_quotes(store, read_table(spark, data_dir, "quote_payloads"))
    ensure_price_table(store, _bars(spark, data_dir))
    prices = merge_rows(store, "price_bars", quoted.select(*PRICE_COLUMNS), ["symbol", "date"])
    chosen = prices.join(quoted.select("symbol").distinct(), "symbol", "left_semi") if symbols is None else \
        prices.where(F.col("symbol").isin(list(symbols)))
    bars = checkpointed(series_bars(chosen))
    return store.replace("market_data", build_market_data(bars, run_forecast(store, bars))).orderBy("symbol", "date")


def build_market_analytics(bars: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Analytics per bar with any forecast made earlier for the same date."""
    a = with_analytics(bars).select("symbol", "date", "close", "moving_avg_7d", "moving_avg_14d", "rsi_14d")
    f = forecasts.select(F.col("series").alias("symbol"), F.to_date("ts").alias("date"),
                         "forecast", "lower_bound", "upper_bound")
    return a.join(f, ["symbol", "date"], "left")


def market_analytics(store: TableStore, price_bars: DataFrame, train_end=DEFAULT_TRAIN_END) -> DataFrame:
    bars = series_bars(price_bars)
    train = bars.where(F.col("date") <= F.lit(_as_date(train_end)))
    forecasts = run_forecast(store, train)
    table = store.replace("stock_analytics", build_market_analytics(bars, forecasts))
    for col in ("symbol", "date", "close"):
        quality.require(quality.check_not_null(table, col), f"not_null_stock_analytics_{col}")
    store.replace("rsi_out_of_range", rsi_range_failures(table))
    return table


def rsi_range_failures(analytics: DataFrame) -> DataFrame:
    return quality.check_accepted_values(analytics, "rsi_14d", [0.0, 100.0],
                                         where="rsi_14d < 0 OR rsi_14d > 100")


def market_analytics_build(spark: SparkSession, data_dir: str, train_end=DEFAULT_TRAIN_END,
                           store: TableStore | None = None) -> DataFrame:
    """7- and 14-bar averages, guarded RSI and earlier forecasts for each bar,
    stored and tested (not-null keys, RSI range)."""
    store = store or TableStore.fresh(spark, "market")
    return market_analytics(store, _bars(spark, data_dir), train_end)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guarded RSI values outside 0..100 with counts, stored as a table."""
    store = TableStore.fresh(spark, "market")
    return store.replace("rsi_out_of_range", rsi_range_failures(with_analytics(series_bars(_bars(spark, data_dir)))))


# ---------------------------------------------------------------- data quality
def build_bar_quality(prices: DataFrame, min_flat: int = 14) -> DataFrame:
    """One row per symbol: distinct ``bars``, ``copies`` beyond them, bars with a
    NULL or zero close, ``flat_stretches`` of at least ``min_flat`` equal closes in
    a row (NULL closes left out), and ``missing_days``: days between the symbol's
    first and last bar on which only other symbols have one."""
    bars = checkpointed(prices.groupBy(*prices.columns).agg(F.count("*").alias("_n")))
    counts = bars.groupBy("symbol").agg(
        F.count("*").alias("bars"), F.sum(F.col("_n") - 1).alias("copies"),
        F.count_if(F.col("close").isNull()).alias("null_closes"), F.count_if(F.col("close") == 0).alias("zero_closes"),
        F.min("date").alias("first"), F.max("date").alias("last"), F.count_distinct("date").alias("days"))

    series = Window.partitionBy("symbol").orderBy("date", "close")
    changed = F.when(F.col("close") == F.lag("close").over(series), 0).otherwise(1)
    flat = (bars.where(F.col("close").isNotNull()).withColumn("_changed", changed)
            .withColumn("_stretch", F.sum("_changed").over(series))
            .groupBy("symbol", "_stretch").agg(F.count("*").alias("length"))
            .groupBy("symbol").agg(F.count_if(F.col("length") >= min_flat).alias("flat_stretches")))

    # One row per trading day, however many symbols there are.
    calendar = bars.select("date").distinct().withColumn("place", F.row_number().over(Window.orderBy("date")))
    first, last = (calendar.select(F.col("date").alias(k), F.col("place").alias(f"{k}_place")) for k in ("first", "last"))
    return (counts.join(first, "first").join(last, "last").join(flat, "symbol", "left").select(
        "symbol", "bars", "copies", "null_closes", "zero_closes",
        F.coalesce("flat_stretches", F.lit(0).cast("long")).alias("flat_stretches"),
        (F.col("last_place") - F.col("first_place") + 1 - F.col("days")).alias("missing_days")))


def price_bar_quality(spark: SparkSession, data_dir: str, min_flat: int = 14) -> DataFrame:
    """Data-quality profile of every symbol's price series."""
    return build_bar_quality(read_table(spark, data_dir, "price_bars"), min_flat)


# ---------------------------------------------------------------- history
SNAPSHOT_KEY = ["symbol", "date"]


def snapshot_indicators(store: TableStore, price_bars: DataFrame, as_of, days: int = 90) -> DataFrame:
    """One run of the type-2 indicator history: indicators of the trailing
    ``days`` window before ``as_of``, keyed on (symbol, date) with
    ``updated_at = date``; keys leaving the window close at ``as_of``."""
    window = build_price_history(price_bars, None, days, as_of)
    source = build_indicators(window).select(
        "symbol", "date", "close", "ma_5", "ma_20", "trend", "avg_gain", "avg_loss", "rsi",
        "daily_price_return")
    return record_run(store, "indicator_snapshot", source, SNAPSHOT_KEY, "date",
                      dt.datetime.combine(_as_date(as_of), dt.time()),
                      valid_from=F.col("date").cast("timestamp_ntz"))


# ---------------------------------------------------------------- oracle SQL (DuckDB)
_BARS_SQL = "(SELECT DISTINCT * FROM price_bars WHERE close IS NOT NULL)"

INDICATORS_SQL = f"""
WITH b AS {_BARS_SQL},
c AS (SELECT *, lag(close) OVER w AS prev, close - lag(close) OVER w AS chg
      FROM b WINDOW w AS (PARTITION BY symbol ORDER BY date)),
g AS (SELECT *, CASE WHEN chg > 0 THEN chg ELSE 0 END AS gain,
             CASE WHEN chg < 0 THEN -chg ELSE 0 END AS loss FROM c),
m AS (SELECT *,
        avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS ma_5,
        avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma_20,
        avg(gain) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS avg_gain,
        avg(loss) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS avg_loss
      FROM g)
SELECT symbol || '_' || strftime(date, '%Y-%m-%d') AS symbol_date_key, symbol, date, close, ma_5, ma_20,
       CASE WHEN abs(ma_5 - ma_20) <= 1e-9 * greatest(abs(ma_5), abs(ma_20)) THEN 'sideways'
            WHEN ma_5 > ma_20 THEN 'uptrend' ELSE 'downtrend' END AS trend,
       avg_gain, avg_loss,
       CASE WHEN avg_loss = 0 THEN 100 ELSE 100 - 100 / (1 + avg_gain / avg_loss) END AS rsi,
       CASE WHEN prev <> 0 THEN chg / prev END AS daily_price_return
FROM m
"""

STOCK_TREND_SQL = f"SELECT symbol_date_key, symbol, close, ma_5, ma_20, trend FROM ({INDICATORS_SQL}) i"
STOCK_RSI_SQL = f"SELECT symbol_date_key, symbol, close, avg_gain, avg_loss, rsi FROM ({INDICATORS_SQL}) i"
STOCK_INDICATORS_REFRESH_SQL = f"SELECT {', '.join(INDICATOR_COLUMNS)} FROM ({INDICATORS_SQL}) i"
STOCK_INDICATORS_COMPLETE_SQL = f"""
SELECT date, symbol, close, daily_price_return, ma_5, ma_20, trend, avg_gain, avg_loss, rsi
FROM ({INDICATORS_SQL}) i ORDER BY date, symbol
"""
MARKET_TREND_BREADTH_SQL = f"""
SELECT date, count(*) FILTER (WHERE trend = 'uptrend') AS uptrend,
       count(*) FILTER (WHERE trend = 'downtrend') AS downtrend,
       count(*) FILTER (WHERE trend = 'sideways') AS sideways, count(*) AS symbols
FROM ({INDICATORS_SQL}) i GROUP BY date
"""

STOCK_INPUT_BUILD_SQL = """
SELECT symbol || '_' || strftime(date, '%Y-%m-%d') AS symbol_date_key, date, symbol,
       open, high, low, close, volume
FROM (SELECT DISTINCT * FROM price_bars) b
"""

LATEST_N_SQL = """
SELECT symbol, date, open, high, low, close, volume FROM (SELECT DISTINCT * FROM price_bars) b
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) <= 90
"""

PRICE_HISTORY_SQL = """
SELECT DISTINCT * FROM price_bars
WHERE date >= DATE '2025-01-01' - INTERVAL 180 DAY AND date < DATE '2025-01-01'
"""

MARKET_PRICES_LOAD_SQL = PRICE_HISTORY_SQL

CHECK_IDEMPOTENT_SQL = f"""
WITH t AS ({PRICE_HISTORY_SQL}), c AS (SELECT symbol, count(*) AS n FROM t GROUP BY symbol)
SELECT symbol, n AS rows_first, n AS rows_second, true AS unchanged FROM c
"""

_SERIES_SQL = f"""
(SELECT *, close - lag(close) OVER (PARTITION BY symbol ORDER BY date) AS chg,
        row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn,
        count(*) OVER (PARTITION BY symbol) AS n FROM {_BARS_SQL} b)
"""

FORECAST_FIT_SQL = f"""
SELECT symbol, count(*) AS n_obs, min(date) AS first_date, max(date) AS last_date,
       arg_max(close, date) AS last_close,
       (arg_max(close, date) - arg_min(close, date)) / (count(*) - 1) AS drift,
       stddev_samp(chg) AS sigma
FROM {_SERIES_SQL} s GROUP BY symbol HAVING count(*) >= 3
"""

FORECAST_PREDICT_SQL = f"""
SELECT symbol AS series, CAST(last_date + CAST(h AS INTEGER) AS TIMESTAMP) AS ts,
       last_close + h * drift AS forecast,
       last_close + h * drift - 1.959964 * sigma * sqrt(h * (1 + h / (n_obs - 1))) AS lower_bound,
       last_close + h * drift + 1.959964 * sigma * sqrt(h * (1 + h / (n_obs - 1))) AS upper_bound
FROM ({FORECAST_FIT_SQL}) p, range(1, 8) AS r(h)
"""

FORECAST_METRICS_SQL = f"""
WITH s AS (SELECT * FROM {_SERIES_SQL} x WHERE n >= 10),
fit AS (SELECT symbol, n - 7 AS t,
               arg_min(close, rn) AS y1,
               max(CASE WHEN rn = n - 7 THEN close END) AS yt,
               stddev_samp(CASE WHEN rn <= n - 7 THEN chg END) AS sigma
        FROM s GROUP BY symbol, n),
h AS (SELECT s.symbol, s.close, s.rn - f.t AS h, f.yt + (s.rn - f.t) * (f.yt - f.y1) / (f.t - 1) AS fc,
             1.959964 * f.sigma * sqrt((s.rn - f.t) * (1 + (s.rn - f.t) / (f.t - 1))) AS half
      FROM s JOIN fit f USING (symbol) WHERE s.rn > f.t)
SELECT symbol, avg(abs(close - fc)) AS mae, sqrt(avg((close - fc) * (close - fc))) AS rmse,
       avg(CASE WHEN close <> 0 THEN abs(close - fc) / abs(close) END) AS mape,
       avg(CASE WHEN close >= fc - half AND close <= fc + half THEN 1.0 ELSE 0.0 END) AS coverage
FROM h GROUP BY symbol
"""

MARKET_FORECAST_DAILY_SQL = f"""
SELECT symbol, date, close AS actual, NULL::DOUBLE AS forecast, NULL::DOUBLE AS lower_bound,
       NULL::DOUBLE AS upper_bound FROM {_BARS_SQL} b
UNION ALL
SELECT series, CAST(ts AS DATE), NULL, forecast, lower_bound, upper_bound FROM ({FORECAST_PREDICT_SQL}) f
"""

_TRAIN_SERIES_SQL = f"""
(SELECT *, close - lag(close) OVER (PARTITION BY symbol ORDER BY date) AS chg
 FROM {_BARS_SQL} b WHERE date <= DATE '2024-12-20')
"""

MARKET_ANALYTICS_BUILD_SQL = f"""
WITH c AS (SELECT *, close - lag(close) OVER (PARTITION BY symbol ORDER BY date) AS chg FROM {_BARS_SQL} b),
g AS (SELECT *, CASE WHEN chg > 0 THEN chg ELSE 0 END AS gain, CASE WHEN chg < 0 THEN -chg ELSE 0 END AS loss FROM c),
m AS (SELECT *,
        avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_7d,
        avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS moving_avg_14d,
        avg(gain) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS ag,
        avg(loss) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS al
      FROM g),
fit AS (SELECT symbol, count(*) AS n_obs, max(date) AS last_date, arg_max(close, date) AS last_close,
               (arg_max(close, date) - arg_min(close, date)) / (count(*) - 1) AS drift, stddev_samp(chg) AS sigma
        FROM {_TRAIN_SERIES_SQL} t GROUP BY symbol HAVING count(*) >= 3),
f AS (SELECT symbol, last_date + CAST(h AS INTEGER) AS date, last_close + h * drift AS forecast,
             1.959964 * sigma * sqrt(h * (1 + h / (n_obs - 1))) AS half FROM fit, range(1, 8) AS r(h))
SELECT m.symbol, m.date, m.close, moving_avg_7d, moving_avg_14d,
       CASE WHEN m.date >= (SELECT min(date) FROM {_BARS_SQL} x) + INTERVAL 14 DAY
            THEN least(100, greatest(0, 100 - 100 / (1 + ag / CASE WHEN al = 0 THEN 1 ELSE al END))) END AS rsi_14d,
       f.forecast, f.forecast - f.half AS lower_bound, f.forecast + f.half AS upper_bound
FROM m LEFT JOIN f ON m.symbol = f.symbol AND m.date = f.date
"""

CHECK_ACCEPTED_VALUES_SQL = f"""
SELECT rsi_14d, count(*) AS n_records FROM ({MARKET_ANALYTICS_BUILD_SQL}) a
WHERE (rsi_14d < 0 OR rsi_14d > 100) AND rsi_14d NOT IN (0, 100) GROUP BY rsi_14d
"""

_QUOTE_ENTRIES_SQL = """
(SELECT q.symbol, q.fetched_at, k,
        json_extract(q.payload, '$."Time Series (Daily)"') -> k AS bar
 FROM quote_payloads q,
      unnest(json_keys(json_extract(q.payload, '$."Time Series (Daily)"'))) AS t(k)
 WHERE json_valid(q.payload) AND json_type(json_extract(q.payload, '$."Time Series (Daily)"')) = 'OBJECT')
"""

QUOTES_FROM_JSON_SQL = f"""
SELECT symbol, fetched_at, TRY_CAST(k AS DATE) AS date,
       TRY_CAST(bar ->> '1. open' AS DOUBLE) AS open, TRY_CAST(bar ->> '2. high' AS DOUBLE) AS high,
       TRY_CAST(bar ->> '3. low' AS DOUBLE) AS low, TRY_CAST(bar ->> '4. close' AS DOUBLE) AS close,
       TRY_CAST(bar ->> '5. volume' AS BIGINT) AS volume
FROM {_QUOTE_ENTRIES_SQL} e
"""

QUOTE_PAYLOAD_LOAD_SQL = f"""
WITH e AS (
  SELECT symbol, fetched_at, TRY_CAST(k AS DATE) AS date,
         coalesce(TRY_CAST(bar ->> '1. open' AS DOUBLE), 0) AS open,
         coalesce(TRY_CAST(bar ->> '2. high' AS DOUBLE), 0) AS high,
         coalesce(TRY_CAST(bar ->> '3. low' AS DOUBLE), 0) AS low,
         coalesce(TRY_CAST(bar ->> '4. close' AS DOUBLE), 0) AS close,
         coalesce(TRY_CAST(bar ->> '5. volume' AS BIGINT), 0) AS volume
  FROM {_QUOTE_ENTRIES_SQL.replace('FROM quote_payloads q', 'FROM (SELECT DISTINCT * FROM quote_payloads) q')} x)
SELECT symbol, date, open, high, low, close, volume FROM e
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, close DESC) = 1
"""

QUOTE_BARS_MERGE_SQL = f"""
WITH s AS ({QUOTE_PAYLOAD_LOAD_SQL}), t AS (SELECT DISTINCT * FROM price_bars)
SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.symbol = t.symbol AND s.date = t.date)
UNION ALL SELECT * FROM s
"""

MARKET_QUOTES_REFRESH_SQL = f"""
WITH merged AS (SELECT * FROM ({QUOTE_BARS_MERGE_SQL}) m WHERE symbol IN (SELECT symbol FROM ({QUOTE_PAYLOAD_LOAD_SQL}) q))
SELECT * FROM ({MARKET_FORECAST_DAILY_SQL.replace("FROM price_bars", "FROM merged")}) d ORDER BY symbol, date
"""

PRICE_BAR_QUALITY_SQL = """
WITH b AS (SELECT DISTINCT * FROM price_bars),
days AS (SELECT DISTINCT date FROM b),
span AS (SELECT symbol, min(date) AS lo, max(date) AS hi, count(*) AS bars, count(*) FILTER (close IS NULL) AS null_closes,
                count(*) FILTER (close = 0) AS zero_closes FROM b GROUP BY symbol),
numbered AS (SELECT symbol, close, row_number() OVER (PARTITION BY symbol ORDER BY date, close)
                    - row_number() OVER (PARTITION BY symbol, close ORDER BY date) AS stretch
             FROM b WHERE close IS NOT NULL),
flat AS (SELECT symbol FROM numbered GROUP BY symbol, close, stretch HAVING count(*) >= 14)
SELECT symbol, bars, (SELECT count(*) FROM price_bars p WHERE p.symbol = s.symbol) - bars AS copies,
       null_closes, zero_closes, (SELECT count(*) FROM flat f WHERE f.symbol = s.symbol) AS flat_stretches,
       (SELECT count(*) FROM days d WHERE d.date BETWEEN s.lo AND s.hi)
       - (SELECT count(DISTINCT date) FROM b WHERE b.symbol = s.symbol) AS missing_days
FROM span s
"""
