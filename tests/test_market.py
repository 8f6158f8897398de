import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from sparkyard.operators import forecast as fc
from sparkyard.operators.indicators import series_bars, with_analytics, with_indicators
from sparkyard.plans import market
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (market.stock_trend, market.STOCK_TREND_SQL, False),
    (market.stock_rsi, market.STOCK_RSI_SQL, False),
    (market.stock_indicators_complete, market.STOCK_INDICATORS_COMPLETE_SQL, True),
    (market.stock_indicators_refresh, market.STOCK_INDICATORS_REFRESH_SQL, False),
    (market.market_trend_breadth, market.MARKET_TREND_BREADTH_SQL, False),
    (market.stock_input_build, market.STOCK_INPUT_BUILD_SQL, False),
    (market.latest_n, market.LATEST_N_SQL, False),
    (market.price_bar_quality, market.PRICE_BAR_QUALITY_SQL, False),
    (market.price_history, market.PRICE_HISTORY_SQL, False),
    (market.market_prices_load, market.MARKET_PRICES_LOAD_SQL, False),
    (market.check_idempotent, market.CHECK_IDEMPOTENT_SQL, False),
    (market.forecast_fit, market.FORECAST_FIT_SQL, False),
    (market.forecast_predict, market.FORECAST_PREDICT_SQL, False),
    (market.forecast_metrics, market.FORECAST_METRICS_SQL, False),
    (market.market_forecast_daily, market.MARKET_FORECAST_DAILY_SQL, False),
    (market.market_analytics_build, market.MARKET_ANALYTICS_BUILD_SQL, False),
    (market.check_accepted_values, market.CHECK_ACCEPTED_VALUES_SQL, False),
    (market.quotes_from_json, market.QUOTES_FROM_JSON_SQL, False),
    (market.quote_payload_load, market.QUOTE_PAYLOAD_LOAD_SQL, False),
    (market.quote_bars_merge, market.QUOTE_BARS_MERGE_SQL, False),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, query, sql, ordered):
    assert_same_rows(query(spark, data_dir(sf)), sql, data_dir(sf), ordered=ordered)


CLOSES = [10.0, 11.0, 13.0, 12.0, 12.0, 15.0]


@pytest.fixture
def six_bars(spark):
    start = dt.date(2024, 1, 1)
    rows = [("T", start + dt.timedelta(days=i), c) for i, c in enumerate(CLOSES)]
    # a copy of one bar and a bar without close: both must be ignored
    rows += [("T", start + dt.timedelta(days=2), 13.0), ("T", start + dt.timedelta(days=9), None)]
    return spark.createDataFrame(rows, "symbol string, date date, close double")


def test_bar_quality_golden_case(spark, six_bars):
    other = spark.createDataFrame([("U", dt.date(2024, 1, 8), 0.0)], six_bars.schema)
    got = market.build_bar_quality(six_bars.unionByName(other), min_flat=2).orderBy("symbol").collect()
    assert [tuple(r) for r in got] == [("T", 7, 1, 1, 0, 1, 1), ("U", 1, 0, 0, 1, 0, 0)]


def test_forecasts_of_chosen_symbols(spark):
    d = data_dir("sf0.001")
    symbols = [r.symbol for r in spark.read.parquet(d + "/price_bars.parquet").select("symbol").distinct().orderBy("symbol").limit(2).collect()]
    got = market.market_forecast_daily(spark, d, symbols=symbols)
    everything = market.market_forecast_daily(spark, d).where(F.col("symbol").isin(symbols))
    assert got.count() > 0 and got.exceptAll(everything).count() == everything.exceptAll(got).count() == 0


def test_indicator_golden_case(six_bars):
    got = with_indicators(series_bars(six_bars)).orderBy("date").collect()
    assert [r.trend for r in got] == ["sideways"] * 5 + ["uptrend"]
    assert [round(r.rsi, 4) for r in got] == [100, 100, 100, 75, 75, 85.7143]
    assert [None if r.daily_price_return is None else round(r.daily_price_return, 4) for r in got] == \
        [None, 0.1, 0.1818, -0.0769, 0.0, 0.25]
    assert [round(r.ma_20, 4) for r in got][-1] == 12.1667


def test_guarded_rsi_golden_case(six_bars):
    got = with_analytics(series_bars(six_bars), warmup_days=0).orderBy("date").collect()
    assert [round(r.rsi_14d, 4) for r in got] == [0, 33.3333, 50, 75, 75, 85.7143]


def test_forecast_golden_case(six_bars):
    params, skipped = fc.fit_drift(series_bars(six_bars))
    p = params.collect()[0]
    assert p.drift == 1 and round(p.sigma, 4) == 1.5811 and skipped.count() == 0
    steps = fc.predict_drift(params).orderBy("ts").collect()
    assert steps[0].forecast == 16 and round(steps[0].upper_bound - 16, 4) == 3.3948
    assert steps[6].forecast == 22 and round(steps[6].upper_bound - 22, 4) == 12.702
    assert all(s.lower_bound <= s.forecast <= s.upper_bound for s in steps)


def test_short_series_skipped(spark):
    df = spark.createDataFrame([("A", dt.date(2024, 1, 1), 1.0), ("A", dt.date(2024, 1, 2), 2.0),
                                ("B", dt.date(2024, 1, 1), 1.0), ("B", dt.date(2024, 1, 2), 2.0),
                                ("B", dt.date(2024, 1, 3), 4.0)], "symbol string, date date, close double")
    params, skipped = fc.fit_drift(series_bars(df))
    assert [r.symbol for r in params.collect()] == ["B"]
    assert [(r.symbol, r.n_closes) for r in skipped.collect()] == [("A", 2)]


def test_weekday_steps(spark):
    params = spark.createDataFrame([("A", 5, dt.date(2024, 1, 5), 10.0, 0.0, 0.0)],
                                   "symbol string, n_obs long, last_date date, last_close double, "
                                   "drift double, sigma double")
    days = [r.ts.date() for r in fc.predict_drift(params, 3, weekdays_only=True).orderBy("ts").collect()]
    assert days == [dt.date(2024, 1, 8), dt.date(2024, 1, 9), dt.date(2024, 1, 10)]


def test_one_exchange_for_all_windows(spark):
    # one exchange drops copies (combined map-side), one serves every window
    df = market.build_indicators(spark.read.parquet(data_dir("sf0.01") + "/price_bars.parquet"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange hashpartitioning") == 2, text
    assert len(re.findall(r"Exchange hashpartitioning\(symbol#\d+, \d+\)", text)) == 1, text


def test_quote_quarantine(spark):
    # made-up payloads for the test: one good, a rate-limit note and truncated text
    good = '{"Time Series (Daily)": {"2024-01-02": {"1. open": "1", "2. high": "2", "3. low": "0.5", ' \
           '"4. close": "1.5", "5. volume": ""}}}'
    df = spark.createDataFrame([("A", dt.datetime(2024, 1, 3), good), ("A", dt.datetime(2024, 1, 4), '{"Note": "x"}'),
                                ("B", dt.datetime(2024, 1, 4), '{"Time Series (Daily)": {"2024')],
                               "symbol string, fetched_at timestamp_ntz, payload string")
    from sparkyard.sources import quotes
    bars = quotes.quote_bars(df).collect()
    assert len(bars) == 1 and bars[0].volume is None and bars[0].close == 1.5
    reasons = sorted(r.reason for r in quotes.quarantined_payloads(df).collect())
    assert reasons == ["invalid json", "note"]


def test_prices_load_is_idempotent(spark):
    rows = market.check_idempotent(spark, data_dir("sf0.01")).collect()
    assert rows and all(r.unchanged for r in rows)
    got = market.market_prices_load(spark, data_dir("sf0.01"))
    lo, hi = got.agg(F.min("date"), F.max("date")).first()
    assert lo >= dt.date(2024, 7, 5) and hi < dt.date(2025, 1, 1)


def test_return_quantiles_within_rank_bound(spark):
    d = data_dir("sf0.01")
    _, rows = duckdb_rows(
        "WITH b AS (SELECT DISTINCT * FROM price_bars WHERE close IS NOT NULL), "
        "r AS (SELECT symbol, CASE WHEN lag(close) OVER w <> 0 THEN (close - lag(close) OVER w) / lag(close) OVER w END AS x "
        "FROM b WINDOW w AS (PARTITION BY symbol ORDER BY date)) "
        "SELECT symbol, list(x ORDER BY x) FROM r WHERE x IS NOT NULL GROUP BY symbol", d)
    returns = dict(rows)
    got = market.approx_return_quantiles(spark, d).collect()
    assert {r.symbol for r in got} == set(returns)
    for r in got:
        xs = returns[r.symbol]
        n = len(xs)
        assert r.n_returns == n
        for q, v in ((0.01, r.p01), (0.5, r.p50), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if abs(x - v) <= 1e-12 * max(1.0, abs(x))]
            assert ranks, (r.symbol, q, v)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1, (r.symbol, q)
