import datetime as dt

import pytest

from sparkyard.plans import market, risk
from sparkyard.sinks.store import TableStore
from tests.conftest import data_dir
from tests.oracle import assert_same_rows


def _bars(spark, **series):
    rows = [(s, dt.date(2024, 1, 1) + dt.timedelta(days=i), c) for s, closes in series.items() for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, date date, close double")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [(risk.trend_backtest, risk.TREND_BACKTEST_SQL), (risk.market_risk_report, risk.MARKET_RISK_REPORT_SQL)])
def test_matches_sql(spark, sf, query, sql):
    assert assert_same_rows(query(spark, data_dir(sf)), sql, data_dir(sf)) > 0


def test_backtest_of_flat_and_rising_series(spark):
    found = {r.symbol: r for r in risk.build_trend_backtest(_bars(
        spark, FLAT=[5.0] * 9, UP=[1.0, 2.0, 0.0, 4.0, 8.0, 16.0, 32.0, 64.0], ONE=[3.0], NONE=[None])).collect()}
    assert tuple(found["FLAT"])[1:] == (9, 0, 1.0, 1.0) and tuple(found["ONE"])[1:] == (1, 0, 1.0, 1.0) and "NONE" not in found
    # both averages differ from the sixth bar on, so only the seventh bar is held
    assert tuple(found["UP"])[1:] == (7, 1, 2.0, 64.0)


def test_worst_fall(spark):
    store = TableStore.fresh(spark, "risk")
    found = {r.symbol: r for r in risk.build_risk_report(store, _bars(
        spark, A=[10.0, 12.0, 9.0, 11.0, 6.0], TIE=[8.0, 4.0, 8.0, 4.0, 8.0], UP=[1.0, 2.0, 3.0], SHORT=[2.0, 1.0])).collect()}
    day = lambda n: dt.date(2024, 1, n)
    assert tuple(found["A"])[3:] == (0.5, day(2), day(5)) and tuple(found["TIE"])[3:] == (0.5, day(1), day(2))
    assert tuple(found["UP"])[3:] == (0.0, None, None) and "SHORT" not in found
    assert store.read("market_returns").count() == 4


def test_quotes_refresh(spark):
    d, store = data_dir("sf0.01"), TableStore.fresh(spark, "market")
    first = market.market_quotes_refresh(spark, d, store=store)
    assert assert_same_rows(first, market.MARKET_QUOTES_REFRESH_SQL, d, ordered=True) > 0
    prices, before = store.read("price_bars"), sorted(map(tuple, first.collect()), key=str)
    assert_same_rows(prices, market.QUOTE_BARS_MERGE_SQL, d)
    assert sorted(map(tuple, market.market_quotes_refresh(spark, d, store=store).collect()), key=str) == before
    symbol = before[0][0]
    one = market.market_quotes_refresh(spark, d, [symbol, "no such symbol"], store).collect()
    assert sorted(map(tuple, one), key=str) == [r for r in before if r[0] == symbol]
