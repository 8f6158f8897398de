"""Plan checks: where Python runs, and how often inputs are scanned."""

import pytest

from sparkyard.plans import churn, landing, market, sessions
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")

JVM_ONLY = [churn.stg_customer, churn.customer_enriched, churn.dim_customer, churn.dim_address,
            churn.churn_rate_by_segment, churn.check_unique, market.stock_trend, market.stock_rsi,
            market.stock_indicators_complete, market.market_trend_breadth, market.approx_return_quantiles,
            market.latest_n, market.price_history, market.quotes_from_json, market.forecast_predict,
            market.forecast_metrics, sessions.session_summary, sessions.session_channel_mix,
            sessions.top_group, sessions.check_primary_key, sessions.check_duplicate_rows,
            sessions.approx_users_per_channel, landing.line_count]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", JVM_ONLY, ids=[q.__name__ for q in JVM_ONLY])
def test_no_python_in_plan(spark, query):
    text = _plan(query(spark, data_dir("sf0.01")))
    assert not [n for n in PYTHON_NODES if n in text]


def test_churn_metrics_scan_each_input_once(spark):
    m = churn.ChurnInputs(spark, data_dir("sf0.01"))
    text = _plan(churn.build_churn_metrics(m.fact_churn(check_key=False)))
    assert text.count("terminations.parquet") == 1
    assert text.count("Expand") + text.count("Generate") >= 1
