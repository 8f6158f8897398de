"""Unusual values of landed files and quote payloads, made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F
from sparkyard.plans.landing import TERMINATION_FIELDS
from sparkyard.sources import quotes
from sparkyard.sources.landed import parse_records


def test_very_long_quoted_field(spark):
    line = F.concat(F.lit('"'), F.repeat(F.lit('a""'), 400_000), F.lit('",2024-01-02'))
    lines = spark.range(2).select(F.lit("f.csv").alias("file_path"), (F.col("id") + 1).alias("line_no"), F.when(
        F.col("id") == 0, "INDIVIDUAL_ID,ACCT_SUSPD_DATE").otherwise(line).alias("line"))
    assert [r._reason is not None for r in parse_records(lines, TERMINATION_FIELDS).collect()] == [True]


def test_numbers_of_quotes(spark):
    volumes = {"1234.0": 1234, "1.2E3": 1200, "NaN": None, "": None, "12": 12, "x": None}
    days = {f"2024-01-{i + 1:02}": {"4. close": "NaN" if i else "1.5", "5. volume": v} for i, v in enumerate(volumes)}
    payload = json.dumps({quotes.SERIES_KEY: days})
    df = spark.createDataFrame([("A", dt.datetime(2024, 2, 1), payload)], "symbol string, fetched_at timestamp_ntz, payload string")
    rows = quotes.quote_bars(df).orderBy("date").collect()
    assert [r.volume for r in rows] == list(volumes.values())
    assert [r.close for r in rows] == [1.5, None, None, None, None, None]
