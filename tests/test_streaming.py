import datetime as dt

from pyspark.sql import functions as F

from sparkyard.session import fresh_folder
from sparkyard.sinks.store import TableStore
from sparkyard.sources import quotes
from sparkyard.streaming import ingest


def _payload(day: str, close: str) -> str:
    return ('{"Time Series (Daily)": {"%s": {"1. open": "1", "2. high": "2", "3. low": "0.5", '
            '"4. close": "%s", "5. volume": "10"}}}' % (day, close))


def test_quote_stream_compacts_and_survives_restarts(spark):
    # made-up payloads: a later fetch revises a close, a note yields no bars
    rows = [("A", dt.datetime(2024, 12, 2), _payload("2024-12-02", "5")),
            ("A", dt.datetime(2024, 12, 3), _payload("2024-12-02", "6")),
            ("A", dt.datetime(2024, 12, 3), '{"Note": "slow down"}'),
            ("B", dt.datetime(2024, 12, 1), _payload("2024-12-01", "7")),
            ("B", dt.datetime(2024, 12, 4), _payload("2024-12-01", "3"))]
    df = spark.createDataFrame(rows, "symbol string, fetched_at timestamp_ntz, payload string")
    store = TableStore.fresh(spark, "quote-stream-test")
    landing, ckpt = fresh_folder(spark, "landing"), fresh_folder(spark, "ckpt")
    # land newest first, one file per batch, restarting the job each time
    for i in [4, 3, 1, 2, 0]:
        df.where(F.col("fetched_at") == rows[i][1]).where(F.col("payload") == rows[i][2]) \
            .write.mode("append").parquet(landing)
        ingest.run_available(ingest.start_quote_stream(spark, landing, store, ckpt, compact_every=2))
    ingest.run_available(ingest.start_quote_stream(spark, landing, store, ckpt, compact_every=2))
    got = sorted((r.symbol, r.date, r.close) for r in ingest.quote_bars_from_state(store).collect())
    want = sorted((r.symbol, r.date, r.close)
                  for r in quotes.latest_bars(quotes.quote_bars(df, fill_missing=0)).collect())
    assert got == want == [("A", dt.date(2024, 12, 2), 6.0), ("B", dt.date(2024, 12, 1), 3.0)]
    assert [r.reason for r in store.read("quote_quarantine").collect()] == ["note"]


def test_termination_stream_restart_adds_nothing(spark):
    lines = spark.createDataFrame(
        [("landing/termination/1/a.csv", 1, "INDIVIDUAL_ID,ACCT_SUSPD_DATE"),
         ("landing/termination/1/a.csv", 2, "1,2024-01-02"),
         ("landing/termination/1/a.csv", 3, "x,2024-01-02")],
        "file_path string, line_no long, line string")
    store = TableStore.fresh(spark, "termination-stream-test")
    landing, ckpt = fresh_folder(spark, "landing"), fresh_folder(spark, "ckpt")
    lines.write.mode("append").parquet(landing)
    for _ in range(3):
        ingest.run_available(ingest.start_termination_stream(spark, landing, store, ckpt))
    assert [tuple(r) for r in store.read("termination").collect()] == [
        ("landing/termination/1/a.csv", 2, 1, dt.date(2024, 1, 2))]
    assert store.read("termination_rejects").count() == 1


def test_new_checkpoint_on_an_old_store(spark):
    store = TableStore.fresh(spark, "new-checkpoint-test")
    landing = fresh_folder(spark, "landing")
    for i in (1, 2):
        path = f"landing/termination/{i}/a.csv"
        spark.createDataFrame([(path, 1, "INDIVIDUAL_ID,ACCT_SUSPD_DATE"), (path, 2, f"{i},2024-01-02"), (path, 3, "x,2024-01-02")],
                              "file_path string, line_no long, line string").write.mode("append").parquet(landing)
        # each run has a checkpoint of its own and so meets all files again
        ingest.run_available(ingest.start_termination_stream(spark, landing, store, fresh_folder(spark, "ckpt")))
    assert sorted(r.individual_id for r in store.read("termination").collect()) == [1, 2]
    assert store.read("termination_rejects").count() == 2


def test_delivery_in_two_files_around_a_new_checkpoint(spark):
    # A made-up delivery whose second half lands after the first run.
    path = "landing/termination/2024-01-01/a.csv"
    lines = spark.createDataFrame(
        [(path, 1, "INDIVIDUAL_ID,ACCT_SUSPD_DATE"), (path, 2, "1,2022-01-01"), (path, 3, "n/a,2022-01-02"),
         (path, 4, "1,2022-01-01"), (path, 5, "oops")], ingest.LINE_SCHEMA)
    store, folder = TableStore.fresh(spark, "two-files"), fresh_folder(spark, "landing")
    for half in ("line_no < 4", "line_no >= 4"):
        lines.where(half).coalesce(1).write.mode("append").parquet(folder)
        for _ in range(2):
            ingest.run_available(ingest.start_termination_stream(spark, folder, store, fresh_folder(spark, "ckpt")))
    assert sorted(r.line_no for r in store.read("termination").collect()) == [2, 4]
    assert sorted(r.line_no for r in store.read("termination_rejects").collect()) == [3, 5]
