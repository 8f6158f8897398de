import datetime as dt

import pytest
from pyspark.sql import functions as F
from sparkyard.plans import sessions
from sparkyard.sinks.store import TableStore
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (sessions.session_summary, sessions.SESSION_SUMMARY_SQL),
    (sessions.session_channel_mix, sessions.SESSION_CHANNEL_MIX_SQL),
    (sessions.channel_canonical_mix, sessions.CHANNEL_CANONICAL_MIX_SQL),
    (sessions.top_group, sessions.TOP_GROUP_SQL),
    (sessions.check_primary_key, sessions.CHECK_PRIMARY_KEY_SQL),
    (sessions.check_duplicate_rows, sessions.CHECK_DUPLICATE_ROWS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, query, sql):
    assert_same_rows(query(spark, data_dir(sf)), sql, data_dir(sf))


def test_spellings_of_one_channel(spark):
    rows = [(1, "FB"), (1, "facebook\t"), (2, " fb"), (3, "E-mail"), (4, None), (5, " "), (None, "fb")]
    got = sessions.build_canonical_mix(spark.createDataFrame(rows, "sessionId int, channel string")).collect()
    assert {tuple(r) for r in got} == {("facebook", 2, 3), ("email", 1, 1), (None, 2, 1)}


def test_keep_missing_ts(spark):
    d = data_dir("sf0.01")
    with_ts = sessions.session_summary(spark, d).count()
    all_rows = sessions.session_summary(spark, d, require_ts=False)
    assert all_rows.count() > with_ts
    assert all_rows.where(F.col("ts").isNull()).count() == all_rows.count() - with_ts


def test_approx_users_within_bound(spark):
    d = data_dir("sf0.01")
    got = {r.channel: r.users_estimate for r in sessions.approx_users_per_channel(spark, d).collect()}
    _, exact = duckdb_rows("SELECT channel, count(DISTINCT userId) FROM session_channels GROUP BY 1", d)
    assert len(got) == len(exact)
    for channel, n in exact:
        bound = 2 if n < 20 else 0.1 * n
        assert abs(got[channel] - n) <= bound, (channel, n, got[channel])


def test_snapshot_rules(spark):
    store = TableStore.fresh(spark, "snapshot-test")
    schema = "userId long, sessionId string, channel string, ts timestamp_ntz"
    t1, t2, run_at = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    run1 = spark.createDataFrame([(1, "a", "x", t1), (1, "b", "x", t1), (1, "c", "x", t1)], schema)
    sessions.snapshot_sessions(store, run1, t1)
    run2 = spark.createDataFrame([(1, "a", "x", t2), (1, "b", "EDITED", t1), (1, "d", "x", t2)], schema)
    snap = sessions.snapshot_sessions(store, run2, run_at)
    got = sorted((r.sessionId, r.channel, r.valid_from, r.valid_to) for r in snap.collect())
    assert got == [("a", "x", t1, t2), ("a", "x", t2, None), ("b", "x", t1, None),
                   ("c", "x", t1, run_at), ("d", "x", t2, None)]
