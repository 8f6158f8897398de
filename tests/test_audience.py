import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkyard.plans import audience
from sparkyard.sinks.store import TableStore
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duckdb_rows

SCHEMA = "userId long, sessionId string, channel string, ts timestamp_ntz"


def _near(estimate, exact):
    return estimate == exact or (exact > 0 and abs(estimate - exact) <= (0.1 * exact if exact >= 20 else 2))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [(audience.user_retention_cohorts, audience.USER_RETENTION_COHORTS_SQL),
                                       (audience.channel_transitions, audience.CHANNEL_TRANSITIONS_SQL)])
def test_matches_sql(spark, sf, query, sql):
    assert assert_same_rows(query(spark, data_dir(sf)), sql, data_dir(sf)) > 0


def test_retention_laws(spark):
    d = data_dir("sf0.01")
    start = audience.user_retention_cohorts(spark, d).where("months_since = 0")
    assert start.where("retention <> 1").count() == 0
    assert start.agg(F.sum("cohort_users")).first()[0] == audience.started_sessions(spark, d).select("userId").distinct().count()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_active_users_near_exact_counts(spark, sf):
    store = TableStore.fresh(spark, "audience")
    found = {(r[0], r[1]): tuple(r)[2:] for r in audience.channel_active_users(spark, data_dir(sf), store).collect()}
    exact = {r[:2]: r[2:] for r in duckdb_rows(audience.CHANNEL_ACTIVE_USERS_SQL, data_dir(sf))[1]}
    assert found.keys() == exact.keys() and found
    assert all(found[k][0] == exact[k][0] for k in exact)
    assert not [k for k in exact if not all(map(_near, found[k][1:], exact[k][1:]))]
    # any other range, from the stored summaries
    days = sorted({k[0] for k in exact})
    first, last = days[len(days) // 4], days[len(days) // 2]
    users = audience.started_sessions(spark, data_dir(sf)).where(F.to_date("ts").between(F.lit(first), F.lit(last))).groupBy("channel").agg(
        F.count_distinct("userId")).collect()
    between = dict(map(tuple, audience.users_between(store.read("channel_days"), first, last).collect()))
    assert between.keys() == {r[0] for r in users} and all(_near(between[r[0]], r[1]) for r in users)


def test_resting_channels_keep_their_rows(spark):
    at = lambda day: dt.datetime(2024, 1, 1, 12) + dt.timedelta(days=day)
    rows = [(1, "a", "x", at(0)), (2, "b", None, at(5)), (2, "c", "x", at(40)), (3, "d", "y", at(39))]
    found = audience.build_active_users(audience.summarise_channel_days(spark.createDataFrame(rows, SCHEMA))).collect()
    days = lambda channel: sorted((r.day - dt.date(2024, 1, 1)).days for r in found if r.channel == channel)
    assert days("x") == [*range(28), 40] and days(None) == [*range(5, 33)] and days("y") == [39, 40]
    assert {(r.sessions, r.users_1d, r.users_7d, r.users_28d) for r in found if r.channel == "y"} == {(1, 1, 1, 1), (0, 0, 1, 1)}


def test_moves_across_ranges(spark):
    # one user owns most sessions, so several ranges hold only theirs
    start = dt.datetime(2024, 1, 1)
    rows = [(7 if i % 10 else i, f"s{i:04}", [None, "a", "b"][i % 3], start + dt.timedelta(hours=i)) for i in range(3000)]
    sessions = spark.createDataFrame(rows + rows[:50], SCHEMA).repartition(8)
    found = audience.build_transitions(sessions)
    assert found.agg(F.sum("transitions")).first()[0] == 3000 - 301
    expected = {}
    own = [r for r in rows if r[0] == 7]
    for a, b in zip(own, own[1:]):
        expected[a[2], b[2]] = expected.get((a[2], b[2]), 0) + 1
    assert {(r[0], r[1]): r[2] for r in found.collect()} == expected


def test_no_sessions(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert audience.build_retention(none).count() == audience.build_transitions(none).count() == 0
    assert audience.build_active_users(audience.summarise_channel_days(none)).count() == 0
