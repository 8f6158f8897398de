import datetime as dt

import pytest

from sparkyard.sinks.maintenance import DuplicateKeyError, incremental_source, merge_upsert, replace_by_key

SCHEMA = "k string, d date, v long"


def _rows(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_replace_by_key_keeps_unlisted_keys(spark):
    target = spark.createDataFrame([("A", dt.date(2024, 1, 1), 1), ("B", dt.date(2024, 1, 1), 2)], SCHEMA)
    source = spark.createDataFrame([("A", dt.date(2024, 1, 2), 3)], SCHEMA)
    assert _rows(replace_by_key(target, source, "k")) == _rows(spark.createDataFrame(
        [("A", dt.date(2024, 1, 2), 3), ("B", dt.date(2024, 1, 1), 2)], SCHEMA))
    # listing B without source rows empties it
    assert _rows(replace_by_key(target, source, "k", ["A", "B"])) == _rows(source)


def test_merge_replaces_matches_and_never_matches_null_keys(spark):
    target = spark.createDataFrame([("A", dt.date(2024, 1, 1), 1), (None, dt.date(2024, 1, 1), 2)], SCHEMA)
    source = spark.createDataFrame([("A", dt.date(2024, 1, 1), 9), (None, dt.date(2024, 1, 1), 8)], SCHEMA)
    got = merge_upsert(target, source, ["k", "d"])
    assert _rows(got) == _rows(spark.createDataFrame(
        [("A", dt.date(2024, 1, 1), 9), (None, dt.date(2024, 1, 1), 2), (None, dt.date(2024, 1, 1), 8)], SCHEMA))
    with pytest.raises(DuplicateKeyError):
        merge_upsert(target, source.unionByName(source), ["k", "d"])


def test_incremental_mark_is_strict_and_empty_target_is_first_run(spark):
    target = spark.createDataFrame([("A", dt.date(2024, 1, 10), 1)], SCHEMA)
    source = spark.createDataFrame([("A", dt.date(2024, 1, d), d) for d in (9, 10, 11)] +
                                   [("A", None, 0)], SCHEMA)
    assert [r.v for r in incremental_source(source, target, "d").collect()] == [11]
    assert sorted(r.v for r in incremental_source(source, target, "d", lookback_days=1).collect()) == [10, 11]
    assert incremental_source(source, target.limit(0), "d").count() == 4
