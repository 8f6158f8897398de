"""Type-2 history and dense ids against plain-Python versions on random input."""

import datetime as dt
import random

import pytest

from sparkyard.operators.ranking import dense_index
from sparkyard.sinks.history import read_history, record_run
from sparkyard.sinks.store import TableStore


def replay(runs):
    rows = []
    for source, as_of in runs:
        src = {r[0]: r for r in source}
        open_rows = {r[0][0]: i for i, r in enumerate(rows) if r[2] is None}
        for k, i in open_rows.items():
            data, start, _ = rows[i]
            if k not in src:
                rows[i] = (data, start, as_of)
            elif src[k][1] > data[1]:
                rows[i] = (data, start, src[k][1])
                rows.append((src[k], src[k][1], None))
        for k, r in src.items():
            if k not in open_rows:
                rows.append((r, r[1], None))
    return sorted(rows)


def test_random_runs_match_replay(spark):
    rng = random.Random(5)
    base = dt.datetime(2024, 1, 1)
    runs = []
    for run in range(4):
        keys = rng.sample(range(30), 18)
        source = [(f"k{k}", base + dt.timedelta(days=rng.randint(0, 6)), f"v{rng.randint(0, 3)}") for k in keys]
        runs.append((source, base + dt.timedelta(days=10 * (run + 1))))
    store = TableStore.fresh(spark, "history-test")
    for source, as_of in runs:
        df = spark.createDataFrame(source, "key string, updated timestamp_ntz, value string")
        got = record_run(store, "h", df, ["key"], "updated", as_of)
    got_rows = sorted(((r.key, r.updated, r.value), r.valid_from, r.valid_to) for r in got.collect())
    assert got_rows == replay(runs)
    # repeating the last run changes nothing
    again = record_run(store, "h", spark.createDataFrame(runs[-1][0], "key string, updated timestamp_ntz, value string"),
                       ["key"], "updated", runs[-1][1])
    assert sorted(((r.key, r.updated, r.value), r.valid_from, r.valid_to) for r in again.collect()) == got_rows


def test_dense_index_on_skewed_ids(spark):
    rng = random.Random(9)
    ids = sorted(set([rng.randint(0, 10**12) for _ in range(300)] + list(range(1000, 1400))))
    df = spark.createDataFrame([(i,) for i in ids], "k long")
    got = dense_index(df, "k", "pos", num_partitions=7).collect()
    assert sorted((r.k, r.pos) for r in got) == [(k, i) for i, k in enumerate(ids)]


def test_corrected_rerun_and_failed_run_lose_nothing(spark, monkeypatch):
    day = dt.datetime(2024, 1, 1)
    schema = "key string, updated timestamp_ntz"
    runs = [("abc", 1), ("ab", 2), ("a", 2)]  # the third repeats the second's time without b
    store = TableStore.fresh(spark, "history-rerun-test")

    def run(keys, at):
        source = spark.createDataFrame([(k, day) for k in keys], schema)
        return record_run(store, "h", source, ["key"], "updated", day + dt.timedelta(days=at))

    for keys, at in runs:
        got = run(keys, at)
    ends = {"a": None, "b": day + dt.timedelta(days=2), "c": day + dt.timedelta(days=2)}
    assert sorted((r.key, r.valid_to) for r in got.collect()) == sorted(ends.items())

    def fail(*args, **kwargs):
        raise OSError("made-up failure between the two writes")

    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(store, "replace", fail)
        run("", 3)
    assert sorted((r.key, r.valid_to) for r in read_history(store, "h").collect()) == sorted(ends.items())
    ends["a"] = day + dt.timedelta(days=3)
    assert sorted((r.key, r.valid_to) for r in run("", 3).collect()) == sorted(ends.items())
