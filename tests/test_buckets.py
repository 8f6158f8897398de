import glob
import os

import pytest
from pyspark.sql import functions as F

from sparkyard.sinks.buckets import merge_rows, replace_keys
from sparkyard.sinks.maintenance import DuplicateKeyError
from sparkyard.sinks.store import TableStore

SCHEMA = "k string, d int, v int"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _files(store, table):
    root = store.root.removeprefix("file:")
    return {p: os.stat(p).st_mtime_ns for part in store.parts(table)
            for p in glob.glob(os.path.join(root, table, part.split(f"/{table}/", 1)[1], "*.parquet"))}


@pytest.fixture
def store(spark):
    store = TableStore.fresh(spark, "buckets")
    rows = [(f"k{i}", d, i) for i in range(40) for d in range(3)] + [(None, 0, 0), (None, 0, 0)]
    store.replace("t", spark.createDataFrame(rows, SCHEMA))
    return store


def test_load_of_one_key_leaves_other_files(spark, store):
    before = _rows(store.read("t"))
    first = replace_keys(store, "t", spark.createDataFrame([("k1", 9, 9)], SCHEMA), "k", buckets=16)
    expected = [r for r in before if r[0] != "k1"] + [("k1", 9, 9)]
    assert _rows(first) == sorted(expected, key=str)
    files = _files(store, "t")
    second = merge_rows(store, "t", spark.createDataFrame([("k2", 0, 7), ("k2", 5, 8)], SCHEMA), ["k", "d"], buckets=16)
    expected = [r for r in expected if r[:2] != ("k2", 0)] + [("k2", 0, 7), ("k2", 5, 8)]
    assert _rows(second) == sorted(expected, key=str)
    kept = _files(store, "t")
    assert len(files) >= 10 and len(files.keys() - kept.keys()) == 1  # the bucket of k2
    assert all(kept[p] == files[p] for p in kept.keys() & files.keys())
    assert _rows(TableStore(spark, store.root).read("t")) == _rows(second)  # as another session finds it


def test_listed_keys_without_rows_go(spark, store):
    none = spark.createDataFrame([], SCHEMA)
    left = replace_keys(store, "t", none, "k", ["k1", "k2"], buckets=16)
    assert left.count() == 122 - 6
    left = replace_keys(store, "t", none, "k", store.read("t").select("k"), buckets=16)
    assert _rows(left) == [(None, 0, 0)] * 2  # NULL matches no key
    store.replace("u", spark.createDataFrame([("a", 1, 1)], SCHEMA))
    assert replace_keys(store, "u", none, "k", ["a"]).count() == 0 and store.exists("u")
    assert _rows(replace_keys(store, "u", spark.createDataFrame([("b", 1, 1)], SCHEMA), "k")) == [("b", 1, 1)]


def test_failed_loads_change_nothing(spark, store):
    merge_rows(store, "t", spark.createDataFrame([("k1", 0, 1)], SCHEMA), ["k", "d"], buckets=16)
    before, parts = _rows(store.read("t")), store.parts("t")
    with pytest.raises(DuplicateKeyError):
        merge_rows(store, "t", spark.createDataFrame([("k1", 0, 5), ("k1", 0, 6)], SCHEMA), ["k", "d"], buckets=16)
    broken = store.read("t").withColumn("n_bucket", F.when(F.col("k") == "k5", F.raise_error(F.lit("stop"))).otherwise("x"))
    with pytest.raises(Exception, match="stop"):
        store.swap("t", parts, broken, "n_bucket")
    again = TableStore(spark, store.root)
    assert again.parts("t") == parts and _rows(again.read("t")) == before


def test_promoted_table_keeps_its_buckets(spark, store):
    merge_rows(store, "t", spark.createDataFrame([("k1", 0, 1)], SCHEMA), ["k", "d"], buckets=16)
    store.promote("t", "published")
    merge_rows(store, "published", spark.createDataFrame([("k1", 0, 2)], SCHEMA), ["k", "d"], buckets=16)
    assert len(set(store.parts("published")) - set(store.parts("t"))) == 1
    assert store.read("t").where("k = 'k1' and d = 0").first().v == 1
