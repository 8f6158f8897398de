"""Keyed loads that rewrite only the part of a table that holds their keys.

The rows of a table are dealt to buckets by a hash of one key column, and each
bucket is a part of its own in the :class:`TableStore`. A load finds the buckets
of its keys, rewrites those and swaps them for the old ones in one commit; the
files of all other buckets stay as they are. Bucket folders name the key and the
number of buckets, so a table needs no further description. A table stored in
another way, or in another number of buckets, is dealt anew by its first load.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkyard.session import checkpointed
from sparkyard.sinks.maintenance import assert_unique_key, merge_upsert, replace_by_key
from sparkyard.sinks.store import TableStore

BUCKETS = 64


def bucket_name(key: str, buckets: int) -> Column:
    """``<n>-of-<buckets>`` for the value of ``key``; NULL has a bucket too."""
    n = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(buckets))
    return F.concat(n.cast("string"), F.lit(f"-of-{buckets}"))


def deal_rows(store: TableStore, table: str, rows: DataFrame, key: str, buckets: int = BUCKETS) -> DataFrame:
    """Make ``rows`` the contents of ``table``, dealt to buckets by ``key``."""
    column = f"{key}_bucket"
    store.swap(table, store.parts(table), rows.withColumn(column, bucket_name(key, buckets)), column)
    return store.read(table)


def _change(store: TableStore, table: str, key: str, touched: DataFrame, change: Callable[[DataFrame], DataFrame],
            buckets: int) -> DataFrame:
    """Replace the buckets of the ``touched`` key values by ``change`` of their rows."""
    column = f"{key}_bucket"
    parts = store.parts(table)
    stored_in = {p: re.search(rf"/{re.escape(column)}=(\d+-of-{buckets})$", p) for p in parts}
    if all(stored_in.values()):
        names = {r[0] for r in touched.select(bucket_name(key, buckets)).distinct().collect()}  # at most `buckets` names
        old = [p for p, found in stored_in.items() if found[1] in names]
    else:
        old = parts
    schema = store.schema(table)
    rows = change(store.read_parts(old, schema)).select(*schema.names)
    store.swap(table, old, rows.withColumn(column, bucket_name(key, buckets)), column)
    return store.read(table)


def replace_keys(store: TableStore, table: str, source: DataFrame, key: str,
                 keys_to_replace: DataFrame | Sequence | None = None, buckets: int = BUCKETS) -> DataFrame:
    """:func:`replace_by_key` on a stored table, all or nothing. Returns the table."""
    source = checkpointed(source)
    touched = source.select(key)
    if isinstance(keys_to_replace, DataFrame):
        keys_to_replace = checkpointed(keys_to_replace.select(key).distinct())
        touched = touched.unionByName(keys_to_replace)
    elif keys_to_replace:
        listed = source.sparkSession.createDataFrame([(k,) for k in keys_to_replace], source.select(key).schema)
        touched = touched.unionByName(listed)
    return _change(store, table, key, touched, lambda rows: replace_by_key(rows, source, key, keys_to_replace), buckets)


def merge_rows(store: TableStore, table: str, source: DataFrame, keys: Sequence[str], buckets: int = BUCKETS) -> DataFrame:
    """:func:`merge_upsert` into a stored table, dealt by the first of ``keys``, all or
    nothing. A source with a repeated key is refused. Returns the table."""
    source = checkpointed(source)
    assert_unique_key(source, keys)
    return _change(store, table, keys[0], source.select(keys[0]),
                   lambda rows: merge_upsert(rows, source, keys, check_source=False), buckets)
