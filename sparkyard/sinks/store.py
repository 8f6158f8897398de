"""A folder of stored tables with all-or-nothing replace and keyed appends.

Each table lives in ``<root>/<table>/``. Data is written to a new part folder
first; only after Spark has committed that folder is a one-row entry added to
the table's commit log (``_log``). A table's contents are the parts named by
the log since its last ``replace``, without those that a ``remove`` names. So:

* a failed write adds no log entry and readers keep seeing the old contents;
* a replace never overwrites a folder that is being read;
* an append with a ``tag`` (for example a streaming batch id) that was already
  committed is skipped, so replaying it cannot add rows twice.

The log is tiny (one row per commit); it is the only thing read on the driver,
once per store object, which then keeps it in step with its own commits.
This assumes one writer per table at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from sparkyard.session import fresh_folder

_LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("part", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("schema_json", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])


class _Entry(NamedTuple):
    seq: int
    action: str
    part: str
    tag: str | None
    schema_json: str


class TableStore:
    """Stored tables below ``root`` (a path every executor can reach)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # log entries per table, read once and then kept in step with our own commits
        self._logs: dict[str, list[_Entry]] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "warehouse") -> "TableStore":
        """An empty store in a new folder below the session's scratch root."""
        return cls(spark, fresh_folder(spark, name))

    # -- log -------------------------------------------------------------
    def _log_path(self, table: str) -> str:
        return f"{self.root}/{table}/_log"

    def _entries(self, table: str) -> list:
        if table not in self._logs:
            try:
                log = self.spark.read.schema(_LOG_SCHEMA).parquet(self._log_path(table))
                rows = sorted(log.collect(), key=lambda r: r.seq)
                self._logs[table] = [_Entry(r.seq, r.action, r.part, r.tag, r.schema_json) for r in rows]
            except AnalysisException:
                self._logs[table] = []
        return self._logs[table]

    def _commit(self, table: str, action: str, part: str, tag: str | None,
                schema: T.StructType, seq: int) -> None:
        self._commit_entries(table, [(seq, action, part, tag)], schema)

    def _commit_entries(self, table: str, entries: list[tuple], schema: T.StructType) -> None:
        """Append log rows ``(seq, action, part, tag)`` in one file, so they
        become visible together."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(*e, schema.json(), now) for e in entries]
        known = self._entries(table)
        (self.spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self._log_path(table)))
        known.extend(_Entry(*e, schema.json()) for e in entries)

    def _live(self, table: str) -> tuple[list, int]:
        entries = self._entries(table)
        next_seq = (entries[-1].seq + 1) if entries else 0
        live: dict[str, _Entry] = {}
        for e in entries:
            if e.action == "remove":
                live.pop(e.part, None)
            elif e.action == "replace":
                live = {e.part: e}
            else:
                live[e.part] = e
        return list(live.values()), next_seq

    # -- public API ------------------------------------------------------
    def exists(self, table: str) -> bool:
        return bool(self._live(table)[0])

    def tags(self, table: str) -> set[str]:
        return {e.tag for e in self._live(table)[0] if e.tag is not None}

    def all_tags(self, table: str) -> set[str]:
        """Tags of every write, those since replaced included."""
        return {e.tag for e in self._entries(table) if e.tag is not None}

    def read(self, table: str, tags: set[str] | None = None) -> DataFrame | None:
        """Current contents, or ``None`` when the table was never written; with
        ``tags`` only what was written under one of them."""
        live, _ = self._live(table)
        live = [e for e in live if tags is None or e.tag in tags]
        if not live:
            return None
        return self.read_parts([e.part for e in live], T.StructType.fromJson(json.loads(live[-1].schema_json)))

    def parts(self, table: str) -> list[str]:
        """Folders that hold the current contents."""
        return [e.part for e in self._live(table)[0]]

    def read_parts(self, parts: list[str], schema: T.StructType) -> DataFrame:
        """The rows of some of a table's :meth:`parts`; none without a part."""
        return self.spark.read.schema(schema).parquet(*parts) if parts else self.spark.createDataFrame([], schema)

    def swap(self, table: str, old: list[str], rows: DataFrame, column: str) -> None:
        """Put ``rows`` in the place of the parts ``old``, in one commit. Every value of
        ``column`` becomes a part of its own; the column itself isn't stored."""
        _, seq = self._live(table)
        part = self._new_part(table, seq)
        # rebalancing gathers a value's rows in few files, but splits a large value over tasks
        self.spark.sql(f"SELECT /*+ REBALANCE(`{column}`) */ * FROM {{rows}}", rows=rows).write.mode(
            "errorifexists").partitionBy(column).parquet(part)
        values = self.spark.read.schema(rows.schema).parquet(part).select(column).distinct().collect()
        added = [f"{part}/{column}={v[0]}" for v in values]
        if not added and set(old) == set(self.parts(table)):
            added = [part]  # an empty table still exists
        entries = [("remove", p) for p in old] + [("append", p) for p in added]
        if entries:
            self._commit_entries(table, [(seq + i, action, p, None) for i, (action, p) in enumerate(entries)],
                                 rows.drop(column).schema)

    def replace(self, table: str, df: DataFrame, partition_by: list[str] | None = None,
                tag: str | None = None) -> DataFrame:
        """Write ``df`` as the table's new contents; returns the stored rows."""
        return self._write(table, df, "replace", partition_by, tag)

    def append(self, table: str, df: DataFrame, partition_by: list[str] | None = None,
               tag: str | None = None) -> DataFrame | None:
        """Add ``df``'s rows. With a ``tag`` already committed, does nothing."""
        if tag is not None and tag in self.tags(table):
            return None
        return self._write(table, df, "append", partition_by, tag)

    def promote(self, source: str, target: str) -> None:
        """Make ``source``'s current contents the contents of ``target``
        without copying: ``target``'s log is pointed at the same part folders."""
        live, _ = self._live(source)
        if not live:
            raise ValueError(f"table {source} does not exist")
        _, seq = self._live(target)
        schema = T.StructType.fromJson(json.loads(live[-1].schema_json))
        self._commit_entries(target, [(seq + i, "replace" if i == 0 else "append", e.part, None)
                                      for i, e in enumerate(live)], schema)

    def ensure(self, table: str, schema: T.StructType) -> None:
        """Create an empty table with ``schema`` if it does not exist yet."""
        if not self.exists(table):
            self._write(table, self.spark.createDataFrame([], schema), "replace", None, None)

    def schema(self, table: str) -> T.StructType | None:
        live, _ = self._live(table)
        return T.StructType.fromJson(json.loads(live[-1].schema_json)) if live else None

    def _new_part(self, table: str, seq: int) -> str:
        return f"{self.root}/{table}/part-{seq:08d}-{uuid.uuid4().hex[:8]}"

    def _write(self, table: str, df: DataFrame, action: str,
               partition_by: list[str] | None, tag: str | None) -> DataFrame:
        _, seq = self._live(table)
        part = self._new_part(table, seq)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(part)
        self._commit(table, action, part, tag, df.schema, seq)
        return self.spark.read.schema(df.schema).parquet(part) if not partition_by else \
            self.spark.read.parquet(part)


def align_to(df: DataFrame, schema: T.StructType, defaults: dict[str, object] | None = None) -> DataFrame:
    """Project ``df`` onto ``schema``: columns it lacks get their default, or NULL."""
    defaults = defaults or {}
    cols = []
    have = {c.lower(): c for c in df.columns}
    for field in schema.fields:
        if field.name.lower() in have:
            cols.append(F.col(have[field.name.lower()]).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(F.lit(defaults[field.name]).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
