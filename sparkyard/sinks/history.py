"""Stored type-2 history: closed rows in an append-only table, open rows in
a table replaced each run. A run reads only the open rows, so its cost does
not grow with the length of the history. Both carry the run's own id, and
closed rows count only once the open rows of their run are stored: a run
becomes visible as a whole, and a failed one leaves no trace."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from sparkyard.sinks.maintenance import scd2_step
from sparkyard.sinks.store import TableStore


def read_history(store: TableStore, name: str) -> DataFrame | None:
    """The whole history: closed rows and open rows."""
    open_rows = store.read(f"{name}_open")
    closed = store.read(f"{name}_closed", tags=store.all_tags(f"{name}_open"))
    if open_rows is None:
        return None
    return open_rows if closed is None else closed.unionByName(open_rows)


def record_run(store: TableStore, name: str, source: DataFrame, keys: Sequence[str],
               updated_at: str, as_of, valid_from: Column | None = None) -> DataFrame:
    """Apply one run of ``source`` to history ``name`` and return the whole
    history. A run may be repeated, also with a corrected ``source`` and the
    same ``as_of``."""
    open_rows = store.read(f"{name}_open")
    closed_now, open_after = scd2_step(open_rows, source, keys, updated_at, as_of, valid_from)
    run = uuid.uuid4().hex
    if closed_now is not None:
        store.append(f"{name}_closed", closed_now, tag=run)
    store.replace(f"{name}_open", open_after, tag=run)
    return read_history(store, name)
