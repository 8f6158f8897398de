"""Sorted Arrow batches cut into whole groups, for operators that handle many
small groups in one pass of ``mapInArrow``.

The caller partitions by the group columns and sorts by them; a group's rows
then follow each other, though Arrow batches may cut through it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def column(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """A column without nulls as a NumPy array."""
    values = table.column(name)
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values.to_numpy(zero_copy_only=False)


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """First row of every run of equal keys, and the number of rows at the end."""
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for key in keys:
        values = column(table, key)
        new[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(new), table.num_rows)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]
                 ) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables holding whole groups only, each with its :func:`group_starts`."""
    kept: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        part = pa.Table.from_batches([batch])
        if kept and all(kept[-1].column(k)[-1] == part.column(k)[-1] for k in keys):
            kept.append(part)  # the open group goes on through the whole batch
            continue
        last = int(group_starts(part, keys)[-2])
        table = pa.concat_tables([*kept, part.slice(0, last)])
        kept = [part.slice(last)]
        if table.num_rows:
            yield table, group_starts(table, keys)
    if kept:
        table = pa.concat_tables(kept)
        yield table, group_starts(table, keys)
