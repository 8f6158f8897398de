"""Keyed table maintenance as pure DataFrame functions.

Each function returns the table's new contents; storing them is left to the
caller (usually :meth:`TableStore.replace`), so the logic stays testable and
the write stays all-or-nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkyard.session import checkpointed


class DuplicateKeyError(ValueError):
    """A source that must be keyed holds a repeated key."""


def assert_unique_key(df: DataFrame, keys: Sequence[str], what: str = "source") -> None:
    """Raise :class:`DuplicateKeyError` if any key (NULL counting as a value)
    occurs on two or more rows. One aggregation; only a count reaches the driver."""
    repeated = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if repeated:
        raise DuplicateKeyError(f"{what} has a repeated key on {list(keys)}")


def checked_unique(df: DataFrame, keys: Sequence[str], what: str = "source") -> DataFrame:
    """``df`` checkpointed to the shared checkpoint folder, after checking its
    key. The rows are computed once for both the check and later use."""
    fixed = checkpointed(df)
    assert_unique_key(fixed, keys, what)
    return fixed


def replace_by_key(target: DataFrame, source: DataFrame, key: str,
                   keys_to_replace: DataFrame | Sequence | None = None) -> DataFrame:
    """Delete the target rows of the listed key values, then add ``source``.

    ``keys_to_replace`` is a list of values or a one-column DataFrame; without
    it, the key values present in ``source`` are replaced. Rows of other keys
    stay unchanged. A listed key without source rows ends with no rows.
    """
    if keys_to_replace is None:
        listed = source.select(key).distinct()
        kept = target.join(listed, key, "left_anti")
    elif isinstance(keys_to_replace, DataFrame):
        kept = target.join(keys_to_replace.select(key).distinct(), key, "left_anti")
    else:
        values = list(keys_to_replace)
        kept = target.where(~F.col(key).isin(values) | F.col(key).isNull())
    return kept.unionByName(source.select(*target.columns))


def merge_upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
                 check_source: bool = True) -> DataFrame:
    """MERGE on ``keys``: matching target rows are replaced by the source row,
    new keys are inserted, all other target rows stay. NULL keys never match."""
    if check_source:
        source = checked_unique(source, keys)
    if target is None:
        return source
    src = source.select(*target.columns)
    matched = src.select(*keys).where(
        F.greatest(*[F.col(k).isNull().cast("int") for k in keys]) == 0) if len(keys) > 1 else \
        src.select(*keys).where(F.col(keys[0]).isNotNull())
    return target.join(matched, list(keys), "left_anti").select(*target.columns).unionByName(src)


def incremental_source(source: DataFrame, target: DataFrame | None, mark_col: str,
                       lookback_days: int = 0) -> DataFrame:
    """Rows of ``source`` past the target's high-water mark.

    The mark is ``max(mark_col)`` of the target, lowered by ``lookback_days``;
    the comparison is strict, so NULL values never qualify. A missing or empty
    target is a first run: every source row qualifies. The mark is evaluated
    once, as a scalar subquery inside the plan.
    """
    if target is None:
        return source
    mark = target.agg(F.date_sub(F.max(mark_col), lookback_days).alias("m")).scalar()
    return source.where(mark.isNull() | (F.col(mark_col) > mark))


def scd2_step(open_rows: DataFrame | None, source: DataFrame, keys: Sequence[str],
              updated_at: str, as_of, valid_from=None,
              check_source: bool = True) -> tuple[DataFrame | None, DataFrame]:
    """One type-2 run against the currently open rows only.

    Returns ``(closed_now, open_after)``: rows this run closes and the open
    rows after it. Rules against the open row of each key (timestamp
    strategy, hard deletes invalidated):

    * no open row: insert with ``valid_from = updated_at``;
    * newer ``updated_at``: close the old row at the new ``updated_at`` and
      insert the new one;
    * same or older ``updated_at``: no change, whatever else differs;
    * key absent from the source: close the open row at ``as_of``.

    ``valid_from`` (a Column over the source) overrides the start time of new
    rows, e.g. midnight of a date column. Already closed history is never
    read, so a run's cost follows the open rows and the source, not the
    length of the history.
    """
    if check_source:
        source = checked_unique(source, keys)
    data_cols = source.columns
    start = (valid_from if valid_from is not None else F.col(updated_at)).cast("timestamp_ntz")
    src = source.withColumn("_start", start)
    no_end = F.lit(None).cast("timestamp_ntz")
    if open_rows is None:
        return None, src.select(*data_cols, F.col("_start").alias("valid_from"), no_end.alias("valid_to"))

    o = open_rows.select(*[F.col(c).alias(f"o_{c}") for c in open_rows.columns], F.lit(True).alias("o__in"))
    s = src.select(*[F.col(c).alias(f"s_{c}") for c in src.columns], F.lit(True).alias("s__in"))
    cond = [F.col(f"o_{k}").eqNullSafe(F.col(f"s_{k}")) for k in keys]
    # the join feeds both outputs: compute it once
    joined = checkpointed(o.join(s, cond, "full_outer"))
    has_o, has_s = F.col("o__in").isNotNull(), F.col("s__in").isNotNull()
    newer = F.col(f"s_{updated_at}") > F.col(f"o_{updated_at}")
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    old_cols = [F.col(f"o_{c}").alias(c) for c in data_cols] + [F.col("o_valid_from").alias("valid_from")]
    new_cols = [F.col(f"s_{c}").alias(c) for c in data_cols] + [F.col("s__start").alias("valid_from")]

    closed_now = joined.where(has_o & (~has_s | newer)).select(
        *old_cols, F.when(~has_s, as_of_ts).otherwise(F.col("s__start")).alias("valid_to"))
    kept = joined.where(has_o & has_s & ~newer).select(*old_cols, no_end.alias("valid_to"))
    inserted = joined.where(has_s & (~has_o | newer)).select(*new_cols, no_end.alias("valid_to"))
    return closed_now, kept.unionByName(inserted)


def scd2_snapshot(snapshot: DataFrame | None, source: DataFrame, keys: Sequence[str],
                  updated_at: str, as_of, valid_from=None,
                  check_source: bool = True) -> DataFrame:
    """The whole type-2 history after one run (see :func:`scd2_step`):
    closed history, rows closed now, and the open rows."""
    if snapshot is None:
        return scd2_step(None, source, keys, updated_at, as_of, valid_from, check_source)[1]
    closed = snapshot.where(F.col("valid_to").isNotNull())
    closed_now, open_after = scd2_step(snapshot.where(F.col("valid_to").isNull()), source, keys,
                                       updated_at, as_of, valid_from, check_source)
    return closed.unionByName(closed_now).unionByName(open_after)
