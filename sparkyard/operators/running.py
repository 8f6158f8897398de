"""Running sums and products over rows in order, without gathering the rows.

Rows are range-partitioned by the order column and accumulated inside each
range; what all ranges before add up to is carried over from one row per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkyard.session import checkpointed


def in_ranges(df: DataFrame, order: str) -> DataFrame:
    """``df`` range-partitioned by ``order`` and stored, with each row's range as
    ``_range``; ranges ascend with ``order``."""
    return checkpointed(df.repartitionByRange(order).withColumn("_range", F.spark_partition_id()))


def with_running(ranged: DataFrame, order: str, value: F.Column, name: str, total=F.sum) -> DataFrame:
    """Add ``name``: the total of ``value`` over each row of :func:`in_ranges` and all
    rows before it. ``order`` must be unique; ``total`` is ``F.sum`` or ``F.product``."""
    combine = (lambda a, b: a * b) if total is F.product else (lambda a, b: a + b)
    none = F.lit(1.0) if total is F.product else F.lit(0)
    ranges = ranged.groupBy("_range").agg(total(value).alias("_total"))  # one row per partition
    carried = ranges.select("_range", F.coalesce(total("_total").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), none).alias("_carried"))
    inside = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.withColumn(name, total(value).over(inside)).join(F.broadcast(carried), "_range")
            .withColumn(name, combine(F.col("_carried"), F.col(name))).drop("_carried"))
