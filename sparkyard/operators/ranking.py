"""Dense positional ids without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkyard.session import checkpointed

_LOCAL_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def dense_index(df: DataFrame, order_col: str, out_col: str = "position",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = zero-based position of each row in ascending
    ``order_col`` order (values must be unique).

    Rows are range-partitioned and sorted, each row gets its in-partition
    position from ``monotonically_increasing_id``, and the result is
    checkpointed so positions are fixed before counting. Per-partition counts
    (one row per partition) give each partition's offset; that small table is
    the only thing joined back.
    """
    parts = num_partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = (df.repartitionByRange(parts, order_col).sortWithinPartitions(order_col)
              .withColumn("_mid", F.monotonically_increasing_id()))
    fixed = checkpointed(ranged)
    mask = (1 << _LOCAL_BITS) - 1
    located = (fixed.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
               .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(mask))))
    counts = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (located.join(F.broadcast(offsets), "_part")
            .withColumn(out_col, F.col("_offset") + F.col("_local"))
            .drop("_mid", "_part", "_local", "_offset"))
