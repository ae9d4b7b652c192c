"""A global, gap-free rank over a whole table without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from archivepulse.session import shared_root

# monotonically_increasing_id puts the partition id above the lower 33 bits.
_PARTITION_BITS = 33
_PARTITION_SHIFT = 1 << _PARTITION_BITS


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Adds 1, 2, 3 ... in ``order`` (which must be total) over the whole table.

    The rows are range-partitioned and sorted by Spark, then stored once in
    the checkpoint folder so partitions stay fixed.  Each partition's row count
    gives its offset (one small aggregate of one row per partition), and a row's
    rank is its partition offset plus its position inside the partition.  No
    step sends all rows to one task.
    """
    shared_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    with_pos = ordered.withColumn("_mid", F.monotonically_increasing_id())
    with_pos = with_pos.withColumn("_part", F.shiftright(F.col("_mid"), _PARTITION_BITS))
    sizes = with_pos.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a running sum over it is tiny.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    joined = with_pos.join(F.broadcast(offsets), "_part")
    local = F.col("_mid") - F.col("_part") * F.lit(_PARTITION_SHIFT)
    rank = (F.coalesce(F.col("_offset"), F.lit(0)) + local + F.lit(1)).cast("int")
    return joined.withColumn(rank_col, rank).drop("_mid", "_part", "_offset")
