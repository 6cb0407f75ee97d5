"""Consecutive integer ids in a sort order, assigned without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketfold.session import materialize


def consecutive_ids(df: DataFrame, order: str | Column | list, base: int | Column = 0,
                    id_col: str = "id") -> DataFrame:
    """Add ``id_col`` = base + 1, base + 2, ... in the sort order ``order`` (a column or a list of sort
    expressions that is unique per row).

    Rows are range-partitioned and sorted on the key, numbered inside each partition, and each
    partition is offset by the row counts of the partitions before it (one small row per partition).
    The numbered rows are written once first so that the counts and the rows see the same numbering.
    """
    order = order if isinstance(order, list) else [order]
    pid = F.spark_partition_id()
    numbered = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order)
                           .withColumn("_pid", pid)
                           .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)),
                           "numbered")
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .select("_pid", "_offset"))
    base_col = base if isinstance(base, Column) else F.lit(base)
    return (numbered.join(F.broadcast(offsets), "_pid")
            .withColumn(id_col, base_col + F.col("_offset") + F.col("_pos") + 1)
            .drop("_pid", "_pos", "_offset"))
