"""Global positions in a sort order, computed without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted by the order, the result is
checkpointed (so partition ids and in-partition ids are fixed even if a task
is retried), and each row's position is its partition's offset plus its
index inside the partition. Only one row per partition (its count) reaches a
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brandpulse.session import work_root


def with_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Add a 1-based bigint position of each row in the given order (ties broken arbitrarily).

    The range partitioning has no fixed count, so adaptive execution can merge
    adjacent small ranges; merged ranges keep their order.
    """
    spark = df.sparkSession
    work_root(spark)
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    fixed = tagged.checkpoint(eager=True)
    counts = fixed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_m0", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    positioned = fixed.join(F.broadcast(offsets), "_pid")
    pos = (F.col("_off") + (F.col("_mid") - F.col("_m0")) + 1).cast("bigint")
    return positioned.withColumn(name, pos).drop("_pid", "_mid", "_m0", "_off")
