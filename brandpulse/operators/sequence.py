"""Ordered scans that stay balanced when one key holds a large share of the rows.

A window partitioned by a key sends all of that key's rows to one task; a
window with no partition sends every row to one task. Here rows are
range-partitioned by (key, order) instead, so a hot key spans many
partitions. Each partition is scanned on its own, and the only values that
cross partitions, one boundary row per partition, travel in a broadcast
table of at most ``spark.sql.shuffle.partitions`` rows. Results are
checkpointed first so partition ids stay fixed when a task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brandpulse.session import work_root


def _ranged(df: DataFrame, sort_cols: list[str]) -> DataFrame:
    work_root(df.sparkSession)
    # No fixed count: adaptive execution may merge adjacent small ranges, which keeps the order.
    ranged = df.repartitionByRange(*[F.col(c) for c in sort_cols]).sortWithinPartitions(*sort_cols)
    return ranged.withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)


def with_previous(df: DataFrame, keys: list[str], order: list[str], values: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each value column: its value in the previous row of the same key.

    ``order`` must be total within a key. The first row of a key gets NULLs.
    """
    sort_cols = [*keys, *order]
    ranged = _ranged(df, sort_cols)
    local_w = Window.partitionBy("_pid", *keys).orderBy(*order)
    local = ranged.select(
        "*",
        *[F.lag(c).over(local_w).alias(prefix + c) for c in values],
        F.row_number().over(local_w).alias("_rn"),
    )
    tail = F.max_by(F.struct(*[F.col(c) for c in keys + values]), F.struct(*[F.col(c) for c in sort_cols]))
    tails = ranged.groupBy("_pid").agg(tail.alias("_tail"))
    # One row per non-empty partition: the previous partition's last row.
    before = tails.select("_pid", F.lag("_tail").over(Window.orderBy("_pid")).alias("_prev"))
    joined = local.join(F.broadcast(before), "_pid", "left")
    same_key: Column = F.lit(True)
    for k in keys:
        same_key = same_key & (F.col(f"_prev.{k}") == F.col(k))
    carry = (F.col("_rn") == 1) & F.coalesce(same_key, F.lit(False))
    out = joined
    for c in values:
        out = out.withColumn(prefix + c, F.when(carry, F.col(f"_prev.{c}")).otherwise(F.col(prefix + c)))
    return out.drop("_pid", "_rn", "_prev")


def with_running_total(df: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows up to and including this one in ``order``."""
    ranged = _ranged(df, order)
    local_w = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.sum(value).over(local_w))
    sums = ranged.groupBy("_pid").agg(F.sum(value).alias("_n"))
    # One row per non-empty partition: totals of the partitions before it.
    offsets = sums.select(
        "_pid", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    joined = local.join(F.broadcast(offsets), "_pid")
    return joined.withColumn(name, F.col("_off") + F.col("_local")).drop("_pid", "_local", "_off")
