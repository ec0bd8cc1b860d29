"""Join helpers: broadcasting only sides whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def small_side(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast hint for a table proven to hold at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger table is returned
    without the hint, so the planner falls back to a shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when it has fewer partitions than cores.

    A large scan already has many splits and is returned unchanged, so this
    costs a shuffle only for small inputs, where Python steps would otherwise
    run in a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
