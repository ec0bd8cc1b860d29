"""Top-k rows per group without sending a whole group to one task.

A ranking window partitioned by the group key alone puts every row of a hot
group (one brand can hold a third of all mentions) into one task. Here rows
are first ranked inside (group, salt) sub-groups, where the salt is a hash of
a row key; only the k best rows of each sub-group survive, and the final
ranking runs over at most ``k * salt_buckets`` rows per group. The order must
be total (every ranking here breaks ties by a key), which makes the result
exact: a row in the group's top k is in the top k of its sub-group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    salt_key: list[str],
    rank: str = "rank",
    salt_buckets: int = 64,
) -> DataFrame:
    """The k first rows of each group in ``order``, with their 1-based ``rank``."""
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in salt_key]), F.lit(salt_buckets)))
    local = Window.partitionBy(*group, "_salt").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn(rank, F.row_number().over(final)).where(F.col(rank) <= k)
