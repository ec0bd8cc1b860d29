"""Text files whose lines have an order, one file for each value of a key."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_ordered_lines(lines: DataFrame, key: str, order: list[str], path: str) -> None:
    """Write the column ``value`` of ``lines``, sorted by ``order``, as one text file per ``key``.

    A file is written by one task as a stream; its lines are sorted, with spilling, but never gathered.
    """
    sorted_lines = lines.repartition(key).sortWithinPartitions(key, *order)
    sorted_lines.select(key, "value").write.mode("overwrite").option("lineSep", "\n").partitionBy(key).text(path)
