"""The saved state of reported post ids, kept as one id per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.functions.text import strip_ws
from brandpulse.session import path_exists


def read_seen_keys(lines: DataFrame, column: str = "line") -> DataFrame:
    """Distinct ids of a one-id-per-line state: lines stripped, blank lines dropped.

    Ids stay strings ('007' and '7' differ; notice labels are ids too).
    """
    ids = lines.select(strip_ws(F.col(column)).alias("post_id"))
    return ids.where(F.col("post_id") != "").distinct()


def read_seen_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a state text file; an absent file is an empty state."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], "post_id string")
    return read_seen_keys(spark.read.option("lineSep", "\n").text(path), "value")
