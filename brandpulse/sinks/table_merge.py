"""A persistent mentions table updated in place by re-runs of the daily job.

The table is Parquet, partitioned by ranges of neighbouring run ids. A run id
begins with the time of the run, so a range holds a day of runs, and the number
of files grows with the days and not with the runs. A merge reads only the
ranges of the runs in the update, keeps their rows whose key the update does
not hold, adds the update, and overwrites just those ranges (dynamic partition
overwrite). Merging the same update again leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.session import path_exists, work_root

ROW_KEY = ("run_id", "page_no", "row_pos")
RANGE = "run_range"
# Run ids are the minute of the run and four digits for the board; without the last eight digits the day is left.
RANGE_WIDTH = 100_000_000


def merge_into(updates: DataFrame, path: str, key: tuple[str, ...] = ROW_KEY, partition: str = "run_id") -> None:
    """Upsert ``updates`` into the table at ``path`` by ``key``; ``partition`` is the number that the ranges divide."""
    spark = updates.sparkSession
    work_root(spark)
    # The update is used several times below.
    updates = updates.withColumn(RANGE, F.floor(F.col(partition) / RANGE_WIDTH).cast("long")).checkpoint()
    merged = updates
    if path_exists(spark, path):
        existing = spark.read.parquet(path).select(*updates.columns)
        touched = existing.join(F.broadcast(updates.select(RANGE).distinct()), RANGE, "left_semi")
        kept = touched.join(updates.select(*key), list(key), "left_anti")
        # The ranges being replaced are also being read: materialize first.
        merged = kept.select(*updates.columns).unionByName(updates).checkpoint()
    (
        merged.repartition(RANGE)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(RANGE)
        .parquet(path)
    )
