"""Readers of the landed tables.

Every table is a Parquet dataset named after the table inside one folder.
Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandpulse.session import path_exists

LISTING_ROWS_SCHEMA = (
    "run_id bigint, page_no int, row_pos int, post_id string, title string, href string, "
    "time_text string, views_text string, replies_text string, landed_at timestamp_ntz"
)
LISTING_PAGES_SCHEMA = (
    "run_id bigint, url string, fetched_at timestamp_ntz, landed_at timestamp_ntz, "
    "http_status int, content_type string, body binary"
)
SEEN_LINES_SCHEMA = "line string"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_optional(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """A table that may be absent; an absent table reads as empty with the given schema."""
    path = table_path(folder, name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


class Tables:
    """Lazy handles on the tables of one landing folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def seen_lines_or_empty(self) -> DataFrame:
        return read_optional(self.spark, self.folder, "seen_lines", SEEN_LINES_SCHEMA)
