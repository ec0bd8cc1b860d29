"""Streaming extraction of landed HTML into a parsed listing-rows table.

Each batch decides, per page, whether its best fetch (latest fetched_at,
then greatest url) beats the fetch that counts so far; only winning fetches
are parsed. The table is versioned by batch: a page's rows are those written
by the batch that chose its current fetch, so a replaced page's old rows are
no longer part of it and no row is ever duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.config import DAILY, MonitorConfig
from brandpulse.sources.pages import url_page_no
from brandpulse.sources.tables import LISTING_PAGES_SCHEMA
from brandpulse.streaming.mentions import FILES_PER_BATCH, PAGES_SCHEMA, fetch_keys, page_choices, start_stream, winning_records
from brandpulse.streaming.store import StreamStore

ROWS_SCHEMA = (
    "run_id bigint, page_no int, row_pos int, post_id string, title string, href string, "
    "time_text string, views_text string, replies_text string"
)


class PageExtractor:
    def __init__(self, store: StreamStore, config: MonitorConfig = DAILY):
        self.store = store
        self.config = config

    def pages(self, before: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        entries = self.store.read("pages", PAGES_SCHEMA, before, keys)
        best = entries.groupBy("run_id", "page_no").agg(
            F.max_by(F.struct("fetched_at", "url", "landed_at", "batch_id"), F.struct("fetched_at", "url")).alias("_p")
        )
        return best.select("run_id", "page_no", "_p.*")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        fetches = fetch_keys(batch).persist()
        keys = fetches.select("run_id", url_page_no("url").alias("page_no")).distinct()
        winners, _replaced = page_choices(fetches, self.pages(batch_id, keys), self.config)
        winners = winners.persist()
        records = winning_records(batch, winners).drop("landed_at")
        self.store.write("pages", winners, batch_id)
        self.store.write("rows", records, batch_id)
        self.store.commit(batch_id)
        winners.unpersist()
        fetches.unpersist()

    def table(self) -> DataFrame:
        """Rows of the fetch that currently counts for each page."""
        current = self.pages().select("run_id", "page_no", "batch_id")
        rows = self.store.read("rows", ROWS_SCHEMA)
        return rows.join(current, ["run_id", "page_no", "batch_id"], "left_semi").drop("batch_id")


def run_extract_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str, config: MonitorConfig = DAILY,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Extract listing rows from raw pages landing in ``source``; returns the current table."""
    extractor = PageExtractor(StreamStore(spark, out), config)
    query = start_stream(spark, source, LISTING_PAGES_SCHEMA, extractor, checkpoint, files_per_batch)
    query.awaitTermination()
    return extractor.table()
