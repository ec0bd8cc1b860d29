"""Landed listing pages: page window, one fetch per page, decoding to text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandpulse.config import MonitorConfig
from brandpulse.operators.joins import small_side

# Fetches that a retry replaced; more than this are joined without a broadcast.
REPLACED_LIMIT = 500_000


def url_page_no(url: Column | str) -> Column:
    """The first ``page`` query parameter of a URL as a decimal integer, else NULL."""
    col = F.col(url) if isinstance(url, str) else url
    query = F.regexp_extract(col, r"^[^?#]*\?([^#]*)", 1)
    raw = F.regexp_extract(F.concat(F.lit("&"), query), r"&page=([^&]*)", 1)
    has_param = F.concat(F.lit("&"), query).rlike(r"&page=")
    # Numbers beyond the integer range are no page of any listing and give NULL too.
    return F.when(has_param & raw.rlike(r"^[0-9]+$"), raw.try_cast("int"))


def decode_utf8(body: Column | str) -> Column:
    """Bytes to text as UTF-8, whatever charset is declared.

    Each maximal ill-formed byte subsequence becomes one U+FFFD; a leading
    byte-order mark stays as U+FEFF.
    """
    col = F.col(body) if isinstance(body, str) else body
    return F.make_valid_utf8(col.cast("string"))


def with_page_no(pages: DataFrame) -> DataFrame:
    return pages.withColumn("page_no", url_page_no("url"))


def chosen_fetches(pages: DataFrame, config: MonitorConfig = MonitorConfig()) -> DataFrame:
    """(run_id, page_no, url, fetched_at) of the fetch that counts for each page.

    Inside the page window the fetch with the latest fetched_at counts, ties
    broken by the greater url. Only key columns are read, so bodies are not
    scanned; the partial aggregation keeps the shuffle at one row per page
    and map task.
    """
    keyed = with_page_no(pages.select("run_id", "url", "fetched_at")).where(
        F.col("page_no").between(config.first_page, config.last_page)
    )
    best = keyed.groupBy("run_id", "page_no").agg(F.max(F.struct("fetched_at", "url")).alias("best"))
    return best.select("run_id", "page_no", F.col("best.url").alias("url"), F.col("best.fetched_at").alias("fetched_at"))


def window_fetches(pages: DataFrame, config: MonitorConfig = MonitorConfig()) -> DataFrame:
    """All fetches inside the page window, with their page_no."""
    return with_page_no(pages).where(F.col("page_no").between(config.first_page, config.last_page))


def replaced_fetches(pages: DataFrame, config: MonitorConfig = MonitorConfig()) -> DataFrame:
    """Keys of the fetches inside the window that do not count. Only retried pages have any."""
    best = chosen_fetches(pages, config).select(
        "run_id", "page_no", F.col("url").alias("_url"), F.col("fetched_at").alias("_at")
    )
    keyed = window_fetches(pages.select("run_id", "url", "fetched_at"), config)
    counts = F.col("url").eqNullSafe(F.col("_url")) & F.col("fetched_at").eqNullSafe(F.col("_at"))
    return keyed.join(best, ["run_id", "page_no"]).where(~counts).select(
        F.col("run_id").alias("_run"), F.col("url").alias("_url"), F.col("fetched_at").alias("_at")
    ).distinct()


def decode_pages(pages: DataFrame, config: MonitorConfig = MonitorConfig()) -> DataFrame:
    """One decoded page per (run_id, page_no) inside the window: the fetch that counts.

    Error statuses are kept; such pages simply hold no listing rows. The few
    replaced fetches are removed where the bodies lie.
    """
    replaced = small_side(replaced_fetches(pages, config), REPLACED_LIMIT)
    same = (F.col("run_id") == F.col("_run")) & (F.col("url") == F.col("_url")) & F.col("fetched_at").eqNullSafe(F.col("_at"))
    kept = window_fetches(pages, config).where(F.col("run_id").isNotNull()).join(replaced, same, "left_anti")
    return kept.select(
        "run_id",
        "page_no",
        "url",
        "fetched_at",
        "http_status",
        decode_utf8("body").alias("html"),
        "landed_at",
    )
