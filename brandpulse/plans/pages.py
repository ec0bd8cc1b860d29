"""Jobs over raw landed HTML pages: decoding, row extraction and the mention jobs.

Rows are extracted from every fetch inside the page window where the fetch
lies; the choice of one fetch per page (latest fetched_at, then greatest url)
is then applied to the extracted rows with a semi join on key columns. The
HTML bodies are therefore never shuffled; only the much smaller records are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.config import BRAND_SNAPSHOT, DAILY, SNAPSHOT, MonitorConfig
from brandpulse.operators.tagging import MENTION_COLUMNS
from brandpulse.operators.validate import clean_extracted
from brandpulse.plans.jobs import JobPaths, materialize, report
from brandpulse.plans.mentions import Landing
from brandpulse.session import fresh_dir
from brandpulse.sinks.state_file import ordered_state, write_state
from brandpulse.sources.html_rows import extract_list_links, extract_rows
from brandpulse.sources.pages import chosen_fetches, decode_pages, decode_utf8, url_page_no, window_fetches

FETCH_KEYS = ("run_id", "page_no", "url", "fetched_at", "landed_at")


def page_records(pages: DataFrame, config: MonitorConfig = DAILY) -> DataFrame:
    """Raw records of the fetch that counts for each page, with that fetch's landed_at."""
    fetches = window_fetches(pages, config).select(*FETCH_KEYS, decode_utf8("body").alias("html"))
    records = extract_rows(fetches, FETCH_KEYS)
    chosen = chosen_fetches(pages, config)
    kept = records.join(chosen, ["run_id", "page_no", "url", "fetched_at"], "left_semi")
    return kept.drop("url", "fetched_at")


class PageLanding(Landing):
    """A landing folder whose boards land raw HTML pages instead of parsed rows."""

    def __init__(self, *args, listing_pages: DataFrame | None = None, **options):
        super().__init__(*args, **options)
        self.listing_pages = listing_pages

    def clean(self, keep: tuple[str, ...] = ()) -> DataFrame:
        landed = self.tables.listing_pages if self.listing_pages is None else self.listing_pages
        records = page_records(self.of_runs(landed), self.config)
        return clean_extracted(records, self.config, keep)


def decode_pages_query(spark: SparkSession, folder: str) -> DataFrame:
    """One decoded page per (run_id, page_no) inside the window."""
    pages = decode_pages(Landing(spark, folder).tables.listing_pages)
    return pages.select("run_id", "page_no", "url", "fetched_at", "http_status", "html")


def extract_rows_query(spark: SparkSession, folder: str) -> DataFrame:
    """One raw record per tr element of each decoded page."""
    records = page_records(Landing(spark, folder).tables.listing_pages)
    return records.drop("landed_at")


def snapshot_report(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot job from raw HTML: decode, extract, tag, export CSV and digest."""
    landing = PageLanding(spark, folder, SNAPSHOT)
    paths = JobPaths(fresh_dir(spark, "snapshot-report"))
    mentions = materialize(landing.mentions(BRAND_SNAPSHOT), paths.mentions)
    report(landing, mentions, paths)
    return mentions.select(*MENTION_COLUMNS)


def incremental_report(spark: SparkSession, folder: str) -> DataFrame:
    """The daily job from raw HTML: decode, extract, tag, drop reported posts, export, digest, state."""
    from brandpulse.operators.dedupe import advance_state

    landing = PageLanding(spark, folder, DAILY)
    paths = JobPaths(fresh_dir(spark, "daily-report"))
    mentions = materialize(landing.reported(), paths.mentions)
    report(landing, mentions, paths)
    write_state(ordered_state(advance_state(landing.seen(), mentions)), paths.state)
    return mentions.select(*MENTION_COLUMNS)


def page_fetch_health(spark: SparkSession, folder: str, config: MonitorConfig = DAILY) -> DataFrame:
    """Per-run fetch report: window coverage, error pages, retries, stray pages, bad bytes."""
    pages = Landing(spark, folder, config).tables.listing_pages
    fetches = pages.select(
        "run_id", "url", "fetched_at", "http_status", url_page_no("url").alias("page_no"),
        (~F.is_valid_utf8(F.col("body").cast("string"))).alias("bad"),
    )
    in_window = F.col("page_no").between(config.first_page, config.last_page)
    per_run = fetches.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(~F.coalesce(in_window, F.lit(False)), 1)).alias("out_of_window"),
        (F.lit(config.last_page - config.first_page + 1) - F.count_distinct(F.when(in_window, F.col("page_no"))))
        .cast("bigint")
        .alias("missing_pages"),
    )
    chosen = fetches.join(chosen_fetches(pages, config), ["run_id", "page_no", "url", "fetched_at"], "left_semi")
    chosen_stats = chosen.groupBy("run_id").agg(
        F.count(F.when(F.col("http_status") == 200, 1)).alias("ok_pages"),
        F.count(F.when(F.col("http_status") != 200, 1)).alias("error_pages"),
        F.count(F.when(F.col("bad"), 1)).alias("bad_bytes"),
    )
    retried = (
        fetches.groupBy("run_id", "url")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("run_id")
        .agg(F.count(F.when(F.col("n") > 1, 1)).alias("retried"))
    )
    joined = per_run.join(chosen_stats, "run_id", "left").join(retried, "run_id", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "run_id",
        "fetches",
        "out_of_window",
        F.coalesce("ok_pages", zero).alias("ok_pages"),
        F.coalesce("error_pages", zero).alias("error_pages"),
        F.coalesce("bad_bytes", zero).alias("bad_bytes"),
        "missing_pages",
        F.coalesce("retried", zero).alias("retried"),
    )


def extract_list_links_query(spark: SparkSession, folder: str) -> DataFrame:
    """Links of list items of arbitrary crawled pages."""
    pages = Landing(spark, folder).tables.pages
    return extract_list_links(pages.where(F.col("html").isNotNull()))


# -- reference SQL (DuckDB) of the fetch report, used by the tests ---------

PAGE_FETCH_HEALTH_SQL = """
WITH fetches AS (
  SELECT run_id, url, fetched_at, http_status, body,
    CASE WHEN regexp_matches('&' || coalesce(regexp_extract(url, '^[^?#]*\\?([^#]*)', 1), ''), '&page=')
          AND regexp_full_match(regexp_extract('&' || coalesce(regexp_extract(url, '^[^?#]*\\?([^#]*)', 1), ''), '&page=([^&]*)', 1), '[0-9]{1,9}')
         THEN CAST(regexp_extract('&' || coalesce(regexp_extract(url, '^[^?#]*\\?([^#]*)', 1), ''), '&page=([^&]*)', 1) AS INTEGER) END AS page_no
  FROM listing_pages
), chosen AS (
  SELECT run_id, page_no, arg_max(http_status, (fetched_at, url)) AS http_status,
    arg_max(try(decode(body)) IS NULL, (fetched_at, url)) AS bad
  FROM fetches WHERE page_no BETWEEN 1 AND 20 GROUP BY 1, 2
), per_run AS (
  SELECT run_id, count(*) AS fetches,
    count(*) FILTER (WHERE page_no IS NULL OR page_no NOT BETWEEN 1 AND 20) AS out_of_window,
    20 - count(DISTINCT page_no) FILTER (WHERE page_no BETWEEN 1 AND 20) AS missing_pages
  FROM fetches GROUP BY 1
), retries AS (
  SELECT run_id, count(*) FILTER (WHERE n > 1) AS retried FROM (SELECT run_id, url, count(*) AS n FROM fetches GROUP BY 1, 2) GROUP BY 1
)
SELECT p.run_id, p.fetches, p.out_of_window,
  coalesce((SELECT count(*) FROM chosen c WHERE c.run_id = p.run_id AND c.http_status = 200), 0) AS ok_pages,
  coalesce((SELECT count(*) FROM chosen c WHERE c.run_id = p.run_id AND c.http_status <> 200), 0) AS error_pages,
  coalesce((SELECT count(*) FROM chosen c WHERE c.run_id = p.run_id AND c.bad), 0) AS bad_bytes,
  p.missing_pages, coalesce(r.retried, 0) AS retried
FROM per_run p LEFT JOIN retries r ON r.run_id = p.run_id
"""
