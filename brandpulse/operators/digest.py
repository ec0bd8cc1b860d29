"""Per-run HTML digests of reported mentions.

Rows are rendered with built-in string expressions. Sections and bodies are
ordered string aggregations; a group is one run's mentions of one brand (or
one run's sections), which the listing page window bounds, so no group grows
with the size of the landed history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.config import (
    DIGEST_LINK_TEXT,
    DIGEST_STAMP_SUFFIX,
    DIGEST_SUBJECT_PREFIX,
    DIGEST_TABLE_HEADER,
    EMPTY_DIGEST_NOTICE,
    MonitorConfig,
)
from brandpulse.functions.stamps import run_day, run_minute
from brandpulse.functions.text import html_escape, shorten
from brandpulse.operators.joins import small_side

# Display orders and lexicons are configuration; more rows than this means
# the table is not what it should be, and it is then joined without a broadcast.
DISPLAY_ORDER_LIMIT = 100_000


def digest_rows(mentions: DataFrame, config: MonitorConfig = MonitorConfig()) -> DataFrame:
    """One escaped HTML table row per mention, the title shortened to ``title_width`` code points."""
    short = shorten("title", config.title_width)
    cells = [
        F.lit("<tr><td>"),
        html_escape("post_id"),
        F.lit("</td><td>"),
        html_escape(short),
        F.lit("</td><td>"),
        html_escape("replies"),
        F.lit("</td><td>"),
        html_escape("views"),
        F.lit("</td><td>"),
        html_escape("sentiment"),
        F.lit("</td><td>"),
        html_escape("time_text"),
        F.lit('</td><td><a href="'),
        html_escape("link"),
        F.lit(f'">{DIGEST_LINK_TEXT}</a></td></tr>'),
    ]
    return mentions.select(
        "run_id", "page_no", "row_pos", "brand", short.alias("short_title"), F.concat(*cells).alias("row_html")
    )


def attach_rank(rows: DataFrame, display_order: DataFrame) -> DataFrame:
    """Pair rows with their brand's display rank; brands the order does not list drop out."""
    order = display_order.select(F.col("label").alias("brand"), "display_rank")
    return rows.join(small_side(order, DISPLAY_ORDER_LIMIT), "brand")


def brand_sections(rows: DataFrame, display_order: DataFrame) -> DataFrame:
    """One HTML section per (run, listed brand): heading, table header, rows in page order."""
    ranked = attach_rank(rows, display_order)
    ordered = F.array_sort(F.collect_list(F.struct("page_no", "row_pos", "row_html")))
    grouped = ranked.groupBy("run_id", "brand", "display_rank").agg(
        F.count(F.lit(1)).alias("n_rows"), ordered.alias("_rows")
    )
    html = F.concat(
        F.lit("<h3>"),
        F.col("brand"),
        F.lit("</h3>" + DIGEST_TABLE_HEADER),
        F.array_join(F.transform("_rows", lambda r: r.getField("row_html")), ""),
        F.lit("</table>"),
    )
    return grouped.select("run_id", "brand", "display_rank", "n_rows", html.alias("html"))


def run_digests(
    runs: DataFrame, sections: DataFrame, config: MonitorConfig = MonitorConfig(), header: str | None = None
) -> DataFrame:
    """One digest per run: dated subject, stamp line and sections in display order, or the notice.

    A `header` (HTML), given here or by the settings, takes the place of the stamp line.
    """
    header = config.digest_header if header is None else header
    ordered = F.array_sort(F.collect_list(F.struct("display_rank", "brand", "html")))
    bodies = sections.groupBy("run_id").agg(
        F.array_join(F.transform(ordered, lambda s: s.getField("html")), "").alias("_sections")
    )
    stamped = runs.select(
        "run_id",
        run_day("run_ts", config.zone_hours).alias("_day"),
        run_minute("run_ts", config.zone_hours).alias("_minute"),
    )
    joined = stamped.join(bodies, "run_id", "left")
    stamp = F.concat(F.lit("<p>"), F.col("_minute"), F.lit(DIGEST_STAMP_SUFFIX)) if header is None else F.lit(header)
    body = F.when(F.col("_sections").isNull(), F.lit(EMPTY_DIGEST_NOTICE)).otherwise(F.concat(stamp, "_sections"))
    subject = F.concat(F.lit(DIGEST_SUBJECT_PREFIX), F.col("_day"))
    return joined.select("run_id", subject.alias("subject"), body.alias("body"))


def run_stamps(runs: DataFrame, config: MonitorConfig = MonitorConfig()) -> DataFrame:
    """Report stamps of each run at the board's zone: yyyyMMdd, yyyy-MM-dd, yyyy-MM-dd HH:mm."""
    from brandpulse.functions.stamps import run_date

    return runs.select(
        "run_id",
        run_date("run_ts", config.zone_hours).alias("run_date"),
        run_day("run_ts", config.zone_hours).alias("run_day"),
        run_minute("run_ts", config.zone_hours).alias("run_minute"),
    )
