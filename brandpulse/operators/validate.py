"""Landing rule, validation and typing of raw listing rows.

A page (run_id, page_no) may land more than once; only its earliest landing
counts, and identical rows of it count once. The page window then limits the
pages, the required-field rule drops incomplete rows, and the kept rows are
typed. Bad counts or a missing link never fail the job: they become NULL and
are named in ``parse_error``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brandpulse.config import MonitorConfig
from brandpulse.functions.counts import optional_count, parse_count
from brandpulse.functions.text import strip_ws

REQUIRED_FIELDS = ("post_id", "title", "time_text", "views_text")

CLEAN_COLUMNS = (
    "run_id",
    "page_no",
    "row_pos",
    "post_id",
    "title",
    "link",
    "time_text",
    "views",
    "replies",
    "parse_error",
)


def earliest_landing(rows: DataFrame, config: MonitorConfig = MonitorConfig()) -> DataFrame:
    """Rows of each page's earliest landing inside the page window, copies once.

    One shuffle on (run_id, page_no) and one sort by (landed_at, row_pos)
    inside each page: the earliest landing is the first row's landed_at, and
    a copy is a row whose predecessor has the same landed_at and row_pos
    (rows equal in run, page, position and landing time are copies). No
    group is larger than one page's landings.
    """
    in_window = rows.where(F.col("page_no").between(config.first_page, config.last_page))
    page = Window.partitionBy("run_id", "page_no").orderBy("landed_at", "row_pos")
    marked = in_window.select(
        "*",
        F.first("landed_at").over(page).alias("_first"),
        F.lag("row_pos").over(page).alias("_prev_pos"),
        F.lag("landed_at").over(page).alias("_prev_at"),
    )
    copy = (F.col("_prev_pos") == F.col("row_pos")) & (F.col("_prev_at") == F.col("landed_at"))
    kept = marked.where((F.col("landed_at") == F.col("_first")) & ~F.coalesce(copy, F.lit(False)))
    return kept.drop("_first", "_prev_pos", "_prev_at")


def missing_fields(rows: DataFrame) -> DataFrame:
    """Adds ``missing``: names of NULL required fields joined by ',', NULL when none is."""
    names = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_FIELDS])
    return rows.withColumn("missing", F.when(names != "", names))


def type_rows(rows: DataFrame, config: MonitorConfig = MonitorConfig(), keep: tuple[str, ...] = ()) -> DataFrame:
    """Strip texts, parse counts, build the absolute link and the parse-error note."""
    views = parse_count("views_text")
    replies = optional_count("replies_text")
    link = F.when(F.col("href").isNotNull(), F.concat(F.lit(config.origin), F.col("href")))
    typed = rows.select(
        "run_id",
        "page_no",
        "row_pos",
        strip_ws("post_id").alias("post_id"),
        strip_ws("title").alias("title"),
        link.alias("link"),
        strip_ws("time_text").alias("time_text"),
        views.alias("views"),
        replies.alias("replies"),
        *keep,
    )
    note = F.concat_ws(
        ",",
        F.when(F.col("views").isNull(), F.lit("views")),
        F.when(F.col("replies").isNull(), F.lit("replies")),
        F.when(F.col("link").isNull(), F.lit("link")),
    )
    return typed.withColumn("parse_error", F.when(note != "", note))


def require_fields(rows: DataFrame) -> DataFrame:
    """Keep rows whose required elements are present; an empty text counts as present."""
    return rows.dropna(subset=list(REQUIRED_FIELDS))


def fail_on_errors(typed: DataFrame) -> DataFrame:
    """The same rows; the job stops at the first one whose count or link cannot be read."""
    reason = F.concat(F.lit("unreadable "), F.col("parse_error"), F.lit(" in post "), F.coalesce("post_id", F.lit("")))
    return typed.where(F.when(F.col("parse_error").isNull(), True).otherwise(F.raise_error(reason).cast("boolean")))


def clean_posts(
    rows: DataFrame, config: MonitorConfig = MonitorConfig(), keep: tuple[str, ...] = (), strict: bool = False
) -> DataFrame:
    """Validated, typed listing rows: one per kept row of the earliest landing of each page.

    With `strict`, a bad count or a missing link stops the job instead of being noted.
    """
    kept = require_fields(earliest_landing(rows, config))
    typed = type_rows(kept, config, keep)
    if strict:
        typed = fail_on_errors(typed)
    return typed.select(*CLEAN_COLUMNS, *keep)


def clean_extracted(rows: DataFrame, config: MonitorConfig = MonitorConfig(), keep: tuple[str, ...] = ()) -> DataFrame:
    """The validation rules for rows extracted from pages that are already one fetch per page."""
    in_window = rows.where(F.col("page_no").between(config.first_page, config.last_page))
    typed = type_rows(require_fields(in_window), config, keep)
    if config.strict:
        typed = fail_on_errors(typed)
    return typed.select(*CLEAN_COLUMNS, *keep)


def quarantine_rows(rows: DataFrame, config: MonitorConfig = MonitorConfig()) -> DataFrame:
    """Rows of the earliest landings that are dropped or kept with a parse error, with the reason."""
    landed = missing_fields(earliest_landing(rows, config))
    typed = type_rows(landed, config, keep=("missing",))
    reason = F.when(F.col("missing").isNotNull(), F.concat(F.lit("missing:"), F.col("missing"))).otherwise(
        F.col("parse_error")
    )
    return typed.select("run_id", "page_no", "row_pos", reason.alias("reason")).where(F.col("reason").isNotNull())
