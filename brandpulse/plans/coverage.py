"""Listing gaps: runs before which posts may have been missed.

A crawl lists only the newest pages of a board. If a run shares no post with
any run before it, the board has moved on by more than those pages, and posts
written in between may never have been listed. A run shares no post exactly
when all its posts are first seen in it, so counting first sightings decides
it, and runs are never joined to each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.functions.stamps import seconds_between
from brandpulse.operators.ordering import with_position
from brandpulse.operators.sequence import with_previous
from brandpulse.plans.mentions import Landing
from brandpulse.plans.pages import PageLanding


def gaps(runs: DataFrame, listed: DataFrame) -> DataFrame:
    """Runs without a post in common with an earlier run of their board, but for each board's first.

    ``runs`` has run_id, board_url and run_ts; ``listed`` has run_id and post_id.
    """
    # A run's place in time as one number: its minimum needs no sort of all listed posts.
    placed = with_position(runs.select("run_id", "board_url", "run_ts"), [F.col("run_ts"), F.col("run_id")], "place")
    seen = listed.distinct().join(placed, "run_id").checkpoint()
    first = seen.groupBy("board_url", "post_id").agg(F.min("place").alias("place"))
    new = first.groupBy("place").agg(F.count(F.lit(1)).alias("new")).join(placed.select("place", "run_id"), "place")
    new = new.groupBy("run_id").agg(F.sum("new").alias("new"))
    posts = seen.groupBy("run_id", "board_url", "run_ts").agg(F.count(F.lit(1)).alias("posts"))
    ordered = with_previous(posts, ["board_url"], ["run_ts", "run_id"], ["run_id", "run_ts"])
    cut_off = ordered.join(new, "run_id").where("new = posts and prev_run_id is not null")
    minutes = F.floor(seconds_between("prev_run_ts", "run_ts") / 60).cast("long")
    return cut_off.select("run_id", "board_url", "prev_run_id", minutes.alias("gap_minutes"))


def listing_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps of all boards, from parsed rows and raw pages; pinned notices, whose ids are labels, do not count."""
    landing = Landing(spark, folder)
    listed = landing.clean().select("run_id", "post_id").union(PageLanding(spark, folder).clean().select("run_id", "post_id"))
    return gaps(landing.tables.crawl_runs, listed.where(F.col("post_id").rlike("^[0-9]+$")))
