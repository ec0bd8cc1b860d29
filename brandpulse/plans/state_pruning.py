"""A saved state that stops growing: ids that no board can list again are dropped.

Boards number their posts upwards and list the newest, so a post whose number
lies below everything that any board still shows will not come back, and its
id no longer has to be remembered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brandpulse.functions.keys import numeric_first_key
from brandpulse.functions.stamps import seconds_between
from brandpulse.operators.dedupe import advance_state
from brandpulse.plans.mentions import Landing
from brandpulse.plans.pages import PageLanding
from brandpulse.session import fresh_dir
from brandpulse.sinks.state_file import ordered_state, write_state

# Runs of a board's last days tell what it can still list; a week leaves room for late landings.
RECENT_DAYS = 7


def _numbered(post_id: str) -> Column:
    return F.col(post_id).rlike(r"\A[0-9]+\z")


def prune_state(ids: DataFrame, runs: DataFrame, listed: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """The `ids` (post_id) without numbers below the smallest post in any board's recent runs.

    A board's recent runs are those at most `days` before its latest one, of the runs that list a numbered post.
    `runs` has run_id, board_url and run_ts; `listed` has run_id and post_id. Labels and ids that are not plain
    numbers stay, and so does everything if no run lists a numbered post.
    """
    number = numeric_first_key("post_id")
    lowest = listed.where(_numbered("post_id")).groupBy("run_id").agg(F.min(number).alias("lowest"))
    dated = runs.join(lowest, "run_id").withColumn("last_ts", F.max("run_ts").over(Window.partitionBy("board_url")))
    recent = dated.where(seconds_between("run_ts", "last_ts") <= days * 86_400)
    floor = recent.agg(F.min("lowest")).first()[0]
    return ids if floor is None else ids.where(~_numbered("post_id") | (number >= F.lit(floor)))


def prune_seen_state(spark: SparkSession, folder: str) -> DataFrame:
    """The advanced state without ids that are out of reach, in file order; the state file is written."""
    landing = Landing(spark, folder)
    listed = landing.clean().select("run_id", "post_id").union(PageLanding(spark, folder).clean().select("run_id", "post_id"))
    state = advance_state(landing.seen(), landing.reported())
    kept = ordered_state(prune_state(state, landing.tables.crawl_runs, listed))
    write_state(kept, fresh_dir(spark, "state"))
    return kept
