"""Reporting each post once: the saved state and the first-run rule.

A mention is reported if its post id is blank (blank ids are never
remembered), or if the id is not in the saved state and no mention of the
same id belongs to an earlier run. Every mention of a post in its first
tagged run is reported, repeats within that run included.

Plan: the first run of every id is one aggregation, ``min(order)`` grouped by
post id over the mentions. Partial aggregation collapses hot ids (pinned
notices repeat on every page of every run) inside each map task, so the
shuffle carries about one row per id and task. Saved ids are removed with a
semi join that leaves the growing state unshuffled when the mentioned ids
are few. The mentions then keep their first run with one join on
(post_id, run_id); that key spreads a hot id over its runs, so no task
receives all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exclude_seen(rows: DataFrame, seen: DataFrame, key: str = "post_id") -> DataFrame:
    """Rows whose id the saved state does not hold; repeats and blank ids all stay."""
    return rows.join(seen.select(F.col("post_id").alias(key)), key, "left_anti")


def _keep_first(mentions: DataFrame, firsts: DataFrame) -> DataFrame:
    """Mentions in their id's first run, plus every blank-id mention.

    Saved and blank ids never match a real run, so one left join on
    (post_id, run_id) decides every row.
    """
    flagged = firsts.withColumn("_first", F.lit(True))
    joined = mentions.join(flagged, ["post_id", "run_id"], "left")
    kept = joined.where((F.col("post_id") == "") | F.col("_first").isNotNull())
    return kept.select(*mentions.columns)


def drop_saved(firsts: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Remove posts the saved state holds.

    The state stays on the streamed side of a semi join against the posts
    mentioned now, so when those are few (a daily run) adaptive execution
    broadcasts them and the state is only scanned, never shuffled; the few
    saved posts found are then removed.
    """
    if seen is None:
        return firsts
    saved = seen.select("post_id").join(firsts.select("post_id"), "post_id", "left_semi")
    return firsts.join(saved, "post_id", "left_anti")


def first_run_mentions(mentions: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Mentions reported by the daily job when runs are taken in run_id order."""
    keyed = mentions.where(F.col("post_id") != "").select("post_id", "run_id")
    firsts = keyed.groupBy("post_id").agg(F.min("run_id").alias("run_id"))
    return _keep_first(mentions, drop_saved(firsts, seen))


def earliest_runs(arrivals: DataFrame) -> DataFrame:
    """The first run of each post by (landed_at, run_id), and the run after it.

    Returns post_id, run_id, landed_at, next_run and next_at. Only a post's two
    earliest runs matter; ranking up to two lets Spark drop the others before
    the shuffle, so a post that every run lists is no hot key.
    """
    runs = arrivals.groupBy("post_id", "run_id").agg(F.min("landed_at").alias("landed_at"))
    rank = F.row_number().over(Window.partitionBy("post_id").orderBy("landed_at", "run_id"))
    ranked = runs.withColumn("_rank", rank).where(F.col("_rank") <= 2)
    pick = lambda k: F.max(F.when(F.col("_rank") == k, F.struct("run_id", "landed_at")))
    found = ranked.groupBy("post_id").agg(pick(1).alias("_first"), pick(2).alias("_next"))
    return found.select(
        "post_id", "_first.run_id", "_first.landed_at",
        F.col("_next.run_id").alias("next_run"), F.col("_next.landed_at").alias("next_at"),
    )


def keep_unpreceded(mentions: DataFrame, firsts: DataFrame) -> DataFrame:
    """Blank-id mentions, and those of a post's first run that landed before any other run's.

    `firsts` comes from `earliest_runs`.
    """
    flagged = firsts.select("post_id", "run_id", "next_run", "next_at", F.lit(True).alias("_first"))
    joined = mentions.join(flagged, ["post_id", "run_id"], "left")
    preceded = (F.col("next_at") < F.col("landed_at")) | (
        (F.col("next_at") == F.col("landed_at")) & (F.col("next_run") < F.col("run_id"))
    )
    first = F.col("_first").isNotNull() & ~F.coalesce(preceded, F.lit(False))
    return joined.where((F.col("post_id") == "") | first).select(*mentions.columns)


def first_arrival_mentions(mentions: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Mentions reported when runs are taken in arrival order.

    A mention of id p is reported unless p is saved or a mention of p from a
    different run has a smaller (landed_at, run_id). So a later page of p's
    first run counts only if it landed before another run mentioned p.
    """
    firsts = earliest_runs(mentions.where(F.col("post_id") != ""))
    return keep_unpreceded(mentions, drop_saved(firsts, seen))


def advance_state(seen: DataFrame, reported: DataFrame) -> DataFrame:
    """New state: saved ids together with every non-blank reported id, each once."""
    new_ids = reported.where(F.col("post_id") != "").select("post_id")
    return seen.select("post_id").unionByName(new_ids).distinct()
