"""Which daily runs would fail if a bad count or a missing link stopped them.

A strict run that meets such a row reports nothing and leaves the state as it
was. Rows of posts that are already in the state are passed over, so whether a
run fails depends on which runs before it went through. Runs are settled in
rounds: a run is settled once, for each of its bad rows, either a sound run
before it has reported the post, or no run before it that is still open could
have. The first open run is always settled, and mostly nearly all are at once.
Each round aggregates by post, so a post listed in every run costs no more
than one row for each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.config import BRAND_DAILY
from brandpulse.operators.tagging import tag_brand
from brandpulse.plans.mentions import Landing


def settle_runs(bad: DataFrame, tagged: DataFrame) -> DataFrame:
    """(run_id, failed) of the runs with bad rows.

    ``bad`` has the posts of bad rows and ``tagged`` those that a sound run
    reports, both as distinct (run_id, post_id) without posts of the saved state.
    """
    blank = bad.where("post_id = ''").select("run_id").distinct()
    runs = bad.select("run_id").distinct().join(blank.withColumn("failed", F.lit(True)), "run_id", "left").checkpoint()
    # Only posts of bad rows decide anything.
    telling = tagged.join(bad.select("post_id").distinct(), "post_id", "left_semi").checkpoint()
    while not runs.where("failed is null").isEmpty():
        known = telling.join(runs.withColumn("listed", F.lit(True)), "run_id", "left")
        sound = F.col("listed").isNull() | (F.col("failed") == F.lit(False))
        earliest = lambda condition, name: F.min(F.when(condition, F.col("run_id"))).alias(name)
        posts = known.groupBy("post_id").agg(
            earliest(F.coalesce(sound, F.lit(False)), "first_sound"), earliest(F.col("listed").isNotNull() & F.col("failed").isNull(), "first_open")
        )
        rows = bad.join(runs.where("failed is null").select("run_id"), "run_id", "left_semi").join(posts, "post_id", "left")
        reported = F.coalesce(F.col("first_sound") < F.col("run_id"), F.lit(False))
        unsure = F.coalesce(F.col("first_open") < F.col("run_id"), F.lit(False))
        found = rows.groupBy("run_id").agg(F.bool_or(~reported & ~unsure).alias("fails"), F.bool_and(reported).alias("passes"))
        verdict = F.when(F.col("fails"), True).when(F.col("passes"), False)
        runs = runs.join(found, "run_id", "left").select("run_id", F.coalesce("failed", verdict).alias("failed")).checkpoint()
    return runs


def strict_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every run with its outcome: whether it fails, the first row at which it does, and the mentions it reports."""
    landing = Landing(spark, folder)
    posts = tag_brand(landing.clean(), landing.lexicons(BRAND_DAILY).brand)
    posts = posts.select("run_id", "page_no", "row_pos", "post_id", "parse_error", "brand").checkpoint()
    new = posts.join(landing.seen(), "post_id", "left_anti").where("parse_error is not null or brand is not null").checkpoint()
    bad, tagged = new.where("parse_error is not null"), new.where("brand is not null")
    keys = ["run_id", "post_id"]
    named = tagged.where("post_id <> ''").select(*keys).distinct()
    failed = settle_runs(bad.select(*keys).distinct(), named).where("failed").select("run_id").checkpoint()

    sound = tagged.join(failed, "run_id", "left_anti")
    reported = sound.where("post_id <> ''").groupBy("post_id").agg(F.min("run_id").alias("run_id")).checkpoint()
    counts = sound.where("post_id = ''").select("run_id").union(sound.join(reported, keys, "left_semi").select("run_id"))
    counts = counts.groupBy("run_id").agg(F.count(F.lit(1)).alias("mentions"))
    stopped = bad.join(failed, "run_id", "left_semi").join(reported.withColumnRenamed("run_id", "reported_by"), "post_id", "left")
    stopped = stopped.where("reported_by is null or reported_by > run_id").groupBy("run_id").agg(
        F.min(F.struct("page_no", "row_pos", "parse_error")).alias("at")
    )
    runs = posts.select("run_id").distinct().join(stopped, "run_id", "left").join(counts, "run_id", "left")
    return runs.select(
        "run_id", F.col("at").isNotNull().alias("failed"), "at.page_no", "at.row_pos", "at.parse_error",
        F.coalesce("mentions", F.lit(0)).cast("long").alias("mentions"),
    )
