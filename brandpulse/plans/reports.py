"""Brand monitoring reports over mentions: daily counts, shares, trends, rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brandpulse.config import NEGATIVE, NEUTRAL, POSITIVE
from brandpulse.functions.stamps import run_day, run_minute, week_start
from brandpulse.functions.text import contains_any
from brandpulse.operators.sequence import with_previous, with_running_total
from brandpulse.operators.topk import top_k
from brandpulse.plans.mentions import Landing
from brandpulse.plans.sql_fragments import BASE, CLEAN_CTE, LEX_CTE, mentions_cte, with_ctes


def _with_day(mentions: DataFrame, runs: DataFrame) -> DataFrame:
    """Mentions of registered runs with the run's report day (UTC+9) and board."""
    stamped = runs.select("run_id", "board_url", run_day("run_ts").alias("run_day"))
    return mentions.join(stamped, "run_id")


def _posts(c: str = "post_id"):
    return F.count_distinct(F.when(F.col(c) != "", F.col(c)))


def brand_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per report day and brand: newly reported mentions, distinct posts and sentiment split."""
    landing = Landing(spark, folder)
    dated = _with_day(landing.reported(), landing.tables.crawl_runs)
    return dated.groupBy("run_day", "brand").agg(
        F.count(F.lit(1)).alias("mentions"),
        _posts().alias("posts"),
        F.count(F.when(F.col("sentiment") == POSITIVE, 1)).alias("positive"),
        F.count(F.when(F.col("sentiment") == NEGATIVE, 1)).alias("negative"),
        F.count(F.when(F.col("sentiment") == NEUTRAL, 1)).alias("neutral"),
    )


def brand_sentiment_share(spark: SparkSession, folder: str) -> DataFrame:
    """How each brand's reported mentions split across sentiment labels."""
    counts = Landing(spark, folder).reported().groupBy("brand", "sentiment").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("brand"))
    return counts.select("brand", "sentiment", "n", (F.col("n") / total).cast("double").alias("share"))


def weekly_share_of_voice(spark: SparkSession, folder: str) -> DataFrame:
    """Each brand's part of the distinct (post, brand) pairs of a week's daily mentions."""
    landing = Landing(spark, folder)
    dated = _with_day(landing.daily_mentions(), landing.tables.crawl_runs)
    pairs = (
        dated.where(F.col("post_id") != "")
        .select(week_start("run_day").alias("week_start"), "brand", "post_id")
        .distinct()
    )
    posts = pairs.groupBy("week_start", "brand").agg(F.count(F.lit(1)).alias("posts"))
    total = F.sum("posts").over(Window.partitionBy("week_start"))
    return posts.select("week_start", "brand", "posts", (F.col("posts") / total).cast("double").alias("share"))


def board_brand_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mentions and distinct posts per board and brand over the whole period."""
    landing = Landing(spark, folder)
    dated = _with_day(landing.daily_mentions(), landing.tables.crawl_runs)
    return dated.groupBy("board_url", "brand").agg(F.count(F.lit(1)).alias("mentions"), _posts().alias("posts"))


def top_posts_by_views(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most viewed posts of each brand (peak views), ties by post id."""
    mentions = Landing(spark, folder).daily_mentions().where(F.col("post_id") != "")
    latest = F.struct("run_id", "page_no", "row_pos")
    per_post = (
        mentions.groupBy("brand", "post_id")
        .agg(F.max("views").alias("views_max"), F.max_by("title", latest).alias("title"))
        .where(F.col("views_max").isNotNull())
    )
    ranked = top_k(per_post, ["brand"], [F.col("views_max").desc(), F.col("post_id")], k, ["post_id"])
    return ranked.select("brand", F.col("rank").cast("int").alias("rank"), "post_id", "views_max", "title")


def weekly_sentiment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly share of positive and negative mentions among each brand's reported mentions."""
    landing = Landing(spark, folder)
    dated = _with_day(landing.reported(), landing.tables.crawl_runs)
    weekly = dated.groupBy(week_start("run_day").alias("week_start"), "brand").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count(F.when(F.col("sentiment") == POSITIVE, 1)).alias("_pos"),
        F.count(F.when(F.col("sentiment") == NEGATIVE, 1)).alias("_neg"),
    )
    return weekly.select(
        "week_start",
        "brand",
        "mentions",
        (F.col("_pos") / F.col("mentions")).cast("double").alias("positive_share"),
        (F.col("_neg") / F.col("mentions")).cast("double").alias("negative_share"),
    )


def mixed_sentiment_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand, daily mentions whose titles hold both positive and negative terms."""
    landing = Landing(spark, folder)
    sentiment = landing.lexicons().sentiment
    terms = {e.label: e.usable for e in sentiment.entries}
    mixed = contains_any("title", terms.get(POSITIVE, ())) & contains_any("title", terms.get(NEGATIVE, ()))
    counts = landing.daily_mentions().groupBy("brand").agg(
        F.count(F.lit(1)).alias("mentions"), F.count(F.when(mixed, 1)).alias("mixed")
    )
    return counts.select("brand", "mentions", "mixed", (F.col("mixed") / F.col("mentions")).cast("double").alias("share"))


def trending_mentions(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per run and brand, the k mentioned posts whose peak views grew most since last listed."""
    landing = Landing(spark, folder)
    peaks = (
        landing.clean()
        .where(F.col("post_id") != "")
        .groupBy("post_id", "run_id")
        .agg(F.max("views").alias("v"))
        .where(F.col("v").isNotNull())
    )
    # A post can be listed in every run: the previous run is found by a range-partitioned scan.
    ordered = with_previous(peaks, ["post_id"], ["run_id"], ["run_id", "v"])
    growth = ordered.where(F.col("prev_run_id").isNotNull()).select(
        "post_id", "run_id", "prev_run_id", (F.col("v") - F.col("prev_v")).alias("gain")
    )
    pairs = landing.daily_mentions().where(F.col("post_id") != "").select("run_id", "brand", "post_id").distinct()
    scored = pairs.join(growth, ["post_id", "run_id"])
    ranked = top_k(scored, ["run_id", "brand"], [F.col("gain").desc(), F.col("post_id")], k, ["post_id"])
    return ranked.select("run_id", "brand", F.col("rank").cast("int").alias("rank"), "post_id", "prev_run_id", "gain")


def post_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Life of each listed post: first and last run, runs, rows, peak counts, title variants."""
    rows = Landing(spark, folder).clean().where(F.col("post_id") != "")
    return rows.groupBy("post_id").agg(
        F.min("run_id").alias("first_run_id"),
        F.max("run_id").alias("last_run_id"),
        F.count_distinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("rows"),
        F.max("views").alias("max_views"),
        F.max("replies").alias("max_replies"),
        F.count_distinct("title").alias("titles"),
    )


def title_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Runs in which a post's title differs from its title in the post's previous run."""
    from brandpulse.operators.lexicon import tag_label

    landing = Landing(spark, folder)
    first_row = F.struct("page_no", "row_pos")
    per_run = (
        landing.clean()
        .where(F.col("post_id") != "")
        .groupBy("post_id", "run_id")
        .agg(F.min_by("title", first_row).alias("title"))
    )
    ordered = with_previous(per_run, ["post_id"], ["run_id"], ["run_id", "title"])
    edits = ordered.select(
        "post_id",
        "run_id",
        "prev_run_id",
        F.col("prev_title").alias("old_title"),
        F.col("title").alias("new_title"),
    ).where(F.col("prev_run_id").isNotNull() & (F.col("old_title") != F.col("new_title")))
    brand = landing.lexicons().brand
    return edits.select(
        "post_id",
        "run_id",
        "prev_run_id",
        "old_title",
        "new_title",
        tag_label(spark, F.col("old_title"), brand).alias("old_brand"),
        tag_label(spark, F.col("new_title"), brand).alias("new_brand"),
    )


def approx_distinct_posts_daily(spark: SparkSession, folder: str, lg_entries: int = 14) -> DataFrame:
    """Daily distinct posts per brand from a theta sketch.

    The sketch keeps every hash below 2^lg_entries distinct posts (exact
    there) and has a relative standard error of about 1/sqrt(2^lg_entries)
    above, 0.8% at the default.
    """
    landing = Landing(spark, folder)
    dated = _with_day(landing.daily_mentions(), landing.tables.crawl_runs)
    ids = F.when(F.col("post_id") != "", F.col("post_id"))
    sketches = dated.groupBy("run_day", "brand").agg(F.theta_sketch_agg(ids, lg_entries).alias("_sketch"))
    return sketches.select("run_day", "brand", F.theta_sketch_estimate("_sketch").cast("bigint").alias("posts"))


def approx_views_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of per-post peak views for each brand.

    ``percentile_approx`` keeps rank error within n / accuracy.
    """
    mentions = Landing(spark, folder).daily_mentions().where(F.col("post_id") != "")
    peaks = mentions.groupBy("brand", "post_id").agg(F.max("views").alias("views_max")).where(
        F.col("views_max").isNotNull()
    )
    q = F.percentile_approx("views_max", [0.5, 0.9], accuracy)
    agg = peaks.groupBy("brand").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "brand", "n", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90")
    )


def snapshot_vs_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: snapshot mentions, daily mentions and mentions the daily job reports."""
    from brandpulse.config import BRAND_SNAPSHOT

    landing = Landing(spark, folder)
    runs = landing.clean().select("run_id").distinct()
    snap = landing.mentions(BRAND_SNAPSHOT).groupBy("run_id").agg(F.count(F.lit(1)).alias("snapshot"))
    daily = landing.daily_mentions().groupBy("run_id").agg(F.count(F.lit(1)).alias("daily"))
    emitted = landing.reported().groupBy("run_id").agg(F.count(F.lit(1)).alias("emitted"))
    zero = F.lit(0).cast("bigint")
    joined = runs.join(snap, "run_id", "left").join(daily, "run_id", "left").join(emitted, "run_id", "left")
    return joined.select(
        "run_id",
        F.coalesce("snapshot", zero).alias("snapshot"),
        F.coalesce("daily", zero).alias("daily"),
        F.coalesce("emitted", zero).alias("emitted"),
    )


def suppressed_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: daily mentions split into reported, hidden by the saved state, hidden by history."""
    landing = Landing(spark, folder)
    daily = landing.checkpointed(landing.daily_mentions())
    from brandpulse.operators.dedupe import first_run_mentions

    reported = first_run_mentions(daily, landing.seen()).select("run_id", "page_no", "row_pos").withColumn(
        "_emitted", F.lit(True)
    )
    saved = landing.seen().withColumn("_saved", F.lit(True))
    flagged = daily.join(reported, ["run_id", "page_no", "row_pos"], "left").join(saved, "post_id", "left")
    counts = flagged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count("_emitted").alias("emitted"),
        F.count(F.when(F.col("_emitted").isNull() & F.col("_saved").isNotNull(), 1)).alias("by_state"),
    )
    return counts.select(
        "run_id", "mentions", "emitted", "by_state", (F.col("mentions") - F.col("emitted") - F.col("by_state")).alias("by_history")
    )


def seen_state_growth(spark: SparkSession, folder: str) -> DataFrame:
    """How the saved state grows run by run when the daily job replays the runs in order."""
    landing = Landing(spark, folder)
    runs = landing.clean().select("run_id").distinct()
    new_ids = (
        landing.reported()
        .where(F.col("post_id") != "")
        .groupBy("run_id")
        .agg(F.count_distinct("post_id").alias("new_ids"))
    )
    base = landing.seen().count()
    per_run = runs.join(new_ids, "run_id", "left").select("run_id", F.coalesce("new_ids", F.lit(0).cast("bigint")).alias("new_ids"))
    totals = with_running_total(per_run, ["run_id"], "new_ids", "_added")
    return totals.select("run_id", "new_ids", (F.lit(base) + F.col("_added")).cast("bigint").alias("state_size"))


# -- reference SQL (DuckDB) of the exact reports above, used by the tests --



_DAY = "strftime(c.run_ts + INTERVAL 9 HOUR, '%Y-%m-%d')"
_WEEK = f"CAST(date_trunc('week', CAST({_DAY} AS DATE)) AS DATE)"
_DAILY = with_ctes(CLEAN_CTE, LEX_CTE, mentions_cte("daily", "brand_daily"))

BRAND_DAILY_COUNTS_SQL = BASE + f"""
SELECT {_DAY} AS run_day, r.brand, count(*) AS mentions,
  count(DISTINCT CASE WHEN r.post_id <> '' THEN r.post_id END) AS posts,
  count(*) FILTER (WHERE r.sentiment = '긍정') AS positive,
  count(*) FILTER (WHERE r.sentiment = '부정') AS negative,
  count(*) FILTER (WHERE r.sentiment = '중립') AS neutral
FROM reported r JOIN crawl_runs c ON c.run_id = r.run_id GROUP BY 1, 2
"""

BRAND_SENTIMENT_SHARE_SQL = BASE + """
SELECT brand, sentiment, count(*) AS n,
  count(*) / sum(count(*)) OVER (PARTITION BY brand) AS share
FROM reported GROUP BY 1, 2
"""

WEEKLY_SHARE_OF_VOICE_SQL = _DAILY + f"""
, pairs AS (
  SELECT DISTINCT {_WEEK} AS week_start, d.brand, d.post_id
  FROM daily d JOIN crawl_runs c ON c.run_id = d.run_id WHERE d.post_id <> ''
)
SELECT week_start, brand, count(*) AS posts, count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS share
FROM pairs GROUP BY 1, 2
"""

BOARD_BRAND_MATRIX_SQL = _DAILY + """
SELECT c.board_url, d.brand, count(*) AS mentions,
  count(DISTINCT CASE WHEN d.post_id <> '' THEN d.post_id END) AS posts
FROM daily d JOIN crawl_runs c ON c.run_id = d.run_id GROUP BY 1, 2
"""

TOP_POSTS_BY_VIEWS_SQL = _DAILY + """
, per_post AS (
  SELECT brand, post_id, max(views) AS views_max, arg_max(title, (run_id, page_no, row_pos)) AS title
  FROM daily WHERE post_id <> '' GROUP BY 1, 2 HAVING max(views) IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY brand ORDER BY views_max DESC, post_id) AS rank FROM per_post
)
SELECT brand, CAST(rank AS INTEGER) AS rank, post_id, views_max, title FROM ranked WHERE rank <= 10
"""

WEEKLY_SENTIMENT_TREND_SQL = BASE + f"""
SELECT {_WEEK} AS week_start, r.brand, count(*) AS mentions,
  count(*) FILTER (WHERE r.sentiment = '긍정') / count(*) AS positive_share,
  count(*) FILTER (WHERE r.sentiment = '부정') / count(*) AS negative_share
FROM reported r JOIN crawl_runs c ON c.run_id = r.run_id GROUP BY 1, 2
"""

MIXED_SENTIMENT_TITLES_SQL = _DAILY + """
, flags AS (
  SELECT d.brand,
    EXISTS (SELECT 1 FROM lex l WHERE l.lexicon = 'sentiment' AND l.label = '긍정' AND l.term <> '' AND contains(d.title, l.term))
    AND EXISTS (SELECT 1 FROM lex l WHERE l.lexicon = 'sentiment' AND l.label = '부정' AND l.term <> '' AND contains(d.title, l.term)) AS mixed
  FROM daily d
)
SELECT brand, count(*) AS mentions, count(*) FILTER (WHERE mixed) AS mixed,
  count(*) FILTER (WHERE mixed) / count(*) AS share
FROM flags GROUP BY 1
"""

TRENDING_MENTIONS_SQL = _DAILY + """
, peaks AS (
  SELECT post_id, run_id, max(views) AS v FROM clean WHERE post_id <> '' GROUP BY 1, 2 HAVING max(views) IS NOT NULL
), growth AS (
  SELECT post_id, run_id, lag(run_id) OVER w AS prev_run_id, v - lag(v) OVER w AS gain
  FROM peaks WINDOW w AS (PARTITION BY post_id ORDER BY run_id)
), pairs AS (
  SELECT DISTINCT run_id, brand, post_id FROM daily WHERE post_id <> ''
), ranked AS (
  SELECT p.run_id, p.brand, p.post_id, g.prev_run_id, g.gain,
    row_number() OVER (PARTITION BY p.run_id, p.brand ORDER BY g.gain DESC, p.post_id) AS rank
  FROM pairs p JOIN growth g ON g.post_id = p.post_id AND g.run_id = p.run_id WHERE g.prev_run_id IS NOT NULL
)
SELECT run_id, brand, CAST(rank AS INTEGER) AS rank, post_id, prev_run_id, gain FROM ranked WHERE rank <= 5
"""

POST_ACTIVITY_SQL = with_ctes(CLEAN_CTE) + """
SELECT post_id, min(run_id) AS first_run_id, max(run_id) AS last_run_id, count(DISTINCT run_id) AS runs,
  count(*) AS rows, max(views) AS max_views, max(replies) AS max_replies, count(DISTINCT title) AS titles
FROM clean WHERE post_id <> '' GROUP BY 1
"""

TITLE_EDITS_SQL = with_ctes(CLEAN_CTE, LEX_CTE) + """
, per_run AS (
  SELECT post_id, run_id, arg_min(title, (page_no, row_pos)) AS title FROM clean WHERE post_id <> '' GROUP BY 1, 2
), edits AS (
  SELECT post_id, run_id, lag(run_id) OVER w AS prev_run_id, lag(title) OVER w AS old_title, title AS new_title
  FROM per_run WINDOW w AS (PARTITION BY post_id ORDER BY run_id)
)
SELECT post_id, run_id, prev_run_id, old_title, new_title,
  (SELECT l.label FROM lex l WHERE l.lexicon = 'brand_daily' AND l.term <> '' AND contains(old_title, l.term) ORDER BY l.priority LIMIT 1) AS old_brand,
  (SELECT l.label FROM lex l WHERE l.lexicon = 'brand_daily' AND l.term <> '' AND contains(new_title, l.term) ORDER BY l.priority LIMIT 1) AS new_brand
FROM edits WHERE prev_run_id IS NOT NULL AND old_title <> new_title
"""

SNAPSHOT_VS_DAILY_RUNS_SQL = BASE.rstrip() + "," + mentions_cte("snap", "brand_snapshot") + """
SELECT r.run_id,
  (SELECT count(*) FROM snap s WHERE s.run_id = r.run_id) AS snapshot,
  (SELECT count(*) FROM daily d WHERE d.run_id = r.run_id) AS daily,
  (SELECT count(*) FROM reported e WHERE e.run_id = r.run_id) AS emitted
FROM (SELECT DISTINCT run_id FROM clean) r
"""

SUPPRESSED_BY_STATE_SQL = BASE + """
, flagged AS (
  SELECT d.run_id,
    EXISTS (SELECT 1 FROM reported r WHERE r.run_id = d.run_id AND r.page_no = d.page_no AND r.row_pos = d.row_pos) AS emitted,
    d.post_id IN (SELECT post_id FROM seen) AS saved
  FROM daily d
)
SELECT run_id, count(*) AS mentions, count(*) FILTER (WHERE emitted) AS emitted,
  count(*) FILTER (WHERE NOT emitted AND saved) AS by_state,
  count(*) FILTER (WHERE NOT emitted AND NOT saved) AS by_history
FROM flagged GROUP BY 1
"""

SEEN_STATE_GROWTH_SQL = BASE + """
, runs AS (SELECT DISTINCT run_id FROM clean),
new_ids AS (SELECT run_id, count(DISTINCT post_id) AS n FROM reported WHERE post_id <> '' GROUP BY 1)
SELECT r.run_id, coalesce(n.n, 0) AS new_ids,
  (SELECT count(*) FROM seen) + sum(coalesce(n.n, 0)) OVER (ORDER BY r.run_id) AS state_size
FROM runs r LEFT JOIN new_ids n ON n.run_id = r.run_id
"""


def report_latency(spark: SparkSession, folder: str) -> DataFrame:
    """How stale each run's reported posts are when the digest goes out.

    A post time shown as ``HH:mm`` is on the run's own day at UTC+9; its
    latency is the minutes from that time to the run's minute at UTC+9 (a
    time later than the run, left by clock skew, counts as 0). Times shown as
    a date (``MM.dd``) are older than the run's day and are counted apart.
    """
    landing = Landing(spark, folder)
    runs = landing.tables.crawl_runs.select("run_id", run_minute("run_ts").alias("_minute"))
    dated = landing.reported().select("run_id", "time_text").join(runs, "run_id")
    hm = F.regexp_extract("time_text", r"^([01][0-9]|2[0-3]):([0-5][0-9])$", 0)
    posted = F.when(hm != "", F.split(hm, ":")[0].cast("int") * 60 + F.split(hm, ":")[1].cast("int"))
    run_at = F.substring("_minute", 12, 2).cast("int") * 60 + F.substring("_minute", 15, 2).cast("int")
    minutes = F.when(posted.isNotNull(), F.greatest(run_at - posted, F.lit(0)))
    scored = dated.select("run_id", minutes.alias("minutes"), F.col("time_text").rlike(r"^[0-9]{2}\.[0-9]{2}$").alias("_older"))
    return scored.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("reported"),
        F.count("minutes").alias("same_day"),
        F.count(F.when(F.col("_older"), 1)).alias("older"),
        F.percentile_approx("minutes", 0.5, 10_000).cast("bigint").alias("median_minutes"),
        F.max("minutes").cast("bigint").alias("max_minutes"),
    )
