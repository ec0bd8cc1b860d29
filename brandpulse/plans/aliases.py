"""Brand aliases decided by hand: their evidence, the next lexicon, and the posts it finds in landed data.

Accepting a word changes the tag only of titles that hold it. The backfill
therefore never tags the history anew: it looks for accepted words in the
titles that the present lexicon leaves untagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.config import BRAND_DAILY
from brandpulse.functions.text import strip_ws
from brandpulse.operators.dedupe import first_run_mentions
from brandpulse.operators.substrings import occurrences
from brandpulse.operators.tagging import MENTION_COLUMNS, label_sentiment, tag_brand
from brandpulse.plans.mentions import Landing
from brandpulse.plans.text_mining import brand_alias_discovery
from brandpulse.session import fresh_dir


def decided_aliases(decisions: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(label, word, decision, reviewer, decided_at): the last decision on each new word for a label of the lexicon."""
    made = decisions.where("decision is not null").withColumn("word", strip_ws("word")).where("word <> ''")
    last = F.max_by(F.struct("decision", "reviewer", "decided_at"), F.struct("decided_at", "decision_id"))
    pairs = made.groupBy("label", "word").agg(last.alias("last")).select("label", "word", "last.*")
    terms = lexicon.select(F.explode("terms").alias("word")).distinct()
    return pairs.join(lexicon.select("label").distinct(), "label", "left_semi").join(terms, "word", "left_anti")


def next_lexicon(lexicon: DataFrame, decided: DataFrame) -> DataFrame:
    """The lexicon with accepted words added to their label, at its first entry if it has several."""
    added = decided.where("decision = 'accept'").groupBy("label").agg(F.sort_array(F.collect_set("word")).alias("added"))
    added = added.join(lexicon.groupBy("label").agg(F.min("priority").alias("priority")), "label")
    terms = F.concat("terms", F.coalesce("added", F.array().cast("array<string>")))
    return lexicon.join(added, ["label", "priority"], "left").withColumn("terms", terms).select(*lexicon.columns)


def open_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggested aliases on which nobody has decided yet."""
    decisions = Landing(spark, folder).tables.alias_decisions.where("decision is not null")
    made = decisions.select(F.col("label").alias("brand"), strip_ws("word").alias("token"))
    return brand_alias_discovery(spark, folder).join(made, ["brand", "token"], "left_anti")


def _decided(landing: Landing) -> tuple[DataFrame, DataFrame]:
    lexicon = landing.tables.lexicons.where(F.col("lexicon") == BRAND_DAILY)
    return lexicon, decided_aliases(landing.tables.alias_decisions, lexicon).checkpoint()


def alias_candidates_reviewed(spark: SparkSession, folder: str) -> DataFrame:
    """Decided aliases with their evidence in landed titles; the next lexicon and the open suggestions are written."""
    landing = Landing(spark, folder)
    posts = tag_brand(landing.clean().select("title").distinct(), landing.lexicons().brand).checkpoint()
    lexicon, decided = _decided(landing)
    next_lexicon(lexicon, decided).write.parquet(fresh_dir(spark, "next-lexicon"))
    open_suggestions(spark, folder).write.parquet(fresh_dir(spark, "open-suggestions"))
    hits = occurrences(posts, decided.select("label", "word"))
    count = lambda condition, name: F.count(F.when(condition, 1)).alias(name)
    evidence = hits.groupBy("label", "word").agg(
        count(F.col("brand") == F.col("label"), "known_titles"), count(F.col("brand").isNull(), "untagged_titles")
    )
    return decided.join(evidence, ["label", "word"], "left").na.fill(0, ["known_titles", "untagged_titles"]).select(
        "label", "word", "decision", "reviewer", "decided_at", "known_titles", "untagged_titles"
    )


def alias_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions of landed posts that only the next lexicon finds, in the first run that holds one."""
    landing = Landing(spark, folder)
    lexicon, decided = _decided(landing)
    priorities = lexicon.groupBy("label").agg(F.min("priority").alias("priority"))
    accepted = decided.where("decision = 'accept'").join(priorities, "label").select("label", "word", "priority")
    posts = tag_brand(landing.clean().where("post_id <> ''"), landing.lexicons().brand).checkpoint()
    untagged = posts.where("brand is null").drop("brand")
    titles = occurrences(untagged.select("title").distinct(), accepted)
    titles = titles.groupBy("title").agg(F.min_by("label", "priority").alias("brand"))
    known = posts.where("brand is not null").select("post_id").distinct()
    missed = untagged.join(titles, "title").join(known, "post_id", "left_anti")
    mentions = label_sentiment(missed, landing.lexicons().sentiment).select(*MENTION_COLUMNS).checkpoint()
    return first_run_mentions(mentions, landing.seen())
