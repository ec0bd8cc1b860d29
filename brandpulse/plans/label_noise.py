"""Agreement among annotators of title sentiment: a ceiling for what a lexicon or a classifier can reach.

Two labels of the same title by different annotators form a pair. The pairs are
counted from totals, annotator by annotator, and never formed: a title with
many labels costs one row for each annotator and sentiment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.functions.text import strip_ws
from brandpulse.plans.sql_fragments import strip
from brandpulse.sources.tables import read_table


def agreement(labels: DataFrame) -> DataFrame:
    """(annotator, pairs, agreed, agreement) for every annotator who shares a title with another.

    ``labels`` has title, sentiment and annotator; rows without a sentiment do not count.
    """
    cells = labels.where("sentiment is not null").groupBy(strip_ws("title").alias("title"), "annotator", "sentiment").count()
    cells = cells.select("*", F.col("count").alias("own"))
    same = cells.groupBy("title", "sentiment").agg(F.sum("own").alias("alike"))
    all_own = cells.groupBy("title", "annotator").agg(F.sum("own").alias("all_own"))
    everyone = cells.groupBy("title").agg(F.sum("own").alias("everyone"))
    joined = cells.join(same, ["title", "sentiment"]).join(all_own, ["title", "annotator"]).join(everyone, "title")
    found = joined.groupBy("annotator").agg(
        F.sum(F.col("own") * (F.col("everyone") - F.col("all_own"))).alias("pairs"),
        F.sum(F.col("own") * (F.col("alike") - F.col("own"))).alias("agreed"),
    )
    return found.where("pairs > 0").withColumn("agreement", F.col("agreed") / F.col("pairs"))


def annotator_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How often each annotator agrees with the others, over all hand labels."""
    return agreement(read_table(spark, folder, "title_labels"))


ANNOTATOR_AGREEMENT_SQL = f"""
WITH l AS (SELECT label_id, {strip('title')} AS title, sentiment, annotator FROM title_labels WHERE sentiment IS NOT NULL)
SELECT a.annotator, count(*) AS pairs, count(*) FILTER (WHERE a.sentiment = b.sentiment) AS agreed,
  count(*) FILTER (WHERE a.sentiment = b.sentiment) / count(*) AS agreement
FROM l a JOIN l b ON a.title = b.title AND a.annotator <> b.annotator
GROUP BY a.annotator
"""
