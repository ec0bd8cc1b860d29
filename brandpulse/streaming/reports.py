"""Outputs kept current by the mention stream: per-brand totals and per-run digests.

Both are upserts into the stream's committed output: a batch writes new
entries for the keys it changed, and the latest entry of each key is the
current value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.config import DAILY, MonitorConfig
from brandpulse.operators.digest import brand_sections, digest_rows, run_digests
from brandpulse.streaming.mentions import MentionStream
from brandpulse.streaming.store import latest

TOTALS_SCHEMA = "brand string, mentions bigint, posts bigint, last_landed_at timestamp_ntz"
PAIRS_SCHEMA = "brand string, post_id string"
DIGESTS_SCHEMA = "run_id bigint, subject string, body string"


class BrandTotals:
    """Per-brand totals of reported mentions, updated by each batch's new rows.

    Distinct posts are counted through the committed (brand, post) pairs: a
    batch adds only pairs not seen before, so totals grow without rescanning
    the reported history.
    """

    def __call__(self, engine: MentionStream, landed: DataFrame, batch_id: int) -> None:
        store = engine.store
        new = engine.batch_emitted(batch_id)
        pairs = new.where(F.col("post_id") != "").select("brand", "post_id").distinct()
        known = store.read("brand_posts", PAIRS_SCHEMA, batch_id, pairs)
        new_pairs = pairs.join(known.select("brand", "post_id"), ["brand", "post_id"], "left_anti").persist()
        delta = new.groupBy("brand").agg(
            F.count(F.lit(1)).alias("d_mentions"), F.max("landed_at").alias("d_last")
        ).join(new_pairs.groupBy("brand").agg(F.count(F.lit(1)).alias("d_posts")), "brand", "left")
        brands = new.select("brand").distinct()
        prior = latest(store.read("brand_totals", TOTALS_SCHEMA, batch_id, brands), ["brand"])
        zero = F.lit(0).cast("bigint")
        merged = delta.join(prior, "brand", "left").select(
            "brand",
            (F.coalesce("mentions", zero) + F.col("d_mentions")).alias("mentions"),
            (F.coalesce("posts", zero) + F.coalesce("d_posts", zero)).alias("posts"),
            F.greatest(F.col("last_landed_at"), F.col("d_last")).alias("last_landed_at"),
        )
        store.write("brand_posts", new_pairs, batch_id)
        store.write("brand_totals", merged, batch_id)
        new_pairs.unpersist()


class RunDigests:
    """The digest row of every registered run that the batch's rows belong to, rewritten."""

    def __init__(self, runs: DataFrame, display_order: DataFrame, config: MonitorConfig = DAILY):
        self.runs = runs
        self.display_order = display_order
        self.config = config

    def __call__(self, engine: MentionStream, landed: DataFrame, batch_id: int) -> None:
        touched = landed.select("run_id").distinct()
        runs = self.runs.join(touched, "run_id", "left_semi")
        prior = engine.store.read("emitted", "run_id bigint, page_no int, row_pos int, " + _MENTION_FIELDS, batch_id, touched)
        mentions = latest(prior, ["run_id", "page_no", "row_pos"])
        current = mentions.unionByName(engine.batch_emitted(batch_id).join(touched, "run_id", "left_semi").select(*mentions.columns))
        sections = brand_sections(digest_rows(current, self.config), self.display_order)
        engine.store.write("run_digests", run_digests(runs, sections, self.config), batch_id)


_MENTION_FIELDS = (
    "brand string, post_id string, title string, link string, time_text string, views bigint, replies bigint, "
    "sentiment string, parse_error string, landed_at timestamp_ntz, live boolean"
)


def brand_totals(engine: MentionStream) -> DataFrame:
    return latest(engine.store.read("brand_totals", TOTALS_SCHEMA), ["brand"])


def run_digest_table(engine: MentionStream) -> DataFrame:
    return latest(engine.store.read("run_digests", DIGESTS_SCHEMA), ["run_id"])
