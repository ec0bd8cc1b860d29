"""Incremental mentions as restartable Structured Streaming jobs.

Landed data is read as a file stream in arrival order; each micro-batch
(``foreachBatch``) tags its new rows and reports a mention of post p unless p
is saved or a mention of p from another run arrived earlier, ordered by
(landed_at, run_id). Blank ids are always reported.

State lives only in the stream's committed output (see ``store``):

* ``pages``: the page fetches taken, per batch;
* ``mentions``: every tagged row of the taken fetches, with its landed_at;
* ``firsts``: for each reported post, its first run and the one after it, with their landed_at;
* ``emitted``: reported rows (``live`` false retracts a row).

For landed rows a page counts from its earliest landing, so later batches
only add rows and one anti join against ``firsts`` decides them. For raw
pages the fetch with the latest fetched_at counts, so a later batch can
replace a page. A replaced fetch without mentions (an error page before its
retry) changes nothing already decided; only when a replaced fetch held
mentions are the posts of its rows and of the new rows re-decided from the
mention state, and rows reported before are retracted where the decision
changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brandpulse.config import DAILY, MonitorConfig
from brandpulse.operators.dedupe import drop_saved, earliest_runs, keep_unpreceded
from brandpulse.operators.tagging import MENTION_COLUMNS, Lexicons, to_mentions
from brandpulse.operators.validate import clean_extracted, earliest_landing, require_fields, type_rows
from brandpulse.session import work_root
from brandpulse.sources.html_rows import extract_rows
from brandpulse.sources.pages import decode_utf8, url_page_no
from brandpulse.sources.tables import LISTING_PAGES_SCHEMA, LISTING_ROWS_SCHEMA
from brandpulse.streaming.store import StreamStore, latest

MENTION_SCHEMA = (
    "brand string, post_id string, title string, link string, time_text string, views bigint, replies bigint, "
    "sentiment string, run_id bigint, page_no int, row_pos int, parse_error string, landed_at timestamp_ntz"
)
EMITTED_SCHEMA = MENTION_SCHEMA + ", live boolean"
FIRSTS_SCHEMA = (
    "post_id string, run_id bigint, landed_at timestamp_ntz, next_run bigint, next_at timestamp_ntz, live boolean"
)
PAGES_SCHEMA = "run_id bigint, page_no int, url string, fetched_at timestamp_ntz, landed_at timestamp_ntz"
ROW_KEY = ["run_id", "page_no", "row_pos"]
# Every batch has a fixed cost of some small jobs, so a backlog is taken in large steps.
FILES_PER_BATCH = 200


class MentionStream:
    """Decides reported mentions batch by batch against the committed output."""

    def __init__(
        self,
        store: StreamStore,
        lexicons: Lexicons,
        seen: DataFrame,
        config: MonitorConfig = DAILY,
        keep_mentions: bool = True,
    ):
        self.store = store
        self.lexicons = lexicons
        self.seen = seen
        self.config = config
        # The mention state is needed only when a later batch can replace a page.
        self.keep_mentions = keep_mentions
        self._cached: list[DataFrame] = []

    def release(self) -> None:
        """Drop what the current batch cached."""
        for df in self._cached:
            df.unpersist()
        self._cached = []

    # -- state -------------------------------------------------------------
    # Each read can be narrowed to the keys a batch touches: older state is read
    # only in the slices that can hold them, and the semi join keeps it on the
    # streamed side (the batch keys are what gets broadcast while they are few).
    def firsts(self, before: int, posts: DataFrame | None = None) -> DataFrame:
        return latest(self.store.read("firsts", FIRSTS_SCHEMA, before, posts), ["post_id"])

    def emitted(self, before: int | None = None, posts: DataFrame | None = None) -> DataFrame:
        return latest(self.store.read("emitted", EMITTED_SCHEMA, before, posts), ROW_KEY)

    def pages(self, before: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        entries = self.store.read("pages", PAGES_SCHEMA, before, keys)
        best = entries.groupBy("run_id", "page_no").agg(
            F.max_by(F.struct("fetched_at", "url", "landed_at", "batch_id"), F.struct("fetched_at", "url")).alias("_p")
        )
        return best.select("run_id", "page_no", "_p.*")

    # -- deciding ------------------------------------------------------------
    def _decide(self, mentions: DataFrame, prior_firsts: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        """(reported rows, new or changed first runs of the reported posts) of ``mentions``.

        ``prior_firsts`` holds the first runs that earlier batches found; they
        stay first, since later batches landed later.
        """
        arrivals = mentions.where(F.col("post_id") != "").select("post_id", "run_id", "landed_at")
        if prior_firsts is not None:
            following = prior_firsts.where(F.col("next_run").isNotNull())
            arrivals = arrivals.unionByName(prior_firsts.select(*arrivals.columns)).unionByName(
                following.select("post_id", F.col("next_run").alias("run_id"), F.col("next_at").alias("landed_at"))
            )
        firsts = drop_saved(earliest_runs(arrivals), self.seen).persist()
        self._cached.append(firsts)
        reported = keep_unpreceded(mentions, firsts)
        if prior_firsts is not None:
            firsts = firsts.subtract(prior_firsts.select(*firsts.columns))
        return reported, firsts

    def add(self, mentions: DataFrame, batch_id: int) -> None:
        """Batches that only add mentions: decide them against the committed firsts."""
        mentions = mentions.persist()
        posts = mentions.where(F.col("post_id") != "").select("post_id").distinct()
        reported, new_firsts = self._decide(mentions, self.firsts(batch_id, posts))
        if self.keep_mentions:
            self.store.write("mentions", mentions, batch_id)
        self.store.write("emitted", reported.withColumn("live", F.lit(True)), batch_id)
        self.store.write("firsts", new_firsts.withColumn("live", F.lit(True)), batch_id)
        mentions.unpersist()
        self.release()

    def batch_emitted(self, batch_id: int) -> DataFrame:
        """Rows this batch reported (as written, before its commit)."""
        path = self.store.path("emitted", batch_id)
        return self.store.spark.read.schema(EMITTED_SCHEMA).parquet(path).where(F.col("live")).drop("live")

    def stale_mentions(self, replaced: DataFrame, batch_id: int) -> DataFrame:
        """Mention rows of the fetches that counted for the replaced pages before this batch."""
        prior_mentions = self.store.read("mentions", MENTION_SCHEMA, batch_id, replaced)
        replaced_now = self.pages(batch_id, replaced).select("run_id", "page_no", "batch_id")
        return prior_mentions.join(replaced_now, ["run_id", "page_no", "batch_id"], "left_semi")

    def replace(self, mentions: DataFrame, replaced: DataFrame, stale: DataFrame, batch_id: int) -> None:
        """Batches that replace pages holding mentions: re-decide every post the old or new rows name."""
        mentions = mentions.persist()
        # Blank ids are always reported: only their stale rows need retracting.
        touched = (
            stale.select("post_id").unionByName(mentions.select("post_id")).where(F.col("post_id") != "").distinct().persist()
        )
        # Every earlier row of the touched posts that still counts, and the new rows.
        # Checkpoints keep the plan small: each of these is used several times below.
        work_root(self.store.spark)
        candidates = self.store.read("mentions", MENTION_SCHEMA, batch_id, touched).checkpoint()
        current = self.pages(batch_id, candidates.select("run_id", "page_no").distinct())
        live = candidates.join(current.select("run_id", "page_no", "batch_id"), ["run_id", "page_no", "batch_id"], "left_semi")
        kept = live.drop("batch_id").join(replaced, ["run_id", "page_no"], "left_anti")
        scope = kept.unionByName(mentions.select(*kept.columns)).checkpoint()
        reported, firsts = self._decide(scope, None)
        reported = reported.persist()
        stale_blank = stale.where(F.col("post_id") == "").drop("batch_id")
        old = self.emitted(batch_id, touched).select(*reported.columns).unionByName(stale_blank.select(*reported.columns))
        retract = old.join(reported.select(*ROW_KEY), ROW_KEY, "left_anti")
        emitted = reported.withColumn("live", F.lit(True)).unionByName(retract.withColumn("live", F.lit(False)))
        gone = self.firsts(batch_id, touched).join(firsts.select("post_id"), "post_id", "left_anti")
        firsts_delta = firsts.withColumn("live", F.lit(True)).unionByName(
            gone.select(*firsts.columns).withColumn("live", F.lit(False))
        )
        self.store.write("mentions", mentions, batch_id)
        self.store.write("emitted", emitted, batch_id)
        self.store.write("firsts", firsts_delta, batch_id)
        for df in (reported, touched, mentions):
            df.unpersist()
        self.release()


class RowMentionStream:
    """Mentions from landed listing rows; a page counts from its earliest landing.

    ``extras`` are further per-batch outputs kept current from the reported
    rows (totals, digests); each is called as ``extra(engine, landed_pages,
    batch_id)`` before the batch commits.
    """

    def __init__(self, engine: MentionStream, extras: tuple = ()):
        self.engine = engine
        self.extras = extras

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        engine = self.engine
        config = engine.config
        page = ["run_id", "page_no"]
        # Only keys are cached: a landed file is many times as large in memory.
        keys = batch.select(*page).distinct().persist()
        taken = engine.pages(batch_id, keys).select(*page, F.col("landed_at").alias("_taken_at"))
        # One landing can arrive in several files: its later rows count too, copies of reported rows do not.
        fresh = earliest_landing(batch, config).join(taken, page, "left")
        fresh = fresh.where(F.col("_taken_at").isNull() | (F.col("landed_at") == F.col("_taken_at"))).drop("_taken_at")
        reported = engine.store.read("emitted", EMITTED_SCHEMA, batch_id, taken.select(*page))
        fresh = fresh.join(reported.select(*ROW_KEY), ROW_KEY, "left_anti").persist()
        pages = fresh.groupBy("run_id", "page_no").agg(F.min("landed_at").alias("landed_at")).select(
            "run_id", "page_no", F.lit(None).cast("string").alias("url"),
            F.lit(None).cast("timestamp_ntz").alias("fetched_at"), "landed_at"
        )
        clean = type_rows(require_fields(fresh), config, keep=("landed_at",))
        mentions = to_mentions(clean, engine.lexicons, keep=("landed_at",))
        engine.store.write("pages", pages, batch_id)
        engine.add(mentions, batch_id)
        for extra in self.extras:
            extra(engine, keys, batch_id)
        engine.store.commit(batch_id)
        fresh.unpersist()
        keys.unpersist()


def fetch_keys(batch: DataFrame) -> DataFrame:
    """What a batch's choice of fetches needs: bodies are many times as large in memory, so they are never cached."""
    return batch.select("run_id", "url", "fetched_at", "landed_at")


def page_choices(batch: DataFrame, prior: DataFrame, config: MonitorConfig) -> tuple[DataFrame, DataFrame]:
    """(winning fetches of this batch, pages they replace) by latest fetched_at, then url."""
    fetches = batch.withColumn("page_no", url_page_no("url")).where(
        F.col("page_no").between(config.first_page, config.last_page)
    )
    best = fetches.groupBy("run_id", "page_no").agg(
        F.max_by(F.struct("url", "fetched_at", "landed_at"), F.struct("fetched_at", "url")).alias("_b")
    ).select("run_id", "page_no", "_b.*")
    before = prior.select(
        "run_id", "page_no", F.col("fetched_at").alias("_pf"), F.col("url").alias("_pu")
    )
    joined = best.join(before, ["run_id", "page_no"], "left")
    newer = F.struct("fetched_at", "url") > F.struct(F.col("_pf").alias("fetched_at"), F.col("_pu").alias("url"))
    winners = joined.where(F.col("_pf").isNull() | newer)
    replaced = winners.where(F.col("_pf").isNotNull()).select("run_id", "page_no")
    return winners.select("run_id", "page_no", "url", "fetched_at", "landed_at"), replaced


def winning_records(batch: DataFrame, winners: DataFrame) -> DataFrame:
    """Raw listing records of the winning fetches, with their landed_at."""
    fetches = batch.join(winners, ["run_id", "url", "fetched_at"], "left_semi").withColumn("page_no", url_page_no("url"))
    decoded = fetches.select("run_id", "page_no", "landed_at", decode_utf8("body").alias("html"))
    return extract_rows(decoded, ("run_id", "page_no", "landed_at"))


class PageMentionStream:
    """Mentions from raw landed pages; the fetch with the latest fetched_at counts."""

    def __init__(self, engine: MentionStream):
        self.engine = engine

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        engine = self.engine
        fetches = fetch_keys(batch).persist()
        keys = fetches.select("run_id", url_page_no("url").alias("page_no")).distinct()
        winners, replaced = page_choices(fetches, engine.pages(batch_id, keys), engine.config)
        winners = winners.persist()
        replaced = replaced.persist()
        records = winning_records(batch, winners)
        clean = clean_extracted(records, engine.config, keep=("landed_at",))
        mentions = to_mentions(clean, engine.lexicons, keep=("landed_at",))
        engine.store.write("pages", winners, batch_id)
        stale = None if replaced.isEmpty() else engine.stale_mentions(replaced, batch_id).persist()
        if stale is None or stale.isEmpty():
            # No page that held mentions was replaced (a retry after an error page, say):
            # the new rows only add to what was reported.
            engine.add(mentions, batch_id)
        else:
            engine.replace(mentions, replaced, stale, batch_id)
        if stale is not None:
            stale.unpersist()
        engine.store.commit(batch_id)
        for df in (winners, replaced, fetches):
            df.unpersist()


def start_stream(
    spark: SparkSession,
    source: str,
    schema: str,
    handler,
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Read Parquet files landing in ``source`` oldest first and hand each batch to ``handler``.

    Progress is checkpointed in ``checkpoint``; the query processes what has
    landed and stops (``availableNow``), so it can be scheduled like a batch
    job and restarted at any time.
    """
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )
    return (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_row_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str, lexicons: Lexicons, seen: DataFrame,
    config: MonitorConfig = DAILY, files_per_batch: int = FILES_PER_BATCH, extras: tuple = (),
) -> DataFrame:
    """Process landed listing rows in ``source``; returns the reported mentions so far."""
    store = StreamStore(spark, out)
    engine = MentionStream(store, lexicons, seen, config, keep_mentions=False)
    handler = RowMentionStream(engine, extras)
    query = start_stream(spark, source, LISTING_ROWS_SCHEMA, handler, checkpoint, files_per_batch)
    query.awaitTermination()
    return engine.emitted().select(*MENTION_COLUMNS)


def run_page_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str, lexicons: Lexicons, seen: DataFrame,
    config: MonitorConfig = DAILY, files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Process landed raw pages in ``source``; returns the reported mentions so far."""
    store = StreamStore(spark, out)
    engine = MentionStream(store, lexicons, seen, config)
    query = start_stream(spark, source, LISTING_PAGES_SCHEMA, PageMentionStream(engine), checkpoint, files_per_batch)
    query.awaitTermination()
    return engine.emitted().select(*MENTION_COLUMNS)
