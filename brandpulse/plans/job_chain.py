"""A chain of daily jobs, each continuing from what the one before it left.

A job runs every day at a fixed local hour. It takes only what landed since
the job before, from boards that land parsed rows and from those that land
raw pages, and reports each post once. A log holds the time up to which landed
data has been reported; it is written last:

    mentions -> CSV of each day -> digest of each day -> state -> log entry

A run that stops before its log entry leaves nothing that later runs read, so
repeating it neither loses nor repeats a mention. After a pause the days that
were missed are caught up together: all rules hold within each day's job, and
a post belongs to the first job, and in it to the first run, that mentions it.

The state is a log as well: a run adds the ids that it reported, and now and
then writes all of them anew, so reading it never takes many small files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.config import (
    BRAND_DAILY, DAILY, DIGEST_STAMP_SUFFIX, DIGEST_TABLE_HEADER, EMPTY_DIGEST_NOTICE, MonitorConfig,
)
from brandpulse.functions.stamps import shifted
from brandpulse.operators.dedupe import advance_state, first_run_mentions
from brandpulse.operators.digest import attach_rank, digest_rows
from brandpulse.operators.tagging import MENTION_COLUMNS
from brandpulse.plans.jobs import JobPaths, materialize
from brandpulse.plans.mentions import Landing
from brandpulse.plans.pages import PageLanding
from brandpulse.session import fresh_dir, path_exists
from brandpulse.sinks.csv_export import csv_line, header_line
from brandpulse.sinks.text_files import write_ordered_lines

LOG_SCHEMA = "reported_until timestamp_ntz, job string, whole_state boolean"
# After so many jobs the whole state is written again.
STATE_PARTS = 20


class JobChain:
    """The daily jobs over a landing folder, with their outputs, state and log under ``root``.

    ``hour`` is the local hour at which a job runs, in the zone of the settings.
    Only one job of a chain may run at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, root: str, config: MonitorConfig = DAILY, hour: int = 13):
        self.spark, self.folder, self.root, self.config, self.hour = spark, folder, root, config, hour

    # -- what earlier jobs left ---------------------------------------------

    def log(self) -> list:
        """Entries of the finished jobs, the oldest first."""
        path = f"{self.root}/log"
        if not path_exists(self.spark, path):
            return []
        return self.spark.read.schema(LOG_SCHEMA).parquet(path).orderBy("reported_until").collect()

    def mentions(self) -> DataFrame:
        """All mentions that finished jobs reported."""
        return self.spark.read.parquet(*[JobPaths(entry.job).mentions for entry in self.log()])

    def state(self) -> DataFrame:
        """Ids reported so far, with those of the saved state that the chain began with."""
        entries = self.log()
        whole = max((i for i, entry in enumerate(entries) if entry.whole_state), default=None)
        parts = [JobPaths(entry.job).state for entry in entries[whole or 0 :]]
        found = self.spark.read.schema("post_id string").parquet(*parts) if parts else None
        if whole is not None:
            return found
        saved = Landing(self.spark, self.folder, self.config).seen()
        return saved if found is None else saved.unionByName(found)

    # -- one job ---------------------------------------------------------------

    def report_day(self, landed_at: str) -> Column:
        """The day of the first job that finds what landed at this time."""
        past = shifted(landed_at, self.config.zone_hours - self.hour) - F.expr("interval 1 microsecond")
        return F.date_add(past.cast("date"), 1)

    def due(self, day: dt.date) -> dt.datetime:
        """UTC time of the job of a day."""
        return dt.datetime.combine(day, dt.time(self.hour)) - dt.timedelta(hours=self.config.zone_hours)

    def _landed(self, table: DataFrame, since: dt.datetime | None, until: dt.datetime) -> DataFrame:
        """Rows that landed in the interval; their run is named by its job as well, so that each job stands alone."""
        time = lambda t: F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")
        table = table.where(F.col("landed_at") <= time(until))
        if since is not None:
            table = table.where(F.col("landed_at") > time(since))
        return table.withColumn("run_id", F.struct(self.report_day("landed_at").alias("report_day"), "run_id"))

    def new_mentions(self, since: dt.datetime | None, until: dt.datetime) -> DataFrame:
        """Mentions of both kinds of landed data, before posts reported earlier are left out."""
        tables = Landing(self.spark, self.folder).tables
        landed = {
            "rows": Landing(self.spark, self.folder, self.config, listing_rows=self._landed(tables.listing_rows, since, until)),
            "pages": PageLanding(self.spark, self.folder, self.config, listing_pages=self._landed(tables.listing_pages, since, until)),
        }
        rows, pages = (x.mentions(BRAND_DAILY).withColumn("source", F.lit(source)) for source, x in landed.items())
        return rows.unionByName(pages)

    def run(self, last_day: dt.date) -> JobPaths | None:
        """Run the jobs that are due up to a day, and return where they wrote; None if all of them have run."""
        entries = self.log()
        since, until = entries[-1].reported_until if entries else None, self.due(last_day)
        if since is not None and until <= since:
            return None
        paths, seen = JobPaths(fresh_dir(self.spark, "job", self.root)), self.state()
        found = self.new_mentions(since, until)
        work = materialize(found, f"{paths.root}/candidates")
        reported = first_run_mentions(work, seen).select("run_id.report_day", "source", *MENTION_COLUMNS)
        mentions = materialize(reported.withColumn("run_id", F.col("run_id.run_id")), paths.mentions)
        self._export(mentions, paths.csv)
        self._digest(mentions, paths.digests)
        whole = len(entries) % STATE_PARTS == STATE_PARTS - 1
        none = seen.limit(0)
        advance_state(seen if whole else none, mentions).write.parquet(paths.state)
        entry = self.spark.createDataFrame([(until, paths.root, whole)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        return paths

    def _export(self, mentions: DataFrame, path: str) -> None:
        """One CSV per job, in the layout of the run exports."""
        order = ["run_id", "page_no", "row_pos"]
        lines = mentions.select("report_day", *order, csv_line().alias("value"))
        heads = mentions.select("report_day").distinct().select(
            "report_day", *[F.lit(None).alias(x) for x in order], F.lit(header_line()).alias("value")
        )
        write_ordered_lines(heads.unionByName(lines), "report_day", order, path)

    def _digest(self, mentions: DataFrame, path: str) -> None:
        """One digest per job that reported something: a header, then a table for each brand in display order."""
        days = mentions.select("report_day").distinct()
        hour = f"{self.hour:02}:00"
        header = F.concat(F.lit("<p>"), F.col("report_day").cast("string"), F.lit(f" {hour}{DIGEST_STAMP_SUFFIX}"))
        if self.config.digest_header is not None:
            header = F.lit(self.config.digest_header)
        place = ["display_rank", "brand", "part", "run_id", "page_no", "row_pos"]
        line = lambda part, value, **known: [
            "report_day", *[known.get(x, F.lit(None)).alias(x) for x in place if x != "part"], F.lit(part).alias("part"), value.alias("value")
        ]
        # digest_rows leaves out the day, so it travels with the run.
        keyed = mentions.withColumn("run_id", F.struct("report_day", "run_id"))
        display = Landing(self.spark, self.folder).tables.display_order
        rows = attach_rank(digest_rows(keyed, self.config), display).select("*", "run_id.report_day").withColumn("run_id", F.col("run_id.run_id"))
        brands = rows.select("report_day", "display_rank", "brand").distinct()
        brand = {x: F.col(x) for x in ("display_rank", "brand")}
        listed = brands.select("report_day").distinct()
        parts = [
            days.join(listed, "report_day", "left_semi").select(*line(0, header)),
            days.join(listed, "report_day", "left_anti").select(*line(0, F.lit(EMPTY_DIGEST_NOTICE))),
            brands.select(*line(1, F.concat(F.lit("<h3>"), "brand", F.lit("</h3>" + DIGEST_TABLE_HEADER)), **brand)),
            rows.select(*line(2, F.col("row_html"), **{x: F.col(x) for x in place if x != "part"})),
            brands.select(*line(3, F.lit("</table>"), **brand)),
        ]
        lines = parts[0]
        for part in parts[1:]:
            lines = lines.unionByName(part)
        write_ordered_lines(lines, "report_day", place, path)


def daily_job_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions of all daily jobs over a landing folder, in two runs: the first half of the days, then the rest."""
    chain = JobChain(spark, folder, fresh_dir(spark, "job-chain"))
    tables = Landing(spark, folder).tables
    landed = tables.listing_rows.select("landed_at").union(tables.listing_pages.select("landed_at"))
    day = chain.report_day("landed_at")
    first, last = landed.select(F.min(day), F.max(day)).first()
    if first is None:
        first = last = dt.date.today()
    chain.run(first + (last - first) // 2)
    chain.run(last)
    return chain.mentions().select("report_day", "source", *MENTION_COLUMNS)
