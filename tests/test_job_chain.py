"""The chain of daily jobs: equal to a replay day by day, and safe to stop at any write."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from brandpulse.config import DAILY
from brandpulse.plans import job_chain
from brandpulse.plans.job_chain import JobChain, daily_job_chain
from brandpulse.plans.mentions import Landing
from brandpulse.plans.pages import PageLanding

KEYS = ["report_day", "source", "run_id", "page_no", "row_pos"]


def keys(mentions) -> list[tuple]:
    return sorted(map(tuple, mentions.select(*KEYS).collect()))


def replay(spark, folder):
    """Reported mentions, worked out one day after another in plain Python."""
    tables = Landing(spark, folder).tables
    at = "landed_at - interval 4 hours"  # 13:00 at UTC+9 is 04:00 UTC
    day = F.expr(f"case when date_trunc('day', {at}) = {at} then cast({at} as date) else date_add(cast({at} as date), 1) end")
    rows, pages = (t.withColumn("day", day) for t in (tables.listing_rows, tables.listing_pages))
    days = sorted({r.day for t in (rows, pages) for r in t.select("day").distinct().collect()})
    state, found = {r.post_id for r in Landing(spark, folder).seen().collect()}, []
    for day in days:
        own = [(source, r) for source, landing in (
            ("rows", Landing(spark, folder, listing_rows=rows.where(F.col("day") == day).drop("day"))),
            ("pages", PageLanding(spark, folder, listing_pages=pages.where(F.col("day") == day).drop("day"))),
        ) for r in landing.daily_mentions().collect()]
        first = {}
        for _, r in own:
            first[r.post_id] = min(first.get(r.post_id, r.run_id), r.run_id)
        kept = [(s, r) for s, r in own if not r.post_id or (r.post_id not in state and first[r.post_id] == r.run_id)]
        found += [(day, s, r.run_id, r.page_no, r.row_pos) for s, r in kept]
        state |= {r.post_id for _, r in kept} - {""}
    return days, sorted(found), state


@pytest.fixture(scope="module")
def replayed(spark, small):
    return replay(spark, small)


def test_all_days_at_once_equal_a_replay(spark, small, replayed):
    assert keys(daily_job_chain(spark, small)) == replayed[1]


def test_jobs_stopped_between_writes_can_be_repeated(spark, small, replayed, tmp_path, monkeypatch):
    """Each daily job is stopped once before another of its writes, and then run again."""
    days, want, state = replayed
    monkeypatch.setattr(job_chain, "STATE_PARTS", 3)
    chain = JobChain(spark, small, str(tmp_path), replace(DAILY, digest_header="<p>Brands today</p>"))

    def stop(*_args, **_options):
        raise RuntimeError("stopped")

    steps = [(job_chain, "first_run_mentions"), (JobChain, "_export"), (JobChain, "_digest"), (job_chain, "advance_state")]
    for number, day in enumerate(days):
        with monkeypatch.context() as patch:
            patch.setattr(*steps[number % len(steps)], stop)
            with pytest.raises(RuntimeError, match="stopped"):
                chain.run(day)
        paths = chain.run(day)
        assert chain.run(day) is None
        for entry in spark.read.text(paths.digests).where("value like '<p>%'").collect():
            assert entry.value in ("<p>Brands today</p>", job_chain.EMPTY_DIGEST_NOTICE)
        lines = spark.read.text(paths.csv).count()
        mentions = spark.read.parquet(paths.mentions)
        assert lines >= mentions.count() + mentions.select("report_day").distinct().count()
    assert keys(chain.mentions()) == want
    assert {r.post_id for r in chain.state().collect()} == state
    assert sum(entry.whole_state for entry in chain.log()) == len(days) // 3


def test_digest_lists_brands_in_order_with_their_rows(spark, small, tmp_path):
    chain = JobChain(spark, small, str(tmp_path))
    paths = chain.run(dt.date(2100, 1, 1))
    mentions = spark.read.parquet(paths.mentions)
    listed = mentions.join(Landing(spark, small).tables.display_order, F.col("brand") == F.col("label"))
    day = mentions.agg(F.min("report_day")).first()[0]
    lines = [r.value for r in spark.read.text(f"{paths.digests}/report_day={day}").collect()]
    want = [r.brand for r in listed.where(F.col("report_day") == day).select("brand", "display_rank").distinct().orderBy("display_rank", "brand").collect()]
    assert lines[0] == f"<p>{day} 13:00 KST 기준</p>"
    assert [x[4 : x.index("</h3>")] for x in lines if x.startswith("<h3>")] == want
    assert sum(x.startswith("<tr><td>") for x in lines) == listed.where(F.col("report_day") == day).count()
