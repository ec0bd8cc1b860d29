"""Queries with an allowed error, checked against brute-force answers on small data."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import functions as F

from brandpulse.plans import reports
from brandpulse.plans.mentions import Landing


def test_approx_distinct_posts_daily(spark, medium):
    got = {(r["run_day"], r["brand"]): r["posts"] for r in reports.approx_distinct_posts_daily(spark, medium).collect()}
    landing = Landing(spark, medium)
    from brandpulse.functions.stamps import run_day

    runs = landing.tables.crawl_runs.select("run_id", run_day("run_ts").alias("run_day"))
    exact = (
        landing.daily_mentions()
        .join(runs, "run_id")
        .groupBy("run_day", "brand")
        .agg(F.count_distinct(F.when(F.col("post_id") != "", F.col("post_id"))).alias("n"))
    )
    want = {(r["run_day"], r["brand"]): r["n"] for r in exact.collect()}
    assert set(got) == set(want)
    for key, n in want.items():
        if n < 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_approx_views_quantiles(spark, medium):
    got = {r["brand"]: r for r in reports.approx_views_quantiles(spark, medium).collect()}
    mentions = Landing(spark, medium).daily_mentions().where(F.col("post_id") != "")
    peaks = mentions.groupBy("brand", "post_id").agg(F.max("views").alias("v")).where("v is not null")
    by_brand: dict[str, list[int]] = {}
    for r in peaks.collect():
        by_brand.setdefault(r["brand"], []).append(r["v"])
    assert set(got) == set(by_brand)
    for brand, values in by_brand.items():
        values.sort()
        n = len(values)
        assert got[brand]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            lo, hi = target - 0.01 * n, target + 0.01 * n
            ranks = [i + 1 for i, v in enumerate(values) if v == got[brand][col]]
            assert any(lo <= r <= hi for r in ranks), (brand, col)


def _grams(t: str) -> set[str]:
    return {t[i : i + 3] for i in range(len(t) - 2)}


def test_report_latency_matches_plain_computation(spark, small):
    got = {r["run_id"]: r for r in reports.report_latency(spark, small).collect()}
    from brandpulse.functions.stamps import run_minute

    landing = Landing(spark, small)
    minutes = {r["run_id"]: r["m"] for r in landing.tables.crawl_runs.select("run_id", run_minute("run_ts").alias("m")).collect()}
    per_run: dict[int, list] = {}
    import re

    for r in landing.reported().select("run_id", "time_text").collect():
        if r["run_id"] in minutes:
            per_run.setdefault(r["run_id"], []).append(r["time_text"])
    assert set(got) == set(per_run)
    for run_id, texts in per_run.items():
        hh, mm = int(minutes[run_id][11:13]), int(minutes[run_id][14:16])
        lat = [max(hh * 60 + mm - int(t[:2]) * 60 - int(t[3:]), 0) for t in texts if re.fullmatch(r"([01]\d|2[0-3]):[0-5]\d", t)]
        row = got[run_id]
        assert row["reported"] == len(texts)
        assert row["same_day"] == len(lat)
        assert row["older"] == sum(1 for t in texts if re.fullmatch(r"\d{2}\.\d{2}", t))
        assert row["max_minutes"] == (max(lat) if lat else None)
        if lat:
            lat.sort()
            assert row["median_minutes"] in lat
