"""Listing gaps and annotator agreement against brute force."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from brandpulse.plans.coverage import gaps, listing_gaps
from brandpulse.plans.label_noise import ANNOTATOR_AGREEMENT_SQL, agreement, annotator_agreement
from brandpulse.plans.mentions import Landing
from brandpulse.plans.pages import PageLanding
from tests.conftest import assert_same


def brute_gaps(runs, listed):
    posts, boards, found = defaultdict(set), defaultdict(list), set()
    for run, post in listed:
        if re.fullmatch("[0-9]+", post):
            posts[run].add(post)
    for run, board, at in runs:
        if posts[run]:
            boards[board].append((at, run))
    for board, ordered in boards.items():
        ordered.sort()
        seen = set()
        for k, (at, run) in enumerate(ordered):
            if k and not posts[run] & seen:
                found.add((run, board, ordered[k - 1][1], (at - ordered[k - 1][0]) // dt.timedelta(minutes=1)))
            seen |= posts[run]
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_gaps_of_landed_data(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    landing = Landing(spark, path)
    listed = [tuple(r) for x in (landing, PageLanding(spark, path)) for r in x.clean().select("run_id", "post_id").collect()]
    runs = [tuple(r) for r in landing.tables.crawl_runs.select("run_id", "board_url", "run_ts").collect()]
    got = listing_gaps(spark, path).collect()
    assert {tuple(r) for r in got} == brute_gaps(runs, listed) and len(got) == len(set(got))


def test_gaps_compare_with_all_earlier_runs_of_the_board(spark):
    start = dt.datetime(2026, 1, 1)
    runs = [(k, "a" if k < 6 else "b", start + dt.timedelta(minutes=7 * k, seconds=-k)) for k in range(9)]
    listed = [(0, "1"), (1, "2"), (2, "1"), (3, "3"), (3, "4"), (5, "4"), (5, "5"), (6, "1"), (8, "9")]
    frame = spark.createDataFrame(runs, "run_id long, board_url string, run_ts timestamp_ntz")
    got = {tuple(r) for r in gaps(frame, spark.createDataFrame(listed, "run_id long, post_id string")).collect()}
    assert got == brute_gaps(runs, listed) == {(1, "a", 0, 6), (3, "a", 2, 6), (8, "b", 6, 13)}


def test_first_sightings_need_no_sort_of_the_listed_posts(spark):
    runs = spark.createDataFrame([(1, "a", dt.datetime(2026, 1, 1))], "run_id long, board_url string, run_ts timestamp_ntz")
    plan = gaps(runs, spark.createDataFrame([(1, "5")], "run_id long, post_id string"))._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"SortAggregate\(key=\[[^]]*post_id", plan)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_agreement_equals_a_self_join(spark, data_root, folder):
    assert_same(annotator_agreement(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", ANNOTATOR_AGREEMENT_SQL)


def test_a_title_with_many_labels_forms_no_pairs(spark):
    labels = spark.range(100_000).select(
        F.lit(" same ").alias("title"), F.when(F.col("id") % 4 == 0, "bad").otherwise("good").alias("sentiment"), (F.col("id") % 2).cast("string").alias("annotator")
    )
    rows = {r.annotator: (r.pairs, r.agreed) for r in agreement(labels).collect()}
    assert rows == {"0": (2_500_000_000, 1_250_000_000), "1": (2_500_000_000, 1_250_000_000)}
