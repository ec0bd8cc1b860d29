"""The first-run rule: consecutive runs, saved ids, blank ids, and agreement with a run-by-run replay."""

from __future__ import annotations

import random

from brandpulse.operators.dedupe import advance_state, first_arrival_mentions, first_run_mentions

SCHEMA = "post_id string, run_id bigint, page_no int, row_pos int, title string"


def reported(spark, rows, seen=()):
    mentions = spark.createDataFrame(rows, SCHEMA)
    state = spark.createDataFrame([(s,) for s in seen], "post_id string")
    out = first_run_mentions(mentions, state)
    return sorted((r["run_id"], r["post_id"], r["row_pos"]) for r in out.collect())


def test_consecutive_runs(spark):
    # Run 1 holds a repeated id, a notice label and a blank id; 립밤 rows are untagged and left out.
    run1 = [("1", 1, 1, 0, "샤넬"), ("1", 1, 1, 1, "샤넬"), ("공지", 1, 1, 3, "디올"), ("", 1, 1, 4, "나스")]
    run2 = [("1", 2, 1, 0, "샤넬"), ("2", 2, 1, 1, "나스 립밤"), ("공지", 2, 1, 2, "맥"), ("", 2, 1, 3, "나스")]
    run3 = [("1", 3, 1, 0, "샤넬"), ("2", 3, 1, 1, "나스 립밤")]
    got = reported(spark, run1 + run2 + run3)
    assert got == [(1, "", 4), (1, "1", 0), (1, "1", 1), (1, "공지", 3), (2, "", 3), (2, "2", 1)]


def test_saved_ids_hide_rows_but_never_blank(spark):
    rows = [("10", 1, 1, 0, "a"), ("007", 1, 1, 1, "b"), ("", 1, 1, 2, "c"), ("이벤트 공지", 2, 1, 0, "d")]
    got = reported(spark, rows, seen=("10", "7", "이벤트 공지"))
    assert got == [(1, "", 2), (1, "007", 1)]


def replay(rows, seen):
    """Run-by-run replay of the daily job, as a plain loop."""
    state = set(seen)
    out = []
    for run in sorted({r[1] for r in rows}):
        this_run = [r for r in rows if r[1] == run]
        added = set()
        for r in this_run:
            if r[0] == "" or r[0] not in state:
                out.append((r[1], r[0], r[3]))
                if r[0] != "":
                    added.add(r[0])
        state |= added
    return sorted(out)


def test_matches_run_by_run_replay(spark):
    rng = random.Random(7)
    rows = []
    for run in range(1, 9):
        for pos in range(30):
            pid = rng.choice(["", "공지"] + [str(rng.randint(1, 40)) for _ in range(3)])
            rows.append((pid, run, 1, pos, "t"))
    seen = ["3", "5", "공지"]
    assert reported(spark, rows, seen) == replay(rows, seen)


def test_arrival_order_rule(spark):
    schema = "post_id string, run_id bigint, page_no int, row_pos int, landed_at timestamp_ntz"
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    rows = [
        ("p", 2, 1, 0, t),  # run 2 landed first
        ("p", 1, 1, 0, t + dt.timedelta(days=3)),  # run 1 landed late: hidden
        ("p", 2, 2, 0, t + dt.timedelta(days=1)),  # run 2 again on a later page: kept
        ("p", 2, 3, 0, t + dt.timedelta(days=4)),  # run 2 once more, but after run 1: hidden
    ]
    mentions = spark.createDataFrame(rows, schema)
    got = sorted((r["run_id"], r["page_no"]) for r in first_arrival_mentions(mentions).collect())
    assert got == [(2, 1), (2, 2)]


def test_advance_state(spark):
    seen = spark.createDataFrame([("1",), ("공지",)], "post_id string")
    rows = spark.createDataFrame([("2", 1, 1, 0, "x"), ("", 1, 1, 1, "y"), ("1", 1, 1, 2, "z")], SCHEMA)
    assert sorted(r[0] for r in advance_state(seen, rows).collect()) == ["1", "2", "공지"]
