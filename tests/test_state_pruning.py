"""Pruning the saved state against brute force."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pytest
from brandpulse.plans.state_pruning import prune_seen_state, prune_state


def brute(ids, runs, listed):
    posts, boards = defaultdict(list), defaultdict(list)
    for run, post in listed:
        if re.fullmatch("[0-9]+", post or ""):
            posts[run].append(int(post))
    for run, board, at in runs:
        if posts[run]:
            boards[board].append((at, min(posts[run])))
    reach = [low for found in boards.values() for at, low in found if max(found)[0] - at <= dt.timedelta(days=7)]
    return [x for x in ids if not reach or not re.fullmatch("[0-9]+", x) or int(x) >= min(reach)]


def test_only_recent_runs_of_each_board_set_the_floor(spark):
    day = lambda n, seconds=0: dt.datetime(2026, 1, 1) + dt.timedelta(days=n, seconds=seconds)
    # Board b stopped long ago, but may come back with what it listed last; its latest run has only a label.
    runs = [(1, "a", day(1)), (2, "a", day(20)), (3, "a", day(27)), (4, "b", day(2)), (5, "b", day(9, 1)), (6, "b", day(30))]
    listed = [(1, "5"), (2, "900"), (3, "1000"), (4, "70"), (5, "0800"), (6, "notice"), (9, "1")]
    ids = ["5", "799", "800", "0799", "00801", "99999999999999999999999", "notice", "８", "", "7\n"]
    frames = lambda x, y: (
        spark.createDataFrame([(i,) for i in ids], "post_id string"), spark.createDataFrame(x, "run_id long, board_url string, run_ts timestamp_ntz"),
        spark.createDataFrame(y, "run_id long, post_id string"),
    )
    kept = [r.post_id for r in prune_state(*frames(runs, listed)).collect()]
    assert kept == brute(ids, runs, listed) == ["800", "00801", "99999999999999999999999", "notice", "８", "", "7\n"]
    assert prune_state(*frames(runs, [])).count() == len(ids)
