"""Strict runs against a replay of one run after another."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from brandpulse.plans.mentions import Landing
from brandpulse.plans.strict_runs import settle_runs, strict_daily_runs
from brandpulse.operators.tagging import tag_brand


def replay(posts, seen):
    """Outcome of each run, the state carried from run to run."""
    runs, state, found = defaultdict(list), set(seen), set()
    for row in posts:
        runs[row.run_id].append(row)
    for run, rows in sorted(runs.items()):
        rows = [r for r in rows if r.post_id not in state]
        bad = sorted((r.page_no, r.row_pos, r.parse_error) for r in rows if r.parse_error is not None)
        if bad:
            found.add((run, True, *bad[0], 0))
            continue
        tagged = [r for r in rows if r.brand is not None]
        state |= {r.post_id for r in tagged} - {""}
        found.add((run, False, None, None, None, len(tagged)))
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_runs_equal_a_replay(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    landing = Landing(spark, path)
    posts = tag_brand(landing.clean(), landing.lexicons().brand).collect()
    got = strict_daily_runs(spark, path).collect()
    assert {tuple(r) for r in got} == replay(posts, [r.post_id for r in landing.seen().collect()])
    assert len(got) == len({r.run_id for r in got})


def test_runs_that_depend_on_one_another(spark):
    """Each run's bad row is forgiven only if the run before it went through."""
    rng = random.Random(1)
    bad = [(run, f"p{run - 1}") for run in range(2, 9)] + [(rng.randint(1, 30), f"q{rng.randint(1, 9)}") for _ in range(30)]
    tagged = [(run, f"p{run}") for run in range(1, 9)] + [(rng.randint(1, 30), f"q{rng.randint(1, 9)}") for _ in range(60)]
    bad, tagged = set(bad), set(tagged)
    state, want = set(), {}
    for run in range(1, 31):
        met = {p for r, p in bad if r == run}
        failed = bool(met - state)
        if met:
            want[run] = failed
        if not failed:
            state |= {p for r, p in tagged if r == run}
    frames = (spark.createDataFrame(sorted(x), "run_id long, post_id string") for x in (bad, tagged))
    assert {r.run_id: r.failed for r in settle_runs(*frames).collect()} == want
    assert True in want.values() and False in want.values()
