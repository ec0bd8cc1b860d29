"""The state of a stream: merging keeps every current entry and bounds what a batch reads."""

from __future__ import annotations

from brandpulse.streaming.store import Run, StreamStore, latest

FIRSTS = "post_id string, run_id bigint, live boolean"


def deltas(batch):
    """Each batch adds ten posts with growing ids, changes one of the batch before and removes one."""
    new = [(str((batch * 10 + k) * 100_000), batch, True) for k in range(10)]
    if batch:
        new += [(str((batch * 10 - 1) * 100_000), batch, True), (str((batch * 10 - 2) * 100_000), batch, False)]
    return [*new, ("pinned", batch, True)]


def advance(store, batches):
    for batch in batches:
        store.write("firsts", store.spark.createDataFrame(deltas(batch), FIRSTS), batch)
        store.commit(batch)


def current(batches):
    state = {}
    for batch in batches:
        for post, run, live in deltas(batch):
            state[post] = run
            if not live:
                del state[post]
    return state


def held(store, before=None, keys=None):
    rows = latest(store.read("firsts", FIRSTS, before, keys), ["post_id"]).collect()
    assert len({r.post_id for r in rows}) == len(rows)
    return {r.post_id: r.run_id for r in rows}


def test_merged_state_equals_a_plain_replay(spark, tmp_path):
    store = StreamStore(spark, str(tmp_path / "out"), merge_every=3)
    assert held(store) == {}
    advance(store, range(14))
    assert store.runs() == [Run(0, 8, 2), Run(9, 11, 1), Run(12, 12, 0), Run(13, 13, 0)]
    assert held(store) == current(range(14))
    assert held(store, before=7) == current(range(7))
    posts = spark.createDataFrame([("100000",), ("13000000",), ("pinned",), ("unknown",)], "post_id string")
    wanted = {r.post_id for r in posts.collect()}
    assert held(store, keys=posts) == {p: r for p, r in current(range(14)).items() if p in wanted}


def test_an_old_stream_reads_no_more_than_a_young_one(spark, tmp_path):
    store = StreamStore(spark, str(tmp_path / "out"), merge_every=3)
    advance(store, range(10))
    schema = spark.createDataFrame([], FIRSTS).schema

    def scanned(batch):
        posts = spark.createDataFrame([(post,) for post, _, _ in deltas(batch) if post != "pinned"], "post_id string")
        return store._scan("firsts", schema, store.runs(batch), posts).count()

    young, old = scanned(3), scanned(9)
    assert len(store.runs(9)) == len(store.runs(3)) == 1
    assert old <= young + 2 and 2 * old < len(current(range(9)))


def test_a_batch_stopped_before_its_commit_leaves_no_trace(spark, tmp_path):
    store = StreamStore(spark, str(tmp_path / "out"), merge_every=3)
    advance(store, range(5))
    commit = store.path("_commits", 5)
    # Batch 5 merges; it stops after the merge, once before and once in the middle of writing its commit.
    store.write("firsts", spark.createDataFrame(deltas(5), FIRSTS), 5)
    store._merge("firsts", spark.createDataFrame([], FIRSTS).schema, [Run(k, k, 0) for k in (3, 4, 5)], Run(3, 5, 1))
    assert held(StreamStore(spark, store.root, 3)) == current(range(5))
    spark.createDataFrame([], "first int, last int, level int").write.parquet(commit)
    assert held(StreamStore(spark, store.root, 3)) == current(range(5))
    restarted = StreamStore(spark, store.root, 3)
    advance(restarted, [5, 6])
    # A batch whose commit was written but not noted by Spark is replayed as a whole.
    advance(restarted, [6])
    assert held(restarted) == current(range(7))
    assert restarted.runs() == [Run(0, 2, 1), Run(3, 5, 1), Run(6, 6, 0)]
