"""Streams over landed files: page replacement across batches, restart, and the batch equivalent."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from brandpulse.operators.lexicon import Entry, Lexicon
from brandpulse.operators.tagging import MENTION_COLUMNS
from brandpulse.streaming.mentions import MentionStream, PageMentionStream, run_page_stream, run_row_stream, start_stream
from brandpulse.streaming.reports import BrandTotals, RunDigests, brand_totals, run_digest_table
from brandpulse.streaming.store import StreamStore
from brandpulse.sources.tables import LISTING_PAGES_SCHEMA, LISTING_ROWS_SCHEMA


class FixedLexicons:
    """Made-up brand and sentiment lexicons for the test."""

    brand = Lexicon("brand", (Entry(1, "루나벨", ("루나",)), Entry(2, "마리솔", ("마리솔",))))
    sentiment = Lexicon("sentiment", (Entry(1, "긍정", ("추천",)), Entry(2, "부정", ("별로",)), Entry(3, "중립", ())))


def page(rows):
    cells = "".join(
        f'<tr><td class="no">{pid}</td><td class="title"><a href="/b/{pid}">{title}</a></td>'
        f'<td class="time">10:00</td><td class="m_no">5</td></tr>'
        for pid, title in rows
    )
    return f"<table>{cells}</table>".encode()


def land(spark, folder, name, fetches, order, schema=LISTING_PAGES_SCHEMA):
    df = spark.createDataFrame(fetches, schema)
    tmp = f"{folder}-{name}-tmp"
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    target = os.path.join(folder, f"{name}.parquet")
    os.replace(os.path.join(tmp, part), target)
    os.utime(target, (1_000_000_000 + order, 1_000_000_000 + order))


@pytest.mark.parametrize("merge_every", [2, 8])
def test_replaced_page_retracts_and_redecides(spark, tmp_path, merge_every):
    t = dt.datetime(2026, 1, 1)
    url1 = "https://forum.example/b?page=1"
    url2 = "https://forum.example/b?page=2"
    source = str(tmp_path / "landing")
    os.makedirs(source)
    # Batch 0 has no mention; with 2 its state and that of batch 1 are merged before the page is replaced.
    land(spark, source, "0", [(3, url1, t, t, 200, "text/html", page([("6", "x")]))], 0)
    # Batch 1: run 1 page 1 lists post 7 (luna); run 2 page 1 also lists post 7.
    land(
        spark,
        source,
        "a",
        [
            (1, url1, t, t, 200, "text/html", page([("7", "루나 추천"), ("8", "마리솔 별로"), ("", "루나 공구")])),
            (2, url1, t + dt.timedelta(days=1), t, 200, "text/html", page([("7", "루나 후기")])),
        ],
        1,
    )
    # Batch 2: a later fetch of run 1 page 1 no longer lists post 7, so run 2 becomes its first run.
    land(
        spark,
        source,
        "b",
        [
            (1, url1 + "&r=1", t + dt.timedelta(hours=1), t + dt.timedelta(days=2), 200, "text/html", page([("9", "마리솔")])),
            (1, url2, t, t + dt.timedelta(days=2), 200, "text/html", page([("8", "마리솔 추천")])),
        ],
        2,
    )
    seen = spark.createDataFrame([], "post_id string")
    engine = MentionStream(StreamStore(spark, str(tmp_path / "out"), merge_every), FixedLexicons(), seen)
    query = start_stream(spark, source, LISTING_PAGES_SCHEMA, PageMentionStream(engine), str(tmp_path / "cp"), 1)
    query.awaitTermination()
    got = sorted((r["run_id"], r["page_no"], r["row_pos"], r["post_id"]) for r in engine.emitted().collect())
    # Post 7 now first appears in run 2; post 8 (run 1, page 1) is gone with the old fetch and is
    # reported from run 1 page 2; the old fetch's blank-id row is gone too; post 9 is new.
    assert got == [(1, 1, 0, "9"), (1, 2, 0, "8"), (2, 1, 0, "7")]


def test_extract_stream_replaces_page_rows(spark, tmp_path):
    from brandpulse.streaming.extract import PageExtractor

    t = dt.datetime(2026, 1, 1)
    url = "https://forum.example/b?page=1"
    source = str(tmp_path / "landing")
    os.makedirs(source)
    land(spark, source, "a", [(1, url, t, t, 200, "text/html", page([("1", "a"), ("2", "b"), ("3", "c")]))], 1)
    # A later fetch of the same page replaces its rows; an older fetch landing late is ignored.
    land(spark, source, "b", [(1, url + "&r=1", t + dt.timedelta(hours=1), t + dt.timedelta(days=1), 200, "text/html", page([("9", "z")]))], 2)
    land(spark, source, "c", [(1, url + "&r=0", t - dt.timedelta(hours=1), t + dt.timedelta(days=2), 200, "text/html", page([("5", "old")]))], 3)
    extractor = PageExtractor(StreamStore(spark, str(tmp_path / "out")))
    start_stream(spark, source, LISTING_PAGES_SCHEMA, extractor, str(tmp_path / "cp"), 1).awaitTermination()
    got = sorted((r["run_id"], r["page_no"], r["row_pos"], r["post_id"]) for r in extractor.table().collect())
    assert got == [(1, 1, 0, "9")]


def test_landing_split_over_files_loses_and_repeats_nothing(spark, tmp_path):
    t, later = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)

    def row(run, page_no, pos, post, at):
        return (run, page_no, pos, post, "루나 추천", f"/b/{post}", "10:00", "5", None, at)

    source, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(source)
    land(spark, source, "a", [row(1, 1, 0, "7", t), row(1, 1, 1, "", t)], 1, LISTING_ROWS_SCHEMA)
    # The rest of the same landing, with copies of rows already taken; run 2 has a row outside the page window only.
    rest = [row(1, 1, 0, "7", t), row(1, 1, 1, "", t), row(1, 1, 2, "8", t), row(2, 21, 0, "9", t)]
    land(spark, source, "b", rest, 2, LISTING_ROWS_SCHEMA)
    # A later landing of the page does not count.
    land(spark, source, "c", [row(1, 1, 3, "10", later)], 3, LISTING_ROWS_SCHEMA)
    seen = spark.createDataFrame([], "post_id string")
    runs = spark.createDataFrame([(1, t), (2, t), (3, t)], "run_id bigint, run_ts timestamp_ntz")
    order = spark.createDataFrame([("루나벨", 1)], "label string, display_rank int")
    extras = (BrandTotals(), RunDigests(runs, order))
    got = run_row_stream(spark, source, out, str(tmp_path / "cp"), FixedLexicons(), seen, extras=extras, files_per_batch=1)
    assert sorted((r.row_pos, r.post_id) for r in got.collect()) == [(0, "7"), (1, ""), (2, "8")]
    engine = MentionStream(StreamStore(spark, out), FixedLexicons(), seen)
    assert [(r.mentions, r.posts) for r in brand_totals(engine).collect()] == [(3, 2)]
    digests = {r.run_id: r.body.count("/b/") for r in run_digest_table(engine).collect()}
    assert digests == {1: 3, 2: 0}


def test_later_page_of_the_first_run_counts_only_before_other_runs(spark, tmp_path):
    def row(run, page_no, day):
        return (run, page_no, 0, "7", "루나 추천", "/b/7", "10:00", "5", None, dt.datetime(2026, 1, day))

    source = str(tmp_path / "landing")
    os.makedirs(source)
    for k, landed in enumerate([row(1, 1, 1), row(1, 2, 2), row(2, 1, 3), row(1, 3, 4)]):
        land(spark, source, f"f{k}", [landed], k, LISTING_ROWS_SCHEMA)
    seen = spark.createDataFrame([], "post_id string")
    for size in (1, 4):
        paths = str(tmp_path / f"out{size}"), str(tmp_path / f"cp{size}")
        got = run_row_stream(spark, source, *paths, FixedLexicons(), seen, files_per_batch=size)
        assert sorted((r.run_id, r.page_no) for r in got.collect()) == [(1, 1), (1, 2)]


def test_landed_bodies_and_rows_are_not_cached(spark, tmp_path, monkeypatch):
    cached, frame = [], type(spark.range(1))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda self, *a: cached.append(self) or persist(self, *a))
    t = dt.datetime(2026, 1, 1)
    url = "https://forum.example/b?page=1"
    pages, rows = str(tmp_path / "pages"), str(tmp_path / "rows")
    os.makedirs(pages)
    os.makedirs(rows)
    seen = spark.createDataFrame([], "post_id string")
    land(spark, pages, "a", [(1, url, t, t, 200, "text/html", page([("7", "루나 추천")]))], 1)
    found = run_page_stream(spark, pages, str(tmp_path / "p"), str(tmp_path / "pc"), FixedLexicons(), seen)
    assert [r.post_id for r in found.collect()] == ["7"]
    assert not [df.columns for df in cached if "body" in df.columns]
    cached.clear()
    land(spark, rows, "a", [(1, 1, 0, "7", "루나 추천", "/b/7", "10:00", "5", None, t)], 1, LISTING_ROWS_SCHEMA)
    found = run_row_stream(spark, rows, str(tmp_path / "r"), str(tmp_path / "rc"), FixedLexicons(), seen)
    assert [r.post_id for r in found.collect()] == ["7"]
    # The rows that count are cached, the landed ones are not.
    assert len([df for df in cached if "href" in df.columns]) == 1
