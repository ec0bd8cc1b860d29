"""Written outputs: CSV bytes, the ordered state file, the merged mentions table."""

from __future__ import annotations

import csv
import glob
import io
import os
import tempfile

from pyspark.sql import functions as F
from brandpulse.sinks.state_file import ordered_state, write_state
from brandpulse.sinks.table_merge import merge_into

ROW_SCHEMA = (
    "run_date string, run_id bigint, page_no int, row_pos int, brand string, post_id string, title string, "
    "link string, time_text string, views bigint, replies bigint, sentiment string"
)


def test_state_file_order(spark):
    ids = spark.createDataFrame([(i,) for i in ["10", "공지", "9", "007", "7", "-1"]], "post_id string")
    state = ordered_state(ids)
    got = [r["post_id"] for r in state.orderBy("pos").collect()]
    assert got == ["007", "7", "9", "10", "-1", "공지"]
    assert [r["pos"] for r in state.orderBy("pos").collect()] == list(range(1, 7))
    out = tempfile.mkdtemp(prefix="state-") + "/state"
    write_state(state, out)
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{out}/part-*")))
    assert text.split("\n")[:-1] == got


def test_merge_is_an_idempotent_upsert(spark):
    schema = "run_id bigint, page_no int, row_pos int, v string"
    table = tempfile.mkdtemp(prefix="merge-") + "/t"
    first = spark.createDataFrame([(1, 1, 0, "a"), (1, 1, 1, "b"), (2, 1, 0, "c")], schema)
    merge_into(first, table)
    merge_into(first, table)
    update = spark.createDataFrame([(2, 1, 0, "C"), (2, 1, 1, "d")], schema)
    merge_into(update, table)
    merge_into(update, table)
    got = sorted(tuple(r) for r in spark.read.parquet(table).select("run_id", "page_no", "row_pos", "v").collect())
    assert got == [(1, 1, 0, "a"), (1, 1, 1, "b"), (2, 1, 0, "C"), (2, 1, 1, "d")]
    assert spark.read.parquet(table).where(F.col("run_id") == 1).count() == 2


def test_read_seen_file(spark, tmp_path):
    from brandpulse.sources.seen import read_seen_file

    path = tmp_path / "state.txt"
    path.write_text("10\n\n  10 \n공지\r\n", encoding="utf-8")
    got = sorted(r["post_id"] for r in read_seen_file(spark, str(path)).collect())
    assert got == ["10", "공지"]
    assert read_seen_file(spark, str(tmp_path / "missing.txt")).count() == 0


def test_state_is_written_from_its_sorted_ranges(spark, tmp_path):
    """Read in name order the parts form the sorted file, and no second range shuffle is planned."""
    ids = spark.range(5000).selectExpr("cast(id * 7919 % 5003 as string) as post_id").repartition(6)
    state = ordered_state(ids)
    write_state(state, str(tmp_path / "state"))
    lines = [line for part in sorted((tmp_path / "state").glob("part-*")) for line in part.read_text().splitlines()]
    assert lines == [r.post_id for r in state.orderBy("pos").collect()] == sorted(lines, key=int)
    assert "rangepartitioning" not in state._jdf.queryExecution().executedPlan().toString()


def test_runs_of_a_day_share_a_part_of_the_merged_table(spark, tmp_path):
    runs = [(2026030100000000 + n * 10_000, 1, 0, "a") for n in range(30)] + [(2026030200000000, 1, 0, "b")]
    table = tmp_path / "t"
    for _ in range(2):
        merge_into(spark.createDataFrame(runs, "run_id bigint, page_no int, row_pos int, v string"), str(table))
    assert len(list(table.glob("*/*.parquet"))) == 2
    assert spark.read.parquet(str(table)).select("run_id", "page_no", "row_pos", "v").count() == 31
