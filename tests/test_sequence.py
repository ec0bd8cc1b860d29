"""Ordered scans across range partitions agree with plain windows, also for a dominant key."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from brandpulse.operators.sequence import with_previous, with_running_total


def test_previous_and_running_total_across_partitions(spark):
    rng = random.Random(3)
    # Made-up rows: key "hot" holds most of them, so it spans many range partitions.
    rows = [("hot", i, rng.randint(0, 9)) for i in range(3000)]
    rows += [(f"k{rng.randint(0, 50)}", 10_000 + i, rng.randint(0, 9)) for i in range(500)]
    df = spark.createDataFrame(rows, "key string, seq bigint, v bigint")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = with_previous(df, ["key"], ["seq"], ["seq", "v"]).collect()
        total = with_running_total(df, ["seq"], "v", "running").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    w = Window.partitionBy("key").orderBy("seq")
    want = df.select("key", "seq", F.lag("seq").over(w).alias("prev_seq"), F.lag("v").over(w).alias("prev_v")).collect()
    assert sorted((r["key"], r["seq"], r["prev_seq"], r["prev_v"]) for r in got) == sorted(tuple(r) for r in want)
    running = 0
    expected = {}
    for key, seq, v in sorted(rows, key=lambda r: r[1]):
        running += v
        expected[seq] = running
    assert {r["seq"]: r["running"] for r in total} == expected
