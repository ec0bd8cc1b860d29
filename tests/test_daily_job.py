"""The daily job continues from its own state; strict validation and digest headers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from brandpulse.operators.digest import run_digests
from brandpulse.operators.validate import clean_posts
from brandpulse.sources.tables import LISTING_ROWS_SCHEMA


def test_strict_validation_stops_at_a_bad_count(spark):
    row = (1, 1, 0, "7", "title", "/b/7", "10:00", "many", None, dt.datetime(2026, 1, 1))
    rows = spark.createDataFrame([row], LISTING_ROWS_SCHEMA)
    assert clean_posts(rows).first()["parse_error"] == "views"
    with pytest.raises(PySparkException, match="unreadable views in post 7"):
        clean_posts(rows, strict=True).collect()


def test_digest_header_replaces_the_stamp_line(spark):
    runs = spark.sql("select 1L as run_id, timestamp_ntz'2026-01-01 00:00:00' as run_ts")
    sections = spark.sql("select 1L as run_id, 'a' as brand, 1 as display_rank, '<h3>a</h3>' as html")
    assert run_digests(runs, sections, header="<p>Weekly</p>").first()["body"] == "<p>Weekly</p><h3>a</h3>"
