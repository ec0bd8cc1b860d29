"""Column expressions: stripping, counts, stamps, escaping, ordering, page numbers, decoding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brandpulse.functions import (
    count_shape,
    html_escape,
    numeric_first_key,
    optional_count,
    parse_count,
    run_date,
    run_day,
    run_minute,
    shorten,
    strip_ws,
    tokens,
    week_start,
)
from brandpulse.functions.keys import codepoint_key
from brandpulse.sources.pages import decode_utf8, url_page_no


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw, want",
    [
        (" \t샤넬　", "샤넬"),
        ("\xa0a b\n", "a b"),
        ("​x​", "​x​"),
        ("\x1c\x1fid\r", "id"),
        ("", ""),
        (None, None),
    ],
)
def test_strip_ws(spark, raw, want):
    assert one(spark, strip_ws("v"), raw) == want


@pytest.mark.parametrize(
    "raw, views, replies, shape",
    [
        ("1,234", 1234, None, "grouped"),
        (" 9 ", 9, 9, "digits"),
        ("1.2만", None, None, "man"),
        ("", None, None, "empty"),
        ("1_000", None, None, "other"),
        ("１２", None, None, "other"),
        ("99999999999999999999", None, None, "digits"),
        (None, None, 0, "null"),
    ],
)
def test_counts(spark, raw, views, replies, shape):
    assert one(spark, parse_count("v"), raw) == views
    assert one(spark, optional_count("v"), raw) == replies
    assert one(spark, count_shape(strip_ws("v")), raw) == shape


def test_run_stamps_ignore_session_zone(spark):
    ts = dt.datetime(2024, 1, 1, 15, 0)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.createDataFrame([(ts,)], "t timestamp_ntz").select(
            run_date("t").alias("d"), run_day("t").alias("y"), run_minute("t").alias("m")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row["d"], row["y"], row["m"]) == ("20240102", "2024-01-02", "2024-01-02 00:00")


def test_week_start_is_monday(spark):
    assert one(spark, week_start("v"), "2026-03-15") == dt.date(2026, 3, 9)
    assert one(spark, week_start("v"), "2026-03-16") == dt.date(2026, 3, 16)
    assert one(spark, week_start("v"), "2026-03-22") == dt.date(2026, 3, 16)


def test_seconds_between_ignores_session_zone(spark):
    from brandpulse.functions.stamps import seconds_between

    # 2026-03-08 is a daylight-saving change in New York; the gap must stay 24 hours.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2026, 3, 7, 12, 0, 0, 500000), dt.datetime(2026, 3, 8, 12, 0, 0))], "a timestamp_ntz, b timestamp_ntz"
        )
        got = df.select(seconds_between("a", "b")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == 86399


def test_shorten_counts_code_points(spark):
    fifty = "가" * 50
    assert one(spark, shorten("v"), fifty) == fifty
    assert one(spark, shorten("v"), fifty + "나") == fifty + "..."
    assert one(spark, shorten("v"), "😀" * 51) == "😀" * 50 + "..."


def test_html_escape(spark):
    assert one(spark, html_escape("v"), '<b>&"x"') == "&lt;b&gt;&amp;&quot;x&quot;"
    assert one(spark, html_escape("v"), None) == ""


def test_numeric_first_order(spark):
    ids = ["10", "공지", "9", "-1", "007", "7", "１２", "99999999999999999999"]
    df = spark.createDataFrame([(i,) for i in ids], "post_id string")
    got = [r[0] for r in df.orderBy(numeric_first_key("post_id"), codepoint_key("post_id")).collect()]
    assert got == ["007", "7", "9", "10", "-1", "공지", "１２", "99999999999999999999"]


@pytest.mark.parametrize(
    "url, page",
    [
        ("https://forum.example/b?page=3", 3),
        ("https://forum.example/b?sort=new&page=07", 7),
        ("https://forum.example/b?page=2&page=5", 2),
        ("https://forum.example/b?apage=4", None),
        ("https://forum.example/b", None),
        ("https://forum.example/b?page=x", None),
    ],
)
def test_url_page_no(spark, url, page):
    assert one(spark, url_page_no("v"), url) == page


def test_decode_replaces_each_bad_sequence(spark):
    # Made-up byte strings with invalid UTF-8 for the test.
    cases = [b"a\xffb", b"\xef\xbb\xbfhi", b"\xe2\x82x", b"\xc0\xaf", b"ok\xf0\x9f\x98\x80"]
    df = spark.createDataFrame([(c,) for c in cases], "b binary")
    got = [r[0] for r in df.select(decode_utf8("b")).collect()]
    assert got == [c.decode("utf-8", "replace") for c in cases]


def test_tokens(spark):
    assert one(spark, tokens("v"), " [정보]  루나벨　쿠션 ") == ["[정보]", "루나벨", "쿠션"]
    assert one(spark, F.size(tokens("v")), "   ") == 0


def test_ids_of_any_length_sort_by_value(spark):
    ids = ["9", "010", "2000000000000", "notice", "1" + "0" * 39, "9" * 39]
    df = spark.createDataFrame([(i,) for i in reversed(ids)], "post_id string")
    got = [r[0] for r in df.orderBy(numeric_first_key("post_id")).collect()]
    assert got == ["9", "010", "notice", "2000000000000", "9" * 39, "1" + "0" * 39]


def test_page_numbers_with_leading_zeros(spark):
    df = spark.createDataFrame([("/b?page=0000000005",), ("/b?page=99999999999",), ("/b?page=x",)], "url string")
    assert [r[0] for r in df.select(url_page_no("url")).collect()] == [5, None, None]
