"""Report stamps of a run at the board's fixed UTC offset.

Run times are ``timestamp_ntz`` values holding UTC. Adding the offset and
formatting the wall-clock text directly keeps the stamps independent of the
session time zone (no daylight-saving gaps can move them).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brandpulse.functions.text import _col


def shifted(c: Column | str, hours: int = 9) -> Column:
    """The UTC wall-clock time moved to the zone ``hours`` east of UTC."""
    return _col(c).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(hours))


def _text(c: Column | str, hours: int) -> Column:
    # 'yyyy-MM-dd HH:mm:ss[.ffffff]' of a timestamp_ntz; no zone is involved.
    return shifted(c, hours).cast("string")


def run_date(c: Column | str, hours: int = 9) -> Column:
    """yyyyMMdd at the local zone, used in export file names."""
    t = _text(c, hours)
    return F.concat(F.substring(t, 1, 4), F.substring(t, 6, 2), F.substring(t, 9, 2))


def run_day(c: Column | str, hours: int = 9) -> Column:
    """yyyy-MM-dd at the local zone, used in digest subjects and daily reports."""
    return F.substring(_text(c, hours), 1, 10)


def run_minute(c: Column | str, hours: int = 9) -> Column:
    """yyyy-MM-dd HH:mm at the local zone, the stamp line of a digest."""
    return F.substring(_text(c, hours), 1, 16)


def week_start(day: Column | str) -> Column:
    """Monday of the week of a yyyy-MM-dd day, as a date (date arithmetic only, no zone)."""
    return F.next_day(F.date_sub(F.to_date(_col(day)), 7), "Mon")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (timestamp_ntz), rounded down, no zone involved."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")
