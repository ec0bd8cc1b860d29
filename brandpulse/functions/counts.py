"""Typing of count texts as shown on listing pages.

A count is valid only when it is made of ASCII digits (at least one) and fits
a bigint; anything else (``1.2만``, ``1_000``, full-width digits, empty text)
types to NULL rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brandpulse.functions.text import _col, strip_ws

_DIGITS = "^[0-9]+$"
_GROUPED = "^[0-9]{1,3}(,[0-9]{3})+$"


def digits_value(c: Column | str) -> Column:
    """The bigint value of an all-ASCII-digit text, else NULL (also on overflow)."""
    col = _col(c)
    return F.when(col.rlike(_DIGITS) & ~col.contains("\n"), col.try_cast("bigint"))


def parse_count(c: Column | str) -> Column:
    """View count: stripped, thousands commas removed, then the digit rule."""
    return digits_value(F.replace(strip_ws(c), F.lit(","), F.lit("")))


def optional_count(c: Column | str) -> Column:
    """Reply count: 0 when the element is absent, else the digit rule on the stripped text.

    Commas are not removed here, so ``1,024`` is NULL, as is an empty text.
    """
    col = _col(c)
    return F.when(col.isNull(), F.lit(0).cast("bigint")).otherwise(digits_value(strip_ws(col)))


def count_shape(c: Column | str) -> Column:
    """How a stripped count text is written: null, empty, digits, grouped, man or other."""
    col = _col(c)
    return (
        F.when(col.isNull(), F.lit("null"))
        .when(col == "", F.lit("empty"))
        .when(col.rlike(_DIGITS) & ~col.contains("\n"), F.lit("digits"))
        .when(col.rlike(_GROUPED) & ~col.contains("\n"), F.lit("grouped"))
        .when(col.endswith(F.lit("만")), F.lit("man"))
        .otherwise(F.lit("other"))
    )
