"""Ordering of saved post ids: numeric ids by value, everything else after them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brandpulse.functions.text import _col

# Sort value of any id that is not made only of ASCII digits (labels such as
# notices, full-width digits).
NON_NUMERIC_RANK = 10**12


def numeric_first_key(c: Column | str) -> Column:
    """Sort value: the id's integer value if all ASCII digits, however many, else 10^12.

    The value is text, its number of digits before the digits, so that it
    sorts like the integer.
    """
    col = _col(c)
    number = F.when(col.rlike("^[0-9]+$") & ~col.contains("\n"), col).otherwise(F.lit(str(NON_NUMERIC_RANK)))
    digits = F.regexp_replace(number, "^0+(?=[0-9])", "")
    return F.concat(F.lpad(F.length(digits).cast("string"), 10, "0"), digits)


def codepoint_key(c: Column | str) -> Column:
    """Binary order of UTF-8 bytes, which equals code-point order."""
    return F.encode(_col(c), "UTF-8")
