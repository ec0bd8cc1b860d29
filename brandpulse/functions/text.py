"""Text column expressions: stripping, shortening, HTML escaping, substring tests.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed at both ends by ``strip_ws``: those with the Unicode
# White_Space property plus the separators U+001C-U+001F. U+200B (zero width
# space) is not white space and stays.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regular expression character class.
WHITE_SPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove white space (see WHITE_SPACE_CHARS) from both ends; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE_CHARS))


def remove_ws(c: Column | str) -> Column:
    """Remove every white-space character, wherever it is."""
    return F.regexp_replace(_col(c), WHITE_SPACE_CLASS, "")


def shorten(c: Column | str, width: int = 50) -> Column:
    """Keep at most ``width`` code points; a longer value gets its first ``width`` plus '...'."""
    col = _col(c)
    return F.when(F.char_length(col) > width, F.concat(F.substring(col, 1, width), F.lit("..."))).otherwise(col)


def html_escape(c: Column | str) -> Column:
    """Escape &, <, > and double quotes for HTML text and attributes; NULL becomes ''."""
    col = F.coalesce(_col(c).cast("string"), F.lit(""))
    col = F.replace(col, F.lit("&"), F.lit("&amp;"))
    col = F.replace(col, F.lit("<"), F.lit("&lt;"))
    col = F.replace(col, F.lit(">"), F.lit("&gt;"))
    return F.replace(col, F.lit('"'), F.lit("&quot;"))


def contains_any(c: Column | str, terms: Iterable[str]) -> Column:
    """True when any non-empty term is a case-sensitive substring of the value.

    Empty terms are ignored, since they would match every value. With no
    usable term the result is false (NULL for a NULL value).
    """
    col = _col(c)
    usable = [t for t in dict.fromkeys(terms) if t]
    if not usable:
        return F.when(col.isNotNull(), F.lit(False))
    expr = None
    for term in usable:
        test = col.contains(F.lit(term))
        expr = test if expr is None else (expr | test)
    return expr


def tokens(c: Column | str) -> Column:
    """Maximal runs of non-white-space characters of a stripped value, as an array."""
    stripped = strip_ws(c)
    return F.filter(F.split(stripped, WHITE_SPACE_CLASS + "+"), lambda t: F.length(t) > 0)
