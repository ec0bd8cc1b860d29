"""Column expressions used by the monitoring operators."""

from brandpulse.functions.counts import count_shape, digits_value, optional_count, parse_count
from brandpulse.functions.keys import codepoint_key, numeric_first_key
from brandpulse.functions.stamps import run_date, run_day, run_minute, shifted, week_start
from brandpulse.functions.text import contains_any, html_escape, remove_ws, shorten, strip_ws, tokens

__all__ = [
    "codepoint_key",
    "contains_any",
    "count_shape",
    "digits_value",
    "html_escape",
    "numeric_first_key",
    "optional_count",
    "parse_count",
    "remove_ws",
    "run_date",
    "run_day",
    "run_minute",
    "shifted",
    "shorten",
    "strip_ws",
    "tokens",
    "week_start",
]
