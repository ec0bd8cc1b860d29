"""The saved state of reported ids as an ordered one-id-per-line text file.

Order: ids made only of ASCII digits by integer value, every other id at
10^12, ties by code points. The state is range-partitioned by that order and
written as numbered parts; read in name order, the parts form the file, so no
single task has to hold the whole state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.functions.keys import codepoint_key, numeric_first_key
from brandpulse.operators.ordering import with_position


def state_order() -> list:
    return [numeric_first_key("post_id"), codepoint_key("post_id")]


def ordered_state(ids: DataFrame) -> DataFrame:
    """(pos, post_id): each id's 1-based place in the state file order."""
    return with_position(ids.select("post_id"), state_order()).select("pos", "post_id")


def write_state(positioned: DataFrame, path: str) -> None:
    """Write the ids that ``ordered_state`` put in order one per line, as ordered part files under ``path``.

    They lie in sorted ranges already, so each range becomes one part and nothing is moved again.
    """
    positioned.select("post_id").write.mode("overwrite").option("lineSep", "\n").text(path)
