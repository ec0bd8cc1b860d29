"""brandpulse: brand mention monitoring for forum listings on Apache Spark.

Landed listing data (raw HTML pages or rows already parsed from them) is
validated, typed, tagged with the first matching brand of an ordered lexicon,
labelled with a lexicon sentiment, deduplicated against posts reported in
earlier runs, and reported as dated CSV exports and per-run HTML digests.
Everything is expressed with DataFrame, Spark SQL and Structured Streaming
operators so that the same code runs on a laptop and on a large cluster.
"""

from brandpulse.config import MonitorConfig

__all__ = ["MonitorConfig"]
