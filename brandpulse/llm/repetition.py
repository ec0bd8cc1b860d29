"""Quality rules: drop documents that mostly repeat themselves.

A suffix array over the words of each document puts equal passages next to
each other. The longest common prefix of neighbouring suffixes gives the
maximal repeated passages; the union of their spans and the longest of them
are limited. Plain counts (words, symbols, repeated lines and five-word
windows) form a base rule that is applied first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.llm.words import (
    BYTE_VALUES,
    Rolling,
    Words,
    covered,
    find_words,
    mix,
    per_row,
    repeated,
    slices,
)
from brandpulse.session import ship_package

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, n_covered long, longest_repeat long"
)


def suffix_levels(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Order of all suffixes, and their ranks by the first 1, 2, 4, ... symbols.

    Prefix doubling; each pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ranked = symbols[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    rank = np.empty(size, np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    levels, step = [rank], 1
    while True:
        group = levels[-1][order]
        tied = np.zeros(size, bool)
        same = group[1:] == group[:-1]
        tied[1:] |= same
        tied[:-1] |= same
        places = np.flatnonzero(tied)
        if not len(places):
            return order, levels
        items = order[places]
        after = items + step
        following = np.where(after < size, levels[-1][np.minimum(after, size - 1)] + 1, 0)
        keys = group[places] * (size + 1) + following
        by = np.argsort(keys, kind="stable")
        items, keys = items[by], keys[by]
        order[places] = items
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank = levels[-1].copy()
        rank[items] = places[np.flatnonzero(new)[np.cumsum(new) - 1]]
        levels.append(rank)
        step *= 2


def repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """For each position, how many symbols from there on also start elsewhere."""
    length = np.zeros(len(symbols), np.int64)
    if len(symbols) < 2:
        return length
    order, levels = suffix_levels(symbols)
    left, right = order[:-1], order[1:]
    common = np.zeros(len(left), np.int64)
    live = np.flatnonzero(levels[0][left] == levels[0][right])
    for k in range(len(levels) - 1, -1, -1):
        a, b = left[live] + common[live], right[live] + common[live]
        inside = np.maximum(a, b) < len(symbols)
        same = inside & (levels[k][np.where(inside, a, 0)] == levels[k][np.where(inside, b, 0)])
        common[live[same]] += 1 << k
    np.maximum.at(length, left, common)
    np.maximum.at(length, right, common)
    return length


def duplicate_lines(words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same row, by row."""
    data, offsets = words.data, words.offsets
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.minimum(np.concatenate([starts[1:], [len(data)]]), len(data))
    ends = ends - (data[ends - 1] == 10)
    filled = np.searchsorted(words.starts, starts) < np.searchsorted(words.starts, ends)
    starts, ends = starts[filled], ends[filled]
    row = np.searchsorted(offsets, starts, "right") - 1
    keys = Rolling(BYTE_VALUES[data]).span(starts, ends) ^ mix(row.astype(np.uint64) + np.uint64(1))
    _, first = np.unique(keys, return_index=True)
    rows = len(offsets) - 1
    return np.bincount(row, minlength=rows) - np.bincount(row[first], minlength=rows)


def measure(batches: Iterable[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        words = find_words(part.column("text"))
        size, first = len(words.prints), words.first
        letters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        own = mix(words.row.astype(np.uint64) + np.uint64(1))
        at, windows = words.windows(5)
        at = at[repeated(windows ^ own[at])]
        # A word counts as a symbol of its own row, so passages never match across rows.
        length = repeat_lengths(words.prints ^ own)
        length[length < shortest] = 0
        spans = np.flatnonzero(length)
        longest = np.zeros(part.num_rows, np.int64)
        np.maximum.at(longest, words.row[spans], length[spans])
        columns = [
            words.counts,
            per_row(letters[words.ends] - letters[words.starts], first),
            per_row(SYMBOLS[words.data], words.offsets),
            duplicate_lines(words),
            per_row(covered(at, at + 5, size), first),
            per_row(covered(spans, spans + length[spans], size), first),
            longest,
        ]
        names = [x.split()[0] for x in SCHEMA.split(", ")]
        arrays = [part.column("doc_id"), *(pa.array(x.astype(np.int64)) for x in columns)]
        yield pa.RecordBatch.from_arrays(arrays, names)


def repetition_rules(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shortest: int = 10,
    max_fraction: float = 0.2,
    max_longest: int = 100,
) -> DataFrame:
    """Counts and verdict of every document.

    A document is kept if it passes the base rule (ten words at least, a fifth
    of them at most in repeated five-word windows), if repeated passages of
    `shortest` words or more cover at most `max_fraction` of its words, and if
    the longest has at most `max_longest` words. Null and empty texts have no
    words and fail the base rule. Repeated rows are each judged; other columns
    are ignored.
    """
    ship_package(documents.sparkSession)
    source = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    counts = source.mapInArrow(lambda batches: measure(batches, shortest), SCHEMA)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    fits = (F.col("n_covered") <= max_fraction * F.col("n_words")) & (F.col("longest_repeat") <= max_longest)
    return counts.withColumn("base_failed", failed).withColumn("kept", ~failed & fits)


def repetition_rules_query(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict of every document of the folder."""
    return repetition_rules(spark.read.parquet(f"{folder}/documents.parquet"))
