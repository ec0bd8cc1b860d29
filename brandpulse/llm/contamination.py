"""Benchmark decontamination by Wu-Manber search for many passages at once.

Every run of ten words of a benchmark item is a pattern. A shift table over
blocks of two words tells how far a position can move on without missing a
pattern; where the shift is zero, the patterns ending in that block are
looked up and compared word by word. Many positions, spread over the texts
of a batch, move in step.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.llm.words import ALNUM, Words, covered, find_words, mix, per_row, slices
from brandpulse.session import fresh_dir, releasing, ship_package

# Words that one search position covers before it stops.
STRETCH = 256
# Benchmark text searched for in one pass; a larger benchmark takes several passes.
PASS_BYTES = 8 << 20


@dataclass
class Patterns:
    """Distinct patterns of one length with their shift table and owners."""

    size: int
    block: int
    shifts: np.ndarray
    suffixes: np.ndarray
    words: np.ndarray
    owner_first: np.ndarray
    owners: np.ndarray


def block_keys(prints: np.ndarray, ends: np.ndarray, block: int) -> np.ndarray:
    """Fingerprint of the block of words that ends at each position."""
    keys = prints[ends]
    for k in range(1, block):
        keys = mix(keys) ^ prints[ends - k]
    return keys


def build_patterns(windows: np.ndarray, items: np.ndarray) -> Patterns:
    """Tables for patterns given as rows of word fingerprints, and their items."""
    size = windows.shape[1]
    block = min(2, size)
    distinct, which = np.unique(windows, axis=0, return_inverse=True)
    which = which.reshape(-1)
    flat = distinct.reshape(-1)
    last = np.arange(len(distinct)) * size + size - 1
    suffixes = block_keys(flat, last, block)
    by = np.argsort(suffixes)
    place = np.empty(len(by), np.int64)
    place[by] = np.arange(len(by))
    bits = max(16, int(len(distinct) * size).bit_length() + 3)
    shifts = np.full(1 << bits, size - block + 1, np.int64)
    for back in range(size - block + 1):
        slots = block_keys(flat, last - back, block) & np.uint64(len(shifts) - 1)
        np.minimum.at(shifts, slots.astype(np.int64), back)
    pairs = np.unique(np.stack([place[which], items], 1), axis=0)
    return Patterns(
        size, block, shifts, suffixes[by], distinct[by],
        np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1)), pairs[:, 1],
    )


def compile_items(texts: list[str | None], window: int) -> list[Patterns]:
    """Patterns of all items, by length: shorter items are one pattern each."""
    words = find_words(pa.array(texts, pa.string()), ALNUM, lower=True)
    found = []
    for size in np.unique(np.minimum(words.counts, window)):
        if size == 0:
            continue
        rows = words.counts >= window if size == window else words.counts == size
        left = np.repeat(words.first[1:], words.counts) - np.arange(len(words.prints))
        starts = np.flatnonzero((left >= size) & rows[words.row])
        windows = words.prints[starts[:, None] + np.arange(size)]
        found.append(build_patterns(windows, words.row[starts]))
    return found


def search(words: Words, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """Last word and pattern of each occurrence."""
    size = patterns.size
    first, stop = words.first[:-1] + size - 1, words.first[1:]
    parts = np.maximum(0, -(-(stop - first) // STRETCH))
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    at = np.repeat(first, parts) + nth * STRETCH
    stop = np.minimum(at + STRETCH, np.repeat(stop, parts))
    mask, ends, hits = np.uint64(len(patterns.shifts) - 1), [], []
    while len(at):
        keys = block_keys(words.prints, at, patterns.block)
        shift = patterns.shifts[(keys & mask).astype(np.int64)]
        zero = np.flatnonzero(shift == 0)
        if len(zero):
            low = np.searchsorted(patterns.suffixes, keys[zero])
            high = np.searchsorted(patterns.suffixes, keys[zero], "right")
            several = high - low
            here = np.repeat(at[zero], several)
            candidate = np.arange(several.sum()) - np.repeat(np.cumsum(several) - several, several)
            candidate += np.repeat(low, several)
            for k in range(size):
                same = words.prints[here - size + 1 + k] == patterns.words[candidate, k]
                here, candidate = here[same], candidate[same]
            ends.append(here)
            hits.append(candidate)
        at = at + np.maximum(shift, 1)
        live = at < stop
        at, stop = at[live], stop[live]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *ends]), np.concatenate([none, *hits])


def scan(batches: Iterable[pa.RecordBatch], compiled: list[Patterns], ids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Adds the words and items found to what earlier passes found in each row."""
    for part in slices(batches):
        words = find_words(part.column("text"), ALNUM, lower=True)
        before = part.column("hit_words")
        row = np.repeat(np.arange(part.num_rows), np.diff(before.offsets.to_numpy()))
        starts = [before.flatten().to_numpy() + words.first[row]]
        ends = [starts[0] + 1]
        known = part.column("items")
        row = np.repeat(np.arange(part.num_rows), np.diff(known.offsets.to_numpy()))
        pairs = [np.stack([row, known.flatten().to_numpy()], 1)]
        for patterns in compiled:
            end, hit = search(words, patterns)
            starts.append(end - patterns.size + 1)
            ends.append(end + 1)
            several = patterns.owner_first[hit + 1] - patterns.owner_first[hit]
            owner = np.arange(several.sum()) - np.repeat(np.cumsum(several) - several, several)
            owner = patterns.owners[owner + np.repeat(patterns.owner_first[hit], several)]
            pairs.append(np.stack([np.repeat(words.row[end], several), ids[owner]], 1))
        hit = covered(np.concatenate(starts), np.concatenate(ends), len(words.prints))
        at = np.flatnonzero(hit)
        pairs = np.unique(np.concatenate(pairs).astype(np.int64), axis=0)
        columns = {
            "n_words": pa.array(words.counts.astype(np.int64)),
            "hit_words": _lists(at - words.first[words.row[at]], per_row(hit, words.first)),
            "items": _lists(pairs[:, 1], np.bincount(pairs[:, 0], minlength=part.num_rows)),
        }
        arrays = [columns.get(name, part.column(name)) for name in part.schema.names]
        yield pa.RecordBatch.from_arrays(arrays, part.schema.names)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int64)))


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """The documents (with their `text`) and `n_words`, `hit_words` (positions) and `items` (ids) added.

    A word is hit if it lies in an occurrence of `window` consecutive words of
    an item; an item with fewer words is searched for as a whole. Letters A-Z
    match in either case; everything between digits, letters and non-ASCII
    characters only separates words. Null and empty texts have no words; items
    without words or without an id are left out. Columns of the documents that
    are named like an added one are replaced.

    The driver holds the items of one pass, `pass_bytes` of text at most on
    average. A larger benchmark is searched for in several passes, each
    written to the shared work folder.
    """
    spark = documents.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text"))
    items = items.where("id is not null and text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-total // pass_bytes))
    added = ("n_words", "hit_words", "items")
    found = documents.drop(*added).withColumns(
        {"n_words": F.lit(0).cast("long"), **{c: F.array().cast("array<long>") for c in added[1:]}}
    )
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k).collect()
        tables = spark.sparkContext.broadcast(
            (compile_items([r.text for r in rows], window), np.array([r.id for r in rows], np.int64))
        )
        found = found.mapInArrow(releasing(lambda batches, t=tables: scan(batches, *t.value)), found.schema)
        if k + 1 < passes:
            path = fresh_dir(spark, "contamination")
            found.write.parquet(path)
            found = spark.read.parquet(path)
    return found


def contamination_query(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that occur in the benchmark, and the items they come from."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_contamination(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    names = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
