"""Removes passages that occur more than once in the whole corpus.

A passage is a window of consecutive words. Each window is assigned to the
shard of its anchor, the run of a few words with the smallest hash in it, so
equal windows meet in one shard. Anchors that occur once are left out by a
filter of fixed size. Each shard builds an FM-index of its texts, and the same
texts are streamed through it: backward search counts each window, and those
counted twice or more are reported as intervals of the documents. An anchor
with too many different texts for one shard has its windows counted one by one,
by their fingerprints, so no task holds all its texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.llm.fm_index import FMIndex
from brandpulse.llm.words import SLICE_BYTES, Rolling, Words, covered, find_words, slices
from brandpulse.operators.joins import small_side
from brandpulse.session import fresh_dir, ship_package

WINDOW = 35
# Words of one index symbol; a window is WINDOW / GRAM symbols, each GRAM words after the last.
GRAM = 7
# Bits of the filter that tells repeated anchors; more only make it more selective.
FILTER_BITS = 1 << 26
# Different texts of one anchor that are indexed together at most.
SHARD_TEXTS = 20_000


def anchored_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor: first window, number of windows, anchor."""
    if len(words.prints) < WINDOW:
        return (np.zeros(0, np.int64),) * 3
    at = np.arange(len(words.prints) - GRAM + 1)
    grams = Rolling(words.prints).span(at, at + GRAM)
    # The position in the low bits makes the leftmost of equal grams the smallest.
    least = (grams & ~np.uint64((1 << 24) - 1)) | (at & ((1 << 24) - 1)).astype(np.uint64)
    width, wanted = 1, WINDOW - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    left = np.repeat(words.first[1:], words.counts) - np.arange(len(words.prints))
    starts = np.flatnonzero(left[: len(least)] >= WINDOW)
    least = least[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (least[1:] != least[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    return starts[first], np.diff(first, append=len(starts)), (least[first] >> np.uint64(24)).astype(np.int64)


def _anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        anchors, counts = np.unique(anchored_runs(find_words(part.column("text")))[2], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(counts)], ["anchor", "n"])


def _passages(batches: Iterable[pa.RecordBatch], repeated: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The texts of all runs of windows whose anchor may be repeated."""
    for part in slices(batches):
        words = find_words(part.column("text"))
        start, windows, anchor = anchored_runs(words)
        slot = anchor % FILTER_BITS
        known = (repeated[slot >> 3] >> (slot & 7)) & 1 > 0
        start, windows, anchor = start[known], windows[known], anchor[known]
        row = words.row[start]
        low, high = words.starts[start].tolist(), words.ends[start + windows + WINDOW - 2].tolist()
        data = words.data.tobytes()
        texts = pa.array([data[a:b] for a, b in zip(low, high)], pa.binary()).cast(pa.string())
        keys = part.column("key").take(pa.array(row))
        at = pa.array((start - words.first[row]).astype(np.int64))
        yield pa.RecordBatch.from_arrays([keys, at, pa.array(anchor), texts], ["key", "at", "anchor", "text"])


def repeated_windows(texts: pa.Array, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and first word of each window that occurs twice or more in the texts."""
    words = find_words(texts)
    at, grams = words.windows(GRAM)
    names, symbols = np.unique(grams, return_inverse=True)
    place = np.full(len(words.prints) + WINDOW, -1)
    place[at] = np.arange(len(at))
    row = words.row[at]
    following = place[at + GRAM]
    following[(following >= 0) & (row[following] != row)] = -1
    index = FMIndex(symbols, following, copies[row], WINDOW // GRAM, len(names))
    starts, _ = words.windows(WINDOW)
    patterns = symbols[place[starts[:, None] + np.arange(0, WINDOW, GRAM)]]
    row = words.row[starts]
    # Each window finds itself once.
    found = index.count(patterns) > 1
    return row[found], (starts - words.first[row])[found]


def _search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index and search the sorted texts of a partition, shard by shard."""

    def report(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        texts = table.column("text").cast(pa.large_string()).combine_chunks()
        row, at = repeated_windows(texts, table.column("copies").to_numpy())
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (at[1:] > at[:-1] + 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(row)) - 1 if len(row) else first
        passage = table.column("passage").combine_chunks().take(pa.array(row[first]))
        spans = [pa.array(at[first].astype(np.int64)), pa.array((at[last] + WINDOW).astype(np.int64))]
        return pa.RecordBatch.from_arrays([passage, *spans], ["passage", "low", "high"])

    held, size, last = [], 0, None
    for batch in batches:
        shard = batch.column("shard").to_numpy()
        cuts = np.flatnonzero(np.concatenate([[last is None or shard[0] != last], shard[1:] != shard[:-1]])) if len(shard) else []
        lengths = np.concatenate([[0], np.cumsum(np.array(batch.column("bytes").to_numpy()))])
        at = 0
        for cut in cuts:
            if size + lengths[cut] - lengths[at] >= SLICE_BYTES:
                held.append(batch.slice(at, cut - at))
                yield report(held)
                held, size, at = [], 0, int(cut)
        held.append(batch.slice(at))
        size += lengths[-1] - lengths[at]
        last = shard[-1] if len(shard) else last
    if size:
        yield report(held)


def _windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint of every window of the texts."""
    for part in slices(batches):
        words = find_words(part.column("text"))
        starts, prints = words.windows(WINDOW)
        row = words.row[starts]
        passage, copies = (part.column(x).take(pa.array(row)) for x in ("passage", "copies"))
        low = pa.array((starts - words.first[row]).astype(np.int64))
        yield pa.RecordBatch.from_arrays([passage, low, pa.array(prints.view(np.int64)), copies], ["passage", "low", "window", "copies"])


def _count_windows(texts: DataFrame) -> DataFrame:
    """Spans of the windows that occur twice or more, for texts of very common anchors."""
    windows = texts.select("passage", "text", "copies").mapInArrow(_windows, "passage long, low long, window long, copies long").checkpoint()
    again = windows.groupBy("window").agg(F.sum("copies").alias("n")).where("n > 1").select("window")
    span = F.struct("low", (F.col("low") + WINDOW).alias("high"))
    found = windows.join(small_side(again, 200_000), "window").groupBy("passage").agg(F.collect_set(span).alias("spans"))
    return found.select("passage", F.inline(_merged("spans")))


def _without(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words of their spans, the others joined by one space."""
    for part in slices(batches):
        words = find_words(part.column("text"))
        spans = part.column("spans")
        several = np.diff(spans.offsets.to_numpy())
        base = np.repeat(words.first[:-1], np.where(spans.is_valid().to_numpy(False), several, 0))
        flat = spans.flatten()
        low, high = (base + flat.field(k).to_numpy() for k in (0, 1))
        gone = covered(low, high, len(words.prints))
        data, texts, removed = words.data.tobytes(), [], np.concatenate([[0], np.cumsum(gone)])
        starts, ends = words.starts, words.ends
        for a, b in zip(words.first[:-1], words.first[1:]):
            kept = np.flatnonzero(~gone[a:b]) + a
            texts.append(b" ".join([data[x:y] for x, y in zip(starts[kept].tolist(), ends[kept].tolist())]))
        columns = {
            "text": pa.array(texts, pa.binary()).cast(pa.string()),
            "n_words": pa.array(words.counts.astype(np.int64)),
            "n_removed": pa.array((removed[words.first[1:]] - removed[words.first[:-1]]).astype(np.int64)),
        }
        names = [x for x in part.schema.names if x not in ("spans", *columns)]
        yield pa.RecordBatch.from_arrays([*(part.column(x) for x in names), *columns.values()], [*names, *columns])


def _repeated_anchors(source: DataFrame) -> np.ndarray:
    """Packed bits of the anchors that occur twice or more; the size is fixed."""
    anchors = source.select("text").mapInArrow(_anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    slot = F.pmod("anchor", F.lit(FILTER_BITS))
    bits = anchors.where("n > 1").groupBy(F.shiftright(slot, 5).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(anchor, {FILTER_BITS}L) % 32 as int))")).alias("bits")
    )
    found, filled = bits.toArrow(), np.zeros(FILTER_BITS // 32, np.uint32)
    filled[found.column("word").to_numpy()] = found.column("bits").to_numpy().astype(np.uint32)
    return filled.view(np.uint8)


def _merged(spans: str) -> Column:
    """Spans of one document with those that touch or overlap made one."""

    def add(seen: Column, x: Column) -> Column:
        last = F.element_at(seen, -1)
        longer = F.struct(last["low"].alias("low"), F.greatest(last["high"], x["high"]).alias("high"))
        touches = F.when(F.size(seen) > 0, last["high"] >= x["low"]).otherwise(False)
        return F.when(touches, F.concat(F.slice(seen, 1, F.size(seen) - 1), F.array(longer))).otherwise(F.concat(seen, F.array(x)))

    none = F.array().cast("array<struct<low:bigint,high:bigint>>")
    return F.aggregate(F.array_sort(spans), none, add)


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """The documents without any passage of 35 words that starts elsewhere too.

    `text` becomes the words that stay, joined by one space; `n_words` and
    `n_removed` are added. Windows are judged on the texts as given, in all
    documents, the same one included, so every copy of a passage goes. Null
    and empty texts become empty; repeated rows count as copies of each other.
    Columns named like an added one are replaced; all rows stay.
    """
    spark = documents.sparkSession
    ship_package(spark)
    documents = documents.drop("n_words", "n_removed", "spans")
    source = documents.select("text", F.xxhash64(*[F.col(x) for x in ("doc_id", "text")]).alias("key"))
    repeated = spark.sparkContext.broadcast(_repeated_anchors(source))
    path = fresh_dir(spark, "passages")
    found = source.mapInArrow(lambda b: _passages(b, repeated.value), "key long, at long, anchor long, text string")
    found.withColumn("passage", F.xxhash64("anchor", "text")).write.parquet(path)
    passages = spark.read.parquet(path)

    # Equal texts are indexed once, with their number as weight.
    texts = passages.groupBy("anchor", "passage", "text").agg(F.count(F.lit(1)).alias("copies"))
    common = passages.select("anchor", "passage").distinct().groupBy("anchor").agg(F.count(F.lit(1)).alias("n"))
    common = common.where(F.col("n") > SHARD_TEXTS).select("anchor").checkpoint()
    crowded = not common.isEmpty()
    few = texts.join(small_side(common, 200_000), "anchor", "left_anti") if crowded else texts
    few = few.select(F.col("anchor").alias("shard"), "passage", "text", "copies", F.octet_length("text").alias("bytes"))
    sharded = few.repartition("shard").sortWithinPartitions("shard")
    hits = sharded.mapInArrow(_search, "passage long, low long, high long")
    if crowded:
        hits = hits.union(_count_windows(texts.join(small_side(common, 200_000), "anchor", "left_semi")))
    hits = hits.checkpoint()
    span = F.struct((F.col("at") + F.col("low")).alias("low"), (F.col("at") + F.col("high")).alias("high"))
    spans = passages.select("passage", "key", "at").join(hits, "passage").groupBy("key").agg(F.collect_set(span).alias("spans"))
    spans = spans.select(F.col("key").alias("span_key"), _merged("spans").alias("spans")).checkpoint()
    joined = documents.join(small_side(spans, 200_000), F.xxhash64("doc_id", "text") == F.col("span_key"), "left").drop("span_key")
    kept = [f for f in documents.schema.fields if f.name != "text"]
    schema = documents.select(*[f.name for f in kept], F.lit("").alias("text"), *[F.lit(0).cast("long").alias(x) for x in ("n_words", "n_removed")]).schema
    return joined.mapInArrow(_without, schema).select(*documents.columns, "n_words", "n_removed")


def repeated_passages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document, and a digest of what stays."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(documents).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
