"""Similarity join of documents on shingles of a few words, and their groups.

Every document is the set of its distinct shingles. Two documents are linked
when their Jaccard similarity reaches the threshold. The join splits the
universe of shingles into segments by a hash. In a band of similar sizes a
similar pair differs in at most H shingles, so with more than H segments some
segment is equal in both (the pigeonhole principle); where segments would be
too short to be telling, the whole set and its one-deletion neighbourhood are
indexed instead. With spare segments, similar sets are equal in several, so each
set is allotted its rarest signatures and leaves out as many as there are spare
ones. Documents that share an allotted signature are compared exactly.

Documents with equal sets form one node, so copies are never compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.llm.words import Rolling, find_words, mix, slices
from brandpulse.operators.components import connected_components
from brandpulse.operators.joins import small_side
from brandpulse.session import fresh_dir, releasing, ship_package

SHINGLE = 3
THRESHOLD = Fraction(9, 10)
# Largest size of a band relative to its smallest.
BAND_RATIO = 1.25
# Least number of segments beyond the necessary ones: so many may be empty without being indexed.
SPARE = 2
# Shingles that a segment should hold on average to be telling.
TELLING = 3.5


def shingle_sets(column: pa.Array, length: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and fingerprint of each row's distinct shingles, and the set sizes."""
    words = find_words(column, lower=True)
    at, prints = words.windows(length)
    row = words.row[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < length))
    whole = Rolling(words.prints).span(words.first[short], words.first[short + 1])
    row, prints = np.concatenate([row, short]), np.concatenate([prints, whole])
    keys = prints ^ mix(row.astype(np.uint64) + np.uint64(1))
    _, first = np.unique(keys, return_index=True)
    first.sort()
    return row[first], prints[first], np.bincount(row[first], minlength=len(column))


def sliced_sets(texts: pa.ChunkedArray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for many texts, read slice by slice to bound the work arrays."""
    found, at = [], 0
    for part in slices(pa.table({"text": texts}).to_batches()):
        row, prints, sizes = shingle_sets(part.column("text"), length)
        found.append((row + at, prints, sizes))
        at += len(sizes)
    return tuple(np.concatenate(x) for x in zip(*found))


def add_up(values: np.ndarray, which: np.ndarray, size: int) -> np.ndarray:
    """Sums of 64-bit values modulo 2**64."""
    sums = np.zeros(size, np.uint64)
    np.add.at(sums, which, values)
    return sums


def nodes(row: np.ndarray, prints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A fingerprint of each row's whole set."""
    return mix(add_up(mix(prints), row, len(sizes)) + sizes.astype(np.uint64))


def spare_segments(size: int, needed: int) -> int:
    """Segments to add to the needed ones so that hardly any set of this size leaves more than those empty.

    At least half as many again are spare: sets that have a passage in common,
    but little else, then agree in fewer segments than they may leave out.
    """
    spare = max(SPARE, needed // 2)
    while True:
        parts = needed + spare
        empty = math.exp(-size / parts)
        spread = math.sqrt(parts * empty * (1 - (1 + size / parts) * empty))
        if parts * empty + 3 * spread <= spare:
            return spare
        spare += 1 + spare // 16


class Bands:
    """Number of segments for each band of set sizes, for thresholds of 1 / BAND_RATIO or more."""

    def __init__(self, largest: int, threshold: Fraction = THRESHOLD):
        self.threshold = threshold
        lows = [1]
        while lows[-1] <= largest:
            lows.append(max(lows[-1] + 1, int(lows[-1] * BAND_RATIO)))
        self.lows = np.array(lows + [max(lows[-1] + 1, int(lows[-1] * BAND_RATIO))])
        gap = (1 - threshold) / (1 + threshold)
        self.apart = np.array([int(2 * (high - 1) * gap) for high in self.lows[1:].tolist()])
        self.spare = np.array([spare_segments(*x) for x in zip(self.lows[:-1].tolist(), (self.apart + 1).tolist())])
        parts = self.apart + 1 + self.spare
        # 0: no two different sets of the band are similar; 1: one-deletion neighbourhoods.
        telling = self.lows[:-1] / (self.apart + 1 + SPARE) >= TELLING
        self.segments = np.where(self.apart == 0, 0, np.where((self.apart == 1) & ~telling, 1, parts))

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.lows, sizes, "right") - 1

    def reaches_next(self, sizes: np.ndarray) -> np.ndarray:
        """Sets that can be similar to one in the next band."""
        up = self.threshold
        return sizes * up.denominator >= self.lows[self.of(sizes) + 1] * up.numerator


def signatures(row: np.ndarray, prints: np.ndarray, sizes: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, band (0: its own, 1: the next) and signature of all indexed parts of the rows' sets."""
    rows, found = [], []
    filled = sizes > 0
    own = np.where(filled, bands.of(np.maximum(sizes, 1)), 0)
    spread, values = mix(prints ^ np.uint64(0xA5A5A5A5A5A5A5A5)), mix(prints)
    spared = np.zeros((2, len(sizes)), np.int64)
    for step in (0, 1):
        band = own + step
        parts = np.where(filled & ((step == 0) | bands.reaches_next(np.maximum(sizes, 1))), bands.segments[band], 0)
        start = np.cumsum(parts) - parts
        used = parts[row] > 0
        at = row[used]
        place = start[at] + (spread[used] % np.maximum(parts[at], 1).astype(np.uint64)).astype(np.int64)
        total = int(parts.sum())
        sums, counts = add_up(values[used], place, total), np.bincount(place, minlength=total)
        owner = np.repeat(np.arange(len(sizes)), parts)
        label = mix((band[owner].astype(np.uint64) << np.uint64(32)) + (np.arange(total) - start[owner]).astype(np.uint64))
        blank = np.bincount(owner[counts == 0], minlength=len(sizes))
        spared[step] = np.where(parts > 1, np.maximum(bands.spare[band] - blank, 0), 0)
        kept = (counts > 0) | (blank > bands.spare[band])[owner]
        rows.append(owner[kept] * 2 + step)
        found.append(mix(sums + label)[kept])
        single = used & (parts[row] == 1)
        rows.append(row[single] * 2 + step)
        place = start[row[single]]
        found.append(mix(sums[place] - values[single] + label[place]))
    return np.concatenate(rows), np.concatenate(found), spared


# Texts that one task compares with each other at a time.
BLOCK_ROWS = 400
BLOCK_BYTES = 4 << 20
# Rows of a table that may be sent to every executor.
SENT_ROWS = 500_000
# Signatures that a task holds before it passes them on, and that one block of them should have. Sorting
# them takes over ten times their size, and a Python worker keeps part of that memory for later tasks.
HELD, BLOCK_SIGNATURES = 1 << 19, 1 << 19
# Bytes of text read at a time, for the same reason.
READ_BYTES = 1 << 18


def _describe(batches: Iterable[pa.RecordBatch], threshold: Fraction, length: int) -> Iterator[pa.RecordBatch]:
    """Each row's set: its fingerprint, which is even, its size, and how many signatures it may leave out in both bands."""
    bands = Bands(1 << 40, threshold)
    for part in slices(batches, size=READ_BYTES):
        row, prints, sizes = shingle_sets(part.column("text"), length)
        node = np.where(sizes > 0, nodes(row, prints, sizes).view(np.int64) & -2, 0)
        spared = signatures(row, prints, sizes, bands)[2]
        arrays = [part.column("doc_id"), part.column("key"), pa.array(node, mask=sizes == 0), pa.array(sizes), pa.array(spared[0]), pa.array(spared[1])]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "key", "node", "n_shingles", "spared", "spared_next"])


def _repeats(found: np.ndarray, member: np.ndarray) -> np.ndarray:
    """Which of the sorted signatures stand next to an equal one of another set."""
    same = (found[1:] == found[:-1]) & (member[1:] >> 1 != member[:-1] >> 1)
    pair = np.zeros(len(found), bool)
    pair[1:] |= same
    pair[:-1] |= same
    # All of a run with two different sets in it are repeated.
    new = np.concatenate([[True], found[1:] != found[:-1]])[: len(found)]
    group = np.cumsum(new) - 1
    return (np.bincount(group, pair) > 0)[group] if len(found) else pair


def _sign(batches: Iterable[pa.RecordBatch], threshold: Fraction, length: int, blocks: int) -> Iterator[pa.RecordBatch]:
    """Signatures with their sets, packed by block.

    Those that a task finds several times are known to be repeated: they are
    passed on as such, in any block, and only one stands for them in its own.
    """
    bands = Bands(1 << 40, threshold)

    def packed(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        found, member = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((member, found))
        found, member = found[order], member[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (member[1:] != member[:-1])
        found, member = found[new], member[new]
        known = _repeats(found, member)
        first = np.ones(len(found), bool)
        first[1:] = found[1:] != found[:-1]
        rows = []
        # The block and 32 more bits tell signatures apart well enough: a false match only costs a comparison.
        home = mix(found) % np.uint64(blocks)
        found = (home << np.uint64(32)) | (found & np.uint64(0xFFFFFFFF))
        spread = mix(member.view(np.uint64)) % np.uint64(blocks)
        for state, chosen, block in ((0, ~known, home), (1, known & first, home), (2, known, spread)):
            f, m, block = found[chosen], member[chosen], block[chosen]
            order = np.argsort(block, kind="stable")
            f, m = f[order].astype("<u8" if state == 2 else "<u4"), m[order]
            cuts = np.searchsorted(block[order], np.arange(blocks + 1, dtype=np.uint64))
            rows += [(k, state, f[a:b].tobytes(), m[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        columns = list(zip(*rows)) or [()] * 4
        types = (pa.int32(), pa.int32(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], ["block", "state", "found", "member"])

    parts, size = [], 0
    for part in slices(batches, size=READ_BYTES):
        row, prints, sizes = shingle_sets(part.column("text"), length)
        node = nodes(row, prints, sizes).view(np.int64) & -2
        owner, found, _ = signatures(row, prints, sizes, bands)
        parts.append((found, node[owner >> 1] | (owner & 1)))
        size += len(found)
        if size >= HELD:
            yield packed(parts)
            parts, size = [], 0
    if parts:
        yield packed(parts)


def _shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signatures that several sets have, one row for each of their sets, from sorted blocks."""
    given = lambda found, member: pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(member)], ["signature", "member"])

    def joined(parts: list[tuple[np.ndarray, np.ndarray, int]]) -> pa.RecordBatch:
        found, member = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
        known = np.repeat([p[2] for p in parts], [len(p[0]) for p in parts]) > 0
        order = np.lexsort((member, found))
        found, member, known = found[order], member[order], known[order]
        group = np.cumsum(np.concatenate([[True], found[1:] != found[:-1]])) - 1
        shared = _repeats(found, member) | (np.bincount(group, known) > 0)[group]
        return given(found[shared & ~known], member[shared & ~known])

    parts, last = [], None
    for batch in batches:
        for block, state, found, member in zip(*(x.to_pylist() for x in batch.columns)):
            found, member = np.frombuffer(found, "<u8" if state == 2 else "<u4").astype(np.uint64), np.frombuffer(member, np.int64)
            if block != last and parts:
                yield joined(parts)
                parts = []
            last = block
            if state == 2:
                yield given(found, member)
            else:
                parts.append((found | np.uint64(block << 32), member, state))
    if parts:
        yield joined(parts)


def _families(source: DataFrame, copies: DataFrame, threshold: Fraction, length: int) -> DataFrame:
    """(node, component) of the sets that may be similar to others.

    Two similar sets agree in more segments than the spare ones, so each set may
    leave out as many of its signatures: the most frequent ones, for which all
    sets agree on the order. A signature that no other set has costs nothing.
    """
    total = copies.agg(F.sum("n_shingles")).first()[0] or 0
    blocks = 1 + int(total * 0.7) // BLOCK_SIGNATURES
    packed = source.select("text").mapInArrow(
        releasing(lambda batches: _sign(batches, threshold, length, blocks)), "block int, state int, found binary, member binary"
    )
    shared = packed.repartition("block").sortWithinPartitions("block").mapInArrow(releasing(_shared), "signature long, member long").distinct().checkpoint()
    costs = shared.groupBy("signature").agg(F.count(F.lit(1)).alias("cost"))
    own = F.col("member").bitwiseAND(F.lit(-2).cast("long"))
    listed = shared.join(costs, "signature").groupBy("member").agg(F.sort_array(F.collect_list(F.struct("cost", "signature"))).alias("listed"))
    listed = listed.withColumn("node", own).join(copies.select("node", "spared", "spared_next"), "node")
    spared = F.when(F.col("member") == F.col("node"), F.col("spared")).otherwise(F.col("spared_next"))
    wanted = F.greatest(F.size("listed") - spared, F.lit(0)).cast("int")
    indexed = listed.select("node", F.explode(F.slice("listed", F.lit(1), wanted)["signature"]).alias("signature")).distinct().checkpoint()
    hubs = indexed.groupBy("signature").agg(F.min("node").alias("hub"))
    return connected_components(indexed.join(hubs, "signature").where("node <> hub").select("node", "hub").distinct())


def intersections(row: np.ndarray, prints: np.ndarray, count: int) -> np.ndarray:
    """Number of shared shingles for every two of `count` sets."""
    _, column = np.unique(prints, return_inverse=True)
    by = np.argsort(column, kind="stable")
    row, column = row[by], column[by]
    shared = np.zeros((count, count), np.float32)
    width = max(1, (4 << 20) // max(count, 1))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        start, end = np.searchsorted(column, [low, low + width])
        table = np.zeros((count, min(width, int(column[-1]) + 1 - low)), np.float32)
        table[row[start:end], column[start:end] - low] = 1
        shared += table @ table.T
    return shared


def _compare(table: pa.Table, threshold: Fraction, length: int) -> pa.Table:
    """Links among the texts of one group, as each node's linked rows and a chain of links."""
    table = table.combine_chunks()
    _, first = np.unique(table.column("node").to_numpy(), return_index=True)
    table = table.take(first).combine_chunks()
    node, block, copies = (table.column(x).to_numpy() for x in ("node", "block", "copies"))
    row, prints, sizes = sliced_sets(table.column("text"), length)
    shared = intersections(row, prints, len(node)).astype(np.int64)
    union = sizes[:, None] + sizes[None, :] - shared
    linked = shared * threshold.denominator >= union * threshold.numerator
    np.fill_diagonal(linked, False)
    if not table.column("inner")[0].as_py():
        linked &= block[:, None] != block[None, :]
    hub = np.arange(len(node))
    while True:
        least = np.minimum(hub, np.where(linked, hub[None, :], len(node)).min(1, initial=len(node)))
        least = least[least]
        if (least == hub).all():
            break
        hub = least
    kept = linked.any(1)
    return pa.table({"node": node[kept], "hub": node[hub][kept], "n_links": (linked @ copies)[kept]})


def _sent(frame: DataFrame) -> DataFrame:
    return small_side(frame, SENT_ROWS)


def _blocks(members: DataFrame) -> DataFrame:
    """Members of each family with the groups in which they are compared.

    A small family is one group. A large one is cut by set size into steps, so
    that similar sets lie in one step or in neighbouring ones, and each step
    by a hash into blocks; every two blocks of such steps form a group.
    """
    cells = members.groupBy("family", "step").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"))
    whole = cells.groupBy("family").agg(F.sum("n").alias("all_n"), F.sum("bytes").alias("all_bytes"))
    parts = F.ceil(F.greatest(F.col("n") / BLOCK_ROWS, F.col("bytes") / BLOCK_BYTES)).cast("int")
    cells = cells.select("family", "step", parts.alias("parts"))
    near = lambda name, by: cells.select("family", (F.col("step") + by).alias("step"), F.col("parts").alias(name))
    found = members.join(_sent(whole), "family")
    for table in (cells, near("above", -1), near("below", 1)):
        found = found.join(_sent(table), ["family", "step"], "left")
    block = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    small = (F.col("all_n") <= 2 * BLOCK_ROWS) & (F.col("all_bytes") <= 2 * BLOCK_BYTES)
    upto = lambda n: F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    name = lambda low, a, high, b: F.struct(low.alias("low"), a.alias("a"), high.alias("high"), b.alias("b"))
    step, own = F.col("step"), F.col("own")
    groups = F.concat(
        F.transform(upto(F.col("parts")), lambda x: name(step, F.least(own, x), step, F.greatest(own, x))),
        F.transform(upto(F.coalesce("above", F.lit(0))), lambda x: name(step, own, step + 1, x)),
        F.transform(upto(F.coalesce("below", F.lit(0))), lambda x: name(step - 1, x, step, own)),
    )
    none = F.lit(0)
    groups = F.when(small, F.array(name(none, none, none, none))).otherwise(groups)
    return found.withColumn("own", block).select(
        "family", "node", "key", "copies",
        F.when(small, none.cast("long")).otherwise(F.xxhash64("step", "own")).alias("block"),
        F.explode(groups).alias("pair"),
    ).withColumn("inner", F.expr("pair.low = pair.high and pair.a = pair.b"))


def _joined(documents: DataFrame, id_col: str, text_col: str, threshold: Fraction, length: int) -> DataFrame:
    """For each document its id, row hash, set size, number of links and component of nodes."""
    spark = documents.sparkSession
    ship_package(spark)
    source = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    source = source.withColumn("key", F.xxhash64("doc_id", "text"))
    path = fresh_dir(spark, "similar")
    schema = "doc_id long, key long, node long, n_shingles long, spared long, spared_next long"
    source.mapInArrow(releasing(lambda batches: _describe(batches, threshold, length)), schema).write.parquet(path)
    sets = spark.read.parquet(path)
    copies = sets.where("node is not null").groupBy("node").agg(
        F.min("key").alias("key"), F.count(F.lit(1)).alias("copies"), *[F.first(x).alias(x) for x in ("n_shingles", "spared", "spared_next")]
    )
    families = _families(source, copies, threshold, length)
    step = F.floor(F.log(F.col("n_shingles")) / F.log(F.lit(float(1 / threshold)) * 1.0001)).cast("int")
    members = copies.join(_sent(families), "node").select(
        F.col("component").alias("family"), "node", "key", "copies", step.alias("step"), (F.col("n_shingles") * 8).alias("bytes")
    ).checkpoint()
    # Only the texts to be compared are sent.
    texts = source.join(_sent(members.select("key")), "key", "left_semi").select("key", "text")
    groups = _blocks(members).join(texts, "key")
    links = groups.groupBy("family", "pair").applyInArrow(
        lambda table: _compare(table, threshold, length), "node long, hub long, n_links long"
    ).checkpoint()

    joined = connected_components(links.select("node", "hub"))
    counts = links.groupBy("node").agg(F.sum("n_links").alias("others"))
    groups = copies.select("node", "copies").join(counts, "node", "left").join(joined, "node", "left")
    known = sets.join(groups, "node", "left")
    known = known.withColumn("component", F.coalesce("component", "node"))
    links = F.when(F.col("node").isNull(), 0).otherwise(F.col("copies") - 1 + F.coalesce("others", F.lit(0)))
    return known.select("doc_id", "key", "n_shingles", links.alias("n_links"), "component")


def similar_documents(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: Fraction = THRESHOLD, length: int = SHINGLE
) -> DataFrame:
    """(doc_id, n_shingles, n_links, component_id) for every document.

    Two documents are linked when their sets of shingles, `length` words each,
    have a Jaccard similarity of `threshold` or more (at least 0.8); letters A-Z
    match in either case. A shorter text is one shingle; a null or empty text
    has none and no links. `n_links` counts the other rows linked directly, copies
    included; `component_id` is the smallest id that links lead to. Rows
    without an id take part and get the smallest id of their component, or
    null. Other columns are ignored.

    All links are found: texts that share a signature, directly or through
    others, form a family, and the texts of a family are compared in blocks of
    bounded size.
    """
    known = _joined(documents, id_col, text_col, threshold, length)
    least = known.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    return known.join(least, "component", "left").select(
        "doc_id", "n_shingles", "n_links", F.coalesce("least", "doc_id").alias("component_id")
    )


def keep_one_of_each(documents: DataFrame, threshold: Fraction = THRESHOLD, length: int = SHINGLE) -> DataFrame:
    """The documents without near copies: of each component the row with the smallest id stays.

    Documents without words are not linked and all stay.
    """
    known = _joined(documents, "doc_id", "text", threshold, length).where("component is not null")
    known = known.select("doc_id", "key", "component").checkpoint()
    first = known.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first"))
    gone = known.join(first, "component").where("key <> first.key").select("key").distinct()
    again = known.groupBy("key").count().where("count > 1").select("key")
    # The columns stay together, so that none can clash with the hash.
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    rows = rows.join(_sent(gone), "key", "left_anti")
    # Rows that occur several times are few; only those are gathered to drop the repeats.
    repeats = rows.join(_sent(again), "key", "left_semi").dropDuplicates(["key"])
    return rows.join(_sent(again), "key", "left_anti").select("row.*").union(repeats.select("row.*"))


def similar_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy groups of all documents of the folder."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
