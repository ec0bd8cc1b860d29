"""Groups spelling variants: rare words one error away from a much more frequent one.

Two words with one error between them agree in the first or the second half.
Every word is therefore indexed under the halves that its neighbours may
search for, and halves are dealt out to shards. Each shard builds a
bidirectional FM-index of its words; a search matches one half exactly and
grows across the other, allowing one error. A half that more words have than
one index should hold is spread over several.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.llm.bidirectional import WordIndex
from brandpulse.operators.joins import small_side
from brandpulse.session import ship_package, work_root

WORD = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LENGTH, LEAST_COUNT = 5, 3
# How many times as frequent as a variant its usual form is at least.
DOMINANCE = 2
# Words that one index should hold, and words searched for at a time.
INDEXED, SEARCHED = 40_000, 4_000
# Different words that a task counts before it passes the counts on, and the length of a text read word by word.
COUNTED, LONG_TEXT = 500_000, 1 << 22


def _lower(word: str) -> str:
    """The word with A-Z, and only those, in lower case."""
    return word.encode().lower().decode()


def _count(batches: Iterable[pa.RecordBatch], least_length: int) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def passed_on() -> pa.RecordBatch:
        kept = [(_lower(word), n) for word, n in counts.items() if len(word) >= least_length]
        counts.clear()
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column("text"):
            text = text.as_py() or ""
            counts.update(WORD.findall(text) if len(text) < LONG_TEXT else (found[0] for found in WORD.finditer(text)))
            if len(counts) > COUNTED:
                yield passed_on()
    yield passed_on()


def count_words(documents: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of the words of all texts: runs of Latin letters, A-Z in lower case."""
    ship_package(documents.sparkSession)
    found = documents.select("text").mapInArrow(lambda batches: _count(batches, least_length), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _search(table: pa.Table) -> pa.Table:
    """Words of one shard that are near the words searched for, with their counts."""
    role = table.column("role").to_numpy()
    words, n = table.column("word").to_pylist(), table.column("n").to_numpy()
    counts = {words[i]: int(n[i]) for i in np.flatnonzero(role == 0)}
    indexed = sorted(counts)
    found: list[tuple[str, str, int]] = []
    if indexed:
        index = WordIndex(indexed)
        for side in (1, 2):
            wanted = [words[i] for i in np.flatnonzero(role == side)]
            for at in range(0, len(wanted), SEARCHED):
                part = wanted[at : at + SEARCHED]
                pairs = zip(*(x.tolist() for x in index.near(part, right=side == 1)))
                hits = ((part[i], indexed[j]) for i, j in pairs)
                # Words that also agree in the first half are found from there.
                found += [(a, b, counts[b]) for a, b in hits if side == 1 or not b.startswith(a[: len(a) // 2])]
    columns = list(zip(*found)) or [(), (), ()]
    return pa.table([pa.array(x, t) for x, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], ["word", "near", "near_n"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n) for every two words of `vocabulary` (word, n) that one error makes equal, in both directions."""
    ship_package(vocabulary.sparkSession)
    length = F.length("word")
    halves = {1: lambda n: F.substring("word", F.lit(1), n), 2: lambda n: F.right("word", n)}
    half = lambda side, n: F.struct(F.lit(side).alias("side"), halves[side](n).alias("text"))
    # First halves have length // 2 characters. A neighbour may be shorter or longer by one.
    first, last = (length / 2).cast("int"), length - (length / 2).cast("int")
    under = F.array_distinct(F.array(*[
        half(side, size) for side, sizes in (
            (1, [((length + by) / 2).cast("int") for by in (-1, 0, 1)]),
            (2, [length + by - ((length + by) / 2).cast("int") for by in (-1, 0, 1)]),
        ) for size in sizes
    ]))
    indexed = vocabulary.select("word", "n", F.lit(0).alias("role"), F.explode(under).alias("half"))
    sought = vocabulary.select("word", "n", F.explode(F.array(
        F.struct(F.lit(1).alias("role"), half(1, first).alias("half")), F.struct(F.lit(2).alias("role"), half(2, last).alias("half"))
    )).alias("x")).select("word", "n", "x.role", "x.half")

    sizes = indexed.groupBy("half").agg(F.count(F.lit(1)).alias("words"))
    total = vocabulary.count()
    crowded = sizes.where(F.col("words") > INDEXED).select("half", F.ceil(F.col("words") / INDEXED).cast("int").alias("parts")).checkpoint()
    one, spread = F.lit(1), not crowded.isEmpty()
    if spread:
        indexed, sought = (x.join(small_side(crowded, 100_000), "half", "left") for x in (indexed, sought))
        one = F.coalesce("parts", F.lit(1))
    indexed = indexed.withColumn("part", F.pmod(F.xxhash64("word"), one).cast("int"))
    sought = sought.withColumn("part", F.explode(F.sequence(F.lit(0), one - 1)))
    shards = 1 + 4 * total // INDEXED
    columns = ["word", "n", "role", F.pmod(F.xxhash64("half", "part"), F.lit(shards)).alias("shard")]
    # A word is sent to a shard once for each purpose.
    dealt = indexed.select(*columns).union(sought.select(*columns)).distinct()
    found = dealt.groupBy("shard").applyInArrow(_search, "word string, near string, near_n long")
    # A word sought in all parts of a crowded half can meet another there that lies in them for a half of its own.
    return found.distinct() if spread else found


def follow(links: DataFrame) -> DataFrame:
    """(word, root): the last word that each word's `form` leads to, for links without circles.

    Every round doubles the steps that are taken at once.
    """
    reached = links.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = reached.join(further, "root", "left").checkpoint()
        if step.where("further is not null").isEmpty():
            return reached
        reached = step.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(documents: DataFrame) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for every word of the texts.

    A word is a run of Latin letters, A-Z in lower case, of at least 5
    characters that occurs at least 3 times. `n_near` counts the words that one
    inserted, deleted or replaced character away. The most frequent of them
    (ties: the first in code-point order) is the word's `form` if it occurs
    at least twice as often. `root` is the last word that forms lead to, the
    word itself if it has none. Null and empty texts have no words; other
    columns than `text` are ignored.
    """
    work_root(documents.sparkSession)
    vocabulary = count_words(documents).checkpoint()
    best: Column = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= DOMINANCE * F.col("n")
    known = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n"),
    ).checkpoint()
    roots = follow(known.where("form is not null"))
    return known.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
