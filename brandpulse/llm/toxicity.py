"""Toxicity scores from a subsequence string kernel and a linear SVM.

The kernel of two strings counts the three-symbol subsequences they share,
each weighted down for every symbol it skips, so insults with inserted or
missing characters still match. Landmarks are short snippets that are more
frequent in toxic than in clean training documents. A document is described
by how often its words resemble each landmark, mapped by the Nystrom method
(the inverse root of the landmarks' own kernel), and scored by a support
vector machine whose margin is calibrated to a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.llm.words import covered, slices, text_bytes
from brandpulse.session import fresh_dir, releasing, ship_package

# Symbols: 0 ends a word, 1-26 are letters, 27-31 stand for non-ASCII bytes.
# Digits that look like letters count as those; other signs are skipped.
SYMBOL = np.full(256, 255, np.uint8)
SYMBOL[[0x20, *range(0x09, 0x0E)]] = 0
SYMBOL[97:123] = SYMBOL[65:91] = np.arange(1, 27)
SYMBOL[128:] = 27 + np.arange(128) % 5
for digit, letter in zip(b"013457", b"oieast"):
    SYMBOL[digit] = SYMBOL[letter]

# Bytes of text compared with the landmarks at a time; the work arrays take about 80 times as much.
COMPARED_BYTES = 1 << 17
SNIPPET = 6
DECAY = 0.6
# Offsets of the second and third symbol of a subsequence, and its weight.
TRIPLES = [(a, b, DECAY ** (b - 2)) for b in range(2, 6) for a in range(1, b)]


@dataclass
class Text:
    """Symbols of a slice, with each row's range and each symbol's distance to its word's end."""

    symbols: np.ndarray
    first: np.ndarray
    left: np.ndarray
    word: np.ndarray


def read(column: pa.Array) -> Text:
    data, offsets = text_bytes(column)
    symbols = np.insert(SYMBOL[data], offsets[:-1], 0)
    kept = symbols != 255
    ends = np.concatenate([[0], np.cumsum(kept)])
    first = ends[offsets + np.arange(len(offsets))]
    symbols = np.concatenate([symbols[kept], [0]])
    breaks = np.flatnonzero(symbols == 0)
    gaps = np.diff(breaks, append=breaks[-1] + 1)
    # A word's range runs from the break before it to the break after it.
    left = np.repeat(np.append(breaks[1:], breaks[-1]), gaps) - np.arange(len(symbols))
    return Text(symbols, first, left, np.repeat(np.arange(len(breaks)), gaps))


def subsequences(symbols: np.ndarray, left: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Start, code and weight of the three-symbol subsequences inside words."""
    wide = symbols.astype(np.uint16)
    for a, b, weight in TRIPLES:
        codes = (wide[:-b] << 10) | (wide[a : len(wide) - b + a] << 5) | wide[b:]
        yield left[:-b] >= b, codes, weight


def snippets(text: Text) -> tuple[np.ndarray, np.ndarray]:
    """Rows and codes of all runs of SNIPPET symbols that lie in one word and its edges."""
    n = len(text.symbols) - SNIPPET + 1
    codes = np.zeros(max(n, 0), np.int64)
    for k in range(SNIPPET):
        codes = (codes << 5) | text.symbols[k : k + len(codes)]
    at = np.flatnonzero(text.left[: len(codes)] >= SNIPPET - 1)
    return np.searchsorted(text.first, at, "right") - 1, codes[at]


def spell(code: int) -> np.ndarray:
    return np.array([(code >> (5 * k)) & 31 for k in range(SNIPPET - 1, -1, -1)], np.uint8)


def profile(symbols: np.ndarray) -> np.ndarray:
    """Weights of all subsequences of one short string."""
    weights = np.zeros(1 << 15)
    for inside, codes, weight in subsequences(symbols, np.arange(len(symbols))[::-1]):
        np.add.at(weights, codes[inside], weight)
    return weights


@dataclass
class Landmarks:
    """Kernel weights of each landmark, for the subsequences that any of them has."""

    place: np.ndarray
    weights: np.ndarray
    best: np.ndarray
    whiten: np.ndarray


def choose_landmarks(codes: np.ndarray, toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int, count: int) -> Landmarks:
    """Snippets that best tell toxic from clean documents, no two of them alike."""
    p, q = toxic / max(n_toxic, 1), clean / max(n_clean, 1)
    gain = (p - q) / np.sqrt((toxic + clean + 1) / (n_toxic + n_clean))
    chosen: list[np.ndarray] = []
    for k in np.lexsort((codes, -gain)):
        own = profile(spell(int(codes[k])))
        if all(own @ other < 0.6 * np.sqrt((own @ own) * (other @ other)) for other in chosen):
            chosen.append(own)
        if len(chosen) == count or gain[k] <= 0:
            break
    matrix = np.array(chosen)
    norms = (matrix**2).sum(1)
    values, vectors = np.linalg.eigh(matrix @ matrix.T / np.sqrt(norms[:, None] * norms))
    used = np.flatnonzero(matrix.any(0))
    place = np.zeros(1 << 15, np.int64)
    place[used] = np.arange(len(used))
    # A word that holds a whole landmark has a similarity of 1 at least.
    weights = (matrix[:, used] / norms[:, None]).T
    best = np.zeros(1 << 15)
    best[used] = weights.max(1)
    return Landmarks(place, weights, best, (vectors / np.sqrt(np.maximum(values, 1e-3))) @ vectors.T)


def features(text: Text, marks: Landmarks, least: float = 0.6) -> np.ndarray:
    """For each row, how many of its words resemble each landmark, on a log scale."""
    rows, count = len(text.first) - 1, marks.weights.shape[1]
    words = int(text.word[-1]) + 1
    bound = np.zeros(words)
    hits = []
    for inside, codes, weight in subsequences(text.symbols, text.left):
        at = np.flatnonzero(inside & (marks.best[codes] > 0))
        hits.append((at, codes[at], np.full(len(at), weight)))
        bound += np.bincount(text.word[at], marks.best[codes[at]] * weight, words)
    at, codes, weight = (np.concatenate(x) for x in zip(*hits))
    # No landmark can reach the threshold in words whose best weights stay below it.
    near = bound[text.word[at]] >= least
    at, codes, weight = at[near], codes[near], weight[near]
    names, which = np.unique(text.word[at], return_inverse=True)
    alike = np.zeros((len(names), count))
    for k in range(count):
        alike[:, k] = np.bincount(which, marks.weights[marks.place[codes], k] * weight, len(names))
    alike = np.clip((np.minimum(alike, 1) - least) / (1 - least), 0, 1)
    breaks = np.flatnonzero(text.symbols == 0)[names]
    row = np.searchsorted(text.first, breaks, "right") - 1
    sums = np.zeros((rows, count))
    np.add.at(sums, row, alike)
    lengths = np.diff(np.searchsorted(np.flatnonzero(text.symbols == 0), text.first))
    return np.column_stack([np.log1p(sums) @ marks.whiten, np.log1p(lengths) / 10])


@dataclass
class Model:
    marks: Landmarks
    weights: np.ndarray
    slope: float
    shift: float

    def score(self, x: np.ndarray) -> np.ndarray:
        margin = x @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def fit_svm(x: np.ndarray, y: np.ndarray, cost: float = 1.0) -> np.ndarray:
    """Linear SVM with squared hinge loss, by Newton steps on the support vectors."""
    x = np.column_stack([x, np.ones(len(x))])
    signs, weights = np.where(y > 0, 1.0, -1.0), np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(50):
        active = signs * (x @ weights) < 1
        inner = x[active]
        new = np.linalg.solve(ridge + 2 * cost * inner.T @ inner, 2 * cost * inner.T @ signs[active])
        step = 1.0 if np.abs(new - weights).max() < 1e-3 else 0.7
        if np.abs(new - weights).max() < 1e-6:
            break
        weights = weights + step * (new - weights)
    return weights


def calibrate(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits labels to margins."""
    x, at = np.column_stack([margin, np.ones(len(margin))]), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        bend = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-3 * np.eye(2)
        at = at - np.linalg.solve(bend, x.T @ (p - y) + 1e-3 * at)
    return float(at[0]), float(at[1])


def _count_snippets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each label that hold each snippet, summed over what the task reads."""
    totals: list[tuple[np.ndarray, np.ndarray]] = []
    for part in slices(batches):
        row, codes = snippets(read(part.column("text")))
        pairs = np.unique((row.astype(np.int64) << (5 * SNIPPET)) | codes)
        toxic = part.column("toxic").to_numpy(zero_copy_only=False)[pairs >> (5 * SNIPPET)] > 0
        totals.append((pairs & ((1 << (5 * SNIPPET)) - 1), toxic))
    if totals:
        codes, toxic = (np.concatenate(x) for x in zip(*totals))
        names, which = np.unique(codes, return_inverse=True)
        counts = [np.bincount(which, x, len(names)).astype(np.int64) for x in (toxic, ~toxic)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (names, *counts)], ["code", "toxic", "clean"])


def _featurize(batches: Iterable[pa.RecordBatch], marks: Landmarks) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, size=COMPARED_BYTES):
        x = features(read(part.column("text")), marks)
        yield pa.RecordBatch.from_arrays([pa.array(x.tolist(), pa.list_(pa.float64())), part.column("toxic")], ["x", "toxic"])


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", max_rows: int = 12_000, landmarks: int = 40) -> Model:
    """Fit the model on labelled texts; more than `max_rows` are sampled by a hash of the text.

    Rows without a label are left out. With one label only, every text later
    scores near that label.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("long").alias("toxic")).where("toxic is not null")
    path = fresh_dir(spark, "toxicity")
    share = min(1.0, max_rows / max(rows.count(), 1))
    rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).write.parquet(path)
    rows = spark.read.parquet(path)
    sizes = {r.toxic > 0: r["count"] for r in rows.groupBy((F.col("toxic") > 0).cast("long").alias("toxic")).count().collect()}
    n_toxic, n_clean = sizes.get(True, 0), sizes.get(False, 0)
    counts = rows.mapInArrow(releasing(_count_snippets), "code long, toxic long, clean long").groupBy("code").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    lead = F.col("toxic") / max(n_toxic, 1) - F.col("clean") / max(n_clean, 1)
    best = counts.where(F.col("toxic") >= 3).orderBy((lead / F.sqrt(F.col("toxic") + F.col("clean"))).desc(), "code")
    codes, toxic, clean = (np.array(x) for x in zip(*(best.limit(3000).collect() or [(0, 0, 0)])))
    marks = choose_landmarks(codes, toxic, clean, n_toxic, n_clean, landmarks)
    found = rows.mapInArrow(releasing(lambda b: _featurize(b, marks)), "x array<double>, toxic long").toArrow()
    x = np.array(found.column("x").to_pylist(), float).reshape(-1, len(marks.whiten) + 1)
    y = (found.column("toxic").to_numpy() > 0).astype(float)
    if not len(x):
        x, y = np.zeros((1, len(marks.whiten) + 1)), np.zeros(1)
    weights = fit_svm(x, y)
    return Model(marks, weights, *calibrate(x @ weights[:-1] + weights[-1], y))


def _score(batches: Iterable[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, size=COMPARED_BYTES):
        score = model.score(features(read(part.column("text")), model.marks))
        yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score)], [*part.schema.names, "score"])


def score_texts(documents: DataFrame, model: Model) -> DataFrame:
    """The documents with the toxicity `score` (0 to 1) of their whole `text` added.

    Null and empty texts are scored like a text without any landmark. A column
    already named `score` is replaced.
    """
    ship_package(documents.sparkSession)
    documents = documents.drop("score")
    schema = documents.withColumn("score", F.lit(0.0)).schema
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return documents.mapInArrow(releasing(lambda batches: _score(batches, shared.value)), schema)


def held_out(id_col: str = "doc_id"):
    """A third of all ids, never trained on: crc32 of the id's digits leaves remainder 1."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def train_on_labels(documents: DataFrame, labels: DataFrame) -> Model:
    """Fit the model on the labelled documents that are not held out."""
    known = labels.where(~held_out() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return train(documents.select("doc_id", "text").join(known, "doc_id"))


def toxicity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and decision for every document of the folder."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = train_on_labels(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_texts(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
