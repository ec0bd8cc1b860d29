"""Removal of repeated passages against brute force, on texts made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from brandpulse.llm import substrings
from brandpulse.llm.fm_index import FMIndex


def brute(texts, size=35):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    found = []
    for w in words:
        gone = {i + k for i in range(len(w) - size + 1) if seen[tuple(w[i : i + size])] > 1 for k in range(size)}
        found.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return found


def texts():
    rng = random.Random(8)
    fresh = lambda n: [f"w{rng.randrange(10**7)}" for _ in range(n)]
    common = [fresh(n) for n in (34, 35, 36, 60, 200)]
    found = [None, "", " ", "x " * 34, "y " * 35, "z " * 36, "a b " * 40, "p q r " * 300]
    for _ in range(60):
        parts = [fresh(rng.randint(0, 50))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(common)
            cut = rng.randint(0, 3)
            parts += [passage[cut:] if rng.random() < 0.5 else passage, fresh(rng.randint(0, 30))]
        found.append(rng.choice([" ", "\n", "  "]).join(x for p in parts for x in p))
    return found + found[-3:]


@pytest.mark.parametrize("shard", [20_000, 3])
def test_removed_words_equal_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(substrings, "SHARD_TEXTS", shard)
    rows = texts()
    ids = [*range(len(rows) - 3), None, 5, len(rows) - 4]
    frame = spark.createDataFrame([(i, t, k) for k, (i, t) in enumerate(zip(ids, rows))], "doc_id long, text string, n_words long")
    frame = frame.withColumnRenamed("n_words", "row").selectExpr("*", "'x' as spans")
    got = {r.row: (r.n_words, r.n_removed, r.text) for r in substrings.remove_repeated_passages(frame).collect()}
    assert [got[k] for k in range(len(rows))] == brute(rows)


def test_no_task_gathers_all_texts_around_a_common_phrase(spark, monkeypatch):
    search = substrings._search

    def watched(batches):
        held = list(batches)
        assert max(Counter(x for b in held for x in b.column("shard").to_pylist()).values(), default=0) <= 10
        return search(held)

    monkeypatch.setattr(substrings, "SHARD_TEXTS", 10)
    monkeypatch.setattr(substrings, "_search", watched)
    rng = random.Random(5)
    fresh = lambda: " ".join(f"w{rng.randrange(10**7)}" for _ in range(30))
    phrase = " ".join(f"p{k}" for k in range(25))
    rows = [f"{fresh()} {phrase} {fresh()}" for _ in range(60)]
    rows += [f"{fresh()} {rows[0][40:]}", rows[1]]
    got = substrings.remove_repeated_passages(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert [(r.n_words, r.n_removed, r.text) for r in sorted(got, key=lambda r: r.doc_id)] == brute(rows)


def test_index_counts_patterns():
    rng = np.random.default_rng(3)
    chain = rng.integers(0, 4, 500)
    following = np.append(np.arange(1, 500), -1)
    index = FMIndex(chain, following, np.ones(500, int), 4, 4)
    patterns = rng.integers(0, 4, (200, 4))
    want = [sum((chain[i : i + 4] == p).all() for i in range(497)) for p in patterns]
    assert index.count(patterns).tolist() == want


def test_index_orders_symbols_beyond_its_size():
    rng = np.random.default_rng(4)
    chain = rng.choice([0, 1, 2, 70, 140, 141], 60)
    index = FMIndex(chain, np.append(np.arange(1, 60), -1), np.ones(60, int), 3, 200)
    patterns = rng.choice([0, 1, 2, 70, 140, 141], (200, 3))
    want = [sum((chain[i : i + 3] == p).all() for i in range(58)) for p in patterns]
    assert index.count(patterns).tolist() == want


def test_empty_table(spark):
    assert substrings.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
