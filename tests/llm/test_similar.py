"""Similarity join against brute force, on small texts made up for the test."""

import random
import re
import tracemalloc
from fractions import Fraction

import numpy as np
import pytest

from brandpulse.llm import similar


def shingles(text, length=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def brute(rows, tenths=9, length=3):
    sets = [shingles(t, length) for _, t in rows]
    near = [
        [j for j, b in enumerate(sets) if i != j and a and b and 10 * len(a & b) >= tenths * len(a | b)]
        for i, a in enumerate(sets)
    ]
    found = []
    for i, a in enumerate(sets):
        seen, todo = {i}, [i]
        while todo:
            new = set(near[todo.pop()]) - seen
            seen |= new
            todo += new
        ids = [rows[k][0] for k in seen if rows[k][0] is not None]
        found.append((rows[i][0], len(a), len(near[i]), min(ids) if ids else None))
    return sorted(found, key=str)


def texts(seed):
    """Families of texts with a few words changed, and odd rows."""
    rng = random.Random(seed)
    rows = [None, "", " ", "A b", "a B", "one", "one two three", "ONE two  three", "x x x x x x", "x x x x"]
    for size in (8, 12, 14, 20, 22, 40, 90, 200):
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        for _ in range(10):
            text = list(base)
            for _ in range(rng.randint(0, max(1, size // 35))):
                at = rng.randrange(len(text))
                text[at : at + rng.randint(0, 1)] = rng.choice([[], ["new"], [f"v{rng.random()}"]])
            text = text[: len(text) - rng.randint(0, 2)]
            rows.append(" ".join(text))
            if rng.random() < 0.4:
                base = text
    ids = list(range(len(rows)))
    rng.shuffle(ids)
    return [*zip(ids, rows), (None, rows[-1]), (None, "alone"), (3, rows[-1]), (ids[-1], rows[-1])]


@pytest.mark.parametrize("seed, block", [(1, 400), (2, 2)])
def test_groups_equal_brute_force(spark, monkeypatch, seed, block):
    monkeypatch.setattr(similar, "BLOCK_ROWS", block)
    rows = texts(seed)
    frame = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, node int")
    got = similar.similar_documents(frame).collect()
    assert sorted([(r.doc_id, r.n_shingles, r.n_links, r.component_id) for r in got], key=str) == brute(rows)


@pytest.mark.parametrize("seed", [3, 4])
def test_longer_shingles_and_a_lower_threshold_equal_brute_force(spark, seed):
    rows = texts(seed)
    got = similar.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), threshold=Fraction(4, 5), length=5).collect()
    assert sorted([(r.doc_id, r.n_shingles, r.n_links, r.component_id) for r in got], key=str) == brute(rows, 8, 5)


def test_empty_table(spark):
    assert similar.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_passages_that_many_texts_share_do_not_chain_them(spark):
    """Texts that are half alike are not compared, however many share the common half."""
    rng = random.Random(5)
    common = [f"c{i}" for i in range(60)]
    rows = [(k, " ".join(common + [f"w{rng.randrange(10**9)}" for _ in range(80)])) for k in range(300)]
    rows += [(k + 1000, text + " end") for k, text in rows[:5]]
    source = spark.createDataFrame(rows, "doc_id long, text string")
    compared = []
    families = similar._families
    try:
        similar._families = lambda *x: compared.append(families(*x).checkpoint()) or compared[0]
        links = similar.similar_documents(source, threshold=Fraction(4, 5), length=5).agg({"n_links": "sum"}).first()[0]
    finally:
        similar._families = families
    sizes = [r["count"] for r in compared[0].groupBy("component").count().collect()]
    # Fewer than one in a hundred of all pairs.
    assert links == 10 and sum(n * (n - 1) // 2 for n in sizes) < len(rows) ** 2 // 200


def test_columns_may_have_any_name(spark):
    rows = [(1, "one two three four", 5, 6, 7), (2, "one two three four", 5, 6, 7), (3, "other", 5, 6, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int, row_key int, node int")
    kept = similar.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]


def test_signatures_are_passed_on_in_small_steps():
    import numpy as np
    import pyarrow as pa

    from brandpulse.llm.similar import _sign

    words = np.random.default_rng(1).integers(0, 10**6, (60, 40_000)).astype(str)
    texts = pa.RecordBatch.from_pydict({"text": [" ".join(row) for row in words]})
    sizes = [sum(len(x) for x in batch.column("member").to_pylist()) // 8 for batch in _sign(iter([texts]), Fraction(4, 5), 5, 4)]
    assert len(sizes) > 1 and sum(sizes) > 600_000 > max(sizes)


def test_comparing_texts_takes_little_memory():
    row = np.repeat(np.arange(400), 300)
    prints = np.arange(len(row), dtype=np.uint64)
    tracemalloc.start()
    shared = similar.intersections(row, prints, 400)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (np.diag(shared) == 300).all() and shared.sum() == 300 * 400
    assert peak < 60 << 20
