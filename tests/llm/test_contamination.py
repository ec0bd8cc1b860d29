"""Benchmark search against brute force, on small texts made up for the test."""

import random
import re

from brandpulse.llm import contamination


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, other in items:
        other = words(other)
        size = min(window, len(other))
        windows = {tuple(other[i : i + size]) for i in range(len(other) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if size and tuple(own[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(item)
    return len(own), sorted(hit), sorted(found)


def cases():
    rng = random.Random(2)
    text = lambda n: "".join(rng.choice(["a", "B", "b", "é", "9"]) + rng.choice([" ", "-", ", "]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([0, 2, 3, 4, 5, 6, 9, 12, 12])] + [(20, None), (3, text(7))]
    docs = [(i, text(rng.randint(0, 80)), "x") for i in range(60)] + [(60, None, None), (60, "", "y"), (None, text(30), "z")]
    return docs, items


def check(spark, **options):
    docs, items = cases()
    found = contamination.find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string, items string"),
        spark.createDataFrame(items + [(None, "a b")], "item_id long, text string"),
        window=5, **options,
    ).collect()
    assert len(found) == len(docs)
    for r in found:
        assert (r.n_words, r.hit_words, sorted(r["items"])) == brute(r.text, items, 5), r


def test_hits_equal_brute_force(spark):
    check(spark)


def test_a_large_benchmark_takes_several_passes(spark):
    check(spark, pass_bytes=60)


def test_long_texts_are_searched_beyond_one_stretch(spark):
    passage = " ".join(f"p{i}" for i in range(12))
    text = " ".join(f"w{i}" for i in range(contamination.STRETCH - 5)) + " " + passage + " tail" * 900
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = contamination.find_contamination(docs, spark.createDataFrame([(5, passage)], "item_id long, text string")).first()
    start = contamination.STRETCH - 5
    assert row.hit_words == list(range(start, start + 12)) and row["items"] == [5]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination.find_contamination(docs, none).first().hit_words == []
    assert contamination.find_contamination(docs.limit(0), none).count() == 0
