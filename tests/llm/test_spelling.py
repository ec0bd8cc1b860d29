"""Spelling variants against brute force, on words made up for the test."""

import random
import re
from collections import Counter

import pytest

from brandpulse.llm import spelling
from brandpulse.llm.bidirectional import WordIndex


def one_error(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute(texts):
    counts = Counter()
    for text in texts:
        counts.update(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [u for u in counts if one_error(w, u)] for w in counts}
    best = {w: min(found, key=lambda u: (-counts[u], u)) for w, found in near.items() if found}
    form = {w: u for w, u in best.items() if counts[u] >= 2 * counts[w]}
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, n, len(near[word]), form.get(word), counts.get(form.get(word)), root))
    return rows


def words(rng, letters, count):
    return sorted({"".join(rng.choice(letters) for _ in range(rng.randint(5, 8))) for _ in range(count)})


@pytest.mark.parametrize("letters", ["ab", "abÉ", "abcdefgh"])
def test_searches_find_all_words_with_one_error(letters):
    rng = random.Random(letters)
    for count in (1, 2, 40, 120):
        known = words(rng, letters, count)
        index, sought = WordIndex(known), [*known, *words(rng, letters + "z", 20)]
        for right in (True, False):
            half = lambda a, b: b.startswith(a[: len(a) // 2]) if right else b.endswith(a[len(a) // 2 :])
            want = [(i, j) for i, a in enumerate(sought) for j, b in enumerate(known) if one_error(a, b) and half(a, b)]
            assert sorted(zip(*(x.tolist() for x in index.near(sought, right)))) == want


@pytest.mark.parametrize("indexed", [40_000, 6])
def test_variants_equal_brute_force(spark, monkeypatch, indexed):
    monkeypatch.setattr(spelling, "INDEXED", indexed)
    rng = random.Random(indexed)
    known = [*words(rng, "abc", 150), "École", "école", "x×÷yz", "naïve", "long" * 500, "long" * 500 + "s"]
    texts = [None, "", " ", "Naïve naïve NAÏVE", *[" ".join(rng.choice(known).title() for _ in range(60)) + ", 12 it's" for _ in range(60)]]
    texts += [" ".join(known[:9] * k) for k in (2, 9)] + ["long" * 500, "long" * 500 + "s"] * 3
    frame = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    got = [tuple(r) for r in spelling.spelling_variants(frame).select("word", "n", "n_near", "form", "form_n", "root").collect()]
    assert len(got) == len(set(got)) and set(got) == brute(texts)


def test_long_chains_of_forms(spark):
    links = spark.createDataFrame([(f"w{k}", f"w{k + 1}") for k in range(37)], "word string, form string")
    assert {r.word: r.root for r in spelling.follow(links).collect()} == {f"w{k}": "w37" for k in range(37)}


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
