"""Lexicons joined by their terms: same tags as the plain rule, whatever the texts and terms look like."""

from __future__ import annotations

import random

from brandpulse.operators.lexicon import Entry, Lexicon
from brandpulse.operators.term_index import tag_with_terms, term_index

LEXICON = "priority int, label string, terms array<string>"


def tags(spark, texts, entries):
    posts = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    catalog = spark.createDataFrame(entries, LEXICON)
    return {r.id: r.priority and (r.priority, r.label) for r in tag_with_terms(posts, catalog, "text", "label", "priority").collect()}


def test_equals_the_plain_rule(spark):
    rng = random.Random(5)
    word = lambda low, high: "".join(rng.choice("ab 루나😀é\n") for _ in range(rng.randint(low, high)))
    entries = [(k, f"label {k % 40}", [word(0, 6) if k > 5 else word(4, 7) for _ in range(rng.randint(0, 3))]) for k in range(1, 300)]
    # Short terms match nearly everything, so most of them come last.
    entries.sort(key=lambda e: min([len(t) for t in e[2] if t], default=0), reverse=True)
    entries = [(k, label, terms) for k, (_, label, terms) in enumerate(entries, 1)]
    texts = [word(0, 25) for _ in range(400)] + [None, "", "xyz", "루", "x" * 50_000 + entries[0][2][0]]
    texts += texts[:50]
    plain = Lexicon("made up", tuple(Entry(k, label, tuple(terms)) for k, label, terms in entries))
    assert tags(spark, texts, entries) == {k: plain.first_match(text) for k, text in enumerate(texts)}


def test_a_term_is_indexed_under_its_rarest_piece(spark):
    entries = [(k, "line", [f"tovi balm {k:03d}"]) for k in range(100, 200)] + [(None, "unranked", ["tovi"]), (1, "none", None)]
    rows = term_index(spark.createDataFrame(entries, LEXICON)).collect()
    assert len(rows) == 100 and all(r.piece == r.term[-3:] for r in rows)


def test_input_columns_stay_and_an_empty_catalog_tags_nothing(spark):
    posts = spark.createDataFrame([("N7 balm", "a", 1, "b")], "title string, term string, key int, piece string")
    empty = tag_with_terms(posts, spark.createDataFrame([], LEXICON), "title", "product", "rank")
    assert [tuple(r) for r in empty.collect()] == [("N7 balm", "a", 1, "b", None, None)]
    one = tag_with_terms(posts, spark.createDataFrame([(4, "N7", ["N7"])], LEXICON), "title", "product", "rank")
    assert [tuple(r) for r in one.collect()] == [("N7 balm", "a", 1, "b", "N7", 4)]
