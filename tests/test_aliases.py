"""Decided aliases and their backfill against full tagging with both lexicons in plain Python."""

from __future__ import annotations

import pytest

from brandpulse.operators.substrings import occurrences
from brandpulse.operators.lexicon import load_lexicon
from brandpulse.plans.aliases import alias_backfill, alias_candidates_reviewed, decided_aliases, next_lexicon
from brandpulse.plans.mentions import Landing


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_backfill_and_evidence_equal_full_tagging(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    landing = Landing(spark, path)
    table = landing.tables.lexicons.where("lexicon = 'brand_daily'")
    decided = decided_aliases(landing.tables.alias_decisions, table)
    old, new = load_lexicon(table, "brand_daily"), load_lexicon(next_lexicon(table, decided), "brand_daily")
    posts = landing.clean().collect()
    brands = {r.title: tuple((x.first_match(r.title) or (None, None))[1] for x in (old, new)) for r in posts}
    known = {r.post_id for r in posts if brands[r.title][0]} | {r.post_id for r in landing.seen().collect()} | {""}
    rows = [r for r in posts if r.post_id not in known and brands[r.title][1]]
    first = {}
    for r in rows:
        first[r.post_id] = min(first.get(r.post_id, r.run_id), r.run_id)
    want = sorted((brands[r.title][1], r.post_id, r.run_id, r.page_no, r.row_pos) for r in rows if first[r.post_id] == r.run_id)
    assert sorted((r.brand, r.post_id, r.run_id, r.page_no, r.row_pos) for r in alias_backfill(spark, path).collect()) == want

    got = alias_candidates_reviewed(spark, path).collect()
    assert len(got) == len({(r.label, r.word) for r in got}) == decided.count()
    for r in got:
        hits = [brand for title, (brand, _) in brands.items() if r.word in title]
        assert (r.known_titles, r.untagged_titles) == (hits.count(r.label), hits.count(None))


def test_the_last_decision_counts(spark):
    """Decisions made up for the test: a tie in time goes to the later row, and known terms are left out."""
    decisions = spark.sql("""select * from values
        (1, 'A', ' neo', 'accept', 'x', timestamp_ntz'2026-01-01'), (2, 'A', 'neo', 'reject', 'y', timestamp_ntz'2026-01-01'),
        (3, 'A', 'neo', null, 'z', timestamp_ntz'2026-02-01'), (4, 'A', 'old', 'accept', 'x', timestamp_ntz'2026-01-01'),
        (5, 'gone', 'neo', 'accept', 'x', timestamp_ntz'2026-01-01'), (6, 'B', 'new', 'accept', 'x', timestamp_ntz'2026-01-01')
        as t(decision_id, label, word, decision, reviewer, decided_at)""")
    lexicon = spark.sql("select * from values ('l', 1, 'A', array('old')), ('l', 2, 'B', array('b')), ('l', 3, 'B', array('c')) as t(lexicon, priority, label, terms)")
    decided = decided_aliases(decisions, lexicon)
    assert {(r.label, r.word, r.decision, r.reviewer) for r in decided.collect()} == {("A", "neo", "reject", "y"), ("B", "new", "accept", "x")}
    assert {(r.priority, tuple(r.terms)) for r in next_lexicon(lexicon, decided).collect()} == {(1, ("old",)), (2, ("b", "new")), (3, ("c",))}


def test_words_are_found_anywhere_in_a_text(spark):
    texts = ["abcabc", "a", "", "Ab", "한국어", "x😀y", None]
    words = ["a", "bc", "cab", "국어", "😀", "", "zz", "b"]
    found = occurrences(spark.createDataFrame([(t,) for t in texts], "title string"), spark.createDataFrame([(w,) for w in words], "word string"))
    assert sorted((r.title, r.word) for r in found.collect()) == sorted((t, w) for t in texts if t for w in words if w and w in t)
