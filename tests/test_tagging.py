"""Ordered lexicon tagging: priority wins, raw substrings, positive-first sentiment, large lexicons."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from brandpulse.operators.lexicon import Entry, Lexicon, load_lexicon, tag_expr, tag_label

# Brands and terms invented for the tests.
BRANDS = Lexicon(
    "brands",
    (
        Entry(10, "Tovi", ("tovi balm", "토비밤")),
        Entry(20, "하루결", ("하루결", "결크림")),
        Entry(30, "N7", ("N7",)),
    ),
)
SENTIMENT = Lexicon(
    "sentiment",
    (Entry(1, "good", ("좋아", "추천")), Entry(2, "bad", ("아쉽", "비추")), Entry(3, "plain", ())),
)


@pytest.mark.parametrize(
    "title, brand, sentiment",
    [
        ("N7 쓰다가 하루결로 바꿈", "하루결", "plain"),  # priority counts, not the place in the title
        ("결크림 좋아요", "하루결", "good"),
        ("왕토비밤후기", "Tovi", "plain"),  # inside a word
        ("n7 발색 비추", None, "bad"),  # case counts
        ("하루 결 아쉽다", None, "bad"),  # so do spaces
        ("N70 비추천", "N7", "good"),  # the longer word holds a term of the first entry
        ("tovi balm 아쉽지만 좋아", "Tovi", "good"),
    ],
)
def test_first_match_rules(spark, title, brand, sentiment):
    df = spark.createDataFrame([(title,)], "title string")
    for form in ("chain", "automaton"):
        row = df.select(
            tag_label(spark, F.col("title"), BRANDS, form).alias("b"),
            tag_label(spark, F.col("title"), SENTIMENT, form, use_default=True).alias("s"),
        ).first()
        assert (row["b"], row["s"]) == (brand, sentiment), form


def test_decomposed_hangul_matches_nothing(spark):
    import unicodedata

    nfd = unicodedata.normalize("NFD", "하루결 추천")
    df = spark.createDataFrame([(nfd,)], "title string")
    assert df.select(tag_label(spark, F.col("title"), BRANDS).alias("b")).first()["b"] is None


def test_chain_and_automaton_agree_on_catalog(spark, small):
    lexicons = spark.read.parquet(f"{small}/lexicons.parquet")
    catalog = load_lexicon(lexicons, "catalog")
    titles = spark.read.parquet(f"{small}/listing_rows.parquet").select("title").where("title is not null").distinct()
    small_catalog = Lexicon("part", catalog.entries[:150])
    both = titles.select(
        "title",
        tag_expr(spark, F.col("title"), small_catalog, "chain").alias("c"),
        tag_expr(spark, F.col("title"), small_catalog, "automaton").alias("a"),
    )
    rows = both.collect()
    assert rows
    for r in rows:
        want = small_catalog.first_match(r["title"])
        for col in ("c", "a"):
            got = None if r[col] is None else (r[col]["priority"], r[col]["label"])
            assert got == want, (r["title"], col)


def test_empty_terms_never_match(spark):
    lex = Lexicon("x", (Entry(1, "empty", ("",)), Entry(2, "space", ("a ",))))
    df = spark.createDataFrame([("a b",), ("ab",)], "t string")
    got = [r[0] for r in df.select(tag_label(spark, F.col("t"), lex)).collect()]
    assert got == ["space", None]


def test_each_lexicon_of_a_session_gives_its_own_labels(spark):
    df = spark.createDataFrame([("x term y",)], "title string")
    for k in range(50):
        lexicon = Lexicon("made up", (Entry(1, f"label {k}", ("term",)),))
        assert df.select(tag_label(spark, F.col("title"), lexicon, "automaton").alias("b")).first()["b"] == f"label {k}"


def test_filtering_mentions_computes_a_title_once_however_many_terms(spark):
    from types import SimpleNamespace

    from brandpulse.functions.text import strip_ws
    from brandpulse.operators.tagging import MENTION_COLUMNS, to_mentions

    entries = tuple(Entry(k, f"label {k}", (f"made-up {k}",)) for k in range(60))
    lexicons = SimpleNamespace(brand=Lexicon("many", entries), sentiment=SENTIMENT)
    others = [F.lit(None).cast("string").alias(c) for c in MENTION_COLUMNS if c not in ("brand", "title", "sentiment")]
    raw = spark.createDataFrame([(" made-up 7 추천 ",), ("nothing",), (None,)], "raw string")
    mentions = to_mentions(raw.select(strip_ws("raw").alias("title"), *others), lexicons)
    assert [(r.brand, r.title, r.sentiment) for r in mentions.collect()] == [("label 7", "made-up 7 추천", "good")]
    assert mentions._jdf.queryExecution().optimizedPlan().toString().count("trim(") < 5
