"""Shards, URL filter and secret scan on small rows made up for the test."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from brandpulse.llm import secrets, sharding, urls


def test_shards_hold_every_row_once_in_equal_numbers(spark, small, tmp_path):
    documents = spark.read.parquet(f"{small}/documents.parquet").withColumnRenamed("source", "slot")
    odd = spark.createDataFrame([(None, None), (1, ""), (1, ""), (1, "a")], "doc_id long, text string")
    frame = documents.unionByName(odd, True)
    rows = sharding.shuffle_into_shards(frame, shards=7, bucket_bytes=50_000).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in frame.collect())
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == k) == list(range(n)) for k, n in sizes.items())
    order = [r.doc_id for r in sorted(rows, key=lambda r: (r.shard, r.slot))]
    assert order != sorted(order, key=str)
    sharding.write_shards(documents, str(tmp_path / "out"), shards=3)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 200
    assert sharding.shuffle_into_shards(frame.limit(0)).count() == 0
    assert {r.shard for r in sharding.shuffle_into_shards(frame.limit(3)).collect()} <= set(range(16))


def test_order_depends_only_on_seed_and_rows(spark, small, monkeypatch):
    """Also with rows that are equal, and with columns named like internal ones."""
    monkeypatch.setattr(sharding, "MANY_COPIES", 20)
    documents = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text", F.lit(1).alias("order"), F.lit(2).alias("place"))
    same = spark.range(500).select(F.lit(-1).cast("long").alias("doc_id"), F.lit("same").alias("text"), F.lit(3).alias("order"), F.lit(4).alias("place"))
    frame, found = documents.union(same), []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for partitions in (3, 8):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        rows = sharding.shuffle_into_shards(frame.repartition(partitions), shards=5, bucket_bytes=20_000).collect()
        found.append(sorted((r.shard, r.slot, r.doc_id, r.order, r.place) for r in rows))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] and len(found[0]) == 700
    equal = Counter(shard for shard, _, doc_id, *_ in found[0] if doc_id == -1)
    assert min(equal[k] for k in range(5)) > 50


@pytest.mark.parametrize(
    "url, host, path, rule",
    [
        (None, "", "", None),
        ("example.org/es/", "", "", None),
        ("https://A.Example.ORG/es/1?x=/fr/#y", "a.example.org", "/es/1", "example.org/es/"),
        ("http://example.org/en/15", "example.org", "/en/15", "example.org/en/1"),
        ("http://example.org/en/25", "example.org", "/en/25", "org/"),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/"),
        ("http://example.org", "example.org", "", None),
        ("http://x.com/fr/a", "x.com", "/fr/a", "com/fr/"),
        ("http://x.com?u=http://y.org/", "x.com", "", None),
        ("://x.com/de/", "x.com", "/de/", "com/de/"),
    ],
)
def test_url_parts_and_rules(spark, url, host, path, rule):
    parts = urls.url_parts("url")
    frame = spark.createDataFrame([(url,)], "url string").select(parts[0].alias("host"), parts[1].alias("path"))
    assert tuple(frame.withColumn("rule", urls.matching_rule(urls.RULES)).first()) == (host, path, rule)


def test_trees_learn_from_the_urls_that_rules_decide(spark):
    spam = [f"http://win{i}.bad.example/offer?id={i}{i}&ref={i}&win=1" for i in range(60)]
    good = [f"http://news.good.example/story/{'abcdef'[i % 6]}" for i in range(60)]
    rules = {"bad.example/": "block", "good.example/": "allow"}
    more = ["http://x9.other.test/offer?id=77&ref=7&win=1", "http://news.other.test/story/b", None, "", good[0]]
    frame = spark.createDataFrame([(u, "x") for u in spam + good + more], "url string, verdict string")
    rows = urls.judge_urls(frame, rules).collect()
    verdicts = {r.url: r.verdict for r in rows}
    assert len(rows) == 125 and [verdicts[u] for u in more[:2]] == ["block", "allow"]
    assert {verdicts[u] for u in spam} == {"block"} and {verdicts[u] for u in good} == {"allow"}
    assert {r.verdict for r in urls.judge_urls(frame, {}).collect()} == {"allow"}
    assert urls.judge_urls(frame.limit(0)).count() == 0


def test_block_rates_come_from_all_labelled_urls(spark):
    rows = [(f"http://a.site{i}.test/{k}", f"a.site{i}.test", f"/{k}", i % 2) for i in range(30) for k in range(2)]
    model = urls.train(spark.createDataFrame(rows, "url string, host string, path string, blocked int"), max_rows=10, rounds=1)
    rates = {r.domain: r.domain_rate for r in model.rates["domain"].collect()}
    assert rates == {f"site{i}.test": pytest.approx((2 * (i % 2) + 2.5) / 7) for i in range(30)}


KEY = "q7Rk2Lm9Xv4Tz8Wn1Bc5"  # made up


def test_secrets_are_told_from_words_numbers_and_paths(spark):
    filler = [(i, f'see internationalization{"abcdefgh"[i % 8]} token = "{KEY}{i}" and 4111111111111{i:03d} in /usr/share/lib{i}/x') for i in range(80)]
    odd = [(100, None), (101, ""), (102, f"{KEY}"), (103, f"api_key: {KEY}99 é {KEY}99"), (103, "a" * 100_000)]
    documents = spark.createDataFrame([(i, t, "x") for i, t in filler + odd], "doc_id long, text string, key string")
    texts = dict((i, t) for i, t in filler + odd[:4])
    found = secrets.scan_secrets(documents).collect()
    for r in found:
        if len(r.value) < 1000:
            assert texts[r.doc_id][r.start : r.start + len(r.value)] == r.value
    assert len([r for r in found if r.doc_id < 100]) == sum(len(re.findall(secrets.CANDIDATE, t)) for _, t in filler)
    assert all(r.is_secret == r.value.startswith(KEY) for r in found if r.doc_id < 100)
    masked = {r.doc_id: r for r in secrets.mask_secrets(documents.where("doc_id != 103 or text like 'api%'")).collect()}
    assert len(masked) == 84 and masked[100].text is None and masked[5].key == "x"
    assert masked[103].text == "api_key: [SECRET] é [SECRET]" and KEY not in masked[7].text
    assert secrets.scan_secrets(documents.limit(0)).count() == 0


def test_short_and_named_secrets_are_masked(spark):
    # All passwords and keys are made up.
    rows = [(i, f'password = "Tr0ub4dor&{i}" x API_KEY={KEY}{i} and /usr/share/lib{i}/x, internationalization') for i in range(60)]
    rows += [(60, "db_password: a1\\E$c, a1\\E$c2 stays"), (61, f"Authorization: Bearer {KEY}")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(documents).collect()}
    want = 'password = "[SECRET]" x API_KEY=[SECRET] and /usr/share/lib{}/x, internationalization'
    assert [masked[i] for i in range(60)] == [want.format(i) for i in range(60)]
    assert masked[60] == "db_password: [SECRET], a1\\E$c2 stays" and KEY not in masked[61]


def test_plain_word_passwords_are_masked_and_columns_may_have_any_name(spark):
    """Passwords made up for the test."""
    plain = ["password: hunter", "secret = correcthorsebattery\nmore text", 'token = "a1b2c3d4e5f6a7b8c9d0"']
    texts = plain + [f"The secret: never give up, they said {i}" for i in range(3)] + [f"see internationalization{'x' * i} there" for i in range(5)]
    rows = [(i, t, "a", "b", "c") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string, secret_key string, key string")
    masked = secrets.mask_secrets(docs)
    found = {r.doc_id: r for r in masked.collect()}
    assert masked.columns == docs.columns and found[0][2:] == ("a", "b", "c")
    assert [found[i].text for i in range(3)] == ["password: [SECRET]", "secret = [SECRET]\nmore text", 'token = "[SECRET]"']
    assert [found[i].text for i in range(3, len(texts))] == texts[3:]
