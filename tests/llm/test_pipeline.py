"""The corpus pipeline on the small tables and on the odd ones."""

import re

import pytest

import corpus_pipeline as pipeline
from brandpulse.llm import similar


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def stages(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = [docs]
    for _, stage in pipeline.STAGES:
        found.append(stage(spark, found[-1], folder).checkpoint())
    return found


def test_stages_keep_the_columns_of_documents(stages):
    assert all(x.columns == stages[0].columns for x in stages[1:-1])
    counts = [x.count() for x in stages]
    assert counts == sorted(counts, reverse=True) and counts[3] == counts[4] == counts[5]
    assert counts[5] > 0.6 * counts[0]


def test_no_near_copies_stay(stages):
    assert similar.similar_documents(stages[2]).where("n_links > 0").count() == 0
    rule = {"threshold": pipeline.NEAR_COPY, "length": pipeline.NEAR_COPY_WORDS}
    assert similar.similar_documents(stages[2], **rule).where("n_links > 0").count() == 0
    lost = similar.similar_documents(stages[1], **rule).where("n_shingles > 0").select("component_id").distinct().count()
    assert stages[2].where("text rlike '[^ \\t-\\r]'").count() >= lost


def test_copies_between_four_fifths_and_nine_tenths_are_dropped(spark):
    words = [f"w{i}" for i in range(104)]
    near = [*words[:50], "other", *words[51:80], "another", *words[81:]]  # 90 of 110 shingles are shared
    rows = [(1, " ".join(words)), (2, " ".join(near)), (3, " ".join(f"x{w}" for w in words))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in pipeline.drop_near_copies(spark, docs, "").collect()) == [1, 3]


def test_secrets_are_masked_and_tokens_exact(stages):
    texts = [r.text for r in stages[4].collect() if r.text]
    assert not [t for t in texts if re.search(r'token = "[0-9a-f]{40}"', t)]
    assert stages[5].where("not exact").count() == 0
