"""Toxicity scores: held-out accuracy, disguised insults and odd rows (all made up or generated)."""

import pytest

from brandpulse.llm import toxicity


@pytest.fixture(scope="module")
def tables(spark, medium):
    return [spark.read.parquet(f"{medium}/{name}.parquet") for name in ("documents", "labels")]


@pytest.fixture(scope="module")
def model(tables):
    return toxicity.train_on_labels(*tables)


def test_held_out_accuracy(spark, tables, model):
    documents, labels = tables
    rows = toxicity.score_texts(documents, model).join(labels, "doc_id").where(toxicity.held_out()).collect()
    right = sum((r.score >= 0.7) == (r.toxic == 1) for r in rows)
    caught = sum(r.score >= 0.7 for r in rows if r.toxic)
    assert right / len(rows) > 0.93
    assert caught / sum(r.toxic for r in rows) > 0.6


def test_gapped_and_inserted_characters(spark, model):
    texts = ["an idiot and a moron", "an i.d.i.o.t and a mor-on", "an idxiot, a morron, a stuupid clxown and a lozser", "a walk in the park", "", None]
    frame = spark.createDataFrame([(t, "x") for t in texts], "text string, score string")
    scores = [r.score for r in toxicity.score_texts(frame, model).collect()]
    assert min(scores[:3]) > 0.7 > 0.3 > max(scores[3:])
    assert toxicity.score_texts(frame.limit(0), model).count() == 0


def test_training_without_rows_or_with_one_label(spark):
    for rows in ([], [("a b", 0), ("c d", 0)], [("a b", None)]):
        model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
        scored = toxicity.score_texts(spark.createDataFrame([("x y",)], "text string"), model).first()
        assert 0 <= scored.score < 0.7
