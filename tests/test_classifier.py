"""The learned sentiment model beats the lexicon on held-out labels."""

from __future__ import annotations

from pyspark.sql import functions as F

from brandpulse.functions.text import strip_ws
from brandpulse.operators.lexicon import tag_label
from brandpulse.plans.classifier import predict, train
from brandpulse.plans.mentions import Landing


def test_held_out_accuracy_beats_lexicon(spark, medium):
    landing = Landing(spark, medium)
    sentiment = landing.lexicons().sentiment
    model, training, held_out = train(landing.tables.title_labels, sentiment)
    assert training.where(F.col("label_id") % 5 == 0).count() == 0
    scored = predict(model, held_out).withColumn("lex", tag_label(spark, strip_ws("title"), sentiment, use_default=True))
    row = scored.agg(
        F.avg((F.col("predicted") == F.col("sentiment")).cast("double")).alias("model"),
        F.avg((F.col("lex") == F.col("sentiment")).cast("double")).alias("lexicon"),
    ).first()
    assert row["model"] >= row["lexicon"] + 0.02
