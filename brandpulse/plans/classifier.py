"""A learned title sentiment model, trained on hand labels with Spark ML.

Features are character 1-3-grams of the stripped title (Korean words are not
space-delimited reliably, so characters carry the signal), TF-IDF weighted,
plus two flags: whether any positive and any negative lexicon term occurs.
A multinomial logistic regression learns when the lexicon's
positive-first rule is wrong (``불만족`` holds ``만족``, ``비추천`` holds
``추천``). Labels whose id is divisible by 5 are held out; the model is
trained on the rest, and its held-out accuracy is reported next to the
lexicon's.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, NGram, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.config import NEGATIVE, POSITIVE
from brandpulse.functions.text import contains_any, strip_ws
from brandpulse.operators.lexicon import Lexicon, tag_label
from brandpulse.plans.mentions import Landing
from brandpulse.session import fresh_dir

HELD_OUT_MODULUS = 5


def with_features(df: DataFrame, sentiment: Lexicon, column: str = "title") -> DataFrame:
    terms = {e.label: e.usable for e in sentiment.entries}
    text = strip_ws(column)
    return df.select(
        "*",
        F.split(text, "").alias("_chars"),
        contains_any(text, terms.get(POSITIVE, ())).cast("double").alias("_pos"),
        contains_any(text, terms.get(NEGATIVE, ())).cast("double").alias("_neg"),
    )


def sentiment_pipeline(num_features: int = 1 << 16) -> Pipeline:
    return Pipeline(
        stages=[
            NGram(n=2, inputCol="_chars", outputCol="_bi"),
            NGram(n=3, inputCol="_chars", outputCol="_tri"),
            SQLTransformer(statement="SELECT *, concat(_chars, _bi, _tri) AS _grams FROM __THIS__"),
            HashingTF(inputCol="_grams", outputCol="_tf", numFeatures=num_features),
            IDF(inputCol="_tf", outputCol="_tfidf", minDocFreq=2),
            VectorAssembler(inputCols=["_tfidf", "_pos", "_neg"], outputCol="features"),
            LogisticRegression(maxIter=60, tol=1e-5, regParam=0.01, elasticNetParam=0.0, family="multinomial"),
        ]
    )


def train(labels: DataFrame, sentiment: Lexicon) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """(model, training rows, held-out rows) from hand labels with a sentiment.

    The model maps a title's features to ``predicted`` (a label) and
    ``probability``; the label index is fitted on the training rows only.
    """
    usable = with_features(labels.where(F.col("sentiment").isNotNull()), sentiment)
    held_out = usable.where(F.col("label_id") % HELD_OUT_MODULUS == 0)
    training = usable.where(F.col("label_id") % HELD_OUT_MODULUS != 0)
    indexer = StringIndexer(inputCol="sentiment", outputCol="label").fit(training)
    prepared = indexer.transform(training).persist()
    fitted = sentiment_pipeline().fit(prepared)
    prepared.unpersist()
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return PipelineModel(stages=[*fitted.stages, to_label]), training, held_out


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds ``predicted`` (a sentiment label) and ``confidence`` (its probability)."""
    scored = model.transform(rows)
    return scored.withColumn("confidence", F.array_max(vector_to_array("probability")))


def sentiment_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Learned sentiment of every daily mention; the model and its accuracy report are written."""
    landing = Landing(spark, folder)
    sentiment = landing.lexicons().sentiment
    model, _training, held_out = train(landing.tables.title_labels, sentiment)
    out = fresh_dir(spark, "sentiment-model")
    model.write().overwrite().save(f"{out}/model")
    scored = predict(model, held_out).withColumn("_lexicon", tag_label(spark, strip_ws("title"), sentiment, use_default=True))
    report = scored.agg(
        F.count(F.lit(1)).alias("held_out_rows"),
        F.avg((F.col("predicted") == F.col("sentiment")).cast("double")).alias("model_accuracy"),
        F.avg((F.col("_lexicon") == F.col("sentiment")).cast("double")).alias("lexicon_accuracy"),
    )
    report.write.mode("overwrite").parquet(f"{out}/held_out_accuracy")
    mentions = with_features(landing.daily_mentions().select("run_id", "page_no", "row_pos", "title"), sentiment)
    return predict(model, mentions).select("run_id", "page_no", "row_pos", "predicted", "confidence")
