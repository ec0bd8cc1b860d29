"""From raw documents to token ids of a clean training corpus.

Each stage works on all that the one before it kept:

1. toxicity: documents judged toxic are dropped.
2. near_copies: of each group of near copies one document stays.
3. benchmark: documents that hold passages of the benchmark are dropped.
4. secrets: credentials in the texts are masked.
5. tokens: texts are encoded, and decoded again to confirm the ids.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.llm import bpe, contamination, secrets, similar, toxicity
from brandpulse.session import fresh_dir

TOXIC_SCORE = 0.7
# Similarity from which texts are near copies, and the words of a shingle.
NEAR_COPY = Fraction(4, 5)
NEAR_COPY_WORDS = 5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below the limit; the model learns from the labelled ones."""
    model = toxicity.train_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score_texts(docs, model).where(F.col("score") < TOXIC_SCORE).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose texts share four fifths of their five-word shingles."""
    return similar.keep_one_of_each(docs, NEAR_COPY, NEAR_COPY_WORDS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark item."""
    found = contamination.find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(F.size("hit_words") == 0).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked and their length counted anew."""
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its exact text."""
    decoded = bpe.decode_texts(bpe.encode_texts(docs))
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    count = (F.octet_length("token_ids") / 4).cast("long")
    return decoded.select("doc_id", "lang", "source", count.alias("n_tokens"), "token_ids", exact.alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of a folder; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
