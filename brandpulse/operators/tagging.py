"""Brand tagging, sentiment labelling and the mention record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.operators.lexicon import Lexicon, has_label, load_lexicon, tag_label
from brandpulse.operators.term_index import tag_with_terms

MENTION_COLUMNS = (
    "brand",
    "post_id",
    "title",
    "link",
    "time_text",
    "views",
    "replies",
    "sentiment",
    "run_id",
    "page_no",
    "row_pos",
    "parse_error",
)


class Lexicons:
    """The lexicons a job uses, read once from the lexicons table."""

    def __init__(self, lexicons: DataFrame, brand: str, sentiment: str = "sentiment"):
        self.spark = lexicons.sparkSession
        self.brand: Lexicon = load_lexicon(lexicons, brand)
        self.sentiment: Lexicon = load_lexicon(lexicons, sentiment)


def tag_brand(posts: DataFrame, brand: Lexicon, column: str = "title", out: str = "brand") -> DataFrame:
    """Add the brand of the first matching lexicon entry (NULL when none matches)."""
    return posts.withColumn(out, tag_label(posts.sparkSession, F.col(column), brand))


def label_sentiment(posts: DataFrame, sentiment: Lexicon, column: str = "title", out: str = "sentiment") -> DataFrame:
    """Add the sentiment label: first matching entry in priority order, else the default label."""
    return posts.withColumn(out, tag_label(posts.sparkSession, F.col(column), sentiment, use_default=True))


def to_mentions(posts: DataFrame, lexicons: Lexicons, keep: tuple[str, ...] = ()) -> DataFrame:
    """Tagged posts only, with their sentiment, as mention records.

    Brand and sentiment are computed after the untagged rows are filtered out.
    """
    named = posts.where(has_label(posts.sparkSession, F.col("title"), lexicons.brand))
    labelled = label_sentiment(tag_brand(named, lexicons.brand), lexicons.sentiment)
    return labelled.select(*MENTION_COLUMNS, *keep)


def tag_catalog(posts: DataFrame, catalog: DataFrame, column: str = "title") -> DataFrame:
    """Add product and product_priority of the first matching catalog row (priority, label, terms), of any number."""
    return tag_with_terms(posts, catalog, column, "product", "product_priority")
