"""Finds which words occur inside which texts, by an inverted index of character pairs.

Words and texts meet on a pair of characters of the word, so any number of
words can be looked for without comparing each with every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pairs(text: Column) -> Column:
    """All different characters and pairs of neighbouring characters of a text."""
    size = F.length(text)
    starts = F.when(size > 0, F.sequence(F.lit(1), size))
    cut = lambda n: F.transform(starts, lambda i: F.substring(text, i, F.lit(n)))
    return F.array_distinct(F.concat(cut(1), cut(2)))


def occurrences(texts: DataFrame, words: DataFrame, text: str = "title", word: str = "word") -> DataFrame:
    """Rows of ``texts`` joined with each row of ``words`` whose non-empty word is a substring, case included."""
    listed = words.where(F.col(word) != "").withColumn("_pair", F.substring(word, 1, 2))
    wanted = listed.select("_pair").distinct()
    found = texts.withColumn("_pair", F.explode(_pairs(F.col(text)))).join(wanted, "_pair", "left_semi")
    return found.join(listed, "_pair").where(F.col(text).contains(F.col(word))).drop("_pair")
