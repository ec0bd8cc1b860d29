"""First-match tagging with a lexicon of any size, as joins.

A product catalog can hold more terms than fit a plan or a task. Each term is
indexed under one short piece of itself, the one that the fewest other terms
contain; a text can hold the term only if it holds that piece. Texts meet the
terms of their pieces in a join, and `contains` confirms the real matches.
Every distinct text is looked at once, and texts are only sent once however
many pieces they have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandpulse.operators.joins import small_side
from brandpulse.session import work_root

# Code points of an indexed piece; a shorter term is its own piece.
PIECE = 3
# Up to this many index rows of some dozen bytes are broadcast; larger ones are joined by a shuffle.
BROADCAST_TERMS = 200_000


def pieces(text: str | Column, length: int) -> Column:
    """The distinct substrings of `length` code points, overlapping ones included."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), F.lit(1)))


def term_index(lexicon: DataFrame) -> DataFrame:
    """One row (piece, term, priority, label) for each non-empty term of lexicon rows (priority, label, terms).

    A term of several rows counts for the smallest priority, then label. Rows without a priority are ignored.
    """
    terms = lexicon.where("priority is not null").select(F.struct("priority", "label").alias("entry"), F.explode("terms").alias("term"))
    terms = terms.where("term != ''").groupBy("term").agg(F.min("entry").alias("entry"))
    own = F.when(F.length("term") < PIECE, F.array("term")).otherwise(pieces("term", PIECE))
    held = terms.select("term", "entry", F.explode(own).alias("piece"))
    spread = held.groupBy("piece").agg(F.count(F.lit(1)).alias("n_terms"))
    rarest = F.min(F.struct("n_terms", "piece")).alias("rarest")
    chosen = held.join(spread, "piece").groupBy("term").agg(rarest, F.first("entry").alias("entry"))
    return chosen.select("rarest.piece", "term", "entry.priority", "entry.label")


def first_terms(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The entry (priority, label) that tags each of the `texts` (key, text); texts without a match are left out."""
    index = small_side(term_index(lexicon), BROADCAST_TERMS)
    parts = F.concat(*[pieces("text", length) for length in range(1, PIECE + 1)])
    possible = texts.select("key", F.explode(parts).alias("piece")).join(index, "piece").drop("piece")
    found = possible.join(texts, "key").where(F.contains("text", "term"))
    return found.groupBy("key").agg(F.min(F.struct("priority", "label")).alias("entry"))


def tag_with_terms(posts: DataFrame, lexicon: DataFrame, column: str, label: str, priority: str) -> DataFrame:
    """Add `label` and `priority` of the first lexicon row with a term in the text of `column`; null where none fits.

    `lexicon` has the columns priority, label and terms. Case, spaces and the form of accents count, and
    empty terms match nothing. A null or empty text has no match.
    """
    work_root(posts.sparkSession)
    key = F.md5(F.col(column).cast("binary"))
    texts = posts.select(F.col(column).alias("text")).where("text != ''").distinct()
    texts = texts.select(F.md5(F.col("text").cast("binary")).alias("key"), "text").checkpoint()
    found = first_terms(texts, lexicon).select(F.col("key").alias("_text_key"), F.col("entry").alias("_entry"))
    tagged = posts.join(found, key == F.col("_text_key"), "left")
    return tagged.select(*[posts[c] for c in posts.columns], F.col("_entry.label").alias(label), F.col("_entry.priority").alias(priority))
