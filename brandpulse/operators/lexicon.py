"""Ordered keyword lexicons and first-match tagging.

A lexicon is a list of (priority, label, terms). A text receives the label
of the smallest priority that has a non-empty term occurring in it as a
case-sensitive substring of code points, with no normalisation; priority, not
position in the text, decides. Empty terms are ignored since they would
match everything.

Lexicons are configuration of bounded size, so they are read once on the
driver (with the bound checked) and become part of the plan:

* small lexicons (up to ``CHAIN_TERM_LIMIT`` terms) become one ordered
  ``CASE WHEN`` chain of ``contains`` tests, evaluated inside whole-stage
  code generation with no shuffle and no Python;
* larger lexicons (product catalogs with thousands of terms) would make a
  chain too large to compile, so they are matched with an Aho-Corasick
  automaton in an Arrow-batched pandas UDF: one pass over each text,
  whatever the number of terms, the automaton built once per Python worker
  from a broadcast copy of the terms. Rows never leave their partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from brandpulse.functions.text import contains_any

CHAIN_TERM_LIMIT = 256
MAX_LEXICON_TERMS = 2_000_000

TAG_TYPE = "struct<priority:int,label:string>"


@dataclass(frozen=True)
class Entry:
    priority: int
    label: str
    terms: tuple[str, ...]

    @property
    def usable(self) -> tuple[str, ...]:
        return tuple(t for t in dict.fromkeys(self.terms) if t)


@dataclass(frozen=True)
class Lexicon:
    name: str
    entries: tuple[Entry, ...]

    @property
    def term_count(self) -> int:
        return sum(len(e.usable) for e in self.entries)

    @property
    def default_label(self) -> str | None:
        """Label of the first entry with no usable term (the default), if any."""
        for e in self.entries:
            if not e.usable:
                return e.label
        return None

    def first_match(self, text: str | None) -> tuple[int, str] | None:
        """Plain-Python rule, used to check the Spark forms on small inputs."""
        if text is None:
            return None
        for e in self.entries:
            if any(t in text for t in e.usable):
                return e.priority, e.label
        return None


def load_lexicon(lexicons: DataFrame, name: str) -> Lexicon:
    """Read one lexicon from the lexicons table, ordered by priority.

    The term count is checked before anything reaches the driver.
    """
    rows_df = lexicons.where(F.col("lexicon") == name).select("priority", "label", "terms")
    sized = rows_df.select(F.coalesce(F.sum(F.size(F.coalesce("terms", F.array())).cast("long")), F.lit(0)))
    total = sized.first()[0]
    if total > MAX_LEXICON_TERMS:
        raise ValueError(f"lexicon {name!r} has {total} terms, over the limit of {MAX_LEXICON_TERMS}")
    rows = rows_df.dropDuplicates(["priority"]).orderBy("priority").collect()
    entries = tuple(Entry(int(r["priority"]), r["label"], tuple(r["terms"] or ())) for r in rows)
    return Lexicon(name, entries)


def _chain(text: Column, lexicon: Lexicon) -> Column:
    expr = None
    for e in lexicon.entries:
        if not e.usable:
            continue
        value = F.struct(F.lit(e.priority).alias("priority"), F.lit(e.label).alias("label"))
        cond = contains_any(text, e.usable)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if expr is None:
        return F.lit(None).cast(TAG_TYPE)
    return expr


def _automaton(terms: list[tuple[int, str, str]]) -> ahocorasick.Automaton:
    """Aho-Corasick automaton that gives the smallest priority and its label for each term."""
    auto = ahocorasick.Automaton()
    for priority, label, term in sorted(terms, key=lambda x: x[0], reverse=True):
        auto.add_word(term, (priority, label))
    auto.make_automaton()
    return auto


def _automaton_udf(spark: SparkSession, lexicon: Lexicon):
    shared = spark.sparkContext.broadcast([(e.priority, e.label, t) for e in lexicon.entries for t in e.usable])

    @pandas_udf(TAG_TYPE)
    def first_term(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        # Built once for each task, from this lexicon only.
        auto = _automaton(shared.value)
        for texts in batches:
            found = [None if t is None else min((v for _, v in auto.iter(t)), default=None, key=lambda v: v[0]) for t in texts]
            yield pd.DataFrame(
                {
                    "priority": pd.array([v and v[0] for v in found], dtype="Int32"),
                    "label": pd.array([v and v[1] for v in found], dtype=object),
                }
            )

    return first_term


def tag_expr(spark: SparkSession, text: Column, lexicon: Lexicon, force: str | None = None) -> Column:
    """struct(priority, label) of the first matching entry, NULL when none matches.

    ``force`` picks a form ('chain' or 'automaton') regardless of size; both
    give the same result.
    """
    form = force or ("chain" if lexicon.term_count <= CHAIN_TERM_LIMIT else "automaton")
    if form == "chain" or not lexicon.term_count:
        return _chain(text, lexicon)
    from brandpulse.session import ship_package

    ship_package(spark)
    matched = _automaton_udf(spark, lexicon)(text)
    return F.when(matched.priority.isNotNull(), matched)


def tag_label(
    spark: SparkSession, text: Column, lexicon: Lexicon, force: str | None = None, use_default: bool = False
) -> Column:
    """The first matching label, else NULL; with ``use_default``, else the label that has no terms."""
    label = tag_expr(spark, text, lexicon, force).getField("label")
    default = lexicon.default_label if use_default else None
    return label if default is None else F.coalesce(label, F.lit(default))


def has_label(spark: SparkSession, text: Column, lexicon: Lexicon) -> Column:
    """Whether ``tag_label`` finds a label.

    Spark moves a filter down to where its text is computed, and would compute the text again for
    each term. Inside ``exists`` it is computed once.
    """
    if lexicon.term_count > CHAIN_TERM_LIMIT:
        return tag_label(spark, text, lexicon).isNotNull()
    return F.exists(F.array(text), lambda t: tag_label(spark, t, lexicon).isNotNull())


def matched_labels(text: Column, lexicon: Lexicon) -> Column:
    """Distinct labels with a term occurring in the text, in priority order."""
    parts = [F.when(contains_any(text, e.usable), F.lit(e.label)) for e in lexicon.entries if e.usable]
    if not parts:
        return F.array().cast("array<string>")
    return F.array_distinct(F.filter(F.array(*parts), lambda x: x.isNotNull()))
