"""Connected components of a graph given as links between nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.session import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``, a table of two columns.

    The component is named by its smallest node. Rounds alternate between
    hanging every node's larger neighbours and its smaller ones on the
    smallest node it knows, which turns each component into a star in a number
    of rounds that grows with the logarithm of its size. Only minima are
    aggregated, so no task gathers the neighbours of a node, and each round is
    checkpointed. Links with a null end are ignored; a link from a node to
    itself makes it a component.
    """
    work_root(links.sparkSession)
    a, b = links.columns
    links = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    nodes = links.select("u").union(links.select("v")).distinct().checkpoint()
    edges = _downward(links).distinct().checkpoint()
    before = None
    while (state := _state(edges)) != before:
        before = state
        both = edges.union(edges.select("v", "u").toDF("u", "v"))
        least = both.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        # After this every node's neighbours are smaller, so its least one is the hub of the others.
        large = _downward(large).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = _downward(small).union(least.toDF("u", "v")).distinct().checkpoint()
    return nodes.join(edges, "u", "left").select(F.col("u").alias("node"), F.coalesce("v", "u").alias("component"))


def _downward(links: DataFrame) -> DataFrame:
    return links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))


def _state(edges: DataFrame) -> tuple:
    """Number and fingerprint of the edges, to see whether a round changed any."""
    bits = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(bits), F.sum(F.shiftrightunsigned(bits, 24))).first())
