"""The prefix trie of a table of conversations: which openings they share, and what sharing saves.

A node is a distinct sequence of first turns. Equal conversations are one
weighted sequence, so however often a conversation is repeated, its turns are
counted once. The sequences that no other one continues are the leaves; every
number of a node is a weighted sum over the sequences that start with it:

* The characters of all turns below a node, counted for every conversation,
  are the sum of what each sequence has left from there.
* Counted once for every node, they are the sum over the leaves of the part
  that each leaf owns. A node belongs to its leaf with the smallest id, so a
  leaf owns the lower end of its path.

A conversation of any length is spread over tasks: turns are dealt out by
range and sums are carried from one range to the next.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brandpulse.session import fresh_dir, ship_package, work_root

# Conversation ids listed in one row of the end lists: 2 ** ID_BITS at most.
ID_BITS = 12


class Trie(NamedTuple):
    """`nodes` has one row per node; `ends` lists the conversations that end at a node, in sorted chunks."""

    nodes: DataFrame
    ends: DataFrame


def _carried(rows: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """Add running aggregates within each conversation, for rows with `part`, `conv_id` and their order `at`."""
    local = Window.partitionBy("part", "conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    join = {name: F.bit_xor if name.startswith("print") else F.sum for name in sums}
    totals = rows.groupBy("conv_id", "part").agg(*[join[x](value).alias(x) for x, value in sums.items()])
    # A part goes on with at most one conversation of the parts before it, so this has no more rows than there are parts.
    before = totals.select("conv_id", "part", *[join[x](x).over(earlier).alias(f"{x}_before") for x in sums])
    before = before.where(" or ".join(f"{x}_before is not null" for x in sums))
    found = rows.select("*", *[join[x](value).over(local).alias(x) for x, value in sums.items()])
    found = found.join(F.broadcast(before), ["conv_id", "part"], "left")
    add = {x: F.col(x).bitwiseXOR if x.startswith("print") else F.col(x).__add__ for x in sums}
    return found.withColumns({x: add[x](F.coalesce(f"{x}_before", F.lit(0))) for x in sums}).drop(*[f"{x}_before" for x in sums])


def number_turns(turns: DataFrame, order: list[str]) -> DataFrame:
    """The turns with `depth`, their place in the conversation from 1, and `part` and `at`, where they lie.

    `order` names the columns that order the turns of a conversation, nulls first.
    """
    work_root(turns.sparkSession)
    path = fresh_dir(turns.sparkSession, "turns")
    placed = turns.repartitionByRange("conv_id", *order).sortWithinPartitions("conv_id", *order)
    placed = placed.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()})
    placed.write.parquet(path)
    return _carried(turns.sparkSession.read.parquet(path), {"depth": F.lit(1).cast("long")})


def _node(a: str | Column, b: str | Column) -> Column:
    return F.struct(F.col(a).alias("a") if isinstance(a, str) else a.alias("a"), F.col(b).alias("b") if isinstance(b, str) else b.alias("b"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """Nodes and end lists of the conversations whose `turns` have `conv_id`, `turn`, `role` and `text`.

    Turns are ordered by `turn`, nulls first; ties by role and then in an
    order that depends only on the text. A null role or text is an empty one,
    repeated rows are turns of their own, rows without a conversation id are
    left out and other columns ignored. `conversations` may name further ids
    in its column `conv_id`; those without turns end at the root. Without any
    conversation there is no node.

    `nodes`: node, depth, conv_id (smallest member), parent_conv_id, n_convs,
    n_children, n_leaves, saved_chars: characters that need not be processed
    again when each node of the subtree is handled once. `ends`: node, chunk,
    and conv_ids, at most 4096 sorted ids; chunks are in order of their ids.
    """
    text, role = (F.coalesce(x, F.lit("")) for x in ("text", "role"))
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.length(text).cast("long").alias("chars"),
        F.xxhash64(role, text).alias("own_a"), F.xxhash64(text, F.lit(1), role).alias("own_b"),
    )
    numbered = number_turns(turns, ["turn", "role", "own_a", "own_b"])
    own = {x: F.xxhash64("depth", f"own_{x}") for x in "ab"}
    rows = _carried(numbered, {"print_a": own["a"], "print_b": own["b"], "upto": F.col("chars")}).select(
        "conv_id", "depth", "chars", "upto", _node("print_a", "print_b").alias("node"),
        _node(F.col("print_a").bitwiseXOR(own["a"]), F.col("print_b").bitwiseXOR(own["b"])).alias("parent"),
    ).checkpoint()

    # Whole conversations, and equal ones as one sequence with a weight.
    root = _node(F.lit(0).cast("long"), F.lit(0).cast("long"))
    last = F.max_by(F.struct("node", "upto"), "depth")
    whole = rows.groupBy("conv_id").agg(last.alias("last")).select("conv_id", "last.node", F.col("last.upto").alias("total"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        whole = ids.join(whole, "conv_id", "full").select(
            "conv_id", F.coalesce("node", root).alias("node"), F.coalesce("total", F.lit(0)).alias("total")
        )
    whole = whole.checkpoint()
    sequences = whole.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"), F.first("total").alias("total")
    )
    leaves = sequences.join(rows.select(F.col("parent").alias("node")).distinct(), "node", "left_anti")
    sequences = sequences.join(leaves.select("node", F.lit(1).alias("leaf")), "node", "left").drop("node").na.fill(0, ["leaf"]).checkpoint()

    # Every sequence with all its prefixes; `rest` counts the characters from the last turn of the prefix on.
    none = F.lit(None).cast(rows.schema["node"].dataType)
    zero = F.lit(0).cast("long")
    roots = sequences.select("*", root.alias("node"), none.alias("parent"), zero.alias("depth"), F.col("total").alias("rest"))
    below = rows.join(sequences, "conv_id").withColumn("rest", F.col("total") - F.col("upto") + F.col("chars"))
    prefixes = below.select(*roots.columns).union(roots).checkpoint()
    least = F.min(F.when(F.col("leaf") == 1, F.struct("conv_id", "rest")))
    nodes = prefixes.groupBy("node").agg(
        F.first("parent", ignorenulls=True).alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.sum("weight").alias("n_convs"), F.sum("leaf").cast("long").alias("n_leaves"),
        F.sum(F.col("weight") * F.col("rest")).alias("all_chars"), least.alias("owner"),
    ).checkpoint()
    owned = nodes.groupBy(F.col("owner.conv_id").alias("conv_id")).agg(F.max("owner.rest").alias("owned"))
    once = prefixes.where("leaf = 1").join(owned, "conv_id").groupBy("node").agg(F.sum(F.least("rest", "owned")).alias("once"))
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    found = nodes.join(once, "node").join(children, "node", "left").join(
        nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent", "left"
    )
    found = found.select(
        "node", "depth", "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"), "n_leaves",
        (F.col("all_chars") - F.col("once")).alias("saved_chars"),
    )
    ends = whole.groupBy("node", F.shiftright("conv_id", ID_BITS).alias("chunk")).agg(F.sort_array(F.collect_list("conv_id")).alias("conv_ids"))
    return Trie(found, ends)


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, joined by commas, from sorted chunks; only the hash is held."""
    last, sha = None, None
    row = lambda: pa.RecordBatch.from_arrays([pa.array([last["a"]]), pa.array([last["b"]]), pa.array([sha.hexdigest()])], ["a", "b", "ends_sha256"])
    for batch in batches:
        done = []
        for node, ids in zip(batch.column("node").to_pylist(), batch.column("conv_ids")):
            text = ",".join(map(str, ids.as_py())).encode()
            if node == last:
                sha.update(b"," + text)
                continue
            if last is not None:
                done.append(row())
            last, sha = node, hashlib.sha256(text)
        yield from done
    if last is not None:
        yield row()


def with_end_digests(trie: Trie) -> DataFrame:
    """The nodes with `ends_sha256`: digest of the ids of the conversations that end there, joined by commas."""
    ship_package(trie.nodes.sparkSession)
    ordered = trie.ends.repartition("node").sortWithinPartitions("node", "chunk").select("node", "conv_ids")
    digests = ordered.mapInArrow(_digest, "a long, b long, ends_sha256 string").select(_node("a", "b").alias("node"), "ends_sha256")
    return trie.nodes.join(digests, "node", "left").na.fill(hashlib.sha256().hexdigest(), ["ends_sha256"])
