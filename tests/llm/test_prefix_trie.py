"""The conversation trie against brute force, on chat turns made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from brandpulse.llm import prefix_trie


def brute(rows, ids=()):
    """Nodes of the trie, worked out sequence by sequence."""
    turns = defaultdict(list, {c: [] for c in ids})
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple(x[2:] for x in sorted(found)) for c, found in turns.items()}
    members, children, leaves, saved = (defaultdict(x) for x in (list, set, int, int))
    for conv, sequence in whole.items():
        for depth in range(len(sequence) + 1):
            members[sequence[:depth]].append(conv)
            if depth:
                children[sequence[: depth - 1]].add(sequence[:depth])
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * (len(node[-1][1]) if node else 0)
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if whole[c] == node)
    return sorted(
        (len(n), min(m), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n], hashlib.sha256(ends(n).encode()).hexdigest())
        for n, m in members.items()
    )


def found(trie):
    rows = prefix_trie.with_end_digests(trie).collect()
    return sorted(
        (r.depth, r.conv_id, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_chars, r.ends_sha256)
        for r in rows
    )


def chats(seed):
    """Conversations that branch, repeat or continue one another, with nulls and one of many turns."""
    rng, rows = random.Random(seed), []
    for conv in range(80):
        for turn in range(rng.randint(1, 6)):
            text = rng.choice(["hello", "hello", "what else?", "é" * 9, None, ""])
            rows.append((conv * 1000 - 5000, turn or None, rng.choice(["user", "user", None]), text))
    rows += [(7, turn, "user", f"turn {turn % 3}") for turn in range(400)]
    rows += [(8, turn, "user", f"turn {turn % 3}") for turn in range(150)]
    rows.append((None, 1, "user", "no conversation"))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_nodes_equal_brute_force(spark, seed):
    rows = chats(seed)
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, node string").repartition(5)
    more = spark.createDataFrame([(c,) for c in (7, 7, 99, 100, None)], "conv_id long")
    assert found(prefix_trie.prefix_trie(turns, more)) == brute(rows, [7, 99, 100])


def test_repeated_rows_are_turns(spark):
    rows = [(1, 0, "user", "hi"), (1, 0, "user", "hi"), (2, 0, "user", "hi")]
    assert found(prefix_trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))) == brute(rows)


def test_end_lists_are_cut_into_bounded_rows(spark):
    turns = spark.range(9000).selectExpr("id as conv_id", "1 as turn", "'user' as role", "'hi' as text")
    trie = prefix_trie.prefix_trie(turns)
    sizes = [len(r.conv_ids) for r in trie.ends.collect()]
    assert sum(sizes) == 9000 and max(sizes) <= 4096
    digest = hashlib.sha256(",".join(map(str, range(9000))).encode()).hexdigest()
    assert [r.ends_sha256 for r in prefix_trie.with_end_digests(trie).where("depth = 1").collect()] == [digest]


def test_empty_table(spark):
    assert found(prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))) == []
