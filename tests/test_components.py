"""Connected components against union-find, on graphs made up for the test."""

import random

from brandpulse.operators.components import connected_components


def union_find(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        x, y = find(a), find(b)
        parent[max(x, y)] = min(x, y)
    return {x: find(x) for x in parent}


def test_components_equal_union_find(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(1000, 1300)]
    mixed = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)]
    links = chain + mixed + [(7, 7), (900, 900)] + [(2000, 2001 + i) for i in range(50)]
    rng.shuffle(links)
    got = connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == union_find(links)


def test_text_nodes_and_no_links(spark):
    links = [("b", "a"), ("c", "b"), ("x", "y")]
    got = connected_components(spark.createDataFrame(links, "u string, v string")).collect()
    assert {r.node: r.component for r in got} == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x"}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
