"""Connected components against a plain search through the graph."""

from __future__ import annotations

import random

import pytest

from orderlens.llm.components import components


def searched(links):
    near = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        open_nodes = [] if start in found else [start]
        while open_nodes:
            node = open_nodes.pop()
            if node not in found:
                found[node] = start
                open_nodes += near[node]
    return found


@pytest.mark.parametrize("links_per_task", [40, 500_000])
def test_equals_search(spark, links_per_task):
    rng = random.Random(3)
    chain = list(range(1000, 1120))
    rng.shuffle(chain)
    links = [*zip(chain, chain[1:]), *((5, i) for i in range(300, 360)), (7, 7), (-4, 9), (9, -4), (-4, 9)]
    links += [(rng.randrange(200), rng.randrange(200)) for _ in range(90)]
    found = components(spark.createDataFrame(links, "a long, b long"), links_per_task).collect()
    assert len(found) == len({r["node"] for r in found})
    assert {r["node"]: r["component"] for r in found} == searched(links)


def test_no_links(spark):
    assert components(spark.createDataFrame([(1, 1), (None, 2)], "a long, b long")).count() == 0
