"""Connected components against a search of the whole graph."""

import random

import pytest

from tablesync.llm.components import components
from tablesync.llm.staging import Staging


def smallest_reachable(edges):
    near = {}
    for u, v in edges:
        near.setdefault(u, set()).add(v)
        near.setdefault(v, set()).add(u)
    found = {}
    for start in sorted(near):
        waiting = [start] if start not in found else []
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting += near[node]
    return {node: first for node, first in found.items() if node != first}


@pytest.mark.parametrize("edges", [
    [],
    [(3, 3)],
    [(n, 1) for n in range(2, 9)] + [(20, 11), (11, 20), (11, 20)],  # stars
    [(n, n + 1) for n in range(40)],  # a chain
    [(5, 1), (5, 2), (9, 2), (9, 7)],
    [tuple(random.Random(n).choices(range(300), k=2)) for n in range(170)],
])
def test_components_equal_a_graph_search(spark, edges):
    found = components(spark.createDataFrame(edges, "u long, v long"), Staging(spark, "components")).collect()
    assert len(found) == len({r["node"] for r in found})
    assert {r["node"]: r["component"] for r in found} == smallest_reachable(edges)
