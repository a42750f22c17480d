"""Connected components against a plain search, on shapes that need many steps."""

from __future__ import annotations

import random

import pytest

from creditflow.llm.components import components


def expected(edges):
    near = {}
    for a, b in edges:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        waiting = [start] if start not in found else []
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting += near[node]
    return found


def shapes():
    rng = random.Random(1)
    path = list(range(400))
    rng.shuffle(path)
    yield "path", list(zip(path, path[1:]))
    yield "stars that meet", [(k % 7, 100 + k) for k in range(500)] + [(100 + 9 * k, 5000 - k) for k in range(40)] + [(5000, 4990)]
    yield "sparse", [(rng.randrange(900), rng.randrange(900)) for _ in range(500)]
    yield "odd rows", [(1, 1), (None, 2), (3, None), (5, 4), (5, 4), (4, 5), (-9, 5)]
    yield "empty", []


@pytest.mark.parametrize("name,edges", list(shapes()), ids=lambda x: x if isinstance(x, str) else "")
def test_components(spark, name, edges):
    rows = components(spark.createDataFrame(edges, "a long, b long").repartition(8)).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == expected(edges)
