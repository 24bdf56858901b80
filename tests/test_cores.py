"""Cores and circles of a graph against peeling it step by step."""

from __future__ import annotations

import random

from cinestream.operators.graph import core_circles, neighbours


def peeled(near: dict[str, set[str]]) -> dict[str, tuple[int, str]]:
    """Core and circle of every node, by removing nodes with too few neighbours for each k."""
    left, k, core = {n: set(own) for n, own in near.items()}, 0, {}
    while left:
        few = [n for n, own in left.items() if len(own) <= k]
        k += not few
        for n in few:
            core[n] = k
            for m in left.pop(n):
                left.get(m, set()).discard(n)
    found = {}
    for n in near:
        seen, waiting = {n}, [n]
        while waiting:
            new = {m for m in near[waiting.pop()] if core[m] >= core[n]} - seen
            seen |= new
            waiting += new
        found[n] = (core[n], min(seen))
    return found


def test_cores_equal_peeling(spark):
    rng = random.Random(5)
    # Made-up links: dense and loose groups, a few links between them, a hub and a chain.
    links = []
    for group in range(12):
        own = [f"{rng.randrange(1000):03}{group:x}" for _ in range(3 + group)]
        links += [(a, b) for a in own for b in own if a < b and rng.random() < 0.25 + group / 16]
    nodes = sorted({n for link in links for n in link})
    links += [(rng.choice(nodes), rng.choice(nodes)) for _ in range(15)] + [("hub", n) for n in nodes[::2]]
    links += [(f"z{i}", f"z{i + 1}") for i in range(6)]
    near: dict[str, set[str]] = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    adj = neighbours(spark.createDataFrame(links + links[:9], "a string, b string"), "a", "b")
    got = core_circles(adj).collect()
    assert {r.id: (r.core, r.circle) for r in got} == peeled(near) and len(got) == len(near)
    assert len({r.core for r in got}) > 4


def test_no_links(spark):
    assert core_circles(spark.createDataFrame([], "u string, v string")).collect() == []
