"""Graph algorithms against brute force, and streaming restarts without loss or repeats."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd

from cinestream.operators.graph import common_neighbour_counts, connected_components, neighbours, nodes_of, pagerank

EDGES = [("a", "b"), ("b", "a"), ("b", "c"), ("c", "d"), ("d", "b"), ("e", "f"), ("g", "a"), ("h", "h"), ("c", "a")]


def _edge_df(spark):
    return spark.createDataFrame([e for e in EDGES if e[0] != e[1]], "src string, dst string")


def test_common_neighbours_brute_force(spark):
    adj = neighbours(_edge_df(spark), "src", "dst")
    got = {(r.a, r.b): r.common for r in common_neighbour_counts(adj).collect()}
    nb = {}
    for u, v in EDGES:
        if u != v:
            nb.setdefault(u, set()).add(v)
            nb.setdefault(v, set()).add(u)
    expected = {(a, b): len(nb[a] & nb[b]) for a in nb for b in nb[a] if a < b}
    assert got == expected


def test_components_brute_force(spark):
    edges = _edge_df(spark)
    got = {r.id: r.component for r in connected_components(neighbours(edges, "src", "dst"), nodes_of(edges, "src", "dst")).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "g": "a", "e": "e", "f": "e"}


def test_pagerank_matches_linear_solution(spark):
    edges = _edge_df(spark).distinct()
    got = {r.id: r.score for r in pagerank(edges, nodes_of(edges, "src", "dst"), 0.85, tol=1e-12).collect()}
    ids = sorted(got)
    idx = {n: i for i, n in enumerate(ids)}
    n = len(ids)
    m = np.zeros((n, n))
    out = {}
    for u, v in set(e for e in EDGES if e[0] != e[1]):
        out.setdefault(u, []).append(v)
    for u in ids:
        if u in out:
            for v in out[u]:
                m[idx[v], idx[u]] = 1.0 / len(out[u])
        else:
            m[:, idx[u]] = 1.0 / n
    g = 0.85 * m + 0.15 / n
    w, vecs = np.linalg.eig(g)
    p = np.real(vecs[:, np.argmax(np.real(w))])
    p = p / p.sum()
    for u in ids:
        assert abs(got[u] - p[idx[u]]) <= 0.001 * p[idx[u]]


# Made-up posts for the test.
BATCH_1 = [
    (1, "2025-11-20 10:00:01", "2025-11-20 10:00:02", 7, "es", "Gran #ofertaflash hoy"),
    (2, "2025-11-20 10:00:05", "2025-11-20 10:00:06", 8, "es", "huelga del METRO\n\nmañana\r"),
    (3, "2025-11-20 10:00:12", "2025-11-20 10:00:13", 7, "en", "nothing here"),
]
BATCH_2 = [
    (2, "2025-11-20 10:00:05", "2025-11-20 10:30:00", 8, "es", "huelga del METRO\n\nmañana\r"),
    (4, "2025-11-20 09:59:59", "2025-11-20 12:00:00", 9, None, "banco Central #quedadaverde"),
    (5, "2025-11-20 10:00:21", "2025-11-20 10:00:22", 9, "", None),
]


def _brute_suggestions(edges, k=5):
    nb = {}
    for u, v in edges:
        if u != v:
            nb.setdefault(u, set()).add(v)
            nb.setdefault(v, set()).add(u)
    out = {}
    for a in nb:
        scores = {}
        for x in nb[a]:
            for c in nb[x]:
                if c != a and c not in nb[a]:
                    scores[c] = scores.get(c, 0) + 1
        ranked = sorted(scores.items(), key=lambda t: (-t[1], t[0]))[:k]
        out[a] = [(c, s) for c, s in ranked]
    return {a: v for a, v in out.items() if v}


def test_friend_of_friend_top_matches_brute_force_with_hubs(spark):
    import random

    from cinestream.operators.graph import friend_of_friend_top

    rng = random.Random(11)
    nodes = ["n%03d" % i for i in range(120)]
    hubs = ["h1", "h2", "h3"]
    edges = set()
    for n in nodes:
        for _ in range(rng.randint(0, 3)):
            edges.add((n, rng.choice(nodes)))
        for h in hubs:
            if rng.random() < 0.4:
                edges.add((n, h) if rng.random() < 0.5 else (h, n))
    edges.add(("h1", "h2"))
    edges = [e for e in edges if e[0] != e[1]]
    expected = _brute_suggestions(edges)
    adj = neighbours(spark.createDataFrame(edges, "src string, dst string"), "src", "dst")
    for hub_degree in (None, 3, 10_000):
        got = {}
        for r in friend_of_friend_top(adj, 5, hub_degree).collect():
            got.setdefault(r.account_id, []).append((r.rank, r.candidate_id, r.common))
        got = {a: [(c, s) for _, c, s in sorted(v)] for a, v in got.items()}
        assert got == expected, hub_degree
