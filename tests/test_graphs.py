"""Graph jobs against plain-Python references on small hand-made transfer graphs."""

from __future__ import annotations

import random
from collections import deque

import numpy as np

from stakeledger.operators import graph as GR

TX = "level bigint, source string, destination string, status string, amount bigint"


def _transfers(spark, edges, status="applied"):
    rows = [(i, s, d, status, 1) for i, (s, d) in enumerate(edges)]
    return spark.createDataFrame(rows, TX)


def _random_edges(seed, n_nodes=25, n_edges=70):
    rnd = random.Random(seed)
    nodes = [f"tz{i:02d}" for i in range(n_nodes)]
    return [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(n_edges)]


def _pagerank_reference_with_isolated(edges, extra, d=0.85):
    return _pagerank_reference(edges, d, extra_nodes=[extra])


def _pagerank_reference(edges, d=0.85, extra_nodes=()):
    nodes = sorted({x for e in edges for x in e} | set(extra_nodes))
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, t in edges:
        w[idx[s], idx[t]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        contrib = (r[out > 0] / out[out > 0]) @ w[out > 0]
        r = (1 - d) / n + d * (contrib + dangling / n)
    return dict(zip(nodes, r))


def test_pagerank_matches_power_iteration(spark):
    edges = _random_edges(3) + [("tz01", "tz01"), ("tz02", "sink")]
    tx = _transfers(spark, edges).unionByName(
        spark.createDataFrame([(99, "tz05", "tz06", "failed", 1), (98, None, "tz07", "applied", 1)], TX)
    )
    got = {r["address"]: r["rank"] for r in GR.pagerank(spark, tx).collect()}
    ref = _pagerank_reference_with_isolated(edges, "tz07")
    # tz07 only receives from a NULL source, so it is a node of its own
    assert set(got) == set(ref) | {"tz07"}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for a, r in ref.items():
        assert abs(got[a] - r) < 1e-10


def test_components_match_union_find(spark):
    edges = _random_edges(5, n_nodes=40, n_edges=30)
    got = {r["address"]: r["component"] for r in GR.transfer_components(_transfers(spark, edges)).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, t in edges:
        a, b = find(s), find(t)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = {}
    for x in {x for e in edges for x in e}:
        members.setdefault(find(x), []).append(x)
    expected = {x: min(ms) for ms in members.values() for x in ms}
    assert got == expected


def test_hops_match_breadth_first_search(spark):
    edges = _random_edges(11, n_nodes=30, n_edges=60)
    got = {r["address"]: r["hops"] for r in GR.hops_from_top_sender(spark, _transfers(spark, edges)).collect()}
    counts = {}
    for s, _ in edges:
        counts[s] = counts.get(s, 0) + 1
    start = sorted(counts, key=lambda a: (-counts[a], a))[0]
    adj = {}
    for s, t in edges:
        adj.setdefault(s, set()).add(t)
    dist = {start: 0}
    q = deque([start])
    while q:
        u = q.popleft()
        for v in adj.get(u, ()):
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    assert got == dist


def test_contract_root_creator_follows_chains(spark):
    ddl = (
        "level bigint, operation_group_index bigint, operation_index bigint, content_index bigint, "
        "internal_operation_index bigint, source string, status string, originated_contracts array<string>"
    )
    rows = [
        (1, 3, 0, 0, None, "tz1root", "applied", ["KT1a"]),
        (2, 3, 0, 0, 0, "KT1a", "applied", ["KT1b", "KT1c"]),
        (3, 3, 0, 0, 0, "KT1b", "applied", ["KT1d"]),
        (4, 3, 0, 0, 0, "KT1d", "applied", ["KT1e"]),
        (5, 3, 0, 0, None, "tz1other", "failed", ["KT1f"]),
        (6, 3, 0, 0, None, "tz1late", "applied", ["KT1a"]),
        (1, 3, 0, 0, None, "tz1root", "applied", ["KT1a"]),
    ]
    got = {r["contract"]: (r["root"], r["depth"]) for r in GR.contract_root_creator(spark, spark.createDataFrame(rows, ddl)).collect()}
    assert got == {
        "KT1a": ("tz1root", 1),
        "KT1b": ("tz1root", 2),
        "KT1c": ("tz1root", 2),
        "KT1d": ("tz1root", 3),
        "KT1e": ("tz1root", 4),
    }


def test_long_path_is_one_component(spark):
    path = [f"tz{i:03d}" for i in range(300)]
    order = [path[0], *reversed(path[1:])]  # the smallest address at one end, then descending
    rows = GR.transfer_components(_transfers(spark, list(zip(order, order[1:])) + [("alone", None), ("self", "self")])).collect()
    assert {(r["component"], r["size"]) for r in rows} == {("tz000", 300), ("self", 1)} and len(rows) == 301


def test_creators_in_a_circle_have_no_root(spark):
    ddl = (
        "level bigint, operation_group_index bigint, operation_index bigint, content_index bigint, "
        "internal_operation_index bigint, source string, status string, originated_contracts array<string>"
    )
    rows = [(1, 3, 0, 0, 0, "KT1b", "applied", ["KT1a", "KT1c"]), (2, 3, 0, 0, 0, "KT1a", "applied", ["KT1b"])]
    got = {r["contract"]: r["root"] for r in GR.contract_root_creator(spark, spark.createDataFrame(rows, ddl)).collect()}
    assert got == {"KT1a": None, "KT1b": None, "KT1c": None}
