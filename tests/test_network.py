"""Graph jobs checked against plain-Python union-find and breadth-first search."""

import os
from collections import defaultdict, deque

import pandas as pd
import pytest

from basinlake.jobs import analytics as jobs
from basinlake.operators import graph
from basinlake.operators.graph import connected_components, upstream_reach


def _vol(src):
    return pd.read_parquet(os.path.join(src, "volumetrics.parquet"))


def expected_components(v):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for col in ("ReportingFacilityID", "FromToID"):
        for n in v[col].dropna():
            parent.setdefault(n, n)
    for a, b in zip(v["ReportingFacilityID"], v["FromToID"]):
        if a is not None and b is not None and not pd.isna(a) and not pd.isna(b):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in parent:
        members[find(n)].append(n)
    out = []
    for ms in members.values():
        cid = min(ms)
        out += [(n, cid, len(ms)) for n in ms]
    return sorted(out)


def expected_reach(v):
    preds = defaultdict(set)
    for a, b, act in zip(v["ReportingFacilityID"], v["FromToID"], v["ActivityID"]):
        if a is None or b is None or pd.isna(a) or pd.isna(b):
            continue
        if act == "REC":
            preds[a].add(b)
        elif act == "DISP":
            preds[b].add(a)
    plants = set(v.loc[v["ReportingFacilityType"] == "GP", "ReportingFacilityID"].dropna())
    out = []
    for p in plants:
        dist = {p: 0}
        q = deque([p])
        while q:
            x = q.popleft()
            for y in preds[x]:
                if y not in dist:
                    dist[y] = dist[x] + 1
                    q.append(y)
        others = [d for n, d in dist.items() if n != p]
        out.append((p, len(others), max(others) if others else None))
    return sorted(out, key=str)


@pytest.fixture(params=["sf_small", "odd_dir", "sf_mid"])
def src(request):
    return request.getfixturevalue(request.param)


def test_components_match_union_find(spark, src):
    got = sorted(tuple(r) for r in jobs.facility_flow_components(spark, src).collect())
    assert got == expected_components(_vol(src))


def test_plant_reach_matches_bfs(spark, src):
    got = sorted((tuple(r) for r in jobs.plant_supply_reach(spark, src).collect()), key=str)
    assert got == expected_reach(_vol(src))


def test_long_chain_and_cycle(spark):
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)] + [("x", "y"), ("y", "x"), ("z", "z")]
    nodes = spark.createDataFrame([(n,) for e in chain for n in e], "node string").distinct()
    edges = spark.createDataFrame(chain, "a string, b string")
    comp = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert all(comp[f"n{i:03d}"] == "n000" for i in range(41))
    assert comp["x"] == comp["y"] == "x" and comp["z"] == "z"
    directed = spark.createDataFrame(chain, "src string, dst string")
    reach = upstream_reach(spark.createDataFrame([("n040",), ("x",)], "target string"), directed).collect()
    hops = {(r.target, r.node): r.hops for r in reach}
    assert hops[("n040", "n000")] == 40 and hops[("x", "y")] == 1 and len(hops) == 41


def test_reach_keeps_no_pairs_while_it_searches(spark, monkeypatch):
    kept, plain = [], graph._checkpoint

    def counted(df):
        done = plain(df)
        kept.append(done.count())
        return done

    monkeypatch.setattr(graph, "_checkpoint", counted)
    monkeypatch.setattr(graph, "WORDS", 1)  # 70 targets take two searches
    ring = [(f"r{i:02}", f"r{(i + step) % 70:02}") for i in range(70) for step in (1, 9)]
    targets = spark.createDataFrame([(a,) for a, _ in ring], "target string")
    reach = upstream_reach(targets, spark.createDataFrame(ring, "src string, dst string"))
    hops = {(r.target, r.node): r.hops for r in reach.collect()}
    assert len(hops) == 70 * 69 and all(hops[f"r{(i + d) % 70:02}", f"r{i:02}"] == min(k + (d - 9 * k) % 70 for k in range(70)) for i in range(70) for d in range(1, 70))
    assert max(kept) <= len(ring)
