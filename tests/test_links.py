"""Pointer chains and substitution families against plain-Python walks."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from landfall.operators.graph import connected_components, resolve_pointers
from landfall.plans.link_reports import alternative_item_groups, replenish_chain_resolve

CTL = "".join(chr(i) for i in range(33))


def walk(known: set, ptr: dict) -> dict:
    out = {}
    for u in ptr:
        seen, cur, hops = {u}, u, 0
        while True:
            nxt, hops = ptr[cur], hops + 1
            if nxt not in known:
                out[u] = (nxt, hops, "dangling")
                break
            if nxt in seen:
                out[u] = (None, hops, "cycle")
                break
            if nxt not in ptr:
                out[u] = (nxt, hops, "resolved")
                break
            seen.add(nxt)
            cur = nxt
    return out


def test_pointer_shapes(spark):
    # Made up for the test: a long chain, a self-pointer, a loop with a tail, a dead end.
    ptr = {f"c{i:03d}": f"c{i + 1:03d}" for i in range(40)}
    ptr.update({"s": "s", "t1": "t2", "t2": "l1", "l1": "l2", "l2": "l3", "l3": "l1", "d": "gone"})
    known = set(ptr) | {"c040", "end"}
    nodes = spark.createDataFrame([(n,) for n in known], "node string")
    pointers = spark.createDataFrame(list(ptr.items()), "node string, target string")
    got = {r.node: (r.final, r.hops, r.outcome) for r in resolve_pointers(nodes, pointers).collect()}
    assert got == walk(known, ptr)
    assert got["t1"] == (None, 5, "cycle") and got["s"] == (None, 1, "cycle") and got["c000"][1] == 40


def test_components_of_a_path_and_a_star(spark):
    edges = [(f"p{i:02d}", f"p{i + 1:02d}") for i in range(30)] + [("z", f"z{i}") for i in range(5)]
    comps = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "a string, b string")).collect()}
    assert {comps[f"p{i:02d}"] for i in range(31)} == {"p00"}
    assert {comps[f"z{i}"] for i in range(5)} | {comps["z"]} == {"z"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_replenish_chains_on_tables(spark, folder):
    items = pd.read_parquet(os.path.join(folder, "item_source.parquet"))
    ptr = {}
    for no, t in zip(items.item_no, items.replenish_as_item_no):
        t = None if t is None else t.strip(CTL)
        if t not in (None, "", "NULL"):
            ptr[no] = t
    got = {r.item_no: (r.final_no, r.hops, r.outcome) for r in replenish_chain_resolve(spark, folder).collect()}
    assert got == walk(set(items.item_no), ptr)


def test_families_on_tables(spark, folder):
    items = pd.read_parquet(os.path.join(folder, "item_source.parquet"))
    known, adj = set(items.item_no), {}
    for no, a in zip(items.item_no, items.alternative_item_no):
        a = None if a is None else a.strip(CTL)
        if a in known and a != no:
            adj.setdefault(no, set()).add(a)
            adj.setdefault(a, set()).add(no)
    want = {}
    for s in adj:
        if s in want:
            continue
        members, stack = {s}, [s]
        while stack:
            for y in adj[stack.pop()]:
                if y not in members:
                    members.add(y)
                    stack.append(y)
        for x in members:
            want[x] = (min(members), len(members))
    got = {r.item_no: (r.family_no, r.family_size) for r in alternative_item_groups(spark, folder).collect()}
    assert got == want
