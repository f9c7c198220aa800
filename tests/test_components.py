"""Connected components agree with a union-find over the same edges."""

from __future__ import annotations

import os

import pytest

from interactome import jobs
from interactome.operators.graph import bait_prey_components
from interactome.operators.overlap import PREY_SETS_SQL
from tests.compare import duckdb_rows


def _brute(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for b, p in edges:
        parent[find(("bait", b))] = find(("prey", p))
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        label = min(n for k, n in members if k == "bait")
        for kind, name in members:
            out[(name, kind)] = (label, len(members))
    return out


def test_built_graph(spark):
    # Invented edges: two components, and a prey named like a bait stays a separate node.
    edges = [("B1", "x"), ("B2", "x"), ("B2", "y"), ("B3", "z"), ("B3", "B1"), ("B4", "y")]
    df = spark.createDataFrame(edges, "bait string, prey string")
    got = {(r.node, r.kind): (r.component, r.n_nodes) for r in bait_prey_components(df).collect()}
    assert got == _brute(edges)
    assert got[("B1", "prey")] == ("B3", 3)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_stored_tables(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    edges = list(duckdb_rows(tables, PREY_SETS_SQL).itertuples(index=False))
    got = {(r.node, r.kind): (r.component, r.n_nodes) for r in jobs.bait_prey_components(spark, tables).collect()}
    assert got == _brute(edges)


def test_long_chain(spark):
    # Invented chain B00 - p0 - B01 - p1 - ... with a long diameter, plus a separate pair.
    edges = [(f"B{i:02d}", f"p{i}") for i in range(40)] + [(f"B{i + 1:02d}", f"p{i}") for i in range(40)]
    edges.append(("Z", "q"))
    df = spark.createDataFrame(edges, "bait string, prey string")
    got = {(r.node, r.kind): (r.component, r.n_nodes) for r in bait_prey_components(df).collect()}
    assert got == _brute(edges)
    assert got[("B40", "bait")] == ("B00", 81)
