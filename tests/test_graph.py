"""Connected components agree with a union-find over the same edges."""

from __future__ import annotations

import random

from roomrank.operators import graph
from roomrank.operators.graph import connected_components


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p, a, b in edges:
        ra, rb = find((p, a)), find((p, b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n)[1] for n in list(parent)}


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    # A long chain, a star, random pairs and a separate pool with the same node names.
    edges = [(0, f"c{i:04d}", f"c{i + 1:04d}") for i in range(300)]
    edges += [(0, "hub", f"h{i:03d}") for i in range(200)]
    edges += [(0, f"r{rnd.randint(0, 80)}", f"r{rnd.randint(0, 80)}") for _ in range(60)]
    edges += [(1, f"c{i:04d}", f"c{i + 2:04d}") for i in range(0, 40)]
    df = spark.createDataFrame(edges, "pool_id bigint, src string, dst string")
    got = {(r["pool_id"], r["node"]): r["component_node"] for r in connected_components(spark, df, "pool_id").collect()}
    assert got == union_find(edges)


def test_rounds_move_numbers_instead_of_names(spark, tmp_path, monkeypatch):
    folders = iter(tmp_path / str(i) for i in range(9))
    monkeypatch.setattr(graph, "run_dir", lambda spark, label: str(next(folders)))
    names = [f"{i:02d}" + "x" * 100 for i in range(20)]
    df = spark.createDataFrame([(0, a, b) for a, b in zip(names, names[1:])], "pool_id bigint, src string, dst string")
    assert {r["component_node"] for r in connected_components(spark, df, "pool_id").collect()} == {names[0]}
    rounds = [p for p in tmp_path.glob("*/*") if p.name.isdigit()]
    assert len(rounds) > 1
    for path in rounds:
        assert {t for _, t in spark.read.parquet(str(path)).dtypes} == {"bigint"}


def test_components_of_numbers_and_of_no_edges(spark):
    df = spark.createDataFrame([(0, 3, 2), (0, 2, 9), (0, 5, 5), (1, 3, 4)], "part int, src bigint, dst bigint")
    got = {tuple(r) for r in connected_components(spark, df, "part").collect()}
    assert got == {(0, 3, 2), (0, 2, 2), (0, 9, 2), (0, 5, 5), (1, 3, 3), (1, 4, 3)}
    for kind in ("bigint", "string"):
        assert connected_components(spark, spark.createDataFrame([], f"part int, src {kind}, dst {kind}"), "part").count() == 0
