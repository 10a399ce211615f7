"""Connected components against union-find, on chains, stars and random graphs."""

import datetime
import random

from carepulse.operators.clusters import patient_duplicate_clusters
from carepulse.operators.components import connected_components


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def test_random_graph_with_long_chain_star_and_loops(spark):
    rng = random.Random(5)
    nodes = list(range(2000))
    rng.shuffle(nodes)
    edges = list(zip(nodes[:400], nodes[1:401]))  # a chain of 401 nodes in random order
    edges += [(nodes[500], n) for n in nodes[501:900]]
    edges += [(rng.choice(nodes[900:]), rng.choice(nodes[900:])) for _ in range(500)]
    edges = [(a, b) for a, b in edges if a != b] + edges[:50]
    frame = spark.createDataFrame(edges + [(7, None)] + [(nodes[499], nodes[499])], "src long, dst long")
    for limit in (300, 200_000):  # rounds on the cluster and then one task, or one task only
        got = {r.node: r.component for r in connected_components(frame, single_task_edges=limit).collect()}
        assert got == _union_find(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src string, dst string")).count() == 0


def test_patient_chain_of_any_length(spark):
    # Made-up patients: each id shares one name and birth date with the next id.
    day = datetime.date(1990, 1, 1)
    rows = []
    for i in range(300):
        rows += [(f"P{i:09d}", f"Name{i}", "Chain", day), (f"P{i:09d}", f"Name{i + 1}", "Chain", day)]
    rows.append(("P999999999", None, "Chain", day))
    got = patient_duplicate_clusters(
        spark.createDataFrame(rows, "patient_id string, first_name string, last_name string, dob date")).collect()
    assert {(r.cluster_id, r.cluster_size) for r in got} == {("P000000000", 300), ("P999999999", 1)}
    assert len(got) == 301
