"""Connected components of a graph given as an edge table.

Each round, every node moves to the neighbour that comes first in a fresh random order (a hash
seeded by the round), and the edges are rewritten between those choices. On average at least a
third of the nodes disappears per round, whatever the shape of the graph, so the number of rounds
grows with the logarithm of the number of nodes and needs no limit. A node with very many
neighbours is reduced by partial aggregation before its shuffle. Once few enough edges are left to
fit a single task with certainty, one union-find pass replaces the remaining rounds, whose cost
would be job overhead only.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.session import saved


def _ranked(node: Column, round_no: int) -> Column:
    return F.struct(F.xxhash64(F.lit(round_no), node).alias("rank"), node.alias("node"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         single_task_edges: int = 200_000) -> DataFrame:
    """(node, component) for every node that has an edge; component is its smallest reachable node.

    ``single_task_edges`` is the counted number of remaining edges up to which one task finishes the
    work; it changes the speed, never the result. Self-loops, repeated edges and edges with a null end are ignored; an empty edge table gives an
    empty result. Every round is written to the session's shared folder, so a lost executor never replays earlier
    rounds, and joins read plain tables, whose very frequent nodes adaptive execution can split.
    """
    edges = saved(_simple(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))), "edges")
    moves = []
    while (left := edges.count()) > single_task_edges:
        round_no = len(moves)
        both = edges.unionAll(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        move = saved(
            both.groupBy("src").agg(F.min(_ranked(F.col("dst"), round_no)).alias("best"))
            .select(F.col("src").alias("node"),
                    F.least("best", _ranked(F.col("src"), round_no)).getField("node").alias("to")), "moves")
        edges = saved(_simple(
            edges.join(move.select(F.col("node").alias("src"), F.col("to").alias("a")), "src")
            .join(move.select(F.col("node").alias("dst"), F.col("to").alias("b")), "dst")
            .select(F.col("a").alias("src"), F.col("b").alias("dst"))), "edges")
        moves.append(move)

    if left or not moves:
        node_type = edges.schema["src"].dataType.simpleString()
        moves.append(saved(edges.coalesce(1).mapInPandas(_union_find, f"node {node_type}, to {node_type}"), "moves"))
    ends = moves.pop()
    while moves:
        later = ends.select(F.col("node").alias("to"), F.col("to").alias("end"))
        ends = saved(moves.pop().join(later, "to", "left").select("node", F.coalesce("end", "to").alias("to")), "moves")
    smallest = saved(ends.groupBy("to").agg(F.min("node").alias("component")), "components")
    return ends.join(smallest, "to").select("node", "component")


def _union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parent: dict = {}

    def root(x):
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for batch in batches:
        for a, b in zip(batch["src"], batch["dst"]):
            parent[root(a)] = root(b)
    if parent:
        yield pd.DataFrame({"node": list(parent), "to": [root(x) for x in parent]})


def _simple(edges: DataFrame) -> DataFrame:
    """Undirected edges once each, smaller node first, without self-loops."""
    return edges.filter(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
