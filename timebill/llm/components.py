"""Connected components of a graph that is too large for one machine.

Alternating star contraction: each round links every node to the smallest node in
its neighbourhood, first towards larger neighbours, then towards smaller ones, until
each component is a star around its smallest node. A hub with very many neighbours
costs one partial aggregate and one join, never a list of its neighbours.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timebill.session import Stash


def connected_components(edges: DataFrame, stash: Stash) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b, both bigint).

    component is the smallest node that can be reached. Each round is written to the
    shared folder, so a lost executor repeats one round at most. Edges with a null end
    and loops join nothing.
    """
    tidy = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars, before, turn = stash(tidy, "edges-0"), None, 0
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now[0] == 0 or now == before:
            break
        before, turn = now, turn + 1
        stars = stash(_to_smaller(_to_larger(stars)), f"edges-{turn}")
    roots = stars.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _to_larger(edges: DataFrame) -> DataFrame:
    """Every node tells its larger neighbours about the smallest node it knows."""
    both = edges.union(edges.select(F.col("b"), F.col("a"))).toDF("a", "b")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _to_smaller(edges: DataFrame) -> DataFrame:
    """Every node tells its smaller neighbours about the smallest of them, and links itself to it."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(least.select("a", F.col("low").alias("b"))).distinct()


def spanning_links(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Indices of links that join the same nodes as all of them do, without a cycle."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = parent[x]
        return x

    kept = []
    for i, (a, b) in enumerate(zip(left.tolist(), right.tolist(), strict=True)):
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
            kept.append(i)
    return np.array(kept, np.int64)
