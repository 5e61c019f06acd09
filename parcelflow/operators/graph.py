"""Iterative graph algorithms as DataFrame loops with lineage cut by checkpoints.

Vertices and edges stay distributed. Each round is a join and an aggregate;
every few rounds the state is checkpointed into the shared checkpoint folder so
plans stay short and a lost executor recomputes at most a few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.operators.joins import broadcast_if_small


def _hang_on_least(links: DataFrame, upwards: bool) -> DataFrame:
    """Connect neighbours of each node to the least node among them and itself.

    ``links(u, v)`` has u > v. With ``upwards`` the neighbours above a node move,
    else those below it and the node itself.
    """
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v"))) if upwards else links
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = both.join(least, "u")
    moved = (moved.filter("v > u") if upwards else moved).select(F.col("v").alias("u"), F.col("m").alias("v"))
    if not upwards:
        moved = moved.unionByName(least.select("u", F.col("m").alias("v")))
    return moved.filter("u <> v").distinct()


def linked_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links(a, b)``; a component is named by its least node.

    Star contraction: each pass hangs nodes on smaller neighbours, so the number
    of passes grows with the logarithm of the longest chain, not with its length.
    It ends only when a pass changes nothing.
    """
    state, links = None, links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if not now[0] or now == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct()
        state, links = now, _hang_on_least(_hang_on_least(links, True), False).checkpoint()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component) with the smallest id of each undirected component of ``edges(src, dst)``."""
    linked = linked_components(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))).withColumnRenamed("node", "id")
    return vertices.select("id").join(linked, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-6, max_rounds: int = 1000,
             check_every: int = 5) -> DataFrame:
    """(id, rank) of the weighted directed graph ``edges(src, dst, weight)``.

    Rank of a vertex without out-edges is spread evenly over all vertices;
    ranks sum to 1. Stops when no rank moves by more than the share ``tol`` of
    itself between checks; raises if that takes more than ``max_rounds``.
    """
    edges = edges.checkpoint()
    nodes = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    nodes = nodes.checkpoint()
    n = nodes.count()
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_w")).checkpoint()
    share = edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p")).checkpoint()
    ranks = nodes.select("id", F.lit(1.0 / n).alias("rank")).checkpoint()
    has_out = out_w.select(F.col("src").alias("id"), F.lit(True).alias("_has_out"))
    last = ranks
    for i in range(1, max_rounds + 1):
        r = broadcast_if_small(ranks) if i == 1 else ranks
        flow = share.join(r.withColumnRenamed("id", "src"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("p")).alias("inflow")
        )
        dangling = ranks.join(has_out, "id", "left").filter(F.col("_has_out").isNull()).agg(
            F.coalesce(F.sum("rank"), F.lit(0.0)).alias("d")
        ).withColumn("_one", F.lit(1))
        base = (1.0 - damping) / n
        ranks = nodes.join(flow.withColumnRenamed("dst", "id"), "id", "left").withColumn("_one", F.lit(1)).join(
            F.broadcast(dangling), "_one"
        ).select("id", (F.lit(base) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + F.col("d") / F.lit(n))).alias("rank"))
        if i % check_every == 0:
            ranks = ranks.checkpoint()
            moved = ranks.join(last.withColumnRenamed("rank", "_prev"), "id").agg(
                F.max(F.abs(F.col("rank") - F.col("_prev")) / F.col("rank")).alias("m")
            ).first()["m"]
            last = ranks
            if moved is None or moved < tol:
                return ranks
    raise RuntimeError(f"ranks still move after {max_rounds} rounds")
