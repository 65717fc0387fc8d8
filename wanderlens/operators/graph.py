"""PageRank over a weighted directed graph held as an edge DataFrame.

When nodes without out-edges jump uniformly, like the random jump, the
PageRank vector is the normalised solution x of x = (1 - d)/N + d * P^T x,
where P has the out-edge probabilities and all-zero rows for nodes without
out-edges. Power iteration on that system needs no global sum per step:
each step is one join of the transition table with the current vector and
one aggregation by target node, so the lazy plan grows linearly. Several
steps are planned together, then materialised with a reliable checkpoint
that cuts the lineage; iteration stops when the L1 change falls below the
tolerance, and the result is normalised to sum to 1. Many separate graphs can
advance together, each with its own N, stopping test and sum.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85


def pagerank(
    edges: DataFrame,
    damping: float = DAMPING,
    tol: float = 1e-9,
    max_iter: int = 500,
    steps_per_checkpoint: int = 10,
    broadcast_max_nodes: int = 0,
    graph_of: Callable[[Column], Column] = lambda node: F.lit(0),
) -> DataFrame:
    """``edges(src, dst, weight)`` with positive weights -> ``(node, score)``, scores summing to 1.

    ``graph_of`` gives the graph that a node belongs to, where there are
    several; no edge may join two graphs, and each one's scores sum to 1.
    """
    edges = edges.checkpoint()
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    # Short numbers stand for the nodes in every step; the checkpoint fixes them.
    nodes = nodes.select(F.monotonically_increasing_id().alias("id"), "node", graph_of(F.col("node")).alias("graph")).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    per_graph = nodes.groupBy("graph").agg(F.count(F.lit(1)).alias("n"))
    nodes = nodes.join(per_graph, "graph").select("id", "node", "graph", (F.lit(1.0) / F.col("n")).alias("share")).checkpoint()
    # Every node also has a move of weight 0 to itself, which brings in its jump share: so each step yields all nodes.
    stays = nodes.select(F.col("id").alias("from"), F.col("id").alias("to"), F.lit(0.0).alias("weight"), (F.lit(1 - damping) * F.col("share")).alias("base"))
    moves = (
        edges.join(nodes.select(F.col("node").alias("src"), F.col("id").alias("from")), "src")
        .join(nodes.select(F.col("node").alias("dst"), F.col("id").alias("to")), "dst")
        .select("from", "to", "weight", F.lit(0.0).alias("base"))
        .unionByName(stays)
        .groupBy("from", "to")
        .agg(F.sum("weight").alias("w"), F.sum("base").alias("base"))
        .checkpoint()
    )
    out_w = moves.groupBy("from").agg(F.sum("w").alias("w_out"))
    chance = F.coalesce(F.try_divide("w", "w_out"), F.lit(0.0))
    trans = moves.join(out_w, "from").select("from", "to", (chance * F.lit(damping)).alias("p"), "base").checkpoint()
    # A broadcast passes the rank vector through the driver at every step, so only graphs of
    # at most ``broadcast_max_nodes`` nodes get one, if asked for; it was slower on small graphs too.
    hint = F.broadcast if n <= broadcast_max_nodes else (lambda df: df.hint("shuffle_hash"))
    x = nodes.select("id", F.col("share").alias("x"))
    it = 0
    while it < max_iter:
        prev = x
        for _ in range(steps_per_checkpoint):
            flow = trans.join(hint(x.withColumnRenamed("id", "from")), "from")
            x = flow.groupBy(F.col("to").alias("id")).agg(F.sum(F.col("base") + F.col("p") * F.col("x")).alias("x"))
            it += 1
        x = x.checkpoint()
        moved = nodes.join(hint(x), "id").join(hint(prev.withColumnRenamed("x", "_old")), "id").groupBy("graph")
        delta = moved.agg(F.sum(F.abs(F.col("x") - F.col("_old"))).alias("d")).agg(F.max("d")).first()[0]
        if delta < tol:
            break
    else:
        raise RuntimeError(f"PageRank still moved by {delta} after {it} steps; raise max_iter or tol")
    ranked = nodes.join(hint(x), "id")
    total = ranked.groupBy("graph").agg(F.sum("x").alias("t"))
    return ranked.join(total, "graph").select("node", (F.col("x") / F.col("t")).alias("score"))
