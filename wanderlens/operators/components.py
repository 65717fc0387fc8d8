"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wanderlens.session import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One contraction step over edges (node, near) with node > near.

    Every node links neighbours to the smallest id it sees: the larger ones in
    a large star, itself and the smaller ones in a small star.
    """
    if large:
        edges = edges.unionByName(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
    least = edges.groupBy("node").agg(F.min("near").alias("least"))
    joined = edges.join(least, "node")
    if large:
        lowest = F.least("node", "least")
        moved = joined.where("near > node").select(F.col("near").alias("node"), lowest.alias("near"))
    else:
        moved = joined.where("near > least").select(F.col("near").alias("node"), F.col("least").alias("near"))
        moved = moved.unionByName(least.select("node", F.col("least").alias("near")))
    return moved.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge, as (node, component).

    ``edges`` holds two bigint columns, in either order; rows with a null and
    loops link nothing. ``component`` is the smallest node id of the component.
    Alternating large and small stars need a number of steps that grows with
    the logarithm of the node count, whatever the shape of the components, and
    no node's neighbours are ever gathered in one row.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    links = edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct()
    links, before = stored(links, "links"), None
    while True:
        links = stored(_star(_star(links, large=True), large=False), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "near").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("near").alias("node")).distinct()
    return links.select("node", F.col("near").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
