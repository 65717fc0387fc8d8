"""Spatial hotspots of check-ins, found without the city list.

Grid-density clustering: points fall in cells of ``cell_deg`` degrees; a
cell is dense when it holds at least ``min_rows`` check-ins; dense cells
that touch (8-neighbourhood, longitude wrapping) form one hotspot. The
number of dense cells is bounded by the grid, not by the number of check-ins. Each hotspot reports its size, activity and a centroid
computed from the mean unit vector of its points (correct across the
antimeridian).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wanderlens.functions.geo import valid_point
from wanderlens.operators.components import connected_components
from wanderlens.operators.nearest import cell_of
from wanderlens.operators.ranking import global_rank
from wanderlens.session import stored

DEFAULT_CELL_DEG = 0.1
DEFAULT_MIN_ROWS = 20


def _unit_vector(df: DataFrame) -> DataFrame:
    phi, lam = F.radians("lat"), F.radians("lon")
    return df.select(
        "*",
        (F.cos(phi) * F.cos(lam)).alias("_x"),
        (F.cos(phi) * F.sin(lam)).alias("_y"),
        F.sin(phi).alias("_z"),
    )


def dense_cells(checkins: DataFrame, cell_deg: float, min_rows: int) -> DataFrame:
    ci, cj = cell_of(F.col("lat"), F.col("lon"), cell_deg)
    points = checkins.where(valid_point()).select(ci.alias("ci"), cj.alias("cj"))
    return points.groupBy("ci", "cj").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_rows)


def connected_cells(cells: DataFrame, cell_deg: float) -> DataFrame:
    """(ci, cj, label): label is the least cell id of the cell's connected component."""
    nlon = round(360.0 / cell_deg)
    cid = F.col("ci").cast("bigint") * F.lit(nlon) + F.col("cj")
    nodes = stored(cells.select("ci", "cj", cid.alias("id")), "dense-cells")
    offsets = F.array(*[F.lit(v) for v in (-1, 0, 1)])
    nbr = (
        nodes.select("id", "ci", "cj", F.explode(offsets).alias("di"))
        .select("*", F.explode(offsets).alias("dj"))
        .where((F.col("di") != 0) | (F.col("dj") != 0))
        .select(
            "id",
            ((F.col("ci") + F.col("di")).cast("bigint") * F.lit(nlon) + F.pmod(F.col("cj") + F.col("dj"), F.lit(nlon))).alias(
                "nid"
            ),
        )
    )
    edges = nbr.join(nodes.select(F.col("id").alias("nid")), "nid").select("id", "nid")
    groups = connected_components(edges).withColumnRenamed("node", "id")
    return nodes.join(groups, "id", "left").select("ci", "cj", F.coalesce("component", "id").alias("label"))


def checkin_hotspots(
    checkins: DataFrame, cell_deg: float = DEFAULT_CELL_DEG, min_rows: int = DEFAULT_MIN_ROWS
) -> DataFrame:
    """One row per hotspot: id, cells, rows, users, centroid and bounding box of its cells."""
    cells = connected_cells(dense_cells(checkins, cell_deg, min_rows), cell_deg)
    ci, cj = cell_of(F.col("lat"), F.col("lon"), cell_deg)
    points = _unit_vector(checkins.where(valid_point()).select("user_id", "lat", "lon")).withColumn("ci", ci).withColumn(
        "cj", cj
    )
    members = points.join(cells, ["ci", "cj"])
    stats = members.groupBy("label").agg(
        F.count_distinct("ci", "cj").alias("n_cells"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("_x").alias("_x"),
        F.avg("_y").alias("_y"),
        F.avg("_z").alias("_z"),
        F.min("lat").alias("min_lat"),
        F.max("lat").alias("max_lat"),
    )
    ranked = global_rank(stats, [F.desc("n_rows"), F.asc("label")], "hotspot")
    return ranked.select(
        "hotspot",
        "n_cells",
        "n_rows",
        "n_users",
        F.degrees(F.atan2("_z", F.sqrt(F.col("_x") ** 2 + F.col("_y") ** 2))).alias("center_lat"),
        F.degrees(F.atan2("_y", F.col("_x"))).alias("center_lon"),
        "min_lat",
        "max_lat",
    )
