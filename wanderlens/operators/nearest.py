"""Nearest-city assignment: a nearest-neighbour join by great-circle distance.

Spark has no nearest-neighbour join, and a cross join of check-ins with
cities grows with the product of the two tables. Instead every cell of the map
gets the cities that can be nearest to a point in it, and each check-in takes
the minimum over its cell's list.

For city lists of up to ``citytree.MOST_CITIES`` cities, the cells and lists
come from a tree built from the cities alone (:mod:`wanderlens.operators.citytree`):
lists are short everywhere, and check-ins are read once and never shuffled.

Longer lists are pruned as exactly with a latitude/longitude grid over the
cells that hold check-ins:

1. Each valid check-in falls in a grid cell of ``cell_deg`` degrees. The
   distinct occupied cells are few (at most 180/cell_deg x 360/cell_deg, a
   bound set by the grid, not by the data).
2. For each occupied cell with centre c and radius r (farthest corner), an
   upper bound U on the distance from c to its nearest city comes from one
   representative city per coarse cell (a table bounded by the coarse grid,
   broadcast) and one per fine cell in the 3x3 neighbourhood (an equi-join).
3. By the triangle inequality, the nearest city of any point in the cell, and
   every city tied with it, lies within U + r of c. The fine cells covering
   that spherical cap are generated per cell and equi-joined with the cities,
   and only cities inside the cap are kept as the cell's candidates.
4. Check-ins are joined to their cell's candidate list (broadcast when the
   measured number of candidates is small, a shuffle join otherwise) and take
   ``array_min`` of ``struct(distance, city_ord, ...)``: the nearest city,
   ties to the lowest ``city_ord``.

The check-in table is never shuffled when the candidate table is broadcast,
and the work per check-in is the number of candidates of its cell.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wanderlens.functions.geo import EARTH_RADIUS_KM, haversine_km, valid_point
from wanderlens.operators.citytree import MOST_CITIES, cell_keys, city_lists
from wanderlens.session import stored

DEFAULT_CELL_DEG = 1.0
DEFAULT_COARSE_DEG = 10.0
# Per-cell tables are broadcast when the grid has at most this many cells.
GRID_BROADCAST_MAX_CELLS = 300_000
# Candidate lists holding at most this many cities in total are broadcast.
BROADCAST_MAX_CANDIDATES = 2_000_000
# Relative and absolute slack that keeps the pruning exact despite rounding.
_REL_EPS = 1e-9
_ABS_EPS_KM = 1e-6

NO_CITIES_MESSAGE = "nearest-city assignment needs at least one city with a valid point"


def _grid(cell_deg: float) -> tuple[int, int]:
    nlat = round(180.0 / cell_deg)
    nlon = round(360.0 / cell_deg)
    if abs(nlat * cell_deg - 180.0) > 1e-9 or abs(nlon * cell_deg - 360.0) > 1e-9:
        raise ValueError("cell_deg must divide 180 degrees evenly")
    return nlat, nlon


def cell_of(lat: Column, lon: Column, cell_deg: float) -> tuple[Column, Column]:
    """Grid cell (row, column) of a point; latitude 90 joins the top row, longitude 180 wraps."""
    nlat, nlon = _grid(cell_deg)
    ci = F.least(F.floor((lat + F.lit(90.0)) / F.lit(cell_deg)).cast("int"), F.lit(nlat - 1))
    cj = F.pmod(F.floor((lon + F.lit(180.0)) / F.lit(cell_deg)).cast("int"), F.lit(nlon))
    return ci, cj


def _cell_geometry(cells: DataFrame, cell_deg: float) -> DataFrame:
    """Add the centre (clat, clon) and radius r_km (centre to farthest corner)."""
    s = cell_deg
    corners = cells.selectExpr(
        "ci",
        "cj",
        f"-90.0D + ci * {s!r}D AS lat_lo",
        f"least(-90.0D + (ci + 1) * {s!r}D, 90.0D) AS lat_hi",
        f"-180.0D + cj * {s!r}D AS lon_lo",
        f"-90.0D + ci * {s!r}D + {s / 2!r}D AS clat",
        f"-180.0D + cj * {s!r}D + {s / 2!r}D AS clon",
    )
    r = F.greatest(haversine_km("clat", "clon", "lat_lo", "lon_lo"), haversine_km("clat", "clon", "lat_hi", "lon_lo"))
    return corners.select("ci", "cj", "clat", "clon", r.alias("r_km"))


def _valid_cities(cities: DataFrame) -> DataFrame:
    return cities.where(valid_point("lat", "lon")).select("city_ord", "city", "country", "lat", "lon")


def _representatives(cities: DataFrame, cell_deg: float, prefix: str) -> DataFrame:
    """One city per grid cell (the lowest city_ord); rows bounded by the grid size."""
    ci, cj = cell_of(F.col("lat"), F.col("lon"), cell_deg)
    return (
        cities.groupBy(ci.alias(f"{prefix}i"), cj.alias(f"{prefix}j"))
        .agg(F.min_by(F.struct("lat", "lon"), "city_ord").alias("p"))
        .select(f"{prefix}i", f"{prefix}j", F.col("p.lat").alias("plat"), F.col("p.lon").alias("plon"))
    )


def city_candidates(
    cells: DataFrame,
    cities: DataFrame,
    cell_deg: float = DEFAULT_CELL_DEG,
    coarse_deg: float = DEFAULT_COARSE_DEG,
) -> DataFrame:
    """Per occupied cell (ci, cj), the cities that can be nearest to a point in it.

    Returns ``ci, cj, cands`` where ``cands`` is an array of
    ``struct(lat, lon, city_ord, city, country)``.
    """
    nlat, nlon = _grid(cell_deg)
    klat, klon = _grid(coarse_deg)
    if klat * klon > GRID_BROADCAST_MAX_CELLS:
        raise ValueError("coarse_deg is too fine: its representatives must stay small enough to broadcast")
    # Tables with at most one row per grid cell are broadcast when the grid is small.
    grid_hint = F.broadcast if nlat * nlon <= GRID_BROADCAST_MAX_CELLS else (lambda df: df)
    geo = _cell_geometry(cells, cell_deg)
    cities = _valid_cities(cities)

    coarse = _representatives(cities, coarse_deg, "k")
    bound_coarse = geo.crossJoin(F.broadcast(coarse.select("plat", "plon"))).select(
        "ci", "cj", haversine_km("clat", "clon", "plat", "plon").alias("d")
    )
    fine = _representatives(cities, cell_deg, "f")
    offsets = F.array(F.lit(-1), F.lit(0), F.lit(1))
    neighbours = (
        geo.select("ci", "cj", F.explode(offsets).alias("di"), "clat", "clon")
        .select("*", F.explode(offsets).alias("dj"))
        .select(
            "ci",
            "cj",
            "clat",
            "clon",
            (F.col("ci") + F.col("di")).alias("fi"),
            F.pmod(F.col("cj") + F.col("dj"), F.lit(nlon)).alias("fj"),
        )
        .where((F.col("fi") >= 0) & (F.col("fi") < nlat))
    )
    # Representatives hold at most one row per grid cell: a bound set by the grid.
    bound_fine = neighbours.join(grid_hint(fine), ["fi", "fj"]).select(
        "ci", "cj", haversine_km("clat", "clon", "plat", "plon").alias("d")
    )
    nearest_rep = bound_coarse.unionByName(bound_fine).groupBy("ci", "cj").agg(F.min("d").alias("m_km"))

    # Every candidate lies within rho = (m + r) + r of the centre.
    caps = grid_hint(geo).join(nearest_rep, ["ci", "cj"]).withColumn(
        "rho_km", (F.col("m_km") + F.lit(2.0) * F.col("r_km")) * F.lit(1 + _REL_EPS) + F.lit(_ABS_EPS_KM)
    )
    delta = F.col("rho_km") / F.lit(EARTH_RADIUS_KM)
    delta_deg = F.degrees(delta) + F.lit(1e-7)
    lat_lo = F.col("clat") - delta_deg
    lat_hi = F.col("clat") + delta_deg
    i0 = F.greatest(F.floor((lat_lo + F.lit(90.0)) / F.lit(cell_deg)), F.lit(0)).cast("int")
    i1 = F.least(F.floor((lat_hi + F.lit(90.0)) / F.lit(cell_deg)), F.lit(nlat - 1)).cast("int")
    # Longitude half-width of a cap that does not reach a pole.
    sin_ratio = F.sin(delta) / F.cos(F.radians(F.col("clat")))
    reaches_pole = (lat_hi >= 90.0) | (lat_lo <= -90.0) | (delta >= F.lit(math.pi / 2)) | (sin_ratio >= 1.0)
    half_width = F.degrees(F.asin(F.least(sin_ratio, F.lit(1.0)))) + F.lit(1e-7)
    j0 = F.floor((F.col("clon") - half_width + F.lit(180.0)) / F.lit(cell_deg)).cast("int")
    j1 = F.floor((F.col("clon") + half_width + F.lit(180.0)) / F.lit(cell_deg)).cast("int")
    full = reaches_pole | ((j1 - j0 + 1) >= nlon)
    covering = (
        caps.select(
            "ci",
            "cj",
            "clat",
            "clon",
            "rho_km",
            F.explode(F.sequence(i0, i1)).alias("fi"),
            F.when(full, F.lit(0)).otherwise(j0).alias("j0"),
            F.when(full, F.lit(nlon - 1)).otherwise(j1).alias("j1"),
        )
        .select("*", F.explode(F.sequence("j0", "j1")).alias("jj"))
        .select("ci", "cj", "clat", "clon", "rho_km", "fi", F.pmod(F.col("jj"), F.lit(nlon)).alias("fj"))
    )
    fi, fj = cell_of(F.col("lat"), F.col("lon"), cell_deg)
    keyed_cities = cities.select("*", fi.alias("fi"), fj.alias("fj"))
    return (
        covering.join(keyed_cities, ["fi", "fj"])
        .where(haversine_km("clat", "clon", "lat", "lon") <= F.col("rho_km"))
        .groupBy("ci", "cj")
        .agg(F.collect_list(F.struct("lat", "lon", "city_ord", "city", "country")).alias("cands"))
    )


def _lookup(candidates: DataFrame, max_broadcast: int) -> DataFrame:
    """Broadcast the candidate lists when their measured size is small.

    They are written once to the shared folder, so a table that grows within a
    session never meets the lists of an earlier query.
    """
    candidates = stored(candidates, "city-candidates")
    total = candidates.select(F.coalesce(F.sum(F.size("cands")), F.lit(0)).alias("n")).first()["n"]
    return F.broadcast(candidates) if total <= max_broadcast else candidates


def assign_nearest_city(
    points: DataFrame,
    cities: DataFrame,
    lat: str = "lat",
    lon: str = "lon",
    cell_deg: float = DEFAULT_CELL_DEG,
    coarse_deg: float = DEFAULT_COARSE_DEG,
    with_distance: bool = False,
    max_broadcast: int = BROADCAST_MAX_CANDIDATES,
    most_cities: int = MOST_CITIES,
) -> DataFrame:
    """Add ``city`` and ``country`` of the nearest city to every row of ``points``.

    Rows without a valid point get nulls. With ``with_distance`` the result
    also carries ``city_ord`` and ``distance_km``. Raises (when evaluated) if
    there is no city with a valid point. City lists longer than ``most_cities``
    use the grid.
    """
    ok = valid_point(lat, lon)
    tree = city_lists(_valid_cities(cities), most_cities)
    if tree is not None:
        keyed = points.withColumn("_key", F.explode(cell_keys(F.col(lat), F.col(lon), ok)))
        joined = keyed.join(F.broadcast(tree.withColumnRenamed("key", "_key")), "_key")
        return _with_nearest(joined, points.columns, lat, lon, with_distance)
    ci, cj = cell_of(F.col(lat), F.col(lon), cell_deg)
    keyed = points.withColumn("_ci", F.when(ok, ci)).withColumn("_cj", F.when(ok, cj))
    cells = keyed.where(F.col("_ci").isNotNull()).select(F.col("_ci").alias("ci"), F.col("_cj").alias("cj")).distinct()
    lookup = _lookup(city_candidates(cells, cities, cell_deg, coarse_deg), max_broadcast)
    lookup = lookup.withColumnRenamed("ci", "_ci").withColumnRenamed("cj", "_cj")
    joined = keyed.join(lookup, ["_ci", "_cj"], "left")
    missing = ok & F.col("cands").isNull()
    joined = joined.withColumn("cands", F.when(missing, F.raise_error(F.lit(NO_CITIES_MESSAGE))).otherwise(F.col("cands")))
    return _with_nearest(joined, points.columns, lat, lon, with_distance)


def _with_nearest(joined: DataFrame, columns: list[str], lat: str, lon: str, with_distance: bool) -> DataFrame:
    """Each row's ``columns`` with the nearest of its candidates ``cands``; ties go to the lowest ``city_ord``."""
    best = F.array_min(
        F.transform(
            F.col("cands"),
            lambda x: F.struct(
                haversine_km(F.col(lat), F.col(lon), x["lat"], x["lon"]).alias("d"),
                x["city_ord"].alias("city_ord"),
                x["city"].alias("city"),
                x["country"].alias("country"),
            ),
        )
    )
    # As a generated row it is computed once, however often its fields are used or filtered on.
    out = joined.select(*[F.col(c) for c in columns], F.explode(F.array(best)).alias("_best"))
    extra = [F.col("_best.city").alias("city"), F.col("_best.country").alias("country")]
    if with_distance:
        extra += [F.col("_best.city_ord").alias("city_ord"), F.col("_best.d").alias("distance_km")]
    return out.select(*[F.col(c) for c in columns], *extra)
