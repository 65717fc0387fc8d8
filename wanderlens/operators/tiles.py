"""Distinct counts per web map tile, for all zoom levels at once."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wanderlens.operators.paths import with_previous

DEEPEST = 14
# The poles lie outside the square map.
MOST_LAT = 85.05


def tile_x(lon: Column, zoom: int) -> Column:
    """Column of the tile, from the west; the 180th meridian belongs to the first."""
    return F.pmod(F.floor(2**zoom * (lon + 180) / 360), F.lit(2**zoom)).cast("int")


def tile_y(lat: Column, zoom: int) -> Column:
    """Row of the tile, from the north."""
    phi = F.radians(lat)
    return F.floor(2**zoom * (1 - F.log(F.tan(phi) + 1 / F.cos(phi)) / math.pi) / 2).cast("int")


def _spread(v: Column) -> Column:
    """The low 16 bits of ``v``, each followed by a zero bit."""
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        v = v.bitwiseOR(F.shiftleft(v, shift)).bitwiseAND(F.lit(mask))
    return v


def tile_counts(points: DataFrame, distinct: dict[str, str], deepest: int = DEEPEST) -> DataFrame:
    """Per zoom level 0 to ``deepest`` and tile: the distinct values of some columns.

    ``distinct`` maps the name of each count to its column. Points without a
    place on the map are left out.

    The deepest tiles are numbered so that each coarser tile is a stretch of
    numbers. Going through one value's tiles in that order, a tile is new at
    just those levels where it differs from the tile before. Tiles are added up
    by the first such level, and only these sums are copied to all levels.
    """
    on_map = (F.abs("lat") <= MOST_LAT) & (F.abs("lon") <= 180)
    values = F.explode(F.array(*[F.struct(F.lit(n).alias("count"), F.col(c).cast("string").alias("value")) for n, c in distinct.items()]))
    placed = points.where(on_map).select(tile_x(F.col("lon"), deepest).alias("x"), tile_y(F.col("lat"), deepest).alias("y"), values.alias("v"))
    seen = placed.select("x", "y", "v.count", "v.value").where("value is not null").distinct()
    seen = seen.withColumn("tile", _spread(F.col("x")).bitwiseOR(F.shiftleft(_spread(F.col("y")), 1)))
    # Half the levels lie above a bucket and half below, so neither window grows beyond 4^(deepest / 2) rows.
    steps = with_previous(seen, ["count", "value"], ["tile"], F.shiftright("tile", deepest // 2 * 2), ["tile"])
    bits = F.length(F.bin(F.col("tile").bitwiseXOR(F.col("prev_tile"))))
    since = F.coalesce(deepest - F.floor((bits - 1) / 2), F.lit(0)).cast("int")
    sums = [F.sum(F.when(F.col("count") == n, 1).otherwise(0)).alias(n) for n in distinct]
    new = steps.groupBy("x", "y", since.alias("since")).agg(*sums)
    levels = new.withColumn("zoom", F.explode(F.sequence("since", F.lit(deepest))))
    up = f"{deepest} - zoom"
    return levels.groupBy("zoom", F.expr(f"shiftright(x, {up})").alias("x"), F.expr(f"shiftright(y, {up})").alias("y")).agg(
        *[F.sum(n).alias(n) for n in distinct]
    )
