"""Pairs of users who were near each other at about the same time.

A join on nearness in space and time, made an equi-join by cells:

1. A user's points of one minute in one cell form a pack, so a user with very
   many rows is compared with others pack by pack and hardly with themselves.
2. Cells are bands of latitude cut into columns at least ``CELL_KM`` wide, with
   fewer columns near the poles, times a stretch of hours. Each pack stays in
   its own cell on one side of the join; on the other side it is also copied to
   those cells its surroundings touch that come after its own. So every pair of
   packs within reach meets once, in the later of their two cells, across cell
   borders, midnight, the antimeridian and the poles.
3. Cells with many packs are split: one side is dealt over several parts, the
   other copied to each, so a crowded place is spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wanderlens.functions.geo import EARTH_RADIUS_KM, haversine_km, valid_point
from wanderlens.functions.temporal import ntz_epoch_seconds
from wanderlens.session import stored

NEAR_KM = 1.0
NEAR_MINUTES = 60
CELL_KM = 3.0
CROWDED_PACKS = 2000
CELL = ["band", "col", "slot"]


def _columns_in_band(band: str, height: float) -> str:
    """SQL: how many columns a band has, each at least as wide as the band is high, wherever in the band."""
    farthest = f"least(greatest(abs({band} * {height!r}D - 90), abs(({band} + 1) * {height!r}D - 90)), 90D)"
    return f"greatest(1, int(floor(360 * cos(radians({farthest})) / {height!r}D)))"


def _packs(checkins: DataFrame, height: float, stretch: int) -> DataFrame:
    """Points by user, cell and minute, with the box around each pack."""
    points = (
        checkins.where(F.col("utc_time").isNotNull() & valid_point())
        .select("user_id", "checkin_id", "utc_time", "lat", "lon")
        .withColumn("s", ntz_epoch_seconds("utc_time"))
        .withColumn("turn", F.expr("if(lon >= 180, lon - 360, lon)"))
        .withColumn("band", F.expr(f"int(floor((lat + 90) / {height!r}D))"))
        .withColumn("cols", F.expr(_columns_in_band("band", height)))
        .withColumn("col", F.expr("least(int(floor((turn + 180) * cols / 360)), cols - 1)"))
        .withColumn("slot", F.floor(F.col("s") / stretch))
    )
    point = F.struct("checkin_id", "utc_time", "s", "lat", "lon")
    box = [f(c).alias(f"{name}_{c}") for c in ("lat", "turn", "s") for f, name in ((F.min, "low"), (F.max, "high"))]
    return points.groupBy("user_id", *CELL, F.floor(F.col("s") / 60).alias("minute")).agg(F.collect_set(point).alias("points"), *box)


def _touched_cells(packs: DataFrame, near_km: float, near_s: int, height: float, stretch: int) -> DataFrame:
    """Packs, once for their own cell and every later one that holds a place and time within reach of their box."""
    reach = math.degrees(near_km / EARTH_RADIUS_KM) * (1 + 1e-9) + 1e-9
    top = math.ceil(180 / height)
    bands = f"sequence(greatest(int(floor((low_lat - {reach!r}D + 90) / {height!r}D)), 0), least(int(floor((high_lat + {reach!r}D + 90) / {height!r}D)), {top}))"
    sine = f"{math.sin(math.radians(reach))!r}D / cos(radians(greatest(abs(low_lat), abs(high_lat))))"
    around_pole = f"greatest(abs(low_lat), abs(high_lat)) + {reach!r}D >= 90"
    side = f"if({around_pole}, 360D, degrees(asin(least({sine}, 1D))) + 1e-9D)"
    slots = f"sequence(floor((low_s - {near_s}) / {stretch}), floor((high_s + {near_s}) / {stretch}))"
    return (
        packs.withColumn("own", F.struct(*CELL))
        .withColumn("side", F.expr(side))
        .withColumn("band", F.explode(F.expr(bands)))
        .withColumn("cols", F.expr(_columns_in_band("band", height)))
        .withColumn("from", F.expr("int(floor((low_turn - side + 180) * cols / 360))"))
        .withColumn("to", F.expr("int(floor((high_turn + side + 180) * cols / 360))"))
        .withColumn("col", F.explode(F.expr("sequence(from, least(to, from + cols - 1))")))
        .withColumn("col", F.expr("pmod(col, cols)"))
        .withColumn("slot", F.explode(F.expr(slots)))
        .where(F.struct(*CELL) >= F.col("own"))
        .select("user_id", *CELL, "points", (F.struct(*CELL) == F.col("own")).alias("at_home"))
    )


def user_encounters(
    checkins: DataFrame, near_km: float = NEAR_KM, near_minutes: int = NEAR_MINUTES, crowded: int = CROWDED_PACKS
) -> DataFrame:
    """One row per pair of users (user_a < user_b) with points at most ``near_km`` and ``near_minutes`` apart.

    ``n_encounters`` counts distinct pairs of check-in ids that meet;
    ``first_time`` and ``last_time`` span the times of the rows that do. Rows
    without a time or valid point take no part.
    """
    height = math.degrees(max(CELL_KM, near_km) / EARTH_RADIUS_KM)
    near_s = near_minutes * 60
    stretch = 3 * max(near_s, 60)
    packs = _packs(checkins, height, stretch)
    parts = packs.groupBy(*CELL).count().where(F.col("count") > crowded)
    # Stored, so that Spark knows how few they are and leaves the packs in place to look them up.
    parts = stored(parts.select(*CELL, F.ceil(F.col("count") / crowded).cast("int").alias("parts")), "crowded")
    cut = F.coalesce("parts", F.lit(1))
    home = packs.join(parts, CELL, "left").withColumn("part", F.pmod(F.hash("user_id", "minute"), cut))
    home = home.select(*CELL, "part", F.col("user_id").alias("home_user"), F.col("points").alias("home_points"))
    away = _touched_cells(packs, near_km, near_s, height, stretch).join(parts, CELL, "left")
    away = away.withColumn("part", F.explode(F.sequence(F.lit(0), cut - 1)))
    away = away.select(*CELL, "part", "at_home", F.col("user_id").alias("away_user"), F.col("points").alias("away_points"))
    ordered = F.col("home_user") < F.col("away_user")
    sides = {"user_a": ("home_user", "away_user"), "user_b": ("away_user", "home_user"), "points_a": ("home_points", "away_points"), "points_b": ("away_points", "home_points")}
    met = (
        home.join(away, [*CELL, "part"])
        # Packs of one cell meet both ways round.
        .where(ordered | (~F.col("at_home") & (F.col("home_user") > F.col("away_user"))))
        .select(*[F.when(ordered, F.col(one)).otherwise(F.col(other)).alias(side) for side, (one, other) in sides.items()])
        .select("user_a", "user_b", "points_b", F.explode("points_a").alias("a"))
        .select("user_a", "user_b", "a", F.explode("points_b").alias("b"))
        .where(F.abs(F.col("a.s") - F.col("b.s")) <= near_s)
        .where(haversine_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon")) <= near_km)
    )
    pairs = met.groupBy("user_a", "user_b", F.col("a.checkin_id").alias("id_a"), F.col("b.checkin_id").alias("id_b")).agg(
        F.min(F.least("a.utc_time", "b.utc_time")).alias("first_time"), F.max(F.greatest("a.utc_time", "b.utc_time")).alias("last_time")
    )
    return pairs.groupBy("user_a", "user_b").agg(
        F.count(F.lit(1)).alias("n_encounters"), F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")
    )
