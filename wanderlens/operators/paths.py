"""Session paths: consecutive legs and path lengths, safe for huge sessions.

A path is the ordered sequence of a group's points (a session, or a user's
session). A plain ``lag`` window partitioned by the group puts a whole group
in one task, so one session holding a large share of all rows would stall the
job. Instead each path is cut into buckets of the ordering key (an hour of
event time by default): legs inside a bucket come from a window partitioned
by (group, bucket), and the leg that enters each bucket comes from a small
per-bucket summary (first and last point) ordered by bucket. Work per task is
bounded by the rows of one bucket of one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wanderlens.functions.geo import haversine_km, valid_point

SEQ_BUCKET_ROWS = 1_000_000
# Rows off the path are only counted; they are spread over this many buckets per group.
OFF_PATH_BUCKETS = 1024


def time_order() -> tuple[list[str], Column, Column]:
    """Path order by (utc_time, seq) over rows with a time; bucket by hour."""
    keep = F.col("utc_time").isNotNull()
    return ["utc_time", "seq"], keep, hour_bucket("utc_time")


def hour_bucket(ts: str) -> Column:
    """Hours since 1970 of a zone-less time, computed without the session time zone."""
    return F.unix_date(F.to_date(F.col(ts))).cast("bigint") * F.lit(24) + F.hour(F.col(ts))


def input_order() -> tuple[list[str], Column | None, Column]:
    """Path order by seq alone (rows sharing seq are copies); bucket by seq range."""
    return ["seq"], None, F.floor(F.col("seq") / F.lit(SEQ_BUCKET_ROWS))


def is_path_point(keep: Column | None = None) -> Column:
    """Whether a row is on a path: a valid point, plus an optional extra condition."""
    cond = valid_point("lat", "lon")
    return cond if keep is None else cond & keep


def path_points(df: DataFrame, keep: Column | None = None) -> DataFrame:
    return df.where(is_path_point(keep))


def with_previous(
    points: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    values: Sequence[str],
) -> DataFrame:
    """Add ``prev_<v>`` for each column in ``values``: its value at the previous path point.

    ``points`` must already be restricted to path points. ``order`` columns
    define the path order within a group and must end in a unique tie-break
    (rows equal in every order column are identical copies). ``bucket`` is a
    monotone function of the order used to split large groups. The first
    point of a path gets nulls.
    """
    group, order, values = list(group), list(order), list(values)
    b = points.withColumn("_b", bucket)
    w = Window.partitionBy(*group, "_b").orderBy(*order)
    placed = b.withColumn("_first", F.row_number().over(w) == 1).withColumn("_last", F.lead(F.lit(True)).over(w).isNull())
    lagged = placed.select("*", *[F.lag(v).over(w).alias(f"prev_{v}") for v in values])
    columns = [*points.columns, *[f"prev_{v}" for v in values]]
    # The first point of a bucket follows the last one of the bucket before it, so a
    # window over these ends alone finds it. Both branches need the same columns and
    # therefore share one exchange: the input is computed once.
    path = Window.partitionBy(*group).orderBy(*order)
    ends = placed.where("_first or _last").select("*", *[F.lag(v).over(path).alias(f"prev_{v}") for v in values])
    return lagged.where("not _first").select(columns).unionByName(ends.where("_first").select(columns))


def path_legs(
    points: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    bucket: Column,
) -> DataFrame:
    """Each path point with ``leg_km``, the distance from the previous point (0 for the first)."""
    prev = with_previous(points, group, order, bucket, ["lat", "lon"])
    leg = F.coalesce(haversine_km("prev_lat", "prev_lon", "lat", "lon"), F.lit(0.0))
    return prev.withColumn("leg_km", leg).drop("prev_lat", "prev_lon")


def path_lengths(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    on_path: Column | None = None,
    span: str | None = None,
) -> DataFrame:
    """Per group: ``path_km`` (sum of legs), ``n_points`` on the path and ``n_rows`` in all.

    Rows that fail ``on_path`` are counted but are not on the path. With
    ``span``, the smallest and largest value of that column over all rows are
    added as ``first_value`` and ``last_value``. Legs inside a bucket are summed
    per (group, bucket), then the one leg entering each bucket is added from the
    bucket summary, so no step holds a whole group, and one scan gives it all.
    """
    return joined_pieces(path_pieces(rows, group, order, bucket, on_path, span), group)


def path_pieces(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    on_path: Column | None = None,
    span: str | None = None,
) -> DataFrame:
    """The paths of :func:`path_lengths` cut into one piece per group and bucket, which can be stored and joined later.

    A piece has its ``km``, its ``rows``, and its ``head`` and ``tail``: the
    first and last point with the columns of ``order`` in front. Pieces with
    ``on`` false only count rows that are off the path.
    """
    group, order = list(group), list(order)
    on = F.lit(True) if on_path is None else F.coalesce(on_path, F.lit(False))
    spread = F.pmod(F.hash(*order), F.lit(OFF_PATH_BUCKETS)).cast("bigint")
    cut = rows.withColumn("on", on).withColumn("bucket", F.when(F.col("on"), bucket).otherwise(spread))
    w = Window.partitionBy(*group, "on", "bucket").orderBy(*order)
    legs = haversine_km(F.lag("lat").over(w), F.lag("lon").over(w), F.col("lat"), F.col("lon"))
    point = F.when(F.col("on"), F.struct(*order, *[c for c in ("lat", "lon") if c not in order]))
    ends = [F.min(span).alias("low"), F.max(span).alias("high")] if span else []
    return (
        cut.withColumn("leg", F.when(F.col("on"), legs))
        .groupBy(*group, "on", "bucket")
        .agg(
            F.coalesce(F.sum("leg"), F.lit(0.0)).alias("km"),
            F.count(F.lit(1)).alias("rows"),
            F.min(point).alias("head"),
            F.max(point).alias("tail"),
            *ends,
        )
    )


def leg_between(tail: Column | str, head: Column | str) -> Column:
    """Distance from the end of one piece to the start of the next; null if either has no point."""
    tail, head = (F.col(c) if isinstance(c, str) else c for c in (tail, head))
    return haversine_km(tail["lat"], tail["lon"], head["lat"], head["lon"])


def joined_pieces(pieces: DataFrame, group: Sequence[str]) -> DataFrame:
    """Pieces laid end to end: the columns of :func:`path_lengths`."""
    # Pieces off the path come first and have no points, so no leg starts or ends there.
    along = Window.partitionBy(*group).orderBy("on", "bucket")
    entering = F.coalesce(leg_between(F.lag("tail").over(along), "head"), F.lit(0.0))
    totals = [F.min("low").alias("first_value"), F.max("high").alias("last_value")] if "low" in pieces.columns else []
    return (
        pieces.withColumn("enter", entering)
        .groupBy(*group)
        .agg(
            (F.sum("km") + F.sum("enter")).alias("path_km"),
            F.sum(F.when(F.col("on"), F.col("rows")).otherwise(0)).alias("n_points"),
            F.sum("rows").alias("n_rows"),
            *totals,
        )
    )
