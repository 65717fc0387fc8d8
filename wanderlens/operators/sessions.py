"""Session statistics: sizes, histogram, path lengths, durations, rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wanderlens.functions.temporal import ntz_epoch_seconds
from wanderlens.operators.paths import hour_bucket, input_order, is_path_point, path_legs, path_lengths, path_points, time_order
from wanderlens.operators.ranking import global_rank, top_k

MIN_CHECKINS = 4
MIN_DISTANCE_KM = 50.0
TOP_SESSIONS = 100


def checkins_per_session(checkins: DataFrame) -> DataFrame:
    """Rows per session id, every row counted."""
    return checkins.groupBy("session_id").agg(F.count(F.lit(1)).alias("n_checkins"))


def session_size_histogram(checkins: DataFrame) -> DataFrame:
    """Number of sessions per session size; sizes with no session have no row."""
    return (
        checkins_per_session(checkins)
        .groupBy("n_checkins")
        .agg(F.count(F.lit(1)).alias("n_sessions"))
    )


def _order(order: str):
    if order == "time":
        return time_order()
    if order == "input":
        return input_order()
    raise ValueError("order must be 'time' or 'input'")


def session_path_lengths(
    checkins: DataFrame, order: str = "time", group: tuple[str, ...] = ("session_id",), span: str | None = None
) -> DataFrame:
    """Per group, over the path in the given order: the columns of :func:`path_lengths`."""
    cols, keep, bucket = _order(order)
    rows = checkins.select(*group, "utc_time", "seq", "lat", "lon")
    return path_lengths(rows, list(group), cols, bucket, is_path_point(keep), span)


def session_legs(checkins: DataFrame, order: str = "time") -> DataFrame:
    """Each path point with ``leg_km`` from the previous point of its session's path."""
    cols, keep, bucket = _order(order)
    points = path_points(checkins.select("session_id", "checkin_id", "seq", "utc_time", "lat", "lon"), keep)
    return path_legs(points, ["session_id"], cols, bucket).select(
        "session_id", "checkin_id", "seq", "utc_time", "lat", "lon", "leg_km"
    )


def session_distances(checkins: DataFrame, order: str = "time", min_checkins: int = MIN_CHECKINS) -> DataFrame:
    """Sessions with at least ``min_checkins`` rows and their path length in km."""
    lengths = session_path_lengths(checkins, order).where(F.col("n_rows") >= min_checkins)
    return lengths.select("session_id", F.col("n_rows").alias("n_checkins"), F.col("path_km").alias("distance_km"))


def long_sessions(distances: DataFrame, min_km: float = MIN_DISTANCE_KM) -> DataFrame:
    return distances.where(F.col("distance_km") >= min_km)


def rank_sessions(distances: DataFrame, min_km: float = MIN_DISTANCE_KM) -> DataFrame:
    """Every session of at least ``min_km``, ranked by size, ties by session id."""
    ranked = global_rank(long_sessions(distances, min_km), [F.desc("n_checkins"), F.asc("session_id")])
    return ranked.select("rank", "session_id", "n_checkins", "distance_km")


def top_sessions(distances: DataFrame, k: int = TOP_SESSIONS, min_km: float = MIN_DISTANCE_KM) -> DataFrame:
    """The ``k`` largest sessions of at least ``min_km`` (a top-k, not a full sort)."""
    out = top_k(long_sessions(distances, min_km), [F.desc("n_checkins"), F.asc("session_id")], k)
    return out.select("rank", "session_id", "n_checkins", "distance_km")


def top_sessions_by_distance(distances: DataFrame, k: int = TOP_SESSIONS) -> DataFrame:
    out = top_k(distances, [F.desc("distance_km"), F.asc("session_id")], k)
    return out.select("rank", "session_id", "n_checkins", "distance_km")


def session_durations(checkins: DataFrame) -> DataFrame:
    """First and last time, duration, size, path points and path length per session."""
    paths = session_path_lengths(checkins, "time", span="utc_time")
    duration = ntz_epoch_seconds("last_value") - ntz_epoch_seconds("first_value")
    return paths.select(
        "session_id",
        F.col("first_value").alias("first_time"),
        F.col("last_value").alias("last_time"),
        duration.cast("bigint").alias("duration_s"),
        F.col("n_rows").alias("n_checkins"),
        "n_points",
        F.col("path_km").alias("distance_km"),
    )


def session_checkin_lists(checkins: DataFrame) -> DataFrame:
    """Each session's check-in ids and seqs, by utc_time (nulls last) then seq.

    The output holds a whole session per row by definition. The ordering work
    is split: rows are sorted within (session, hour of utc_time) chunks in
    parallel, and each session then concatenates its chunks in hour order,
    with the chunk of rows without a time last.
    """
    no_time = F.col("utc_time").isNull()
    chunk = F.when(no_time, F.lit(None)).otherwise(hour_bucket("utc_time"))
    item = F.struct(F.col("utc_time").alias("_t"), F.col("seq").alias("_seq"), F.col("checkin_id").alias("_id"))
    chunks = checkins.groupBy("session_id", chunk.alias("_c")).agg(F.array_sort(F.collect_list(item)).alias("_items"))
    piece = F.struct(F.col("_c").isNull().alias("_n"), F.col("_c").alias("_c"), F.col("_items").alias("_items"))
    lists = chunks.groupBy("session_id").agg(F.array_sort(F.collect_list(piece)).alias("_p"))
    items = F.flatten(F.transform("_p", lambda x: x["_items"]))
    return lists.select("session_id", items.alias("_items")).select(
        "session_id",
        F.size("_items").cast("bigint").alias("n_checkins"),
        F.transform("_items", lambda x: x["_id"]).alias("checkin_ids"),
        F.transform("_items", lambda x: x["_seq"]).alias("seqs"),
    )
