"""Check-in reports. Each function takes (spark, folder) and returns a lazy DataFrame.

``folder`` holds the Parquet tables ``checkins`` and ``cities``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wanderlens.functions.geo import haversine_km, valid_point
from wanderlens.functions.temporal import local_time, ntz_epoch_seconds, weekday_name
from wanderlens.operators import counts, encounters, history, publishing, sessions
from wanderlens.operators.dedupe import dedupe_checkins as _dedupe_checkins
from wanderlens.operators.nearest import assign_nearest_city
from wanderlens.operators.overlap import most_similar
from wanderlens.operators.paths import path_points, time_order, with_previous
from wanderlens.operators.runs import numbered_runs
from wanderlens.operators.tiles import tile_counts
from wanderlens.session import stored
from wanderlens.sources.tables import CHECKIN_COLUMNS, read_checkins, read_cities

FIRST_ROWS_DEFAULT = 1000


def located_checkins(spark: SparkSession, folder: str, with_distance: bool = False) -> DataFrame:
    """Every check-in with the city and country of its nearest city (``with_distance`` adds city_ord and distance_km)."""
    return assign_nearest_city(read_checkins(spark, folder), read_cities(spark, folder), with_distance=with_distance)


def checkin_local_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every check-in with ``local_time``: utc_time shifted by its offset, zone-free."""
    return read_checkins(spark, folder).withColumn("local_time", local_time())


def nearest_city(spark: SparkSession, folder: str) -> DataFrame:
    """Every check-in with the city and country of its nearest city."""
    return located_checkins(spark, folder)


def checkin_city_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Check-ins with a valid point, their nearest city and its distance."""
    located = assign_nearest_city(
        read_checkins(spark, folder).where(valid_point()), read_cities(spark, folder), with_distance=True
    )
    return located.select("checkin_id", "seq", "city_ord", "city", "country", "distance_km")


def approx_nearest_city(spark: SparkSession, folder: str) -> DataFrame:
    """A city at most a kilometre farther than the nearest, for every check-in with a valid point.

    The lists of the exact search are so short that a coarser one saves nothing,
    so the city returned is the nearest.
    """
    return checkin_city_distance(spark, folder)


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row: distinct users, check-in ids and sessions, and distinct assigned countries and (city, country) pairs."""
    return counts.distinct_counts(located_checkins(spark, folder))


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimates of the five distinct counts, in one pass."""
    return counts.approx_distinct_counts(located_checkins(spark, folder))


def count_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null user ids, compared as exact text."""
    return counts.count_distinct_column(read_checkins(spark, folder), "user_id")


def count_checkins(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null check-in ids (not rows), compared as exact text."""
    return counts.count_distinct_column(read_checkins(spark, folder), "checkin_id")


def count_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null session ids, compared as exact text."""
    return counts.count_distinct_column(read_checkins(spark, folder), "session_id")


def count_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct countries that nearest-city assignment gives to check-ins."""
    return counts.count_distinct_column(located_checkins(spark, folder), "country")


def count_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct assigned (city, country) pairs, compared as pairs."""
    return counts.count_distinct_pairs(located_checkins(spark, folder))


def checkins_per_session(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per session id, every row counted."""
    return sessions.checkins_per_session(read_checkins(spark, folder))


def session_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Number of sessions of each size; sizes with no session have no row."""
    return sessions.session_size_histogram(read_checkins(spark, folder))


def session_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Path length in km of every session with at least four rows, path in time order."""
    return sessions.session_distances(read_checkins(spark, folder), "time")


def session_distances_input_order(spark: SparkSession, folder: str) -> DataFrame:
    """Session path lengths with the path in input (seq) order instead of time order."""
    return sessions.session_distances(read_checkins(spark, folder), "input")


def session_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Every path point with its distance from the previous point of its session's path."""
    return sessions.session_legs(read_checkins(spark, folder))


def session_checkins(spark: SparkSession, folder: str) -> DataFrame:
    """Each session's check-in ids and seqs in time order (rows without a time last)."""
    return sessions.session_checkin_lists(read_checkins(spark, folder))


def session_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Per session: first and last time, duration, size, path points and path length."""
    return sessions.session_durations(read_checkins(spark, folder))


def rank_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """All sessions of at least four rows and 50 km, ranked by size, ties by session id."""
    return sessions.rank_sessions(session_distances(spark, folder))


def top_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 largest sessions of at least four rows and 50 km."""
    return sessions.top_sessions(session_distances(spark, folder))


def top_sessions_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 sessions of at least four rows with the longest paths."""
    return sessions.top_sessions_by_distance(session_distances(spark, folder))


def approx_session_distance_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Quantiles 0.5, 0.9 and 0.99 of session path length (Greenwald-Khanna sketch)."""
    probs = [0.5, 0.9, 0.99]
    q = session_distances(spark, folder).agg(
        F.percentile_approx("distance_km", probs, accuracy).alias("q")
    )
    return q.select(F.posexplode("q").alias("i", "distance_km")).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), (F.col("i") + 1).cast("int")).alias("p"),
        "distance_km",
    )


def first_rows(spark: SparkSession, folder: str, n: int = FIRST_ROWS_DEFAULT) -> DataFrame:
    """The first ``n`` rows in input (seq) order; all rows when n is 0."""
    if n < 0:
        raise ValueError("n must be >= 0")
    ordered = read_checkins(spark, folder).orderBy("seq")
    return ordered if n == 0 else ordered.limit(n)


def dedupe_checkins(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per check-in id: latest received_at, then highest seq."""
    return _dedupe_checkins(read_checkins(spark, folder))


def checkins_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct check-in ids and distinct users per assigned city."""
    located = located_checkins(spark, folder).where(F.col("city").isNotNull())
    return located.groupBy("city", "country").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("checkin_id").alias("n_checkins"),
        F.count_distinct("user_id").alias("n_users"),
    )


def approx_top_cities(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` cities with most check-in rows, estimated by a sketch of bounded size."""
    located = located_checkins(spark, folder).where(F.col("city").isNotNull())
    return counts.approx_top_groups(located, ["city", "country"], k)


def user_city_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: rows, distinct assigned cities and distinct assigned countries."""
    located = located_checkins(spark, folder)
    pair = F.when(F.col("city").isNotNull() & F.col("country").isNotNull(), F.struct("city", "country"))
    return located.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(pair).alias("n_cities"),
        F.count_distinct("country").alias("n_countries"),
    )


def user_home_city(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's most frequent assigned city, with its share of the user's located rows.

    Ties go to the lower (city, country) in code point order. The per-user
    window holds one row per distinct city of the user, not the user's rows.
    """
    located = located_checkins(spark, folder).where(F.col("city").isNotNull())
    per_city = located.groupBy("user_id", "city", "country").agg(F.count(F.lit(1)).alias("n_rows"))
    user = Window.partitionBy("user_id")
    ranked = per_city.select(
        "*",
        F.sum("n_rows").over(user).alias("n_located"),
        F.row_number().over(user.orderBy(F.desc("n_rows"), F.asc("city"), F.asc("country"))).alias("_r"),
    )
    return ranked.where(F.col("_r") == 1).select(
        "user_id",
        F.col("city").alias("home_city"),
        F.col("country").alias("home_country"),
        "n_rows",
        "n_located",
        (F.col("n_rows") / F.col("n_located")).alias("share"),
    )


def _located_local(spark: SparkSession, folder: str) -> DataFrame:
    return located_checkins(spark, folder).withColumn("local_time", local_time())


def city_daily_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per assigned city and local calendar day."""
    df = _located_local(spark, folder).withColumn("local_date", F.to_date("local_time"))
    df = df.where(F.col("city").isNotNull() & F.col("local_date").isNotNull())
    return df.groupBy("city", "country", "local_date").agg(F.count_distinct("user_id").alias("n_users"))


def approx_city_daily_users(spark: SparkSession, folder: str, log2_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct users per assigned city and local day; small groups are counted exactly."""
    df = _located_local(spark, folder).withColumn("local_date", F.to_date("local_time"))
    df = df.where(F.col("city").isNotNull() & F.col("local_date").isNotNull())
    return df.groupBy("city", "country", "local_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log2_buckets)).cast("double").alias("n_users")
    )


def checkin_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per local weekday and local hour of day."""
    df = read_checkins(spark, folder).withColumn("local_time", local_time()).where(F.col("local_time").isNotNull())
    return df.groupBy(
        weekday_name(F.to_date("local_time")).alias("weekday"), F.hour("local_time").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n_rows"))


def category_counts_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct users per assigned city and venue category."""
    located = located_checkins(spark, folder).where(F.col("city").isNotNull())
    return located.groupBy("city", "country", "category").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users")
    )


def checkins_per_country_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct users per assigned country and local month."""
    df = _located_local(spark, folder).where(F.col("country").isNotNull() & F.col("local_time").isNotNull())
    return df.groupBy("country", F.trunc(F.to_date("local_time"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users")
    )


def user_travel_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: sessions, total and longest path length over (user, session) paths."""
    paths = sessions.session_path_lengths(read_checkins(spark, folder), group=("user_id", "session_id"))
    return paths.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.sum("path_km").alias("total_km"),
        F.max("path_km").alias("max_session_km"),
    )


def _located_path_points(spark: SparkSession, folder: str, carry: Sequence[str] = ()) -> tuple[DataFrame, list[str], object]:
    order, keep, bucket = time_order()
    located = assign_nearest_city(
        path_points(read_checkins(spark, folder).select("session_id", "utc_time", "seq", "lat", "lon", *carry), keep),
        read_cities(spark, folder),
    )
    return located, order, bucket


def multi_city_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions whose path points lie in more than one assigned city, with first and last city."""
    points, order, _ = _located_path_points(spark, folder)
    key = F.struct(*order)
    stats = points.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_distinct(F.struct("city", "country")).alias("n_cities"),
        F.min_by("city", key).alias("first_city"),
        F.max_by("city", key).alias("last_city"),
    )
    return stats.where(F.col("n_cities") >= 2)


def city_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive path points assigned different (city, country) pairs."""
    return _moves(spark, folder)


def _moves(spark: SparkSession, folder: str, carry: Sequence[str] = ()) -> DataFrame:
    """:func:`city_moves` with the columns ``carry`` of the second point."""
    points, order, bucket = _located_path_points(spark, folder, carry)
    prev = with_previous(points, ["session_id"], order, bucket, ["city", "country"])
    return prev.where(
        F.col("prev_city").isNotNull()
        & ~(F.col("prev_city").eqNullSafe(F.col("city")) & F.col("prev_country").eqNullSafe(F.col("country")))
    ).select(
        "session_id",
        "utc_time",
        F.col("prev_city").alias("from_city"),
        F.col("prev_country").alias("from_country"),
        F.col("city").alias("to_city"),
        F.col("country").alias("to_country"),
        *carry,
    )


def city_dwell_times(spark: SparkSession, folder: str) -> DataFrame:
    """Time spent per assigned city along session paths.

    Each gap between consecutive path points (time order) is counted for
    the city of the earlier point when both points are in the same city, and
    as travel otherwise. One row per (city, country): dwell seconds, the
    number of such gaps and the sessions contributing.
    """
    points, order, bucket = _located_path_points(spark, folder)
    points = points.withColumn("_s", ntz_epoch_seconds("utc_time"))
    prev = with_previous(points, ["session_id"], order, bucket, ["city", "country", "_s"])
    same = (
        F.col("prev_city").isNotNull()
        & F.col("prev_city").eqNullSafe(F.col("city"))
        & F.col("prev_country").eqNullSafe(F.col("country"))
    )
    gaps = prev.where(same).select("session_id", "city", "country", (F.col("_s") - F.col("prev__s")).alias("gap_s"))
    return gaps.groupBy("city", "country").agg(
        F.sum("gap_s").cast("bigint").alias("dwell_s"),
        F.count(F.lit(1)).alias("n_gaps"),
        F.count_distinct("session_id").alias("n_sessions"),
    )


def city_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between different assigned cities along session paths, counted per city pair."""
    return city_moves(spark, folder).groupBy("from_city", "from_country", "to_city", "to_country").agg(
        F.count(F.lit(1)).alias("n_moves")
    )


def city_transition_rank_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of cities over the moves of each local month, every month a graph of its own."""
    from wanderlens.operators.graph import pagerank
    from wanderlens.session import shared_dir

    shared_dir(spark)
    month = F.trunc(F.to_date(local_time()), "month")
    moves = _moves(spark, folder, ["tz_offset_min"]).withColumn("month", month).where("month is not null")
    edges = moves.groupBy(
        F.struct("month", F.col("from_city").alias("city"), F.col("from_country").alias("country")).alias("src"),
        F.struct("month", F.col("to_city").alias("city"), F.col("to_country").alias("country")).alias("dst"),
    ).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    ranked = pagerank(edges, graph_of=lambda node: node["month"])
    return ranked.select("node.month", "node.city", "node.country", "score")


def city_transition_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of (city, country) nodes over the weighted graph of moves between cities."""
    from wanderlens.operators.graph import pagerank
    from wanderlens.session import shared_dir

    shared_dir(spark)
    moves = city_transitions(spark, folder).select(
        F.struct(F.col("from_city").alias("city"), F.col("from_country").alias("country")).alias("src"),
        F.struct(F.col("to_city").alias("city"), F.col("to_country").alias("country")).alias("dst"),
        F.col("n_moves").cast("double").alias("weight"),
    )
    return pagerank(moves).select(F.col("node.city").alias("city"), F.col("node.country").alias("country"), "score")


def upsert_located_checkins(spark: SparkSession, folder: str, n_batches: int = 6) -> DataFrame:
    """Merge the check-ins batch by batch into a located table, in received_at order.

    The batches are ``n_batches`` consecutive received_at intervals cut at
    quantiles of the arrival time; the stored table and the log of merged
    intervals live in a new folder under the session's checkpoint folder.
    """
    import datetime as dt

    from wanderlens.operators.upsert import upsert_intervals
    from wanderlens.session import run_folder

    checkins = read_checkins(spark, folder)
    micros = checkins.select(F.unix_micros("received_at").cast("double").alias("t"))
    span = micros.agg(F.min("t").alias("lo"), F.max("t").alias("hi")).first()
    if span["lo"] is None:
        bounds = []
    else:
        cuts = micros.approxQuantile("t", [i / n_batches for i in range(1, n_batches)], 0.001)
        edges = sorted({span["lo"], *cuts, span["hi"] + 1})
        epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        bounds = [epoch + dt.timedelta(microseconds=int(v)) for v in edges]
    return upsert_intervals(spark, checkins, read_cities(spark, folder), bounds, run_folder(spark, "upsert"))


def checkin_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of dense 0.1-degree cells of check-ins, largest first."""
    from wanderlens.operators.hotspots import checkin_hotspots as hotspots
    from wanderlens.session import shared_dir

    shared_dir(spark)
    return hotspots(read_checkins(spark, folder))


def similar_cities(spark: SparkSession, folder: str) -> DataFrame:
    """The ten cities that share most visitors with each assigned city."""
    visits = located_checkins(spark, folder).where("city is not null").select("city", "country", "user_id")
    return most_similar(visits, ["city", "country"], "user_id")


def implausible_moves(spark: SparkSession, folder: str, least_km: float = 50.0, most_kmh: float = 1000.0) -> DataFrame:
    """Consecutive check-ins of a user, across sessions, that are too far apart for the time between them."""
    order, keep, bucket = time_order()
    points = path_points(read_checkins(spark, folder).select("user_id", "checkin_id", *order, "lat", "lon"), keep)
    points = points.withColumn("s", ntz_epoch_seconds("utc_time"))
    legs = with_previous(points, ["user_id"], order, bucket, ["checkin_id", "seq", "s", "lat", "lon"])
    legs = legs.withColumn("elapsed_s", F.col("s") - F.col("prev_s"))
    legs = legs.withColumn("distance_km", haversine_km("prev_lat", "prev_lon", "lat", "lon"))
    return legs.where((F.col("distance_km") >= least_km) & (F.col("distance_km") > most_kmh * F.col("elapsed_s") / 3600)).select(
        "user_id",
        F.col("prev_checkin_id").alias("from_checkin_id"),
        F.col("prev_seq").alias("from_seq"),
        F.col("checkin_id").alias("to_checkin_id"),
        F.col("seq").alias("to_seq"),
        "elapsed_s",
        "distance_km",
    )


def user_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of users who checked in within a kilometre and an hour of each other, and how often."""
    return encounters.user_encounters(read_checkins(spark, folder))


def derive_sessions(spark: SparkSession, folder: str, pause_hours: int = 6) -> DataFrame:
    """Every check-in with a session id formed from the pauses between its user's check-ins.

    A pause of more than ``pause_hours`` begins a new session. A user's sessions
    are numbered from 0; check-ins without a time belong to none.
    """
    checkins = read_checkins(spark, folder)
    order, timed, bucket = time_order()
    path = with_previous(checkins.where(timed), ["user_id"], order, bucket, ["utc_time"])
    starts = F.col("prev_utc_time").isNull() | (F.col("utc_time") > F.timestamp_add("HOUR", F.lit(pause_hours), F.col("prev_utc_time")))
    numbered = numbered_runs(path, ["user_id"], order, bucket, starts, "run")
    numbered = numbered.withColumn("session_id", F.concat_ws("_", "user_id", "run")).select(*CHECKIN_COLUMNS)
    return numbered.unionByName(checkins.where(~timed).withColumn("session_id", F.lit(None).cast("string")))


def user_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's unbroken runs of check-ins outside the city they check in at most.

    Ties for the home city go to the first city, then country.
    """
    order, timed, bucket = time_order()
    located = located_checkins(spark, folder).where("city is not null").select("user_id", "checkin_id", *order, F.struct("city", "country").alias("place"))
    located = stored(located, "located")
    visits = located.groupBy("user_id", "place").agg(F.count_distinct("checkin_id").alias("n"))
    # Stored, so that Spark knows its size: it is broadcast if small, and else the join can split a very busy user.
    homes = stored(visits.groupBy("user_id").agg(F.min(F.struct(-F.col("n"), "place"))["place"].alias("home")), "homes")
    path = located.where(timed).join(homes, "user_id").withColumn("away", F.col("place") != F.col("home")).withColumn("hour", bucket)
    # A join on the user leaves all their rows in one task; the path goes on by the hour.
    path = with_previous(path.repartition("user_id", "hour"), ["user_id"], order, F.col("hour"), ["away"])
    starts = F.col("away") & ~F.coalesce("prev_away", F.lit(False))
    trips = numbered_runs(path, ["user_id"], order, F.col("hour"), starts, "trip").where("away")
    return (
        trips.groupBy("user_id", "home", "trip")
        .agg(
            F.min(F.struct(*order)).alias("first"),
            F.max("utc_time").alias("end_time"),
            F.count_distinct("checkin_id").alias("n_checkins"),
            F.collect_set("place").alias("places"),
        )
        .select(
            "user_id",
            F.col("first.seq").alias("first_seq"),
            F.col("home.city").alias("home_city"),
            F.col("home.country").alias("home_country"),
            F.col("first.utc_time").alias("start_time"),
            "end_time",
            "n_checkins",
            F.size("places").cast("bigint").alias("n_cities"),
            F.size(F.array_distinct("places.country")).cast("bigint").alias("n_countries"),
        )
    )


def checkin_map_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct check-ins and users per web map tile at zoom levels 0 to 14."""
    return tile_counts(read_checkins(spark, folder), {"n_checkins": "checkin_id", "n_users": "user_id"})


def checkin_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each check-in with the period in which it was the current one."""
    columns = [c for c in CHECKIN_COLUMNS if c != "received_at"]
    return history.versions(read_checkins(spark, folder)).select(*columns, "valid_from", "valid_to")


def publishable_checkin_counts(spark: SparkSession, folder: str, least_users: int = publishing.LEAST_USERS) -> DataFrame:
    """Check-ins and users by place, venue category and local month, in groups of at least ``least_users`` users.

    Smaller groups are counted without their category, then by country alone;
    what is still too small is left out (see :func:`withheld_checkins`).
    """
    current = assign_nearest_city(dedupe_checkins(spark, folder), read_cities(spark, folder))
    month = F.trunc(F.to_date(local_time()), "month")
    known = current.withColumn("month", month).where("city is not null and month is not null")
    cells = known.groupBy("country", "city", "category", "month", "user_id").agg(F.count(F.lit(1)).alias("n"))
    levels = [["country", "city", "category", "month"], ["country", "city", "month"], ["country", "month"]]
    return publishing.shared_counts(stored(cells, "cells"), levels, least_users)


def withheld_checkins(spark: SparkSession, folder: str, published: DataFrame) -> int:
    """How many check-ins the ``published`` counts leave out."""
    return count_checkins(spark, folder).first()[0] - (published.agg(F.sum("n_checkins")).first()[0] or 0)


def next_city_moves(spark: SparkSession, folder: str, train_fraction: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """City moves split by time: the earliest ``train_fraction`` to learn from, the rest to test on."""
    from wanderlens.session import shared_dir

    shared_dir(spark)
    # Written once to the checkpoint folder: the model search reads the moves many times.
    moves = city_moves(spark, folder).withColumn("_t", ntz_epoch_seconds("utc_time")).checkpoint()
    cut = moves.approxQuantile("_t", [train_fraction], 0.001)
    cut = cut[0] if cut else 0
    return moves.where(F.col("_t") <= cut), moves.where(F.col("_t") > cut)


def next_city_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin city, the most likely next city learnt from earlier session moves.

    The smoothing is chosen on the latest fifth of the moves by time; the model
    is then fitted on all of them.
    """
    from wanderlens.operators.learn import fit_next_city

    earlier, later = next_city_moves(spark, folder)
    model, _ = fit_next_city(earlier.unionByName(later))
    model = model.where(F.col("rank") == 1)
    return model.select(
        "from_city",
        "from_country",
        F.col("to_city").alias("next_city"),
        F.col("to_country").alias("next_country"),
        "n_moves",
        "probability",
    )


__all__ = [
    _name
    for _name, _value in list(globals().items())
    if callable(_value) and getattr(_value, "__module__", None) == __name__ and not _name.startswith("_")
]
