"""Operators on hand-made tables: sessions, nearest city, sentiment, ranking."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from wanderlens.operators import counts, sentiment, sessions
from wanderlens.operators.nearest import NO_CITIES_MESSAGE, assign_nearest_city
from wanderlens.operators.paths import path_legs, path_lengths
from wanderlens.functions.geo import haversine_km
from wanderlens.operators.ranking import global_rank, top_k

CHECKIN_SCHEMA = (
    "checkin_id string, user_id string, session_id string, utc_time timestamp_ntz, tz_offset_min int, "
    "lat double, lon double, category string, subcategory string, received_at timestamp, seq bigint"
)
T0 = dt.datetime(2021, 5, 1, 10, 0, 0)
RECEIVED = dt.datetime(2021, 5, 2, tzinfo=dt.timezone.utc)


def _checkins(spark, rows):
    """rows: (session, [lon...] in input order, [time offsets in minutes] or None)."""
    out, seq = [], 0
    for session, lons, minutes in rows:
        for i, lon in enumerate(lons):
            t = T0 + dt.timedelta(minutes=(minutes[i] if minutes else i))
            out.append((f"c{seq}", "u1", session, t, 0, 0.0, float(lon), "Cafe", "", RECEIVED, seq))
            seq += 1
    return spark.createDataFrame(out, CHECKIN_SCHEMA)


def _session_cases(spark):
    return _checkins(
        spark,
        [
            ("a", [0, 0.25, 0.5, 0.75], None),
            ("b", [0, 1, 2], None),
            ("c", [0, 0, 0, 0, 0], None),
            ("d", [0, 1, 0, 1], [0, 2, 1, 3]),
            ("e", [0, 0.25, 0.25, 0.25, 0.5], None),
        ],
    )


def test_session_distances_and_ranking(spark):
    df = _session_cases(spark)
    dist = {r["session_id"]: r["distance_km"] for r in sessions.session_distances(df).collect()}
    assert set(dist) == {"a", "c", "d", "e"}
    assert dist["a"] == pytest.approx(83.419757, abs=1e-6)
    assert dist["c"] == 0
    assert dist["d"] == pytest.approx(111.226343, abs=1e-6)
    assert dist["e"] == pytest.approx(55.613171, abs=1e-6)
    inp = {r["session_id"]: r["distance_km"] for r in sessions.session_distances(df, "input").collect()}
    assert inp["d"] == pytest.approx(333.679028, abs=1e-6)
    ranked = sessions.rank_sessions(sessions.session_distances(df)).orderBy("rank").collect()
    assert [r["session_id"] for r in ranked] == ["e", "a", "d"]
    top = sessions.top_sessions(sessions.session_distances(df), k=2).orderBy("rank").collect()
    assert [(r["rank"], r["session_id"]) for r in top] == [(1, "e"), (2, "a")]
    hist = {r["n_checkins"]: r["n_sessions"] for r in sessions.session_size_histogram(df).collect()}
    assert hist == {3: 1, 4: 2, 5: 2}


def test_bucketed_path_equals_plain_lag_on_a_long_session(spark):
    rng = np.random.default_rng(3)
    n = 3000
    minutes = rng.permutation(n * 7)[:n].tolist()  # spread over many hour buckets, shuffled
    lons = rng.uniform(-10, 10, n).round(5).tolist()
    df = _checkins(spark, [("hot", lons, minutes)])
    order = sorted(range(n), key=lambda i: (minutes[i], i))
    want = sum(
        np.float64(0) + _hav(0.0, lons[a], 0.0, lons[b]) for a, b in zip(order, order[1:])
    )
    got = sessions.session_distances(df).first()["distance_km"]
    assert got == pytest.approx(want, rel=1e-9)
    legs = sessions.session_legs(df)
    assert legs.count() == n
    assert legs.agg(F.sum("leg_km")).first()[0] == pytest.approx(want, rel=1e-9)


def _half_chord(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    return np.sin(np.radians(lat2 - lat1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lon2 - lon1) / 2) ** 2


def _hav(lat1, lon1, lat2, lon2, r=6372.8):
    a = min(max(_half_chord(lat1, lon1, lat2, lon2), 0.0), 1.0)
    return 2 * r * np.arctan2(np.sqrt(a), np.sqrt(1 - a))


def test_path_functions_accept_other_groups(spark):
    df = _session_cases(spark).select("user_id", "session_id", "utc_time", "seq", "lat", "lon")
    hours = F.lit(0)
    per_user = path_lengths(df, ["user_id"], ["utc_time", "seq"], hours).first()
    assert per_user["n_points"] == 21
    assert path_legs(df, ["user_id"], ["utc_time", "seq"], hours).count() == 21


def test_session_distances_scan_the_table_once(spark, scratch_dir):
    _session_cases(spark).write.mode("overwrite").parquet(scratch_dir)
    plan = sessions.session_distances(spark.read.parquet(scratch_dir))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_rows_off_the_path_count_for_the_session_only(spark):
    rows = [("s", T0, 0.0, 0.0, 1), ("s", None, 0.0, 50.0, 2), ("s", T0, None, None, 3), ("s", T0, 0.0, 1.0, 4), ("t", None, 1.0, 1.0, 5)]
    df = spark.createDataFrame(rows, "session_id string, utc_time timestamp_ntz, lat double, lon double, seq bigint")
    got = {r["session_id"]: (r["n_rows"], r["n_points"], r["path_km"]) for r in sessions.session_path_lengths(df).collect()}
    assert got == {"s": (4, 2, pytest.approx(_hav(0, 0, 0, 1))), "t": (1, 0, 0.0)}


CITY_SCHEMA = "city_ord bigint, city string, lat double, lon double, country_code string, country string"


@pytest.mark.parametrize("most_cities", [0, 1000])
def test_nearest_city_ties_go_to_lowest_city_ord_and_invalid_points_get_null(spark, most_cities):
    cities = spark.createDataFrame(
        [(5, "B", 10.0, 10.0, "XB", "Bland"), (2, "A", 10.0, 10.0, "XA", "Aland"), (9, "Far", -60.0, 170.0, "XF", "F")],
        CITY_SCHEMA,
    )
    pts = spark.createDataFrame(
        [(1, 10.1, 10.1), (2, None, 1.0), (3, float("nan"), 0.0), (4, 95.0, 0.0), (5, -61.0, -179.9), (6, 0.0, 0.0)],
        "id int, lat double, lon double",
    )
    got = {r["id"]: (r["city"], r["country"]) for r in assign_nearest_city(pts, cities, most_cities=most_cities).collect()}
    assert got[1] == ("A", "Aland")
    assert got[2] == got[3] == got[4] == (None, None)
    assert got[5] == ("Far", "F")
    assert got[6] == ("A", "Aland")


@pytest.mark.parametrize("most_cities", [0, 1000])
def test_nearest_city_equals_brute_force_near_poles_and_antimeridian(spark, most_cities):
    rng = np.random.default_rng(11)
    c = np.column_stack([rng.uniform(-89.9, 89.9, 300), rng.uniform(-180, 180, 300)])
    p = np.vstack(
        [
            np.column_stack([rng.uniform(80, 90, 400), rng.uniform(-180, 180, 400)]),
            np.column_stack([rng.uniform(-90, -80, 400), rng.uniform(-180, 180, 400)]),
            np.column_stack([rng.uniform(-60, 60, 400), rng.uniform(178, 180, 400)]),
            np.column_stack([rng.uniform(-60, 60, 400), rng.uniform(-180, -178, 400)]),
        ]
    )
    cities = spark.createDataFrame(
        [(i, f"c{i}", float(a), float(b), "X", "Y") for i, (a, b) in enumerate(c)], CITY_SCHEMA
    )
    pts = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(p)], "id int, lat double, lon double")
    got = {r["id"]: r["city_ord"] for r in assign_nearest_city(pts, cities, with_distance=True, most_cities=most_cities).collect()}
    for i, (a, b) in enumerate(p):
        d = [_hav(a, b, x, y) for x, y in c]
        best = min(range(len(c)), key=lambda k: (d[k], k))
        assert got[i] == best, i


def test_nearest_city_without_cities_fails(spark):
    cities = spark.createDataFrame([], CITY_SCHEMA)
    pts = spark.createDataFrame([(1, 1.0, 1.0)], "id int, lat double, lon double")
    with pytest.raises(Exception, match="at least one city"):
        assign_nearest_city(pts, cities).collect()
    assert "city" in NO_CITIES_MESSAGE


@pytest.mark.parametrize("most_cities", [0, 1000])
def test_nearest_city_sees_files_added_to_the_table_within_a_session(spark, scratch_dir, most_cities):
    cities = spark.createDataFrame([(0, "a", 0.0, 0.0, "X", "Y"), (1, "b", 50.0, 100.0, "X", "Y")], CITY_SCHEMA)
    for lat, lon, city in ((1.0, 1.0, "a"), (49.0, 101.0, "b")):
        spark.createDataFrame([(lat, lon)], "lat double, lon double").write.mode("append").parquet(scratch_dir)
        located = assign_nearest_city(spark.read.parquet(scratch_dir), cities, most_cities=most_cities)
        assert located.where(F.col("lat") == lat).first()["city"] == city
    assert located.count() == 2


def test_distinct_pairs_are_not_concatenated(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("ab", "c"), (None, None)], "city string, country string")
    assert counts.count_distinct_pairs(df).first()["n"] == 2


def test_global_rank_is_dense_and_ordered_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 13).alias("g")).repartition(7)
    ranked = global_rank(df, [F.desc("g"), F.asc("k")]).collect()
    got = sorted((r["rank"], r["g"], r["k"]) for r in ranked)
    want = sorted(((r["g"], r["k"]) for r in df.collect()), key=lambda x: (-x[0], x[1]))
    assert [(g, k) for _, g, k in got] == want
    assert [r for r, _, _ in got] == list(range(1, 5001))
    assert [r["rank"] for r in top_k(df, [F.asc("k")], 3).orderBy("rank").collect()] == [1, 2, 3]


def test_ranks_of_many_rows_with_other_columns_are_complete(spark, scratch_dir):
    rows = spark.range(200_000).select(
        F.concat(F.lit("s"), "id").alias("session_id"), (F.col("id") % 40).alias("n"), F.rand(3).alias("distance_km")
    )
    global_rank(rows, [F.desc("n"), F.asc("session_id")]).write.parquet(f"{scratch_dir}/ranked")
    ranks = spark.read.parquet(f"{scratch_dir}/ranked").agg(F.count("rank"), F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(ranks) == (200_000, 200_000, 1, 200_000)


def test_distance_of_a_missing_point_is_null(spark):
    points = spark.createDataFrame([(1.0, 2.0, None, 3.0), (1.0, 2.0, float("nan"), 3.0), (1.0, 2.0, 1.0, 2.0)], "a double, b double, c double, d double")
    for args in (("a", "b", "c", "d"), tuple(map(F.col, "abcd"))):
        assert [r[0] for r in points.select(haversine_km(*args)).collect()] == [None, None, 0.0]


WORDS = "list string, line_no bigint, word string"


def test_sentiment_cases(spark):
    # Made-up word lists for the test.
    wl = spark.createDataFrame(
        [
            ("positive", 1, "good"),
            ("positive", 2, "happy"),
            ("positive", 3, "envious"),
            ("positive", 4, "well-made"),
            ("positive", 5, "Great"),
            ("positive", 6, "  "),
            ("negative", 1, "bad"),
            ("negative", 2, "envious"),
            ("negative", 3, ""),
        ],
        WORDS,
    )
    lex = {r["word"]: r["polarity"] for r in sentiment.build_lexicon(wl).collect()}
    assert lex == {"good": 1, "happy": 1, "envious": -1, "well-made": 1, "Great": 1, "bad": -1}
    texts = [
        ("#Happy GOOD!!", 2, 1),
        ("good good bad", 1, 1),
        ("good bad", 0, 0),
        ("good,bad", 0, 0),
        ("not good", 1, 1),
        ("envious", -1, -1),
        ("well-made great", 0, 0),
        ("123 :)", 0, 0),
        (None, 0, 0),
    ]
    posts = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(texts)], "post_id bigint, text string")
    got = {r["post_id"]: (r["score"], r["polarity"]) for r in sentiment.score_posts(posts, sentiment.build_lexicon(wl)).collect()}
    assert got == {i: (s, p) for i, (_, s, p) in enumerate(texts)}


def test_city_weekday_sentiment_counts_repeats_and_sorts_by_text(spark):
    wl = spark.createDataFrame([("positive", 1, "good"), ("negative", 1, "bad")], WORDS)
    cols = "post_id bigint, utc_epoch_s bigint, country_code string, place_type string, city string, lang string, tz_offset_min int, text string"
    # Made-up posts: 1704585600 is a Sunday (UTC); 1704067200 a Monday.
    posts = spark.createDataFrame(
        [
            (1, 1704585600, "US", "city", "Orange", "en", 0, "good"),
            (1, 1704585600, "US", "city", "Orange", "en", 0, "good"),
            (2, 1704067200, "US", "city", "Orange Beach", "en", 0, "bad"),
            (3, 1704067200, "us", "city", "Orange", "en", 0, "good"),
            (4, 1704067200, "US", "city", "Orange", "en", None, "good"),
        ],
        cols,
    )
    got = {(r["city"], r["weekday"]): r["polarity_sum"] for r in sentiment.city_weekday_sentiment(posts, sentiment.build_lexicon(wl)).collect()}
    assert got == {("Orange", "Sunday"): 2, ("Orange Beach", "Monday"): -1}
    keys = sorted(f"{c} {w}" for c, w in got)
    assert keys == ["Orange Beach Monday", "Orange Sunday"]


def test_nearest_city_shuffle_path_equals_broadcast_path(spark):
    from tests.helpers import data_dir
    from wanderlens.sources.tables import read_checkins, read_cities

    folder = data_dir("sf0.01")
    pts, cities = read_checkins(spark, folder), read_cities(spark, folder)
    cols = ["seq", "city", "country", "city_ord", "distance_km"]
    small = sorted(map(tuple, assign_nearest_city(pts, cities, with_distance=True).select(*cols).collect()), key=repr)
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        large = assign_nearest_city(pts, cities, with_distance=True, max_broadcast=0, most_cities=0).select(*cols)
        plan = large._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        got = sorted(map(tuple, large.collect()), key=repr)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert got == small
