"""Column functions on hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wanderlens.functions import epoch_local_date, haversine_km, local_time, tokenize, weekday_name
from wanderlens.functions.temporal import epoch_local_hour, hour_start


@pytest.mark.parametrize(
    "a, b, km",
    [
        ((0.0, 0.0), (0.0, 1.0), 111.226343),
        ((0.0, 179.5), (0.0, -179.5), 111.226343),
        ((36.12, -86.67), (33.94, -118.40), 2887.259951),
        ((2.5, 0.0), (-2.5, 180.0), 20020.741663),
    ],
)
def test_haversine_pins_radius_and_antipodes(spark, a, b, km):
    df = spark.createDataFrame([(*a, *b)], "lat1 double, lon1 double, lat2 double, lon2 double")
    got = df.select(haversine_km("lat1", "lon1", "lat2", "lon2").alias("d")).first()["d"]
    assert got == pytest.approx(km, abs=1e-6)


def test_haversine_is_symmetric(spark):
    df = spark.createDataFrame([(10.0, 20.0, -33.3, 151.2)], "a double, b double, c double, d double")
    r = df.select(haversine_km("a", "b", "c", "d").alias("x"), haversine_km("c", "d", "a", "b").alias("y")).first()
    assert r["x"] == pytest.approx(r["y"], rel=1e-12)


def test_local_time_ignores_session_zone(spark):
    rows = [
        (dt.datetime(2012, 4, 3, 18, 0, 9), -240, dt.datetime(2012, 4, 3, 14, 0, 9)),
        (dt.datetime(2012, 12, 31, 23, 30), 330, dt.datetime(2013, 1, 1, 5, 0)),
        (dt.datetime(2024, 3, 10, 1, 30), 60, dt.datetime(2024, 3, 10, 2, 30)),
        (None, 60, None),
        (dt.datetime(2024, 3, 10, 1, 30), None, None),
    ]
    df = spark.createDataFrame(rows, "utc_time timestamp_ntz, tz_offset_min int, want timestamp_ntz")
    for r in df.select(local_time().alias("got"), "want").collect():
        assert r["got"] == r["want"]


def test_hour_start_in_a_daylight_saving_gap(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 5),)], "t timestamp_ntz")
    assert df.select(hour_start("t").alias("h")).first()["h"] == dt.datetime(2024, 3, 10, 2, 0)


@pytest.mark.parametrize(
    "epoch, offset, weekday, legacy",
    [(1704585600, 0, "Sunday", "Monday"), (1704585600, -300, "Saturday", "Sunday"), (0, 0, "Thursday", "Friday")],
)
def test_post_weekday_and_legacy_label(spark, epoch, offset, weekday, legacy):
    df = spark.createDataFrame([(epoch, offset)], "utc_epoch_s bigint, tz_offset_min int")
    day = epoch_local_date()
    r = df.select(weekday_name(day).alias("w"), weekday_name(day, 1).alias("l")).first()
    assert (r["w"], r["l"]) == (weekday, legacy)


def test_epoch_hour_uses_non_negative_remainder(spark):
    df = spark.createDataFrame([(-1, 0), (3600 * 5 + 10, -360)], "utc_epoch_s bigint, tz_offset_min int")
    assert [r[0] for r in df.select(epoch_local_hour()).collect()] == [23, 23]


@pytest.mark.parametrize(
    "text, tokens",
    [
        ("#Happy GOOD!!", ["happy", "good"]),
        ("good,bad", ["goodbad"]),
        ("don't  stop", ["dont", "stop"]),
        ("123 :)", []),
        ("café olé ok", ["cafol", "ok"]),
        (None, []),
        ("", []),
    ],
)
def test_tokenize(spark, text, tokens):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(tokenize("text").alias("t")).first()["t"] == tokens


def test_functions_compile_to_jvm_expressions(spark):
    df = spark.createDataFrame([("a b",)], "text string").select(tokenize().alias("t"), F.lit(1))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
