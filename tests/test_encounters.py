"""Users who met, on made-up points at the borders of cells, days and the map."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from wanderlens.functions.geo import haversine_km
from wanderlens.functions.temporal import ntz_epoch_seconds
from wanderlens.operators import encounters
from wanderlens.operators.encounters import user_encounters

SCHEMA = "user_id string, checkin_id string, utc_time timestamp_ntz, lat double, lon double"
KM = math.degrees(1 / 6372.8)
START = dt.datetime(2021, 12, 31, 23, 30)
CENTRES = [(90.0, 0.0), (-90.0, 10.0), (89.995, 77.0), (12.0, 180.0), (12.0, -180.0), (0.0, 0.0), (-33.2, 151.01), (60.0, -179.999)]


def made_up_rows(n, users):
    rng, rows = random.Random(3), []
    for i in range(n):
        lat, lon = rng.choice(CENTRES)
        lat = max(-90.0, min(90.0, lat + rng.uniform(-2, 2) * KM))
        lon = lon + rng.uniform(-2, 2) * KM / max(0.001, math.cos(math.radians(lat)))
        lon = (lon + 180) % 360 - 180 if abs(lon) > 180 else lon
        user = "hot" if i % 3 == 0 else f"u{rng.randrange(users)}"
        rows.append((user, str(rng.randrange(n // 2)), START + dt.timedelta(seconds=rng.randrange(3 * 3600)), lat, lon))
    return rows


def plain(df):
    """Every pair of rows, compared."""
    df = df.where("utc_time is not null and abs(lat) <= 90 and abs(lon) <= 180 and not isnan(lat)").withColumn("s", ntz_epoch_seconds("utc_time"))
    a, b = (df.select([F.col(c).alias(f"{c}_{side}") for c in df.columns]) for side in "ab")
    met = a.crossJoin(b).where("user_id_a < user_id_b and abs(s_a - s_b) <= 3600").where(haversine_km("lat_a", "lon_a", "lat_b", "lon_b") <= 1)
    return met.groupBy("user_id_a", "user_id_b").agg(
        F.count_distinct("checkin_id_a", "checkin_id_b"), F.min(F.least("utc_time_a", "utc_time_b")), F.max(F.greatest("utc_time_a", "utc_time_b"))
    )


@pytest.mark.parametrize("crowded", [3, 2000])
def test_encounters_equal_brute_force(spark, crowded):
    rows = made_up_rows(1500, 40)
    rows += [rows[7], ("u1", "n", None, 1.0, 1.0), ("u2", "n", START, None, 1.0), ("u3", "n", START, float("nan"), 1.0), (None, "n", *rows[5][2:])]
    df = spark.createDataFrame(rows, SCHEMA)
    want = sorted(map(tuple, plain(df).collect()))
    assert len(want) > 100
    assert sorted(map(tuple, user_encounters(df, crowded=crowded).collect())) == want


def test_limits_are_inclusive(spark):
    hour = dt.timedelta(hours=1)
    rows = [("a", "1", START, 10.0, 20.0), ("b", "2", START + hour, 10.0, 20.0), ("c", "3", START + hour + dt.timedelta(seconds=1), 10.0, 20.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert {(r["user_a"], r["user_b"]) for r in user_encounters(df).collect()} == {("a", "b"), ("b", "c")}
    two = spark.createDataFrame([("a", "1", START, 10.0, 20.0), ("b", "2", START, 10.0 + KM, 20.0)], SCHEMA)
    apart = two.agg(haversine_km(F.min("lat"), F.min("lon"), F.max("lat"), F.max("lon"))).first()[0]
    assert user_encounters(two, near_km=apart).count() == 1
    assert user_encounters(two, near_km=apart * (1 - 1e-12)).count() == 0
    assert user_encounters(two.limit(0)).count() == 0


def test_packs_are_copied_to_few_cells(spark, monkeypatch):
    copies, touched = [], encounters._touched_cells

    def counted(packs, *args):
        cells = touched(packs, *args)
        copies.append(cells.count() / packs.count())
        return cells

    monkeypatch.setattr(encounters, "_touched_cells", counted)
    rng = random.Random(5)
    rows = [(f"u{i}", str(i), START + dt.timedelta(seconds=rng.randrange(10**7)), rng.uniform(-60, 60), rng.uniform(-180, 180)) for i in range(3000)]
    assert user_encounters(spark.createDataFrame(rows, SCHEMA)).count() == 0
    assert len(copies) == 1 and copies[0] < 3.5
