"""Check-in versions added in batches, runs along paths, map tiles, publishable counts and hashtags."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.helpers import data_dir
from wanderlens.functions.text import hashtags
from wanderlens.operators.history import add_received, stored_versions, versions
from wanderlens.operators.publishing import shared_counts
from wanderlens.operators.runs import numbered_runs
from wanderlens.operators.tiles import tile_counts
from wanderlens.plans import checkins as C
from wanderlens.sources.tables import read_checkins


def rows(df):
    return sorted(map(str, df.collect()))


def test_history_is_the_same_in_any_batches(spark, scratch_dir):
    checkins = read_checkins(spark, data_dir("odd"))
    want = rows(versions(checkins))
    cuts = checkins.select(F.unix_micros("received_at").alias("t")).approxQuantile("t", [0.0, 0.2, 0.25, 0.8, 1.0], 0.0)
    for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
        last = i == len(cuts) - 2
        batch = checkins.where((F.unix_micros("received_at") >= low) & ((F.unix_micros("received_at") < high) | F.lit(last)))
        add_received(batch, f"{scratch_dir}/history", i)
        if i == 2:
            add_received(batch, f"{scratch_dir}/history", i)
            add_received(batch, f"{scratch_dir}/history", 10)
    assert rows(stored_versions(spark, f"{scratch_dir}/history", checkins.schema)) == want


def test_content_that_returns_starts_a_version(spark):
    states = [("1", "Bar", 10, 1), ("1", "Bar", 20, 2), ("1", None, 30, 3), ("1", None, 40, 4), ("1", "Bar", 50, 6), ("1", "Zoo", 50, 5)]
    df = spark.createDataFrame(states, "checkin_id string, category string, received_at int, seq int")
    got = [tuple(r) for r in versions(df).orderBy("valid_from").collect()]
    assert got == [("1", "Bar", 1, 10, 30), ("1", None, 3, 30, 50), ("1", "Bar", 6, 50, None)]


def test_runs_are_numbered_over_buckets_and_copies_agree(spark):
    rng = random.Random(3)
    path = [(u, t, rng.random() < 0.3) for u in "ab" for t in range(200)]
    want, runs = {}, Counter()
    for u, t, starts in path:
        runs[u] += starts
        want[u, t] = runs[u] - 1
    # The copy of a row that starts a run does not start another one.
    df = spark.createDataFrame(path + [(u, t, False) for u, t, _ in path[::7]], "u string, t int, starts boolean")
    for width in (1, 13, 1000):
        got = numbered_runs(df, ["u"], ["t"], F.floor(F.col("t") / width), F.col("starts"), "run").collect()
        assert len(got) == df.count() and all(r["run"] == want[r["u"], r["t"]] for r in got)


def test_tiles_count_values_once_at_every_level(spark):
    rng = random.Random(4)
    points = [(f"u{rng.randrange(5)}", rng.uniform(-85, 85), rng.uniform(-180, 180)) for _ in range(300)]
    points += [("u1", 59.9 + rng.random() / 50, 10.7) for _ in range(100)] + [("u1", 0.0, 180.0), ("u1", 0.0, -180.0), ("u2", 0.0, 0.0)]
    df = spark.createDataFrame(points + [("x", 86.0, 0.0), ("x", None, 0.0), ("x", float("nan"), 0.0), (None, 0.0, 0.0)], "user string, lat double, lon double")
    got = {(r["zoom"], r["x"], r["y"]): r["n"] for r in tile_counts(df, {"n": "user"}).collect()}
    deepest = df.where("user is not null and abs(lat) <= 85.05").selectExpr(
        "user",
        "int(case when lon = 180 then 0 else floor(16384 * (lon + 180) / 360) end) as x",
        "int(floor(16384 * (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2)) as y",
    )
    tiles = {(z, r["x"] >> (14 - z), r["y"] >> (14 - z), r["user"]) for r in deepest.collect() for z in range(15)}
    assert got == Counter(t[:3] for t in tiles) and got[0, 0, 0] == 5


def test_small_groups_are_published_at_a_coarser_level(spark):
    cells = [("bar", "x", f"u{i}", 2) for i in range(3)] + [("zoo", "x", f"u{i}", 1) for i in range(2)] + [(None, "x", "u1", 1), (None, "x", "u7", 1)]
    cells += [("bar", "y", "u1", 5)]
    df = spark.createDataFrame(cells, "category string, city string, user_id string, n int")
    got = {tuple(r) for r in shared_counts(df, [["city", "category"], ["city"]], 3).collect()}
    assert got == {(1, "x", "bar", 6, 3), (2, "x", None, 4, 3)}


def test_withheld_and_published_checkins_add_up(spark):
    folder = data_dir("sf0.001")
    published = C.publishable_checkin_counts(spark, folder, least_users=3)
    assert published.where("n_users < 3").count() == 0
    total = read_checkins(spark, folder).select("checkin_id").distinct().count()
    assert 0 < C.withheld_checkins(spark, folder, published) == total - published.agg(F.sum("n_checkins")).first()[0]


def test_hashtags_of_made_up_posts(spark):
    posts = ["#Oslo and #CAFÉ_2 #2023 a#b ##c #d#e", "é#f (#g)! #_ #हिन्दी", "", None]
    found = [r[0] for r in spark.createDataFrame([(p,) for p in posts], "text string").select(hashtags("text")).collect()]
    assert found == [["oslo", "café_2", "c", "d"], ["g", "हिन्दी"], [], None]


def test_the_path_of_a_busy_user_is_spread_over_hours(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = C.user_trips(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    windows = re.findall(r"Window \[.*\], \[user_id#\d+, \w+#\d+L?\], \[.*?Exchange hashpartitioning\((.*?), \d+\)", plan, re.S)
    assert windows and all(len(keys.split(", ")) == 2 for keys in windows)
