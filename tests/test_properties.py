"""Properties: invariance to partitioning and session time zone, totals that must agree, tokenizer rule."""

import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import assert_same, data_dir, spark_rows
from wanderlens.functions.text import tokenize
from wanderlens.operators import sessions
from wanderlens.plans import checkins as C
from wanderlens.sources.tables import read_checkins


def test_histogram_sums_to_session_count(spark):
    folder = data_dir("sf0.01")
    total = C.session_size_histogram(spark, folder).agg(F.sum("n_sessions")).first()[0]
    assert total == C.count_sessions(spark, folder).first()["n"]


def test_session_results_do_not_depend_on_partitioning(spark):
    df = read_checkins(spark, data_dir("sf0.01"))
    cols, base = spark_rows(sessions.session_distances(df))
    _, shuffled = spark_rows(sessions.session_distances(df.repartition(13)))
    assert_same(base, shuffled, cols)
    cols, legs = spark_rows(sessions.session_legs(df))
    _, legs2 = spark_rows(sessions.session_legs(df.repartition(5, "seq")))
    assert_same(legs, legs2, cols)


def test_local_time_reports_do_not_depend_on_session_zone(spark):
    folder = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(spark_rows(C.checkin_weekday_hour(spark, folder))[1])
            results.append(spark_rows(C.checkins_per_country_month(spark, folder))[1])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert all(sorted(r) == sorted(results[0]) for r in results[0::2])
    assert all(sorted(r) == sorted(results[1]) for r in results[1::2])


def _tokens(text):
    """The tokenizer rule in plain Python: split on U+0020, keep ASCII letters, lowercase, drop empties."""
    if text is None:
        return []
    out = []
    for piece in text.split(" "):
        kept = "".join(ch for ch in piece if ch in string.ascii_letters).lower()
        if kept:
            out.append(kept)
    return out


_TEXT = st.text(alphabet=st.sampled_from(list("aZ ,.'!\n\t é😀9#\u00a0")), max_size=40)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), _TEXT), min_size=1, max_size=20))
def test_tokenize_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    got = {r["id"]: r["t"] for r in df.select("id", tokenize("text").alias("t")).collect()}
    assert got == {i: _tokens(t) for i, t in enumerate(texts)}
