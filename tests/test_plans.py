"""Physical plans: built-in expressions only, pushed-down filters, pruned columns, top-k, no Cartesian products."""

import pytest

from tests.helpers import data_dir
from wanderlens.plans import checkins as C
from wanderlens.plans import loading as L
from wanderlens.plans import posts as P


def _plan(df) -> str:
    """The formatted physical plan, as ``DataFrame.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


REPORTS = [
    (C, "nearest_city"),
    (C, "distinct_counts"),
    (C, "session_distances"),
    (C, "session_legs"),
    (C, "rank_sessions"),
    (C, "city_transitions"),
    (C, "checkin_weekday_hour"),
    (L, "load_checkins"),
    (L, "load_posts"),
    (P, "city_weekday_sentiment"),
    (P, "post_lexicon_matches"),
    (P, "top_unmatched_tokens"),
]


@pytest.mark.parametrize("module, name", REPORTS)
def test_no_python_udfs_and_no_cartesian_products(spark, module, name):
    plan = _plan(getattr(module, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "PythonUDF"):
        assert bad not in plan, (name, bad)


def test_post_filter_reaches_the_scan(spark):
    plan = _plan(P.us_city_english_posts(spark, data_dir("sf0.001")))
    for f in ("EqualTo(country_code,US)", "EqualTo(place_type,city)", "EqualTo(lang,en)"):
        assert f in plan


def test_counts_read_only_their_column(spark):
    plan = _plan(C.count_users(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<user_id:string>" in plan


def test_top_sessions_is_a_top_k_not_a_full_sort(spark):
    plan = _plan(C.top_sessions(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_sentiment_scores_without_a_second_post_shuffle(spark):
    plan = _plan(P.city_weekday_sentiment(spark, data_dir("sf0.001")))
    hashed = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    # One exchange by post_id, one for the final (city, weekday) totals, one for the lexicon.
    assert len(hashed) == 3, plan


def test_moves_between_cities_locate_checkins_once(spark):
    moves = C.city_moves(spark, data_dir("sf0.01"))
    moves.collect()
    plan = moves._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet [session_id") == 1 and "ReusedExchange" in plan


@pytest.mark.parametrize("name", ["post_score", "post_polarity", "city_weekday_sentiment", "hourly_sentiment"])
def test_scoring_shuffles_no_texts(spark, name):
    plan = _plan(getattr(P, name)(spark, data_dir("sf0.01")))
    shuffles = [part for part in plan.split("\n\n") if ") Exchange" in part.split("\n")[0]]
    assert shuffles and not any("text#" in part for part in shuffles)
