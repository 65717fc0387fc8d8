"""Set overlap, distinctive words and many graphs at once, against plain versions."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.helpers import data_dir
from wanderlens.operators.graph import pagerank
from wanderlens.operators.keywords import distinctive_tokens
from wanderlens.operators.overlap import most_similar
from wanderlens.plans import checkins as C


def test_similar_sets_equal_brute_force_with_ties(spark):
    rng = random.Random(5)
    # "all" is in every set; many sets have equal members, so ties are common.
    rows = [(f"c{i % 40}", "x" if i % 80 < 40 else "y", f"u{rng.randrange(30)}") for i in range(700)]
    rows += [(c, k, "all") for c, k in {(c, k) for c, k, _ in rows}] + [("alone", "x", "nobody else"), ("c1", "x", None)]
    sets = {}
    for c, k, u in rows:
        if u is not None:
            sets.setdefault((c, k), set()).add(u)
    want = set()
    for one, mine in sets.items():
        others = [(-len(mine & theirs) / len(mine | theirs), other, len(mine & theirs)) for other, theirs in sets.items() if other != one and mine & theirs]
        want |= {(*one, rank, *other, n, -s) for rank, (s, other, n) in enumerate(sorted(others)[:10], 1)}
    df = spark.createDataFrame(rows, "city string, country string, user_id string")
    for many in (7, 500):
        assert {tuple(r) for r in most_similar(df, ["city", "country"], "user_id", many=many).collect()} == want


def test_distinctive_words_of_a_hand_worked_table(spark):
    texts = [("A", ["sea", "sea", "sun"])] * 3 + [("A", ["sun"])] + [("B", ["sun", "hill"])] * 4 + [("B", [])] * 2
    rows = distinctive_tokens(spark.createDataFrame(texts, "place string, tokens array<string>"), "place").collect()
    got = {(r["place"], r["rank"]): (r["token"], r["n_texts"], round(r["score"], 6)) for r in rows}

    def score(a, b, c, d):
        n = a + b + c + d
        cells = [(a, a + b, a + c), (b, a + b, b + d), (c, c + d, a + c), (d, c + d, b + d)]
        return round(2 * sum(o * np.log(o * n / (r * k)) for o, r, k in cells if o), 6)

    assert got == {("A", 1): ("sea", 3, score(3, 0, 1, 6)), ("A", 2): ("sun", 4, score(4, 4, 0, 2)), ("B", 1): ("hill", 4, score(4, 0, 2, 4))}


def test_each_month_equals_its_own_dense_solution(spark):
    folder = data_dir("sf0.001")
    months = {}
    for r in C.city_transition_rank_by_month(spark, folder).collect():
        months.setdefault(r["month"], {})[r["city"], r["country"]] = r["score"]
    moves = C._moves(spark, folder, ["tz_offset_min"]).where("tz_offset_min is not null")
    moves = moves.withColumn("month", F.expr("trunc(to_date(timestampadd(minute, tz_offset_min, utc_time)), 'month')")).collect()
    edges = Counter((m["month"], (m["from_city"], m["from_country"]), (m["to_city"], m["to_country"])) for m in moves)
    assert set(months) == {month for month, _, _ in edges} and len(months) > 5
    for month, scores in months.items():
        own = {(a, b): n for (m, a, b), n in edges.items() if m == month}
        nodes = sorted({node for pair in own for node in pair})
        flow = np.zeros((len(nodes), len(nodes)))
        for (a, b), n in own.items():
            flow[nodes.index(b), nodes.index(a)] = n
        out = flow.sum(axis=0)
        flow = np.where(out > 0, 0.85 * flow / np.where(out > 0, out, 1) + 0.15 / len(nodes), 1 / len(nodes))
        values, vectors = np.linalg.eig(flow)
        want = np.real(vectors[:, np.argmax(np.real(values))])
        assert set(scores) == set(nodes)
        assert np.abs(want / want.sum() - [scores[n] for n in nodes]).max() < 1e-7


def test_one_graph_is_ranked_as_before(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0), ("b", "c", 3.0)], "src string, dst string, weight double")
    scores = {r["node"]: r["score"] for r in pagerank(edges).collect()}
    assert abs(sum(scores.values()) - 1) < 1e-12 and scores["c"] > scores["b"] > scores["a"]


def test_ranks_do_not_pass_through_the_driver(spark, monkeypatch):
    edges = spark.createDataFrame([(i, (i * 7 + 1) % 50, 1.0) for i in range(40)], "src long, dst long, weight double")
    plans, checkpoint = [], type(edges).checkpoint

    def noted(df, *args):
        done = checkpoint(df, *args)
        if "x" in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return done

    monkeypatch.setattr(type(edges), "checkpoint", noted)
    assert abs(sum(r["score"] for r in pagerank(edges).collect()) - 1) < 1e-12
    assert plans and not any("Broadcast" in plan for plan in plans)
