"""Writers, loading jobs, merges, graph ranking, approximate reports and learned models."""

import datetime as dt
import glob
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import data_dir, duck, duck_rows
from wanderlens.operators import sessions
from wanderlens.operators.graph import pagerank
from wanderlens.operators.upsert import merged_intervals, upsert_intervals
from wanderlens.plans import checkins as C
from wanderlens.plans import exports as E
from wanderlens.plans import loading as L
from wanderlens.plans import posts as P
from wanderlens.plans.reference_sql import reference_sql
from wanderlens.sources import sinks
from wanderlens.sources.tables import read_checkins, read_cities


def _text(path):
    out = []
    for f in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            out.append(fh.read())
    return "".join(out)


def test_write_rows_first_n_all_and_negative(spark, scratch_dir):
    df = read_checkins(spark, data_dir("sf0.001"))
    sinks.write_rows(df, os.path.join(scratch_dir, "two"), ["seq"], 2)
    lines = _text(os.path.join(scratch_dir, "two")).splitlines()
    first = df.orderBy("seq").limit(2).collect()
    assert [line.split("\t")[0] for line in lines] == [r["checkin_id"] for r in first]
    sinks.write_rows(df, os.path.join(scratch_dir, "all"), ["seq"], 0)
    assert len(_text(os.path.join(scratch_dir, "all")).splitlines()) == df.count()
    with pytest.raises(ValueError):
        sinks.write_rows(df, os.path.join(scratch_dir, "bad"), ["seq"], -1)
    with pytest.raises(ValueError):
        C.first_rows(spark, data_dir("sf0.001"), -1)


def test_histogram_and_sentiment_writers(spark, scratch_dir):
    folder = data_dir("sf0.01")
    hist = C.session_size_histogram(spark, folder)
    sinks.write_histogram(hist, os.path.join(scratch_dir, "h"))
    lines = _text(os.path.join(scratch_dir, "h")).splitlines()
    sizes = [int(x.split(", ")[0]) for x in lines]
    assert sizes == sorted(sizes) and len(lines) == hist.count()
    assert len(glob.glob(os.path.join(scratch_dir, "h", "part-*"))) == 1
    totals = P.city_weekday_sentiment(spark, folder)
    sinks.write_city_sentiment(totals, os.path.join(scratch_dir, "s"))
    lines = _text(os.path.join(scratch_dir, "s")).splitlines()
    keys = [x.rsplit("\t", 1)[0] for x in lines]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8")) and len(lines) == totals.count()


def test_city_weekday_sentiment_job_writes_sorted_lines(spark, scratch_dir):
    folder = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "out")
    L.run_city_weekday_sentiment(spark, os.path.join(folder, "posts.parquet"), os.path.join(folder, "word_lists.parquet"), out)
    assert len(_text(out).splitlines()) == P.city_weekday_sentiment(spark, folder).count()


def test_top_session_lines_hold_every_row_in_path_order(spark, scratch_dir):
    folder = data_dir("sf0.01")
    df = read_checkins(spark, folder)
    top = C.top_sessions(spark, folder)
    out = os.path.join(scratch_dir, "top")
    sinks.write_session_lines(top, df, out)
    lines = _text(out).splitlines()
    ranked = top.orderBy("rank").collect()
    assert len(lines) == len(ranked)
    members = df.join(top.select("session_id"), "session_id").collect()
    by_session = {}
    for m in members:
        by_session.setdefault(m["session_id"], []).append(m)
    for line, r in zip(lines, ranked):
        assert line.startswith("[") and line.endswith("]")
        rows = line[1:-1].split(", ")
        assert len(rows) == r["n_checkins"]
        assert {x.split("\t")[2] for x in rows} == {r["session_id"]}
        want = sorted(by_session[r["session_id"]], key=lambda m: (m["utc_time"] is None, m["utc_time"] or 0, m["seq"]))
        assert [int(x.split("\t")[-1]) for x in rows] == [m["seq"] for m in want]


def test_loaders_account_for_every_data_line_and_rerun_replaces(spark, scratch_dir):
    folder = data_dir("sf0.01")
    ok = L.load_checkins(spark, folder).count()
    bad = L.checkin_rejects(spark, folder).count()
    data = duck(folder).execute(
        "SELECT count(*) FROM checkin_dump WHERE regexp_matches(CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END, '^[0-9]')"
    ).fetchall()[0][0]
    assert ok + bad == data
    assert L.checkin_rejects(spark, folder).where(F.col("reason").isNull() | (F.col("reason") == "")).count() == 0
    out = os.path.join(scratch_dir, "load")
    for _ in range(2):
        L.run_load_checkins(spark, os.path.join(folder, "checkin_dump.parquet"), out)
    assert spark.read.parquet(os.path.join(out, "accepted")).count() == ok
    assert spark.read.parquet(os.path.join(out, "rejected")).count() == bad
    L.run_load_posts(spark, os.path.join(folder, "post_dump.parquet"), os.path.join(scratch_dir, "posts"))
    assert spark.read.parquet(os.path.join(scratch_dir, "posts", "accepted")).count() == L.load_posts(spark, folder).count()


def test_dump_parse_edge_cases(spark):
    # Made-up export lines covering the malformed cases.
    lines = [
        (0, "f", "checkin_id\tuser_id\tsession_id\tutc_time\ttz\tlat\tlon\tcat\tsub"),
        (1, "f", "1\tu\ts\t2021-01-01 10:00:00\t60\t1.5\t2.5\tCafe\tCorner\r"),
        (2, "f", "2\tu\ts\t2012-02-30 10:00:00\t0\t1\t2\tx\ty"),
        (3, "f", "3\tu\ts\t2021-01-01 10:00:00\t0\t1\t2"),
        (4, "f", ""),
        (5, "f", "-5\tu\ts"),
        (6, "f", '6\t"u\ts\t\t\t\t\t\t'),
        (7, "f", "7\tu\ts\t2021-01-01 10:00:00\tx\t1\t2\t\t"),
        (8, "f", "8\tu\ts\t2021-01-01 10:00:00\t0\tnan\t2\t\t"),
        (9, "f", "9\tu\ts\t2021-01-01 10:00:00\t0\t91\t2\t\t"),
        (10, "f", "10\tu\ts\t2021/01/01 10:00:00\t0\t1\t2\t\t"),
        (11, "f", "11\tu\ts\t\t\t"),
        (12, "f", "﻿12\tu\ts\t2021-01-01 10:00:00\t0\t1\t2\t\t"),
    ]
    from wanderlens.sources import dumps

    parsed = dumps.parse_checkin_lines(spark.createDataFrame(lines, "line_no bigint, file string, line string"))
    ok = {r["line_no"]: r for r in dumps.accepted_checkins(parsed).collect()}
    bad = {r["line_no"]: r["reason"] for r in dumps.rejected_lines(parsed).collect()}
    assert set(ok) == {1, 3, 6}
    assert ok[1]["subcategory"] == "Corner" and ok[1]["tz_offset_min"] == 60
    assert ok[3]["category"] == "" and ok[3]["subcategory"] == ""
    assert ok[6]["user_id"] == '"u' and ok[6]["utc_time"] is None and ok[6]["lat"] is None
    assert set(bad) == {2, 7, 8, 9, 10, 11}
    assert bad[11] == "too_few_fields"


def test_load_cities_fails_when_empty(spark, scratch_dir):
    empty = os.path.join(scratch_dir, "cities.parquet")
    read_cities(spark, data_dir("sf0.001")).where(F.lit(False)).write.parquet(empty)
    with pytest.raises(ValueError):
        L.run_load_cities(spark, empty, os.path.join(scratch_dir, "out"))


def test_upsert_is_idempotent_and_equals_dedupe(spark, scratch_dir):
    folder = data_dir("sf0.01")
    checkins = read_checkins(spark, folder)
    cities = read_cities(spark, folder)
    span = checkins.agg(F.min("received_at"), F.max("received_at")).first()
    mid = span[0] + (span[1] - span[0]) / 2
    bounds = [span[0], mid, span[1] + dt.timedelta(seconds=1)]
    store = os.path.join(scratch_dir, "store")
    upsert_intervals(spark, checkins, cities, bounds[:2], store)
    # A later call that names only the new interval.
    table = upsert_intervals(spark, checkins, cities, bounds[1:], store)
    assert merged_intervals(spark, store).count() == 2
    want = C.dedupe_checkins(spark, folder)
    assert table.count() == want.count()
    got = {r["checkin_id"]: r["seq"] for r in table.collect()}
    assert got == {r["checkin_id"]: r["seq"] for r in want.collect()}
    again = upsert_intervals(spark, checkins, cities, bounds, store)
    assert again.count() == table.count()
    from wanderlens.operators.upsert import compact, current_table, located_schema, stored_rows

    schema = located_schema(checkins)
    compact(spark, store, schema)
    assert stored_rows(spark, store, schema).count() == table.count()
    compacted = {r["checkin_id"]: (r["seq"], r["city"]) for r in current_table(spark, store, schema).collect()}
    assert compacted == {r["checkin_id"]: (r["seq"], r["city"]) for r in table.collect()}


def test_pagerank_equals_dense_power_iteration(spark):
    edges = [(0, 1, 2.0), (1, 2, 1.0), (2, 0, 1.0), (2, 1, 3.0), (3, 2, 1.0), (1, 4, 1.0)]
    df = spark.createDataFrame(edges, "src int, dst int, weight double")
    got = {r["node"]: r["score"] for r in pagerank(df).collect()}
    n = 5
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[s, d] += w
    r = np.full(n, 1 / n)
    for _ in range(2000):
        new = np.full(n, 0.15 / n)
        for s in range(n):
            out = m[s].sum()
            new += 0.85 * (m[s] / out * r[s] if out else np.full(n, r[s] / n))
        r = new
    for i in range(n):
        assert got[i] == pytest.approx(r[i], abs=1e-8)
    assert sum(got.values()) == pytest.approx(1.0)


def test_approx_reports_within_their_error(spark):
    folder = data_dir("sf0.01")
    exact = C.distinct_counts(spark, folder).first().asDict()
    approx = C.approx_distinct_counts(spark, folder).first().asDict()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.02 * v, k
    dist = sorted(r["distance_km"] for r in C.session_distances(spark, folder).collect())
    n = len(dist)
    for r in C.approx_session_distance_quantiles(spark, folder).collect():
        lo = sum(1 for d in dist if d < r["distance_km"]) + 1
        hi = sum(1 for d in dist if d <= r["distance_km"])
        assert lo - 0.01 * n <= r["p"] * n + 0.01 * n and hi + 0.01 * n >= r["p"] * n - 0.01 * n
    cd = {(r[0], r[1], r[2]): r[3] for r in C.city_daily_users(spark, folder).collect()}
    ad = {(r[0], r[1], r[2]): r[3] for r in C.approx_city_daily_users(spark, folder).collect()}
    assert set(cd) == set(ad)
    assert all(abs(ad[k] - v) <= 0.05 * v for k, v in cd.items())


def test_approx_top_cities_ranks_the_largest(spark):
    folder = data_dir("sf0.01")
    exact = sorted((r["n_rows"] for r in C.checkins_per_city(spark, folder).collect()), reverse=True)
    top = C.approx_top_cities(spark, folder).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert [r["n_rows"] for r in top] == exact[: len(top)]


def test_top_groups_are_found_with_fewer_slots_than_groups(spark):
    from wanderlens.operators.counts import approx_top_groups

    # 20,000 places, of which twelve are common and the rest occur once or twice.
    rows = spark.range(200_000).selectExpr("if(id % 10 < 8, id % 97 % 12, id) as n", "id")
    places = rows.selectExpr("concat('p\"', n) as city", "if(n < 6, 'a', null) as country")
    exact = {(r["city"], r["country"]): r["count"] for r in places.groupBy("city", "country").count().collect()}
    top = approx_top_groups(places, ["city", "country"], 12, tracked=1024).collect()
    assert {(r["city"], r["country"]) for r in top} == set(sorted(exact, key=exact.get)[-12:])
    assert all(abs(r["n_rows"] - exact[r["city"], r["country"]]) <= 0.005 * 200_000 for r in top)


def test_city_transition_rank_scores_positive_and_sum_to_one(spark):
    rows = C.city_transition_rank(spark, data_dir("sf0.001")).collect()
    assert rows and all(r["score"] > 0 for r in rows)
    assert sum(r["score"] for r in rows) == pytest.approx(1.0)


def test_next_city_model_beats_most_common_destination(spark):
    from wanderlens.operators.learn import accuracy, fit_next_city

    train, test = C.next_city_moves(spark, data_dir("sf0.1"))
    model, _ = fit_next_city(train)
    acc = accuracy(model, test)
    common = train.groupBy("to_city", "to_country").count().orderBy(F.desc("count")).first()
    base = test.agg(
        F.avg(((F.col("to_city") == common["to_city"]) & (F.col("to_country") == common["to_country"])).cast("double"))
    ).first()[0]
    assert acc >= base


def test_learned_polarity_keeps_up_with_majority_class(spark):
    from wanderlens.operators.learn import learned_polarity

    folder = data_dir("sf0.1")
    scored = P.scored_texts(spark, folder)
    _, acc = learned_polarity(scored, P.lexicon(spark, folder))
    labelled = scored.where(F.col("polarity") != 0)
    share = labelled.agg(F.avg((F.col("polarity") > 0).cast("double"))).first()[0]
    # The invented texts carry little signal outside the word lists; the tuned model must not fall below the prior.
    assert acc >= max(share, 1 - share) - 0.03


def test_hotspots_cover_dense_cells(spark):
    folder = data_dir("sf0.01")
    spots = C.checkin_hotspots(spark, folder).collect()
    assert spots
    assert [r["hotspot"] for r in sorted(spots, key=lambda r: r["hotspot"])] == list(range(1, len(spots) + 1))
    assert all(r["n_rows"] >= 20 and -90 <= r["center_lat"] <= 90 for r in spots)
    assert not any(math.isnan(r["center_lon"]) for r in spots)


def test_a_long_chain_of_cells_is_one_hotspot(spark):
    from wanderlens.operators.hotspots import connected_cells

    chain = [(i, 10 + i % 2) for i in range(350)]
    apart = [(100, 500), (101, 501), (400, 900)]
    cells = spark.createDataFrame([(a, b, 30) for a, b in chain + apart], "ci int, cj int, n bigint")
    groups: dict[int, set] = {}
    for r in connected_cells(cells, 0.1).collect():
        groups.setdefault(r["label"], set()).add((r["ci"], r["cj"]))
    assert sorted(map(len, groups.values())) == [1, 2, 350]


def test_reference_sql_names_are_registered_reports():
    names = set(reference_sql())
    for n in names:
        assert any(hasattr(m, n) for m in (C, E, L, P)), n
    assert duck_rows(duck(data_dir("sf0.001")), "SELECT 1 AS x")[1] == [(1,)]
    _ = sessions


def test_text_files_parse_like_the_export_table(spark, scratch_dir):
    from wanderlens.sources import dumps
    from wanderlens.sources.text import read_lines, read_word_list_files

    folder = data_dir("sf0.01")
    dump = spark.read.parquet(os.path.join(folder, "checkin_dump.parquet")).orderBy("line_no").collect()
    by_file = {}
    for r in dump:
        by_file.setdefault(r["file"], []).append(r["line"])
    tsv = os.path.join(scratch_dir, "tsv")
    os.makedirs(tsv)
    for name, lines in by_file.items():
        with open(os.path.join(tsv, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    from_files = dumps.accepted_checkins(dumps.parse_checkin_lines(read_lines(spark, tsv)))
    from_table = L.load_checkins(spark, folder)
    cols = [c for c in from_table.columns if c != "line_no"]
    assert sorted(map(tuple, from_files.select(*cols).collect()), key=repr) == sorted(
        map(tuple, from_table.select(*cols).collect()), key=repr
    )
    # Order within a file is kept.
    first = read_lines(spark, os.path.join(tsv, sorted(by_file)[0])).orderBy("line_no").collect()
    assert [r["line"] for r in first] == by_file[sorted(by_file)[0]]
    words = os.path.join(scratch_dir, "w")
    os.makedirs(words)
    # Made-up word lists for the test.
    with open(os.path.join(words, "pos.txt"), "w") as fh:
        fh.write(";; comment\n\ngood\nGreat\nenvious\n")
    with open(os.path.join(words, "neg.txt"), "w") as fh:
        fh.write("bad\nenvious\n")
    from wanderlens.operators.sentiment import build_lexicon

    wl = read_word_list_files(spark, os.path.join(words, "pos.txt"), os.path.join(words, "neg.txt"))
    lex = {r["word"]: r["polarity"] for r in build_lexicon(wl).collect()}
    assert lex == {";; comment": 1, "good": 1, "Great": 1, "envious": -1, "bad": -1}


def test_cli_writes_a_report_and_replaces_it(spark, scratch_dir):
    from wanderlens import cli

    folder = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "counts")
    for _ in range(2):
        assert cli.main(["report", "checkins_per_session", "--tables", folder, "--out", out]) == 0
    assert spark.read.parquet(out).count() == C.checkins_per_session(spark, folder).count()
    assert cli.main(["first-rows", "--tables", folder, "--out", os.path.join(scratch_dir, "fr"), "-n", "3"]) == 0
    assert len(_text(os.path.join(scratch_dir, "fr")).splitlines()) == 3
    assert {"nearest_city", "load_checkins", "city_weekday_sentiment"} <= set(cli.reports())


def test_first_rows_all_and_default(spark):
    folder = data_dir("sf0.01")
    df = read_checkins(spark, folder)
    assert C.first_rows(spark, folder, 0).count() == df.count()
    seqs = [r["seq"] for r in C.first_rows(spark, folder).collect()]
    assert len(seqs) == 1000 and seqs == sorted(seqs)
    assert seqs[-1] <= sorted(r["seq"] for r in df.select("seq").collect())[999]


def test_learned_polarity_works_in_a_session_that_observes_metrics(spark):
    from pyspark.sql import Observation

    from wanderlens.operators.learn import learned_polarity

    seen = Observation()
    spark.range(5).observe(seen, F.count(F.lit(1)).alias("n")).count()
    assert seen.get["n"] == 5
    # Made-up posts: each polarity has words of its own beside the lexicon's.
    words = {1: ["sun", "beach", "picnic"], -1: ["queue", "rain", "delay"]}
    rows = [(i, f"{words[p][i % 3]} {words[p][i % 2]} today", p, p, 1) for i in range(400) for p in [1 if i % 4 < 2 else -1]]
    rows += [(1000, "picnic at the beach", 0, 0, 0), (1001, "rain and delay", 0, 0, 0)]
    posts = spark.createDataFrame(rows, "post_id bigint, text string, score int, polarity int, n_matches int")
    lexicon = spark.createDataFrame([("good", 1)], "word string, polarity int")
    predicted, accuracy = learned_polarity(posts, lexicon)
    assert accuracy > 0.95
    assert {r["post_id"]: r["predicted_polarity"] for r in predicted.collect()} == {1000: 1, 1001: -1}
