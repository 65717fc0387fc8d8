"""Jobs that start from raw text files."""

import os

import pytest

from wanderlens import cli
from wanderlens.plans import exports
from wanderlens.plans.loading import cities_at


def _file(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines))
    return path


def _lines(spark, path):
    return [r["value"] for r in spark.read.text(path).collect()]


def test_checkin_text_files_give_accepted_and_rejected_lines(spark, scratch_dir):
    # Made-up export lines for the test.
    good = "1\t2\t2_0\t2021-05-01 10:00:00\t60\t1.5\t2.5\tCafe\tBar"
    path = _file(scratch_dir, "checkins.tsv", ["id\tuser", good + "\r", good.replace("10:00", "25:00"), ""])
    out = os.path.join(scratch_dir, "out")
    cli.main(["load-checkins", "--text", "--dump", path, "--out", out])
    accepted = spark.read.parquet(f"{out}/accepted").collect()
    assert [(r["checkin_id"], r["lat"], r["subcategory"]) for r in accepted] == [("1", 1.5, "Bar")]
    assert [r["reason"] for r in spark.read.parquet(f"{out}/rejected").collect()] == ["bad_time"]


def test_city_text_file_keeps_line_order_and_drops_bad_points(spark, scratch_dir):
    path = _file(scratch_dir, "cities.tsv", ["Bo\t1.0\t2.0\tSL\tSierra Leone\r", "Nowhere\tx\t2.0\tXX\tX", "", "Aa\t3.0\t4.0\tEE\tEstonia"])
    out = os.path.join(scratch_dir, "cities")
    cli.main(["load-cities", "--text", "--cities", path, "--out", out])
    rows = spark.read.parquet(out).orderBy("city_ord").collect()
    assert [(r["city"], r["lat"], r["lon"], r["country"]) for r in rows] == [("Bo", 1.0, 2.0, "Sierra Leone"), ("Aa", 3.0, 4.0, "Estonia")]


def test_sentiment_of_post_text_files_with_either_weekday(spark, scratch_dir):
    # Made-up posts of a Sunday (UTC); two equal lines are two posts.
    post = "1704585600\tUnited States\tUS\tcity\tOrange\ten\tAnn\tann\t0\t1\tgood day\t\t"
    path = _file(scratch_dir, "posts.tsv", [post, post, post.replace("\ten\t", "\tfr\t")])
    words = os.path.join(scratch_dir, "words")
    spark.createDataFrame([("positive", 1, "good"), ("negative", 1, "bad")], "list string, line_no bigint, word string").write.parquet(words)
    for name, options, weekday in (("true", [], "Sunday"), ("late", ["--late-labels"], "Monday")):
        out = os.path.join(scratch_dir, name)
        cli.main(["sentiment", "--text", "--posts", path, "--word-lists", words, "--out", out, *options])
        assert _lines(spark, out) == [f"Orange {weekday}\t2"]


def test_cities_are_numbered_by_line_across_file_pieces(spark, scratch_dir):
    lines = [f"City {i}\t{i % 90}.5\t{i % 180}\tXX\tLand" for i in range(3000)]
    # Made-up faulty lines: too few fields, no number, off the map, empty. They keep their places.
    faulty = {0: "# no comment\t1", 7: "A\tx\t1\tXX\tLand", 1500: "B\t91\t1\tXX\tLand", 1501: "C\tNaN\t1\tXX\tLand", 2000: "", 2001: "D\t1\t1\tXX"}
    for i, line in faulty.items():
        lines[i] = line
    lines[9] = '"#Quoted \t1.0E-5\t-0.0\t\t Land '
    path = _file(scratch_dir, "cities.tsv", lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    try:
        rows = cities_at(spark, path, text=True).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {r["city_ord"]: r for r in rows}
    assert sorted(got) == [i for i in range(3000) if i not in faulty]
    assert all(r["city"] == f"City {i}" for i, r in got.items() if i != 9)
    assert tuple(got[9])[1:] == ('"#Quoted ', 1e-5, 0.0, "", " Land ")
    with pytest.raises(ValueError):
        cities_at(spark, _file(scratch_dir, "none.tsv", ["only\tone"]), text=True)


def test_checkin_export_from_text_files_to_every_report(spark, scratch_dir):
    # Made-up export lines: one session across two cities, one too short.
    line = "{0}\t7\t7_{1}\t2021-05-01 {2}:30:00\t90\t{3}\t2.0\tCafe\t"
    rows = [line.format(i, 0, 20 + i, 2.0 * i) for i in range(4)] + [line.format(9, 1, 10, 0.1), line.format(8, 1, "xx", 0.1)]
    dump = _file(scratch_dir, "checkins.tsv", ["id\tuser", *rows])
    cities = _file(scratch_dir, "cities.tsv", ["South\t0\t2\tAA\tLand", "North\t6\t2\tAA\tLand"])
    out = os.path.join(scratch_dir, "out")
    command = ["checkin-export", "--text", "--dump", dump, "--cities", cities, "--out", out]
    cli.main(command)
    run = exports.current_run(spark, out)
    table = {r["checkin_id"]: r for r in spark.read.parquet(f"{run}/checkins").collect()}
    assert {i: r["city"] for i, r in table.items()} == {"0": "South", "1": "South", "2": "North", "3": "North", "9": "South"}
    assert str(table["3"]["local_time"]) == "2021-05-02 01:00:00"
    assert [r["reason"] for r in spark.read.parquet(f"{run}/rejected").collect()] == ["bad_time"]
    assert tuple(spark.read.parquet(f"{run}/counts").first()) == (1, 5, 2, 1, 2)
    assert _lines(spark, f"{run}/session_sizes") == ["1, 1", "4, 1"]
    assert [(r["session_id"], round(r["distance_km"])) for r in spark.read.parquet(f"{run}/session_distances").collect()] == [("7_0", 667)]
    assert len(_lines(spark, f"{run}/top_sessions")) == 1

    # A rerun that fails half-way leaves the earlier reports in place; one that ends replaces them all.
    with pytest.raises(ValueError):
        exports.run_checkin_export(spark, dump, _file(scratch_dir, "none.tsv", ["x"]), out, text=True)
    spark.range(1).write.parquet(f"{out}/run=2/counts")
    assert exports.current_run(spark, out) == run
    cli.main(command)
    assert exports.current_run(spark, out) == os.path.join(out, "run=3")


def test_post_export_from_text_files(spark, scratch_dir):
    # Made-up posts of a Sunday (UTC); two equal lines are two posts.
    post = "1704585600\tUnited States\tUS\tcity\tOrange\ten\tAnn\tann\t0\t1\tgood day\t\t"
    dump = _file(scratch_dir, "posts.tsv", [post, post, post.replace("\ten\t", "\tfr\t"), "1\tshort"])
    words = [_file(scratch_dir, name, lines) for name, lines in (("positive.txt", ["good", "day"]), ("negative.txt", ["day", "bad"]))]
    out = os.path.join(scratch_dir, "out")
    cli.main(["post-export", "--text", "--dump", dump, "--word-lists", *words, "--out", out])
    assert _lines(spark, f"{exports.current_run(spark, out)}/lines") == ["Orange Sunday\t0"]
    table = os.path.join(scratch_dir, "words")
    spark.createDataFrame([("positive", 1, "good")], "list string, line_no bigint, word string").write.parquet(table)
    cli.main(["post-export", "--text", "--late-labels", "--dump", dump, "--word-lists", table, "--out", out])
    run = exports.current_run(spark, out)
    assert _lines(spark, f"{run}/lines") == ["Orange Sunday\t2"] and _lines(spark, f"{run}/late_lines") == ["Orange Monday\t2"]
    assert spark.read.parquet(f"{run}/rejected").count() == 1
