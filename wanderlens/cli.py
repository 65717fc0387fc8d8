"""Command-line entry points, for ``spark-submit`` or ``python -m wanderlens.cli``.

    report NAME --tables FOLDER --out PATH      write any report as Parquet (replacing PATH)
    sentiment --posts P --word-lists W --out O   sorted 'city weekday<TAB>sum' lines
    load-checkins --dump D --out O              typed table in O/accepted, quarantine in O/rejected
    load-posts --dump D --out O
    load-cities --cities C --out O              fails when no valid city is left
    checkin-export --dump D --cities C --out O  every check-in report of an export
    post-export --dump D --word-lists W... --out O  every sentiment report; W: a table, or positive and negative file
    first-rows --tables FOLDER --out O [-n N]   first N check-ins in input order as text (0 = all)
    histogram --tables FOLDER --out O           'size, sessions' lines in ascending size
    top-sessions --tables FOLDER --out O        one line per top session with all its rows

The sentiment and load commands read Parquet tables; with --text, the raw text
files. ``--late-labels`` names each total after the next weekday.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from wanderlens.plans import checkins, exports, loading, posts
from wanderlens.sources import sinks
from wanderlens.sources.tables import read_checkins


def reports() -> dict:
    out = {}
    for module in (checkins, posts, loading, exports):
        for name in module.__all__:
            fn = getattr(module, name)
            params = list(inspect.signature(fn).parameters)
            returns = inspect.signature(fn).return_annotation
            if params[:2] == ["spark", "folder"] and returns in ("DataFrame", DataFrame):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wanderlens")
    sub = parser.add_subparsers(dest="cmd", required=True)
    p = sub.add_parser("report")
    p.add_argument("name")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("sentiment")
    p.add_argument("--posts", required=True)
    p.add_argument("--word-lists", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--text", action="store_true")
    p.add_argument("--late-labels", action="store_true")
    for cmd in ("load-checkins", "load-posts"):
        p = sub.add_parser(cmd)
        p.add_argument("--dump", required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--text", action="store_true")
    p = sub.add_parser("load-cities")
    p.add_argument("--cities", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--text", action="store_true")
    p = sub.add_parser("checkin-export")
    p.add_argument("--dump", required=True)
    p.add_argument("--cities", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--text", action="store_true")
    p = sub.add_parser("post-export")
    p.add_argument("--dump", required=True)
    p.add_argument("--word-lists", required=True, nargs="+")
    p.add_argument("--out", required=True)
    p.add_argument("--text", action="store_true")
    p.add_argument("--late-labels", action="store_true")
    for cmd in ("first-rows", "histogram", "top-sessions"):
        p = sub.add_parser(cmd)
        p.add_argument("--tables", required=True)
        p.add_argument("--out", required=True)
        if cmd == "first-rows":
            p.add_argument("-n", type=int, default=checkins.FIRST_ROWS_DEFAULT)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"wanderlens-{args.cmd}").getOrCreate()
    if args.cmd == "report":
        table = reports()[args.name](spark, args.tables)
        sinks.write_table(table, args.out)
    elif args.cmd == "sentiment":
        loading.run_city_weekday_sentiment(spark, args.posts, args.word_lists, args.out, args.text, int(args.late_labels))
    elif args.cmd == "load-checkins":
        loading.run_load_checkins(spark, args.dump, args.out, args.text)
    elif args.cmd == "load-posts":
        loading.run_load_posts(spark, args.dump, args.out, args.text)
    elif args.cmd == "load-cities":
        loading.run_load_cities(spark, args.cities, args.out, args.text)
    elif args.cmd == "checkin-export":
        print(exports.run_checkin_export(spark, args.dump, args.cities, args.out, args.text))
    elif args.cmd == "post-export":
        words = args.word_lists[0] if len(args.word_lists) == 1 else tuple(args.word_lists)
        print(exports.run_post_export(spark, args.dump, words, args.out, args.text, args.late_labels))
    elif args.cmd == "first-rows":
        sinks.write_rows(read_checkins(spark, args.tables), args.out, ["seq"], args.n)
    elif args.cmd == "histogram":
        sinks.write_histogram(checkins.session_size_histogram(spark, args.tables), args.out)
    elif args.cmd == "top-sessions":
        ranked = checkins.top_sessions(spark, args.tables)
        sinks.write_session_lines(ranked, read_checkins(spark, args.tables), args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
