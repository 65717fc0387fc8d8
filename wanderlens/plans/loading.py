"""Loading jobs: raw exports to typed tables plus quarantine, and the city lookup.

The query functions take (spark, folder) and return lazy DataFrames; the
``run_*`` jobs take input and output locations and write, replacing any
earlier output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wanderlens.functions.geo import valid_point
from wanderlens.sources import dumps
from wanderlens.sources.sinks import write_table
from wanderlens.sources.tables import read_cities, read_dump
from wanderlens.sources.text import read_city_file, read_export

NO_CITIES = "the city list holds no city with a valid point"


def parsed_checkin_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line of the check-in dump with typed fields and a rejection reason (null when accepted)."""
    return dumps.parse_checkin_lines(read_dump(spark, folder, "checkin_dump"))


def load_checkins(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted check-in dump lines as a typed table keyed by line_no."""
    return dumps.accepted_checkins(parsed_checkin_lines(spark, folder))


def checkin_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected check-in dump lines with a reason, for a quarantine table."""
    return dumps.rejected_lines(parsed_checkin_lines(spark, folder))


def parsed_post_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line of the post dump with typed fields and a rejection reason."""
    return dumps.parse_post_lines(read_dump(spark, folder, "post_dump"))


def load_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted post dump lines as a typed table keyed by line_no."""
    return dumps.accepted_posts(parsed_post_lines(spark, folder))


def post_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected post dump lines with a reason, for a quarantine table."""
    return dumps.rejected_lines(parsed_post_lines(spark, folder))


def valid_cities(cities: DataFrame) -> DataFrame:
    """Cities with a non-null, finite, in-range point."""
    return cities.where(valid_point("lat", "lon")).select(
        "city_ord", "city", "lat", "lon", "country_code", "country"
    )


def _some(cities: DataFrame) -> DataFrame:
    if cities.isEmpty():
        raise ValueError(NO_CITIES)
    return cities


def load_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Cities with a valid point, all columns unchanged; fails when none is left."""
    return _some(valid_cities(read_cities(spark, folder)))


def cities_at(spark: SparkSession, path: str, text: bool = False) -> DataFrame:
    """Valid cities of a table, or with ``text`` of a text file in line order; fails when none is left.

    A line needs all five fields; one that is left out keeps its place in the numbering.
    """
    cities = read_city_file(spark, path).where("country is not null") if text else spark.read.parquet(path)
    return _some(valid_cities(cities))


def _write_split(parsed: DataFrame, accepted: DataFrame, out_dir: str) -> None:
    # Two scans of the lines cost less than keeping every parsed line between the writes.
    write_table(accepted, os.path.join(out_dir, "accepted"))
    write_table(dumps.rejected_lines(parsed), os.path.join(out_dir, "rejected"))


def run_load_checkins(spark: SparkSession, dump_path: str, out_dir: str, text: bool = False) -> None:
    """Parse a check-in export (a table of lines, or text files) into ``out_dir/accepted`` and ``out_dir/rejected``."""
    parsed = dumps.parse_checkin_lines(read_export(spark, dump_path, text))
    _write_split(parsed, dumps.accepted_checkins(parsed), out_dir)


def run_load_posts(spark: SparkSession, dump_path: str, out_dir: str, text: bool = False) -> None:
    """Parse a post export (a table of lines, or text files) into ``out_dir/accepted`` and ``out_dir/rejected``."""
    parsed = dumps.parse_post_lines(read_export(spark, dump_path, text))
    _write_split(parsed, dumps.accepted_posts(parsed), out_dir)


def run_load_cities(spark: SparkSession, cities_path: str, out_path: str, text: bool = False) -> None:
    """Validate the city list (a table, or a text file) and write the lookup table; fails when no city is left."""
    write_table(cities_at(spark, cities_path, text).orderBy("city_ord"), out_path)


def run_city_weekday_sentiment(
    spark: SparkSession, posts_path: str, word_lists_path: str, out_path: str, text: bool = False, shift_days: int = 0
) -> None:
    """Score posts and write the sorted 'city weekday<TAB>sum' lines.

    With ``text`` the posts are export text files, in which every accepted line
    is a post. ``shift_days=1`` labels each total with the next weekday, as in
    :func:`wanderlens.plans.posts.city_weekday_sentiment_legacy`.
    """
    from wanderlens.operators import sentiment
    from wanderlens.sources.sinks import write_city_sentiment

    if text:
        posts = dumps.accepted_posts(dumps.parse_post_lines(read_export(spark, posts_path, text))).withColumnRenamed("line_no", "post_id")
    else:
        posts = spark.read.parquet(posts_path)
    lex = sentiment.build_lexicon(spark.read.parquet(word_lists_path))
    write_city_sentiment(sentiment.city_weekday_sentiment(posts, lex, shift_days), out_path)


__all__ = [
    _name
    for _name, _value in list(globals().items())
    if callable(_value) and getattr(_value, "__module__", None) == __name__ and not _name.startswith("_")
]
