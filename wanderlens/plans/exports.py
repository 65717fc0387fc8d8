"""Whole analyses of raw exports: from lines to every report, in one job.

Each run writes all its reports into a folder of its own under the output
folder and is published by its last write. :func:`current_run` names the
newest published run, so readers see the reports of one run together: those of
a run that stopped half-way never show up, and a rerun takes their place.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wanderlens.functions.temporal import local_time
from wanderlens.operators import counts, sentiment, sessions
from wanderlens.operators.nearest import assign_nearest_city
from wanderlens.session import run_folder
from wanderlens.sources import dumps, sinks
from wanderlens.sources.tables import table_path
from wanderlens.sources.text import read_export, read_word_list_files
from wanderlens.plans.loading import cities_at
from wanderlens.streaming.store import batch_ids

DONE = "published"


def _runs(spark: SparkSession, out_dir: str) -> list[int]:
    """Numbers of all runs, published or not."""
    return batch_ids(spark, out_dir, "run=", done="")


def current_run(spark: SparkSession, out_dir: str) -> str:
    """Folder with the reports of the newest finished run."""
    finished = batch_ids(spark, out_dir, "run=", done=f"/{DONE}/_SUCCESS")
    if not finished:
        raise FileNotFoundError(f"no finished run in {out_dir}")
    return os.path.join(out_dir, f"run={finished[-1]}")


def _new_run(spark: SparkSession, out_dir: str) -> str:
    return os.path.join(out_dir, f"run={max(_runs(spark, out_dir), default=0) + 1}")


def _publish(spark: SparkSession, run: str) -> None:
    spark.createDataFrame([(os.path.basename(run),)], "run string").write.parquet(os.path.join(run, DONE))


def run_checkin_export(spark: SparkSession, dump_path: str, cities_path: str, out_dir: str, text: bool = False) -> str:
    """All check-in reports of an export; returns the run's folder.

    The export and the city list are tables, or with ``text`` text files. The
    folder holds ``rejected`` (lines with a reason), ``checkins`` (local time,
    city and country added), ``counts``, ``session_sizes`` and ``top_sessions``
    (text), and ``session_distances``. Everything but the rejected lines is
    computed from the written ``checkins``, so cities are looked up once.
    """
    run = _new_run(spark, out_dir)
    parsed = dumps.parse_checkin_lines(read_export(spark, dump_path, text))
    located = assign_nearest_city(dumps.accepted_checkins(parsed), cities_at(spark, cities_path, text))
    columns = ["line_no", *dumps.CHECKIN_FIELDS, "local_time", "city", "country"]
    located.withColumn("local_time", local_time()).select(columns).write.parquet(f"{run}/checkins")
    dumps.rejected_lines(parsed).write.parquet(f"{run}/rejected")

    checkins = spark.read.parquet(f"{run}/checkins").withColumnRenamed("line_no", "seq")
    counts.distinct_counts(checkins).write.parquet(f"{run}/counts")
    sinks.write_histogram(sessions.session_size_histogram(checkins), f"{run}/session_sizes")
    sessions.session_distances(checkins).write.parquet(f"{run}/session_distances")
    ranked = sessions.top_sessions(spark.read.parquet(f"{run}/session_distances"))
    sinks.write_session_lines(ranked, checkins, f"{run}/top_sessions")
    _publish(spark, run)
    return run


def run_post_export(
    spark: SparkSession, dump_path: str, word_lists: str | tuple[str, str], out_dir: str, text: bool = False, late_labels: bool = False
) -> str:
    """The sentiment reports of a post export; returns the run's folder.

    ``word_lists`` is the path of a table or of two text files (positive,
    negative). The folder holds ``rejected``, ``totals`` (a table by city and
    weekday) and ``lines`` (the same as sorted text); with ``late_labels`` also
    ``late_lines``, where each total bears the name of the next weekday.
    """
    run = _new_run(spark, out_dir)
    parsed = dumps.parse_post_lines(read_export(spark, dump_path, text))
    posts = dumps.accepted_posts(parsed).withColumnRenamed("line_no", "post_id")
    words = spark.read.parquet(word_lists) if isinstance(word_lists, str) else read_word_list_files(spark, *word_lists)
    lexicon = sentiment.build_lexicon(words)
    dumps.rejected_lines(parsed).write.parquet(f"{run}/rejected")
    sentiment.city_weekday_sentiment(posts, lexicon).write.parquet(f"{run}/totals")
    totals = spark.read.parquet(f"{run}/totals")
    sinks.write_city_sentiment(totals, f"{run}/lines")
    if late_labels:
        days = F.create_map(*[F.lit(d) for pair in sentiment.next_weekdays() for d in pair])
        sinks.write_city_sentiment(totals.withColumn("weekday", days[F.col("weekday")]), f"{run}/late_lines")
    _publish(spark, run)
    return run


def checkin_export_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted check-in line with local time and city, after the whole check-in analysis has run."""
    run = run_checkin_export(spark, table_path(folder, "checkin_dump"), table_path(folder, "cities"), run_folder(spark, "checkin-export"))
    return spark.read.parquet(f"{run}/checkins")


def post_export_report(spark: SparkSession, folder: str) -> DataFrame:
    """Polarity totals by city and weekday, after the whole sentiment analysis has run."""
    run = run_post_export(spark, table_path(folder, "post_dump"), table_path(folder, "word_lists"), run_folder(spark, "post-export"))
    return spark.read.parquet(f"{run}/totals")


__all__ = ["checkin_export_report", "current_run", "post_export_report", "run_checkin_export", "run_post_export"]
