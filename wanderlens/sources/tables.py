"""Readers of the typed Parquet tables.

Every reader takes the folder holding the tables as an argument and returns a
lazy DataFrame, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CHECKIN_COLUMNS = (
    "checkin_id",
    "user_id",
    "session_id",
    "utc_time",
    "tz_offset_min",
    "lat",
    "lon",
    "category",
    "subcategory",
    "received_at",
    "seq",
)

CITY_COLUMNS = ("city_ord", "city", "lat", "lon", "country_code", "country")

POST_COLUMNS = (
    "post_id",
    "utc_epoch_s",
    "country_name",
    "country_code",
    "place_type",
    "city",
    "lang",
    "username",
    "screen_name",
    "tz_offset_min",
    "n_friends",
    "text",
    "lat",
    "lon",
    "received_at",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def read_checkins(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "checkins").select(*CHECKIN_COLUMNS)


def read_cities(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cities").select(*CITY_COLUMNS)


def read_posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "posts").select(*POST_COLUMNS)


def read_word_lists(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "word_lists").select("list", "line_no", "word")


def read_dump(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name).select("line_no", "file", "line")
