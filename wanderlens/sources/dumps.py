"""Parsing and validation of the raw tab-separated export lines.

A dump table holds one raw line per row with its ``line_no`` and ``file``.
Parsing is a single projection: strip one trailing carriage return, skip
lines that do not start with an ASCII digit (headers, blanks, comments,
byte-order marks), split on tabs with no quoting, then check field count,
times and numbers. Every data line ends up in exactly one of the two outputs:
the typed table or the quarantine table with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

CHECKIN_FIELDS = (
    "checkin_id",
    "user_id",
    "session_id",
    "utc_time",
    "tz_offset_min",
    "lat",
    "lon",
    "category",
    "subcategory",
)
POST_FIELDS = (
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
)


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def data_lines(dump: DataFrame) -> DataFrame:
    """Lines whose first character (after CR stripping) is an ASCII digit, split on tabs."""
    return (
        dump.select("line_no", "file", "line", strip_cr(F.col("line")).alias("_text"))
        .where(F.col("_text").rlike("^[0-9]"))
        .withColumn("_f", F.split(F.col("_text"), "\t", -1))
    )


def _field(i: int) -> Column:
    return F.get(F.col("_f"), i)


def _int_check(raw: Column, bits: str = "int") -> tuple[Column, Column]:
    """(value, ok) for an integer field that may be empty."""
    value = F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast(bits))
    ok = raw.isNull() | (raw == "") | value.isNotNull()
    return value, ok


def _coord_check(raw: Column, limit: float) -> tuple[Column, Column]:
    value = F.when(raw.rlike(DECIMAL_PATTERN), raw.try_cast("double"))
    ok = (
        raw.isNull()
        | (raw == "")
        | (value.isNotNull() & ~F.isnan(value) & (F.abs(value) <= limit))
    )
    return value, ok


def _reason(checks: list[tuple[Column, str]]) -> Column:
    """First failing check's label, or null when all pass."""
    expr = F.lit(None).cast("string")
    for ok, label in reversed(checks):
        expr = F.when(~ok, F.lit(label)).otherwise(expr)
    return expr


def parse_checkin_lines(dump: DataFrame) -> DataFrame:
    """All data lines with typed fields and a ``reason`` (null when accepted)."""
    d = data_lines(dump)
    n = F.size(F.col("_f"))
    t_raw, tz_raw, lat_raw, lon_raw = _field(3), _field(4), _field(5), _field(6)
    utc_time = F.when(t_raw.rlike(TIME_PATTERN), t_raw.try_cast("timestamp_ntz"))
    time_ok = (t_raw == "") | utc_time.isNotNull()
    tz, tz_ok = _int_check(tz_raw)
    lat, lat_ok = _coord_check(lat_raw, 90.0)
    lon, lon_ok = _coord_check(lon_raw, 180.0)
    reason = F.when(n < 7, F.lit("too_few_fields")).otherwise(
        _reason(
            [
                (time_ok, "bad_time"),
                (tz_ok, "bad_offset"),
                (lat_ok, "bad_lat"),
                (lon_ok, "bad_lon"),
            ]
        )
    )
    return d.select(
        "line_no",
        "file",
        "line",
        reason.alias("reason"),
        _field(0).alias("checkin_id"),
        _field(1).alias("user_id"),
        _field(2).alias("session_id"),
        utc_time.alias("utc_time"),
        tz.alias("tz_offset_min"),
        lat.alias("lat"),
        lon.alias("lon"),
        F.coalesce(_field(7), F.lit("")).alias("category"),
        F.coalesce(_field(8), F.lit("")).alias("subcategory"),
    )


def accepted_checkins(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("line_no", *CHECKIN_FIELDS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("line_no", "file", "line", "reason")


def parse_post_lines(dump: DataFrame) -> DataFrame:
    d = data_lines(dump)
    n = F.size(F.col("_f"))
    epoch, epoch_ok = _int_check(_field(0), "bigint")
    epoch_ok = epoch_ok & (_field(0) != "")
    tz, tz_ok = _int_check(_field(8))
    friends, friends_ok = _int_check(_field(9))
    lat, lat_ok = _coord_check(_field(11), 90.0)
    lon, lon_ok = _coord_check(_field(12), 180.0)
    reason = F.when(n < 13, F.lit("too_few_fields")).otherwise(
        _reason(
            [
                (epoch_ok, "bad_epoch"),
                (tz_ok, "bad_offset"),
                (friends_ok, "bad_friends"),
                (lat_ok, "bad_lat"),
                (lon_ok, "bad_lon"),
            ]
        )
    )
    text_fields = {i: name for i, name in enumerate(POST_FIELDS) if i in (1, 2, 3, 4, 5, 6, 7, 10)}
    return d.select(
        "line_no",
        "file",
        "line",
        reason.alias("reason"),
        epoch.alias("utc_epoch_s"),
        *[_field(i).alias(name) for i, name in text_fields.items() if i < 8],
        tz.alias("tz_offset_min"),
        friends.alias("n_friends"),
        _field(10).alias("text"),
        lat.alias("lat"),
        lon.alias("lon"),
    )


def accepted_posts(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("line_no", *POST_FIELDS)
