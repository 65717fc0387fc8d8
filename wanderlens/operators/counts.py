"""Distinct counts over check-ins, exact and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wanderlens.operators.ranking import top_k


def _pair(city: str = "city", country: str = "country"):
    """A (city, country) pair compared as two values; null unless both are set."""
    return F.when(F.col(city).isNotNull() & F.col(country).isNotNull(), F.struct(city, country))


def count_distinct_column(df: DataFrame, column: str) -> DataFrame:
    """One row, one column ``n``: distinct non-null values of ``column``."""
    return df.agg(F.count_distinct(column).alias("n"))


def count_distinct_pairs(located: DataFrame) -> DataFrame:
    return located.agg(F.count_distinct(_pair()).alias("n"))


def distinct_counts(located: DataFrame) -> DataFrame:
    """users, checkins, sessions, countries and cities in one pass (Spark expands the distincts)."""
    return located.agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("checkin_id").alias("checkins"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("country").alias("countries"),
        F.count_distinct(_pair()).alias("cities"),
    )


def approx_distinct_counts(located: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimates of :func:`distinct_counts`, one pass, no shuffle of rows."""
    pair = F.when(
        F.col("city").isNotNull() & F.col("country").isNotNull(),
        F.concat(F.length("city").cast("string"), F.lit(":"), F.col("city"), F.col("country")),
    )
    return located.agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users"),
        F.approx_count_distinct("checkin_id", rsd).cast("double").alias("checkins"),
        F.approx_count_distinct("session_id", rsd).cast("double").alias("sessions"),
        F.approx_count_distinct("country", rsd).cast("double").alias("countries"),
        F.approx_count_distinct(pair, rsd).cast("double").alias("cities"),
    )


TRACKED_ITEMS = 4096


def approx_top_groups(df: DataFrame, columns: list[str], k: int, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """About the ``k`` commonest combinations of text ``columns``: (rank, columns, n_rows), estimated.

    Each task keeps a frequent-items sketch of at most ``tracked`` combinations,
    however many there are, and the sketches are merged. With 4096, counts are
    off by at most about 0.1% of all rows.
    """
    sketch = df.select(F.to_json(F.struct(*columns)).alias("item")).agg(F.expr(f"approx_top_k(item, {int(k)}, {int(tracked)})").alias("top"))
    found = sketch.select(F.explode("top").alias("t")).select(F.from_json("t.item", ", ".join(f"`{c}` string" for c in columns)).alias("g"), F.col("t.count").alias("n_rows"))
    return top_k(found.select("g.*", "n_rows"), [F.desc("n_rows"), *map(F.asc, columns)], k).select("rank", *columns, "n_rows")
