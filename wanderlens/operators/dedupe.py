"""Keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: Sequence[str], keep_first: bool = False) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` (the least with ``keep_first``).

    A single aggregation with ``max_by``/``min_by`` over a struct of all
    columns, which Spark combines map-side before the shuffle, so a key
    repeated many times costs one row per partition, not one per copy.
    """
    cols = [c for c in df.columns if c != key]
    pick = F.min_by if keep_first else F.max_by
    best = pick(F.struct(*cols), F.struct(*order))
    return df.groupBy(key).agg(best.alias("_row")).select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def dedupe_checkins(checkins: DataFrame) -> DataFrame:
    """One current row per checkin_id: the latest received_at, ties to the highest seq."""
    return latest_per_key(checkins, "checkin_id", ["received_at", "seq"]).select(*checkins.columns)


def dedupe_posts(posts: DataFrame) -> DataFrame:
    """One row per post_id (rows sharing a post_id are identical)."""
    return latest_per_key(posts, "post_id", ["post_id"]).select(*posts.columns)
