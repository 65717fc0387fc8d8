"""Counts that can be published, since enough users share each of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_USERS = 10


def shared_counts(cells: DataFrame, levels: Sequence[Sequence[str]], least_users: int = LEAST_USERS) -> DataFrame:
    """Groups of at least ``least_users`` users, each row counted at the finest level that allows it.

    ``cells`` has ``n`` rows counted per user (``user_id``) and the columns of
    ``levels``, which go from fine to coarse. Rows of groups with too few users
    are grouped again at the next level; those left after the last one are not
    published. Returns ``level`` (from 1), the columns of the first level (null
    where a level has none), ``n_checkins`` and ``n_users``.
    """
    left, published = cells, []
    for level, keys in enumerate(levels, 1):
        groups = left.groupBy(*keys, "user_id").agg(F.sum("n").alias("n"))
        groups = groups.groupBy(*keys).agg(F.sum("n").alias("n_checkins"), F.count(F.lit(1)).alias("n_users"))
        groups = groups.where(F.col("n_users") >= least_users)
        shown = [F.col(k) if k in keys else F.lit(None).cast(cells.schema[k].dataType).alias(k) for k in levels[0]]
        published.append(groups.select(F.lit(level).alias("level"), *shown, "n_checkins", "n_users"))
        gone = groups.select(*[F.col(k).alias(f"_{k}") for k in keys])
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        left = left.join(gone, same, "left_anti")
    rows = published[0]
    for more in published[1:]:
        rows = rows.unionByName(more)
    return rows
