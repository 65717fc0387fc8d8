"""Numbering the runs of a long path: sessions between pauses, trips away from home."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered_runs(points: DataFrame, group: Sequence[str], order: Sequence[str], bucket: Column, starts: Column, into: str) -> DataFrame:
    """``points`` with ``into``: how many runs of the group's path have started up to the row, less one.

    ``starts`` says whether a row begins a run. Rows equal in every ``order``
    column are copies and get the same number. ``bucket`` is a monotone function
    of the order: starts are counted within each bucket and added up over the
    buckets, so that no task holds a whole group.
    """
    group = list(group)
    marked = points.withColumn("_b", bucket).withColumn("_s", F.coalesce(starts, F.lit(False)).cast("int"))
    totals = marked.groupBy(*group, "_b").agg(F.sum("_s").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*group).orderBy("_b")) - F.col("_n")
    before = totals.select(*group, "_b", before.alias("_before"))
    # The default frame takes in rows of equal order, so copies agree.
    within = F.sum("_s").over(Window.partitionBy(*group, "_b").orderBy(*order))
    return (
        marked.withColumn("_within", within)
        .join(before, [*group, "_b"])
        .select(*points.columns, (F.col("_before") + F.col("_within") - 1).alias(into))
    )
