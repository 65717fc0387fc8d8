"""Ranking without a single-partition window.

``Window.orderBy`` with no partition moves every row to one task. A global
rank over a unique order is instead computed from a range-partitioned sort:
each row's position inside its sorted partition plus the number of rows in
all earlier partitions (a table with one row per partition). The sorted rows
are written once, so that rows are counted and numbered in the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wanderlens.session import stored

_LOW_BITS = (1 << 33) - 1


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order`` (which must be unique)."""
    sorted_df = df.orderBy(*order)
    tagged = stored(
        sorted_df.withColumn("_mid", F.monotonically_increasing_id()).withColumn("_pid", F.spark_partition_id()), "sorted"
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, safe for a global window.
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    ranked = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        name,
        F.coalesce(F.col("_off"), F.lit(0)) + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + F.lit(1),
    )
    return ranked.drop("_mid", "_pid", "_off")


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based int rank (a distributed top-k)."""
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
