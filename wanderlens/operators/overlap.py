"""Sets that share most members: a set-overlap join with the best matches per set."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BEST = 10
MANY_SETS = 500


def most_similar(members: DataFrame, key: list[str], member: str, best: int = BEST, many: int = MANY_SETS) -> DataFrame:
    """For each set, the ``best`` other sets by Jaccard similarity of their members.

    ``members`` has a row per set (``key`` columns) and member, repeats allowed.
    Returns the key, ``rank`` from 1, the other set's key as ``other_<key>``,
    ``n_common`` and ``similarity``; ties go to the lower key.

    Sets meet through their members. Each pair is counted once, from its lower
    key, and added up before the shuffle. The sets of a member that is in more
    than ``many`` of them are dealt over several parts, so that no task makes
    all their pairs.
    """
    one = members.select(F.struct(*key).alias("one"), F.col(member).alias("member")).where(F.col("member").isNotNull()).distinct()
    sizes = one.groupBy("one").agg(F.count(F.lit(1)).alias("size"))
    parts = one.groupBy("member").count().where(F.col("count") > many)
    parts = parts.select("member", F.ceil(F.col("count") / many).cast("int").alias("parts"))
    cut = F.coalesce("parts", F.lit(1))
    spread = one.join(parts, "member", "left")
    left = spread.select("member", "one", F.pmod(F.hash("one"), cut).alias("part"))
    right = spread.select("member", F.col("one").alias("other"), F.explode(F.sequence(F.lit(0), cut - 1)).alias("part"))
    pairs = left.join(right, ["member", "part"]).where(F.col("one") < F.col("other"))
    common = pairs.groupBy("one", "other").agg(F.count(F.lit(1)).alias("n_common"))
    both = common.unionByName(common.select(F.col("other").alias("one"), F.col("one").alias("other"), "n_common"))
    sized = both.join(sizes, "one").join(sizes.select(F.col("one").alias("other"), F.col("size").alias("other_size")), "other")
    sized = sized.withColumn("similarity", F.col("n_common") / (F.col("size") + F.col("other_size") - F.col("n_common")))
    rank = F.row_number().over(Window.partitionBy("one").orderBy(F.desc("similarity"), "other"))
    return (
        sized.withColumn("rank", rank)
        .where(F.col("rank") <= best)
        .select(*[f"one.{k}" for k in key], "rank", *[F.col(f"other.{k}").alias(f"other_{k}") for k in key], "n_common", "similarity")
    )
