"""All versions of a check-in with the time each was in force.

A stored history is a log of the rows that started a version. A batch adds its
own such rows without reading the log; whatever they repeat drops out when the
log is read. So adding a batch costs its own size, and adding it again changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wanderlens.streaming.store import BatchLog

ARRIVAL = ("received_at", "seq")


def version_starts(checkins: DataFrame) -> DataFrame:
    """The rows that changed the content of their check-in id, in order of arrival.

    Of rows received at the same moment, only that with the highest ``seq``
    counts. Content is every column but ``received_at`` and ``seq``.
    """
    arrival = Window.partitionBy("checkin_id").orderBy(*ARRIVAL)
    content = F.struct(*[c for c in checkins.columns if c not in ARRIVAL])
    states = checkins.withColumn("_next", F.lead("received_at").over(arrival))
    states = states.where("_next is null or _next <> received_at").drop("_next")
    before = states.withColumn("_content", content).withColumn("_before", F.lag("_content").over(arrival))
    return before.where("not (_content <=> _before)").drop("_content", "_before")


def versions(checkins: DataFrame) -> DataFrame:
    """Every version with ``valid_from`` and ``valid_to``; the latter is null for the current one."""
    until = F.lead("received_at").over(Window.partitionBy("checkin_id").orderBy("received_at"))
    columns = [c for c in checkins.columns if c != "received_at"]
    return version_starts(checkins).select(*columns, F.col("received_at").alias("valid_from"), until.alias("valid_to"))


def add_received(checkins: DataFrame, store: str, batch: int) -> None:
    """Add the rows of one interval of ``received_at`` to the history in ``store``.

    Intervals must not overlap in part, and are numbered in order of time.
    """
    BatchLog(store).write(version_starts(checkins), batch)


def stored_versions(spark: SparkSession, store: str, schema) -> DataFrame:
    """The :func:`versions` of all rows added to ``store``; ``schema`` is that of the rows."""
    return versions(BatchLog(store).read(spark, schema))
