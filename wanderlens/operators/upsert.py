"""Merging batches of check-ins into a located table keyed by checkin_id.

The table is stored as an append-only log: merging batch ``i`` locates its
rows and writes them as log slice ``i`` (replacing any earlier attempt of
the same batch), so a merge costs the size of the batch, not of the table.
The current table keeps, per checkin_id, the row with the latest
received_at, then the highest seq, over all slices - an aggregation Spark
combines map-side. Keeping the latest row is idempotent, so merging a batch
twice changes nothing. A log of merged received_at intervals lets a
restarted job skip the intervals already merged. ``compact`` writes the
current table as one slice and lets readers start from it.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wanderlens.operators.dedupe import latest_per_key
from wanderlens.operators.nearest import assign_nearest_city
from wanderlens.streaming.store import BatchLog, Snapshots, batch_ids

LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch", T.IntegerType()),
        T.StructField("received_from", T.TimestampType()),
        T.StructField("received_until", T.TimestampType()),
    ]
)


def located_schema(checkins: DataFrame) -> T.StructType:
    return T.StructType(
        checkins.schema.fields + [T.StructField("city", T.StringType()), T.StructField("country", T.StringType())]
    )


def _compacted(spark: SparkSession, store: str) -> list[int]:
    """Slices that hold the whole table as it was when they were written."""
    return batch_ids(spark, os.path.join(store, "compacted"), "v=")


def _next_slice(spark: SparkSession, store: str) -> int:
    """A slice number above all finished ones; an unfinished attempt's number is used again."""
    return 1 + max([-1, *batch_ids(spark, os.path.join(store, "log"), "v="), *_compacted(spark, store)])


def stored_rows(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    """All stored rows since the last compaction."""
    return BatchLog(os.path.join(store, "rows")).read(spark, schema, since=max([0, *_compacted(spark, store)]))


def current_table(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    """One row per checkin_id: the latest received_at, then highest seq, over all merged rows."""
    return latest_per_key(stored_rows(spark, store, schema), "checkin_id", ["received_at", "seq"]).select(*schema.fieldNames())


def upsert_intervals(
    spark: SparkSession,
    checkins: DataFrame,
    cities: DataFrame,
    bounds: list[dt.datetime],
    store: str,
) -> DataFrame:
    """Merge the rows received in each interval [bounds[i], bounds[i+1]) in turn; return the table.

    ``store`` holds the row log (``store/rows``) and the log of merged
    intervals (``store/log``). An interval that was merged before, in this call
    or an earlier one, is skipped; one that only overlaps others is merged.
    """
    schema = located_schema(checkins)
    rows = BatchLog(os.path.join(store, "rows"))
    log_dir = os.path.join(store, "log")
    micros = [F.unix_micros("received_from"), F.unix_micros("received_until")]
    done = {tuple(r) for r in merged_intervals(spark, store).select(*micros).collect()}
    for lo, hi in zip(bounds, bounds[1:]):
        span = tuple(spark.range(1).select(F.unix_micros(F.lit(lo)), F.unix_micros(F.lit(hi))).first())
        if span in done:
            continue
        i = _next_slice(spark, store)
        batch = checkins.where((F.col("received_at") >= F.lit(lo)) & (F.col("received_at") < F.lit(hi)))
        rows.write(assign_nearest_city(batch, cities).select(*schema.fieldNames()), i)
        Snapshots(log_dir).write(spark.createDataFrame([(i, lo, hi)], LOG_SCHEMA), i)
    return current_table(spark, store, schema)


def compact(spark: SparkSession, store: str, schema: T.StructType) -> None:
    """Write the current table as one slice, from which readers start from now on."""
    table, i = current_table(spark, store, schema), _next_slice(spark, store)
    BatchLog(os.path.join(store, "rows")).write(table, i)
    Snapshots(os.path.join(store, "compacted")).write(spark.range(1), i)


def merged_intervals(spark: SparkSession, store: str) -> DataFrame:
    """The log of merged intervals."""
    log_dir = os.path.join(store, "log")
    ids = batch_ids(spark, log_dir, "v=")
    if not ids:
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(*[f"{log_dir}/v={i}" for i in ids])
