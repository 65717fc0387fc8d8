"""Writers. Text is written with Spark's text writer, never through the driver.

Every sink overwrites its target. The small reports can be written as a
single part file; the row-level outputs are written in parallel, one part per
partition, in part-name order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def tsv_line(df: DataFrame, columns: list[str] | None = None) -> Column:
    """A tab-separated line of the columns; nulls become empty fields."""
    cols = columns or df.columns
    return F.concat_ws("\t", *[_text(F.col(c)) for c in cols])


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a typed table, replacing any earlier output."""
    df.write.mode("overwrite").format(fmt).save(path)


def write_text(lines: DataFrame, path: str) -> None:
    """Write a one-column DataFrame of lines as text, replacing earlier output."""
    lines.write.mode("overwrite").text(path)


def write_sorted_file(rows: DataFrame, line: Column, order: Column, path: str) -> None:
    """Write ``line`` of every row as one text file in ascending ``order``; for small reports.

    The rows are sorted after they have come together, so the order does not
    depend on where they were.
    """
    write_text(rows.select(order.alias("_o"), line.alias("value")).repartition(1).sortWithinPartitions("_o").select("value"), path)


def write_rows(df: DataFrame, path: str, order: list[str], n: int = 0) -> None:
    """Write the first ``n`` rows in ``order`` (all rows when n is 0) as tab-separated lines."""
    if n < 0:
        raise ValueError("n must be >= 0")
    ordered = df.orderBy(*order)
    if n:
        ordered = ordered.limit(n)
    write_text(ordered.select(tsv_line(df).alias("value")), path)


def write_histogram(histogram: DataFrame, path: str) -> None:
    """Lines 'size, sessions' in ascending size, every bin included, as one file."""
    line = F.concat_ws(", ", F.col("n_checkins").cast("string"), F.col("n_sessions").cast("string"))
    write_sorted_file(histogram, line, F.col("n_checkins"), path)


def write_city_sentiment(totals: DataFrame, path: str) -> None:
    """Lines 'city weekday<TAB>sum' sorted by the text 'city weekday' (code point order)."""
    key = F.concat_ws(" ", "city", "weekday")
    write_sorted_file(totals, F.concat(key, F.lit("\t"), F.col("polarity_sum").cast("string")), key, path)


def write_session_lines(ranked: DataFrame, checkins: DataFrame, path: str) -> None:
    """One line per ranked session, '[row, row, ...]' in path order, rows tab-separated, one file.

    A session line is built in two levels so no task orders a whole session:
    rows are first joined into chunk strings per (session, hour of
    utc_time), in parallel, and each session's line is then the ordered join
    of its chunks. The ranked table is a top-k and is broadcast.
    """
    from wanderlens.operators.paths import hour_bucket

    members = checkins.join(F.broadcast(ranked.select("session_id", "rank")), "session_id")
    no_time = F.col("utc_time").isNull()
    chunk = F.when(no_time, F.lit(None)).otherwise(hour_bucket("utc_time"))
    item = F.struct(no_time.alias("_n"), F.col("utc_time").alias("_t"), F.col("seq").alias("_s"), tsv_line(checkins).alias("_v"))
    chunks = members.groupBy("session_id", "rank", chunk.alias("_c")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(item)), lambda x: x["_v"]), ", ").alias("_text")
    )
    piece = F.struct(F.col("_c").isNull().alias("_n"), F.col("_c").alias("_c"), F.col("_text").alias("_text"))
    lines = chunks.groupBy("session_id", "rank").agg(F.array_sort(F.collect_list(piece)).alias("_p"))
    text = F.concat(F.lit("["), F.array_join(F.transform("_p", lambda x: x["_text"]), ", "), F.lit("]"))
    write_sorted_file(lines, text, F.col("rank"), path)
