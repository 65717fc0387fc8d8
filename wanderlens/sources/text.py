"""Readers of raw text files: tab-separated exports and one-word-per-line lists.

The result has the shape of the export tables - ``line_no, file, line`` - so
the same parser (:mod:`wanderlens.sources.dumps`) handles files and tables.
Lines keep their file order: ``line_no`` is taken before any shuffle from
the file's block start and the position inside the read split, which sorts
the lines of every file in file order.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wanderlens.operators.ranking import global_rank

# Bits of monotonically_increasing_id that count rows within a partition.
_POSITION_BITS = 33
# Bits of a line number for the place within a file, the rest numbering the files.
_FILE_BITS = 42


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Lines of text files (any Hadoop URI, globs allowed) as ``line_no, file, line``.

    ``line_no`` is unique over all files and orders lines by file path, then by
    place in the file. Numbers are not consecutive.
    """
    lines = spark.read.option("lineSep", "\n").text(list(paths))
    # The two ways Spark names a file differ in the slashes after the scheme.
    names = sorted({re.sub(r"^(\w+):/+", r"\1:/", name) for name in lines.inputFiles()})
    files = spark.createDataFrame(list(zip(names, range(len(names)))), "_name string, _file_no bigint")
    raw = lines.select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    position = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    # A split has at most as many lines as bytes, so twice its offset leaves room for each.
    file_no = F.coalesce("_file_no", F.raise_error(F.concat(F.lit("unlisted file: "), "file")).cast("bigint"))
    line_no = file_no * F.lit(1 << _FILE_BITS) + 2 * F.col("_block") + position
    name = F.regexp_replace("file", r"^(\w+):/+", "$1:/")
    return raw.join(F.broadcast(files), name == F.col("_name"), "left").select(line_no.alias("line_no"), "file", F.col("value").alias("line"))


def read_word_list_files(spark: SparkSession, positive_path: str, negative_path: str) -> DataFrame:
    """Two word-list files as ``list, line_no, word``, each line taken exactly as written."""
    parts = []
    for name, path in (("positive", positive_path), ("negative", negative_path)):
        parts.append(read_lines(spark, path).select(F.lit(name).alias("list"), "line_no", F.col("line").alias("word")))
    return parts[0].unionByName(parts[1])


def read_export(spark: SparkSession, path: str, text: bool = False) -> DataFrame:
    """An export as ``line_no, file, line``: a Parquet table of lines, or with ``text`` the text files themselves."""
    return read_lines(spark, path) if text else spark.read.parquet(path).select("line_no", "file", "line")


def read_city_file(spark: SparkSession, path: str) -> DataFrame:
    """A tab-separated city file (name, latitude, longitude, country code, country) as the city table.

    ``city_ord`` is the line's position in the file, from 0 and without gaps,
    however many pieces the file is read in. A field that is missing or no
    number becomes null.
    """
    lines = global_rank(read_lines(spark, path).select("line_no", "line"), [F.asc("line_no")], "place")
    lines = lines.withColumn("_f", F.split(F.regexp_replace("line", r"\r\z", ""), "\t", -1))
    field = [F.get("_f", F.lit(i)) for i in range(5)]
    return lines.select(
        (F.col("place") - 1).alias("city_ord"),
        field[0].alias("city"),
        field[1].try_cast("double").alias("lat"),
        field[2].try_cast("double").alias("lon"),
        field[3].alias("country_code"),
        field[4].alias("country"),
    )
