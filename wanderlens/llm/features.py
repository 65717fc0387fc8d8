"""Hashed word features shared by the text classifiers, and bounded training samples."""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wanderlens.session import stored

DIMENSIONS = 1 << 18
LETTERS = re.compile(r"[^\W\d_]+")


def feature(name: str) -> int:
    """Index of a named feature."""
    return crc32(name.encode("utf-8", "surrogatepass")) % DIMENSIONS


def _rates(sizes: DataFrame, rows: int, chars: int) -> DataFrame:
    """Per group of ``sizes`` (group, chars), the share of documents that gives about ``rows`` and ``chars`` at most."""
    totals = sizes.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.sum("chars").alias("chars"))
    return totals.select("group", F.least(F.lit(1.0), rows / F.col("n"), chars / F.greatest("chars", F.lit(1))).alias("rate"))


def _chance(*columns: Column | str) -> Column:
    """A number from 0 to 1 fixed by a hash of ``columns``."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / float(1 << 30)


def bounded_sample(docs: DataFrame, group: Column, id_col: str, text_col: str, rows: int, chars: int) -> DataFrame:
    """About ``rows`` documents and ``chars`` characters of each group at most, whole texts, chosen by a hash of their ids.

    Documents without an id are chosen by a hash of their text. Returns (group,
    text, rate), ``rate`` being the share of the group that was taken.
    """
    texts = docs.select(group.alias("group"), F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    texts = texts.where("group is not null and text is not null")
    rates = _rates(texts.select("group", F.length("text").alias("chars")), rows, chars)
    chance = _chance("id", F.when(F.col("id").isNull(), F.col("text")))
    return texts.join(F.broadcast(rates), "group").where(chance < F.col("rate")).select("group", "text", "rate")


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, rows: int, chars: int) -> DataFrame:
    """:func:`bounded_sample` with the groups in a table of their own: ``labels`` has a label (an integer) per document id.

    The sample is chosen from ids and lengths, so no text is shuffled.
    Documents without an id, text or label are left out.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    texts = texts.where("id is not null and text is not null")
    groups = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("group")).where("group is not null")
    sizes = stored(texts.select("id", F.length("text").alias("chars")).join(groups, "id"), "labelled-sizes")
    chosen = sizes.join(F.broadcast(_rates(sizes, rows, chars)), "group").where(_chance("id") < F.col("rate"))
    # About ``rows`` ids of each label at most, whatever the size of the tables.
    return texts.join(F.broadcast(chosen.select("id", "group", "rate").distinct()), "id").select("group", "text", "rate")


def frequent(features: np.ndarray, docs: np.ndarray, least: int) -> np.ndarray:
    """Which feature indices occur in at least ``least`` different documents, as a boolean array over all indices."""
    pairs = np.unique(docs.astype(np.int64) * DIMENSIONS + features)
    return np.bincount(pairs % DIMENSIONS, minlength=DIMENSIONS) >= least
