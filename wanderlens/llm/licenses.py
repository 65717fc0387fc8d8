"""Finding licence notices in texts by voting on diagonals of matching word runs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RUN = 3
SLACK = 4
FACTOR = np.uint64(0x9E3779B97F4A7C15)

# What no word holds: ASCII characters other than letters and digits.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


@dataclass(frozen=True)
class Notice:
    """A text that tells of licence ``label`` where at least ``share`` of its words are found in order."""

    label: str
    text: str
    share: float = 1.0


# Short phrases that name a licence.
PHRASES = (
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
)

# Further phrases, and the opening sentences of common licences, which are often reworded slightly.
NOTICES = (
    Notice("gpl-2", "gnu general public license version 2"),
    Notice("gpl-3", "gnu general public license version 3"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("agpl", "gnu affero general public license"),
    Notice("mpl-2", "mozilla public license version 2"),
    Notice("bsd", "under the bsd license"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by", "creative commons attribution 4 0 international"),
    Notice("cc0", "cc0 1 0 universal"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", 0.8),
    Notice("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at", 0.8),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", 0.8),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", 0.8),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", 0.8),
)


def _run_hashes(words: list[bytes], run: int) -> np.ndarray:
    """A polynomial hash of every run of ``run`` words."""
    word = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = max(0, len(words) - run + 1)
    hashes = np.zeros(n, np.uint64)
    for k in range(run):
        hashes = hashes * FACTOR + word[k : k + n]
    return hashes.view(np.int64)


def word_runs(text: Column, run: int = RUN) -> Column:
    """Hashes of all runs of ``run`` words of a text, with the byte positions where each word starts and ends."""

    @F.arrow_udf("struct<hashes: array<bigint>, starts: array<int>, ends: array<int>>")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts: tuple[list, ...] = ([], [], [])
            for value in batch:
                plain = (value.as_py() or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES)
                edges = np.diff(np.frombuffer(b" " + plain + b" ", np.uint8) != 32).nonzero()[0].astype(np.int32)
                for part, found in zip(parts, (_run_hashes(plain.split(), run), edges[::2], edges[1::2])):
                    part.append(found)
            columns = []
            for part, kind in zip(parts, (np.int64, np.int32, np.int32)):
                ends = np.cumsum([0, *map(len, part)], dtype=np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, kind), *part]))))
            yield pa.StructArray.from_arrays(columns, ["hashes", "starts", "ends"])

    return hashed.asNondeterministic()(text)


def _notice_runs(spark: SparkSession, notices: Sequence[Notice], run: int) -> DataFrame:
    """Every run of words of the notices, with its place and the notice's facts. The notices are code, so this stays small."""
    rows = []
    for number, notice in enumerate(notices):
        words = notice.text.encode().translate(WORD_BYTES).split()
        if len(words) < run:
            raise ValueError(f"a notice needs at least {run} words: {notice.text!r}")
        slack = SLACK if notice.share < 1 else 0
        for at, code in enumerate(_run_hashes(words, run).tolist()):
            rows.append((code, b" ".join(words[at : at + run]).decode(), number, at, len(words), notice.label, notice.share, slack))
    return spark.createDataFrame(
        rows, "code bigint, words string, notice int, place int, length int, label string, share double, slack int"
    )


def license_spans(docs: DataFrame, notices: Sequence[Notice], id_col: str = "doc_id", text_col: str = "text", run: int = RUN) -> DataFrame:
    """Where the notices stand in each text: (id, text_hash, notice, label, first, last, likeness).

    ``notice`` is the index in ``notices``, ``first`` and ``last`` are word
    numbers from 0, and ``likeness`` is the share of the notice's words found.

    Each run of ``run`` words is joined to the places of the notices that have
    it, and its words are compared. Its place in the text less that in the
    notice is the diagonal it votes for: a whole copy puts all votes on one,
    and added or missing words shift the rest to one nearby. A notice that
    allows for changes therefore merges diagonals up to a few words apart. What
    then covers enough of the notice counts.

    Texts are told apart by id and hash, so rows with the same id don't mix;
    equal rows give one result. Null texts hold nothing.
    """
    text = F.col(f"`{text_col}`").cast("string")
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text")).where("text is not null")
    rows = rows.select("*", word_runs(F.col("text"), run).alias("runs"))
    rows = rows.select("id", "text_hash", "text", "runs.starts", "runs.ends", F.posexplode("runs.hashes").alias("at", "code"))
    joined = rows.join(F.broadcast(_notice_runs(docs.sparkSession, notices, run)), "code")
    written = F.expr(f"decode(substring(binary(text), starts[at] + 1, ends[at + {run - 1}] - starts[at]), 'utf-8')")
    lower = F.translate(written, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    # Inside coalesce, so that the words are compared for rows with equal hashes alone, not made a join key of every row.
    votes = joined.where(F.coalesce(F.regexp_replace(lower, GAP, " ") == F.col("words"), F.lit(False)))
    found = ["id", "text_hash", "notice", "label", "length", "share"]
    diagonals = votes.groupBy(*found, "slack", (F.col("at") - F.col("place")).alias("diagonal")).agg(F.collect_set("place").alias("places"))
    along = Window.partitionBy("id", "text_hash", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.col("slack"), F.lit(True))
    merged = diagonals.withColumn("apart", apart.cast("int")).withColumn("group", F.sum("apart").over(along)).groupBy(*found, "group")
    covered = F.expr(f"size(array_distinct(flatten(transform(places, p -> sequence(p, p + {run - 1})))))")
    spans = merged.agg(
        F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
        F.min(F.col("diagonal") + F.array_min("places")).alias("first"),
        F.max(F.col("diagonal") + F.array_max("places") + run - 1).alias("last"),
    )
    spans = spans.withColumn("likeness", covered / F.col("length")).where(F.col("likeness") >= F.col("share"))
    return spans.select("id", "text_hash", "notice", "label", F.col("first").cast("bigint"), F.col("last").cast("bigint"), "likeness")


def license_labels(
    docs: DataFrame,
    phrases: Sequence[Notice] = PHRASES,
    notices: Sequence[Notice] = NOTICES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: what ``phrases`` and ``notices`` say about its licence.

    Columns: id, n_words, places (how often a phrase occurs), first and last
    (word numbers of the first and last occurrence, null if none),
    phrase_labels and labels (distinct and sorted, the latter from notices
    too), and likeness (of the best match, 0 if none).

    Null and empty texts have no words and no labels. Repeated rows each get
    their result, and other columns are ignored.
    """
    spans = license_spans(docs, [*phrases, *notices], id_col, text_col)
    phrase = F.col("notice") < len(phrases)
    found = spans.groupBy(F.col("id").alias("own"), F.col("text_hash").alias("own_hash")).agg(
        F.count(F.when(phrase, 1)).alias("places"),
        F.min(F.when(phrase, F.col("first"))).alias("first"),
        F.max(F.when(phrase, F.col("first"))).alias("last"),
        F.array_sort(F.collect_set(F.when(phrase, F.col("label")))).alias("phrase_labels"),
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.max("likeness").alias("likeness"),
    )
    text = F.col(f"`{text_col}`").cast("string")
    words = F.size(word_runs(text)["starts"]).cast("bigint")
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("text_hash"), words.alias("n_words"))
    none = F.array().cast("array<string>")
    return rows.join(found, rows["id"].eqNullSafe(found["own"]) & (F.col("text_hash") == F.col("own_hash")), "left").select(
        "id",
        "n_words",
        F.coalesce("places", F.lit(0)).alias("places"),
        "first",
        "last",
        F.coalesce("phrase_labels", none).alias("phrase_labels"),
        F.coalesce("labels", none).alias("labels"),
        F.coalesce("likeness", F.lit(0.0)).alias("likeness"),
    )
