"""Interleaving sources so that every prefix of the result follows target weights."""

from __future__ import annotations

import heapq
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wanderlens.llm.texts import spare_name

BLOCK_CHARS = 16_384
WEIGHT_UNITS = 2**32
STRETCH = 250
TEMPERATURE = 0.5
BUCKET_CHARS = 64_000_000
MIN_BUCKETS = 64

PATH = "array<struct<own: bigint, joint: bigint, first: int>>"


def _source_key(source: Column) -> Column:
    """A text that is never null and differs for null and every source name."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _paths(units: list[int]) -> list[list[tuple[int, int, int]]]:
    """Steps (own weight, joint weight, whether it goes first on a tie) from every leaf to the root of a Huffman tree."""
    open_nodes = [(u, i) for i, u in enumerate(units)]
    heapq.heapify(open_nodes)
    above: list[tuple[int, tuple[int, int, int]] | None] = [None] * (2 * len(units))
    joint = len(units)
    while len(open_nodes) > 1:
        (a, i), (b, j) = heapq.heappop(open_nodes), heapq.heappop(open_nodes)
        above[i], above[j] = (joint, (a, a + b, 1)), (joint, (b, a + b, 0))
        heapq.heappush(open_nodes, (a + b, joint))
        joint += 1
    paths = []
    for node in range(len(units)):
        path = []
        while up := above[node]:
            node, step = up
            path.append(step)
        paths.append(path)
    return paths


def source_paths(sizes: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """What places the blocks of every source, as (key, path); see :func:`block_position`.

    ``sizes`` has (key, chars) per source; ``weights`` (source, weight) gives
    relative target weights, by default the square root of the characters. They
    are kept to one part in four billion. A source without a positive, finite
    weight gets that least part, so it follows after the others. The driver
    holds a row per source.
    """
    if weights is None:
        wanted = sizes.select("key", F.pow(F.greatest("chars", F.lit(1)), F.lit(TEMPERATURE)).alias("weight"))
    else:
        source, weight = weights.columns[:2]
        given = weights.groupBy(_source_key(F.col(f"`{source}`")).alias("key")).agg(F.max(f"`{weight}`").alias("weight"))
        wanted = sizes.select("key").join(given, "key", "left")
    found = sorted((key, float(weight or 0)) for key, weight in wanted.select("key", "weight").collect())
    positive = [w if 0 < w < math.inf else 0.0 for _, w in found]
    largest = max(positive, default=0.0) or 1.0
    total = math.fsum(w / largest for w in positive) or 1.0
    paths = _paths([max(1, round(WEIGHT_UNITS * (w / largest / total))) for w in positive])
    return sizes.sparkSession.createDataFrame([(key, path) for (key, _), path in zip(found, paths)], f"key string, path {PATH}")


def block_position(path: Column, block: Column) -> Column:
    """Place in the mixture of a source's block number ``block`` (from 0).

    Sources are the leaves of a binary tree. Where two branches meet, each takes
    its share of every beginning of the joint order, rounded to whole blocks, so
    every place is taken once. A branch is off by at most half a block there,
    plus its share of what the joint order is off by. In a Huffman tree these
    shares fall so fast that a source stays less than 1.7 blocks away from its
    weight after any number of blocks.
    """

    def joined(n: Column, step: Column) -> Column:
        # Decimals, since the product can exceed 64 bits.
        twice = step["joint"].cast("decimal(16, 0)") * (2 * n + 1) - step["first"]
        return F.call_function("div", twice, (2 * step["own"]).cast("decimal(16, 0)"))

    return F.aggregate(path, block, joined)


def mix_positions(
    docs: DataFrame,
    into: str,
    weights: DataFrame | None = None,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``docs`` with column ``into``: a struct (position, block, before) that orders the mixture.

    Each source's documents, in an order given by a hash of their ids, are cut
    into blocks of ``block_chars`` characters; a document belongs to the block
    in which it starts. As long as every source has blocks left, a source is
    less than two blocks away from its weight after any number of blocks (see
    :func:`block_position`). A source that runs out leaves its places empty: the
    others go on in the same proportions, and no row is dropped or repeated. A null
    source is a source of its own; a null or empty text counts as one character.
    """
    key, bucket, chars, spread = (spare_name(docs, n) for n in ("source_key", "source_bucket", "size_chars", "spread"))
    rows = (
        docs.withColumn(key, _source_key(F.col(f"`{source_col}`")))
        .withColumn(chars, F.greatest(F.coalesce(F.length(F.col(f"`{text_col}`")), F.lit(0)), F.lit(1)).cast("bigint"))
        .withColumn(spread, F.xxhash64(F.col(f"`{id_col}`")))
    )
    sizes = rows.groupBy(F.col(key).alias("key")).agg(F.sum(chars).alias("chars"))
    largest = sizes.agg(F.max("chars")).first()[0] or 0
    buckets = MIN_BUCKETS + largest // BUCKET_CHARS
    rows = rows.withColumn(bucket, F.pmod(F.col(spread), F.lit(buckets)))
    totals = rows.groupBy(F.col(key).alias("key"), F.col(bucket).alias("bucket")).agg(F.sum(chars).alias("chars"))
    earlier = F.sum("chars").over(Window.partitionBy("key").orderBy("bucket")) - F.col("chars")
    starts = totals.select("key", "bucket", earlier.alias("earlier")).join(F.broadcast(source_paths(sizes, weights)), "key")
    starts = starts.select(F.struct(*starts.columns).alias(into), F.col("key").alias("k"), F.col("bucket").alias("b"))
    text_hash = F.xxhash64(F.col(f"`{text_col}`"))
    running = F.sum(chars).over(
        Window.partitionBy(key, bucket).orderBy(spread, text_hash).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    before = F.col(f"{into}.earlier") + F.col(spread) - F.col(chars)
    block = F.floor(before / block_chars)
    position = block_position(F.col(f"{into}.path"), block)
    return (
        rows.withColumn(spread, running)
        .join(starts, (F.col(key) == F.col("k")) & (F.col(bucket) == F.col("b")))
        .select(*[f"`{c}`" for c in docs.columns], F.struct(position.alias("position"), block.alias("block"), before.alias("before")).alias(into))
    )


def mixed(docs: DataFrame, weights: DataFrame | None = None, **columns: str) -> DataFrame:
    """``docs``, same rows and columns, laid out in mixed order (see :func:`mix_positions`).

    Each partition holds whole stretches of the order, sorted, so any reader that
    goes through a written file meets the sources at their target weights.
    """
    into = spare_name(docs, "mix")
    placed = mix_positions(docs, into, weights, **columns)
    stretch = F.floor(F.col(f"{into}.position") / STRETCH)
    return placed.repartition(stretch).sortWithinPartitions(f"{into}.position", f"{into}.before").drop(into)
