"""Exact top-k search by inner product, with thresholds from global score histograms."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wanderlens.session import stored

BINS = 1024
QUERIES_PER_BLOCK = 2048
ROWS_PER_BLOCK = 16_384
SCORES_AT_ONCE = 1 << 21
EXACT_FLOAT = 1 << 53
KEYS = ("dim", "query_block", "row_block")


def _matrix(table: pa.Table, bound: int) -> np.ndarray:
    """Vectors as a matrix. Doubles hold every score exactly up to 2^53; beyond that, slower integers do."""
    lists = table["vector"].combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)
    return values.astype(np.float64) if bound < EXACT_FLOAT else values.astype(np.int64)


def _scores(rows: pa.Table, queries: pa.Table, bound: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slices of row ids with their scores, a line per query; a query's own row gets the lowest score there is."""
    ids, own = rows["id"].to_numpy(), queries["id"].to_numpy()
    left, right = _matrix(queries, bound), _matrix(rows, bound)
    step = max(1, SCORES_AT_ONCE // max(1, len(own)))
    for i in range(0, len(ids), step):
        scores = (left @ right[i : i + step].T).astype(np.int64)
        yield ids[i : i + step], np.where(own[:, None] == ids[None, i : i + step], np.iinfo(np.int64).min, scores)


def _histogram(bound: int, span: int, width: int):
    """Per query, how many scores fall in each bin of its range, from the top until its own count is reached.

    The wanted value cannot lie below the bin where one block alone has enough
    scores, so lower bins need not be sent.
    """

    def count(rows: pa.Table, queries: pa.Table) -> pa.Table:
        n = len(queries)
        if not n or not len(rows):
            return pa.table({"id": pa.array([], pa.int64()), "bin": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        low, need = queries["low"].to_numpy(), queries["need"].to_numpy()
        counts = np.zeros(n * BINS, np.int64)
        first = np.arange(n)[:, None] * BINS
        for _, scores in _scores(rows, queries, bound):
            inside = (scores >= low[:, None]) & (scores < low[:, None] + span)
            bins = (np.where(inside, scores, low[:, None]) - low[:, None]) // width
            counts += np.bincount((first + bins)[inside], minlength=n * BINS)
        counts = counts.reshape(n, BINS)
        above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        query, column = np.nonzero((counts > 0) & (above < need[:, None]))
        return pa.table({"id": queries["id"].to_numpy()[query], "bin": column.astype(np.int64), "n": counts[query, column]})

    return count


def _select(bound: int):
    """Scores above a query's k-th value, and of those equal to it the smallest ids, as many as are wanted."""

    def pick(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(queries) and len(rows):
            rows = rows.sort_by("id")
            own, low, need = (queries[c].to_numpy() for c in ("id", "low", "need"))
            ties = np.zeros(len(own), np.int64)
            for ids, scores in _scores(rows, queries, bound):
                equal = scores == low[:, None]
                turn = ties[:, None] + np.cumsum(equal, axis=1)
                query, column = np.nonzero((scores > low[:, None]) | (equal & (turn <= need[:, None])))
                ties = turn[:, -1]
                found.append((own[query], ids[column], scores[query, column]))
        parts = [np.concatenate(c) for c in zip(*found)] if found else [np.array([], np.int64)] * 3
        return pa.table(dict(zip(("query_id", "id", "score"), parts)))

    return pick


def _paired(rows: DataFrame, queries: DataFrame, row_blocks: int, query_blocks: int):
    """Every block of rows with every block of queries, as groups of bounded size."""
    of_query = F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))
    of_row = F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1)))
    rows = rows.withColumn("row_block", F.pmod(F.xxhash64("id"), F.lit(row_blocks)).cast("int")).withColumn("query_block", of_query)
    queries = queries.withColumn("query_block", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int")).withColumn("row_block", of_row)
    return rows.groupBy(*KEYS).cogroup(queries.groupBy(*KEYS))


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for every query.

    Both tables have two columns: a bigint id and an array of bigint. Returns
    (query_id, rank from 1, id, score); equal scores rank by smaller id. The
    row with the query's own id is no match; a query with fewer than ``k``
    others gets them all. Rows with a null id, vector or component are left
    out; of rows that share an id, one is used. Only vectors of equal length
    are compared. Scores must fit in 64 bits.

    Everything is scored in each pass, block by block. The first passes count
    scores in 1024 bins per query and narrow each query's range to the bin that
    holds its k-th value; the last one keeps what reaches that value.
    """

    def usable(df: DataFrame) -> DataFrame:
        df = df.toDF("id", "vector").where("id is not null and vector is not null and not exists(vector, x -> x is null)")
        return df.groupBy("id").agg(F.min("vector").alias("vector")).withColumn("dim", F.size("vector")).where("dim > 0")

    rows, queries = stored(usable(vectors), "vectors"), stored(usable(queries), "queries")
    square = F.expr("aggregate(vector, 0D, (s, x) -> s + double(x) * double(x))")
    facts = rows.select(F.count(F.lit(1)), F.max(square)).first()
    asked = queries.select(F.count(F.lit(1)), F.max(square)).first()
    bound = int(((facts[1] or 0.0) * (asked[1] or 0.0)) ** 0.5 * (1 + 1e-9)) + 1  # no score is larger (Cauchy-Schwarz)
    blocks = -(-max(facts[0], 1) // ROWS_PER_BLOCK), -(-max(asked[0], 1) // QUERIES_PER_BLOCK)
    state = queries.select("id", "dim", "vector", F.lit(-bound).cast("bigint").alias("low"), F.lit(k).cast("bigint").alias("need"))
    span = 2 * bound + 1
    while span > 1:
        width = -(-span // BINS)
        counts = _paired(rows, state, *blocks).applyInArrow(_histogram(bound, span, width), "id bigint, bin bigint, n bigint")
        counts = counts.groupBy("id", "bin").agg(F.sum("n").alias("n"))
        reached = F.sum("n").over(Window.partitionBy("id").orderBy(F.desc("bin")))
        narrowed = (
            counts.withColumn("reached", reached)
            .join(state.select("id", "need"), "id")
            .where("reached - n < need")
            .groupBy("id")
            .agg(F.min_by(F.struct("bin", (F.col("need") - F.col("reached") + F.col("n")).alias("need")), "bin").alias("at"))
        )
        state = state.join(narrowed, "id").select(
            "id", "dim", "vector", (F.col("low") + F.col("at.bin") * width).alias("low"), F.col("at.need").alias("need")
        )
        state, span = stored(state, "thresholds"), width
    found = _paired(rows, state, *blocks).applyInArrow(_select(bound), "query_id bigint, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
