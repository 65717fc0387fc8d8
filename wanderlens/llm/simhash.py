"""Near-duplicate groups by SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wanderlens.llm.texts import per_text, spare_name
from wanderlens.operators.components import connected_components
from wanderlens.session import stored

SEED = 42
ROWS_PER_BLOCK = 65_536
MIN_BLOCKS, MAX_BLOCKS = 8, 512
CHUNK = 16_384
PAIRS_AT_ONCE = 2_000_000
QUARTERS = (0, 16, 32, 48)
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def simhash(text: str | None, words: int = 4) -> int:
    """Fingerprint of a text as a signed 64-bit number.

    Bit k is set if it is set in more than half of the shingles' XXH64 hashes
    (repeats count). Only A-Z are lower-cased; words end at ASCII white space.
    A text with fewer than ``words`` words is one shingle; null or no word
    gives 0.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(tokens) - words + 1)
    spans = list(zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True))
    digest = xxhash.xxh64_intdigest
    set_bits = np.zeros(64, np.int64)
    for i in range(0, n, CHUNK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans[i : i + CHUNK]], ">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > n).tobytes(), "big", signed=True)


def simhash_column(text: Column | str, words: int = 4) -> Column:
    """:func:`simhash` of a text column, as bigint."""
    return per_text(lambda: lambda t: simhash(t, words), "bigint", pa.int64())(text)


def _merge(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the groups of rows ``i[k]`` and ``j[k]``; a group's label is its smallest row."""
    while len(i):
        a, b = labels[i], labels[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        if not len(i):
            return
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, up := labels[labels]):
            labels[:] = up


def _quarters(prints: np.ndarray) -> np.ndarray:
    return np.stack([np.bitwise_count((prints >> np.uint64(q)) & np.uint64(0xFFFF)) for q in QUARTERS], axis=1).astype(np.int16)


def linked_rows(left: np.ndarray, right: np.ndarray | None, radius: int) -> np.ndarray:
    """Labels that group the rows of two blocks of fingerprints (uint64).

    Rows of ``left`` are compared with those of ``right`` (None: with each
    other). Two fingerprints differ in at least as many bits as the set-bit
    counts of their four quarters differ in sum, so a tile (the rows of
    ``left`` with equal counts) meets only rows whose counts lie within
    ``radius``.
    """
    same = right is None
    right = left if same else right
    shift = 0 if same else len(left)
    labels = np.arange(shift + len(right))
    counts, at = _quarters(left), np.lexsort(_quarters(left).T)
    others = _quarters(right)
    tiles, inverse = np.unique(others, axis=0, return_inverse=True)
    by_tile = np.argsort(inverse.ravel(), kind="stable")
    ends = np.cumsum(np.bincount(inverse.ravel(), minlength=len(tiles)))
    cuts = np.flatnonzero(np.any(np.diff(counts[at], axis=0), axis=1)) + 1
    for rows in np.split(at, cuts):
        if not len(rows):
            continue
        near = np.flatnonzero(np.abs(tiles - counts[rows[0]]).sum(axis=1) <= radius)
        if not len(near):
            continue
        cols = np.concatenate([by_tile[(ends[k - 1] if k else 0) : ends[k]] for k in near])
        step = max(1, PAIRS_AT_ONCE // len(cols))
        for k in range(0, len(rows), step):
            part = rows[k : k + step]
            i, j = np.nonzero(np.bitwise_count(left[part][:, None] ^ right[cols][None, :]) <= radius)
            _merge(labels, part[i], cols[j] + shift)
    return labels


def _links(radius: int):
    """Links within one pair of blocks: each linked row to the first of its group, so no group yields all its pairs."""

    def run(group: pa.Table) -> pa.Table:
        ids, prints = group["id"].to_numpy(), group["print"].to_numpy().view(np.uint64)
        second = group["second"].to_numpy(zero_copy_only=False)
        order = np.argsort(second, kind="stable")
        ids, prints, cut = ids[order], prints[order], int((~second).sum())
        alone = group["alone"][0].as_py()
        labels = linked_rows(prints, None, radius) if alone else linked_rows(prints[:cut], prints[cut:], radius)
        moved = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.table({"a": pa.array(ids[moved], pa.int64()), "b": pa.array(ids[labels[moved]], pa.int64())})

    return run


def _block_pairs(cells: list, size: int, radius: int) -> list[tuple[int, int]]:
    """Pairs of blocks (first <= second) whose ranges of set-bit counts come within ``radius``.

    ``cells`` holds (high count, low count, start, rows) of the two halves, at most 33 * 33 rows.
    """
    ranges: dict[int, list[int]] = {}
    for high, low, start, rows in cells:
        for block in range(start // size, (start + rows - 1) // size + 1):
            r = ranges.setdefault(block, [high, high, low, low])
            r[:] = [min(r[0], high), max(r[1], high), min(r[2], low), max(r[3], low)]

    def gap(a: list[int], b: list[int], k: int) -> int:
        return max(0, a[k] - b[k + 1], b[k] - a[k + 1])

    names = sorted(ranges)
    return [
        (a, b) for a in names for b in names if a <= b and gap(ranges[a], ranges[b], 0) + gap(ranges[a], ranges[b], 2) <= radius
    ]


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits.

    ``prints`` has one row (id, print) per distinct fingerprint and should be
    stored. Rows are ordered by the set-bit counts of their halves and cut into
    blocks; each pair of blocks whose counts come within the radius is one
    group of work. There are at most 512 blocks, so the list of pairs stays
    small; blocks grow beyond that.
    """
    spark = prints.sparkSession
    high, low = F.bit_count(F.shiftrightunsigned("print", 32)), F.bit_count(F.col("print").bitwiseAND(0xFFFFFFFF))
    prints = prints.select("id", "print", high.alias("high"), low.alias("low"))
    counted = sorted(tuple(r) for r in prints.groupBy("high", "low").count().collect())
    total = sum(r[2] for r in counted)
    starts = np.cumsum([0, *(r[2] for r in counted)]).tolist()
    cells = [(h, lo, s, n) for (h, lo, n), s in zip(counted, starts)]
    blocks = min(MAX_BLOCKS, max(MIN_BLOCKS, -(-total // ROWS_PER_BLOCK)))
    size = max(1, -(-total // blocks))
    pairs = _block_pairs(cells, size, radius)
    sides = [(a, a, b, False) for a, b in pairs] + [(b, a, b, True) for a, b in pairs if a != b]
    cell_rows = spark.createDataFrame(cells, "high int, low int, start bigint, rows bigint")
    side_rows = spark.createDataFrame(sides, "block bigint, first bigint, last bigint, second boolean")
    place = F.col("start") + F.pmod(F.xxhash64("print"), F.col("rows"))
    dealt = (
        prints.join(F.broadcast(cell_rows), ["high", "low"])
        .select("id", "print", F.floor(place / size).alias("block"))
        .join(F.broadcast(side_rows), "block")
        .select("id", "print", "first", "last", "second", (F.col("first") == F.col("last")).alias("alone"))
    )
    return dealt.groupBy("first", "last").applyInArrow(_links(radius), "a bigint, b bigint")


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, radius: int = 4) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns (id, fingerprint, component): ``fingerprint`` as in
    :func:`simhash`, ``component`` the smallest id reachable over links of at
    most ``radius`` differing bits. Copies share a fingerprint and are compared
    once. Null and blank texts have fingerprint 0 and form groups like others.
    A row with a null id links nothing, but gets the component of its
    fingerprint (null if no row with an id has it). Repeated ids keep a row
    each. Other columns are ignored.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), simhash_column(F.col(f"`{text_col}`"), words).alias("print"))
    rows = stored(rows, "fingerprints")
    distinct = stored(rows.where("id is not null").groupBy("print").agg(F.min("id").alias("id")), "distinct")
    groups = connected_components(fingerprint_links(distinct.select("id", "print"), radius))
    of_print = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        "print", F.coalesce("component", "id").alias("component")
    )
    return rows.join(of_print, "print", "left").select("id", F.col("print").alias("fingerprint"), "component")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    All columns stay as they are. Of several rows with one id, one is kept. Rows
    with a null id cannot be grouped by id: one is kept for each different text.
    """
    groups = near_groups(docs, id_col, text_col, words, radius)
    gone = groups.where("id != component").select(F.col("id").cast("string").alias("gone")).distinct()
    key, gone_id, turn = (spare_name(docs, n) for n in ("row_key", "gone_id", "turn"))
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    keyed = docs.withColumn(key, F.coalesce(F.col(f"`{id_col}`").cast("string"), F.concat(F.lit("null "), F.sha2(text, 256))))
    kept = keyed.join(gone.withColumnRenamed("gone", gone_id), F.col(key) == F.col(gone_id), "left_anti")
    first = F.row_number().over(Window.partitionBy(key).orderBy(F.xxhash64(text)))
    return kept.withColumn(turn, first).where(F.col(turn) == 1).drop(key, turn)
