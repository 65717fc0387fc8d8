"""Packing documents into fixed-length token sequences with a bounded set of open windows."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wanderlens.llm.tokens import token_ids
from wanderlens.session import stored

WINDOW = 2048
OPEN_WINDOWS = 64
MAX_PADDING = 16
END_ID = 1
BATCH_BYTES = 4_000_000
WINDOWS_PER_MERGE = 50_000
MERGED = 1 << 62

PIECE = "id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, part bigint, window bigint, offset bigint, open boolean"
PIECE_ARROW = pa.schema(
    [
        ("id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
        ("doc_tokens", pa.int64()),
        ("part", pa.int64()),
        ("window", pa.int64()),
        ("offset", pa.int64()),
        ("open", pa.bool_()),
    ]
)


class Packer:
    """Places documents in at most ``limit`` open windows of ``size`` tokens.

    A document longer than a window fills whole windows first. The rest goes to
    the fullest window with room for it, or to a new one. If neither exists,
    the fullest window leaves: its gap is topped up with the head of the
    document when it is wider than ``padding`` tokens. :meth:`add` returns the
    windows that are done, as lists of (document, start, length).
    """

    def __init__(self, size: int = WINDOW, limit: int = OPEN_WINDOWS, padding: int = MAX_PADDING):
        self.size, self.limit, self.padding = size, limit, padding
        self.rooms: list[tuple[int, int]] = []  # (tokens free, window), ascending
        self.held: dict[int, list] = {}
        self.opened = 0

    def _put(self, at: int, piece: tuple) -> list | None:
        room, window = self.rooms.pop(at)
        self.held[window].append(piece)
        if room == piece[2]:
            return self.held.pop(window)
        insort(self.rooms, (room - piece[2], window))
        return None

    def add(self, doc, tokens: int) -> list[list]:
        start = tokens - tokens % self.size
        done = [[(doc, at, self.size)] for at in range(0, start, self.size)]
        while start < tokens:
            rest = tokens - start
            at = bisect_left(self.rooms, (rest, -1))
            if at == len(self.rooms) and len(self.rooms) == self.limit:
                room = self.rooms[0][0]
                if room > self.padding:
                    done.append(self._put(0, (doc, start, room)))
                    start += room
                else:
                    done.append(self.held.pop(self.rooms.pop(0)[1]))
                continue
            if at == len(self.rooms):
                self.opened += 1
                self.held[self.opened] = []
                self.rooms.append((self.size, self.opened))
            if full := self._put(at, (doc, start, rest)):
                done.append(full)
            start = tokens
        return done


def _pack_partition(folder: str | None, size: int, limit: int, padding: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, window, held = TaskContext.get().partitionId(), 0, 0
        coder, packer = token_ids(folder), Packer(size, limit, padding)
        end, rows = END_ID.to_bytes(4, "little"), []

        def lay(pieces: list, is_open: bool) -> int:
            nonlocal window
            offset = 0
            for (doc, ids), start, length in pieces:
                cut = ids[4 * start : 4 * (start + length)]
                rows.append((doc, start, length, cut, len(ids) // 4, part, window, offset, is_open))
                offset += length
            window += 1
            return 4 * offset

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECE_ARROW)], schema=PIECE_ARROW)
            rows.clear()
            return batch

        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = coder.encode(text.as_py() or "") + end
                for pieces in packer.add((doc.as_py(), ids), len(ids) // 4):
                    held += lay(pieces, False)
                if held >= BATCH_BYTES:
                    yield flush()
                    held = 0
        for pieces in packer.held.values():
            lay(pieces, True)
        if rows:
            yield flush()

    return run


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer_dir: str | None = None,
    size: int = WINDOW,
    open_windows: int = OPEN_WINDOWS,
    max_padding: int = MAX_PADDING,
) -> DataFrame:
    """Every document's tokens, cut into pieces that fill sequences of ``size`` tokens.

    Returns a row per piece: id, start (tokens of its document before it),
    length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and
    offset in the sequence. A document is its token ids and a closing id 1, so
    a null or empty text has one token. Each partition keeps at most
    ``open_windows`` windows (see :class:`Packer`). Those still open at its end
    are laid end to end in groups and cut anew, so that only the last sequence
    of each group is padded. Repeated and null ids are packed like others;
    other columns are ignored.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("bigint"), F.col(f"`{text_col}`").cast("string"))
    pieces = stored(rows.mapInArrow(_pack_partition(tokenizer_dir, size, open_windows, max_padding), PIECE), "pieces")
    columns = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    full = pieces.where("not open").withColumn("sequence_id", F.expr("shiftleft(part, 32) + window")).select(columns)
    left = pieces.where("open")
    windows = left.groupBy("part", "window").agg(F.sum("length").alias("fill"))
    groups = 1 + windows.count() // WINDOWS_PER_MERGE
    order = Window.partitionBy("merge").orderBy("part", "window")
    based = windows.withColumn("merge", F.pmod(F.xxhash64("part", "window"), F.lit(groups))).withColumn(
        "base", F.sum("fill").over(order) - F.col("fill")
    )
    merged = (
        left.join(based, ["part", "window"])
        .withColumn("at", F.col("base") + F.col("offset"))
        .withColumn("row", F.explode(F.expr(f"sequence(at div {size}, (at + length - 1) div {size})")))
        .withColumn("skip", F.greatest(F.lit(0), F.col("row") * size - F.col("at")))
        .withColumn("take", F.least(F.col("at") + F.col("length"), (F.col("row") + 1) * size) - F.col("at") - F.col("skip"))
        .select(
            "id",
            (F.col("start") + F.col("skip")).alias("start"),
            F.col("take").alias("length"),
            F.expr("substring(ids, int(4 * skip + 1), int(4 * take))").alias("ids"),
            "doc_tokens",
            F.expr(f"{MERGED} + shiftleft(merge, 32) + row").alias("sequence_id"),
            ((F.col("at") + F.col("skip")) % size).alias("offset"),
        )
    )
    return full.unionByName(merged)
