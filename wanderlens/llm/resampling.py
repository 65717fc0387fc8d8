"""Drawing the documents that look most like a target collection (importance resampling over hashed n-grams)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wanderlens.operators.ranking import global_rank
from wanderlens.session import stored

BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20
SHARE_PERCENT = 10
SEED = 2024
TEXT_BYTES = 4_000_000

# ASCII letters (in lower case), digits and all bytes of other characters make words; the rest become spaces.
WORD_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


class GramTable:
    """An open-addressed table of the different n-grams of a batch.

    A slot is found by the n-gram's 64-bit hash and linear probing, and counts
    as found only when the bytes are equal too. :meth:`intern` takes all
    n-grams at once and gives the slot of each; ``bucket`` and ``count`` hold
    what belongs to a slot.
    """

    def __init__(self, grams: list[bytes], buckets: int):
        size = 1 << max(4, (2 * len(grams)).bit_length())
        self.bucket = np.zeros(size, np.int64)
        self.slots = self.intern(grams, size)
        self.count = np.bincount(self.slots, minlength=size)
        used = np.flatnonzero(self.count)
        self.bucket[used] = [crc32(g) % buckets for g in self.grams[self.owner[used]]]

    def intern(self, grams: list[bytes], size: int) -> np.ndarray:
        self.grams = np.empty(len(grams), object)
        self.grams[:] = grams
        self.owner = np.full(size, -1)  # the occurrence whose bytes stand for the slot
        keys = np.fromiter(map(xxhash.xxh64_intdigest, grams), np.uint64, len(grams))
        slots = (keys & np.uint64(size - 1)).astype(np.int64)
        seeking = np.arange(len(grams))
        while len(seeking):
            at = slots[seeking]
            free = self.owner[at] < 0
            self.owner[at[free]] = seeking[free]  # of several that want a slot, one gets it
            holder = self.owner[at]
            found = keys[holder] == keys[seeking]
            found[found] = self.grams[holder[found]] == self.grams[seeking[found]]
            seeking = seeking[~found]
            slots[seeking] = (slots[seeking] + 1) % size
        return slots


def _grams(text: str | None, longest: int) -> tuple[int, list[bytes]]:
    """How many words a text has, and all its runs of 1 to ``longest`` words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
    runs = [b" ".join(words[i : i + n]) for n in range(2, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), words + runs


def _interned(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[GramTable, np.ndarray, np.ndarray]]:
    """Tables of the n-grams of consecutive texts, about four megabytes at a time, with words and n-grams per text."""
    words, sizes, held, length = [], [], [], 0
    for i, text in enumerate(texts):
        text = text.as_py()
        n, grams = _grams(text, longest)
        words.append(n)
        sizes.append(len(grams))
        held += grams
        length += len(text or "")
        if length >= TEXT_BYTES or i == len(texts) - 1:
            yield GramTable(held, buckets), np.array(words), np.array(sizes)
            words, sizes, held, length = [], [], [], 0


def bucket_counts(texts: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts (a table with one text column) fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for table, _, _ in _interned(batch.column(0), longest, buckets):
                np.add.at(total, table.bucket, table.count)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    found = texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for row in found.collect():  # a row per bucket at most
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(all_counts: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the logarithm of how much commoner its n-grams are in the target, rounded down.

    One n-gram is added to every bucket on both sides.
    """
    n = len(all_counts)
    everything, target = float(all_counts.sum() + n), float(target_counts.sum() + n)
    pairs = zip(all_counts.tolist(), target_counts.tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * everything / ((s + 1) * target))) for s, t in pairs], np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST_RUN) -> DataFrame:
    """Words, n-grams and mean gain (rounded down; 0 without n-grams) of every (id, text) row."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for table, words, sizes in _interned(batch.column(1), longest, len(gains)):
                ends = np.cumsum(sizes)
                sums = np.concatenate([[0], np.cumsum(gains[table.bucket[table.slots]])])
                total = sums[ends] - sums[ends - sizes]
                columns = [batch.column(0).slice(done, len(words)), words, sizes, total // np.maximum(sizes, 1)]
                done += len(words)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "n_words", "n_features", "weight"])

    return docs.mapInArrow(weigh, "id bigint, n_words bigint, n_features bigint, weight bigint")


def gumbel_noise(id_col: Column, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, fixed by seed and id: adding it to log weights and taking the highest draws without replacement."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def importance_ranks(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_col: str = "text",
    share_percent: int = SHARE_PERCENT,
    least_words: int = LEAST_WORDS,
    longest: int = LONGEST_RUN,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """Every document's (id, n_words, n_features, weight, score, rank); those with a rank are drawn.

    Features are runs of 1 to ``longest`` words, hashed to buckets. A
    document's weight is the mean gain of its features (see
    :func:`bucket_gains`), its score the weight plus :func:`gumbel_noise`. Of
    the documents with at least ``least_words`` words, ``share_percent``
    percent are drawn, highest scores first, ties by smaller id.

    A null text has no words, and a null id counts as an empty one in the noise
    and goes last in ties. Rows that share an id are ranked one by one. Other
    columns are ignored. An empty target gives all features about equal gains.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    wanted = target.select(F.col(f"`{target_col}`").cast("string"))
    gains = bucket_gains(bucket_counts(rows.select("text"), longest, buckets), bucket_counts(wanted, longest, buckets))
    scored = document_weights(rows, gains, longest).withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed))
    scored = stored(scored, "importance")
    able = F.col("n_words") >= least_words
    drawn = scored.where(able).count() * share_percent // 100
    ranked = global_rank(scored.where(able), [F.desc("score"), F.asc_nulls_last("id"), F.asc("weight"), F.asc("n_features")])
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.where(~able).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.select(rest.columns).unionByName(rest)


def resampled(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """The drawn documents with all their columns; rows that share an id stay together. See :func:`importance_ranks`."""
    drawn = importance_ranks(docs, target, id_col=id_col, **settings).where("rank is not null").select("id")
    return docs.join(drawn, F.col(f"`{id_col}`").cast("bigint") == drawn["id"], "left_semi")
