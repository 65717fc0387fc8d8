"""Document fingerprints by one-permutation MinHash with optimal densification."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from wanderlens.llm.texts import per_text

BIN_BITS = 9
BINS = 1 << BIN_BITS
CODE_BITS = 4
SHINGLE_WORDS = 5
FACTOR = np.uint64(0x9E3779B97F4A7C15)
NUMBERS = np.arange(1, BINS + 1, dtype=np.uint64) * np.uint64(0xBF58476D1CE4E5B9)


def _probe_order() -> np.ndarray:
    """order[i, j]: when empty bin i tries bin j; each row is a random permutation fixed by a hash."""
    x = np.arange(BINS * BINS, dtype=np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x.reshape(BINS, BINS).argsort(axis=1).argsort(axis=1).astype(np.uint16)


def fingerprinter(words: int = SHINGLE_WORDS):
    """A function from a text to its fingerprint, a hex string."""

    def make():
        order = _probe_order()
        digest = xxhash.xxh64_intdigest

        def fingerprint(text: str | None) -> str:
            tokens = (text or "").lower().encode("utf-8", "surrogatepass").split()
            if not tokens:
                return ""
            word = np.fromiter(map(digest, tokens), np.uint64, len(tokens))
            n = max(1, len(tokens) - words + 1)
            hashes = word[:n]
            for k in range(1, min(words, len(tokens))):
                hashes = hashes * FACTOR + word[k : k + n]
            hashes = (hashes ^ (hashes >> np.uint64(32))) * FACTOR
            hashes ^= hashes >> np.uint64(29)
            hashes.sort()
            bins = (hashes >> np.uint64(64 - BIN_BITS)).astype(np.int64)
            least = np.flatnonzero(np.diff(bins, prepend=-1))  # the smallest hash of each bin
            filled = bins[least]
            lowest = np.zeros(BINS, np.uint64)
            lowest[filled] = hashes[least]
            empty = np.ones(BINS, bool)
            empty[filled] = False
            empty = np.flatnonzero(empty)
            if len(empty):
                lowest[empty] = lowest[filled[order[np.ix_(empty, filled)].argmin(axis=1)]]
            # With the bin's number mixed in, a hash that fills several bins gives each a code of its own.
            mixed = (lowest ^ NUMBERS) * FACTOR
            codes = ((mixed ^ (mixed >> np.uint64(32))) & np.uint64((1 << CODE_BITS) - 1)).astype(np.uint8)
            return (codes[::2] << 4 | codes[1::2]).tobytes().hex()

        return fingerprint

    return make


def fingerprint_column(text: Column | str, words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text's shingles of ``words`` lower-cased words: 512 codes of 4 bits, as 512 hex digits.

    Each shingle is hashed once; its top bits choose a bin, and a bin keeps its
    smallest hash. An empty bin takes that of the first filled bin in its own
    random order. The code is the lowest bits of the hash mixed with the bin's number. Equal texts have equal fingerprints.
    Shorter texts are one shingle; null and blank texts give an empty string.
    """
    return per_text(fingerprinter(words), "string", pa.string())(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated share of common shingles (Jaccard similarity, 0 to 1) of two fingerprints.

    Codes of different shingles agree by chance once in 16, which is corrected
    for. An empty fingerprint is like another empty one only; null gives null.
    """
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    chance = 1 / (1 << CODE_BITS)
    hits = F.size(F.filter(F.arrays_zip(F.split(a, ""), F.split(b, "")), lambda x: x["0"] == x["1"]))
    corrected = F.greatest(F.lit(0.0), (hits / F.lit(float(BINS)) - chance) / (1 - chance))
    return F.when(a == b, F.lit(1.0)).when((a == "") | (b == ""), F.lit(0.0)).when(a.isNotNull() & b.isNotNull(), corrected)
