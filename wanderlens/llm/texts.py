"""Running a Python function over a text column in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE = 256
CACHE_ENTRIES = 300_000


def per_text(make: Callable[[], Callable], returns: str, arrow_type: pa.DataType) -> Callable[..., Column]:
    """A column function that applies ``make()`` to every text.

    ``make`` runs once per task, so it can load a model; the function it
    returns takes a text (None for null) and gives a value of ``arrow_type``.
    """

    @F.arrow_udf(returns)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = make()
        for batch in batches:
            parts = [
                pa.array([one(x) for x in batch.slice(i, SLICE).to_pylist()], arrow_type)
                for i in range(0, len(batch), SLICE)
            ]
            yield pa.concat_arrays(parts) if parts else pa.array([], arrow_type)

    # Marked so that Spark evaluates it once per row, not once per use of the result.
    return apply.asNondeterministic()


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


class Remembered(dict):
    """What ``compute`` gives for a word, kept for the next time it occurs.

    Call :meth:`trim` between texts: it empties a table that has grown too large.
    """

    def __init__(self, compute: Callable, entries: int = CACHE_ENTRIES):
        super().__init__()
        self.compute, self.entries = compute, entries

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= 64:
            self[key] = value
        return value

    def trim(self) -> None:
        if len(self) > self.entries:
            self.clear()
