"""Whitening embeddings, with components found by spectral divide and conquer.

Only sums over the vectors are gathered: a row of numbers per dimension, so
the driver's work depends on the number of dimensions alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wanderlens.llm.texts import spare_name

EPS = np.finfo(float).eps
MAX_STEPS = 60
COMPONENTS = 32


def polar_factor(a: np.ndarray) -> np.ndarray | None:
    """The orthogonal polar factor of a symmetric matrix: the sign of every eigenvalue, on the same eigenvectors.

    QR-based dynamically weighted Halley iteration. ``low`` bounds the smallest
    singular value of the iterate from below and sets each step's weights. None
    if the matrix is too close to singular.
    """
    n = len(a)
    x = a / np.linalg.norm(a)
    try:
        low = 1 / (np.linalg.norm(np.linalg.inv(x)) * 1.01)
    except np.linalg.LinAlgError:
        return None
    if not low > 8 * n * EPS:
        return None
    for _ in range(MAX_STEPS):
        root = np.cbrt(4 * (1 - low**2) / low**4)
        weight = np.sqrt(1 + root) + np.sqrt(8 - 4 * root + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + root))) / 2
        inner = (weight - 1) ** 2 / 4
        outer = weight + inner - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(outer) * x, np.eye(n)]))
        step = inner / outer * x + (weight - inner / outer) / np.sqrt(outer) * (q[:n] @ q[n:].T)
        change, x = np.linalg.norm(step - x), (step + step.T) / 2
        low = min(1.0, low * (weight + inner * low**2) / (1 + outer * low**2))
        if change < 10 * n * EPS:
            break
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the subspaces of a symmetric matrix's eigenvalues above and below a value between them."""
    n, mean = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    for shift in (0, 0.05, -0.05, 0.15, -0.15, 0.3, -0.3):
        sign = polar_factor(a - (mean + shift * spread) * np.eye(n))
        if sign is None:
            continue
        above = round((np.trace(sign) + n) / 2)
        if not 0 < above < n:
            continue
        # The projector's longest columns span its space; a second pass removes what rounding left.
        projector = (sign + np.eye(n)) / 2
        start = np.random.default_rng(0).standard_normal((n, n))
        start[:, :above] = projector @ start[:, :above]
        start[:, above:] -= projector @ start[:, above:]
        basis, _ = np.linalg.qr(start)
        basis[:, :above] = projector @ basis[:, :above]
        basis, _ = np.linalg.qr(basis)
        upper, lower = basis[:, :above], basis[:, above:]
        if np.linalg.norm(lower.T @ a @ upper) < 100 * n * EPS * np.linalg.norm(a):
            return upper, lower
    return None


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and the unit eigenvectors (columns) of a symmetric matrix.

    The sign factor of the shifted matrix gives the projector on the subspace
    of the eigenvalues above the shift; the matrix is restricted to that space
    and its complement, and both are split in turn until one dimension is left
    or all eigenvalues of a part are equal to rounding.
    """
    scale = np.linalg.norm(a)

    def solve(part: np.ndarray, basis: np.ndarray) -> list[np.ndarray]:
        n = len(part)
        even = np.linalg.norm(part - np.trace(part) / n * np.eye(n)) <= 4 * n * EPS * scale
        halves = None if n == 1 or even else _split(part)
        if halves is None:
            return [basis]
        return [b for half in halves for b in solve(_symmetric(half.T @ part @ half), basis @ half)]

    vectors = np.hstack(solve(_symmetric(a), np.eye(len(a)))) if len(a) else a
    vectors, r = np.linalg.qr(vectors)
    vectors = vectors * np.sign(np.diag(r))
    values = np.einsum("ij,ik,kj->j", vectors, a, vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _symmetric(a: np.ndarray) -> np.ndarray:
    return (a + a.T) / 2


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], rows: int, columns: int) -> np.ndarray:
    """The sum over all batches of vectors (one array column) of what ``part`` gives for a batch's matrix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rows, columns))
        for batch in batches:
            if len(batch):
                total += part(_matrix(batch.column(0)))
        yield pa.RecordBatch.from_pydict({"row": pa.array(range(rows), pa.int32()), "sums": pa.array(total.tolist(), pa.list_(pa.float64()))})

    parts = vectors.mapInArrow(run, "row int, sums array<double>")
    sums = parts.groupBy("row").agg(F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(columns)]).alias("sums"))
    total = np.zeros((rows, columns))
    for r in sums.collect():  # a row per dimension
        total[r["row"]] = r["sums"]
    return total


def _matrix(lists: pa.Array, size: int = -1) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(lists), size)


def covariance(vectors: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    """Covariance (divisor ``n``) of vectors that are centred before they are multiplied."""

    def products(x: np.ndarray) -> np.ndarray:
        x = x - mean
        return x.T @ x

    return _symmetric(_summed(vectors, products, len(mean), len(mean)) / n)


@dataclass(frozen=True)
class Whitening:
    """What whitens vectors: their number, sums and mean, and a scaled component per column of ``projection``.

    ``explained`` is each component's share of the variance, and ``error`` how
    far the covariance of the whitened vectors is from the identity (largest entry).
    """

    n: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray
    error: float = 0.0

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) @ self.projection


def usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector has no null or non-finite entry, and the commonest length (of equally common ones, the largest)."""
    vector = F.col(f"`{vector_col}`")
    whole = vector.isNotNull() & (F.size(vector) > 0)
    whole &= ~F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    rows = vectors.where(whole)
    sizes = rows.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size(vector) == (sizes["size"] if sizes else 0))


def fit(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Learns a :class:`Whitening` with up to ``components`` components from all :func:`usable` vectors.

    Components without variance (to rounding) are left out, so a table with
    fewer different vectors than dimensions has fewer; an empty one has none.
    """
    lists = usable(vectors, vector_col).select(F.col(f"`{vector_col}`").cast("array<double>"))
    first = lists.first()
    if first is None:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    size = len(first[0])
    totals = _summed(lists, lambda x: np.append(x.sum(axis=0), len(x))[None, :], 1, size + 1)[0]
    n, sums = int(totals[-1]), totals[:-1]
    spread = covariance(lists, sums / n, n)
    values, parts = eigenvectors(spread)
    kept = min(components, int((values > size * EPS * max(values[0], 0)).sum()))
    model = Whitening(n, sums, parts[:, :kept] / np.sqrt(values[:kept]), values[:kept] / (np.trace(spread) or 1.0))
    if not kept:
        return model
    again = covariance(whitened(lists.toDF("v"), model, "v", "w").select("w"), np.zeros(kept), n)
    return Whitening(n, sums, model.projection, model.explained, float(np.abs(again - np.eye(kept)).max()))


def whitened(vectors: DataFrame, model: Whitening, vector_col: str = "embedding", into: str = "whitened") -> DataFrame:
    """``vectors`` with column ``into``: each vector's centred projections on the components, scaled to variance one.

    Null for rows whose vector the model cannot take (null, another length, or a null entry).
    """
    size = len(model.sums)

    @F.arrow_udf("array<double>")
    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            out = np.full((len(lists), model.projection.shape[1]), np.nan)
            known = lists.is_valid().to_numpy(zero_copy_only=False)
            out[known] = model(_matrix(lists.filter(pa.array(known)), size))
            ends = pa.array(np.arange(len(lists) + 1) * out.shape[1], pa.int32())
            yield pa.ListArray.from_arrays(ends, pa.array(out.ravel()), mask=pa.array(~known))

    vector = F.col(f"`{vector_col}`").cast("array<double>")
    fits = (F.size(vector) == size) & ~F.exists(vector, lambda x: x.isNull())
    ready = spare_name(vectors, "ready")
    rows = vectors.withColumn(ready, F.when(fits, vector))
    return rows.select(*[f"`{c}`" for c in vectors.columns], project(F.col(ready)).alias(into))
