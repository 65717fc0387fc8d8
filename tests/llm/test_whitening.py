"""Components and whitened vectors equal those of dense linear algebra."""

import numpy as np
import pytest

from wanderlens.llm import queries, whitening

SPECTRA = {
    "spread": np.logspace(3, -8, 24),
    "two values": np.repeat([5.0, 1.0], 12),
    "cluster": np.r_[100, np.linspace(1.000001, 1, 23)],
    "one large": np.r_[1e6, np.ones(23)],
    "low rank": np.r_[3, 2, 1, np.zeros(21)],
    "zero": np.zeros(24),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenvectors_of_any_spectrum(name):
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((24, 24)))
    a = turn * SPECTRA[name] @ turn.T
    a = (a + a.T) / 2
    values, vectors = whitening.eigenvectors(a)
    scale = np.linalg.norm(a) or 1.0
    assert np.abs(values - SPECTRA[name]).max() < 1e-13 * scale
    assert np.abs(a @ vectors - vectors * values).max() < 1e-13 * scale
    assert np.abs(vectors.T @ vectors - np.eye(24)).max() < 1e-13


def test_eigenvectors_of_small_matrices():
    rng = np.random.default_rng(2)
    for _ in range(300):
        a = rng.integers(-3, 4, (n := rng.integers(1, 12), n)).astype(float)
        values, vectors = whitening.eigenvectors(a + a.T)
        assert np.abs((a + a.T) @ vectors - vectors * values).max() < 1e-12 * (1 + np.abs(values).max())


def test_query_equals_dense_linear_algebra(spark, scratch_dir):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist(), 1.0, "x") for i, v in enumerate((rng.standard_normal((500, 40)) * np.linspace(1, 3, 40)).astype(np.float32))]
    bad = [None, [], [None] * 40, [1.0] * 39 + [float("nan")], [1.0] * 39 + [float("-inf")], [1.0, 2.0]]
    rows += [(900 + i, v, None, None) for i, v in enumerate(bad)] + [rows[4]]
    schema = "vec_id bigint, embedding array<float>, n double, whitened string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/embeddings.parquet")
    got = queries.whitened_embeddings(spark, scratch_dir).toPandas()

    kept = [r for r in rows if r[0] < 900]
    x = np.floor(64 * np.array([r[1] for r in kept], float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:32], vectors[:, ::-1][:, :32]
    want = dict(zip((r[0] for r in kept), centred @ vectors / np.sqrt(values)))
    assert len(got) == n * 32 and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    deviation = dict(zip((r[0] for r in kept), ((n * x - sums) ** 2).sum(axis=1).tolist()))
    assert all(deviation[i] == d for i, d in zip(got["vec_id"], got["deviation"]))
    table = np.array([want[i][c - 1] for i, c in zip(got["vec_id"], got["component"])])
    for c, part in got.assign(want=table).groupby("component"):
        sign = np.sign((part["want"] * part["whitened"]).sum())
        assert np.abs(sign * part["whitened"] - part["want"]).max() < 1e-9
        assert np.allclose(part["explained"], values[c - 1] / np.trace(centred.T @ centred / n), rtol=1e-9)


def test_few_or_no_vectors(spark):
    schema = "id int, embedding array<double>, ready int"
    few = spark.createDataFrame([(1, [1.0, 2.0, 3.0], 0), (2, [2.0, 2.0, 3.0], 0), (3, None, 0), (4, [1.0], 0)], schema)
    model = whitening.fit(few)
    out = whitening.whitened(few, model)
    assert out.columns == [*few.columns, "whitened"]
    got = {r["id"]: r["whitened"] for r in out.collect()}
    assert got[3] is None and got[4] is None and sorted(round(got[i][0], 9) for i in (1, 2)) == [-1, 1]
    for table in (few.limit(0), few.where("id = 1")):
        model = whitening.fit(table)
        assert model.projection.shape[1] == 0
        assert all(not r["whitened"] for r in whitening.whitened(few, model).collect())
