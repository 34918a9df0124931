"""Whitening against NumPy's own eigenvectors."""

import numpy as np
import pytest

from landfall.llm import eigen, whitening

RANDOM = np.random.default_rng(4)
COLUMNS = "vec_id long, embedding array<float>, label int, x int, n string, whitened string"


def symmetric(values):
    turned = np.linalg.qr(RANDOM.standard_normal((len(values), len(values))))[0]
    return turned @ np.diag(values) @ turned.T


@pytest.mark.parametrize("values", [
    [5.0], [2.0, 1.0], np.linspace(1, 9, 40), np.repeat([3.0, 7.0], 20), 10.0 ** -np.arange(12), np.geomspace(1, 1e6, 90),
    [*np.linspace(1, 2, 30), *np.zeros(10)], [4.0, 4.0 + 1e-13, *np.full(14, 4.0), 1.0]])
def test_no_eigenvalue_is_missed(values):
    matrix = symmetric(values)
    found, vectors = eigen.largest_eigenvectors(matrix, 32)
    wanted = np.sort(values)[::-1][:32]
    assert len(found) == (wanted > 1e-12 * wanted[0]).sum()
    assert np.allclose(found, wanted[:len(found)], rtol=0, atol=1e-12 * wanted[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-9)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-11 * wanted[0])


def test_pivots_count_eigenvalues():
    matrix = symmetric(np.arange(20.0))
    for value in np.arange(-0.5, 21):
        assert eigen.count_below(*eigen.tridiagonal(matrix), value) == np.clip(np.ceil(value), 0, 20)


def whitened(spark, tmp_path, vectors):
    rows = [(i, v, 0, 1, "a", "b") for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitening.whitened_embeddings(spark, str(tmp_path)).toPandas()
    return found.sort_values(["vec_id", "component"], ignore_index=True)


def test_equals_numpy(spark, tmp_path):
    vectors = RANDOM.standard_normal((300, 5)) @ RANDOM.standard_normal((5, 5))
    odd = [None, [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf"), 1.0, 1.0, 1.0, 1.0], [], [1.0, 2.0]]
    found = whitened(spark, tmp_path, [*vectors.tolist(), *odd, vectors[0].tolist()])
    exact = np.vstack([vectors, vectors[:1]]).astype(np.float32).astype(float)
    x = np.floor(exact * 64).astype(np.int64) + 1_000_000
    values, components = np.linalg.eigh(np.cov(x.T, bias=True))
    projected = ((x - x.mean(axis=0)) @ components / np.sqrt(values))[:, ::-1]
    table = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert table.shape == (301, 5)
    assert np.allclose(np.abs(table), np.abs(projected), atol=1e-9)
    assert (found["deviation"].to_numpy()[::5] == ((301 * x - x.sum(axis=0)) ** 2).sum(axis=1)).all()
    assert np.allclose(found["explained"][:5], values[::-1] / values.sum())
    assert found["identity_error"].max() < 1e-10 and set(found["n"]) == {301}


def test_directions_without_variance_have_no_component(spark, tmp_path):
    line = [[float(i), 2.0 * i, 7.0] for i in range(9)]
    assert set(whitened(spark, tmp_path / "line", line)["component"]) == {1}
    assert whitened(spark, tmp_path / "same", [[1.0, 2.0]] * 4).empty
    assert whitened(spark, tmp_path / "none", []).empty
