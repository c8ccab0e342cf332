import numpy as np
import pytest

from vigil.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<float>, extra string"


def axes(values):
    """A symmetric matrix with these eigenvalues, turned at random."""
    turn, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values), len(values))))
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize("matrix", [
    axes([9.0, 4.0, 1.0, 0.5]), axes([5.0] * 4 + [1.0] * 5 + [1e-9]), np.eye(6), np.zeros((4, 4)), np.array([[2.0]]),
    np.outer(np.arange(7.0), np.arange(7.0))])
def test_leading_components_are_eigenvectors(matrix):
    values, vectors = whitening.leading_components(matrix, 5)
    known = np.linalg.eigvalsh(matrix)[::-1][:5]
    size = max(np.abs(matrix).max(), 1.0)
    assert np.allclose(values, known, atol=1e-14 * size * len(matrix))
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13 * size)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_sturm_counts_number_the_eigenvalues_below(spark):
    diagonal, off = np.array([1.0, 2.0, 3.0]), np.array([0.5, 0.0])
    known = np.linalg.eigvalsh(np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1))
    at = np.array([-5.0, known[0] + 1e-9, 2.5, 10.0])
    assert list(whitening.counts_below(diagonal, off, at)) == [int((known < a).sum()) for a in at]


def test_whitened_rows_match_numpy(spark, tmp_path):
    random = np.random.default_rng(5)
    rows = [(i, v.tolist(), "x") for i, v in enumerate((random.standard_normal((60, 5)) * [3, 2, 1, 1, 0.1]).astype(np.float32))]
    odd = [(90, None, "x"), (91, [1.0, None, 1.0, 1.0, 1.0], "x"), (92, [float("nan")] * 5, "x"), (93, [1.0, 2.0], "x"),
           (94, [float("inf")] * 5, "x"), (95, [], "x"), rows[0]]
    spark.createDataFrame(rows + odd, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitened_embeddings(spark, str(tmp_path), components=3).toPandas()

    kept = rows + [rows[0]]
    x = np.floor(64 * np.array([r[1] for r in kept])).astype(int) + 1_000_000
    z = x - x.sum(0) / len(x)
    values, vectors = np.linalg.eigh(z.T @ z / len(x))
    whitened = z @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    far = ((len(x) * x - x.sum(0)) ** 2).sum(1)
    assert len(found) == 3 * len(kept) and set(found["n"]) == {61}
    for component in (1, 2, 3):
        own = found[found["component"] == component].sort_values("vec_id")
        expected = sorted((r[0], w, d) for r, w, d in zip(kept, whitened[:, component - 1], far))
        assert own["vec_id"].tolist() == [e[0] for e in expected]
        assert own["deviation"].tolist() == [e[2] for e in expected]
        assert np.allclose(np.abs(own["whitened"]), np.abs([e[1] for e in expected]), atol=1e-9)
        assert np.allclose(own["explained"], values[-component] / values.sum())
    assert found["identity_error"].max() < 1e-12


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 4])
def test_rows_that_do_not_vary_have_no_components(spark, tmp_path, vectors):
    spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitened_embeddings(spark, str(tmp_path))
    assert found.count() == 0 and "whitened" in found.columns


def test_distances_beyond_64_bits_are_null(spark):
    model = whitening.Whitening(1 << 40, np.zeros(2), np.zeros(2), np.eye(2), np.ones(2))
    assert whitening._deviations(np.array([[3.0, 4.0], [0.0, 0.0]]), model).to_pylist() == [None, 0]
