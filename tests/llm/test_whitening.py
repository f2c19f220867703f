import numpy as np

from hearthlink.llm.whitening import characteristic_polynomial, exact_products, largest_roots, whiten

KIND = "vec_id long, embedding array<double>, n string"


def test_polynomial_and_roots_are_exact(spark):
    # Eigenvalues 0, 2, 5, 5 and 9: one of them repeated, one zero.
    basis = np.array([[1, 1, 0, 0, 0], [1, -1, 0, 0, 0], [0, 0, 1, 0, 0], [0, 0, 0, 1, 1], [0, 0, 0, 1, -1]], object)
    norms = np.array([2, 2, 1, 2, 2], object)
    matrix = sum(2 * value // norm * np.outer(v, v) for value, norm, v in zip((9, 5, 5, 2, 0), norms, basis))
    found = characteristic_polynomial(spark, matrix)
    want = [1]
    for root in (18, 10, 10, 4, 0):
        want = [a - root * b for a, b in zip([0] + want, want + [0])]
    assert found == want
    assert largest_roots(found, 9) == [18, 10, 10, 4] and largest_roots(found, 2) == [18, 10]


def test_products_of_large_entries_do_not_round():
    y = np.array([[3, (1 << 40) + 1], [-5, (1 << 40) - 1]])
    assert exact_products(y).tolist() == (y.astype(object).T @ y.astype(object)).tolist()


def test_components_equal_those_of_the_covariance(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(700, 12)) * np.arange(1, 13) * 0.1 @ rng.normal(size=(12, 12))
    points[100:300] = points[5]  # one very common vector
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    odd = [(9000, None, None), (9001, [None] + [1.0] * 11, None), (9002, [float("nan")] * 12, None),
           (9003, [float("inf")] * 12, None), (9004, [1.0], None), (9005, [], None)]
    found = whiten(spark, spark.createDataFrame(rows + odd, KIND), 10).toPandas()
    x = np.floor(64 * points).astype(int) + 1_000_000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :10] / np.sqrt(values[::-1][:10])
    got = found.pivot(index="vec_id", columns="component", values="whitened")
    assert got.index.tolist() == list(range(700)) and got.columns.tolist() == list(range(1, 11))
    signs = np.sign((got.to_numpy() * want).sum(axis=0))
    assert np.abs(got.to_numpy() * signs - want).max() < 1e-8
    share = found.groupby("component").explained.first().to_numpy()
    assert np.allclose(share, (values[::-1] / values.sum())[:10], rtol=1e-10)
    assert found.identity_error.nunique() == 1 and found.identity_error.iloc[0] < 1e-9
    assert (found.n == 700).all()
    assert found[found.component == 1].sort_values("vec_id").deviation.tolist() == [
        int(v) for v in ((700 * x - x.sum(axis=0)) ** 2).sum(axis=1)]


def test_components_without_variance_are_left_out(spark):
    flat = [(i, [float(i), 2.0 * i, 1.0], "x") for i in range(5)]
    assert {r.component for r in whiten(spark, spark.createDataFrame(flat, KIND)).collect()} == {1}
    assert whiten(spark, spark.createDataFrame([(1, [1.0, 2.0], "x")] * 3, KIND)).count() == 0
    assert whiten(spark, spark.createDataFrame([], KIND)).count() == 0


def test_huge_entries(spark):
    rows = [(i, [1e13 * i, float(i % 3)], "x") for i in range(4)]
    found = whiten(spark, spark.createDataFrame(rows, KIND)).where("component = 1").collect()
    assert len(found) == 4 and {r.deviation for r in found} == {None}
