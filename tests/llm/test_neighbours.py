import numpy as np
from pyspark.sql import functions as F

from hearthlink.llm.neighbours import nearest_vectors


def table(spark, seed=0, n=1500):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 8))
    points = (centres[rng.integers(12, size=n)] + 0.3 * rng.normal(size=(n, 8))) * rng.uniform(0.2, 2, (n, 1))
    points[200:500] = points[3]  # one very common vector
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    odd = [(5000, None, None), (5020, [0.0] * 8, None), (5040, [float("nan")] * 8, None), (5060, [None] + [1.0] * 7, None),
           (5080, [], None), (5100, [1.0, 2.0], None), (None, [1.0] * 8, None), (5120, [float("inf")] * 8, None)]
    return points, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, row string")


def expected(points, k):
    found = {}
    for q in range(0, len(points), 20):
        scores = (points * points[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(len(points)), -scores)) if i != q][:k]
        found[q] = order
    return found


def answers(df):
    found = {}
    for r in df.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert len(found[r.query_id]) == r.rank
    return found


def test_exact_search_equals_brute_force(spark):
    points, vectors = table(spark)
    got = answers(nearest_vectors(spark, vectors, F.col("vec_id") % 20 == 0, shard_size=600, block_size=40))
    assert got == expected(points, 20)


def test_relaxed_search_keeps_most_neighbours(spark):
    points, vectors = table(spark, 1)
    got = answers(nearest_vectors(spark, vectors, F.col("vec_id") % 20 == 0, factor=1.3))
    want = expected(points, 20)
    assert np.mean([len({*got[q]} & {*want[q]}) / 20 for q in want]) > 0.9


def test_few_and_no_rows(spark):
    kind = "vec_id long, embedding array<float>"
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0])]
    got = nearest_vectors(spark, spark.createDataFrame(rows, kind), F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 2.0), (0, 2, 2, 2.0)]
    assert nearest_vectors(spark, spark.createDataFrame([], kind), F.col("vec_id") == 0).count() == 0
