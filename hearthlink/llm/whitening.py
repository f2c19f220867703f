"""Whitening of embeddings from their exact covariance.

Entries are rounded to a fixed grid, so the scatter matrix consists of integers and is summed without error.  Its
characteristic polynomial is worked out modulo many primes, each by reduction to Hessenberg form in a task of its own,
and put together by Chinese remaindering.  All its roots are real, so the sign changes of a shifted polynomial
count the roots above any point exactly; halving intervals isolates them to some 80 bits.  The component of
each root spans the null space of the shifted matrix and is found by inverse iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.llm.storage import share_package

STEPS = 64  # grid steps per unit
SHIFT = 1_000_000  # added to every grid value; it cancels in the covariance
_LARGEST = 1 << 49  # grid values beyond are cut to it
_BITS = 80  # resolution of the eigenvalues, relative to their sum


def _grid(vectors: pa.Array, dims: int) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(STEPS * flat), -_LARGEST, _LARGEST).astype(np.int64).reshape(-1, dims)


def exact_products(y: np.ndarray) -> np.ndarray:
    """``y.T @ y`` as Python integers, with floating-point products only where they cannot round."""
    largest = int(np.abs(y).max(initial=0)) ** 2 * len(y)
    if largest < 1 << 53:
        y = y.astype(np.float64)
        return (y.T @ y).astype(np.int64).astype(object)
    return (y.T @ y).astype(object) if largest < 1 << 63 else y.astype(object).T @ y.astype(object)


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Characteristic polynomial of an integer matrix modulo a prime below 2^31, constant term first."""
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for m in range(1, d - 1):
        pivots = np.flatnonzero(h[m:, m - 1])
        if not len(pivots):
            continue
        i = m + pivots[0]
        h[[i, m]] = h[[m, i]]
        h[:, [i, m]] = h[:, [m, i]]
        u = h[m + 1:, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1:] = (h[m + 1:] - u[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1:] * u % p).sum(axis=1)) % p
    leading = np.zeros((d + 1, d + 1), np.int64)  # polynomials of the leading blocks
    leading[0, 0] = 1
    for k in range(1, d + 1):
        leading[k, 1:] = leading[k - 1, :-1]
        factor = 1
        for i in range(k, 0, -1):
            leading[k] = (leading[k] - int(h[i - 1, k - 1]) * factor % p * leading[i - 1]) % p
            factor = factor * int(h[i - 1, i - 2]) % p if i > 1 else 0
    return leading[d].tolist()


def _primes() -> Iterator[int]:
    """Primes below 2^31, largest first."""
    small = np.ones(46_342, bool)
    small[:2] = False
    for i in range(2, 216):
        if small[i]:
            small[i * i::i] = False
    small = np.flatnonzero(small)
    return (n for n in count((1 << 31) - 1, -2) if (n % small).all())


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, constant term first, for an integer matrix without negative eigenvalues."""
    d = len(matrix)
    # The coefficients' sizes sum to at most this, by the inequality of arithmetic and geometric means.
    bound = 2 * (1 + -(-int(np.trace(matrix)) // d)) ** d
    primes = list(islice(_primes(), bound.bit_length() // 30 + 1))
    share_package(spark)
    entries = spark.sparkContext.broadcast(matrix)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_pydict({"p": [p], "coefficients": [polynomial_modulo(entries.value, p)]})

    tasks = min(len(primes), 4 * spark.sparkContext.defaultParallelism)
    rows = (spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks)
            .mapInArrow(reduce, "p long, coefficients array<long>").collect())
    entries.destroy()
    product = 1
    for p in primes:
        product *= p
    total = [0] * (d + 1)
    for row in rows:
        others = product // row.p
        unit = others * pow(others, -1, row.p)
        total = [t + unit * c for t, c in zip(total, row.coefficients)]
    return [c - product if c > product // 2 else c for c in (t % product for t in total)]


def largest_roots(polynomial: list[int], most: int) -> list[float]:
    """The ``most`` largest positive roots, repeated ones as often as they count, of a polynomial whose roots are all
    real and not negative (constant term first)."""
    d = len(polynomial) - 1
    top = -polynomial[-2]  # the sum of the roots
    scale = max(0, _BITS - top.bit_length())
    scaled = [c << scale * (d - k) for k, c in enumerate(polynomial)]  # its roots are larger by 2^scale

    def above(a: int) -> int:
        moved = scaled[::-1]
        for end in range(d, 0, -1):
            for k in range(1, end + 1):
                moved[k] += a * moved[k - 1]
        signs = [c > 0 for c in moved if c]
        return sum(x != y for x, y in zip(signs, signs[1:]))

    def sign(a: int) -> int:
        value = 0
        for c in reversed(scaled):
            value = value * a + c
        return (value > 0) - (value < 0)

    found: list[int] = []
    open_parts = [(0, top << scale, above(0), 0)]  # roots above the low end and above the high one
    while open_parts and len(found) < most:
        low, high, more, fewer = open_parts.pop()
        if more - fewer == 1:
            below = -1 if more % 2 else 1  # sign of the polynomial just below the root
            while high - low > 1:
                middle = (low + high) // 2
                if sign(middle) == below:
                    low = middle
                else:
                    high = middle
        if high - low <= 1:
            found += [high] * (more - fewer)
        elif more > fewer:
            middle = (low + high) // 2
            between = above(middle)
            open_parts += [(low, middle, more, between), (middle, high, between, fewer)]
    return [float(root) / 2.0 ** scale for root in found[:most]]


def null_vectors(matrix: np.ndarray, values: list[float], seed: int = 5) -> np.ndarray:
    """A unit eigenvector for each eigenvalue of a symmetric matrix of trace one, as columns."""
    found = np.zeros((len(matrix), 0))
    rng = np.random.default_rng(seed)
    for value in values:
        shifted = matrix - (value + 1e-15) * np.eye(len(matrix))
        vector = rng.normal(size=len(matrix))
        for _ in range(4):
            vector = np.linalg.solve(shifted, vector)
            for _ in range(2):  # repeated eigenvalues share a null space
                vector -= found @ (found.T @ vector)
                vector /= np.linalg.norm(vector)
        found = np.column_stack([found, vector])
    return found


def _finite(vector: Column) -> Column:
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _scatter(rows: DataFrame, dims: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, sum of each dimension and n times the scatter around the mean, all exact."""
    first, second = np.triu_indices(dims)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, np.zeros(dims, object), np.zeros((dims, dims), object)
        for batch in batches:
            y = _grid(batch.column(0), dims)
            n, sums, products = n + len(y), sums + y.sum(axis=0), products + exact_products(y)
        if n:
            totals = [n, *sums, *products[first, second]]
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(totals)), "total": pa.array(
                [Decimal(int(x)) for x in totals], pa.decimal128(38, 0))})

    totals = dict(rows.select("vector").mapInArrow(add, "place long, total decimal(38,0)")
                  .groupBy("place").agg(F.sum("total")).collect())
    n, *rest = (int(totals[i]) for i in range(len(totals)))
    sums = np.array(rest[:dims], object)
    products = np.zeros((dims, dims), object)
    products[first, second] = products[second, first] = rest[dims:]
    return n, sums, n * products - np.outer(sums, sums)


def whiten(spark: SparkSession, vectors: DataFrame, most: int = 32) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for ``vectors(vec_id, embedding, ...)``.

    An entry c counts as floor(64 c).  Each row's distance from the mean is projected on up to ``most`` principal
    components, numbered from the largest variance down, and divided by their standard deviations.  ``n`` is the number
    of rows used and ``explained`` the component's share of the variance.  ``deviation`` is n^2 times the squared
    distance from the mean, exactly (NULL if it does not fit a long).  ``identity_error`` tells how far the whitened
    components' covariance is from the identity.

    Vectors that are NULL or hold NULL or non-finite entries take no part, nor do those whose length is not the most
    frequent one.  Components without variance are left out; so an empty table, or equal vectors, give no
    rows.  Repeated rows count each time; other columns are not read.  The work on the polynomial grows with
    the fourth power of the vectors' length, not with their number.
    """
    rows = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
            .where(_finite(F.col("vector"))))
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    common = (rows.groupBy(F.size("vector").alias("dims")).count().where("dims > 0")
              .orderBy(F.desc("count"), "dims").first())
    if common is None:
        return spark.createDataFrame([], schema)
    dims = common.dims
    rows = rows.where(F.size("vector") == dims)
    n, sums, scatter = _scatter(rows, dims)
    trace = int(np.trace(scatter))
    roots = largest_roots(characteristic_polynomial(spark, scatter), most) if trace else []
    explained = np.array(roots) / float(trace or 1)
    shape = (scatter / (trace or 1)).astype(np.float64)
    components = null_vectors(shape, explained.tolist())
    scaled = components / np.sqrt(explained * (trace / n ** 2))
    error = float(np.abs(scaled.T @ (shape * (trace / n ** 2)) @ scaled - np.eye(len(roots))).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 2048):
                batch = whole.slice(at, 2048)
                y = _grid(batch.column("vector"), dims)
                reach = n * int(np.abs(y).max()) + max(abs(int(s)) for s in sums)
                number = np.int64 if reach ** 2 * dims < 1 << 63 else object
                away = n * y.astype(number) - sums.astype(number)
                deviation = [int(x) if x < 1 << 63 else None for x in (away * away).sum(axis=1)]
                k = len(roots)
                row = np.repeat(np.arange(len(batch)), k)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column("vec_id").take(pa.array(row)),
                    "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))),
                    "n": np.full(len(row), n), "deviation": pa.array(deviation, pa.int64()).take(pa.array(row)),
                    "whitened": ((away / n).astype(np.float64) @ scaled).ravel(),
                    "explained": np.tile(explained, len(batch)), "identity_error": np.full(len(row), error)})

    return rows.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The first 32 whitened components of every embedding."""
    return whiten(spark, spark.read.parquet(f"{base}/embeddings.parquet"))
