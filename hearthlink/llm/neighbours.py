"""Nearest neighbours by inner product with one vantage-point tree per shard.

Vectors get one more coordinate that makes all of them equally long, so the largest inner product is the smallest
distance, and the triangle inequality holds.  A tree splits its points by their distance from vantage points.  Queries
come in blocks: a block's distances to all vantage points bound its distances to every leaf, and a leaf is
compared only with the queries that it can still improve.  Pruning is relaxed by a factor of one or more: at
one, the search is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthlink.llm.storage import Store

LEAF = 256
TREE = "dims int, shard int, points binary, rows binary, ids binary, vantage binary, bounds binary"
BLOCK = "dims int, block int, queries binary, query_rows binary, query_ids binary"


def _matrix(vectors: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    flat = pa.chunked_array(vectors).combine_chunks().flatten() if isinstance(vectors, pa.ChunkedArray) else vectors.flatten()
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)


def _lifted(points: np.ndarray, radius: float) -> np.ndarray:
    """The coordinate that puts each point at distance ``radius`` from the origin."""
    return np.sqrt(np.maximum(radius ** 2 - (points ** 2).sum(axis=1), 0))


def _depth(n: int) -> int:
    return max(0, int(np.ceil(np.log2(max(n, 1) / LEAF))))


def _ranges(n: int, level: int) -> np.ndarray:
    """Borders of the nodes of a level: every node's points are halved on the next one."""
    borders = np.array([0, n])
    for _ in range(level):
        borders = np.sort(np.concatenate([borders, (borders[:-1] + borders[1:]) // 2]))
    return borders


def build_tree(points: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the points by leaf, the vantage point (by place in that order) of every inner node from the root
    down, and the least and largest distances from it to the points of its near and far half."""
    full = np.column_stack([points, _lifted(points, radius)])
    order, vantage, bounds = np.arange(len(points)), [], []
    for level in range(_depth(len(points))):
        borders = _ranges(len(points), level)
        for a, b in zip(borders, borders[1:]):
            own = order[a:b]
            centre = own[(7919 * (level + 1)) % len(own)]
            away = np.sqrt(((full[own] - full[centre]) ** 2).sum(axis=1))
            by = np.argsort(away, kind="stable")
            order[a:b], away = own[by], away[by]
            half = (a + b) // 2 - a
            vantage.append(centre)
            bounds.append((away[0], away[half - 1], away[half], away[-1]))
    place = np.empty(len(points), np.int64)
    place[order] = np.arange(len(points))
    return order, place[np.array(vantage, np.int64)], np.array(bounds, np.float64).reshape(-1, 4)


class Nearest:
    """The ``k`` best candidates so far of each query of a block; ties go to smaller ids."""

    def __init__(self, queries: np.ndarray, rows: np.ndarray, k: int):
        self.queries, self.rows, self.k = queries, rows, k
        self.worst = np.full(len(queries), -np.inf)
        self.found = np.zeros(0, [("query", np.int64), ("score", np.float64), ("id", np.int64), ("row", np.int64)])

    def compare(self, active: np.ndarray, points: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        rough = self.queries[active] @ points.T
        rough[self.rows[active][:, None] == rows[None, :]] = -np.inf
        cut = self.worst[active]
        if len(ids) > self.k:
            cut = np.maximum(cut, np.partition(rough, -self.k, axis=1)[:, -self.k])
        slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(cut), cut, 0)))
        q, p = np.nonzero((rough >= (cut - slack)[:, None]) & np.isfinite(rough))
        new = np.zeros(len(q), self.found.dtype)
        # Summed row by row, so that equal vectors get equal scores wherever they are stored.
        new["query"], new["id"], new["row"] = active[q], ids[p], rows[p]
        new["score"] = (self.queries[active[q]] * points[p]).sum(axis=1)
        mine = np.isin(self.found["query"], active)
        both = np.concatenate([self.found[mine], new])
        both = both[np.lexsort((both["row"], both["id"], -both["score"], both["query"]))]
        starts = np.searchsorted(both["query"], both["query"])
        place = np.arange(len(both)) - starts
        full = both[place == self.k - 1]
        self.worst[full["query"]] = full["score"]
        self.found = np.concatenate([self.found[~mine], both[place < self.k]])


def search_tree(tree: dict, best: Nearest, radius: float, factor: float) -> None:
    points, ids, rows, vantage, bounds = (tree[x] for x in ("points", "ids", "rows", "vantage", "bounds"))
    lengths = (best.queries ** 2).sum(axis=1)
    away = np.sqrt(np.maximum(lengths[:, None] + radius ** 2 - 2 * best.queries @ points[vantage].T, 0))
    least = np.zeros((len(lengths), 1))  # distance that the points of each node have at least
    node = 0
    for level in range(_depth(len(points))):
        width = 1 << level
        d, b = away[:, node:node + width], bounds[node:node + width]
        near, far = (np.maximum(least, np.maximum(b[:, i] - d, d - b[:, i + 1])) for i in (0, 2))
        least = np.stack([near, far], axis=2).reshape(len(lengths), -1)
        node += width
    borders = _ranges(len(points), _depth(len(points)))
    home = least.argmin(axis=1)
    for first in (True, False):
        for leaf, (a, b) in enumerate(zip(borders, borders[1:])):
            if first:
                active = np.flatnonzero(home == leaf)
            else:
                reach = np.sqrt(np.maximum(lengths + radius ** 2 - 2 * best.worst, 0))
                active = np.flatnonzero((home != leaf) & (least[:, leaf] * factor <= reach * (1 + 1e-9) + 1e-9 * radius))
            if len(active) and b > a:
                best.compare(active, points[a:b], ids[a:b], rows[a:b])


def _usable(vector: Column) -> Column:
    """No NULL, infinite or undefined component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 20, factor: float = 1.0,
                    shard_size: int = 16_384, block_size: int = 4_096) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the largest inner product for each query row.

    ``vectors`` has vec_id, embedding and any other columns; ``is_query`` picks the queries.  All rows but the query's own
    are candidates, repeated ones too; ties go to the smaller vec_id.  Vectors that are NULL, empty, all
    zero or not finite throughout take no part, and only vectors of the same length are compared.  ``factor``
    relaxes pruning: a larger one skips more leaves and may miss neighbours.
    """
    store = Store(spark, "neighbours")
    rows = store(vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                                F.col("embedding").cast("array<double>").alias("vector"),
                                F.coalesce(is_query, F.lit(False)).alias("is_query"))
                 .where(_usable(F.col("vector")) & F.col("vec_id").isNotNull())
                 .withColumn("dims", F.size("vector")).withColumn("row", F.monotonically_increasing_id()), "vectors")
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    n, n_queries, longest = rows.agg(F.count("*"), F.count_if("is_query"), F.max(length)).first()
    radius = float(np.sqrt(longest or 0.0) * (1 + 1e-12))
    shards, blocks = -(-n // shard_size) or 1, -(-n_queries // block_size) or 1

    def pack_tree(key: tuple, table: pa.Table) -> pa.Table:
        dims = key[0].as_py()
        points = _matrix(table["vector"], dims)
        order, vantage, bounds = build_tree(points, radius)
        return pa.table({"dims": [dims], "shard": [key[1].as_py()], "points": [points[order].tobytes()],
                         "rows": [table["row"].to_numpy()[order].tobytes()],
                         "ids": [table["vec_id"].to_numpy()[order].tobytes()],
                         "vantage": [vantage.tobytes()], "bounds": [bounds.tobytes()]}).cast(
            pa.schema([("dims", pa.int32()), ("shard", pa.int32())] + [(x, pa.binary()) for x in
                                                                       ("points", "rows", "ids", "vantage", "bounds")]))

    def pack_block(key: tuple, table: pa.Table) -> pa.Table:
        dims = key[0].as_py()
        return pa.table({"dims": pa.array([dims], pa.int32()), "block": pa.array([key[1].as_py()], pa.int32()),
                         "queries": [_matrix(table["vector"], dims).tobytes()],
                         "query_rows": [table["row"].to_numpy().tobytes()],
                         "query_ids": [table["vec_id"].to_numpy().tobytes()]})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in range(len(batch)):
                cell = lambda name, kind=np.int64: np.frombuffer(batch.column(name)[x].as_buffer(), kind)
                dims = batch.column("dims")[x].as_py()
                best = Nearest(cell("queries", np.float64).reshape(-1, dims), cell("query_rows"), k)
                search_tree({"points": cell("points", np.float64).reshape(-1, dims), "ids": cell("ids"), "rows": cell("rows"),
                             "vantage": cell("vantage"), "bounds": cell("bounds", np.float64).reshape(-1, 4)},
                            best, radius, factor)
                found = best.found
                yield pa.RecordBatch.from_pydict({
                    "query_row": best.rows[found["query"]], "query_id": cell("query_ids")[found["query"]],
                    "vec_id": found["id"], "score": found["score"], "row": found["row"]})

    part = lambda count: F.pmod(F.xxhash64("row"), F.lit(count)).cast("int")
    trees = store(rows.withColumn("shard", part(shards)).groupBy("dims", "shard").applyInArrow(pack_tree, TREE), "trees")
    queries = store(rows.where("is_query").withColumn("block", part(blocks)).groupBy("dims", "block")
                    .applyInArrow(pack_block, BLOCK), "queries")
    # Every block of queries meets every shard once, as two packed rows.
    work = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).join(trees, ["dims", "shard"])
    found = work.mapInArrow(search, "query_row long, query_id long, vec_id long, score double, row long")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose vec_id is divisible by 20, by inner product."""
    return nearest_vectors(spark, spark.read.parquet(f"{base}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
