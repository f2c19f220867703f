"""Ordered window work that stays spread out when one group holds a large share of the rows.

A plain ``Window.partitionBy(g).orderBy(o)`` sends every row of group ``g`` to one task, so a carrier
address or a test-rig device holding a third of the log becomes one task holding a third of the data.  The
operators here give the same results while bounding every task:

1. The rows are range-partitioned on (group, order) into ``chunks`` slices.  Range partitioning is a
   function of the sort key, so equal keys always share a slice and a hot group is cut into consecutive
   slices of bounded size.
2. The window runs per (group, slice), and its output is written once as a table under the session's
   shared checkpoint folder.  The slice bounds come from a sample that Spark draws per exchange, so every
   consumer must read the one stored copy; a lost executor then re-reads stored rows instead of
   re-slicing them.
3. Each (group, slice) is reduced to one summary row (its row count, its last value).  A group has at most
   ``chunks`` summaries, so the cross-slice prefix (the offset of a slice, the value carried into it) is a
   window over bounded input.
4. The prefix is joined back on (group, slice), with a null-safe match so NULL groups keep their carry.

Cost: one range exchange, one hash exchange and one table write of the rows instead of one hash
exchange; the summaries are tiny.  Use these where a group can be hot; a bounded group (after a crowding
cap) keeps the plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlink.sources.sinks import new_run_folder

CHUNK = "_chunk"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _chunk_count(df: DataFrame, chunks: int | None) -> int:
    if chunks is not None:
        return max(1, int(chunks))
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def with_chunks(df: DataFrame, by: Sequence[str], order: Sequence[Column], chunks: int | None = None) -> DataFrame:
    """Range-partition on (``by``, ``order``) and tag each row with its slice number."""
    n = _chunk_count(df, chunks)
    keys = [F.col(c).asc_nulls_first() for c in by] + list(order)
    return df.repartitionByRange(n, *keys).withColumn(CHUNK, F.spark_partition_id())


def _stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in a fresh folder under the shared checkpoint location and read
    it back, so that all consumers see the same slices.  One job, columnar, and it cuts the lineage."""
    path = new_run_folder(df.sparkSession, "ordered") + "/slices"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def attach(rows: DataFrame, per_group: DataFrame, by: Sequence[str], how: str = "left") -> DataFrame:
    """Join one-row-per-group values back onto the rows, matching NULL group keys as equal (as a window
    partition does).  ``how='left_semi'`` keeps only rows of the listed groups.

    This is the aggregate-then-join form of an unordered window: the aggregate folds a hot group map-side,
    and adaptive execution splits a hot group's rows in the join.
    """
    right = per_group.select(*[F.col(k).alias(f"_p{i}") for i, k in enumerate(by)],
                             *[c for c in per_group.columns if c not in by])
    cond = [rows[k].eqNullSafe(right[f"_p{i}"]) for i, k in enumerate(by)]
    joined = rows.join(right, cond, how)
    return joined if how in ("left_semi", "left_anti") else joined.drop(*[f"_p{i}" for i in range(len(by))])


def _join_prefix(rows: DataFrame, prefix: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Left-join per-slice prefix columns onto the rows on (``by``, slice), NULL-safe on the group keys."""
    return attach(rows, prefix.select(*by, CHUNK, *cols), [*by, CHUNK])


def position(df: DataFrame, by: Sequence[str], order: Sequence[Column], out: str,
             how: str = "row_number", chunks: int | None = None) -> DataFrame:
    """``row_number``, ``rank`` or ``dense_rank`` over ``order`` within ``by``, exactly as the window would.

    Ties of the full (group, order) key share a slice, so ``rank`` and ``dense_rank`` need only the
    counts of earlier slices: rows for ``row_number`` and ``rank``, distinct keys for ``dense_rank``.
    """
    fns = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}
    if how not in fns:
        raise ValueError(f"unknown position kind {how!r}")
    tagged = with_chunks(df, by, order, chunks)
    local = _stored(tagged.withColumn("_local", fns[how]().over(Window.partitionBy(*by, CHUNK).orderBy(*order))))
    width = F.max("_local") if how == "dense_rank" else F.count(F.lit(1))
    sizes = local.groupBy(*by, CHUNK).agg(width.alias("_w"))
    before = Window.partitionBy(*by).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*by, CHUNK, F.coalesce(F.sum("_w").over(before), F.lit(0)).alias("_off"))
    return (
        _join_prefix(local, offsets, by, ["_off"])
        .withColumn(out, (F.col("_local") + F.coalesce(F.col("_off"), F.lit(0))).cast("int"))
        .drop("_local", "_off", CHUNK)
    )


def last_before(df: DataFrame, by: Sequence[str], order: Sequence[Column], values: Sequence[str], outs: Sequence[str]) -> DataFrame:
    """``running_last`` strictly before each row, for groups that fit a task: a plain window."""
    before = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return df.select("*", *[F.last(v, ignorenulls=True).over(before).alias(o) for v, o in zip(values, outs)])


def running_last(df: DataFrame, by: Sequence[str], order: Sequence[Column], values: Sequence[str],
                 outs: Sequence[str], include_current: bool = True, chunks: int | None = None) -> DataFrame:
    """For each of ``values``, the last non-NULL value at or before each row (strictly before if not
    ``include_current``) in ``order`` within ``by``, written to the matching name in ``outs``.

    For a unique order this equals ``last(value, ignorenulls=True)`` over rows from the start of the group
    to the current row (or the row before).  Reversing the order gives "the next non-NULL value after".
    """
    tagged = with_chunks(df, by, order, chunks)
    upto = Window.currentRow if include_current else -1
    spec = Window.partitionBy(*by, CHUNK).orderBy(*order)
    frame = spec.rowsBetween(Window.unboundedPreceding, upto)
    local = _stored(tagged.select(
        "*", *[F.last(v, ignorenulls=True).over(frame).alias(f"_l{i}") for i, v in enumerate(values)],
        F.row_number().over(spec).alias("_pos")))
    # max_by skips rows whose ordering is NULL, so each tail is the slice's last non-NULL value.
    tails = local.groupBy(*by, CHUNK).agg(
        *[F.max_by(v, F.when(F.col(v).isNotNull(), F.col("_pos"))).alias(f"_t{i}") for i, v in enumerate(values)])
    before = Window.partitionBy(*by).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(*by, CHUNK, *[F.last(f"_t{i}", ignorenulls=True).over(before).alias(f"_c{i}")
                                       for i in range(len(values))])
    joined = _join_prefix(local, carry, by, [f"_c{i}" for i in range(len(values))])
    return joined.select(
        *df.columns, *[F.coalesce(F.col(f"_l{i}"), F.col(f"_c{i}")).alias(o) for i, o in enumerate(outs)])


def running_sum(df: DataFrame, by: Sequence[str], order: Sequence[Column], values: Sequence[str], outs: Sequence[str],
                chunks: int | None = None) -> DataFrame:
    """For each of ``values``, its total over the rows up to and including each row, in ``order`` within ``by``.

    The order has to be unique within a group.  ``by`` may be empty: one running total over all rows, still
    spread over ``chunks`` tasks.
    """
    tagged = with_chunks(df, by, order, chunks)
    upto = Window.partitionBy(*by, CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = _stored(tagged.select("*", *[F.sum(v).over(upto).alias(f"_l{i}") for i, v in enumerate(values)]))
    sizes = local.groupBy(*by, CHUNK).agg(*[F.sum(v).alias(f"_w{i}") for i, v in enumerate(values)])
    before = Window.partitionBy(*by).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*by, CHUNK, *[F.sum(f"_w{i}").over(before).alias(f"_o{i}") for i in range(len(values))])
    joined = _join_prefix(local, offsets, by, [f"_o{i}" for i in range(len(values))])
    total = lambda i: F.coalesce(f"_l{i}", F.lit(0)) + F.coalesce(f"_o{i}", F.lit(0))
    return joined.select(*df.columns, *[total(i).alias(o) for i, o in enumerate(outs)])


def first_by_order(df: DataFrame, by: Sequence[str], best: Sequence[Column]) -> DataFrame:
    """The row of each group that sorts first by ``best`` (which must be a total order within the group).

    An aggregate rather than a window: ``min`` over a struct of the sort key and the row is folded
    map-side, so a hot group never gathers in one task.  ``best`` items are ascending column expressions;
    negate numeric keys to prefer large values.
    """
    rest = [c for c in df.columns if c not in by]
    key = F.struct(*[_col(c).alias(f"_k{i}") for i, c in enumerate(best)], F.struct(*rest).alias("_row"))
    return df.groupBy(*by).agg(F.min(key).alias("_best")).select(*by, "_best._row.*")
