"""Sliced ordered windows give exactly what a plain window gives, including for a hot group.

All rows below are made up for the tests: one group holds two thirds of the rows, some groups are NULL,
order keys repeat (ties) and values are often NULL.
"""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hearthlink.operators import graph as g
from hearthlink.operators import ordered


def _same(a, b):
    a, b = a.select(*sorted(a.columns)), b.select(*sorted(b.columns))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(7)
    data = []
    for i in range(2400):
        group = "hot" if i % 3 else rng.choice(["a", "b", None, "c"])
        data.append((group, rng.randint(0, 40), f"id{i:05d}", rng.choice([None, i]), rng.choice([None, "x", "y"])))
    return spark.createDataFrame(data, "g string, t int, id string, v int, s string")


@pytest.mark.parametrize("how", ["row_number", "rank", "dense_rank"])
@pytest.mark.parametrize("by", [["g"], []])
def test_position_matches_window(spark, rows, how, by):
    fn = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}[how]
    order = [F.asc("t"), F.desc("id")] if how == "row_number" else [F.desc("t")]
    got = ordered.position(rows, by, order, "p", how=how, chunks=7)
    want = rows.withColumn("p", fn().over(Window.partitionBy(*by).orderBy(*order)).cast("int"))
    _same(got, want)


@pytest.mark.parametrize("include_current", [True, False])
def test_running_last_matches_window(spark, rows, include_current):
    order = [F.asc("t"), F.desc("id")]
    got = ordered.running_last(rows, ["g"], order, ["v", "s"], ["last_v", "last_s"],
                               include_current=include_current, chunks=6)
    frame = Window.partitionBy("g").orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                0 if include_current else -1)
    want = (rows.withColumn("last_v", F.last("v", ignorenulls=True).over(frame))
            .withColumn("last_s", F.last("s", ignorenulls=True).over(frame)))
    _same(got, want)


def test_reversed_running_last_is_next_value(spark, rows):
    order = [F.asc("t"), F.asc("id")]
    got = ordered.running_last(rows, ["g"], [F.desc("t"), F.desc("id")], ["v"], ["next_v"],
                               include_current=False, chunks=5)
    following = Window.partitionBy("g").orderBy(*order).rowsBetween(1, Window.unboundedFollowing)
    _same(got, rows.withColumn("next_v", F.first("v", ignorenulls=True).over(following)))


def test_first_by_order_and_attach(spark, rows):
    got = ordered.first_by_order(rows, ["g"], [-F.col("t"), F.col("id")])
    w = Window.partitionBy("g").orderBy(F.desc("t"), F.asc("id"))
    _same(got, rows.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r"))
    counts = rows.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    _same(ordered.attach(rows, counts, ["g"]), rows.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("g"))))


def test_top_device_ips_matches_full_rank(spark):
    rng = random.Random(3)
    # A made-up device on 3000 addresses with heavily repeated hit counts, plus small devices.
    data = [("rig", f"10.0.{i // 250}.{i % 250}", rng.randint(1, 6), rng.randint(0, 3)) for i in range(3000)]
    data += [(f"d{j}", f"10.9.0.{k}", rng.randint(1, 4), rng.randint(0, 2)) for j in range(20) for k in range(12)]
    activity = spark.createDataFrame(data, "device_id string, ip string, hits bigint, day int").select(
        "device_id", "ip", "hits", F.timestamp_seconds(F.col("day") * 86400).alias("last_ts"))
    full = g.rank_device_ips(activity).filter(F.col("ip_rank") <= 10)
    _same(g.top_device_ips(activity, 10, salts=16), full)
