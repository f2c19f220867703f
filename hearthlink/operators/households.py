"""Homes: groups of devices that keep sharing addresses."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """(node, component) for every node of ``edges(a, b)``; the component is its smallest node.

    In each round every node joins the first of its neighbourhood, in an order that is drawn anew by hashing, and the edges are
    renamed.  That removes a fixed share of the nodes on average, so even long chains take few rounds, and a node with many
    neighbours costs one aggregate.  ``store`` writes a table and returns the stored copy.
    """
    edges = edges.select("a", "b").where("a <> b")
    rounds = []
    while not rounds or not edges.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(F.lit(len(rounds)), c).alias("h"), F.col(c).alias("node"))
        both = edges.union(edges.select("b", "a"))
        moves = store(both.groupBy(F.col("a").alias("node")).agg(F.min(rank("b")).alias("first"))
                      .select("node", F.least("first", F.struct(F.xxhash64(F.lit(len(rounds)), "node").alias("h"), "node"))
                              .getField("node").alias("target")), "moves")
        rounds.append(moves)
        ends = edges.join(moves.select(F.col("node").alias("a"), F.col("target").alias("x")), "a") \
            .join(moves.select(F.col("node").alias("b"), F.col("target").alias("y")), "b")
        edges = store(ends.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "edges")
    # From the last and smallest round back to the first, so that each join is no larger than its round.
    roots = rounds.pop()
    for moves in reversed(rounds):
        later = roots.select(F.col("node").alias("target"), F.col("target").alias("root"))
        roots = moves.join(later, "target", "left").select("node", F.coalesce("root", "target").alias("target"))
    roots = store(roots, "roots")
    return roots.join(roots.groupBy("target").agg(F.min("node").alias("component")), "target").select("node", "component")


def linked_devices(graph: DataFrame, min_share: float = 0.5) -> DataFrame:
    """(a, b) of devices whose common addresses are at least ``min_share`` of all that either has.

    Pairs form on addresses of the device-IP graph alone, which hold a handful of devices each.
    """
    edges = graph.select("ip", "device_id").distinct()
    sizes = edges.groupBy("device_id").agg(F.count(F.lit(1)).alias("n"))
    side = lambda name: edges.select("ip", F.col("device_id").alias(name))
    common = side("a").join(side("b"), "ip").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("same"))
    size = lambda name: sizes.select(F.col("device_id").alias(name), F.col("n").alias(f"n_{name}"))
    return (common.join(size("a"), "a").join(size("b"), "b")
            .where(F.col("same") >= min_share * (F.col("n_a") + F.col("n_b") - F.col("same"))).select("a", "b"))


def household_devices(graph: DataFrame, components: DataFrame) -> DataFrame:
    """One row per device of the graph with its household, named after the smallest device, and what the household has.

    Devices absent from ``components(node, component)`` are households of their own.
    """
    named = graph.select("ip", "device_id", "platform").join(components.withColumnRenamed("node", "device_id"), "device_id", "left") \
        .withColumn("household_id", F.coalesce("component", "device_id"))
    members = named.groupBy("household_id", "device_id").agg(
        F.coalesce(F.bool_or(F.col("platform") == "OTT"), F.lit(False)).alias("tv"))
    # Addresses and devices are counted apart, so that neither needs a distinct count over the other's rows.
    devices = members.groupBy("household_id").agg(F.count(F.lit(1)).alias("num_devices"), F.bool_or("tv").alias("has_tv"))
    addresses = named.select("household_id", "ip").distinct().groupBy("household_id").agg(F.count(F.lit(1)).alias("num_ips"))
    return (members.join(devices, "household_id").join(addresses, "household_id")
            .select("device_id", "household_id", "num_devices", "num_ips", "has_tv"))
