"""The device-IP graph: which devices share a household address, and in what order they arrived.

Plan shape.  The hit log is scanned once.  Hits are reduced to one row per (device, resolved IP) carrying
the hit count, the latest hit and the catalogue-conditional activity span, so the per-edge facts the
graph needs come out of a single partial-then-final aggregate.  The map-side partial aggregate also folds
the hottest keys (a test rig sending a tenth of all hits) before anything is shuffled.  The top-IP cut of a
device is a two-level top-k (per salt bucket, then over the few survivors), so a device seen on a great many
addresses is spread over tasks; the full per-device rank uses range slices.  The crowding cap is a
``groupBy`` on IP joined back, so no window is ever partitioned by a crowded (carrier) address.  Arrival order is ranked per IP only after the cap, when each
IP holds at most ``max_devices`` edges.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthlink.config import BASE_TAXONOMY, Taxonomy
from hearthlink.functions.expressions import (
    address_present,
    app_code,
    broadcast_if_small,
    classify,
    device_present,
    epoch_seconds,
    resolved_ip,
    ts_lit,
)
from hearthlink.operators.devices import clean_device_ids
from hearthlink.operators.ordered import position
from hearthlink.operators.sketches import with_possible

EDGE_KEYS = ("device_id", "ip")


def resolve_ips(impressions: DataFrame) -> DataFrame:
    """Every hit with its resolved ``ip`` and ``kept`` (the blank-address guard)."""
    return impressions.withColumn("ip", resolved_ip()).withColumn("kept", address_present())


def usable_hits(impressions: DataFrame) -> DataFrame:
    """Hits the graph can use: guard passed, a resolved IP and a usable device id."""
    return (
        impressions.filter(address_present() & device_present())
        .withColumn("ip", resolved_ip())
        .filter(F.col("ip").isNotNull())
    )


def catalog_codes(app_catalog: DataFrame) -> DataFrame:
    """One row per platform code of the catalogue with the largest app and platform naming it."""
    return (
        app_catalog.select(app_code("app").alias("cat_code"), "app", "platform")
        .groupBy("cat_code")
        .agg(F.max("app").alias("cat_app"), F.max("platform").alias("cat_platform"))
    )


def edge_facts(impressions: DataFrame, app_catalog: DataFrame | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """One aggregate per (device, IP), and per value of the ``by`` columns, over usable hits, repeats counted.

    Columns: ``hits``, ``last_ts`` and, with a catalogue, ``first_activity_ts``, ``last_activity_ts``,
    ``app``, ``platform`` over the hits whose code some catalogue app names, plus ``catalog_hits``.
    """
    hits = usable_hits(impressions).select("device_id", "ip", "ts", "platform_code", *by)
    aggs = [F.count(F.lit(1)).alias("hits"), F.max("ts").alias("last_ts")]
    if app_catalog is not None:
        codes = broadcast_if_small(catalog_codes(app_catalog))
        hits = hits.join(codes, hits["platform_code"] == codes["cat_code"], "left")
        matched = F.col("cat_code").isNotNull()
        aggs += [
            F.min(F.when(matched, F.col("ts"))).alias("first_activity_ts"),
            F.max(F.when(matched, F.col("ts"))).alias("last_activity_ts"),
            F.max("cat_app").alias("app"),
            F.max("cat_platform").alias("platform"),
            F.count(F.when(matched, F.lit(1))).alias("catalog_hits"),
        ]
    return hits.groupBy(*EDGE_KEYS, *by).agg(*aggs)


def device_ip_activity(impressions: DataFrame, devices: DataFrame, app_catalog: DataFrame | None = None,
                       country: str = "US", by: tuple[str, ...] = ()) -> DataFrame:
    """Hit count and latest hit per (device, resolved IP) over all history, for clean devices of ``country``."""
    facts = edge_facts(impressions, app_catalog, by)
    return facts.join(clean_device_ids(devices, country), "device_id", "left_semi")


def ip_order() -> list:
    """A device's IPs best first: most hits, then latest hit."""
    return [F.desc("hits"), F.desc("last_ts")]


def rank_device_ips(activity: DataFrame) -> DataFrame:
    """``ip_rank``: rank of each IP within its device by hits, then recency, both descending (ties share).

    Ranked in range slices, so a device with a great many IPs does not gather in one task.
    """
    return position(activity, ["device_id"], ip_order(), "ip_rank", how="rank")


def top_device_ips(activity: DataFrame, max_rank: int, salts: int = 64) -> DataFrame:
    """Edges whose ``ip_rank`` (as in ``rank_device_ips``) is at most ``max_rank``, with that rank.

    Two-level top-k: rank within (device, hash bucket of the IP), keep local ranks up to ``max_rank``, then
    rank the survivors per device.  Local rank never exceeds global rank, and every edge better than a kept
    edge is kept, so the kept ranks are exact.  Each device keeps at most ``salts`` x ``max_rank`` rows plus
    ties, so the second window is small even for a device seen on millions of addresses.
    """
    local = Window.partitionBy("device_id", "_salt").orderBy(*ip_order())
    survivors = (
        activity.withColumn("_salt", F.pmod(F.xxhash64("ip"), F.lit(salts)))
        .withColumn("_local", F.rank().over(local))
        .filter(F.col("_local") <= max_rank)
        .drop("_salt", "_local")
    )
    w = Window.partitionBy("device_id").orderBy(*ip_order())
    return survivors.withColumn("ip_rank", F.rank().over(w)).filter(F.col("ip_rank") <= max_rank)


def edges_within_rank(activity: DataFrame, max_rank: int) -> DataFrame:
    """The edges of ``top_device_ips`` without their rank.

    Only devices on more than ``max_rank`` addresses can lose an edge.  They are few, so a sketch of them tells which edges to rank;
    all others stay where they are.
    """
    over = activity.groupBy("device_id").count().filter(F.col("count") > max_rank)
    tagged = with_possible(activity, over, "device_id", "_over")
    ranked = top_device_ips(tagged.filter("_over"), max_rank).drop("ip_rank")
    return tagged.filter("not _over").unionByName(ranked).drop("_over")


def household_ips(activity: DataFrame, max_devices: int = 5) -> DataFrame:
    """IPs with at most ``max_devices`` distinct devices, counted over every unpruned edge."""
    return (
        activity.groupBy("ip")
        .agg(F.count(F.lit(1)).alias("num_devices"))
        .filter(F.col("num_devices") <= max_devices)
    )


def crowded_ips(activity: DataFrame, max_devices: int = 5) -> DataFrame:
    """IPs removed as crowded: more than ``max_devices`` distinct devices, with their total hits."""
    return (
        activity.groupBy("ip")
        .agg(F.count(F.lit(1)).alias("num_devices"), F.sum("hits").alias("hits"))
        .filter(F.col("num_devices") > max_devices)
    )


def devices_over_ip_limit(activity: DataFrame, max_rank: int = 10) -> DataFrame:
    """Devices seen on more than ``max_rank`` IPs, with their total hits."""
    return (
        activity.groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("num_ips"), F.sum("hits").alias("hits"))
        .filter(F.col("num_ips") > max_rank)
    )


def prune_edges(activity: DataFrame, max_devices: int = 5, max_rank: int = 10) -> DataFrame:
    """Edges on household IPs that rank within the device's top ``max_rank``.

    Both the rank and the device cap are computed on the unpruned edges, then applied together.
    """
    ranked = top_device_ips(activity, max_rank)
    return ranked.join(household_ips(activity, max_devices).select("ip"), "ip", "left_semi")


def edge_spans(pruned: DataFrame) -> DataFrame:
    """Pruned edges that have catalogued hits, with their span, app and platform."""
    return pruned.filter(F.col("catalog_hits") > 0).select(
        "ip", "device_id", "first_activity_ts", "last_activity_ts", "app", "platform"
    )


def arrival_order(spans: DataFrame) -> DataFrame:
    """Rank the surviving devices of each IP by first activity, ascending (ties share)."""
    w = Window.partitionBy("ip").orderBy(F.asc("first_activity_ts"))
    return spans.withColumn("arrival_order", F.rank().over(w))


GRAPH_COLUMNS = ("ip", "device_id", "first_activity_ts", "last_activity_ts", "app", "platform", "arrival_order")


def device_ip_graph(activity: DataFrame, max_devices: int = 5, max_rank: int = 10) -> DataFrame:
    """The pruned graph of household addresses: one row per (ip, device_id) edge.

    ``activity`` (with catalogue columns) is read several times, so callers store it first.
    """
    spans = edge_spans(edges_within_rank(activity, max_rank)).join(household_ips(activity, max_devices).select("ip"), "ip", "left_semi")
    return arrival_order(spans).select(*GRAPH_COLUMNS)


def household_stats(graph: DataFrame) -> DataFrame:
    """How the stored graph's addresses are populated, by number of devices on the address.

    Per device count: the addresses holding that many devices, how many of them mix platforms (the ones
    candidate pairing can use), and the average and largest spread in hours between their devices' first
    activity.  Watching this table as the log grows shows whether the crowding cap still keeps
    households and drops carriers.  Two grouped aggregates, both folded map-side.
    """
    spread = epoch_seconds(F.max("first_activity_ts")) - epoch_seconds(F.min("first_activity_ts"))
    per_ip = graph.groupBy("ip").agg(F.count(F.lit(1)).alias("num_devices"),
                                     F.countDistinct("platform").alias("_platforms"), spread.alias("_spread"))
    return per_ip.groupBy("num_devices").agg(
        F.count(F.lit(1)).alias("num_ips"),
        F.sum(F.when(F.col("_platforms") > 1, 1).otherwise(0)).cast("bigint").alias("multi_platform_ips"),
        (F.avg("_spread") / 3600.0).alias("avg_spread_hours"),
        (F.max("_spread") / 3600.0).alias("max_spread_hours"),
    )


def top_addresses(activity: DataFrame) -> DataFrame:
    """Each device's best address by hits, then latest hit; ties give several rows."""
    best = activity.groupBy("device_id").agg(F.max(F.struct("hits", "last_ts")).alias("best"))
    return activity.join(best, "device_id").where(F.struct("hits", "last_ts") == F.col("best")).drop("best")


def primary_address_moves(impressions: DataFrame, devices: DataFrame, earlier: dt.datetime, later: dt.datetime,
                          country: str = "US") -> DataFrame:
    """Devices that have top addresses before both dates and none in common.

    Of tied addresses the smallest is reported.  The log is read once: hits are counted per side of the earlier date and
    added up for the later one.
    """
    hits = impressions.filter(F.col("ts") < ts_lit(later)).withColumn("early", F.col("ts") < ts_lit(earlier))
    sides = device_ip_activity(hits, devices, country=country, by=("early",))
    total = sides.groupBy(*EDGE_KEYS).agg(F.sum("hits").alias("hits"), F.max("last_ts").alias("last_ts"))
    old, new = top_addresses(sides.filter("early").drop("early")), top_addresses(total)
    stayed = old.join(new, list(EDGE_KEYS), "left_semi").select("device_id")
    chosen = lambda top, name: top.groupBy("device_id").agg(F.min("ip").alias(f"{name}_ip"), F.max("hits").alias(f"{name}_hits"))
    return (chosen(old, "old").join(chosen(new, "new"), "device_id").join(stayed, "device_id", "left_anti")
            .select("device_id", "old_ip", "new_ip", "old_hits", "new_hits"))


def first_class_hits(impressions: DataFrame, devices: DataFrame, country: str = "US",
                     taxonomy: Taxonomy = BASE_TAXONOMY) -> DataFrame:
    """(ip, device_id, first_mobile_ts, first_ott_ts) over usable hits of clean devices; NULL without hits of that class."""
    first = lambda name: F.min(F.when(classify("platform_code", taxonomy) == name, F.col("ts")))
    return (usable_hits(impressions).groupBy("ip", "device_id")
            .agg(first("Mobile").alias("first_mobile_ts"), first("OTT").alias("first_ott_ts"))
            .join(clean_device_ids(devices, country), "device_id", "left_semi"))


def tv_arrivals(firsts: DataFrame, max_devices: int = 5) -> DataFrame:
    """Household addresses known by phones before their first TV, with that TV (of equals, the smallest id)."""
    tv = F.min(F.when(F.col("first_ott_ts").isNotNull(), F.struct("first_ott_ts", "device_id")))
    return (firsts.groupBy("ip").agg(F.count(F.lit(1)).alias("devices"), F.min("first_mobile_ts").alias("first_mobile_ts"), tv.alias("tv"))
            .filter((F.col("devices") <= max_devices) & (F.col("tv.first_ott_ts") > F.col("first_mobile_ts")))
            .select("ip", "first_mobile_ts", "tv.first_ott_ts", F.col("tv.device_id").alias("ott_device_id")))
