"""Belief that a phone and a TV share a viewer, revised month by month from what both devices did.

A month in which both devices were seen is evidence in one of three states: ``apart`` (no common address), ``shared`` (a common
address) or ``overlap`` (also playing at the same time).  How often labelled pairs are in each state tells how strongly
it speaks for a match.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlink.functions.expressions import month_start, resolved_ip, ts_lit
from hearthlink.operators.features import DEVICE_PAIR, pair_devices

STATES = ("apart", "shared", "overlap")


def _within(c: str, start: dt.datetime, end: dt.datetime) -> Column:
    return (F.col(c) >= ts_lit(start)) & (F.col(c) < ts_lit(end))


def _both(pairs: DataFrame, rows: DataFrame, on: list[str]) -> DataFrame:
    """Pairs joined to ``rows(device_id, *on)`` of both their devices with equal ``on``."""
    return (pairs.join(rows.withColumnRenamed("device_id", "mobile_device_id"), "mobile_device_id")
            .join(rows.withColumnRenamed("device_id", "ott_device_id"), ["ott_device_id", *on]))


def played_at_once(months: DataFrame, sessions: DataFrame) -> DataFrame:
    """Rows of ``months(mobile_device_id, ott_device_id, month)`` in which a session of each device ran at the same time.

    In order of start, a session overlaps an earlier one of the other device if that one's latest end lies behind its start.
    """
    plays = sessions.select("device_id", month_start("play_start_ts").alias("month"), "play_start_ts", "play_end_ts") \
        .filter("play_end_ts > play_start_ts").distinct()
    side = lambda key, tv: months.join(plays.withColumnRenamed("device_id", key), [key, "month"]).select(
        *DEVICE_PAIR, "month", "play_start_ts", "play_end_ts", F.lit(tv).alias("tv"))
    earlier = Window.partitionBy(*DEVICE_PAIR, "month").orderBy("play_start_ts", "tv", "play_end_ts") \
        .rowsBetween(Window.unboundedPreceding, -1)
    end_of = lambda tv: F.max(F.when(F.col("tv") == tv, F.col("play_end_ts"))).over(earlier)
    other = F.when(F.col("tv"), end_of(False)).otherwise(end_of(True))
    return (side("mobile_device_id", False).unionByName(side("ott_device_id", True)).withColumn("other_end", other)
            .filter("least(other_end, play_end_ts) > play_start_ts and other_end is not null")
            .select(*DEVICE_PAIR, "month").distinct())


def monthly_states(pairs: DataFrame, impressions: DataFrame, sessions: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """(mobile_device_id, ott_device_id, month, state) for each month from ``start`` to before ``end`` that saw both devices."""
    seen = (impressions.filter(_within("ts", start, end)).join(pair_devices(pairs), "device_id", "left_semi")
            .select("device_id", month_start("ts").alias("month"), resolved_ip().alias("ip")).filter("ip is not null").distinct())
    evidence = _both(pairs, seen.select("device_id", "month").distinct(), ["month"])
    shared = _both(pairs, seen, ["month", "ip"]).select(*DEVICE_PAIR, "month").distinct()
    overlap = played_at_once(shared, sessions.filter(_within("play_start_ts", start, end)))
    keys = [*DEVICE_PAIR, "month"]
    return (evidence.join(shared.withColumn("_shared", F.lit(True)), keys, "left")
            .join(overlap.withColumn("_overlap", F.lit(True)), keys, "left")
            .select(*keys, F.when(F.col("_overlap"), "overlap").when(F.col("_shared"), "shared").otherwise("apart").alias("state")))


def match_beliefs(states: DataFrame, labelled: DataFrame) -> DataFrame:
    """Adds ``probability`` of a match, given a pair's states up to each month.

    ``labelled(mobile_device_id, ott_device_id, match)`` has one row per known pair.  Every count starts at one, so a state
    that was never observed rules nothing out.
    """
    matches, known = labelled.agg(F.count_if("match"), F.count(F.lit(1))).first()
    counts = {(r.match, r.state): r["count"] for r in states.join(labelled, list(DEVICE_PAIR)).groupBy("match", "state").count().collect()}
    months = {m: sum(counts.get((m, s), 0) for s in STATES) for m in (True, False)}
    share = lambda m, s: (counts.get((m, s), 0) + 1) / (months[m] + len(STATES))
    weights = F.create_map(*[F.lit(x) for s in STATES for x in (s, math.log(share(True, s) / share(False, s)))])
    upto = Window.partitionBy(*DEVICE_PAIR).orderBy("month")  # no more rows than months
    odds = F.sum(weights[F.col("state")]).over(upto) + math.log((matches + 1) / (known - matches + 1))
    return states.withColumn("probability", 1 / (1 + F.exp(-odds)))
