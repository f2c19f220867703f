"""Candidate device pairs: on each household IP, the most-watched engaged TV for each engaged phone key.

Plan shape.  Session facts are reduced per device (or per device and video) before they meet the pair
tables, so the expensive inputs are scanned and partially aggregated once.  Pairs are only formed on graph
IPs, which hold at most ``max_devices`` edges each, so the per-IP self-join is bounded by the cap rather
than by the data; the top-1 choice per (IP, phone key) is a window over that bounded group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthlink.config import BASE_TAXONOMY, Taxonomy
from hearthlink.operators.ordered import first_by_order
from hearthlink.functions.expressions import app_code, broadcast_if_small, classify, ts_lit


def recent_sessions(sessions: DataFrame, since: dt.datetime) -> DataFrame:
    """The recent-sessions relation: sessions starting at or after ``since``."""
    return sessions.filter(F.col("start_ts") >= ts_lit(since))


def first_views(devices: DataFrame) -> DataFrame:
    """Earliest first view per device over clean rows that have one, any country, and the registration states of
    these rows: a device can have signed on both with and without an account."""
    return (
        devices.filter((F.col("filter_tag") == 0) & F.col("first_view_ts").isNotNull())
        .groupBy("device_id")
        .agg(F.min("first_view_ts").alias("first_view"),
             F.bool_or(F.col("device_id") != F.col("account_id")).alias("registered"),
             F.bool_or(F.col("device_id") == F.col("account_id")).alias("anonymous"))
    )


def engagement(recent: DataFrame, devices: DataFrame, as_of: dt.datetime, lookback_days: int = 90, tenure_days: int = 7,
               min_time: int = 300, taxonomy: Taxonomy = BASE_TAXONOMY) -> DataFrame:
    """Devices with at least ``min_time`` seconds of positive manual viewing in the lookback window, of any registration state.

    Sessions count only from ``tenure_days`` after the device's first view.  The class follows the session's app.
    Repeated session rows count each time.  Columns: ``device_id``, ``device_class``, ``registered``, ``anonymous``, ``manual_time``.
    """
    since = as_of - dt.timedelta(days=lookback_days)
    sess = (
        recent.filter((F.col("manual_time") > 0) & (F.col("start_ts") >= ts_lit(since)))
        .select("device_id", "start_ts", "manual_time", classify(app_code("app"), taxonomy).alias("device_class"))
        .filter(F.col("device_class").isNotNull())
    )
    return (
        sess.join(first_views(devices), "device_id")
        .filter(F.col("start_ts") >= F.col("first_view") + F.make_dt_interval(days=F.lit(tenure_days)))
        .groupBy("device_id", "device_class", "registered", "anonymous")
        .agg(F.sum("manual_time").alias("manual_time"))
        .filter(F.col("manual_time") >= min_time)
    )


def in_state(engaged: DataFrame, mobile_registered: bool) -> DataFrame:
    """Anonymous TVs and phones of the requested registration state, from ``engagement``."""
    phones = F.col("registered") if mobile_registered else F.col("anonymous")
    return (engaged.filter(F.when(F.col("device_class") == "OTT", F.col("anonymous")).otherwise(phones))
            .select("device_id", "device_class", "manual_time"))


def engaged_devices(recent: DataFrame, devices: DataFrame, as_of: dt.datetime, mobile_registered: bool,
                    lookback_days: int = 90, tenure_days: int = 7, min_time: int = 300,
                    taxonomy: Taxonomy = BASE_TAXONOMY) -> DataFrame:
    """Engaged anonymous TVs, and engaged phones of the requested registration state: ``device_id``, ``device_class``, ``manual_time``."""
    return in_state(engagement(recent, devices, as_of, lookback_days, tenure_days, min_time, taxonomy), mobile_registered)


def multi_platform_ips(graph: DataFrame, engaged: DataFrame, web: str = "Web") -> DataFrame:
    """Graph IPs whose engaged devices' platforms span more than one non-web value."""
    ids = engaged.select("device_id").distinct()
    return (
        graph.filter(F.col("platform") != web)
        .join(ids, "device_id", "left_semi")
        .groupBy("ip")
        .agg(F.countDistinct("platform").alias("num_platforms"))
        .filter(F.col("num_platforms") > 1)
    )


def device_view_time(recent: DataFrame) -> DataFrame:
    """Total positive manual viewing per device over the recent sessions, with no other date filter."""
    return (
        recent.filter(F.col("manual_time") > 0)
        .groupBy("device_id")
        .agg(F.sum("manual_time").alias("view_time"))
    )


def phone_keys_registered(devices: DataFrame) -> DataFrame:
    """(device_id, mobile_key = account id) of clean registered sign-ons."""
    return (
        devices.filter((F.col("filter_tag") == 0) & (F.col("device_id") != F.col("account_id")))
        .select("device_id", F.col("account_id").alias("mobile_key"))
        .distinct()
    )


def phone_keys_anonymous(messaging_ids: DataFrame) -> DataFrame:
    """(device_id, mobile_key = messaging id): the lookup's *account_id* names the anonymous phone."""
    return (
        messaging_ids.filter(F.col("account_id").isNotNull())
        .select(F.col("account_id").alias("device_id"), F.col("messaging_id").alias("mobile_key"))
        .distinct()
    )


def colocated_pairs(graph: DataFrame, engaged: DataFrame, phone_keys: DataFrame, view_time: DataFrame,
                    mobile_registered: bool) -> DataFrame:
    """Every engaged phone key and engaged anonymous TV on a multi-platform graph IP, with the TV's viewing total.

    Devices engaged as TVs are anonymous; those engaged as phones are only if ``mobile_registered`` is false.
    """
    ids = engaged.select("device_id").distinct()
    ips = multi_platform_ips(graph, engaged).select("ip")
    edges = graph.join(ids, "device_id", "left_semi").join(ips, "ip", "left_semi")
    phones = (
        edges.filter(F.col("platform") == "Mobile").select("ip", "device_id")
        .join(phone_keys, "device_id")
        .select("ip", "mobile_key")
    )
    anonymous = engaged.filter((F.col("device_class") == "OTT") | ~F.lit(mobile_registered)).select("device_id").distinct()
    tvs = edges.filter(F.col("platform") == "OTT").join(anonymous, "device_id", "left_semi").select(
        "ip", F.col("device_id").alias("ott_device_id"), app_code("app").alias("ott_app"))
    pairs = phones.join(tvs, "ip").distinct()
    vt = view_time.withColumnRenamed("device_id", "ott_device_id")
    return pairs.join(vt, "ott_device_id").select("ip", "mobile_key", "ott_device_id", "ott_app", "view_time")


def most_active_ott(pairs: DataFrame) -> DataFrame:
    """Per (ip, mobile_key) the TV with the largest view time; ties go to the smallest device id."""
    w = Window.partitionBy("ip", "mobile_key").orderBy(F.desc("view_time"), F.asc("ott_device_id"))
    return (
        pairs.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select("ip", "mobile_key", "ott_device_id", "ott_app")
    )


def top_title(candidates: DataFrame, recent: DataFrame, content: DataFrame) -> DataFrame:
    """Each candidate's TV's most-watched video (positive manual time, ties by smallest id) and title."""
    tvs = candidates.select(F.col("ott_device_id").alias("device_id")).distinct()
    per_video = (
        recent.filter(F.col("manual_time") > 0)
        .join(tvs, "device_id", "left_semi")
        .groupBy("device_id", "video_id")
        .agg(F.sum("manual_time").alias("top_manual_time"))
    )
    top = (
        first_by_order(per_video, ["device_id"], [-F.col("top_manual_time"), F.col("video_id")])
        .select(F.col("device_id").alias("ott_device_id"), "video_id", "top_manual_time")
    )
    titles = broadcast_if_small(content.select("video_id", "title"))
    top = top.join(titles, "video_id", "left")
    return candidates.join(top, "ott_device_id", "left")


def least_watched(pairs: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` pairs with the least TV view time (a top-k report), numbered 1..k."""
    order = [F.asc("view_time"), F.asc("ip"), F.asc("mobile_key"), F.asc("ott_device_id")]
    top = pairs.orderBy(*order).limit(k)
    # The window runs over at most k rows that the limit has already gathered.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), *pairs.columns)


def snapshot_changes(earlier: DataFrame, current: DataFrame, key: str = "account_id") -> DataFrame:
    """Phone keys whose surveyed TV differs between two candidate snapshots, per household IP.

    ``change`` is 'new' (no candidate before), 'dropped' (none now) or 'switched' (another TV).  Both
    snapshots hold one row per (ip, key), so this is one full outer join on that key.
    """
    before = earlier.select("ip", key, F.col("ott_device_id").alias("earlier_ott_device_id"))
    now = current.select("ip", key, F.col("ott_device_id").alias("current_ott_device_id"))
    e, c = F.col("earlier_ott_device_id"), F.col("current_ott_device_id")
    return (
        before.join(now, ["ip", key], "full")
        .filter(~e.eqNullSafe(c))
        .withColumn("change", F.when(e.isNull(), "new").when(c.isNull(), "dropped").otherwise("switched"))
    )
