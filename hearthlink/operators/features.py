"""Behaviour features of a (phone, TV) pair.

Every feature first restricts the large fact tables to the devices that occur in some pair (a semi-join
that adaptive execution broadcasts when the pair side is small) and reduces them per device, so the fact
scans are shared and the pair-level work is proportional to the pairs, not to the logs.

Set similarity comes in two forms.  Series and movies per device are bounded by the content catalogue, so
they are collected as arrays and intersected.  Addresses and ZIP codes per device are not bounded, so they
stay as rows and the intersection is an equi-join on (device, item).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlink.functions.expressions import broadcast_if_small, epoch_seconds, resolved_ip, safe_ratio, ts_lit
from hearthlink.operators.ordered import last_before, running_last
from hearthlink.operators.sketches import possible_matches

PAIR = ("ip", "mobile_device_id", "ott_device_id")
DEVICE_PAIR = ("mobile_device_id", "ott_device_id")


def pair_keys(pairs: DataFrame, keys=PAIR) -> DataFrame:
    return pairs.select(*keys).distinct()


def pair_devices(pairs: DataFrame) -> DataFrame:
    """Distinct device ids appearing on either side of some pair."""
    return (
        pairs.select(F.col("mobile_device_id").alias("device_id"))
        .unionByName(pairs.select(F.col("ott_device_id").alias("device_id")))
        .distinct()
    )


FEW_PAIRS = 100_000


def near_pairs(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """``rows`` before a semi-join with the pairs' devices: with many pairs, most rows of other devices are dropped without a shuffle.

    The devices of few pairs are broadcast by the join itself.
    """
    if pairs.limit(FEW_PAIRS + 1).count() <= FEW_PAIRS:
        return rows
    sides = pairs.select(F.explode(F.array("mobile_device_id", "ott_device_id")).alias("device_id"))
    return possible_matches(rows, sides, "device_id")


def activity_gap(pairs: DataFrame, impressions: DataFrame) -> DataFrame:
    """Signed calendar days from the phone's last hit to the TV's last hit on the pair's raw ``client_ip``.

    Positive when the TV was seen later.  Pairs where either device has no hit on that exact address are
    absent.
    """
    keys = pair_keys(pairs)
    devs = (
        keys.select("ip", F.col("mobile_device_id").alias("device_id"))
        .unionByName(keys.select("ip", F.col("ott_device_id").alias("device_id")))
        .distinct()
    )
    last = (
        impressions.select("device_id", F.col("client_ip").alias("ip"), "ts")
        .join(devs, ["device_id", "ip"], "left_semi")
        .groupBy("device_id", "ip")
        .agg(F.max("ts").alias("last_ts"))
    )
    return gap_between(keys, last)


def gap_between(keys: DataFrame, last: DataFrame) -> DataFrame:
    """``keys`` with the gap of ``activity_gap``, from the last hits ``last(device_id, ip, last_ts)`` on each raw address."""
    m = last.select(F.col("device_id").alias("mobile_device_id"), "ip", F.col("last_ts").alias("_m"))
    o = last.select(F.col("device_id").alias("ott_device_id"), "ip", F.col("last_ts").alias("_o"))
    return (
        keys.join(m, ["mobile_device_id", "ip"]).join(o, ["ott_device_id", "ip"])
        .select(*keys.columns, F.datediff(F.to_date("_o"), F.to_date("_m")).alias("timegap"))
    )


def viewing_sessions(sessions: DataFrame, start: dt.datetime, end: dt.datetime, *video_types: str) -> DataFrame:
    """Sessions in [start, end] of some video types watched by choice (no autoplay, positive manual time)."""
    return sessions.filter(
        F.col("start_ts").between(ts_lit(start), ts_lit(end)) & F.col("video_type").isin(*video_types)
        & (F.col("autoplay_time") == 0) & (F.col("manual_time") > 0)
    )


def array_similarity(pairs: DataFrame, items: DataFrame, outs: dict[str, tuple[str, str]]) -> DataFrame:
    """Set kernels over bounded per-device sets: ``same = |A ∩ B|``, ``ratio = same / |A ∪ B|`` (0 if empty).

    ``outs`` maps each column of ``items(device_id, ...)`` to the names of these two; the columns share the way to the pairs.
    NULL items never count.  Pairs without items get zeros.
    """
    keys = pair_keys(pairs)
    sets = (
        near_pairs(items.filter(F.coalesce(*outs).isNotNull()), pairs)
        .join(pair_devices(keys), "device_id", "left_semi")
        .groupBy("device_id").agg(*[F.collect_set(c).alias(c) for c in outs])
    )
    side = lambda key, x: sets.select(F.col("device_id").alias(key), *[F.col(c).alias(f"{x}{i}") for i, c in enumerate(outs)])
    joined = keys.join(side("mobile_device_id", "_a"), "mobile_device_id", "left").join(side("ott_device_id", "_b"), "ott_device_id", "left")
    empty, columns = F.array().cast("array<bigint>"), []
    for i, (same, ratio) in enumerate(outs.values()):
        a, b = F.coalesce(f"_a{i}", empty), F.coalesce(f"_b{i}", empty)
        n_same = F.size(F.array_intersect(a, b)).cast("bigint")
        columns += [n_same.alias(same), safe_ratio(n_same, F.size(a) + F.size(b) - n_same).alias(ratio)]
    return joined.select(*PAIR, *columns)


SERIES, MOVIES = ("num_same_series", "same_series_ratio"), ("num_same_movies", "same_movies_ratio")


def series_jaccard(pairs: DataFrame, sessions: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    items = viewing_sessions(sessions, start, end, "episode").select("device_id", "series_id")
    return array_similarity(pairs, items, {"series_id": SERIES})


def movie_jaccard(pairs: DataFrame, sessions: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    items = viewing_sessions(sessions, start, end, "movie").select("device_id", "video_id")
    return array_similarity(pairs, items, {"video_id": MOVIES})


def title_jaccard(pairs: DataFrame, sessions: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The columns of ``series_jaccard`` and ``movie_jaccard`` together, from one scan of the sessions."""
    of_type = lambda t, c: F.when(F.col("video_type") == t, F.col(c)).alias(c)
    items = viewing_sessions(sessions, start, end, "episode", "movie").select(
        "device_id", of_type("episode", "series_id"), of_type("movie", "video_id"))
    return array_similarity(pairs, items, {"series_id": SERIES, "video_id": MOVIES})


def row_similarity(pairs: DataFrame, items: DataFrame, same: str, total: str, ratio: str) -> DataFrame:
    """Set kernel over unbounded per-device sets, kept as rows.

    ``items`` has distinct (device_id, item) rows, NULL items allowed.  A pair is absent when either device has no
    row at all and present with zeros when its rows carry only NULL items.
    """
    keys = pair_keys(pairs, DEVICE_PAIR)
    sizes = items.groupBy("device_id").agg(F.count("item").alias("_n"))
    present = items.filter(F.col("item").isNotNull())
    mi = present.select(F.col("device_id").alias("mobile_device_id"), "item")
    oi = present.select(F.col("device_id").alias("ott_device_id"), "item")
    shared = keys.join(mi, "mobile_device_id").join(oi, ["ott_device_id", "item"]) \
        .groupBy(*DEVICE_PAIR).agg(F.count(F.lit(1)).alias("_same"))
    ms = sizes.select(F.col("device_id").alias("mobile_device_id"), F.col("_n").alias("_na"))
    os_ = sizes.select(F.col("device_id").alias("ott_device_id"), F.col("_n").alias("_nb"))
    joined = keys.join(ms, "mobile_device_id").join(os_, "ott_device_id").join(shared, list(DEVICE_PAIR), "left")
    n_same = F.coalesce("_same", F.lit(0)).cast("bigint")
    n_total = (F.col("_na") + F.col("_nb") - n_same).cast("bigint")
    return joined.select(*DEVICE_PAIR, n_same.alias(same), n_total.alias(total), safe_ratio(n_same, n_total).alias(ratio))


def device_places(pairs: DataFrame, impressions: DataFrame, zip_since: dt.datetime) -> DataFrame:
    """(device_id, kind, item, last_ts): the distinct places of the pairs' devices and their last hits, from one scan of the hits.

    'ip': addresses, over all history, without blank guard or pruning; 'zip': ZIP strings after ``zip_since``.  A device whose
    hits have no address or ZIP keeps a NULL item.  'raw': the few ``client_ip`` that are no such address but could equal one.
    """
    place = lambda kind, item: F.struct(F.lit(kind).alias("kind"), item.alias("item"))
    raw = F.col("client_ip")
    places = F.filter(F.array(
        place("ip", resolved_ip()), F.when(F.col("ts") > ts_lit(zip_since), place("zip", F.col("zip"))),
        F.when(~raw.contains(".") & (F.length(raw) > 20), place("raw", raw))), lambda x: x.isNotNull())
    return (near_pairs(impressions, pairs).join(pair_devices(pairs), "device_id", "left_semi").select("device_id", "ts", F.explode(places).alias("place"))
            .groupBy("device_id", "place.kind", "place.item").agg(F.max("ts").alias("last_ts")))


def last_raw_hits(places: DataFrame) -> DataFrame:
    """(device_id, ip, last_ts) per ``client_ip`` that can be an address of the graph, from ``device_places``."""
    return places.filter("kind = 'raw' or kind = 'ip' and contains(item, '.')").select("device_id", F.col("item").alias("ip"), "last_ts")


def ip_jaccard(pairs: DataFrame, places: DataFrame) -> DataFrame:
    """Shared addresses of both devices, from ``device_places``."""
    return row_similarity(pairs, places.filter("kind = 'ip'").select("device_id", "item"),
                          "num_same_ips", "num_total_ips", "same_ips_ratio")


def zip_jaccard(pairs: DataFrame, places: DataFrame) -> DataFrame:
    """Shared ZIP strings (compared exactly) of both devices, from ``device_places``."""
    return row_similarity(pairs, places.filter("kind = 'zip'").select("device_id", "item"),
                          "num_same_zips", "num_total_zips", "same_zips_ratio")


BUSY_ROWS = 50_000
TIMELINE_ROW = ("device_id", "play_start_ts", "play_end_ts", "manual_time", "autoplay_time")


def busy_devices(sessions: DataFrame, share: float = 0.001) -> list[str]:
    """Devices with over ``BUSY_ROWS`` sessions and at least that share of all of them: no more than ``1 / share`` devices."""
    frequent = sessions.freqItems(["device_id"], share).first()[0]  # all such devices, and some others
    counts = sessions.filter(F.col("device_id").isin(frequent)).groupBy("device_id").count()
    return [r.device_id for r in counts.filter(F.col("count") > BUSY_ROWS).collect()]


def pair_timeline(pairs: DataFrame, sessions: DataFrame, start: dt.datetime, end: dt.datetime,
                  floor: dt.datetime | None = None) -> DataFrame:
    """Both devices' positive-view sessions merged per pair, each annotated with the following session.

    Rows are distinct per pair on (device, play start, play end, manual, autoplay).  Order: play start
    (NULLs last), play end, device, manual, autoplay, all ascending.  ``next_*`` are the nearest following
    non-NULL value of each column separately.  The order is total, so "nearest following" is "latest
    preceding" in the reversed order.  Pairs with a very busy device (a test-rig TV) are scanned in range slices, so that
    they are spread over tasks; the others need a single shuffle.
    """
    cond = (F.col("view_time") > 0) & F.col("start_ts").between(ts_lit(start), ts_lit(end))
    if floor is not None:
        cond = cond & (F.col("start_ts") >= ts_lit(floor))
    keys = pair_keys(pairs)
    viewed = sessions.filter(cond).select(*TIMELINE_ROW)
    busy = busy_devices(viewed)
    near = near_pairs(viewed, pairs)
    has_busy = F.coalesce(F.col("mobile_device_id").isin(busy), F.lit(False)) | F.coalesce(F.col("ott_device_id").isin(busy), F.lit(False))

    def rows(keys: DataFrame, devices: DataFrame) -> DataFrame:
        sess = near.join(devices, "device_id", "left_semi").distinct()
        sides = (
            keys.withColumn("device_id", F.col("mobile_device_id"))
            .unionByName(keys.filter(~F.col("mobile_device_id").eqNullSafe(F.col("ott_device_id"))).withColumn("device_id", F.col("ott_device_id")))
        )
        return sides.join(sess, "device_id").select(*PAIR, *TIMELINE_ROW)

    reverse = [F.desc_nulls_first(c) for c in ("play_start_ts", "play_end_ts", "device_id", "manual_time",
                                                "autoplay_time")]
    columns = ["device_id", "play_start_ts", "play_end_ts"], ["next_device_id", "next_start_ts", "next_end_ts"]
    hot = keys.filter(has_busy)
    if not busy or hot.isEmpty():
        return last_before(rows(keys, pair_devices(keys)), list(PAIR), reverse, *columns)
    calm = keys.filter(~has_busy)
    return last_before(rows(calm, pair_devices(calm)), list(PAIR), reverse, *columns).unionByName(
        running_last(rows(hot, broadcast_if_small(pair_devices(hot))), list(PAIR), reverse, *columns, include_current=False))


def session_overlap(timeline: DataFrame, grace_minutes: int = 0) -> DataFrame:
    """Adjacent-session overlap of a pair, in whole seconds, with both devices' viewing totals.

    Only the next session counts and it is not clipped to its own end: a phone session [0, 100] followed
    by TV sessions [10, 20] and [30, 40] scores 90.  Autoplay counts in the overlap but not in the ratio's
    denominator, so the ratio can exceed 1.
    """
    end = F.col("play_end_ts") - F.make_dt_interval(mins=F.lit(grace_minutes))
    hit = (F.col("next_device_id") != F.col("device_id")) & (F.col("next_start_ts") < end)
    secs = epoch_seconds(end) - epoch_seconds("next_start_ts")
    return (
        timeline.groupBy(*PAIR)
        .agg(F.sum(F.when(hit, secs).otherwise(F.lit(0))).cast("bigint").alias("overlap_seconds"),
             F.sum("manual_time").alias("total_manual_time"),
             F.sum("autoplay_time").alias("total_autoplay_time"))
        .withColumn("overlap_ratio", safe_ratio("overlap_seconds", "total_manual_time"))
    )


def viewing_features(pairs: DataFrame, sessions: DataFrame, start: dt.datetime, end: dt.datetime,
                     overlap_floor: dt.datetime | None) -> DataFrame:
    """Inner-join the pairs with shared series, shared movies and overlap on (ip, phone, TV)."""
    titles = title_jaccard(pairs, sessions, start, end)
    return pairs.join(titles, list(PAIR)).join(session_overlap(pair_timeline(pairs, sessions, start, end, overlap_floor)), list(PAIR))


def behaviour_features(pairs: DataFrame, impressions: DataFrame, sessions: DataFrame, start: dt.datetime, end: dt.datetime,
                       overlap_floor: dt.datetime | None) -> DataFrame:
    """The pairs with their viewing features and time gap; a pair that lacks one is absent."""
    return viewing_features(pairs, sessions, start, end, overlap_floor).join(activity_gap(pairs, impressions), list(PAIR))


FEATURE_COLUMNS = ("num_same_series", "same_series_ratio", "num_same_movies", "same_movies_ratio",
                   "overlap_seconds", "total_manual_time", "total_autoplay_time", "overlap_ratio", "timegap")
