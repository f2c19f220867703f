"""Retention and phone-to-TV migration.

A new phone viewer "migrates" when a TV first seen later shares one of its addresses and the phone is the
latest new phone on that address before the TV (the last touch).  Migration applies no crowding cap, so a
carrier address can hold a great many phones.  The monthly count therefore never forms phone x TV pairs:
phone and TV first views are merged into one time line per address, a running "latest phone so far" is
carried forward, and each TV reads its winner off that line.  The work is linear in the rows, and the time
line of a crowded address is scanned in range slices (``operators.ordered``), so no address lands whole in
one task.  The full pair list (``last_touch_pairs``) is built only for the audit that needs every pair.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlink.operators import ordered
from hearthlink.config import MIGRATION_TAXONOMY, MOBILE_CODES, APP_PREFIX, Taxonomy
from hearthlink.functions.expressions import app_code, month_start, resolved_ip, ts_lit


def _clean_first_view_rows(devices: DataFrame, country: str) -> DataFrame:
    return devices.filter((F.col("filter_tag") == 0) & (F.col("signup_country") == country)
                          & F.col("first_view_ts").isNotNull())


def new_mobile_viewers(sessions: DataFrame, devices: DataFrame, since: dt.datetime, country: str = "US",
                       mobile_apps: tuple[str, ...] = tuple(APP_PREFIX + c for c in MOBILE_CODES)) -> DataFrame:
    """Clean devices whose earliest first view is at or after ``since``, with their phone-app sessions.

    Classification follows the session's app.  One row per distinct (device, first view, session start).
    """
    firsts = (
        _clean_first_view_rows(devices, country).groupBy("device_id")
        .agg(F.min("first_view_ts").alias("first_view_ts"))
        .filter(F.col("first_view_ts") >= ts_lit(since))
    )
    sess = sessions.filter(F.col("app").isin(*mobile_apps) & (F.col("view_time") > 0)).select("device_id", "start_ts")
    return firsts.join(sess, "device_id").select("device_id", "first_view_ts", "start_ts").distinct()


def retention_flag(viewers: DataFrame, from_hours: int = 24, to_hours: int = 672) -> DataFrame:
    """``retained`` = 1 if some session starts between first view + ``from_hours`` and + ``to_hours``."""
    fv = F.col("first_view_ts")
    inside = F.col("start_ts").between(fv + F.make_dt_interval(hours=F.lit(from_hours)),
                                       fv + F.make_dt_interval(hours=F.lit(to_hours)))
    return viewers.groupBy("device_id", "first_view_ts").agg(
        F.max(F.when(inside, 1).otherwise(0)).alias("retained"))


def returning_ott_devices(sessions: DataFrame, devices: DataFrame, since: dt.datetime, country: str = "US",
                          after_hours: int = 168, min_time: int = 10,
                          taxonomy: Taxonomy = MIGRATION_TAXONOMY) -> DataFrame:
    """New clean TV devices (by the sign-on row's app) with more than ``min_time`` seconds viewed after
    their first ``after_hours`` hours."""
    firsts = (
        _clean_first_view_rows(devices, country)
        .filter((F.col("first_view_ts") >= ts_lit(since)) & app_code("app").isin(*taxonomy.ott))
        .groupBy("device_id").agg(F.min("first_view_ts").alias("first_view_ts"))
    )
    later = F.col("start_ts") > F.col("first_view_ts") + F.make_dt_interval(hours=F.lit(after_hours))
    return (
        sessions.select("device_id", "start_ts", "view_time")
        .join(firsts, "device_id")
        .filter(later)
        .groupBy("device_id", "first_view_ts")
        .agg(F.sum("view_time").alias("view_time"))
        .filter(F.col("view_time") > min_time)
    )


def device_ip_history(mobiles: DataFrame, otts: DataFrame, impressions: DataFrame) -> DataFrame:
    """Distinct resolved addresses (no guard, all history) of the migration phones and TVs.

    Phones with no hit keep one NULL-address row; TVs without hits are absent.
    """
    m_ids = mobiles.select("device_id").distinct()
    o_ids = otts.select("device_id").distinct()
    ips = (
        impressions.select("device_id", resolved_ip().alias("ip"))
        .join(m_ids.unionByName(o_ids).distinct(), "device_id", "left_semi")
        .distinct()
    )
    mob = m_ids.join(ips, "device_id", "left").select(F.lit("mobile").alias("role"), "device_id", "ip")
    ott = o_ids.join(ips, "device_id").select(F.lit("ott").alias("role"), "device_id", "ip")
    return mob.unionByName(ott)


def _sides(history: DataFrame, retention: DataFrame, returning: DataFrame) -> tuple[DataFrame, DataFrame]:
    mob = (
        history.filter((F.col("role") == "mobile") & F.col("ip").isNotNull())
        .select("ip", F.col("device_id").alias("mobile_device_id"))
        .join(retention.select(F.col("device_id").alias("mobile_device_id"), "first_view_ts", "retained"),
              "mobile_device_id")
    )
    ott = (
        history.filter((F.col("role") == "ott") & F.col("ip").isNotNull())
        .select("ip", F.col("device_id").alias("ott_device_id"))
        .join(returning.select(F.col("device_id").alias("ott_device_id"), F.col("first_view_ts").alias("ott_first_view")),
              "ott_device_id")
    )
    return mob, ott


def matched_pairs(history: DataFrame, retention: DataFrame, returning: DataFrame, phones_per_task: int = 20_000) -> DataFrame:
    """Every distinct (phone, TV) sharing an address with the phone first seen no later than the TV.

    The phones of a crowded address are dealt over several parts of about ``phones_per_task``, each of which meets the
    address's TVs, so that no address has to be joined by one task.
    """
    mob, ott = _sides(history, retention, returning)
    parts = (mob.groupBy("ip").agg(F.ceil(F.count(F.lit(1)) / phones_per_task).cast("int").alias("parts"))
             .filter("parts > 1"))
    dealt = lambda side: side.join(parts, "ip", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    phones = dealt(mob).withColumn("part", F.pmod(F.xxhash64("mobile_device_id"), F.col("parts")).cast("int"))
    tvs = dealt(ott).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return (
        phones.drop("parts").join(tvs.drop("parts"), ["ip", "part"])
        .filter(F.col("first_view_ts") <= F.col("ott_first_view"))
        .select("mobile_device_id", "ott_device_id", "first_view_ts", "retained")
        .distinct()
    )


def unmatched_phones(history: DataFrame, retention: DataFrame, returning: DataFrame) -> DataFrame:
    """Phones that share no address with a TV first seen as late or later: the latest TV of each address tells."""
    mob, ott = _sides(history, retention, returning)
    latest = ott.groupBy("ip").agg(F.max("ott_first_view").alias("latest"))
    matched = mob.join(latest, "ip").filter(F.col("first_view_ts") <= F.col("latest")).select("mobile_device_id")
    return (retention.select(F.col("device_id").alias("mobile_device_id"), "first_view_ts", "retained")
            .join(matched, "mobile_device_id", "left_anti"))


def last_touch_pairs(history: DataFrame, retention: DataFrame, returning: DataFrame) -> DataFrame:
    """Every (phone, TV) sharing an address with the phone first seen no later than the TV.

    ``mobile_order`` numbers a TV's phones newest first (ties by smallest id); unmatched phones get one row
    with NULL TV and order.  The numbering runs in range slices, so a TV with very many phones is spread.
    """
    ranked = ordered.position(matched_pairs(history, retention, returning), ["ott_device_id"],
                              [F.desc("first_view_ts"), F.asc("mobile_device_id")], "mobile_order")
    unmatched = unmatched_phones(history, retention, returning).select(
        "mobile_device_id", F.lit(None).cast("string").alias("ott_device_id"), "first_view_ts", "retained",
        F.lit(None).cast("int").alias("mobile_order"))
    return ranked.select(*unmatched.columns).unionByName(unmatched)


def last_touch_winners(history: DataFrame, retention: DataFrame, returning: DataFrame) -> DataFrame:
    """Phones ranked first (newest, ties by smallest id) for at least one TV, without forming pairs.

    Per address, phone and TV first views are merged into one order: by time, phones before TVs at equal
    times, phones by id descending so that the smallest id is the latest.  The running last phone at a TV's
    row is that address's best phone for it; the TV then keeps the best over its addresses (latest first
    view, then smallest id), found by two aggregates rather than a per-TV window.
    """
    mob, ott = _sides(history, retention, returning)
    phone = F.struct(F.col("first_view_ts").alias("fv"), F.col("mobile_device_id").alias("id"))
    events = (
        mob.select("ip", F.col("first_view_ts").alias("t"), F.lit(0).alias("kind"), "mobile_device_id",
                   F.lit(None).cast("string").alias("ott_device_id"), phone.alias("phone"))
        .unionByName(ott.select("ip", F.col("ott_first_view").alias("t"), F.lit(1).alias("kind"),
                                F.lit(None).cast("string").alias("mobile_device_id"), "ott_device_id",
                                F.lit(None).cast("struct<fv:timestamp_ntz,id:string>").alias("phone")))
    )
    order = [F.asc("t"), F.asc("kind"), F.desc_nulls_last("mobile_device_id")]
    per_ip = (
        ordered.running_last(events, ["ip"], order, ["phone"], ["best"])
        .filter((F.col("kind") == 1) & F.col("best").isNotNull())
        .select("ott_device_id", F.col("best.fv").alias("fv"), F.col("best.id").alias("mobile_device_id"))
    )
    latest = per_ip.groupBy("ott_device_id").agg(F.max("fv").alias("fv"))
    return (
        per_ip.join(latest, ["ott_device_id", "fv"])
        .groupBy("ott_device_id").agg(F.min("mobile_device_id").alias("mobile_device_id"))
        .select("mobile_device_id").distinct()
    )


def monthly_migration(retention: DataFrame, winners: DataFrame) -> DataFrame:
    """Per month of first view: all new phones, and retained phones that are the last touch of some TV."""
    flagged = retention.join(winners.withColumn("_won", F.lit(True)).withColumnRenamed("mobile_device_id", "device_id"),
                             "device_id", "left")
    return (
        flagged.groupBy(month_start("first_view_ts").alias("month"))
        .agg(F.countDistinct(F.when((F.col("retained") == 1) & F.col("_won"), F.col("device_id")))
             .cast("double").alias("retained_paired"),
             F.countDistinct("device_id").cast("double").alias("total"))
    )


def migration_value(monthly: DataFrame, ltv: DataFrame, factor: float = 0.329) -> DataFrame:
    """ratio = retained_paired / total (NULL if total is 0); value = ratio x factor x that month's ltv."""
    ratio = F.try_divide(F.col("retained_paired"), F.col("total"))
    return (
        monthly.join(ltv.select("month", "ltv"), "month", "left")
        .select("month", ratio.alias("ratio"), "ltv")
        .withColumn("value", F.col("ratio") * F.lit(factor) * F.col("ltv"))
    )


def ott_fanout(history: DataFrame, retention: DataFrame, returning: DataFrame) -> DataFrame:
    """Distinct phones matched to each TV (NULL group = unmatched phones), most first."""
    matched = matched_pairs(history, retention, returning).groupBy("ott_device_id").agg(F.count(F.lit(1)).alias("num_mobile"))
    alone = (unmatched_phones(history, retention, returning)
             .agg(F.countDistinct("mobile_device_id").alias("num_mobile")).filter("num_mobile > 0")
             .select(F.lit(None).cast("string").alias("ott_device_id"), "num_mobile"))
    return matched.unionByName(alone).orderBy(F.desc("num_mobile"))


def retention_by_month(retention: DataFrame) -> DataFrame:
    return (
        retention.groupBy(month_start("first_view_ts").alias("month"))
        .agg(F.count(F.lit(1)).alias("viewers"), F.sum("retained").cast("bigint").alias("retained"))
        .withColumn("retention_rate", F.col("retained") / F.col("viewers"))
    )


def approx_monthly_new_viewers(viewers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct new phone viewers per month of first view (HyperLogLog++)."""
    return viewers.groupBy(month_start("first_view_ts").alias("month")).agg(
        F.approx_count_distinct("device_id", rsd).alias("est_total"))
