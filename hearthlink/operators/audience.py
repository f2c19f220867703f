"""Audience selection: registered phone-only accounts seen on phone-only addresses, split into cohorts.

The hit log is reduced to distinct (ip, device, class) rows once; the per-address platform mix, the
phone-only device list and the leak audit all read that reduction, so hot addresses and hot devices are
folded by the map-side aggregate before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlink.config import BASE_TAXONOMY, WEB_CODE, Taxonomy
from hearthlink.functions.expressions import address_present, app_code, classify, cohort_of, resolved_ip, ts_lit


def window_hits(impressions: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    return impressions.filter(F.col("ts").between(ts_lit(start), ts_lit(end)))


def active_account_platforms(impressions: DataFrame, devices: DataFrame, start: dt.datetime, end: dt.datetime,
                             country: str = "US", taxonomy: Taxonomy = BASE_TAXONOMY) -> tuple[DataFrame, DataFrame]:
    """Returns (active classified devices, per-account sorted distinct platforms)."""
    devs = (
        devices.filter((F.col("filter_tag") == 0) & (F.col("device_id") != F.col("account_id"))
                       & (F.col("signup_country") == country))
        .select("account_id", "device_id", classify(app_code("app"), taxonomy).alias("platform"))
        .filter(F.col("platform").isNotNull())
    )
    seen = window_hits(impressions, start, end).select("device_id").distinct()
    active = devs.join(seen, "device_id", "left_semi").distinct()
    platforms = active.groupBy("account_id").agg(F.sort_array(F.collect_set("platform")).alias("platforms"))
    return active, platforms


def mobile_only_accounts(active: DataFrame, platforms: DataFrame) -> DataFrame:
    only = platforms.filter(F.col("platforms") == F.array(F.lit("Mobile"))).select("account_id")
    return active.join(only, "account_id", "left_semi").select("account_id", "device_id").distinct()


def ip_device_classes(impressions: DataFrame, start: dt.datetime, end: dt.datetime, country: str = "US",
                      exclude_codes: tuple[str, ...] = (WEB_CODE,), taxonomy: Taxonomy = BASE_TAXONOMY) -> DataFrame:
    """Distinct (ip, device_id, platform) of the window's hits from ``country``.

    The excluded codes are compared with the raw code, so NULL codes drop and other spellings stay as
    'UNKNOWN'; an unknown class disqualifies an address from being phone-only.
    """
    return (
        window_hits(impressions, start, end)
        .filter((F.col("country") == country) & ~F.col("platform_code").isin(*exclude_codes) & address_present())
        .select(resolved_ip().alias("ip"), "device_id",
                classify("platform_code", taxonomy.with_default("UNKNOWN")).alias("platform"))
        .filter(F.col("ip").isNotNull())
        .distinct()
    )


def ip_platform_mix(classes: DataFrame) -> DataFrame:
    return classes.groupBy("ip").agg(
        F.sort_array(F.collect_set("platform")).alias("platforms"),
        F.countDistinct("device_id").alias("num_devices"),
    )


def mobile_only_ips(mix: DataFrame) -> DataFrame:
    return mix.filter(F.col("platforms") == F.array(F.lit("Mobile"))).select("ip")


def mobile_only_ip_devices(classes: DataFrame, mix: DataFrame) -> DataFrame:
    """Devices with a qualifying hit on any phone-only address (not only their primary one)."""
    return (
        classes.join(mobile_only_ips(mix), "ip", "left_semi")
        .filter(F.col("device_id").isNotNull())
        .select("device_id").distinct()
    )


def mobile_only_audience(accounts: DataFrame, ip_devices: DataFrame, seed: str) -> DataFrame:
    """Distinct phone-only accounts with a device on a phone-only address, with a reproducible cohort."""
    return (
        accounts.join(ip_devices, "device_id", "left_semi")
        .select("account_id").distinct()
        .withColumn("cohort", cohort_of("account_id", seed))
    )


def cohort_ids(audience: DataFrame, cohort: int = 1) -> DataFrame:
    return audience.filter(F.col("cohort") == cohort).select("account_id")


def cohort_sizes(audience: DataFrame) -> DataFrame:
    return audience.groupBy("cohort").agg(F.countDistinct("account_id").alias("accounts"))


def platform_leaks(impressions: DataFrame, mix: DataFrame, start: dt.datetime, end: dt.datetime,
                   ott_codes: tuple[str, ...] = BASE_TAXONOMY.ott) -> DataFrame:
    """TV hits per code on phone-only addresses, any country (audit of the country filter's effect)."""
    per_ip = (
        window_hits(impressions, start, end)
        .filter(address_present() & F.col("platform_code").isin(*ott_codes))
        .select(resolved_ip().alias("ip"), "platform_code")
        .filter(F.col("ip").isNotNull())
        .groupBy("ip", "platform_code").agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_ip.join(mobile_only_ips(mix), "ip", "left_semi")
        .groupBy("platform_code").agg(F.sum("n").cast("bigint").alias("num_events"))
    )


def cohort_tv_uptake(audience: DataFrame, devices: DataFrame, sessions: DataFrame, since: dt.datetime, country: str = "US",
                     taxonomy: Taxonomy = BASE_TAXONOMY) -> DataFrame:
    """Per cohort: accounts, those that watched on one of their TVs after ``since``, and their share."""
    tvs = (
        devices.filter((F.col("filter_tag") == 0) & (F.col("device_id") != F.col("account_id"))
                       & (F.col("signup_country") == country) & (classify(app_code("app"), taxonomy) == "OTT"))
        .select("account_id", "device_id")
    )
    watched = sessions.filter((F.col("view_time") > 0) & (F.col("start_ts") > ts_lit(since))).select("device_id")
    took = tvs.join(watched, "device_id", "left_semi").select("account_id").distinct().withColumn("took", F.lit(1))
    return (
        audience.select("account_id", "cohort").distinct().join(took, "account_id", "left").groupBy("cohort")
        .agg(F.count(F.lit(1)).alias("accounts"), F.count("took").alias("tv_accounts"))
        .withColumn("tv_share", F.col("tv_accounts") / F.col("accounts"))
    )
