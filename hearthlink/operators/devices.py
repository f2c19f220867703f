"""Sign-on table operators: clean device sets and de-duplicated device rows.

The sign-on table is not unique per device: rows repeat and a device can carry a second, conflicting row.
Every job that counts facts per device therefore semi-joins against a *set* of device ids built here, so a
repeated sign-on row never multiplies hit counts or view time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def is_registered():
    """True for a sign-on row whose device id differs from its account id."""
    return F.col("device_id") != F.col("account_id")


def clean_device_rows(devices: DataFrame, country: str | None = "US", registered: bool | None = None) -> DataFrame:
    """Sign-on rows with ``filter_tag = 0``, optionally of one sign-up country and registration state."""
    cond = F.col("filter_tag") == 0
    if country is not None:
        cond = cond & (F.col("signup_country") == country)
    if registered is True:
        cond = cond & is_registered()
    elif registered is False:
        cond = cond & ~is_registered()
    return devices.filter(cond)


def eligible_devices(devices: DataFrame, country: str | None = "US", registered: bool | None = None) -> DataFrame:
    """One row per clean device id (``device_id``, ``registered``); repeated sign-on rows collapse."""
    return (
        clean_device_rows(devices, country, registered)
        .groupBy("device_id")
        .agg(F.max(is_registered()).alias("registered"))
    )


def clean_device_ids(devices: DataFrame, country: str | None = "US", registered: bool | None = None) -> DataFrame:
    return clean_device_rows(devices, country, registered).select("device_id").distinct()


def canonical_devices(devices: DataFrame) -> DataFrame:
    """One row per device: earliest first view, and any flag wins.

    Account, app and country come from the most complete row (of equals, the largest values); only where it has NULL do
    other rows fill in.
    """
    names = ("account_id", "app", "signup_country")
    complete = sum(F.col(n).isNotNull().cast("int") for n in names)
    best = F.max(F.struct(complete.alias("complete"), *names))
    account, app, country = (F.coalesce(best[n], F.max(n)).alias(n) for n in names)
    return devices.groupBy("device_id").agg(
        account,
        app,
        F.max("filter_tag").alias("filter_tag"),
        country,
        F.min("first_view_ts").alias("first_view_ts"),
        F.count(F.lit(1)).alias("num_rows"),
    )


def repeated_sign_ons(devices: DataFrame) -> DataFrame:
    """Devices with several sign-on rows, split into exact repeats and conflicting rows.

    Two aggregates: identical rows are grouped first (grouping treats NULLs as equal), then counted per
    device, so no per-device collection is ever materialised.
    """
    per_row = devices.groupBy(*devices.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("device_id")
        .agg(F.sum("n").alias("num_rows"), F.count(F.lit(1)).alias("num_distinct"))
        .filter(F.col("num_rows") >= 2)
        .withColumn("conflicting", F.col("num_distinct") > 1)
        .select("device_id", "num_rows", "num_distinct", "conflicting")
    )
