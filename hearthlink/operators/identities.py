"""Which viewer each device belongs to, and what follows from it.

An account names the viewer of a signed-in device.  A TV without a sign-in goes to the phone that the match model gives it
on some shared household address.  Only such TVs move, each alone in its account, so an account never splits
over viewers; counts of devices, accounts and viewers therefore nest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthlink.functions.expressions import app_code, month_start
from hearthlink.operators.devices import clean_device_rows


def device_accounts(devices: DataFrame, country: str = "US") -> DataFrame:
    """(device_id, account_id, anonymous) of clean devices; of several accounts the smallest counts.

    A device is anonymous if its account is its own id and no other device has that account.
    """
    own = clean_device_rows(devices, country).groupBy("device_id").agg(F.min("account_id").alias("account_id"))
    shared = own.filter(F.col("account_id") != F.col("device_id")).select(F.col("account_id").alias("device_id")).distinct()
    return (own.join(shared.withColumn("_shared", F.lit(True)), "device_id", "left")
            .select("device_id", "account_id", ((F.col("account_id") == F.col("device_id")) & F.col("_shared").isNull())
                    .alias("anonymous")))


def household_pairs(graph: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every phone with every other, anonymous TV on each address of the device-IP graph.

    ``mobile_registered`` tells whether the phone's account is another id than its own; ``num_ott`` counts the TVs paired with
    the phone.  Addresses in the graph have few devices, so the pairs grow with the graph alone.
    """
    members = (graph.filter(F.col("platform").isin("Mobile", "OTT")).select("ip", "device_id", "platform").join(accounts, "device_id")
               .filter((F.col("platform") == "Mobile") | F.col("anonymous")))
    phone = F.struct(F.col("device_id").alias("mobile_device_id"),
                     (F.col("account_id") != F.col("device_id")).cast("int").alias("mobile_registered"))
    on = lambda platform, value: F.collect_set(F.when(F.col("platform") == platform, value))
    pairs = (members.filter("ip is not null").groupBy("ip").agg(on("Mobile", phone).alias("phones"), on("OTT", F.col("device_id")).alias("tvs"))
             .select("ip", F.explode("phones").alias("phone"), "tvs").select("ip", "phone.*", F.explode("tvs").alias("ott_device_id"))
             .filter("mobile_device_id <> ott_device_id"))
    tvs = F.collect_set("ott_device_id").over(Window.partitionBy("mobile_device_id"))  # a device has few addresses in the graph
    return pairs.withColumn("num_ott", F.size(tvs).cast("bigint"))


def viewer_identities(accounts: DataFrame, pairs: DataFrame, scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row per device with its viewer: the matched phone's account, or else its own.

    ``scores`` has a match probability for some of the pairs.  A TV gets the phone with the highest one above ``threshold`` on
    any address; of equals, the smallest id.
    """
    phones = pairs.groupBy(F.col("ott_device_id").alias("device_id")).agg(F.countDistinct("mobile_device_id").alias("num_phones"))
    best = F.min(F.struct((-F.col("probability")).alias("below"), F.col("mobile_device_id").alias("phone")))
    matched = (scores.filter(F.col("probability") > threshold).groupBy(F.col("ott_device_id").alias("device_id"))
               .agg(best.alias("best"))
               .select("device_id", F.col("best.phone").alias("mobile_device_id"), (-F.col("best.below")).alias("probability")))
    owners = accounts.select(F.col("device_id").alias("mobile_device_id"), F.col("account_id").alias("phone_account"))
    return (accounts.join(phones, "device_id", "left")
            .join(matched.join(owners, "mobile_device_id"), "device_id", "left")
            .select("device_id", "account_id", F.coalesce("phone_account", "account_id").alias("viewer_id"), "mobile_device_id",
                    "probability", F.coalesce("num_phones", F.lit(0)).cast("bigint").alias("num_phones")))


def _followed(phones: DataFrame, tvs: DataFrame, key: str) -> DataFrame:
    """(device_id) of phones with another device among ``tvs`` of the same ``key``, first seen no earlier.

    Only the two latest TVs of a key can matter: the phone may itself be the latest.
    """
    last = tvs.groupBy(key).agg(F.max(F.struct("first_view_ts", "device_id")).alias("last"))
    next_to_last = (tvs.join(last, key).filter(F.col("device_id") != F.col("last.device_id"))
                    .groupBy(key).agg(F.max("first_view_ts").alias("before")))
    latest = last.join(next_to_last, key, "left")
    other = F.when(F.col("last.device_id") != F.col("device_id"), F.col("last.first_view_ts")).otherwise(F.col("before"))
    return phones.join(latest, key).filter(other >= F.col("first_view_ts")).select("device_id")


def matched_migration(retention: DataFrame, returning: DataFrame, identities: DataFrame) -> DataFrame:
    """New phones per month of first view: all, retained ones, and those followed by a TV of their account or viewer."""
    who = identities.select("device_id", "account_id", "viewer_id")
    phones = retention.select("device_id", "first_view_ts", "retained").join(who, "device_id")
    tvs = returning.select("device_id", "first_view_ts").join(who, "device_id")
    stayed = phones.filter("retained = 1")
    flags = (_followed(stayed, tvs, "account_id").select("device_id", F.lit(1).alias("a"), F.lit(0).alias("v"))
             .unionByName(_followed(stayed, tvs, "viewer_id").select("device_id", F.lit(0).alias("a"), F.lit(1).alias("v")))
             .groupBy("device_id").agg(F.max("a").alias("a"), F.max("v").alias("v")))
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return (phones.join(flags, "device_id", "left").groupBy(month_start("first_view_ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("total"), count("retained").alias("retained"), count("a").alias("signed_in"),
                 count("v").alias("migrated")))


def monthly_viewers(sessions: DataFrame, identities: DataFrame) -> DataFrame:
    """Devices, accounts and viewers with a viewed session in each month, and the active TVs that could be matched.

    The three levels nest, so each is counted from the rows of the one below, not by a distinct count over all sessions.
    """
    active = (sessions.filter("view_time > 0").select(month_start("start_ts").alias("month"), "device_id").distinct()
              .join(identities.select("device_id", "account_id", "viewer_id", "num_phones"), "device_id"))
    accounts = active.groupBy("month", "viewer_id", "account_id").agg(
        F.count(F.lit(1)).alias("devices"), F.count_if(F.col("num_phones") > 0).alias("matchable_tvs"))
    viewers = accounts.groupBy("month", "viewer_id").agg(
        F.sum("devices").alias("devices"), F.count(F.lit(1)).alias("accounts"), F.sum("matchable_tvs").alias("matchable_tvs"))
    return viewers.groupBy("month").agg(
        F.sum("devices").alias("devices"), F.sum("accounts").alias("accounts"), F.count(F.lit(1)).alias("viewers"),
        F.sum("matchable_tvs").alias("matchable_tvs"))


def starter_titles(identities: DataFrame, sessions: DataFrame, content: DataFrame) -> DataFrame:
    """For each matched TV the titles watched by choice on its phone and not yet on the TV, most watched first.

    Sessions are summed per device and title before any join; a TV's list is no longer than the catalogue.
    """
    pairs = identities.filter(F.col("mobile_device_id").isNotNull()).select(
        F.col("device_id").alias("ott_device_id"), "mobile_device_id")
    watched = (sessions.filter((F.col("manual_time") > 0) | (F.col("view_time") > 0)).groupBy("device_id", "video_id")
               .agg(F.sum(F.when(F.col("manual_time") > 0, F.col("manual_time"))).alias("manual_time"),
                    F.max(F.col("view_time") > 0).alias("viewed")))
    chosen = watched.filter("manual_time is not null").select(F.col("device_id").alias("mobile_device_id"), "video_id", "manual_time")
    seen = watched.filter("viewed").select(F.col("device_id").alias("ott_device_id"), "video_id")
    order = Window.partitionBy("ott_device_id").orderBy(F.desc("manual_time"), "video_id")
    return (pairs.join(chosen, "mobile_device_id").join(content.select("video_id", "title"), "video_id")
            .join(seen, ["ott_device_id", "video_id"], "left_anti")
            .select("ott_device_id", "mobile_device_id", F.row_number().over(order).alias("position"), "video_id", "title",
                    "manual_time"))


def unconfirmed_matches(identities: DataFrame, answered: DataFrame, graph: DataFrame, messaging_ids: DataFrame) -> DataFrame:
    """Matched TVs whose phone's user has not yet said whether the TV is theirs, one row per messaging id of the phone.

    ``answered(mobile_device_id, ott_device_id)`` lists the pairs with an answer.  Phones without a messaging id are absent.
    """
    matches = identities.filter(F.col("mobile_device_id").isNotNull()).select(
        "mobile_device_id", F.col("device_id").alias("ott_device_id"), "probability")
    apps = graph.groupBy(F.col("device_id").alias("ott_device_id")).agg(app_code(F.max("app")).alias("ott_app"))
    phones = messaging_ids.select("messaging_id", F.col("device_id").alias("mobile_device_id"))
    return (matches.join(answered, ["mobile_device_id", "ott_device_id"], "left_anti")
            .join(apps, "ott_device_id").join(phones, "mobile_device_id")
            .select("messaging_id", "mobile_device_id", "ott_device_id", "ott_app", "probability"))
