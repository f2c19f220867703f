"""Labelled device pairs: survey answers attached to candidates, and pairs labelled by shared login.

Survey labels use 0 for match and 1 for mismatch, as the survey records them; login labels use 1 for
"same account".  Training flips survey labels once, in the model preparation step, and never touches login
labels.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlink.config import APP_PREFIX, LOGIN_TAXONOMY, MOBILE_CODES, Taxonomy
from hearthlink.functions.expressions import app_code, classify, ts_lit
from hearthlink.operators.ordered import attach, first_by_order

LABEL_COLUMNS = ("ip", "mobile_device_id", "ott_device_id", "ott_app", "mobile_registered", "button_id")
DISMISSED = 2  # label of pairs whose survey question was shown but never answered


def shown_answers(responses: DataFrame, campaigns: tuple[str, ...], dismissed: bool = False) -> DataFrame:
    """Responses of the given campaigns (exact names) that were shown and answered, or also those ``dismissed`` unanswered."""
    shown = responses.filter(F.col("campaign").isin(*campaigns) & F.col("has_impression"))
    return shown if dismissed else shown.filter(F.col("button_id").isNotNull())


def survey_labels_registered(candidates: DataFrame, responses: DataFrame, devices: DataFrame,
                             messaging_ids: DataFrame, campaigns: tuple[str, ...],
                             mobile_apps: tuple[str, ...] = tuple(APP_PREFIX + c for c in MOBILE_CODES),
                             dismissed: bool = False) -> DataFrame:
    """Registered answers on dotted-IP candidates, expanded to each of the account's messaging-enabled phones.

    Such phones need not have been seen on the candidate's IP.
    """
    cands = candidates.filter(F.col("ip").contains("."))
    answers = shown_answers(responses, campaigns, dismissed).select("account_id", "button_id")
    reachable = messaging_ids.select("device_id").distinct()
    phones = (
        devices.filter((F.col("filter_tag") == 0) & F.col("first_view_ts").isNotNull() & F.col("app").isin(*mobile_apps))
        .select("account_id", "device_id")
        .join(reachable, "device_id", "left_semi")
        .select("account_id", F.col("device_id").alias("mobile_device_id"))
        .distinct()
    )
    return (
        cands.join(answers, "account_id").join(phones, "account_id")
        .select("ip", "mobile_device_id", "ott_device_id", "ott_app", F.lit(1).alias("mobile_registered"), "button_id")
        .distinct()
    )


def survey_labels_anonymous(candidates: DataFrame, responses: DataFrame, messaging_ids: DataFrame,
                            campaigns: tuple[str, ...], dismissed: bool = False) -> DataFrame:
    """Anonymous answers on dotted-IP candidates, joined by messaging id; no sign-on check."""
    cands = candidates.filter(F.col("ip").contains("."))
    lookup = messaging_ids.select("messaging_id", F.col("device_id").alias("mobile_device_id"))
    answers = shown_answers(responses, campaigns, dismissed).select("messaging_id", "button_id")
    return (
        cands.join(lookup, "messaging_id").join(answers, "messaging_id")
        .select("ip", "mobile_device_id", "ott_device_id", "ott_app", F.lit(0).alias("mobile_registered"), "button_id")
        .distinct()
    )


def all_survey_labels(registered: DataFrame, anonymous: DataFrame) -> DataFrame:
    return registered.unionByName(anonymous).distinct()


def consistent_labels(registered: DataFrame, anonymous: DataFrame) -> DataFrame:
    """Pairs with exactly one distinct answer over all their rows and IPs; ``label = button_id``."""
    pair = ["mobile_device_id", "ott_device_id"]
    labels = all_survey_labels(registered, anonymous)
    agreed = (
        labels.groupBy(*pair).agg(F.min("button_id").alias("_lo"), F.max("button_id").alias("_hi"))
        .filter(F.col("_lo") == F.col("_hi")).select(*pair)
    )
    return (
        attach(labels, agreed, pair, "left_semi")
        .select("ip", F.concat("mobile_device_id", "ott_device_id").alias("pairing_id"), "mobile_device_id",
                "ott_device_id", "ott_app", "mobile_registered", "button_id", F.col("button_id").alias("label"))
    )


def answered_or_dismissed(registered: DataFrame, anonymous: DataFrame) -> DataFrame:
    """Labels 0 and 1 as in ``consistent_labels``, and 2 for pairs whose every question was dismissed (NULL button).

    An answer outweighs dismissals of the same pair, and these rows go; pairs answered both 0 and 1 are dropped.
    """
    pair = ["mobile_device_id", "ott_device_id"]
    labels = all_survey_labels(registered, anonymous)
    answers = labels.groupBy(*pair).agg(F.min("button_id").alias("_lo"), F.max("button_id").alias("_hi"))
    agreed = answers.filter(F.col("_lo").eqNullSafe(F.col("_hi"))).select(*pair, F.col("_lo").alias("_answer"))
    return (
        attach(labels, agreed, pair, "inner").filter(F.col("button_id").eqNullSafe(F.col("_answer")))
        .select("ip", F.concat(*pair).alias("pairing_id"), *pair, "ott_app", "mobile_registered", "button_id",
                F.coalesce("button_id", F.lit(DISMISSED)).alias("label"))
    )


def conflicting_answers(registered: DataFrame, anonymous: DataFrame) -> DataFrame:
    """Pairs answered both 0 and 1, with the number of IPs they were asked on."""
    return (
        all_survey_labels(registered, anonymous)
        .groupBy("mobile_device_id", "ott_device_id")
        .agg(F.max(F.col("button_id") == 0).alias("_has0"), F.max(F.col("button_id") == 1).alias("_has1"),
             F.countDistinct("ip").alias("num_ips"))
        .filter(F.col("_has0") & F.col("_has1"))
        .select("mobile_device_id", "ott_device_id", "num_ips")
    )


def exclusive_pairs(labels: DataFrame) -> DataFrame:
    """Adds ``num_ott`` (distinct TVs per phone, counted first), then keeps TVs claimed by one phone only."""
    num_ott = labels.groupBy("mobile_device_id").agg(F.countDistinct("ott_device_id").alias("num_ott"))
    single = (
        labels.groupBy("ott_device_id")
        .agg(F.min("mobile_device_id").alias("_lo"), F.max("mobile_device_id").alias("_hi"))
        .filter(F.col("_lo") == F.col("_hi")).select("ott_device_id")
    )
    return attach(attach(labels, num_ott, ["mobile_device_id"]), single, ["ott_device_id"], "left_semi")


# ---------------------------------------------------------------------------------------------------------
# Login labels.

def active_account_devices(impressions: DataFrame, devices: DataFrame, start: dt.datetime, end: dt.datetime,
                           taxonomy: Taxonomy = LOGIN_TAXONOMY, country: str = "US") -> DataFrame:
    """Registered clean devices with a class and their hit count in [start, end]; repeated sign-ons collapse.

    Hits are counted per device before the join, so a hot device is folded map-side.
    """
    devs = (
        devices.filter((F.col("filter_tag") == 0) & (F.col("signup_country") == country)
                       & (F.col("device_id") != F.col("account_id")))
        .select("account_id", "device_id", classify(app_code("app"), taxonomy).alias("device_class"))
        .filter(F.col("device_class").isNotNull())
        .distinct()
    )
    hits = (
        impressions.filter(F.col("ts").between(ts_lit(start), ts_lit(end)))
        .groupBy("device_id").agg(F.count(F.lit(1)).alias("hits"))
    )
    return devs.join(hits, "device_id").select("account_id", "device_id", "device_class", "hits")


def dual_platform_accounts(active: DataFrame) -> DataFrame:
    """Rows of accounts that have both a 'Mobile' and an 'OTT' device."""
    both = (
        active.groupBy("account_id")
        .agg(F.max(F.col("device_class") == "Mobile").alias("_m"), F.max(F.col("device_class") == "OTT").alias("_o"))
        .filter(F.col("_m") & F.col("_o")).select("account_id")
    )
    return attach(active, both, ["account_id"], "left_semi")


def primary_device_ips(dual: DataFrame, graph: DataFrame, web: str = "Web") -> DataFrame:
    """The busiest device per (account, class), ties by smallest id, and its non-web graph IPs.

    A winner absent from the graph is not replaced by the runner-up.
    """
    winners = first_by_order(dual.select("account_id", "device_class", "device_id", "hits"),
                             ["account_id", "device_class"], [-F.col("hits"), F.col("device_id")])
    edges = graph.filter(F.col("platform") != web).select("device_id", "ip")
    return winners.join(edges, "device_id").select("account_id", "device_class", "device_id", "ip").distinct()


def login_labels(primary: DataFrame) -> DataFrame:
    """Phone-TV pairs on a shared IP; label 1 if some joined row has the same account on both sides."""
    m = primary.filter(F.col("device_class") == "Mobile").select(
        "ip", F.col("device_id").alias("mobile_device_id"), F.col("account_id").alias("_ma"))
    o = primary.filter(F.col("device_class") == "OTT").select(
        "ip", F.col("device_id").alias("ott_device_id"), F.col("account_id").alias("_oa"))
    return (
        m.join(o, "ip")
        .groupBy("ip", "mobile_device_id", "ott_device_id")
        .agg(F.max(F.when(F.col("_ma") == F.col("_oa"), 1).otherwise(0)).alias("label"))
        .select("ip", F.concat("mobile_device_id", "ott_device_id").alias("pairing_id"),
                "mobile_device_id", "ott_device_id", "label")
    )
