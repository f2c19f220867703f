"""Viewer jobs: the match model applied to all devices, and the audience and migration figures corrected with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.config import DEFAULTS, Params
from hearthlink.functions.expressions import broadcast_if_small
from hearthlink.operators import beliefs as bl
from hearthlink.operators import evaluation as ev
from hearthlink.operators import features as ft
from hearthlink.operators import households as hh
from hearthlink.operators import identities as iv
from hearthlink.operators import model as mo
from hearthlink.plans import migration, model
from hearthlink.plans.stages import Stages
from hearthlink.sources.sinks import new_run_folder, path_exists, publish_table, read_stored, write_id_list, write_table


def accounts_stage(s: Stages) -> DataFrame:
    return s.store("device_accounts", lambda: iv.device_accounts(s.t.devices, s.p.country))


def pair_stage(s: Stages) -> DataFrame:
    """Every phone with every anonymous TV of its household addresses."""
    return s.store("household_pairs", lambda: iv.household_pairs(s.graph(), accounts_stage(s)))


def pair_feature_stage(s: Stages) -> DataFrame:
    """These pairs with the features of the match model, unlabelled.

    Pairs without a time gap are left out first, since the model could not score them.
    """
    places, w = model.places_stage(s, pair_stage(s), "household"), s.p.session_window
    pairs = s.store("household_gaps", lambda: ft.gap_between(pair_stage(s), ft.last_raw_hits(places)))
    features = ft.viewing_features(pairs, s.t.sessions, w.start, w.end, s.p.recent_since)
    return s.store("household_features", lambda: mo.training_frame(
        features.withColumn("label", F.lit(None).cast("int")), *model.pair_similarities(s, pairs, "household"), flip=False))


def identity_stage(s: Stages) -> DataFrame:
    """The device-to-viewer table of a run whose folder holds a trained match model and its scaling."""
    def build() -> DataFrame:
        return iv.viewer_identities(accounts_stage(s), pair_stage(s), model.score_frame(s.spark, s.root, pair_feature_stage(s)))

    return s.store("viewer_identities", build, distribute_by=("device_id",), sort_by=("device_id",))


def build_viewer_identities(spark: SparkSession, base: str, root: str, p: Params = DEFAULTS) -> DataFrame:
    """Train the match model and store the device-to-viewer table as ``<root>/viewer_identities``."""
    return identity_stage(_trained(spark, base, root, p))


def _trained(spark: SparkSession, base: str, root: str, p: Params) -> Stages:
    model.build_match_model(spark, base, root, p)
    return Stages(spark, base, p, root=root, reuse=("graph",))


def viewer_identities(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    """Whole job: every device's viewer, by its account or, for TVs without a sign-in, by the match model."""
    return build_viewer_identities(spark, base, new_run_folder(spark, "viewer_identities"), p)


def build_matched_migration(spark: SparkSession, base: str, root: str, p: Params = DEFAULTS) -> DataFrame:
    """Store ``<root>/matched_migration``: phone-to-TV migration by viewer instead of by shared address.  ``p.as_of`` sets
    the months."""
    s = _trained(spark, base, root, p)
    c = migration.cohort(s.t, p)
    retention, returning = s.store("retention", lambda: c.retention), s.store("returning", lambda: c.returning)
    write_table(iv.matched_migration(retention, returning, identity_stage(s)), root + "/matched_migration")
    return read_stored(spark, root + "/matched_migration")


def matched_migration(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    """Whole job: new phones per month that stayed and were followed by a TV of the same viewer."""
    return build_matched_migration(spark, base, new_run_folder(spark, "matched_migration"), p)


def deduplicated_monthly_viewers(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    """Whole job: monthly active devices, accounts and viewers."""
    s = _trained(spark, base, new_run_folder(spark, "monthly_viewers"), p)
    return s.store("monthly_viewers", lambda: iv.monthly_viewers(s.t.sessions, identity_stage(s)))


def tv_starter_titles(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    """Titles to start each matched TV with: watched on its phone, new to the TV."""
    s = _trained(spark, base, new_run_folder(spark, "starter_titles"), p)
    return iv.starter_titles(identity_stage(s), s.t.sessions, broadcast_if_small(s.t.content))


def build_confirmation_survey(spark: SparkSession, base: str, root: str, p: Params = DEFAULTS) -> DataFrame:
    """Store the next survey's questions as ``<root>/confirmation_survey`` and the ids to upload as ``<root>/messaging_ids.txt``.

    Answers are joined to the stored questions later on, so the table stays as it was when the survey went out.
    """
    s = _trained(spark, base, root, p)
    answered = s.survey_labels(True).unionByName(s.survey_labels(False)).select("mobile_device_id", "ott_device_id").distinct()
    questions = s.store("confirmation_survey",
                        lambda: iv.unconfirmed_matches(identity_stage(s), answered, s.graph(), s.t.messaging_ids))
    write_id_list(questions.select("messaging_id").distinct(), "messaging_id", root + "/messaging_ids.txt")
    return questions


def confirmation_survey(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    """Whole job: ask phone users to confirm the TVs that the match model gave them and no answer covers yet."""
    return build_confirmation_survey(spark, base, new_run_folder(spark, "confirmation_survey"), p)


def build_household_devices(spark: SparkSession, base: str, root: str, min_share: float = 0.5, p: Params = DEFAULTS) -> DataFrame:
    """Store ``<root>/household_devices``: each device's household, by the addresses that devices share."""
    s = Stages(spark, base, p, root=root)
    step = lambda df, name: s.store(f"components/{len(s.stored_names()):03d}_{name}", lambda: df)
    components = hh.connected_components(s.store("links", lambda: hh.linked_devices(s.graph(), min_share)), step)
    return s.store("household_devices", lambda: hh.household_devices(s.graph(), components), distribute_by=("device_id",),
                   sort_by=("device_id",))


def household_devices(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    """Whole job: count homes instead of devices, and find homes without a TV."""
    return build_household_devices(spark, base, new_run_folder(spark, "household_devices"), p=p)


def survey_bias_report(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    """How far surveyed pairs differ from all phone-TV pairs in each model feature."""
    s = Stages(spark, base, p)
    surveyed = model.training_stage(s).select("mobile_device_id", "ott_device_id", F.lit(True).alias("surveyed")).distinct()
    pairs = mo.log_features(pair_feature_stage(s)).join(surveyed, ["mobile_device_id", "ott_device_id"], "left")
    return ev.distribution_distances(pairs.withColumn("surveyed", F.coalesce("surveyed", F.lit(False))), mo.SURVEY_FEATURES, "surveyed")


def monthly_match_belief(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    """Whole job: the probability that a phone and a TV share a viewer, updated month by month."""
    s = Stages(spark, base, p)
    keys = ["mobile_device_id", "ott_device_id"]
    labelled = s.exclusive_pairs().select(*keys, (F.col("label") == 0).alias("match")).distinct()
    pairs = s.store("belief_pairs", lambda: labelled.select(*keys).union(pair_stage(s).select(*keys)).distinct())
    w = p.session_window
    states = s.store("pair_states", lambda: bl.monthly_states(pairs, s.t.impressions, s.t.sessions, w.start, w.end))
    return bl.match_beliefs(states, labelled)


DEVICE_TABLES = ("graph", "viewer_identities", "household_devices")


def publish_device_tables(spark: SparkSession, root: str, database: str, buckets: int = 200) -> list[str]:
    """Publish the per-device tables that runs stored under ``root``, in equal buckets of ``device_id``; returns their names.

    Analysts join them with each other all the time, which then needs no shuffle.
    """
    found = [name for name in DEVICE_TABLES if path_exists(spark, f"{root}/{name}/_SUCCESS")]
    for name in found:
        publish_table(read_stored(spark, f"{root}/{name}"), f"{database}.{name}", ("device_id",), buckets)
    return [f"{database}.{name}" for name in found]
