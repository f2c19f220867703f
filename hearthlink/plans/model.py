"""Model jobs: training data, match classifiers, parameter search and scoring."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.config import APP_PREFIX, DEFAULTS, MOBILE_CODES, Params
from hearthlink.operators import evaluation as ev
from hearthlink.operators import features as ft
from hearthlink.operators import labels as lb
from hearthlink.operators import model as mo
from hearthlink.plans.features import SURVEY_FEATURES_CTE, login_feature_stage, survey_feature_stage, survey_features_frame
from hearthlink.plans.stages import Stages
from hearthlink.sources.sinks import new_run_folder, read_stored, write_table

PRED_KEYS = ("mobile_device_id", "ott_device_id", "ip", "label")
SURVEY_CLASSES = ("match", "mismatch", "dismissed")  # by survey label


def places_stage(s: Stages, pairs: DataFrame, name: str) -> DataFrame:
    """The stored places of the pairs' devices."""
    return s.store(f"{name}_places", lambda: ft.device_places(pairs, s.t.impressions, s.p.zip_since))


def pair_similarities(s: Stages, pairs: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Address and ZIP similarity of the pairs; the places of their devices are stored as ``<name>_places`` for both."""
    places = places_stage(s, pairs, name)
    return ft.ip_jaccard(pairs, places), ft.zip_jaccard(pairs, places)


def training_stage(s: Stages) -> DataFrame:
    feats = survey_feature_stage(s)
    return s.store("training_frame", lambda: mo.training_frame(feats, *pair_similarities(s, feats, "survey")))


def log_stage(s: Stages) -> DataFrame:
    return s.store("log_features", lambda: mo.log_features(training_stage(s)))


def split_stage(s: Stages) -> DataFrame:
    return s.store("holdout_split", lambda: mo.holdout_split(log_stage(s)))


def standardized_stage(s: Stages, names=mo.SURVEY_FEATURES, split: DataFrame | None = None,
                       name: str = "standardized") -> tuple[DataFrame, dict]:
    split = split_stage(s) if split is None else split
    stats = mo.scaling_stats(split, names)
    std = s.store(name, lambda: mo.standardize(split, names, stats).select(
        "mobile_device_id", "ott_device_id", "ip", "label", "split", "features"))
    return std, stats


def _fit_forest(std: DataFrame, p: Params, seed: int = 0):
    return mo.forest(seed=seed).fit(mo.spread(mo.with_vectors(std.filter(F.col("split") == "train"))))


def _test(std: DataFrame) -> DataFrame:
    return std.filter(F.col("split") == "test")


# Queries ---------------------------------------------------------------------------------------------------

def ip_jaccard(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    s = Stages(spark, base, p)
    return pair_similarities(s, survey_feature_stage(s), "survey")[0]


def zip_jaccard(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    s = Stages(spark, base, p)
    return pair_similarities(s, survey_feature_stage(s), "survey")[1]


def survey_training_frame(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return training_stage(Stages(spark, base, p))


def log_features(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return log_stage(Stages(spark, base, p))


def holdout_split(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return split_stage(Stages(spark, base, p)).select("ip", "mobile_device_id", "ott_device_id", "label", "split")


def standardized_features(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return standardized_stage(Stages(spark, base, p))[0]


def stratified_folds(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return mo.stratified_folds(split_stage(Stages(spark, base, p)).filter(F.col("split") == "train"))


def class_balance(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return mo.class_balance(training_stage(Stages(spark, base, p)))


def class_histograms(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return mo.class_histograms(training_stage(Stages(spark, base, p)))


def feature_label_counts(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return mo.feature_label_counts(training_stage(Stages(spark, base, p)))


def forest_match_model(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    """Fit the forest on the training split, save it, and return holdout predictions."""
    s = Stages(spark, base, p)
    std, _ = standardized_stage(s)
    model = _fit_forest(std, p)
    model.write().overwrite().save(s.path("forest_model"))
    return mo.predict(model, _test(std), PRED_KEYS)


def boosted_match_model(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    """Fit boosted trees (logistic loss, rate 0.02, 20 rounds), save them, return holdout predictions."""
    s = Stages(spark, base, p)
    std, _ = standardized_stage(s)
    model = mo.boosted().fit(mo.with_vectors(std.filter(F.col("split") == "train")))
    model.write().overwrite().save(s.path("boosted_model"))
    return mo.predict(model, _test(std), PRED_KEYS)


def holdout_metrics(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return mo.holdout_metrics(forest_match_model(spark, base, p), "forest")


def feature_importance(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    s = Stages(spark, base, p)
    std, _ = standardized_stage(s)
    return mo.feature_importance(spark, _fit_forest(std, p), mo.SURVEY_FEATURES)


def _search_inputs(s: Stages, std: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    std = standardized_stage(s)[0] if std is None else std
    train = std.filter(F.col("split") == "train")
    folds = s.store("folds", lambda: mo.stratified_folds(train))
    return train, folds


def forest_search_stage(s: Stages, n_iter: int = 100, std: DataFrame | None = None) -> DataFrame:
    return s.store("forest_search", lambda: mo.forest_random_search(s.spark, *_search_inputs(s, std), n_iter=n_iter))


def boosted_search_stage(s: Stages, n_iter: int = 20, std: DataFrame | None = None) -> DataFrame:
    return s.store("boosted_search", lambda: mo.boosted_random_search(s.spark, *_search_inputs(s, std), n_iter=n_iter))


def forest_random_search(spark: SparkSession, base: str, n_iter: int = 100, p: Params = DEFAULTS) -> DataFrame:
    """Cross-validated precision of random forest settings."""
    return forest_search_stage(Stages(spark, base, p), n_iter)


def boosted_random_search(spark: SparkSession, base: str, n_iter: int = 20, p: Params = DEFAULTS) -> DataFrame:
    """Cross-validated accuracy of random boosted-tree settings."""
    return boosted_search_stage(Stages(spark, base, p), n_iter)


def search_report(spark: SparkSession, base: str, n_iter: int = 100, p: Params = DEFAULTS) -> DataFrame:
    """The forest settings on the first three ranks, ties included."""
    return mo.search_report(forest_random_search(spark, base, n_iter, p))


def fit_best_settings(s: Stages, std: DataFrame, forest_draws: int = 100, boosted_draws: int = 20) -> dict[str, tuple]:
    """For 'forest' and 'boosted' the best draw of its search (the first of equals) and its refit on all training rows."""
    train = mo.with_vectors(std.filter(F.col("split") == "train"))
    best = lambda search: search.filter("rank = 1").orderBy("draw").first().asDict()
    forest, boosted = best(forest_search_stage(s, forest_draws, std)), best(boosted_search_stage(s, boosted_draws, std))
    return {"forest": (forest["draw"], mo.drawn_forest(forest).fit(mo.spread(train))),
            "boosted": (boosted["draw"], mo.drawn_boosted(boosted).fit(train))}


def build_tuned_match_models(spark: SparkSession, base: str, root: str, p: Params = DEFAULTS) -> DataFrame:
    """Refit the best setting of each search on all training rows and score the holdout, all stored under ``root``.

    Stored: ``tuned_forest`` and ``tuned_boosted`` (the models), ``scaling``, ``tuned_metrics`` (accuracy and precision of
    both) and ``tuned_predictions``, which is returned.  Test rows take no part in a fit, in scaling or in the choice.
    """
    s = Stages(spark, base, p, root=root)
    std, stats = standardized_stage(s)
    write_table(mo.stats_frame(spark, stats), root + "/scaling")
    scored, metrics = [], []
    for name, (draw, model) in fit_best_settings(s, std).items():
        model.write().overwrite().save(f"{root}/tuned_{name}")
        predicted = s.store(f"predictions_{name}", lambda: mo.predict(model, _test(std), PRED_KEYS))
        scored.append(predicted.select(F.lit(name).alias("model"), F.lit(draw).alias("draw"), "ip", "mobile_device_id",
                                       "ott_device_id", "label", "prediction", "probability"))
        metrics.append(mo.holdout_metrics(predicted, name))
    write_table(metrics[0].unionByName(metrics[1]), root + "/tuned_metrics")
    write_table(scored[0].unionByName(scored[1]), root + "/tuned_predictions")
    return read_stored(spark, root + "/tuned_predictions")


def tuned_match_models(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    """Whole job: both searches, the best setting of each refitted, and its predictions of the test rows."""
    return build_tuned_match_models(spark, base, new_run_folder(spark, "tuned_match_models"), p)


def build_match_model(spark: SparkSession, base: str, root: str, p: Params = DEFAULTS) -> DataFrame:
    """Whole training job under ``root``: features, scaling, forest, metrics; all stored.

    Stored: ``scaling`` (means and deviations fitted on the training split), ``model`` (the forest) and
    ``metrics``.  Every artefact is overwritten, so a rerun after a stop trains afresh.
    """
    s = Stages(spark, base, p, root=root)
    std, stats = standardized_stage(s)
    write_table(mo.stats_frame(spark, stats), root + "/scaling")
    model = _fit_forest(std, p)
    model.write().overwrite().save(root + "/model")
    m = mo.holdout_metrics(mo.predict(model, _test(std), PRED_KEYS), "forest")
    negative_share = mo.class_balance(training_stage(s)).first()["negative_share"]
    metrics = m.select(F.col("rows").alias("test_rows"), "accuracy", "precision",
                       F.lit(negative_share).cast("double").alias("negative_share"))
    write_table(metrics, root + "/metrics")
    return read_stored(spark, root + "/metrics")


def match_model_training(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return build_match_model(spark, base, new_run_folder(spark, "match_model"), p)


def score_frame(spark: SparkSession, root: str, frame: DataFrame, keys=("ip", "mobile_device_id", "ott_device_id")) -> DataFrame:
    """Score feature rows with the model and scaling stored under ``root``."""
    model = RandomForestClassificationModel.load(root + "/model")
    stats = mo.stats_from_frame(read_stored(spark, root + "/scaling"))
    std = mo.standardize(mo.log_features(frame), mo.SURVEY_FEATURES, stats)
    return mo.predict(model, std, keys)


def score_candidate_pairs(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    """Train (as the training job does), then score every training-frame row from the stored model."""
    root = new_run_folder(spark, "match_model")
    build_match_model(spark, base, root, p)
    frame = read_stored(spark, root + "/training_frame")
    write_table(score_frame(spark, root, frame), root + "/scores")
    return read_stored(spark, root + "/scores")


def login_match_model(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    """The forest trained on login-labelled pairs with the thirteen features they have."""
    s = Stages(spark, base, p)
    feats = login_feature_stage(s)
    frame = s.store("login_training_frame",
                    lambda: mo.training_frame(feats, *pair_similarities(s, feats, "login"), flip=False))
    logs = mo.log_features(frame, mo.LOGIN_FEATURES)
    split = s.store("login_split", lambda: mo.holdout_split(logs))
    std, _ = standardized_stage(s, mo.LOGIN_FEATURES, split, name="login_standardized")
    model = _fit_forest(std, p)
    model.write().overwrite().save(s.path("login_model"))
    return mo.predict(model, _test(std), PRED_KEYS)


def match_threshold_curve(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    """Precision and recall of the forest on the holdout at every cut-off, to choose how many false matches to accept."""
    s = Stages(spark, base, p)
    return ev.threshold_curve(s.store("holdout_predictions", lambda: forest_match_model(spark, base, p)))


def match_learning_curve(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    """Match quality by the share of survey pairs used for training, to decide whether another survey round would pay."""
    s = Stages(spark, base, p)
    train, folds = _search_inputs(s)
    rows = s.store("fold_rows", lambda: train.filter(mo.complete(train)).join(folds, ["mobile_device_id", "ott_device_id", "label"]))
    pairs = rows.select("mobile_device_id", "ott_device_id", "fold").distinct()
    return ev.learning_curve(rows, s.store("draws", lambda: ev.nested_draws(pairs)), mo.forest())


def build_three_class_match_model(spark: SparkSession, base: str, root: str, p: Params = DEFAULTS) -> DataFrame:
    """Train on answered and dismissed survey questions, so that no response is thrown away; all stored under ``root``.

    Stored: ``scaling``, ``model``, ``metrics`` (accuracy, and precision of 'match', on the test rows) and ``predictions`` of
    the test rows, which are returned.  Which pairs are exclusive is worked out anew with the dismissed ones.
    """
    s = Stages(spark, base, p, root=root)
    pairs = s.store("pairs", lambda: lb.exclusive_pairs(
        lb.answered_or_dismissed(s.survey_labels(True, dismissed=True), s.survey_labels(False, dismissed=True))))
    feats = s.store("features", lambda: survey_features_frame(s.t, pairs, p))
    frame = s.store("frame", lambda: mo.training_frame(feats, *pair_similarities(s, feats, "all"), flip=False))
    split = s.store("split", lambda: mo.holdout_split(mo.log_features(frame)))
    std, stats = standardized_stage(s, split=split)
    write_table(mo.stats_frame(spark, stats), root + "/scaling")
    model = mo.forest().fit(mo.spread(mo.with_vectors(std.filter(F.col("split") == "train"), classes=len(SURVEY_CLASSES))))
    model.write().overwrite().save(root + "/model")
    out = s.store("predictions", lambda: mo.predict_classes(model, _test(std), SURVEY_CLASSES))
    called = F.col("prediction") == "match"
    write_table(out.agg(
        F.count(F.lit(1)).alias("test_rows"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.try_divide(F.count_if(called & (F.col("label") == "match")), F.count_if(called)).alias("precision")), root + "/metrics")
    return out


def three_class_match_model(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    """Whole job: match, mismatch or dismissed, for the test rows of all shown survey questions."""
    return build_three_class_match_model(spark, base, new_run_folder(spark, "three_class_match_model"), p)


def build_login_model_check(spark: SparkSession, base: str, root: str, p: Params = DEFAULTS) -> DataFrame:
    """Score login-labelled pairs with the model trained on survey answers; store ``<root>/login_scores`` and ``<root>/login_metrics``.

    Pairs that lack a feature stay, without a score.
    """
    build_match_model(spark, base, root, p)
    s = Stages(spark, base, p, root=root, reuse=("graph",))
    pairs, keys = login_feature_stage(s), ["mobile_device_id", "ott_device_id"]
    per_phone = s.login_labels().groupBy("mobile_device_id").agg(F.countDistinct("ott_device_id").alias("num_ott"))
    frame = pairs.withColumn("mobile_registered", F.lit(1)).join(per_phone, "mobile_device_id", "left")
    for similarity in pair_similarities(s, pairs, "login"):
        frame = frame.join(similarity, keys, "left")
    frame = s.store("login_check_frame", lambda: frame)
    has_all = F.forall(F.array(*[F.col(c).isNotNull() for c in (*mo.LOG1P, *mo.LOG1P_ABS, *mo.PLAIN)]), lambda x: x)
    order = ("ip", *keys, "label")
    scores = score_frame(spark, root, frame.filter(has_all), order)
    unscored = frame.filter(~has_all).select(*order, F.lit(None).cast("int").alias("prediction"), F.lit(None).cast("double").alias("probability"))
    out = s.store("login_scores", lambda: scores.unionByName(unscored))
    write_table(mo.holdout_metrics(out.filter("prediction is not null"), "survey forest on logins"), root + "/login_metrics")
    return out


def login_model_check(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    """Whole job: does the survey-trained model hold for viewers who were never surveyed?"""
    return build_login_model_check(spark, base, new_run_folder(spark, "login_model_check"), p)


def current_pairs(s: Stages, mobile_apps: tuple[str, ...] = tuple(APP_PREFIX + c for c in MOBILE_CODES)) -> DataFrame:
    """Every current candidate as a device pair, labelled or not.

    Registered candidates expand to the account's clean phones; anonymous ones map their messaging id to
    its device.  ``num_ott`` counts each phone's distinct candidate TVs.
    """
    t = s.t
    phones = (
        t.devices.filter((F.col("filter_tag") == 0) & F.col("app").isin(*mobile_apps))
        .select("account_id", F.col("device_id").alias("mobile_device_id")).distinct()
    )
    reg = s.candidates(True).join(phones, "account_id").select(
        "ip", "mobile_device_id", "ott_device_id", "ott_app", F.lit(1).alias("mobile_registered"))
    lookup = t.messaging_ids.select("messaging_id", F.col("device_id").alias("mobile_device_id"))
    anon = s.candidates(False).join(lookup, "messaging_id").select(
        "ip", "mobile_device_id", "ott_device_id", "ott_app", F.lit(0).alias("mobile_registered"))
    pairs = reg.unionByName(anon).distinct()
    per_phone = pairs.groupBy("mobile_device_id").agg(F.countDistinct("ott_device_id").alias("num_ott"))
    return pairs.join(per_phone, "mobile_device_id")


def cross_device_match_scoring(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    """Whole job: raw logs to a match probability for every current candidate pair."""
    root = new_run_folder(spark, "match_scoring")
    build_match_model(spark, base, root, p)
    s = Stages(spark, base, p, root=root, reuse=("graph", "candidates_registered", "candidates_anonymous"))
    pairs = s.store("current_pairs", lambda: current_pairs(s))
    w = p.session_window
    feats = ft.behaviour_features(pairs, s.t.impressions, s.t.sessions, w.start, w.end, p.recent_since)
    frame = s.store("current_features", lambda: mo.training_frame(
        feats.withColumn("label", F.lit(None).cast("int")), *pair_similarities(s, pairs, "current"), flip=False))
    scores = score_frame(spark, root, frame)
    # Pairs that lack a feature cannot be scored; they stay, with NULL outputs.
    out = pairs.select("ip", "mobile_device_id", "ott_device_id", "mobile_registered").distinct() \
        .join(scores.dropDuplicates(["ip", "mobile_device_id", "ott_device_id"]), ["ip", "mobile_device_id", "ott_device_id"],
              "left")
    write_table(out, root + "/current_scores")
    return read_stored(spark, root + "/current_scores")


# ---------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

def _sim_sql(x: str, items: str, same: str, total: str, ratio: str) -> str:
    return f""",
{x}_items AS (
  SELECT DISTINCT device_id, {items} AS item FROM impressions
  WHERE device_id IN (SELECT mobile_device_id FROM tf_pairs UNION SELECT ott_device_id FROM tf_pairs) {{where}}
),
{x}_n AS (SELECT device_id, count(item) AS n FROM {x}_items GROUP BY 1),
{x}_same AS (
  SELECT p.mobile_device_id, p.ott_device_id, count(*) AS s FROM tf_pairs p
  JOIN {x}_items a ON a.device_id = p.mobile_device_id JOIN {x}_items b ON b.device_id = p.ott_device_id AND b.item = a.item
  GROUP BY 1, 2
),
{x}_sim AS (
  SELECT p.mobile_device_id, p.ott_device_id, coalesce(s.s, 0)::BIGINT AS {same},
         (na.n + nb.n - coalesce(s.s, 0))::BIGINT AS {total},
         CASE WHEN na.n + nb.n - coalesce(s.s, 0) > 0 THEN coalesce(s.s, 0)::DOUBLE / (na.n + nb.n - coalesce(s.s, 0))
              ELSE 0.0 END AS {ratio}
  FROM tf_pairs p JOIN {x}_n na ON na.device_id = p.mobile_device_id JOIN {x}_n nb ON nb.device_id = p.ott_device_id
  LEFT JOIN {x}_same s ON s.mobile_device_id = p.mobile_device_id AND s.ott_device_id = p.ott_device_id
)"""


_IP_ITEM = "CASE WHEN client_ip LIKE '%.%' THEN client_ip WHEN length(client_ipv6) > 20 THEN client_ipv6 END"

TRAINING_CTE = SURVEY_FEATURES_CTE + """,
tf_pairs AS (SELECT DISTINCT mobile_device_id, ott_device_id FROM feat_s)""" \
    + _sim_sql("ip", _IP_ITEM, "num_same_ips", "num_total_ips", "same_ips_ratio").replace("{where}", "") \
    + _sim_sql("zip", "zip", "num_same_zips", "num_total_zips", "same_zips_ratio").replace(
        "{where}", "AND ts > TIMESTAMP '2018-10-01'") + """,
tf AS (
  SELECT DISTINCT f.ip, f.pairing_id, f.mobile_device_id, f.ott_device_id, f.ott_app, f.mobile_registered, f.button_id,
         (1 - f.label)::INTEGER AS label, f.num_ott, f.num_same_series, f.same_series_ratio, f.num_same_movies,
         f.same_movies_ratio, f.overlap_seconds, f.total_manual_time, f.total_autoplay_time, f.overlap_ratio, f.timegap,
         i.num_same_ips, i.num_total_ips, i.same_ips_ratio, z.num_same_zips, z.num_total_zips, z.same_zips_ratio
  FROM feat_s f
  JOIN ip_sim i ON i.mobile_device_id = f.mobile_device_id AND i.ott_device_id = f.ott_device_id
  JOIN zip_sim z ON z.mobile_device_id = f.mobile_device_id AND z.ott_device_id = f.ott_device_id
  WHERE f.label IS NOT NULL
)"""

IP_JACCARD_SQL = "WITH" + TRAINING_CTE + "\nSELECT * FROM ip_sim"
ZIP_JACCARD_SQL = "WITH" + TRAINING_CTE + "\nSELECT * FROM zip_sim"
SURVEY_TRAINING_FRAME_SQL = "WITH" + TRAINING_CTE + "\nSELECT * FROM tf"
LOG_FEATURES_SQL = "WITH" + TRAINING_CTE + """
SELECT ip, mobile_device_id, ott_device_id, label, mobile_registered::DOUBLE AS mobile_registered,
       ln(num_same_series + 1) AS num_same_series_log, ln(num_same_movies + 1) AS num_same_movies_log,
       ln(overlap_seconds + 1) AS overlap_seconds_log, ln(same_movies_ratio + 1) AS same_movies_ratio_log,
       ln(same_series_ratio + 1) AS same_series_ratio_log, ln(abs(timegap) + 1) AS timegap_log,
       ln(abs(same_ips_ratio) + 1) AS same_ips_ratio_log, ln(abs(num_same_ips) + 1) AS num_same_ips_log,
       total_manual_time::DOUBLE AS total_manual_time, total_autoplay_time::DOUBLE AS total_autoplay_time,
       overlap_ratio, num_total_zips::DOUBLE AS num_total_zips, same_zips_ratio, ln(abs(num_ott) + 1) AS num_ott_log
FROM tf"""
CLASS_BALANCE_SQL = "WITH" + TRAINING_CTE + """
SELECT count(*)::BIGINT AS "rows", 1 - avg(label::DOUBLE) AS negative_share FROM tf"""

_HIST_COLS = ("num_same_series", "same_series_ratio", "num_same_movies", "same_movies_ratio", "overlap_seconds",
              "total_manual_time", "total_autoplay_time", "overlap_ratio", "timegap", "num_same_ips",
              "same_ips_ratio", "num_ott")
_VALS = "\n  UNION ALL ".join(f"SELECT label, '{c}' AS feature, {c}::DOUBLE AS value FROM tf" for c in _HIST_COLS)
CLASS_HISTOGRAMS_SQL = "WITH" + TRAINING_CTE + f""",
vals AS ({_VALS}),
rng AS (
  SELECT feature, label, min(value) AS lo, max(value) AS hi, count(*) AS n,
         CASE WHEN max(value) > min(value) THEN (max(value) - min(value)) / 100 ELSE 1.0 END AS width
  FROM vals WHERE value IS NOT NULL GROUP BY 1, 2
),
cnt AS (
  SELECT v.feature, v.label, least(floor((v.value - r.lo) / r.width)::INTEGER, 99) AS bin, count(*) AS c
  FROM vals v JOIN rng r ON r.feature = v.feature AND r.label = v.label WHERE v.value IS NOT NULL GROUP BY 1, 2, 3
)
SELECT r.feature, r.label, g.bin::INTEGER AS bin, r.lo + g.bin * r.width AS bin_start,
       coalesce(c.c, 0)::BIGINT AS "count", coalesce(c.c, 0) / (r.n * r.width) AS density
FROM rng r CROSS JOIN generate_series(0, 99) AS g(bin)
LEFT JOIN cnt c ON c.feature = r.feature AND c.label = r.label AND c.bin = g.bin"""
_FL = "\n  UNION ALL ".join(
    f"SELECT '{c}' AS feature, {c}::DOUBLE AS value, label FROM tf"
    for c in ("num_same_series", "num_same_movies", "overlap_seconds", "timegap"))
FEATURE_LABEL_COUNTS_SQL = "WITH" + TRAINING_CTE + f""",
fl AS ({_FL})
SELECT feature, value, label, count(*)::BIGINT AS "rows" FROM fl GROUP BY 1, 2, 3"""
