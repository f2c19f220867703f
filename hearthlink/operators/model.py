"""Match-model preparation, training, tuning and scoring with MLlib.

Everything stays distributed: features are DataFrame expressions, the holdout split and the
cross-validation folds are exact yet computed without a global sort (rows are numbered inside hash
buckets and offset by per-bucket counts), scaling statistics are one aggregate, and the learners are
MLlib's tree ensembles.  Only the fitted model and a handful of numbers (15 means and deviations, search
parameters) live on the driver.

Limits of the labels: survey respondents are phones reachable by the in-app messaging tool and need not
represent all viewers; answers may be noisy; devices without viewing history cannot be scored meaningfully.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthlink.operators.forest_search import cross_validated_accuracy, cross_validated_precision

# Model inputs in order; log1p(x) for the first group, log1p(|x|) for the second, unchanged for the rest.
SURVEY_FEATURES = (
    "mobile_registered", "num_same_series_log", "num_same_movies_log", "overlap_seconds_log",
    "same_movies_ratio_log", "same_series_ratio_log", "timegap_log", "same_ips_ratio_log", "num_same_ips_log",
    "total_manual_time", "total_autoplay_time", "overlap_ratio", "num_total_zips", "same_zips_ratio", "num_ott_log",
)
LOGIN_FEATURES = tuple(f for f in SURVEY_FEATURES if f not in ("mobile_registered", "num_ott_log"))
LOG1P = ("num_same_series", "num_same_movies", "overlap_seconds", "same_movies_ratio", "same_series_ratio")
LOG1P_ABS = ("timegap", "same_ips_ratio", "num_same_ips", "num_ott")
PLAIN = ("mobile_registered", "total_manual_time", "total_autoplay_time", "overlap_ratio", "num_total_zips",
         "same_zips_ratio")
# The engine's deepest tree; deeper settings are capped.
MAX_DEPTH = 30
ROWS_PER_TASK = 2000


def normalize_survey_labels(features: DataFrame) -> DataFrame:
    """Drop dismissals and flip survey labels so that 1 means match (login labels are never flipped)."""
    return features.filter(F.col("label").isNotNull()).withColumn("label", (1 - F.col("label")).cast("int"))


def training_frame(features: DataFrame, ip_sim: DataFrame, zip_sim: DataFrame, flip: bool = True) -> DataFrame:
    """Feature rows joined to address and ZIP similarity by device pair; identical rows collapse."""
    base = normalize_survey_labels(features) if flip else features
    keys = ["mobile_device_id", "ott_device_id"]
    return base.join(ip_sim, keys).join(zip_sim, keys).select(
        *base.columns, *[c for c in ip_sim.columns if c not in keys], *[c for c in zip_sim.columns if c not in keys]
    ).dropDuplicates()


def log_features(frame: DataFrame, names: tuple[str, ...] = SURVEY_FEATURES) -> DataFrame:
    """Keys, label and the model inputs, count-like ones compressed by ln(1 + x) or ln(1 + |x|)."""
    exprs = {}
    for c in LOG1P:
        exprs[c + "_log"] = F.ln(F.col(c).cast("double") + 1)
    for c in LOG1P_ABS:
        exprs[c + "_log"] = F.ln(F.abs(F.col(c).cast("double")) + 1)
    for c in PLAIN:
        exprs[c] = F.col(c).cast("double")
    return frame.select("ip", "mobile_device_id", "ott_device_id", "label", *[exprs[n].alias(n) for n in names])


def ordered_index(df: DataFrame, keys: list[str], seed: int, strata: list[str] | None = None,
                  buckets: int = 64) -> DataFrame:
    """Adds ``_idx`` (0-based) and ``_n``: a seeded pseudo-random order of ``df``'s rows within each stratum.

    The order is by a seeded hash of the keys.  Rows are numbered inside (stratum, hash bucket) groups in
    parallel, and each bucket is offset by the row counts of the buckets before it, so no single task ever
    sorts a whole stratum.
    """
    strata = strata or []
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    tagged = df.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    local = Window.partitionBy(*strata, "_b").orderBy("_h", *keys)
    tagged = tagged.withColumn("_local", F.row_number().over(local) - 1)
    counts = tagged.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*strata).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy(*strata)
    # At most buckets x strata rows: the offsets table is tiny whatever the data size.
    offsets = counts.select(*strata, "_b", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"),
                            F.sum("_c").over(total).alias("_n"))
    return (
        tagged.join(F.broadcast(offsets), [*strata, "_b"])
        .withColumn("_idx", F.col("_off") + F.col("_local"))
        .drop("_h", "_b", "_local", "_off")
    )


def holdout_split(df: DataFrame, test: float = 0.2, seed: int = 0) -> DataFrame:
    """``split`` = 'test' for round(test x pairs) device pairs and 'train' otherwise; a pair's rows agree."""
    keys = ["mobile_device_id", "ott_device_id"]
    pairs = ordered_index(df.select(*keys).distinct(), keys, seed)
    pairs = pairs.select(*keys, F.when(F.col("_idx") < F.round(F.col("_n") * test), "test")
                         .otherwise("train").alias("split"))
    return df.join(pairs, keys)


def stratified_folds(train: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Fold 0..k-1 per distinct (pair, label); per label, fold sizes differ by at most one."""
    keys = ["mobile_device_id", "ott_device_id", "label"]
    idx = ordered_index(train.select(*keys).distinct(), keys, seed, strata=["label"])
    return idx.select(*keys, (F.col("_idx") % k).cast("int").alias("fold"))


def scaling_stats(df: DataFrame, names: tuple[str, ...], split_col: str = "split") -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each feature over the training rows (one aggregate, one row)."""
    train = df.filter(F.col(split_col) == "train") if split_col in df.columns else df
    row = train.agg(*[F.avg(n).alias(f"m_{n}") for n in names],
                    *[F.stddev_pop(n).alias(f"s_{n}") for n in names]).first()
    return {n: (row[f"m_{n}"], row[f"s_{n}"]) for n in names}


def standardize(df: DataFrame, names: tuple[str, ...], stats: dict[str, tuple[float, float]]) -> DataFrame:
    """``features``: array of z-scores in ``names`` order; a constant (or all-NULL) feature scores 0.0."""
    cols = []
    for n in names:
        mean, std = stats[n]
        if mean is None or std is None or std == 0 or (isinstance(std, float) and math.isnan(std)):
            cols.append(F.lit(0.0))
        else:
            cols.append((F.col(n) - F.lit(float(mean))) / F.lit(float(std)))
    keep = [c for c in df.columns if c not in names]
    return df.select(*keep, F.array(*cols).alias("features"))


def complete(df: DataFrame) -> F.Column:
    return F.forall("features", lambda x: x.isNotNull())


def with_vectors(df: DataFrame, classes: int | None = None) -> DataFrame:
    """Complete rows as the learners read them; ``classes`` states how many there are, in case some do not occur."""
    known = {"metadata": {"ml_attr": {"type": "nominal", "num_vals": classes}}} if classes else {}
    return df.filter(complete(df)).withColumn("fv", array_to_vector("features")) \
        .withColumn("label_d", F.col("label").cast("double").alias("label_d", **known))


def spread(train: DataFrame) -> DataFrame:
    """Training rows for a forest over more tasks, up to one per core: as read from a small stored table, one task would have them all."""
    wanted = min(train.sparkSession.sparkContext.defaultParallelism, train.count() // ROWS_PER_TASK)
    return train.repartition(wanted) if wanted > train.rdd.getNumPartitions() else train


def forest(num_trees: int = 150, max_depth: int = 390, min_leaf: int = 3, features_per_split: int | str = 1,
           bootstrap: bool = True, impurity: str = "gini", seed: int = 0) -> RandomForestClassifier:
    """A forest whose nodes split only with ``2 * min_leaf`` rows or more: six by default.

    Each row's node is kept from level to level; otherwise every job would send out all trees, which are deep.
    """
    return RandomForestClassifier(
        featuresCol="fv", labelCol="label_d", numTrees=num_trees, maxDepth=min(max_depth, MAX_DEPTH),
        minInstancesPerNode=min_leaf, featureSubsetStrategy=str(features_per_split), bootstrap=bootstrap,
        impurity=impurity, seed=seed, cacheNodeIds=True,
    )


def boosted(step: float = 0.02, rounds: int = 20, max_depth: int = 50, seed: int = 0, min_leaf: int = 1,
            min_gain: float = 0.0, subsample: float = 1.0, features_per_split: str = "all") -> GBTClassifier:
    return GBTClassifier(
        featuresCol="fv", labelCol="label_d", lossType="logistic", stepSize=step, maxIter=rounds,
        maxDepth=min(max_depth, MAX_DEPTH), seed=seed, minInstancesPerNode=min_leaf, minInfoGain=min_gain,
        subsamplingRate=subsample, featureSubsetStrategy=features_per_split,
    )


def predict(model, df: DataFrame, keys=("mobile_device_id", "ott_device_id", "ip", "label")) -> DataFrame:
    """Match probability and class (1 exactly when the probability exceeds 0.5).

    Rows whose features are incomplete are kept with NULL outputs.
    """
    ok = df.filter(complete(df))
    bad = df.filter(~complete(df))
    scored = model.transform(ok.withColumn("fv", array_to_vector("features")))
    prob = vector_to_array("probability")[1]
    out_cols = [c for c in keys if c in df.columns]
    good = scored.select(*out_cols, (prob > 0.5).cast("int").alias("prediction"), prob.alias("probability"))
    missing = bad.select(*out_cols, F.lit(None).cast("int").alias("prediction"),
                         F.lit(None).cast("double").alias("probability"))
    return good.unionByName(missing)


def predict_classes(model, df: DataFrame, names: tuple[str, ...], keys=("ip", "mobile_device_id", "ott_device_id")) -> DataFrame:
    """The likeliest of the classes ``names`` (the first of equals) and ``<name>_probability`` of each.

    ``label`` becomes its name too.  Rows whose features are incomplete are kept with NULL outputs.
    """
    probabilities = [f"{n}_probability" for n in names]
    called = F.array(*[F.lit(n) for n in names])
    scored = model.transform(df.filter(complete(df)).withColumn("fv", array_to_vector("features"))).withColumn(
        "_p", vector_to_array("probability"))
    good = scored.select(*keys, called[F.col("label")].alias("label"),
                         F.element_at(called, F.array_position("_p", F.array_max("_p")).cast("int")).alias("prediction"),
                         *[F.col("_p")[i].alias(p) for i, p in enumerate(probabilities)])
    missing = df.filter(~complete(df)).select(*keys, called[F.col("label")].alias("label"), F.lit(None).cast("string").alias("prediction"),
                                              *[F.lit(None).cast("double").alias(p) for p in probabilities])
    return good.unionByName(missing)


def holdout_metrics(predictions: DataFrame, model_name: str) -> DataFrame:
    """Row count, accuracy and match-class precision (NULL when nothing is predicted a match)."""
    p1 = F.col("prediction") == 1
    return predictions.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.try_divide(F.sum((p1 & (F.col("label") == 1)).cast("double")), F.sum(p1.cast("double"))).alias("precision"),
    ).select(F.lit(model_name).alias("model"), "rows", "accuracy", "precision")


def class_balance(frame: DataFrame) -> DataFrame:
    return frame.agg(F.count(F.lit(1)).alias("rows"), (1 - F.avg(F.col("label").cast("double"))).alias("negative_share"))


def feature_importance(spark: SparkSession, model, names: tuple[str, ...]) -> DataFrame:
    """Ensemble importances (normalised) with their population deviation across the trees."""
    total = model.featureImportances.toArray()
    per_tree = np.array([t.featureImportances.toArray() for t in model.trees])
    dev = per_tree.std(axis=0) if len(per_tree) else np.zeros(len(names))
    order = sorted(range(len(names)), key=lambda i: (-total[i], i))
    pos = {i: r + 1 for r, i in enumerate(order)}
    rows = [(pos[i], names[i], float(total[i]), float(dev[i])) for i in range(len(names))]
    schema = "position int, feature string, importance double, deviation double"
    return spark.createDataFrame(rows, schema)


HISTOGRAM_COLUMNS = ("num_same_series", "same_series_ratio", "num_same_movies", "same_movies_ratio", "overlap_seconds",
                     "total_manual_time", "total_autoplay_time", "overlap_ratio", "timegap", "num_same_ips",
                     "same_ips_ratio", "num_ott")


def _long(frame: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    return frame.select("label", *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        ["label"], list(cols), "feature", "value")


def class_histograms(frame: DataFrame, cols: tuple[str, ...] = HISTOGRAM_COLUMNS, bins: int = 100) -> DataFrame:
    """Per (feature, label) density histogram over that class's own [min, max]; empty bins included."""
    values = _long(frame, cols).filter(F.col("value").isNotNull())
    ranges = values.groupBy("feature", "label").agg(F.min("value").alias("lo"), F.max("value").alias("hi"),
                                                    F.count(F.lit(1)).alias("n"))
    ranges = ranges.withColumn("width", F.when(F.col("hi") > F.col("lo"), (F.col("hi") - F.col("lo")) / bins)
                               .otherwise(F.lit(1.0)))
    # ranges has one row per (feature, label): a few dozen rows at any data size.
    small = F.broadcast(ranges)
    binned = (
        values.join(small, ["feature", "label"])
        .withColumn("bin", F.least(F.floor((F.col("value") - F.col("lo")) / F.col("width")).cast("int"), F.lit(bins - 1)))
        .groupBy("feature", "label", "bin").agg(F.count(F.lit(1)).alias("count"))
    )
    grid = ranges.select("feature", "label", "lo", "width", "n", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (
        grid.join(binned, ["feature", "label", "bin"], "left")
        .select("feature", "label", "bin", (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_start"),
                F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                (F.coalesce("count", F.lit(0)) / (F.col("n") * F.col("width"))).alias("density"))
    )


def feature_label_counts(frame: DataFrame,
                         cols: tuple[str, ...] = ("num_same_series", "num_same_movies", "overlap_seconds", "timegap")
                         ) -> DataFrame:
    return _long(frame, cols).groupBy("feature", "value", "label").agg(F.count(F.lit(1)).alias("rows"))


# --- random search ---------------------------------------------------------------------------------------

def forest_draws(n_iter: int = 100, seed: int = 0, n_features: int = 15) -> list[dict]:
    """Random-search draws: trees [35, 300), depth [20, 1000), features [1, n), min split [2, 11)."""
    rng = np.random.RandomState(seed)
    draws = []
    for i in range(n_iter):
        draws.append({
            "draw": i, "num_trees": int(rng.randint(35, 300)), "max_depth": min(int(rng.randint(20, 1000)), MAX_DEPTH),
            "features_per_split": int(rng.randint(1, n_features)), "min_split": int(rng.randint(2, 11)),
            "bootstrap": bool(rng.randint(0, 2)), "impurity": ["gini", "entropy"][int(rng.randint(0, 2))],
        })
    return draws


def boosted_draws(n_iter: int = 20, seed: int = 0) -> list[dict]:
    """Draws over child weight, gamma, row and column sampling, and log-spaced rounds (3-100) and depths (3-316)."""
    rng = np.random.RandomState(seed)
    rounds = np.logspace(0.6, 2.0, 15).astype(int)
    depths = np.logspace(0.6, 2.5, 15).astype(int)
    draws = []
    for i in range(n_iter):
        draws.append({
            "draw": i, "min_child_weight": float(rng.choice([1, 5, 10])), "gamma": float(rng.choice([0.5, 1, 1.5, 2, 5])),
            "subsample": float(rng.choice([0.6, 0.8, 1.0])), "colsample": float(rng.choice([0.6, 0.8, 1.0])),
            "rounds": int(rng.choice(rounds)), "max_depth": min(int(rng.choice(depths)), MAX_DEPTH),
        })
    return draws


def _search(train: DataFrame, folds: DataFrame, estimator, param_maps: list, metric: str, label: float | None,
            parallelism: int) -> tuple[list[float], list[float]]:
    keys = ["mobile_device_id", "ott_device_id", "label"]
    data = with_vectors(train).join(folds, keys).select("fv", "label_d", "fold")
    kwargs = {"metricName": metric, "labelCol": "label_d", "predictionCol": "prediction"}
    if label is not None:
        kwargs["metricLabel"] = label
    cv = CrossValidator(estimator=estimator, estimatorParamMaps=param_maps,
                        evaluator=MulticlassClassificationEvaluator(**kwargs), numFolds=5, foldCol="fold",
                        parallelism=parallelism, seed=0)
    model = cv.fit(data)
    return list(model.avgMetrics), list(model.stdMetrics)


def min_leaf_of(draw: dict) -> int:
    """Rows that each side of a split keeps, so that a node splits only with the draw's ``min_split`` rows or more."""
    return -(-draw["min_split"] // 2)


def forest_random_search(spark: SparkSession, train: DataFrame, folds: DataFrame, n_iter: int = 100, seed: int = 0,
                         parallelism: int = 8, most_rows: int = 200_000) -> DataFrame:
    """Cross-validated match precision of each draw (five user-given folds); rank by mean, ties share.

    Up to ``most_rows`` training rows are sent to every task, which then grows some of the trees.  For more of them the
    engine's own learner fits one forest after the other; its jobs are then worth starting.
    """
    draws = forest_draws(n_iter, seed)
    schema = ("draw int, num_trees int, max_depth int, features_per_split int, min_split int, bootstrap boolean, "
              "impurity string")
    keys = ["mobile_device_id", "ott_device_id", "label"]
    data = train.filter(complete(train)).join(folds, keys)
    if data.limit(most_rows + 1).count() <= most_rows:
        scores = cross_validated_precision(data, [{**d, "min_leaf": min_leaf_of(d)} for d in draws], seed)
    else:
        est = forest()
        maps = [{est.numTrees: d["num_trees"], est.maxDepth: d["max_depth"],
                 est.featureSubsetStrategy: str(d["features_per_split"]), est.minInstancesPerNode: min_leaf_of(d),
                 est.bootstrap: d["bootstrap"], est.impurity: d["impurity"]} for d in draws]
        means, stds = _search(train, folds, est, maps, "precisionByLabel", 1.0, parallelism)
        scores = spark.createDataFrame([(d["draw"], float(m), float(x)) for d, m, x in zip(draws, means, stds)],
                                       "draw int, mean_precision double, std_precision double")
    settings = spark.createDataFrame([tuple(d.values()) for d in draws], schema)
    return settings.join(scores, "draw").withColumn("rank", F.rank().over(Window.orderBy(F.desc("mean_precision"))))


def boosted_random_search(spark: SparkSession, train: DataFrame, folds: DataFrame, n_iter: int = 20, seed: int = 0,
                          parallelism: int = 8, most_rows: int = 200_000) -> DataFrame:
    """Cross-validated accuracy of seeded boosted-tree draws.

    The learners differ: child weight maps to the minimum rows per node, gamma to a minimum information
    gain (scaled by 1/100, since MLlib measures gain on a variance scale), column sampling to the share of
    features tried per node.  Up to ``most_rows`` training rows go to every task, as in the search for forests.
    """
    draws = boosted_draws(n_iter, seed)
    data = train.filter(complete(train)).join(folds, ["mobile_device_id", "ott_device_id", "label"])
    if data.limit(most_rows + 1).count() <= most_rows:
        scores = cross_validated_accuracy(data, [
            {"draw": d["draw"], "rounds": d["rounds"], "step": 0.02, "subsample": d["subsample"], "colsample": d["colsample"],
             "min_leaf": int(d["min_child_weight"]), "max_depth": d["max_depth"], "min_gain": d["gamma"] / 100.0} for d in draws], seed)
    else:
        est = boosted()
        maps = [{est.maxIter: d["rounds"], est.maxDepth: d["max_depth"], est.minInstancesPerNode: int(d["min_child_weight"]),
                 est.minInfoGain: d["gamma"] / 100.0, est.subsamplingRate: d["subsample"],
                 est.featureSubsetStrategy: "all" if d["colsample"] >= 1.0 else str(d["colsample"])} for d in draws]
        means, stds = _search(train, folds, est, maps, "accuracy", None, parallelism)
        scores = spark.createDataFrame([(d["draw"], float(m), float(x)) for d, m, x in zip(draws, means, stds)],
                                       "draw int, mean_accuracy double, std_accuracy double")
    settings = spark.createDataFrame([tuple(d.values()) for d in draws], (
        "draw int, min_child_weight double, gamma double, subsample double, colsample double, rounds int, max_depth int"))
    return settings.join(scores, "draw").withColumn("rank", F.rank().over(Window.orderBy(F.desc("mean_accuracy"))))


def drawn_forest(draw: dict, seed: int = 0) -> RandomForestClassifier:
    """The forest of a draw of the forest search."""
    return forest(draw["num_trees"], draw["max_depth"], min_leaf_of(draw), draw["features_per_split"], draw["bootstrap"],
                  draw["impurity"], seed)


def drawn_boosted(draw: dict, seed: int = 0) -> GBTClassifier:
    """The boosted trees of a draw of the boosted search, with the same stand-ins for settings that the learner lacks."""
    return boosted(rounds=draw["rounds"], max_depth=draw["max_depth"], seed=seed, min_leaf=int(draw["min_child_weight"]),
                   min_gain=draw["gamma"] / 100.0, subsample=draw["subsample"],
                   features_per_split="all" if draw["colsample"] >= 1.0 else str(draw["colsample"]))


def search_report(results: DataFrame, n_top: int = 3, score: str = "mean_precision",
                  spread: str = "std_precision") -> DataFrame:
    """Draws whose rank (1 + draws with a strictly higher mean) is at most ``n_top``, ties included."""
    return results.filter(F.col("rank") <= n_top).select("draw", "rank", score, spread)


STATS_SCHEMA = T.StructType([T.StructField("feature", T.StringType()), T.StructField("mean", T.DoubleType()),
                             T.StructField("std", T.DoubleType())])


def stats_frame(spark: SparkSession, stats: dict[str, tuple[float, float]]) -> DataFrame:
    rows = [(k, None if m is None else float(m), None if s is None else float(s)) for k, (m, s) in stats.items()]
    return spark.createDataFrame(rows, STATS_SCHEMA)


def stats_from_frame(df: DataFrame) -> dict[str, tuple[float, float]]:
    return {r["feature"]: (r["mean"], r["std"]) for r in df.collect()}
