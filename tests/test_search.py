"""Parameter searches on made-up pairs whose label depends on two of the features."""

import numpy as np
from pyspark.sql import functions as F

from hearthlink.operators import model as mo
from hearthlink.plans import model as plan
from hearthlink.plans.stages import Stages
from test_models import _planted


def _plain_tree(bins, labels, rows, learn, min_leaf, depth, cost):
    """Share of ones in the leaf of each row of one tree that tries all features."""
    own = [r for r in rows if learn[r]]
    ones = sum(labels[r] for r in own)
    best = (1e-9, None, None)
    if depth and 0 < ones < len(own):
        for f in range(len(bins)):
            for cut in range(31):
                left = [r for r in own if bins[f][r] <= cut]
                a, k = len(left), sum(labels[r] for r in left)
                if a >= min_leaf and len(own) - a >= min_leaf:
                    gain = cost(len(own), ones) - cost(a, k) - cost(len(own) - a, ones - k)
                    if gain > best[0] + 1e-12:
                        best = (gain, f, cut)
    if best[1] is None:
        return {r: ones / len(own) for r in rows}
    side = lambda right: [r for r in rows if (bins[best[1]][r] > best[2]) == right]
    return {**_plain_tree(bins, labels, side(False), learn, min_leaf, depth - 1, cost),
            **_plain_tree(bins, labels, side(True), learn, min_leaf, depth - 1, cost)}


def _standardized(spark, n=300):
    df = mo.holdout_split(_planted(spark, n))
    return mo.standardize(df, mo.SURVEY_FEATURES, mo.scaling_stats(df, mo.SURVEY_FEATURES)).cache()


def test_both_learners_agree_on_the_precision_of_a_setting(spark):
    train = _standardized(spark).filter("split = 'train'")
    folds = mo.stratified_folds(train).cache()
    ours, engine = (mo.forest_random_search(spark, train, folds, 2, most_rows=n).orderBy("draw").collect() for n in (1000, 10))
    assert [r[:7] for r in ours] == [r[:7] for r in engine]
    for a, b in zip(ours, engine):
        assert abs(a.mean_precision - b.mean_precision) < 0.06 and a.mean_precision > 0.75
    assert sorted(r["rank"] for r in ours)[0] == 1


def test_both_learners_agree_on_the_accuracy_of_boosted_trees(spark):
    train = _standardized(spark).filter("split = 'train'")
    folds = mo.stratified_folds(train).cache()
    ours, engine = (mo.boosted_random_search(spark, train, folds, 2, most_rows=n).orderBy("draw").collect() for n in (1000, 10))
    assert [r[:7] for r in ours] == [r[:7] for r in engine]
    for a, b in zip(ours, engine):
        assert abs(a.mean_accuracy - b.mean_accuracy) < 0.06 and a.mean_accuracy > 0.75


def test_a_search_of_boosted_trees_starts_few_jobs(spark):
    train = _standardized(spark, 60).filter("split = 'train'")
    folds = mo.stratified_folds(train).cache()
    spark.sparkContext.setJobGroup("boosted search", "")
    mo.boosted_random_search(spark, train, folds, 5).collect()
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("boosted search"))
    spark.sparkContext._jsc.clearJobGroup()
    assert 0 < jobs < 50


def test_report_keeps_ties(spark):
    rows = [(0, 0.9, 0.1, 1), (1, 0.8, 0.1, 2), (2, 0.8, 0.2, 2), (3, 0.8, 0.0, 2), (4, 0.7, 0.0, 5)]
    found = mo.search_report(spark.createDataFrame(rows, "draw int, mean_precision double, std_precision double, rank int"))
    assert sorted(r.draw for r in found.collect()) == [0, 1, 2, 3]


def test_holdout_rows_do_not_change_the_tuned_models(spark, tmp_path):
    std = _standardized(spark, 120)
    other = std.withColumn("label", F.when(F.col("split") == "test", 1 - F.col("label")).otherwise(F.col("label"))) \
        .withColumn("features", F.when(F.col("split") == "test", F.transform("features", lambda x: -x)).otherwise(F.col("features")))
    fits = [plan.fit_best_settings(Stages(spark, "unused", root=f"{tmp_path}/{i}"), x, 3, 1) for i, x in enumerate((std, other))]
    for name in ("forest", "boosted"):
        (draw, model), (other_draw, other_model) = fits[0][name], fits[1][name]
        assert draw == other_draw and model.toDebugString.split("\n")[1:] == other_model.toDebugString.split("\n")[1:]
        scored = mo.predict(model, std.filter("split = 'test'"))
        assert scored.filter("probability between 0 and 1").count() == std.filter("split = 'test'").count()
        assert mo.holdout_metrics(scored, name).first().accuracy > 0.6
