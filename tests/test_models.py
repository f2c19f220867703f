"""Model checks on a planted signal: made-up pairs whose label depends on two of the features."""

import numpy as np
from pyspark.sql import functions as F

from compare import data_dir
from hearthlink.operators import model as mo
from hearthlink.plans import model as plan
from hearthlink.plans.stages import Stages


def _planted(spark, n=600, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        x = rng.normal(size=len(mo.SURVEY_FEATURES))
        label = int(x[3] + 0.8 * x[11] + 0.3 * rng.normal() > 0)
        rows.append((f"m{i}", f"t{i}", "10.0.0.1", label, *map(float, x)))
    cols = ["mobile_device_id", "ott_device_id", "ip", "label", *mo.SURVEY_FEATURES]
    return spark.createDataFrame(rows, cols)


def test_forest_beats_majority_and_probabilities_are_valid(spark):
    df = mo.holdout_split(_planted(spark))
    stats = mo.scaling_stats(df, mo.SURVEY_FEATURES)
    std = mo.standardize(df, mo.SURVEY_FEATURES, stats)
    model = mo.forest(num_trees=40).fit(mo.with_vectors(std.filter("split = 'train'")))
    pred = mo.predict(model, std.filter("split = 'test'"))
    m = mo.holdout_metrics(pred, "forest").first()
    majority = pred.agg(F.avg("label")).first()[0]
    assert m.accuracy >= max(majority, 1 - majority) + 0.05
    bad = pred.filter((F.col("probability") < 0) | (F.col("probability") > 1)
                      | ((F.col("probability") > 0.5) != (F.col("prediction") == 1))).count()
    assert bad == 0
    imp = mo.feature_importance(spark, model, mo.SURVEY_FEATURES).collect()
    assert abs(sum(r.importance for r in imp) - 1.0) < 1e-9
    assert {r.feature for r in imp if r.position <= 2} == {"overlap_seconds_log", "overlap_ratio"}


def test_scaling_uses_training_rows_and_population_deviation(spark):
    df = spark.createDataFrame([(1.0, "train"), (3.0, "train"), (100.0, "test")], "x double, split string")
    stats = mo.scaling_stats(df, ("x",))
    assert stats["x"] == (2.0, 1.0)
    out = [r.features[0] for r in mo.standardize(df, ("x",), stats).collect()]
    assert out == [-1.0, 1.0, 98.0]


def test_histogram_puts_the_maximum_in_the_last_bin(spark):
    frame = spark.createDataFrame([(1, float(v)) for v in range(11)] + [(0, 5.0), (0, 5.0)], "label int, num_ott double")
    h = mo.class_histograms(frame, ("num_ott",)).collect()
    by = {(r.label, r.bin): r["count"] for r in h}
    assert by[(1, 99)] == 1 and by[(1, 0)] == 1 and sum(v for (lab, _), v in by.items() if lab == 1) == 11
    assert by[(0, 0)] == 2 and len([k for k in by if k[0] == 0]) == 100


def test_no_node_under_six_rows_splits(spark):
    std = mo.standardize(_planted(spark, 60), mo.SURVEY_FEATURES, {n: (0.0, 1.0) for n in mo.SURVEY_FEATURES})
    model = mo.forest(num_trees=20).fit(mo.with_vectors(std))
    for tree in model._call_java("trees"):
        nodes = [tree.rootNode()]
        while nodes:
            node = nodes.pop()
            if node.subtreeDepth():
                assert node.impurityStats().count() >= 6
                nodes += [node.leftChild(), node.rightChild()]


def test_forests_keep_node_ids_between_levels(spark):
    assert mo.forest().getCacheNodeIds()


def test_many_training_rows_are_spread_over_tasks(spark):
    rows = spark.range(0, 2 * mo.ROWS_PER_TASK + 1, numPartitions=1)
    spread = mo.spread(rows)
    assert spread.rdd.getNumPartitions() == min(2, spark.sparkContext.defaultParallelism)
    assert spread.agg(F.count("id"), F.sum("id")).first() == rows.agg(F.count("id"), F.sum("id")).first()
    assert mo.spread(spark.range(0, 100, numPartitions=1)).rdd.getNumPartitions() == 1


def test_missing_value_of_a_constant_feature_scores_zero(spark):
    df = spark.createDataFrame([(1.0,), (None,)], "x double")
    assert [r.features for r in mo.standardize(df, ("x",), {"x": (1.0, 0.0)}).collect()] == [[0.0], [0.0]]


def test_every_current_pair_is_scored_or_kept(spark):
    base = data_dir("sf0.01")
    keys = ["ip", "mobile_device_id", "ott_device_id"]
    scored = plan.cross_device_match_scoring(spark, base).cache()
    pairs = plan.current_pairs(Stages(spark, base)).select(*keys).distinct()
    assert {tuple(r) for r in scored.select(*keys).collect()} == {tuple(r) for r in pairs.collect()}
    assert scored.count() >= pairs.count()
    assert scored.filter("probability between 0 and 1").count() > 0
