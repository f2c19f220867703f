"""What more survey answers would add: dismissed questions as a class, and quality by amount of training data."""

from pyspark.sql import functions as F

from hearthlink.operators import evaluation as ev
from hearthlink.operators import labels as lb
from hearthlink.operators import model as mo
from test_models import _planted


def _answers(spark, rows):
    return spark.createDataFrame([(ip, m, t, "app-roku", 1, b) for ip, m, t, b in rows],
                                 "ip string, mobile_device_id string, ott_device_id string, ott_app string, mobile_registered int, button_id int")


def test_answers_outweigh_dismissals(spark):
    registered = _answers(spark, [
        ("1.1.1.1", "m1", "t1", 0), ("1.1.1.1", "m1", "t1", None), ("1.1.1.2", "m1", "t1", None),  # answered once
        ("1.1.1.1", "m2", "t2", None), ("1.1.1.2", "m2", "t2", None),                             # only dismissed
        ("1.1.1.1", "m3", "t3", 0), ("1.1.1.2", "m3", "t3", 1), ("1.1.1.3", "m3", "t3", None)])   # contradicts itself
    found = lb.answered_or_dismissed(registered, _answers(spark, [("1.1.1.1", "m4", "t4", 1), ("1.1.1.1", "m2", "t2", None)]))
    assert sorted((r.ip, r.mobile_device_id, r.label) for r in found.collect()) == [
        ("1.1.1.1", "m1", 0), ("1.1.1.1", "m2", 2), ("1.1.1.1", "m4", 1), ("1.1.1.2", "m2", 2)]
    assert lb.answered_or_dismissed(registered.limit(0), registered.limit(0)).count() == 0


def test_dismissed_responses_are_kept_on_request(spark):
    rows = [("c", True, None), ("c", True, 1), ("c", False, None), ("other", True, 0)]
    responses = spark.createDataFrame(rows, "campaign string, has_impression boolean, button_id int")
    assert lb.shown_answers(responses, ("c",)).count() == 1
    assert lb.shown_answers(responses, ("c",), dismissed=True).count() == 2


def _standardized(spark, n):
    df = mo.holdout_split(_planted(spark, n))
    return mo.standardize(df, mo.SURVEY_FEATURES, mo.scaling_stats(df, mo.SURVEY_FEATURES)).cache()


def test_class_probabilities_also_without_examples_of_a_class(spark):
    std = _standardized(spark, 200)
    model = mo.forest(num_trees=20).fit(mo.with_vectors(std.filter("split = 'train'"), classes=3))
    broken = std.limit(1).withColumn("features", F.transform("features", lambda x: F.lit(None).cast("double")))
    rows = mo.predict_classes(model, std.unionByName(broken), ("a", "b", "c")).collect()
    scored = [r for r in rows if r.prediction]
    assert len(rows) == 201 and len(scored) == 200
    for r in scored:
        p = {"a": r.a_probability, "b": r.b_probability, "c": r.c_probability}
        assert abs(sum(p.values()) - 1) < 1e-9 and p[r.prediction] == max(p.values()) and r.c_probability == 0
    assert sum(r.label == r.prediction for r in scored) > 150


def test_draws_are_nested_and_leave_out_the_held_fold(spark):
    pairs = spark.createDataFrame([(f"m{i}", f"t{i}", i % 5) for i in range(52)], "mobile_device_id string, ott_device_id string, fold int")
    fold = {r.mobile_device_id: r.fold for r in pairs.collect()}
    rows = ev.nested_draws(pairs).collect()
    for held in range(5):
        pool = [r for r in rows if r.held == held]
        assert {r.mobile_device_id for r in pool} == {m for m, f in fold.items() if f != held}
        assert sorted(r["_idx"] for r in pool) == list(range(len(pool))) and {r["_n"] for r in pool} == {len(pool)}


def test_more_training_pairs_help(spark):
    train = _standardized(spark, 400).filter("split = 'train'")
    rows = train.join(mo.stratified_folds(train), ["mobile_device_id", "ott_device_id", "label"]).cache()
    draws = ev.nested_draws(rows.select("mobile_device_id", "ott_device_id", "fold")).cache()
    few, many = ev.learning_curve(rows, draws, mo.forest(num_trees=20), shares=(0.02, 1.0)).orderBy("train_share").collect()
    assert few.train_pairs == 5 and many.train_pairs == 0.8 * 320
    assert many.accuracy > few.accuracy and many.train_accuracy > 0.8 and 0 <= many.precision <= 1 and many.deviation >= 0
    none = ev.learning_curve(rows.limit(0), draws.limit(0), mo.forest(num_trees=2), shares=(1.0,)).first()
    assert none.train_pairs == 0 and none.accuracy is None and none.deviation is None
