"""How far a match model can be trusted: its cut-offs, and how typical its training pairs are."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool
from statistics import fmean, pstdev

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlink.operators import model as mo
from hearthlink.operators.ordered import running_sum

SHARES = (0.1, 0.325, 0.55, 0.775, 1.0)


def threshold_curve(predictions: DataFrame) -> DataFrame:
    """Matches, precision and recall at every distinct probability of ``predictions(label, probability)``.

    A row counts as a match from its own probability down.  Rows without a probability are left out.
    """
    points = predictions.filter(F.col("probability").isNotNull()).groupBy("probability").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("right"))
    curve = running_sum(points, [], [F.desc("probability")], ["rows", "right"], ["matches", "found"])
    positives = curve.agg(F.sum("right")).first()[0]
    return curve.select(F.col("probability").alias("threshold"), "matches", (F.col("found") / F.col("matches")).alias("precision"),
                        F.try_divide(F.col("found"), F.lit(positives)).alias("recall"))


def distribution_distances(frame: DataFrame, names: tuple[str, ...], part: str) -> DataFrame:
    """How far the rows with a true ``part`` differ from all rows, in each feature of ``names``.

    ``distance`` is the largest difference between both groups' shares of values up to any number (Kolmogorov-Smirnov).  NULL
    values are ignored; without values in a group it is NULL.  Equal values are counted before they are sorted, and the
    running totals are split over tasks.
    """
    features = F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("value")) for n in names]))
    counts = (frame.select(F.col(part).alias("_part"), features.alias("f")).select("_part", "f.feature", "f.value")
              .filter(F.col("value").isNotNull()).groupBy("feature", "value")
              .agg(F.count_if("_part").alias("part"), F.count(F.lit(1)).alias("every")))
    curve = running_sum(counts, ["feature"], [F.asc("value")], ["part", "every"], ["part_upto", "every_upto"])
    mean = lambda c: F.try_divide(F.sum(F.col("value") * F.col(c)), F.sum(c))
    totals = curve.groupBy("feature").agg(F.sum("part").alias("surveyed_rows"), F.sum("every").alias("all_rows"),
                                          mean("part").alias("surveyed_mean"), mean("every").alias("all_mean"))
    gap = F.abs(F.try_divide("part_upto", "surveyed_rows") - F.try_divide("every_upto", "all_rows"))
    gaps = curve.join(F.broadcast(totals), "feature").groupBy("feature").agg(F.max(gap).alias("distance"))  # a row per feature
    all_names = frame.sparkSession.createDataFrame([(n,) for n in names], "feature string")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return (all_names.join(totals, "feature", "left").join(gaps, "feature", "left")
            .select("feature", count("surveyed_rows"), count("all_rows"), "surveyed_mean", "all_mean", "distance"))


def nested_draws(pairs: DataFrame, folds: int = 5, seed: int = 0) -> DataFrame:
    """Each of ``pairs(mobile_device_id, ott_device_id, fold)`` once per other fold ``held``, in that pool's random order.

    ``_idx`` counts from 0 to ``_n`` - 1, so the first rows of a pool are a draw that lies within every larger one.
    """
    held = F.array_except(F.sequence(F.lit(0), F.lit(folds - 1)), F.array("fold"))
    pools = pairs.select("mobile_device_id", "ott_device_id", F.explode(held).alias("held"))
    return mo.ordered_index(pools, ["mobile_device_id", "ott_device_id"], seed, strata=["held"])


def learning_curve(rows: DataFrame, draws: DataFrame, learner, shares: tuple[float, ...] = SHARES, folds: int = 5,
                   parallelism: int = 8) -> DataFrame:
    """How well ``learner`` does on each fold of ``rows`` when fitted on a share of the pairs of the other folds.

    ``rows`` have both device ids, label, features and fold; ``draws`` come from ``nested_draws``.  Both should be stored
    tables, as each fit reads them.  A draw has at least one pair.  Scores are means over the folds with rows to fit and
    to score, else NULL; ``deviation`` is that of the accuracy over these folds.
    """
    sizes = dict(draws.groupBy("held").agg(F.first("_n")).collect())
    keys = ["mobile_device_id", "ott_device_id"]

    def fit(task: tuple[float, int]) -> tuple[int, tuple[float, float, float] | None]:
        share, fold = task
        # In thousandths, as a binary fraction of a whole number may fall just below the right one.
        drawn = min(sizes.get(fold, 0), max(1, sizes.get(fold, 0) * round(share * 1000) // 1000))
        known = rows.join(draws.filter((F.col("held") == fold) & (F.col("_idx") < drawn)).select(*keys), keys, "left_semi")
        held = rows.filter(F.col("fold") == fold)
        if not drawn or held.isEmpty():
            return drawn, None
        model = learner.fit(mo.with_vectors(known, classes=2))
        order = ("_known", "label")
        scored = mo.predict(model, known.withColumn("_known", F.lit(True)).unionByName(held.withColumn("_known", F.lit(False))), order)
        right, called = F.avg((F.col("prediction") == F.col("label")).cast("double")), F.col("prediction") == 1
        precision = F.coalesce(F.try_divide(F.count_if(called & (F.col("label") == 1)), F.count_if(called)), F.lit(0.0))
        found = {r["_known"]: r for r in scored.groupBy("_known").agg(right.alias("accuracy"), precision.alias("precision")).collect()}
        return drawn, (found[True].accuracy, found[False].accuracy, found[False].precision)

    tasks = [(share, fold) for share in shares for fold in range(folds)]
    with ThreadPool(parallelism) as pool:
        results = pool.map(inheritable_thread_target(rows.sparkSession)(fit), tasks)
    curve = []
    for i, share in enumerate(shares):
        own = results[i * folds:(i + 1) * folds]
        scores = list(zip(*(s for _, s in own if s)))
        means = [fmean(s) for s in scores] or [None] * 3
        curve.append((float(share), fmean(n for n, _ in own), *means, pstdev(scores[1]) if scores else None))
    return rows.sparkSession.createDataFrame(
        curve, "train_share double, train_pairs double, train_accuracy double, accuracy double, precision double, deviation double")
