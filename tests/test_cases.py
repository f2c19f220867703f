"""Hand-computed cases for the rules a natural implementation gets wrong.

All rows below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hearthlink.operators import candidates as cd
from hearthlink.operators import devices as dv
from hearthlink.operators import features as ft
from hearthlink.operators import graph as g
from hearthlink.operators import labels as lb
from hearthlink.operators import migration as mg
from hearthlink.operators import model as mo
from hearthlink.config import Params
from hearthlink.functions.expressions import app_code, cohort_of
from hearthlink.plans.stages import Stages
from hearthlink.sources.schemas import DEVICES, IMPRESSIONS, SESSIONS
from hearthlink.sources.tables import MissingColumnsError, conform

T0 = dt.datetime(2019, 5, 1)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def hits(spark, rows):
    """rows: (device_id, ts, client_ip, client_ipv6, platform_code)."""
    return spark.createDataFrame([(d, t, ip, v6, code, "US", "10001") for d, t, ip, v6, code in rows], IMPRESSIONS)


def us_devices(spark, ids):
    return spark.createDataFrame([(d, d, "app-roku", 0, "US", T0) for d in ids], DEVICES)


def test_ip_resolution_and_guard(spark):
    v6_20 = "2001:db8:0:0:0:0:1:1"[:20].ljust(20, "0")
    v6_21 = v6_20 + "1"
    df = hits(spark, [("a", T0, None, v6_20, "roku"), ("a", T0, None, v6_21, "roku"),
                      ("a", T0, "", v6_21, "roku"), ("a", T0, " 10.0.0.1", None, "roku")])
    out = [(r.ip, r.kept) for r in g.resolve_ips(df).collect()]
    assert out == [(None, True), (v6_21, True), (v6_21, False), (" 10.0.0.1", True)]


def test_app_code_keeps_hyphenated_codes(spark):
    df = spark.createDataFrame([("app-android-samsung",), ("app-roku",), ("plain",)], "app string")
    assert [r[0] for r in df.select(app_code("app")).collect()] == ["android-samsung", "roku", "plain"]


def test_crowding_cap_counts_devices_ranked_below_ten(spark):
    # IP "x" has 6 devices; for device "f" it is only its 11th address.  Its 5-device twin "y" survives.
    rows = []
    for d in "abcde":
        rows += [(d, at(1), "10.0.0.x", None, "roku"), (d, at(1), "10.0.0.y", None, "roku")]
    rows.append(("f", at(1), "10.0.0.x", None, "roku"))
    for k in range(10):
        rows += [("f", at(2), f"10.9.{k}.1", None, "roku")] * 2
    activity = g.device_ip_activity(hits(spark, rows), us_devices(spark, "abcdef"))
    kept = {(r.device_id, r.ip) for r in g.prune_edges(activity).collect()}
    assert not any(ip == "10.0.0.x" for _, ip in kept)
    assert {d for d, ip in kept if ip == "10.0.0.y"} == set("abcde")


def test_rank_ties_keep_more_than_ten(spark):
    rows = [("a", at(5), f"10.1.{k}.1", None, "roku") for k in range(11)]
    activity = g.device_ip_activity(hits(spark, rows), us_devices(spark, "a"))
    assert g.prune_edges(activity).count() == 11


def test_uncatalogued_edge_counts_toward_cap_but_vanishes(spark):
    catalog = spark.createDataFrame([("app-roku", "OTT")], "app string, platform string")
    rows = [("a", at(1), "10.0.0.1", None, "opera"), ("b", at(1), "10.0.0.1", None, "roku")]
    graph = g.device_ip_graph(g.device_ip_activity(hits(spark, rows), us_devices(spark, "ab"), catalog))
    assert {r.device_id for r in graph.collect()} == {"b"}


def test_adjacent_overlap_scores_ninety(spark):
    pairs = spark.createDataFrame([("10.0.0.1", "m", "t")], "ip string, mobile_device_id string, ott_device_id string")
    sess = spark.createDataFrame([
        ("m", "app-iphone", at(0), at(0), at(100), 100, 0, 100, "movie", 1, None),
        ("t", "app-roku", at(10), at(10), at(20), 10, 0, 10, "movie", 2, None),
        ("t", "app-roku", at(30), at(30), at(40), 10, 0, 10, "movie", 3, None),
    ], SESSIONS)
    w = (T0 - dt.timedelta(days=1), T0 + dt.timedelta(days=1))
    row = ft.session_overlap(ft.pair_timeline(pairs, sess, *w)).first()
    assert row.overlap_seconds == 90 and row.total_manual_time == 120


def test_touching_sessions_do_not_overlap(spark):
    pairs = spark.createDataFrame([("10.0.0.1", "m", "t")], "ip string, mobile_device_id string, ott_device_id string")
    sess = spark.createDataFrame([
        ("m", "app-iphone", at(0), at(0), at(100), 100, 0, 100, "movie", 1, None),
        ("t", "app-roku", at(100), at(100), at(200), 100, 0, 100, "movie", 2, None),
    ], SESSIONS)
    w = (T0 - dt.timedelta(days=1), T0 + dt.timedelta(days=1))
    assert ft.session_overlap(ft.pair_timeline(pairs, sess, *w)).first().overlap_seconds == 0


def test_series_similarity_and_empty_sets(spark):
    pairs = spark.createDataFrame([("i", "m", "t"), ("i", "m2", "t2")],
                                  "ip string, mobile_device_id string, ott_device_id string")
    sess = spark.createDataFrame(
        [(d, "app", at(1), at(1), at(2), 5, 0, 5, "episode", 1, s) for d, s in
         [("m", 1), ("m", 2), ("m", 3), ("t", 2), ("t", 3), ("t", 4)]], SESSIONS)
    out = {r.mobile_device_id: (r.num_same_series, r.same_series_ratio) for r in
           ft.series_jaccard(pairs, sess, T0, T0 + dt.timedelta(days=1)).collect()}
    assert out == {"m": (2, 0.5), "m2": (0, 0.0)}


def test_zip_similarity_null_only_versus_no_rows(spark):
    pairs = spark.createDataFrame([("m", "t"), ("m", "absent")], "mobile_device_id string, ott_device_id string")
    df = spark.createDataFrame([("m", at(1), "1.1.1.1", None, "iphone", "US", "10001"),
                                ("t", at(1), "1.1.1.1", None, "roku", "US", None)], IMPRESSIONS)
    out = {r.ott_device_id: (r.num_same_zips, r.same_zips_ratio) for r in
           ft.zip_jaccard(pairs, ft.device_places(pairs, df, T0 - dt.timedelta(days=1))).collect()}
    assert out == {"t": (0, 0.0)}


def test_conflicting_answers_drop_the_pair_everywhere(spark):
    cols = "ip string, mobile_device_id string, ott_device_id string, ott_app string, mobile_registered int, button_id int"
    reg = spark.createDataFrame([("1.1.1.1", "m", "t", "roku", 1, 0), ("2.2.2.2", "m", "t", "roku", 1, 1),
                                 ("1.1.1.1", "m2", "t2", "roku", 1, 0)], cols)
    anon = spark.createDataFrame([], cols)
    assert {r.mobile_device_id for r in lb.consistent_labels(reg, anon).collect()} == {"m2"}


def test_exclusive_pairs_count_before_filtering(spark):
    cols = "ip string, mobile_device_id string, ott_device_id string, ott_app string, mobile_registered int, button_id int"
    reg = spark.createDataFrame([("i", "m1", "t1", "a", 1, 0), ("i", "m1", "t2", "a", 1, 0),
                                 ("i", "m2", "t2", "a", 1, 0)], cols)
    out = lb.exclusive_pairs(lb.consistent_labels(reg, spark.createDataFrame([], cols))).collect()
    assert [(r.mobile_device_id, r.ott_device_id, r.num_ott) for r in out] == [("m1", "t1", 2)]


def test_two_accounts_on_one_ip_give_four_login_pairs(spark):
    primary = spark.createDataFrame(
        [("A", "Mobile", "ma", "i"), ("A", "OTT", "ta", "i"), ("B", "Mobile", "mb", "i"), ("B", "OTT", "tb", "i")],
        "account_id string, device_class string, device_id string, ip string")
    labels = {(r.mobile_device_id, r.ott_device_id): r.label for r in lb.login_labels(primary).collect()}
    assert labels == {("ma", "ta"): 1, ("mb", "tb"): 1, ("ma", "tb"): 0, ("mb", "ta"): 0}


@pytest.mark.parametrize("offset,expected", [(24 * 3600, 1), (672 * 3600, 1), (672 * 3600 + 1, 0)])
def test_retention_window_bounds(spark, offset, expected):
    viewers = spark.createDataFrame([("m", T0, at(offset))], "device_id string, first_view_ts timestamp_ntz, start_ts timestamp_ntz")
    assert mg.retention_flag(viewers).first().retained == expected


def test_newer_non_retained_phone_blocks_older_retained_one(spark):
    history = spark.createDataFrame([("mobile", "m1", "i"), ("mobile", "m2", "i"), ("ott", "t", "i")],
                                    "role string, device_id string, ip string")
    retention = spark.createDataFrame([("m1", at(0), 1), ("m2", at(10), 0)],
                                      "device_id string, first_view_ts timestamp_ntz, retained int")
    returning = spark.createDataFrame([("t", at(20), 100)], "device_id string, first_view_ts timestamp_ntz, view_time bigint")
    winners = mg.last_touch_winners(history, retention, returning)
    monthly = mg.monthly_migration(retention, winners).first()
    assert (monthly.retained_paired, monthly.total) == (0.0, 2.0)
    pairs = {(r.mobile_device_id, r.mobile_order) for r in mg.last_touch_pairs(history, retention, returning).collect()}
    assert pairs == {("m2", 1), ("m1", 2)}


def test_phones_of_a_crowded_address_are_dealt_over_tasks(spark):
    phones, tvs = [(f"m{i:02}", at(i), i % 2) for i in range(40)], [(f"t{i}", at(10 * i), 100) for i in range(4)]
    history = spark.createDataFrame([("mobile", m, "carrier") for m, _, _ in phones] + [("ott", t, "carrier") for t, _, _ in tvs],
                                    "role string, device_id string, ip string")
    retention = spark.createDataFrame(phones, "device_id string, first_view_ts timestamp_ntz, retained int")
    returning = spark.createDataFrame(tvs, "device_id string, first_view_ts timestamp_ntz, view_time bigint")
    found = {(r.mobile_device_id, r.ott_device_id) for r in mg.matched_pairs(history, retention, returning, phones_per_task=4).collect()}
    assert found == {(m, t) for m, seen, _ in phones for t, tv_seen, _ in tvs if seen <= tv_seen}
    alone = {r.mobile_device_id for r in mg.unmatched_phones(history, retention, returning).collect()}
    assert alone == {m for m, seen, _ in phones if seen > at(30)}
    assert {(r.ott_device_id, r.num_mobile) for r in mg.ott_fanout(history, retention, returning).collect()} == {
        ("t0", 1), ("t1", 11), ("t2", 21), ("t3", 31), (None, 9)}


def test_cohort_depends_only_on_the_id(spark):
    ids = spark.createDataFrame([(f"acct{i}",) for i in range(200)], "account_id string")
    a = {r.account_id: r.c for r in ids.select("account_id", cohort_of("account_id", "0.25").alias("c")).collect()}
    b = {r.account_id: r.c for r in ids.repartition(7).select("account_id", cohort_of("account_id", "0.25").alias("c")).collect()}
    assert a == b and set(a.values()) == {0, 1}


def test_folds_and_split_are_balanced(spark):
    rows = [(f"m{i}", f"t{i}", i % 3 == 0) for i in range(500)]
    df = spark.createDataFrame(rows, "mobile_device_id string, ott_device_id string, label boolean") \
        .withColumn("label", F.col("label").cast("int"))
    split = mo.holdout_split(df.withColumn("ip", F.lit("i")))
    assert split.filter("split = 'test'").count() == 100
    folds = mo.stratified_folds(split.filter("split = 'train'"))
    sizes = folds.groupBy("label", "fold").count().collect()
    for label in (0, 1):
        counts = [r["count"] for r in sizes if r.label == label]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1


def test_missing_columns_fail_at_entry(spark):
    df = spark.createDataFrame([("d",)], "device_id string")
    with pytest.raises(MissingColumnsError):
        conform(df, IMPRESSIONS, "impressions")


def test_first_view_covers_both_registration_states(spark):
    # Signed on without an account first, then with one: the first week counts from the earlier view.
    devices = spark.createDataFrame([("p", "p", "app-iphone", 0, "US", at(0)), ("p", "acc", "app-iphone", 0, "US", at(20 * 86400)),
                                     ("tv", "tv", "app-roku", 0, "US", at(0)), ("tv2", "acc", "app-roku", 0, "US", at(0))], DEVICES)
    sessions = spark.createDataFrame(
        [{"device_id": d, "app": app, "start_ts": at(10 * 86400), "manual_time": 400} for d, app in
         (("p", "app-iphone"), ("tv", "app-roku"), ("tv2", "app-roku"))], SESSIONS)
    for registered in (True, False):
        got = cd.engaged_devices(sessions, devices, at(30 * 86400), registered).collect()
        assert {tuple(r) for r in got} == {("p", "Mobile", 400), ("tv", "OTT", 400)}


def test_registered_phone_on_a_tv_edge_is_no_tv(spark):
    graph = spark.createDataFrame([("i", "phone", "Mobile", "app-iphone"), ("i", "odd", "OTT", "app-roku"), ("i", "tv", "OTT", "app-roku")],
                                  "ip string, device_id string, platform string, app string")
    engaged = spark.createDataFrame([("phone", "Mobile"), ("odd", "Mobile"), ("tv", "OTT")], "device_id string, device_class string")
    keys = spark.createDataFrame([("phone", "a1"), ("odd", "a2")], "device_id string, mobile_key string")
    times = spark.createDataFrame([("odd", 9), ("tv", 5)], "device_id string, view_time bigint")
    got = cd.colocated_pairs(graph, engaged, keys, times, mobile_registered=True).collect()
    assert [tuple(r) for r in got] == [("i", "a1", "tv", "roku", 5)]


def test_attributes_of_a_device_come_from_one_row(spark):
    rows = [("d", "a", "app-z", 0, None, at(5)), ("d", "b", "app-b", 1, "US", at(9)), ("e", None, "app-a", 0, None, None),
            ("e", "x", None, 0, None, None)]
    devices = spark.createDataFrame(rows, "device_id string, account_id string, app string, filter_tag int, signup_country string, first_view_ts timestamp_ntz")
    got = {r.device_id: tuple(r)[1:] for r in dv.canonical_devices(devices).collect()}
    assert got == {"d": ("b", "app-b", 1, "US", at(5), 2), "e": ("x", "app-a", 0, None, None, 2)}


def test_timeline_of_quiet_and_busy_devices(spark, monkeypatch):
    """Only pairs with a busy device are cut into range slices, with the same rows."""
    at = lambda m: T0 + dt.timedelta(minutes=m)
    sess = spark.createDataFrame(
        [(d, at(m), at(m), at(m + 3), 9, 0, 9) for d, step in (("p", 5), ("q", 7), ("tv", 2)) for m in range(0, 60, step)],
        "device_id string, start_ts timestamp_ntz, play_start_ts timestamp_ntz, play_end_ts timestamp_ntz, view_time long, "
        "autoplay_time long, manual_time long")
    pairs = spark.createDataFrame([("1.1", "p", "tv"), ("1.1", "p", "q"), ("1.2", "tv", "tv")],
                                  "ip string, mobile_device_id string, ott_device_id string")
    timeline = lambda: sorted(ft.pair_timeline(pairs, sess, T0, at(99)).collect(), key=str)
    sliced, calls = ft.running_last, []
    monkeypatch.setattr(ft, "running_last", lambda *a, **k: calls.append(a) or sliced(*a, **k))
    quiet = timeline()
    assert len(quiet) == 12 + 30 + 12 + 9 + 30 and not calls
    monkeypatch.setattr(ft, "BUSY_ROWS", 20)
    assert timeline() == quiet and len(calls) == 1


def test_candidates_share_one_table_of_engaged_devices(spark, tmp_path):
    sess = [("p", "app-iphone", at(9 * 86400), None, None, 400, 0, 400, "movie", 1, None),
            ("a", "app-iphone", at(9 * 86400), None, None, 400, 0, 400, "movie", 1, None),
            ("t", "app-roku", at(9 * 86400), None, None, 400, 0, 400, "movie", 1, None)]
    devices = [("p", "acc", "app-iphone", 0, "US", T0), ("a", "a", "app-iphone", 0, "US", T0), ("t", "t", "app-roku", 0, "US", T0)]
    spark.createDataFrame(sess, SESSIONS).write.parquet(f"{tmp_path}/sessions.parquet")
    spark.createDataFrame(devices, DEVICES).write.parquet(f"{tmp_path}/devices.parquet")
    s = Stages(spark, str(tmp_path), Params(as_of=T0 + dt.timedelta(days=30)), root=f"{tmp_path}/run")
    assert {r.device_id for r in s.engaged(True).collect()} == {"p", "t"}
    assert {r.device_id for r in s.engaged(False).collect()} == {"a", "t"}
    assert s.stored_names() == ["engaged"]
