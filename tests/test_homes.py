"""Homes, survey planning and the month-by-month match belief, on made-up devices and against plain Python."""

import datetime as dt
import itertools
import math
import random

from compare import assert_same, data_dir, duck
from hearthlink.operators import beliefs as bl
from hearthlink.operators import evaluation as ev
from hearthlink.operators import graph as g
from hearthlink.operators import households as hh
from hearthlink.operators import identities as iv
from hearthlink.operators.ordered import running_sum
from hearthlink.plans import identities as plan
from hearthlink.plans import model
from hearthlink.sources.schemas import DEVICES, IMPRESSIONS, SESSIONS
from pyspark.sql import functions as F

T0 = dt.datetime(2019, 5, 20)
HOUR = dt.timedelta(hours=1)


def tables(spark, folder):
    """Writes each table to a new folder and reads it back."""
    number = itertools.count()

    def store(df, name):
        path = f"{folder}/{next(number)}_{name}"
        df.write.parquet(path)
        return spark.read.parquet(path)
    return store


def households_of(edges, min_share):
    """Plain union of linked devices: device -> (household, devices, addresses, has TV)."""
    ips = {}
    for ip, device, _ in edges:
        ips.setdefault(device, set()).add(ip)
    home = {d: d for d in ips}
    for a, b in itertools.combinations(ips, 2):
        if ips[a] & ips[b] and len(ips[a] & ips[b]) >= min_share * len(ips[a] | ips[b]):
            old, new = max(home[a], home[b]), min(home[a], home[b])
            home = {d: new if h == old else h for d, h in home.items()}
    tvs = {d for _, d, platform in edges if platform == "OTT"}
    out = {}
    for d, h in home.items():
        members = [x for x in home if home[x] == h]
        out[d] = (h, len(members), len(set().union(*(ips[x] for x in members))), any(x in tvs for x in members))
    return out


def test_households_equal_plain_union(spark, tmp_path):
    stored = tables(spark, tmp_path)
    rng = random.Random(5)
    edges = [(f"i{rng.randrange(40)}", f"d{rng.randrange(60):02d}", rng.choice(["OTT", "Mobile", None])) for _ in range(130)]
    edges += [(f"c{i + k}", f"chain{i}", "Mobile") for i in range(12) for k in range(3)]  # a long chain of half-shared addresses
    graph = spark.createDataFrame(edges + edges[:9], "ip string, device_id string, platform string")
    parts = hh.connected_components(hh.linked_devices(graph), stored)
    found = {r.device_id: tuple(r)[1:] for r in hh.household_devices(graph, parts).collect()}
    assert found == households_of(edges, 0.5)
    assert max(r[1] for r in found.values()) >= 12
    none = graph.limit(0)
    assert hh.household_devices(none, hh.connected_components(hh.linked_devices(none), stored)).count() == 0


def test_stored_households_cover_the_graph(spark, tmp_path):
    plan.build_household_devices(spark, data_dir("sf0.001"), str(tmp_path))
    graph = [(r.ip, r.device_id, r.platform) for r in spark.read.parquet(f"{tmp_path}/graph").collect()]
    found = {r.device_id: tuple(r)[1:] for r in spark.read.parquet(f"{tmp_path}/household_devices").collect()}
    assert found == households_of(graph, 0.5) and len(found) > 50


def test_running_sum_over_slices(spark):
    rows = [("hot" if i % 3 else None, i, i % 7) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, i int, v int")
    for by in (["k"], []):
        found = running_sum(df, by, [F.desc("i")], ["v"], ["upto"], chunks=6).collect()
        assert len(found) == 500
        for r in found:
            assert r.upto == sum(v for k, i, v in rows if i >= r.i and (not by or k == r.k))


def test_threshold_curve_equals_a_loop(spark):
    rng = random.Random(1)
    rows = [(rng.randrange(2), rng.choice([None, *(x / 40 for x in range(41))])) for _ in range(400)]
    found = ev.threshold_curve(spark.createDataFrame(rows, "label int, probability double")).collect()
    scored = [(y, p) for y, p in rows if p is not None]
    assert {r.threshold for r in found} == {p for _, p in scored}
    for r in found:
        chosen = [y for y, p in scored if p >= r.threshold]
        assert (r.matches, r.precision, r.recall) == (len(chosen), sum(chosen) / len(chosen), sum(chosen) / sum(y for y, _ in scored))
    no_match = ev.threshold_curve(spark.createDataFrame([(0, 0.5)], "label int, probability double")).collect()
    assert [tuple(r) for r in no_match] == [(0.5, 1, 0.0, None)]


def test_distribution_distance_equals_a_loop(spark):
    rng = random.Random(2)
    rows = [(rng.random() < 0.3, rng.choice([None, 0.0, 1.0, rng.gauss(0, 1)]), None, 2.0) for _ in range(300)]
    frame = spark.createDataFrame(rows, "part boolean, x double, empty double, same double")
    found = {r.feature: r for r in ev.distribution_distances(frame, ("x", "empty", "same"), "part").collect()}
    every = [x for _, x, *_ in rows if x is not None]
    part = [x for p, x, *_ in rows if p and x is not None]
    share = lambda xs, at: sum(x <= at for x in xs) / len(xs)
    assert math.isclose(found["x"].distance, max(abs(share(part, at) - share(every, at)) for at in every))
    assert (found["x"].surveyed_rows, found["x"].all_rows) == (len(part), len(every))
    assert math.isclose(found["x"].surveyed_mean, sum(part) / len(part)) and math.isclose(found["x"].all_mean, sum(every) / len(every))
    assert tuple(found["empty"])[1:] == (0, 0, None, None, None) and found["same"].distance == 0
    nobody = ev.distribution_distances(frame.withColumn("part", F.lit(False)), ("x",), "part").first()
    assert (nobody.surveyed_rows, nobody.surveyed_mean, nobody.distance) == (0, None, None)


def test_only_unanswered_matches_are_asked(spark):
    who = spark.createDataFrame([("t1", "p1", 0.9), ("t2", "p1", 0.8), ("t3", "p2", 0.7), ("t4", "p3", 0.6), ("p1", None, None)],
                                "device_id string, mobile_device_id string, probability double")
    answered = spark.createDataFrame([("p1", "t2"), ("p2", "t1")], "mobile_device_id string, ott_device_id string")
    graph = spark.createDataFrame([("i", f"t{k}", "app-for-samsung") for k in range(1, 5)] + [("j", "t1", "app-roku")],
                                  "ip string, device_id string, app string")
    ids = spark.createDataFrame([("m1", "p1"), ("m2", "p1"), ("m3", "p2")], "messaging_id string, device_id string")
    found = {tuple(r) for r in iv.unconfirmed_matches(who, answered, graph, ids).collect()}
    assert found == {("m1", "p1", "t1", "roku", 0.9), ("m2", "p1", "t1", "roku", 0.9), ("m3", "p2", "t3", "for-samsung", 0.7)}


def hit(device, ts, ip, code="iphone"):
    return (device, ts, ip, None, code, "US", None)


def session(device, start, hours):
    return (device, "app-roku", start, start, start + hours * HOUR, 1, 0, 1, "movie", 1, None)


def test_monthly_states_and_belief(spark):
    june = dt.datetime(2019, 6, 2)
    hits = [hit("p", T0, "1.1"), hit("t", T0, "1.1"), hit("p", june, "1.1"), hit("t", june, "2.2"), hit("q", T0, "3.3"),
            hit("u", T0, "3.3"), hit("q", june, None), hit("u", june, "3.3"), hit("p", T0, "1.1")]
    plays = [session("p", T0, 5), session("p", T0 + HOUR, 1), session("t", T0 + 3 * HOUR, 1),  # inside the phone's first session
             session("q", T0, 1), session("u", T0 + HOUR, 1)]  # one ends as the other starts
    impressions = spark.createDataFrame(hits, IMPRESSIONS)
    sessions = spark.createDataFrame([dict(zip(("device_id", "app", "start_ts", "play_start_ts", "play_end_ts", "view_time", "autoplay_time",
                                                "manual_time", "video_type", "video_id", "series_id"), x)) for x in plays], SESSIONS)
    pairs = spark.createDataFrame([("p", "t"), ("q", "u")], "mobile_device_id string, ott_device_id string")
    states = bl.monthly_states(pairs, impressions, sessions, dt.datetime(2019, 5, 1), dt.datetime(2019, 7, 1))
    may, jun = dt.datetime(2019, 5, 1), dt.datetime(2019, 6, 1)
    assert {tuple(r) for r in states.collect()} == {("p", "t", may, "overlap"), ("p", "t", jun, "apart"), ("q", "u", may, "shared")}
    labelled = spark.createDataFrame([("p", "t", True), ("q", "u", False)], "mobile_device_id string, ott_device_id string, match boolean")
    found = {(r.mobile_device_id, r.month): r.probability for r in bl.match_beliefs(states, labelled).collect()}
    # Shares given a match: overlap 2/5, apart 2/5, shared 1/5; given none: 1/4, 1/4, 2/4.  The prior is 1/2.
    odds = {("p", may): 1.6, ("p", jun): 1.6 ** 2, ("q", may): 0.4}
    assert found.keys() == odds.keys() and all(math.isclose(found[k], o / (1 + o)) for k, o in odds.items())


def test_late_hits_correct_tv_arrivals(spark):
    devices = spark.createDataFrame([(d, d, "app-roku", 0, "US", T0) for d in ("p", "t", "s", *"abcd")], DEVICES)
    def found(hits):
        return [tuple(r) for r in g.tv_arrivals(g.first_class_hits(spark.createDataFrame(hits, IMPRESSIONS), devices)).collect()]
    hits = [hit("p", T0, "1.1"), hit("t", T0 + HOUR, "1.1", "roku"), hit("s", T0 + HOUR, "1.1", "ps4"), hit("p", T0, "2.2")]
    assert found(hits) == [("1.1", T0, T0 + HOUR, "s")]
    assert found([*hits, hit("t", T0, "1.1", "roku")]) == []
    assert found([*hits, *(hit(d, T0, "1.1", "Web") for d in "abc")]) == []


def test_login_pairs_are_all_kept(spark, tmp_path):
    out = model.build_login_model_check(spark, data_dir("sf0.01"), str(tmp_path))
    con = duck(data_dir("sf0.01"))
    con.execute(f"CREATE VIEW pairs AS SELECT * FROM read_parquet('{tmp_path}/login_features/*.parquet')")
    assert assert_same(out.select("ip", "mobile_device_id", "ott_device_id", "label"), con,
                       "SELECT ip, mobile_device_id, ott_device_id, label FROM pairs") > 5
    assert out.filter("probability between 0 and 1 and (probability > 0.5) = (prediction = 1)").count() > 0
    assert spark.read.parquet(f"{tmp_path}/login_metrics").first().rows == out.filter("prediction is not null").count()
