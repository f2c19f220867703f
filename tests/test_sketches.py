"""Dropping rows by a sketch before a join: never a row too many, and few too few.  All ids are made up."""

import datetime as dt

from pyspark.sql import functions as F

from hearthlink.operators import features as ft
from hearthlink.operators import graph as g
from hearthlink.operators.sketches import possible_matches


def test_possible_matches_keeps_every_match_and_drops_most_others(spark):
    rows = spark.range(40_000).select(F.concat(F.lit("d"), "id").alias("device_id"), "id").union(spark.sql("select null, -1L"))
    keys = rows.filter("id % 4 = 0").select("device_id")
    kept = {r.id for r in possible_matches(rows, keys.union(keys), "device_id").collect()}
    assert kept >= set(range(0, 40_000, 4))
    assert len(kept) < 10_100 and -1 not in kept
    with_null = possible_matches(rows, spark.sql("select cast(null as string) device_id"), "device_id")
    assert [r.id for r in with_null.collect()] == [-1]


def test_only_edges_of_devices_with_many_addresses_are_ranked(spark):
    # Device k has k addresses; hits tie in twos, so a cut can keep a tied address more.
    edges = spark.range(1, 16).select(F.col("id").alias("k"), F.explode(F.sequence(F.lit(1), "id")).alias("i")).select(
        F.concat(F.lit("d"), "k").alias("device_id"), F.concat_ws(".", F.lit("10"), "k", "i").alias("ip"),
        F.floor(F.col("i") / 2).alias("hits"), F.lit(0).alias("last_ts"))
    rows = lambda df: sorted(tuple(r) for r in df.select("device_id", "ip", "hits").collect())
    assert rows(g.edges_within_rank(edges, 4)) == rows(g.top_device_ips(edges, 4))
    plan = g.edges_within_rank(edges, 4)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Union") < plan.index("Window")  # the other edges pass by the window


def test_many_pairs_give_the_same_places_as_few(spark, monkeypatch):
    hits = spark.sql("""select concat('d', id % 50) device_id, timestamp_ntz'2019-01-01' ts, concat('10.0.0.', id % 7) client_ip,
        cast(null as string) client_ipv6, string(id % 3) zip from range(500)""")
    pairs = spark.sql("select '10.0.0.1' ip, concat('d', id) mobile_device_id, concat('d', id + 10) ott_device_id from range(10)")
    since = dt.datetime(2018, 10, 1)
    few = sorted(map(tuple, ft.device_places(pairs, hits, since).collect()))
    monkeypatch.setattr(ft, "FEW_PAIRS", 5)
    many = ft.device_places(pairs, hits, since)
    assert "bitmap" in many._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, many.collect())) == few and few


def test_many_pairs_give_the_same_viewing_as_few(spark, monkeypatch):
    sessions = spark.sql("""select concat('d', id % 40) device_id, timestamp_ntz'2019-09-01' + make_interval(0, 0, 0, 0, 0, id % 90) start_ts,
        start_ts play_start_ts, start_ts + interval 5 minutes play_end_ts, 300L view_time, 0L autoplay_time, 300L manual_time,
        if(id % 3 = 0, 'movie', 'episode') video_type, id % 11 video_id, id % 5 series_id from range(600)""")
    pairs = spark.sql("select '10.0.0.1' ip, concat('d', id) mobile_device_id, concat('d', id + 10) ott_device_id from range(10)")
    span = dt.datetime(2018, 10, 1), dt.datetime(2019, 10, 1)
    viewing = lambda: sorted(map(tuple, ft.viewing_features(pairs, sessions, *span, None).collect()))
    few = viewing()
    monkeypatch.setattr(ft, "FEW_PAIRS", 5)
    assert viewing() == few and len(few) == 10


def test_a_gap_keeps_the_other_columns_of_its_pair(spark):
    pairs = spark.sql("select '10.0.0.1' ip, 'p' mobile_device_id, 't' ott_device_id, 7L num_ott")
    last = spark.sql("""select * from values ('p', '10.0.0.1', timestamp_ntz'2019-01-01 23:00'),
        ('t', '10.0.0.1', timestamp_ntz'2019-01-03 01:00') as last(device_id, ip, last_ts)""")
    assert [r.asDict() for r in ft.gap_between(pairs, last).collect()] == [
        {"ip": "10.0.0.1", "mobile_device_id": "p", "ott_device_id": "t", "num_ott": 7, "timegap": 2}]
