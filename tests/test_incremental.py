"""Incremental jobs: replays change nothing, merges in any order equal the rebuild."""

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from hearthlink.operators import graph as g
from hearthlink.plans import quality
from hearthlink.plans.quality import build_impressions_ingest
from hearthlink.sources.sinks import save_text, shared_root
from hearthlink.sources.tables import inputs
from hearthlink.streaming import jobs
from hearthlink.streaming.merge import MergedTable


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_restart_neither_loses_nor_double_counts(spark):
    base = data_dir("sf0.001")
    store = f"{shared_root(spark)}/tests/{uuid.uuid4().hex}"
    first = _rows(jobs.stream_device_ip_activity(spark, base, store).current())
    # A second run on the same checkpoint finds nothing new and must leave the totals alone.
    second = _rows(jobs.stream_device_ip_activity(spark, base, store).current())
    t = inputs(spark, base)
    expected = _rows(g.device_ip_activity(t.impressions, t.devices).select("device_id", "ip", "hits", "last_ts"))
    assert first == second == expected


def test_replayed_batch_is_skipped(spark):
    store = f"{shared_root(spark)}/tests/{uuid.uuid4().hex}"
    table = MergedTable(spark, store, ("k",), {"n": "sum"})
    delta = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint")
    assert table.merge("b1", delta)
    assert not table.merge("b1", delta)
    table.merge("b2", delta)
    assert _rows(table.current()) == [("a", 2), ("b", 4)]


def test_many_batches_are_folded(spark):
    table = MergedTable(spark, f"{shared_root(spark)}/tests/{uuid.uuid4().hex}", ("k",), {"n": "sum"}, compact_after=2)
    for i in range(5):
        table.merge(i, spark.createDataFrame([("a", 1), (str(i), 2)], "k string, n bigint"))
    assert _rows(table.current()) == sorted([("a", 5), *((str(i), 2) for i in range(5))])


def test_commit_cut_short_leaves_the_last_one_valid(spark):
    root = f"{shared_root(spark)}/tests/{uuid.uuid4().hex}"
    table = MergedTable(spark, root, ("k",), {"n": "sum"})
    table.merge("b1", spark.createDataFrame([("a", 1)], "k string, n bigint"))
    save_text(spark, f"{root}/commits/0000000002-x.json", '{"version": 2, "parts": [')
    assert _rows(table.current()) == [("a", 1)] and table.committed("b1")


def test_stream_reads_a_folder_of_part_files(spark, tmp_path):
    t = inputs(spark, data_dir("sf0.001"))
    t.devices.write.parquet(f"{tmp_path}/devices.parquet")
    t.impressions.repartition(3).write.parquet(f"{tmp_path}/impressions.parquet")
    store = f"{shared_root(spark)}/tests/{uuid.uuid4().hex}"
    first = _rows(jobs.stream_device_ip_activity(spark, str(tmp_path), store).current())
    t.impressions.limit(50).write.mode("append").parquet(f"{tmp_path}/impressions.parquet")
    second = _rows(jobs.stream_device_ip_activity(spark, str(tmp_path), store).current())
    activity = lambda hits: _rows(g.device_ip_activity(hits, t.devices).select("device_id", "ip", "hits", "last_ts"))
    assert first == activity(t.impressions)
    assert second == activity(spark.read.parquet(f"{tmp_path}/impressions.parquet"))


def test_daily_merge_in_any_order_equals_rebuild(spark):
    t = inputs(spark, data_dir("sf0.001"))
    store = f"{shared_root(spark)}/tests/{uuid.uuid4().hex}"
    late = F.col("ts") >= F.lit("2019-03-01").cast("timestamp_ntz")
    for part in (late, ~late, late):  # days already merged must not change the table
        jobs.merge_days(t.impressions.filter(part), t.devices, store)
    expected = _rows(g.device_ip_activity(t.impressions, t.devices).select("device_id", "ip", "hits", "last_ts"))
    assert _rows(jobs.merged_activity(spark, store)) == expected


def test_late_hits_add_to_their_day(spark):
    t = inputs(spark, data_dir("sf0.001"))
    store = f"{shared_root(spark)}/tests/{uuid.uuid4().hex}"
    late = F.xxhash64("device_id", "ts") % 40 == 0
    jobs.merge_days(t.impressions.filter(~late), t.devices, store)
    jobs.merge_arrived(t.impressions, t.impressions.filter(late), t.devices, store)
    expected = _rows(g.device_ip_activity(t.impressions, t.devices).select("device_id", "ip", "hits", "last_ts"))
    assert _rows(jobs.merged_activity(spark, store)) == expected


def test_loads_that_share_dates_keep_all_rows(spark, tmp_path):
    t = inputs(spark, data_dir("sf0.001"))
    root = f"{shared_root(spark)}/tests/{uuid.uuid4().hex}"
    first, second = t.impressions.randomSplit([0.5, 0.5], seed=1)
    for name, rows in (("one", first), ("two", second), ("one", None)):  # the last is a rerun
        if rows is not None:
            rows.write.parquet(f"{tmp_path}/{name}/impressions.parquet")
        stored = build_impressions_ingest(spark, f"{tmp_path}/{name}", root)
    quarantined = spark.read.parquet(f"{root}/quarantine")
    assert Counter(stored.collect()) == Counter(t.impressions.filter("device_id not in ('', '0')").collect())
    assert stored.count() + quarantined.count() == t.impressions.count()
    assert {r.reason for r in quarantined.collect()} == {"missing_device"}


def test_stopped_load_and_a_new_file_give_every_row_once(spark, tmp_path, monkeypatch):
    hits = inputs(spark, data_dir("sf0.001")).impressions.filter("device_id not in ('', '0')").limit(500).cache()
    root, folder = f"{shared_root(spark)}/tests/{uuid.uuid4().hex}", f"{tmp_path}/impressions.parquet"
    hits.write.parquet(folder)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(quality, "_record_load", stop)
        build_impressions_ingest(spark, str(tmp_path), root)
    hits.limit(20).write.mode("append").parquet(folder)
    for _ in range(2):
        stored = build_impressions_ingest(spark, str(tmp_path), root)
        assert Counter(stored.collect()) == Counter(spark.read.parquet(folder).collect())
