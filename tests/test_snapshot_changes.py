"""Candidate snapshot changes: hand-made snapshots, and the job against two independently built snapshots."""

import dataclasses
import datetime as dt
import os

from compare import TABLES, data_dir
from hearthlink.config import DEFAULTS
from hearthlink.operators import candidates as c
from hearthlink.plans import candidates as plan

SNAPSHOT = "ip string, account_id string, ott_device_id string, ott_app string"


def test_changes_on_hand_made_snapshots(spark):
    # Made-up snapshots: one kept, one switched, one dropped, one new, and a key on a second IP.
    earlier = spark.createDataFrame([("1.1.1.1", "a1", "tv1", "roku"), ("1.1.1.1", "a2", "tv2", "roku"),
                                     ("1.1.1.1", "a3", "tv3", "roku"), ("2.2.2.2", "a1", "tv9", "roku")], SNAPSHOT)
    current = spark.createDataFrame([("1.1.1.1", "a1", "tv1", "roku"), ("1.1.1.1", "a2", "tv5", "roku"),
                                     ("1.1.1.1", "a4", "tv4", "roku"), ("2.2.2.2", "a1", "tv9", "roku")], SNAPSHOT)
    got = {tuple(r) for r in c.snapshot_changes(earlier, current).collect()}
    assert got == {("1.1.1.1", "a2", "tv2", "tv5", "switched"), ("1.1.1.1", "a3", "tv3", None, "dropped"),
                   ("1.1.1.1", "a4", None, "tv4", "new")}


def test_job_equals_difference_of_two_snapshots(spark, tmp_path):
    # The smallest scale has no change between the two dates; the next one has some.
    base = data_dir("sf0.01")
    got = {tuple(r) for r in plan.candidate_snapshot_changes(spark, base, DEFAULTS, days_between=30).collect()}

    def snapshot(as_of):
        """Candidates from a copy of the tables that ends at the snapshot's date."""
        folder = tmp_path / as_of.strftime("%Y%m%d")
        folder.mkdir()
        for name in TABLES:
            os.symlink(f"{base}/{name}.parquet", folder / f"{name}.parquet")
        for name, time in (("impressions", "ts"), ("sessions", "start_ts")):
            (folder / f"{name}.parquet").unlink()
            spark.read.parquet(f"{base}/{name}.parquet").where(f"{time} < TIMESTAMP_NTZ '{as_of}'").write.parquet(
                f"{folder}/{name}.parquet")
        found = plan.candidates_registered(spark, str(folder), dataclasses.replace(DEFAULTS, as_of=as_of)).collect()
        return {(r.ip, r.account_id): r.ott_device_id for r in found}

    before, now = snapshot(DEFAULTS.as_of - dt.timedelta(days=30)), snapshot(DEFAULTS.as_of)
    want = set()
    for key in before.keys() | now.keys():
        e, n = before.get(key), now.get(key)
        if e != n:
            want.add((*key, e, n, "new" if e is None else "dropped" if n is None else "switched"))
    assert got == want
