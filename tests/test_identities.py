"""Viewers of made-up households, and the figures that build on them."""

import datetime as dt

import pytest

from compare import assert_same, data_dir, duck
from hearthlink.operators import identities as iv
from hearthlink.plans import identities as plan
from hearthlink.plans import migration
from hearthlink.sources.schemas import DEVICES

T0 = dt.datetime(2019, 5, 20)
DAY = dt.timedelta(days=1)


def devices(spark, rows):
    return spark.createDataFrame([(d, a, "app-roku", flag, country, T0) for d, a, flag, country in rows], DEVICES)


def test_accounts_and_anonymous_devices(spark):
    rows = [("p1", "b", 0, "US"), ("p1", "a", 0, "US"), ("t1", "t1", 0, "US"), ("t2", "t2", 0, "US"), ("p2", "t2", 0, "US"),
            ("x", "0", 1, "US"), ("y", "y", 0, "CA"), ("t1", "t1", 0, "US")]
    found = {tuple(r) for r in iv.device_accounts(devices(spark, rows)).collect()}
    assert found == {("p1", "a", False), ("t1", "t1", True), ("t2", "t2", False), ("p2", "t2", False)}


def household(spark):
    accounts = iv.device_accounts(devices(spark, [
        ("p1", "ann", 0, "US"), ("p2", "p2", 0, "US"), ("p3", "cy", 0, "US"), ("t1", "t1", 0, "US"), ("t2", "t2", 0, "US"),
        ("t3", "ann", 0, "US"), ("t4", "t4", 0, "US")]))
    edges = [("i1", "p1", "Mobile"), ("i1", "p2", "Mobile"), ("i1", "t1", "OTT"), ("i1", "t3", "OTT"), ("i1", "t2", "OTT"),
             ("i2", "p3", "Mobile"), ("i2", "t1", "OTT"), ("i2", "p3", "OTT"), ("i3", "t4", "OTT"), ("i1", "w", "Web")]
    return accounts, iv.household_pairs(spark.createDataFrame(edges, "ip string, device_id string, platform string"), accounts)


def test_best_phone_gets_the_tv(spark):
    accounts, pairs = household(spark)
    assert {tuple(r) for r in pairs.select("ip", "mobile_device_id", "ott_device_id", "mobile_registered", "num_ott").collect()} == {
        ("i1", "p1", "t1", 1, 2), ("i1", "p1", "t2", 1, 2), ("i1", "p2", "t1", 0, 2), ("i1", "p2", "t2", 0, 2), ("i2", "p3", "t1", 1, 1)}
    scores = spark.createDataFrame([("p1", "t1", 0.7), ("p2", "t1", 0.9), ("p3", "t1", 0.9), ("p1", "t2", 0.5), ("p2", "t2", None)],
                                   "mobile_device_id string, ott_device_id string, probability double")
    found = {r.device_id: tuple(r)[1:] for r in iv.viewer_identities(accounts, pairs, scores).collect()}
    assert found == {"p1": ("ann", "ann", None, None, 0), "p2": ("p2", "p2", None, None, 0), "p3": ("cy", "cy", None, None, 0),
                     "t1": ("t1", "p2", "p2", 0.9, 3), "t2": ("t2", "t2", None, None, 2), "t3": ("ann", "ann", None, None, 0),
                     "t4": ("t4", "t4", None, None, 0)}


def test_migration_needs_another_device_first_seen_no_earlier(spark):
    who = spark.createDataFrame([("p1", "a", "a"), ("p2", "b", "b"), ("p3", "c", "c"), ("p4", "d", "d"), ("p5", "e", "e"),
                                 ("t1", "a", "a"), ("t2", "t2", "b"), ("t4", "d", "d")], "device_id string, account_id string, viewer_id string")
    phones = spark.createDataFrame([("p1", T0, 1), ("p2", T0, 1), ("p3", T0, 1), ("p4", T0, 1), ("p5", T0 - 30 * DAY, 0)],
                                   "device_id string, first_view_ts timestamp_ntz, retained int")
    # p3 is its own only TV; t4 was there before its phone.
    tvs = spark.createDataFrame([("t1", T0), ("t2", T0 + DAY), ("p3", T0), ("t4", T0 - DAY), ("p1", T0 + 9 * DAY)],
                                "device_id string, first_view_ts timestamp_ntz")
    found = sorted(tuple(r) for r in iv.matched_migration(phones, tvs, who).collect())
    assert found == [(dt.datetime(2019, 4, 1), 1, 0, 0, 0), (dt.datetime(2019, 5, 1), 4, 4, 1, 2)]


MONTHLY_VIEWERS_SQL = """
SELECT date_trunc('month', start_ts)::TIMESTAMP AS month, count(DISTINCT device_id)::BIGINT AS devices,
       count(DISTINCT account_id)::BIGINT AS accounts, count(DISTINCT viewer_id)::BIGINT AS viewers,
       count(DISTINCT CASE WHEN num_phones > 0 THEN device_id END)::BIGINT AS matchable_tvs
FROM sessions JOIN who USING (device_id) WHERE view_time > 0 GROUP BY 1"""
STARTER_TITLES_SQL = """
SELECT ott_device_id, mobile_device_id, row_number() OVER (PARTITION BY ott_device_id ORDER BY manual_time DESC, video_id)::INTEGER
         AS position, video_id, title, manual_time
FROM (SELECT w.device_id AS ott_device_id, w.mobile_device_id, c.video_id, c.title, sum(s.manual_time)::BIGINT AS manual_time
      FROM who w JOIN sessions s ON s.device_id = w.mobile_device_id AND s.manual_time > 0 JOIN content c ON c.video_id = s.video_id
      WHERE NOT EXISTS (SELECT 1 FROM sessions t WHERE t.device_id = w.device_id AND t.video_id = s.video_id AND t.view_time > 0)
      GROUP BY 1, 2, 3, 4)"""


@pytest.fixture(scope="module")
def viewers(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("viewers"))
    plan.build_matched_migration(spark, data_dir("sf0.01"), root)
    con = duck(data_dir("sf0.01"))
    con.execute(f"CREATE VIEW who AS SELECT * FROM read_parquet('{root}/viewer_identities/*.parquet')")
    return root, con


def test_every_clean_device_has_one_viewer(spark, viewers):
    root, con = viewers
    wrong = con.execute("""
        SELECT count(*) FROM who FULL JOIN (SELECT device_id, min(account_id) AS a FROM devices WHERE filter_tag = 0
          AND signup_country = 'US' GROUP BY 1) d USING (device_id)
        LEFT JOIN who AS phone ON phone.device_id = who.mobile_device_id
        WHERE who.account_id IS DISTINCT FROM d.a OR who.viewer_id <> coalesce(phone.account_id, who.account_id)
           OR who.probability <= 0.5 OR (who.mobile_device_id IS NULL) <> (who.probability IS NULL)
           OR (who.mobile_device_id IS NOT NULL AND who.num_phones = 0)""").fetchone()
    assert wrong == (0,)
    assert con.execute("SELECT count(*) = count(DISTINCT device_id), count(mobile_device_id) > 0 FROM who").fetchone() == (True, True)


def test_matched_migration_covers_all_new_phones(spark, viewers):
    root, _ = viewers
    found = {r.month: r for r in spark.read.parquet(f"{root}/matched_migration").collect()}
    want = {r.month: r.total for r in migration.monthly_migration(spark, data_dir("sf0.01")).collect()}
    assert {m: r.total for m, r in found.items()} == want
    assert all(r.signed_in <= r.migrated <= r.retained <= r.total for r in found.values())


def test_monthly_viewers_and_titles_equal_plain_sql(spark, viewers):
    root, con = viewers
    who, sessions = spark.read.parquet(f"{root}/viewer_identities"), spark.read.parquet(f"{data_dir('sf0.01')}/sessions.parquet")
    monthly = iv.monthly_viewers(sessions, who)
    assert assert_same(monthly.select("month", "devices", "accounts", "viewers", "matchable_tvs"), con, MONTHLY_VIEWERS_SQL) > 5
    for r in monthly.collect():
        assert r.viewers <= r.accounts <= r.devices and r.accounts - r.viewers <= r.matchable_tvs
    content = spark.read.parquet(f"{data_dir('sf0.01')}/content.parquet")
    assert assert_same(iv.starter_titles(who, sessions, content), con, STARTER_TITLES_SQL) > 5


def test_household_pairs_read_the_graph_once(spark):
    """One join attaches the accounts; the pairs then come from the devices gathered by address."""
    accounts = spark.createDataFrame([("p", "acc", False), ("t", "t", True), ("u", "u", True)], "device_id string, account_id string, anonymous boolean")
    graph = spark.createDataFrame([("1.1", "p", "Mobile"), ("1.1", "t", "OTT"), ("1.2", "p", "Mobile"), ("1.2", "t", "OTT"), ("1.2", "u", "OTT")],
                                  "ip string, device_id string, platform string")
    pairs = iv.household_pairs(graph, accounts)
    assert pairs._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    assert {(r.ip, r.ott_device_id, r.mobile_registered, r.num_ott) for r in pairs.collect()} == {
        ("1.1", "t", 1, 2), ("1.2", "t", 1, 2), ("1.2", "u", 1, 2)}
