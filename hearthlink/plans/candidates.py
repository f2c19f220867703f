"""Candidate jobs: pick, per household IP and phone key, the TV to ask the survey about."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.config import DEFAULTS, Params
from hearthlink.operators import candidates as c
from hearthlink.plans.graph import SPANS_CTE
from hearthlink.plans.stages import Stages
from hearthlink.sources.sinks import new_run_folder, read_stored, write_table


def engaged_devices(spark: SparkSession, base: str, mobile_registered: bool = True, p: Params = DEFAULTS) -> DataFrame:
    return Stages(spark, base, p).engaged(mobile_registered)


def multi_platform_ips(spark: SparkSession, base: str, mobile_registered: bool = True,
                       p: Params = DEFAULTS) -> DataFrame:
    s = Stages(spark, base, p)
    return c.multi_platform_ips(s.graph(), s.engaged(mobile_registered))


def colocated_pairs(spark: SparkSession, base: str, mobile_registered: bool = True,
                    p: Params = DEFAULTS) -> DataFrame:
    return Stages(spark, base, p).colocated(mobile_registered)


def build_candidates(spark: SparkSession, base: str, root: str, registered: bool, p: Params = DEFAULTS) -> DataFrame:
    """Write the candidate snapshot for the survey tool under ``root``.

    A device-IP graph already stored under ``root`` by an earlier complete run is reused; otherwise it is
    built and stored there first.  Returns the stored snapshot.
    """
    return Stages(spark, base, p, root=root, reuse=("graph",)).candidates(registered)


def candidates_registered(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    """Whole job: registered-phone candidates, stored as a snapshot."""
    return build_candidates(spark, base, new_run_folder(spark, "candidates"), True, p)


def candidates_anonymous(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    """Whole job: anonymous-phone candidates keyed by messaging id, stored as a snapshot."""
    return build_candidates(spark, base, new_run_folder(spark, "candidates"), False, p)


def build_candidate_snapshot_changes(spark: SparkSession, base: str, root: str, p: Params = DEFAULTS,
                                     days_between: int = 30) -> DataFrame:
    """Store both candidate snapshots and their changes under ``root``; returns the stored changes.

    Each snapshot sees only the hits and sessions before its own date.
    """
    current = Stages(spark, base, p, root=root + "/current")
    earlier = Stages(spark, base, dataclasses.replace(p, as_of=p.as_of - dt.timedelta(days=days_between)),
                     root=root + "/earlier")
    for snapshot in (current, earlier):
        snapshot.t = snapshot.t.until(snapshot.p.as_of)
    changes = c.snapshot_changes(earlier.candidates(True), current.candidates(True))
    write_table(changes, root + "/changes", mode="overwrite")
    return read_stored(spark, root + "/changes")


def candidate_snapshot_changes(spark: SparkSession, base: str, p: Params = DEFAULTS,
                               days_between: int = 30) -> DataFrame:
    """Registered phone keys whose chosen TV changed between the snapshot ``days_between`` days before
    ``as_of`` and the one at ``as_of``: the pairs worth surveying again."""
    return build_candidate_snapshot_changes(spark, base, new_run_folder(spark, "candidate_changes"), p, days_between)


def ott_top_title(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    s = Stages(spark, base, p)
    out = c.top_title(s.candidates(True), s.recent(), s.t.content)
    return out.select("ip", "account_id", "ott_device_id", "ott_app", "video_id", "top_manual_time", "title")


def candidate_reach(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    s = Stages(spark, base, p)
    reg = s.candidates(True).agg(F.countDistinct("account_id").alias("num_mobile_keys"))
    anon = s.candidates(False).agg(F.countDistinct("messaging_id").alias("num_mobile_keys"))
    return (reg.select(F.lit("registered").alias("segment"), "num_mobile_keys")
            .unionByName(anon.select(F.lit("anonymous").alias("segment"), "num_mobile_keys")))


def least_watched_candidates(spark: SparkSession, base: str, k: int = 100, p: Params = DEFAULTS) -> DataFrame:
    return c.least_watched(Stages(spark, base, p).colocated(True), k)


# ---------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

MOBILE_SQL_LIST = "('iphone','ipad','android','firetablet','android-samsung')"
BASE_OTT_SQL_LIST = ("('tvos','xbox360','xboxone','roku','for-samsung','samsung','amazon','sony','ps4','ps3',"
                     "'tivo','androidtv','comcast','cox')")

COMMON_CTE = SPANS_CTE + f""",
recent AS (SELECT * FROM sessions WHERE start_ts >= TIMESTAMP '2019-04-01'),
fv AS (
  SELECT device_id, bool_or(device_id <> account_id) AS registered, bool_or(device_id = account_id) AS anonymous,
         min(first_view_ts) AS first_view
  FROM devices WHERE filter_tag = 0 AND first_view_ts IS NOT NULL GROUP BY 1
),
classified AS (
  SELECT device_id, start_ts, manual_time,
         CASE WHEN substr(app, strpos(app, '-') + 1) IN {MOBILE_SQL_LIST} THEN 'Mobile'
              WHEN substr(app, strpos(app, '-') + 1) IN {BASE_OTT_SQL_LIST} THEN 'OTT' END AS device_class
  FROM recent WHERE manual_time > 0 AND start_ts >= TIMESTAMP '2019-10-09' - INTERVAL 90 DAY
),
vt AS (SELECT device_id, sum(manual_time)::BIGINT AS view_time FROM recent WHERE manual_time > 0 GROUP BY 1)"""


def candidate_ctes(registered: bool) -> str:
    """CTEs engaged_X, multi_X, colocated_X and cand_X for X = r (registered) or a (anonymous)."""
    x = "r" if registered else "a"
    state = "registered" if registered else "anonymous"
    anonymous = "WHERE device_class = 'OTT'" if registered else ""
    keys = ("SELECT DISTINCT device_id, account_id AS mobile_key FROM devices "
            "WHERE filter_tag = 0 AND device_id <> account_id") if registered else (
            "SELECT DISTINCT account_id AS device_id, messaging_id AS mobile_key FROM messaging_ids "
            "WHERE account_id IS NOT NULL")
    return f""",
engaged_{x} AS (
  SELECT cl.device_id, cl.device_class, sum(cl.manual_time)::BIGINT AS manual_time
  FROM classified cl JOIN fv ON fv.device_id = cl.device_id
   AND CASE WHEN cl.device_class = 'OTT' THEN fv.anonymous ELSE fv.{state} END
  WHERE cl.device_class IS NOT NULL AND cl.start_ts >= fv.first_view + INTERVAL 7 DAY
  GROUP BY 1, 2 HAVING sum(cl.manual_time) >= 300
),
multi_{x} AS (
  SELECT ip, count(DISTINCT platform)::BIGINT AS num_platforms FROM graph
  WHERE platform <> 'Web' AND device_id IN (SELECT device_id FROM engaged_{x})
  GROUP BY ip HAVING count(DISTINCT platform) > 1
),
keys_{x} AS ({keys}),
pairs_{x} AS (
  SELECT DISTINCT m.ip, k.mobile_key, o.device_id AS ott_device_id, substr(o.app, strpos(o.app, '-') + 1) AS ott_app
  FROM graph m JOIN keys_{x} k ON k.device_id = m.device_id JOIN graph o ON o.ip = m.ip
  WHERE m.platform = 'Mobile' AND o.platform = 'OTT' AND m.ip IN (SELECT ip FROM multi_{x})
    AND m.device_id IN (SELECT device_id FROM engaged_{x}) AND o.device_id IN (SELECT device_id FROM engaged_{x} {anonymous})
),
colocated_{x} AS (SELECT p.*, vt.view_time FROM pairs_{x} p JOIN vt ON vt.device_id = p.ott_device_id),
mx_{x} AS (SELECT ip, mobile_key, max(view_time) AS mv FROM colocated_{x} GROUP BY 1, 2),
best_{x} AS (
  SELECT cc.ip, cc.mobile_key, min(cc.ott_device_id) AS ott_device_id
  FROM colocated_{x} cc JOIN mx_{x} USING (ip, mobile_key) WHERE cc.view_time = mx_{x}.mv GROUP BY 1, 2
),
cand_{x} AS (
  SELECT b.ip, b.mobile_key, b.ott_device_id, cc.ott_app
  FROM best_{x} b JOIN colocated_{x} cc USING (ip, mobile_key, ott_device_id)
)"""


CANDIDATES_CTE = COMMON_CTE + candidate_ctes(True) + candidate_ctes(False)

ENGAGED_DEVICES_SQL = "WITH" + COMMON_CTE + candidate_ctes(True) + "\nSELECT device_id, device_class, manual_time FROM engaged_r"
MULTI_PLATFORM_IPS_SQL = "WITH" + COMMON_CTE + candidate_ctes(True) + "\nSELECT ip, num_platforms FROM multi_r"
COLOCATED_PAIRS_SQL = "WITH" + COMMON_CTE + candidate_ctes(True) + """
SELECT ip, mobile_key, ott_device_id, ott_app, view_time FROM colocated_r"""
CANDIDATES_REGISTERED_SQL = "WITH" + COMMON_CTE + candidate_ctes(True) + """
SELECT ip, mobile_key AS account_id, ott_device_id, ott_app FROM cand_r"""
CANDIDATES_ANONYMOUS_SQL = "WITH" + COMMON_CTE + candidate_ctes(False) + """
SELECT ip, mobile_key AS messaging_id, ott_device_id, ott_app FROM cand_a"""
OTT_TOP_TITLE_SQL = "WITH" + COMMON_CTE + candidate_ctes(True) + """,
pv AS (
  SELECT device_id, video_id, sum(manual_time)::BIGINT AS s FROM recent
  WHERE manual_time > 0 AND device_id IN (SELECT ott_device_id FROM cand_r) GROUP BY 1, 2
),
pvm AS (SELECT device_id, max(s) AS ms FROM pv GROUP BY 1),
top AS (
  SELECT pv.device_id, min(pv.video_id) AS video_id, max(pv.s) AS top_manual_time
  FROM pv JOIN pvm ON pv.device_id = pvm.device_id AND pv.s = pvm.ms GROUP BY 1
)
SELECT cr.ip, cr.mobile_key AS account_id, cr.ott_device_id, cr.ott_app, t.video_id, t.top_manual_time, ct.title
FROM cand_r cr LEFT JOIN top t ON t.device_id = cr.ott_device_id LEFT JOIN content ct ON ct.video_id = t.video_id"""
CANDIDATE_REACH_SQL = "WITH" + CANDIDATES_CTE + """
SELECT 'registered' AS segment, count(DISTINCT mobile_key)::BIGINT AS num_mobile_keys FROM cand_r
UNION ALL SELECT 'anonymous', count(DISTINCT mobile_key)::BIGINT FROM cand_a"""
LEAST_WATCHED_CANDIDATES_SQL = "WITH" + COMMON_CTE + candidate_ctes(True) + """
SELECT position::INTEGER AS position, ip, mobile_key, ott_device_id, ott_app, view_time FROM (
  SELECT row_number() OVER (ORDER BY view_time, ip, mobile_key, ott_device_id) AS position, *
  FROM colocated_r) WHERE position <= 100"""
