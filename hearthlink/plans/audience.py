"""Audience jobs: the phone-only audience, its cohorts, its upload list and its audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.config import DEFAULTS, Params
from hearthlink.operators import audience as au
from hearthlink.sources.sinks import new_run_folder, read_stored, write_id_list, write_table
from hearthlink.sources.tables import Inputs, inputs


def _accounts(t: Inputs, p: Params) -> tuple[DataFrame, DataFrame]:
    w = p.audience_window
    return au.active_account_platforms(t.impressions, t.devices, w.start, w.end, p.country)


def _classes(t: Inputs, p: Params) -> DataFrame:
    w = p.audience_window
    return au.ip_device_classes(t.impressions, w.start, w.end, p.country)


def audience_frame(t: Inputs, p: Params) -> DataFrame:
    active, platforms = _accounts(t, p)
    # Read twice below; storing the distinct rows saves a scan of the hit log.
    path = new_run_folder(t.spark, "ip_device_classes")
    write_table(_classes(t, p), path)
    classes = read_stored(t.spark, path)
    ip_devices = au.mobile_only_ip_devices(classes, au.ip_platform_mix(classes))
    return au.mobile_only_audience(au.mobile_only_accounts(active, platforms), ip_devices, p.cohort_seed)


def active_account_platforms(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return _accounts(inputs(spark, base), p)[1]


def mobile_only_accounts(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return au.mobile_only_accounts(*_accounts(inputs(spark, base), p))


def ip_platform_mix(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return au.ip_platform_mix(_classes(inputs(spark, base), p))


def mobile_only_ip_devices(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    classes = _classes(inputs(spark, base), p)
    return au.mobile_only_ip_devices(classes, au.ip_platform_mix(classes))


def platform_leaks(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    t = inputs(spark, base)
    w = p.audience_window
    return au.platform_leaks(t.impressions, au.ip_platform_mix(_classes(t, p)), w.start, w.end)


def build_audience(spark: SparkSession, base: str, root: str, p: Params = DEFAULTS) -> DataFrame:
    """Store the audience under ``root`` and export cohort 1 for upload; refuses to replace an audience.

    ``<root>/audience`` is written with ``errorifexists``, so a second run into the same folder fails
    instead of silently re-drawing a live experiment.  ``<root>/cohort_1`` holds one text file of ids.
    """
    write_table(audience_frame(inputs(spark, base), p), root + "/audience", mode="errorifexists")
    audience = read_stored(spark, root + "/audience")
    write_id_list(au.cohort_ids(audience, 1), "account_id", root + "/cohort_1", mode="errorifexists")
    return audience


def mobile_only_audience(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    """Whole job: the stored audience with cohorts (and its cohort-1 export)."""
    return build_audience(spark, base, new_run_folder(spark, "mobile_only_audience"), p)


def cohort_export(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    """The exported cohort-1 id list, read back from its text file."""
    root = new_run_folder(spark, "mobile_only_audience")
    build_audience(spark, base, root, p)
    return spark.read.text(root + "/cohort_1").select(F.col("value").alias("account_id"))


def cohort_sizes(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return au.cohort_sizes(audience_frame(inputs(spark, base), p))


def cohort_tv_uptake(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    """Whole job: result of the phone-only audience experiment, by viewing on TVs after the audience window."""
    t = inputs(spark, base)
    return au.cohort_tv_uptake(audience_frame(t, p), t.devices, t.sessions, p.audience_window.end, p.country)


# ---------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

_IP = "CASE WHEN client_ip LIKE '%.%' THEN client_ip WHEN length(client_ipv6) > 20 THEN client_ipv6 END"
_GUARD = "coalesce(client_ip, client_ipv6) IS NOT NULL AND coalesce(client_ip, client_ipv6) NOT IN ('', ' ')"
_MOBILE = "('iphone','ipad','android','firetablet','android-samsung')"
_OTT = "('tvos','xbox360','xboxone','roku','for-samsung','samsung','amazon','sony','ps4','ps3','tivo','androidtv','comcast','cox')"
_WINDOW = "ts BETWEEN TIMESTAMP '2018-10-09' AND TIMESTAMP '2019-10-08'"

AUDIENCE_CTE = f"""
aud_devs AS (
  SELECT account_id, device_id,
         CASE WHEN substr(app, strpos(app, '-') + 1) IN {_MOBILE} THEN 'Mobile'
              WHEN substr(app, strpos(app, '-') + 1) IN {_OTT} THEN 'OTT' END AS platform
  FROM devices WHERE filter_tag = 0 AND device_id <> account_id AND signup_country = 'US'
),
aud_active AS (
  SELECT DISTINCT a.account_id, a.device_id, a.platform FROM aud_devs a
  WHERE a.platform IS NOT NULL
    AND EXISTS (SELECT 1 FROM impressions i WHERE i.device_id = a.device_id AND i.{_WINDOW})
),
aud_platforms AS (SELECT account_id, list_sort(list(DISTINCT platform)) AS platforms FROM aud_active GROUP BY 1),
mo_accounts AS (
  SELECT DISTINCT a.account_id, a.device_id FROM aud_active a JOIN aud_platforms p ON p.account_id = a.account_id
  WHERE p.platforms = ['Mobile']
),
mix_rows AS (
  SELECT {_IP} AS ip, device_id,
         CASE WHEN platform_code IN {_MOBILE} THEN 'Mobile' WHEN platform_code IN {_OTT} THEN 'OTT' ELSE 'UNKNOWN' END AS platform
  FROM impressions WHERE {_WINDOW} AND country = 'US' AND platform_code <> 'Web' AND {_GUARD}
),
mix AS (
  SELECT ip, list_sort(list(DISTINCT platform)) AS platforms, count(DISTINCT device_id)::BIGINT AS num_devices
  FROM mix_rows WHERE ip IS NOT NULL GROUP BY ip
),
mo_ips AS (SELECT ip FROM mix WHERE platforms = ['Mobile']),
mo_devices AS (SELECT DISTINCT device_id FROM mix_rows WHERE ip IN (SELECT ip FROM mo_ips) AND device_id IS NOT NULL),
audience AS (
  SELECT DISTINCT account_id, (('x' || substr(md5('0.25:' || account_id), 1, 8))::BIT::BIGINT % 2)::INTEGER AS cohort
  FROM mo_accounts WHERE device_id IN (SELECT device_id FROM mo_devices)
)"""

ACTIVE_ACCOUNT_PLATFORMS_SQL = "WITH" + AUDIENCE_CTE + "\nSELECT * FROM aud_platforms"
MOBILE_ONLY_ACCOUNTS_SQL = "WITH" + AUDIENCE_CTE + "\nSELECT * FROM mo_accounts"
IP_PLATFORM_MIX_SQL = "WITH" + AUDIENCE_CTE + "\nSELECT * FROM mix"
MOBILE_ONLY_IP_DEVICES_SQL = "WITH" + AUDIENCE_CTE + "\nSELECT * FROM mo_devices"
MOBILE_ONLY_AUDIENCE_SQL = "WITH" + AUDIENCE_CTE + "\nSELECT * FROM audience"
COHORT_EXPORT_SQL = "WITH" + AUDIENCE_CTE + "\nSELECT account_id FROM audience WHERE cohort = 1"
COHORT_SIZES_SQL = "WITH" + AUDIENCE_CTE + """
SELECT cohort, count(DISTINCT account_id)::BIGINT AS accounts FROM audience GROUP BY 1"""
PLATFORM_LEAKS_SQL = "WITH" + AUDIENCE_CTE + f"""
SELECT platform_code, count(*)::BIGINT AS num_events FROM impressions
WHERE {_WINDOW} AND {_GUARD} AND platform_code IN {_OTT} AND ({_IP}) IN (SELECT ip FROM mo_ips)
GROUP BY 1"""
COHORT_TV_UPTAKE_SQL = "WITH" + AUDIENCE_CTE + """,
took AS (
  SELECT DISTINCT d.account_id FROM aud_devs d JOIN sessions s ON s.device_id = d.device_id
  WHERE d.platform = 'OTT' AND s.view_time > 0 AND s.start_ts > TIMESTAMP '2019-10-08'
)
SELECT a.cohort, count(*)::BIGINT AS accounts, count(t.account_id)::BIGINT AS tv_accounts,
       count(t.account_id) / count(*) AS tv_share
FROM audience a LEFT JOIN took t ON t.account_id = a.account_id GROUP BY 1"""
