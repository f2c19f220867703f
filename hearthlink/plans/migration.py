"""Migration jobs: how many new phone viewers stay and are then followed by a TV on a shared address."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hearthlink.config import DEFAULTS, Params
from hearthlink.functions.expressions import broadcast_if_small
from hearthlink.operators import migration as mg
from hearthlink.sources.sinks import new_run_folder, read_stored, write_table
from hearthlink.sources.tables import Inputs, inputs


@dataclass
class Cohort:
    viewers: DataFrame
    retention: DataFrame
    returning: DataFrame
    history: DataFrame


def cohort(t: Inputs, p: Params) -> Cohort:
    since = p.migration_since
    viewers = mg.new_mobile_viewers(t.sessions, t.devices, since, p.country)
    retention = mg.retention_flag(viewers, p.retention_from_hours, p.retention_to_hours)
    returning = mg.returning_ott_devices(t.sessions, t.devices, since, p.country, p.ott_after_hours,
                                         p.ott_min_view_seconds)
    history = mg.device_ip_history(retention, returning, t.impressions)
    return Cohort(viewers, retention, returning, history)


def stored_cohort(spark: SparkSession, base: str, p: Params) -> Cohort:
    """The cohort with each table stored once, for jobs that read them several times."""
    root, c = new_run_folder(spark, "migration_cohort"), cohort(inputs(spark, base), p)

    def store(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{root}/{name}")
        return read_stored(spark, f"{root}/{name}")

    retention, returning = store(c.retention, "retention"), store(c.returning, "returning")
    history = store(mg.device_ip_history(retention, returning, inputs(spark, base).impressions), "history")
    return Cohort(c.viewers, retention, returning, history)


def monthly_frame(t: Inputs, p: Params) -> DataFrame:
    c = cohort(t, p)
    return mg.monthly_migration(c.retention, mg.last_touch_winners(c.history, c.retention, c.returning))


def new_mobile_viewers(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return cohort(inputs(spark, base), p).viewers


def retention_flag(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return cohort(inputs(spark, base), p).retention


def returning_ott_devices(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return cohort(inputs(spark, base), p).returning


def device_ip_history(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return cohort(inputs(spark, base), p).history


def last_touch_pairs(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    c = stored_cohort(spark, base, p)
    return mg.last_touch_pairs(c.history, c.retention, c.returning)


def ott_fanout(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    c = stored_cohort(spark, base, p)
    return mg.ott_fanout(c.history, c.retention, c.returning)


def retention_by_month(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return mg.retention_by_month(cohort(inputs(spark, base), p).retention)


def approx_monthly_new_viewers(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return mg.approx_monthly_new_viewers(cohort(inputs(spark, base), p).viewers)


def build_monthly_migration(spark: SparkSession, base: str, out: str, p: Params = DEFAULTS) -> DataFrame:
    """Store the monthly migration table at ``out`` (replacing any previous version) and return it."""
    write_table(monthly_frame(inputs(spark, base), p), out, mode="overwrite")
    return read_stored(spark, out)


def monthly_migration(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    """Whole job: the monthly migration table, stored and returned."""
    return build_monthly_migration(spark, base, new_run_folder(spark, "monthly_migration") + "/monthly", p)


def migration_value(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    t = inputs(spark, base)
    return mg.migration_value(monthly_frame(t, p), broadcast_if_small(t.monthly_ltv), p.migration_factor)


# ---------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).  The monthly count uses the plain phone x TV join and a counted rank.

MIGRATION_CTE = """
nmv_fv AS (
  SELECT device_id, min(first_view_ts) AS first_view_ts FROM devices
  WHERE filter_tag = 0 AND signup_country = 'US' AND first_view_ts IS NOT NULL
  GROUP BY 1 HAVING min(first_view_ts) >= TIMESTAMP '2018-10-01'
),
nmv AS (
  SELECT DISTINCT f.device_id, f.first_view_ts, s.start_ts FROM nmv_fv f JOIN sessions s ON s.device_id = f.device_id
  WHERE s.app IN ('app-iphone', 'app-ipad', 'app-android', 'app-firetablet', 'app-android-samsung') AND s.view_time > 0
),
ret AS (
  SELECT device_id, first_view_ts,
         max(CASE WHEN start_ts >= first_view_ts + INTERVAL 24 HOUR AND start_ts <= first_view_ts + INTERVAL 672 HOUR
                  THEN 1 ELSE 0 END)::INTEGER AS retained
  FROM nmv GROUP BY 1, 2
),
rott_fv AS (
  SELECT device_id, min(first_view_ts) AS fv FROM devices
  WHERE filter_tag = 0 AND signup_country = 'US' AND first_view_ts IS NOT NULL AND first_view_ts >= TIMESTAMP '2018-10-01'
    AND substr(app, strpos(app, '-') + 1) IN ('tvos','xbox360','xboxone','roku','for-samsung','samsung','amazon','sony',
                                                'ps4','ps3','opera','tivo','androidtv','comcast','cox','vizio')
  GROUP BY 1
),
rott AS (
  SELECT f.device_id, f.fv AS first_view_ts, sum(s.view_time)::BIGINT AS view_time
  FROM rott_fv f JOIN sessions s ON s.device_id = f.device_id
  WHERE s.start_ts > f.fv + INTERVAL 168 HOUR GROUP BY 1, 2 HAVING sum(s.view_time) > 10
),
res_ip AS (
  SELECT DISTINCT device_id,
         CASE WHEN client_ip LIKE '%.%' THEN client_ip WHEN length(client_ipv6) > 20 THEN client_ipv6 END AS ip
  FROM impressions
),
hist AS (
  SELECT 'mobile' AS role, r.device_id, i.ip FROM ret r LEFT JOIN res_ip i ON i.device_id = r.device_id
  UNION ALL
  SELECT 'ott' AS role, o.device_id, i.ip FROM rott o JOIN res_ip i ON i.device_id = o.device_id
),
matched AS (
  SELECT DISTINCT m.device_id AS mobile_device_id, o.device_id AS ott_device_id, r.first_view_ts, r.retained
  FROM hist m JOIN ret r ON r.device_id = m.device_id
  JOIN hist o ON o.ip = m.ip AND o.role = 'ott'
  JOIN rott t ON t.device_id = o.device_id
  WHERE m.role = 'mobile' AND m.ip IS NOT NULL AND r.first_view_ts <= t.first_view_ts
),
ltp AS (
  SELECT mobile_device_id, ott_device_id, first_view_ts, retained,
         (1 + (SELECT count(*) FROM matched b WHERE b.ott_device_id = a.ott_device_id
               AND (b.first_view_ts > a.first_view_ts
                    OR (b.first_view_ts = a.first_view_ts AND b.mobile_device_id < a.mobile_device_id))))::INTEGER
           AS mobile_order
  FROM matched a
  UNION ALL
  SELECT r.device_id, NULL, r.first_view_ts, r.retained, NULL FROM ret r
  WHERE r.device_id NOT IN (SELECT mobile_device_id FROM matched)
),
monthly AS (
  SELECT date_trunc('month', r.first_view_ts)::TIMESTAMP AS month,
         count(DISTINCT CASE WHEN r.retained = 1
                              AND r.device_id IN (SELECT mobile_device_id FROM ltp WHERE mobile_order = 1)
                             THEN r.device_id END)::DOUBLE AS retained_paired,
         count(DISTINCT r.device_id)::DOUBLE AS total
  FROM ret r GROUP BY 1
)"""

NEW_MOBILE_VIEWERS_SQL = "WITH" + MIGRATION_CTE + "\nSELECT * FROM nmv"
RETENTION_FLAG_SQL = "WITH" + MIGRATION_CTE + "\nSELECT * FROM ret"
RETURNING_OTT_DEVICES_SQL = "WITH" + MIGRATION_CTE + "\nSELECT * FROM rott"
DEVICE_IP_HISTORY_SQL = "WITH" + MIGRATION_CTE + "\nSELECT * FROM hist"
LAST_TOUCH_PAIRS_SQL = "WITH" + MIGRATION_CTE + "\nSELECT * FROM ltp"
MONTHLY_MIGRATION_SQL = "WITH" + MIGRATION_CTE + "\nSELECT * FROM monthly"
OTT_FANOUT_SQL = "WITH" + MIGRATION_CTE + """
SELECT ott_device_id, count(DISTINCT mobile_device_id)::BIGINT AS num_mobile FROM ltp GROUP BY 1"""
RETENTION_BY_MONTH_SQL = "WITH" + MIGRATION_CTE + """
SELECT date_trunc('month', first_view_ts)::TIMESTAMP AS month, count(*)::BIGINT AS viewers,
       sum(retained)::BIGINT AS retained, sum(retained)::DOUBLE / count(*) AS retention_rate
FROM ret GROUP BY 1"""
MIGRATION_VALUE_SQL = "WITH" + MIGRATION_CTE + """
SELECT m.month, CASE WHEN m.total = 0 THEN NULL ELSE m.retained_paired / m.total END AS ratio, l.ltv,
       CASE WHEN m.total = 0 THEN NULL ELSE m.retained_paired / m.total END * 0.329 * l.ltv AS value
FROM monthly m LEFT JOIN monthly_ltv l ON l.month = m.month"""
