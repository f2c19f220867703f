"""Incremental jobs as runnable entry points: streaming totals and the daily graph merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.config import DEFAULTS, Params
from hearthlink.plans.graph import CLASS_SQL, DEVICE_IP_ACTIVITY_SQL, RANKS_CTE
from hearthlink.sources.sinks import new_run_folder
from hearthlink.sources.tables import inputs
from hearthlink.streaming import jobs


def streaming_device_ip_activity(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    """Run the activity stream over all available hit files and return the kept-current table."""
    store = new_run_folder(spark, "streaming_device_ip_activity")
    return jobs.stream_device_ip_activity(spark, base, store).current()


def streaming_ott_view_time(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    store = new_run_folder(spark, "streaming_ott_view_time")
    return jobs.stream_ott_view_time(spark, base, store, p.recent_since).current()


def streaming_tv_arrivals(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    """Homes known only by phones that got their first TV, kept current while hits stream in."""
    return jobs.stream_tv_arrivals(spark, base, new_run_folder(spark, "streaming_tv_arrivals"), p.max_devices_per_ip)


def graph_daily_merge(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    """Store the activity of the hit log by day, merge its latest day as it arrives, and rebuild the pruned graph."""
    t = inputs(spark, base)
    root = new_run_folder(spark, "graph_daily_merge")
    latest = t.impressions.agg(F.max(F.to_date("ts"))).first()[0]
    arrived = F.coalesce(F.to_date("ts") == F.lit(latest), F.lit(False))
    jobs.merge_days(t.impressions.filter(~arrived), t.devices, root + "/activity")
    jobs.merge_arrived(t.impressions, t.impressions.filter(arrived), t.devices, root + "/activity")
    activity = jobs.merged_activity(spark, root + "/activity")
    jobs.rebuild_pruned_graph(spark, activity, root + "/pruned_edges", p.max_devices_per_ip, p.max_ip_rank)
    return activity


STREAMING_DEVICE_IP_ACTIVITY_SQL = DEVICE_IP_ACTIVITY_SQL
GRAPH_DAILY_MERGE_SQL = DEVICE_IP_ACTIVITY_SQL
STREAMING_OTT_VIEW_TIME_SQL = """
SELECT device_id, sum(manual_time)::BIGINT AS manual_time FROM sessions
WHERE start_ts >= TIMESTAMP '2019-04-01' AND manual_time > 0 GROUP BY 1"""
STREAMING_TV_ARRIVALS_SQL = "WITH" + RANKS_CTE + f""",
firsts AS (
  SELECT ip, device_id, {CLASS_SQL} AS class, min(ts) AS ts FROM hits JOIN us_devices USING (device_id)
  JOIN households USING (ip) GROUP BY ALL
)
SELECT ip, min(CASE WHEN class = 'Mobile' THEN ts END) AS first_mobile_ts, min(CASE WHEN class = 'OTT' THEN ts END) AS first_ott_ts,
       first(device_id ORDER BY ts, device_id) FILTER (class = 'OTT') AS ott_device_id
FROM firsts GROUP BY ip HAVING first_ott_ts > first_mobile_ts"""
