"""Graph jobs: resolve addresses, clean devices and build the pruned device-IP graph.

Each function takes ``(spark, base)`` where ``base`` holds the raw inputs, and returns a DataFrame.  The
``*_SQL`` constants state the same results in plain SQL over the raw tables (DuckDB dialect); the tests
compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.config import BASE_TAXONOMY, DEFAULTS, LOGIN_TAXONOMY, MIGRATION_TAXONOMY, Params
from hearthlink.functions.expressions import classify
from hearthlink.operators import devices as dv
from hearthlink.operators import graph as g
from hearthlink.sources.sinks import new_run_folder, read_stored, write_table
from hearthlink.sources.tables import inputs


def _activity(spark: SparkSession, base: str, p: Params, catalog: bool = False) -> DataFrame:
    t = inputs(spark, base)
    return g.device_ip_activity(t.impressions, t.devices, t.app_catalog if catalog else None, p.country)


def resolved_ips(spark: SparkSession, base: str) -> DataFrame:
    return g.resolve_ips(inputs(spark, base).impressions)


def platform_classes(spark: SparkSession, base: str) -> DataFrame:
    codes = inputs(spark, base).impressions.select("platform_code").where(F.col("platform_code").isNotNull()).distinct()
    return codes.select(
        "platform_code",
        classify("platform_code", BASE_TAXONOMY.with_default("UNKNOWN")).alias("base_class"),
        classify("platform_code", MIGRATION_TAXONOMY.with_default("UNKNOWN")).alias("migration_class"),
        classify("platform_code", LOGIN_TAXONOMY.with_default("UNKNOWN")).alias("login_class"),
    )


def eligible_devices(spark: SparkSession, base: str, country: str | None = "US",
                     registered: bool | None = None) -> DataFrame:
    return dv.eligible_devices(inputs(spark, base).devices, country, registered)


def canonical_devices(spark: SparkSession, base: str) -> DataFrame:
    return dv.canonical_devices(inputs(spark, base).devices)


def repeated_sign_ons(spark: SparkSession, base: str) -> DataFrame:
    return dv.repeated_sign_ons(inputs(spark, base).devices)


def device_ip_activity(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return _activity(spark, base, p).select("device_id", "ip", "hits", "last_ts")


def device_ip_ranks(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return g.rank_device_ips(device_ip_activity(spark, base, p))


def household_ips(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return g.household_ips(device_ip_activity(spark, base, p), p.max_devices_per_ip)


def pruned_edges(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return g.prune_edges(device_ip_activity(spark, base, p), p.max_devices_per_ip, p.max_ip_rank).select(
        "device_id", "ip", "hits", "last_ts", "ip_rank")


def crowded_ips(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return g.crowded_ips(device_ip_activity(spark, base, p), p.max_devices_per_ip)


def devices_over_ten_ips(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return g.devices_over_ip_limit(device_ip_activity(spark, base, p), p.max_ip_rank)


def edge_spans(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    activity = _activity(spark, base, p, catalog=True)
    return g.edge_spans(g.prune_edges(activity, p.max_devices_per_ip, p.max_ip_rank))


def ip_arrival_order(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return g.arrival_order(edge_spans(spark, base, p)).select("ip", "device_id", "arrival_order")


def graph_frame(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    """The graph as a plan over the stored activity, which takes one scan of the hit log."""
    path = new_run_folder(spark, "device_ip_activity")
    write_table(_activity(spark, base, p, catalog=True), path)
    return g.device_ip_graph(read_stored(spark, path), p.max_devices_per_ip, p.max_ip_rank)


def household_graph_stats(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    """Distribution of the graph's addresses by device count, with platform mix and arrival spread."""
    return g.household_stats(graph_frame(spark, base, p))


GRAPH_LAYOUT = {"distribute_by": ("device_id",), "sort_by": ("ip", "device_id")}


def build_device_ip_graph(spark: SparkSession, base: str, out: str, p: Params = DEFAULTS) -> str:
    """Build the graph and store it at ``out`` (replacing any previous version); returns ``out``.

    The table is distributed by device and sorted by (ip, device) within files, the layout its readers
    (candidate generation by IP, login labels by device) scan.
    """
    write_table(graph_frame(spark, base, p), out, mode="overwrite", **GRAPH_LAYOUT)
    return out


def device_ip_graph(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    """Whole job: build and store the graph, then return the stored table."""
    out = build_device_ip_graph(spark, base, new_run_folder(spark, "device_ip_graph") + "/graph", p)
    return read_stored(spark, out)


def primary_address_moves(spark: SparkSession, base: str, p: Params = DEFAULTS, days_between: int = 90) -> DataFrame:
    """Devices whose most used address changed in the ``days_between`` days before ``as_of``: homes that may have moved."""
    t = inputs(spark, base)
    return g.primary_address_moves(t.impressions, t.devices, p.as_of - dt.timedelta(days=days_between), p.as_of, p.country)


# ---------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB), written from the definitions rather than from the Spark plan: the catalogue span
# is a second pass over the hits joined to the pruned edges, and the cap uses count(DISTINCT ...).

HITS_CTE = """
hits AS (
  SELECT device_id, ts, platform_code,
         CASE WHEN client_ip LIKE '%.%' THEN client_ip
              WHEN length(client_ipv6) > 20 THEN client_ipv6 END AS ip
  FROM impressions
  WHERE coalesce(client_ip, client_ipv6) IS NOT NULL
    AND coalesce(client_ip, client_ipv6) NOT IN ('', ' ')
    AND device_id IS NOT NULL AND device_id NOT IN ('', '0')
),
us_devices AS (
  SELECT DISTINCT device_id FROM devices WHERE filter_tag = 0 AND signup_country = 'US'
),
activity AS (
  SELECT device_id, ip, count(*)::BIGINT AS hits, max(ts) AS last_ts
  FROM hits
  WHERE ip IS NOT NULL AND device_id IN (SELECT device_id FROM us_devices)
  GROUP BY device_id, ip
)"""

RANKS_CTE = HITS_CTE + """,
ranks AS (
  SELECT a.*, (1 + (SELECT count(*) FROM activity b
                    WHERE b.device_id = a.device_id
                      AND (b.hits > a.hits OR (b.hits = a.hits AND b.last_ts > a.last_ts))))::INTEGER AS ip_rank
  FROM activity a
),
households AS (
  SELECT ip, count(DISTINCT device_id)::BIGINT AS num_devices FROM activity GROUP BY ip HAVING count(DISTINCT device_id) <= 5
),
pruned AS (
  SELECT r.* FROM ranks r JOIN households h USING (ip) WHERE r.ip_rank <= 10
)"""

SPANS_CTE = RANKS_CTE + """,
cat AS (SELECT app, platform, substr(app, strpos(app, '-') + 1) AS code FROM app_catalog),
spans AS (
  SELECT h.ip, h.device_id, min(h.ts) AS first_activity_ts, max(h.ts) AS last_activity_ts,
         max(c.app) AS app, max(c.platform) AS platform
  FROM hits h
  JOIN cat c ON h.platform_code = c.code
  JOIN pruned p ON p.ip = h.ip AND p.device_id = h.device_id
  GROUP BY h.ip, h.device_id
),
graph AS (
  SELECT s.*, rank() OVER (PARTITION BY ip ORDER BY first_activity_ts)::INTEGER AS arrival_order FROM spans s
)"""

RESOLVED_IPS_SQL = """
SELECT device_id, ts, client_ip, client_ipv6, platform_code, country, zip,
       CASE WHEN client_ip LIKE '%.%' THEN client_ip WHEN length(client_ipv6) > 20 THEN client_ipv6 END AS ip,
       NOT (coalesce(client_ip, client_ipv6) IS NULL OR coalesce(client_ip, client_ipv6) IN ('', ' ')) AS kept
FROM impressions
"""

_MOBILE = "('iphone','ipad','android','firetablet','android-samsung')"
_BASE_OTT = "('tvos','xbox360','xboxone','roku','for-samsung','samsung','amazon','sony','ps4','ps3','tivo','androidtv','comcast','cox')"

CLASS_SQL = f"CASE WHEN platform_code IN {_MOBILE} THEN 'Mobile' WHEN platform_code IN {_BASE_OTT} THEN 'OTT' END"

PLATFORM_CLASSES_SQL = f"""
SELECT platform_code,
  CASE WHEN platform_code IN {_MOBILE} THEN 'Mobile' WHEN platform_code IN {_BASE_OTT} THEN 'OTT' ELSE 'UNKNOWN' END AS base_class,
  CASE WHEN platform_code IN {_MOBILE} THEN 'Mobile' WHEN platform_code IN {_BASE_OTT} OR platform_code IN ('opera','vizio') THEN 'OTT' ELSE 'UNKNOWN' END AS migration_class,
  CASE WHEN platform_code IN {_MOBILE} THEN 'Mobile' WHEN platform_code IN {_BASE_OTT} OR platform_code IN ('vizio','enseo','echoshow') THEN 'OTT' ELSE 'UNKNOWN' END AS login_class
FROM (SELECT DISTINCT platform_code FROM impressions WHERE platform_code IS NOT NULL)
"""

ELIGIBLE_DEVICES_SQL = """
SELECT device_id, bool_or(device_id <> account_id) AS registered
FROM devices WHERE filter_tag = 0 AND signup_country = 'US' GROUP BY device_id
"""

REPEATED_SIGN_ONS_SQL = """
SELECT device_id, count(*)::BIGINT AS num_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM devices d2 WHERE d2.device_id = d.device_id))::BIGINT AS num_distinct,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM devices d2 WHERE d2.device_id = d.device_id)) > 1 AS conflicting
FROM devices d GROUP BY device_id HAVING count(*) >= 2
"""

DEVICE_IP_ACTIVITY_SQL = "WITH" + HITS_CTE + "\nSELECT device_id, ip, hits, last_ts FROM activity"
DEVICE_IP_RANKS_SQL = "WITH" + RANKS_CTE + "\nSELECT device_id, ip, hits, last_ts, ip_rank FROM ranks"
HOUSEHOLD_IPS_SQL = "WITH" + RANKS_CTE + "\nSELECT ip, num_devices FROM households"
PRUNED_EDGES_SQL = "WITH" + RANKS_CTE + "\nSELECT device_id, ip, hits, last_ts, ip_rank FROM pruned"
CROWDED_IPS_SQL = "WITH" + HITS_CTE + """
SELECT ip, count(DISTINCT device_id)::BIGINT AS num_devices, sum(hits)::BIGINT AS hits
FROM activity GROUP BY ip HAVING count(DISTINCT device_id) > 5"""
DEVICES_OVER_TEN_IPS_SQL = "WITH" + HITS_CTE + """
SELECT device_id, count(DISTINCT ip)::BIGINT AS num_ips, sum(hits)::BIGINT AS hits
FROM activity GROUP BY device_id HAVING count(DISTINCT ip) > 10"""
EDGE_SPANS_SQL = "WITH" + SPANS_CTE + "\nSELECT ip, device_id, first_activity_ts, last_activity_ts, app, platform FROM spans"
IP_ARRIVAL_ORDER_SQL = "WITH" + SPANS_CTE + "\nSELECT ip, device_id, arrival_order FROM graph"
DEVICE_IP_GRAPH_SQL = "WITH" + SPANS_CTE + """
SELECT ip, device_id, first_activity_ts, last_activity_ts, app, platform, arrival_order FROM graph"""

HOUSEHOLD_GRAPH_STATS_SQL = "WITH" + SPANS_CTE + """,
per_ip AS (
  SELECT ip, count(*) AS num_devices, count(DISTINCT platform) AS platforms,
         floor(epoch(max(first_activity_ts))) - floor(epoch(min(first_activity_ts))) AS spread
  FROM graph GROUP BY ip
)
SELECT num_devices, count(*) AS num_ips, sum(CASE WHEN platforms > 1 THEN 1 ELSE 0 END)::BIGINT AS multi_platform_ips,
       avg(spread) / 3600.0 AS avg_spread_hours, max(spread) / 3600.0 AS max_spread_hours
FROM per_ip GROUP BY num_devices"""


def _top_sql(name: str, before: str) -> str:
    return f""",
{name}_n AS (
  SELECT device_id, ip, count(*)::BIGINT AS hits, max(ts) AS last_ts FROM hits
  WHERE ip IS NOT NULL AND ts < TIMESTAMP '{before}' AND device_id IN (SELECT device_id FROM us_devices) GROUP BY 1, 2
),
{name}_top AS (SELECT * FROM {name}_n QUALIFY rank() OVER (PARTITION BY device_id ORDER BY hits DESC, last_ts DESC) = 1),
{name} AS (SELECT device_id, min(ip) AS {name}_ip, max(hits) AS {name}_hits, list(ip) AS {name}_ips FROM {name}_top GROUP BY 1)"""


PRIMARY_ADDRESS_MOVES_SQL = "WITH" + HITS_CTE + _top_sql("old", "2019-07-11") + _top_sql("new", "2019-10-09") + """
SELECT device_id, old_ip, new_ip, old_hits, new_hits FROM old JOIN new USING (device_id)
WHERE NOT list_has_any(old_ips, new_ips)"""
