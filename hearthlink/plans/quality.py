"""Ingest and data-quality jobs over the raw logs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthlink.config import DEFAULTS, Params
from hearthlink.functions.expressions import broadcast_if_small
from hearthlink.operators import quality as q
from hearthlink.sources.schemas import IMPRESSIONS
from hearthlink.sources.sinks import list_folder, new_run_folder, write_table
from hearthlink.sources.tables import conform, inputs


def _record_load(spark: SparkSession, ledger: str, load: str, files: list[str]) -> None:
    """Note a finished load and its files; from here on its rows count."""
    spark.createDataFrame([(f"{load} {f}",) for f in files], "line string").coalesce(1).write.mode("append").text(ledger)


def build_impressions_ingest(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Load raw hits with the declared schema; store usable ones by event date and quarantine the rest.

    Files loaded before are skipped; the others form a load of their own.  Both outputs are partitioned by load and by the
    date of ``ts``, so late rows join the rows that earlier loads stored for their date.  A load counts once the ledger
    names it: hits that a stopped one has stored are never read, whatever files the next run finds.
    Returns the stored usable hits.
    """
    ledger = root + "/files"
    lines = [r.value.split(" ", 1) for r in spark.read.text(ledger).collect()] if list_folder(spark, ledger) else []
    loads, loaded = {load for load, _ in lines}, {file for _, file in lines}
    files = sorted(set(inputs(spark, base).impressions.inputFiles()) - loaded)
    if files:
        load = uuid.uuid4().hex[:16]
        hits = conform(spark.read.parquet(*files), IMPRESSIONS, "impressions")
        hits = hits.withColumns({"load": F.lit(load), "event_date": F.to_date("ts")})
        for part, name in zip(q.split_usable_hits(hits), ("impressions", "quarantine")):
            write_table(part, f"{root}/{name}", partition_by=("load", "event_date"), replace_partitions=True, range_by=("ts",))
        _record_load(spark, ledger, load, files)
        loads.add(load)
    # Load names can look like numbers, so their type is given.
    columns = T.StructType([*IMPRESSIONS.fields, T.StructField("load", T.StringType()), T.StructField("event_date", T.DateType())])
    stored = spark.read.schema(columns).parquet(root + "/impressions")
    return stored.filter(F.col("load").isin(*loads)).select(*IMPRESSIONS.fieldNames())


def impressions_ingest(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return build_impressions_ingest(spark, base, new_run_folder(spark, "impressions_ingest"))


def impressions_quality_report(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return q.impressions_quality_report(inputs(spark, base).impressions)


def sessions_quality_report(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    t = inputs(spark, base)
    return q.sessions_quality_report(t.sessions, broadcast_if_small(t.content.select("video_id")))


def survey_response_summary(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return q.survey_response_summary(inputs(spark, base).survey_responses)


def approx_ip_device_counts(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return q.approx_ip_device_counts(inputs(spark, base).impressions)


# ---------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

_KNOWN = ("('iphone','ipad','android','firetablet','android-samsung','tvos','xbox360','xboxone','roku','for-samsung',"
          "'samsung','amazon','sony','ps4','ps3','tivo','androidtv','comcast','cox','opera','vizio','enseo','echoshow','Web')")

IMPRESSIONS_INGEST_SQL = "SELECT * FROM impressions WHERE device_id IS NOT NULL AND device_id NOT IN ('', '0')"

IMPRESSIONS_QUALITY_REPORT_SQL = f"""
SELECT 'all' AS "check", count(*)::BIGINT AS "rows" FROM impressions
UNION ALL SELECT 'missing_device', count(*) FROM impressions WHERE device_id IS NULL OR device_id IN ('', '0')
UNION ALL SELECT 'blank_address', count(*) FROM impressions
  WHERE coalesce(client_ip, client_ipv6) IS NULL OR coalesce(client_ip, client_ipv6) IN ('', ' ')
UNION ALL SELECT 'unresolved', count(*) FROM impressions
  WHERE NOT coalesce(client_ip LIKE '%.%', false) AND (client_ipv6 IS NULL OR length(client_ipv6) <= 20)
UNION ALL SELECT 'ipv6_resolved', count(*) FROM impressions
  WHERE NOT coalesce(client_ip LIKE '%.%', false) AND length(client_ipv6) > 20
UNION ALL SELECT 'unknown_code', count(*) FROM impressions WHERE platform_code IS NULL OR platform_code NOT IN {_KNOWN}
UNION ALL SELECT 'before_2000', count(*) FROM impressions WHERE ts < TIMESTAMP '2000-01-01'
UNION ALL SELECT 'repeated', (SELECT count(*) FROM impressions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM impressions))
"""

SESSIONS_QUALITY_REPORT_SQL = """
SELECT 'all' AS "check", count(*)::BIGINT AS "rows" FROM sessions
UNION ALL SELECT 'missing_play_times', count(*) FROM sessions WHERE play_start_ts IS NULL OR play_end_ts IS NULL
UNION ALL SELECT 'end_before_start', count(*) FROM sessions WHERE play_end_ts < play_start_ts
UNION ALL SELECT 'zero_view', count(*) FROM sessions WHERE view_time <= 0
UNION ALL SELECT 'manual_missing', count(*) FROM sessions WHERE manual_time IS NULL
UNION ALL SELECT 'times_disagree', count(*) FROM sessions WHERE view_time <> autoplay_time + manual_time
UNION ALL SELECT 'unknown_video', count(*) FROM sessions s
  WHERE NOT EXISTS (SELECT 1 FROM content c WHERE c.video_id = s.video_id)
UNION ALL SELECT 'repeated', (SELECT count(*) FROM sessions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sessions))
"""

SURVEY_RESPONSE_SUMMARY_SQL = """
SELECT campaign,
       count(*) FILTER (WHERE button_id = 0)::BIGINT AS "match",
       count(*) FILTER (WHERE button_id = 1)::BIGINT AS mismatch,
       count(*) FILTER (WHERE button_id IS NULL)::BIGINT AS dismissed,
       (SELECT count(*) FROM (SELECT messaging_id FROM survey_responses s2
                              WHERE s2.campaign = s.campaign AND s2.has_impression
                              GROUP BY 1 HAVING bool_or(button_id = 0) AND bool_or(button_id = 1)))::BIGINT AS conflicting
FROM survey_responses s WHERE has_impression GROUP BY campaign
"""
