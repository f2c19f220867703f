"""Feature jobs: behaviour features of labelled pairs, stored as the two training sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthlink.config import DEFAULTS, Params
from hearthlink.operators import features as ft
from hearthlink.plans.labels import LOGIN_CTE, SURVEY_LABELS_CTE
from hearthlink.plans.stages import Stages
from hearthlink.sources.sinks import new_run_folder
from hearthlink.sources.tables import Inputs

SURVEY_FEATURE_COLUMNS = (
    "ip", "pairing_id", "mobile_device_id", "ott_device_id", "ott_app", "mobile_registered", "button_id", "label",
    "num_ott", *ft.FEATURE_COLUMNS,
)
LOGIN_FEATURE_COLUMNS = ("ip", "pairing_id", "mobile_device_id", "ott_device_id", "label", *ft.FEATURE_COLUMNS)
FEATURE_LAYOUT = {"distribute_by": ("mobile_device_id",), "sort_by": ("mobile_device_id", "ott_device_id")}


def survey_features_frame(t: Inputs, pairs: DataFrame, p: Params) -> DataFrame:
    """Survey pairs with features; the overlap reads only the recent-sessions horizon."""
    w = p.session_window
    out = ft.behaviour_features(pairs, t.impressions, t.sessions, w.start, w.end, p.recent_since)
    return out.select(*SURVEY_FEATURE_COLUMNS)


def login_features_frame(t: Inputs, pairs: DataFrame, p: Params) -> DataFrame:
    """Login pairs with the same features; the overlap reads all sessions of the window."""
    w = p.session_window
    out = ft.behaviour_features(pairs, t.impressions, t.sessions, w.start, w.end, None)
    return out.select(*LOGIN_FEATURE_COLUMNS)


def survey_feature_stage(s: Stages) -> DataFrame:
    """The stored survey feature table of a run."""
    return s.store("survey_features", lambda: survey_features_frame(s.t, s.exclusive_pairs(), s.p), **FEATURE_LAYOUT)


def login_feature_stage(s: Stages) -> DataFrame:
    """The stored login feature table of a run."""
    return s.store("login_features", lambda: login_features_frame(s.t, s.login_labels(), s.p), **FEATURE_LAYOUT)


def activity_gap(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    s = Stages(spark, base, p)
    return ft.activity_gap(s.exclusive_pairs(), s.t.impressions)


def series_jaccard(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    s = Stages(spark, base, p)
    return ft.series_jaccard(s.exclusive_pairs(), s.t.sessions, p.session_window.start, p.session_window.end)


def movie_jaccard(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    s = Stages(spark, base, p)
    return ft.movie_jaccard(s.exclusive_pairs(), s.t.sessions, p.session_window.start, p.session_window.end)


def pair_timeline(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    s = Stages(spark, base, p)
    return ft.pair_timeline(s.exclusive_pairs(), s.t.sessions, p.session_window.start, p.session_window.end,
                            p.recent_since)


def session_overlap(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return ft.session_overlap(pair_timeline(spark, base, p), p.grace_minutes)


def build_survey_feature_table(spark: SparkSession, base: str, root: str, p: Params = DEFAULTS) -> DataFrame:
    """Store the survey feature table as ``<root>/survey_features``, replacing any previous version.

    The graph, candidates and labelled pairs are stored beside it on the way; a graph that an earlier
    complete run left under ``root`` is reused.
    """
    return survey_feature_stage(Stages(spark, base, p, root=root, reuse=("graph",)))


def build_login_feature_table(spark: SparkSession, base: str, root: str, p: Params = DEFAULTS) -> DataFrame:
    """Store the login feature table as ``<root>/login_features``, replacing any previous version."""
    return login_feature_stage(Stages(spark, base, p, root=root, reuse=("graph",)))


def survey_feature_table(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    """Whole job: graph, candidates, survey labels and features, stored; returns the stored table."""
    return build_survey_feature_table(spark, base, new_run_folder(spark, "survey_feature_table"), p)


def login_feature_table(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    """Whole job: graph, login labels and features, stored; returns the stored table."""
    return build_login_feature_table(spark, base, new_run_folder(spark, "login_feature_table"), p)


# ---------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).  Set sizes come from joins on (device, item) rows rather than arrays, and the next
# session comes from lead(... IGNORE NULLS).

def _set_sql(x: str, pairs: str, items: str, same: str, ratio: str) -> str:
    return f""",
items_{x} AS ({items}),
n_{x} AS (SELECT device_id, count(*) AS n FROM items_{x} GROUP BY 1),
same_{x} AS (
  SELECT e.ip, e.mobile_device_id, e.ott_device_id, count(*) AS s
  FROM {pairs} e JOIN items_{x} a ON a.device_id = e.mobile_device_id
  JOIN items_{x} b ON b.device_id = e.ott_device_id AND b.item = a.item GROUP BY 1, 2, 3
),
f_{x} AS (
  SELECT e.ip, e.mobile_device_id, e.ott_device_id, coalesce(s.s, 0)::BIGINT AS {same},
         CASE WHEN coalesce(na.n, 0) + coalesce(nb.n, 0) - coalesce(s.s, 0) > 0
              THEN coalesce(s.s, 0)::DOUBLE / (coalesce(na.n, 0) + coalesce(nb.n, 0) - coalesce(s.s, 0))
              ELSE 0.0 END AS {ratio}
  FROM {pairs} e
  LEFT JOIN same_{x} s ON s.ip = e.ip AND s.mobile_device_id = e.mobile_device_id AND s.ott_device_id = e.ott_device_id
  LEFT JOIN n_{x} na ON na.device_id = e.mobile_device_id LEFT JOIN n_{x} nb ON nb.device_id = e.ott_device_id
)"""


_WINDOW = "start_ts BETWEEN TIMESTAMP '2018-10-01' AND TIMESTAMP '2019-10-01'"


def feature_ctes(labels: str, x: str, floor: bool) -> str:
    """CTEs ep_X (pairs), gap_X, f_ser_X, f_mov_X, timeline_X, ov_X and feat_X over the labels CTE."""
    floor_sql = "AND s.start_ts >= TIMESTAMP '2019-04-01'" if floor else ""
    ser = (f"SELECT DISTINCT device_id, series_id AS item FROM sessions WHERE {_WINDOW} AND video_type = 'episode' "
           "AND autoplay_time = 0 AND manual_time > 0 AND series_id IS NOT NULL")
    mov = (f"SELECT DISTINCT device_id, video_id AS item FROM sessions WHERE {_WINDOW} AND video_type = 'movie' "
           "AND autoplay_time = 0 AND manual_time > 0 AND video_id IS NOT NULL")
    order = ("ORDER BY play_start_ts ASC NULLS LAST, play_end_ts ASC NULLS LAST, device_id ASC NULLS LAST, "
             "manual_time ASC NULLS LAST, autoplay_time ASC NULLS LAST")
    return f""",
ep_{x} AS (SELECT DISTINCT ip, mobile_device_id, ott_device_id FROM {labels}),
last_{x} AS (SELECT device_id, client_ip, max(ts) AS l FROM impressions GROUP BY 1, 2),
gap_{x} AS (
  SELECT e.ip, e.mobile_device_id, e.ott_device_id, date_diff('day', CAST(lm.l AS DATE), CAST(lo.l AS DATE))::INTEGER AS timegap
  FROM ep_{x} e
  JOIN last_{x} lm ON lm.device_id = e.mobile_device_id AND lm.client_ip = e.ip
  JOIN last_{x} lo ON lo.device_id = e.ott_device_id AND lo.client_ip = e.ip
)""" + _set_sql("ser_" + x, "ep_" + x, ser, "num_same_series", "same_series_ratio") \
        + _set_sql("mov_" + x, "ep_" + x, mov, "num_same_movies", "same_movies_ratio") + f""",
tl_rows_{x} AS (
  SELECT DISTINCT e.ip, e.mobile_device_id, e.ott_device_id, s.device_id, s.play_start_ts, s.play_end_ts,
         s.manual_time, s.autoplay_time
  FROM ep_{x} e JOIN sessions s ON s.device_id = e.mobile_device_id OR s.device_id = e.ott_device_id
  WHERE s.view_time > 0 AND s.{_WINDOW} {floor_sql}
),
timeline_{x} AS (
  SELECT *,
    lead(device_id IGNORE NULLS) OVER (PARTITION BY ip, mobile_device_id, ott_device_id {order}) AS next_device_id,
    lead(play_start_ts IGNORE NULLS) OVER (PARTITION BY ip, mobile_device_id, ott_device_id {order}) AS next_start_ts,
    lead(play_end_ts IGNORE NULLS) OVER (PARTITION BY ip, mobile_device_id, ott_device_id {order}) AS next_end_ts
  FROM tl_rows_{x}
),
ov_{x} AS (
  SELECT ip, mobile_device_id, ott_device_id,
         sum(CASE WHEN next_device_id <> device_id AND next_start_ts < play_end_ts
                  THEN date_diff('second', next_start_ts, play_end_ts) ELSE 0 END)::BIGINT AS overlap_seconds,
         sum(manual_time)::BIGINT AS total_manual_time, sum(autoplay_time)::BIGINT AS total_autoplay_time,
         CASE WHEN sum(manual_time) > 0 THEN sum(CASE WHEN next_device_id <> device_id AND next_start_ts < play_end_ts
                  THEN date_diff('second', next_start_ts, play_end_ts) ELSE 0 END)::DOUBLE / sum(manual_time)
              ELSE 0.0 END AS overlap_ratio
  FROM timeline_{x} GROUP BY 1, 2, 3
),
feat_{x} AS (
  SELECT l.*, s.num_same_series, s.same_series_ratio, m.num_same_movies, m.same_movies_ratio,
         o.overlap_seconds, o.total_manual_time, o.total_autoplay_time, o.overlap_ratio, g.timegap
  FROM {labels} l
  JOIN f_ser_{x} s ON s.ip = l.ip AND s.mobile_device_id = l.mobile_device_id AND s.ott_device_id = l.ott_device_id
  JOIN f_mov_{x} m ON m.ip = l.ip AND m.mobile_device_id = l.mobile_device_id AND m.ott_device_id = l.ott_device_id
  JOIN ov_{x} o ON o.ip = l.ip AND o.mobile_device_id = l.mobile_device_id AND o.ott_device_id = l.ott_device_id
  JOIN gap_{x} g ON g.ip = l.ip AND g.mobile_device_id = l.mobile_device_id AND g.ott_device_id = l.ott_device_id
)"""


SURVEY_FEATURES_CTE = SURVEY_LABELS_CTE + feature_ctes("excl", "s", True)
LOGIN_FEATURES_CTE = LOGIN_CTE + feature_ctes("login", "l", False)

ACTIVITY_GAP_SQL = "WITH" + SURVEY_FEATURES_CTE + "\nSELECT * FROM gap_s"
SERIES_JACCARD_SQL = "WITH" + SURVEY_FEATURES_CTE + "\nSELECT * FROM f_ser_s"
MOVIE_JACCARD_SQL = "WITH" + SURVEY_FEATURES_CTE + "\nSELECT * FROM f_mov_s"
PAIR_TIMELINE_SQL = "WITH" + SURVEY_FEATURES_CTE + "\nSELECT * FROM timeline_s"
SESSION_OVERLAP_SQL = "WITH" + SURVEY_FEATURES_CTE + "\nSELECT * FROM ov_s"
SURVEY_FEATURE_TABLE_SQL = "WITH" + SURVEY_FEATURES_CTE + "\nSELECT * FROM feat_s"
LOGIN_FEATURE_TABLE_SQL = "WITH" + LOGIN_FEATURES_CTE + "\nSELECT * FROM feat_l"
