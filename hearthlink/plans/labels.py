"""Label jobs: survey-labelled and login-labelled device pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthlink.config import DEFAULTS, Params
from hearthlink.operators import labels as lb
from hearthlink.plans.candidates import BASE_OTT_SQL_LIST, CANDIDATES_CTE, MOBILE_SQL_LIST
from hearthlink.plans.graph import SPANS_CTE
from hearthlink.plans.stages import Stages
from hearthlink.sources.tables import inputs


def survey_labels_registered(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return Stages(spark, base, p).survey_labels(True)


def survey_labels_anonymous(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return Stages(spark, base, p).survey_labels(False)


def consistent_survey_labels(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    s = Stages(spark, base, p)
    return lb.consistent_labels(s.survey_labels(True), s.survey_labels(False))


def exclusive_survey_pairs(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return Stages(spark, base, p).exclusive_pairs()


def conflicting_survey_answers(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    s = Stages(spark, base, p)
    return lb.conflicting_answers(s.survey_labels(True), s.survey_labels(False))


def active_account_devices(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    t = inputs(spark, base)
    return lb.active_account_devices(t.impressions, t.devices, p.login_window.start, p.login_window.end)


def dual_platform_accounts(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return lb.dual_platform_accounts(active_account_devices(spark, base, p))


def primary_device_ips(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    s = Stages(spark, base, p)
    return lb.primary_device_ips(dual_platform_accounts(spark, base, p), s.graph())


def login_labels(spark: SparkSession, base: str, p: Params = DEFAULTS) -> DataFrame:
    return Stages(spark, base, p).login_labels()


# ---------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

SURVEY_LABELS_CTE = CANDIDATES_CTE + f""",
resp_r AS (
  SELECT account_id, button_id FROM survey_responses
  WHERE campaign IN ('tv_link_check_0905_registered', 'tv_link_check_0911_registered')
    AND has_impression AND button_id IS NOT NULL
),
resp_a AS (
  SELECT messaging_id, button_id FROM survey_responses
  WHERE campaign IN ('tv_link_check_0905_anonymous', 'tv_link_check_0911_anonymous')
    AND has_impression AND button_id IS NOT NULL
),
phones AS (
  SELECT DISTINCT account_id, device_id AS mobile_device_id FROM devices d
  WHERE filter_tag = 0 AND first_view_ts IS NOT NULL
    AND app IN ('app-iphone', 'app-ipad', 'app-android', 'app-firetablet', 'app-android-samsung')
    AND EXISTS (SELECT 1 FROM messaging_ids m WHERE m.device_id = d.device_id)
),
lab_r AS (
  SELECT DISTINCT c.ip, ph.mobile_device_id, c.ott_device_id, c.ott_app, 1 AS mobile_registered, r.button_id
  FROM cand_r c JOIN resp_r r ON r.account_id = c.mobile_key JOIN phones ph ON ph.account_id = c.mobile_key
  WHERE c.ip LIKE '%.%'
),
lab_a AS (
  SELECT DISTINCT c.ip, m.device_id AS mobile_device_id, c.ott_device_id, c.ott_app, 0 AS mobile_registered, r.button_id
  FROM cand_a c JOIN messaging_ids m ON m.messaging_id = c.mobile_key JOIN resp_a r ON r.messaging_id = c.mobile_key
  WHERE c.ip LIKE '%.%'
),
all_lab AS (SELECT * FROM lab_r UNION SELECT * FROM lab_a),
consistent AS (
  SELECT a.ip, a.mobile_device_id || a.ott_device_id AS pairing_id, a.mobile_device_id, a.ott_device_id, a.ott_app,
         a.mobile_registered, a.button_id, a.button_id AS label
  FROM all_lab a
  JOIN (SELECT mobile_device_id, ott_device_id FROM all_lab GROUP BY 1, 2 HAVING count(DISTINCT button_id) = 1) k
    ON k.mobile_device_id = a.mobile_device_id AND k.ott_device_id = a.ott_device_id
),
num_ott AS (SELECT mobile_device_id, count(DISTINCT ott_device_id)::BIGINT AS num_ott FROM consistent GROUP BY 1),
excl AS (
  SELECT c.ip, c.pairing_id, c.mobile_device_id, c.ott_device_id, c.ott_app, c.mobile_registered, c.button_id,
         c.label, n.num_ott
  FROM consistent c JOIN num_ott n ON n.mobile_device_id = c.mobile_device_id
  WHERE c.ott_device_id IN (SELECT ott_device_id FROM consistent GROUP BY 1 HAVING count(DISTINCT mobile_device_id) = 1)
)"""

_LABEL_COLS = "ip, mobile_device_id, ott_device_id, ott_app, mobile_registered, button_id"
SURVEY_LABELS_REGISTERED_SQL = "WITH" + SURVEY_LABELS_CTE + f"\nSELECT {_LABEL_COLS} FROM lab_r"
SURVEY_LABELS_ANONYMOUS_SQL = "WITH" + SURVEY_LABELS_CTE + f"\nSELECT {_LABEL_COLS} FROM lab_a"
CONSISTENT_SURVEY_LABELS_SQL = "WITH" + SURVEY_LABELS_CTE + "\nSELECT * FROM consistent"
EXCLUSIVE_SURVEY_PAIRS_SQL = "WITH" + SURVEY_LABELS_CTE + "\nSELECT * FROM excl"
CONFLICTING_SURVEY_ANSWERS_SQL = "WITH" + SURVEY_LABELS_CTE + """
SELECT mobile_device_id, ott_device_id, count(DISTINCT ip)::BIGINT AS num_ips FROM all_lab
GROUP BY 1, 2 HAVING bool_or(button_id = 0) AND bool_or(button_id = 1)"""

LOGIN_CTE = SPANS_CTE + f""",
login_hits AS (
  SELECT device_id, count(*)::BIGINT AS hits FROM impressions
  WHERE ts BETWEEN TIMESTAMP '2018-10-01' AND TIMESTAMP '2019-10-08' GROUP BY 1
),
login_devs AS (
  SELECT DISTINCT account_id, device_id, device_class FROM (
    SELECT account_id, device_id,
           CASE WHEN substr(app, strpos(app, '-') + 1) IN {MOBILE_SQL_LIST} THEN 'Mobile'
                WHEN substr(app, strpos(app, '-') + 1) IN {BASE_OTT_SQL_LIST}
                  OR substr(app, strpos(app, '-') + 1) IN ('vizio', 'enseo', 'echoshow') THEN 'OTT' END AS device_class
    FROM devices WHERE filter_tag = 0 AND signup_country = 'US' AND device_id <> account_id
  ) WHERE device_class IS NOT NULL
),
active AS (SELECT d.account_id, d.device_id, d.device_class, h.hits FROM login_devs d JOIN login_hits h USING (device_id)),
dual AS (
  SELECT * FROM active
  WHERE account_id IN (SELECT account_id FROM active GROUP BY 1 HAVING count(DISTINCT device_class) = 2)
),
win AS (
  SELECT account_id, device_class, min(device_id) AS device_id FROM dual d
  WHERE hits = (SELECT max(hits) FROM dual d2 WHERE d2.account_id = d.account_id AND d2.device_class = d.device_class)
  GROUP BY 1, 2
),
prim AS (
  SELECT DISTINCT w.account_id, w.device_class, w.device_id, g.ip
  FROM win w JOIN graph g ON g.device_id = w.device_id WHERE g.platform <> 'Web'
),
login AS (
  SELECT m.ip, m.device_id || o.device_id AS pairing_id, m.device_id AS mobile_device_id, o.device_id AS ott_device_id,
         max(CASE WHEN m.account_id = o.account_id THEN 1 ELSE 0 END)::INTEGER AS label
  FROM prim m JOIN prim o ON m.ip = o.ip
  WHERE m.device_class = 'Mobile' AND o.device_class = 'OTT'
  GROUP BY m.ip, m.device_id, o.device_id
)"""

ACTIVE_ACCOUNT_DEVICES_SQL = "WITH" + LOGIN_CTE + "\nSELECT * FROM active"
DUAL_PLATFORM_ACCOUNTS_SQL = "WITH" + LOGIN_CTE + "\nSELECT * FROM dual"
PRIMARY_DEVICE_IPS_SQL = "WITH" + LOGIN_CTE + "\nSELECT * FROM prim"
LOGIN_LABELS_SQL = "WITH" + LOGIN_CTE + "\nSELECT * FROM login"
