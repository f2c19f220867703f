"""Declared schemas of the raw inputs.  Readers check required columns against these at entry."""

from __future__ import annotations

from pyspark.sql import types as T

S, TS, I, L, B, D = T.StringType(), T.TimestampNTZType(), T.IntegerType(), T.LongType(), T.BooleanType(), T.DoubleType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


IMPRESSIONS = _schema(
    ("device_id", S), ("ts", TS), ("client_ip", S), ("client_ipv6", S),
    ("platform_code", S), ("country", S), ("zip", S),
)
DEVICES = _schema(
    ("device_id", S), ("account_id", S), ("app", S), ("filter_tag", I),
    ("signup_country", S), ("first_view_ts", TS),
)
SESSIONS = _schema(
    ("device_id", S), ("app", S), ("start_ts", TS), ("play_start_ts", TS), ("play_end_ts", TS),
    ("view_time", L), ("autoplay_time", L), ("manual_time", L),
    ("video_type", S), ("video_id", L), ("series_id", L),
)
MESSAGING_IDS = _schema(("messaging_id", S), ("device_id", S), ("account_id", S))
SURVEY_RESPONSES = _schema(
    ("messaging_id", S), ("account_id", S), ("campaign", S), ("has_impression", B), ("button_id", I),
)
APP_CATALOG = _schema(("app", S), ("platform", S))
CONTENT = _schema(("video_id", L), ("title", S), ("video_type", S), ("series_id", L))
MONTHLY_LTV = _schema(("month", TS), ("ltv", D))

SCHEMAS: dict[str, T.StructType] = {
    "impressions": IMPRESSIONS,
    "devices": DEVICES,
    "sessions": SESSIONS,
    "messaging_ids": MESSAGING_IDS,
    "survey_responses": SURVEY_RESPONSES,
    "app_catalog": APP_CATALOG,
    "content": CONTENT,
    "monthly_ltv": MONTHLY_LTV,
}

# Columns without which a table is unusable, per table; the rest of a schema is optional metadata.
REQUIRED: dict[str, tuple[str, ...]] = {name: tuple(schema.fieldNames()) for name, schema in SCHEMAS.items()}
