"""Every job with an exact definition is compared with its plain-SQL statement, run by DuckDB on the same files.

The smallest scale runs by default; the file with odd rows (nulls, repeated rows, repeated keys) runs for
the jobs that read only the raw logs.
"""

import importlib

import pytest

from compare import assert_same, data_dir, duck

MODULES = ("graph", "candidates", "labels", "features", "migration", "audience", "quality", "incremental", "model")
# Jobs whose logic is one pass over raw logs; cheap enough to run on the odd-rows copy as well.
RAW_LOG_JOBS = {"resolved_ips", "platform_classes", "eligible_devices", "repeated_sign_ons", "device_ip_activity",
                "device_ip_ranks", "household_ips", "pruned_edges", "crowded_ips", "devices_over_ten_ips",
                "edge_spans", "ip_arrival_order", "household_graph_stats", "impressions_quality_report", "sessions_quality_report",
                "survey_response_summary", "active_account_devices", "ip_platform_mix", "new_mobile_viewers",
                "retention_flag", "returning_ott_devices", "last_touch_pairs", "monthly_migration",
                "streaming_ott_view_time", "engaged_devices", "primary_address_moves"}


def _cases():
    for name in MODULES:
        mod = importlib.import_module(f"hearthlink.plans.{name}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_") and hasattr(mod, attr[:-4].lower()):
                yield name, attr[:-4].lower()


CASES = list(_cases())


@pytest.fixture(scope="module")
def cons():
    return {}


def _con(cons, scale):
    if scale not in cons:
        cons[scale] = duck(data_dir(scale))
    return cons[scale]


@pytest.mark.parametrize("module,job", CASES, ids=[j for _, j in CASES])
def test_matches_reference_sql(spark, cons, module, job):
    mod = importlib.import_module(f"hearthlink.plans.{module}")
    base = data_dir("sf0.001")
    df = getattr(mod, job)(spark, base)
    assert_same(df, _con(cons, "sf0.001"), getattr(mod, job.upper() + "_SQL"))


@pytest.mark.parametrize("module,job", [c for c in CASES if c[1] in RAW_LOG_JOBS], ids=lambda c: str(c))
def test_matches_reference_sql_on_odd_rows(spark, cons, module, job):
    mod = importlib.import_module(f"hearthlink.plans.{module}")
    df = getattr(mod, job)(spark, data_dir("odd"))
    assert_same(df, _con(cons, "odd"), getattr(mod, job.upper() + "_SQL"))
