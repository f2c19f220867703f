"""Data-quality reports and ingest checks over the raw logs.

Each report is one pass of conditional counts (a single aggregate the optimizer runs as partial plus final
aggregation) plus, for repeated rows, one grouping on the full row.  Results are unpivoted to one row per
check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlink.config import KNOWN_CODES
from hearthlink.functions.expressions import address_present, device_present, resolved_ip


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _repeated(df: DataFrame) -> DataFrame:
    """One row ('repeated', n): rows beyond the first of each group of identical rows.

    Grouping treats NULLs as equal, so rows that differ only in where they are NULL stay distinct.
    """
    return (
        df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("rows"))
        .select(F.lit("repeated").alias("check"), "rows")
    )


def _unpivot(counts: DataFrame, names: list[str]) -> DataFrame:
    return counts.unpivot([], names, "check", "rows").select("check", F.col("rows").cast("bigint").alias("rows"))


def impressions_quality_report(impressions: DataFrame, known_codes: tuple[str, ...] = KNOWN_CODES) -> DataFrame:
    v4, v6 = F.col("client_ip"), F.col("client_ipv6")
    not_dotted = ~F.coalesce(v4.contains("."), F.lit(False))
    long_v6 = F.coalesce(F.length(v6) > 20, F.lit(False))
    counts = impressions.agg(
        F.count(F.lit(1)).alias("all"),
        _count_if(~device_present()).alias("missing_device"),
        _count_if(~address_present()).alias("blank_address"),
        _count_if(resolved_ip().isNull()).alias("unresolved"),
        _count_if(not_dotted & long_v6).alias("ipv6_resolved"),
        _count_if(F.col("platform_code").isNull() | ~F.col("platform_code").isin(*known_codes)).alias("unknown_code"),
        _count_if(F.col("ts") < F.lit("2000-01-01 00:00:00").cast("timestamp_ntz")).alias("before_2000"),
    )
    names = ["all", "missing_device", "blank_address", "unresolved", "ipv6_resolved", "unknown_code", "before_2000"]
    return _unpivot(counts, names).unionByName(_repeated(impressions))


def sessions_quality_report(sessions: DataFrame, content: DataFrame) -> DataFrame:
    known = content.select(F.col("video_id").alias("_vid"), F.lit(True).alias("_known")).distinct()
    tagged = sessions.join(known, sessions["video_id"] == known["_vid"], "left")
    counts = tagged.agg(
        F.count(F.lit(1)).alias("all"),
        _count_if(F.col("play_start_ts").isNull() | F.col("play_end_ts").isNull()).alias("missing_play_times"),
        _count_if(F.col("play_end_ts") < F.col("play_start_ts")).alias("end_before_start"),
        _count_if(F.col("view_time") <= 0).alias("zero_view"),
        _count_if(F.col("manual_time").isNull()).alias("manual_missing"),
        _count_if(F.col("view_time") != F.col("autoplay_time") + F.col("manual_time")).alias("times_disagree"),
        _count_if(F.col("_known").isNull()).alias("unknown_video"),
    )
    names = ["all", "missing_play_times", "end_before_start", "zero_view", "manual_missing", "times_disagree",
             "unknown_video"]
    return _unpivot(counts, names).unionByName(_repeated(sessions))


def survey_response_summary(responses: DataFrame) -> DataFrame:
    """Shown answers per campaign (exact spelling): matches, mismatches, dismissals, conflicting people."""
    per_person = (
        responses.filter(F.col("has_impression"))
        .groupBy("campaign", "messaging_id")
        .agg(_count_if(F.col("button_id") == 0).alias("m0"), _count_if(F.col("button_id") == 1).alias("m1"),
             _count_if(F.col("button_id").isNull()).alias("mn"))
    )
    return per_person.groupBy("campaign").agg(
        F.sum("m0").cast("bigint").alias("match"),
        F.sum("m1").cast("bigint").alias("mismatch"),
        F.sum("mn").cast("bigint").alias("dismissed"),
        _count_if((F.col("m0") > 0) & (F.col("m1") > 0)).cast("bigint").alias("conflicting"),
    )


def approx_ip_device_counts(impressions: DataFrame) -> DataFrame:
    """Distinct devices per resolved address, for crowding checks.

    Counted exactly: most addresses have a handful of devices, for which a sketch of fixed size costs more to shuffle
    than the ids themselves.
    """
    return (
        impressions.filter(address_present() & device_present())
        .select(resolved_ip().alias("ip"), "device_id")
        .filter(F.col("ip").isNotNull())
        .groupBy("ip").agg(F.count_distinct("device_id").alias("est_devices"))
    )


def split_usable_hits(impressions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined): hits without a usable device id are set aside with reason 'missing_device'.

    Nothing else is altered; every other kind of dirt is handled differently by each job.
    """
    ok = device_present()
    kept = impressions.filter(ok)
    quarantined = impressions.filter(~ok).withColumn("reason", F.lit("missing_device"))
    return kept, quarantined
