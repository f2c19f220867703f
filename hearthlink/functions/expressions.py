"""Column expressions shared by the operators.  All are built-in Spark expressions (codegen, no UDFs)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlink.config import Taxonomy


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: dt.datetime) -> Column:
    """A zone-free timestamp literal, comparable with ``TIMESTAMP_NTZ`` columns without conversion."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def resolved_ip(client_ip: str = "client_ip", client_ipv6: str = "client_ipv6") -> Column:
    """``client_ip`` if it is dotted, else ``client_ipv6`` when longer than 20 characters, else NULL.

    Shorter IPv6 strings are truncated values and are discarded.  Addresses are never parsed, trimmed or
    normalised.
    """
    v4, v6 = F.col(client_ip), F.col(client_ipv6)
    return F.when(v4.contains("."), v4).when(F.length(v6) > 20, v6)


def address_present(client_ip: str = "client_ip", client_ipv6: str = "client_ipv6") -> Column:
    """The blank-address guard: the first non-NULL address is neither missing, '' nor ' '."""
    first = F.coalesce(F.col(client_ip), F.col(client_ipv6))
    return first.isNotNull() & ~first.isin("", " ")


def device_present(device_id: str = "device_id") -> Column:
    """A usable device id: not NULL, '' or '0' (the id is text, so '0' is compared as text)."""
    d = F.col(device_id)
    return d.isNotNull() & ~d.isin("", "0")


def app_code(app: str | Column = "app") -> Column:
    """Text after the first '-' of an app name ('app-android-samsung' -> 'android-samsung')."""
    a = col(app)
    return F.substr(a, F.instr(a, "-") + 1)


def classify(code: str | Column, taxonomy: Taxonomy) -> Column:
    """'Mobile' or 'OTT' by exact, case-sensitive code membership; otherwise ``taxonomy.default``."""
    c = col(code)
    return (
        F.when(c.isin(*taxonomy.mobile), F.lit("Mobile"))
        .when(c.isin(*taxonomy.ott), F.lit("OTT"))
        .otherwise(F.lit(taxonomy.default).cast("string"))
    )


_EPOCH = dt.datetime(1970, 1, 1)


def epoch_seconds(c: str | Column) -> Column:
    """Whole seconds since 1970 of a zone-free timestamp (truncated), for boundary-counting differences."""
    return F.timestamp_diff("SECOND", ts_lit(_EPOCH), col(c))


def month_start(c: str | Column) -> Column:
    """First day (00:00) of the timestamp's month, as a zone-free timestamp."""
    return F.make_timestamp_ntz(F.year(col(c)), F.month(col(c)), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, or 0.0 when the denominator is 0 or NULL."""
    n, d = col(num), col(den)
    return F.when(d.isNotNull() & (d != 0), n.cast("double") / d.cast("double")).otherwise(F.lit(0.0))


def cohort_of(key: str | Column, seed: str) -> Column:
    """Reproducible 50/50 draw: first 8 hex digits of md5('<seed>:<key>') as an integer, modulo 2."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col(key)))
    return (F.conv(F.substr(digest, F.lit(1), F.lit(8)), 16, 10).cast("bigint") % 2).cast("int")


def broadcast_if_small(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Broadcast-hint a dimension only after checking its size; larger inputs join by shuffle."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
