"""Readers for the raw inputs.

Each input is one Parquet dataset at ``<base>/<name>.parquet`` (a file or a folder of part files).  Reading
checks that every declared column is present and casts to the declared type, so that a renamed or missing
column fails at entry instead of silently turning into NULLs further down the plan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthlink.sources.schemas import REQUIRED, SCHEMAS


class MissingColumnsError(ValueError):
    """An input lacks columns that the jobs need."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    have = set(df.columns)
    missing = [c for c in columns if c not in have]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns {missing}; has {sorted(have)}")


def conform(df: DataFrame, schema: T.StructType, what: str = "input") -> DataFrame:
    """Select the declared columns in declared order and types; fail on missing ones."""
    require_columns(df, schema.fieldNames(), what)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw input with its declared schema."""
    schema = SCHEMAS[name]
    raw = spark.read.parquet(table_path(base, name))
    require_columns(raw, REQUIRED[name], name)
    return conform(raw, schema, name)


@dataclass
class Inputs:
    """Lazily read raw inputs under one base location."""

    spark: SparkSession
    base: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            df = read_table(self.spark, self.base, name)
            object.__setattr__(self, name, df)
            return df
        raise AttributeError(name)

    def until(self, at: dt.datetime) -> Inputs:
        """The same inputs as they stood at ``at``: hits and sessions from then on are left out."""
        known = Inputs(self.spark, self.base)
        for name, time in (("impressions", "ts"), ("sessions", "start_ts")):
            rows = getattr(self, name)
            object.__setattr__(known, name, rows.filter(F.col(time) < F.lit(at).cast("timestamp_ntz")))
        return known


def inputs(spark: SparkSession, base: str) -> Inputs:
    return Inputs(spark, base)
