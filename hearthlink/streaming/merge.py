"""A stored aggregate table that is kept current by appending partial aggregates.

Counts and maxima are associative, so a batch's partial aggregate can be combined with the others whenever the table
is read.  A merge writes only its own part and then a small commit file that lists all parts.  A merge that stops
half-way is invisible and simply re-run.  It carries a batch id (such as a stream's micro-batch id), and an id that is
already committed is skipped, so replaying a batch after a failure never counts it twice.

The cost of a merge follows its batch.  Every ``compact_after`` parts are folded into one, which keeps reads cheap.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.sources.sinks import list_folder, load_text, save_text, write_table

COMBINERS = {"sum": F.sum, "max": F.max, "min": F.min}


class MergedTable:
    def __init__(self, spark: SparkSession, root: str, keys: tuple[str, ...], combine: dict[str, str],
                 distribute_by: tuple[str, ...] | None = None, compact_after: int = 20):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.combine = combine
        self.distribute_by = distribute_by or keys
        self.compact_after = compact_after

    def _head(self) -> dict:
        """The newest complete commit.  Each has a file of its own, so one cut short leaves the last one valid."""
        for name in sorted(list_folder(self.spark, self.root + "/commits"), reverse=True):
            try:
                return json.loads(load_text(self.spark, f"{self.root}/commits/{name}") or "")
            except json.JSONDecodeError:
                continue
        return {"version": 0, "parts": [], "batches": []}

    def committed(self, batch_id: str) -> bool:
        return str(batch_id) in self._head()["batches"]

    def fold(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[COMBINERS[how](c).alias(c) for c, how in self.combine.items()])

    def current(self) -> DataFrame | None:
        parts = self._head()["parts"]
        return self.fold(self.spark.read.parquet(*parts)) if parts else None

    def merge(self, batch_id: str, delta: DataFrame) -> bool:
        """Add ``delta`` under ``batch_id``; returns False when that batch was already committed."""
        head = self._head()
        if str(batch_id) in head["batches"]:
            return False
        parts = [*head["parts"], self._write(delta)]
        if len(parts) > self.compact_after:
            parts = [self._write(self.fold(self.spark.read.parquet(*parts)))]
        version = head["version"] + 1
        save_text(self.spark, f"{self.root}/commits/{version:010d}-{uuid.uuid4().hex}.json",
                  json.dumps({"version": version, "parts": parts, "batches": [*head["batches"], str(batch_id)]}))
        return True

    def _write(self, df: DataFrame) -> str:
        path = f"{self.root}/parts/{uuid.uuid4().hex}"
        write_table(df, path, distribute_by=self.distribute_by)
        return path
