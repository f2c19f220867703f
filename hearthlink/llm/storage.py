"""Intermediate tables of one job run, kept in the session's shared folder.

Writing a table cuts the lineage and lets several consumers read it; an executor lost later costs only the
stage that was running.
"""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

from hearthlink.sources.sinks import new_run_folder


_shared: set[str] = set()  # applications whose workers have the package


def share_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, which need not have it installed."""
    context = spark.sparkContext
    if context.applicationId not in _shared:
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        folder = tempfile.mkdtemp()  # workers fetch the archive from here as long as the application runs
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
        context.addPyFile(shutil.make_archive(f"{folder}/{os.path.basename(package)}", "zip", os.path.dirname(package),
                                              os.path.basename(package)))
        _shared.add(context.applicationId)


class Store:
    def __init__(self, spark: SparkSession, job: str):
        share_package(spark)
        self.spark = spark
        self.folder = new_run_folder(spark, job)
        self._tables = 0

    def path(self, name: str) -> str:
        self._tables += 1
        return f"{self.folder}/{self._tables:03d}_{name}"

    def __call__(self, df: DataFrame, name: str, **options: str) -> DataFrame:
        path = self.path(name)
        df.write.options(**options).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
