"""Writers: stored tables, layouts and text exports.

Stored tables are Parquet folders.  A table's distribution key is expressed by hash-repartitioning on it and
its sort key by sorting within partitions, which gives readers co-located, range-skippable files without
depending on a metastore.  Output locations come from the caller or from the session's shared checkpoint
folder (``spark.checkpoint.dir``); nothing here picks a machine-local folder on its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    That is ``spark.checkpoint.dir`` or else the session's checkpoint folder.  Without either, a local session uses a folder
    under its warehouse, and a cluster session fails, since executors could not see each other's files.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/hearthlink/{job}/{uuid.uuid4().hex}"


def write_table(
    df: DataFrame,
    path: str,
    *,
    mode: str = "overwrite",
    distribute_by: tuple[str, ...] = (),
    sort_by: tuple[str, ...] = (),
    partition_by: tuple[str, ...] = (),
    num_partitions: int | None = None,
    replace_partitions: bool = False,
    range_by: tuple[str, ...] = (),
) -> None:
    """Store ``df`` as Parquet at ``path``.

    ``mode='overwrite'`` replaces a previous version, so a rerun after a stop yields the same table;
    ``mode='errorifexists'`` refuses to replace one.  With ``replace_partitions`` an overwrite replaces
    only the ``partition_by`` values present in ``df``, so re-loading the same files replaces rather than
    duplicates their partitions.  ``range_by`` range-partitions the rows first (e.g. by event time), so each
    task writes a contiguous slice and a date folder gets a few large files rather than one per task; a
    heavy date still splits across tasks.
    """
    out = df
    if range_by:
        out = out.repartitionByRange(*range_by)
    if distribute_by:
        out = out.repartition(num_partitions, *distribute_by) if num_partitions else out.repartition(*distribute_by)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    writer = out.write.mode(mode)
    if replace_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish_table(df: DataFrame, name: str, by: tuple[str, ...], buckets: int = 200) -> DataFrame:
    """Save ``df`` as the catalog table ``name``, in ``buckets`` by a hash of ``by`` and sorted by it; returns the table.

    The catalog keeps the layout, so tables with the same keys and number of buckets join without a shuffle.  An existing table
    is never replaced.
    """
    df.repartition(buckets, *by).write.mode("errorifexists").bucketBy(buckets, *by).sortBy(*by).saveAsTable(name)
    return df.sparkSession.table(name)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_id_list(df: DataFrame, column: str, path: str, *, mode: str = "overwrite") -> None:
    """Write one column as a single plain-text file, one value per line, for upload tools.

    Upstream work stays parallel; only the final write is a single streaming task, which an upload format
    of one file requires.
    """
    df.select(column).repartition(1).write.mode(mode).text(path)


def save_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text document (e.g. a JSON manifest) through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def load_text(spark: SparkSession, path: str) -> str | None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none if there is no such folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath) or not fs.getFileStatus(hpath).isDirectory():
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]
