"""Incremental jobs: activity and viewing totals kept current while logs stream in, and daily graph merges.

Streams use Structured Streaming with a checkpoint (source offsets) and ``foreachBatch``: each micro-batch
is reduced to a partial aggregate and folded into a ``MergedTable`` under the micro-batch id.  If a run
stops after the fold but before Spark records the batch as done, the restarted stream replays the batch
with the same id and the fold is skipped, so rows are neither lost nor counted twice.  Nothing is dropped
for lateness: totals are sums and maxima, indifferent to arrival order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.functions.expressions import ts_lit
from hearthlink.operators import graph as g
from hearthlink.sources.schemas import IMPRESSIONS, SESSIONS
from hearthlink.sources.sinks import list_folder, read_stored, write_table
from hearthlink.sources.tables import read_table, table_path
from hearthlink.streaming.merge import MergedTable

ACTIVITY_KEYS = ("device_id", "ip")
ACTIVITY_COMBINE = {"hits": "sum", "last_ts": "max"}


def stream_files(spark: SparkSession, folder: str, name: str, schema, files_per_batch: int = 1000) -> DataFrame:
    """Stream the Parquet files of one input: ``<name>.parquet``, or the part files inside a folder of that name."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if list_folder(spark, table_path(folder, name)):
        return stream.parquet(table_path(folder, name))
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _run(stream: DataFrame, checkpoint: str, process) -> None:
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_device_ip_activity(spark: SparkSession, base: str, store: str) -> MergedTable:
    """Consume all available hit files and keep (device, ip) hit counts and latest hit in ``store``.

    Sign-ons are read as a static table.  A restart resumes from the checkpoint under ``store``.
    """
    devices = read_table(spark, base, "devices")
    table = MergedTable(spark, store + "/table", ACTIVITY_KEYS, ACTIVITY_COMBINE, distribute_by=("device_id",))

    def process(batch: DataFrame, batch_id: int) -> None:
        if table.committed(batch_id):
            return
        table.merge(batch_id, g.device_ip_activity(batch, devices).select("device_id", "ip", "hits", "last_ts"))

    _run(stream_files(spark, base, "impressions", IMPRESSIONS), store + "/_checkpoint", process)
    return table


def stream_tv_arrivals(spark: SparkSession, base: str, store: str, max_devices: int = 5) -> DataFrame:
    """Consume all available hit files and store the homes where a TV followed the phones, as ``<store>/arrivals``.

    Kept per (address, device) are the earliest phone hit and the earliest TV hit.  Minima don't depend on arrival order, so
    a late hit can change a home's row, or remove it when the TV proves older or the address crowded.
    """
    devices = read_table(spark, base, "devices")
    table = MergedTable(spark, store + "/table", ("ip", "device_id"), {"first_mobile_ts": "min", "first_ott_ts": "min"},
                        distribute_by=("ip",))

    def process(batch: DataFrame, batch_id: int) -> None:
        if not table.committed(batch_id):
            table.merge(batch_id, g.first_class_hits(batch, devices))

    _run(stream_files(spark, base, "impressions", IMPRESSIONS), store + "/_checkpoint", process)
    firsts = table.current()
    if firsts is None:
        firsts = g.first_class_hits(read_table(spark, base, "impressions"), devices).limit(0)
    write_table(g.tv_arrivals(firsts, max_devices), store + "/arrivals")
    return read_stored(spark, store + "/arrivals")


def stream_ott_view_time(spark: SparkSession, base: str, store: str, since: dt.datetime) -> MergedTable:
    """Consume all available session files and keep each device's positive manual viewing since ``since``."""
    table = MergedTable(spark, store + "/table", ("device_id",), {"manual_time": "sum"})

    def process(batch: DataFrame, batch_id: int) -> None:
        if table.committed(batch_id):
            return
        delta = (
            batch.filter((F.col("start_ts") >= ts_lit(since)) & (F.col("manual_time") > 0))
            .groupBy("device_id").agg(F.sum("manual_time").alias("manual_time"))
        )
        table.merge(batch_id, delta)

    _run(stream_files(spark, base, "sessions", SESSIONS), store + "/_checkpoint", process)
    return table


# Daily merge ------------------------------------------------------------------------------------------------

def merge_days(impressions: DataFrame, devices: DataFrame, path: str) -> None:
    """Store the activity of every calendar day in ``impressions``, one partition a day.

    A day's partition is replaced as a whole, so days can come in any order and a day applied again changes nothing.
    The partitions also record which days are merged.  ``impressions`` has to hold all hits of its days.
    """
    daily = g.device_ip_activity(impressions.withColumn("day", F.to_date("ts")), devices, by=("day",))
    write_table(daily.select("day", "device_id", "ip", "hits", "last_ts"), path, partition_by=("day",),
                range_by=("day", "device_id"), replace_partitions=True)


def merge_arrived(log: DataFrame, arrived: DataFrame, devices: DataFrame, path: str) -> None:
    """Merge newly arrived hits, late ones among them, into the stored activity.

    Every day that they touch is read whole from ``log``, which holds them too, so a late hit adds to its day's earlier ones.
    """
    days = arrived.select(F.to_date("ts").alias("_day")).distinct()  # no more rows than the calendar has days
    merge_days(log.join(F.broadcast(days), F.to_date("ts") == F.col("_day"), "left_semi"), devices, path)


def merged_activity(spark: SparkSession, path: str) -> DataFrame:
    """Hits and latest hit per (device, ip) over all merged days."""
    return read_stored(spark, path).groupBy(*ACTIVITY_KEYS).agg(F.sum("hits").alias("hits"), F.max("last_ts").alias("last_ts"))


def rebuild_pruned_graph(spark: SparkSession, activity: DataFrame, out: str, max_devices: int = 5,
                         max_rank: int = 10) -> DataFrame:
    """Prune the merged activity (ranks and crowding cap on the unpruned edges) and store the edges."""
    write_table(g.prune_edges(activity, max_devices, max_rank), out, distribute_by=("device_id",))
    return read_stored(spark, out)
