"""Bronze, quarantine and silver streams with the Parquet file sink."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions import epoch_bucket
from fleetlens.operators.ingest import bronze_rows, rejected_messages
from fleetlens.operators.windows import silver_rows, threshold_silver_rows
from fleetlens.schemas import BRONZE, REJECTS, SILVER
from fleetlens.sources.layers import check_table_files, enforce_schema
from fleetlens.sources.dimension import dimension_scan
from fleetlens.sources.envelope import envelope_source
from fleetlens.sources.tables import table_stream_source
from fleetlens.sources.workspace import data_files

SERVICE_TRIGGER = {"processingTime": "30 seconds"}
BACKFILL_TRIGGER = {"availableNow": True}


def append_sink(stream: DataFrame, target: str, checkpoint: str, trigger: dict,
                name: str | None = None) -> StreamingQuery:
    """Append each micro-batch to a Parquet table exactly once.

    ``target`` is a folder path, or a catalog table name (``db.table``).
    """
    w = (stream.writeStream.outputMode("append").format("parquet")
               .option("checkpointLocation", checkpoint).trigger(**trigger))
    if name:
        w = w.queryName(name)
    if "/" not in target and ":" not in target:
        return w.toTable(target)
    return w.start(target)


def _messages(spark: SparkSession, source: str, source_format: str, options: dict[str, str]) -> DataFrame:
    """File splits, or a broker's ``minPartitions``, set how many tasks parse."""
    return envelope_source(spark, source_format, source, options)


def start_bronze(spark: SparkSession, source: str, target: str, checkpoint: str,
                 trigger: dict = SERVICE_TRIGGER, name: str | None = "bronze",
                 source_format: str = "parquet", **source_options: str) -> StreamingQuery:
    """Broker messages to the bronze table.

    ``source`` is a folder (or file) of envelope files, or with
    ``source_format='kafka'`` ignored in favour of the broker options.
    """
    envelope = _messages(spark, source, source_format, source_options)
    rows, _ = enforce_schema(bronze_rows(envelope), BRONZE)
    return append_sink(rows, target, checkpoint, trigger, name)


def start_rejects(spark: SparkSession, source: str, target: str, checkpoint: str,
                  trigger: dict = SERVICE_TRIGGER, name: str | None = "bronze_rejects",
                  source_format: str = "parquet", **source_options: str) -> StreamingQuery:
    """The messages bronze drops, with the reason, to a quarantine table beside bronze."""
    envelope = _messages(spark, source, source_format, source_options)
    rows, _ = enforce_schema(rejected_messages(envelope), REJECTS)
    return append_sink(rows, target, checkpoint, trigger, name)


# What makes two bronze rows one reading; the broker's own columns differ between deliveries.
READING = ("vehicle_id", "event_time", "lat", "lon", "speed_kmh", "fuel_pct", "engine_temp_c", "odometer_km",
           "alert_type", "route_id")
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def start_unique_readings(spark: SparkSession, bronze: str, target: str, checkpoint: str,
                          trigger: dict = SERVICE_TRIGGER, name: str | None = "unique_readings") -> StreamingQuery:
    """Bronze to a table that holds each reading once, however late a copy comes.

    Since a copy may come at any time, the state keeps every reading; it is
    held in RocksDB, on the executors' disks rather than in their memory.
    """
    rows = table_stream_source(spark, bronze, BRONZE).dropDuplicates(list(READING))
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return append_sink(rows, target, checkpoint, trigger, name)
    finally:
        spark.conf.set(_STATE_STORE, before)


# Bronze bytes whose events one task puts into sliding windows.
SLIDING_TASK_BYTES = 8 * 1024 * 1024


def dealt_for_sliding(events: DataFrame, bronze: str, task_bytes: int = SLIDING_TASK_BYTES) -> DataFrame:
    """Deal a large backlog's events out over tasks of bounded size, ten minutes of a vehicle together.

    Every event lies in several sliding windows, and a task sorts one row for
    each of them before it combines them, so a whole file would take several
    times the memory that it takes for windows that don't overlap.
    """
    spark = events.sparkSession
    if "/" not in bronze and ":" not in bronze:
        return events
    tasks = math.ceil(sum(n for _, n in data_files(spark, bronze)) / task_bytes)
    if tasks < 2:
        return events
    return events.repartition(max(tasks, spark.sparkContext.defaultParallelism),
                              "vehicle_id", epoch_bucket(F.col("event_time"), 600))


def start_silver(spark: SparkSession, bronze: str, dim: DataFrame, target: str, checkpoint: str,
                 trigger: dict = SERVICE_TRIGGER, size: str = "1 minute", slide: str | None = None,
                 delay: str = "1 minute", bounds: DataFrame | None = None,
                 name: str | None = "silver", **source_options: str) -> StreamingQuery:
    """Bronze to closed event-time windows, enriched with the dimension.

    Windows are emitted once, when the watermark (greatest event time seen
    minus ``delay``) passes their end.  With ``bounds`` the labels come
    from the threshold rules instead of the devices.  The dimension is read
    once and cached; its size check decides the broadcast.
    """
    from fleetlens.operators.joins import fits_broadcast

    if "/" in bronze or ":" in bronze:
        check_table_files(spark, bronze, BRONZE)
    events = table_stream_source(spark, bronze, BRONZE, **source_options)
    if slide:
        events = dealt_for_sliding(events, bronze)
    events = events.withWatermark("event_time", delay)
    dim_cached = dimension_scan(dim)
    if bounds is None:
        rows = silver_rows(events, dim_cached, size, slide, broadcast_ok=fits_broadcast(dim_cached))
    else:
        bounds_cached = bounds.cache()
        rows = threshold_silver_rows(events, dim_cached, bounds_cached, size, slide,
                                     dim_ok=fits_broadcast(dim_cached), bounds_ok=fits_broadcast(bounds_cached))
    rows, _ = enforce_schema(rows, SILVER)
    return append_sink(rows, target, checkpoint, trigger, name)
