"""Alarms for vehicles that stop reporting: raised while the vehicle is silent, ended when it is heard again.

Alarms and returns are appended, in folders numbered by micro-batch; what has
been raised is part of the state, so no alarm is raised twice, after a restart or replay either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators.silences import HEARD, LIMIT_MINUTES, silences
from fleetlens.schemas import BRONZE
from fleetlens.sources.snapshots import read_snapshot, write_snapshot
from fleetlens.sources.tables import table_stream_source
from fleetlens.sources.workspace import exists
from fleetlens.streaming.stages import SERVICE_TRIGGER

_RAISED = "vehicle_id string, silent_since timestamp, alarm_at timestamp"
_ENDED = "vehicle_id string, silent_since timestamp, heard_again_at timestamp"


def start_silence_alarms(spark: SparkSession, bronze: str, root: str, limit_minutes: int = LIMIT_MINUTES,
                         trigger: dict = SERVICE_TRIGGER, **source_options: str) -> StreamingQuery:
    """Watch a bronze table for vehicles that stay silent longer than the limit; everything is kept below ``root``."""
    root = root.rstrip("/")

    def judge(batch: DataFrame, batch_id: int) -> None:
        found = silences(batch, read_snapshot(spark, f"{root}/heard", HEARD, before=batch_id), limit_minutes).persist()
        try:
            for name, rows in (("raised", found.where("silent AND NOT alarmed").select("vehicle_id", "silent_since", "alarm_at")),
                               ("ended", found.where("silent AND NOT last").select("vehicle_id", "silent_since", "heard_again_at"))):
                rows.write.mode("overwrite").parquet(f"{root}/{name}/batch_id={batch_id}")
            write_snapshot(found.where("last").selectExpr("vehicle_id", "silent_since AS last_heard", "silent AS alarmed"),
                           f"{root}/heard", batch_id)
        finally:
            found.unpersist()

    stream = table_stream_source(spark, bronze, BRONZE, **source_options).select("vehicle_id", "kafka_enqueue_time")
    return (stream.writeStream.foreachBatch(judge).trigger(**trigger).queryName("silence_alarms")
            .option("checkpointLocation", f"{root}/_checkpoint").start())


def read_alarms(spark: SparkSession, root: str) -> DataFrame:
    """One row per silence; ``heard_again_at`` is null while it lasts."""
    def stored(name: str, schema: str) -> DataFrame:
        path = f"{root.rstrip('/')}/{name}"
        rows = spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)
        return rows.drop("batch_id")

    return stored("raised", _RAISED).join(stored("ended", _ENDED), ["vehicle_id", "silent_since"], "left")
