"""A running account of the broker's deliveries, kept without reading earlier ones again.

The stream's checkpoint knows which files are new; the offsets of all earlier
ones are stored as ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators.offsets import PARTITION, RANGES, delivery_account, judged_offsets, merged_ranges
from fleetlens.schemas import ENVELOPE
from fleetlens.sources.snapshots import read_snapshot, write_snapshot
from fleetlens.sources.tables import stream_path
from fleetlens.sources.workspace import exists
from fleetlens.streaming.stages import SERVICE_TRIGGER

_ENTRY = ("topic string, partition int, delivery_start timestamp, messages bigint, new_offsets bigint, missing bigint, "
          "batch_id bigint")


def start_offset_ledger(spark: SparkSession, messages: str, root: str, trigger: dict = SERVICE_TRIGGER,
                        **source_options: str) -> StreamingQuery:
    """Account for the messages that arrive in a folder, by hours of broker time; everything is kept below ``root``."""
    root = root.rstrip("/")

    def account(batch: DataFrame, batch_id: int) -> None:
        judged = judged_offsets(batch, read_snapshot(spark, f"{root}/ranges", RANGES, before=batch_id)).persist()
        try:
            delivery_account(batch, judged).write.mode("overwrite").parquet(f"{root}/entries/batch_id={batch_id}")
            write_snapshot(merged_ranges(judged), f"{root}/ranges", batch_id)
        finally:
            judged.unpersist()

    stream = stream_path(spark, messages, ENVELOPE, **source_options).select(*PARTITION, "offset", "timestamp")
    return (stream.writeStream.foreachBatch(account).trigger(**trigger).queryName("offset_ledger")
            .option("checkpointLocation", f"{root}/_checkpoint").start())


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """One row per partition and delivery; a delivery that came in several batches is added up."""
    path = f"{root.rstrip('/')}/entries"
    entries = spark.read.schema(_ENTRY).parquet(path) if exists(spark, path) else spark.createDataFrame([], _ENTRY)
    return entries.groupBy(*PARTITION, "delivery_start").agg(
        F.sum("messages").alias("messages"), F.sum("new_offsets").alias("new_offsets"),
        F.max_by("missing", "batch_id").alias("missing"))
