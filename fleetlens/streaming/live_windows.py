"""Silver windows that are visible while they are open.

Each micro-batch adds its events to the windows that they belong to and puts
the new version of those windows in the place of the old one.  The table is laid
out by hour, and only hours with a changed window are written.  A window keeps
the version from before its last batch, so a batch that is replayed after a
crash starts from there and counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from fleetlens.functions import epoch_bucket
from fleetlens.operators.joins import join_small
from fleetlens.operators.late import MARKS, last_marks, with_late_mark
from fleetlens.operators.live import STATS, WINDOW, combined, silver_view, window_stats
from fleetlens.schemas import BRONZE, SILVER
from fleetlens.sources.snapshots import read_snapshot, write_snapshot
from fleetlens.sources.tables import table_stream_source
from fleetlens.sources.workspace import exists
from fleetlens.streaming.stages import SERVICE_TRIGGER

_HOUR = "window_hour"
_TABLE = StructType([*(SILVER[c] for c in WINDOW), StructField("stats", STATS), StructField("before", STATS),
                     StructField("last_batch", LongType()), StructField("ingestion_time", TimestampType()),
                     StructField(_HOUR, LongType())])


def _stored(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root.rstrip('/')}/windows"
    return spark.read.schema(_TABLE).parquet(path) if exists(spark, path) else spark.createDataFrame([], _TABLE)


class LiveWindows:
    """``foreachBatch`` function that keeps the table of windows below ``root`` up to date.

    Events that the one-minute watermark drops as late, by micro-batches of broker time, are left out.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        earlier = read_snapshot(self.spark, f"{self.root}/marks", MARKS, before=batch_id)
        write_snapshot(last_marks(batch, earlier), f"{self.root}/marks", batch_id)
        hour = F.unix_seconds(epoch_bucket(F.col("window_start"), 3600))
        write_snapshot(window_stats(with_late_mark(batch, earlier=earlier).where("NOT late")).withColumn(_HOUR, hour),
                       f"{self.root}/changes", batch_id)
        changes = read_snapshot(self.spark, f"{self.root}/changes", StructType([*_TABLE.fields[:4], _TABLE[_HOUR]]))
        if changes.isEmpty():
            return
        # What this very batch wrote before a crash gives way to the version from before it.
        base = F.when(F.col("last_batch") == batch_id, F.col("before")).otherwise(F.col("stats"))
        old = (join_small(_stored(self.spark, self.root), changes.select(_HOUR).distinct(), _HOUR, "left_semi")
               .select(F.struct(*WINDOW).alias("window"), base.alias("old"), "before", "last_batch", "ingestion_time")
               .where("old IS NOT NULL"))
        new = changes.select(F.struct(*WINDOW).alias("window"), F.col("stats").alias("new"))
        changed = F.col("new").isNotNull()
        (old.join(new, "window", "full")
         .select("window.*", combined(F.col("old"), F.col("new")).alias("stats"),
                 F.when(changed, F.col("old")).otherwise(F.col("before")).alias("before"),
                 F.when(changed, F.lit(batch_id)).otherwise(F.col("last_batch")).cast("bigint").alias("last_batch"),
                 F.when(changed, F.current_timestamp()).otherwise(F.col("ingestion_time")).alias("ingestion_time"))
         .withColumn(_HOUR, hour).hint("rebalance", _HOUR)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(_HOUR)
         .parquet(f"{self.root}/windows"))


def start_live_windows(spark: SparkSession, bronze: str, root: str, trigger: dict = SERVICE_TRIGGER,
                       **source_options: str) -> StreamingQuery:
    """Stream a bronze table into windows that every micro-batch brings up to date; everything is kept below ``root``."""
    stream = table_stream_source(spark, bronze, BRONZE, **source_options)
    return (stream.writeStream.foreachBatch(LiveWindows(spark, root)).trigger(**trigger).queryName("live_windows")
            .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint").start())


def read_live_windows(spark: SparkSession, root: str, dim: DataFrame, dim_ok: bool | None = None) -> DataFrame:
    """The windows as they are now, in silver columns, with ``versions``, ``first_seen`` and ``closed``.

    ``closed`` says that the watermark has passed a window's end, so that it won't change any more.
    """
    newest = read_snapshot(spark, f"{root.rstrip('/')}/marks", MARKS).agg(F.max("newest").alias("_newest"))
    closed = F.col("window_end") <= F.col("_newest") - F.expr("INTERVAL 1 MINUTE")
    # One row: the greatest event time seen.
    return silver_view(_stored(spark, root), dim, dim_ok).join(F.broadcast(newest), how="left").withColumn(
        "closed", closed).drop("_newest")
