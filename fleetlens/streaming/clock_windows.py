"""Silver windows closed by each vehicle's own clock, appended as they close.

Every micro-batch reads the clocks and the open events that the one before it
left, and writes its own below ``root``, in folders numbered by batch.  A batch replayed
after a crash therefore reads the same state and replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructField, StructType, TimestampType

from fleetlens.operators.clocks import CLOCKS, advance_clocks, in_batches, window_end, with_late_flag
from fleetlens.operators.joins import join_small
from fleetlens.operators.windows import silver_rows
from fleetlens.schemas import BRONZE, SILVER, names
from fleetlens.sources.dimension import dimension_scan
from fleetlens.sources.snapshots import read_snapshot, snapshot_dir, write_snapshot
from fleetlens.sources.tables import table_stream_source
from fleetlens.sources.workspace import exists, remove_own
from fleetlens.streaming.stages import SERVICE_TRIGGER

_EVENTS = StructType([*BRONZE.fields, StructField("batch_start", TimestampType()), StructField("late", BooleanType()),
                      StructField("open", BooleanType())])


class ClockWindows:
    """``foreachBatch`` function that closes windows by the vehicles' clocks.

    ``<root>/windows`` holds the closed windows, ``<root>/late`` the number of
    events dropped in each micro-batch of broker time.  Rows of one such micro-batch
    should come in one batch of the stream; what comes later counts as a micro-batch of its own.
    """

    def __init__(self, spark: SparkSession, root: str, dim: DataFrame):
        self.spark, self.root, self.dim = spark, root.rstrip("/"), dimension_scan(dim)
        self._written: list[int] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        clocks, events = f"{self.root}/clocks", f"{self.root}/events"
        arrived = in_batches(batch.select(*names(BRONZE)))
        after, closed = advance_clocks(arrived, read_snapshot(self.spark, clocks, CLOCKS, before=batch_id))
        write_snapshot(after, clocks, batch_id)
        waiting = read_snapshot(self.spark, events, _EVENTS, before=batch_id).where("open").drop("open")
        known = with_late_flag(arrived, closed).unionByName(waiting)
        closed_until = read_snapshot(self.spark, clocks, CLOCKS).select("vehicle_id", "closed_until")
        still_open = ~F.col("late") & (window_end(F.col("event_time")) > F.col("closed_until"))
        write_snapshot(join_small(known, closed_until, "vehicle_id", "inner").withColumn("open", still_open)
                       .select(*names(_EVENTS)), events, batch_id)
        judged = read_snapshot(self.spark, events, _EVENTS)
        silver_rows(judged.where("NOT late AND NOT open"), self.dim).write.mode("overwrite").parquet(
            f"{self.root}/windows/batch_id={batch_id}")
        (judged.where("late").groupBy("batch_start").agg(F.count(F.lit(1)).alias("dropped_rows"))
         .write.mode("overwrite").parquet(f"{self.root}/late/batch_id={batch_id}"))
        self._written.append(batch_id)
        # A replay needs the state before this batch, but none that is older.
        for old in self._written[:-2]:
            for folder in (clocks, events):
                remove_own(self.spark, snapshot_dir(folder, old))
        self._written = self._written[-2:]


def start_clock_windows(spark: SparkSession, bronze: str, dim: DataFrame, root: str,
                        trigger: dict = SERVICE_TRIGGER, **source_options: str) -> StreamingQuery:
    """Stream a bronze table into windows that each vehicle's own clock closes; everything is kept below ``root``."""
    stream = table_stream_source(spark, bronze, BRONZE, **source_options)
    return (stream.writeStream.foreachBatch(ClockWindows(spark, root, dim)).trigger(**trigger).queryName("clock_windows")
            .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint").start())


def read_clock_windows(spark: SparkSession, root: str) -> DataFrame:
    """All windows closed so far, in silver columns."""
    path = f"{root.rstrip('/')}/windows"
    if not exists(spark, path):
        return spark.createDataFrame([], SILVER)
    return spark.read.schema(SILVER).parquet(path).select(*names(SILVER))
