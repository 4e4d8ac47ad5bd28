"""One event-time clock per vehicle, so that a device with a fast clock closes only its own windows.

Events arrive in micro-batches of broker time.  A vehicle's clock is its
greatest event time so far, no reading counting as later than the broker
received it.  The vehicle's time is closed up to one minute before its clock; once it
has been silent for half an hour, up to the end of the minute in which the clock
stands.  Closed time never reopens.

Events are first summed up per vehicle and micro-batch, so a vehicle's clock
is read from at most one row per half minute, however much it sends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from fleetlens.functions import epoch_bucket

CLOCKS = StructType([StructField("vehicle_id", StringType()),
                     *(StructField(c, TimestampType()) for c in ("clock", "last_heard", "closed_until"))])
DELAY, SILENCE = "INTERVAL 1 MINUTE", "INTERVAL 30 MINUTES"
_MINUTE = "INTERVAL 1 MINUTE"


def window_end(time: Column) -> Column:
    """End of the one-minute window that holds ``time``."""
    return epoch_bucket(time, 60) + F.expr(_MINUTE)


def in_batches(bronze: DataFrame, seconds: int = 30) -> DataFrame:
    """Timed events with ``batch_start``, the micro-batch of broker time in which they arrive."""
    return bronze.where(F.col("event_time").isNotNull()).withColumn(
        "batch_start", epoch_bucket(F.col("kafka_enqueue_time"), seconds))


def _steps(events: DataFrame, before: DataFrame) -> DataFrame:
    """Per vehicle and micro-batch, its clock and the time closed for it before that micro-batch.

    ``before`` holds the vehicles' clocks as earlier events left them; they stand in front without a ``batch_start``.
    """
    batches = events.select("batch_start").distinct().select(
        "batch_start", F.lag("batch_start").over(Window.orderBy("batch_start")).alias("_batch_before"))
    own = events.groupBy("vehicle_id", "batch_start").agg(
        F.max(F.least("event_time", "kafka_enqueue_time")).alias("clock"),
        F.max("kafka_enqueue_time").alias("last_heard")).join(batches, "batch_start")
    steps = own.unionByName(before, allowMissingColumns=True)
    so_far = Window.partitionBy("vehicle_id").orderBy(F.col("batch_start").asc_nulls_first())
    earlier = so_far.rowsBetween(Window.unboundedPreceding, -1)
    silent = F.col("_batch_before") >= F.col("_heard") + F.expr(SILENCE)
    return (steps.withColumn("_clock", F.max("clock").over(earlier))
            .withColumn("_heard", F.max("last_heard").over(earlier))
            .withColumn("_silence_end", F.when(silent, window_end(F.col("_clock"))))
            .withColumn("closed_before", F.greatest(F.col("_clock") - F.expr(DELAY), F.max("_silence_end").over(so_far),
                                                    F.max("closed_until").over(earlier)))
            .drop("_clock", "_heard", "_silence_end", "_batch_before"))


def advance_clocks(events: DataFrame, before: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clocks after all micro-batches of ``events``, the time closed before each of them per vehicle)."""
    steps = _steps(events, before)
    last_batch = events.agg(F.max("batch_start").alias("_last_batch"))
    after = steps.groupBy("vehicle_id").agg(
        F.max("clock").alias("clock"), F.max("last_heard").alias("last_heard"),
        F.max(F.greatest("closed_before", "closed_until")).alias("_closed"))
    silent = F.col("_last_batch") >= F.col("last_heard") + F.expr(SILENCE)
    # One row: the last micro-batch of all vehicles.
    clocks = after.join(F.broadcast(last_batch), how="left").select(
        "vehicle_id", "clock", "last_heard",
        F.greatest("_closed", F.col("clock") - F.expr(DELAY), F.when(silent, window_end(F.col("clock")))).alias("closed_until"))
    return clocks, steps.where("batch_start IS NOT NULL").select("vehicle_id", "batch_start", "closed_before")


def with_late_flag(events: DataFrame, closed: DataFrame) -> DataFrame:
    """``events`` with ``late``: the event's window had closed for its vehicle before it arrived."""
    late = F.coalesce(window_end(F.col("event_time")) <= F.col("closed_before"), F.lit(False))
    return events.join(closed, ["vehicle_id", "batch_start"]).withColumn("late", late).drop("closed_before")
