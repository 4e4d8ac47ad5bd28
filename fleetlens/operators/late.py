"""Which events a one-minute watermark drops, by micro-batches of broker time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from fleetlens.functions import epoch_bucket

# Micro-batches with the greatest event time seen up to and with each.
MARKS = StructType([StructField("batch_start", TimestampType()), StructField("newest", TimestampType())])


def event_time_marks(timed: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """``MARKS`` of all micro-batches of ``timed``, with ``late_threshold`` and ``known``: the batch is one of ``earlier``.

    ``earlier`` holds the marks of the last two micro-batches before these.  There is one row per micro-batch
    (bounded by elapsed time, not by data volume), so the running maximum is cheap.
    """
    marks = timed.groupBy("batch_start").agg(F.max("event_time").alias("newest")).withColumn("known", F.lit(False))
    if earlier is not None:
        marks = marks.unionByName(earlier.withColumn("known", F.lit(True)))
    order = Window.orderBy(F.desc("known"), "batch_start")
    return (marks.withColumn("newest", F.max("newest").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("late_threshold", F.lag("newest", 2).over(order)))


def last_marks(bronze: DataFrame, earlier: DataFrame, batch_seconds: int = 30) -> DataFrame:
    """The marks that the next events need as ``earlier``."""
    timed = _timed(bronze, batch_seconds)
    return event_time_marks(timed, earlier).orderBy("known", F.desc("batch_start")).limit(2).select("batch_start", "newest")


def _timed(bronze: DataFrame, batch_seconds: int) -> DataFrame:
    return bronze.where(F.col("event_time").isNotNull()).withColumn(
        "batch_start", epoch_bucket(F.col("kafka_enqueue_time"), batch_seconds))


def with_late_mark(bronze: DataFrame, batch_seconds: int = 30, window_seconds: int = 60,
                   delay_seconds: int = 60, earlier: DataFrame | None = None) -> DataFrame:
    """Timed rows, with ``late`` where a watermark drops them as bronze arrives in broker-time micro-batches.

    The late filter of micro-batch k uses the watermark computed after
    batch k-1, which reflects event times up to batch k-2.
    """
    timed = _timed(bronze, batch_seconds)
    thresholds = event_time_marks(timed, earlier).where("NOT known").select(
        "batch_start", (F.col("late_threshold") - F.expr(f"INTERVAL {delay_seconds} SECONDS")).alias("late_threshold"))
    j = timed.join(thresholds, "batch_start")
    wstart = epoch_bucket(F.col("event_time"), window_seconds)
    wend = wstart + F.expr(f"INTERVAL {window_seconds} SECONDS")
    return (j.withColumn("window_start", wstart)
             .withColumn("late", F.coalesce(wend <= F.col("late_threshold"), F.lit(False))))
