"""The moment at which a sensor's readings moved to another level.

Every cut of a vehicle's readings into an earlier and a later part is scored by
how far the means of the parts differ, weighed by their sizes.  That needs only the
number and the sum of the readings before the cut: those within its stretch of
time, and those of all earlier stretches, which are added up first.  A vehicle that sends a
large share of all readings is thus spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.sequences import DEFAULT_BUCKET_SECONDS, DEFAULT_MAX_BUCKET_ROWS, time_buckets

_ORDER = ["event_time", "kafka_partition", "kafka_offset"]
# A score below this is rounding.
LEAST_SCORE = 1e-6


def level_shifts(bronze: DataFrame, value: str = "engine_temp_c", bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                 max_bucket_rows: int | None = DEFAULT_MAX_BUCKET_ROWS) -> DataFrame:
    """Each vehicle's best cut: when the later part starts, the means of both parts, and the score.

    Rows equal in time, partition and offset are one reading.  Vehicles with fewer than two readings are left out.
    """
    rows = bronze.where(F.col("event_time").isNotNull() & F.col(value).isNotNull()).select(
        "vehicle_id", *_ORDER, F.col(value).cast("double").alias("_value"))
    key = ["vehicle_id", "_bucket"]
    in_order = Window.partitionBy(*key).orderBy(*_ORDER)
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    here = F.struct(*_ORDER)
    rows = (time_buckets(rows, "vehicle_id", "event_time", bucket_seconds, max_bucket_rows)
            .withColumn("_previous", F.lag(here).over(in_order)).where(~F.col("_previous").eqNullSafe(here))
            .withColumn("_n", F.count("_value").over(before)).withColumn("_sum", F.coalesce(F.sum("_value").over(before), F.lit(0.0))))
    buckets = rows.groupBy(*key).agg(F.count("_value").alias("n"), F.sum("_value").alias("total"))
    vehicle = Window.partitionBy("vehicle_id")
    earlier = vehicle.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = buckets.select(*key, F.sum("n").over(vehicle).alias("readings"), F.sum("total").over(vehicle).alias("_all"),
                          F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_n_before"),
                          F.coalesce(F.sum("total").over(earlier), F.lit(0.0)).alias("_sum_before"))
    m, left = F.col("_n") + F.col("_n_before"), F.col("_sum") + F.col("_sum_before")
    cuts = (rows.join(sums, key).withColumn("_m", m).where("_m > 0")
            .withColumn("mean_before", left / F.col("_m"))
            .withColumn("mean_after", (F.col("_all") - left) / (F.col("readings") - F.col("_m"))))
    score = F.col("_m") * (F.col("readings") - F.col("_m")) / F.col("readings") * F.pow(F.col("mean_after") - F.col("mean_before"), 2)
    best = cuts.withColumn("score", score).groupBy("vehicle_id").agg(
        F.max(F.struct("score", F.col("event_time").alias("changed_at"), "readings", "mean_before", "mean_after")).alias("_best"))
    return best.select("vehicle_id", "_best.readings", "_best.changed_at", "_best.mean_before", "_best.mean_after",
                       F.when(F.col("_best.score") < LEAST_SCORE, 0.0).otherwise(F.col("_best.score")).alias("score"))
