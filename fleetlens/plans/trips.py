"""Trips: runs of a vehicle's readings on one known route.

A trip has no gap longer than ``gap_minutes``, since readings arrive every few
seconds while a vehicle drives, and ends when the vehicle drives another route.  A reading without a known route neither
starts nor ends a trip and is not counted, and vehicle ids are compared
without case and outer spaces, so dirty messages make no trips of their own.

Trip boundaries come from the bucketed previous-reading scan, so a vehicle
that sends a large share of all readings is split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import seconds_between
from fleetlens.operators.joins import join_small
from fleetlens.plans.deliveries import vehicle_key
from fleetlens.operators.sequences import previous_non_nulls

TRIP_KEYS = ["vehicle_id", "route_id"]
_ORDER = ["kafka_partition", "kafka_offset"]


def trips(bronze: DataFrame, routes: DataFrame, gap_minutes: int = 20, routes_ok: bool | None = None) -> DataFrame:
    """One row per trip: start, last reading, readings, and first and last odometer.

    ``routes`` lists the known ``route_id``s; ``routes_ok`` says that the
    list is known to be small enough to broadcast.
    """
    keys = TRIP_KEYS + ["event_time"] + _ORDER
    timed = (bronze.where(F.col("event_time").isNotNull()).select(*keys, "odometer_km")
             .withColumn("vehicle_id", vehicle_key(F.col("vehicle_id"))))
    readings = join_small(timed, routes, "route_id", "left_semi", checked=routes_ok)
    prev = previous_non_nulls(readings, "vehicle_id", "event_time", _ORDER,
                              {"event_time": "_prev_time", "route_id": "_prev_route"}, drop_repeats=True, keep_bucket=True)
    gap = F.lit(gap_minutes * 60.0)
    starts = prev.withColumn(
        "_start_mark", F.when(F.col("_prev_time").isNull() | (F.col("route_id") != F.col("_prev_route"))
                              | (seconds_between(F.col("event_time"), F.col("_prev_time")) > gap),
                              F.col("event_time")))
    marked = previous_non_nulls(starts, "vehicle_id", "event_time", _ORDER, {"_start_mark": "_prev_start"})
    marked = marked.withColumn("trip_start", F.coalesce("_start_mark", "_prev_start")).drop("_bucket", "_seq_key")
    odo_order = F.when(F.col("odometer_km").isNotNull(), F.struct("event_time", *_ORDER))
    return marked.groupBy(*TRIP_KEYS, "trip_start").agg(
        F.max("event_time").alias("last_reading"),
        F.count(F.lit(1)).alias("readings"),
        F.min_by("odometer_km", odo_order).alias("first_odometer_km"),
        F.max_by("odometer_km", odo_order).alias("last_odometer_km"))
