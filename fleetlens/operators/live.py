"""Window statistics that can be extended: sums and counts instead of averages.

A window's ``stats`` from one micro-batch and those from the next add up to the
statistics over both, so a stored window is brought up to date without its events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, LongType, StructField, StructType, TimestampType

from fleetlens.functions import epoch_bucket
from fleetlens.operators.windows import anomaly_flag, enrich_vehicle, speed_utilization
from fleetlens.schemas import BRONZE, SILVER, names

WINDOW = ("window_start", "vehicle_id", "route_id")
_LAST = StructType([StructField(c, BRONZE[c].dataType) for c in (
    "event_time", "kafka_partition", "kafka_offset", "alert_type", "severity", "lat", "lon")])
STATS = StructType([StructField(name, kind) for name, kind in (
    ("speed_sum", DoubleType()), ("speed_count", LongType()), ("max_speed_kmh", FloatType()), ("temp_sum", DoubleType()),
    ("temp_count", LongType()), ("max_engine_temp_c", FloatType()), ("min_fuel_pct", FloatType()), ("event_count", LongType()),
    ("anomaly_event_count", LongType()), ("last", _LAST), ("versions", LongType()), ("first_seen", TimestampType()))])
_SUMS = ("speed_sum", "speed_count", "temp_sum", "temp_count", "event_count", "anomaly_event_count", "versions")
_LEAST = ("min_fuel_pct", "first_seen")


def window_stats(events: DataFrame) -> DataFrame:
    """``stats`` of each window of one or more micro-batches; ``events`` have a ``batch_start``.

    ``versions`` counts the micro-batches that brought an event of the window.
    """
    last = F.struct(*names(_LAST))
    return events.groupBy(epoch_bucket(F.col("event_time"), 60).alias("window_start"), "vehicle_id", "route_id").agg(
        F.sum(F.col("speed_kmh").cast("double")).alias("speed_sum"), F.count("speed_kmh").alias("speed_count"),
        F.max("speed_kmh").alias("max_speed_kmh"),
        F.sum(F.col("engine_temp_c").cast("double")).alias("temp_sum"), F.count("engine_temp_c").alias("temp_count"),
        F.max("engine_temp_c").alias("max_engine_temp_c"), F.min("fuel_pct").alias("min_fuel_pct"),
        F.count(F.lit(1)).alias("event_count"), F.count_if(anomaly_flag(F.col("alert_type"))).alias("anomaly_event_count"),
        F.max(last).alias("last"), F.size(F.collect_set("batch_start")).cast("bigint").alias("versions"),
        F.min("batch_start").alias("first_seen")).select(*WINDOW, F.struct(*names(STATS)).alias("stats"))


def combined(old: Column, new: Column) -> Column:
    """The ``stats`` of both together; either may be null."""
    def both(name: str) -> Column:
        if name in _SUMS:
            return F.coalesce(old[name] + new[name], old[name], new[name])
        return (F.least if name in _LEAST else F.greatest)(old[name], new[name])

    return F.struct(*(both(c).alias(c) for c in names(STATS)))


def silver_view(windows: DataFrame, dim: DataFrame, dim_ok: bool | None = None) -> DataFrame:
    """Stored windows in silver columns, enriched with the dimension as it is now, with ``versions`` and ``first_seen``.

    ``windows`` has ``stats`` and ``ingestion_time``.
    """
    s = F.col("stats")
    rows = windows.select(
        "vehicle_id", "route_id", F.try_divide(s["speed_sum"], s["speed_count"]).alias("avg_speed_kmh"),
        F.try_divide(s["temp_sum"], s["temp_count"]).alias("avg_engine_temp_c"),
        *(s[c].alias(c) for c in ("max_speed_kmh", "max_engine_temp_c", "min_fuel_pct", "event_count",
                                  "anomaly_event_count", "versions", "first_seen")),
        s["last"]["alert_type"].alias("alert_type"), s["last"]["severity"].alias("severity"),
        s["last"]["lat"].alias("last_lat"), s["last"]["lon"].alias("last_lon"), "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"), "ingestion_time")
    return speed_utilization(enrich_vehicle(rows, dim, dim_ok)).select(*names(SILVER), "versions", "first_seen")
