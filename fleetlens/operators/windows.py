"""Event-time window statistics per vehicle and route, and their enrichment.

All statistics of a window come from one ``groupBy(window, vehicle_id,
route_id).agg(...)``: one shuffle with map-side partial aggregation, so a
vehicle that sends a large share of all events is spread over its many
windows and pre-combined before the exchange.  The "last reading" is a
``max_by`` over (event_time, kafka_partition, kafka_offset), which takes
all four fields from the same row and does not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import pct_of
from fleetlens.operators.joins import join_small
from fleetlens.schemas import SILVER, names

# Dimension columns carried into the window rows; capacity_kg is not needed.
DIMENSION_ENRICHMENT = ("vehicle_id", "driver_name", "route_name", "vehicle_type",
                        "max_speed_kmh", "home_depot")


def anomaly_flag(label: Column) -> Column:
    """A labelled anomaly: any label but 'normal'; a null label is not one."""
    return label.isNotNull() & (label != F.lit("normal"))


def window_stats(events: DataFrame, size: str = "1 minute", slide: str | None = None,
                 label: str = "alert_type", severity: str = "severity",
                 extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per (window, vehicle_id, route_id): speed, temperature, fuel, counts and last reading.

    Windows are epoch-aligned and half-open; rows without an event time fall
    in no window.  A streaming caller applies ``withWatermark`` first.
    """
    ts = F.col("event_time")
    window = F.window(ts, size, slide) if slide else F.window(ts, size)
    order = F.struct("event_time", "kafka_partition", "kafka_offset")
    last = F.max_by(F.struct(F.col(label).alias("alert_type"), F.col(severity).alias("severity"),
                             F.col("lat"), F.col("lon")), order)
    stats = (events.where(ts.isNotNull())
             .groupBy(window.alias("window"), "vehicle_id", "route_id", *extra_keys)
             .agg(F.avg("speed_kmh").alias("avg_speed_kmh"),
                  F.max("speed_kmh").alias("max_speed_kmh"),
                  F.avg("engine_temp_c").alias("avg_engine_temp_c"),
                  F.max("engine_temp_c").alias("max_engine_temp_c"),
                  F.min("fuel_pct").alias("min_fuel_pct"),
                  F.count(F.lit(1)).alias("event_count"),
                  F.count_if(anomaly_flag(F.col(label))).alias("anomaly_event_count"),
                  last.alias("_last")))
    return stats.select(
        "vehicle_id", "route_id", "avg_speed_kmh", "max_speed_kmh", "avg_engine_temp_c",
        "max_engine_temp_c", "min_fuel_pct", "event_count", "anomaly_event_count",
        F.col("_last.alert_type").alias("alert_type"),
        F.col("_last.severity").alias("severity"),
        F.col("_last.lat").alias("last_lat"),
        F.col("_last.lon").alias("last_lon"),
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *extra_keys,
    )


def dimension_enrichment(dim: DataFrame) -> DataFrame:
    """The dimension columns a window row takes, with the rated speed renamed."""
    return dim.select(*DIMENSION_ENRICHMENT).withColumnRenamed("max_speed_kmh", "rated_max_speed")


def enrich_vehicle(stats: DataFrame, dim: DataFrame, broadcast_ok: bool | None = None) -> DataFrame:
    """Left join on exact ``vehicle_id``; the event's route_id wins over the dimension's.

    Unknown vehicles keep null enrichment; a vehicle with two dimension rows
    gets one row per dimension row.
    """
    return join_small(stats, dimension_enrichment(dim), "vehicle_id", "left", checked=broadcast_ok)


def speed_utilization(df: DataFrame) -> DataFrame:
    """``speed_pct_of_max`` = avg speed as a percentage of rated speed, one decimal."""
    return df.withColumn("speed_pct_of_max", pct_of(F.col("avg_speed_kmh"), F.col("rated_max_speed")))


def silver_rows(events: DataFrame, dim: DataFrame, size: str = "1 minute", slide: str | None = None,
                now: Column | None = None, broadcast_ok: bool | None = None) -> DataFrame:
    """Window statistics, enriched and stamped, in silver column order."""
    stats = window_stats(events, size, slide)
    enriched = speed_utilization(enrich_vehicle(stats, dim, broadcast_ok))
    stamped = enriched.withColumn("ingestion_time", now if now is not None else F.current_timestamp())
    return stamped.select(*names(SILVER))


def dimension_with_row_id(dim: DataFrame) -> DataFrame:
    """Add ``_dim_row``, an id per dimension row that tells apart even identical rows."""
    from pyspark.sql import Window

    cols = dim.columns
    h = F.xxhash64(*[F.col(c) for c in cols])
    n = F.row_number().over(Window.partitionBy(h).orderBy(*[F.col(c).asc_nulls_first() for c in cols]))
    return dim.select(*cols).withColumn("_dim_row", F.concat_ws(":", h.cast("string"), n.cast("string")))


def threshold_silver_rows(events: DataFrame, dim: DataFrame, bounds: DataFrame, size: str = "1 minute",
                          slide: str | None = None, now: Column | None = None,
                          dim_ok: bool | None = None, bounds_ok: bool | None = None) -> DataFrame:
    """Silver rows whose labels come from the threshold rules, not from the devices.

    The rules need each dimension row's rated speed, so the join comes
    before the aggregation here; every event is windowed once per
    dimension row and takes that row's enrichment.
    """
    from fleetlens.operators.rules import threshold_alerts

    d = dimension_with_row_id(dim)
    keys = ("driver_name", "route_name", "vehicle_type", "max_speed_kmh", "home_depot", "_dim_row")
    classified = threshold_alerts(events, d, bounds, dim_cols=keys, dim_ok=dim_ok, bounds_ok=bounds_ok)
    relabeled = (classified.withColumn("alert_type", F.col("rule_type"))
                           .withColumn("severity", F.col("rule_severity"))
                           .withColumnRenamed("max_speed_kmh", "rated_max_speed"))
    group_keys = tuple("rated_max_speed" if k == "max_speed_kmh" else k for k in keys)
    stats = window_stats(relabeled, size, slide, extra_keys=group_keys)
    stamped = (speed_utilization(stats)
               .withColumn("ingestion_time", now if now is not None else F.current_timestamp()))
    return stamped.select(*names(SILVER))


def latest_window_stats(events: DataFrame, size: str = "1 minute") -> DataFrame:
    """Statistics of each vehicle's newest window only (one row per vehicle).

    The newest window of a vehicle is the one holding its greatest event
    time, so a hash aggregate finds it and only the rows inside it reach
    the window aggregation, instead of aggregating every window of the
    whole history and discarding all but one.  The newest times, one row per
    vehicle, are counted first and broadcast if few, so the events stay in place.  When several routes share
    that window, the smallest route_id wins, nulls last.
    """
    from fleetlens.operators.alerts import latest_per_vehicle

    timed = events.where(F.col("event_time").isNotNull())
    newest = (timed.groupBy("vehicle_id").agg(F.max("event_time").alias("_newest"))
                   .select("vehicle_id", F.window("_newest", size).start.alias("_latest_start")))
    inside = (join_small(timed, newest, "vehicle_id", "inner")
                   .where(F.window("event_time", size).start == F.col("_latest_start"))
                   .drop("_latest_start"))
    return latest_per_vehicle(window_stats(inside, size))
