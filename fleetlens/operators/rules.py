"""Rules on readings: route geofence, threshold labels and window escalation.

Route bounds and the vehicle dimension are small reference tables joined
behind a size check (``joins.join_small``), so the event side never
shuffles for them while they fit in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import escalation_level, exceeds_pct, severity_of
from fleetlens.operators.joins import join_small

# Published alert rules, applied in this order, the first match winning.
ENGINE_OVERHEAT_ABOVE_C = 110.0
FUEL_CRITICAL_BELOW_PCT = 15.0
SPEED_BREACH_ABOVE_PCT = 115

_BOUNDS = ("lat_min", "lat_max", "lon_min", "lon_max")


def outside_route(lat: Column, lon: Column, lat_min: Column, lat_max: Column,
                  lon_min: Column, lon_max: Column) -> Column:
    """True outside the box, false inside (edges inside), null without a position or box."""
    inside = lat.between(lat_min, lat_max) & lon.between(lon_min, lon_max)
    known = lat.isNotNull() & lon.isNotNull() & lat_min.isNotNull()
    return F.when(known, ~inside)


def with_route_bounds(events: DataFrame, bounds: DataFrame, broadcast_ok: bool | None = None) -> DataFrame:
    """Left join of the route box on exact ``route_id``; a null route matches nothing."""
    b = bounds.select(F.col("route_id").alias("_bound_route"), *_BOUNDS)
    return join_small(events, b, events["route_id"] == b["_bound_route"], "left",
                      checked=broadcast_ok).drop("_bound_route")


def route_geofence(events: DataFrame, bounds: DataFrame, broadcast_ok: bool | None = None) -> DataFrame:
    """Add ``outside_route`` to each event."""
    j = with_route_bounds(events, bounds, broadcast_ok)
    flag = outside_route(F.col("lat"), F.col("lon"), *[F.col(c) for c in _BOUNDS])
    return j.withColumn("outside_route", flag).drop(*_BOUNDS)


def threshold_label(temp: Column, fuel: Column, speed: Column, rated: Column,
                    outside: Column, lat: Column, lon: Column) -> Column:
    """Label derived from readings; a test with a null operand does not hold."""
    return (F.when(temp > F.lit(ENGINE_OVERHEAT_ABOVE_C), F.lit("engine_overheat"))
             .when(fuel < F.lit(FUEL_CRITICAL_BELOW_PCT), F.lit("fuel_critical"))
             .when(exceeds_pct(speed, rated, SPEED_BREACH_ABOVE_PCT), F.lit("speed_breach"))
             .when(outside, F.lit("route_deviation"))
             .when(lat.isNull() | lon.isNull(), F.lit("gps_signal_loss"))
             .otherwise(F.lit("normal")))


def with_dimension(events: DataFrame, dim: DataFrame, cols: tuple[str, ...],
                   broadcast_ok: bool | None = None) -> DataFrame:
    """Left join of dimension columns on exact ``vehicle_id`` (one row per dimension row)."""
    d = dim.select(F.col("vehicle_id").alias("_dim_vehicle"), *cols)
    return join_small(events, d, events["vehicle_id"] == d["_dim_vehicle"], "left",
                      checked=broadcast_ok)


def threshold_alerts(events: DataFrame, dim: DataFrame, bounds: DataFrame,
                     dim_cols: tuple[str, ...] = ("max_speed_kmh",),
                     dim_ok: bool | None = None, bounds_ok: bool | None = None) -> DataFrame:
    """Each event per matching dimension row (or once without one), with rule_type and rule_severity.

    Keeps the event columns, ``_dim_vehicle`` (null without a dimension row)
    and the requested dimension columns.
    """
    fenced = route_geofence(events, bounds, bounds_ok)
    j = with_dimension(fenced, dim, dim_cols, dim_ok)
    label = threshold_label(F.col("engine_temp_c"), F.col("fuel_pct"), F.col("speed_kmh"),
                            F.col("max_speed_kmh"), F.col("outside_route"), F.col("lat"), F.col("lon"))
    return j.withColumn("rule_type", label).withColumn("rule_severity", severity_of(F.col("rule_type")))


def window_escalation(silver: DataFrame) -> DataFrame:
    """Two-level escalation of each window from its worst readings."""
    level = escalation_level(F.col("max_engine_temp_c"), F.col("min_fuel_pct"), F.col("max_speed_kmh"),
                             F.col("rated_max_speed"), F.col("anomaly_event_count"))
    etype = F.when(F.col("anomaly_event_count") >= 3, F.lit("multi_anomaly")).otherwise(F.col("alert_type"))
    return silver.withColumn("escalation_level", level).withColumn("escalation_type", etype)
