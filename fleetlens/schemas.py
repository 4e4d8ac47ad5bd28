"""Table schemas of the telemetry layers and the label vocabulary."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Broker envelope as a message source delivers it.
ENVELOPE = _struct(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
)

# JSON payload of one telemetry message; the timestamp stays text until parsed.
PAYLOAD = _struct(
    ("vehicle_id", StringType()),
    ("timestamp", StringType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("speed_kmh", FloatType()),
    ("fuel_pct", FloatType()),
    ("engine_temp_c", FloatType()),
    ("odometer_km", FloatType()),
    ("event_type", StringType()),
    ("route_id", StringType()),
)

BRONZE = _struct(
    ("vehicle_id", StringType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("speed_kmh", FloatType()),
    ("fuel_pct", FloatType()),
    ("engine_temp_c", FloatType()),
    ("odometer_km", FloatType()),
    ("alert_type", StringType()),
    ("route_id", StringType()),
    ("kafka_partition", IntegerType()),
    ("kafka_offset", LongType()),
    ("kafka_enqueue_time", TimestampType()),
    ("event_time", TimestampType()),
    ("ingestion_time", TimestampType()),
    ("severity", StringType()),
)

REJECTS = _struct(
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("reason", StringType()),
    ("raw_value", StringType()),
)

DIMENSION = _struct(
    ("vehicle_id", StringType()),
    ("driver_name", StringType()),
    ("route_id", StringType()),
    ("route_name", StringType()),
    ("vehicle_type", StringType()),
    ("max_speed_kmh", LongType()),
    ("capacity_kg", LongType()),
    ("home_depot", StringType()),
)

ROUTE_BOUNDS = _struct(
    ("route_id", StringType()),
    ("lat_min", DoubleType()),
    ("lat_max", DoubleType()),
    ("lon_min", DoubleType()),
    ("lon_max", DoubleType()),
)

SILVER = _struct(
    ("vehicle_id", StringType()),
    ("route_id", StringType()),
    ("avg_speed_kmh", DoubleType()),
    ("max_speed_kmh", FloatType()),
    ("avg_engine_temp_c", DoubleType()),
    ("max_engine_temp_c", FloatType()),
    ("min_fuel_pct", FloatType()),
    ("event_count", LongType()),
    ("anomaly_event_count", LongType()),
    ("alert_type", StringType()),
    ("severity", StringType()),
    ("last_lat", DoubleType()),
    ("last_lon", DoubleType()),
    ("window_start", TimestampType()),
    ("window_end", TimestampType()),
    ("driver_name", StringType()),
    ("route_name", StringType()),
    ("vehicle_type", StringType()),
    ("rated_max_speed", LongType()),
    ("home_depot", StringType()),
    ("speed_pct_of_max", DoubleType()),
    ("ingestion_time", TimestampType()),
)

GOLD = _struct(
    ("alert_id", StringType()),
    ("vehicle_id", StringType()),
    ("driver_name", StringType()),
    ("route_name", StringType()),
    ("home_depot", StringType()),
    ("alert_type", StringType()),
    ("severity", StringType()),
    ("alert_status", StringType()),
    ("avg_speed_kmh", DoubleType()),
    ("rated_max_speed", LongType()),
    ("speed_pct_of_max", DoubleType()),
    ("avg_engine_temp_c", DoubleType()),
    ("min_fuel_pct", FloatType()),
    ("anomaly_event_count", LongType()),
    ("last_lat", DoubleType()),
    ("last_lon", DoubleType()),
    ("window_start", TimestampType()),
    ("window_end", TimestampType()),
    ("alert_raised_at", TimestampType()),
    ("last_updated_at", TimestampType()),
    ("resolved_at", TimestampType()),
)

# Columns of a gold row that keep the value they were inserted with.
GOLD_INSERT_ONLY = ("alert_id", "vehicle_id", "driver_name", "route_name", "home_depot")

# Severity of each device label; any other label, null included, is NORMAL.
SEVERITY_BY_LABEL = {
    "engine_overheat": "CRITICAL",
    "fuel_critical": "HIGH",
    "engine_vibration": "HIGH",
    "battery_failure": "HIGH",
    "speed_breach": "MEDIUM",
    "harsh_braking": "MEDIUM",
    "route_deviation": "MEDIUM",
    "gps_signal_loss": "LOW",
}
DEFAULT_SEVERITY = "NORMAL"

# Severity order of the alert boards, most severe first.
SEVERITY_ORDER = ("CRITICAL", "HIGH", "MEDIUM", "LOW")

# Dashboard risk weight per severity; any other severity weighs 0.
RISK_WEIGHT = {"CRITICAL": 4, "HIGH": 3, "MEDIUM": 2, "LOW": 1}


def names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
