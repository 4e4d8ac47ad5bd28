"""Bronze events back to broker messages, for replay or republishing.

The key is the vehicle id; the value is a JSON object with exactly the ten
payload fields, a null written as JSON null.  Coordinates are rounded to
6 decimals, sensors to 2 and the odometer to 1; the timestamp is UTC text
with a fraction only when it is not zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import half_up, iso_utc_text

_ROUNDING = {"lat": 6, "lon": 6, "speed_kmh": 2, "fuel_pct": 2, "engine_temp_c": 2, "odometer_km": 1}


def encode_envelope(bronze: DataFrame) -> DataFrame:
    """One message (key, value) per bronze row."""
    payload = F.struct(
        F.col("vehicle_id"),
        iso_utc_text(F.col("event_time")).alias("timestamp"),
        *[half_up(F.col(c), s).alias(c) for c, s in _ROUNDING.items()],
        F.col("alert_type").alias("event_type"),
        F.col("route_id"),
    )
    value = F.to_json(payload, {"ignoreNullFields": "false"})
    return bronze.select(F.encode(F.col("vehicle_id"), "UTF-8").alias("key"),
                         F.encode(value, "UTF-8").alias("value"))




def envelope_source(spark, format: str = "parquet", path: str | None = None,
                    options: dict[str, str] | None = None):
    """Stream broker messages with key, value, topic, partition, offset and timestamp.

    ``format='kafka'`` subscribes through the Kafka source (``options`` carry
    the brokers, topic, ``startingOffsets`` and security settings, and
    ``failOnDataLoss``); any file format streams envelope files from ``path``.
    """
    from fleetlens.schemas import ENVELOPE, names
    from fleetlens.sources.tables import stream_path

    options = dict(options or {})
    if format == "kafka":
        reader = spark.readStream.format("kafka")
        for k, v in options.items():
            reader = reader.option(k, v)
        try:
            return reader.load().select(*names(ENVELOPE))
        except Exception as exc:
            if "kafka" in str(exc).lower() and "data source" in str(exc).lower():
                raise RuntimeError("the Kafka source needs the spark-sql-kafka connector on the classpath") from exc
            raise
    if path is None:
        raise ValueError("a file message source needs a path")
    if format != "parquet":
        reader = spark.readStream.schema(ENVELOPE).format(format)
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.load(path)
    return stream_path(spark, path, ENVELOPE, **options)


def publish_messages(messages, format: str = "parquet", path: str | None = None,
                     options: dict[str, str] | None = None) -> None:
    """Write encoded messages to a broker (``format='kafka'``, topic in options) or to files."""
    writer = messages.write
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if format == "kafka":
        writer.format("kafka").save()
    else:
        writer.mode("errorifexists").format(format).save(path)
