"""Broker envelope to bronze rows.

The payload is parsed against a fixed schema, never inferred.  A message
whose value is not a JSON object with a ``vehicle_id`` is not a bronze row;
``rejected_messages`` returns those with a reason, so every message is
accounted for by exactly one of the two outputs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fleetlens.functions import parse_iso_instant, severity_of
from fleetlens.schemas import BRONZE, PAYLOAD, SEVERITY_BY_LABEL, names

_PAYLOAD_COL = "_payload"
_TEXT_COL = "_value_text"


# Parsed text of a non-string JSON value: a number, a boolean, an object or an array.
_CONVERTED_TEXT = r"^(-?[0-9]|\{|\[|true$|false$)"


def _strict_string(text: Column, parsed: Column, field: str) -> Column:
    """``parsed`` unless the message gives its own ``field`` a non-string value.

    ``from_json`` reads any JSON value into a string field as its text.
    Only values that look converted have their type looked up, so ordinary
    messages pay one short regular expression per field.  A field of the
    same name inside another one plays no part.
    """
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), f"$.{field}", "variant"))
    # Nested, not joined by "and": only a branch keeps Spark from parsing every message again.
    return F.when(parsed.rlike(_CONVERTED_TEXT), F.when(kind == "STRING", parsed)).otherwise(parsed)


# JSON has no single-quoted text and no NaN or Infinity.
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_payload(envelope: DataFrame) -> DataFrame:
    """Decode ``value`` as UTF-8 and parse it against the payload schema.

    Fields are read by name; a missing field, a JSON null or a value of the
    wrong type gives null for that field only, and extra fields are ignored.
    A non-string timestamp never passes the ISO-8601 test, so only the
    other text fields need the strict check.  Adds ``_value_text`` and the
    struct ``_payload``.
    """
    text = F.col(_TEXT_COL)
    # As the first of two elements, an object that other text follows is an error or pushes the last one away.
    # No text holds its own hash, so nothing in it can stand for the last element.
    own_hash = F.xxhash64(text).cast("string")
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(',{"vehicle_id":"'), own_hash, F.lit('"}]')),
                         ArrayType(PAYLOAD), _STRICT_JSON)
    # Parsing inside a one-element generator keeps later filters on parsed fields above it; pushed below a
    # projection they would parse twice.  The hash is compared there too, once a message and not for every field.
    with_text = envelope.withColumn(_TEXT_COL, F.col("value").cast("string"))
    parsed = with_text.select("*", F.explode(F.transform(F.array(listed), lambda both: F.when(
        (F.size(both) == 2) & (both[1]["vehicle_id"] == own_hash), both[0]))).alias("_raw_payload"))
    raw, fields = F.col("_raw_payload"), []
    for f in PAYLOAD.fields:
        value = raw[f.name]
        if f.name in ("vehicle_id", "event_type", "route_id"):
            value = _strict_string(text, value, f.name)
        fields.append(value.alias(f.name))
    return (parsed.withColumn(_PAYLOAD_COL, F.when(raw.isNotNull(), F.struct(*fields)))
                  .drop("_raw_payload"))


def attach_lineage(df: DataFrame) -> DataFrame:
    """Keep broker metadata as kafka_partition, kafka_offset and kafka_enqueue_time."""
    return (df.withColumn("kafka_partition", F.col("partition"))
              .withColumn("kafka_offset", F.col("offset"))
              .withColumn("kafka_enqueue_time", F.col("timestamp")))


def parse_event_time(text: Column) -> Column:
    """``event_time`` from the payload's ISO-8601 text; unparseable text gives null."""
    return parse_iso_instant(text)


def stamp_ingestion(df: DataFrame, now: Column | None = None) -> DataFrame:
    """Add ``ingestion_time``: ``now`` if given (for replays and tests), else the write time."""
    return df.withColumn("ingestion_time", now if now is not None else F.current_timestamp())


def drop_unkeyed(df: DataFrame, key: str = "vehicle_id") -> DataFrame:
    return df.where(F.col(key).isNotNull())


def classify_severity(df: DataFrame, mapping: Mapping[str, str] = SEVERITY_BY_LABEL,
                      label: str = "alert_type") -> DataFrame:
    """Add ``severity`` from the label, exact and case-sensitive."""
    return df.withColumn("severity", severity_of(F.col(label), mapping))


def _payload_columns() -> list[Column]:
    p = F.col(_PAYLOAD_COL)
    return [
        p["vehicle_id"].alias("vehicle_id"),
        p["lat"].alias("lat"),
        p["lon"].alias("lon"),
        p["speed_kmh"].alias("speed_kmh"),
        p["fuel_pct"].alias("fuel_pct"),
        p["engine_temp_c"].alias("engine_temp_c"),
        p["odometer_km"].alias("odometer_km"),
        p["event_type"].alias("alert_type"),
        p["route_id"].alias("route_id"),
        parse_event_time(p["timestamp"]).alias("event_time"),
    ]


def bronze_rows(envelope: DataFrame, now: Column | None = None,
                mapping: Mapping[str, str] = SEVERITY_BY_LABEL) -> DataFrame:
    """Bronze rows of a broker envelope (batch or stream), in bronze column order.

    ``now`` stamps ``ingestion_time``; it defaults to the write time.
    """
    parsed = attach_lineage(parse_payload(envelope))
    rows = parsed.select(*_payload_columns(), "kafka_partition", "kafka_offset", "kafka_enqueue_time")
    rows = classify_severity(stamp_ingestion(drop_unkeyed(rows), now), mapping)
    return rows.select(*names(BRONZE))


PAYLOAD_COLUMNS = ("vehicle_id", "lat", "lon", "speed_kmh", "fuel_pct", "engine_temp_c", "odometer_km",
                   "alert_type", "route_id", "event_time", "severity")


def payload_rows(messages: DataFrame, mapping: Mapping[str, str] = SEVERITY_BY_LABEL) -> DataFrame:
    """Payload columns of (key, value) messages under the bronze rules, without broker lineage."""
    rows = drop_unkeyed(parse_payload(messages).select(*_payload_columns()))
    return classify_severity(rows, mapping).select(*PAYLOAD_COLUMNS)


def rejected_messages(envelope: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages that ``bronze_rows`` drops, with the reason.

    ``null_value``: the value is null.  ``malformed``: the value is not a
    JSON object.  ``missing_vehicle_id``: an object whose ``vehicle_id`` is
    absent, JSON null or no text.  ``keep`` names further columns of the envelope to carry along.
    """
    parsed = parse_payload(envelope)
    text = F.col(_TEXT_COL)
    dropped = parsed.where(F.col("value").isNull() | F.col(_PAYLOAD_COL)["vehicle_id"].isNull())
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
               .when(F.col(_PAYLOAD_COL).isNull(), F.lit("malformed"))
               .otherwise(F.lit("missing_vehicle_id")))
    return dropped.select("partition", "offset", "timestamp", reason.alias("reason"),
                          text.alias("raw_value"), *keep)


def repaired_messages(envelope: DataFrame) -> DataFrame:
    """Messages dropped for want of a vehicle id, with the id taken from the message key.

    Only the message's own ``vehicle_id`` is set; every other field, known or
    not, keeps its value.  Messages without a key, and those dropped for another
    reason, are not repaired.  Columns are those of the envelope.
    """
    keyed = parse_payload(envelope).where(F.col(_PAYLOAD_COL).isNotNull() & F.col("key").isNotNull()
                                          & F.col(_PAYLOAD_COL)["vehicle_id"].isNull())
    fields = F.from_json(_TEXT_COL, "map<string,variant>")
    others = F.map_filter(fields, lambda name, _: name != "vehicle_id")
    from_key = F.create_map(F.lit("vehicle_id"), F.col("key").cast("string").cast("variant"))
    return keyed.withColumn("value", F.to_json(F.map_concat(from_key, others)).cast("binary")).select(*envelope.columns)
