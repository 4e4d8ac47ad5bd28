"""Parsing broker messages into bronze rows, and the messages set aside."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlens.operators.ingest import bronze_rows, payload_rows, rejected_messages
from fleetlens.sources.envelope import encode_envelope
from tests.helpers import envelope, ts

# A made-up valid payload for the tests.
GOOD = {"vehicle_id": "VH1", "timestamp": "2024-01-01T00:00:10.250000+00:00", "lat": 12.5, "lon": 77.25,
        "speed_kmh": 60, "fuel_pct": 50.5, "engine_temp_c": 80.25, "odometer_km": 1000.5,
        "event_type": "normal", "route_id": "R101"}


def _one(spark, value):
    rows = bronze_rows(envelope(spark, [value])).collect()
    return rows[0] if rows else None


def test_valid_message_parses_every_field(spark):
    r = _one(spark, GOOD)
    assert (r.vehicle_id, r.lat, r.lon, r.speed_kmh, r.alert_type, r.route_id, r.severity) == \
        ("VH1", 12.5, 77.25, 60.0, "normal", "R101", "NORMAL")
    assert (r.kafka_partition, r.kafka_offset) == (0, 0)


def test_broken_null_and_unkeyed_messages_are_dropped(spark):
    # Made-up broken payloads for the test.
    for value in ["{bad", '{"vehicle_id": "VH1", "lat": 1', None, "[1, 2]", '"text"',
                  {**GOOD, "vehicle_id": None}, {k: v for k, v in GOOD.items() if k != "vehicle_id"}]:
        assert _one(spark, value) is None, value


def test_wrong_types_give_null_fields_only(spark):
    r = _one(spark, {**GOOD, "speed_kmh": "fast", "lat": "12.5", "extra": "ignored"})
    assert r.vehicle_id == "VH1" and r.speed_kmh is None and r.lat is None and r.lon == 77.25


def test_event_time_forms(spark):
    cases = {
        "2024-01-01T00:00:10+00:00": ts("2024-01-01 00:00:10"),
        "2024-01-01T05:30:10.5+05:30": ts("2024-01-01 00:00:10.5"),
        "2024-01-01T00:00:10Z": ts("2024-01-01 00:00:10"),
        "2024-01-01T00:00:10": None,
        "1704067210": None,
        "junk": None,
        "": None,
    }
    for text, expected in cases.items():
        got = bronze_rows(envelope(spark, [{**GOOD, "timestamp": text}])) \
            .select(F.unix_micros("event_time").alias("us")).first()["us"]
        want = None if expected is None else int(expected.timestamp() * 1_000_000)
        assert got == want, text


def test_severity_is_exact_and_case_sensitive(spark):
    labels = {"engine_overheat": "CRITICAL", "fuel_critical": "HIGH", "battery_failure": "HIGH",
              "speed_breach": "MEDIUM", "Speed_Breach": "NORMAL", "gps_signal_loss": "LOW",
              "door_open": "NORMAL", None: "NORMAL"}
    msgs = [{**GOOD, "event_type": k} for k in labels]
    got = {r.alert_type: r.severity for r in bronze_rows(envelope(spark, msgs)).collect()}
    assert got == labels


def test_repeated_messages_stay_repeated(spark):
    assert bronze_rows(envelope(spark, [GOOD, GOOD, GOOD])).count() == 3


def test_rejects_account_for_every_dropped_message(spark):
    # Made-up broken payloads for the test.
    values = [GOOD, "{bad", None, {k: v for k, v in GOOD.items() if k != "vehicle_id"}, "[1]", GOOD]
    env = envelope(spark, values)
    rejects = {r.offset: r.reason for r in rejected_messages(env).collect()}
    assert rejects == {1: "malformed", 2: "null_value", 3: "missing_vehicle_id", 4: "malformed"}
    assert bronze_rows(env).count() + len(rejects) == len(values)


def test_encode_then_parse_round_trips(spark):
    values = [GOOD, {**GOOD, "timestamp": "2024-01-01T00:00:10+00:00", "lat": None, "event_type": None},
              {**GOOD, "timestamp": "junk"}]
    b = bronze_rows(envelope(spark, values))
    enc = encode_envelope(b)
    cols = ["vehicle_id", "lat", "lon", "speed_kmh", "fuel_pct", "engine_temp_c", "odometer_km", "alert_type",
            "route_id", "event_time", "severity"]
    back = payload_rows(enc)
    assert sorted(map(tuple, back.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, b.select(*cols).collect()), key=repr)
    texts = [r.value.decode() for r in enc.collect()]
    assert any('"timestamp":"2024-01-01T00:00:10+00:00"' in t for t in texts)
    assert any('"timestamp":"2024-01-01T00:00:10.250000+00:00"' in t for t in texts)
    assert any('"lat":null' in t for t in texts)


def test_non_string_values_of_text_fields_are_null(spark):
    # Made-up payloads with numbers, booleans and objects where text belongs.
    rows = bronze_rows(envelope(spark, [
        {**GOOD, "route_id": 101},
        {**GOOD, "event_type": {"kind": "normal"}},
        {**GOOD, "event_type": True, "route_id": "101"},
        {**GOOD, "vehicle_id": 7},
    ])).orderBy("kafka_offset").collect()
    assert [(r.route_id, r.alert_type) for r in rows] == [(None, "normal"), ("R101", None), ("101", None)]
    rejects = rejected_messages(envelope(spark, [{**GOOD, "vehicle_id": 7}])).collect()
    assert [r.reason for r in rejects] == ["missing_vehicle_id"]


def test_text_after_the_object_is_no_json(spark):
    # Made-up payloads with something behind the object.
    values = ['{"vehicle_id":"VH1"}] junk', '{"vehicle_id":"VH1"} junk', '{"vehicle_id":"VH1"},null] junk',
              '{"vehicle_id":"VH1"},{"vehicle_id":"VH2"}', '{"vehicle_id":"VH1"},{"vehicle_id":"VH2"}] junk',
              '{"vehicle_id":"VH1","extra":[1', ' {"vehicle_id":"VH1"}\n']
    env = envelope(spark, values)
    assert [r.kafka_offset for r in bronze_rows(env).collect()] == [6]
    assert {r.offset: r.reason for r in rejected_messages(env).collect()} == dict.fromkeys(range(6), "malformed")


def test_fields_inside_other_fields_play_no_part(spark):
    # Made-up payloads whose extra fields repeat the names of known ones.
    inner = {"extra": {"vehicle_id": 5, "route_id": 7, "event_type": None}}
    rows = bronze_rows(envelope(spark, [{"vehicle_id": "123", "route_id": "101", "event_type": "true", **inner},
                                        {**inner, "vehicle_id": "VH1", "route_id": 101}])).orderBy("kafka_offset").collect()
    assert [(r.vehicle_id, r.route_id, r.alert_type) for r in rows] == [("123", "101", "true"), ("VH1", None, None)]


def test_every_repaired_message_passes_the_ingest(spark):
    import json

    from fleetlens.operators.ingest import repaired_messages

    # Made-up payloads without a usable vehicle id, and the keys that they were sent with.
    payloads = [{"extra": {"vehicle_id": None}, "lat": 1.5}, {"vehicle_id": {"a": 1}, "x": [1, 2.25, "é\n"]}, {},
                {"vehicle_id": 7, "note": "\"vehicle_id\": null"}, {"vehicle_id": None, "big": 12345678901234567890123}]
    for key in ("123", "VH1", "true", '{"a'):
        env = envelope(spark, payloads).withColumn("key", F.lit(key).cast("binary"))
        fixed = repaired_messages(env)
        assert [json.loads(r.value) for r in fixed.orderBy("offset").collect()] == [{**p, "vehicle_id": key} for p in payloads]
        assert [r.vehicle_id for r in bronze_rows(fixed).collect()] == [key] * len(payloads)


def test_encoded_time_is_utc_in_any_session_zone(spark):
    values = [{**GOOD, "timestamp": t} for t in
              ["2024-10-27T00:30:00.000001Z", "2024-10-27T01:30:00Z", "2024-03-31T01:30:00.5+00:00"]]
    expected = {"2024-10-27T00:30:00.000001+00:00", "2024-10-27T01:30:00+00:00",
                "2024-03-31T01:30:00.500000+00:00"}
    for zone in ("Europe/Berlin", "America/Los_Angeles", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            enc = encode_envelope(bronze_rows(envelope(spark, values)))
            got = {json_time(r.value) for r in enc.collect()}
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == expected, zone


def json_time(value: bytes) -> str:
    import json

    return json.loads(value.decode())["timestamp"]


def test_published_messages_read_back_as_bronze(spark):
    from fleetlens.sources.envelope import publish_messages
    from fleetlens.sources.workspace import new_run_dir

    b = bronze_rows(envelope(spark, [GOOD, {**GOOD, "vehicle_id": "VH2"}]))
    path = new_run_dir(spark, "publish-test") + "/messages"
    publish_messages(encode_envelope(b), "parquet", path)
    back = payload_rows(spark.read.parquet(path))
    assert sorted(r.vehicle_id for r in back.collect()) == ["VH1", "VH2"]


def test_iso_instants_parse_and_format_round_trip(spark):
    import datetime as dt
    import random

    from pyspark.sql import functions as F

    from fleetlens.functions import iso_utc_text, parse_iso_instant

    rnd = random.Random(17)
    rows = []
    for _ in range(300):
        micros = rnd.randint(-2_000_000_000, 4_000_000_000) * 1_000_000 + rnd.choice([0, rnd.randint(0, 999_999)])
        offset_min = rnd.choice([0, 330, -480, 60, 345, -210])
        instant = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)
        local = instant.astimezone(dt.timezone(dt.timedelta(minutes=offset_min)))
        text = local.replace(tzinfo=None).isoformat()
        if offset_min == 0 and rnd.random() < 0.5:
            text += "Z"
        else:
            sign = "+" if offset_min >= 0 else "-"
            text += f"{sign}{abs(offset_min) // 60:02d}:{abs(offset_min) % 60:02d}"
        rows.append((text, micros))
    df = spark.createDataFrame(rows, "text string, micros bigint")
    parsed = df.select("text", "micros", F.unix_micros(parse_iso_instant(F.col("text"))).alias("got"),
                       iso_utc_text(parse_iso_instant(F.col("text"))).alias("utc"))
    out = parsed.select("micros", "got", F.unix_micros(parse_iso_instant(F.col("utc"))).alias("again")).collect()
    assert all(r.got == r.micros and r.again == r.micros for r in out)


def test_kafka_source_without_connector_says_so(spark):
    import pytest

    from fleetlens.sources.envelope import envelope_source

    try:
        envelope_source(spark, "kafka", options={"kafka.bootstrap.servers": "localhost:1", "subscribe": "t"})
    except RuntimeError as exc:
        assert "connector" in str(exc)
    except Exception as exc:  # the connector is installed: any failure is a broker one
        pytest.skip(f"Kafka connector present: {type(exc).__name__}")
