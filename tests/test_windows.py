"""Window statistics, enrichment and the alert fold on a small worked example."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetlens.operators.alerts import upsert_alerts
from fleetlens.operators.windows import silver_rows
from fleetlens.schemas import DIMENSION, GOLD
from tests.helpers import bronze, ts

# A made-up worked example: VH001 is rated 80, VH002 100, VH999 has no dimension row.
EVENTS = [
    ("VH001", "00:00:10", 60, 50, 80, "normal"),
    ("VH001", "00:00:30", 70, 49.5, 120, "engine_overheat"),
    ("VH001", "00:00:50", 80, 49, 85, "normal"),
    ("VH002", "00:00:20", 120, 40, 90, "speed_breach"),
    ("VH002", "00:01:00", 90, 39, 88, "door_open"),
    ("VH001", "00:01:10", 40, 5, 82, "fuel_critical"),
    ("VH999", "00:01:30", 50, 60, 80, None),
]
SEVERITY = {"engine_overheat": "CRITICAL", "speed_breach": "MEDIUM", "fuel_critical": "HIGH"}


def _events(spark):
    rows = []
    for i, (v, t, speed, fuel, temp, label) in enumerate(EVENTS):
        rows.append(dict(vehicle_id=v, lat=12.5, lon=77.5, speed_kmh=float(speed), fuel_pct=float(fuel),
                         engine_temp_c=float(temp), odometer_km=1000.0, alert_type=label, route_id="R101",
                         kafka_partition=0, kafka_offset=i, kafka_enqueue_time=ts(f"2024-01-01 {t}"),
                         event_time=ts(f"2024-01-01 {t}"), severity=SEVERITY.get(label, "NORMAL")))
    return bronze(spark, rows)


def _dim(spark):
    return spark.createDataFrame([
        ("VH001", "Ana", "R101", "Route 101", "Heavy Truck", 80, 10000, "Depot 1"),
        ("VH002", "Bo", "R101", "Route 101", "Medium Van", 100, 3000, "Depot 2"),
    ], DIMENSION)


def test_worked_example_windows(spark):
    silver = silver_rows(_events(spark), _dim(spark), "1 minute").orderBy("window_start", "vehicle_id")
    got = [(r.vehicle_id, r.window_start.minute, r.avg_speed_kmh, r.max_speed_kmh, r.avg_engine_temp_c,
            r.max_engine_temp_c, r.min_fuel_pct, r.event_count, r.anomaly_event_count, r.alert_type,
            r.severity, r.speed_pct_of_max) for r in silver.collect()]
    assert got == [
        ("VH001", 0, 70.0, 80.0, 95.0, 120.0, 49.0, 3, 1, "normal", "NORMAL", 87.5),  # last, not worst
        ("VH002", 0, 120.0, 120.0, 90.0, 90.0, 40.0, 1, 1, "speed_breach", "MEDIUM", 120.0),
        ("VH001", 1, 40.0, 40.0, 82.0, 82.0, 5.0, 1, 1, "fuel_critical", "HIGH", 50.0),
        ("VH002", 1, 90.0, 90.0, 88.0, 88.0, 39.0, 1, 1, "door_open", "NORMAL", 90.0),  # unknown label
        ("VH999", 1, 50.0, 50.0, 80.0, 80.0, 60.0, 1, 0, None, "NORMAL", None),  # join miss, null label
    ]


def test_worked_example_gold_after_two_batches(spark):
    silver = silver_rows(_events(spark), _dim(spark), "1 minute")
    t1, t2 = ts("2024-01-01 00:05:00"), ts("2024-01-01 00:06:00")
    feed = silver.withColumn("ingestion_time", F.when(F.minute("window_start") == 0, F.lit(t1))
                             .otherwise(F.lit(t2)))
    gold = upsert_alerts(spark.createDataFrame([], GOLD), feed)
    rows = {r.vehicle_id: r for r in gold.collect()}
    def us(d):
        return None if d is None else int(d.replace(tzinfo=dt.timezone.utc).timestamp())

    assert (rows["VH001"].alert_status, rows["VH001"].severity) == ("OPEN", "HIGH")
    assert (rows["VH002"].alert_status, rows["VH002"].severity) == ("RESOLVED", "NORMAL")
    assert (rows["VH999"].alert_status, rows["VH999"].severity) == ("RESOLVED", "NORMAL")
    assert us(rows["VH001"].alert_raised_at) == int(t2.timestamp()) and rows["VH001"].resolved_at is None
    assert us(rows["VH002"].resolved_at) == int(t2.timestamp()) and rows["VH002"].alert_raised_at is None
    # The id is set when a vehicle is first inserted and kept afterwards.
    first_only = upsert_alerts(spark.createDataFrame([], GOLD), feed.where(F.col("ingestion_time") == F.lit(t1)))
    ids = {r.vehicle_id: r.alert_id for r in first_only.collect()}
    assert rows["VH001"].alert_id == ids["VH001"] and rows["VH002"].alert_id == ids["VH002"]
    assert rows["VH001"].driver_name == "Ana" and rows["VH999"].driver_name is None


def test_recency_guard_keeps_newer_state(spark):
    silver = silver_rows(_events(spark), _dim(spark), "1 minute")
    t1, t2 = ts("2024-01-01 00:05:00"), ts("2024-01-01 00:06:00")
    # The newer minute arrives first; the older one comes in a later batch.
    feed = silver.withColumn("ingestion_time", F.when(F.minute("window_start") == 1, F.lit(t1))
                             .otherwise(F.lit(t2)))
    empty = spark.createDataFrame([], GOLD)
    guarded = {r.vehicle_id: r for r in upsert_alerts(empty, feed).collect()}
    unguarded = {r.vehicle_id: r for r in upsert_alerts(empty, feed, guarded=False).collect()}
    assert guarded["VH001"].window_start.minute == 1 and guarded["VH001"].severity == "HIGH"
    assert unguarded["VH001"].window_start.minute == 0 and unguarded["VH001"].severity == "NORMAL"


def test_alert_stamps_follow_status(spark):
    from fleetlens.operators.alerts import alert_stamps

    silver = silver_rows(_events(spark), _dim(spark), "1 minute")
    clock = ts("2024-01-01 00:10:00")
    rows = alert_stamps(silver, F.lit(clock)).collect()
    for r in rows:
        assert (r.alert_status == "OPEN") == (r.severity != "NORMAL")
        assert (r.alert_raised_at is not None) == (r.alert_status == "OPEN")
        assert (r.resolved_at is not None) == (r.alert_status == "RESOLVED")
        assert r.last_updated_at is not None
