"""Window and ingest statistics against plain Python loops over the bronze rows, odd rows included."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import jobs
from fleetlens.plans.context import FleetTables

SECOND, MINUTE, DAY = 10**6, 60 * 10**6, 86400 * 10**6
SEVERITY = {"engine_overheat": "CRITICAL", "fuel_critical": "HIGH", "engine_vibration": "HIGH", "battery_failure": "HIGH",
            "speed_breach": "MEDIUM", "harsh_braking": "MEDIUM", "route_deviation": "MEDIUM",
            "gps_signal_loss": "LOW"}


@pytest.fixture(scope="module")
def tables(spark, odd):
    """Bronze rows with times as microseconds, dimension rows by vehicle, and boxes by route."""
    t = FleetTables(spark, odd)
    times = ("event_time", "kafka_enqueue_time", "ingestion_time")
    events = t.bronze().withColumns({c: F.unix_micros(c) for c in times}).collect()
    by_vehicle = defaultdict(list)
    for row in t.dimension().collect():
        by_vehicle[row.vehicle_id].append(row)
    assert any(len(rows) > 1 for rows in by_vehicle.values())
    return events, by_vehicle, {b.route_id: b for b in t.bounds().collect()}


def rule_label(e, rated, box):
    if e.engine_temp_c is not None and e.engine_temp_c > 110:
        return "engine_overheat"
    if e.fuel_pct is not None and e.fuel_pct < 15:
        return "fuel_critical"
    if None not in (e.speed_kmh, rated) and e.speed_kmh * 100 > rated * 115:
        return "speed_breach"
    if e.lat is None or e.lon is None:
        return "gps_signal_loss"
    if box and not (box.lat_min <= e.lat <= box.lat_max and box.lon_min <= e.lon <= box.lon_max):
        return "route_deviation"
    return "normal"


def mean(values):
    return sum(values) / len(values) if values else None


def in_order(rows):
    """Rows with the two averages last, in an order that does not depend on them."""
    return sorted(((*r[:2], r[3], *r[5:], r[2], r[4]) for r in rows), key=lambda r: repr(r[:-2]))


def plain_windows(tables, size, slide, closed, by_rule=False):
    """Every window row but its write time; only windows that end a minute before the newest event if ``closed``."""
    events, by_vehicle, boxes = tables
    groups = defaultdict(list)
    for e in events:
        if e.event_time is None:
            continue
        for k, d in enumerate(by_vehicle.get(e.vehicle_id) or [None]):
            label = rule_label(e, d and d.max_speed_kmh, boxes.get(e.route_id)) if by_rule else e.alert_type
            start = e.event_time // slide * slide
            while start > e.event_time - size:
                groups[start, e.vehicle_id, e.route_id, k].append((e, label, d))
                start -= slide
    newest, out = max(e.event_time for e in events if e.event_time is not None), []
    for (start, vehicle, route, _), rows in groups.items():
        if closed and start + size > newest - MINUTE:
            continue
        speed, temp, fuel = ([getattr(e, c) for e, _, _ in rows if getattr(e, c) is not None]
                             for c in ("speed_kmh", "engine_temp_c", "fuel_pct"))
        last, label, d = max(rows, key=lambda r: (r[0].event_time, r[0].kafka_partition, r[0].kafka_offset))
        share = None
        if speed and d and d.max_speed_kmh:
            exact = sum(speed) / len(speed) / d.max_speed_kmh * 100
            share = float(Decimal(repr(exact)).quantize(Decimal("0.1"), ROUND_HALF_UP))
        out.append((
            vehicle, route, mean(speed), max(speed, default=None), mean(temp), max(temp, default=None),
            min(fuel, default=None), len(rows), sum(x not in (None, "normal") for _, x, _ in rows), label,
            SEVERITY.get(label, "NORMAL"), last.lat, last.lon, start, start + size,
            *((d.driver_name, d.route_name, d.vehicle_type, d.max_speed_kmh, d.home_depot) if d else [None] * 5),
            share))
    return out


@pytest.mark.parametrize("job, size, slide, closed, by_rule", [
    (jobs.daily_vehicle_stats, DAY, DAY, False, False),
    (jobs.sliding_window_stats, 5 * MINUTE, MINUTE, True, False),
    (jobs.threshold_silver_windows, MINUTE, MINUTE, True, True),
])
def test_windows_match_a_plain_loop(spark, odd, tables, job, size, slide, closed, by_rule):
    micros = {c: F.unix_micros(c) for c in ("window_start", "window_end")}
    got = in_order(map(tuple, job(spark, odd).drop("ingestion_time").withColumns(micros).collect()))
    want = in_order(plain_windows(tables, size, slide, closed, by_rule))
    assert want and [r[:-2] for r in got] == [r[:-2] for r in want]
    for k in (-2, -1):
        assert [r[k] for r in got] == pytest.approx([r[k] for r in want])


def test_ingest_metrics_match_a_plain_loop(spark, odd, tables):
    buckets = defaultdict(list)
    for e in tables[0]:
        buckets[e.kafka_enqueue_time // MINUTE * MINUTE].append(e)
    got = {r[0]: r[1:] for r in jobs.ingest_metrics(spark, odd).withColumn(
        "bucket_start", F.unix_micros("bucket_start")).collect()}
    assert got.keys() == buckets.keys()
    for start, rows in buckets.items():
        lags = [(e.kafka_enqueue_time - e.event_time) / SECOND for e in rows if e.event_time is not None]
        anomalies = sum(e.alert_type not in (None, "normal") for e in rows)
        waits = [(e.ingestion_time - e.kafka_enqueue_time) / SECOND for e in rows]
        want = (len(rows), len(rows) / 60, anomalies / len(rows), sum(lags) / len(lags) if lags else None,
                max(lags, default=None), sum(waits) / len(waits))
        assert got[start] == pytest.approx(want)
