"""Silence alarms, the offset ledger, sensor drift, lag percentiles and route finding against plain models."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.drift import level_shifts
from fleetlens.operators.lags import hourly_lags, rolling_percentiles
from fleetlens.operators.positions import routes_at
from fleetlens.schemas import ENVELOPE, ROUTE_BOUNDS
from fleetlens.sources.workspace import new_run_dir
from fleetlens.streaming.offset_ledger import read_ledger, start_offset_ledger
from fleetlens.streaming.silence_alarms import read_alarms, start_silence_alarms
from fleetlens.streaming.stages import BACKFILL_TRIGGER
from tests.helpers import bronze, instant, ts
from tests.oracle import assert_same_rows

START = ts("2024-01-01 00:00:00")


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def arrive(spark, frames):
    """A folder of one file per frame."""
    path = new_run_dir(spark, "arrivals")
    for frame in frames:
        frame.coalesce(1).write.mode("append").parquet(path)
    return path


@pytest.mark.parametrize("parts", [1, 3])
def test_one_alarm_for_each_silence(spark, parts):
    rnd, rows = random.Random(6), [dict(vehicle_id="VE", kafka_enqueue_time=at(0)), dict(vehicle_id="VE", kafka_enqueue_time=at(15))]
    for v in ("VA", " va", "VB", "VC"):
        minute = rnd.random() * 20
        while minute < (600 if v != "VC" else 200):
            rows += [dict(vehicle_id=v, kafka_enqueue_time=at(minute))] * rnd.choice([1, 1, 2])
            minute += rnd.choice([0.2, 3, 14.9, 15, 15.1, 60])
    heard, now = defaultdict(set), max(r["kafka_enqueue_time"] for r in rows)
    for r in rows:
        heard[r["vehicle_id"].strip().upper()].add(r["kafka_enqueue_time"])
    limit, want = dt.timedelta(minutes=15), []
    for v, times in heard.items():
        times = sorted(times)
        want += [(v, a, a + limit, b) for a, b in zip(times, [*times[1:], None]) if (b or now) > a + limit]
    frames = [bronze(spark, [r for r in rows if 600 * i <= (r["kafka_enqueue_time"] - START).total_seconds() / 60 * parts < 600 * (i + 1)
                             or i == parts - 1 and r["kafka_enqueue_time"] >= at(600)]) for i in range(parts)]
    path, root = arrive(spark, frames), new_run_dir(spark, "silences")
    for _ in range(2):  # the restart finds nothing new and raises nothing again
        start_silence_alarms(spark, path, root, trigger=BACKFILL_TRIGGER, maxFilesPerTrigger="1").awaitTermination()
    got = [(r[0], *map(instant, r[1:])) for r in read_alarms(spark, root).select("vehicle_id", "silent_since", "alarm_at", "heard_again_at").collect()]
    assert_same_rows(got, want)


def test_an_alarm_is_raised_while_the_vehicle_is_silent(spark):
    first = bronze(spark, [dict(vehicle_id="VA", kafka_enqueue_time=at(0)), dict(vehicle_id="VB", kafka_enqueue_time=at(16))])
    path, root = arrive(spark, [first]), new_run_dir(spark, "silences")
    start_silence_alarms(spark, path, root, trigger=BACKFILL_TRIGGER).awaitTermination()
    assert [(r.vehicle_id, r.heard_again_at) for r in read_alarms(spark, root).collect()] == [("VA", None)]
    bronze(spark, [dict(vehicle_id="VA", kafka_enqueue_time=at(30))]).write.mode("append").parquet(path)
    start_silence_alarms(spark, path, root, trigger=BACKFILL_TRIGGER).awaitTermination()
    assert [(r.vehicle_id, instant(r.heard_again_at)) for r in read_alarms(spark, root).collect()] == [("VA", at(30))]


@pytest.mark.parametrize("parts", [1, 5])
def test_ledger_equals_an_audit_of_everything(spark, parts, monkeypatch):
    from fleetlens.operators import offsets

    monkeypatch.setattr(offsets.judged_offsets, "__defaults__", (50,))  # many stretches
    rnd, rows = random.Random(8), []
    for partition in (0, 1):
        for k in range(100, 700):
            late = rnd.choice([0, 0, 0, 0, 45, 130])
            rows += [(None, None, "t", partition, k, at(k / 2 + late))] * rnd.choice([0, 1, 1, 1, 2])
            if rnd.random() < 0.05:
                rows.append((None, None, "t", partition, k, at(k / 2 + 200)))
    want, seen = [], defaultdict(set)
    hours = sorted({r[5].replace(minute=0, second=0) for r in rows})
    for hour in hours:
        for partition in (0, 1):
            mine = [r[4] for r in rows if r[3] == partition and r[5].replace(minute=0, second=0) == hour]
            if mine:
                new = set(mine) - seen[partition]
                seen[partition] |= new
                held = seen[partition]
                want.append(("t", partition, hour, len(mine), len(new), max(held) - min(held) + 1 - len(held)))
    cuts = [hours[len(hours) * i // parts] for i in range(parts)] + [ts("2030-01-01 00:00:00")]
    root, path = new_run_dir(spark, "ledger"), new_run_dir(spark, "arrivals")
    for low, high in zip(cuts, cuts[1:]):  # one delivery after another, each in a run of its own
        spark.createDataFrame([r for r in rows if low <= r[5] < high], ENVELOPE).coalesce(1).write.mode("append").parquet(path)
        start_offset_ledger(spark, path, root, BACKFILL_TRIGGER).awaitTermination()
    got = [(r[0], r[1], instant(r[2]), *r[3:]) for r in read_ledger(spark, root).collect()]
    assert_same_rows(got, want)


@pytest.mark.parametrize("max_rows", [None, 5])
def test_best_cut_equals_trying_all(spark, max_rows):
    rnd, rows, want = random.Random(9), [], {}
    for v, shift in (("VA", 12.0), ("VB", -3.0), ("VC", 0.5), ("VD", 0.0)):
        own = [dict(vehicle_id=v, event_time=at(5 * k // 2), kafka_partition=0, kafka_offset=k,
                    engine_temp_c=rnd.choice([None, 80.0, 81.5, 82.25]) if k else 80.0) for k in range(120)]
        for r in own[70:]:
            r["engine_temp_c"] = r["engine_temp_c"] and r["engine_temp_c"] + shift
        rows += own + own[20:60]
        t = [(r["event_time"], r["engine_temp_c"]) for r in own if r["engine_temp_c"] is not None]
        scores = {}
        for m in range(1, len(t)):
            a, b = [x for _, x in t[:m]], [x for _, x in t[m:]]
            scores[m] = m * len(b) / len(t) * (sum(b) / len(b) - sum(a) / m) ** 2
        m = max(scores, key=scores.get)
        want[v] = (len(t), t[m][0], sum(x for _, x in t[:m]) / m, sum(x for _, x in t[m:]) / (len(t) - m), scores[m])
    rows += [dict(vehicle_id="VE", event_time=at(1), engine_temp_c=1.0), dict(vehicle_id="VF", event_time=None, engine_temp_c=1.0)]
    rows += [dict(vehicle_id="VG", event_time=at(k), kafka_offset=k, engine_temp_c=7.0) for k in range(3)]
    got = {r.vehicle_id: (r.readings, instant(r.changed_at), r.mean_before, r.mean_after, r.score)
           for r in level_shifts(bronze(spark, rows).repartition(4), max_bucket_rows=max_rows).collect()}
    assert got.pop("VG")[2:] == (7.0, 7.0, 0.0)
    assert got.keys() == want.keys()
    for v in want:
        assert got[v][:2] == want[v][:2] and got[v][2:] == pytest.approx(want[v][2:])


def test_lag_percentiles_of_a_day_come_from_hourly_summaries(spark):
    rnd = random.Random(10)
    rows = [(t := rnd.random() * 60 * 60, rnd.choice([rnd.random() * 30 - 2, 3.0, rnd.random() * 9000])) for _ in range(30_000)]
    rows = [(t, lag) for t, lag in rows if not 600 < t < 800] + [(5000.5, 1.25)]
    table = spark.createDataFrame([(at(t), at(t) - dt.timedelta(seconds=lag)) for t, lag in rows] + [(at(1), None)],
                                  "kafka_enqueue_time timestamp, event_time timestamp")
    got = {instant(r.period_end): r for r in rolling_percentiles(hourly_lags(table)).collect()}
    assert set(got) == {at(60 * (t // 60 + 1)) for t, _ in rows}
    for end, r in got.items():
        lags = sorted(round(lag, 6) for t, lag in rows if end - dt.timedelta(hours=24) <= at(t) < end)
        assert r.lags == len(lags)
        for q, value in ((0.5, r.p50_lag_s), (0.95, r.p95_lag_s), (0.99, r.p99_lag_s)):
            ranks = [i for i, lag in enumerate(lags, 1) if abs(lag - value) < 2e-6]
            assert ranks and ranks[0] - 0.01 * len(lags) <= math.ceil(q * len(lags)) <= ranks[-1] + 0.01 * len(lags)


def test_routes_found_equal_comparing_every_box(spark):
    rnd = random.Random(12)
    boxes = [(f"R{i}", a := rnd.randrange(-90, 80) / 2, a + rnd.choice([0.0, 0.5, 3.0, 40.0]), b := rnd.randrange(-180, 170) * 1.0, b + rnd.choice([0.25, 2, 90]))
             for i in range(40)] + [("RX", 5.0, 4.0, 0.0, 1.0), ("RP", 1.5, 1.5, 2.5, 2.5)]
    points = [(rnd.randrange(-100, 100) / 2, rnd.randrange(-400, 400) / 2) for _ in range(800)] + [(1.5, 2.5)] * 2
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(points)] + [(-1, None, 1.0), (-2, 1.0, None)], "id long, lat double, lon double")
    got = {r.id: r.found_routes for r in routes_at(rows, spark.createDataFrame(boxes, ROUTE_BOUNDS)).collect()}
    assert got == {i: sorted(r for r, a, b, c, d in boxes if a <= lat <= b and c <= lon <= d) for i, (lat, lon) in enumerate(points)}
    assert {tuple(r.found_routes) for r in routes_at(rows, spark.createDataFrame([], ROUTE_BOUNDS)).collect()} == {()}


def test_found_routes_agree_with_the_geofence(spark, sf001):
    from fleetlens.plans import jobs

    found = jobs.routes_by_position(spark, sf001).where("route_id IS NOT NULL").select(
        "kafka_partition", "kafka_offset", F.array_contains("found_routes", F.col("route_id")).alias("inside")).distinct()
    fence = jobs.route_geofence(spark, sf001).where("outside_route IS NOT NULL")
    assert fence.join(found, ["kafka_partition", "kafka_offset"]).where("inside = outside_route").count() == 0
