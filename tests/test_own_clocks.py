"""Windows under each vehicle's own clock, and windows that are visible while open, against plain models."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.windows import silver_rows
from fleetlens.schemas import BRONZE, DIMENSION, SILVER, names
from fleetlens.sources.workspace import new_run_dir
from fleetlens.streaming.clock_windows import read_clock_windows, start_clock_windows
from fleetlens.streaming.live_windows import LiveWindows, read_live_windows, start_live_windows
from fleetlens.streaming.stages import BACKFILL_TRIGGER
from tests.helpers import bronze, ts
from tests.oracle import assert_same_rows

START = ts("2024-01-01 00:00:00")
COLUMNS = [c for c in names(SILVER) if c != "ingestion_time"]


def made_up_events(seed=3, hours=3):
    """Vehicles that pause, send late or run fast clocks; VF dates everything a day ahead."""
    rnd, rows = random.Random(seed), []
    for v in ("VA", "VB", "VC", "VF"):
        t = rnd.randrange(0, 600)
        while t < hours * 3600:
            shift = rnd.choice([0, 0, 0, -5, -200, -2500, 40]) if v != "VF" else 86400
            event = None if rnd.random() < 0.03 else START + dt.timedelta(seconds=t + shift)
            rows.append(dict(vehicle_id=v, route_id=rnd.choice(["R1", "R1", None]), event_time=event, speed_kmh=float(rnd.randrange(90)),
                             engine_temp_c=rnd.choice([None, 80.5, 90.25]), fuel_pct=50.0, alert_type=rnd.choice(["normal", "speed_breach", None]),
                             severity="NORMAL", kafka_partition=0, kafka_offset=len(rows),
                             kafka_enqueue_time=START + dt.timedelta(seconds=t)))
            t += rnd.choice([5, 9, 15, 15, 40, 40, 2400 if rnd.random() < 0.2 else 20])
    return rows


def batch_of(row):
    return row["kafka_enqueue_time"].timestamp() // 30 * 30


def end_of(time):
    return time.replace(second=0, microsecond=0) + dt.timedelta(minutes=1)


def kept_by_clocks(rows):
    """Events that no clock drops and whose windows close, taking one micro-batch after another."""
    timed = sorted((r for r in rows if r["event_time"]), key=batch_of)
    clock, heard, closed, kept = {}, {}, defaultdict(lambda: START - dt.timedelta(days=9)), []
    for b in sorted({batch_of(r) for r in timed}):
        arrived = [r for r in timed if batch_of(r) == b]
        kept += [r for r in arrived if end_of(r["event_time"]) > closed[r["vehicle_id"]]]
        for r in arrived:
            v, at = r["vehicle_id"], r["kafka_enqueue_time"]
            clock[v] = max(clock.get(v, at - dt.timedelta(days=9)), min(r["event_time"], at))
            heard[v] = max(heard.get(v, at), at)
        for v in clock:
            closed[v] = max(closed[v], clock[v] - dt.timedelta(minutes=1))
            if heard[v].timestamp() + 1800 <= b:
                closed[v] = max(closed[v], end_of(clock[v]))
    return [r for r in kept if end_of(r["event_time"]) <= closed[r["vehicle_id"]]], len(timed) - len(kept)


def kept_by_watermark(rows):
    """Events that the common watermark lets through."""
    timed, newest, kept = sorted((r for r in rows if r["event_time"]), key=batch_of), [], []
    for b in sorted({batch_of(r) for r in timed}):
        arrived = [r for r in timed if batch_of(r) == b]
        limit = newest[-2] - dt.timedelta(minutes=1) if len(newest) > 1 else None
        kept += [r for r in arrived if limit is None or end_of(r["event_time"]) > limit]
        newest.append(max([r["event_time"] for r in arrived] + newest[-1:]))
    return kept, newest[-1]


@pytest.fixture(scope="module")
def dim(spark):
    return spark.createDataFrame([("VA", "Ann", "R1", "One", "Van", 90, 1, "D"), ("VA", "Ben", "R2", "Two", "Van", 0, 1, "D")], DIMENSION)


def deliver(spark, rows, parts):
    """The events as a table of ``parts`` files that arrive one after another, cut between micro-batches."""
    path = new_run_dir(spark, "deliveries")
    rows = sorted(rows, key=batch_of)
    cuts = [batch_of(rows[len(rows) * i // parts]) for i in range(1, parts)] + [float("inf")]
    low = 0
    for cut in cuts:
        bronze(spark, [r for r in rows if low <= batch_of(r) < cut]).coalesce(1).write.mode("append").parquet(path)
        low = cut
    return path


@pytest.mark.parametrize("parts", [1, 4])
def test_windows_close_by_each_vehicles_clock(spark, dim, parts):
    rows, root = made_up_events(), new_run_dir(spark, "clocks-test")
    path = deliver(spark, rows, parts)
    for _ in range(2):  # the second run finds nothing new
        start_clock_windows(spark, path, dim, root, BACKFILL_TRIGGER, maxFilesPerTrigger="1").awaitTermination()
    kept, dropped = kept_by_clocks(rows)
    want = silver_rows(bronze(spark, kept), dim).select(*COLUMNS)
    assert_same_rows(read_clock_windows(spark, root).select(*COLUMNS).collect(), want.collect(), 6)
    assert dropped and spark.read.parquet(f"{root}/late").agg(F.sum("dropped_rows")).first()[0] == dropped


def test_a_fast_clock_costs_no_other_vehicle_a_window(spark, dim):
    rows, found = made_up_events(), []
    for fleet in (rows, [r for r in rows if r["vehicle_id"] != "VF"] + [
            {**r, "event_time": r["event_time"] and START} for r in rows if r["vehicle_id"] == "VF"]):
        root = new_run_dir(spark, "clocks-test")
        start_clock_windows(spark, deliver(spark, fleet, 1), dim, root, BACKFILL_TRIGGER).awaitTermination()
        found.append(read_clock_windows(spark, root).where("vehicle_id != 'VF'").select(*COLUMNS).collect())
    assert_same_rows(*found)


@pytest.mark.parametrize("parts", [1, 4])
def test_open_windows_are_visible_and_up_to_date(spark, dim, parts):
    rows, root = [r for r in made_up_events() if r["vehicle_id"] != "VF"], new_run_dir(spark, "live-test")
    start_live_windows(spark, deliver(spark, rows, parts), root, BACKFILL_TRIGGER, maxFilesPerTrigger="1").awaitTermination()
    kept, newest = kept_by_watermark(rows)
    got = read_live_windows(spark, root, dim)
    assert_same_rows(got.select(*COLUMNS).collect(), silver_rows(bronze(spark, kept), dim).select(*COLUMNS).collect(), 6)
    batches = defaultdict(set)
    for r in kept:
        batches[r["vehicle_id"], r["route_id"], end_of(r["event_time"]).timestamp()].add(batch_of(r))
    seen = got.select("vehicle_id", "route_id", F.unix_seconds("window_end"), "versions", F.unix_seconds("first_seen"), "closed").distinct()
    assert Counter(tuple(r) for r in seen.collect()) == Counter(
        (v, r, end, len(b), min(b), end <= newest.timestamp() - 60) for (v, r, end), b in batches.items())


def test_a_replayed_batch_counts_nothing_twice(spark, dim):
    rows, root = [r for r in made_up_events(hours=1) if r["vehicle_id"] != "VF"], new_run_dir(spark, "live-test")
    half = ts("2024-01-01 00:30:00")
    first, second = (bronze(spark, [r for r in rows if (r["kafka_enqueue_time"] < half) == early]) for early in (True, False))
    live, found = LiveWindows(spark, root), []
    live(first, 0)
    for _ in range(2):
        live(second, 1)
        found.append(read_live_windows(spark, root, dim).drop("ingestion_time").collect())
    assert_same_rows(*found)


def test_no_events(spark, dim):
    path, root = new_run_dir(spark, "none"), new_run_dir(spark, "none")
    spark.createDataFrame([], BRONZE).write.parquet(path)
    start_clock_windows(spark, path, dim, root, BACKFILL_TRIGGER).awaitTermination()
    start_live_windows(spark, path, f"{root}/live", BACKFILL_TRIGGER).awaitTermination()
    assert read_clock_windows(spark, root).count() == read_live_windows(spark, f"{root}/live", dim).count() == 0
