"""Trip segmentation against a pandas sessionization, and readings that make no trips."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from fleetlens.plans.context import FleetTables
from fleetlens.plans.trips import trips
from tests.helpers import bronze, instant, ts


def test_trips_equal_pandas_sessions(spark, sf001):
    t = FleetTables(spark, sf001)
    b, routes = t.bronze(), t.bounds().select("route_id")
    known = {r.route_id for r in routes.collect()}
    keys = ["vehicle_id", "route_id", "event_time", "kafka_partition", "kafka_offset"]
    pdf = pd.DataFrame([r.asDict() for r in b.where("event_time IS NOT NULL").select(*keys).collect()])
    pdf = pdf[pdf["route_id"].isin(known)]
    pdf["vehicle_id"] = pdf["vehicle_id"].str.strip(" ").str.upper()
    order = ["vehicle_id", "event_time", "kafka_partition", "kafka_offset"]
    pdf = pdf.drop_duplicates(order).sort_values(order)
    expected = 0
    for _, g in pdf.groupby("vehicle_id", sort=False):
        expected += int(((g["event_time"].diff() > pd.Timedelta(minutes=20)) | (g["route_id"] != g["route_id"].shift())).sum())
    got = trips(b, routes)
    assert got.count() == expected
    assert got.agg({"readings": "sum"}).first()[0] == len(pdf)


def test_unknown_routes_and_id_spellings_make_no_trips(spark):
    # Made-up readings: every third one names no route or an unknown one, every fifth spells the id otherwise.
    start = ts("2025-03-03 08:00:00")
    rows = [dict(vehicle_id="vh1 " if i % 5 == 0 else "VH1", route_id=("R1", "R1", None, "R1", "R1", "R999")[i % 6],
                 kafka_partition=0, kafka_offset=i, event_time=start + dt.timedelta(seconds=10 * i),
                 odometer_km=100.0 + i) for i in range(60)]
    out = trips(bronze(spark, rows), spark.createDataFrame([("R1",)], "route_id string")).collect()
    assert [(r.vehicle_id, r.route_id, instant(r.trip_start), r.readings) for r in out] == [("VH1", "R1", start, 40)]


def test_another_route_ends_a_trip(spark):
    start = ts("2025-03-03 08:00:00")
    rows = [dict(vehicle_id="VH1", route_id=route, kafka_partition=0, kafka_offset=i, event_time=start + dt.timedelta(minutes=i),
                 odometer_km=100.0 + i) for i, route in enumerate(["A", "A", None, "A", "B", "B", "A", "A"])]
    routes = spark.createDataFrame([("A",), ("B",)], "route_id string")
    got = sorted((instant(r.trip_start), r.route_id, r.readings, r.last_odometer_km) for r in trips(bronze(spark, rows), routes).collect())
    assert got == [(start, "A", 3, 103.0), (start + dt.timedelta(minutes=4), "B", 2, 105.0),
                   (start + dt.timedelta(minutes=6), "A", 2, 107.0)]
