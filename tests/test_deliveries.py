"""Deliveries: made-up trips with known ends, and the half-way prediction against how real ones ended."""

from __future__ import annotations

import datetime as dt

from fleetlens.plans import jobs
from tests.helpers import bronze, ts

DAY = ts("2025-03-03 00:00:00")
SCHEMA = ("delivery_id bigint, vehicle_id string, route_id string, departed_at timestamp, deadline timestamp, "
          "distance_km double")


def _at(minute):
    return DAY + dt.timedelta(minutes=minute)


def _drive(vehicle, start, km_per_minute, minutes, odometer=1000.0):
    return [dict(vehicle_id=vehicle, event_time=_at(start + m), odometer_km=odometer + km_per_minute * m)
            for m in range(minutes + 1)]


def test_predictions_agree_with_how_deliveries_ended(spark, sf001):
    total = jobs.delivery_sla_report(spark, sf001).groupBy().sum().first().asDict()
    t = {k[4:-1]: v for k, v in total.items()}
    assert t["on_time"] + t["late"] + t["not_arrived"] == t["deliveries"] > 0
    assert t["foreseen"] >= 0.5 * t["late"] and t["false_alarms"] <= 0.2 * t["on_time"]
